"""Prefilter a large table by the keys of a smaller one before any shuffle.

Small key sets are broadcast directly. Larger ones are broadcast as a Bloom filter with a fixed size limit. Beyond that
limit the false positive rate rises, but there are never false negatives.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from deedbook.functions.logic import column
from deedbook.operators.spread import is_tiny, estimate_input_bytes, coalesce_if_tiny
from deedbook.sources.scratch import materialize

# Filtering is only worthwhile if the table is this many times larger than the batch's keys.
SMALL_BATCH_RATIO = 10
MAX_BROADCAST_KEYS = 2_000_000
# The size limit fits 67 million keys at the full bits per key, with a false positive rate of about 0.5%.
BITS_PER_KEY, MAX_FILTER_BYTES = 16, 128 << 20
# All of a key's bits are in one 64-bit word, so probing a row takes one lookup. Words are broadcast in pages.
_BITS_SET, _PAGE_WORDS = 4, 64
_KEY_BYTES = 8


@dataclass(frozen=True)
class KeyFilter:
    """No-op base filter. Subclasses keep at least the rows that match their keys; null is not treated as a key."""

    def apply(self, rows: DataFrame, name: str) -> DataFrame:
        return rows


@dataclass(frozen=True)
class ExactKeyFilter(KeyFilter):
    keys: DataFrame

    def apply(self, rows: DataFrame, name: str, how: str = "left_semi") -> DataFrame:
        return rows.join(
            F.broadcast(self.keys.toDF("_key").distinct()),
            column(name) == F.col("_key"),
            how,
        )


@dataclass(frozen=True)
class BloomFilter(KeyFilter):
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) of ``page_count`` pages, built by two aggregations."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, keys: DataFrame, key_count: int) -> "BloomFilter":
        page_count = math.ceil(
            min(max(key_count, 1) * BITS_PER_KEY / 8, MAX_FILTER_BYTES)
            / (8 * _PAGE_WORDS)
        )
        page_index, word_index, mask = _bloom_position(F.col("_key"), page_count)
        words = (
            keys.toDF("_key")
            .groupBy(page_index.alias("_page"), word_index.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
        )
        entries = F.collect_list(F.struct("word", "bits"))
        sparse_pages = words.groupBy("_page").agg(
            F.map_from_entries(entries).alias("filled")
        )
        dense_words = F.transform(
            F.sequence(F.lit(0), F.lit(_PAGE_WORDS - 1)),
            lambda i: F.zeroifnull(F.col("filled")[i]),
        )
        return cls(
            materialize(sparse_pages.select("_page", dense_words.alias("_words"))),
            page_count,
        )

    def apply(self, rows: DataFrame, name: str, how: str = "left_semi") -> DataFrame:
        page_index, word_index, mask = _bloom_position(column(name), self.page_count)
        all_bits_set = F.col("_words")[word_index].bitwiseAND(mask) == mask
        return rows.join(
            F.broadcast(self.pages), (page_index == F.col("_page")) & all_bits_set, how
        )


def choose_key_filter(
    keys: DataFrame, table: DataFrame, name: str, key_count: int | None = None
) -> KeyFilter:
    """Choose the cheapest filter for matching column ``name`` of ``table`` against the materialized ``keys``.

    ``key_count`` is an upper bound that avoids counting the keys. It also gives a better size estimate than their
    source files, which include all other columns of the batch.
    """
    key_bytes = estimate_input_bytes(keys)
    if key_count is not None and not is_tiny(table):
        key_bytes = min(key_bytes, key_count * _KEY_BYTES)
    if key_bytes * SMALL_BATCH_RATIO >= estimate_input_bytes(table):
        return KeyFilter()
    return _build_key_filter(
        keys,
        table.schema[name].dataType,
        keys.count() if key_count is None else key_count,
    )


def split_by_keys(
    table: DataFrame, name: str, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized ``table``, without a shuffle, into rows that may match ``keys`` and rows that cannot.

    A tiny table is not split and is returned as ``(table, None)``.
    """
    if is_tiny(table):
        return table, None
    key_filter = _build_key_filter(keys, table.schema[name].dataType, key_count)
    return key_filter.apply(table, name), key_filter.apply(table, name, "left_anti")


def prefilter_by_keys(table: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Return a superset of the rows in ``table`` that match a materialized ``batch`` on column ``name``.

    For integer keys, the min/max range is pushed down to the scan, so no row groups are read if all of the batch's ids
    are higher than the table's.
    """
    key = column(name)
    keys = batch.select(column(name))
    if not isinstance(batch.schema[name].dataType, IntegralType):
        return choose_key_filter(keys, table, name).apply(table, name)
    key_count, min_key, max_key = (
        coalesce_if_tiny(keys).agg(F.count(key), F.min(key), F.max(key)).first()
    )
    return choose_key_filter(keys, table, name, key_count).apply(
        table.where(key.between(min_key, max_key)), name
    )


def _build_key_filter(
    keys: DataFrame, key_type: DataType, key_count: int
) -> ExactKeyFilter | BloomFilter:
    keys = keys.select(column(*keys.columns).try_cast(key_type))
    return (
        ExactKeyFilter(keys)
        if key_count <= MAX_BROADCAST_KEYS
        else BloomFilter.of(keys, key_count)
    )


def _bloom_position(key: Column, page_count: int) -> tuple[Column, Column, Column]:
    """Derive a key's page index, word index within the page and bit mask from a single hash."""
    key_hash = F.xxhash64(key)
    word_index, *bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET + 1)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), offset) for offset in bit_offsets),
    )
    return (
        F.shiftrightunsigned(key_hash, 6 * (_BITS_SET + 1)) % page_count,
        word_index,
        mask,
    )
