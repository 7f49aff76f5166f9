"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Documents and benchmarks are normalised the same way: A-Z is lower-cased, and a word is a run of digits, letters and
non-ASCII characters. Two optimisations keep the automaton small enough to match a whole benchmark suite in one pass:

- It uses one symbol per word rather than one per character.
- It stores each item once, split into consecutive *anchors* of half a window, instead of storing every overlapping
  window. Every window contains a complete anchor, so no match is missed.

The few candidate windows around each match are then verified against a 64-bit digest of their words.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    hash_to_buckets,
    combine,
    expand_counts,
    find,
    counts_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from deedbook.llm.frames import Columns, iter_chunks, whole_text, with_computed_columns
from deedbook.llm.texts import ALPHANUMERIC, ByteSpans, TextBatch

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# The automaton and digests use about ten bytes of task memory per byte of benchmark text.
MAX_BENCHMARK_BYTES = 128 << 20

_PASSAGES_TYPE = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_FINDINGS_SCHEMA = f"n_words long, item_ids array<string>, passages {_PASSAGES_TYPE}"
# State transitions are searched linearly, so keep the alphabet small: 64 characters starting at "0".
_SYMBOL_BITS = 6
# With so few symbols, very short items would match almost anywhere. Reserve the next 16 characters for their words.
_SHORT_ITEM_WORDS = 2
_SHORT_SYMBOL_BITS = 4
_SHORT_FILTER_BITS = 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Scan each full ``text`` for the ``fields``, such as question and answer, of each ``item_id`` in ``benchmark``.

    A field shorter than ``window`` words counts as one window. Fields that are null or have no words are ignored.
    Adds these columns, replacing any input columns of the same name:

    - ``n_words``: the number of words in the text.
    - ``n_hit``: the number of words covered by any matching window.
    - ``item_ids``: the ids of the matching items, as sorted strings. Items with a null id match but are not listed.
    - ``passages``: the spans of matched words, with ``start`` and exclusive ``end`` as code point offsets into the
      original text.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    Null or empty texts have no words and are never flagged, and an empty benchmark flags nothing. Duplicate rows get
    identical results, duplicate items count once, and empty input gives empty output. Each text is scanned by a single
    task, which needs about ten times the text's size in memory.

    The whole benchmark is compiled into one automaton, so the texts are read once and never shuffled. Every task holds
    the automaton, so a benchmark larger than ``max_benchmark_bytes`` raises ``ValueError`` before it is collected.
    """
    scanner = _ContaminationScanner(
        _collect_benchmark_items(benchmark, fields, max_benchmark_bytes), window
    )
    scanned_df = with_computed_columns(docs, _FINDINGS_SCHEMA, scanner, whole_text())
    n_hit = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    return scanned_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags with these ``options`` and return the rest unchanged."""
    scanned_df = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **options
    )
    return scanned_df.where(~F.col("contaminated")).select("row.*")


def _collect_benchmark_items(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> pa.Table:
    """Collect the distinct benchmark items to the driver, after checking that they fit in ``max_bytes``."""
    text_col = F.explode(F.array(*map(whole_text, fields))).alias("text")
    items_df = benchmark.select(F.col("item_id").cast("string"), text_col).distinct()
    if (
        size := items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) > max_bytes:
        raise ValueError(
            f"The benchmark has {size} bytes; raise max_benchmark_bytes if tasks have ten times that"
        )
    return items_df.toArrow()


def _tokenize_and_hash(batch: TextBatch) -> tuple[ByteSpans, np.ndarray]:
    """Return the word spans and their case-insensitive hashes."""
    words = batch.words(ALPHANUMERIC)
    return words, batch.hashes(words, fold_case=True)


def _hash_short_item_words(texts: pa.Array) -> np.ndarray:
    words, hashes = _tokenize_and_hash(TextBatch(texts))
    return hashes[np.repeat(words.per_text <= _SHORT_ITEM_WORDS, words.per_text)]


def _hash_word_ranges(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Combine the word hashes in each range into a single digest."""
    digests = lengths.astype(np.uint64)
    for offset in range(lengths.max(initial=0)):
        digests = np.where(
            offset < lengths,
            combine(digests, hashes.take(starts + offset, mode="clip")),
            digests,
        )
    return digests


class _ContaminationScanner:
    """Scans batches of text for benchmark items.

    Serialised to tasks as anchors and digests. The much larger automaton is built lazily in each task.
    """

    def __init__(self, items: pa.Table, window: int):
        self._window = window
        self._anchor_words = (window + 1) // 2
        self._item_ids = items["item_id"].combine_chunks()
        anchors: set[str] = set()
        digests = [np.empty(0, np.uint64)]
        window_counts = [np.empty(0, np.int64)]
        chunks = [
            chunk["text"]
            for batch in items.select(["text"]).to_batches()
            for chunk in iter_chunks(batch)
        ]
        self._short_words = np.unique(
            np.concatenate(
                [np.empty(0, np.uint64), *map(_hash_short_item_words, chunks)]
            )
        )
        for texts in chunks:
            words, hashes = _tokenize_and_hash(TextBatch(texts))
            symbols = self._symbols(hashes)
            for start, end in pairwise(words.offsets.tolist()):
                anchors.update(self._anchors_of(symbols[start:end]))
            lengths = np.clip(words.per_text, 1, window)
            window_counts.append(words.per_text - lengths + 1)
            row_ids, positions = expand_counts(window_counts[-1])
            digests.append(
                _hash_word_ranges(
                    hashes, words.offsets[row_ids] + positions, lengths[row_ids]
                )
            )
        self._anchors = " ".join(sorted(anchors))
        window_digests = np.concatenate(digests)
        order = np.argsort(window_digests)
        self._windows = window_digests[order]
        self._item_of_window = offsets_to_row_ids(
            counts_to_offsets(np.concatenate(window_counts))
        ).astype(np.int32)[order]

    def _symbols(self, hashes: np.ndarray) -> str:
        """Encode each word as one character, using the leading bits of its hash."""
        symbols = (hashes >> 64 - _SYMBOL_BITS).astype(np.uint8)
        if len(self._short_words):
            is_short = np.zeros(1 << _SHORT_FILTER_BITS, bool)
            is_short[hash_to_buckets(self._short_words, _SHORT_FILTER_BITS)] = True
            reserved_symbols = (symbols >> _SYMBOL_BITS - _SHORT_SYMBOL_BITS) + (
                1 << _SYMBOL_BITS
            )
            symbols = np.where(
                is_short[hash_to_buckets(hashes, _SHORT_FILTER_BITS)],
                reserved_symbols,
                symbols,
            )
        return (symbols + ord("0")).tobytes().decode()

    def _anchors_of(self, item: str) -> list[str]:
        """Split an encoded item into consecutive anchors. An item shorter than a window is a single anchor."""
        if len(item) < self._window:
            return [item]
        return [
            item[start:end]
            for start, end in pairwise(range(0, len(item) + 1, self._anchor_words))
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for anchor in self._anchors.split():
            automaton.add_word(anchor)
        automaton.make_automaton()
        return automaton

    def _candidates(self, symbols: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and length of each match (possibly a short item) and each window around an anchor."""
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(symbols) if self._anchors else ()),
            np.int64,
        )
        lengths = matches[1::2]
        starts = matches[::2] + 1 - lengths
        anchor_offsets = np.arange(self._window - self._anchor_words + 1)
        window_starts = np.unique(
            np.maximum(starts[lengths == self._anchor_words, None] - anchor_offsets, 0)
        )
        return np.append(starts, window_starts), np.append(
            lengths, np.full(len(window_starts), self._window)
        )

    def _items_with(self, digests: np.ndarray) -> list[str]:
        digests = np.unique(digests)
        starts, ends = (
            np.searchsorted(self._windows, digests, side) for side in ("left", "right")
        )
        item_idx = np.unique(self._item_of_window[concat_ranges(starts, ends - starts)])
        return sorted(set(self._item_ids.take(item_idx).to_pylist()) - {None})

    def __call__(self, texts: pa.Array) -> Columns:
        batch = TextBatch(texts)
        words, hashes = _tokenize_and_hash(batch)
        starts, lengths = self._candidates(self._symbols(hashes))
        ends, digests = starts + lengths, _hash_word_ranges(hashes, starts, lengths)
        row_ids = np.searchsorted(words.offsets, starts, "right") - 1
        is_match = (ends <= words.offsets[row_ids + 1]) & (
            find(self._windows, digests) >= 0
        )
        row_ids, starts, ends, digests = (
            values[is_match] for values in (row_ids, starts, ends, digests)
        )

        item_ids = {
            row_id: self._items_with(digests[row_ids == row_id])
            for row_id in np.unique(row_ids).tolist()
        }
        return {
            "n_words": words.per_text,
            "item_ids": [item_ids.get(row_idx, []) for row_idx in range(len(batch))],
            "passages": _merge_passages(batch, words, starts, ends),
        }


def _merge_passages(
    batch: TextBatch, words: ByteSpans, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping word ranges in the batch and map them back to offsets in the original texts."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_passage_start = starts >= np.concatenate([[0], ends])[:-1]
    starts = starts[is_passage_start]
    ends = ends[np.roll(is_passage_start, -1)]
    offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
    passages = {
        "first_word": starts - text_starts,
        "end_word": ends - text_starts,
        "start": batch.characters_before(words.starts[starts]),
        "end": batch.characters_before(words.ends[ends - 1]),
    }
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(passages).to_struct_array()
    )
