"""Deduplication and duplicate detection.

Uses aggregations rather than windows, so any number of duplicates is combined map-side before the shuffle.
Rows are compared on their raw values: nulls are equal, NaN equals null, and null differs from ``''``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.logic import column, quoted
from deedbook.functions.numbers import plain_number
from deedbook.operators.columns import FLOATS, columns_of_type
from deedbook.operators.joins import lookup

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key. Null keys are grouped together."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*map(quoted, order))).alias(
        "_last"
    )
    select_exprs = [
        quoted(name) if name in keys else f"_last.{quoted(name)}" for name in df.columns
    ]
    return df.groupBy(*map(quoted, keys)).agg(last_row).selectExpr(*select_exprs)


def drop_exact_duplicates(
    df: DataFrame, order: str = "row_no", count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the first row. ``count_as`` adds an occurrence count."""
    normalized, compare_cols = _with_comparison_columns(df, ignore=[order])
    original_values = [
        F.min_by(column(name), order).alias(name)
        for name in df.columns
        if name not in (*compare_cols, order)
    ]
    grouped = normalized.groupBy(*map(quoted, compare_cols))
    deduplicated = grouped.agg(
        F.min(order).alias(order), F.count("*").alias("_n"), *original_values
    )
    return deduplicated.selectExpr(
        *map(quoted, df.columns), *([f"_n AS {quoted(count_as)}"] if count_as else [])
    )


def with_fingerprint(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Add a SHA-256 ``fingerprint`` of the columns not in ``ignore``. With no known collisions, it identifies the row."""
    normalized, compare_cols = _with_comparison_columns(df, ignore)
    fingerprint = F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*map(quoted, compare_cols)), _MICROSECOND_TIMESTAMP_OPTIONS
            ),
            256,
        )
    )
    return normalized.select(*map(quoted, df.columns), fingerprint.alias("fingerprint"))


def content_digest(names: Sequence[str]) -> Column:
    """Return an aggregate expression for an order-independent checksum of a multiset of rows.

    The checksum combines the row count with two sums of row hashes. Each value is hashed with a null indicator,
    because Spark's hash skips nulls and could not otherwise distinguish which column is null.
    """
    hash_inputs = [
        term for name in names for term in (column(name).isNull(), column(name))
    ]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20,0)"))
        for seed in range(2)
    )
    return F.concat_ws(":", F.count("*"), *hash_sums)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row whose key occurs more than once, with the number of ``occurrences``."""
    duplicate_keys = (
        df.groupBy(*map(quoted, keys))
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    return lookup(df, duplicate_keys, keys, "inner").selectExpr(
        "occurrences", *map(quoted, df.columns)
    )


def find_duplicate_rows(df: DataFrame, order: str = "row_no") -> DataFrame:
    """Return all duplicated rows, with the number of ``copies`` and the first one's position as ``first_<order>``."""
    normalized, compare_cols = _with_comparison_columns(df, ignore=[order])
    first_order_col = f"first_{order}"
    counts = normalized.groupBy(*map(quoted, compare_cols)).agg(
        F.count("*").alias("copies"), F.min(order).alias(first_order_col)
    )
    duplicates = lookup(normalized, counts.where("copies > 1"), compare_cols, "inner")
    return duplicates.selectExpr("copies", first_order_col, *map(quoted, df.columns))


def _with_comparison_columns(
    df: DataFrame, ignore: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with a normalized copy of each floating-point column, and the names of the columns to compare."""
    float_aliases = {
        name: f"_plain_{name}"
        for name in columns_of_type(df, FLOATS)
        if name not in ignore
    }
    compare_cols = [
        float_aliases.get(name, name) for name in df.columns if name not in ignore
    ]
    return (
        df.withColumns(
            {alias: plain_number(column(name)) for name, alias in float_aliases.items()}
        ),
        compare_cols,
    )
