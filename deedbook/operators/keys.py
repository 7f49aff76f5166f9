"""Gapless row numbering, surrogate keys and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.logic import column
from deedbook.operators.constraints import require_columns
from deedbook.operators.dedupe import keep_last
from deedbook.operators.ordered import Ordered, position
from deedbook.sources.scratch import write_scratch


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a gapless, 1-based row number by ``order``. See :meth:`Ordered.of` for the arguments."""
    return Ordered.of(df, [], order, row_count).add(**{name: position()}).rows


def number_derived_rows(
    df: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Materialize a DataFrame that is too expensive to recompute, then apply :func:`number_rows`."""
    scratch = write_scratch(df)
    return number_rows(scratch.read(), order, name, scratch.rows)


def rekey_dense(df: DataFrame, order: Sequence[str], key: str = "id") -> DataFrame:
    """Replace the key with consecutive ids starting at 1, preserving the original as ``src_id``."""
    numbered = number_rows(df, order, "_position")
    return numbered.withColumns({key: F.col("_position"), "src_id": F.col(key)}).drop(
        "_position"
    )


def next_surrogate_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Return a single row with ``next_id``: the maximum id plus one, or 1 for an empty table."""
    return df.agg(
        (F.coalesce(F.max(key), F.lit(0)) + 1).cast("bigint").alias("next_id")
    )


def find_unused_ids(used_ids: DataFrame, count: int, start: int = 1) -> DataFrame:
    """Return the ``count`` smallest ``id`` values from ``start`` that are not in ``used_ids``, with their ``position``."""
    excluded_ids = used_ids.select(F.col("id").try_cast("bigint")).where(
        F.col("id") >= start
    )
    # This range has enough unused ids even if every used id falls inside it.
    candidates = used_ids.sparkSession.range(
        start, start + count + excluded_ids.count()
    )
    unused_ids = candidates.join(excluded_ids, "id", "left_anti")
    return number_derived_rows(unused_ids, ["id"], "position").where(
        F.col("position") <= count
    )


def allocate_ids(
    df: DataFrame, order: Sequence[str], used_ids: DataFrame, start: int = 1
) -> DataFrame:
    """Assign the smallest unused ids from ``start`` to the rows in ``order``. Adds ``position`` and ``id`` columns."""
    scratch = write_scratch(df)
    numbered = number_rows(scratch.read(), order, "position", scratch.rows)
    return numbered.join(find_unused_ids(used_ids, scratch.rows, start), "position")


def upsert(
    target: DataFrame, updates: DataFrame, key: str, order: str | None = None
) -> DataFrame:
    """Upsert ``updates`` into ``target``. For existing keys, only the columns in ``updates`` are overwritten.

    Nulls in ``updates`` also overwrite existing values. If a key can have multiple updates, ``order`` names the column
    used to select the latest. Adds an ``action`` column set to ``inserted``, ``updated`` or ``kept``.
    """
    require_columns(updates, [key])
    latest = keep_last(updates, [key], [order]).drop(order) if order else updates
    require_columns(target, latest.columns)
    source = latest.select(key, F.struct(*map(column, latest.columns)).alias("_update"))
    update = F.col("_update")
    merged_cols = {
        name: F.when(update.isNull(), column(name)).otherwise(update[name])
        for name in latest.columns
    }
    action = (
        F.when(update.isNull(), "kept")
        .when(F.col("_stored"), "updated")
        .otherwise("inserted")
    )
    joined = target.withColumn("_stored", F.lit(True)).join(source, key, "full")
    return (
        joined.withColumns(merged_cols)
        .withColumn("action", action)
        .drop("_stored", "_update")
    )
