"""Change detection between a batch of source rows and the current rows of a history table.

Values are compared directly, never by hash. Comparisons are null-safe: a null string equals ``''`` and NaN equals null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.logic import column, quoted
from deedbook.operators.columns import (
    add_missing_columns,
    cast_like,
    fill_nulls,
    union_by_name,
)
from deedbook.operators.constraints import require_columns
from deedbook.operators.joins import lookup
from deedbook.operators.key_filter import choose_key_filter
from deedbook.operators.versions import current_rows


def exclude_unchanged(
    batch: DataFrame, history: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows that match no current row of their key on ``tracked_cols``. Duplicates are kept.

    Rows are normalised as for comparison and storage: null strings become ``''`` and NaN becomes null. If the batch is
    small relative to the history, only the history rows for the batch's keys are shuffled.
    """
    current = (
        _select_current_values(prefilter_history(batch, history), batch, tracked_cols)
        .drop("id")
        .distinct()
    )
    return lookup(
        fill_nulls(batch),
        current,
        {"id": "src_id", **{name: name for name in tracked_cols}},
        "left_anti",
    )


def classify_changes(
    batch: DataFrame, history: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add ``change_type`` (new, changed or unchanged) and ``changed_columns`` to a batch with one row per ``id``.

    A row is unchanged if it equals any current row of its key. For a changed row, ``changed_columns`` is a
    comma-separated list of the columns that differ from the current row with the highest surrogate id.
    """
    incoming = fill_nulls(batch).select(
        "id", F.struct(*map(column, tracked_cols)).alias("_new")
    )
    changed_cols = [
        F.when(F.expr(f"NOT {quoted(name)} <=> _new.{quoted(name)}"), name)
        for name in tracked_cols
    ]
    diffs = (
        lookup(
            _select_current_values(
                prefilter_history(batch, history), batch, tracked_cols
            ),
            incoming,
            {"src_id": "id"},
            "inner",
        )
        .select("src_id", "id", F.concat_ws(",", *changed_cols).alias("_differing"))
        .groupBy("src_id")
        .agg(
            F.bool_or(F.col("_differing") == "").alias("_held"),
            F.max_by("_differing", "id").alias("_differing"),
        )
    )
    is_unchanged = F.col("_held")
    labels = {
        "change_type": F.when(is_unchanged.isNull(), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("changed"),
        "changed_columns": F.when(~is_unchanged, F.col("_differing")).otherwise(""),
    }
    labelled = batch.join(diffs, F.col("id") == F.col("src_id"), "left").withColumns(
        labels
    )
    return labelled.drop("src_id", "_held", "_differing")


def compute_delta(
    batch: DataFrame,
    history: DataFrame,
    order_col: str = "row_no",
    batch_rows: int | None = None,
) -> DataFrame:
    """Return the delta of a load: the latest batch row for each key, unless it matches a current history row.

    Every batch column except ``id`` and ``order_col`` is tracked. The result has ``src_id``, the tracked columns,
    ``order_col``, the key's next ``version_id`` and its ``current_rows`` count. ``batch_rows`` is an upper bound on the
    row count that avoids counting the batch.

    Two aggregations over unions replace a deduplication and two joins. Both aggregate map-side before the shuffle, so
    a hot key in either the batch or the history does not overload a task.
    """
    require_columns(batch, ["id", order_col])
    tracked_cols = [name for name in batch.columns if name not in ("id", order_col)]
    state_cols = list(map(column, tracked_cols))
    filtered_history = prefilter_history(batch, history, batch_rows)
    current = _select_current_values(filtered_history, batch, tracked_cols)
    incoming = fill_nulls(batch).withColumnRenamed("id", "src_id")
    candidates = (
        union_by_name([incoming, current])
        .groupBy("src_id", *state_cols)
        .agg(F.max(order_col).alias(order_col), F.count("id").alias("_held"))
        .where(F.col(order_col).isNotNull())
        .select(
            "src_id",
            order_col,
            F.when(F.col("_held") == 0, F.struct(*state_cols)).alias("_state"),
        )
    )
    latest_aggs = [
        F.max_by("_state", order_col).alias("_state"),
        F.max(order_col).alias(order_col),
    ]
    per_key = aggregate_with_version_state(
        candidates, filtered_history, *latest_aggs
    ).where("_state IS NOT NULL")
    return per_key.select("src_id", "_state.*", order_col, "version_id", "current_rows")


def aggregate_with_version_state(
    df: DataFrame, history: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by ``src_id``, adding the key's next ``version_id`` and its ``current_rows`` count.

    Keys that exist only in the history are included; their aggregates see only nulls in the columns of ``df``.
    """
    combined = union_by_name([df, history.select("src_id", "version_id", "is_current")])
    return combined.groupBy("src_id").agg(
        *aggregates,
        F.expr("coalesce(max(version_id), 0) + 1 AS version_id"),
        F.count_if("is_current").alias("current_rows"),
    )


def prefilter_history(
    batch: DataFrame, history: DataFrame, batch_rows: int | None = None
) -> DataFrame:
    """Filter out most history rows whose key is not in the batch, if that is worth the cost. Does not shuffle."""
    return choose_key_filter(batch.select("id"), history, "src_id", batch_rows).apply(
        history, "src_id"
    )


def _select_current_values(
    history: DataFrame, batch: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Select both keys and the tracked columns of current rows, cast to the batch's types. Missing columns are null."""
    quoted_names = list(map(quoted, tracked_cols))
    schema = batch.selectExpr(*quoted_names).schema
    current = add_missing_columns(current_rows(history), schema).selectExpr(
        "id", "src_id", *quoted_names
    )
    return fill_nulls(cast_like(current, schema))
