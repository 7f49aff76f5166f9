"""Reconcile a landing table with its history table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.dates import parse_timestamp, seconds_between
from deedbook.operators.columns import map_as_text, union_by_name
from deedbook.operators.ordered import Ordered, max_before
from deedbook.operators.versions import START, current_rows


def reconcile_keys(landing: DataFrame, history: DataFrame) -> DataFrame:
    """Return keys that are mismatched between source and warehouse, with a ``finding`` and row counts for each side.

    ``source_only`` keys were never loaded, ``expired_only`` keys landed but have no current row, and
    ``warehouse_only`` keys are still current but no longer present in the source.
    """
    landing_keys = landing.selectExpr("id AS src_id", "true AS landed").dropna()
    counts = (
        union_by_name([landing_keys, history.select("src_id", "is_current")])
        .groupBy("src_id")
        .agg(
            F.count("landed").alias("landed_rows"),
            F.count("is_current").alias("history_rows"),
            F.bool_or("is_current").alias("is_current"),
        )
    )
    finding = (
        F.when(F.expr("history_rows = 0"), "source_only")
        .when(F.expr("landed_rows > 0 AND NOT is_current"), "expired_only")
        .when(F.expr("landed_rows = 0 AND is_current"), "warehouse_only")
    )
    return counts.select(
        "src_id", finding.alias("finding"), "landed_rows", "history_rows"
    ).dropna(subset=["finding"])


def find_late_rows(
    landing: DataFrame, history: DataFrame, updated_col: str = "updated_at"
) -> DataFrame:
    """Find late-arriving rows, whose ``updated_col`` predates that of an earlier landing or current row for the key.

    Loading one would overwrite newer data. Returns the parsed timestamp, ``newest_seen`` and ``seconds_behind``.
    """
    landing_rows = landing.where("id IS NOT NULL").selectExpr(
        "id", "true AS landed", "row_no", updated_col
    )
    history_rows = current_rows(history).selectExpr(
        "src_id AS id", "false AS landed", "id AS row_no", updated_col
    )
    timeline = map_as_text(landing_rows, parse_timestamp, [updated_col]).unionByName(
        history_rows
    )
    with_prior_max = (
        Ordered.of(timeline, ["id"], ["landed", "row_no"])
        .add(newest_seen=max_before(updated_col))
        .rows
    )
    lag_seconds = seconds_between(F.col(updated_col), F.col("newest_seen"))
    late = with_prior_max.where(
        F.col("landed") & (F.col(updated_col) < F.col("newest_seen"))
    )
    return late.select(
        "row_no",
        "id",
        updated_col,
        "newest_seen",
        lag_seconds.cast("bigint").alias("seconds_behind"),
    )


def trace_key(
    landing: DataFrame, history: DataFrame, key: int | Column, columns: Sequence[str]
) -> DataFrame:
    """Return all landing rows and history versions for one business key, tagged with their ``origin``."""
    history_rows = history.where(F.col("src_id") == key).selectExpr(
        "'history' AS origin",
        "id AS record_no",
        "src_id",
        f"{START} AS seen_at",
        "version_id",
        "is_current",
        *columns,
    )
    landing_rows = landing.where(F.col("id") == key).selectExpr(
        "'landing' AS origin",
        "row_no AS record_no",
        "id AS src_id",
        "loaded_at AS seen_at",
        *columns,
    )
    return union_by_name([history_rows, landing_rows])
