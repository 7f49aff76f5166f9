"""Merge batches into an SCD Type 2 history table.

Each batch must have a non-null business key ``id`` and a unique ordering column. Keys absent from a batch are left
unchanged: source deletes are not detected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.dates import moment
from deedbook.functions.logic import column, quoted
from deedbook.operators.changes import (
    exclude_unchanged,
    prefilter_history,
    compute_delta,
    aggregate_with_version_state,
)
from deedbook.operators.columns import fill_nulls, union_by_name
from deedbook.operators.constraints import require_columns
from deedbook.operators.joins import lookup
from deedbook.operators.keys import next_surrogate_id, number_rows
from deedbook.operators.ordered import Ordered, lead_struct, position, lag_struct
from deedbook.operators.spread import coalesce_if_tiny
from deedbook.operators.versions import (
    END,
    KEY_COLUMNS,
    START,
    VALIDITY_COLUMNS,
    get_attribute_columns,
    current_rows,
)
from deedbook.sources.formats import Written
from deedbook.sources.scratch import write_scratch


@dataclass(frozen=True)
class ChangeSet:
    """The inserts and expirations produced by one load, independent of the storage backend.

    Attributes:
        inserted: The rows to insert, with surrogate ids assigned.
        closings: The end timestamp (``closed_at``) for the current rows of each ``src_id`` with a new version.
        inserted_rows: The number of rows to insert.
        expired_rows: The number of existing rows to expire.
    """

    inserted: DataFrame
    closings: DataFrame
    inserted_rows: int
    expired_rows: int

    def apply_to(self, history: DataFrame) -> DataFrame:
        """Return ``history`` with the changes applied. The input may omit previously expired rows."""
        return self._with_inserted(lookup(history, self.closings, ["src_id"]))

    def changed_rows(self, history: DataFrame) -> DataFrame:
        """Return only the expired and inserted rows, for backends that can upsert by surrogate id."""
        return self._with_inserted(
            lookup(current_rows(history), self.closings, ["src_id"], "inner")
        )

    def _with_inserted(self, existing: DataFrame) -> DataFrame:
        should_expire = F.expr("is_current AND closed_at IS NOT NULL")
        expiry_updates = {
            END: F.when(should_expire, F.col("closed_at")).otherwise(F.col(END)),
            "is_current": F.col("is_current") & ~should_expire,
        }
        merged = union_by_name(
            [existing.withColumns(expiry_updates).drop("closed_at"), self.inserted]
        )
        return merged.selectExpr(
            *KEY_COLUMNS, *map(quoted, get_attribute_columns(merged)), *VALIDITY_COLUMNS
        )


def merge(
    history: DataFrame, batch: DataFrame, as_of: datetime, order_col: str = "row_no"
) -> ChangeSet:
    """Create a version effective ``as_of`` from each key's latest batch row, unless it matches a current row.

    Columns are matched by name. New batch columns are added to the history schema. Columns missing from the batch are
    ignored for change detection and are null in the inserted rows.
    """
    return open_versions(
        compute_delta(batch, history, order_col), history, as_of, order_col
    )


def open_versions(
    delta: DataFrame,
    history: DataFrame,
    as_of: datetime,
    order_col: str = "row_no",
    store: Callable[..., Written] = write_scratch,
    highest_id: int | None = None,
) -> ChangeSet:
    """Build a change set that makes each row from ``compute_delta`` the current version of its key.

    Surrogate ids are assigned in ``order_col`` order, starting after ``highest_id``, which is read from the history if
    omitted. The delta is written once, using ``store``.
    """
    written = store(delta, expired=F.expr("coalesce(sum(current_rows), 0)"))
    validity = {
        START: moment(as_of),
        END: F.lit(None).cast("timestamp_ntz"),
        "is_current": F.lit(True),
    }
    versions = (
        coalesce_if_tiny(written.read()).drop("current_rows").withColumns(validity)
    )
    closings = versions.select("src_id", F.col(START).alias("closed_at"))
    inserted = _assign_surrogate_ids(
        versions, written.rows, history, order_col, highest_id
    )
    return ChangeSet(inserted, closings, written.rows, written.metrics["expired"])


def replay(
    history: DataFrame,
    batch: DataFrame,
    order_col: str = "row_no",
    time_col: str = "loaded_at",
    highest_id: int | None = None,
) -> ChangeSet:
    """Replay the batch as a change log, creating a version for every state change, effective at its ``time_col``.

    For a new key, states A, A, B, A produce three versions. The batch is scanned twice, so it should be materialized.
    """
    require_columns(batch, ["id", order_col, time_col])
    tracked_cols = [
        name for name in batch.columns if name not in ("id", order_col, time_col)
    ]
    # Compare rows with the history until a key's first change, then compare each row with the previous one.
    changed = exclude_unchanged(batch, history, tracked_cols).select(
        F.col("id").alias("src_id"), order_col, time_col
    )
    aggs = [
        F.min(order_col).alias("_first"),
        F.min_by(time_col, order_col).alias("closed_at"),
    ]
    changed_keys = write_scratch(
        aggregate_with_version_state(
            changed, prefilter_history(batch, history), *aggs
        ).where("_first IS NOT NULL"),
        expired=F.expr("coalesce(sum(current_rows), 0)"),
    )
    first_changes = changed_keys.read().selectExpr(
        "src_id", "_first", "version_id - 1 AS _stored_versions"
    )
    log = lookup(
        fill_nulls(batch).withColumnRenamed("id", "src_id"),
        first_changes,
        ["src_id"],
        "inner",
    )
    versions = versions_from_log(
        log.where(F.col(order_col) >= F.col("_first")),
        "src_id",
        tracked_cols,
        order_col,
        time_col,
    )
    renumbered = versions.withColumn(
        "version_id", F.expr("version_id + _stored_versions")
    )
    written = write_scratch(renumbered.drop("_first", "_stored_versions"))
    inserted = _assign_surrogate_ids(
        written.read(), written.rows, history, order_col, highest_id
    )
    closings = changed_keys.read().select("src_id", "closed_at")
    return ChangeSet(inserted, closings, written.rows, changed_keys.metrics["expired"])


def versions_from_log(
    log: DataFrame,
    key_col: str,
    tracked_cols: Sequence[str],
    order_col: str,
    time_col: str,
) -> DataFrame:
    """Return one version per change in ``tracked_cols``, numbered from 1 per key and effective from ``time_col``."""
    change_rows = find_change_rows(
        Ordered.of(log, [key_col], [order_col]), tracked_cols
    )
    versions = change_rows.add(version_id=position(), _next=lead_struct(time_col)).rows
    validity = {
        START: F.col(time_col),
        END: F.col("_next")[time_col],
        "is_current": F.col("_next").isNull(),
    }
    return versions.withColumns(validity).drop(time_col, "_before", "_next")


def find_change_rows(ordered: Ordered, tracked_cols: Sequence[str]) -> Ordered:
    """Keep each group's first row and every row whose ``tracked_cols`` differ from the previous row (``_before``)."""
    state = F.struct(*map(column, tracked_cols))
    return ordered.add(_before=lag_struct(*tracked_cols)).where(
        ~state.eqNullSafe(F.col("_before"))
    )


def _assign_surrogate_ids(
    versions: DataFrame,
    row_count: int,
    history: DataFrame,
    order_col: str,
    highest_id: int | None,
) -> DataFrame:
    offset = (
        next_surrogate_id(history).scalar() - 1 if highest_id is None else highest_id
    )
    return (
        number_rows(versions, [order_col], "id", row_count)
        .withColumn("id", F.col("id") + offset)
        .drop(order_col)
    )
