"""SCD Type 2 history stored as a published table.

Current rows are bucketed by business key, and a load reads and rewrites only the buckets that contain its keys.
Expired rows are immutable, so each load writes the rows it expires to a closed partition that current-row queries skip.
Loads skip these partitions too: the metadata they need about expired rows is stored in the history's ledger.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import Entity
from deedbook.operators.columns import union_by_name
from deedbook.operators.constraints import Constraints, all_not_null
from deedbook.operators.key_filter import split_by_keys
from deedbook.operators.merge import ChangeSet
from deedbook.operators.versions import NOT_NULL_COLUMNS, current_rows
from deedbook.sources.buckets import (
    CLOSED,
    BucketedTable,
    BucketSelection,
    get_closed_partitions,
    is_bucketed,
)
from deedbook.sources.ledger import Ledger, Totals
from deedbook.sources.table import Pointer


@dataclass(frozen=True)
class StoredHistory:
    """The existing history that an incoming batch is compared against.

    Attributes:
        highest_id: The maximum surrogate id, or 0 if there are no rows.
        near: Takes a column of business keys and returns at least their current rows and latest versions. For
            non-current rows, only ``src_id`` and ``version_id`` are reliable.
        base: The snapshot pointer, if the rows are stored in a :class:`HistoryTable`.
    """

    row_count: int
    highest_id: int
    near: Callable[[DataFrame], DataFrame]
    base: Pointer | None = None

    @classmethod
    def of(cls, history_df: DataFrame, base: Pointer | None = None) -> "StoredHistory":
        """Build from a DataFrame, scanning its surrogate ids to compute the totals."""
        return cls(*astuple(Totals.of(history_df)), lambda _: history_df, base)

    def current_near(self, keys_df: DataFrame) -> DataFrame:
        return current_rows(self.near(keys_df))


def build_history_constraints(required_cols: Sequence[str] = ()) -> Constraints:
    """Build constraints for unique surrogate ids and non-null keys, validity columns and ``required_cols``."""
    return Constraints((*NOT_NULL_COLUMNS, *required_cols), unique="id")


class HistoryTable(BucketedTable):
    """An SCD Type 2 table that enforces :func:`build_history_constraints` on every write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entity: Entity,
        ledger: Ledger,
        bucket_bytes: int | None = None,
    ):
        constraints = build_history_constraints(entity.required)
        super().__init__(
            spark, path, "src_id", entity.history_schema, constraints, bucket_bytes
        )
        self.ledger = ledger

    def current(self, pointer: Pointer | None = None) -> DataFrame:
        return current_rows(
            self.read_touched(BucketSelection(pointer or self.pointer()))
        )

    def stored(self, base: Pointer | None = None) -> StoredHistory:
        """Return the stored history. Its files are not listed or read if it is bucketed and the ledger is up to date."""
        base = base or self.pointer()
        if not is_bucketed(base):
            return StoredHistory.of(self.read(base), base)
        totals, dormant_keys_df = self.ledger.read(self, base)

        def read_for_keys(keys_df: DataFrame) -> DataFrame:
            current_df = self.read_touched(self.touched_by(base, keys_df))
            return union_by_name(
                [current_df, dormant_keys_df.withColumn("is_current", F.lit(False))]
            )

        return StoredHistory(*astuple(totals), read_for_keys, base)

    def as_view(self) -> DataFrame:
        """Return all rows with a plan that lets a filter on ``is_current`` prune the closed partitions."""
        base = self.pointer()
        expired_df = self.read(
            replace(base, folders=get_closed_partitions(base))
        ).withColumn("is_current", F.lit(False))
        return self.read_touched(BucketSelection(base)).union(expired_df)

    def revise(
        self,
        history: StoredHistory,
        changes: ChangeSet,
        progress: Mapping[str, Any] | None = None,
    ) -> int:
        """Apply a change set computed against ``history`` and return the table's new row count.

        Whenever the count crosses a power of two, the table is rebucketed so many small loads cannot bloat the buckets.
        Otherwise, only rows with changed keys are shuffled, and the remaining rows in their buckets are copied.
        """
        base = history.base
        max_id = history.highest_id
        insert_count = changes.inserted_rows
        if not insert_count:
            schema = changes.apply_to(self.read(Pointer(base.schema))).schema
            self.publish(base, replace(base.advanced(progress), schema=schema))
            return history.row_count

        new_totals = Totals(history.row_count + insert_count, max_id + insert_count)
        needs_rebucketing = (
            new_totals.row_count.bit_length() > history.row_count.bit_length()
        )
        keys_df = changes.closings.select("src_id")
        selection = (
            BucketSelection(replace(base, buckets={}))
            if needs_rebucketing
            else self.touched_by(base, keys_df)
        )
        id_offset = F.when(
            F.col("id") > max_id, F.col("id").cast("decimal(20,0)") - max_id
        )
        null_violations = F.count_if(~all_not_null(base.constraints.not_null))
        metrics = {
            "gaps": null_violations,
            "new": F.count(id_offset),
            "steps": F.sum(id_offset),
            "highest": F.max("id"),
        }
        candidate_df, unchanged_df = split_by_keys(
            self.read_touched(selection), "src_id", keys_df, insert_count
        )
        pointer, write_result = self._draft_buckets(
            selection, changes.apply_to(candidate_df), progress, unchanged_df, **metrics
        )
        # Existing rows are already validated, so only check the written rows for nulls and consecutive new ids.
        expected_metrics = {
            "gaps": 0,
            "new": insert_count,
            "steps": insert_count * (insert_count + 1) // 2,
            "highest": new_totals.highest_id,
        }
        is_valid = (
            base.constraints
            and expected_metrics.items() <= write_result.metrics.items()
        )
        self.publish(base, pointer if is_valid else self.checked(pointer))
        if is_valid:
            self.ledger.carry_forward(base, pointer, new_totals)
        return new_totals.row_count

    def rewrite_all(
        self, base: Pointer, df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> int:
        """Overwrite all of ``base``, including expired rows, and replace its progress if given. Return the row count."""
        empty_base = replace(
            base, folders={}, progress=base.progress if progress is None else progress
        )
        pointer, write_result = self._draft_buckets(
            BucketSelection(empty_base), df, None
        )
        self.publish(base, self.checked(pointer))
        return write_result.rows

    def _partition_of(self, bucket_id: Column) -> Column:
        return F.when(F.col("is_current"), super()._partition_of(bucket_id)).otherwise(
            f"{CLOSED}{uuid.uuid4().hex}"
        )
