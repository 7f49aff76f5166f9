"""Tables hash-partitioned by key, so that an update reads and rewrites only the affected buckets."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedbook.functions.logic import column
from deedbook.operators.columns import union_by_name
from deedbook.operators.constraints import Constraints
from deedbook.operators.spread import UNKNOWN_BYTES, estimate_input_bytes
from deedbook.sources.formats import Written
from deedbook.sources.table import Pointer, Table

BUCKET_BYTES, MAX_BUCKETS = 128 << 20, 16_384
BUCKET, CLOSED = "bucket-", "closed-"
# Rows added to a bucket are written to a separate file. Above this many files, the bucket is compacted.
MAX_FILES_PER_BUCKET = 48
# At roughly 64 bytes per row, this gives about 64 key ranges per bucket, which keeps bucket sizes balanced.
_BYTES_PER_KEY_OF_RUN = 4_096


@dataclass(frozen=True)
class Buckets:
    """A bucket layout that hashes ranges of ``run`` consecutive integer keys into ``count`` buckets.

    New and recently updated records have adjacent keys. Hashed individually, a daily load would touch every bucket.
    """

    count: int = 1
    run: int = 1

    @classmethod
    def for_size(cls, size_bytes: int, bucket_bytes: int) -> "Buckets":
        num_buckets = (
            min(math.ceil(size_bytes / bucket_bytes), MAX_BUCKETS)
            if 0 < size_bytes < UNKNOWN_BYTES
            else 1
        )
        return cls(num_buckets, 1 + size_bytes // num_buckets // _BYTES_PER_KEY_OF_RUN)

    def of(self, key: Column) -> Column:
        range_id = F.call_function("div", key.cast("bigint"), F.lit(self.run))
        return (
            F.pmod(F.xxhash64(range_id), F.lit(self.count))
            if self.count > 1
            else F.lit(0)
        )


@dataclass(frozen=True)
class BucketSelection:
    """The buckets of ``base`` selected by ``numbers``. Defaults to all buckets."""

    base: Pointer
    numbers: frozenset[int] | None = None

    @property
    def spared(self) -> dict[str, str]:
        """The directories of the unselected buckets, keyed by partition name."""
        bucket_dirs = {
            name: folder
            for name, folder in self.base.folders.items()
            if name.startswith(BUCKET)
        }
        selected = (
            bucket_dirs
            if self.numbers is None
            else {f"{BUCKET}{bucket_id}" for bucket_id in self.numbers}
        )
        return {
            name: folder for name, folder in bucket_dirs.items() if name not in selected
        }


class BucketedTable(Table):
    """A table with one partition per bucket of an integer ``key``.

    A bucket is a directory, not a task: Spark splits skewed buckets on both write and read. Whenever all buckets are
    shuffled, the bucket count is recomputed to target ``bucket_bytes`` each. A small table is a single snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: StructType | None = None,
        constraints: Constraints = Constraints(),
        bucket_bytes: int | None = None,
    ):
        super().__init__(spark, path, schema, constraints=constraints)
        self.key = key
        self.bucket_bytes = bucket_bytes or BUCKET_BYTES

    def has_several_buckets(self, base: Pointer) -> bool:
        return Buckets(**base.buckets).count > 1 and is_bucketed(base)

    def touched_by(self, base: Pointer, keys_df: DataFrame) -> BucketSelection:
        """Select the buckets for a single column of keys. Collects only bucket ids and does not scan the table."""
        if not self.has_several_buckets(base):
            return BucketSelection(base)
        bucket_ids = (
            keys_df.select(Buckets(**base.buckets).of(column(*keys_df.columns)))
            .distinct()
            .collect()
        )
        selection = BucketSelection(
            base, frozenset(bucket_id for (bucket_id,) in bucket_ids)
        )
        return selection if selection.spared else BucketSelection(base)

    def read_touched(self, selection: BucketSelection) -> DataFrame:
        return self.read(
            selection.base.without(
                selection.spared | get_closed_partitions(selection.base)
            )
        )

    def rewrite(
        self,
        selection: BucketSelection,
        rows: DataFrame,
        progress: Mapping[str, Any] | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the selected buckets with ``rows``, which must all belong to them, plus their ``kept`` rows.

        The ``kept`` rows are already bucketed, so they skip the shuffle unless the buckets are oversized or fragmented.
        """
        pointer, _ = self._draft_buckets(selection, rows, progress, kept)
        self.publish(selection.base, self.checked(pointer))

    def _partition_of(self, bucket_id: Column) -> Column:
        return F.concat(F.lit(BUCKET), bucket_id)

    def _are_in_shape(self, selection: BucketSelection) -> bool:
        """Return whether the selected buckets are within the size and file count limits."""
        if not self.has_several_buckets(selection.base):
            return False
        selected_df = self.read_touched(selection)
        num_buckets = (
            Buckets(**selection.base.buckets).count
            if selection.numbers is None
            else len(selection.numbers)
        )
        is_compact = len(selected_df.inputFiles()) <= num_buckets * MAX_FILES_PER_BUCKET
        return (
            is_compact
            and estimate_input_bytes(selected_df) <= 2 * num_buckets * self.bucket_bytes
        )

    def _draft_buckets(
        self,
        selection: BucketSelection,
        rows: DataFrame,
        progress: Mapping[str, Any] | None,
        kept: DataFrame | None = None,
        **metrics: Column,
    ) -> tuple[Pointer, Written]:
        base = selection.base
        unchanged_dirs = selection.spared
        can_copy_kept = kept is not None and self._are_in_shape(selection)
        size_bytes = estimate_input_bytes(rows)
        buckets = (
            Buckets(**base.buckets)
            if unchanged_dirs or can_copy_kept
            else Buckets.for_size(size_bytes, self.bucket_bytes)
        )
        partition_col = self._partition_of(buckets.of(column(self.key)))
        shuffle_df = (
            rows if kept is None or can_copy_kept else union_by_name([rows, kept])
        ).withColumn("_part", partition_col)
        shuffle_df = (
            shuffle_df.hint("rebalance", "_part") if buckets.count > 1 else shuffle_df
        )
        output_df = (
            union_by_name([shuffle_df, kept.withColumn("_part", partition_col)])
            if can_copy_kept
            else shuffle_df
        )
        write_result = self.draft(output_df, "_part", **metrics)
        new_dirs = write_result.partitions()
        if unexpected_buckets := sorted(new_dirs.keys() & unchanged_dirs.keys()):
            raise ValueError(
                f"Some rows belong in {unexpected_buckets[0]}, which was not among the touched buckets"
            )
        folders = unchanged_dirs | get_closed_partitions(base) | new_dirs
        return (
            replace(
                base.advanced(progress),
                schema=rows.schema,
                folders=folders,
                buckets=asdict(buckets),
            ),
            write_result,
        )


def is_bucketed(pointer: Pointer) -> bool:
    """Return whether the table is fully bucketed.

    Rows added by ``adopt``, ``append`` or ``replace`` are not bucketed until the next rewrite.
    """
    return bool(pointer.buckets) and all(
        name.startswith((BUCKET, CLOSED)) for name in pointer.folders
    )


def get_closed_partitions(pointer: Pointer) -> dict[str, str]:
    """Return the immutable partitions stored alongside the buckets."""
    return {
        name: folder
        for name, folder in pointer.folders.items()
        if name.startswith(CLOSED)
    }
