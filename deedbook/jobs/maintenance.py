"""Maintenance jobs for tables that are already loaded."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import Entity
from deedbook.operators.changes import aggregate_with_version_state
from deedbook.operators.correction import with_cached_answers
from deedbook.operators.history_analysis import compact, repair
from deedbook.operators.merge import open_versions
from deedbook.operators.versions import VALIDITY_COLUMNS, deduplicate_by_key
from deedbook.sources.filesystem import Location
from deedbook.sources.formats import from_rows
from deedbook.sources.scratch import materialize, write_scratch
from deedbook.warehouse import Warehouse


@dataclass(frozen=True)
class ReclaimReport:
    """The number of ``files`` deleted, their ``size`` in bytes, and the unused paths ``left`` by other runs."""

    files: int
    size: int
    left: list[str]


def reclaim_storage(spark: SparkSession, location: str) -> ReclaimReport:
    """Delete the overwritten staging data, superseded files and uncommitted writes that this run left in a warehouse.

    Call after the run's jobs have finished. No table references these files, so it is safe to interrupt at any point.
    Paths written by other runs may still be in use, so they are only reported and left to the storage retention policy.
    """
    return remove_own(spark, Warehouse(spark, location).unused_folders())


def remove_own(spark: SparkSession, unused_paths: Sequence[str]) -> ReclaimReport:
    """Delete the unused paths that were created by this run."""
    usage, skipped_paths = [], []
    for path in unused_paths:
        if (location := Location(spark, path)).is_own():
            usage.append(location.usage())
            location.remove_own()
        else:
            skipped_paths.append(path)
    return ReclaimReport(
        sum(files for files, _ in usage), sum(size for _, size in usage), skipped_paths
    )


def truncate_tables(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Truncate the named tables, preserving their schemas.

    Reports each table as ``emptied``, ``skipped`` (requested but missing) or ``kept`` (not requested), with its
    ``rows_deleted`` and ``rows_left``, followed by a ``total`` row.
    """
    existing = warehouse.table_names()
    report = [
        {"table_name": name, "status": "skipped", "rows_deleted": 0}
        for name in sorted({*names} - {*existing})
    ]
    for name in existing:
        table, row = warehouse.table(name), {
            "table_name": name,
            "status": "kept",
            "rows_deleted": 0,
        }
        if name in names:
            row |= {"status": "emptied", "rows_deleted": table.read().count()}
            table.truncate()
        report.append(row | {"rows_left": table.read().count()})
    total = {
        "table_name": "total",
        "status": "total",
        "rows_deleted": sum(row["rows_deleted"] for row in report),
    }
    schema = "table_name string, status string, rows_deleted bigint, rows_left bigint"
    return from_rows(warehouse.spark, [*report, total], schema)


def compact_history(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Merge adjacent versions with identical attributes. Returns the new history with each row's ``merged_rows``."""
    history = warehouse.history(entity)
    base = history.pointer()
    compacted_df = materialize(compact(history.read(base)))
    history.rewrite_all(base, compacted_df.drop("merged_rows"))
    return compacted_df


def repair_history(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Make each key's versions contiguous and non-overlapping. Returns the new history with a ``repaired`` flag.

    The affected rows are first backed up to the table ``<entity>_before_repair``. Nothing is written if the history
    is already valid.
    """
    history = warehouse.history(entity)
    base = history.pointer()
    staged = write_scratch(repair(history.read(base)), repaired=F.count_if("repaired"))
    repaired_df = staged.read()
    if staged.metrics["repaired"]:
        original_cols = {
            name: F.col("former")[name]
            for name in repaired_df.schema["former"].dataType.names
        }
        backup_df = (
            repaired_df.where("repaired")
            .withColumns(original_cols)
            .drop("former", "repaired")
        )
        warehouse.table(f"{entity.name}_before_repair").append(backup_df, base.state)
        history.rewrite_all(base, repaired_df.drop("former", "repaired"))
    return repaired_df.drop("former")


def reapply_corrections(warehouse: Warehouse, entity: Entity, as_of: datetime) -> int:
    """Insert a new version of each record whose free text the cache now corrects. Returns the inserted row count.

    Earlier versions keep their original text, and the model is never called.
    """
    history = warehouse.history(entity)
    col_name = entity.free_text
    snapshot = history.stored()
    history_df = history.read(snapshot.base)
    current_df = history.current(snapshot.base)
    joined_df = with_cached_answers(
        deduplicate_by_key(current_df, col_name),
        col_name,
        warehouse.cache.read(),
        "answer",
    )
    changed_df = joined_df.where(F.col("answer") != F.col(col_name))
    # Fetch the full set of attributes only for the few rows that change.
    updates_df = aggregate_with_version_state(
        changed_df, history_df, F.max("id").alias("id"), F.max("answer").alias(col_name)
    )
    delta_df = (
        current_df.drop("src_id", col_name, *VALIDITY_COLUMNS)
        .join(updates_df, "id")
        .drop("id")
    )
    numbered_df = delta_df.withColumn("row_no", F.col("src_id"))
    change_set = open_versions(
        numbered_df, history_df, as_of, highest_id=snapshot.highest_id
    )
    history.revise(snapshot, change_set)
    return change_set.inserted_rows
