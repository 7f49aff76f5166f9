"""Pipeline stages shared by every kind of load.

    extract -> deduplicate, clean and correct -> quarantine invalid rows -> compute delta

These stages write only staging tables, rejected rows and model responses. They never modify a history table.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import Entity
from deedbook.functions.dates import moment
from deedbook.jobs.corrections import fill_cache
from deedbook.models import Model
from deedbook.operators.changes import compute_delta
from deedbook.operators.cleaning import clean_rows, normalize_distinct_values
from deedbook.operators.constraints import (
    broken_constraints,
    all_not_null,
    require_columns,
)
from deedbook.operators.correction import apply_corrections
from deedbook.operators.merge import ChangeSet, open_versions
from deedbook.operators.spread import is_tiny, repartition_if_small, coalesce_if_tiny
from deedbook.sources.formats import PARQUET
from deedbook.sources.history_table import StoredHistory
from deedbook.sources.scratch import materialize, temporary_dir
from deedbook.threads import run_concurrently
from deedbook.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """Materialized rows, raw or cleaned, that are loaded together.

    Attributes:
        as_of: Effective timestamp of the versions created from these rows.
        name: Unique batch identifier, so that a reload overwrites its rejected rows instead of duplicating them.
        row_count: Number of rows, if known.
    """

    rows: DataFrame
    as_of: datetime
    name: str
    row_count: int | None = None


@dataclass(frozen=True)
class Cleaned:
    """The cleaned batch, with row counts before and after removing exact duplicates."""

    batch: Batch
    landed: int
    distinct: int


def extract(warehouse: Warehouse, entity: Entity, landing_df: DataFrame) -> DataFrame:
    """Snapshot the landing table so that all downstream stages read the same rows."""
    return (
        warehouse.stage(entity, "extracted")
        .replace(repartition_if_small(select_declared_columns(landing_df, entity)))
        .read()
    )


def clean(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, model: Model | None = None
) -> Cleaned:
    """Overwrite the cleaned staging table. Its rows form a single batch, effective as of the latest delivery."""
    staged = warehouse.stage(entity, "cleaned").replace(
        clean_and_correct(warehouse, entity, raw_df, model),
        landed=F.expr("coalesce(sum(copies), 0)"),
        latest=F.expr("string(max(loaded_at))"),
    )
    log.info(
        "Cleaned %s: %d rows, %d without repeats",
        entity.name,
        staged.metrics["landed"],
        staged.rows,
    )
    as_of = (
        datetime.fromisoformat(staged.metrics["latest"])
        if staged.rows
        else datetime.min
    )
    batch = Batch(
        staged.read().drop("copies"), as_of, f"until-{as_of.isoformat()}", staged.rows
    )
    return Cleaned(batch, staged.metrics["landed"], staged.rows)


def clean_and_correct(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, model: Model | None
) -> DataFrame:
    """Return the rows for :func:`clean` without writing them. Corrections for new notes are cached eagerly."""
    if entity.free_text not in raw_df.columns:
        return clean_rows(raw_df, entity)
    if model is None:
        raise ValueError(f"A model is needed to correct {entity.free_text}")

    def cache_note_corrections() -> DataFrame | None:
        notes = normalize_distinct_values(raw_df, entity.free_text)
        materialized_notes = None if is_tiny(raw_df) else materialize(notes)
        fill_cache(
            warehouse.cache,
            notes if materialized_notes is None else materialized_notes,
            entity.free_text,
            model,
        )
        return materialized_notes

    cleaned_df, notes = run_concurrently(
        warehouse.spark, lambda: clean_rows(raw_df, entity), cache_note_corrections
    )
    return apply_corrections(
        cleaned_df, entity.free_text, warehouse.cache.read(), notes
    )


@contextmanager
def deliveries_of(spark: SparkSession, rows: DataFrame) -> Iterator[list[Batch]]:
    """Split rows into one batch per ``loaded_at``, oldest first. The batches are valid only inside the ``with`` block.

    The rows are written once, partitioned by delivery, so processing each batch does not rescan the input.
    """
    labeled_df = rows.withColumn(
        "_delivery", F.translate(F.col("loaded_at").cast("string"), " -:", "T")
    )
    with temporary_dir(spark, "deliveries") as temp_dir:
        partitions = PARQUET.write(
            labeled_df, f"{temp_dir}/rows", "_delivery"
        ).partitions()
        batches = [
            Batch(
                coalesce_if_tiny(PARQUET.read(spark, [folder], rows.schema)),
                datetime.fromisoformat(label),
                label,
            )
            for label, folder in partitions.items()
        ]
        yield sorted(batches, key=lambda batch: batch.as_of)


def detect_changes(
    warehouse: Warehouse, entity: Entity, batch: Batch, history: StoredHistory
) -> tuple[ChangeSet, int]:
    """Stage a cleaned batch's changes and quarantine invalid rows. Returns the change set and rejected row count."""
    change_set, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: stage_delta(warehouse, entity, batch, history),
        lambda: quarantine_rejects(warehouse, entity, batch),
    )
    return change_set, rejected_count


def stage_delta(
    warehouse: Warehouse, entity: Entity, batch: Batch, history: StoredHistory
) -> ChangeSet:
    """Overwrite the delta staging table with a cleaned batch's valid new or changed rows. Returns their change set."""
    valid_df = filter_loadable_rows(batch.rows, entity).drop("loaded_at")
    pruned_history_df = history.near(valid_df.select("id"))
    delta_df = compute_delta(valid_df, pruned_history_df, batch_rows=batch.row_count)
    write_delta = warehouse.stage(entity, "delta").replace
    return open_versions(
        delta_df,
        pruned_history_df,
        batch.as_of,
        store=write_delta,
        highest_id=history.highest_id,
    )


def quarantine_rejects(warehouse: Warehouse, entity: Entity, batch: Batch) -> int:
    """Quarantine a cleaned batch's invalid rows with their ``broken_constraints``. Returns the rejected row count."""
    tagged_df = batch.rows.withColumns(
        {"broken_constraints": row_violations(entity), "as_of": moment(batch.as_of)}
    )
    return (
        warehouse.rejected(entity)
        .append(tagged_df.where(~_is_loadable(entity)), batch.name)
        .rows
    )


def select_declared_columns(landing_df: DataFrame, entity: Entity) -> DataFrame:
    """Drop columns that are not in the landing schema. Only optional attributes may be missing from the input."""
    require_columns(landing_df, ["row_no", "loaded_at", "id", *entity.required])
    return landing_df.drop(
        *(
            name
            for name in landing_df.columns
            if name not in entity.landing_schema.names
        )
    )


def filter_loadable_rows(cleaned_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the cleaned rows whose key and required columns are all non-null."""
    return cleaned_df.where(_is_loadable(entity))


def row_violations(entity: Entity) -> Column:
    """Return a cleaned row's constraint violations, or null if the row is valid."""
    return broken_constraints(["id", *entity.required])


def _is_loadable(entity: Entity) -> Column:
    return all_not_null(["id", *entity.required])
