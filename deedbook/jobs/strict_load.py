"""Load or reject each delivery atomically, like a transaction in a database that enforces constraints."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deedbook.entities import Entity
from deedbook.jobs.progress import (
    LoadLog,
    Progress,
    is_in_deliveries,
    append_log_entries,
)
from deedbook.jobs.stages import (
    Batch,
    clean,
    select_declared_columns,
    deliveries_of,
    row_violations,
    stage_delta,
)
from deedbook.models import Model
from deedbook.operators.cleaning import parse_values
from deedbook.operators.columns import fill_nulls
from deedbook.operators.dedupe import drop_exact_duplicates
from deedbook.sources.formats import from_rows
from deedbook.threads import run_concurrently
from deedbook.warehouse import Warehouse

log = logging.getLogger(__name__)

_PROGRESS_KIND = "decided"
_DECISION_FIELDS = (
    *(
        "status string",
        "rows_landed bigint",
        "rows_inserted bigint",
        "rows_expired bigint",
    ),
    *("history_rows bigint", "broken_constraints string"),
)


def strict_load(
    warehouse: Warehouse, entity: Entity, model: Model | None = None
) -> DataFrame:
    """Load deliveries in chronological order and return all committed decisions that have not been rolled back.

    An entire delivery is rejected if any row has a null key, or if the latest row for any key lacks a required value.
    Later deliveries are still processed. Each decision is committed atomically with the history, so a restart resumes
    after the last completed delivery.

    A delivery that later gains rows or is corrected is revalidated in full and gets an additional report row. Its
    pending rows then take effect no earlier than the latest loaded delivery.
    """
    history = warehouse.history(entity)
    load_log = LoadLog.of(warehouse, entity, _PROGRESS_KIND, _DECISION_FIELDS)
    progress = Progress.of(history.pointer(), _PROGRESS_KIND)
    landing_df = select_declared_columns(warehouse.landing(entity).read(), entity)
    if changed := load_log.changed_deliveries(landing_df, progress):
        validation_df = validate_deliveries(
            landing_df.where(is_in_deliveries(changed)), entity
        )
        digests = dict(changed)
        validations = {row.loaded_at: row for row in validation_df.collect()}
        with deliveries_of(
            warehouse.spark, load_log.waiting_rows(landing_df, changed, progress)
        ) as batches:
            for batch in batches:
                _load_or_reject_delivery(
                    warehouse,
                    entity,
                    model,
                    load_log,
                    batch,
                    validations[batch.as_of],
                    digests[batch.as_of],
                )
    decisions_df = load_log.deliveries.read().where(
        Progress.of(history.pointer(), _PROGRESS_KIND).is_in_effect()
    )
    return decisions_df.drop("load_id", "as_of", "digest")


def validate_deliveries(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per ``loaded_at`` with its ``rows_landed`` count and ``broken_constraints`` (null if valid)."""
    parsed_df = fill_nulls(
        parse_values(drop_exact_duplicates(raw_df, count_as="copies"), entity)
    )
    per_key_df = parsed_df.groupBy("loaded_at", "id").agg(
        F.sum("copies").alias("copies"),
        F.max_by(row_violations(entity), "row_no").alias("problems"),
    )
    violations = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(F.split("problems", ", "))))
    )
    return per_key_df.groupBy("loaded_at").agg(
        F.sum("copies").alias("rows_landed"),
        F.when(F.size(violations) > 0, F.array_join(violations, ", ")).alias(
            "broken_constraints"
        ),
    )


def _load_or_reject_delivery(
    warehouse: Warehouse,
    entity: Entity,
    model: Model | None,
    load_log: LoadLog,
    batch: Batch,
    validation: Row,
    digest: str,
) -> None:
    """Load or reject one delivery and record the decision in the load log."""
    history = warehouse.history(entity)
    snapshot = history.stored()
    progress = Progress.of(snapshot.base, _PROGRESS_KIND)
    entry = validation.asDict() | {
        "digest": digest,
        "status": "refused",
        "rows_inserted": 0,
        "rows_expired": 0,
    }
    if validation.broken_constraints:
        log.warning(
            "Refused the %s of %s: %s",
            entity.name,
            validation.loaded_at,
            validation.broken_constraints,
        )
        change_set, next_progress, loaded_df = (
            None,
            progress.after_loading(),
            batch.rows.limit(0),
        )
    else:
        next_progress, loaded_df = progress.after_loading(batch.as_of), batch.rows
        cleaned = replace(
            clean(warehouse, entity, batch.rows.drop("fingerprint"), model).batch,
            as_of=next_progress.until,
        )
        change_set = stage_delta(warehouse, entity, cleaned, snapshot)
        entry |= {
            "status": "loaded",
            "rows_inserted": change_set.inserted_rows,
            "rows_expired": change_set.expired_rows,
        }
    entry["history_rows"] = snapshot.row_count + entry["rows_inserted"]

    decision_df = from_rows(
        warehouse.spark, [entry], load_log.deliveries.pointer().schema
    )
    run_concurrently(
        warehouse.spark,
        lambda: append_log_entries(load_log.rows, loaded_df, progress),
        lambda: append_log_entries(load_log.deliveries, decision_df, progress),
    )
    if change_set:
        history.revise(snapshot, change_set, next_progress.to_json())
    else:
        history.publish(snapshot.base, snapshot.base.advanced(next_progress.to_json()))
