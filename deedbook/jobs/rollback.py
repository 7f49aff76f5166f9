"""Point-in-time rollback of bad loads without resetting the warehouse."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import LEADS, SALES, Entity
from deedbook.jobs.progress import get_progress_after_rollback
from deedbook.operators.versions import REMOVED, REOPENED, with_rollback_action
from deedbook.sources.table import Table
from deedbook.threads import run_concurrently
from deedbook.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RollbackReport:
    """Counts of history rows that were removed and that became current again."""

    removed: int
    reopened: int


def roll_back(
    spark: SparkSession, location: str, time: datetime
) -> dict[str, RollbackReport]:
    """Roll both history tables back to ``time``, atomically per table. Changes made exactly at ``time`` are kept.

    Later versions are archived (see :func:`read_rolled_back_rows`). Load progress is rolled back in the same commit, so
    replays, strict loads and restarted streams reprocess the affected deliveries. Returns the counts by entity name.
    """
    warehouse = Warehouse(spark, location)
    entities = (LEADS, SALES)
    reports = run_concurrently(
        spark,
        *(partial(roll_back_history, warehouse, entity, time) for entity in entities),
    )
    return {entity.name: report for entity, report in zip(entities, reports)}


def roll_back_history(
    warehouse: Warehouse, entity: Entity, time: datetime
) -> RollbackReport:
    """Roll back one history table as in :func:`roll_back`. This is a no-op if nothing changed after ``time``."""
    history = warehouse.history(entity)
    base = history.pointer()
    tagged_df = with_rollback_action(history.read(base), time)
    action = F.col("action")
    report = RollbackReport(
        *tagged_df.agg(
            F.count_if(action == REMOVED), F.count_if(action == REOPENED)
        ).first()
    )
    if report.removed:
        # Key the append by the source table's state so that a retry overwrites the previous attempt's rows.
        _get_rollback_table(warehouse, entity).append(
            tagged_df.where(action == REMOVED).drop("action"), base.state
        )
    progress = get_progress_after_rollback(base, time)
    if report.removed or report.reopened or progress != base.progress:
        history.rewrite_all(
            base, tagged_df.where(action != REMOVED).drop("action"), progress
        )
    log.info("Rolled %s back to %s: %s", entity.name, time, report)
    return report


def read_rolled_back_rows(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read all versions removed by rollbacks, which are archived unmodified in ``<entity>_rolled_back``."""
    return _get_rollback_table(warehouse, entity).read()


def _get_rollback_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table(f"{entity.name}_rolled_back", entity.history_schema)
