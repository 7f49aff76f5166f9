"""Queries that audit, maintain and analyze the SCD Type 2 history tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import LEADS, NOTE, SALES, Entity
from deedbook.jobs.maintenance import (
    compact_history,
    reapply_corrections,
    repair_history,
)
from deedbook.jobs.rollback import read_rolled_back_rows, roll_back
from deedbook.operators import history_analysis, keys, versions
from deedbook.operators.columns import union_by_name
from deedbook.operators.versions import (
    KEY_COLUMNS,
    REMOVED,
    VALIDITY_COLUMNS,
    with_rollback_action,
)
from deedbook.plans.inputs import read_input, create_temp_warehouse
from deedbook.threads import run_concurrently

_HISTORIES = ("leads_history", "sales_history")


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SCD Type 2 integrity violations by key for both history tables."""
    issues_by_table = {
        name: history_analysis.find_integrity_issues(read_input(spark, data_dir, name))
        for name in _HISTORIES
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in issues_by_table.items()
    )


def dormant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys in both history tables whose highest version is not current, with the version a load resumes from."""
    dormant_by_table = {
        name: versions.find_dormant_keys(read_input(spark, data_dir, name))
        for name in _HISTORIES
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in dormant_by_table.items()
    )


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair both history tables so that every key has contiguous versions and exactly one current row."""
    warehouse = create_temp_warehouse(spark, data_dir, *_HISTORIES)

    def repair_entity(entity: Entity) -> DataFrame:
        table_name = F.lit(f"{entity.name}_history").alias("table_name")
        return repair_history(warehouse, entity).select(
            table_name, *KEY_COLUMNS, *VALIDITY_COLUMNS, "repaired"
        )

    return union_by_name(
        run_concurrently(
            spark, partial(repair_entity, LEADS), partial(repair_entity, SALES)
        )
    )


def history_rollback(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2025, 12, 1, 2)
) -> DataFrame:
    """Roll both history tables back to ``time`` and return every version marked as kept, reopened or removed."""
    warehouse = create_temp_warehouse(spark, data_dir, *_HISTORIES)
    original_histories = {
        entity: warehouse.history(entity).read() for entity in (LEADS, SALES)
    }
    roll_back(spark, warehouse.root, time)

    def get_rollback_result(entity: Entity) -> DataFrame:
        actions = with_rollback_action(original_histories[entity], time).select(
            "id", "action"
        )
        retained_versions = warehouse.history(entity).read().join(actions, "id")
        all_versions = retained_versions.unionByName(
            read_rolled_back_rows(warehouse, entity).withColumn(
                "action", F.lit(REMOVED)
            )
        )
        return all_versions.select(
            F.lit(f"{entity.name}_history").alias("table_name"),
            *KEY_COLUMNS,
            *VALIDITY_COLUMNS,
            "action",
        )

    return union_by_name(map(get_rollback_result, original_histories))


def next_surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next surrogate id for each history table."""
    next_ids = {
        name: keys.next_surrogate_id(read_input(spark, data_dir, name))
        for name in _HISTORIES
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in next_ids.items()
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the sales history by merging adjacent versions with identical attributes."""
    return compact_history(
        create_temp_warehouse(spark, data_dir, "sales_history"), SALES
    )


def history_recorrection(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1, 2)
) -> DataFrame:
    """Apply cached corrections to the leads history as new versions and return the resulting notes."""
    warehouse = create_temp_warehouse(
        spark, data_dir, "leads_history", "correction_cache"
    )
    reapply_corrections(warehouse, LEADS, as_of)
    return warehouse.history(LEADS).read().select(*KEY_COLUMNS, NOTE, *VALIDITY_COLUMNS)


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead attribute change with its timestamp, old value and new value."""
    return history_analysis.attribute_changes(
        read_input(spark, data_dir, "leads_history")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lead status transitions and the days spent in the preceding status."""
    transitions = history_analysis.transitions(
        read_input(spark, data_dir, "leads_history"), "status_name"
    )
    return transitions.withColumnsRenamed(
        {"from_state": "from_status", "to_state": "to_status", "keys": "leads"}
    )


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in each status at the end of each day."""
    counts = history_analysis.daily_counts(
        read_input(spark, data_dir, "leads_history"), "status_name"
    )
    return counts.withColumnsRenamed({"day": "status_date", "keys": "leads"})
