"""Loads into the SCD Type 2 history tables, and dry runs of those loads."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import LEADS, SALES, Entity
from deedbook.jobs import maintenance
from deedbook.jobs.daily_run import daily_run
from deedbook.jobs.load import daily_load, replay_load
from deedbook.jobs.stages import clean, deliveries_of, filter_loadable_rows
from deedbook.jobs.strict_load import strict_load
from deedbook.models import Model, trim_and_lower
from deedbook.operators import changes
from deedbook.operators.cleaning import parse_flags
from deedbook.operators.dedupe import keep_last
from deedbook.operators.joins import lookup
from deedbook.operators.key_filter import BloomFilter
from deedbook.operators.merge import versions_from_log
from deedbook.operators.spread import estimate_input_bytes
from deedbook.operators.versions import END, KEY_COLUMNS, START, VALIDITY_COLUMNS
from deedbook.plans.inputs import read_current, read_input, create_temp_warehouse
from deedbook.session import create_isolated_session
from deedbook.sources.buckets import BUCKET_BYTES
from deedbook.sources.formats import from_rows
from deedbook.sources.scratch import write_scratch
from deedbook.sources.table import Table
from deedbook.threads import run_concurrently

log = logging.getLogger(__name__)

LEADS_TABLES = ("leads_landing", "leads_history", "correction_cache")
SALES_TABLES = ("sales_landing", "sales_history")

_VIEW_FIGURES = """
    SELECT :stage AS stage,
           (SELECT count(*) FROM current_leads) AS lead_rows,
           (SELECT count(*) FROM current_sales) AS sale_rows,
           count(*) AS summary_rows,
           count_if(sales_count > 0) AS converted_leads,
           coalesce(sum(sales_count), 0) AS sales_count
    FROM lead_to_sale_summary
"""


def warehouse_setup(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Return view metrics after warehouse creation, seeding, loading and a sales reset. Views are defined only once."""
    session = create_isolated_session(spark)
    warehouse = create_temp_warehouse(session, data_dir, "correction_cache")

    def seed_table(name: str) -> None:
        warehouse.table(name).replace(read_input(session, data_dir, name))

    stages = {
        "created": [warehouse.set_up],
        "filled": [
            partial(seed_table, name)
            for name in ("leads_landing", "leads_history", *SALES_TABLES)
        ],
        "loaded": [
            partial(daily_load, warehouse, entity, model) for entity in (LEADS, SALES)
        ],
        "sales_reset": [warehouse.history(SALES).truncate],
    }
    rows = []
    for stage, jobs in stages.items():
        run_concurrently(session, *jobs)
        metrics = session.sql(_VIEW_FIGURES, {"stage": stage})
        rows.append(metrics.first().asDict())
    return from_rows(spark, rows, metrics.schema)


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery, reclaim storage, and count live and stored rows in the sales history and staging tables."""
    warehouse = create_temp_warehouse(spark, data_dir)
    warehouse.history(SALES).replace(read_input(spark, data_dir, "sales_history"))
    with deliveries_of(
        spark, read_input(spark, data_dir, "sales_landing")
    ) as deliveries:
        for delivery in deliveries:
            daily_load(warehouse, SALES, landing=delivery.rows)
    log.info("%s", maintenance.reclaim_storage(spark, warehouse.root))
    datasets = {
        "history": warehouse.history(SALES),
        "landing_stage": warehouse.stage(SALES, "extracted"),
        "current_stage": warehouse.stage(SALES, "current"),
    }
    rows = [
        {"dataset": name, **_count_live_and_stored_rows(table)}
        for name, table in datasets.items()
    ]
    return from_rows(
        spark, rows, "dataset string, live_rows bigint, stored_rows bigint"
    )


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Run both daily loads and return the lead-to-sale summary."""
    return daily_run(
        spark,
        create_temp_warehouse(spark, data_dir, *LEADS_TABLES, *SALES_TABLES).root,
        model,
    ).summary


def leads_daily_load(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Load all landed leads and return the leads history."""
    return _run_daily_load(spark, data_dir, LEADS, LEADS_TABLES, model)


def sales_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed sales and return the sales history."""
    return _run_daily_load(spark, data_dir, SALES, SALES_TABLES)


def sales_bucketed_load(
    spark: SparkSession, data_dir: str, buckets: int = 16
) -> DataFrame:
    """Load each delivery, reading and rewriting only the buckets for its keys, and return the sales history."""
    temp_warehouse = create_temp_warehouse(spark, data_dir, "sales_history")
    input_bytes = sum(
        estimate_input_bytes(read_input(spark, data_dir, name)) for name in SALES_TABLES
    )
    warehouse = replace(
        temp_warehouse, bucket_bytes=min(input_bytes // buckets, BUCKET_BYTES)
    )
    with deliveries_of(
        spark, read_input(spark, data_dir, "sales_landing")
    ) as deliveries:
        for delivery in deliveries:
            daily_load(warehouse, SALES, landing=delivery.rows, stage_current=False)
    return warehouse.history(SALES).read()


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales history from the landing table alone, as on the first run or after a reset."""
    return _run_daily_load(spark, data_dir, SALES, ["sales_landing"])


def sales_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of each sales delivery. Any constraint violation rejects the whole delivery."""
    return strict_load(
        create_temp_warehouse(spark, data_dir, *SALES_TABLES), SALES
    ).drop("broken_constraints")


def scd2_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed sales and return the history, with a version for every state of each sale."""
    warehouse = create_temp_warehouse(spark, data_dir, *SALES_TABLES)
    replay_load(warehouse, SALES)
    return warehouse.history(SALES).read()


def scd2_replay_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales history after three incremental replays: earlier deliveries, the latest one, and no new rows."""
    warehouse = create_temp_warehouse(spark, data_dir, "sales_history")
    landed = read_input(spark, data_dir, "sales_landing")
    is_latest = _is_latest_delivery(landed)
    for batch in (landed.where(~is_latest), landed.where(is_latest), landed.limit(0)):
        warehouse.landing(SALES).append(batch)
        replay_load(warehouse, SALES)
    return warehouse.history(SALES).read()


def customer_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's agent and do-not-call flag from the landed leads."""
    tracked_cols = ["user_id", "do_not_call"]
    landed = read_input(spark, data_dir, "leads_landing").select(
        "customer_id", "row_no", "loaded_at", *tracked_cols
    )
    change_log = parse_flags(landed.dropna(subset="customer_id"), ["do_not_call"])
    versions = versions_from_log(
        change_log, "customer_id", tracked_cols, "row_no", "loaded_at"
    )
    first_row_no = F.col("row_no").alias("first_row_no")
    return versions.select(
        "customer_id",
        "version_id",
        first_row_no,
        *tracked_cols,
        START,
        END,
        "is_current",
    )


def exclude_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return only the cleaned sales that do not match a current row in the warehouse."""
    warehouse = create_temp_warehouse(spark, data_dir)
    current = read_current(spark, data_dir, "sales_history")
    cleaned = clean(
        warehouse, SALES, read_input(spark, data_dir, "sales_landing")
    ).batch.rows
    changed = changes.exclude_unchanged(cleaned, current, list(SALES.attributes))
    delta = warehouse.stage(SALES, "cleaned").replace(changed)
    log.info("%d cleaned sales differ from the warehouse", delta.rows)
    return delta.read()


def delivered_lead_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored versions of the leads in the latest delivery. A Bloom filter prunes rows before the join."""
    landed, history = (
        read_input(spark, data_dir, name) for name in ("leads_landing", "leads_history")
    )
    delivery = landed.where(_is_latest_delivery(landed))
    keys = write_scratch(
        delivery.groupBy(F.col("id").alias("src_id")).agg(
            F.count("*").alias("landed_rows")
        )
    )
    candidates = BloomFilter.of(keys.read().select("src_id"), keys.rows).apply(
        history, "src_id"
    )
    return lookup(candidates, keys.read(), ["src_id"], "inner").select(
        *KEY_COLUMNS, "status_name", *VALIDITY_COLUMNS, "landed_rows"
    )


def classify_changes(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Return the change type and changed columns for each landed lead without writing to the history."""
    warehouse = create_temp_warehouse(spark, data_dir, *LEADS_TABLES)
    cleaned = clean(warehouse, LEADS, warehouse.landing(LEADS).read(), model).batch.rows
    latest = keep_last(filter_loadable_rows(cleaned, LEADS), ["id"], ["row_no"])
    classified = changes.classify_changes(
        latest, warehouse.history(LEADS).current(), list(LEADS.attributes)
    )
    return classified.select("id", "row_no", "change_type", "changed_columns")


def _run_daily_load(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    tables: Sequence[str],
    model: Model | None = None,
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, data_dir, *tables)
    warehouse.history(entity).create()
    daily_load(warehouse, entity, model)
    return warehouse.history(entity).read()


def _is_latest_delivery(landed: DataFrame) -> Column:
    return F.col("loaded_at") == landed.agg(F.max("loaded_at")).scalar()


def _count_live_and_stored_rows(table: Table) -> dict[str, int]:
    if not table.exists():
        return {"live_rows": 0, "stored_rows": 0}
    stored_rows = table.spark.read.schema("id bigint").parquet(
        f"{table.path}/data", recursiveFileLookup=True
    )
    return {"live_rows": table.read().count(), "stored_rows": stored_rows.count()}
