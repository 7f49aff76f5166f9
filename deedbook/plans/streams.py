"""Run each streaming query until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.entities import CORRECTION, LEADS, NOTE, SALES, Entity
from deedbook.models import Model, trim_and_lower
from deedbook.plans.inputs import (
    as_inbox,
    extract_file_id,
    create_temp_warehouse,
    unpack_workbooks,
    extract_uploaded_at,
)
from deedbook.session import overridden
from deedbook.streaming import history, landing, summary, uploads
from deedbook.streaming.inbox import Inbox, await_all
from deedbook.warehouse import Warehouse


def stream_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each sales delivery separately and return the sales history."""
    return _streamed_history(
        create_temp_warehouse(spark, data_dir, "sales_history"), data_dir, SALES
    )


def stream_leads_history(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Correct and merge each leads delivery separately and return the leads history."""
    warehouse = create_temp_warehouse(
        spark, data_dir, "leads_history", "correction_cache"
    )
    return _streamed_history(warehouse, data_dir, LEADS, model)


def stream_summary_refresh(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Stream leads and sales concurrently and return the materialized lead-to-sale summary."""
    warehouse = create_temp_warehouse(
        spark, data_dir, "leads_history", "sales_history", "correction_cache"
    )
    leads_inbox = as_inbox(data_dir, "leads_landing")
    sales_inbox = as_inbox(data_dir, "sales_landing")
    await_all(*summary.stream_summary(warehouse, leads_inbox, sales_inbox, model))
    return warehouse.table(summary.SUMMARY_TABLE).read()


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks and return the most recently uploaded row for each sale."""
    warehouse = create_temp_warehouse(spark, data_dir)
    order_by = {
        "uploaded_at": extract_uploaded_at("path"),
        "file_id": extract_file_id("path"),
    }
    inbox = Inbox(unpack_workbooks(spark, data_dir))
    # Cap file listing parallelism, or Spark would launch one task per file for a backlog of small files.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        await_all(uploads.stream_latest_uploads(warehouse, SALES, inbox, order_by))
    latest = warehouse.table("sales_latest_uploads").read()
    return latest.select("id", "file_id", "uploaded_at", "sheet_row", *SALES.attributes)


def stream_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each leads delivery, as logged by the single micro-batch that processed it."""
    warehouse = create_temp_warehouse(spark, data_dir)
    await_all(
        landing.stream_delivery_log(
            warehouse, LEADS, as_inbox(data_dir, "leads_landing")
        )
    )
    return landing.delivery_log(warehouse, LEADS).read()


def stream_dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the leads stream, keeping the first occurrence of each distinct row."""
    warehouse = create_temp_warehouse(spark, data_dir)
    await_all(
        landing.stream_deduplicated_rows(
            warehouse, LEADS, as_inbox(data_dir, "leads_landing")
        )
    )
    return landing.first_sightings(warehouse, LEADS).read().drop("fingerprint")


def stream_cached_correct(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Return the corrections added to the cache, each with the load time of the first delivery that needed it."""
    warehouse = create_temp_warehouse(spark, data_dir, "correction_cache")
    await_all(
        landing.stream_corrections(
            warehouse, LEADS, as_inbox(data_dir, "leads_landing"), model
        )
    )
    return landing.read_streamed_corrections(warehouse).select(
        NOTE, CORRECTION, "first_loaded_at"
    )


def _streamed_history(
    warehouse: Warehouse, data_dir: str, entity: Entity, model: Model | None = None
) -> DataFrame:
    await_all(
        history.stream_history(
            warehouse, entity, as_inbox(data_dir, f"{entity.name}_landing"), model
        )
    )
    return warehouse.history(entity).read()
