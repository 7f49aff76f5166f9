"""Queries that ingest and inspect uploaded workbooks and CSV files."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from deedbook.entities import CORRECTION, LEADS, NOTE, SALES, Entity
from deedbook.functions.logic import column
from deedbook.jobs.ingest import (
    import_cache,
    ingest_csv,
    ingest_csv_inferred,
    ingest_sheet,
    ingest_workbooks,
    scan_csv,
)
from deedbook.operators.columns import union_by_name
from deedbook.plans.inputs import (
    extract_file_id,
    read_repartitioned,
    create_temp_warehouse,
    unpack_csv_files,
    unpack_workbooks,
)
from deedbook.sources.filesystem import Location
from deedbook.sources.workbook_source import WorkbookSource
from deedbook.sources.workbooks import list_sheets
from deedbook.threads import run_concurrently

_CELL_TYPES = ("bigint", "double", "boolean", "string")


def workbook_ingest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the leads landing table from the leads sheet of every workbook."""
    return _ingest_entity(spark, data_dir, LEADS)


def workbook_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales landing table from the sales sheet of every workbook."""
    return _ingest_entity(spark, data_dir, SALES)


def workbook_ingest_inferred(
    spark: SparkSession, data_dir: str, sheet: str = SALES.sheet
) -> DataFrame:
    """Ingest the given sheet of every workbook into a table with an inferred schema."""
    table = ingest_sheet(
        create_temp_warehouse(spark, data_dir),
        "inferred",
        unpack_workbooks(spark, data_dir),
        sheet,
    )
    return table.withColumn("_file", extract_file_id("_file")).withColumnRenamed(
        "_file", "_file_id"
    )


def workbook_preview(
    spark: SparkSession, data_dir: str, sheet: str = LEADS.sheet, first_rows: int = 20
) -> DataFrame:
    """Preview the header and first rows of the given sheet of every workbook as strings, before ingestion."""
    spark.dataSource.register(WorkbookSource)
    folder_uri = Location(spark, unpack_workbooks(spark, data_dir)).encoded_uri
    df = spark.read.load(
        folder_uri, WorkbookSource.name(), sheet=sheet, first_rows=first_rows
    )
    return df.where("problem IS NULL").select(
        extract_file_id("file").alias("file_id"), "sheet_row", "cells"
    )


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every workbook's sheets and their dimensions, along with any unreadable files."""
    files = read_repartitioned(spark, data_dir, "workbook_files").withColumnRenamed(
        "file_id", "file"
    )
    return list_sheets(files).withColumnRenamed("file", "file_id")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales CSV files with the source schema, regardless of each file's column order."""
    rejected_table = create_temp_warehouse(spark, data_dir).table(
        "sales_rejected_records"
    )
    df = scan_csv(
        unpack_csv_files(spark, data_dir, "sales"), SALES.source_schema, rejected_table
    )
    return df.select(
        extract_file_id("file").alias("file_id"), *SALES.source_schema.names
    )


def csv_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales landing table from the sales CSV files, numbering rows in source order."""
    folder = unpack_csv_files(spark, data_dir, "sales")
    now = datetime.now(UTC).replace(tzinfo=None)
    landing = ingest_csv(create_temp_warehouse(spark, data_dir), SALES, folder, now)
    return landing.select(
        "row_no", extract_file_id("file").alias("file_id"), *SALES.source_schema.names
    )


def csv_ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV folders with inferred schemas and unpivot them to one row per non-null cell."""
    warehouse = create_temp_warehouse(spark, data_dir)

    def ingest_and_unpivot(folder: str) -> DataFrame:
        table = ingest_csv_inferred(
            warehouse, folder, unpack_csv_files(spark, data_dir, folder)
        )
        id_columns = extract_file_id("_file").alias("file_id"), F.col(
            "_record_no"
        ).alias("record_no")
        all_cells = table.select(
            F.lit(folder).alias("folder"),
            *id_columns,
            F.inline(F.array(*map(_cell_struct, table.schema))),
        )
        return all_cells.dropna(subset="column_name").dropna(
            "all", subset=[f"{dtype}_value" for dtype in _CELL_TYPES]
        )

    return union_by_name(
        run_concurrently(
            spark,
            partial(ingest_and_unpivot, "sales"),
            partial(ingest_and_unpivot, "cache"),
        )
    )


def cache_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the correction cache from appended CSV files, keeping the last record for each note."""
    entries = import_cache(
        create_temp_warehouse(spark, data_dir),
        unpack_csv_files(spark, data_dir, "cache"),
    )
    return entries.select(
        NOTE, CORRECTION, extract_file_id("file").alias("file_id"), "entries"
    )


def _ingest_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    now = datetime.now(UTC).replace(tzinfo=None)
    landing = ingest_workbooks(
        create_temp_warehouse(spark, data_dir),
        entity,
        unpack_workbooks(spark, data_dir),
        now,
    )
    return landing.select(
        extract_file_id("file").alias("file_id"),
        "sheet_row",
        *entity.source_schema.names,
    )


def _cell_struct(field: StructField) -> Column:
    dtype = field.dataType.simpleString()
    values = (
        (column(field.name) if t == dtype else F.lit(None).cast(t)).alias(f"{t}_value")
        for t in _CELL_TYPES
    )
    return F.struct(
        F.lit(field.metadata.get("header")).alias("column_name"),
        F.lit(dtype).alias("data_type"),
        *values,
    )
