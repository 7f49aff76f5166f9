"""Helpers for accessing the tables in a data directory as DataFrames, a warehouse or files."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.operators.spread import repartition_if_small
from deedbook.operators.versions import current_rows
from deedbook.sources.catalog import Namespace
from deedbook.sources.files import write_files
from deedbook.sources.filesystem import Location
from deedbook.sources.scratch import create_scratch_dir
from deedbook.sources.table import register_files
from deedbook.streaming.inbox import Inbox
from deedbook.threads import run_concurrently
from deedbook.warehouse import Warehouse


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, name))


def register_input(spark: SparkSession, data_dir: str, name: str) -> None:
    register_files(spark, name, _path(data_dir, name))


def read_current(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return current_rows(read_input(spark, data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is small to parallelize expensive per-row work."""
    return repartition_if_small(read_input(spark, data_dir, name))


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a temporary warehouse from the given tables without copying them. Missing tables start empty."""
    Location(spark, data_dir).require()
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    existing_tables = [
        name for name in table_names if Location(spark, _path(data_dir, name)).exists()
    ]
    run_concurrently(
        spark,
        *(
            partial(warehouse.table(name).adopt, _path(data_dir, name))
            for name in existing_tables
        ),
    )
    return warehouse


def make_temp_namespace(spark: SparkSession) -> Namespace:
    """Return a unique catalog namespace without creating the database. Its files are deleted on application exit."""
    return Namespace(
        spark, f"trial_{uuid.uuid4().hex}", create_scratch_dir(spark, "catalog")
    )


def as_inbox(data_dir: str, name: str) -> Inbox:
    """Expose a landing table as an inbox of pending deliveries. The glob matches a single file or a directory."""
    return Inbox(f"{data_dir}/{{{name}.parquet}}")


def unpack_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Write each ``workbook_files`` row to a new directory as ``<file_id>_<uploaded_at>.xlsx`` and return its path."""
    uploaded_at = F.translate(F.col("uploaded_at").cast("string"), " :", "T~")
    return _unpack(
        read_repartitioned(spark, data_dir, "workbook_files"),
        F.concat(F.lit("_"), uploaded_at, F.lit(".xlsx")),
    )


def unpack_csv_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write each ``csv_files`` row for ``folder`` to a new directory as ``<file_id>.csv`` and return its path."""
    return _unpack(
        read_repartitioned(spark, data_dir, "csv_files").where(
            F.col("folder") == folder
        ),
        F.lit(".csv"),
    )


def extract_file_id(path_col: str) -> Column:
    """Extract ``file_id`` from the path of an unpacked file."""
    return (
        F.regexp_extract(path_col, r"/(\d{20})[^/]*\z", 1).cast("decimal(20,0)")
        + _lowest_id()
    ).cast("bigint")


def extract_uploaded_at(path_col: str) -> Column:
    """Extract ``uploaded_at`` from the path of an unpacked workbook."""
    return F.translate(
        F.regexp_extract(path_col, r"_([^/_]*)\.xlsx\z", 1), "~", ":"
    ).cast("timestamp_ntz")


def _unpack(files_df: DataFrame, suffix: Column) -> str:
    # Offset ids from the minimum bigint and zero-pad them so that file names sort in id order.
    padded_id = F.lpad((F.col("file_id") - _lowest_id()).cast("string"), 20, "0")
    output_dir = create_scratch_dir(files_df.sparkSession, "files")
    write_files(
        files_df.select(F.concat(padded_id, suffix).alias("name"), "content"),
        output_dir,
    )
    return output_dir


def _lowest_id() -> Column:
    return F.lit(-(2**63)).cast("decimal(20,0)")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
