"""Table-level operations: type casting, deduplication, key assignment, staging and truncation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import LEADS, SALES
from deedbook.jobs import maintenance
from deedbook.operators import columns, dedupe, keys
from deedbook.operators.versions import deduplicate_by_key, to_source_schema
from deedbook.plans.inputs import read_current, read_input, create_temp_warehouse


def table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the current leads to a staging table and read it back."""
    warehouse = create_temp_warehouse(spark, data_dir, "leads_history")
    return (
        warehouse.stage(LEADS, "current")
        .replace(warehouse.history(LEADS).current())
        .read()
    )


def to_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the leads history to a table with only integer, floating-point and string columns."""
    converted_df = columns.to_storage_types(
        read_input(spark, data_dir, "leads_history")
    )
    return (
        create_temp_warehouse(spark, data_dir)
        .table("leads_export")
        .replace(converted_df)
        .read()
    )


def cast_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the current leads to the landing table's column types so the two can be compared."""
    current_df = read_current(spark, data_dir, "leads_history")
    leads_df = current_df.selectExpr(
        "id AS history_id", "src_id AS id", *LEADS.attributes
    )
    return columns.cast_like(
        leads_df, read_input(spark, data_dir, "leads_landing").schema
    )


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing history columns to the landed sales as nulls."""
    return columns.add_missing_columns(
        read_input(spark, data_dir, "sales_landing"), SALES.history_schema
    )


def fill_nulls_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing strings, booleans and numbers in the leads history with ``''``, false and 0. Timestamps stay null."""
    return columns.fill_nulls(
        read_input(spark, data_dir, "leads_history"), boolean=False, number=0
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the landed sales."""
    return columns.without_nan(read_input(spark, data_dir, "sales_landing"))


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates within each delivery of landed leads."""
    return dedupe.drop_exact_duplicates(read_input(spark, data_dir, "leads_landing"))


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed row for each lead."""
    return dedupe.keep_last(
        read_input(spark, data_dir, "leads_landing"), ["id"], ["row_no"]
    )


def rekey_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the landed leads in arrival order, retaining the source key."""
    return keys.rekey_dense(
        read_input(spark, data_dir, "leads_landing").select("row_no", "id"), ["row_no"]
    )


def allocate_ids(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Allocate surrogate ids to new leads: ``id`` fills gaps first, ``appended_id`` continues after the maximum id."""
    history_df = read_input(spark, data_dir, "leads_history")
    landing_df = (
        read_input(spark, data_dir, "leads_landing")
        .selectExpr("id AS src_id", "row_no")
        .dropna()
    )
    first_seen_df = landing_df.groupBy("src_id").agg(
        F.min("row_no").alias("first_row_no")
    )
    new_leads_df = first_seen_df.join(
        history_df.select("src_id").distinct(), "src_id", "left_anti"
    )
    appended_id = F.col("position") - 1 + keys.next_surrogate_id(history_df).scalar()
    allocated_df = keys.allocate_ids(new_leads_df, ["first_row_no"], history_df, start)
    return allocated_df.select(
        "src_id", "first_row_no", "id", appended_id.alias("appended_id")
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed prices and fees into the current sales, recording the action taken for each row."""
    value_cols = ["unit_value", "expected_value", "actual_value"]
    target_df = deduplicate_by_key(
        read_current(spark, data_dir, "sales_history"),
        "lead_id",
        "property_type",
        *value_cols
    )
    updates_df = (
        read_input(spark, data_dir, "sales_landing")
        .select("id", "row_no", *value_cols)
        .dropna(subset="id")
    )
    merged_df = keys.upsert(
        to_source_schema(target_df),
        columns.without_nan(updates_df),
        key="id",
        order="row_no",
    )
    return (
        create_temp_warehouse(spark, data_dir)
        .table("sale_values")
        .replace(merged_df)
        .read()
    )


def truncate_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("sales_history", "visits_history", "leads_history"),
) -> DataFrame:
    """Truncate the named warehouse tables, skipping any that do not exist, and return a report."""
    warehouse = create_temp_warehouse(
        spark, data_dir, "sales_history", "leads_history", "sales_landing"
    )
    return maintenance.truncate_tables(warehouse, names)
