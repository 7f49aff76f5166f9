"""Data quality checks and profiling of the landing tables before they are loaded."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import LEADS, NOTE, SALES, Entity
from deedbook.functions.dates import Layout, spreadsheet_day
from deedbook.operators import dedupe, profiling, reconciliation
from deedbook.operators.cleaning import parse_values
from deedbook.operators.columns import union_by_name
from deedbook.operators.constraints import count_violations
from deedbook.operators.keys import number_derived_rows, number_rows
from deedbook.operators.ordered import nulls_last
from deedbook.plans.inputs import read_input, read_repartitioned


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each delivery that are missing an expected or required value, or have a duplicate id."""

    def count_entity_violations(entity: Entity) -> DataFrame:
        landed = parse_values(
            read_repartitioned(spark, data_dir, f"{entity.name}_landing"), entity
        )
        return count_violations(
            landed,
            ["id", *entity.expected, *entity.required],
            unique="id",
            by=["loaded_at"],
        )

    return _union_landing_reports(count_entity_violations)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each delivery before and after removing exact duplicates."""
    return _union_landing_reports(
        lambda entity: profiling.delivery_counts(
            read_input(spark, data_dir, f"{entity.name}_landing")
        )
    )


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable date and flag values in the landed leads, with their frequencies."""
    return profiling.unparsed_values(
        read_repartitioned(spark, data_dir, "leads_landing"), LEADS
    )


def recover_unread_dates(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[Layout] = ("yyyy-dd-MM HH:mm:ss", spreadsheet_day),
) -> DataFrame:
    """Return the landed dates that cleaning cannot parse, with the result of trying fallback formats."""
    return _union_landing_reports(
        lambda entity: profiling.find_unparsed_dates(
            read_repartitioned(spark, data_dir, f"{entity.name}_landing"),
            entity,
            layouts,
        )
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads and sales that are active in either the source or the warehouse, but not both."""

    def reconcile_entity(entity: Entity, label: str) -> DataFrame:
        tables = (
            read_input(spark, data_dir, f"{entity.name}_{layer}")
            for layer in ("landing", "history")
        )
        return reconciliation.reconcile_keys(*tables).select(
            F.lit(label).alias("entity"), "*"
        )

    return union_by_name(
        [reconcile_entity(LEADS, "lead"), reconcile_entity(SALES, "sale")]
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving lead rows that would overwrite a newer state if loaded."""
    return reconciliation.find_late_rows(
        _read_landed_leads(spark, data_dir),
        read_input(spark, data_dir, "leads_history"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed leads with a duplicate id within their delivery, numbered in id order."""
    duplicates = dedupe.find_duplicate_keys(
        _read_landed_leads(spark, data_dir), ["loaded_at", "id"]
    )
    return number_derived_rows(
        duplicates, [*nulls_last("id"), "row_no"], "sort_no"
    ).select("sort_no", *duplicates.columns)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of exact duplicate rows in the landed leads, numbered in id order."""
    duplicates = dedupe.find_duplicate_rows(_read_landed_leads(spark, data_dir))
    return number_derived_rows(
        duplicates, [*nulls_last("id"), "row_no"], "sort_no"
    ).select("sort_no", *duplicates.columns)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the landed leads in id order, with nulls last."""
    numbered = number_rows(
        _read_landed_leads(spark, data_dir), [*nulls_last("id"), "row_no"], "sort_no"
    )
    return numbered.select("sort_no", "id", "row_no")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct location in the landed leads, with its frequency and first row number."""
    return profiling.value_counts(
        _read_landed_leads(spark, data_dir), "location", "row_no"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column of the leads: missing count, distinct count and top value frequency."""
    return profiling.column_profile(
        _read_landed_leads(spark, data_dir).drop("row_no", "loaded_at")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead, customer and text cardinality per delivery and overall, for sizing merges and model inference."""
    columns = ["id", "customer_id", "location", "campaign", NOTE]
    return profiling.approx_distinct(
        _read_landed_leads(spark, data_dir), columns, "loaded_at"
    )


def head_rows(spark: SparkSession, data_dir: str, count: int = 1000) -> DataFrame:
    """Return the first ``count`` landed leads as a preview."""
    return profiling.first_rows(_read_landed_leads(spark, data_dir), "row_no", count)


def tail_non_null(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the last ``count`` non-null call-time notes in the landed leads."""
    return profiling.last_values(
        _read_landed_leads(spark, data_dir), NOTE, "row_no", count
    )


def lookup_by_key(
    spark: SparkSession, data_dir: str, sale_id: int | None = None
) -> DataFrame:
    """Return the landing rows and history versions of one sale, defaulting to the sale with the most versions."""
    landing, history = (
        read_input(spark, data_dir, name) for name in ("sales_landing", "sales_history")
    )
    most_versioned_id = (
        history.groupBy("src_id")
        .count()
        .orderBy(F.desc("count"), "src_id")
        .limit(1)
        .select("src_id")
        .scalar()
    )
    output_cols = [
        "lead_id",
        "unit_value",
        "expected_value",
        "actual_value",
        "unit_location",
        "property_type",
    ]
    rows = reconciliation.trace_key(
        landing, history, most_versioned_id if sale_id is None else sale_id, output_cols
    )
    return rows.withColumnRenamed("src_id", "sale_id")


def _read_landed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "leads_landing")


def _union_landing_reports(build_report: Callable[[Entity], DataFrame]) -> DataFrame:
    return union_by_name(
        build_report(entity).select(
            F.lit(f"{entity.name}_landing").alias("table_name"), "*"
        )
        for entity in (LEADS, SALES)
    )
