"""Current-state views and the reports built on them."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import LEADS, SALES, Entity
from deedbook.functions import dates
from deedbook.operators import reporting
from deedbook.operators.as_of import join_as_of
from deedbook.operators.profiling import approx_quantiles
from deedbook.operators.versions import current_rows, rows_valid_at, to_source_schema
from deedbook.plans.inputs import read_current, read_input, register_input
from deedbook.sources.table import register_dataframe
from deedbook.threads import run_concurrently
from deedbook.views import create_current_view, create_views

MID_YEAR = datetime(2025, 7, 1, 2)


def lead_to_sale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current lead with its age and sales metrics, and register the summary as a view."""
    leads, sales = run_concurrently(
        spark,
        *(
            partial(_register_history, spark, data_dir, entity)
            for entity in (LEADS, SALES)
        ),
    )
    create_views(spark)
    # Point the table names at the files only after creating the views, or each view definition would reopen the files.
    run_concurrently(
        spark,
        *(
            partial(register_input, spark, data_dir, f"{name}_history")
            for name in ("leads", "sales")
        ),
    )
    return reporting.lead_to_sale_summary(
        current_rows(leads), to_source_schema(current_rows(sales))
    )


def current_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the current leads view and return its rows, with the business key as ``id``."""
    return _read_current_view(spark, data_dir, LEADS)


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the current sales view and return its rows, with the business key as ``id``."""
    return _read_current_view(spark, data_dir, SALES)


def summary_as_of(
    spark: SparkSession, data_dir: str, time: datetime = MID_YEAR
) -> DataFrame:
    """Return the lead-to-sale summary as of the given point in time."""
    leads, sales = (
        rows_valid_at(read_input(spark, data_dir, f"{name}_history"), time)
        for name in ("leads", "sales")
    )
    return reporting.lead_to_sale_summary(leads, to_source_schema(sales))


def sales_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary's sales metrics for each ``lead_id`` in current sales, including unknown leads."""
    return reporting.sales_per_lead(
        to_source_schema(read_current(spark, data_dir, "sales_history"))
    )


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole days between creation and last update for each lead version."""
    age = dates.elapsed_days(F.col("created_at"), F.col("updated_at")).alias(
        "days_from_created"
    )
    return read_input(spark, data_dir, "leads_history").select("id", "src_id", age)


def lead_sales_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join current leads to their current sales, giving the detail rows for the lead-to-sale summary."""
    leads, sales = _read_current_leads_and_sales(spark, data_dir)
    sale_cols = ["property_type", "unit_value", "expected_value", "actual_value"]
    sale_details = sales.selectExpr(
        "lead_id", "id AS sale_history_id", "src_id AS sale_id", *sale_cols
    )
    return reporting.leads_with_sales(
        leads, sale_details, ["customer_id", "status_name", "campaign"]
    )


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current sales that are excluded from the lead-to-sale summary because they have no current lead."""
    sales = _select_current_sales(spark, data_dir, "unit_value", "actual_value")
    return reporting.orphan_sales(sales, read_input(spark, data_dir, "leads_history"))


def sales_with_lead_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current sale to its lead's agent, status and campaign as of the reservation date."""
    sales = _select_current_sales(spark, data_dir, "date_of_reservation")
    column_mapping = {
        "lead_version_id": "version_id",
        **{name: name for name in ("user_id", "status_name", "campaign")},
    }
    leads = read_input(spark, data_dir, "leads_history")
    return join_as_of(sales, leads, "lead_id", "date_of_reservation", column_mapping)


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads, conversions and fees earned by campaign and contact method."""
    return reporting.conversion(
        *_read_current_leads_and_sales(spark, data_dir),
        by=["campaign", "method_of_contact"],
    )


def monthly_sales_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected values of current sales by contract month and property type."""
    month = F.trunc(F.col("date_of_contraction").cast("date"), "month").alias(
        "contract_month"
    )
    return reporting.mean_values(
        read_current(spark, data_dir, "sales_history"), month, "property_type"
    ).select(
        "contract_month",
        "property_type",
        "sales_count",
        "avg_unit_value",
        "avg_expected_value",
        "avg_actual_value",
        "avg_variance_value",
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of current unit values per property type, which are more outlier-robust than means."""
    sales = read_current(spark, data_dir, "sales_history")
    return approx_quantiles(
        sales, "unit_value", "property_type", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def repeat_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's current leads chronologically and compute the days since the previous lead."""
    return reporting.repeat_leads(read_current(spark, data_dir, "leads_history"))


def _read_current_leads_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_current(spark, data_dir, "leads_history"), read_current(
        spark, data_dir, "sales_history"
    )


def _select_current_sales(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    sales = read_current(spark, data_dir, "sales_history")
    return sales.selectExpr(
        "id AS history_id", "src_id AS sale_id", "lead_id", *columns
    )


def _read_current_view(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    history = _register_history(spark, data_dir, entity)
    create_current_view(spark, entity)
    return to_source_schema(current_rows(history))


def _register_history(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    history = read_input(spark, data_dir, f"{entity.name}_history")
    register_dataframe(f"{entity.name}_history", history)
    return history
