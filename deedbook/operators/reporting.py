"""Reports on leads and their sales.

``leads`` are always history rows, already filtered to the current rows or to those valid at a point in time. If a lead
has several rows, the one with the highest surrogate id is used. Sales are aggregated to one row per lead before any
join, so leads with a large share of the sales do not cause join skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.dates import days_between
from deedbook.operators.columns import without_nan
from deedbook.operators.joins import lookup
from deedbook.operators.ordered import (
    Ordered,
    group_size,
    nulls_last,
    position,
    lag_struct,
)
from deedbook.operators.versions import deduplicate_by_key
from deedbook.sources.scratch import write_scratch

# Averages included in reports. "Variance" is a sale's actual minus its expected value, not statistical variance.
MEANS = {
    "avg_unit_value": "unit_value",
    "avg_actual_value": "actual_value",
    "avg_expected_value": "expected_value",
    "avg_variance_value": "actual_value - expected_value",
}

# Each lead's sale ids are deduplicated, sorted and serialized in ranges of 65,536 to distribute the work across the
# cluster. Only the final concatenation of a lead's ranges into one value runs in a single task.
_SALES_PER_LEAD = f"""
    SELECT lead_id,
           '[' || array_join(sort_array(collect_list(struct(id_range, ids))).ids, ',') || ']' AS sales_ids,
           sum(sales_count) AS sales_count,
           {", ".join(f"try_divide(sum({name}.total), sum({name}.n)) AS {name}" for name in MEANS)},
           to_json(sort_array(array_distinct(flatten(collect_set(types)))).property_type) AS property_types
    FROM (
        SELECT lead_id,
               shiftright(id, 16) AS id_range,
               array_join(CAST(sort_array(collect_set(id)) AS array<string>), ',') AS ids,
               collect_set(struct(property_type)) AS types,
               count(*) AS sales_count,
               {", ".join(f"struct(sum({of}) AS total, count({of}) AS n) AS {name}" for name, of in MEANS.items())}
        FROM (
            SELECT id, lead_id, property_type,
                   nanvl(unit_value, NULL) AS unit_value,
                   nanvl(actual_value, NULL) AS actual_value,
                   nanvl(expected_value, NULL) AS expected_value
            FROM {{sales}}
        )
        GROUP BY lead_id, id_range
    )
    GROUP BY lead_id
"""

# The main report over the {leads} and {sales} tables. Written in SQL so that it can also define a view.
SUMMARY = f"""
    SELECT lead_id,
           coalesce(sales_ids, '[null]') AS sales_ids,
           latest.location, latest.status_name, latest.method_of_contact, latest.campaign, latest.days_from_created,
           coalesce(sales_count, 0) AS sales_count,
           {", ".join(MEANS)},
           coalesce(property_types, '[null]') AS property_types
    FROM (
        SELECT src_id AS lead_id,
               max_by(struct(
                   location, status_name, method_of_contact, campaign,
                   bigint(CAST(greatest(created_at, updated_at) - created_at AS INTERVAL DAY)) AS days_from_created
               ), id) AS latest
        FROM {{leads}}
        GROUP BY src_id
    )
    LEFT JOIN ({_SALES_PER_LEAD}) USING (lead_id)
"""


def lead_to_sale_summary(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per lead with its age and sales metrics. ``sales`` must use the business key as ``id``."""
    return leads.sparkSession.sql(SUMMARY, leads=leads, sales=sales)


def sales_per_lead(sales: DataFrame) -> DataFrame:
    """Aggregate sales by ``lead_id``: count, averages, and distinct ids and property types as sorted JSON arrays."""
    return sales.sparkSession.sql(_SALES_PER_LEAD, sales=sales)


def leads_with_sales(
    leads: DataFrame, sales: DataFrame, lead_columns: Sequence[str]
) -> DataFrame:
    """Left join each lead's ``lead_columns`` to its ``sales``.

    Implemented as the union of an inner join and an anti join, because Spark cannot split a skewed key on the right
    side of a left join.
    """
    unique_leads = deduplicate_by_key(leads, *lead_columns).select(
        F.col("src_id").alias("lead_id"), *lead_columns
    )
    without_sales = unique_leads.join(
        sales.select("lead_id").distinct(), "lead_id", "left_anti"
    )
    return without_sales.unionByName(
        lookup(sales, unique_leads, ["lead_id"], "inner"), allowMissingColumns=True
    )


def orphan_sales(sales: DataFrame, leads_history: DataFrame) -> DataFrame:
    """Return sales without a current lead, with a ``reason`` of ``lead_expired`` or ``lead_unknown``."""
    known_leads = leads_history.groupBy("src_id").agg(
        F.bool_or("is_current").alias("_lead_is_current")
    )
    orphans = lookup(sales, known_leads, {"lead_id": "src_id"}).where(
        "_lead_is_current IS NOT TRUE"
    )
    reason = F.when(F.col("_lead_is_current").isNull(), "lead_unknown").otherwise(
        "lead_expired"
    )
    return orphans.withColumn("reason", reason).drop("_lead_is_current")


def conversion(leads: DataFrame, sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate lead counts, conversions and fees by the lead string columns in ``by``, treating null as ``''``."""
    sales_totals = (
        without_nan(sales)
        .groupBy("lead_id")
        .agg(F.count("*").alias("sales"), F.sum("actual_value").alias("fees"))
    )
    per_lead = (
        deduplicate_by_key(leads, *by)
        .fillna("", list(by))
        .join(sales_totals, F.col("src_id") == F.col("lead_id"), "left")
    )
    return per_lead.groupBy(*by).agg(
        F.count("*").alias("leads"),
        F.count("sales").alias("converted_leads"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales_count"),
        (F.count("sales") / F.count("*")).alias("conversion_rate"),
        F.sum("fees").alias("total_actual_value"),
    )


def mean_values(sales: DataFrame, *by: str | Column) -> DataFrame:
    """Return the ``sales_count`` and average values for each group. Averages ignore null and NaN."""
    avg_columns = [F.expr(f"avg({value}) AS {name}") for name, value in MEANS.items()]
    return (
        without_nan(sales)
        .groupBy(*by)
        .agg(F.count("*").alias("sales_count"), *avg_columns)
    )


def repeat_leads(leads: DataFrame) -> DataFrame:
    """Number each customer's leads by creation time (nulls last) and link each to the previous lead."""
    unique_leads = write_scratch(
        deduplicate_by_key(leads, "customer_id", "created_at").drop("id")
    )
    ordered = Ordered.of(
        unique_leads.read(),
        ["customer_id"],
        [*nulls_last("created_at"), "src_id"],
        unique_leads.rows,
    )
    numbered = ordered.add(
        lead_no=position(),
        customer_leads=group_size(),
        before=lag_struct("src_id", "created_at"),
    )
    return numbered.rows.select(
        F.col("src_id").alias("lead_id"),
        "customer_id",
        "lead_no",
        "customer_leads",
        F.col("before.src_id").alias("previous_lead_id"),
        days_between(F.col("before.created_at"), F.col("created_at")).alias(
            "days_since_previous"
        ),
    )
