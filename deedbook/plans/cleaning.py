"""Queries that apply individual cleaning rules to the leads landing table or run the full cleaning stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import LEADS, SALES
from deedbook.functions import dates, encoding, text
from deedbook.jobs.stages import clean
from deedbook.models import Model, trim_and_lower
from deedbook.operators.cleaning import parse_flags, normalize_until_stable
from deedbook.operators.columns import map_as_text, map_columns
from deedbook.operators.recurring import map_recurring_text
from deedbook.operators.spelling import spelling_clusters
from deedbook.operators.spread import repartition_across_cores, repartition_if_small
from deedbook.plans.inputs import (
    read_current,
    read_input,
    read_repartitioned,
    create_temp_warehouse,
)

_TYPED_BY_HAND = ("location", "campaign", "best_time_to_call")


def clean_leads(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Clean the leads: drop exact duplicates, normalize text, parse dates and flags, and correct call times."""
    warehouse = create_temp_warehouse(spark, data_dir, "correction_cache")
    return clean(
        warehouse, LEADS, read_input(spark, data_dir, "leads_landing"), model
    ).batch.rows


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales: drop exact duplicates, normalize text and parse dates."""
    return clean(
        create_temp_warehouse(spark, data_dir),
        SALES,
        read_input(spark, data_dir, "sales_landing"),
    ).batch.rows


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every text column to a canonical form."""
    return _apply_text_rule_by_value(spark, data_dir, text.normalize_text, LEADS.texts)


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each location and expand its abbreviations."""
    return _derive_location_columns(
        spark, data_dir, expanded=text.expand_abbreviations(F.lower("location"))
    )


def trim_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the free-text columns."""
    return _apply_text_rule(spark, data_dir, text.trim_lower, _TYPED_BY_HAND)


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove control characters and repair mis-encoded Arabic in the free-text columns."""
    return _apply_text_rule_by_value(
        spark, data_dir, encoding.decode_text, _TYPED_BY_HAND
    )


def strip_control_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove control character escape sequences from the free-text columns."""
    return _apply_text_rule(
        spark, data_dir, encoding.strip_control_escapes, _TYPED_BY_HAND
    )


def strip_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove control characters and collapse whitespace in the free-text columns."""
    return _apply_text_rule(
        spark, data_dir, encoding.strip_control_chars, _TYPED_BY_HAND
    )


def decode_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode percent-encoded Arabic in each location and flag the values that changed."""
    leads = read_repartitioned(spark, data_dir, "leads_landing")
    decoded = leads.withColumn("decoded", encoding.decode_percent(F.col("location")))
    return decoded.selectExpr(
        "row_no", "decoded", "NOT decoded <=> location AS changed"
    )


def repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair Arabic mojibake in each location and report the method used."""
    repairs = _derive_location_columns(
        spark, data_dir, repair=encoding.mojibake_repair(F.col("location"))
    )
    return repairs.select("row_no", "repair.*")


def decode_text_ungated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each location without requiring an Arabic result, with and without restoring lowercased lead bytes."""
    plain, patched = (
        encoding.decode_ungated(F.col("location"), patch) for patch in (False, True)
    )
    return _derive_location_columns(spark, data_dir, plain=plain, patched=patched)


def unwrap_nested_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover Arabic from nested encodings in each distinct location and report the number of layers."""
    unwrapped = encoding.unwrap_encodings(F.col("location")).alias("inner")
    return (
        _distinct_locations(spark, data_dir)
        .select("location", unwrapped)
        .select("location", "inner.*")
    )


def clean_text_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct location to a fixed point. A value needing two passes would appear changed on reload."""
    return normalize_until_stable(
        _distinct_locations(spark, data_dir), "location"
    ).withColumnRenamed("passes", "rounds")


def location_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current sales' unit locations by edit distance and map each to its cluster's most frequent spelling."""
    clusters = spelling_clusters(
        read_current(spark, data_dir, "sales_history"), "unit_location"
    )
    return clusters.withColumnsRenamed(
        {"spelling": "unit_location", "rows": "sales_count"}
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date columns as timestamps and add the creation time in report format."""
    parsed = _apply_text_rule(spark, data_dir, dates.parse_timestamp, LEADS.dates)
    return parsed.withColumn("created_at_text", dates.report_text(F.col("created_at")))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dates of every lead version for reports: month first, with ``''`` for nulls."""
    versions = read_input(spark, data_dir, "leads_history").select("id", *LEADS.dates)
    return map_columns(versions, dates.report_text, LEADS.dates)


def parse_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flag columns as nullable booleans."""
    return parse_flags(
        read_input(spark, data_dir, "leads_landing").select("row_no", *LEADS.flags),
        LEADS.flags,
    )


def _apply_text_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[Column], Column],
    names: Sequence[str],
) -> DataFrame:
    return map_as_text(
        read_repartitioned(spark, data_dir, "leads_landing").select("row_no", *names),
        rule,
        names,
    )


def _apply_text_rule_by_value(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[Column], Column],
    names: Sequence[str],
) -> DataFrame:
    """Apply a rule, reusing results for repeated values. Use when the rule is more expensive than a lookup."""
    leads = read_input(spark, data_dir, "leads_landing").select("row_no", *names)
    return map_recurring_text(repartition_if_small(leads), rule, names, source=leads)


def _derive_location_columns(
    spark: SparkSession, data_dir: str, **outputs: Column
) -> DataFrame:
    return (
        read_repartitioned(spark, data_dir, "leads_landing")
        .withColumns(outputs)
        .select("row_no", *outputs)
    )


def _distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(
        read_input(spark, data_dir, "leads_landing")
        .select("location")
        .dropna()
        .distinct()
    )
