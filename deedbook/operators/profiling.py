"""Data profiling operators. Each profile scans the table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from deedbook.entities import Entity
from deedbook.functions.dates import (
    Layout,
    match_first_layout,
    is_missing_date,
    parse_timestamp,
)
from deedbook.functions.logic import column, quoted
from deedbook.functions.numbers import plain_number, shortest_decimal
from deedbook.functions.text import trim
from deedbook.operators.cleaning import parse_values
from deedbook.operators.columns import (
    FLOATS,
    columns_of_type,
    map_columns,
    union_by_name,
    without_nan,
)
from deedbook.operators.dedupe import drop_exact_duplicates
from deedbook.sources.formats import from_rows

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def first_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_col``. Each task keeps only its local top ``n``, avoiding a full sort."""
    return df.orderBy(order_col).limit(n)


def last_values(df: DataFrame, col_name: str, order_col: str, n: int) -> DataFrame:
    """Return the last ``n`` non-null values of a column, sorted by ``order_col`` ascending."""
    return (
        df.select(order_col, col_name)
        .dropna(subset=[col_name])
        .orderBy(F.desc(order_col))
        .limit(n)
        .orderBy(order_col)
    )


def value_counts(df: DataFrame, col_name: str, order_col: str) -> DataFrame:
    """Return ``row_count`` and ``first_<order_col>`` for each distinct value of a column, including null."""
    return df.groupBy(col_name).agg(
        F.count("*").alias("row_count"), F.min(order_col).alias(f"first_{order_col}")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Count each column's rows, nulls (including NaN), empty strings, distinct values and occurrences of its mode."""
    normalized = map_columns(df, plain_number, columns_of_type(df, FLOATS))
    as_strings = normalized.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in df.columns)
    )
    counts = (
        as_strings.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = [{"column_name": name, "count": 0} for name in df.columns]
    return (
        union_by_name(
            [
                counts,
                from_rows(
                    df.sparkSession, zero_counts, "column_name string, count bigint"
                ),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(if(value = '', count, 0)) AS empty_count"),
            F.count("value").alias("distinct_count"),
            F.expr("max(if(value IS NULL, 0, count)) AS top_count"),
        )
    )


def approx_distinct(
    df: DataFrame, col_names: Sequence[str], group_col: str
) -> DataFrame:
    """Return ``value_rows`` and ``distinct_estimate`` per column and group, plus totals where ``group_col`` is null.

    Totals merge the per-group HyperLogLog sketches. Values are hashed first because the sketch would skip ``''``.
    """

    def summarize(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(column(name).isNotNull(), F.xxhash64(column(name))), _SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("rows"),
            sketch.alias("sketch"),
        )

    sketches = (
        df.groupBy(group_col)
        .agg(F.array(*map(summarize, col_names)).alias("columns"))
        .select(group_col, F.inline("columns"))
    )
    with_totals = sketches.withColumn(
        group_col, F.explode(F.array(F.col(group_col), F.lit(None)))
    )
    zero_counts = [{"column_name": name, "rows": 0} for name in col_names]
    return (
        union_by_name(
            [
                with_totals,
                from_rows(
                    df.sparkSession, zero_counts, "column_name string, rows bigint"
                ),
            ]
        )
        .groupBy("column_name", group_col)
        .agg(
            F.sum("rows").alias("value_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_quantiles(
    df: DataFrame, col_name: str, group_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and the named quantiles per group, within 0.01% rank error. Ignores null and NaN."""
    stats = (
        without_nan(df.select(group_col, col_name))
        .dropna(subset=[col_name])
        .groupBy(group_col)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(col_name, list(quantiles.values())).alias("found"),
        )
    )
    return stats.select(
        group_col,
        "value_count",
        *(F.col("found")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def delivery_counts(landing: DataFrame) -> DataFrame:
    """Return row counts for each delivery before and after removing exact duplicates."""
    return (
        drop_exact_duplicates(landing, count_as="copies")
        .groupBy("loaded_at")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.expr("sum(copies) - count(*) AS rows_removed"),
            F.count_distinct("id").alias("distinct_ids"),
            F.expr("sum(if(id IS NULL, copies, 0)) AS null_id_rows"),
        )
    )


def unparsed_values(landing: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct dates and flags that fail to parse: ``column_name``, ``raw_value``, ``kind``, ``row_count``.

    Blank strings and placeholders like ``None`` count as missing values for dates, but as parse failures for flags.
    """
    kinds = dict.fromkeys(entity.dates, "date") | dict.fromkeys(entity.flags, "flag")

    def detect_failure(name: str, kind: str) -> Column:
        raw = F.col("_raw")[name]
        text = (
            shortest_decimal(raw)
            if isinstance(landing.schema[name].dataType, NumericType)
            else raw.cast("string")
        )
        record = F.struct(
            F.lit(name).alias("column_name"),
            text.alias("raw_value"),
            F.lit(kind).alias("kind"),
        )
        return F.when(raw.isNotNull() & column(name).isNull(), record)

    parsed = parse_values(
        without_nan(landing.select(*kinds)).withColumn("_raw", F.struct(*kinds)), entity
    )
    failures = parsed.select(
        F.inline(
            F.array_compact(F.array(*(detect_failure(*item) for item in kinds.items())))
        )
    )
    return (
        failures.where((F.col("kind") == "flag") | ~is_missing_date(F.col("raw_value")))
        .groupBy("column_name", trim(F.col("raw_value")).alias("raw_value"), "kind")
        .agg(F.count("*").alias("row_count"))
    )


def find_unparsed_dates(
    landing: DataFrame, entity: Entity, layouts: Sequence[Layout]
) -> DataFrame:
    """Return ``row_no``, ``column_name`` and the trimmed ``raw_value`` for each date the default parser rejects.

    ``layout_no`` is the first match in ``layouts`` and ``recovered`` is the parsed value; both are null if none match.
    """
    raw = F.col("raw_value")
    values = landing.unpivot("row_no", list(entity.dates), "column_name", "raw_value")
    unparsed = values.where(
        parse_timestamp(raw).isNull() & ~is_missing_date(raw)
    ).withColumn("raw_value", trim(raw))
    layout_match = match_first_layout(raw, layouts)
    return unparsed.withColumns(
        {"layout_no": layout_match["number"], "recovered": layout_match["reading"]}
    )
