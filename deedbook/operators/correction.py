"""Queries on the correction cache, an append-only log of notes and a language model's answers.

The entry with the highest ``seq`` takes precedence for each note. A null correction is a cache miss, while the strings
``''`` and ``'None'`` are valid answers. Null and empty notes are never looked up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.entities import CORRECTION, NOTE
from deedbook.functions.text import has_text
from deedbook.operators.columns import union_by_name
from deedbook.operators.joins import lookup
from deedbook.sources.scratch import write_scratch

# Size limit for broadcasting the cached answers that a batch needs.
MAX_BROADCAST_BYTES = 64 << 20
_ENTRY_OVERHEAD_BYTES = 48


def answers(cache: DataFrame) -> DataFrame:
    """Return the cache as a lookup table: one row per answered ``note``, with its latest ``answer``."""
    latest = cache.groupBy(F.col(NOTE).alias("note")).agg(
        F.max_by(CORRECTION, "seq").alias("answer")
    )
    return latest.where(has_text(F.col("note")) & F.col("answer").isNotNull())


def materialize_answers(notes: DataFrame, cache: DataFrame) -> DataFrame:
    """Materialize the :func:`answers` for a column of ``notes``, adding a broadcast hint if they are small enough."""
    matched_answers = answers(cache.join(notes.toDF(NOTE), NOTE, "left_semi"))
    entry_bytes = (
        F.octet_length("note") + F.octet_length("answer") + _ENTRY_OVERHEAD_BYTES
    )
    scratch = write_scratch(matched_answers, size=F.zeroifnull(F.sum(entry_bytes)))
    return (
        F.broadcast(scratch.read())
        if scratch.metrics["size"] <= MAX_BROADCAST_BYTES
        else scratch.read()
    )


def with_cached_answers(
    df: DataFrame,
    name: str,
    cache: DataFrame,
    output: str,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Add the cached answer for the column ``name`` as ``output``, or null on a cache miss.

    Pass all of the column's values as ``notes`` to prefilter the cache, so its size alone does not force a shuffle of
    ``df``.
    """
    lookup_df = answers(cache) if notes is None else materialize_answers(notes, cache)
    return lookup(df, lookup_df.withColumnRenamed("answer", output), {name: "note"})


def apply_corrections(
    df: DataFrame, name: str, cache: DataFrame, notes: DataFrame | None = None
) -> DataFrame:
    """Replace each value with its answer from :func:`with_cached_answers`, non-recursively. Misses are unchanged."""
    joined = with_cached_answers(df, name, cache, "_answer", notes)
    return joined.withColumn(name, F.coalesce("_answer", name)).drop("_answer")


def trace_corrections(
    df: DataFrame, name: str, cache: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Add the ``corrected`` value and its ``origin``: ``cache``, ``model`` (from ``new_entries``) or ``blank``."""
    cached_answers = answers(cache).withColumn("origin", F.lit("cache"))
    model_answers = new_entries.select(
        F.col(NOTE).alias("note"),
        F.col(CORRECTION).alias("answer"),
        F.lit("model").alias("origin"),
    )
    result_cols = {
        "corrected": F.coalesce("answer", name),
        "origin": F.coalesce("origin", F.lit("blank")),
    }
    return (
        lookup(df, cached_answers.unionByName(model_answers), {name: "note"})
        .withColumns(result_cols)
        .drop("answer")
    )


def find_cache_misses(df: DataFrame, name: str, cache: DataFrame) -> DataFrame:
    """Return each distinct value of a column that has no cached answer, as ``note``, with its number of ``rows``."""
    lookup_keys = df.select(
        F.col(name).alias(NOTE), has_text(F.col(name)).alias("_wanted")
    )
    return (
        union_by_name(
            [lookup_keys.groupBy(NOTE).agg(F.count_if("_wanted").alias("rows")), cache]
        )
        .groupBy(F.col(NOTE).alias("note"))
        .agg(F.sum("rows").alias("rows"), F.max_by(CORRECTION, "seq").alias("answer"))
        .where("rows > 0 AND answer IS NULL")
        .drop("answer")
    )


def find_frequent_misses(
    df: DataFrame, name: str, cache: DataFrame, min_fraction: float
) -> DataFrame:
    """Filter :func:`find_cache_misses` to notes with at least ``min_fraction`` of all missed rows (``miss_rows``)."""
    cache_misses = find_cache_misses(df, name, cache)
    with_total = cache_misses.withColumn(
        "miss_rows", cache_misses.agg(F.sum("rows")).scalar()
    )
    return with_total.where(F.col("rows") / F.col("miss_rows") >= min_fraction)


def compute_cache_coverage(
    note_counts: DataFrame, cache: DataFrame, period: str
) -> DataFrame:
    """Estimate model requests per period from ``note_counts``, the number of ``rows`` per period and ``note``.

    Returns ``value_rows``, ``hit_rows``, ``hit_rate`` and ``new_requests`` (cache misses first seen in the period).
    """
    lookup_results = with_cached_answers(note_counts, "note", cache, "answer").select(
        period,
        "note",
        "rows",
        has_text(F.col("note")).alias("wanted"),
        F.col("answer").isNotNull().alias("hit"),
    )
    # The extra grouping set on note finds each note's first period without a second pass.
    grouped = lookup_results.groupingSets([[period], ["note"]], period, "note").agg(
        (F.grouping(period) == 1).alias("is_note"),
        F.min(period).alias("earliest"),
        F.expr("sum(if(wanted, rows, 0)) AS value_rows"),
        F.expr("sum(if(hit, rows, 0)) AS hit_rows"),
    )
    period_totals = grouped.groupBy(F.col("earliest").alias(period)).agg(
        F.expr("sum(value_rows) FILTER (WHERE NOT is_note) AS value_rows"),
        F.expr("sum(hit_rows) FILTER (WHERE NOT is_note) AS hit_rows"),
        F.expr("count_if(is_note AND value_rows > hit_rows) AS new_requests"),
    )
    hit_rate = F.try_divide("hit_rows", "value_rows").alias("hit_rate")
    return period_totals.select(
        period, "value_rows", "hit_rows", hit_rate, "new_requests"
    )


def compact_entries(cache: DataFrame) -> DataFrame:
    """Return the latest entry for each note, with counts of its ``entries`` and ``distinct_corrections``."""
    correction_counts = (
        cache.where(has_text(F.col(NOTE)))
        .groupBy(NOTE, F.col(CORRECTION).alias("answer"))
        .agg(F.max("seq").alias("last_seq"), F.count("*").alias("copies"))
    )
    return correction_counts.groupBy(NOTE).agg(
        F.max("last_seq").alias("seq"),
        F.max_by("answer", "last_seq").alias(CORRECTION),
        F.sum("copies").alias("entries"),
        F.count("answer").alias("distinct_corrections"),
    )
