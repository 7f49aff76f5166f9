"""Quality classification that combines document scores with site-level priors, using hierarchical empirical Bayes.

A host's rate of good documents is modeled as Beta distributed around the corpus rate, and each path's rate around its
host's. The prior strengths are estimated from the corpus. Estimates for sites with many documents therefore stay close
to the observed rate, while those for sparse sites are shrunk towards the parent level.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.frames import (
    Columns,
    prepare_join_side,
    whole_text,
    with_computed_columns,
)
from deedbook.llm.quality_model import QualityModel
from deedbook.llm.texts import TextBatch
from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize, write_scratch

# Bounds on the prior strength: the weight of the parent level, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
# Clip site priors away from 0 and 1 so that a document's own score can still outweigh them.
MIN_PRIOR = 0.01


def classify_with_sites(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each input row, returning ``doc_id``, the columns from :func:`pool_evidence`, and ``kept``.

    ``host`` and ``path`` identify a document's source, such as a URL's host and first path segment. A document is kept
    if its ``quality`` is at least ``threshold``; a document with no words has quality 0. ``fingerprint`` distinguishes
    rows with duplicate or null ids. Duplicate rows are counted separately. Other columns are ignored, and empty input
    gives empty output. Texts are read once and never shuffled; scoring one needs about 40 times its size in task memory.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {"probability": model.probabilities(TextBatch(texts))}

    site_cols = (host.cast("string").alias("host"), path.cast("string").alias("path"))
    keyed_df = docs.select(
        "doc_id", _fingerprint(host, path).alias("fingerprint"), *site_cols, "text"
    )
    scored_df = materialize(
        with_computed_columns(
            keyed_df, "probability double", score_batch, whole_text()
        ).drop("text")
    )
    return pool_evidence(scored_df, model.prior).withColumn(
        "kept", F.col("quality") >= threshold
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_with_sites` keeps, unchanged."""
    classified_df = classify_with_sites(docs, model, host, path, threshold)
    rejected_df = prepare_join_side(
        classified_df.where(~F.col("kept")).select("doc_id", "fingerprint")
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected_df["doc_id"]) & (
        _fingerprint(host, path) == rejected_df["fingerprint"]
    )
    return docs.join(rejected_df, join_condition, "left_anti")


def pool_evidence(scored_df: DataFrame, prior: float) -> DataFrame:
    """Adjust each row's ``probability``, which assumes a base rate ``prior`` of good documents, for its site.

    Adds ``host_quality`` and ``path_quality``, the posterior rates of good documents for the row's ``host`` and
    ``path``, and ``quality``, the row's probability with ``path_quality`` replacing ``prior``. To avoid double
    counting, the path posterior excludes the row itself, and the host posterior, which is its prior, excludes that
    path. A null host or path forms its own group. A probability of exactly 0 marks a row with no content, which stays
    at 0 and does not contribute to its site's statistics.
    """
    probability = F.col("probability")
    has_content = (probability > 0).cast("long")
    path_aggs = (
        F.sum(has_content).alias("n"),
        F.sum(probability).alias("good"),
        F.sum(probability * probability).alias("squares"),
    )
    totals = {name: F.sum(name) for name in ("n", "good", "squares")}
    path_stats = write_scratch(
        scored_df.groupBy("host", "path").agg(*path_aggs), **totals
    )
    total_good = path_stats.metrics["good"] or 0
    total_rows = path_stats.metrics["n"] or 0
    corpus_rate = (total_good + prior) / (total_rows + 1)

    hosts_df = materialize(
        path_stats.read()
        .groupBy("host")
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    paths_df = lookup(
        path_stats.read(),
        hosts_df.selectExpr("host", "n AS host_n", "good AS host_good"),
        ["host"],
    )
    host_strength = _estimate_prior_strength(
        hosts_df, F.lit(total_good), F.lit(max(total_rows, 1))
    )
    path_strength = _estimate_prior_strength(
        paths_df, F.col("host_good"), F.col("host_n")
    )

    host_quality = _smoothed_rate(
        F.col("host_good") - F.col("good"),
        F.col("host_n") - F.col("n"),
        corpus_rate,
        host_strength,
    )
    path_quality = _smoothed_rate(
        F.col("good") - probability,
        F.col("n") - has_content,
        host_quality,
        path_strength,
    )
    site_prior = F.least(
        F.greatest(path_quality, F.lit(MIN_PRIOR)), F.lit(1 - MIN_PRIOR)
    )
    good_weight = probability * site_prior / prior
    poor_weight = (1 - probability) * (1 - site_prior) / (1 - prior)
    # Floating-point sums depend on order; round so that this does not flip a classification between runs.
    quality = F.round(good_weight / (good_weight + poor_weight), 9)
    quality_cols = {
        "host_quality": host_quality,
        "path_quality": path_quality,
        "quality": quality,
    }
    return (
        lookup(scored_df, prepare_join_side(paths_df), ["host", "path"])
        .withColumns(quality_cols)
        .select(*scored_df.columns, *quality_cols)
    )


def _smoothed_rate(
    good: Column, n: Column, prior_mean: Column | float, prior_strength: float
) -> Column:
    return (good + prior_strength * prior_mean) / (n + prior_strength)


def _estimate_prior_strength(
    groups_df: DataFrame, parent_good: Column, parent_n: Column
) -> float:
    """Estimate the parent level's pseudo-count as the ratio of within-group to true between-group variance.

    Both are method-of-moments estimates from an unbalanced one-way ANOVA.
    """
    n, mean = F.col("n"), F.col("good") / F.col("n")
    sibling_fraction = 1 - n / parent_n
    moments_df = groups_df.where(n > 0).agg(
        F.try_divide(F.sum(F.col("squares") - n * mean * mean), F.sum(n - 1)).alias(
            "within"
        ),
        F.sum(n * (mean - parent_good / parent_n) ** 2).alias("scatter"),
        F.sum(sibling_fraction).alias("freedom"),
        F.sum(n * sibling_fraction).alias("weight"),
    )
    within_var, between_sum_squares, degrees_of_freedom, weight = moments_df.first()
    between_var = (
        (between_sum_squares - degrees_of_freedom * within_var) / weight
        if within_var is not None and weight
        else 0
    )
    return min(
        MAX_STRENGTH,
        max(
            MIN_STRENGTH, within_var / between_var if between_var > 1e-12 else math.inf
        ),
    )


def _fingerprint(host: Column, path: Column) -> Column:
    return F.xxhash64(
        F.col("text").cast("string"),
        host.cast("string"),
        host.isNull(),
        path.cast("string"),
    )
