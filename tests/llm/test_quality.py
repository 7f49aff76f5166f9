"""Tests for the quality classifier, quality rules and site-level pooling."""

import math
from functools import reduce
from itertools import pairwise
from random import Random
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deedbook.llm.arrays import GOLDEN_GAMMA
from deedbook.llm.quality_model import FEATURE_BITS, fit_quality_model
from deedbook.llm.quality_rules import apply_quality_rules
from deedbook.llm.site_quality import drop_low_quality, pool_evidence
from deedbook.llm.texts import TextBatch
from deedbook.llm.training import SampleLimit, collect_examples, held_out
from tests.conftest import require_test_data_dir
from tests.llm.corpus import documents, junk, generate_text
from tests.support import get_executed_plan, create_df, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    docs_df = documents(
        spark,
        [junk(rng, 50) if i % 4 == 0 else generate_text(rng, 50) for i in range(120)],
    )
    return fit_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")
    )


def test_probabilities_are_accurate_and_calibrated_on_held_out_documents(spark):
    docs_df, labels_df = (
        spark.read.parquet(f"{require_test_data_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where(~held_out()))
    scored_rows = records(
        apply_quality_rules(docs_df.join(labels_df.where(held_out()), "doc_id"), model)
    )
    assert (
        fmean((row["probability"] - row["quality"]) ** 2 for row in scored_rows) < 0.03
    )
    assert fmean(
        row["probability"] - row["quality"] for row in scored_rows
    ) == pytest.approx(0, abs=0.03)


def test_rules_have_inclusive_thresholds_and_do_not_shuffle(spark, model):
    words = [f"{generate_text(Random(i), 1)}{i}" for i in range(100)]
    word_lists = [
        words[:19],
        words[:20],
        words[:85] + words[:15],
        words[:84] + words[:15],
    ]
    scored_df = apply_quality_rules(documents(spark, map(" ".join, word_lists)), model)
    assert collect_sorted_tuples(scored_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]
    plan = get_executed_plan(scored_df.where("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [generate_text(Random(i), 20) for i in range(200)] + ["x" * 9000]
    ).withColumn("label", F.lit(1))
    assert (
        len(collect_examples(docs_df, docs_df, "label", SampleLimit(documents=30)))
        == 30
    )
    sample_a, sample_b = (
        collect_examples(
            docs_df.repartition(n), docs_df, "label", SampleLimit(text_bytes=9500)
        )
        for n in (1, 5)
    )
    assert (
        sample_a == sample_b
        and 9000 < sum(map(len, sample_a["text"].to_pylist())) <= 9500
        and len(sample_a) > 50
    )


def test_pooling_shifts_borderline_documents_and_shrinks_sparse_sites(spark):
    site_counts = {
        ("good", "a"): (190, 10),
        ("good", "spam"): (10, 90),
        ("poor", "a"): (10, 190),
        (None, None): (0, 1),
    }
    rows = [
        (*site, p)
        for site, (num_good, num_poor) in site_counts.items()
        for p in [0.99] * num_good + [0.01] * num_poor + [0.5, 0.0]
    ]
    pooled_df = pool_evidence(
        create_df(spark, rows, "host string, path string, probability double"),
        prior=0.5,
    )
    quality = {
        tuple(row[:3]): row[3]
        for row in collect_sorted_tuples(
            pooled_df, "host", "path", "probability", "quality"
        )
    }
    assert quality["good", "a", 0.5] == pytest.approx(0.94, abs=0.02)
    assert (
        quality["poor", "a", 0.5]
        < quality["good", "spam", 0.5]
        < 0.15
        < 0.25
        < quality[None, None, 0.5]
    )
    assert (
        quality["poor", "a", 0.99]
        > 0.5
        > quality["good", "a", 0.01]
        > quality["good", "a", 0.0]
        == 0
    )


def test_pooled_quality_matches_row_by_row_reference(spark):
    def estimate_prior_strength(parent_groups):
        groups = [
            (group, sum(siblings, []))
            for siblings in parent_groups
            for group in siblings
        ]
        within_var = sum(
            (p - fmean(group)) ** 2 for group, _ in groups for p in group
        ) / sum(len(group) - 1 for group, _ in groups)
        between_ss = sum(
            len(group) * (fmean(group) - fmean(parent)) ** 2 for group, parent in groups
        )
        size_factors = [
            (len(group), 1 - len(group) / len(parent)) for group, parent in groups
        ]
        return (
            within_var
            * sum(n * factor for n, factor in size_factors)
            / (between_ss - within_var * sum(factor for _, factor in size_factors))
        )

    def shrink_mean(values, prior_mean, prior_strength):
        return (sum(values) + prior_strength * prior_mean) / (
            len(values) + prior_strength
        )

    rng = Random(3)
    sites = [
        [[rng.betavariate(1 + h, 1 + p) for _ in range(4 + 9 * p)] for p in range(3)]
        for h in range(4)
    ]
    rows = [
        (h, p, prob)
        for h, host in enumerate(sites)
        for p, path in enumerate(host)
        for prob in path
    ]
    host_strength = estimate_prior_strength([[sum(host, []) for host in sites]])
    path_strength = estimate_prior_strength(sites)
    pooled_df = pool_evidence(
        create_df(spark, rows, "host int, path int, probability double"), prior=0.4
    )
    for h, p, prob, quality in collect_sorted_tuples(
        pooled_df, "host", "path", "probability", "quality"
    ):
        global_mean = shrink_mean([row[2] for row in rows], 0.4, 1)
        host_mean = shrink_mean(
            [row[2] for row in rows if row[0] == h and row[1] != p],
            global_mean,
            max(host_strength, 2),
        )
        path_mean = shrink_mean(
            [other for other in sites[h][p] if other != prob],
            host_mean,
            max(path_strength, 2),
        )
        assert quality / (1 - quality) == pytest.approx(
            prob / (1 - prob) * path_mean / (1 - path_mean) * 1.5, rel=1e-5
        )


def test_probabilities_match_reference_sum_of_ngram_weights(spark, model):
    def get_weight(*ngram):
        ngram_hash = reduce(lambda acc, x: acc * int(GOLDEN_GAMMA) + x, ngram)
        return float(
            model.weights[ngram_hash * int(GOLDEN_GAMMA) % 2**64 >> 64 - FEATURE_BITS]
        )

    texts = [generate_text(Random(1), 30, "de"), junk(Random(2), 20), "so so", "😀"]
    for text, probability in collect_sorted_tuples(
        apply_quality_rules(documents(spark, texts), model), "text", "probability"
    ):
        word_batches = (TextBatch(pa.array([word])) for word in text.split())
        word_hashes, code_points = [
            int(batch.hashes(batch.words())[0]) for batch in word_batches
        ], [*map(ord, f"{text}\n")]
        word_score = sum(map(get_weight, word_hashes)) + sum(
            get_weight(0) if a == b else get_weight(a, b)
            for a, b in pairwise(word_hashes)
        )
        trigram_weights = [
            get_weight(*code_points[i : i + 3]) for i in range(len(code_points) - 2)
        ]
        margin = (
            model.weights[-1]
            + word_score / (len(word_hashes) + 10)
            + 4 * sum(trigram_weights) / (len(trigram_weights) + 60)
        )
        assert probability == pytest.approx(
            1 / (1 + math.exp(-model.calibration @ [margin, 1])), abs=1e-5
        )


def test_rows_with_duplicate_or_null_ids_are_scored_individually(spark, model):
    clean_text = generate_text(Random(5), 60)
    junk_text = junk(Random(5), 60)
    docs_df = create_df(
        spark,
        [
            (1, clean_text),
            (1, junk_text),
            (None, clean_text),
            (None, junk_text),
            (2, None),
        ],
        "doc_id long, text string",
    )
    assert collect_sorted_tuples(
        drop_low_quality(docs_df, model, F.lit(None), F.lit(None))
    ) == [(None, clean_text), (1, clean_text)]
