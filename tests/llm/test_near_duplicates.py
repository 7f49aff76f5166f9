"""Tests for MinHash signatures against exact weighted Jaccard similarity, and for clusters against brute force."""

from random import Random

import numpy as np
import pytest

from deedbook.llm.arrays import mix64
from deedbook.llm.dart_minhash import NO_DART, compute_signatures
from deedbook.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm import by_hand
from tests.llm.corpus import documents, generate_text
from tests.support import create_df, collect_sorted_tuples


def signatures_of(weights, num_hashes):
    set_ids, elements = np.nonzero(weights)
    return compute_signatures(
        set_ids, mix64(elements), weights[set_ids, elements], len(weights), num_hashes
    )


@pytest.mark.parametrize("elements", [3, 40, 5000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).choice(
        [0, 0.3, 1, 1, 2.5, 7], (2, elements)
    )
    signature_a, signature_b = signatures_of(weights, 4000)
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_fully_populated_and_independent_of_batch():
    weights = np.array([[1.0, 0, 0], [0, 0, 0], [900, 2, 1]])
    batch_signatures = signatures_of(weights, 125)
    assert [(signature == NO_DART).sum() for signature in batch_signatures] == [
        0,
        125,
        0,
    ]
    assert (signatures_of(weights[2:], 125) == batch_signatures[2]).all()


def generate_overlapping_texts():
    """Generate chains of edited texts, plus boilerplate-heavy texts of which only some are near-duplicates."""
    rng = Random(4)
    boilerplate, texts = generate_text(rng, 100), []
    for _ in range(3):
        words = generate_text(rng, 120).split()
        for _ in range(25):
            words[rng.randrange(120)], words[rng.randrange(120)] = generate_text(
                rng, 2
            ).split()
            texts.append(" ".join(words))
    for _ in range(60):
        body = generate_text(rng, rng.randint(8, 45))
        texts += [
            f"{boilerplate} {body} {generate_text(rng, rng.randint(0, 25))}"
            for _ in range(rng.randint(1, 3))
        ]
    return rng.sample(texts, len(texts))


def test_clusters_match_brute_force_with_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr("deedbook.llm.near_duplicates.TILE_TEXTS", 8)
    monkeypatch.setattr("deedbook.llm.frames.BROADCAST_BYTES", 0)
    texts = generate_overlapping_texts()
    expected = by_hand.find_duplicate_clusters(dict(enumerate(texts)))
    assert 10 < len(set(expected.values())) < len(texts) / 2
    assert (
        dict(
            collect_sorted_tuples(
                cluster_near_duplicates(documents(spark, texts)), "doc_id", "class_id"
            )
        )
        == expected
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84]).upper()
    below_threshold = " ".join(words[21:])
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (4, None),
        (5, None),
        (None, full_text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string")
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (None, full_text),
        (1, full_text),
        (3, below_threshold),
        (4, None),
        (5, None),
    ]
