"""Tests for the Jaccard join against a brute-force all-pairs comparison. All texts and edits are synthetic."""

from random import Random

import numpy as np
import pytest

from deedbook.llm import jaccard_join
from deedbook.llm.jaccard_join import (
    JaccardConfig,
    jaccard_components,
    find_similar_pairs,
)
from deedbook.llm.sparse_product import count_overlaps
from tests.llm import by_hand
from tests.llm.corpus import documents, generate_text
from tests.llm.test_near_duplicates import generate_overlapping_texts
from tests.support import assert_same_rows, create_df, records, collect_sorted_tuples


@pytest.fixture
def narrow_stripes(monkeypatch):
    monkeypatch.setattr(jaccard_join, "STRIPE_ROWS", 8)
    monkeypatch.setattr("deedbook.llm.frames.BROADCAST_BYTES", 0)


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    matrix = (rng.random((70, 6000)) < rng.random(6000) ** 2).astype(np.int64)
    rows, columns = np.nonzero(matrix)
    assert (
        count_overlaps(rows, -7 * columns, len(matrix)) == np.triu(matrix @ matrix.T, 1)
    ).all()


@pytest.mark.usefixtures("narrow_stripes")
def test_components_match_brute_force_with_oversized_blocks(spark):
    docs_df = documents(spark, generate_overlapping_texts())
    expected = by_hand.find_jaccard_components(records(docs_df))
    assert 10 < len({row["component_id"] for row in expected}) < len(expected) / 2
    assert_same_rows(jaccard_components(docs_df), expected)


@pytest.mark.usefixtures("narrow_stripes")
@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 15)])
def test_similar_pairs_match_brute_force_on_small_vocabulary(spark, width, percent):
    rng = Random(width)
    texts = sorted(
        {
            " ".join(rng.choices("abcdefghijklmn", k=rng.randint(1, 20)))
            for _ in range(150)
        }
    )
    result = find_similar_pairs(
        documents(spark, texts + texts[:3]), JaccardConfig(width, percent)
    )
    expected = by_hand.find_jaccard_edges(
        [by_hand.build_shingle_set(text, width) for text in texts], percent
    )
    assert len(expected) > 10
    assert collect_sorted_tuples(result.pairs, "a", "b", "overlap") == sorted(
        (*pair, overlap) for pair, overlap in expected.items()
    )
    duplicates_df = result.members.where("doc_id <> representative")
    assert collect_sorted_tuples(duplicates_df, "doc_id", "representative") == [
        (len(texts) + i, i) for i in range(3)
    ]


@pytest.mark.usefixtures("narrow_stripes")
def test_assigns_two_tiles_per_near_duplicate_and_none_for_shared_boilerplate(
    spark, monkeypatch
):
    rng = Random(5)
    tile_counts = []
    original_multiply = jaccard_join._Matrix.multiply

    def multiply_spy(matrix, placed, pick):
        tile_counts.append(sum(len(row["tiles"]) for row in records(placed)))
        return original_multiply(matrix, placed, pick)

    monkeypatch.setattr(jaccard_join._Matrix, "multiply", multiply_spy)
    base_text = generate_text(rng, 200)
    boilerplate = generate_text(rng, 100)
    texts = [f"{base_text} {i}" for i in range(600)] + [
        f"{boilerplate} {generate_text(rng, 20)}" for _ in range(600)
    ]
    components_df = jaccard_components(documents(spark, texts))
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (i, i * (i >= 600)) for i in range(1200)
    ]
    assert sum(tile_counts) == 2 * 600


def test_link_counts_match_brute_force(spark):
    rng = Random(3)
    texts = [
        None,
        "",
        "",
        *rng.choices(
            [" ".join(rng.sample("abcdefg", 4 + i % 3)) for i in range(30)], k=80
        ),
    ]
    edges = by_hand.find_jaccard_edges(
        [by_hand.build_shingle_set(text, 1) for text in texts], 80
    )
    docs_df = create_df(
        spark,
        [*enumerate(texts), (5, texts[5]), (None, texts[5])],
        "doc_id long, text string",
    )
    link_counts_df = find_similar_pairs(
        docs_df, JaccardConfig(shingle_words=1)
    ).link_counts()
    expected = [
        (doc_id, sum(doc_id in pair for pair in edges))
        for doc_id in sorted([*range(len(texts)), 5])
    ]
    assert collect_sorted_tuples(link_counts_df, "doc_id", "n_links") == [
        (None, 0),
        *expected,
    ]


def test_heavily_duplicated_row_does_not_inflate_tiles(spark):
    docs_df = spark.range(60_000).selectExpr(
        "least(id, 1) AS doc_id", "if(id = 0, 'ONE TEXT', 'one text') AS text"
    )
    assert collect_sorted_tuples(
        jaccard_components(docs_df).groupBy("component_id").count()
    ) == [(0, 60_000)]


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    full_text = " ".join(words)
    at_threshold = "\n".join(words[:84]).upper()
    below_threshold = " ".join(words[21:])
    rows = [
        (5, full_text),
        (5, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
        (6, None),
        (7, None),
        (8, " \t"),
    ]
    rows += [
        (9, "Two words"),
        (10, "two\r\nWORDS"),
        (11, "two words É"),
        (12, "two words é"),
        (3, "two words"),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", "1 AS size", "1 AS node", "1 AS digest"
    )
    assert collect_sorted_tuples(jaccard_components(docs_df)) == [
        *[
            (None, 100, None),
            (2, 80, 2),
            (3, 1, 3),
            (3, 79, 3),
            (5, 100, 2),
            (5, 100, 2),
            (6, 0, 6),
            (7, 0, 7),
        ],
        *[(8, 0, 8), (9, 1, 3), (10, 1, 3), (11, 1, 11), (12, 1, 12)],
    ]
