"""Tests for decontamination: passage offsets in the original text and single-automaton scans at any benchmark size."""

from random import Random

import pyarrow as pa
import pytest

from deedbook.llm.decontamination import (
    _tokenize_and_hash,
    _ContaminationScanner,
    drop_contaminated,
    find_contamination,
)
from deedbook.llm.texts import TextBatch
from tests.llm import by_hand
from tests.llm.corpus import documents, generate_text
from tests.support import get_executed_plan, create_df, records, collect_sorted_tuples


def test_passage_offsets_refer_to_original_text(spark):
    benchmark_df = create_df(
        spark,
        [(7, "What is é, here?", "Forty two")],
        "item_id int, question string, answer string",
    )
    text = "😀 …so: WHAT  is\n(é) here -- forty-two! Forty twofold."
    (row,) = records(
        find_contamination(
            documents(spark, [text]), benchmark_df, fields=["question", "answer"]
        )
    )
    assert [text[span["start"] : span["end"]] for span in row["passages"]] == [
        "WHAT  is\n(é) here",
        "forty-two",
    ]
    assert (row["n_hit"], row["item_ids"]) == (6, ["7"])


def test_drops_document_at_exactly_five_percent_contamination(spark):
    docs_df = documents(spark, ["needle" + " hay" * 19, "needle" + " hay" * 20, None])
    benchmark_df = create_df(spark, [(None, "needle")], "item_id int, text string")
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == [(1,), (2,)]


def test_finds_overlapping_items_and_rejects_oversized_benchmark(spark):
    words = generate_text(Random(3), 400).split()
    items = [
        (i, " ".join(words[start : start + 20]))
        for i, start in enumerate([0, 10, 15, 35, 100, 102, 300])
    ]
    benchmark_df = create_df(spark, items, "item_id int, text string")
    docs_df = documents(spark, [" ".join(words), " ".join(words[5:120]), "clean", None])
    docs_df = docs_df.union(docs_df)
    ngram_index = by_hand.index_benchmark_ngrams(records(benchmark_df))
    for row in records(find_contamination(docs_df, benchmark_df)):
        expected = by_hand.compute_contamination(row["text"], ngram_index)
        assert (row["n_hit"], len(row["item_ids"])) == (
            expected["n_hit"],
            expected["n_items"],
        )
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(docs_df, benchmark_df, max_benchmark_bytes=300)


def test_candidate_filter_stays_selective_with_many_single_word_answers():
    scanner = _ContaminationScanner(
        pa.table({"item_id": ["1"] * 500, "text": [f"answer{i}" for i in range(500)]}),
        window=13,
    )
    _, hashes = _tokenize_and_hash(
        TextBatch(pa.array([generate_text(Random(0), 20_000) + " answer7"]))
    )
    assert 1 <= len(scanner._candidates(scanner._symbols(hashes))[0]) < 200


@pytest.mark.parametrize("window", [1, 4, 13])
def test_finds_excerpts_of_at_least_window_size_at_any_offset(spark, window):
    words = [f"w{i}" for i in range(33)]
    excerpts = [
        words[start : start + size]
        for start in range(33)
        for size in (window - 1, window, window + 1)
    ]
    docs_df = documents(spark, [" ".join(excerpt) for excerpt in excerpts]).coalesce(1)
    result_df = find_contamination(
        docs_df,
        create_df(spark, [(1, " ".join(words))], "item_id int, text string"),
        window=window,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_hit") == [
        (i, len(e) * (len(e) >= window)) for i, e in enumerate(excerpts)
    ]


def test_matches_brute_force_on_small_vocabulary(spark):
    """With a small vocabulary, anchors match almost everywhere. Many of the 300 rare words also collide with a short item's symbol."""
    rng = Random(5)
    rare_words = [f"w{i}" for i in range(300)]
    benchmark_texts = [
        " ".join(rng.choices("ab", k=size)) for size in [7, 12, 13, 14, 20, 21, 40] * 3
    ] + rare_words[:5]
    items = [{"item_id": i, "text": text} for i, text in enumerate(benchmark_texts)]
    doc_texts = [
        " ".join(rng.choices(rng.choice(["ab", rare_words]), k=rng.randrange(90)))
        for _ in range(200)
    ]
    result_df = find_contamination(
        documents(spark, doc_texts),
        create_df(spark, enumerate(benchmark_texts), "item_id int, text string"),
    )
    expected = [
        by_hand.compute_contamination(text, by_hand.index_benchmark_ngrams(items))
        for text in doc_texts
    ]
    assert collect_sorted_tuples(
        result_df.selectExpr("doc_id", "n_hit", "size(item_ids)")
    ) == [(i, row["n_hit"], row["n_items"]) for i, row in enumerate(expected)]


def test_scans_large_benchmark_without_join(spark):
    text_expr = (
        "array_join(transform(sequence(1, 50), n -> hex(hash(id, n))), ' ') AS text"
    )
    benchmark_df = spark.range(10_000).selectExpr("id AS item_id", text_expr)
    result_df = find_contamination(
        spark.range(9_999, 10_001).selectExpr("id AS doc_id", text_expr), benchmark_df
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_hit") == [
        (9_999, 50),
        (10_000, 0),
    ]
    assert "Join" not in get_executed_plan(result_df)
