"""Tests for periodic run detection against a brute-force comparison at every lag. The repetitive texts are synthetic."""

from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedbook.llm import periodic_runs
from deedbook.llm.periodic_runs import RunRule, find_periodic_runs, strongest_run
from tests.llm import by_hand
from tests.llm.corpus import documents
from tests.support import get_executed_plan, create_df, records, collect_sorted_tuples


def generate_nested_repeats(rng, depth):
    """Generate nested word repetitions, some truncated or interrupted by a noise word."""
    if not depth:
        return rng.choices(["a", "b", "A", "é"], k=rng.randint(1, 3))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    words = (pattern * 6)[: rng.randint(len(pattern), 6 * len(pattern))]
    words.insert(rng.randint(0, len(words)), rng.choice(["", "", "x"]))
    return list(filter(None, words))


def get_run_tuples(row):
    return [(run["start"], run["length"], run["period"]) for run in row["runs"]]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(20, 3)], ids=str)
def test_runs_match_brute_force(spark, rule):
    rng = Random(3)
    texts = [
        rng.choice(" \n\t").join(generate_nested_repeats(rng, rng.randint(1, 4)))
        for _ in range(400)
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(50)]
    texts += [" ".join(str(i.bit_count() % 2) for i in range(4096))]
    results = records(find_periodic_runs(documents(spark, texts), rule))
    assert max(period for row in results for _, _, period in get_run_tuples(row)) > 175
    for row in results:
        words = row["text"].split()
        expected = by_hand.periodic_runs(words, rule.min_words, rule.min_repeats)
        assert (get_run_tuples(row), row["collapsed"]) == (
            expected,
            by_hand.collapsed(words, expected),
        )


def test_detects_every_period_at_minimum_length_but_not_below(spark):
    cases = [
        (period, RunRule().least_length(period) - delta)
        for period in range(1, 180)
        for delta in (0, 1)
    ]
    texts = [
        " ".join(["before", *(f"w{i % period}" for i in range(length)), "after"])
        for period, length in cases
    ]
    results = sorted(
        records(find_periodic_runs(documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    assert [get_run_tuples(row) for row in results[::2]] == [
        [(1, length, period)] for period, length in cases[::2]
    ]
    assert not any(row["runs"] for row in results[1::2])


def test_handles_edge_case_rows_and_runs_do_not_span_documents(spark):
    texts = [None, "", " \r\n", "a a a", "a a a", "a\xa0a " * 6, "a\xa0a " * 6]
    docs_df = create_df(
        spark,
        [(None, text, 1, 1) for text in texts],
        "doc_id long, text string, runs int, Collapsed int",
    )
    result_df = find_periodic_runs(docs_df.coalesce(1))
    assert [(get_run_tuples(row), row["collapsed"]) for row in records(result_df)] == [
        *[([], "")] * 3,
        *[([], "a a a")] * 2,
        *[([(0, 6, 1)], "a\xa0a")] * 2,
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert find_periodic_runs(docs_df.limit(0)).isEmpty()


def test_long_run_is_extended_only_once():
    words = np.arange(1_000_000) % 7
    with mock.patch.object(
        periodic_runs, "_common_prefix", wraps=periodic_runs._common_prefix
    ) as common_prefix_spy:
        assert list(
            periodic_runs._iter_runs(words, np.array([0, len(words)]), RunRule())
        ) == [(0, 7, len(words))]
    assert common_prefix_spy.call_count == 1


def test_strongest_run_has_most_repeats_and_ties_resolve_to_earliest(spark):
    texts = ["a b " * 6 + "c " * 6, "c " * 6 + "a b " * 6 + "a", "no run"]
    result_df = find_periodic_runs(documents(spark, texts)).withColumn(
        "best", strongest_run(F.col("runs"))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "best.*") == [
        (0, 0, 12, 2),
        (1, 6, 13, 2),
        (2, None, None, None),
    ]


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)
