"""Tests for trust propagation against an exact solution, and for URL verdicts on small synthetic link graphs."""

from unittest import mock

import numpy as np
import pytest

from deedbook.llm import url_filter
from deedbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    filter_urls,
    extract_host_links,
    propagate_trust_scores,
)
from deedbook.session import overridden
from tests.support import (
    get_executed_plan,
    create_df,
    count_shuffled_rows,
    collect_sorted_tuples,
)


def test_scores_match_exact_personalized_pagerank(spark, monkeypatch):
    monkeypatch.setattr("deedbook.llm.url_filter.EDGES_PER_LANE", 2)
    adjacency = (np.random.default_rng(0).random((30, 30)) < 0.12) & ~np.eye(
        30, dtype=bool
    )
    edges = create_df(
        spark, np.argwhere(adjacency).tolist(), "source long, target long"
    )
    seeds = create_df(
        spark,
        [(0, ALLOW), (1, ALLOW), (1, ALLOW), (2, BLOCK)],
        "host long, verdict string",
    )
    scores = np.zeros((30, 2))
    for host, *host_scores in collect_sorted_tuples(
        propagate_trust_scores(
            edges, seeds, PropagationConfig(damping=0.4, tolerance=1e-3)
        )
    ):
        scores[host] = host_scores
    for column, (matrix, seed_hosts) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.4 * transition_matrix.T, np.isin(range(30), seed_hosts)
        )
        assert scores[:, column] == pytest.approx(expected, abs=2e-3)


def test_extracts_only_valid_external_links(spark):
    html = """<A class=x HREF = 'HTTPS://One.test/a'><a href=//two.test><a href="/own"><a href="http://me.test/">
        <!-- <a href="http://no.test"> --><script>'<a href="http://no.test">'</script><a data-href="http://no.test">"""
    pages = create_df(
        spark,
        [("http://me.test", html), ("http://me.test", html), (None, html)],
        "url string, html string",
    )
    assert collect_sorted_tuples(extract_host_links(pages)) == [
        ("me.test", "one.test"),
        ("me.test", "two.test"),
    ]


def test_classifies_hosts_using_link_graph(spark):
    links = {
        "library": ["news"],
        "news": ["scam"],
        "farm": ["scam"],
        "feeder": ["farm"],
        "scam": ["victim"],
        **dict.fromkeys(["victim", "best-casino", "alphabets", "listed", "mixed"], []),
    }
    rows = [
        (
            f"http://{host}.test/",
            "".join(f'<a href="//{target}.test">' for target in targets),
        )
        for host, targets in links.items()
    ]
    rules = [
        Rule(ALLOW, "library.test"),
        Rule(BLOCK, "scam.test"),
        Rule(BLOCK, "mixed.test", "/private/"),
    ]
    seeds = create_df(spark, [("listed.test", BLOCK)], "host string, verdict string")
    verdicts = filter_urls(
        create_df(spark, rows, "url string, html string"), rules, seeds=seeds
    )
    blocked = [
        host.removesuffix(".test")
        for (host,) in collect_sorted_tuples(
            verdicts.where("verdict = 'block'"), "host"
        )
    ]
    assert blocked == ["best-casino", "farm", "feeder", "listed", "scam"]
    assert "Python" not in get_executed_plan(verdicts)


def test_unlinked_seeds_do_not_affect_verdicts(spark):
    links = [("feeder", "farm"), ("farm", "scam"), ("scam", "victim")]
    rows = [
        (f"http://{host}.test/", f'<a href="//{target}.test">')
        for host, target in links
    ]
    pages = create_df(spark, rows, "url string, html string")
    unlinked_seeds = spark.range(5000).selectExpr(
        "concat(id, '.test') AS host", "if(id % 2 = 0, 'allow', 'block') verdict"
    )
    expected = [
        ("farm.test", BLOCK, 0.85),
        ("feeder.test", BLOCK, 0.7225),
        ("scam.test", BLOCK, 1.0),
    ]
    for seeds in (None, unlinked_seeds):
        verdicts = filter_urls(pages, [Rule(BLOCK, "scam.test")], seeds=seeds)
        assert (
            collect_sorted_tuples(verdicts, "host", "verdict", "distrust") == expected
        )


def test_small_contributions_accumulate_after_high_fan_out(spark):
    links = [
        edge
        for n in range(5000)
        for edge in [("hub", f"farm{n}"), (f"farm{n}", "scam")]
    ]
    edges = create_df(spark, links, "source string, target string")
    scores = propagate_trust_scores(
        edges, create_df(spark, [("scam", BLOCK)], "host string, verdict string")
    )
    assert collect_sorted_tuples(scores.where("host = 'hub'"), "distrust") == [
        (0.7225,)
    ]


def test_iteration_shuffles_contributions_but_not_edges(spark):
    edges = spark.range(0, 10_000, 2).selectExpr("id AS source", "id + 1 AS target")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch.object(
            url_filter, "write_scratch", wraps=url_filter.write_scratch
        ) as mock_write:
            scores = propagate_trust_scores(
                edges, create_df(spark, [(0, ALLOW)], "host long, verdict string")
            )
        assert count_shuffled_rows(mock_write.call_args.args[0]) == 2
    assert collect_sorted_tuples(scores) == [(0, 1.0, 0.0), (1, 0.85, 0.0)]
