"""Rule-based URL filtering that falls back to host reputation in the link graph when no rule matches.

Trust propagates along links from trusted hosts, as in TrustRank: good sites rarely link to bad ones. Distrust
propagates backwards from blocked hosts, as in Anti-TrustRank: a host that links to a bad site is suspect. Both are
personalised PageRank.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.frames import prepare_join_side
from deedbook.llm.urls import extract_host, extract_path
from deedbook.operators.joins import lookup
from deedbook.sources.formats import PARQUET, Written
from deedbook.sources.scratch import bucketed_for_joins, materialize, write_scratch

ALLOW, BLOCK = "allow", "block"
# Keywords of gambling, adult, drug and spam sites. A host with one of them in its name is a blocked seed.
SUSPECT_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "spam",
)
# Each host's edges are salted into groups (``lane``) of about this size, so that a hub does not skew a bucket.
EDGES_PER_LANE = 10_000

# Skips comments and scripts, and captures the host of each anchor with an absolute or scheme-relative URL.
_LINK = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the threshold for blocking a host.

    Attributes:
        damping: The fraction of its score that a host propagates, divided evenly among its neighbours.
        min_distrust: A host is blocked if its distrust reaches this and exceeds its trust. Each seed starts at 1, so
            the threshold is independent of graph size.
        tolerance: The maximum amount by which a host's score may be underestimated, regardless of graph size.
    """

    damping: float = 0.85
    min_distrust: float = 0.2
    tolerance: float = 1e-3


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to each page (``url``, ``html``).

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is null and the host's
    scores decide; equal scores allow the page. A host with a page allowed by a rule is a trusted seed. A host that a
    rule blocks entirely, or that has a suspect word in its name, is a blocked seed; blocking one path prefix implies
    nothing about the rest of the host. Pass lists too large for ``rules`` as ``seeds`` (``host``, ``verdict``).

    A page without a host scores 0 and is allowed, and null html has no links. Pages and links are deduplicated in the
    graph, but every input row gets a verdict. Existing columns with the output names are replaced, and empty input
    gives empty output. No Python runs on the executors, and a long page costs a single regex pass.
    """
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    host_rules = pages.select(host.alias("host"), path.alias("path")).select(
        "host", rule.alias("rule")
    )
    all_seeds = _derive_seeds(host_rules.where("host <> ''").distinct(), suspect_words)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "verdict").dropna())
    scores = prepare_join_side(
        propagate_trust_scores(extract_host_links(pages), all_seeds, config)
    )

    parsed = pages.withColumns({"host": host, "path": path}).drop("trust", "distrust")
    scored = parsed.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    is_suspect = (F.col("distrust") >= config.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(rule["verdict"], F.when(is_suspect, BLOCK).otherwise(ALLOW))
    return scored.withColumns({"rule": rule["name"], "verdict": verdict})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct edges from each page's host (``source``) to the other hosts it links to (``target``)."""
    targets = F.array_distinct(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINK), 1)
    )
    links = pages.select(
        extract_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    )
    edges = links.withColumn("target", extract_host(F.concat(F.lit("://"), "target")))
    return edges.where("source <> '' AND target <> '' AND source <> target").distinct()


def propagate_trust_scores(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached from ``seeds`` over the distinct ``edges``.

    Both scores solve ``score = seed + damping * sum(neighbour's score / neighbour's degree)`` and share the same joins.
    The edges are bucketed once. Each iteration propagates only the previous iteration's deltas, pre-aggregates the
    contributions before the shuffle, and is written to the shared scratch folder. The scores are the sum of all deltas.

    Each iteration adds ``damping`` times the previous deltas of hosts with edges, which bounds the residual. Iteration
    stops once the total residual is within the tolerance, because many small scores may still converge on one host.
    """
    damping = config.damping
    keys = ["verdict", "host"]
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1")
    links = materialize(edges.selectExpr("source AS host", "target AS to"))
    bidirectional = links.withColumn("verdict", F.lit(ALLOW)).union(
        links.select("to", "host", F.lit(BLOCK))
    )
    edge_weight = damping / F.count("*")
    num_salts = F.ceil(F.count("*") / EDGES_PER_LANE)
    host_stats = materialize(
        bidirectional.groupBy(*keys).agg(
            edge_weight.alias("share"), num_salts.alias("lanes")
        )
    )

    def with_salt_count(df: DataFrame, host: str) -> DataFrame:
        return lookup(
            df, host_stats.drop("share"), {"verdict": "verdict", host: "host"}
        )

    def write_deltas(deltas: DataFrame) -> Written:
        return write_scratch(
            deltas, moving=F.sum(F.when(F.col("lanes").isNotNull(), F.col("score")))
        )

    salted = lookup(bidirectional, host_stats, keys, "inner").withColumn(
        "lane", F.pmod(F.xxhash64("to"), "lanes")
    )
    steps = [
        write_deltas(
            with_salt_count(seeds.select(*keys).distinct(), "host").withColumn(
                "score", F.lit(1.0)
            )
        )
    ]
    with bucketed_for_joins(
        with_salt_count(salted.drop("lanes"), "to"), [*keys, "lane"]
    ) as bucketed_edges:
        while (steps[-1].metrics.get("moving") or 0) * damping / (
            1 - damping
        ) > config.tolerance:
            messages = (
                steps[-1]
                .read()
                .selectExpr(*keys, "score", "explode(sequence(0, lanes - 1)) AS lane")
            )
            by_target = bucketed_edges.join(messages, [*keys, "lane"]).groupBy(
                "verdict", F.col("to").alias("host"), "lanes"
            )
            steps.append(
                write_deltas(
                    by_target.agg(F.sum(F.col("share") * F.col("score")).alias("score"))
                )
            )
    scores = PARQUET.read(
        edges.sparkSession, [step.folder for step in steps], steps[-1].schema
    )

    def sum_scores(verdict: str) -> Column:
        return F.round(
            F.sum(F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0)), 9
        )

    return scores.groupBy("host").agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule as a struct, or null if none matches."""
    candidates = [
        F.lit(None).cast("struct<name: string, verdict: string, whole_host: boolean>")
    ]
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = {
            "name": rule.host + rule.path,
            "verdict": rule.verdict,
            "whole_host": rule.path in ("", "/"),
        }
        candidates.append(
            F.when(
                is_match,
                F.struct(*(F.lit(value).alias(name) for name, value in fields.items())),
            )
        )
    return F.coalesce(*candidates)


def _derive_seeds(host_rules: DataFrame, suspect_words: Sequence[str]) -> DataFrame:
    word_pattern = "|".join(map(re.escape, suspect_words)) or "(?!)"
    by_name = F.when(
        F.col("host").rlike(f"(?<![a-z])(?:{word_pattern})(?![a-z])"), BLOCK
    )
    by_rule = F.when(
        (F.col("rule.verdict") == ALLOW) | F.col("rule.whole_host"),
        F.col("rule.verdict"),
    )
    return host_rules.select(
        "host", F.explode(F.array_compact(F.array(by_name, by_rule))).alias("verdict")
    )
