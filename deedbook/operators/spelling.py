"""Cluster spelling variants by edit distance without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.text import has_text
from deedbook.operators.components import connected_components
from deedbook.operators.joins import lookup
from deedbook.operators.spread import repartition_across_cores
from deedbook.sources.scratch import materialize

_DIGEST_BYTES = 32


def spelling_clusters(df: DataFrame, column_name: str) -> DataFrame:
    """Cluster a column's distinct non-empty values into connected components, linked at Levenshtein distance 1.

    Returns each ``spelling`` with its count in ``rows``, its cluster's ``canonical`` spelling (the most frequent, with
    ties broken by code point order) and ``cluster_size``, the number of spellings in the cluster.
    """
    counts = (
        df.where(has_text(F.col(column_name)))
        .groupBy(F.col(column_name).alias("spelling"))
        .agg(F.count("*").alias("rows"))
    )
    spellings = materialize(counts.withColumn("node", _key("spelling")))
    members = spellings.join(
        connected_components(_single_edit_links(spellings)), "node", "left"
    )
    members = materialize(
        members.select(
            "spelling", "rows", F.coalesce("component", "node").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("canonical"),
        F.count("*").alias("cluster_size"),
    )
    return lookup(members, clusters, ["component"], "inner").drop("component")


def _single_edit_links(spellings: DataFrame) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the full graph of spellings one edit apart.

    Variants are generated by deleting one character from a spelling. A variant that matches another spelling is one
    deletion away. Spellings that share a variant at the same position are all one substitution apart, so it is enough
    to link each to the group's smallest node. This produces at most two edges per character.
    """
    deletions = _candidate_edit_positions(spellings).withColumn(
        "rest", F.overlay("spelling", F.lit(""), "place", 1)
    )
    variants = deletions.select(
        F.col("node").alias("a"), "place", _key("rest").alias("rest")
    )

    groups = variants.groupBy("rest", "place").agg(
        F.min("a").alias("b"), F.count("*").alias("sharing")
    )
    substitution_targets = groups.where("sharing > 1").drop("sharing")
    deletion_targets = spellings.selectExpr("node AS rest", "0 AS place", "node AS b")
    probes = variants.withColumn("place", F.explode(F.array("place", F.lit(0))))
    return (
        lookup(
            probes,
            substitution_targets.unionByName(deletion_targets),
            ["rest", "place"],
            "inner",
        )
        .where("a <> b")
        .select("a", "b")
    )


def _candidate_edit_positions(spellings: DataFrame) -> DataFrame:
    """Return each spelling with every 1-based position (``place``) where an edit could produce another spelling.

    Checking all n positions of a string is O(n^2). Strings one edit apart are identical outside the block containing
    the edit, so blocks of sqrt(n) characters let most positions be pruned in bulk. Block boundaries are based on the
    longer of the two strings, whose ``size`` is either the spelling's length or that length plus one.
    """
    blocks = (
        repartition_across_cores(spellings)
        .withColumn(
            "size", F.expr("explode(array(length(spelling), length(spelling) + 1))")
        )
        .withColumn("width", F.expr("int(sqrt(size))"))
        .withColumn("start", F.expr("explode(sequence(0, size - 1, width))"))
        .withColumn("stop", F.expr("least(start + width, size)"))
        .withColumn(
            "outside",
            F.expr(
                "xxhash64(size, start, left(spelling, start), right(spelling, size - stop))"
            ),
        )
    )
    block_hashes = materialize(
        blocks.selectExpr(
            "node", "start", "stop", "outside", "size = length(spelling) AS is_own"
        )
    )
    shared_hashes = block_hashes.groupBy("outside").count().where("count > 1")
    candidates = lookup(
        block_hashes.where("is_own"), shared_hashes, ["outside"], "left_semi"
    ).join(spellings, "node")
    return repartition_across_cores(candidates).withColumn(
        "place", F.expr("explode(sequence(start + 1, stop))")
    )


def _key(column_name: str) -> Column:
    """Build a join key from a string's bytes, hashing long strings (SHA-256) to avoid shuffling them per character."""
    text_bytes = F.col(column_name).cast("binary")
    return F.when(F.length(text_bytes) < _DIGEST_BYTES, text_bytes).otherwise(
        F.unhex(F.sha2(text_bytes, 256))
    )
