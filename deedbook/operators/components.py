"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize, write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``, identified by a member node.

    Each iteration contracts every node into the node with the lowest hash among itself and its neighbours. This is
    expected to remove a constant fraction of the nodes regardless of topology, so even a long chain takes O(log n)
    iterations on shrinking tables. Labels and edges are materialized each time, so a lost executor costs at most one
    iteration.
    """
    labels_by_iteration: list[DataFrame] = []
    remaining_edges = write_scratch(edges.select("a", "b"))
    while remaining_edges.rows or not labels_by_iteration:
        graph = remaining_edges.read()
        labels_by_iteration.append(
            materialize(_lowest_neighbours(graph, seed=len(labels_by_iteration)))
        )
        for endpoint in ("a", "b"):
            graph = _relabel(graph, endpoint, labels_by_iteration[-1])
        contracted_edges = graph.where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        remaining_edges = write_scratch(contracted_edges.distinct())

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        labels = _relabel(previous_labels, "component", labels)
    return labels


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("lower"),
    )
    return candidates.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _relabel(df: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    labelled = lookup(
        df, labels.withColumnRenamed("component", "_label"), {name: "node"}
    )
    return labelled.withColumn(name, F.coalesce("_label", name)).drop("_label")
