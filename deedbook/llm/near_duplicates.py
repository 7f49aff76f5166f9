"""Near-duplicate detection: find candidates with DartMinHash LSH, verify exact similarity, cluster by connected components.

A bucket holds the texts that share a band key. Buckets are never expanded into all of their pairs:

1. Exact duplicates are removed before bucketing.
2. Each member is compared with one *pivot*, the shortest text in its bucket. This takes linear time and resolves every
   bucket whose members end up in one component, regardless of its size.
3. In the remaining buckets, an exact bound prunes texts that overlap too little with other components, such as those
   that only share boilerplate. The rest are compared in tiles of bounded size.

The resulting clusters are the same as those from an all-pairs comparison within every bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    combine,
    expand_counts,
    hash_ngrams,
    counts_to_offsets,
    offsets_to_row_ids,
    reduce_rows,
)
from deedbook.llm.dart_minhash import compute_band_keys, compute_signatures
from deedbook.llm.frames import (
    Columns,
    prepare_join_side,
    whole_text,
    with_computed_columns,
)
from deedbook.llm.texts import TextBatch
from deedbook.operators.components import connected_components
from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize, write_scratch

# One side of a tile holds about this many texts or shingles, whichever is reached first.
TILE_TEXTS, TILE_SHINGLES = 256, 250_000
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text is represented as a multiset of shingles: n-grams of ``shingle_words`` lowercased words, split on ASCII
    whitespace. A shorter text is a single shingle. Near-duplicates have a Jaccard similarity, weighted by shingle count,
    of at least ``threshold``. The default bands miss one in 20,000 pairs at similarity 0.8, and one in 10^9 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5

    def reached(self, overlap, size, other_size):
        """Return whether multisets with these sizes and this overlap meet the threshold. Accepts arrays or columns."""
        return overlap + _EPSILON >= self.threshold * (size + other_size - overlap)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the lowest id in its connected component of near-duplicates.

    ``kept`` flags the document with the lowest id in each cluster, and ``n_rows`` counts the input rows per id. Rows that
    share an id are treated as one document, and rows with a null id are dropped. A null, empty or blank text matches
    nothing and forms its own cluster. Other columns are ignored, and empty input returns no rows. Each text is sketched
    by a single task, which needs about 30 times its size in memory. Every step is written to the shared scratch folder.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sketches = materialize(_build_sketches(docs, config))
    agg_exprs = (
        F.min("doc_id").alias("node"),
        F.first("size").alias("size"),
        F.first("bands").alias("bands"),
    )
    unique_texts = materialize(
        sketches.where("size > 0").groupBy("digest").agg(*agg_exprs)
    )
    members = materialize(_bucket_members(unique_texts))
    bucketed_docs = docs.join(
        prepare_join_side(members.select(F.col("node").alias("doc_id")).distinct()),
        "doc_id",
        "left_semi",
    )
    shingles = materialize(_build_shingle_sets(bucketed_docs.distinct(), config))

    components = materialize(
        connected_components(_links_to_pivots(members, shingles, config))
    )
    candidates = _find_cross_component_candidates(
        _with_component(members, components), shingles, config
    )
    cross_edges = write_scratch(_links_in_tiles(candidates, shingles, config))
    if cross_edges.rows:
        components = materialize(
            _merge_components(components, connected_components(cross_edges.read()))
        )

    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = lookup(
        unique_texts.select("digest", "node"),
        lookup(components, cluster_ids, ["component"]),
        ["node"],
    )
    assignments = lookup(sketches.select("doc_id", "digest"), clusters, ["digest"])
    class_id = F.min(F.coalesce("class_id", "node", "doc_id"))
    is_kept = class_id == F.col("doc_id")
    return assignments.groupBy("doc_id").agg(
        class_id.alias("class_id"), is_kept.alias("kept"), F.count("*").alias("n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per cluster from :func:`cluster_near_duplicates`, plus every row with a null id."""
    duplicates = cluster_near_duplicates(docs, config).where("NOT kept OR n_rows > 1")
    staged = write_scratch(duplicates, repeated=F.count_if("kept"))
    deduplicated = docs.join(
        prepare_join_side(staged.read().select("doc_id")), "doc_id", "left_anti"
    )
    if staged.metrics["repeated"]:
        repeated_docs = docs.join(
            prepare_join_side(staged.read().where("kept").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        row = F.min_by(F.struct("*"), F.xxhash64("text"))
        deduplicated = deduplicated.unionByName(
            repeated_docs.groupBy("doc_id").agg(row.alias("row")).select("row.*")
        )
    return deduplicated.to(docs.schema.toNullable())


def _count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row id, hash and count of each distinct shingle in each text."""
    batch = TextBatch(pc.utf8_lower(texts))
    words = batch.words()
    pad_counts = np.where(words.per_text > 0, np.maximum(width - words.per_text, 0), 0)
    padded = np.insert(batch.hashes(words), np.repeat(words.offsets[1:], pad_counts), 0)
    hashes, offsets = hash_ngrams(
        padded, words.offsets + counts_to_offsets(pad_counts), width
    )
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    row_ids = offsets_to_row_ids(offsets)
    first_indices = np.flatnonzero(
        (hashes != np.roll(hashes, 1)) | (np.diff(row_ids, prepend=-1) > 0)
    )
    return (
        row_ids[first_indices],
        hashes[first_indices],
        np.diff(first_indices, append=len(hashes)),
    )


def _build_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        row_ids, shingles, counts = _count_shingles(texts, config.shingle_words)
        signatures = compute_signatures(
            row_ids, shingles, counts, len(texts), config.bands * config.band_size
        )
        band_keys = pa.FixedSizeListArray.from_arrays(
            compute_band_keys(signatures, config.bands).ravel(), config.bands
        )
        return {
            "size": np.bincount(row_ids, counts, len(texts)).astype(np.int64),
            "bands": band_keys,
        }

    sketches = with_computed_columns(
        docs, "size long, bands array<long>", sketch_batch, whole_text()
    )
    return sketches.select(
        "doc_id",
        F.unhex(F.md5(F.col("text").cast("string"))).alias("digest"),
        "size",
        "bands",
    )


def _build_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash each shingle with its occurrence number, so that set intersection gives the multiset overlap."""

    def hash_occurrences(texts: pa.Array) -> Columns:
        row_ids, shingles, counts = _count_shingles(texts, config.shingle_words)
        indices, occurrences = expand_counts(counts)
        offsets = np.searchsorted(row_ids[indices], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return {
            "shingles": pa.ListArray.from_arrays(
                offsets, combine(shingles[indices], occurrences).view(np.int64)
            )
        }

    return with_computed_columns(
        docs, "shingles array<long>", hash_occurrences, whole_text()
    ).selectExpr("doc_id AS node", "shingles")


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of each bucket that has at least two texts, with the bucket's ``pivot`` and ``least_size``."""
    entries = texts.select("node", "size", F.explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where("count > 1").drop("count")
    members = materialize(lookup(entries, shared_buckets, ["bucket"], "left_semi"))
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct("size", "node")).alias("least")
    )
    return lookup(
        members,
        pivots.selectExpr("bucket", "least.node AS pivot", "least.size AS least_size"),
        ["bucket"],
    )


def _links_to_pivots(
    members: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    size_filter = config.reached(
        F.col("least_size"), F.col("least_size"), F.col("size")
    )
    pairs = (
        members.where((F.col("node") != F.col("pivot")) & size_filter)
        .select("node", "pivot")
        .distinct()
    )
    # Join the members' shingles first: Spark measures skew in bytes, so it needs them to split a hot pivot key enough.
    joined = lookup(
        lookup(pairs, shingles, ["node"], "inner"),
        shingles.toDF("pivot", "others"),
        ["pivot"],
        "inner",
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    # Equivalent to ``reached``, rearranged to compute the intersection only once.
    min_overlap = (
        (F.size("shingles") + F.size("others"))
        * config.threshold
        / (1 + config.threshold)
    )
    return joined.where(overlap + _EPSILON >= min_overlap).select(
        F.col("pivot").alias("a"), F.col("node").alias("b")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(nodes, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one component."""
    shared_keys = (
        df.groupBy(key)
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return lookup(df, shared_keys.select(key), [key], "left_semi")


def _find_cross_component_candidates(
    members: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members that could still have a near-duplicate in the same bucket but a different component.

    The overlap with such a match is at most the number of the text's shingles that occur in any other component. The
    match is at least as long as both that overlap and the bucket's pivot, which was already compared with every member.
    """
    unresolved = materialize(
        _filter_multi_component_keys(
            members.where(F.col("node") != F.col("pivot")), "bucket"
        )
    )
    texts = lookup(
        shingles, unresolved.select("node", "component").distinct(), ["node"], "inner"
    )
    occurrences = texts.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared_counts = (
        _filter_multi_component_keys(occurrences, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("shared"))
    )
    is_candidate = config.reached(
        F.col("shared"), F.col("size"), F.greatest("shared", "least_size")
    )
    return materialize(
        lookup(unresolved, shared_counts, ["node"], "inner").where(is_candidate)
    )


def _links_in_tiles(
    members: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components. In each bucket, members outside the largest component are compared with all members."""
    load = F.greatest(F.lit(1 / TILE_TEXTS), F.col("size") / TILE_SHINGLES)
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum(load.cast("decimal(20,6)")).alias("load")
    )
    layout = component_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).cast("long").alias("rows"),
        F.ceil(F.sum("load")).cast("long").alias("columns"),
    )

    def make_tile(row: Column, col: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), col.alias("column"), F.lit(is_probe).alias("probes")
        )

    def get_block(block_count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(block_count_col))

    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1),
        lambda col: make_tile(get_block("rows"), col, True),
    )
    col_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda row: make_tile(row, get_block("columns"), False),
    )
    tiles = F.when(F.col("component") == F.col("largest"), col_tiles).otherwise(
        F.concat(row_tiles, col_tiles)
    )
    joined = lookup(
        lookup(members, layout.where("rows > 0"), ["bucket"], "inner"),
        shingles,
        ["node"],
        "inner",
    )
    tiled = joined.select("bucket", "component", "shingles", F.inline(tiles)).groupBy(
        "bucket", "row", "column"
    )
    edge_schema = members.selectExpr(
        "component AS a", "component AS b"
    ).schema.toNullable()
    return tiled.applyInArrow(
        lambda tile: _link_tile(tile, config), edge_schema
    ).distinct()


def _link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each probe row with the whole tile. Return only edges between components that are not yet connected."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingle_sets).to_numpy()
    offsets = counts_to_offsets(sizes)
    shingles = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    components = (
        tile["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    endpoints: list[int] = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        if (components == components[probe]).all():
            break
        in_probe = np.zeros(len(shingles), bool)
        in_probe[shingles[offsets[probe] : offsets[probe + 1]]] = True
        for neighbour in np.flatnonzero(
            config.reached(
                reduce_rows(in_probe[shingles], offsets), sizes[probe], sizes
            )
        ):
            if components[neighbour] != components[probe]:
                components[components == components[neighbour]] = components[probe]
                endpoints += [probe, neighbour]
    a, b = np.array(endpoints, np.int64).reshape(-1, 2).T
    return pa.table({"a": tile["component"].take(a), "b": tile["component"].take(b)})


def _merge_components(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel ``components`` using ``merged``, whose nodes are existing components or previously isolated texts."""
    relabelled = lookup(components, merged.toDF("component", "merged"), ["component"])
    return (
        relabelled.select("node", F.coalesce("merged", "component").alias("component"))
        .union(merged)
        .distinct()
    )
