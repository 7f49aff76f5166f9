"""Exact Jaccard self-join on word n-grams, computed as a blocked product of the incidence matrix and its transpose.

The matrix has one row per distinct text and one column per shingle, so the product holds the overlap of every pair of
texts. Bounds derived from the set sizes prune nearly all of the product before it is computed:

1. A row with a match has few shingles that are unique to it. Counting shingles in a narrow hash range prunes most rows.
   A second pass over a wider range prunes those that only shared common phrases with the rows already removed.
2. Prefix filtering: with shingles ordered from rare to common, matching rows share one of their first few. Shingles are
   grouped into *blocks*, and a row joins only the blocks of its prefix. Boilerplate sorts last, so it causes no skew.
3. Each block's rows are split into *stripes* of bounded size. A task multiplies one or two stripes (a *tile*) over all
   their columns, and discards the pairs whose overlap is below the minimum required for their sizes.

Pruning never drops a true match. Shingles are compared by 64-bit hashes. Every step is materialized in the shared
scratch directory.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    mix64,
    hash_ngrams,
    counts_to_offsets,
    offsets_to_row_ids,
)
from deedbook.llm.frames import (
    Columns,
    prepare_join_side,
    whole_text,
    with_computed_columns,
)
from deedbook.llm.sparse_product import count_overlaps
from deedbook.llm.texts import TextBatch
from deedbook.operators.components import connected_components
from deedbook.operators.joins import lookup
from deedbook.sources.scratch import materialize, write_scratch

# Approximate stripe size in rows or nonzero cells, whichever limit is reached first.
STRIPE_ROWS, STRIPE_CELLS = 512, 500_000
# The first pass covers a hash range this many times the fraction of shingles that may be unique to a matching row.
_SCREEN_MARGIN = 1.45

# Selects the row pairs to emit from a tile's adjacency matrix.
PairSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class JaccardConfig:
    """Shingle size and threshold. Two texts match if their Jaccard similarity is at least ``min_percent`` percent.

    A text's shingles are its distinct n-grams of ``shingle_words`` words. A shorter text forms a single shingle. Words
    are split on ASCII whitespace, and only A-Z is case-folded.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and at most at 100 percent"
            )

    def reached(self, overlap, size, other_size):
        """Return whether sets with these sizes and this overlap meet the threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


@dataclass(frozen=True)
class SimilarPairs:
    """All matches from a similarity join, without expanding exact duplicates into pairs.

    Attributes:
        members: Each document's ``doc_id``, ``n_shingles`` and ``representative`` (the lowest ID with the same text).
        pairs: Each matching pair of representatives ``a <= b``, with its ``overlap`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each matches, including exact duplicates.

        Each pair is weighted by the number of copies on its other side, so pairs are never expanded. Duplicate rows
        count as one document, and a row with a null ID or no shingles has no matches. Assumes each ID maps to one text.
        """
        copy_counts = self.members.groupBy("representative").agg(
            F.count_distinct("doc_id").alias("copies")
        )
        directed_edges = self.pairs.where("a <> b").selectExpr(
            "stack(2, a, b, b, a) AS (representative, other)"
        )
        near_counts = lookup(
            directed_edges, copy_counts, {"other": "representative"}
        ).drop("other")
        exact_counts = copy_counts.withColumn(
            "copies", F.greatest(F.col("copies") - 1, F.lit(0))
        )
        totals = (
            near_counts.unionByName(exact_counts)
            .groupBy("representative")
            .agg(F.sum("copies").alias("n_links"))
        )
        return lookup(self.members, totals, ["representative"])


def jaccard_components(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest ID in its connected component).

    A null, empty or blank text has no shingles and forms its own component. A row with a null ID matches nothing and
    has no component. Duplicate rows get identical results, and rows that share only an ID are evaluated separately.
    The threshold is inclusive. Other columns are ignored, and empty input yields no rows. Each text is hashed by a
    single task, using about 100 bytes of memory per word.

    An oversized block is first multiplied stripe by stripe under two different hash partitionings, which connects a
    cluster of near-duplicates in linear time. Only the rows still outside its largest component are then multiplied
    against all of its stripes.
    """
    matrix = _Matrix.of(docs, config)
    singletons = matrix.members.withColumn("component", F.col("node"))
    components = materialize(
        connected_components(
            matrix.multiply(_assign_diagonal_tiles(singletons), _spanning_links)
        )
    )
    if matrix.is_crowded:
        large_block_rows = _with_component(
            matrix.members.where("stripes > 1"), components
        )
        new_edges = write_scratch(
            matrix.multiply(
                _assign_unresolved_tiles(materialize(large_block_rows)), _spanning_links
            )
        )
        if new_edges.rows:
            existing_edges = components.selectExpr("node AS a", "component AS b")
            components = materialize(
                connected_components(
                    existing_edges.union(new_edges.read().select("a", "b"))
                )
            )

    matched = materialize(
        lookup(components, matrix.texts, ["node"], "inner").select(
            "component", "digest", "doc_id"
        )
    )
    min_ids = matched.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    rows = lookup(
        matrix.represented(),
        lookup(matched.drop("doc_id"), min_ids, ["component"]),
        ["digest"],
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        F.coalesce("lowest", "representative").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> SimilarPairs:
    """Find all matching pairs by multiplying every tile. Edge cases are handled as in :func:`jaccard_components`."""
    matrix = _Matrix.of(docs, config)
    singletons = matrix.members.withColumn("component", F.col("node"))
    links = matrix.multiply(_assign_unresolved_tiles(singletons), np.nonzero).distinct()
    for side in ("a", "b"):
        links = lookup(
            links,
            matrix.texts.select(
                F.col("node").alias(side), F.col("doc_id").alias(f"id_{side}")
            ),
            [side],
        )
    pairs = links.selectExpr(
        "least(id_a, id_b) AS a", "greatest(id_a, id_b) AS b", "overlap", "similarity"
    )
    return SimilarPairs(matrix.represented().drop("digest"), pairs)


@dataclass(frozen=True)
class _Matrix:
    """The incidence matrix, pruned to the rows that could have a match.

    Attributes:
        documents: Each input row's ``doc_id``, ``size`` and text ``digest`` (null if it has no ID or no shingles).
        texts: Each ``digest`` with its ``size``, lowest ``doc_id`` and ``node`` (its matrix row ID).
        sets: The ``shingles`` of each candidate ``node`` that remains after pruning.
        members: Each ``block`` and ``node`` assignment, with the row's ``load`` and the block's number of ``stripes``.
        is_crowded: Whether any block has more than one stripe.
    """

    resemblance: JaccardConfig
    documents: DataFrame
    texts: DataFrame
    sets: DataFrame
    members: DataFrame
    is_crowded: bool

    @classmethod
    def of(cls, docs: DataFrame, config: JaccardConfig) -> "_Matrix":
        def count_shingles(texts: pa.Array) -> Columns:
            return {
                "size": np.diff(_build_shingle_sets(texts, config.shingle_words)[1])
            }

        docs = docs.select("doc_id", whole_text().alias("text")).withColumn(
            "digest", F.unhex(F.md5("text"))
        )
        with_sizes = with_computed_columns(
            docs, "size long", count_shingles, F.col("text")
        )
        digest = F.expr("if(size > 0 AND doc_id IS NOT NULL, digest, null) AS digest")
        documents = materialize(with_sizes.select("doc_id", "size", digest))
        distinct_texts = (
            documents.dropna()
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        texts = materialize(
            distinct_texts.withColumn("node", F.monotonically_increasing_id())
        )

        shingle_sets = _find_candidate_sets(docs, texts, config)
        members = write_scratch(
            _assign_blocks(shingle_sets, config), stripes=F.max("stripes")
        )
        return cls(
            config,
            documents,
            texts,
            shingle_sets,
            members.read(),
            (members.metrics.get("stripes") or 0) > 1,
        )

    def represented(self) -> DataFrame:
        rows = lookup(
            self.documents,
            self.texts.selectExpr("digest", "doc_id AS first"),
            ["digest"],
        )
        return rows.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first, doc_id) AS representative",
            "digest",
        )

    def multiply(self, assignments: DataFrame, select_pairs: PairSelector) -> DataFrame:
        """Multiply each tile listed in the ``tiles`` column and return matches as edges between ``component`` labels."""
        config = self.resemblance
        rows = assignments.join(self.sets.drop("size"), "node").select(
            "block", "component", "shingles", F.explode("tiles")
        )
        schema = "a long, b long, overlap long, similarity double"
        return rows.groupBy("block", "col").applyInArrow(
            lambda tile: _compute_tile_links(tile, config, select_pairs), schema
        )


def _build_shingle_sets(
    texts: pa.Array, width: int, fraction: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes within the lowest ``fraction`` of the hash range, and their offsets."""
    batch = TextBatch(texts)
    words = batch.words()
    pad_counts = np.where(words.per_text > 0, np.maximum(width - words.per_text, 0), 0)
    padded = np.insert(
        batch.hashes(words, fold_case=True), np.repeat(words.offsets[1:], pad_counts), 0
    )
    ngrams, offsets = hash_ngrams(
        padded, words.offsets + counts_to_offsets(pad_counts), width
    )
    hashes = mix64(ngrams)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = (hashes != np.roll(hashes, 1)) | (
        np.diff(offsets_to_row_ids(offsets), prepend=-1) > 0
    )
    keep_mask = is_first & (hashes >> 32 < fraction * 2**32)
    return hashes[keep_mask].view(np.int64), counts_to_offsets(keep_mask)[offsets]


def _with_shingles(docs: DataFrame, width: int, fraction: float = 1.0) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = _build_shingle_sets(texts, width, fraction)
        return {"shingles": pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)}

    return with_computed_columns(
        docs, "shingles array<long>", compute_shingles, F.col("text")
    ).drop("text")


def _find_candidate_sets(
    docs: DataFrame, texts: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Prune texts on a narrow hash range, then on half of all hashes. Return ``node``, ``size`` and ``shingles``."""
    sampled = _with_shingles(
        docs, config.shingle_words, _SCREEN_MARGIN * (1 - config.min_percent / 100)
    )
    sampled_cells = _explode_shingles(
        sampled.join(prepare_join_side(texts.drop("size")), ["doc_id", "digest"])
    )
    candidates = prepare_join_side(_prune_candidates(texts, sampled_cells, config))

    shingled = _with_shingles(
        docs.join(candidates, ["doc_id", "digest"]), config.shingle_words
    )
    staged = write_scratch(shingled.select("node", "size", "shingles"))
    # Deduplication is only needed when input rows repeat with the same ID and text.
    shingle_sets = (
        materialize(staged.read().dropDuplicates(["node"]))
        if staged.rows > candidates.count()
        else staged.read()
    )
    remaining = _prune_candidates(
        shingle_sets.drop("shingles"),
        _explode_shingles(shingle_sets).where("shingle >= 0"),
        config,
    )
    return shingle_sets.join(
        prepare_join_side(remaining.select("node")), "node", "left_semi"
    )


def _explode_shingles(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.withColumn("shingle", F.explode("shingles")).drop("shingles")


def _prune_candidates(
    rows: DataFrame, cells: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Keep the rows that can still meet the threshold after discounting the shingles unique to them in ``cells``."""
    shingle_counts = cells.groupBy("shingle").agg(
        F.count("*").alias("fill"), F.min("node").alias("node")
    )
    unshared_counts = (
        shingle_counts.where("fill = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.zeroifnull("private")
    return (
        rows.join(unshared_counts, "node", "left")
        .where(config.reached(max_overlap, F.col("size"), max_overlap))
        .drop("private")
    )


def _assign_blocks(shingle_sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Assign rows to blocks by prefix filtering.

    A shingle's block is the lowest node that contains it, and shingles are ordered by document frequency, then block.
    If two rows' first shared shingle is in a given block, their overlap is bounded by each row's ``reach``: its number
    of shingles from that position onward. A row is excluded from the block if this bound is too low to match even the
    block's smallest row.
    """
    cells = _explode_shingles(shingle_sets)
    shared_shingles = (
        cells.groupBy("shingle")
        .agg(F.count("*").alias("fill"), F.min("node").alias("block"))
        .where("fill > 1")
    )
    group_counts = (
        lookup(cells, shared_shingles, ["shingle"], "inner")
        .groupBy("node", "size", "fill", "block")
        .count()
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("fill"), F.desc("block"))
    max_overlap, size = F.col("reach"), F.col("size")
    ranked = group_counts.withColumn("reach", F.sum("count").over(suffix_window))
    prefix_groups = ranked.where(
        config.reached(max_overlap, size, max_overlap)
    ).groupBy("node", "size", "block")
    # Cap the load so that any two texts fit in one stripe, regardless of length.
    load = F.least(
        F.greatest(size, F.lit(STRIPE_CELLS // STRIPE_ROWS)), F.lit(STRIPE_CELLS // 2)
    )
    assignments = materialize(
        prefix_groups.agg(F.max(max_overlap).alias("reach")).withColumn("load", load)
    )

    block_stats = assignments.groupBy("block").agg(
        F.count("*").alias("rows"), F.min(size).alias("least"), _stripe_count("stripes")
    )
    members = lookup(assignments, block_stats.where("rows > 1"), ["block"], "inner")
    is_candidate = config.reached(max_overlap, size, F.greatest("least", max_overlap))
    return members.where(is_candidate).select("block", "node", "load", "stripes")


def _stripe_count(name: str, less: Column | int = 0) -> Column:
    return F.ceil((F.sum("load") - less) / STRIPE_CELLS).alias(name)


def _stripe_id(count: str, cut: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(cut)), F.col(count))


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    tile_ids = F.array(
        _stripe_id("stripes"), F.col("stripes") + _stripe_id("stripes", cut=1)
    )
    return members.withColumn(
        "tiles", F.slice(tile_ids, 1, F.least("stripes", F.lit(2)))
    )


def _assign_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Assign a tile to each pair of stripes in a block, except pairs within its largest component (numbered last)."""
    component_loads = members.groupBy("block", "component").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("block").agg(
        F.max_by("component", F.struct("load", "component")).alias("largest"),
        _stripe_count("outer", less=F.max("load")),
        F.ceil(F.max("load") / STRIPE_CELLS).alias("inner"),
    )
    in_largest = F.col("component") == F.col("largest")
    num_stripes = F.col("outer") + F.col("inner")
    stripe_id = F.when(in_largest, F.col("outer") + _stripe_id("inner")).otherwise(
        _stripe_id("outer")
    )
    paired_stripes = F.sequence(
        F.lit(0), F.when(in_largest, F.col("outer")).otherwise(num_stripes) - 1
    )
    tile_ids = F.transform(
        paired_stripes,
        lambda other: F.least("own", other) * num_stripes + F.greatest("own", other),
    )
    with_layout = lookup(members, layouts.where("outer > 0"), ["block"], "inner")
    return with_layout.withColumn("own", stripe_id).withColumn("tiles", tile_ids)


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(members, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_tile_links(
    tile: pa.Table, config: JaccardConfig, select_pairs: PairSelector
) -> pa.Table:
    shingle_sets = tile["shingles"].combine_chunks()
    labels = tile["component"].to_numpy()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    overlaps = count_overlaps(
        offsets_to_row_ids(counts_to_offsets(sizes)),
        shingle_sets.flatten().to_numpy(),
        len(sizes),
    )
    left, right = select_pairs(
        config.reached(overlaps, sizes[:, None], sizes) & (labels[:, None] != labels)
    )
    overlap = overlaps[left, right]
    endpoints = np.sort([labels[left], labels[right]], axis=0)
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {
            "a": endpoints[0],
            "b": endpoints[1],
            "overlap": overlap,
            "similarity": similarity,
        }
    )


def _spanning_links(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with the first row of its connected component, preserving components with at most one edge per row."""
    links = links | links.T
    roots = np.arange(len(links))
    unvisited = links.any(axis=0)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(links[frontier].any(axis=0) & unvisited)
    non_roots = np.flatnonzero(roots != np.arange(len(links)))
    return roots[non_roots], non_roots
