"""Merkle manifest for a dataset: a root hash that covers every row, plus an inclusion proof per row.

Each row is a leaf. The leaves of a group (e.g. a language) form a binary tree whose root is the group's *subroot*, and
the subroots form a top-level tree that produces the dataset *root*. Each level is built by taking the SHA-256 of the
concatenated hex digests of each pair of adjacent nodes (an unpaired last node is hashed alone) until one node remains.

Only every tenth level is stored, as rows holding a parent reference and the sibling hashes on the path to that parent.
Ten levels therefore take one shuffle to build, in tiles of 1,024 nodes, and one iteration of the recursive leaf-to-root
query to traverse. No Python code runs on the executors.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.functions.logic import column, let
from deedbook.operators.columns import union_by_name
from deedbook.operators.joins import lookup
from deedbook.operators.ordered import Ordered, group_size, position
from deedbook.sources.filesystem import Location
from deedbook.sources.scratch import materialize, write_scratch

LEVELS_PER_LINK = 10
# Salt the recursive join to avoid hot keys: a node is replicated to one shard (``lane``) per this many descendant leaves.
LEAVES_PER_SHARD = 50_000

# Folds the sibling hashes between a node and its parent into the starting hash given as {}.
_FOLD_PROOF_SQL = """aggregate(arrays_zip(node.siblings, node.on_left), {}, (own, step) -> sha2(
    if(step.on_left, lower(hex(step.siblings)) || own, own || coalesce(lower(hex(step.siblings)), '')), 256))"""

# LIMIT ALL disables Spark's row limit for recursive CTEs.
_PATH_TO_ROOT_SQL = f"""
    WITH RECURSIVE climb AS (
        SELECT id, hash AS leaf, nullif(hash, hash) AS subroot, {_FOLD_PROOF_SQL.format("presented")} AS folded,
               siblings, on_left, parent, pmod(place, parent_lanes) AS lane, place
        FROM {{leaves}} AS node
        UNION ALL
        SELECT climb.id, climb.leaf, if(node.is_subroot, node.hash, climb.subroot), {_FOLD_PROOF_SQL.format("climb.folded")},
               climb.siblings || node.siblings, climb.on_left || node.on_left,
               node.parent, pmod(climb.place, node.parent_lanes), climb.place
        FROM climb JOIN {{branches}} AS node ON node.node = climb.parent AND node.lane = climb.lane
        WHERE climb.parent <> ''
    )
    SELECT * FROM climb LIMIT ALL
"""


@dataclass(frozen=True)
class Manifest:
    """The stored levels of a dataset's Merkle trees.

    Each row holds its ``hash`` and the ``node`` name of its ``parent`` (``''`` for the root). For each level up to that
    parent, ``siblings`` holds the sibling hash (null if there is none) and ``on_left`` whether it is the left child.

    Attributes:
        leaves: The leaf level, with each row's ``id``.
        branches: The internal nodes, each with its ``node`` name and its number of descendant ``leaves``.
        root: The root hash, or ``None`` for an empty dataset.
    """

    leaves: DataFrame
    branches: DataFrame
    root: str | None
    key: str
    fields: tuple[str, ...]

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder so that it outlives the application. The metadata file is written last."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.branches.write.parquet(f"{folder}/branches")
        metadata = json.dumps(
            {"root": self.root, "key": self.key, "fields": self.fields}
        )
        Location(self.leaves.sparkSession, f"{folder}/manifest.json").write_text(
            metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        metadata = json.loads(Location(spark, f"{folder}/manifest.json").read_text())
        levels = (
            spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "branches")
        )
        return cls(
            *levels, metadata["root"], metadata["key"], tuple(metadata["fields"])
        )


def leaf_hash(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    return F.sha2(F.concat(*(_length_prefix(column(name)) for name in fields)), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key: str,
    group: str,
    levels_per_link: int = LEVELS_PER_LINK,
) -> Manifest:
    """Hash the ``fields`` of every row in one scan, then build a tree per ``group`` and a top-level tree over the groups.

    Leaves are sorted by ``key`` ascending, nulls first, with ties broken by hash; each duplicate row gets its own leaf.
    Groups are sorted the same way, strings by their UTF-8 bytes, and null is a valid group. Null and empty fields hash
    differently. The scan outputs hashes instead of field values, regardless of text length. Other columns are ignored.
    ``levels_per_link`` does not affect any hash.
    """
    hashed = df.select(
        column(group).alias("group"),
        column(key).alias("id"),
        leaf_hash(fields).alias("hash"),
    )
    leaves = hashed.withColumns(
        {"tree": _length_prefix(F.col("group")), "leaves": F.lit(1).cast("long")}
    )
    (leaf_level, *inner_levels), subroots = _build_trees(
        leaves, ["id", "hash"], levels_per_link
    )
    top_levels, root = _build_trees(
        subroots.withColumn("tree", F.lit("")), ["group"], levels_per_link
    )
    branches = union_by_name(
        level.withColumn("is_subroot", F.lit(level is top_levels[0]))
        for level in inner_levels + top_levels
    )
    return Manifest(
        leaf_level,
        branches,
        next((row.hash for row in root.collect()), None),
        key,
        tuple(fields),
    )


def verify_rows(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Verify each leaf by recomputing the root from its row's current hash in ``df`` and the stored sibling hashes.

    Returns one row per leaf: its key, the stored ``leaf``, ``subroot`` and ``root``, the ``proof`` (per level, the
    ``sibling`` hash or null, and its ``on_left`` flag), the recomputed ``folded_root``, and ``verified``, which is true
    if the two roots match. ``folded_root`` is null if the leaf's row is missing. For duplicate keys, a leaf is matched
    to the row with the same hash, falling back to the row with the lowest hash. Rows that are not in the manifest
    produce no output; use :func:`diff_against_manifest` to find them.
    """
    salt = F.explode(F.sequence(F.lit(0), _shard_count("leaves") - 1))
    leaves = _with_presented_hash(manifest, df).withColumn(
        "place", F.xxhash64("parent", "on_left")
    )
    paths = df.sparkSession.sql(
        _PATH_TO_ROOT_SQL,
        leaves=leaves,
        branches=manifest.branches.withColumn("lane", salt),
    )
    root = F.lit(manifest.root).cast("string")
    return paths.where("parent = ''").select(
        F.col("id").alias(manifest.key),
        _to_hex(F.col("leaf")).alias("leaf"),
        _to_hex(F.col("subroot")).alias("subroot"),
        root.alias("root"),
        F.arrays_zip(
            F.transform("siblings", _to_hex).alias("sibling"), "on_left"
        ).alias("proof"),
        F.col("folded").alias("folded_root"),
        F.col("folded").eqNullSafe(root).alias("verified"),
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a :func:`leaf_hash` and its ``proof``, so that a row can be verified without the manifest.

    An empty proof returns the leaf hash itself, and a null proof returns null.
    """

    def hash_with_sibling(acc: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(
            F.when(step["on_left"], F.concat(sibling, acc)).otherwise(
                F.concat(acc, sibling)
            ),
            256,
        )

    return F.aggregate(proof, leaf, hash_with_sibling)


def diff_against_manifest(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Return each key where ``df`` differs from the manifest, with counts of ``missing`` leaves and ``unlisted`` rows.

    A modified row counts as both, and an extra duplicate of a listed row counts as unlisted. Null is a valid key. The
    result is empty if and only if ``df`` matches the manifest, ignoring row order. Hash counts are partially aggregated
    before the shuffle.
    """
    expected = manifest.leaves.select("id", "hash", F.lit(-1).alias("surplus"))
    combined = expected.union(_as_leaves(manifest, df).withColumn("surplus", F.lit(1)))
    mismatched = (
        combined.groupBy("id", "hash")
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus <> 0")
    )
    counts = F.expr("sum(greatest(-surplus, 0)) AS missing"), F.expr(
        "sum(greatest(surplus, 0)) AS unlisted"
    )
    return mismatched.groupBy("id").agg(*counts).withColumnRenamed("id", manifest.key)


def _as_leaves(manifest: Manifest, df: DataFrame) -> DataFrame:
    return df.select(column(manifest.key), F.unhex(leaf_hash(manifest.fields))).toDF(
        "id", "hash"
    )


def _with_presented_hash(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Add each leaf's current hash in ``df`` as ``presented``. Only changed hashes are joined to the full leaf rows."""
    current = materialize(_as_leaves(manifest, df))
    unmatched = lookup(
        manifest.leaves.select("id", "hash"),
        current.distinct(),
        ["id", "hash"],
        "left_anti",
    )
    min_hashes = current.groupBy("id").agg(F.min("hash").alias("found"))
    changed = lookup(unmatched.distinct(), min_hashes, ["id"]).withColumn(
        "altered", F.lit(True)
    )
    flagged = lookup(manifest.leaves, materialize(changed), ["id", "hash"])
    return flagged.withColumn("presented", _to_hex(F.nvl2("altered", "found", "hash")))


def _build_trees(
    nodes: DataFrame, order_by: Sequence[str], height: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build a Merkle tree for each ``tree`` value. Return the stored levels, lowest first, and each tree's root node."""
    # A unique tiebreaker lets even duplicate rows be split across slices.
    staged = write_scratch(nodes.withColumn("copy", F.monotonically_increasing_id()))
    ordered = Ordered.of(
        staged.read(), ["tree"], [*order_by, "copy"], staged.rows, always_cut=True
    )
    level = ordered.add(place=position(), width=group_size()).rows
    levels, roots = [], []
    while True:
        linked = write_scratch(
            _link_to_parents(level, height),
            unfinished=F.count_if(F.col("above.width") > 1),
        )
        parents = linked.read().where("above.width IS NOT NULL").select("above.*")
        levels.append(linked.read().drop("above"))
        roots.append(parents.where("width = 1").drop("place", "width"))
        if not linked.metrics.get("unfinished"):
            return levels, union_by_name(roots)
        level = parents.where("width > 1")


def _link_to_parents(level: DataFrame, height: int) -> DataFrame:
    """Link each node to its parent, at most ``height`` levels up. The first child holds the parent's row in ``above``.

    ``place`` is a node's 1-based position among the ``width`` nodes of its level. A root node is named after its tree.
    """
    id_col = "id" if "id" in level.columns else "node"
    tile = (F.shiftright(F.col("place") - 1, height) + 1).alias("tile")
    tiles = level.groupBy("tree", "width", tile).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", id_col, "leaves"))).alias(
            "members"
        ),
        F.sum("leaves").alias("leaves"),
        F.min("group").alias("group"),
    )
    steps = F.filter(
        F.sequence(F.lit(0), F.lit(height - 1)),
        lambda step: _shift_right(F.col("width") - 1, step) > 0,
    )
    parent_width = F.shiftright(F.col("width") - 1, height) + 1
    parent_id = F.when(
        parent_width > 1, F.concat_ws("/", "tree", "width", "tile")
    ).otherwise(F.col("tree"))

    def build_children(levels: Column) -> Column:
        parent_hash = F.element_at(levels, -1)[0].alias("hash")
        parent_row = F.struct(
            "tree",
            "group",
            parent_id.alias("node"),
            parent_hash,
            "leaves",
            F.col("tile").alias("place"),
        )

        def build_child(member: Column, idx: Column) -> Column:
            siblings = F.transform(
                "steps",
                lambda step: F.unhex(
                    F.get(levels[step], _shift_right(idx, step).bitwiseXOR(1))
                ),
            )
            return F.struct(
                member[id_col].alias(id_col),
                F.unhex(member["hash"]).alias("hash"),
                member["leaves"].alias("leaves"),
                siblings.alias("siblings"),
                F.transform(
                    "steps", lambda step: _shift_right(idx, step) % 2 == 1
                ).alias("on_left"),
                F.when(idx == 0, parent_row.withField("width", parent_width)).alias(
                    "above"
                ),
            )

        return F.transform("members", build_child)

    def append_next_level(levels: Column, _: Column) -> Column:
        return F.array_append(levels, let(F.element_at(levels, -1), _hash_pairs))

    initial_levels = F.array("members.hash").cast("array<array<string>>")
    child_rows = F.inline(
        F.aggregate("steps", initial_levels, append_next_level, build_children)
    )
    parent_cols = parent_id.alias("parent"), _shard_count("leaves").alias(
        "parent_lanes"
    )
    return tiles.withColumn("steps", steps).select(*parent_cols, child_rows)


def _hash_pairs(hashes: Column) -> Column:
    left_indices = F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(2))
    return F.transform(
        left_indices,
        lambda idx: F.sha2(F.concat_ws("", hashes[idx], F.get(hashes, idx + 1)), 256),
    )


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _shard_count(leaf_count_col: str) -> Column:
    return F.ceil(F.col(leaf_count_col) / LEAVES_PER_SHARD)


def _length_prefix(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def _to_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))
