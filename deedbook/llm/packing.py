"""Pack document pieces into training sequences using best-two-fit bin packing (Friesen and Langston, 1991)."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import counts_to_offsets, offsets_to_row_ids
from deedbook.sources.scratch import write_scratch

# A shard is packed by one task and holds about this many tokens or pieces, whichever is reached first. Sharding wastes
# half a sequence per shard on average, or one sequence in 4,000 at a capacity of 4,096.
SHARD_TOKENS, SHARD_PIECES = 8 << 20, 200_000


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` within that sequence.

    No sequence exceeds ``capacity``, and pieces are contiguous from offset 0. Other columns, such as the token ids, are
    passed through, and the pieces of a sequence are output consecutively and in order. Pieces are sharded by a hash of
    their key, which also breaks ties in length, so the result does not depend on the input partitioning. Duplicate rows
    are all packed, and empty input produces no sequences. Raises ``ValueError`` if any length is null, below 1 or above
    ``capacity``.
    """
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    staged = write_scratch(
        pieces.drop("sequence_id", "offset"),
        tokens=F.sum("length"),
        unfit=F.count_if(~is_valid),
    )
    if staged.metrics["unfit"]:
        raise ValueError(
            f"{staged.metrics['unfit']} pieces have no length between 1 and {capacity}"
        )
    num_shards = math.ceil(
        max(
            1,
            (staged.metrics["tokens"] or 0) / SHARD_TOKENS,
            staged.rows / SHARD_PIECES,
        )
    )
    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), num_shards).cast("int")
    # Partition directly by shard id: hash partitioning would give some tasks several times the average load.
    num_partitions = min(
        num_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = (
        staged.read()
        .withColumn("sequence_id", shard_id)
        .repartitionById(num_partitions, "sequence_id")
    )
    schema = staged.schema.toNullable().add("sequence_id", "long").add("offset", "long")
    return sharded.groupBy("sequence_id").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    pieces = F.col("pieces")
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths assigned to each bin.

    Each bin is filled greedily with the longest unpacked piece that fits. If it ends up with several pieces, the
    shortest is swapped for the best-fitting pair of unpacked pieces, provided that leaves less free space.
    """
    inventory = _LengthInventory(lengths)
    while inventory.lengths:
        items, free_space = [], capacity
        while length := inventory.longest(free_space):
            items.append(inventory.take(length))
            free_space -= length
        if (
            free_space
            and len(items) > 1
            and sum(pair := inventory.best_pair(free_space + items[-1])) > items[-1]
        ):
            inventory.give_back(items.pop())
            items += map(inventory.take, pair)
        yield items


class _LengthInventory:
    """Tracks the number of unpacked pieces of each length, and the distinct ``lengths`` in ascending order."""

    def __init__(self, lengths: np.ndarray):
        self._counts = np.bincount(lengths)
        self.lengths: list[int] = np.flatnonzero(self._counts).tolist()

    def longest(self, max_length: int) -> int:
        idx = bisect_right(self.lengths, max_length)
        return self.lengths[idx - 1] if idx else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits ``free_space``, longer first, or ``()`` if no pair fits."""
        sizes = np.flatnonzero(self._counts[:free_space] > 0)
        shorter = np.arange(np.searchsorted(sizes, free_space // 2, "right"))
        longer = np.searchsorted(sizes, free_space - sizes[shorter], "right") - 1
        sums = (sizes[shorter] + sizes[longer]) * (
            (longer > shorter) | (self._counts[sizes[shorter]] > 1)
        )
        return (
            (int(sizes[longer[sums.argmax()]]), int(sizes[sums.argmax()]))
            if sums.any()
            else ()
        )

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return length

    def give_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard. The input ``sequence_id`` is the shard id, which becomes the upper 32 bits of each output id."""
    by_length = pc.sort_indices(
        shard, [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    bins = list(best_two_fit(shard["length"].to_numpy(), capacity))
    lengths = np.concatenate(bins)
    bin_offsets = counts_to_offsets([len(items) for items in bins])
    bin_ids = offsets_to_row_ids(bin_offsets)
    token_offsets = counts_to_offsets(lengths)
    # Assign the n-th slot of a given length to the n-th piece of that length.
    packed_order = by_length.take(np.argsort(np.argsort(lengths, kind="stable")))
    packed = shard.drop_columns("sequence_id").take(packed_order)
    packed = packed.append_column(
        "sequence_id", [bin_ids + (shard["sequence_id"][0].as_py() << 32)]
    )
    return packed.append_column(
        "offset", [token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]]]
    )
