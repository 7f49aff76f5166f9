"""Ragged NumPy arrays, stored as a flat array of values with ``offsets`` marking the row boundaries."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 finalizer."""
    bits = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def combine(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding number to produce a new hash."""
    return mix64(hashes + numbers.astype(np.uint64) * GOLDEN_GAMMA)


def hash_to_buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Hash integers to bucket indices below ``2 ** bits``."""
    return (values.astype(np.uint64, copy=False) * GOLDEN_GAMMA >> (64 - bits)).view(
        np.int64
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row id and position within its row, given the row lengths."""
    offsets = counts_to_offsets(counts)
    row_ids = offsets_to_row_ids(offsets)
    return row_ids, np.arange(offsets[-1]) - offsets[row_ids]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, reduction: np.ufunc = np.add
) -> np.ndarray:
    """Apply ``reduction`` (sum by default) to each row. Empty rows yield 0."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = reduction.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(
    starts: np.ndarray, counts: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at positions covered by any of the ranges."""
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, np.broadcast_to(counts, starts.shape))] = True
    return mask


def hash_ngrams(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram within each row. Returns the hashes and their row offsets."""
    values = values.astype(np.uint64, copy=False)
    hashes = values.copy()
    for step in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += values[step:]
    tail_sizes = np.minimum(np.diff(offsets), n - 1)
    return hashes[
        ~ranges_to_mask(offsets[1:] - tail_sizes, tail_sizes, len(values))
    ], offsets - counts_to_offsets(tail_sizes)


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is absent."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)
