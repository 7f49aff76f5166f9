"""DartMinHash (Christiani, 2020): signatures for estimating weighted Jaccard similarity.

Each element covers a region whose height is its weight, along an unbounded time axis. Random points ("darts") are
drawn from a Poisson process on this plane, seeded by hashing so that all sets see the same darts. Each dart is assigned
to one signature coordinate, whose value is its earliest dart inside the set's regions. Two sets agree on a coordinate
with probability ``sum(min) / sum(max)`` of their weights, which is their weighted Jaccard similarity. About ``k ln k``
darts fill ``k`` coordinates, whereas classic MinHash hashes every element ``k`` times.
"""

import numpy as np

from deedbook.llm.arrays import combine, expand_counts, mix64

# Map a 12-bit hash to the number of darts in a unit square, using the inverse CDF of Poisson(1).
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_DARTS_IN_SQUARE = np.searchsorted(_POISSON_CDF, (np.arange(4096) + 0.5) / 4096)
# Times are fixed-point numbers. The random fractional part also identifies the dart.
_FRACTION_BITS = 40
NO_DART = np.iinfo(np.int64).max


def compute_signatures(
    set_ids: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Return a signature of length ``size`` for each of ``n_sets`` sets. Empty sets get all ``NO_DART``.

    The input arrays are parallel and hold each element's set index, 64-bit hash and positive weight.
    """
    total_weights = np.bincount(set_ids, weights, n_sets)
    element_idx, levels = expand_counts(np.ceil(weights).astype(np.int64))
    strips = combine(hashes[element_idx], levels)
    heights = weights[element_idx] - levels
    set_ids = set_ids[element_idx]

    signatures = np.full((n_sets, size), NO_DART)
    # Each round covers enough time steps to fill most signatures. Incomplete ones get another round.
    steps_per_round = np.ceil(
        size * (np.log(size) + 1) / np.where(total_weights > 0, total_weights, 1)
    ).astype(np.int64)
    elapsed = np.zeros(n_sets, np.int64)
    while len(strips):
        strip_idx, timesteps = expand_counts(steps_per_round[set_ids])
        timesteps += elapsed[set_ids][strip_idx]
        seeds = combine(strips[strip_idx], timesteps)
        hit_squares, dart_idx = expand_counts(
            _DARTS_IN_SQUARE[(seeds >> 52).view(np.int64)]
        )
        darts = combine(seeds[hit_squares], dart_idx)
        hit_strips = strip_idx[hit_squares]
        times = timesteps[hit_squares] << _FRACTION_BITS | (
            darts >> (64 - _FRACTION_BITS)
        ).view(np.int64)
        if (heights < 1).any():
            times[mix64(darts) / 2.0**64 >= heights[hit_strips]] = NO_DART
        coordinates = (darts & 0xFFFFFF).view(np.int64) * size >> 24
        np.minimum.at(
            signatures.reshape(-1), set_ids[hit_strips] * size + coordinates, times
        )

        elapsed += steps_per_round
        is_incomplete = (signatures == NO_DART).any(axis=1)[set_ids]
        strips = strips[is_incomplete]
        heights = heights[is_incomplete]
        set_ids = set_ids[is_incomplete]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and return a position-dependent hash of each band."""
    coordinate_hashes = combine(mix64(signatures), np.arange(signatures.shape[1]))
    return (
        coordinate_hashes.reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
