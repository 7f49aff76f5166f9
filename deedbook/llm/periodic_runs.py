"""Detect periodic runs (exact consecutive repeats of a word sequence) using seed-and-extend along diagonals.

A run of period ``q`` matches itself at lag ``q`` over all but ``q`` of its words. This *guaranteed overlap* is the
length of the indexed k-grams: two occurrences of a k-gram in one text form a seed on the diagonal of their lag, which
is extended to the full run by comparing words. Tracking the covered range per lag skips the run's other seeds.

Pairing all occurrences would be quadratic for a text like ``a a a ...``, so periods are processed in bands (1-5, 6-18,
19-57, ...), each using the k-gram length guaranteed by its shortest period. These k-grams span a full period of the
band, so each one only needs to be paired with its next occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import combine, mix64, counts_to_offsets, offsets_to_row_ids
from deedbook.llm.frames import Columns, whole_text, with_computed_columns
from deedbook.llm.texts import NOT_SPACE, TextBatch

_FINDINGS = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run must hold its period at least twice")

    def least_length(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def guaranteed_overlap(self, min_period: int) -> int:
        """Return the minimum self-overlap, in words, of any run with a period of at least ``min_period``."""
        return min(
            self.least_length(period) - period
            for period in range(min_period, max(min_period, self.min_words) + 1)
        )


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Find periodic runs in each full ``text`` in one pass without a shuffle. Words are split on ASCII whitespace. Adds:

    - ``runs``: every maximal run that satisfies ``rule``, with its ``start`` and ``length`` in words and its smallest
      ``period``. Runs may overlap, and are ordered by start, then period.
    - ``collapsed``: the words joined by spaces, excluding those that fall in any run after its first period.

    A null, empty or blank text has no runs and collapses to ``''``. Only ``text`` is read, so duplicate rows get the same
    result and nulls in other columns have no effect. Existing columns with these names are overwritten, and empty input
    returns no rows. Each text is processed by a single task, which needs about 100 bytes of memory per word.
    """

    def find_batch_runs(texts: pa.Array) -> Columns:
        words, offsets = _words(TextBatch(texts))
        sorted_runs = sorted(
            _iter_runs(words.dictionary_encode().indices.to_numpy(), offsets, rule)
        )
        keep_mask = np.ones(len(words), bool)
        for start, period, length in sorted_runs:
            keep_mask[start + period : start + length] = False
        starts, periods, lengths = np.array(sorted_runs, np.int64).reshape(-1, 3).T
        run_offsets = np.searchsorted(starts, offsets)
        runs = {
            "start": starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
            "length": lengths,
            "period": periods,
        }
        remaining = pa.ListArray.from_arrays(
            counts_to_offsets(keep_mask)[offsets].astype(np.int32),
            words.filter(keep_mask),
        )
        return {
            "runs": pa.ListArray.from_arrays(
                run_offsets.astype(np.int32), pa.record_batch(runs).to_struct_array()
            ),
            "collapsed": pc.binary_join(remaining, " "),
        }

    return with_computed_columns(docs, _FINDINGS, find_batch_runs, whole_text())


def strongest_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are no runs."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)


def _words(batch: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and the offsets that group them by text."""
    words = batch.words()
    byte_offsets = counts_to_offsets(words.lengths).astype(np.int32)
    data = batch.data[batch.translated(NOT_SPACE).view(bool)]
    return (
        pa.StringArray.from_buffers(
            len(words.starts), pa.py_buffer(byte_offsets), pa.py_buffer(data)
        ),
        words.offsets,
    )


def _iter_runs(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, period and length of each run in the dictionary-encoded words. A run starts at its first seed."""
    covered_until: dict[int, int] = {}
    for positions, lags, text_ends in _iter_seeds(word_ids, offsets, rule):
        for pos, lag, text_end in zip(
            memoryview(positions), memoryview(lags), memoryview(text_ends)
        ):
            if pos >= covered_until.get(lag, 0):
                overlap = _common_prefix(
                    word_ids[pos : text_end - lag], word_ids[pos + lag : text_end]
                )
                covered_until[lag] = pos + overlap
                if overlap + lag >= rule.least_length(lag):
                    yield pos, lag, overlap + lag


def _iter_seeds(
    word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per period band, the positions whose k-gram next occurs at a lag in the band, with their lags and text ends.

    Each band's k-gram hashes are built from the shorter k-grams that cover them, and only where those were not unique.
    """
    kgrams = combine(mix64(word_ids), offsets_to_row_ids(offsets))
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    positions, prev_k, min_period = np.arange(len(word_ids)), 1, 1
    while len(positions):
        k = rule.guaranteed_overlap(min_period)
        positions = positions[positions + k <= text_ends[positions]]
        kgrams[positions] = reduce(
            combine,
            (
                kgrams[positions + step]
                for step in (*range(0, k - prev_k, prev_k), k - prev_k)
            ),
        )
        lags = _lags_to_next(kgrams, positions)
        seeds = np.flatnonzero((lags >= min_period) & (lags <= k))
        yield seeds, lags[seeds], text_ends[seeds]
        positions, prev_k, min_period = np.flatnonzero(lags), k, k + 1


def _lags_to_next(kgrams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the distance from each position to its k-gram's next occurrence: -1 for the last one, 0 if it is unique."""
    order = positions[np.argsort(kgrams[positions], kind="stable")]
    has_next = np.diff(kgrams[order]) == 0
    lags = np.zeros(len(kgrams), np.int32)
    lags[order[1:][has_next]] = -1
    lags[order[:-1][has_next]] = np.diff(order)[has_next]
    return lags


def _common_prefix(one: np.ndarray, other: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays. Chunk sizes double, so cost scales with that length."""
    start = 0
    while start < len(one):
        end = 2 * start + 64
        mismatches = np.flatnonzero(one[start:end] != other[start:end])
        if len(mismatches):
            return start + int(mismatches[0])
        start = end
    return len(one)
