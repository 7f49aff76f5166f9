"""Normalise leetspeak, spaced-out words and repeated letters with noisy-channel decoding.

Each character may be kept, replaced by a letter it resembles, or dropped. These candidates form a lattice, and the
restored text is its minimum-cost path. A path's cost is the channel cost of the obfuscations it assumes plus the
language model cost of its characters. Paths converge after three unambiguous characters, so Viterbi decoding only runs
on the regions around ambiguous ones, vectorised over all regions in a batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deedbook.llm.arrays import ranges_to_mask, find_true_runs
from deedbook.llm.character_model import (
    NUM_CONTEXTS,
    ORDER,
    SYMBOL_BITS,
    encode_ngrams,
    encode_symbols,
)
from deedbook.llm.frames import Columns, whole_text, with_computed_columns
from deedbook.llm.texts import TextBatch, from_code_points

# The letters each digit or symbol may represent, and the separators that may be inserted within a word.
LEET = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t"},
}
SEPARATORS = ".-_*~"

# Channel costs in nats for a leet substitution and for dropping a separator, a space in a spaced-out word, a letter in
# a run of three or more, or one of a doubled letter. A dropped character incurs no language model cost.
LEET_COST = 1.5
SEPARATOR_COST = 2.0
SPACING_COST = 0.0
RUN_COST = 1.0
DOUBLE_COST = 9.0
_DROP = -1
# Each character has four candidates: itself, two substitutions and deletion. Inapplicable ones have infinite cost.
_MAX_CANDIDATES = 4

_LETTER = 1
_LOOK_ALIKE = 2
_SEPARATOR = 4
_ENDS_SENTENCE = 8
_FLAGS = np.array(
    [
        char.isalpha() * _LETTER
        + (char in LEET) * _LOOK_ALIKE
        + (char in SEPARATORS) * _SEPARATOR
        + (char == "!") * _ENDS_SENTENCE
        for char in map(chr, range(0x2001))
    ],
    np.uint8,
)
_LEET_LETTERS = np.array(
    [[*map(ord, LEET.get(chr(code_point), "")), 0, 0][:2] for code_point in range(128)]
)


def deobfuscate(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Add a ``restored`` column with the full ``text`` lower-cased and deobfuscated. Null text becomes ``''``."""

    def compute(texts: pa.Array) -> Columns:
        return {"restored": restore_texts(texts, character_costs)}

    return with_computed_columns(docs, "restored string", compute, whole_text())


def restore_texts(texts: pa.Array, character_costs: np.ndarray) -> pa.Array:
    """Decode the minimum-cost path through each text's lattice. Ties go to the path that edits the text later."""
    code_points, offsets = TextBatch(pc.utf8_lower(texts)).code_points()
    ngrams = encode_ngrams(encode_symbols(code_points), offsets)
    ambiguous_idx, candidates, costs = _build_lattice(
        code_points, ngrams, character_costs
    )
    span_lengths = np.minimum(
        offsets[np.searchsorted(offsets, ambiguous_idx, "right")] - ambiguous_idx, ORDER
    )
    in_region = ranges_to_mask(ambiguous_idx, span_lengths, len(code_points))
    positions = np.flatnonzero(in_region)

    all_candidates, all_costs = _init_candidates(code_points[positions])
    lattice_idx = np.searchsorted(positions, ambiguous_idx)
    all_candidates[lattice_idx], all_costs[lattice_idx] = candidates, costs
    bounds = np.unique(
        np.searchsorted(
            positions, np.concatenate([find_true_runs(in_region)[0], offsets])
        )
    )

    restored = code_points.astype(np.int32)
    contexts = ngrams[positions[bounds[:-1]]] >> SYMBOL_BITS
    restored[positions] = viterbi(
        all_candidates, all_costs, bounds, contexts, character_costs
    )
    return from_code_points(restored, offsets, restored != _DROP)


def viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    bounds: np.ndarray,
    contexts: np.ndarray,
    character_costs: np.ndarray,
) -> np.ndarray:
    """Return the candidate at each position on its region's minimum-cost path.

    ``contexts`` holds the initial language model context of each region.
    """
    symbols = encode_symbols(np.maximum(candidates, 0).ravel()).reshape(
        candidates.shape
    )
    is_last = ranges_to_mask(bounds[1:] - 1, 1, len(candidates))
    idx, contexts, path_costs = (
        bounds[:-1],
        contexts.astype(np.int64),
        np.zeros(len(contexts)),
    )
    active, steps = np.arange(len(idx)), []
    while len(active):
        paths, choices = np.nonzero(np.isfinite(costs[idx[active]]))
        paths = active[paths]
        idx = idx[paths]
        contexts = contexts[paths]
        path_costs = path_costs[paths]
        emits = candidates[idx, choices] != _DROP
        ngrams = contexts << SYMBOL_BITS | symbols[idx, choices]
        path_costs += costs[idx, choices] + emits * character_costs[ngrams]
        contexts = np.where(emits, ngrams % NUM_CONTEXTS, contexts)
        # Keep the lowest-cost path per context. At the end of a region, keep only the best path overall.
        states = idx * NUM_CONTEXTS + contexts * ~is_last[idx]
        order = np.lexsort((path_costs, states))
        best = np.sort(order[np.diff(states[order], prepend=-1) > 0])
        idx = idx[best]
        contexts = contexts[best]
        path_costs = path_costs[best]
        steps.append((idx, choices[best], paths[best]))
        active = np.flatnonzero(~is_last[idx])
        idx = idx + 1

    decoded = np.empty(len(candidates), candidates.dtype)
    on_path = np.empty(0, np.int64)
    for idx, choices, backpointers in reversed(steps):
        on_path = np.concatenate([on_path, np.flatnonzero(is_last[idx])])
        decoded[idx[on_path]] = candidates[idx[on_path], choices[on_path]]
        on_path = backpointers[on_path]
    return decoded


def _init_candidates(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    candidates = np.full((len(chars), _MAX_CANDIDATES), _DROP, np.int32)
    costs = np.full((len(chars), _MAX_CANDIDATES), np.inf)
    candidates[:, 0], costs[:, 0] = chars, 0
    return candidates, costs


def _build_lattice(
    code_points: np.ndarray, ngrams: np.ndarray, character_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of the ambiguous characters, their candidates and each candidate's channel cost."""
    flags = _FLAGS.take(code_points, mode="clip")
    is_letter = flags & _LETTER > 0
    is_separator = flags & _SEPARATOR > 0
    # Treat an exclamation mark as punctuation unless a letter, digit or other leet symbol follows it.
    is_word_char = (flags & (_LETTER | _LOOK_ALIKE) > 0) & (flags & _ENDS_SENTENCE == 0)
    in_word = is_word_char | (flags & _ENDS_SENTENCE > 0) & np.roll(is_word_char, -1)
    prev_in_word = np.roll(in_word, 1)
    next_in_word = np.roll(in_word, -1)
    is_inner_separator = is_separator & prev_in_word & next_in_word

    is_single = in_word & ~prev_in_word & ~next_in_word
    between_singles = (
        (is_separator | (code_points == ord(" ")))
        & np.roll(is_single, 1)
        & np.roll(is_single, -1)
    )
    is_spacing = between_singles & (
        np.roll(between_singles, 2) | np.roll(between_singles, -2)
    )

    is_repeat = in_word & (code_points == np.roll(code_points, 1))
    in_run = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_unlikely_double = _is_unlikely_double(
        is_repeat & ~in_run, ngrams, character_costs
    )

    is_leet = in_word & ~is_letter
    positions = np.flatnonzero(
        is_leet | is_inner_separator | is_spacing | in_run | is_unlikely_double
    )
    # Skip tokens with no letters: they are numbers or divider lines, not obfuscated words.
    starts, _ = find_true_runs(in_word | is_inner_separator | is_spacing)
    positions = positions[
        np.logical_or.reduceat(is_letter, starts)[
            np.searchsorted(starts, positions, "right") - 1
        ]
    ]

    candidates, costs = _init_candidates(code_points[positions])
    candidates[:, 1:3] = _LEET_LETTERS[code_points[positions] * is_leet[positions]]
    costs[:, 1:3] = np.where(candidates[:, 1:3] > 0, LEET_COST, np.inf)
    drop_conditions = [
        mask[positions] for mask in (is_spacing, in_run, is_inner_separator, is_repeat)
    ]
    costs[:, 3] = np.select(
        drop_conditions, [SPACING_COST, RUN_COST, SEPARATOR_COST, DOUBLE_COST], np.inf
    )
    return positions, candidates, costs


def _is_unlikely_double(
    is_double: np.ndarray, ngrams: np.ndarray, character_costs: np.ndarray
) -> np.ndarray:
    """Return a mask of the double letters whose removal could save more than ``DOUBLE_COST``.

    Dropping a letter saves at most the cost of the n-grams containing it, which rules out most double letters.
    """
    positions = np.flatnonzero(is_double)
    max_savings = sum(
        character_costs[ngrams.take(positions + offset, mode="clip")]
        for offset in range(ORDER)
    )
    return ranges_to_mask(positions[max_savings > DOUBLE_COST], 1, len(is_double))
