"""A character 4-gram language model over a reduced alphabet, fitted on the full corpus."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.frames import iter_chunks, use_small_batches, whole_text
from deedbook.llm.texts import TextBatch

ORDER, SYMBOL_BITS = 4, 5
NUM_CONTEXTS = 1 << SYMBOL_BITS * (ORDER - 1)
# Symbols 1 to 26 are a-z. Non-ASCII characters are bucketed into the last three symbols by code point.
SPACE = 0
DIGIT = 27
PUNCTUATION = 28
BEYOND_ASCII = 29
# Pseudocount weight given to the next lower-order distribution.
_SMOOTHING = 5


def _ascii_symbol(char: str) -> int:
    if char in string.ascii_lowercase:
        return 1 + string.ascii_lowercase.index(char)
    return SPACE if char.isspace() else DIGIT if char.isdigit() else PUNCTUATION


_SYMBOLS = np.array([*map(_ascii_symbol, map(chr, range(128))), BEYOND_ASCII], np.int32)


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map each lowercased code point to a symbol in the model's alphabet."""
    symbols = _SYMBOLS.take(code_points, mode="clip")
    non_ascii = np.flatnonzero(code_points > 127)
    symbols[non_ascii] += (code_points[non_ascii] % 3).astype(np.int32)
    return symbols


def encode_ngrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each symbol and the three preceding it into one integer. Each text is left-padded with spaces."""
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= symbols[:-lag] << SYMBOL_BITS * lag
    for position in range(ORDER - 1):
        prefix_indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[prefix_indices] &= (1 << SYMBOL_BITS * (position + 1)) - 1
    return ngrams


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit the model on every document's full ``text``. Returns ``-log P(last symbol | context)`` per n-gram, in nats.

    Each task emits one count per distinct n-gram, and there are at most about a million regardless of corpus size.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(NUM_CONTEXTS << SYMBOL_BITS, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch):
                code_points, offsets = TextBatch(
                    pc.utf8_lower(chunk["text"])
                ).code_points()
                np.add.at(
                    totals, encode_ngrams(encode_symbols(code_points), offsets), 1
                )
        observed = np.flatnonzero(totals)
        yield pa.record_batch({"gram": observed, "n": totals[observed]})

    use_small_batches(docs.sparkSession)
    partial_counts = docs.select(whole_text().alias("text")).mapInArrow(
        count_ngrams, "gram long, n long"
    )
    table = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(NUM_CONTEXTS << SYMBOL_BITS)
    counts[table["gram"].to_numpy()] = table["n"].to_numpy()
    return costs_from_counts(counts)


def costs_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to negative log probabilities, smoothing each order towards the next lower order."""
    counts = counts.reshape((1 << SYMBOL_BITS,) * ORDER)
    probabilities = 1 / (1 << SYMBOL_BITS)
    for order in range(1, ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(ORDER - order)))
        probabilities = (order_counts + _SMOOTHING * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return -np.log(probabilities).astype(np.float32).ravel()
