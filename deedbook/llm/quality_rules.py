"""Quality filtering with fixed thresholds on length, repetition and a classifier's calibrated probability."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    combine,
    ranges_to_mask,
    find,
    hash_ngrams,
    offsets_to_row_ids,
    reduce_rows,
    concat_ranges,
)
from deedbook.llm.frames import Columns, whole_text, with_computed_columns
from deedbook.llm.quality_model import QualityModel
from deedbook.llm.texts import ByteSpans, TextBatch

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def apply_quality_rules(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Score each full ``text`` in one pass without a shuffle. Words are split on ASCII whitespace. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a repeated 8-gram, including its first occurrence;
    - ``probability``: the probability that the text is high quality, according to ``model``;
    - ``base_failed``: whether the text is too short or too repetitive;
    - ``kept``: whether the text passes both of those checks and the probability threshold.

    A null, empty or blank text gets 0 for all counts and the probability, and is not kept. Thresholds are inclusive.
    Only ``text`` is read, so duplicate rows get the same result and nulls in other columns have no effect. Existing
    columns with these names are overwritten, and empty input returns no rows. Each text is processed by a single task,
    which needs about 40 times its size in memory.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        batch = TextBatch(texts)
        words = batch.words()
        return {
            "n_words": words.per_text,
            "word_chars": pc.utf8_length(texts).to_numpy() - batch.count(WHITE_SPACE),
            "n_symbols": batch.count(SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(batch, words),
            "n_repeat_words": _count_repeated_words(batch, words),
            "probability": model.probabilities(batch),
        }

    schema = (
        ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", probability double"
    )
    too_short = F.col("n_words") < thresholds.min_words
    repetitive = 100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col(
        "n_words"
    )
    scored = with_computed_columns(
        docs, schema, compute_metrics, whole_text()
    ).withColumn("base_failed", too_short | repetitive)
    return scored.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("probability") >= thresholds.min_probability),
    )


def _count_duplicate_lines(batch: TextBatch, words: ByteSpans) -> np.ndarray:
    lines = batch.lines()
    is_duplicate = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    _, first_seen = np.unique(
        combine(batch.hashes(lines), offsets_to_row_ids(lines.offsets)),
        return_index=True,
    )
    is_duplicate[first_seen] = False
    return reduce_rows(is_duplicate, lines.offsets)


def _count_repeated_words(batch: TextBatch, words: ByteSpans) -> np.ndarray:
    ngrams, offsets = hash_ngrams(batch.hashes(words), words.offsets, REPEAT_WINDOW)
    ngrams = combine(ngrams, offsets_to_row_ids(offsets))
    sorted_ngrams = np.sort(ngrams)
    repeated_ngrams = np.unique(
        sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    )
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        find(repeated_ngrams, ngrams) >= 0
    ]
    return reduce_rows(
        ranges_to_mask(starts, REPEAT_WINDOW, len(words.starts)), words.offsets
    )
