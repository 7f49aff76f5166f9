"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first restored by :mod:`deedbook.llm.deobfuscation`. The features (``cues``) of a restored word are the word
itself and its stems. Labelled documents identify the *markers*, features that occur almost only in toxic documents,
and a logistic regression maps a document's aggregated word weights to a probability. There is no built-in word list,
so any language works.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    hash_to_buckets,
    combine,
    find,
    mix64,
    offsets_to_row_ids,
)
from deedbook.llm.character_model import fit_character_model
from deedbook.llm.deobfuscation import deobfuscate, restore_texts
from deedbook.llm.fitting import apply_calibration, fit_calibration, sigmoid
from deedbook.llm.frames import Columns, map_chunks, whole_text, with_computed_columns
from deedbook.llm.texts import ALPHANUMERIC, ByteSpans, TextBatch
from deedbook.llm.training import sample_examples
from deedbook.operators.spread import repartition_across_cores
from deedbook.sources.scratch import write_scratch

STEM_BYTES = (4, 5, 6, 7, 8)
# A feature is either a marker or neutral. These are P(toxic | marker) and the prior log odds of being a marker.
MARKER_PRECISION, MARKER_LOG_ODDS = 0.9, -7.0
# Features whose log odds of being a marker stay below this threshold are dropped.
_MIN_LOG_ODDS = -4.0
_FILTER_BITS = 20
_COUNTING_BYTES = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """Sorted feature hashes (``cues``), their marker log odds, and the log-odds update per toxic or clean document."""

    cues: np.ndarray
    log_odds: np.ndarray
    per_toxic: float
    per_clean: float

    def evidence(
        self, restored: pa.Array, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the regression inputs per text: total word weight, distinct word weight, maximum weight and length.

        A word's weight is the highest marker probability among its features. For texts used to fit the lexicon, pass
        ``training_labels`` to subtract their own contribution (leave-one-out), so that they score like unseen texts.
        """
        batch = TextBatch(restored)
        words = batch.words(ALPHANUMERIC)
        features, word_indices = _extract_features(batch, words)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[hash_to_buckets(self.cues, _FILTER_BITS)] = True
        hits = np.flatnonzero(prefilter[hash_to_buckets(features, _FILTER_BITS)])
        entries = find(self.cues, features[hits])
        hit_words = word_indices[hits[entries >= 0]]
        log_odds = self.log_odds[entries[entries >= 0]]
        row_ids = offsets_to_row_ids(words.offsets)
        if training_labels is not None:
            log_odds = (
                log_odds
                - np.where(training_labels, self.per_toxic, self.per_clean)[
                    row_ids[hit_words]
                ]
            )

        weights = np.zeros(len(row_ids))
        np.maximum.at(
            weights, hit_words, sigmoid(log_odds) * (log_odds >= _MIN_LOG_ODDS)
        )
        nonzero = np.flatnonzero(weights)
        distinct = nonzero[
            np.sort(
                np.unique(
                    combine(features[nonzero], row_ids[nonzero]), return_index=True
                )[1]
            )
        ]
        max_weights = np.zeros(len(batch))
        np.maximum.at(max_weights, row_ids[distinct], weights[distinct])
        sums = (
            np.bincount(row_ids[indices], weights[indices], len(batch))
            for indices in (nonzero, distinct)
        )
        return np.column_stack(
            [*map(np.log1p, sums), max_weights, np.log1p(words.per_text / 100)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    character_costs: np.ndarray
    lexicon: Lexicon
    calibration: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The character model is fitted on all of ``docs``. Features are counted in Spark over at most ``max_documents``
    labelled documents, and every likely marker is kept. Without labels, every text that contains a word scores 0.5.
    """
    character_costs = fit_character_model(docs)
    sample = deobfuscate(
        repartition_across_cores(sample_examples(docs, labels, "toxic", max_documents)),
        character_costs,
    )
    written = write_scratch(
        sample.select("restored", (F.col("label") > 0).alias("toxic")),
        toxic=F.count_if("toxic"),
    )
    lexicon = _fit_lexicon(
        written.read(), (written.metrics["toxic"] + 1) / (written.rows + 2)
    )

    def compute_evidence(restored: pa.Array, toxic: pa.Array) -> Columns:
        return {
            "evidence": lexicon.evidence(restored, toxic.to_numpy(False)).tolist(),
            "toxic": toxic,
        }

    rows = sorted(
        map_chunks(
            written.read(), "evidence array<double>, toxic boolean", compute_evidence
        ).collect()
    )
    evidence = np.reshape([row.evidence for row in rows], (-1, 4))
    calibration = fit_calibration(evidence, np.array([row.toxic for row in rows], bool))
    return ToxicityModel(character_costs, lexicon, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, in one pass without a shuffle.

    A null text, or one without letters or digits, scores 0. Only the text is read, so duplicate rows get equal scores
    and nulls in other columns have no effect. An existing ``score`` column is replaced, and empty input gives empty
    output. Each text is scored by a single task, which needs about 30 times the text's size in memory.
    """

    def score_batch(texts: pa.Array) -> Columns:
        evidence = model.lexicon.evidence(restore_texts(texts, model.character_costs))
        return {
            "score": apply_calibration(evidence, model.calibration)
            * (evidence[:, -1] > 0)
        }

    return with_computed_columns(docs, "score double", score_batch, whole_text())


def _extract_features(
    batch: TextBatch, words: ByteSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes followed by the stem hashes, and the word index of each. Stems are proper prefixes."""
    prefixes = batch.eight_bytes(words.starts)
    lengths = words.lengths
    longer_words = [np.flatnonzero(lengths > size) for size in STEM_BYTES]
    stems = (
        mix64(prefixes[indices] << 64 - 8 * size)
        for indices, size in zip(longer_words, STEM_BYTES)
    )
    return np.concatenate([batch.hashes(words), *stems]), np.concatenate(
        [np.arange(len(lengths)), *longer_words]
    )


def _count_features(restored: pa.Array, toxic: pa.Array) -> Columns:
    batch = TextBatch(restored)
    words = batch.words(ALPHANUMERIC)
    features, word_indices = _extract_features(batch, words)
    row_ids = offsets_to_row_ids(words.offsets)[word_indices]
    first_indices = np.unique(combine(features, row_ids), return_index=True)[1]
    distinct, inverse, doc_counts = np.unique(
        features[first_indices], return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(
        inverse[toxic.to_numpy(False)[row_ids[first_indices]]], minlength=len(distinct)
    )
    return {
        "cue": distinct.view(np.int64),
        "toxic": toxic_counts,
        "clean": doc_counts - toxic_counts,
    }


def _fit_lexicon(examples: DataFrame, toxic_rate: float) -> Lexicon:
    precision = max(MARKER_PRECISION, (1 + toxic_rate) / 2)
    per_toxic = float(np.log(precision / toxic_rate))
    per_clean = float(np.log((1 - precision) / (1 - toxic_rate)))
    counts = map_chunks(
        examples, "cue long, toxic long, clean long", _count_features, _COUNTING_BYTES
    )
    log_odds = MARKER_LOG_ODDS + F.sum("toxic") * per_toxic + F.sum("clean") * per_clean
    # The margin also keeps features that only reach the threshold when one clean example is left out.
    candidates = (
        counts.groupBy("cue")
        .agg(log_odds.alias("odds"))
        .where(F.col("odds") >= _MIN_LOG_ODDS + per_clean)
    )
    table = candidates.toArrow()
    features = table["cue"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return Lexicon(
        features[order], table["odds"].to_numpy()[order], per_toxic, per_clean
    )
