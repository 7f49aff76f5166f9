"""Text quality classifier: a calibrated logistic regression over hashed word and character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedbook.llm.arrays import (
    hash_to_buckets,
    hash_ngrams,
    offsets_to_row_ids,
    reduce_rows,
    concat_ranges,
)
from deedbook.llm.fitting import apply_calibration, fit_calibration, log_loss, minimize
from deedbook.llm.frames import iter_chunks
from deedbook.llm.texts import TextBatch
from deedbook.llm.training import SampleLimit, collect_examples

FEATURE_BITS = 18
_FOLDS = 3
# Features are relative n-gram frequencies. Smooth the text length by this much so one word cannot dominate a short text.
_EXTRA_WORDS, _EXTRA_CHARACTERS = 10, 60
# Character trigram frequencies are several times smaller than word frequencies; this puts both on the same scale.
_CHARACTER_WEIGHT = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, about 1 MB in size.

    Attributes:
        weights: One weight per hash bucket, followed by the intercept.
        calibration: Parameters that map a margin to a probability.
        prior: The fraction of high-quality training examples. The predicted probabilities assume this class prior.
    """

    weights: np.ndarray
    calibration: np.ndarray
    prior: float

    def probabilities(self, batch: TextBatch) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for a text with no words."""
        features = list(_extract_ngram_features(batch))
        margins = self.weights[-1] + sum(
            reduce_rows(self.weights[idx], offsets) * scale
            for idx, offsets, scale in features
        )
        has_words = np.diff(features[0][1]) > 0
        return np.where(
            has_words, apply_calibration(margins[:, None], self.calibration), 0.0
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> QualityModel:
    """Train on the documents that appear in ``labels`` (``doc_id``, ``quality`` 0 or 1), sampling up to ``limit``.

    Fits one regression per split of a stratified 3-fold cross-validation. The model averages their weights and is
    calibrated on their out-of-fold margins. With no training examples, every text with a word gets probability 0.5.
    """
    examples = collect_examples(docs, labels, "quality", limit)
    by_label = np.argsort(
        examples["label"].to_numpy(zero_copy_only=False), kind="stable"
    )
    folds = [
        [
            _Examples.of(batch)
            for batch in iter_chunks(examples.take(by_label[i::_FOLDS]))
        ]
        for i in range(_FOLDS)
    ]
    models = [
        _fit_logistic_regression(
            [chunk for other in folds if other is not fold for chunk in other]
        )
        for fold in folds
    ]
    margins = np.concatenate(
        [
            [],
            *(
                chunk.margins(model)
                for fold, model in zip(folds, models)
                for chunk in fold
            ),
        ]
    )
    targets = (
        np.concatenate([[], *(chunk.good for fold in folds for chunk in fold)]) > 0
    )
    weights = np.mean(models, axis=0).astype(np.float32)
    return QualityModel(
        weights,
        fit_calibration(margins[:, None], targets),
        float((targets.sum() + 1) / (len(targets) + 2)),
    )


def _extract_ngram_features(
    batch: TextBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hash buckets, offsets and per-text scale factors for words, word bigrams and character trigrams."""
    words = batch.words()
    hashes = batch.hashes(words)
    word_scale = 1 / (words.per_text + _EXTRA_WORDS)
    yield hash_to_buckets(hashes, FEATURE_BITS), words.offsets, word_scale

    bigrams, offsets = hash_ngrams(hashes, words.offsets, 2)
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))
    # Map all repeated-word bigrams to one feature, so that repetition is detected regardless of the word.
    bigrams[hashes[starts] == hashes[starts + 1]] = 0
    yield hash_to_buckets(bigrams, FEATURE_BITS), offsets, word_scale

    trigrams, offsets = hash_ngrams(*batch.code_points(), 3)
    yield hash_to_buckets(trigrams, FEATURE_BITS), offsets, _CHARACTER_WEIGHT / (
        np.diff(offsets) + _EXTRA_CHARACTERS
    )


@dataclass(frozen=True)
class _Examples:
    """Labelled training examples, with features in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    good: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Examples":
        keys, values = [], []
        for buckets, offsets, scale in _extract_ngram_features(
            TextBatch(batch["text"])
        ):
            row_ids = offsets_to_row_ids(offsets)
            keys.append(row_ids << FEATURE_BITS | buckets)
            values.append(scale[row_ids])
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        return cls(
            np.searchsorted(unique_keys >> FEATURE_BITS, np.arange(len(batch) + 1)),
            (unique_keys % (1 << FEATURE_BITS)).astype(np.int32),
            np.bincount(inverse, np.concatenate(values)).astype(np.float32),
            batch["label"].to_numpy(zero_copy_only=False) > 0,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return (
            reduce_rows(weights.take(self.buckets) * self.values, self.offsets)
            + weights[-1]
        )


def _fit_logistic_regression(chunks: Sequence[_Examples]) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        total_loss, gradient = 0.0, np.zeros_like(weights)
        for chunk in chunks:
            loss, margin_grads = log_loss(chunk.margins(weights), chunk.good)
            total_loss += loss
            np.add.at(
                gradient,
                chunk.buckets,
                np.repeat(margin_grads, np.diff(chunk.offsets)) * chunk.values,
            )
            gradient[-1] += margin_grads.sum()
        return total_loss, gradient

    return minimize(objective, (1 << FEATURE_BITS) + 1, ridge=0.01, steps=20)
