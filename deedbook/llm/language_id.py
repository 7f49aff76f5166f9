"""Language identification with a small convolutional network over the bytes of lowercased text.

Each window of bytes is embedded, convolved with filters of several widths, max-pooled and passed to a softmax over
languages. A document's prediction is the length-weighted mean over all of its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from deedbook.llm.arrays import expand_counts, counts_to_offsets, reduce_rows
from deedbook.llm.frames import Columns, whole_text, with_computed_columns
from deedbook.llm.texts import TextBatch
from deedbook.llm.training import SampleLimit, collect_examples

UNDETERMINED = "und"
WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 48
_EMBEDDING_SIZE = 8
# This byte never occurs in UTF-8, so it can safely pad a window past the end of its text.
_PADDING = 0xFF


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN classifier. All filters share one matrix, with narrower ones zero-padded to the maximum width."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each byte window."""
        return self._classify(self._convolve(windows)[2].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to :attr:`parameters`."""
        ngrams, embedded, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(activations, max_positions, axis=0)[0]
        )
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        pool_indices = max_positions[0], np.arange(len(windows))[:, None]
        grad_filters = np.einsum("wfi,wf->if", embedded[pool_indices], grad_pooled)
        grad_embeddings = np.zeros_like(self.embeddings)
        grad_inputs = grad_pooled[:, :, None] * self.filters.T
        np.add.at(
            grad_embeddings,
            ngrams[pool_indices].ravel(),
            grad_inputs.reshape(-1, _EMBEDDING_SIZE),
        )
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the filter activations, each indexed by (position, window)."""
        width = len(self.filters) // _EMBEDDING_SIZE
        padded = np.full((WINDOW_BYTES + width - 1, len(windows)), _PADDING)
        padded[:WINDOW_BYTES] = windows.T
        ngrams = sliding_window_view(padded, width, axis=0)
        embedded = self.embeddings.take(ngrams, axis=0).reshape(
            WINDOW_BYTES, len(windows), -1
        )
        return ngrams, embedded, embedded @ self.filters

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = np.einsum("wf,fl->wl", hidden, self.output) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    filter_widths: tuple[int, ...] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of up to ``sample_limit`` documents, using Adam on random windows.

    The sample is balanced across languages so that even rare ones are learned. Training is deterministic. With no
    training examples, the model only predicts ``und``.
    """
    examples = collect_examples(docs, docs, "lang", sample_limit, balanced=True)
    languages, labels = np.unique(
        examples["label"].cast(pa.string()).to_numpy(False), return_inverse=True
    )
    rng = np.random.default_rng(0)
    filter_sizes = np.repeat(filter_widths, filters_per_width) * _EMBEDDING_SIZE
    filter_mask = np.arange(filter_sizes.max())[:, None] < filter_sizes
    model = _init_model(tuple(languages) or (UNDETERMINED,), filter_mask, rng)
    batch = TextBatch(pc.utf8_lower(examples["text"]))
    # Oversample rare languages, while still drawing them less often than common ones.
    sample_weights = np.bincount(labels)[labels] ** -0.5
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in model.parameters
    ]
    for step in range(1, steps + 1) if len(languages) > 1 else ():
        text_indices = rng.choice(
            len(batch), _WINDOWS_PER_BATCH, p=sample_weights / sample_weights.sum()
        )
        gradients = model.gradients(
            _sample_windows(batch, text_indices, rng), labels[text_indices]
        )
        gradients[1] *= filter_mask
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            model.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and ``score``, its probability.

    Text that is null or has no letters gets ``und`` with score 0. Ties go to the language that sorts first. Only
    ``text`` is read, so duplicate rows get identical results and nulls in other columns have no effect. No shuffle is
    needed. Existing columns with these names are replaced, and empty input yields empty output. Long texts are
    processed in small batches of windows.
    """

    def predict(texts: pa.Array) -> Columns:
        probabilities = _predict_probabilities(TextBatch(pc.utf8_lower(texts)), model)
        predicted = np.array(model.languages, object)[probabilities.argmax(axis=1)]
        predicted[
            ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        ] = UNDETERMINED
        return {
            "lang_pred": predicted,
            "score": np.where(
                predicted == UNDETERMINED, 0, probabilities.max(axis=1).round(5)
            ),
        }

    return with_computed_columns(
        docs, "lang_pred string, score double", predict, whole_text()
    )


def _predict_probabilities(batch: TextBatch, model: LanguageModel) -> np.ndarray:
    text_lengths = np.diff(batch.offsets)
    window_counts = -(-text_lengths // WINDOW_BYTES)
    text_indices, window_indices = expand_counts(window_counts)
    starts = batch.offsets[text_indices] + window_indices * WINDOW_BYTES
    lengths = np.minimum(batch.offsets[text_indices + 1] - starts, WINDOW_BYTES)
    chunks = (
        slice(i, i + _WINDOWS_PER_BATCH)
        for i in range(0, len(starts), _WINDOWS_PER_BATCH)
    )
    window_probs = np.concatenate(
        [
            model.probabilities(_windows(batch, starts[chunk], lengths[chunk]))
            for chunk in chunks
        ]
    )
    return (
        reduce_rows(window_probs * lengths[:, None], counts_to_offsets(window_counts))
        / text_lengths[:, None]
    )


def _windows(batch: TextBatch, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    positions = np.arange(WINDOW_BYTES)
    return np.where(
        positions < lengths[:, None],
        batch.data.take(starts[:, None] + positions, mode="clip"),
        _PADDING,
    )


def _sample_windows(
    batch: TextBatch, text_indices: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window per selected text. About half are truncated to mimic short texts and final windows."""
    text_lengths = np.diff(batch.offsets)[text_indices]
    lengths = np.minimum(
        rng.integers(4, 2 * WINDOW_BYTES, len(text_indices)),
        np.minimum(text_lengths, WINDOW_BYTES),
    )
    return _windows(
        batch,
        batch.offsets[text_indices] + rng.integers(0, text_lengths - lengths + 1),
        lengths,
    )


def _init_model(
    languages: tuple[str, ...], filter_mask: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    num_filters = filter_mask.shape[1]
    return LanguageModel(
        languages,
        embeddings=init_weights(0.3, 256, _EMBEDDING_SIZE),
        filters=init_weights(0.2, *filter_mask.shape) * filter_mask,
        filter_bias=np.zeros(num_filters, np.float32),
        output=init_weights(0.1, num_filters, len(languages)),
        output_bias=np.zeros(len(languages), np.float32),
    )
