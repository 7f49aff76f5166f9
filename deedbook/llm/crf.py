"""A linear-chain conditional random field (CRF), vectorised over batches of token sequences.

Tag 0 is the default: every feature has one weight for each of the other tags. ``features`` holds weight indexes, with
one row per feature template and one column per token. ``offsets`` marks the sequence boundaries.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np

from deedbook.llm.arrays import counts_to_offsets, find_true_runs
from deedbook.llm.fitting import minimize


@dataclass(frozen=True)
class ChainModel:
    """The parameters of a linear-chain CRF.

    Attributes:
        weights: Emission weights, indexed by feature and tag, excluding tag 0.
        transitions: Transition scores, indexed by previous and next tag. Each sequence is scored as if padded with
            tag 0 at both ends.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        return np.pad(
            sum(self.weights.take(row, axis=0) for row in features), ((0, 0), (1, 0))
        )

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the tags on the highest-scoring path through each sequence, using the Viterbi algorithm.

        A run of non-zero tags is only optimal if each of its suffixes scores at least as well as tag 0. A token must
        therefore have tag 0 if no span starting at it can improve the score. This prunes nearly all ordinary text,
        leaving short spans that are decoded independently.
        """
        trans = self.transitions
        max_entry_gain = (trans - trans[:, :1]).max(axis=0) + trans[:, 0] - trans[0, 0]
        gains = reduce(
            np.maximum,
            (emissions[:, tag] + max_entry_gain[tag] for tag in range(1, len(trans))),
        )
        cum_gains = np.cumsum(gains, dtype=np.float64)
        is_candidate = (
            np.maximum.accumulate(cum_gains[::-1])[::-1] - cum_gains + gains > -1e-3
        )
        candidate_idx = np.flatnonzero(is_candidate)
        bounds = np.searchsorted(
            candidate_idx, np.concatenate([find_true_runs(is_candidate)[0], offsets])
        )
        tags = np.zeros(len(emissions), np.int64)
        tags[candidate_idx] = self._viterbi(emissions[candidate_idx], np.unique(bounds))
        return tags

    def loss(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, "ChainModel"]:
        """Compute the negative log-likelihood and its gradient by forward-backward. Sequences must be non-empty."""
        emissions = self.emissions(features)
        first = offsets[:-1]
        last = offsets[1:] - 1
        emissions -= emissions.max(axis=1, keepdims=True)
        exp_emit = np.exp(emissions)
        exp_trans = np.exp(self.transitions)
        timesteps = _indexes_by_timestep(offsets)

        forward = exp_emit.copy()
        backward = np.empty_like(exp_emit)
        scales = np.empty(len(exp_emit))
        for step, idx in enumerate(timesteps):
            forward[idx] *= forward[idx - 1] @ exp_trans if step else exp_trans[0]
            scales[idx] = forward[idx].sum(axis=1)
            forward[idx] /= scales[idx, None]
        end_scales = forward[last] @ exp_trans[:, 0]
        backward[last] = exp_trans[:, 0] / end_scales[:, None]
        trans_grad = np.zeros_like(exp_trans)
        for idx in reversed(timesteps[1:]):
            weighted_backward = exp_emit[idx] * backward[idx] / scales[idx, None]
            backward[idx - 1] = weighted_backward @ exp_trans.T
            trans_grad += forward[idx - 1].T @ weighted_backward * exp_trans
        emit_grad = forward * backward
        trans_grad[0] += emit_grad[first].sum(axis=0)
        trans_grad[:, 0] += emit_grad[last].sum(axis=0)

        gold_path = np.insert(tags, offsets, 0)
        gold_idx = (np.arange(len(tags)), tags)
        np.subtract.at(trans_grad, (gold_path[:-1], gold_path[1:]), 1)
        emit_grad[gold_idx] -= 1
        gold_score = (
            emissions[gold_idx].sum()
            + self.transitions[gold_path[:-1], gold_path[1:]].sum()
        )
        tiled_grad = np.tile(emit_grad.T[1:], len(features))
        weight_grad = np.column_stack(
            [
                np.bincount(features.ravel(), row, len(self.weights))
                for row in tiled_grad
            ]
        )
        return float(
            np.log(scales).sum() + np.log(end_scales).sum() - gold_score
        ), ChainModel(weight_grad, trans_grad)

    def _viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        best_scores = emissions.astype(np.float64)
        backpointers = np.zeros(emissions.shape, np.int64)
        timesteps = _indexes_by_timestep(offsets)
        last = offsets[1:] - 1
        best_scores[offsets[:-1]] += self.transitions[0]
        for idx in timesteps[1:]:
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        tags = np.zeros(len(emissions), np.int64)
        tags[last] = (best_scores[last] + self.transitions[:, 0]).argmax(axis=1)
        for idx in reversed(timesteps[1:]):
            tags[idx - 1] = backpointers[idx, tags[idx]]
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    feature_count: int,
    tag_count: int,
    ridge: float = 0.3,
) -> ChainModel:
    """Fit a CRF to tagged sequences by L2-regularised maximum likelihood. Unseen features keep weight 0."""
    seen_features, reindexed_features = np.unique(features, return_inverse=True)
    lengths = np.diff(offsets)
    offsets, split = counts_to_offsets(lengths[lengths > 0]), len(seen_features) * (
        tag_count - 1
    )

    def unpack_params(params: np.ndarray) -> ChainModel:
        return ChainModel(
            params[:split].reshape(-1, tag_count - 1),
            params[split:].reshape(tag_count, tag_count),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = unpack_params(params).loss(reindexed_features, tags, offsets)
        return loss, np.concatenate(
            [gradient.weights.ravel(), gradient.transitions.ravel()]
        )

    fitted = unpack_params(minimize(objective, split + tag_count**2, ridge, steps=50))
    weights = np.zeros((feature_count, tag_count - 1), np.float32)
    weights[seen_features] = fitted.weights
    return ChainModel(weights, fitted.transitions)


def _indexes_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indexes by their position within a sequence. Sequences must be non-empty."""
    timesteps = []
    idx = offsets[:-1]
    ends = offsets[1:]
    while len(idx):
        timesteps.append(idx)
        has_next = idx + 1 < ends
        idx, ends = idx[has_next] + 1, ends[has_next]
    return timesteps
