"""Cumulative-link ordinal regression on a bounded sample of sparse binary features.

Features far outnumber ratings, so training has two steps. A likelihood-ratio test first selects the features
that are individually associated with a grade. Their weights and the thresholds are then fitted jointly, with
a normal prior on each weight whose width grows with the feature's log odds ratio. A rare word that always
indicates a bad text can therefore get a large weight, while one that is only slightly more common there cannot.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MIN_THRESHOLD_GAP = 0.05
_DOCUMENTS_PER_BATCH = 256
_PREFILTER_MASK = 2**18 - 1
# Adam (Kingma and Ba, 2015) hyperparameters: beta1, beta2 and epsilon.
_SLOPE_DECAY = 0.9
_SQUARE_DECAY = 0.95
_LEAST_SCALE = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits.

    Documents are sampled by hash, up to ``max_documents`` documents and ``max_features`` features in
    total, at four bytes per feature. A feature is selected only if its log likelihood ratio is at least
    ``min_evidence``; about one test in 5,000 reaches 7 by chance. The standard deviation of a weight's
    prior is ``prior_width`` times its feature's log odds ratio.
    """

    max_documents: int = 20_000
    max_features: int = 12_000_000
    min_evidence: float = 7.0
    prior_width: float = 1 / 3
    steps: int = 300
    learning_rate: float = 0.5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _places(vocabulary: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in the sorted ``vocabulary``, skipping unknown features."""
    indices = np.searchsorted(vocabulary, features)
    return (
        indices[vocabulary.take(indices, mode="clip") == features]
        if len(vocabulary)
        else indices[:0]
    )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the grades seen in training, the thresholds between them, and the selected features and weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @property
    def is_blank(self) -> bool:
        """Whether the model was trained without any ratings."""
        return not len(self.grades)

    @cached_property
    def _may_know(self) -> np.ndarray:
        """Prefilter on the low bits of known features. Few are known, so most lookups skip the binary search."""
        return (
            np.bincount(self.features & _PREFILTER_MASK, minlength=_PREFILTER_MASK + 1)
            > 0
        )

    def weights_of(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's weight, or 0 for unknown features."""
        weights = np.zeros(len(features))
        candidates = np.flatnonzero(self._may_know[features & _PREFILTER_MASK])
        indices = np.minimum(
            self.features.searchsorted(features[candidates]), len(self.features) - 1
        )
        weights[candidates] = self.weights[indices] * (
            self.features[indices] == features[candidates]
        )
        return weights

    def score(self, features: np.ndarray) -> float:
        """Return the sum of the features' weights."""
        return self.weights_of(features).sum()

    def chances(self, score: float) -> np.ndarray:
        """Return the probability of each grade for the given score."""
        return np.diff(_sigmoid(self.thresholds - score), prepend=0.0, append=1.0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for a text with the given features."""
        return self.chances(self.score(features))


def _log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
    """Return the Bernoulli log likelihood of ``successes`` in ``trials`` at the maximum-likelihood rate."""
    return sum(
        count * np.log(np.maximum(count, 1) / trials)
        for count in (successes, trials - successes)
    )


def _concat_sorted_features(samples: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate and sort all features. Sorts in place to avoid another copy of what may be the whole sample."""
    all_features = np.concatenate(samples)
    all_features.sort()
    return all_features


def _duplicate_values(sorted_values: np.ndarray) -> np.ndarray:
    """Return the values that occur more than once in a sorted array, by taking the second element of each run."""
    is_second = sorted_values[1:] == sorted_values[:-1]
    is_second[1:] &= sorted_values[2:] != sorted_values[:-2]
    return sorted_values[1:][is_second]


def _select_features(
    samples: Sequence[np.ndarray], labels: np.ndarray, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features that separate some grade from all higher grades, using a likelihood-ratio test.

    Returns the features and, for each, the log odds ratio at the grade it separates best.
    """
    all_features = _concat_sorted_features(samples)
    features = _duplicate_values(all_features)
    best_llr = np.zeros(len(features))
    best_log_odds = np.zeros(len(features))

    def count_occurrences(sorted_features: np.ndarray) -> np.ndarray:
        return np.searchsorted(sorted_features, features, "right") - np.searchsorted(
            sorted_features, features
        )

    def log_odds(doc_freqs: np.ndarray, n_docs: int, smoothing: float) -> np.ndarray:
        return np.log((doc_freqs + smoothing) / (n_docs - doc_freqs + smoothing))

    doc_freqs, n_docs = count_occurrences(all_features), len(samples)
    del all_features
    for label in range(labels.max()):
        doc_indices = np.flatnonzero(labels == label)
        current = count_occurrences(
            _concat_sorted_features([samples[i] for i in doc_indices])
        ), len(doc_indices)
        higher = doc_freqs - current[0], n_docs - current[1]
        llr = (
            _log_likelihood(*current)
            + _log_likelihood(*higher)
            - _log_likelihood(doc_freqs, n_docs)
        )
        log_odds_ratio = log_odds(*higher, higher[1] / n_docs) - log_odds(
            *current, current[1] / n_docs
        )
        best_llr, best_log_odds = np.maximum(best_llr, llr), np.where(
            llr > best_llr, log_odds_ratio, best_log_odds
        )
        doc_freqs, n_docs = higher
    is_selected = (best_llr >= min_evidence) & (best_log_odds != 0)
    return features[is_selected], best_log_odds[is_selected]


class _TrainingBatch:
    """A batch of rated documents, flattened for vectorised gradient computation."""

    def __init__(
        self, samples: Sequence[np.ndarray], labels: np.ndarray, vocabulary: np.ndarray
    ) -> None:
        feature_indices = [_places(vocabulary, features) for features in samples]
        self._levels = labels
        self._sizes = np.array([len(indices) for indices in feature_indices])
        self._places = np.concatenate(feature_indices)

    def slopes(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log likelihood with respect to the weights, then the thresholds."""
        scores = np.zeros(len(self._levels))
        has_features = self._sizes > 0
        scores[has_features] = np.add.reduceat(
            weights[self._places], (np.cumsum(self._sizes) - self._sizes)[has_features]
        )
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[self._levels]
        upper = cutpoints[self._levels + 1]
        prob_below = _sigmoid(lower - scores)
        prob_above = _sigmoid(scores - upper)
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        weight_grad = np.bincount(
            self._places, np.repeat(prob_above - prob_below, self._sizes), len(weights)
        )
        lower_grad = np.bincount(self._levels, prob_below + gap_term, len(cutpoints))
        upper_grad = -np.bincount(
            self._levels + 1, prob_above + gap_term, len(cutpoints)
        )
        return np.concatenate([weight_grad, (lower_grad + upper_grad)[1:-1]])


def fit_ordinal(
    samples: Sequence[np.ndarray],
    ratings: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> OrdinalModel:
    """Fit weights and ordered thresholds to documents' distinct features and their grades."""
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), np.empty(0, np.int32), np.empty(0))
    features, log_odds_ratios = _select_features(samples, labels, config.min_evidence)
    batch_slices = [
        slice(start, start + _DOCUMENTS_PER_BATCH)
        for start in range(0, len(samples), _DOCUMENTS_PER_BATCH)
    ]
    batches = [
        _TrainingBatch(samples[batch_slice], labels[batch_slice], features)
        for batch_slice in batch_slices
    ]
    cum_counts = np.cumsum(np.bincount(labels))[:-1]
    params = np.concatenate(
        [np.zeros(len(features)), np.log(cum_counts / (len(labels) - cum_counts))]
    )
    weights, thresholds = np.split(params, [len(features)])
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(config.steps):
        gradient = sum(batch.slopes(weights, thresholds) for batch in batches)
        first_moment += (1 - _SLOPE_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        scale = (
            np.sqrt(second_moment / (1 - _SQUARE_DECAY ** (step + 1))) + _LEAST_SCALE
        )
        step_sizes = config.learning_rate * (1 - step / config.steps) / scale
        params -= step_sizes * first_moment
        weights /= (
            1 + step_sizes[: len(weights)] / (config.prior_width * log_odds_ratios) ** 2
        )
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return OrdinalModel(grades, thresholds, features, weights)
