"""A chain of sparse logistic regressions (Read, Pfahringer, Holmes and Frank, 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from meterflow.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

L1_PENALTY = 0.5
L2_PENALTY = 0.02

# Each pass adds at most this many terms, or the number of active terms if that is larger.
_NEW_TERMS_PER_PASS = 100
_SWEEPS_PER_PASS = 4
# The weights have converged once a pass changes no example's probability by more than this.
_CONVERGENCE_TOLERANCE = 1e-3
# Gains below this threshold are treated as rounding error.
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Examples:
    """Distinct term ids per text, plus the probabilities predicted by ``earlier`` classifiers."""

    terms: np.ndarray
    offsets: np.ndarray
    earlier: Sequence[np.ndarray] = ()

    def take(self, rows: np.ndarray) -> Examples:
        sizes = np.diff(self.offsets)[rows]
        terms = self.terms[concat_ranges(self.offsets[:-1][rows], sizes)]
        return Examples(
            terms, sizes_to_offsets(sizes), [values[rows] for values in self.earlier]
        )

    def knowing(self, probabilities: np.ndarray) -> Examples:
        return Examples(self.terms, self.offsets, [*self.earlier, probabilities])


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model whose weights are ordered as terms, bias, then earlier classifiers."""

    weights: np.ndarray
    vocabulary_size: int

    @classmethod
    def fit(
        cls, examples: Examples, targets: np.ndarray, vocabulary_size: int
    ) -> LinearClassifier:
        """Fit an elastic-net logistic regression by coordinate descent over a growing active set.

        Term weights are non-negative, so padding a text with benign words cannot lower its score.
        Only the bias and earlier classifiers may have negative weights. Training continues until
        the weights converge and no inactive term would improve the fit.
        """
        dense_features = [np.ones(len(targets)), *examples.earlier]
        weights = np.zeros(vocabulary_size + len(dense_features))
        margins = np.zeros(len(targets))
        postings, offsets = _build_inverted_index(examples, vocabulary_size)

        def update_weight(
            index: int, rows: np.ndarray | slice, values: np.ndarray | float
        ) -> None:
            predicted = _sigmoid(margins[rows])
            is_term = index < vocabulary_size
            gradient = (
                values * (predicted - targets[rows])
            ).sum() + L2_PENALTY * weights[index]
            curvature = (values**2 * predicted * (1 - predicted)).sum() + L2_PENALTY
            step = min(max(-(gradient + L1_PENALTY * is_term) / curvature, -1), 1)
            step = max(step, -weights[index]) if is_term else step
            weights[index] += step
            margins[rows] += step * values

        active_terms = np.zeros(0, np.int64)
        residuals = targets - _sigmoid(margins)
        while True:
            for _ in range(_SWEEPS_PER_PASS):
                for term in active_terms:
                    update_weight(
                        term, postings[offsets[term] : offsets[term + 1]], 1.0
                    )
                for index, values in enumerate(dense_features, vocabulary_size):
                    update_weight(index, slice(None), values)
            prev_residuals = residuals
            residuals = targets - _sigmoid(margins)
            new_terms = _select_candidate_terms(
                postings, offsets, residuals, weights[:vocabulary_size]
            )
            if (
                not len(new_terms)
                and not (
                    np.abs(residuals - prev_residuals) > _CONVERGENCE_TOLERANCE
                ).any()
            ):
                return cls(weights, vocabulary_size)
            active_terms = np.append(
                np.flatnonzero(weights[:vocabulary_size]), new_terms
            )

    def predict(self, examples: Examples) -> np.ndarray:
        bias, *chain_weights = self.weights[self.vocabulary_size :]
        margins = bias + row_sums(self.weights[examples.terms], examples.offsets)
        return _sigmoid(sum(map(np.multiply, chain_weights, examples.earlier), margins))


def fit_chain(
    examples: Examples,
    labels: Sequence[np.ndarray],
    folds: np.ndarray,
    vocabulary_size: int,
) -> list[LinearClassifier]:
    """Fit one classifier per label array. Labels are 1, 0 or NaN for unknown.

    Later classifiers are trained on out-of-fold probabilities, so the weights they give to earlier
    classifiers reflect performance on unseen text.
    """
    chain = []
    for targets in labels:
        chain.append(_fit_labelled(examples, targets, vocabulary_size))
        if len(chain) < len(labels):
            out_of_fold = np.zeros(len(folds))
            for fold in np.unique(folds):
                held_out = np.flatnonzero(folds == fold)
                train_targets = targets.copy()
                train_targets[held_out] = np.nan
                classifier = _fit_labelled(examples, train_targets, vocabulary_size)
                out_of_fold[held_out] = classifier.predict(examples.take(held_out))
            examples = examples.knowing(out_of_fold)
    return chain


def predict_chain(
    chain: Sequence[LinearClassifier], examples: Examples
) -> Sequence[np.ndarray]:
    """Return each classifier's probabilities, using earlier predictions as features."""
    for classifier in chain:
        examples = examples.knowing(classifier.predict(examples))
    return examples.earlier


def _fit_labelled(
    examples: Examples, targets: np.ndarray, vocabulary_size: int
) -> LinearClassifier:
    rows = np.flatnonzero(~np.isnan(targets))
    return LinearClassifier.fit(examples.take(rows), targets[rows], vocabulary_size)


def _select_candidate_terms(
    postings: np.ndarray,
    offsets: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the inactive terms that best explain the residuals, by descending gain."""
    gains = row_sums(residuals[postings], offsets) - L1_PENALTY
    gains = (weights == 0) * gains / np.sqrt(1 + np.diff(offsets))
    candidates = np.flatnonzero(gains > _MIN_GAIN)
    ranked_terms = candidates[np.argsort(-gains[candidates], kind="stable")]
    return ranked_terms[: max(_NEW_TERMS_PER_PASS, np.count_nonzero(weights))]


def _build_inverted_index(
    examples: Examples, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated posting lists (row indices per term) and their offsets."""
    postings = offsets_to_row_indices(examples.offsets)[
        np.argsort(examples.terms, kind="stable")
    ]
    return postings, sizes_to_offsets(
        np.bincount(examples.terms, minlength=vocabulary_size)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
