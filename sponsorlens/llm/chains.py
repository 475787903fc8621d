"""Classifier chains of logistic regression models.

Each model takes the features plus the probabilities predicted by the preceding models. Training
uses out-of-fold predictions, so that later models learn how reliable those probabilities are. See
Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification" (2011).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from sponsorlens.llm.terms import SparseMatrix

_L2_PENALTY = 0.002
_MAX_ITERATIONS = 100


class LinearModel(NamedTuple):
    """A logistic model with one weight per feature, then one per preceding model in the chain."""

    weights: np.ndarray
    bias: float

    def predict(self, features: SparseMatrix) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(features.times(self.weights) + self.bias)


def fit_chain(
    features: SparseMatrix, labels: np.ndarray, folds: np.ndarray
) -> list[LinearModel]:
    """Fit one model per column of ``labels``, whose values are 1, 0, or NaN for a missing label."""
    models = []
    for label_idx, targets in enumerate(labels.T):
        models.append(_fit_logistic_regression(features, targets, earlier=label_idx))
        if label_idx + 1 < labels.shape[1]:
            features = features.with_column(
                predict_out_of_fold(features, targets, folds, label_idx)
            )
    return models


def predict_out_of_fold(
    features: SparseMatrix, targets: np.ndarray, folds: np.ndarray, earlier: int = 0
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probabilities = np.empty(len(targets))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = _fit_logistic_regression(
            features, np.where(held_out, np.nan, targets), earlier
        )
        probabilities[held_out] = model.predict(features)[held_out]
    return probabilities


def predict_chain(models: Sequence[LinearModel], features: SparseMatrix) -> np.ndarray:
    """Return a probability matrix with one column per model."""
    predictions = []
    for model in models:
        predictions.append(model.predict(features))
        features = features.with_column(predictions[-1])
    return np.column_stack(predictions)


def _fit_logistic_regression(
    features: SparseMatrix, targets: np.ndarray, earlier: int
) -> LinearModel:
    """Fit an L2-regularised logistic regression. With no positive examples, it always predicts 0.

    Terms are scaled by their squared log-count ratio, so discriminative terms are penalised less,
    as in Wang and Manning, "Baselines and bigrams" (2012). The last ``earlier`` columns hold
    probabilities from preceding models and are not scaled.
    """
    is_positive = targets == 1
    is_labelled = ~np.isnan(targets)
    if not is_positive.any():
        return LinearModel(np.zeros(features.shape[1]), -np.inf)

    binary_features = features._replace(values=np.ones(len(features.values)))
    prior = (is_positive.sum() + 1) / (is_labelled.sum() + 2)
    positive_freq = binary_features.transposed_times(is_positive) / prior
    negative_freq = binary_features.transposed_times(targets == 0) / (1 - prior)
    scales = np.log((positive_freq + 1 / prior) / (negative_freq + 1 / prior)) ** 2
    scales[len(scales) - earlier :] = 1

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(params[:-1] * scales) + params[-1]
        errors = (_sigmoid(logits) - is_positive) * is_labelled
        loss = (np.logaddexp(0, logits) - is_positive * logits) @ is_labelled
        gradient = np.append(features.transposed_times(errors) * scales, errors.sum())
        return loss + _L2_PENALTY / 2 * params @ params, gradient + _L2_PENALTY * params

    best_params = _minimize_lbfgs(loss_and_gradient, np.zeros(features.shape[1] + 1))
    return LinearModel(best_params[:-1] * scales, float(best_params[-1]))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
