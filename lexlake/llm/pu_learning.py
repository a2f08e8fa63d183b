"""Positive-unlabelled (PU) learning of a linear classifier (Kiryo, Niu, du Plessis and Sugiyama, NIPS 2017)."""

from __future__ import annotations

from typing import NamedTuple, Protocol

import numpy as np

# Risk terms are rounded to multiples of this step, so their sums are exact and independent of summation order.
_QUANTIZATION_STEP = 2.0**-48


class SupportsRisk(Protocol):
    """A local or distributed dataset that computes its mean loss and gradient as in ``Examples.risk``."""

    def risk(self, weights: np.ndarray, label: int) -> tuple[float, np.ndarray]: ...


class Examples(NamedTuple):
    """A sparse feature matrix in COO format, with one row per example."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's log-odds of being positive. The last weight is the bias."""
        return (
            np.bincount(self.rows, weights[self.features] * self.values, self.n_rows)
            + weights[-1]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(weights))

    def risk(
        self, weights: np.ndarray, label: int, sample_weights: np.ndarray | None = None
    ) -> tuple[float, np.ndarray]:
        """Return the logistic loss and its gradient, treating every example as having ``label`` (1 or -1).

        Both are sums weighted by ``sample_weights`` if given, and means otherwise.
        """
        neg_margins = -label * self.margins(weights)
        sample_weights = 1 / self.n_rows if sample_weights is None else sample_weights
        margin_gradients = -label * sigmoid(neg_margins) * sample_weights
        feature_gradients = np.bincount(
            self.features,
            _quantize(margin_gradients[self.rows] * self.values),
            len(weights) - 1,
        )
        return _quantize(
            np.logaddexp(0, neg_margins) * sample_weights
        ).sum(), np.append(feature_gradients, _quantize(margin_gradients).sum())


def fit(
    positive: SupportsRisk,
    unlabelled: SupportsRisk,
    n_features: int,
    prior: float,
    steps: int = 40,
    learning_rate: float = 1.0,
    weight_decay: float = 1e-5,
) -> np.ndarray:
    """Fit weights that minimize the non-negative PU risk, using full-batch Adam with linear learning rate decay.

    Unlabelled examples are positive with probability ``prior``, so the negative-class risk is estimated as the risk on
    the unlabelled examples minus ``prior`` times the risk on the positives. An estimate below zero indicates
    overfitting, in which case the step performs gradient ascent on it instead. Features only count as evidence for
    the positive class, so their weights are clipped at zero. Each step makes one pass over the unlabelled examples.
    """
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        unlabelled_risk, unlabelled_gradient = unlabelled.risk(weights, -1)
        positive_as_negative_risk, positive_as_negative_gradient = positive.risk(
            weights, -1
        )
        negative_gradient = unlabelled_gradient - prior * positive_as_negative_gradient
        if unlabelled_risk >= prior * positive_as_negative_risk:
            gradient = prior * positive.risk(weights, 1)[1] + negative_gradient
        else:
            gradient = -negative_gradient
        gradient[:-1] += weight_decay * weights[:-1]

        first_moment += 0.5 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.5**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9)
        )
        weights -= learning_rate * (1 - (step - 1) / steps) * direction
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _quantize(terms: np.ndarray) -> np.ndarray:
    return np.rint(terms / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
