"""Positive-unlabelled (PU) learning: fit a linear scorer without labelled negatives."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

STEPS, STEP_SIZE, DECAY = 600, 0.05, 3e-3
# Decay rates of Adam's first and second moment estimates (Kingma and Ba, 2015).
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999
# Failure probability of the confidence bound used to estimate the class prior, and the factor that widens
# the bound because the scorer was trained on some of the examples.
PRIOR_DOUBT, WIDENING = 0.1, 3

LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1, where higher means more similar to the positive examples."""
        return _sigmoid((features * self.weights).sum(axis=1) + self.bias)


def fit_logistic_scorer(positives: np.ndarray, unlabelled: np.ndarray) -> LinearScorer:
    """Fit a positive-versus-unlabelled logistic regression. It ranks well, but its scores are uncalibrated."""
    return _fit_with_adam(
        positives,
        unlabelled,
        lambda p_scores, u_scores: (
            (p_scores - 1) / len(p_scores),
            u_scores / len(u_scores),
        ),
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled examples from score histograms.

    Above a threshold that no negative reaches, the ratio of unlabelled to positive tail mass equals that fraction.
    Best bin estimation (Garg et al., 2021) picks the threshold with the lowest upper confidence bound on the ratio.
    """
    histograms = positive_counts, unlabelled_counts
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in histograms
    )
    error_bound = WIDENING * sum(
        math.sqrt(math.log(4 / PRIOR_DOUBT) / (2 * counts.sum()))
        for counts in histograms
    )
    candidate_bins = np.flatnonzero(positive_tail)
    best_bin = candidate_bins[
        np.argmin(
            (unlabelled_tail[candidate_bins] + error_bound)
            / positive_tail[candidate_bins]
        )
    ]
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)


def fit_non_negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> LinearScorer:
    """Minimise the non-negative PU risk of Kiryo, Niu, du Plessis and Sugiyama (2017) under the sigmoid loss.

    For scores s, the risk is prior * mean_P(1 - s) + max(0, mean_U(s) - prior * mean_P(s)). The difference in the
    second term is an unbiased estimate of the loss on the unobserved negatives. It only falls below zero through
    overfitting, in which case the step performs gradient ascent on it instead.
    """

    def compute_risk_gradients(
        p_scores: np.ndarray, u_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        p_grad = prior * p_scores * (1 - p_scores) / len(p_scores)
        u_grad = u_scores * (1 - u_scores) / len(u_scores)
        if u_scores.mean() < prior * p_scores.mean():
            return p_grad, -u_grad
        return -2 * p_grad, u_grad

    return _fit_with_adam(positives, unlabelled, compute_risk_gradients)


def _fit_with_adam(
    positives: np.ndarray, unlabelled: np.ndarray, gradient_fn: LossGradientFn
) -> LinearScorer:
    """Fit a linear scorer with full-batch Adam on standardised features.

    `gradient_fn` maps the positive and unlabelled scores to loss gradients with respect to their logits.
    """
    mean = unlabelled.mean(axis=0, dtype=np.float64)
    scale = unlabelled.std(axis=0, dtype=np.float64) + 0.05
    design_matrices = [
        np.column_stack([(x - mean) / scale, np.ones(len(x))])
        for x in (positives, unlabelled)
    ]
    weights, first_moment, second_moment = np.zeros((3, len(mean) + 1))
    for step in range(1, STEPS + 1):
        logit_grads = gradient_fn(*(_sigmoid(x @ weights) for x in design_matrices))
        gradient = sum(
            grad @ x for grad, x in zip(logit_grads, design_matrices)
        ) + DECAY * np.append(weights[:-1], 0)
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * gradient
        second_moment = (
            SQUARE_MOMENTUM * second_moment + (1 - SQUARE_MOMENTUM) * gradient**2
        )
        direction = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SQUARE_MOMENTUM**step)) + 1e-8)
        )
        weights = weights - STEP_SIZE * direction
    unscaled_weights = weights[:-1] / scale
    return LinearScorer(unscaled_weights, float(weights[-1] - unscaled_weights @ mean))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
