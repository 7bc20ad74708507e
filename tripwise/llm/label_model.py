"""A generative label model over the votes of weak labelers, and a linear classifier.

Every labeler votes yes, no or abstains. Expectation-maximisation estimates how often each votes
so for either true label, without needing labels. Labelers that say nearly the same within a class count less: each weighs one over
one plus its correlations above ``SAME`` with the others. A yes never speaks against the label,
nor a no for it. The functions work on a table of distinct vote patterns with their counts, which is small
and of a size that the number of labelers bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ABSTAIN, YES, NO = 0, 1, 2
SAME = 0.5


@dataclass(frozen=True)
class LabelModel:
    """``bias + sum of weights[labeler][vote]`` is the log odds of yes."""

    bias: float
    weights: np.ndarray

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[np.arange(votes.shape[1]), votes].sum(axis=1)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 60,
                    smoothing: float = 1.0, start: np.ndarray | None = None,
                    known: np.ndarray | float = 0.0) -> LabelModel:
    """Fit on vote patterns (one row each) seen ``counts`` times.

    Starts from the probabilities of yes in ``start``, or else from the majority vote. ``known`` is
    evidence from outside the votes, as log odds of yes, such as a label given by hand.

    Without patterns every vote weighs nothing and yes and no are equally likely.
    """
    labelers = votes.shape[1]
    if not len(votes):
        return LabelModel(0.0, np.zeros((labelers, 3)))
    seen = np.stack([votes == v for v in (ABSTAIN, YES, NO)], axis=2).astype(float)
    p = start if start is not None else sigmoid(
        2.0 * (seen[:, :, YES].sum(axis=1) - seen[:, :, NO].sum(axis=1)))
    trust = np.ones(labelers)
    for step in range(rounds):
        classes = [counts * (1 - p), counts * p]
        rates = [(np.einsum("p,pvk->vk", c, seen) + smoothing) / (c.sum() + 3 * smoothing)
                 for c in classes]
        if step == rounds // 2:
            trust = 1.0 / (1.0 + _shared(seen, classes, rates))
        share = (classes[1].sum() + smoothing) / (counts.sum() + 2 * smoothing)
        weights = (np.log(rates[1]) - np.log(rates[0])) * trust[:, None]
        weights[:, YES] = np.maximum(weights[:, YES], 0.0)
        weights[:, NO] = np.minimum(weights[:, NO], 0.0)
        model = LabelModel(float(np.log(share / (1 - share))), weights)
        p = sigmoid(model.log_odds(votes) + known)
    return model


def _shared(seen: np.ndarray, classes: list, rates: list) -> np.ndarray:
    """For each labeler, its positive correlations with the others within a class, summed."""
    x = seen[:, :, YES] - seen[:, :, NO]
    total = np.zeros((x.shape[1], x.shape[1]))
    for c, rate in zip(classes, rates):
        centred = x - (rate[:, YES] - rate[:, NO])
        cov = (centred * c[:, None]).T @ centred / max(c.sum(), 1e-9)
        sd = np.sqrt(np.maximum(np.diag(cov), 1e-6))
        total = np.maximum(total, cov / np.outer(sd, sd))
    np.fill_diagonal(total, 0.0)
    return np.where(total > SAME, np.minimum(total, 1.0), 0.0).sum(axis=1)


def fit_linear(features: np.ndarray, target: np.ndarray, counts: np.ndarray,
               ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps: the bias, then the weights."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(rounds):
        p = sigmoid(x @ w)
        gradient = x.T @ (counts * (p - target)) + penalty * w
        curvature = (x * (counts * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x
        step = np.linalg.solve(curvature + np.diag(penalty), gradient)
        w -= step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-12))
    return w
