"""Loss functions and their derivatives for a block of decision values.

Decision values have one row per weight vector and one column per instance. Nonsmooth losses are
replaced by their Moreau envelope of width ``smoothing``. Its gradient is always dual feasible, so
every pass also yields a lower bound on the exact objective without per-row state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from halfspace.training.problem import Problem

NONSMOOTH_LOSSES = frozenset({"hinge", "absolute_tube", "joint"})


def estimate_curvature(problem: Problem) -> float:
    """Estimate the loss's average second derivative near a minimum, for preconditioning."""
    if problem.loss in NONSMOOTH_LOSSES:
        return 0.3 / problem.label_scale
    return 0.075 if problem.loss == "logistic" else 0.6


class LossTerms(NamedTuple):
    """Per-instance loss terms, before cost weighting."""

    smoothed: np.ndarray
    exact: np.ndarray
    dual: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


def compute_loss_terms(
    problem: Problem, z: np.ndarray, labels: np.ndarray, smoothing: float
) -> LossTerms:
    if problem.loss == "joint":
        return _joint_loss_terms(z, np.equal.outer(problem.classes, labels), smoothing)
    if problem.classes:
        sign = np.where(labels == problem.classes[0], 1.0, -1.0)
        if problem.loss == "logistic":
            return _logistic_loss_terms(z, sign)
        target = 1.0
    else:
        sign = np.where(labels >= z, 1.0, -1.0)
        target = sign * labels - problem.tube
    slack = np.maximum(target - sign * z, 0.0)
    if problem.loss in NONSMOOTH_LOSSES or problem.rounding:
        alpha = np.minimum(slack / smoothing, 1.0)
        smoothed = alpha * (slack - 0.5 * smoothing * alpha)
        curvature = ((alpha > 0) & (alpha < 1)) / smoothing
        if problem.rounding:
            dual = alpha * (target - 0.5 * smoothing * alpha)
            return LossTerms(smoothed, smoothed, dual, -sign * alpha, curvature)
        return LossTerms(smoothed, slack, alpha * target, -sign * alpha, curvature)
    squared = slack * slack
    dual = 2 * slack * target - squared
    return LossTerms(squared, squared, dual, -2 * sign * slack, 2.0 * (slack > 0))


def _logistic_loss_terms(z: np.ndarray, sign: np.ndarray) -> LossTerms:
    margin = sign * z
    odds = np.exp(-np.abs(margin))
    loss = np.log1p(odds) + np.maximum(-margin, 0.0)
    p_error = np.where(margin > 0, odds, 1.0) / (1.0 + odds)
    return LossTerms(
        loss, loss, loss + margin * p_error, -sign * p_error, odds / (1.0 + odds) ** 2
    )


def _joint_loss_terms(
    z: np.ndarray, one_hot: np.ndarray, smoothing: float
) -> LossTerms:
    violation = z - (z * one_hot).sum(axis=0) + ~one_hot
    alpha = _project_on_simplex(one_hot + violation / smoothing)
    slope = alpha - one_hot
    smoothed = (alpha * violation - 0.5 * smoothing * slope * slope).sum(axis=0)
    active = alpha > 0
    curvature = active * (1.0 - 1.0 / active.sum(axis=0)) / smoothing
    return LossTerms(
        smoothed,
        violation.max(axis=0),
        (alpha * ~one_hot).sum(axis=0),
        slope,
        curvature,
    )


def _project_on_simplex(points: np.ndarray) -> np.ndarray:
    points = points - points.max(axis=0)
    cumulative_sums = np.cumsum(np.sort(points, axis=0)[::-1], axis=0) - 1.0
    threshold = (cumulative_sums / np.arange(1, len(points) + 1)[:, None]).max(axis=0)
    return np.maximum(points - threshold, 0.0)
