"""Small linear models, fitted with numpy to bounded samples of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def sample_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``rows`` (all, if there are fewer), chosen by the hash of ``key`` without a shuffle."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(unit_hash(F.col(key)) < share)


def unit_hash(key: Column) -> Column:
    """A number from 0 to 1 that depends on ``key`` only."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 31)) / float(1 << 31)


def descend(gradient, size: int, steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Minimise a function of ``size`` weights from its gradient (Adam)."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return w


def fit_logistic(x: np.ndarray, target: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights whose sigmoid comes closest to the probabilities ``target``."""
    return descend(lambda w: x.T @ (sigmoid(x @ w) - target) / len(x) + penalty * w, x.shape[1])


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float = 1e-4
) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk of a logistic model.

    The risk of the negatives is that of the unlabelled rows less that of the
    positives among them. Where this estimate falls below zero the model has
    begun to fit single rows, and the step goes the other way.
    """

    def gradient(w: np.ndarray) -> np.ndarray:
        p, u = positive @ w, unlabelled @ w
        as_negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        rest = unlabelled.T @ sigmoid(u) / len(u) - prior * (positive.T @ sigmoid(p)) / len(p)
        if as_negative < 0:
            return -rest
        return prior * (positive.T @ (sigmoid(p) - 1)) / len(p) + rest + penalty * w

    return descend(gradient, positive.shape[1])


def positive_share(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.5) -> float:
    """Share of positives among unlabelled rows, from scores of both by a model that saw neither.

    Above any cut, unlabelled rows are at least as frequent as their positives;
    the cut where the two come closest bounds the share best. Cuts that keep
    fewer than ``least`` of the positives are too noisy to count.
    """
    cuts = np.quantile(positive, np.linspace(0, 1 - least, 101))
    above = lambda s: 1 - np.searchsorted(np.sort(s), cuts, "left") / len(s)
    return float(np.clip((above(unlabelled) / above(positive)).min(), 0.01, 0.99))
