"""Linear models fitted on bounded samples with numpy, and the sampling they use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: Column, group: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each value of ``group`` (a label with few values), chosen by the hash of ``key``."""
    counts = {r[group]: r["n"] for r in rows.groupBy(group).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return rows
    share = F.create_map(*(F.lit(x) for g, n in counts.items() for x in (g, min(1.0, limit / n))))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share[F.col(group)] * (1 << 30))


def _descend(slope, size: int, curve: float, steps: int) -> np.ndarray:
    """Accelerated gradient descent of a smooth convex loss whose second derivative is at most ``curve``."""
    at = ahead = np.zeros(size)
    for step in range(steps):
        new = ahead - slope(ahead) / curve
        ahead = new + step / (step + 3) * (new - at)
        at = new
    return at


def fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) for labels -1 and 1, classes weighted equally."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    curve = 2 * float(np.square(x).sum(axis=1).max(initial=0)) + ridge

    def slope(w):
        short = np.maximum(0, 1 - y * (x @ w))
        return ridge * w - 2 * (weight * short * y) @ x

    return _descend(slope, x.shape[1], curve, steps)


def fit_preferences(better: np.ndarray, worse: np.ndarray, ridge: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Bradley-Terry weights: logistic loss on the feature differences of preferred and other rows."""
    gap = better - worse
    curve = float(np.square(gap).sum(axis=1).max(initial=0)) / 4 + ridge

    def slope(w):
        return ridge * w - (1 / (1 + np.exp(np.clip(gap @ w, -500, 500)))) @ gap / max(1, len(gap))

    return _descend(slope, better.shape[1], curve, steps)
