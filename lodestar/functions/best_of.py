"""The chance that each of several Beta-distributed rates is the largest one.

Spark SQL has no Beta distribution function, so this runs in NumPy inside a
task, on one row per arm. The rates are integrated on the log-odds scale,
where every Beta density is smooth and has one peak, on a grid that resolves
the narrowest as well as the widest of them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Executors need not have this package installed: ship the functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS = 513
REACH = 12.0  # standard deviations on each side of the peak


def _distribution(alpha: float, beta: float) -> tuple[np.ndarray, np.ndarray]:
    """Grid points in log-odds around the peak of Beta(alpha, beta) and its distribution function there."""
    spread = np.sqrt(1.0 / alpha + 1.0 / beta)
    at = np.log(alpha / beta) + spread * np.linspace(-REACH, REACH, POINTS)
    height = alpha * at - (alpha + beta) * np.logaddexp(0.0, at)
    density = np.exp(height - height.max())
    below = np.concatenate([[0.0], np.cumsum(density[1:] + density[:-1])])
    return at, below / below[-1]


def chance_of_largest(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """For independent Beta(alpha[i], beta[i]) rates, the probability that rate i is the largest."""
    curves = [_distribution(a, b) for a, b in zip(alpha, beta)]
    grid = np.unique(np.concatenate([at for at, _ in curves]))

    def below(i: int) -> np.ndarray:
        return np.interp(grid, *curves[i], left=0.0, right=1.0)

    def log_below(i: int) -> np.ndarray:
        return np.log(np.maximum(below(i), 1e-300))

    all_below = np.zeros(len(grid))
    for i in range(len(curves)):
        all_below += log_below(i)
    chances = np.empty(len(curves))
    for i in range(len(curves)):
        others = np.exp(all_below - log_below(i))
        chances[i] = np.sum(np.diff(below(i)) * (others[1:] + others[:-1]) / 2.0)
    return chances


def with_chance(arms: pd.DataFrame) -> pd.DataFrame:
    """The arms of one experiment with ``p_best`` from their n_played and reward_sum."""
    arms = arms.sort_values("arm")
    won = arms["reward_sum"].to_numpy("float64")
    return arms.assign(p_best=chance_of_largest(1.0 + won, 1.0 + arms["n_played"].to_numpy("float64") - won))
