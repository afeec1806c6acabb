"""Reproducible Beta draws, one per row, independent of partitioning.

Spark SQL has no Beta sampler. Each row carries its own 63-bit seed (derived
from its key, see ``keyed_random.keyed_seed``), and a vectorized pandas UDF
draws from a NumPy generator seeded with it, so a row's draw never depends on
which task or batch it lands in.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Executors need not have this package installed: ship the UDF by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def beta_draws(alpha: np.ndarray, beta: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    out = np.empty(len(alpha), dtype="float64")
    for i, (a, b, s) in enumerate(zip(alpha, beta, seeds)):
        out[i] = np.random.Generator(np.random.PCG64(int(s))).beta(a, b)
    return out


@pandas_udf(DoubleType())
def beta_sample(alpha: pd.Series, beta: pd.Series, seed: pd.Series) -> pd.Series:
    """One Beta(alpha, beta) variate per row from the row's own seed."""
    return pd.Series(beta_draws(alpha.to_numpy("float64"), beta.to_numpy("float64"),
                                seed.to_numpy("int64")))
