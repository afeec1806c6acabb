"""Reproducible random numbers derived from row keys.

A draw is a pure function of (seed, key columns, purpose), so results do not
depend on partitioning, task retries or the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MANTISSA = (1 << 53) - 1


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of the seed, purpose and keys."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) if isinstance(k, str) else k
                                                        for k in keys])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def keyed_seed(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A non-negative 63-bit integer seed for a per-row random generator."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) if isinstance(k, str) else k
                                                        for k in keys])
    return h.bitwiseAND(F.lit((1 << 63) - 1))
