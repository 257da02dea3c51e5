"""Reproducible row sampling decided per row, with no shuffle and no driver state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def uniform_by_key(key: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the key and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_BUCKETS)).cast("double") / float(_BUCKETS)


def bernoulli_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its key and the seed.

    Independent of partitioning and row order, so a rerun with the same seed keeps the
    same rows; every stratum of any column is sampled at the same rate.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_by_key(F.col(key), seed) < F.lit(fraction))
