"""Deterministic random sampling based on a seed and a row key.

``rand(seed)`` depends on partitioning and can change when a task is retried. Hashing the key
avoids both problems, so results are reproducible on any cluster and safe to recompute.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

from tabweave.functions.arrow import matrix_to_vectors
from tabweave.functions.columns import col

# SplitMix64 increment and (shift, multiplier) pairs for the mixing rounds (Steele, Lea and Flood 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def row_seed(seed: int, salt: str, *key: str | Column) -> Column:
    """Hash the key to a 64-bit row seed. Different salts give independent values for the same ``seed``."""
    key_cols = [col(column) if isinstance(column, str) else column for column in key]
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def uniform(seed_col: Column, stream: Column | int | str = 0) -> Column:
    """Sample uniformly from the open interval (0, 1). Each ``stream`` of the same seed is independent."""
    return (shiftrightunsigned(xxhash64(seed_col, lit(stream)), 12) + 0.5) * 2.0**-52


def uniform_int(
    limit: Column | int, seed_col: Column, stream: Column | int | str = 0
) -> Column:
    """Sample an integer uniformly from 0 to ``limit - 1``, inclusive."""
    return pmod(xxhash64(seed_col, lit(stream)), lit(limit))


def normal(seed_col: Column, stream: Column | int = 0) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(log(uniform(seed_col, stream * 2)) * -2.0)
    return radius * cos(uniform(seed_col, stream * 2 + 1) * (2 * math.pi))


def normal_vector(seed_col: Column, width: int, scale: float = 1.0) -> Column:
    """Sample a vector of ``width`` independent normal values with standard deviation ``scale``.

    Uses NumPy because Spark evaluates higher-order array functions in interpreted mode, which is ten times slower.
    """

    @arrow_udf("array<double>")
    def sample_vectors(seeds: pa.Array) -> pa.Array:
        return matrix_to_vectors(scale * normal_matrix(seeds.to_numpy(), width))

    return sample_vectors(seed_col)


def uniform_matrix(seeds: np.ndarray, width: int) -> np.ndarray:
    """Sample a row of ``width`` uniform values in the open interval (0, 1) per seed. For use on executors."""
    state = (
        seeds.astype(np.uint64)[:, None]
        + np.arange(1, width + 1, dtype=np.uint64) * _SPLITMIX_INCREMENT
    )
    for shift, multiplier in _SPLITMIX_ROUNDS:
        state = (state ^ (state >> shift)) * multiplier
    return ((state >> 12) + 0.5) * 2.0**-52


def normal_matrix(seeds: np.ndarray, width: int) -> np.ndarray:
    """Sample a row of ``width`` standard normal values per seed. For use on executors."""
    u1, u2 = np.hsplit(uniform_matrix(seeds, width + width % 2), 2)
    radius = np.sqrt(-2 * np.log(u1))
    angle = 2 * math.pi * u2
    return np.hstack([radius * np.cos(angle), radius * np.sin(angle)])[:, :width]


def add_gumbel_noise(logits: Column, seed_col: Column) -> Column:
    """Add Gumbel noise to ``logits`` so that the argmax is a sample from their softmax (the Gumbel-max trick)."""
    return transform(logits, lambda logit, i: logit - log(-log(uniform(seed_col, i))))
