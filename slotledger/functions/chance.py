"""Deterministic pseudorandom numbers derived only from a row's ``seed_cols``.

Unlike ``rand()``, the values are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, floor, greatest, lit, log, pmod, sqrt, xxhash64

_UNIFORM_RESOLUTION = 2**52


def uniform(*seed_cols: Column | str) -> Column:
    """Sample from the uniform distribution on (0, 1]."""
    return (pmod(xxhash64(*seed_cols), _UNIFORM_RESOLUTION) + 1) / _UNIFORM_RESOLUTION


def standard_normal(*seed_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(*seed_cols, lit(1))))
    return radius * cos(2 * math.pi * uniform(*seed_cols, lit(2)))


def poisson(mean: Column, *seed_cols: Column | str) -> Column:
    """Sample from an approximate Poisson distribution using the Cornish-Fisher expansion.

    Probabilities are accurate to within 0.01 when ``mean`` is at least 1.
    """
    z = standard_normal(*seed_cols)
    return greatest(floor(mean + sqrt(mean) * z + (z * z + 2) / 6), lit(0))
