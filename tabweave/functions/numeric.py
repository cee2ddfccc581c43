"""Numeric column expressions: finiteness checks, clipping, rounding and divergence terms."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, rint, try_divide, when


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is not null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_places(value: Column, decimals: int) -> Column:
    """Round half to even after scaling, as NumPy does: 2.345 gives 2.35, whereas ``bround`` gives 2.34."""
    scale = 10.0 ** abs(decimals)
    return rint(value * scale) / scale if decimals >= 0 else rint(value / scale) * scale


def relative_entropy(p: Column, q: Column) -> Column:
    """Return the KL divergence term ``p * ln(p / q)``, or 0 when ``p`` is 0."""
    return when(p > 0, p * log(try_divide(p, q))).otherwise(0.0)


def jensen_shannon_term(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon divergence term for a category with probabilities ``p`` and ``q``."""
    mixture = (p + q) / 2
    return (relative_entropy(p, mixture) + relative_entropy(q, mixture)) / 2
