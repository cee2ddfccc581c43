"""Arithmetic on ``array<double>`` columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    exp,
    expr,
    lit,
    log,
    transform,
    try_divide,
    zip_with,
)

from tabweave.functions.columns import col, quote


def assemble_vector(columns: Iterable[str]) -> Column:
    """Combine ``columns`` into a single vector column."""
    return array(*map(col, columns)).cast("array<double>")


def is_finite_vector(vector: Column, width: int) -> Column:
    """Return whether ``vector`` has exactly ``width`` elements, all finite. The result is never null."""
    # array_contains returns null when there is no match and an element is null; NaN sorts above infinity.
    is_valid = (
        (array_size(vector) == width)
        & ~array_contains(vector, -math.inf)
        & (array_max(vector) < math.inf)
    )
    return coalesce(is_valid, lit(False))


def vector_sum(vector: Column) -> Column:
    """Return the sum of the elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def vector_mean(vector: Column) -> Column:
    """Return the mean of the elements."""
    return try_divide(vector_sum(vector), array_size(vector))


def absolute_differences(left: Column, right: Column) -> Column:
    """Return the element-wise absolute differences between two vectors."""
    return zip_with(left, right, lambda a, b: F.abs(a - b))


def mean_squared_difference(left: Column, right: Column) -> Column:
    """Return the mean squared difference between two vectors."""
    return try_divide(
        vector_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))),
        array_size(left),
    )


def argmax(vector: Column) -> Column:
    """Return the 0-based index of the largest element, taking the first occurrence on ties."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def shifted(vector: Column, offset: Column) -> Column:
    """Subtract ``offset`` from every element, evaluating it only once per row."""
    return zip_with(
        vector, array_repeat(offset, array_size(vector)), lambda x, shift: x - shift
    )


def log_softmax(logits: Column) -> Column:
    """Convert logits to log-probabilities, subtracting the maximum for numerical stability."""
    shifted_logits = shifted(logits, array_max(logits))
    return shifted(shifted_logits, log(vector_sum(transform(shifted_logits, exp))))


def softmax(logits: Column) -> Column:
    """Convert logits to probabilities."""
    return transform(log_softmax(logits), exp)


def one_hot(index: Column, width: int) -> Column:
    """One-hot encode ``index`` as an array of ``width`` integers. A null index gives all zeros."""
    zero = lit(0)
    encoded = concat(
        array_repeat(zero, index), array(lit(1)), array_repeat(zero, width - 1 - index)
    )
    return coalesce(encoded, array_repeat(zero, width))


def affine(
    column: str, matrix: Sequence[Sequence[float]], offset: Sequence[float]
) -> Column:
    """Compute ``matrix @ vector + offset`` for a small constant matrix as an unrolled SQL expression."""
    element_exprs = [
        " + ".join(
            [
                *(
                    f"{weight:.17e} * get({quote(column)}, {j})"
                    for j, weight in enumerate(row)
                ),
                f"{bias:.17e}",
            ]
        )
        for row, bias in zip(matrix, offset, strict=True)
    ]
    return expr(f"array({', '.join(element_exprs)})")
