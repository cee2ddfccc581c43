"""Means, covariances and correlations of vector columns, and differences between consecutive rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tabweave.functions.columns import col, evaluate_once, double_array_literal
from tabweave.functions.vectors import vector_mean
from tabweave.operators.lookups import lookup_join, repeat_rows
from tabweave.operators.ordering import scan_ordered
from tabweave.workspace import stage

# Epsilon added to a standard deviation to avoid division by zero.
DAMPING = 1e-6


def compute_moments(
    df: DataFrame,
    vector: Column,
    dim: int,
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
    covariance: bool = True,
) -> DataFrame:
    """Compute ``n_rows``, the ``mean`` and ``variance`` vectors and, optionally, ``covariance`` for each group.

    Variances use the divisor n - 1. They are null for a single row and exactly 0 for a constant
    element. Each aggregate in ``extra_aggs`` may reference the ``entry`` column and adds one more vector.
    Partial aggregation means only ``dim`` rows per group and task are shuffled.
    """
    extra_aggs = dict(extra_aggs or {})
    exploded = df.withColumn("_vector", vector).select(
        "*", posexplode("_vector").alias("_i", "entry")
    )
    is_constant = "min(entry) = max(entry) AND count(*) > 1"
    # The matrix is symmetric, so each element is paired only with the next dim // 2 elements, wrapping around.
    max_offset = dim // 2
    covariances = ", ".join(
        f"covar_samp(entry, _vector[(_i + {offset}) % {dim}])"
        for offset in range(1, max_offset + 1)
    )
    aggs = {
        "mean": F.expr(f"if({is_constant}, min(entry), avg(entry))"),
        "variance": F.expr(f"if({is_constant}, 0D, var_samp(entry))"),
        "_ahead": F.expr(f"array({covariances})").cast("array<double>"),
        **extra_aggs,
    }
    element_stats = exploded.groupBy(*map(col, by), "_i").agg(
        count("*").alias("n_rows"), *(expr.alias(name) for name, expr in aggs.items())
    )
    vectors = [
        sort_array(collect_list(struct("_i", name)))[name].alias(name) for name in aggs
    ]
    grouped = (
        element_stats.groupBy(*map(col, by))
        .agg(F.max("n_rows").alias("n_rows"), *vectors)
        .filter("n_rows > 0")
    )
    if not covariance:
        return grouped.drop("_ahead")
    cell_sql = f"""CASE
        WHEN i = j THEN variance[i]
        WHEN variance[i] = 0 OR variance[j] = 0 THEN 0D
        WHEN abs(i - j) <= {max_offset} THEN _ahead[least(i, j)][abs(i - j) - 1]
        ELSE _ahead[greatest(i, j)][{dim} - abs(i - j) - 1] END"""
    return grouped.withColumn(
        "covariance", evaluate_once(_build_matrix_expr(cell_sql))
    ).drop("_ahead")


def correlation(unit_diagonal: bool = True) -> Column:
    """Return the Pearson correlation matrix for a row of :func:`compute_moments` output.

    Undefined entries are 0, except that ``unit_diagonal`` sets the whole diagonal to 1.
    """
    diagonal = "1D" if unit_diagonal else "if(variance[i] > 0, 1D, 0D)"
    pearson = (
        "coalesce(try_divide(covariance[i][j], sqrt(variance[i] * variance[j])), 0D)"
    )
    return _build_matrix_expr(f"if(i = j, {diagonal}, {pearson})")


def damped_correlation() -> Column:
    """Return the correlation loss matrix: mean products of centred elements, each divided by (stddev + ``DAMPING``).

    The mean divides by n, so the diagonal is close to (n - 1) / n, and a constant element gives 0.
    """
    stddev_product = (
        f"(sqrt(variance[i]) + {DAMPING}) * (sqrt(variance[j]) + {DAMPING})"
    )
    return _build_matrix_expr(
        f"covariance[i][j] * (n_rows - 1) / n_rows / ({stddev_product})"
    )


def explode_matrix(df: DataFrame, matrix: Column, value_col: str) -> DataFrame:
    """Explode ``matrix`` to one row per cell, with the columns of ``df``, ``i``, ``j`` and ``value_col``."""
    matrix_rows = df.select("*", posexplode(matrix).alias("i", "_line"))
    return matrix_rows.select("*", posexplode("_line").alias("j", value_col)).drop(
        "_line"
    )


def standardise(df: DataFrame, vector_col: str, dim: int) -> DataFrame:
    """Add ``centred`` and ``standardised`` vectors, using the global means and damped standard deviations."""
    stats = compute_moments(df, col(vector_col), dim, covariance=False).collect()
    n_rows, mean, variance = stats[0] if stats else (0, [], [])
    centred = df.withColumn(
        "centred",
        zip_with(col(vector_col), double_array_literal(mean), lambda x, mu: x - mu),
    )
    if n_rows < 2:
        return centred.withColumn("standardised", lit(None).cast("array<double>"))
    stddevs = double_array_literal(value**0.5 + DAMPING for value in variance)
    return centred.withColumn(
        "standardised", zip_with("centred", stddevs, lambda x, stddev: x / stddev)
    )


def with_batch_std(
    df: DataFrame, vector_col: str, dim: int, by: Sequence[str]
) -> DataFrame:
    """Add ``batch_std``, the mean standard deviation of the row's group, or null for a single-row group."""
    batch_std = vector_mean(transform("variance", sqrt)).alias("batch_std")
    group_stats = compute_moments(df, col(vector_col), dim, by, covariance=False)
    return lookup_join(df, group_stats.select(*map(col, by), batch_std), by)


def consecutive_deltas(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Return ``key``, ``previous_key`` and each column's delta for every row but the first in ``key`` order.

    Rows sharing a ``key`` must be duplicates. They are deduplicated before sorting and restored with zero deltas.
    """
    agg_exprs = [F.max(col(name)).alias(name) for name in value_cols]
    deduplicated = stage(
        df.groupBy(col(key)).agg(count("*").alias("_copies"), *agg_exprs)
    )
    delta_exprs = [
        (col(name) - col(f"previous_{name}")).alias(name) for name in value_cols
    ]
    deltas = (
        scan_ordered(deduplicated, [], [key], previous=[key, *value_cols])
        .select(col(key), col(f"previous_{key}").alias("previous_key"), *delta_exprs)
        .filter("previous_key IS NOT NULL")
    )
    duplicates = repeat_rows(
        deduplicated.frame.select(col(key), "_copies"), F.col("_copies") - 1, "_copy"
    )
    return deltas.unionByName(
        duplicates.select(
            col(key),
            col(key).alias("previous_key"),
            *(lit(0.0).alias(name) for name in value_cols),
        )
    )


def _build_matrix_expr(cell_sql: str) -> Column:
    return F.expr(
        f"transform(variance, (down, i) -> transform(variance, (across, j) -> {cell_sql}))"
    )
