"""Compare the dependence structure of continuous fields, using normal scores fitted on the real table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, flatten, lit, when

from tabweave.functions.columns import col, double_array_literal
from tabweave.functions.vectors import (
    absolute_differences,
    mean_squared_difference,
    vector_mean,
    assemble_vector,
)
from tabweave.metrics.distances import union_real_and_synthetic
from tabweave.metrics.ranked import RankComparator
from tabweave.operators.margins import Margins
from tabweave.operators.moments import correlation, damped_correlation, compute_moments
from tabweave.spec import TableSpec
from tabweave.workspace import stage


def compute_normal_scores(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert both tables to normal scores using the real ranks, returning ``keep``, ``is_real`` and ``scores``."""
    fields = spec.continuous
    combined_df = union_real_and_synthetic(real, synthetic, fields, keep)
    scores_df = Margins.fit(
        combined_df, fields, weight=F.col("is_real").cast("int")
    ).transform(combined_df, seen=True)
    return scores_df.select(
        *map(col, keep), "is_real", assemble_vector(fields.names).alias("scores")
    )


def moment_differences(
    scores_df: DataFrame, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compare each synthetic table's moments with the real ones, given the output of :func:`compute_normal_scores`.

    ``mean_gap`` and ``covariance_gap`` are mean squared differences. ``correlation_gap`` and
    ``max_gap`` are the mean and maximum absolute difference between the damped synthetic and the
    real correlations, as used in a correlation loss. ``pearson_gap`` compares undamped correlations,
    treating undefined ones as 0. Metrics that require a variance are null for a single row.
    """
    moments_df = stage(
        compute_moments(scores_df, F.col("scores"), width, ["is_real", *by])
    ).frame
    vectors = {
        "mean": F.col("mean"),
        "covariance": when(F.col("n_rows") > 1, flatten("covariance")),
        "correlation": flatten(correlation()),
        "pearson": flatten(correlation(unit_diagonal=False)),
    }
    real_stats = (
        moments_df.filter("is_real")
        .select(*(vector.alias(name) for name, vector in vectors.items()))
        .collect()
    )

    def get_real_stat(name: str) -> Column:
        return (
            double_array_literal(real_stats[0][name])
            if real_stats and real_stats[0][name]
            else lit(None).cast("array<double>")
        )

    damped_diffs = absolute_differences(
        flatten(damped_correlation()), get_real_stat("correlation")
    )
    return moments_df.filter("NOT is_real").select(
        *map(col, by),
        F.col("n_rows").alias("n_synthetic"),
        mean_squared_difference(vectors["mean"], get_real_stat("mean")).alias(
            "mean_gap"
        ),
        mean_squared_difference(
            vectors["covariance"], get_real_stat("covariance")
        ).alias("covariance_gap"),
        vector_mean(damped_diffs).alias("correlation_gap"),
        array_max(damped_diffs).alias("max_gap"),
        vector_mean(
            absolute_differences(vectors["pearson"], get_real_stat("pearson"))
        ).alias("pearson_gap"),
    )


def spearman_difference(comparator: RankComparator) -> float:
    """Return the mean absolute difference between two samples' Spearman correlations, over all pairs of entries.

    Each sample is ranked independently. Undefined correlations count as 0. Returns 0 if there are
    fewer than two entries or either sample is empty.
    """
    if comparator.width < 2 or len(matrices := comparator.correlations()) < 2:
        return 0.0
    return float(
        np.abs(np.subtract(*matrices))[np.triu_indices(comparator.width, 1)].mean()
    )
