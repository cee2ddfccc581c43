"""Training objectives as aggregates over stored network outputs, one result per batch (``by``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    expm1,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zip_with,
)

from tabweave.functions.columns import col
from tabweave.functions.numeric import finite_or_null, relative_entropy
from tabweave.functions.vectors import (
    log_softmax,
    mean_squared_difference,
    softmax,
    vector_mean,
)
from tabweave.operators.encoding import LevelBlocks
from tabweave.operators.moments import compute_moments
from tabweave.operators.sampling import clamped_logvar

# Weights of the adversarial objective's terms, and the number of warm-up epochs for the delta term.
DRIFT_WEIGHT = 5e-4
DELTA_WEIGHT = 5.0
DELTA_WARMUP = 100

# Weights of the autoencoder objective's terms. The penalty is scaled by beta, which is annealed up to KL_MAX.
RECONSTRUCTION_WEIGHTS = {"mse": 1.0, "log_loss": 2.0}
PENALTY_WEIGHTS = {"kl": 1.0, "sliced": 5.0, "corr_gap": 10.0, "share_kl": 2.0}
KL_MAX = 0.5
BETA_WARMUP = 30

_NEGLIGIBLE_LOSS = 1e-9
_MIN_PROBABILITY = 1e-12


def weighted_sum(terms: Column, weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of a struct's fields, or null if any of them is not finite."""
    return sum(
        (finite_or_null(terms[name]) * weight for name, weight in weights.items()),
        lit(0.0),
    )


def warmup_factor(epoch: Column, warmup_epochs: Column) -> Column:
    """Return a factor that increases linearly to 1 over ``warmup_epochs``, or 1 if there is no warm-up."""
    return when(
        warmup_epochs > 0, least(lit(1.0), try_divide(epoch, warmup_epochs))
    ).otherwise(1.0)


def critic_terms(
    rows: DataFrame, by: Sequence[str], score: Column, is_real: Column
) -> DataFrame:
    """Compute the critic's Wasserstein estimate and losses for batches that have both real and synthetic rows."""

    def avg_real(value: Column) -> Column:
        return avg(when(is_real, value))

    def avg_synthetic(value: Column) -> Column:
        return avg(when(~is_real, value))

    distance = avg_real(score) - avg_synthetic(score)
    drift = avg_real(score * score) + avg_synthetic(score * score)
    hinge = avg_real(greatest(lit(0.0), 1 - score)) + avg_synthetic(
        greatest(lit(0.0), 1 + score)
    )
    batches = rows.groupBy(*map(col, by)).agg(
        count_if(is_real).alias("n_real"),
        count_if(~is_real).alias("n_synthetic"),
        distance.alias("w_distance"),
        hinge.alias("hinge_loss"),
        drift.alias("drift"),
        (drift * DRIFT_WEIGHT - distance).alias("critic_loss"),
        (-avg_synthetic(score)).alias("adversarial_loss"),
    )
    return batches.filter("n_real > 0 AND n_synthetic > 0")


def generator_terms(
    rows: DataFrame,
    by: Sequence[str],
    vector_col: str,
    width: int,
    score_col: str,
    order_col: str,
) -> DataFrame:
    """Compute ``adversarial_loss`` and the real-to-synthetic MSE of means, covariances and mean row deltas per batch.

    ``rows`` must have an ``is_real`` column. Batches with fewer than two rows from either source are dropped.
    """
    # The differences between consecutive rows sum to last minus first, so no sort is needed.
    total_delta = max_by("entry", col(order_col)) - min_by("entry", col(order_col))
    extra_aggs = {
        "delta": try_divide(total_delta, F.count("*") - 1),
        "score": avg(col(score_col)),
    }
    moments_df = compute_moments(
        rows, col(vector_col), width, [*by, "is_real"], extra_aggs
    ).filter("n_rows > 1")
    summary = struct(
        "mean",
        flatten("covariance").alias("covariance"),
        "delta",
        F.col("score")[0].alias("score"),
    )
    pairs_df = moments_df.groupBy(*map(col, by)).agg(
        first(when(F.col("is_real"), summary), ignorenulls=True).alias("real"),
        first(when(~F.col("is_real"), summary), ignorenulls=True).alias("synthetic"),
    )
    metrics = {
        "feature_gap": "mean",
        "covariance_gap": "covariance",
        "delta_gap": "delta",
    }
    return pairs_df.dropna(subset=["real", "synthetic"]).select(
        *map(col, by),
        (-F.col("synthetic.score")).alias("adversarial_loss"),
        *(
            mean_squared_difference(
                F.col("real")[stat], F.col("synthetic")[stat]
            ).alias(name)
            for name, stat in metrics.items()
        ),
    )


def log_losses(
    rows: DataFrame, by: Sequence[str], logits_col: str, blocks: LevelBlocks
) -> DataFrame:
    """Compute ``n_rows``, the mean cross-entropy ``<field>_loss`` of each block, and their mean ``log_loss``.

    ``rows`` must hold each field's true code in a column named after the field.
    """
    losses = {
        f"{name}_loss": -get(
            log_softmax(blocks.block(col(logits_col), name)), col(name)
        )
        for name in blocks.levels
    }
    means = [
        avg(when(col(name) >= _NEGLIGIBLE_LOSS, col(name)).otherwise(0.0)).alias(name)
        for name in losses
    ]
    batches = (
        rows.withColumns(losses)
        .groupBy(*map(col, by))
        .agg(F.count("*").alias("n_rows"), *means)
    )
    return batches.withColumn(
        "log_loss", sum(map(col, losses), lit(0.0)) / max(len(losses), 1)
    )


def divergence_from_prior(mean: Column, logvar: Column) -> Column:
    """Compute the Kullback-Leibler divergence from the standard normal for each latent dimension."""
    return zip_with(
        mean,
        clamped_logvar(logvar),
        lambda mu, v: (mu * mu + greatest(expm1(v) - v, lit(0.0))) / 2,
    )


def prior_divergences(
    rows: DataFrame, by: Sequence[str], mean_col: str, logvar_col: str, width: int
) -> DataFrame:
    """Return ``n_rows`` and the mean :func:`divergence_from_prior`, per dimension (``dimension_kl``) and overall (``kl``)."""
    divergences = divergence_from_prior(col(mean_col), col(logvar_col))
    per_dimension = array(*(avg(F.col("_kl")[i]) for i in range(width))).alias(
        "dimension_kl"
    )
    batches = (
        rows.withColumn("_kl", divergences)
        .groupBy(*map(col, by))
        .agg(F.count("*").alias("n_rows"), per_dimension)
    )
    return batches.withColumn("kl", vector_mean(F.col("dimension_kl")))


def predicted_proportion_divergences(
    rows: DataFrame,
    by: Sequence[str],
    logits_col: str,
    blocks: LevelBlocks,
    real: DataFrame,
) -> DataFrame:
    """Compare the real level proportions with the mean predicted ones, per batch and ``field_name``.

    ``kl`` is KL(real || predicted) divided by the number of levels. Real values that do not match a level
    in their block are excluded from the proportions.
    """
    count_exprs = [
        array(*(count_if(col(name).cast("string") == level) for level in levels)).alias(
            name
        )
        for name, levels in blocks.levels.items()
    ]
    counts = real.agg(*count_exprs).collect()[0]

    def compute_divergence(name: str) -> Column:
        total = max(sum(counts[name]), 1)
        terms = (
            relative_entropy(
                lit(count / total),
                greatest(avg(col(name)[code]), lit(_MIN_PROBABILITY)),
            )
            for code, count in enumerate(counts[name])
        )
        return struct(
            lit(name).alias("field_name"),
            (sum(terms, lit(0.0)) / len(counts[name])).alias("kl"),
        )

    probabilities = {
        name: softmax(blocks.block(col(logits_col), name)) for name in blocks.levels
    }
    batches = (
        rows.withColumns(probabilities)
        .groupBy(*map(col, by))
        .agg(
            F.count("*").alias("n_rows"),
            array(*map(compute_divergence, blocks.levels)).alias("fields"),
        )
    )
    return batches.select("*", inline("fields")).select(
        *map(col, by), "field_name", "n_rows", "kl"
    )
