"""Jobs that process the encoded feature vectors passed to a critic network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, when

from tabweave.functions.vectors import mean_squared_difference
from tabweave.operators.moments import (
    damped_correlation,
    explode_matrix,
    compute_moments,
    standardise,
    with_batch_std,
)
from tabweave.plans.catalog import BATCH, WIDTHS, load_valid_vector_rows
from tabweave.sources.versions import versioned
from tabweave.synthesizers.factors import FactorModel

_WIDTH = WIDTHS["features"]
_BATCH_SIDE_KEY = [*BATCH, "is_real"]


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and standardise each feature using its global mean and standard deviation."""
    return standardise(_rows(spark, data_dir), "features", _WIDTH).select(
        "row_id", "centred", "standardised"
    )


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean vector and covariance matrix separately for real and synthetic rows."""
    moments_df = compute_moments(
        _rows(spark, data_dir), col("features"), _WIDTH, ["is_real"]
    )
    return explode_matrix(moments_df, col("covariance"), "cell").selectExpr(
        "is_real",
        "i AS feature_i",
        "j AS feature_j",
        "n_rows",
        "mean[i] AS mean_i",
        "cell AS covariance",
    )


def batch_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper triangle of the damped correlation matrix, grouped by batch and ``is_real``."""
    moments_df = compute_moments(
        _rows(spark, data_dir), col("features"), _WIDTH, _BATCH_SIDE_KEY
    ).filter("n_rows > 1")
    correlations_df = explode_matrix(
        moments_df, damped_correlation(), "correlation"
    ).filter("i <= j")
    return correlations_df.selectExpr(
        *_BATCH_SIDE_KEY, "i AS feature_i", "j AS feature_j", "n_rows", "correlation"
    )


def batch_std_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the minibatch standard deviation feature, grouped by batch and ``is_real``, to detect mode collapse."""
    features_df = with_batch_std(
        _rows(spark, data_dir), "features", _WIDTH, _BATCH_SIDE_KEY
    )
    extended_features = when(
        col("batch_std").isNotNull(), array_append("features", col("batch_std"))
    )
    return features_df.select(
        "row_id", "batch_std", extended_features.alias("extended_features")
    )


@versioned
def latent_factor_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_factors: int = 4
) -> DataFrame:
    """Fit and save a latent factor model on the real rows; return each row's encoding, reconstruction and MSE."""
    real_df = _rows(spark, data_dir).filter("is_real")
    model = FactorModel.fit(real_df, "features", _WIDTH, n_factors)
    model.save(spark, f"{out_dir}/factors.json")
    reconstructed_df = real_df.withColumn(
        "latent", model.encode("features")
    ).withColumn("reconstruction", model.decode("latent"))
    mse = mean_squared_difference(col("features"), col("reconstruction"))
    return reconstructed_df.select(
        "row_id", "latent", "reconstruction", mse.alias("mse")
    )


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_valid_vector_rows(spark, data_dir, "critic_rows", "features")
