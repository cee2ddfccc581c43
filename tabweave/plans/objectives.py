"""Jobs that recompute per-batch training objectives from stored network outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

from tabweave.functions.numeric import is_finite
from tabweave.functions.vectors import mean_squared_difference, assemble_vector
from tabweave.metrics import losses
from tabweave.operators.lookups import lookup_join
from tabweave.operators.ranking import normal_scores
from tabweave.plans.catalog import (
    BATCH,
    LOANS,
    LOGIT_BLOCKS,
    WIDTHS,
    load_complete_loans,
    load_valid_vector_rows,
    table,
)
from tabweave.workspace import stage


def critic_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch critic losses, which measure how well the critic separates real from synthetic rows."""
    scored_df = table(spark, data_dir, "critic_rows").filter(
        is_finite(col("critic_score"))
    )
    return losses.critic_terms(scored_df, BATCH, col("critic_score"), col("is_real"))


def generator_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-batch generator objective: adversarial loss plus feature, covariance and delta terms."""
    scored_df = load_valid_vector_rows(
        spark, data_dir, "critic_rows", "features"
    ).filter(is_finite(col("critic_score")))
    terms_df = losses.generator_terms(
        scored_df, BATCH, "features", WIDTHS["features"], "critic_score", "row_id"
    )
    delta_weight = losses.DELTA_WEIGHT * losses.warmup_factor(
        col("epoch"), lit(losses.DELTA_WARMUP)
    )
    total_loss = expr(
        "adversarial_loss + feature_gap + covariance_gap"
    ) + delta_weight * col("delta_gap")
    return terms_df.withColumn("total", total_loss)


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autoencoder's reconstruction MSE per row (an anomaly score) and per batch (the loss)."""
    scores_df = normal_scores(load_complete_loans(spark, data_dir), LOANS)
    targets_df = scores_df.select(
        "loan_id", assemble_vector(LOANS.continuous.names).alias("target")
    )
    outputs_df = load_valid_vector_rows(
        spark, data_dir, "autoencoder_rows", "recon"
    ).select("row_id", "loan_id", *BATCH, "recon")
    matched_df = lookup_join(
        outputs_df.filter("loan_id IS NOT NULL"), targets_df, ["loan_id"]
    ).filter("target IS NOT NULL")
    mse = mean_squared_difference(col("recon"), col("target")).alias("mse")
    errors_df = stage(matched_df.select("row_id", "loan_id", *BATCH, mse)).frame
    return lookup_join(
        errors_df, errors_df.groupBy(*BATCH).agg(avg("mse").alias("batch_mse")), BATCH
    ).drop(*BATCH)


def category_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-batch log loss of the decoder's logits against the loans' true categories."""
    label_cols = [
        LOGIT_BLOCKS.code(name, col(name)).alias(name) for name in LOGIT_BLOCKS.levels
    ]
    labels_df = table(spark, data_dir, "loans").select("loan_id", *label_cols).dropna()
    outputs_df = (
        load_valid_vector_rows(spark, data_dir, "autoencoder_rows", "logits")
        .select("loan_id", *BATCH, "logits")
        .dropna()
    )
    return losses.log_losses(
        lookup_join(outputs_df, labels_df, ["loan_id"]).dropna(),
        BATCH,
        "logits",
        LOGIT_BLOCKS,
    )


def latent_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's latent KL divergence from the prior. A dimension with KL near 0 is inactive."""
    encoded_df = load_valid_vector_rows(
        spark, data_dir, "autoencoder_rows", "mu", "logvar"
    )
    return losses.prior_divergences(encoded_df, BATCH, "mu", "logvar", WIDTHS["mu"])


def predicted_share_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-batch KL divergence between real and decoder-predicted category proportions."""
    outputs_df = load_valid_vector_rows(spark, data_dir, "autoencoder_rows", "logits")
    return losses.predicted_proportion_divergences(
        outputs_df, BATCH, "logits", LOGIT_BLOCKS, load_complete_loans(spark, data_dir)
    )
