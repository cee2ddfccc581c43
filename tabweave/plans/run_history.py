"""Jobs that analyse the logs of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod

from tabweave.functions.numeric import finite_or_null
from tabweave.metrics.losses import (
    BETA_WARMUP,
    KL_MAX,
    PENALTY_WEIGHTS,
    RECONSTRUCTION_WEIGHTS,
    warmup_factor,
    weighted_sum,
)
from tabweave.operators.incremental import MetricHistory
from tabweave.operators.lookups import lookup_join
from tabweave.operators.training_logs import (
    EPOCH,
    find_adversarial_stops,
    epoch_history,
    get_latest_entries,
    replay_critic_schedule,
    find_validation_stops,
)
from tabweave.plans.catalog import table
from tabweave.workspace import make_staging_path


def epoch_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch-level logs to one history row per run and epoch."""
    return epoch_history(table(spark, data_dir, "train_steps"))


def critic_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each run's Wasserstein estimate and replay the schedule that sets its number of critic steps."""
    return replay_critic_schedule(
        table(spark, data_dir, "train_steps"), table(spark, data_dir, "train_runs")
    )


def adversarial_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the early stopping epoch and best epoch for each adversarial run."""
    return find_adversarial_stops(
        table(spark, data_dir, "train_steps"), table(spark, data_dir, "train_runs")
    )


def validation_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the early stopping epoch and best checkpoint for each autoencoder run."""
    return find_validation_stops(table(spark, data_dir, "validation_checks"))


def autoencoder_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted objective from each validation's logged loss terms, using its run's beta warm-up."""
    validation_df = get_latest_entries(
        table(spark, data_dir, "validation_checks"), EPOCH, ["loss_terms"]
    )
    runs_df = table(spark, data_dir, "train_runs").select(
        "run_id", "kl_max", "beta_warmup"
    )
    max_beta = coalesce(finite_or_null(col("kl_max")), lit(KL_MAX))
    terms_df = lookup_join(validation_df, runs_df, ["run_id"]).select(
        *EPOCH,
        (
            max_beta
            * warmup_factor(col("epoch"), coalesce("beta_warmup", lit(BETA_WARMUP)))
        ).alias("beta"),
        weighted_sum(col("loss_terms"), RECONSTRUCTION_WEIGHTS).alias("reconstruction"),
        weighted_sum(col("loss_terms"), PENALTY_WEIGHTS).alias("penalty"),
    )
    return terms_df.withColumn("total", expr("reconstruction + beta * penalty"))


def history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert all training and validation logs in interleaved incremental loads and return the merged history."""
    history = MetricHistory(
        spark, out_dir or make_staging_path(spark, "history_upsert")
    )
    steps_df = table(spark, data_dir, "train_steps")
    validation_df = table(spark, data_dir, "validation_checks")
    for load_id in range(n_loads):
        in_load = pmod("entry_id", lit(n_loads)) == load_id
        history.merge(load_id, steps_df.filter(in_load), validation_df.filter(in_load))
    return history.read()
