"""Training jobs that return training history, weights or latent codes instead of synthetic rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tabweave.functions.vectors import vector_mean
from tabweave.metrics.losses import divergence_from_prior
from tabweave.operators.series import MAX_MISSES, MIN_GAIN
from tabweave.operators.training_logs import DEFAULT_PATIENCE
from tabweave.plans.catalog import LATENT_SEED, LOANS, SEED, load_complete_loans, table
from tabweave.sources.tables import write_table
from tabweave.sources.versions import versioned
from tabweave.synthesizers import (
    AdversarialConfig,
    AdversarialSynthesizer,
    LatentConfig,
    LatentSynthesizer,
)
from tabweave.synthesizers.latent import LatentTraining
from tabweave.synthesizers.network import Network
from tabweave.synthesizers.training import records_to_dataframe
from tabweave.workspace import run_concurrently, make_staging_path

_TWELVE_ROUND_CONFIG = LatentConfig(
    rounds=12,
    max_misses=MAX_MISSES,
    min_gain=MIN_GAIN,
    seed=LATENT_SEED,
    validation_temperature=0.5,
)


@versioned
def adversarial_fit_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AdversarialConfig = AdversarialConfig(
        rounds=10, patience=DEFAULT_PATIENCE, seed=SEED
    ),
) -> DataFrame:
    """Train the adversarial synthesizer and save the best model, plus per-round losses and holdout distances."""
    model = AdversarialSynthesizer.fit(
        table(spark, data_dir, "loans"), LOANS.modelled, config, key=["loan_id"]
    )
    history_df, _ = run_concurrently(
        spark,
        lambda: write_table(model.history(), f"{out_dir}/history"),
        lambda: model.at_best_round().save(f"{out_dir}/model"),
    )
    return history_df.drop("critic_rate", "generator_rate")


def latent_fit_checkpoint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: LatentConfig = _TWELVE_ROUND_CONFIG,
) -> DataFrame:
    """Train the latent synthesizer, stopping after the first validation and resuming from the checkpoint.

    Return the validation history, with the best round's score recomputed from the reloaded model.
    """
    out_dir = out_dir or make_staging_path(spark, "latent_fit_checkpoint")
    trainer = LatentTraining(
        table(spark, data_dir, "loans"), LOANS.modelled, config, ["loan_id"], out_dir
    )
    trainer.run(stop_after=config.validate_every)
    model = trainer.run()
    reloaded_swd = trainer.validate(model)
    history_df = model.history().drop("beta")
    best_round = history_df.filter("saved").agg(F.max("round_no")).scalar()
    return history_df.withColumn(
        "reloaded_swd", when(col("round_no") == best_round, reloaded_swd)
    )


@versioned
def neural_adversarial_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AdversarialConfig = AdversarialConfig(
        seed=SEED, feature_weight=1.0, covariance_weight=1.0
    ),
) -> DataFrame:
    """Run distributed training of the generator and critic, save the model and return its per-layer weights."""
    model = AdversarialSynthesizer.fit(
        table(spark, data_dir, "loans"), LOANS, config, key=["loan_id"]
    )
    model.save(f"{out_dir}/model")
    return write_table(_build_layers_df(spark, model.networks()), f"{out_dir}/layers")


@versioned
def neural_autoencoder_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: LatentConfig = LatentConfig(seed=LATENT_SEED),
) -> DataFrame:
    """Run distributed autoencoder training and return the per-layer weights of the best encoder and decoders."""
    model = LatentTraining(
        table(spark, data_dir, "loans"),
        LOANS,
        config,
        ["loan_id"],
        f"{out_dir}/training",
    ).run()
    return write_table(_build_layers_df(spark, model.networks()), f"{out_dir}/layers")


def encode_latent_codes(
    spark: SparkSession,
    data_dir: str,
    config: LatentConfig = LatentConfig(seed=LATENT_SEED),
) -> DataFrame:
    """Train the autoencoder and return each complete loan's latent code. A high ``kl`` indicates an outlier."""
    model = LatentSynthesizer.fit(
        table(spark, data_dir, "loans"), LOANS.modelled, config, ["loan_id"]
    )
    encoded_df = model.encode(load_complete_loans(spark, data_dir), ["loan_id"])
    return encoded_df.withColumn(
        "kl", vector_mean(divergence_from_prior(col("mu"), col("logvar")))
    )


def _build_layers_df(spark: SparkSession, networks: Mapping[str, Network]) -> DataFrame:
    """Return one row per layer, with its ``n_inputs`` by ``n_outputs`` weights flattened in row-major order."""
    records = []
    for name, network in networks.items():
        layers = {
            f"dense_{i + 1}": (matrix, network.biases[i][0])
            for i, matrix in enumerate(network.matrices)
        }
        layers["shortcut"] = network.shortcut, [0.0] * network.sizes[-1]
        for layer, (matrix, bias) in layers.items():
            shape = {"n_inputs": matrix.shape[0], "n_outputs": matrix.shape[1]}
            records.append(
                {
                    "network": name,
                    "layer": layer,
                    **shape,
                    "weights": matrix.ravel(),
                    "bias": bias,
                }
            )
    schema = "network string, layer string, n_inputs int, n_outputs int, weights array<double>, bias array<double>"
    return records_to_dataframe(spark, records, schema)
