"""Jobs that split, shuffle and sample data. Results are deterministic for a given seed on any cluster."""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col

from tabweave.functions.draws import normal_vector, row_seed
from tabweave.functions.providers import generate_text
from tabweave.functions.vectors import softmax
from tabweave.operators.cleaning import filter_complete_rows
from tabweave.operators.free_text import (
    hash_text_columns,
    restore_text_columns,
    build_text_lookup,
)
from tabweave.operators.margins import Margins
from tabweave.operators.sampling import (
    sample_by_frequency,
    sample_uniformly,
    is_held_out,
    jitter,
    interpolate_pairs,
    generate_row_numbers,
    shuffle_into_batches,
)
from tabweave.plans.catalog import (
    BATCH,
    LATENT_SEED,
    LOGIT_BLOCKS,
    PAYMENTS,
    SEED,
    load_complete_payments,
    load_distinct_payments,
    load_valid_vector_rows,
    table,
)
from tabweave.sources.tables import write_table
from tabweave.sources.versions import versioned
from tabweave.workspace import run_concurrently, spread_scan, stage


@versioned
def holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag independent holdouts of exactly 20% (GAN) and 10% (VAE) of payments; write the GAN train/holdout split."""
    payments = stage(
        filter_complete_rows(table(spark, data_dir, "payments"), PAYMENTS).distinct()
    )
    payment_ids = payments.part(lambda df: df.select("payment_id"))
    is_gan_holdout, is_vae_holdout = run_concurrently(
        spark,
        lambda: is_held_out(payment_ids, ["payment_id"], 0.2, SEED),
        lambda: is_held_out(payment_ids, ["payment_id"], 0.1, LATENT_SEED),
    )
    run_concurrently(
        spark,
        lambda: write_table(payments.frame.filter(~is_gan_holdout), f"{out_dir}/train"),
        lambda: write_table(
            payments.frame.filter(is_gan_holdout), f"{out_dir}/holdout"
        ),
    )
    return payments.frame.select(
        "payment_id",
        is_gan_holdout.alias("gan_holdout"),
        is_vae_holdout.alias("vae_holdout"),
    )


def shuffled_batches(
    spark: SparkSession, data_dir: str, epochs: int = 2, batch_size: int = 256
) -> DataFrame:
    """Reshuffle the payments for each epoch and split them into fixed-size batches."""
    return shuffle_into_batches(
        load_distinct_payments(spark, data_dir),
        ["payment_id"],
        epochs,
        batch_size,
        SEED,
    )


def latent_noise(
    spark: SparkSession, data_dir: str, width: int = 128, temperature: float = 0.5
) -> DataFrame:
    """Sample one Gaussian noise vector per loan, scaled by ``temperature``."""
    seeded_df = _load_loan_ids(spark, data_dir).withColumn(
        "bits", row_seed(SEED, "noise", "loan_id")
    )
    return seeded_df.select(
        "loan_id", normal_vector(col("bits"), width, temperature).alias("noise")
    )


def draw_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample categorical conditions per payment from the real marginals, plus a uniformly sampled channel."""
    marginals = Margins.fit(
        load_complete_payments(spark, data_dir), PAYMENTS.categorical
    )
    seed_col = row_seed(SEED, "conditions", "row_no")
    sampled_df = sample_by_frequency(
        generate_row_numbers(spark, marginals.n_rows),
        marginals,
        marginals.spec.names,
        seed_col,
    )
    typed_df = sampled_df.withColumn("abroad", col("abroad").cast("boolean"))
    return sample_uniformly(typed_df, marginals, "channel", seed_col, "uniform_channel")


def draw_levels_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one category per field from each row's logits and include each field's highest softmax probability."""
    logits = col("logits")
    seed_col = row_seed(LATENT_SEED, "levels", "row_id")
    max_probs = array(
        *(
            array_max(softmax(LOGIT_BLOCKS.block(logits, name)))
            for name in LOGIT_BLOCKS.levels
        )
    )
    sampled_df = load_valid_vector_rows(
        spark, data_dir, "autoencoder_rows", "logits"
    ).select(
        "row_id",
        *(
            LOGIT_BLOCKS.drawn(logits, name, seed_col).alias(name)
            for name in LOGIT_BLOCKS.levels
        ),
        max_probs.alias("top_probabilities"),
    )
    return sampled_df.withColumn("defaulted", col("defaulted").cast("boolean"))


def bootstrap_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample real memos with replacement to generate one free-text value per complete payment."""
    payments_df = load_complete_payments(spark, data_dir)
    text_cols = PAYMENTS.strings.names
    marginals, text_lookup = run_concurrently(
        spark,
        lambda: Margins.fit(
            hash_text_columns(payments_df, text_cols), PAYMENTS.strings
        ),
        lambda: build_text_lookup(payments_df, text_cols),
    )
    seed_col = row_seed(LATENT_SEED, "bootstrap", "row_no")
    return restore_text_columns(
        sample_by_frequency(
            generate_row_numbers(spark, marginals.n_rows),
            marginals,
            text_cols,
            seed_col,
        ),
        text_lookup,
        text_cols,
    )


def provider_strings(
    spark: SparkSession,
    data_dir: str,
    provider: str | Callable[..., str] | None = None,
    provider_args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Generate a reference code with ``provider`` and a word with the default provider for each loan."""
    if provider is None:
        provider, provider_args = _fill_template, {"template": "LN-########-????"}
    return _load_loan_ids(spark, data_dir).select(
        "loan_id",
        generate_text(row_seed(SEED, "code", "loan_id"), provider, provider_args).alias(
            "reference_code"
        ),
        generate_text(row_seed(SEED, "word", "loan_id")).alias("word"),
    )


def latent_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a latent vector for each encoded row using its mean and log-variance."""
    encoded_df = load_valid_vector_rows(
        spark, data_dir, "autoencoder_rows", "mu", "logvar"
    )
    return jitter(
        encoded_df, "mu", "logvar", row_seed(LATENT_SEED, "jitter", "row_id")
    ).select("row_id", "sigma", "latent")


def mix_real_and_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the real and synthetic rows in each batch and interpolate each pair with a random weight."""
    features_df = load_valid_vector_rows(spark, data_dir, "critic_rows", "features")
    return interpolate_pairs(features_df, BATCH, "is_real", "row_id", "features", SEED)


def _load_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_scan(table(spark, data_dir, "loans").select("loan_id"), from_bytes=0)


def _fill_template(template: str, rng: random.Random) -> str:
    charsets = {"#": string.digits, "?": string.ascii_uppercase}
    return "".join(
        rng.choice(charsets[char]) if char in charsets else char for char in template
    )
