"""Jobs that encode table rows as network inputs and decode network outputs into table rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from tabweave.operators.encoding import RowEncoder
from tabweave.operators.margins import Margins, with_cumulative_counts, value_counts
from tabweave.operators.sketches import QuantileGrid
from tabweave.plans.catalog import (
    LOANS,
    LOGIT_BLOCKS,
    PAYMENTS,
    has_valid_vectors,
    load_complete_loans,
    load_complete_payments,
    load_valid_vector_rows,
    table,
)
from tabweave.sources.files import write_json
from tabweave.sources.tables import write_table
from tabweave.sources.versions import versioned
from tabweave.spec import Field, FieldType
from tabweave.synthesizers.base import validate_temperatures
from tabweave.workspace import run_concurrently, stage


@versioned
def category_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the categories, codes and relative frequencies of the categorical payment fields and ``merchant_id``."""
    fields = PAYMENTS.categorical + [Field("merchant_id", FieldType.CATEGORICAL)]
    counts_df = with_cumulative_counts(
        value_counts(load_complete_payments(spark, data_dir), fields)
    )
    frequencies_df = counts_df.selectExpr(
        "field_name",
        "level_text",
        "code",
        "n_rows",
        "n_rows / n_total AS share",
        "n_levels",
    )
    return write_table(frequencies_df, f"{out_dir}/levels")


@versioned
def encode_training_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the loans as a synthesizer training matrix, with a layout mapping each index to its field and category."""
    loans_df = load_complete_loans(spark, data_dir)
    encoder = RowEncoder(Margins.fit(loans_df, LOANS.modelled))
    matrix_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            encoder.encode(loans_df, ["loan_id"], seen=True), f"{out_dir}/matrix"
        ),
        lambda: write_table(encoder.layout(), f"{out_dir}/layout"),
    )
    return matrix_df


def encode_with_fitted_levels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode candidates using the categories fitted on the loans. Count unseen categories, or raise if ``strict``."""
    encoder = RowEncoder(
        Margins.fit(load_complete_loans(spark, data_dir), LOANS.categorical)
    )
    return encoder.encode_levels(
        table(spark, data_dir, "loan_candidates"), ["candidate_id"], strict
    )


@versioned
def decode_model_outputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode raw network outputs into typed loans using the real marginals, counting and dropping malformed rows."""
    is_valid = has_valid_vectors("recon", "logits")
    observation = Observation()
    outputs_df = table(spark, data_dir, "autoencoder_rows").observe(
        observation, count_if(~is_valid).alias("n_malformed")
    )
    loans_df = load_complete_loans(spark, data_dir)
    score_cols = [
        col("recon")[i].alias(name) for i, name in enumerate(LOANS.continuous.names)
    ]
    category_cols = [
        LOGIT_BLOCKS.likeliest(col("logits"), name)
        .cast(loans_df.schema[name].dataType)
        .alias(name)
        for name in LOGIT_BLOCKS.levels
    ]
    staged_outputs, marginals = run_concurrently(
        spark,
        lambda: stage(
            outputs_df.filter(is_valid).select("row_id", *score_cols, *category_cols)
        ),
        lambda: Margins.fit(loans_df, LOANS.continuous),
    )
    write_json(
        spark,
        f"{out_dir}/report.json",
        {"n_decoded": staged_outputs.n_rows, **observation.get},
    )
    return write_table(marginals.inverse(staged_outputs.frame), f"{out_dir}/loans")


def decode_with_temperatures(
    spark: SparkSession,
    data_dir: str,
    temperatures: Sequence[float] = (1, 1.5, 1.25, 0.5, 0.75),
) -> DataFrame:
    """Decode network outputs with one temperature per continuous field.

    A temperature below 1 narrows the field's distribution; a temperature above 1 widens it.
    """
    field_names = LOANS.continuous.names
    scale_factors = validate_temperatures(temperatures, len(field_names))
    score_cols = [
        (col("recon")[i] * scale_factors[i]).alias(name)
        for i, name in enumerate(field_names)
    ]
    outputs_df = load_valid_vector_rows(
        spark, data_dir, "autoencoder_rows", "recon"
    ).select("row_id", *score_cols)
    return Margins.fit(load_complete_loans(spark, data_dir), LOANS.continuous).inverse(
        outputs_df
    )


def approx_decode_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode network outputs with a quantile grid, accepting a small rank error to avoid a join at any table size."""
    score_cols = [
        col("recon")[i].alias(name) for i, name in enumerate(LOANS.continuous.names)
    ]
    outputs_df = load_valid_vector_rows(
        spark, data_dir, "autoencoder_rows", "recon"
    ).select("row_id", *score_cols)
    return QuantileGrid.fit(load_complete_loans(spark, data_dir), LOANS).inverse(
        outputs_df
    )
