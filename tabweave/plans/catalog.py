"""Schemas, field types and common loaders for the team's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabweave.functions.vectors import is_finite_vector
from tabweave.operators.cleaning import parse_complete_rows
from tabweave.operators.encoding import LevelBlocks
from tabweave.sources.tables import read_table
from tabweave.spec import Field, FieldType, TableSpec
from tabweave.workspace import spread_scan

_CANDIDATE = (
    "candidate_id bigint, maker string, age int, income double, principal double, rate double,"
    " opened_on string, product string, grade string, defaulted boolean"
)

SCHEMAS = {
    "payments": "payment_id bigint, merchant_id bigint, paid_at string, amount double, fee double, units int,"
    " channel string, sector string, abroad boolean, memo string, received_at timestamp_ntz",
    "loans": "loan_id bigint, holder string, age int, income double, principal double, rate double,"
    " opened_on string, product string, grade string, defaulted boolean, remark string",
    "loan_candidates": _CANDIDATE,
    "trial_candidates": _CANDIDATE,
    "pump_readings": "reading_id bigint, air_temp double, power double, flow double, pressure double, setting string,"
    " alarm boolean",
    "csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "synth_requests": "request_id bigint, n_rows int, temperature double, column_temperatures array<double>,"
    " requested_at timestamp_ntz",
    "train_runs": "run_id bigint, model_kind string, patience int, n_critic_initial int, kl_max double,"
    " beta_warmup int, started_at timestamp_ntz",
    "train_steps": "entry_id bigint, run_id bigint, epoch int, batch_no int, w_est double, d_loss double,"
    " g_loss double, logged_at timestamp_ntz",
    "validation_checks": "entry_id bigint, run_id bigint, epoch int, swd double, loss_terms struct<mse: double,"
    " log_loss: double, kl: double, sliced: double, corr_gap: double, share_kl: double>, logged_at timestamp_ntz",
    "critic_rows": "row_id bigint, run_id bigint, epoch int, is_real boolean, features array<double>,"
    " critic_score double",
    "autoencoder_rows": "row_id bigint, run_id bigint, epoch int, loan_id bigint, mu array<double>,"
    " logvar array<double>, recon array<double>, logits array<double>",
    "field_specs": "field_id bigint, spec_name string, source_table string, field_no int, field_name string,"
    " data_type string, decimal_places int, datetime_format string, provider string, provider_args string",
    "probe_directions": "direction_id bigint, weights array<double>",
}

PAYMENTS = TableSpec(
    [
        Field("paid_at", FieldType.DATETIME, datetime_format="%Y/%m/%d %H:%M"),
        Field("amount", FieldType.DECIMAL, decimal_places=2),
        Field("fee", FieldType.DECIMAL, decimal_places=2),
        Field("units", FieldType.INTEGER),
        Field("channel", FieldType.CATEGORICAL),
        Field("sector", FieldType.CATEGORICAL),
        Field("abroad", FieldType.BOOLEAN),
        Field("memo", FieldType.STRING),
    ]
)

LOANS = TableSpec(
    [
        Field(
            "holder", FieldType.STRING, provider="full_name", provider_args={"words": 2}
        ),
        Field("age", FieldType.INTEGER),
        Field("income", FieldType.DECIMAL, decimal_places=2),
        Field("principal", FieldType.DECIMAL, decimal_places=2),
        Field("rate", FieldType.DECIMAL, decimal_places=3),
        Field("opened_on", FieldType.DATETIME, datetime_format="%Y-%m-%d"),
        Field("product", FieldType.CATEGORICAL),
        Field("grade", FieldType.CATEGORICAL),
        Field("defaulted", FieldType.BOOLEAN),
        Field("remark", FieldType.STRING),
    ]
)

PUMP_READINGS = TableSpec(
    [
        Field("air_temp", FieldType.DECIMAL, decimal_places=1),
        Field("power", FieldType.DECIMAL, decimal_places=2),
        Field("flow", FieldType.DECIMAL, decimal_places=2),
        Field("pressure", FieldType.DECIMAL, decimal_places=3),
        Field("setting", FieldType.CATEGORICAL),
        Field("alarm", FieldType.BOOLEAN),
    ]
)

LEDGER = TableSpec(
    Field(name, FieldType.DECIMAL, decimal_places=2)
    for name in ("revenue", "cost", "stock", "payroll", "debt", "margin")
)

# The layout of autoencoder_rows.logits.
LOGIT_BLOCKS = LevelBlocks(
    {
        "product": ("auto", "business", "card", "home", "study"),
        "grade": ("A", "B", "C", "D", "E", "F"),
        "defaulted": ("false", "true"),
    }
)

# Expected length of each vector column in critic_rows and autoencoder_rows.
WIDTHS = {
    "features": 16,
    "mu": 8,
    "logvar": 8,
    "recon": len(LOANS.continuous),
    "logits": LOGIT_BLOCKS.width,
}

BATCH = ["run_id", "epoch"]

# Random seeds for the adversarial and latent jobs, respectively.
SEED = 42
LATENT_SEED = 43


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", schema=SCHEMAS[table_name]
    )


def load_complete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete payments, including duplicate deliveries, with ``paid_at`` in epoch seconds."""
    return parse_complete_rows(
        spread_scan(table(spark, data_dir, "payments")), PAYMENTS
    )


def load_distinct_payments(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load deduplicated complete payments: ``payment_id``, the ``keep`` columns and the model values of ``fields``.

    Redeliveries of a payment are exact duplicates, so only the selected columns need to be compared and shuffled.
    """
    return (
        PAYMENTS.select(*fields)
        .model_values(load_complete_payments(spark, data_dir), ["payment_id", *keep])
        .distinct()
    )


def received_before(cutoff_date: str) -> Column:
    """Return a predicate for payments first received before ``cutoff_date`` (``YYYY-MM-DD``, UTC)."""
    return col("received_at") < lit(cutoff_date).cast("timestamp_ntz")


def load_complete_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete loans, with ``opened_on`` in epoch seconds."""
    return parse_complete_rows(spread_scan(table(spark, data_dir, "loans")), LOANS)


def load_complete_candidates(
    spark: SparkSession, data_dir: str, table_name: str = "loan_candidates"
) -> DataFrame:
    """Load complete synthetic loans from every generator (``maker``), with ``opened_on`` in epoch seconds."""
    return parse_complete_rows(
        spread_scan(table(spark, data_dir, table_name)), LOANS.modelled
    )


def load_valid_vector_rows(
    spark: SparkSession, data_dir: str, table_name: str, *vector_cols: str
) -> DataFrame:
    """Load the rows in which all ``vector_cols`` have the expected length and only finite elements."""
    return spread_scan(table(spark, data_dir, table_name)).filter(
        has_valid_vectors(*vector_cols)
    )


def has_valid_vectors(*vector_cols: str) -> Column:
    """Return a predicate that checks all ``vector_cols`` have the expected length and only finite elements."""
    is_valid = lit(True)
    for name in vector_cols:
        is_valid &= is_finite_vector(col(name), WIDTHS[name])
    return is_valid


def alias_with_suffix(names: Sequence[str], suffix: str) -> list[Column]:
    """Return the named columns, each aliased as ``<name>_<suffix>``."""
    return [col(name).alias(f"{name}_{suffix}") for name in names]
