"""Jobs that ingest, validate and export the real tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, posexplode, when

from tabweave.functions.columns import evaluate_once
from tabweave.functions.datetimes import (
    to_epoch_seconds,
    format_epoch_seconds,
    parse_epoch_seconds,
)
from tabweave.operators.cleaning import (
    filter_complete_rows,
    observe_complete_rows,
    build_quality_report,
)
from tabweave.operators.sketches import estimate_level_counts
from tabweave.plans.catalog import LEDGER, LOANS, PAYMENTS, table
from tabweave.sources.csv_files import parse_decimal_lines
from tabweave.sources.files import write_json
from tabweave.sources.stored_specs import validate_specs
from tabweave.sources.tables import write_table
from tabweave.sources.versions import versioned
from tabweave.workspace import run_concurrently, spread_scan, stage

ISO_SECONDS = "%Y-%m-%dT%H:%M:%S"
COMMON_DATETIME_FORMATS = (
    "%d/%m/%y",
    "%a, %d %b %Y %H:%M:%S",
    "%A %d %B %Y %I:%M %p",
    "%Y-%jT%H%M",
)


@versioned
def ingest_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw ledger exports into a typed table, quarantine bad records and return each line's status and values."""
    lines_df = spread_scan(table(spark, data_dir, "csv_lines"), from_bytes=0)
    parsed_df = stage(parse_decimal_lines(lines_df, "line_text", LEDGER.names)).frame
    valid_df = parsed_df.filter("status = 'ok'").select("line_id", *LEDGER.names)
    rejected_df = parsed_df.filter("status != 'ok'").select(
        "line_id", "file_name", "line_no", "line_text", "status"
    )
    run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{out_dir}/ledger"),
        lambda: write_table(rejected_df, f"{out_dir}/quarantine"),
    )
    return parsed_df.select("line_id", "status", *LEDGER.names)


def validate_field_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored field specs against the real tables and assign a model role to each valid field."""
    source_tables = {
        name: table(spark, data_dir, name) for name in ("loans", "payments")
    }
    return validate_specs(table(spark, data_dir, "field_specs"), source_tables)


@versioned
def clean_real_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the complete payments in declared field order, with a report of what was dropped and why."""
    complete_df, observation = observe_complete_rows(
        table(spark, data_dir, "payments"), PAYMENTS
    )
    written_df = write_table(
        complete_df.select("payment_id", *PAYMENTS.names), f"{out_dir}/payments"
    )
    write_json(spark, f"{out_dir}/report.json", observation.get)
    return written_df


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and invalid values per column of the real tables, and the rows dropped because of them."""
    payments_report, loans_report = (
        _with_source_table(
            name, build_quality_report(table(spark, data_dir, name), spec)
        )
        for name, spec in (("payments", PAYMENTS), ("loans", LOANS))
    )
    return payments_report.unionByName(loans_report)


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each non-continuous column's cardinality to find those with too many values to one-hot encode."""
    columns_by_table = {
        "payments": ["merchant_id", *PAYMENTS.with_roles("cat", "str").names],
        "loans": LOANS.with_roles("cat", "str").names,
    }
    payments_report, loans_report = (
        _with_source_table(
            table_name,
            estimate_level_counts(table(spark, data_dir, table_name).select(*columns)),
        )
        for table_name, columns in columns_by_table.items()
    )
    return payments_report.unionByName(loans_report)


@versioned
def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the complete loans as CSV and return the rows read back, which should match the originals."""
    loans_df = filter_complete_rows(table(spark, data_dir, "loans"), LOANS)
    return write_table(
        loans_df.select("loan_id", *LOANS.names), f"{out_dir}/loans", "csv"
    )


@versioned
def datetime_seconds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert ``paid_at`` and ``received_at`` to UTC epoch seconds and ISO strings, and report parse failures."""
    payments_df = table(spark, data_dir, "payments")
    observation = Observation()
    seconds_df = payments_df.withColumns(
        {
            "paid_seconds": parse_epoch_seconds(
                "paid_at", PAYMENTS["paid_at"].datetime_format
            ),
            "received_seconds": to_epoch_seconds(
                "received_at", payments_df.schema["received_at"].dataType
            ),
        }
    )
    n_unparsable = expr(
        "count_if(paid_at IS NOT NULL AND paid_seconds IS NULL) AS n_unparsable"
    )
    staged = stage(
        seconds_df.observe(observation, n_unparsable).select(
            "payment_id", "paid_seconds", "received_seconds"
        )
    )
    write_json(
        spark, f"{out_dir}/report.json", {"n_rows": staged.n_rows, **observation.get}
    )
    iso_cols = {
        f"{event}_text": format_epoch_seconds(f"{event}_seconds", ISO_SECONDS)
        for event in ("paid", "received")
    }
    return staged.frame.withColumns(iso_cols)


def datetime_format_round_trip(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = COMMON_DATETIME_FORMATS
) -> DataFrame:
    """Format and reparse each payment's timestamp to show what information each format loses."""
    paid_seconds = evaluate_once(
        parse_epoch_seconds("paid_at", PAYMENTS["paid_at"].datetime_format)
    ).alias("seconds")
    seconds_df = (
        table(spark, data_dir, "payments")
        .select("payment_id", paid_seconds)
        .dropna()
        .distinct()
    )
    formatted_values = array(*(format_epoch_seconds("seconds", fmt) for fmt in formats))
    formatted_df = seconds_df.select(
        "payment_id", posexplode(formatted_values).alias("place", "paid_text")
    )
    parse_exprs = (
        when(col("place") == i, parse_epoch_seconds("paid_text", fmt))
        for i, fmt in enumerate(formats)
    )
    return formatted_df.select(
        "payment_id",
        expr("place + 1 AS format_no"),
        "paid_text",
        coalesce(*parse_exprs).alias("parsed_seconds"),
    )


def _with_source_table(table_name: str, report_df: DataFrame) -> DataFrame:
    return report_df.select(lit(table_name).alias("source_table"), "*")
