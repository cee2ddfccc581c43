"""Jobs that run privacy and data quality checks on synthetic rows before publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tabweave.metrics.closeness import find_closest_real_records
from tabweave.operators.vetting import validate_synthetic_rows
from tabweave.plans.catalog import (
    LOANS,
    load_complete_candidates,
    load_complete_loans,
    table,
)
from tabweave.sources.tables import write_table
from tabweave.sources.versions import versioned
from tabweave.workspace import run_concurrently, stage

_DELIVERIES = ("loan_candidates", "trial_candidates")
_ORIGIN = ["source_table", "candidate_id", "maker"]


def closest_real_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest real loan to each trial candidate.

    A match much closer than the second-nearest indicates a memorised near-duplicate.
    """
    trials_df = load_complete_candidates(spark, data_dir, "trial_candidates")
    return find_closest_real_records(
        load_complete_loans(spark, data_dir),
        trials_df,
        LOANS,
        "loan_id",
        ["candidate_id", "maker"],
    )


@versioned
def release_synthetic_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all candidates and publish the valid rows, quarantined rows and status counts as one version."""
    source_dfs = (
        table(spark, data_dir, name).withColumn("source_table", lit(name))
        for name in _DELIVERIES
    )
    candidates_df = reduce(DataFrame.union, source_dfs).select(
        *_ORIGIN, *LOANS.modelled.names
    )
    validated_df = stage(
        validate_synthetic_rows(table(spark, data_dir, "loans"), candidates_df, LOANS)
    ).frame
    run_concurrently(
        spark,
        lambda: write_table(
            validated_df.filter("status = 'released'").select(*candidates_df.columns),
            f"{out_dir}/released",
        ),
        lambda: write_table(
            validated_df.filter("status != 'released'"), f"{out_dir}/quarantine"
        ),
        lambda: write_table(
            validated_df.groupBy("maker", "status").agg(count("*").alias("n_rows")),
            f"{out_dir}/counts",
        ),
    )
    return validated_df.select(*_ORIGIN, "status", "field_name")
