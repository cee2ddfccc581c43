"""Streaming jobs that each replay a stored table in arrival order, with one stop and restart mid-stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tabweave.functions.datetimes import to_epoch_seconds
from tabweave.operators.incremental import StoredMargins
from tabweave.plans.catalog import (
    LOANS,
    PAYMENTS,
    SEED,
    load_distinct_payments,
    received_before,
    alias_with_suffix,
    table,
)
from tabweave.streaming.models import CountingStream, EncodingStream, RequestStream
from tabweave.streaming.monitors import BinnedFidelity, CheckpointTracker, DailyDrift
from tabweave.streaming.runner import replay
from tabweave.synthesizers import CopulaSynthesizer
from tabweave.workspace import make_staging_path, spread_scan

# The column that defines each table's arrival order.
_ARRIVAL_COLUMNS = {
    "payments": "received_at",
    "loan_candidates": "candidate_id",
    "validation_checks": "logged_at",
    "synth_requests": "requested_at",
}


def stream_encode_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fitted_before: str = "2024-07-01",
) -> DataFrame:
    """Encode each incoming payment exactly once using a previously fitted and saved model."""
    out_dir = out_dir or make_staging_path(spark, "stream_encode_payments")
    fields = PAYMENTS.select("amount", "fee", "units", "channel", "sector")
    model = StoredMargins(spark, f"{out_dir}/model", fields)
    payments = load_distinct_payments(spark, data_dir, fields.names, ["received_at"])
    model.merge("fit", payments.filter(received_before(fitted_before)))
    job = EncodingStream(spark, out_dir, PAYMENTS, "payment_id", model)
    _replay_table(spark, data_dir, "payments", out_dir, job.start)
    code_cols = [
        col(name).cast("int").alias(f"{name}_code") for name in fields.categorical.names
    ]
    return job.encoded.read().select(
        "payment_id", *alias_with_suffix(fields.continuous.names, "score"), *code_cols
    )


def stream_level_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the levels, codes and shares of categorical fields from the payment stream."""
    out_dir = out_dir or make_staging_path(spark, "stream_level_shares")
    job = CountingStream(spark, out_dir, PAYMENTS, "payment_id", PAYMENTS.categorical)
    _replay_table(spark, data_dir, "payments", out_dir, job.start)
    return job.model.table().selectExpr(
        "field_name",
        "level_text",
        "int(code) AS code",
        "n_rows",
        "n_rows / n_total AS share",
    )


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fitted_before: str = "2024-07-01",
) -> DataFrame:
    """Monitor daily drift of the channel distribution from the baseline, updating days that receive late payments."""
    out_dir = out_dir or make_staging_path(spark, "stream_daily_drift")
    baseline = load_distinct_payments(
        spark, data_dir, ["channel"], ["received_at"]
    ).filter(received_before(fitted_before))
    job = DailyDrift(
        out_dir,
        PAYMENTS,
        "payment_id",
        time="paid_at",
        level="channel",
        measure="amount",
        baseline=baseline,
    )
    _replay_table(spark, data_dir, "payments", out_dir, job.start)
    return job.report.read().withColumnsRenamed(
        {"day": "paid_day", "mean": "mean_amount"}
    )


def stream_candidate_fidelity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the fidelity of each maker's candidates as they arrive, using decile bins of the real loans."""
    out_dir = out_dir or make_staging_path(spark, "stream_candidate_fidelity")
    job = BinnedFidelity(
        out_dir, table(spark, data_dir, "loans"), LOANS.modelled, ["maker"]
    )
    _replay_table(spark, data_dir, "loan_candidates", out_dir, job.start)
    return job.report.read()


def stream_best_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track improving checkpoints across concurrent training runs, handling late and duplicate validation checks."""
    out_dir = out_dir or make_staging_path(spark, "stream_best_checkpoint")
    job = CheckpointTracker(spark, out_dir)
    _replay_table(spark, data_dir, "validation_checks", out_dir, job.start)
    return job.report.read()


def stream_synth_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve a request stream from a saved model, then reconcile each request with the rows actually written."""
    out_dir = out_dir or make_staging_path(spark, "stream_synth_requests")
    if not CopulaSynthesizer.is_saved(spark, f"{out_dir}/model"):
        CopulaSynthesizer.fit(table(spark, data_dir, "loans"), LOANS.modelled).save(
            f"{out_dir}/model"
        )
    job = RequestStream(spark, out_dir, f"{out_dir}/model", SEED)
    _replay_table(spark, data_dir, "synth_requests", out_dir, job.start)
    requests = (
        job.served.read()
        .unionByName(job.quarantine.read())
        .select("request_id", "status")
    )
    row_counts = (
        job.generated.read().groupBy("request_id").agg(count("*").alias("rows_written"))
    )
    return requests.join(row_counts, "request_id", "left").fillna({"rows_written": 0})


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    out_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    df = spread_scan(table(spark, data_dir, name))
    replay(
        df,
        to_epoch_seconds(
            _ARRIVAL_COLUMNS[name], df.schema[_ARRIVAL_COLUMNS[name]].dataType
        ),
        f"{out_dir}/feed",
        start_query,
    )
