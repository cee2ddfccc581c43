"""Jobs that detect drift between real data and the data a model was fitted on."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit

from tabweave.functions.datetimes import format_epoch_seconds
from tabweave.metrics.distances import distances_to_real, paired_distances
from tabweave.operators.series import with_ema
from tabweave.plans.catalog import load_distinct_payments
from tabweave.workspace import stage


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in amounts against each channel's overall distribution, with an EMA of the KS statistic."""
    payments_df = load_distinct_payments(
        spark, data_dir, ["channel", "paid_at", "amount"]
    )
    month_col = format_epoch_seconds("paid_at", "%Y-%m").alias("paid_month")
    monthly_counts_df = stage(
        payments_df.groupBy("channel", month_col, col("amount").alias("x")).agg(
            count("*").alias("n")
        )
    ).frame
    # Emit each row twice: once for its month's sample and once for its channel's baseline.
    counts_df = monthly_counts_df.withColumn(
        "is_real", explode(array(lit(True), lit(False)))
    )
    distances_df = distances_to_real(counts_df, ["paid_month"], ["channel"]).select(
        "channel", "paid_month", col("n_synthetic").alias("n_rows"), "wasserstein", "ks"
    )
    return with_ema(distances_df, ["channel"], ["paid_month"], "ks", "smoothed_ks")


def merchant_drift(
    spark: SparkSession, data_dir: str, recent_from: str = "2024-07-01"
) -> DataFrame:
    """Compare each merchant's earlier and recent amounts to identify per-merchant models that need refitting."""
    payments_df = load_distinct_payments(
        spark, data_dir, ["paid_at", "amount"], keep=["merchant_id"]
    )
    is_early = (
        col("paid_at")
        < datetime.fromisoformat(recent_from).replace(tzinfo=timezone.utc).timestamp()
    )
    distances_df = paired_distances(
        payments_df, ["merchant_id"], col("amount"), is_early
    )
    return distances_df.withColumnsRenamed({"n_left": "n_early", "n_right": "n_recent"})
