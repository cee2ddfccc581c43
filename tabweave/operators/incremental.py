"""Incrementally maintained tables that merge new loads without rescanning old source rows. Loads are idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, inline, lit, struct

from tabweave.functions.numeric import finite_or_null
from tabweave.operators.margins import (
    VALUE_KEY,
    Margins,
    with_cumulative_counts,
    value_counts,
)
from tabweave.operators.training_logs import EPOCH, get_latest_entries
from tabweave.sources.commits import KeyedTable, MergedTable
from tabweave.spec import TableSpec
from tabweave.workspace import run_concurrently, stage

_METRICS = ("w_distance", "d_loss", "swd")


class StoredMargins:
    """Marginal distributions persisted in a directory, equivalent to a full fit on all loads merged so far.

    Each load writes only its own value counts. A new value shifts the rank of every larger value,
    so ranks are computed at read time.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.counts = MergedTable(spark, path, self._summed)
        self.spec = spec

    def merge(self, load_id: str | int, df: DataFrame) -> None:
        """Merge the value counts of ``df`` under ``load_id``. Rows must have no missing values."""
        last_added = struct(lit(self._n_loads + 1).alias("load"), "n_rows")
        self.counts.add(
            load_id, value_counts(df, self.spec).withColumn("last_added", last_added)
        )

    def table(self) -> DataFrame:
        """Return the cumulative counts of ``Margins.table`` plus ``n_before``, the count before the latest load."""
        n_before = expr(
            f"n_rows - if(last_added.load = {self._n_loads}, last_added.n_rows, 0)"
        )
        return with_cumulative_counts(
            self.counts.read().withColumn("n_before", n_before).drop("last_added")
        )

    def margins(self) -> Margins:
        """Build a :class:`Margins` model from the current distributions."""
        return Margins.from_cumulated(self.table().drop("n_before"), self.spec)

    @property
    def _n_loads(self) -> int:
        return len(self.counts.log.labels())

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*VALUE_KEY).agg(
            F.sum("n_rows").alias("n_rows"), F.max("last_added").alias("last_added")
        )


class MetricHistory:
    """Incrementally updated metrics with one row per run, epoch and metric. Log entries may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.entries = MergedTable(spark, f"{path}/entries", self._winners)
        self.history = KeyedTable(spark, f"{path}/history", EPOCH)

    def merge(self, load_id: str | int, steps: DataFrame, checks: DataFrame) -> None:
        """Merge one load of step and check logs, and recompute the affected epochs.

        The entries are stored too, because a superseded entry cannot be backed out of the mean alone.
        """
        step_entries = steps.select(
            *EPOCH, "batch_no", "entry_id", col("w_est").alias("w_distance"), "d_loss"
        )
        # Checks have a null batch_no, so they are deduplicated separately from the steps of the same epoch.
        new_entries = step_entries.unionByName(
            checks.select(*EPOCH, "entry_id", "swd"), allowMissingColumns=True
        )
        affected_epochs, _ = run_concurrently(
            steps.sparkSession,
            lambda: stage(new_entries.select(*EPOCH).distinct()),
            lambda: self.entries.add(load_id, self._winners(new_entries)),
        )
        metrics = array(*map(self._summary, _METRICS)).alias("metrics")
        means = (
            self.entries.read(only=affected_epochs)
            .groupBy(*EPOCH)
            .agg(metrics)
            .select(*EPOCH, inline("metrics"))
        )
        self.history.replace(
            load_id, means.filter("n_values > 0"), affected_epochs.frame
        )

    def read(self) -> DataFrame:
        """Return ``run_id``, ``epoch``, ``metric``, the mean ``metric_value`` and ``n_values``."""
        return self.history.read()

    @staticmethod
    def _winners(entries: DataFrame) -> DataFrame:
        return get_latest_entries(entries, [*EPOCH, "batch_no"], _METRICS)

    @staticmethod
    def _summary(metric: str) -> Column:
        value = finite_or_null(col(metric))
        return struct(
            lit(metric).alias("metric"),
            avg(value).alias("metric_value"),
            count(value).alias("n_values"),
        )
