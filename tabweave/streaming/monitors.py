"""Streaming monitors that maintain small report tables and correct them for late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from tabweave.functions.columns import col, double_array_literal
from tabweave.functions.numeric import jensen_shannon_term
from tabweave.functions.vectors import vector_sum
from tabweave.metrics.levels import level_counts, level_divergences
from tabweave.operators.cleaning import parse_complete_rows
from tabweave.operators.margins import Margins, unpivot_fields
from tabweave.operators.training_logs import (
    EPOCH,
    get_latest_entries,
    get_saved_checkpoints,
)
from tabweave.sources.commits import KeyedTable, MergedTable
from tabweave.spec import TableSpec
from tabweave.streaming.runner import start_stream, deduplicate_stream
from tabweave.workspace import run_concurrently, stage


class DailyDrift:
    """Reports ``n_rows``, the ``mean`` of ``measure`` and the ``jsd`` of ``level`` from a baseline, per ``day``."""

    def __init__(
        self,
        folder: str,
        spec: TableSpec,
        key: str,
        time: str,
        level: str,
        measure: str,
        baseline: DataFrame,
    ) -> None:
        self.folder = folder
        self.spec = spec
        self.key = key
        self.fields = spec.select(time, level, measure)
        self.baseline = stage(level_counts(baseline, spec.select(level)))
        self.counts = MergedTable(
            baseline.sparkSession,
            f"{folder}/counts",
            partial(_merge_totals, ["day", "level_text"]),
        )
        self.report = KeyedTable(baseline.sparkSession, f"{folder}/drift", ["day"])

    def start(self, rows: DataFrame) -> StreamingQuery:
        """Start or resume the query on the streaming DataFrame ``rows``.

        No watermark is set, because a single far-future placeholder date would advance it past all valid dates.
        """
        values_df = self.fields.model_values(
            parse_complete_rows(rows, self.spec), [self.key]
        )
        return start_stream(
            deduplicate_stream(values_df, self.key), self._update, self.folder
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        time, level, measure = self.fields.names
        day = date_from_unix_date(floor(col(time) / 86400).cast("int")).alias("day")
        updates_df = batch_df.select(
            day,
            col(level).alias("level_text"),
            lit(1).alias("n_rows"),
            col(measure).alias("total"),
        )
        affected_days, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: stage(updates_df.select("day").distinct()),
            lambda: self.counts.add(batch_id, self.counts.merge(updates_df)),
        )
        counts = stage(
            self.counts.read(only=affected_days).withColumn("field_name", lit(level))
        )
        daily_df = _merge_totals(["day"], counts.frame).join(
            level_divergences(self.baseline, counts, ["day"]), "day"
        )
        self.report.replace(
            batch_id,
            daily_df.select("day", "n_rows", expr("total / n_rows AS mean"), "jsd"),
        )


def _merge_totals(by: Sequence[str], rows: DataFrame) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total")
    )


class BinnedFidelity:
    """Reports ``n_synthetic`` and ``jsd`` per synthetic table and continuous field, using real-data quantile bins.

    The streaming state holds ``n_bins`` counts per table and field.
    """

    def __init__(
        self,
        folder: str,
        real: DataFrame,
        spec: TableSpec,
        by: Sequence[str],
        n_bins: int = 10,
    ) -> None:
        self.folder = folder
        self.spec = spec
        self.by = list(by)
        self.n_bins = n_bins
        self.report = KeyedTable(
            real.sparkSession, f"{folder}/report", [*by, "field_name"]
        )
        margins_df = Margins.fit(
            parse_complete_rows(real, spec), spec.continuous
        ).table.frame
        is_bin_edge = (
            f"k * (n_total - 1) div {n_bins} - n_below BETWEEN 0 AND n_rows - 1"
        )
        edges_df = margins_df.withColumn(
            "k", explode(sequence(lit(1), lit(n_bins - 1)))
        ).filter(is_bin_edge)
        edge_stats_df = edges_df.selectExpr(
            "k", "field_name", "field_value", "n_below + n_rows AS n_upto", "n_total"
        )
        self.edges = sorted(edge_stats_df.collect())

    def start(self, rows: DataFrame) -> StreamingQuery:
        """Start or resume the query on the stream of synthetic ``rows``."""
        edges, real_proportions = self._by_field()
        values_df = unpivot_fields(
            parse_complete_rows(rows, self.spec), self.spec.continuous, self.by
        )
        binned_df = values_df.withColumn(
            "bin", array_size(F.filter(edges, lambda edge: edge < F.col("field_value")))
        )
        counts_df = binned_df.groupBy(*map(col, self.by), "field_name").agg(
            count("*").alias("n_synthetic"),
            F.array(*(count_if(F.col("bin") == i) for i in range(self.n_bins))).alias(
                "counts"
            ),
        )
        jsd_terms = zip_with(
            real_proportions,
            "counts",
            lambda p, n: jensen_shannon_term(p, n / F.col("n_synthetic")),
        )
        report_df = counts_df.withColumn("jsd", vector_sum(jsd_terms)).drop("counts")
        return start_stream(
            report_df,
            lambda df, batch_id: self.report.replace(batch_id, df),
            self.folder,
            "update",
        )

    def _by_field(self) -> tuple[Column, Column]:
        """Build columns that look up the bin edges and real-data bin proportions by ``field_name``."""
        edges, proportions = {}, {}
        for name in {row.field_name for row in self.edges}:
            field_edges = [row for row in self.edges if row.field_name == name]
            cum_counts = [
                0,
                *(row.n_upto for row in field_edges),
                field_edges[0].n_total,
            ]
            edges[name] = double_array_literal(row.field_value for row in field_edges)
            proportions[name] = double_array_literal(
                (high - low) / cum_counts[-1]
                for low, high in zip(cum_counts, cum_counts[1:])
            )

        def lookup_by_field(arrays_by_field: dict[str, Column]) -> Column:
            cases = (
                when(F.col("field_name") == name, array)
                for name, array in sorted(arrays_by_field.items())
            )
            return reduce(coalesce, cases, lit(None).cast("array<double>"))

        return lookup_by_field(edges), lookup_by_field(proportions)


class CheckpointTracker:
    """Maintains a ``report`` of saved checkpoints, derived from all validation entries received so far.

    A late or updated entry can change every later checkpoint decision in its run, so each run
    affected by a micro-batch is recomputed from its stored entries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.entries = MergedTable(
            spark,
            f"{folder}/entries",
            lambda log_df: get_latest_entries(log_df, EPOCH, ["swd"]),
        )
        self.report = KeyedTable(spark, f"{folder}/saved", ["run_id"])

    def start(self, validation_df: DataFrame) -> StreamingQuery:
        """Start or resume the query on the streaming validation log."""
        return start_stream(
            validation_df.select(*EPOCH, "entry_id", "swd"), self._update, self.folder
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_runs, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: stage(batch_df.select("run_id").distinct()),
            lambda: self.entries.add(batch_id, batch_df),
        )
        self.report.replace(
            batch_id,
            get_saved_checkpoints(self.entries.read(only=affected_runs)),
            affected_runs.frame,
        )
