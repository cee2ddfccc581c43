"""Table-level evaluation: per-column comparison reports and a ranking of synthetic tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, lit

from tabweave.functions.columns import col, texts
from tabweave.metrics.dependence import moment_differences, compute_normal_scores
from tabweave.metrics.distances import column_distances, count_values_by_source
from tabweave.metrics.levels import align_levels, compare_levels
from tabweave.metrics.losses import PENALTY_WEIGHTS
from tabweave.metrics.sliced import Directions, sliced_distances
from tabweave.operators.cleaning import parse_complete_rows, count_dropped_rows
from tabweave.operators.ordering import number_rows
from tabweave.sources.commits import KeyedTable
from tabweave.spec import TableSpec
from tabweave.workspace import Staged, background, run_concurrently, stage


def compare_columns(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compare complete rows field by field, for each ``by`` group of ``synthetic``.

    Continuous fields get ``wasserstein`` and ``ks``, categorical fields get ``jsd``; inapplicable metrics are null.
    """
    counts = count_values_by_source(real, synthetic, spec.modelled, by)
    null_metric = lit(None).cast("double")

    def compare_continuous() -> DataFrame:
        return column_distances(counts, by).withColumn("jsd", null_metric)

    def compare_categorical() -> DataFrame:
        return compare_levels(counts, by).withColumns(
            {"wasserstein": null_metric, "ks": null_metric}
        )

    comparisons = (
        (compare_continuous, spec.continuous),
        (compare_categorical, spec.categorical),
    )
    metric_dfs = run_concurrently(
        real.sparkSession, *(compare for compare, fields in comparisons if fields)
    )
    columns = [
        *map(col, by),
        "field_name",
        "n_real",
        "n_synthetic",
        "wasserstein",
        "ks",
        "jsd",
    ]
    return reduce(DataFrame.unionByName, (df.select(*columns) for df in metric_dfs))


def compare_segments(
    real: DataFrame,
    synthetic: DataFrame,
    spec: TableSpec,
    segment: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare continuous fields per level of ``segment``. Distances are null if either table lacks the level."""
    real, synthetic = (
        df.withColumn(segment, spec[segment].model_value(df))
        for df in (real, synthetic)
    )
    distances_df, missing_levels_df = run_concurrently(
        real.sparkSession,
        lambda: column_distances(
            count_values_by_source(real, synthetic, spec.continuous, by, [segment]),
            by,
            [segment],
        ),
        lambda: align_levels(real, synthetic, spec.select(segment), by).filter(
            "n_synthetic = 0"
        ),
    )
    missing_segments_df = missing_levels_df.select(
        *map(col, by),
        F.col("level_text").alias(segment),
        explode(texts(spec.continuous.names)).alias("field_name"),
        "n_real",
        "n_synthetic",
    )
    return distances_df.unionByName(missing_segments_df, allowMissingColumns=True)


def rank_tables(
    real: DataFrame,
    synthetic: DataFrame,
    spec: TableSpec,
    by: str,
    directions: Directions,
) -> DataFrame:
    """Return each synthetic table's ``total`` score (lower is better) and its 1-based rank, ``place``.

    The total is a weighted sum of the sliced Wasserstein distance (``swd``), correlation difference (``corr_gap``)
    and KL divergence of category frequencies (``share_kl``), using the autoencoder's penalty weights.
    """

    def compute_category_kl() -> DataFrame:
        divergences_df = compare_levels(
            count_values_by_source(real, synthetic, spec.categorical, [by]), [by]
        )
        return stage(
            divergences_df.groupBy(by).agg(F.sum("smoothed_kl").alias("share_kl"))
        ).frame

    def compute_corr_gap(scores: Staged) -> DataFrame:
        differences_df = moment_differences(scores.frame, len(spec.continuous), [by])
        return stage(
            differences_df.select(by, F.col("pearson_gap").alias("corr_gap"))
        ).frame

    with background(real.sparkSession) as submit:
        kl_future = submit(compute_category_kl)
        scores = stage(compute_normal_scores(real.drop(by), synthetic, spec, [by]))
        corr_gap_future = submit(lambda: compute_corr_gap(scores))
        distances_df = sliced_distances(scores, "scores", directions, by)
        swd = stage(distances_df.groupBy(by).agg(avg("distance").alias("swd")))

    terms = {"swd": "sliced", "corr_gap": "corr_gap", "share_kl": "share_kl"}
    total = sum(F.col(name) * PENALTY_WEIGHTS[term] for name, term in terms.items())
    metrics_df = (
        corr_gap_future.result()
        .join(swd.frame, by, "left")
        .join(kl_future.result(), by, "left")
    )
    totals_df = metrics_df.withColumn("total", total)
    # Floating-point sums depend on the order of addition, so round to ensure that identical tables tie.
    ranked_df = number_rows(
        totals_df.withColumn("_rounded", F.round("total", 11)),
        [],
        ["_rounded", by],
        "place",
    )
    return ranked_df.select(
        by, *terms, "total", (F.col("place") + 1).cast("int").alias("place")
    )


class StoredReport:
    """Persists :func:`compare_columns` results in a directory. Re-evaluating a table overwrites only its rows."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, by: str
    ) -> None:
        self.spec, self.by = spec, by
        self.columns = KeyedTable(spark, f"{path}/columns", [by])
        self.row_counts = KeyedTable(spark, f"{path}/row_counts", [by])

    def judge(self, real: DataFrame, synthetic: DataFrame) -> None:
        """Validate both tables against the spec, count and drop incomplete rows, and store the comparison."""
        complete_dfs = parse_complete_rows(real, self.spec), parse_complete_rows(
            synthetic, self.spec
        )
        commit_id = uuid.uuid4().hex

        def store_counts() -> DataFrame:
            counts_df = stage(count_dropped_rows(synthetic, self.spec, [self.by])).frame
            self.row_counts.replace(commit_id, counts_df)
            return counts_df

        report_df, counts_df = run_concurrently(
            real.sparkSession,
            lambda: compare_columns(*complete_dfs, self.spec, [self.by]),
            store_counts,
        )
        # A table with no complete rows produces no report, and its previous report is deleted.
        self.columns.replace(commit_id, report_df, touched=counts_df)
