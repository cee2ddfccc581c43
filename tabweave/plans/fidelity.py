"""Jobs that evaluate the synthetic loans from each generator (the ``maker`` column) against the real loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tabweave.metrics.classifiers import (
    area_under_curve,
    detectability,
    utility_predictions,
)
from tabweave.metrics.dependence import moment_differences, compute_normal_scores
from tabweave.metrics.distances import count_values_by_source, sketched_column_distances
from tabweave.metrics.levels import (
    align_levels,
    association_differences,
    compare_levels,
)
from tabweave.metrics.novelty import novelty
from tabweave.metrics.report import StoredReport, compare_segments, rank_tables
from tabweave.metrics.sliced import (
    random_directions,
    sliced_distances,
    stored_directions,
)
from tabweave.operators.sampling import is_held_out
from tabweave.plans.catalog import (
    LATENT_SEED,
    LOANS,
    SEED,
    WIDTHS,
    load_complete_candidates,
    load_complete_loans,
    load_valid_vector_rows,
    table,
)
from tabweave.sources.files import write_json
from tabweave.sources.tables import write_table
from tabweave.sources.versions import versioned
from tabweave.synthesizers import CopulaSynthesizer
from tabweave.workspace import make_staging_path, stage

_MAKER = ["maker"]


def fidelity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each generator's table with the real loans, column by column, and persist the report."""
    report = StoredReport(
        spark,
        out_dir or make_staging_path(spark, "fidelity_report"),
        LOANS.modelled,
        "maker",
    )
    report.judge(
        table(spark, data_dir, "loans"), table(spark, data_dir, "loan_candidates")
    )
    return report.columns.read()


def approx_column_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each generator's column distances with a small bounded error, cheaply enough to run on every load."""
    return sketched_column_distances(
        *_load_real_and_synthetic(spark, data_dir), LOANS, _MAKER
    ).drop("n_real")


def segment_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distributions within each product to find tables that match the real data only in aggregate."""
    return compare_segments(
        *_load_real_and_synthetic(spark, data_dir), LOANS, "product", _MAKER
    )


def aligned_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each generator's category counts with the real categories, including those it never produces."""
    return align_levels(*_load_real_and_synthetic(spark, data_dir), LOANS, _MAKER)


def category_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KL divergence between real and synthetic category frequencies for each generator."""
    divergences_df = compare_levels(
        count_values_by_source(
            *_load_real_and_synthetic(spark, data_dir), LOANS.categorical, _MAKER
        ),
        _MAKER,
    )
    return divergences_df.select(
        "maker", "field_name", "n_levels", "n_absent", "kl", "smoothed_kl"
    )


def cramers_v_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical associations (Cramer's V) between the real table and each generator's table."""
    return association_differences(
        *_load_real_and_synthetic(spark, data_dir), LOANS, _MAKER
    )


def covariance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each generator's numeric means and covariances with the real ones, using normal scores."""
    numeric_fields = LOANS.with_roles("num")
    differences_df = moment_differences(
        compute_normal_scores(
            *_load_real_and_synthetic(spark, data_dir), numeric_fields, _MAKER
        ),
        len(numeric_fields),
        _MAKER,
    )
    return differences_df.select("maker", "n_synthetic", "mean_gap", "covariance_gap")


def correlation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each generator's continuous-field correlations with the real ones, using normal scores."""
    differences_df = moment_differences(
        compute_normal_scores(
            *_load_real_and_synthetic(spark, data_dir), LOANS, _MAKER
        ),
        len(LOANS.continuous),
        _MAKER,
    )
    return differences_df.select("maker", "n_synthetic", "correlation_gap", "max_gap")


def sliced_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Wasserstein distances between real and synthetic features per stored direction, and their mean."""
    directions = stored_directions(
        table(spark, data_dir, "probe_directions"), WIDTHS["features"]
    )
    features_df = load_valid_vector_rows(
        spark, data_dir, "critic_rows", "features"
    ).select("is_real", "features")
    distances_df = stage(sliced_distances(features_df, "features", directions)).frame
    return distances_df.withColumn("swd", distances_df.agg(avg("distance")).scalar())


def sliced_wasserstein_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each generator's sliced Wasserstein distance to the real loans using 128 random projections."""
    staged_scores = stage(
        compute_normal_scores(*_load_real_and_synthetic(spark, data_dir), LOANS, _MAKER)
    )
    distances_df = sliced_distances(
        staged_scores,
        "scores",
        random_directions(len(LOANS.continuous), seed=LATENT_SEED),
        "maker",
    )
    row_counts_df = (
        staged_scores.frame.filter("NOT is_real")
        .groupBy("maker")
        .agg(count("*").alias("n_synthetic"))
    )
    return row_counts_df.join(
        distances_df.groupBy("maker").agg(avg("distance").alias("swd")), "maker", "left"
    )


def rank_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank generators by a weighted score combining joint distance, dependence and category frequencies."""
    width = len(LOANS.continuous)
    truncated_directions_df = table(spark, data_dir, "probe_directions").withColumn(
        "weights", F.slice("weights", 1, width)
    )
    return rank_tables(
        *_load_real_and_synthetic(spark, data_dir),
        LOANS,
        "maker",
        stored_directions(truncated_directions_df, width),
    )


def copied_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each generator's duplicate rows and copies of real loans, which distance metrics do not detect."""
    return novelty(*_load_real_and_synthetic(spark, data_dir), LOANS, _MAKER)


def discriminator_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a logistic classifier distinguishes each generator's rows from real rows."""
    loans_df, candidates_df = _load_real_and_synthetic(spark, data_dir)
    synthetic_df = candidates_df.withColumnRenamed("candidate_id", "loan_id")
    return detectability(loans_df, synthetic_df, LOANS, "loan_id", "maker", SEED)


@versioned
def synthetic_utility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train separate models on real and synthetic rows, predict defaults on held-out loans and report both AUCs."""
    staged_loans = stage(
        load_complete_loans(spark, data_dir).select("loan_id", *LOANS.modelled.names)
    )
    is_test = is_held_out(staged_loans, ["loan_id"], 0.2, SEED)
    train_df = staged_loans.frame.filter(~is_test)
    test_df = staged_loans.frame.filter(is_test)
    model = CopulaSynthesizer.fit(train_df, LOANS.modelled)
    synthetic_df = model.generate(model.n_fitted, seed=SEED)
    predictions_df = utility_predictions(
        train_df, synthetic_df, test_df, LOANS, "defaulted", "loan_id"
    )
    saved_predictions_df = write_table(predictions_df, f"{out_dir}/predictions")
    probabilities_df = saved_predictions_df.unpivot(
        "defaulted", ["p_real", "p_synthetic"], "source", "chance"
    )
    auc_df = area_under_curve(
        probabilities_df, col("chance"), col("defaulted"), ["source"]
    )
    write_json(spark, f"{out_dir}/auc.json", dict(auc_df.collect()))
    return saved_predictions_df


def _load_real_and_synthetic(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_complete_loans(spark, data_dir), load_complete_candidates(
        spark, data_dir
    )
