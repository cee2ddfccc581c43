"""Jobs that fit the distributions of continuous fields and map values to normal scores."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get

from tabweave.functions.columns import texts
from tabweave.functions.vectors import assemble_vector
from tabweave.operators.estimators import NormalScorer
from tabweave.operators.incremental import StoredMargins
from tabweave.operators.margins import MEAN_RANK, Margins, rank_position
from tabweave.operators.moments import (
    consecutive_deltas,
    correlation,
    explode_matrix,
    compute_moments,
)
from tabweave.operators.ranking import normal_scores, normal_scores_by
from tabweave.operators.sketches import QuantileGrid
from tabweave.plans.catalog import (
    LOANS,
    PAYMENTS,
    load_complete_candidates,
    load_complete_loans,
    load_complete_payments,
    load_distinct_payments,
    received_before,
    alias_with_suffix,
    table,
)
from tabweave.sources.tables import write_table
from tabweave.sources.versions import versioned
from tabweave.workspace import Staged, make_staging_path, stage

_MEASURES = PAYMENTS.continuous


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tail quantiles for each continuous payment field and the effect of clipping to them."""
    clipped_df = Margins.fit(
        load_complete_payments(spark, data_dir), _MEASURES
    ).clipped()
    return clipped_df.groupBy("field_name").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("max(lower_bound) AS lower_bound"),
        expr("max(upper_bound) AS upper_bound"),
        expr("sum(if(field_value < lower_bound, n_rows, 0)) AS n_below"),
        expr("sum(if(field_value > upper_bound, n_rows, 0)) AS n_above"),
        expr("sum(field_value * n_rows) / sum(n_rows) AS raw_mean"),
        expr("sum(clipped_value * n_rows) / sum(n_rows) AS clipped_mean"),
    )


@versioned
def empirical_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tail-clipped values of each continuous payment field, indexed by sort position."""
    return write_table(
        Margins.fit(load_complete_payments(spark, data_dir), _MEASURES).sorted_values(),
        f"{out_dir}/values",
    )


def rank_gauss_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each continuous payment field to normal scores using exact global ranks."""
    payments_df = _stage_payment_values(spark, data_dir, "payment_id").frame
    ranked_df = Margins.fit(payments_df, _MEASURES).replace(
        payments_df, _MEASURES, expr(f"({MEAN_RANK} AS rank, score)")
    )
    score_cols = [col(name)["score"].alias(f"{name}_score") for name in _MEASURES.names]
    return ranked_df.select(
        "payment_id", col("amount.rank").alias("amount_rank"), *score_cols
    )


def rank_gauss_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal scores for payments within each merchant, regardless of group size."""
    scored_df = normal_scores_by(
        _stage_payment_values(spark, data_dir, "payment_id", "merchant_id"),
        _MEASURES,
        ["merchant_id"],
    )
    return scored_df.select(
        "payment_id",
        "merchant_id",
        "n_rows",
        *alias_with_suffix(_MEASURES.names, "score"),
    )


def score_against_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map candidates to normal scores using the real loans' marginals, so that the two are comparable."""
    marginals = Margins.fit(load_complete_loans(spark, data_dir), LOANS.continuous)
    scored_df = marginals.transform(load_complete_candidates(spark, data_dir))
    return scored_df.select(
        "candidate_id", "maker", *alias_with_suffix(LOANS.continuous.names, "score")
    )


def gauss_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip loans through the normal-score transform to show the effect of clipping and the stepwise inverse.

    The inverse is computed from the rank, because a rounded score can map to an index that is one too low.
    """
    field_names = LOANS.continuous.names
    loans_df = load_complete_loans(spark, data_dir).select("loan_id", *field_names)
    marginals = Margins.fit(loans_df, LOANS.continuous)
    return marginals.values_at(
        marginals.ranks(loans_df, seen=True),
        {name: rank_position(col(name)) for name in field_names},
    )


@versioned
def saved_transformer_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a fitted pipeline, reload it without the training data, then score and inverse-transform all candidates."""
    field_names = LOANS.continuous.names
    score_copier = SQLTransformer(
        statement=f"SELECT *, {', '.join(f'{n} AS {n}_score' for n in field_names)} FROM __THIS__"
    )
    pipeline = Pipeline(stages=[NormalScorer(LOANS), score_copier])
    pipeline.fit(table(spark, data_dir, "loans")).save(f"{out_dir}/chain")

    loaded_model = PipelineModel.load(f"{out_dir}/chain")
    scored_df = loaded_model.transform(
        table(spark, data_dir, "loan_candidates").select("candidate_id", *field_names)
    )
    return (
        loaded_model.stages[0]
        .inverse(scored_df)
        .select(
            "candidate_id", *(f"{name}_score" for name in field_names), *field_names
        )
    )


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the payments' normal scores, which a synthesizer must preserve."""
    scores_df = normal_scores(_stage_payment_values(spark, data_dir).frame, _MEASURES)
    correlations_df = explode_matrix(
        compute_moments(scores_df, assemble_vector(_MEASURES.names), len(_MEASURES)),
        correlation(),
        "correlation",
    )
    field_names = texts(_MEASURES.names)
    return correlations_df.select(
        get(field_names, "i").alias("field_a"),
        get(field_names, "j").alias("field_b"),
        "correlation",
    )


def row_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score differences between consecutive payments, used as the target of a delta loss."""
    scores_df = normal_scores(
        _stage_payment_values(spark, data_dir, "payment_id").frame, _MEASURES
    )
    deltas_df = consecutive_deltas(scores_df, "payment_id", _MEASURES.names)
    return deltas_df.select(
        "payment_id",
        col("previous_key").alias("previous_id"),
        *alias_with_suffix(_MEASURES.names, "delta"),
    )


def refresh_fitted_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: str = "2024-10-01",
) -> DataFrame:
    """Write value counts for the first payment load, then merge in the second without rereading the first."""
    out_dir = out_dir or make_staging_path(spark, "refresh_fitted_counts")
    fields = PAYMENTS.with_roles("num")
    payments_df = load_distinct_payments(
        spark, data_dir, fields.names, keep=["received_at"]
    )
    stored_marginals = StoredMargins(spark, f"{out_dir}/counts", fields)
    stored_marginals.merge(
        "first", payments_df.filter(received_before(second_load_from))
    )
    stored_marginals.merge(
        "second", payments_df.filter(~received_before(second_load_from))
    )
    return stored_marginals.table().select(
        "field_name",
        "field_value",
        "n_before",
        col("n_rows").alias("n_after"),
        "n_below",
    )


@versioned
def approx_quantile_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write 1,001 quantiles of each continuous payment field as a compact approximation of its distribution."""
    return write_table(
        QuantileGrid.fit(load_complete_payments(spark, data_dir), PAYMENTS).table(
            spark
        ),
        f"{out_dir}/grid",
    )


def approx_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map payments to normal scores with a quantile grid, accepting a small rank error to avoid a sort and a join."""
    payments_df = stage(load_distinct_payments(spark, data_dir, _MEASURES.names)).frame
    scores_df = QuantileGrid.fit(payments_df, _MEASURES).transform(payments_df)
    return scores_df.select("payment_id", *alias_with_suffix(_MEASURES.names, "score"))


def _stage_payment_values(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> Staged:
    """Stage the continuous values of complete payments so that fitting and scoring share one scan of the wide table."""
    return stage(
        _MEASURES.model_values(
            load_complete_payments(spark, data_dir), passthrough_cols
        )
    )
