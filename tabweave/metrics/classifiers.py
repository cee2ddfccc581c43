"""Evaluate the detectability and machine learning utility of synthetic data using logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement, islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    count,
    count_if,
    exp,
    expr,
    inline,
    least,
    lit,
    struct,
    transform,
    unwrap_udt,
    when,
)

from tabweave.functions.columns import col, double_array_literal
from tabweave.functions.vectors import vector_sum
from tabweave.metrics.distances import union_real_and_synthetic
from tabweave.metrics.logistic import fit_logistic_models
from tabweave.operators.margins import Margins
from tabweave.operators.ordering import scan_ordered
from tabweave.operators.sampling import with_group_holdouts
from tabweave.spec import TableSpec
from tabweave.workspace import run_concurrently, make_staging_path, stage

HOLDOUT_FRACTION = 0.2
MIN_EVALUATION_ROWS = 100
_CLASSIFIERS_PER_BATCH = 32


def fit_log_odds(df: DataFrame, label: Column) -> Column:
    """Train a classifier with MLlib until it converges, and return its log-odds as an expression over ``features``."""
    train_df = df.select("features", label.cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=2**31 - 1).fit(train_df)
    return _log_odds(model.intercept, model.coefficients.toArray())


def _log_odds(intercept: float, coefficients: Sequence[float]) -> Column:
    weights = double_array_literal(coefficients)
    vector = unwrap_udt("features")
    # Dense vectors have no indices, so fall back to the element position.
    terms = transform(
        vector["values"], lambda x, i: x * weights[coalesce(vector["indices"][i], i)]
    )
    return vector_sum(terms) + float(intercept)


def area_under_curve(
    df: DataFrame, score: Column, label: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC as ``auc``, counting ties as half. It is null if only one class is present."""
    counts = df.groupBy(*map(col, by), score.alias("score")).agg(
        count_if(label).alias("positive"), count_if(~label).alias("negative")
    )
    ranked = scan_ordered(counts, by, ["score"], {"negative": F.col("negative")})
    u_statistic = "sum(positive * (negative_before + negative / 2))"
    n_pairs = "double(sum(positive)) * sum(negative)"
    return ranked.groupBy(*map(col, by)).agg(
        expr(f"try_divide({u_statistic}, {n_pairs}) AS auc")
    )


def encode_tables(
    real: DataFrame,
    synthetic: DataFrame,
    spec: TableSpec,
    keep: Sequence[str],
    products: bool = False,
) -> DataFrame:
    """Encode both tables as ``keep``, ``is_real`` and ``features``, using the real table's scales and categories.

    Features are the normal scores and one-hot encoded categories. ``products`` adds squared and interaction
    terms of the scores, which are needed to detect dependence. Vectors are sparse to support any cardinality.
    """
    combined = stage(
        union_real_and_synthetic(real, synthetic, spec.modelled, keep)
    ).frame
    margins = Margins.fit(combined, spec.modelled, weight=F.col("is_real").cast("int"))
    scores = [col(name) for name in spec.continuous.names]
    numeric_features = scores + [
        left * right
        for left, right in combinations_with_replacement(scores if products else [], 2)
    ]
    features = [
        feature.alias(f"_part{i}") for i, feature in enumerate(numeric_features)
    ]
    for name in spec.categorical.names:
        # Categories missing from the real table share one extra code, which the encoder drops.
        unseen_code = margins.n_levels(name)
        metadata = {"ml_attr": {"type": "nominal", "num_vals": max(unseen_code, 1) + 1}}
        code = coalesce(col(name), lit(unseen_code)).cast("double")
        features.append(code.alias(f"_code{len(features)}", metadata=metadata))
    df = margins.codes(margins.transform(combined, seen=True)).select(
        *map(col, keep), "is_real", *features
    )
    feature_cols = [f"_part{i}" for i in range(len(features))]
    if code_cols := [f"_code{i}" for i in range(len(numeric_features), len(features))]:
        df = (
            OneHotEncoder(
                inputCols=code_cols, outputCols=feature_cols[len(numeric_features) :]
            )
            .fit(df)
            .transform(df)
        )
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        df
    )
    return assembled.select(*map(col, keep), "is_real", "features")


def detectability(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, key: str, by: str, seed: int
) -> DataFrame:
    """Return ``n_real``, ``n_synthetic`` and the real-versus-synthetic ``auc`` for each synthetic table.

    Each table gets its own classifier, evaluated on a random 20% holdout of each class. An ``auc`` of
    0.5 means indistinguishable, and it is null if either class has fewer than ``MIN_EVALUATION_ROWS`` rows.
    ``key`` identifies rows within a table. Classifiers are batched to share each pass over the real rows.
    """
    spark = real.sparkSession
    is_real = F.col("is_real")
    held_out = F.col("held_out")
    encoded = encode_tables(real.drop(by), synthetic, spec, [key, by], products=True)
    df = stage(
        with_group_holdouts(encoded, ["is_real", by], [key], HOLDOUT_FRACTION, seed)
    ).frame
    counts = stage(df.groupBy(is_real, col(by)).agg(count("*").alias("n_rows"))).frame
    n_real = sum(row.n_rows for row in counts.filter(is_real).collect())

    def fit_and_score(table_ids: Sequence[object]) -> Iterator[Column]:
        id_array = array(
            *(lit(table_id).cast(counts.schema[by].dataType) for table_id in table_ids)
        )
        model_idx = array_position(transform(id_array, col(by).eqNullSafe), True) - 1
        train_df = df.filter(~held_out & (is_real | (model_idx >= 0)))
        for i, weights in enumerate(
            fit_logistic_models(
                train_df, is_real, when(~is_real, model_idx), len(table_ids)
            )
        ):
            log_odds = when(
                is_real | col(by).eqNullSafe(id_array[i]),
                _log_odds(weights[0], weights[1:]),
            )
            yield struct(id_array[i].alias(by), log_odds.alias("log_odds"))

    # Write results in batches so that the query plan does not grow with the number of tables.
    has_min_rows = least("n_rows", lit(n_real)) >= MIN_EVALUATION_ROWS
    auc_path = make_staging_path(spark, "areas")
    counts.filter(~is_real & ~has_min_rows).select(
        col(by), lit(None).cast("double").alias("auc")
    ).write.parquet(auc_path)
    eligible_ids = (
        row[by] for row in counts.filter(~is_real & has_min_rows).toLocalIterator()
    )
    while table_ids := list(islice(eligible_ids, _CLASSIFIERS_PER_BATCH)):
        scored = df.filter(held_out).select(
            is_real, inline(array(*fit_and_score(table_ids)))
        )
        predictions = scored.filter("log_odds IS NOT NULL")
        area_under_curve(predictions, F.col("log_odds"), is_real, [by]).write.mode(
            "append"
        ).parquet(auc_path)
    table_counts = counts.filter(~is_real).select(
        col(by), expr(f"{n_real}L AS n_real"), expr("n_rows AS n_synthetic")
    )
    return table_counts.join(spark.read.parquet(auc_path), by, "left")


def utility_predictions(
    train: DataFrame,
    synthetic: DataFrame,
    test: DataFrame,
    spec: TableSpec,
    label: str,
    key: str,
) -> DataFrame:
    """Return ``key``, the boolean ``label`` and two predicted probabilities for each ``test`` row.

    ``p_real`` comes from a classifier trained on ``train`` and ``p_synthetic`` from one trained on ``synthetic``.
    Both use all other modelled fields as predictors. Test rows affect neither training nor feature scaling.
    """
    predictors = TableSpec(field for field in spec.modelled if field.name != label)
    synthetic_and_test = predictors.model_values(synthetic, [label]).unionByName(
        predictors.model_values(test, [label, key]), allowMissingColumns=True
    )
    df = stage(
        encode_tables(train.drop(key), synthetic_and_test, predictors, [key, label])
    ).frame
    is_test = col(key).isNotNull()

    def fit_probability(train_filter: Column) -> Column:
        return 1 / (1 + exp(-fit_log_odds(df.filter(train_filter), col(label))))

    p_real, p_synthetic = run_concurrently(
        df.sparkSession,
        partial(fit_probability, F.col("is_real")),
        partial(fit_probability, ~F.col("is_real") & ~is_test),
    )
    return df.filter(is_test).select(
        col(key), col(label), p_real.alias("p_real"), p_synthetic.alias("p_synthetic")
    )
