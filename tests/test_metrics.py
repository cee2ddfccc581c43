"""Check metrics against brute-force references on small samples with ties, gaps and unequal sizes."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, expr, lit, nullif

from tabweave import Field, FieldType, TableSpec
from tabweave.metrics import logistic
from tabweave.metrics.classifiers import area_under_curve, detectability
from tabweave.metrics.closeness import find_closest_real_records
from tabweave.metrics.dependence import moment_differences, compute_normal_scores
from tabweave.metrics.report import StoredReport, compare_columns
from tabweave.metrics.sliced import random_directions, sliced_distances
from tabweave.operators.moments import correlation, compute_moments
from tests.support import assert_same_rows, distances, scores_by

SPEC = TableSpec(
    [
        Field("x", FieldType.DECIMAL),
        Field("y", FieldType.DECIMAL),
        Field("kind", FieldType.CATEGORICAL),
    ]
)


def generate_samples(n_rows):
    rng = np.random.default_rng(0)
    real = (rng.standard_normal((n_rows, 2)) @ [[1, 0.8], [0, 0.6]]).round(1)
    return real, {
        "same": real,
        "shifted": real[: n_rows // 2] + 3,
        "independent": np.column_stack([real[:, 0], rng.permutation(real[:, 1])]),
        "collapsed": np.repeat(real[:1], n_rows, axis=0),
        "sparse": np.array([[-9.0, 0.05], [0.33, 9.0], [9.0, 9.0]]),
    }


def create_samples_df(spark, samples):
    records = [
        (name, x, y, str(x > 0))
        for name, points in samples.items()
        for x, y in points.tolist()
    ]
    records_with_id = [(i, *record) for i, record in enumerate(records)]
    return spark.createDataFrame(
        records_with_id, "id long, maker string, x double, y double, kind string"
    )


def test_column_distances(spark, either_plan):
    real, synthetic = generate_samples(200)
    report = compare_columns(
        create_samples_df(spark, {"": real}),
        create_samples_df(spark, synthetic),
        SPEC,
        ["maker"],
    ).collect()
    expected = [
        (name, "xy"[i], *distances(real[:, i], sample[:, i]))
        for name, sample in synthetic.items()
        for i in (0, 1)
    ]
    assert_same_rows(
        [(r.maker, r.field_name, r.wasserstein, r.ks) for r in report if r.jsd is None],
        expected,
    )
    assert not any(
        row.wasserstein or row.ks or row.jsd for row in report if row.maker == "same"
    )


@pytest.mark.parametrize(
    ("offset", "outliers"), [(1e12, []), (0, [-1e18]), (1e9, [-1e18, 1e17])]
)
def test_distances_are_accurate_with_large_offsets_and_outliers(
    spark, offset, outliers
):
    rng = np.random.default_rng(1)
    outlier_rows = np.repeat(outliers, 2).reshape(-1, 2)
    real, similar = (
        np.vstack([offset + rng.standard_normal((n_rows, 2)), outlier_rows])
        for n_rows in (500, 500)
    )
    synthetic = {
        "near": similar,
        "tame": similar[:300],
        "wild": np.vstack([similar[:9], [[-3e18, 3e18]]]),
    }
    report = compare_columns(
        create_samples_df(spark, {"": real}),
        create_samples_df(spark, synthetic),
        SPEC.continuous,
        ["maker"],
    ).collect()
    expected = [
        (name, "xy"[i], distances(real[:, i], sample[:, i])[0])
        for name, sample in synthetic.items()
        for i in (0, 1)
    ]
    assert_same_rows(
        [(row.maker, row.field_name, row.wasserstein) for row in report], expected
    )


def test_closest_real_records_match_brute_force_search(spark, either_plan):
    real, synthetic = generate_samples(200)
    real_df = create_samples_df(spark, {"": real})
    synthetic_df = create_samples_df(spark, synthetic).withColumnRenamed("id", "row")
    synthetic_df = synthetic_df.withColumn(
        "kind", expr("if(row % 7 = 0, 'unseen', kind)")
    )
    synthetic_pdf = synthetic_df.toPandas()
    real_pdf = real_df.toPandas()
    sq_distances = 2.0 * (
        synthetic_pdf.kind.to_numpy()[:, None] != real_pdf.kind.to_numpy()
    )
    for name in "xy":
        sq_distances += (
            scores_by(real_pdf[name], synthetic_pdf[name])[:, None]
            - scores_by(real_pdf[name], real_pdf[name])
        ) ** 2
    sorted_distances = np.sqrt(np.sort(sq_distances)).tolist()
    expected = [
        (row, int(sq.argmin()), *dists[:2])
        for row, sq, dists in zip(
            synthetic_pdf.row.tolist(), sq_distances, sorted_distances
        )
    ]
    assert_same_rows(
        find_closest_real_records(real_df, synthetic_df, SPEC, "id", ["row"]).collect(),
        expected,
    )


def test_closest_real_records_with_one_or_no_real_rows(spark):
    df = create_samples_df(spark, {"": generate_samples(3)[0]}).withColumn(
        "row", col("id")
    )
    actual = find_closest_real_records(
        df.where("id = 1"), df, SPEC, "id", ["row"]
    ).collect()
    assert {(row.id, row.second_distance) for row in actual} == {(1, None)} and len(
        actual
    ) == 3
    assert (
        find_closest_real_records(df.where("id < 0"), df, SPEC, "id", ["row"]).collect()
        == []
    )


@pytest.mark.parametrize("direct_ranges", [1024, 2])
def test_sliced_distances(spark, either_plan, monkeypatch, direct_ranges):
    monkeypatch.setattr("tabweave.metrics.sliced._DIRECTIONS_AT_ONCE", 3)
    monkeypatch.setattr("tabweave.metrics.sliced._DIRECT_RANGES", direct_ranges)
    (real, synthetic), directions = generate_samples(400), random_directions(2, count=5)
    points_df = create_samples_df(spark, {"real": real, **synthetic}).selectExpr(
        "maker", "maker = 'real' AS is_real", "array(x, y) AS v"
    )
    expected = [
        (name, direction_id, distances(real @ direction, sample @ direction)[0])
        for name, sample in synthetic.items()
        for direction_id, direction in directions.items()
    ]
    assert_same_rows(
        sliced_distances(points_df, "v", directions, "maker").collect(), expected
    )
    assert (
        sliced_distances(points_df.where("NOT is_real"), "v", directions).collect()
        == []
    )
    assert sliced_distances(points_df, "v", {}).collect() == []


@pytest.mark.parametrize("width", [1, 2, 5, 6])
def test_moments_are_accurate_with_large_offset(spark, width):
    vectors = 1e6 + np.random.default_rng(0).standard_normal((50, width)).cumsum(axis=1)
    df = spark.createDataFrame(
        [(vector,) for vector in vectors.tolist()], "v array<double>"
    )
    actual = (
        compute_moments(df, col("v"), width)
        .withColumn("pearson", correlation())
        .first()
    )
    np.testing.assert_allclose(actual.mean, vectors.mean(axis=0))
    np.testing.assert_allclose(actual.covariance, np.atleast_2d(np.cov(vectors.T)))
    np.testing.assert_allclose(actual.pearson, np.atleast_2d(np.corrcoef(vectors.T)))


def test_correlation_gap_appears_only_when_dependence_is_lost(spark):
    real, synthetic = generate_samples(200)
    scores_df = compute_normal_scores(
        create_samples_df(spark, {"": real}),
        create_samples_df(spark, synthetic),
        SPEC,
        ["maker"],
    )
    gaps = {
        row.maker: row for row in moment_differences(scores_df, 2, ["maker"]).collect()
    }
    assert (
        max(
            gaps["same"].mean_gap, gaps["same"].covariance_gap, gaps["same"].pearson_gap
        )
        < 1e-12
    )
    assert (
        gaps["independent"].mean_gap < 1e-12 and gaps["independent"].pearson_gap > 0.3
    )


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame(
        [(1.0, False), (2.0, False), (2.0, True), (3.0, True)],
        "s double, label boolean",
    )
    assert area_under_curve(df, col("s"), col("label")).first().auc == 0.875
    assert (
        area_under_curve(df.where("label"), col("s"), col("label")).first().auc is None
    )


@pytest.mark.parametrize(("width", "most_passes"), [(6, 10), (90, 30)])
def test_logistic_models_each_converge_with_shared_passes(
    spark, monkeypatch, width, most_passes
):
    rng = np.random.default_rng(0)
    model_ids = np.repeat([-1, 0, 1, 2], [900, 500, 300, 100])
    x = (rng.standard_normal((len(model_ids), width)) + 0.2 * model_ids[:, None]) * (
        rng.random((len(model_ids), width)) < 0.5
    )
    sparse = [Vectors.sparse(width, np.flatnonzero(row), row[row != 0]) for row in x]
    vectors = [
        Vectors.dense(x[i]) if i % 2 else vector for i, vector in enumerate(sparse)
    ]
    df = spark.createDataFrame(
        list(zip(model_ids.tolist(), vectors)), ["owner", "features"]
    )
    passes, original_measure = [], logistic._measure
    monkeypatch.setattr(
        logistic, "_measure", lambda *args: passes.append(1) or original_measure(*args)
    )
    models = logistic.fit_logistic_models(
        df, col("owner") < 0, nullif("owner", lit(-1)), 3
    )

    assert len(passes) <= most_passes
    for model_id, coefficients in enumerate(models):
        mask = np.isin(model_ids, [-1, model_id])
        design = np.column_stack([np.ones(mask.sum()), x[mask]])
        expected = np.zeros(width + 1)
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design @ expected))
            hessian = (design.T * probs * (1 - probs)) @ design + np.eye(width + 1)
            expected -= np.linalg.solve(
                hessian, design.T @ (probs - (model_ids[mask] < 0)) + expected
            )
        np.testing.assert_allclose(coefficients, expected, atol=0.01)


def test_training_passes_read_at_most_one_block_per_partition(spark, monkeypatch):
    df = spark.createDataFrame(
        [(i % 2 == 0, Vectors.dense([i % 3])) for i in range(600)], ["even", "features"]
    )
    counts, original_measure = [], logistic._measure
    monkeypatch.setattr(
        logistic,
        "_measure",
        lambda blocks, trials: counts.append(blocks.count())
        or original_measure(blocks, trials),
    )
    np.testing.assert_allclose(
        logistic.fit_logistic_models(df, col("even"), lit(0), 1), [[0, 0]], atol=1e-9
    )
    assert max(counts) <= df.rdd.getNumPartitions()


def test_classifier_detects_shifts_and_lost_dependence(spark):
    real, synthetic = generate_samples(4000)
    synthetic = {
        "other half": real[2000:],
        **{name: synthetic[name] for name in ("shifted", "independent", "sparse")},
    }
    result_df = detectability(
        create_samples_df(spark, {"": real[:2000]}),
        create_samples_df(spark, synthetic),
        SPEC,
        "id",
        "maker",
        seed=1,
    )
    auc = {row.maker: row.auc for row in result_df.collect()}
    assert (
        0.4 < auc["other half"] < 0.6
        and auc["independent"] > 0.7
        and auc["shifted"] > 0.9
        and auc["sparse"] is None
    )


def test_classifier_handles_high_cardinality_categoricals(spark):
    real_df = spark.range(63_000).selectExpr(
        "id", "'m' AS maker", "sin(id) AS x", "1D AS y", "id % 10500 AS kind"
    )
    [result] = detectability(
        real_df, real_df.where("kind % 2 = 0"), SPEC, "id", "maker", seed=1
    ).collect()
    assert result.n_synthetic == 31_500 and 0.7 < result.auc < 0.8


def test_reevaluating_a_synthesizer_replaces_only_its_rows(spark, tmp_path):
    real, synthetic = generate_samples(50)
    report = StoredReport(spark, str(tmp_path), SPEC.select("x"), "maker")
    report.judge(
        create_samples_df(spark, {"": real}),
        create_samples_df(spark, dict.fromkeys("abc", synthetic["shifted"])),
    )
    report.judge(
        create_samples_df(spark, {"": real}),
        create_samples_df(spark, {"b": real, "c": real * np.nan}),
    )
    assert {row.maker: row.ks > 0 for row in report.columns.read().collect()} == {
        "a": True,
        "b": False,
    }
    assert dict(report.row_counts.read().select("maker", "n_missing").collect()) == {
        "a": 0,
        "b": 0,
        "c": 50,
    }
