"""Tests for the synthesizer API: edge-case tables, temperatures, persistence, early stopping and resuming."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tabweave import Field, FieldType, TableSpec
from tabweave.plans.synthesis import ADVERSARIAL_RELEASE_CONFIG, LATENT_RELEASE_CONFIG
from tabweave.synthesizers import (
    AdversarialConfig,
    AdversarialSynthesizer,
    CopulaSynthesizer,
    IncompleteModelError,
    LatentConfig,
    LatentSynthesizer,
    Synthesizer,
    training,
)
from tabweave.synthesizers.latent import LatentTraining
from tabweave.synthesizers.refinement import Refinement
from tabweave.synthesizers.serving import (
    generate_into,
    validate_requests,
    serve_requests,
)
from tabweave.workspace import BROADCAST_BYTES_KEY
from tests.support import assert_same_rows, ks, settings

SPEC = TableSpec(
    [
        Field("note", FieldType.STRING),
        Field("x", FieldType.DECIMAL, decimal_places=3),
        Field("made on", FieldType.DATETIME, datetime_format="%d.%m.%Y"),
        Field("y", FieldType.INTEGER),
        Field("size.class", FieldType.CATEGORICAL),
        Field("high", FieldType.BOOLEAN),
    ]
)
NUMERIC_SPEC = SPEC.select("x", "y")
FAST_LATENT_CONFIG = LatentConfig(rounds=4, validate_every=2, shard_rows=3000)
FIT_FUNCTIONS = {
    "copula": CopulaSynthesizer.fit,
    "adversarial": partial(
        AdversarialSynthesizer.fit, config=AdversarialConfig(rounds=2, validate_every=2)
    ),
    "latent": partial(LatentSynthesizer.fit, config=LatentConfig(rounds=1)),
}


@pytest.fixture(scope="module")
def real(spark):
    """Return a DataFrame where ``y`` has a U-shaped dependence on ``x`` that correlation does not capture."""
    rng = np.random.default_rng(0)
    x = rng.standard_normal(2000)
    columns = {
        "id": range(2000),
        "note": [f"note {i % 7}" for i in range(2000)],
        "x": x,
        "made on": [f"{1 + i % 28:02d}.02.2020" for i in range(2000)],
        "y": np.rint(1000 * np.abs(x) + 100 * rng.standard_normal(2000)).astype(int),
        "size.class": rng.choice([9, 10, 11], 2000),
        "high": x > 0.5,
    }
    return spark.createDataFrame(pd.DataFrame(columns))


@pytest.fixture(scope="module", params=list(FIT_FUNCTIONS))
def model(request, real):
    return FIT_FUNCTIONS[request.param](real, SPEC)


def test_generated_rows_have_expected_schema_and_values(model, real):
    synthetic, real_pdf = model.generate(301), real.toPandas()
    assert (
        synthetic.columns == ["row_no", *SPEC.names]
        and synthetic.dtypes[1:] == real.dtypes[1:]
    )
    synthetic = synthetic.toPandas()
    assert (
        sorted(synthetic.row_no) == list(range(301))
        and not synthetic.isna().any().any()
    )
    assert all(
        set(synthetic[column]) <= set(real_pdf[column])
        for column in ("made on", "size.class", "high")
    )
    assert synthetic.x[synthetic.high].mean() > synthetic.x[~synthetic.high].mean() + 1
    assert model.generate(0).collect() == []


def test_temperatures(model):
    low_temperature, baseline, constant_y = (
        model.generate(500, temperature).toPandas()
        for temperature in (0.3, 1, [1, 0, 1])
    )
    assert low_temperature.y.std() < baseline.y.std()
    counts = model.margins.table.frame.where("field_name = 'y'").toPandas()
    fitted_values = np.sort(np.repeat(counts.field_value, counts.n_rows))
    assert constant_y.x.equals(baseline.x) and set(constant_y.y) == {
        fitted_values[(len(fitted_values) - 1) // 2]
    }
    for invalid_temperature in ([1, 1], -1, float("nan")):
        with pytest.raises(ValueError, match="temperatures"):
            model.generate(1, invalid_temperature)


def test_save_load_round_trips_and_rejects_incomplete_models(spark, model, tmp_path):
    with pytest.raises(IncompleteModelError):
        Synthesizer.load(spark, str(tmp_path))
    model.save(str(tmp_path))
    loaded = Synthesizer.load(spark, str(tmp_path))
    assert (
        type(loaded) is type(model)
        and loaded.generate(20, start=30).collect() == model.generate(50).collect()[30:]
    )
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path))
    max(
        tmp_path.glob("margins-*/*.parquet"),
        key=lambda part_file: part_file.stat().st_size,
    ).unlink()
    with pytest.raises(IncompleteModelError):
        Synthesizer.load(spark, str(tmp_path))


def test_generates_same_rows_in_single_pass_without_broadcast(spark, model, tmp_path):
    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    n_read = spark.sparkContext.accumulator(0)
    expected = model.generate(90, temperature=1.0).collect()
    model.save(str(tmp_path))
    with settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        row_numbers = spark.range(90).mapInArrow(count_rows, "id bigint").toDF("row_no")
        assert_same_rows(
            Synthesizer.load(spark, str(tmp_path))
            .fill(row_numbers, ["row_no"], 42)
            .collect(),
            expected,
        )
    assert n_read.value == 90


@pytest.mark.parametrize("kind", list(FIT_FUNCTIONS))
@pytest.mark.parametrize("names", [["y"], ["size.class", "high"]])
def test_tiny_tables_with_only_continuous_or_only_categorical_fields(real, kind, names):
    synthetic = (
        FIT_FUNCTIONS[kind](real.where("id < 3"), SPEC.select(*names))
        .generate(5)
        .collect()
    )
    assert len(synthetic) == 5 and None not in {
        value for row in synthetic for value in row
    }


@pytest.mark.parametrize("by", [[], ["group"]])
def test_wide_table_preserves_marginals_and_correlations(spark, by):
    random_walks = np.random.default_rng(0).standard_normal((3000, 20)).cumsum(
        axis=1
    ).round(2) + 100 * np.arange(20)
    numeric_pdf = pd.DataFrame(random_walks).add_prefix("step ")
    wide_pdf = numeric_pdf.assign(
        rising=random_walks[:, 0] > 0, group=np.arange(3000) % 2
    )
    spec = TableSpec(Field(column, FieldType.DECIMAL) for column in numeric_pdf) + [
        Field("rising", FieldType.BOOLEAN)
    ]
    model = CopulaSynthesizer.fit(spark.createDataFrame(wide_pdf), spec, by)
    synthetic = (model.generate_per_group() if by else model.generate(3000)).toPandas()
    assert (
        len(synthetic) == 3000
        and max(ks(synthetic[column], wide_pdf[column]) for column in spec.names) < 0.05
    )
    np.testing.assert_allclose(
        synthetic[spec.names].corr(), wide_pdf[spec.names].corr(), atol=0.08
    )


def test_fit_rejects_table_without_complete_rows(real):
    with pytest.raises(ValueError, match="no complete row"):
        CopulaSynthesizer.fit(real.withColumn("x", lit(float("nan"))), SPEC)


@pytest.mark.parametrize(
    ("kind", "config", "frozen"),
    [
        (AdversarialSynthesizer, ADVERSARIAL_RELEASE_CONFIG, {"generator_rate": 0.0}),
        (LatentSynthesizer, LATENT_RELEASE_CONFIG, {"rate": 0.0}),
    ],
)
def test_release_configs_learn_nonlinear_dependence_and_stop_early(
    spark, kind, config, frozen
):
    x, noise = np.random.default_rng(0).standard_normal((2, 50_000))
    df = spark.createDataFrame(
        pd.DataFrame({"id": range(len(x)), "x": x, "y": 1000 * np.abs(x) + 100 * noise})
    )
    trained, untrained = (
        kind.fit(df, NUMERIC_SPEC, fit_config, ["id"])
        for fit_config in (config, replace(config, rounds=1, **frozen))
    )
    trained_sample, untrained_sample = (
        model.generate(5000, temperature=1.0).toPandas()
        for model in (trained, untrained)
    )
    assert (
        trained_sample.x.abs().corr(trained_sample.y) > 0.9
        and untrained_sample.x.abs().corr(untrained_sample.y) < 0.1
    )
    assert trained.records[-1]["round_no"] < config.rounds


def test_holdout_rows_do_not_affect_weights(real):
    config = AdversarialConfig(rounds=2)
    original_model = AdversarialSynthesizer.fit(real, NUMERIC_SPEC, config, ["id"])
    train_values = [
        row[0]
        for row in original_model.margins.table.frame.where("field_name = 'x'")
        .select("field_value")
        .collect()
    ]
    modified_pdf = real.toPandas()
    modified_pdf.loc[~modified_pdf.x.isin(train_values), ["x", "y"]] = 99
    refitted_model = AdversarialSynthesizer.fit(
        real.sparkSession.createDataFrame(modified_pdf), NUMERIC_SPEC, config, ["id"]
    )
    assert len(train_values) == 1600
    np.testing.assert_equal(refitted_model.weights, original_model.weights)


def test_early_stopping_keeps_best_round_weights(real):
    config = AdversarialConfig(
        rounds=40, patience=2, critic_rate=1e-7, validate_every=100
    )
    model = AdversarialSynthesizer.fit(real, NUMERIC_SPEC, config, ["id"])
    assert [row.round_no for row in model.history().collect()] == [1, 2, 3]
    best_weights = model.at_best_round().weights["averaged"]
    assert np.array_equal(best_weights, model.weights["best"]) and not np.array_equal(
        best_weights, model.weights["averaged"]
    )


def test_tree_aggregation_of_shards_matches_flat_mean(real, tmp_path, monkeypatch):
    replicated_df = real.withColumn("copy", expr("explode(sequence(1, 6))"))
    training_set = LatentTraining(
        replicated_df, NUMERIC_SPEC, FAST_LATENT_CONFIG, ["id", "copy"], str(tmp_path)
    ).data
    flat_fit = training_set.linear_fit()
    monkeypatch.setattr(training, "FAN_IN", 3)
    assert training_set.n_shards == 4
    np.testing.assert_allclose(
        training_set.linear_fit().correlation, flat_fit.correlation, atol=1e-6
    )


def test_resumed_latent_training_matches_uninterrupted_training(real, tmp_path):
    def create_trainer(subdir, config=FAST_LATENT_CONFIG):
        return LatentTraining(
            real, NUMERIC_SPEC, config, ["id"], str(tmp_path / subdir)
        )

    uninterrupted = create_trainer("unbroken").run()
    create_trainer("resumed").run(stop_after=2)
    # Simulate a partially written checkpoint.
    (tmp_path / "resumed/weights/_000001.npz.0.draft").write_bytes(b"PK")
    resumed = create_trainer("resumed").run()
    np.testing.assert_equal(resumed.weights, uninterrupted.weights)
    assert (
        resumed.history().collect() == uninterrupted.history().collect()
        and len(resumed.records) == 2
    )
    with pytest.raises(ValueError, match="other settings"):
        create_trainer("resumed", replace(FAST_LATENT_CONFIG, seed=1))


def test_resumed_adversarial_training_matches_uninterrupted_training(real, tmp_path):
    fit = partial(
        AdversarialSynthesizer.fit,
        real,
        NUMERIC_SPEC,
        AdversarialConfig(rounds=4, validate_every=4),
        ["id"],
    )
    assert len(fit(str(tmp_path), stop_after=3).records) == 3
    resumed, uninterrupted = fit(str(tmp_path)), fit()
    np.testing.assert_equal(resumed.weights, uninterrupted.weights)
    assert_same_rows(resumed.history().collect(), uninterrupted.history().collect())


def test_narrow_and_wide_correlation_paths_generate_same_rows(real, monkeypatch):
    model = CopulaSynthesizer.fit(real, SPEC)
    expected = model.generate(200).collect()
    monkeypatch.setattr("tabweave.synthesizers.copula.MANY_FIELDS", 0)
    assert_same_rows(model.generate(200).collect(), expected)


def test_generation_is_independent_across_groups_and_requests(spark, real):
    spec = SPEC.select("x", "y", "high")
    group_filter = "`size.class` = 9"
    combined, isolated = (
        CopulaSynthesizer.fit(df, spec, ["size.class"])
        for df in (real, real.where(group_filter))
    )
    assert_same_rows(
        combined.generate_per_group().where(group_filter).collect(),
        isolated.generate_per_group().collect(),
    )

    model = CopulaSynthesizer.fit(real, spec)
    schema = "request_id long, n_rows int, temperature double"
    requests = spark.createDataFrame([(1, 30, 0.5), (2, 50, 2.0)], schema)
    validated_requests = validate_requests(
        requests.withColumn("column_temperatures", lit(None).cast("array<double>")),
        model,
    )
    isolated = serve_requests(
        validated_requests.where("request_id = 2"), model, 0
    ).collect()
    assert_same_rows(
        serve_requests(validated_requests, model, 0).where("request_id = 2").collect(),
        isolated,
    )


def test_bulk_generation_writes_only_missing_parts(spark, real, tmp_path):
    def get_file_mtimes():
        return {
            part_file: part_file.stat().st_mtime_ns
            for part_file in tmp_path.glob("rows/*/*.parquet")
        }

    model = CopulaSynthesizer.fit(real, NUMERIC_SPEC)
    model.save(str(tmp_path / "model"))
    generate = partial(
        generate_into, spark, str(tmp_path / "model"), str(tmp_path / "rows"), 250, 100
    )
    assert generate(max_parts=1).read().count() == 100
    initial_mtimes = get_file_mtimes()
    assert_same_rows(generate().read().collect(), model.generate(250).collect())
    final_mtimes = get_file_mtimes()
    generate()
    assert (
        initial_mtimes.items() < final_mtimes.items()
        and get_file_mtimes() == final_mtimes
    )


def test_refinement_resumes_from_last_completed_round(real, tmp_path):
    candidates = real.withColumn("x", expr("x + id % 2 * 5"))
    Refinement(real, candidates, NUMERIC_SPEC, "id", str(tmp_path)).run(stop_after=1)
    restarted = Refinement(real, candidates, NUMERIC_SPEC, "id", str(tmp_path))
    initial_reports = restarted.reports()
    refined = restarted.run().toPandas()
    assert (
        len(initial_reports) == 2
        and restarted.reports()[:2] == initial_reports
        and len(restarted.reports()) > 2
    )
    assert len(refined) >= 100 and (refined.id % 2).mean() < 0.05
