"""End-to-end tests that synthesis jobs produce valid rows that resemble the real data without copying it."""

import json
import math
from dataclasses import replace
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabweave.plans import fitting, synthesis
from tabweave.plans.catalog import LEDGER, LOANS, PAYMENTS, PUMP_READINGS, table
from tabweave.plans.preparation_sql import INGEST_CSV_LINES
from tabweave.plans.streams_sql import STREAM_SYNTH_REQUESTS
from tabweave.spec import FieldType
from tabweave.synthesizers import AdversarialConfig, CopulaSynthesizer, Synthesizer
from tests.support import (
    convert_datetimes_to_epoch,
    assert_same_rows,
    load_clean_table,
    get_latest_run_dir,
    ks,
    normal_cdf,
    run_sql,
    max_proportion_diff,
    compute_spearman_diffs,
)

TEN_ROUND_PARAMS = {"rounds": 10, "shard_rows": 100}


def assert_similar_distributions(
    synthetic, real, spec, max_ks, max_spearman, max_proportion_error=0.0
):
    """Compare ranges, marginals and rank correlations. Datetime columns must be numeric in both inputs."""
    columns = spec.continuous.names
    assert not synthetic.isna().any().any()
    assert (synthetic[columns].min() >= real[columns].min()).all() and (
        synthetic[columns].max() <= real[columns].max()
    ).all()
    assert max(ks(synthetic[column], real[column]) for column in columns) <= max_ks
    assert compute_spearman_diffs(synthetic, real, columns).max() <= max_spearman
    for column in spec.categorical.names:
        assert (
            set(synthetic[column]) <= set(real[column])
            and max_proportion_diff(synthetic[column], real[column])
            <= max_proportion_error
        )


def assert_similar_loan_distributions(synthetic, real):
    sampling_error = 1 / math.sqrt(min(len(synthetic), len(real)))
    assert_similar_distributions(
        synthetic,
        real,
        LOANS,
        0.05 + 3 * sampling_error,
        0.1 + 4 * sampling_error,
        0.03 + 2 * sampling_error,
    )


def assert_novel_rows_from_clipped_real_values(synthetic, real, spec):
    for field in spec.continuous:
        clipped = (
            real[field.name]
            .astype(float)
            .clip(*real[field.name].quantile([0.0025, 0.9975]))
        )
        if field.type is FieldType.DATETIME:
            resolution_seconds = 60 if "%M" in field.datetime_format else 86400
            allowed = clipped // resolution_seconds * resolution_seconds
        else:
            allowed = clipped.round(field.decimal_places or 0)
        assert set(synthetic[field.name]) <= set(allowed)
    columns = spec.continuous.names
    assert len(
        synthetic[columns]
        .astype(float)
        .merge(real[columns].astype(float).drop_duplicates())
    ) <= 0.01 * len(synthetic)


def assert_sequential_row_numbers(df, n_rows):
    assert sorted(df.row_no) == list(range(n_rows))


@pytest.fixture
def loans(data_dir):
    return load_clean_table(data_dir, "clean_loans")


def test_adversarial_synthesis(spark, data_dir, loans, tmp_path):
    synthetic = convert_datetimes_to_epoch(
        synthesis.adversarial_synthesis(spark, data_dir, str(tmp_path)).toPandas(),
        LOANS,
    )
    assert list(synthetic.columns) == ["row_no", *LOANS.names]
    assert_sequential_row_numbers(synthetic, len(loans))
    assert_similar_loan_distributions(synthetic, loans)
    assert_novel_rows_from_clipped_real_values(synthetic, loans, LOANS)
    assert set(synthetic.holder).isdisjoint(loans.holder) and set(
        synthetic.remark
    ).isdisjoint(loans.remark)
    assert json.loads(
        (get_latest_run_dir(spark, tmp_path) / "report.json").read_text()
    )["n_complete"] == len(loans)


def test_latent_synthesis(spark, data_dir, loans):
    synthetic = convert_datetimes_to_epoch(
        synthesis.latent_synthesis(spark, data_dir).toPandas(), LOANS
    )
    sampling_error = 1 / math.sqrt(len(loans))
    assert_sequential_row_numbers(synthetic, len(loans))
    assert_similar_distributions(
        synthetic,
        loans,
        LOANS,
        0.1 + 3 * sampling_error,
        0.15 + 4 * sampling_error,
        0.06 + 2 * sampling_error,
    )
    assert_novel_rows_from_clipped_real_values(synthetic, loans, LOANS)
    assert set(synthetic.holder).isdisjoint(loans.holder) and set(
        synthetic.remark
    ) <= set(loans.remark)


def load_complete_readings(data_dir):
    return (
        run_sql(data_dir, "FROM pump_readings")
        .df()
        .replace([np.inf, -np.inf], np.nan)
        .dropna()
    )


def test_command_line_synthesis_applies_early_stopping_and_is_rerunnable(
    spark, small_dir, tmp_path
):
    synthetic = synthesis.command_line_synthesis(
        spark, small_dir, str(tmp_path)
    ).collect()
    first_rows = {row.snapshot: row for row in synthetic if row.d_losses is not None}
    smoothed = (
        pd.Series(first_rows["last"].d_losses).ewm(alpha=0.1, adjust=False).mean()
    )
    best_idx = 0
    for idx, loss in enumerate(smoothed):
        best_idx = idx if loss < smoothed[best_idx] - 1e-4 else best_idx
    assert (first_rows["best"].round_no, first_rows["last"].round_no) == (
        best_idx + 1,
        min(best_idx + 21, 100),
    )
    assert len(synthetic) == 2 * len(load_complete_readings(small_dir)) and {
        row.row_no for row in first_rows.values()
    } == {0}

    assert_same_rows(
        synthesis.command_line_synthesis(spark, small_dir, str(tmp_path)).collect(),
        synthetic,
    )
    history = pd.read_parquet(get_latest_run_dir(spark, tmp_path / "model/history"))
    assert (
        len(history) == len(smoothed) == len(list(tmp_path.glob("model/weights/*.npz")))
    )


def test_latent_rows_match_inverse_transformed_scores_and_preserve_nonlinear_dependence(
    spark, data_dir, tmp_path
):
    real = load_complete_readings(data_dir)
    columns = PUMP_READINGS.continuous.names
    synthetic = (
        synthesis.latent_scores_and_history(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_no")
    )
    for field, scores in zip(
        PUMP_READINGS.continuous, np.stack(synthetic.scores).T, strict=True
    ):
        clipped = np.sort(
            real[field.name].clip(*real[field.name].quantile([0.0025, 0.9975]))
        )
        expected = clipped[(normal_cdf(scores) * (len(real) - 1)).astype(int)].round(
            field.decimal_places
        )
        np.testing.assert_array_equal(synthetic[field.name], expected)
    quartiles = real[columns].quantile([0.25, 0.5, 0.75]).to_numpy().T
    synthetic_bins, real_bins = (
        pd.DataFrame((df[columns].to_numpy()[:, :, None] > quartiles).sum(axis=2))
        for df in (synthetic, real)
    )
    for pair in map(list, combinations(range(len(columns)), 2)):
        proportion_diffs = (
            synthetic_bins[pair]
            .value_counts(normalize=True)
            .sub(real_bins[pair].value_counts(normalize=True), fill_value=0)
        )
        assert proportion_diffs.abs().sum() / 2 <= 0.3

    model = Synthesizer.load(
        spark, str(get_latest_run_dir(spark, tmp_path) / "training")
    )
    history = model.history().toPandas()
    assert history.equals(
        pd.read_parquet(get_latest_run_dir(spark, tmp_path) / "history")
    )
    assert (
        list(history.round_no) == list(range(5, 5 * len(history) + 1, 5))
        and history.misses.iloc[-1] == 2
    )
    assert (
        model.generate(len(synthetic), seed=43)
        .toPandas()
        .equals(synthetic.drop(columns="scores").reset_index(drop=True))
    )


@pytest.mark.parametrize(
    ("job", "max_ks", "max_spearman"),
    [
        (synthesis.csv_adversarial_synthesis, 0.12, 0.2),
        (synthesis.csv_latent_synthesis, 0.16, 0.25),
    ],
)
def test_csv_quick_starts(spark, data_dir, tmp_path, job, max_ks, max_spearman):
    lines = run_sql(data_dir, INGEST_CSV_LINES).df()
    real = lines[lines.status == "ok"]
    synthetic = job(spark, data_dir, str(tmp_path)).toPandas()
    sampling_error = 1 / math.sqrt(len(real))
    assert_sequential_row_numbers(synthetic, 1000)
    assert_similar_distributions(
        synthetic,
        real,
        LEDGER,
        max_ks + sampling_error,
        max_spearman + 2 * sampling_error,
    )
    assert_novel_rows_from_clipped_real_values(synthetic, real, LEDGER)
    run_dir = get_latest_run_dir(spark, tmp_path)
    assert (
        json.loads((run_dir / "report.json").read_text())
        == lines.status.value_counts().add_prefix("n_").to_dict()
    )
    assert (
        sum(
            len(pd.read_csv(part_file))
            for part_file in (run_dir / "synthetic").glob("*.csv")
        )
        == 1000
    )
    dropped_lines = pd.read_parquet(run_dir / "dropped").merge(
        run_sql(data_dir, "FROM csv_lines").df()
    )
    assert sorted(dropped_lines.line_id) == sorted(lines.line_id[lines.status != "ok"])


@pytest.mark.parametrize("joint_levels", [True, False])
def test_copula_synthesis(spark, data_dir, joint_levels):
    real = load_clean_table(data_dir, "clean_payments")
    synthetic = convert_datetimes_to_epoch(
        synthesis.copula_synthesis(
            spark, data_dir, joint_levels=joint_levels
        ).toPandas(),
        PAYMENTS,
    )
    sampling_error = 1 / math.sqrt(len(real))
    assert_sequential_row_numbers(synthetic, len(real))
    assert_similar_distributions(
        synthetic,
        real,
        PAYMENTS,
        0.01 + 3 * sampling_error,
        0.15 + 4 * sampling_error,
        0.005 + 3 * sampling_error,
    )
    assert_novel_rows_from_clipped_real_values(synthetic, real, PAYMENTS)
    assert set(synthetic.memo) <= set(real.memo)
    real_corr, synthetic_corr = (
        df.amount.rank().corr(df.abroad.astype(float)) for df in (real, synthetic)
    )
    assert synthetic_corr == pytest.approx(
        real_corr if joint_levels else 0, abs=0.05 + 4 * sampling_error
    )


def test_conditional_synthesis_preserves_per_class_distributions(
    spark, data_dir, loans
):
    synthetic = convert_datetimes_to_epoch(
        synthesis.conditional_synthesis(spark, data_dir).toPandas(), LOANS
    )
    for label, real in loans.groupby("defaulted"):
        assert_sequential_row_numbers(
            synthetic[synthetic.defaulted == label], len(loans)
        )
        assert_similar_loan_distributions(synthetic[synthetic.defaulted == label], real)
    columns = LOANS.continuous.names
    assert len(
        synthetic[columns]
        .astype(float)
        .merge(loans[columns].astype(float).drop_duplicates())
    ) <= 0.01 * len(synthetic)


def test_merchant_synthesis_preserves_per_merchant_distributions(spark, any_dir):
    spec = PAYMENTS.select("amount", "fee", "units", "channel")
    synthetic_by_merchant = dict(
        list(
            synthesis.merchant_synthesis(spark, any_dir)
            .toPandas()
            .groupby("merchant_id")
        )
    )
    for merchant_id, real in load_clean_table(any_dir, "single_payments").groupby(
        "merchant_id"
    ):
        synthetic = synthetic_by_merchant.pop(merchant_id)
        sampling_error = 1 / math.sqrt(len(real))
        assert_sequential_row_numbers(synthetic, len(real))
        assert_similar_distributions(
            synthetic,
            real,
            spec,
            0.02 + 3 * sampling_error,
            0.2 + 5 * sampling_error,
            0.02 + 3 * sampling_error,
        )
    assert not synthetic_by_merchant


def test_temperature_controls_dispersion(spark, data_dir, loans):
    synthetic = convert_datetimes_to_epoch(
        synthesis.temperature_sweep(spark, data_dir).toPandas(), LOANS
    )
    columns = LOANS.continuous.names
    in_iqr = (synthetic[columns] >= loans[columns].quantile(0.25)) & (
        synthetic[columns] <= loans[columns].quantile(0.75)
    )
    iqr_fraction = in_iqr.groupby(synthetic.scenario).mean().mean(axis=1)
    sampling_error = 1 / math.sqrt(len(loans))
    assert (
        iqr_fraction.cool - iqr_fraction.plain >= 0.08 - sampling_error
        and iqr_fraction.plain - iqr_fraction.hot >= 0.08 - sampling_error
    )
    assert_similar_distributions(
        synthetic[synthetic.scenario == "plain"],
        loans,
        LOANS.continuous,
        0.05 + 3 * sampling_error,
        0.1 + 4 * sampling_error,
    )
    for _, scenario_df in synthetic.groupby("scenario"):
        assert_sequential_row_numbers(scenario_df, len(loans))


def test_loaded_model_matches_fitted_model(spark, data_dir, loans):
    synthetic = (
        synthesis.saved_model_generation(spark, data_dir)
        .toPandas()
        .set_index(["origin", "row_no"])
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        synthetic.loc["fitted"], synthetic.loc["loaded"], check_exact=True
    )
    assert_similar_loan_distributions(
        convert_datetimes_to_epoch(synthetic.loc["loaded"], LOANS), loans
    )


def test_bulk_generation_resumes_after_interruption(spark, data_dir, loans):
    synthetic = convert_datetimes_to_epoch(
        synthesis.bulk_generation_restart(spark, data_dir).toPandas(), LOANS
    )
    assert_sequential_row_numbers(synthetic, 5 * len(loans))
    assert_similar_loan_distributions(synthetic, loans)
    assert (
        synthetic.batch_no == synthetic.row_no // 1024
    ).all() and synthetic.duplicated(LOANS.continuous.names).mean() <= 0.05


def test_serving_respects_requested_row_counts_and_temperatures(
    spark, any_dir, tmp_path
):
    loans = load_clean_table(any_dir, "clean_loans")
    columns = LOANS.continuous.names
    requests = run_sql(
        any_dir,
        f"SELECT DISTINCT * FROM ({STREAM_SYNTH_REQUESTS}) JOIN synth_requests USING (request_id)",
    ).df()
    synthetic = convert_datetimes_to_epoch(
        synthesis.serve_synth_requests(spark, any_dir, str(tmp_path)).toPandas(), LOANS
    )
    assert (
        len(synthetic) == requests.rows_written.sum()
        and not synthetic.isna().any().any()
    )
    for request in requests[requests.rows_written > 0].itertuples():
        request_rows = synthetic[synthetic.request_id == request.request_id]
        assert_sequential_row_numbers(request_rows, request.n_rows)
        for column, temperature in zip(
            columns,
            request.column_temperatures if np.ndim(request.column_temperatures) else [],
        ):
            assert (
                temperature
                or (
                    request_rows[column]
                    == np.sort(loans[column])[(len(loans) - 1) // 2]
                ).all()
            )
    unit_temperature_rows = synthetic.merge(
        requests[
            (requests.temperature.fillna(1) == 1) & requests.column_temperatures.isna()
        ]
    )
    assert max(
        ks(unit_temperature_rows[column], loans[column]) for column in columns
    ) <= 0.05 + 3 / math.sqrt(min(len(unit_temperature_rows), len(loans)))
    rejected = pd.read_parquet(get_latest_run_dir(spark, tmp_path) / "rejected")
    expected = requests[requests.status != "served"]
    assert sorted(zip(rejected.request_id, rejected.status)) == sorted(
        zip(expected.request_id, expected.status)
    )


def test_refinement_halves_distribution_gap(spark, data_dir, loans, tmp_path):
    candidates = load_clean_table(data_dir, "clean_candidates")
    columns = LOANS.continuous.names
    refined = synthesis.adversarial_refine(spark, data_dir, str(tmp_path)).toPandas()
    refined = refined.merge(candidates, how="left", validate="1:1")

    def compute_distribution_gap(df):
        return (
            np.mean([ks(df[column], loans[column]) for column in columns])
            + compute_spearman_diffs(df, loans, columns).mean()
        )

    assert len(refined) >= 0.05 * len(candidates)
    assert compute_distribution_gap(refined) <= compute_distribution_gap(
        candidates
    ) / 2 + 2 / math.sqrt(min(len(refined), len(loans)))
    reports = [json.loads(path.read_text()) for path in tmp_path.glob("reports/*.json")]
    assert compute_distribution_gap(refined) == pytest.approx(
        min(report["gap"] for report in reports if report["n_rows"] >= len(refined))
    )


def test_stored_and_declared_specs_generate_same_rows(spark, small_dir):
    model = CopulaSynthesizer.fit(table(spark, small_dir, "loans"), LOANS)
    expected = model.generate(model.n_fitted).collect()
    assert_same_rows(
        synthesis.stored_spec_synthesis(spark, small_dir).collect(), expected
    )


def test_all_synthesizers_match_holdout_distributions(spark, data_dir, loans):
    report = synthesis.compare_synthesizers(spark, data_dir).toPandas()
    assert (
        len(report) == 3 * len(LOANS.modelled)
        and (report.n_real + report.n_synthetic == len(loans)).all()
    )
    assert (
        report.ks.max() <= 0.05 + 3 / math.sqrt(report.n_real[0])
        and report.jsd.max() <= 0.01
    )


def test_latent_kl_divergence_is_higher_for_outliers(spark, small_dir):
    loans = load_clean_table(small_dir, "clean_loans")
    codes = (
        fitting.encode_latent_codes(spark, small_dir)
        .toPandas()
        .merge(loans, how="outer", validate="1:1")
    )
    mu = np.stack(codes.mu)
    logvar = np.stack(codes.logvar).clip(-6, 6)
    np.testing.assert_allclose(
        codes.kl, -0.5 * np.mean(1 + logvar - mu**2 - np.exp(logvar), axis=1)
    )
    outlier_score = (
        (codes[LOANS.continuous.names].rank(pct=True) - 0.5).abs().mean(axis=1)
    )
    assert codes.kl.rank().corr(outlier_score) > 0.3


def test_adversarial_history(spark, data_dir, loans):
    history = sorted(fitting.adversarial_fit_history(spark, data_dir).collect())
    n_holdout = -(-len(loans) // 5)
    smoothed = history[0].w_distance
    n_critic = 4
    assert [row.round_no for row in history] == list(range(1, 11))
    for row in history:
        smoothed = 0.9 * smoothed + 0.1 * row.w_distance
        n_critic = min(4, max(1, n_critic + (smoothed < 0.015) - (smoothed > 0.04)))
        assert (row.n_train, row.n_holdout, row.n_critic) == (
            len(loans) - n_holdout,
            n_holdout,
            n_critic,
        )
        assert np.isfinite([row.w_distance, row.d_loss, row.g_loss]).all()
        assert (row.val_wd is not None) == (row.round_no in (5, 10))
    assert np.all(
        history[-1].val_wd
        <= (0.2 + 5 / math.sqrt(n_holdout)) * loans[LOANS.continuous.names].std()
    )


def test_latent_validation_and_checkpointing(spark, data_dir, loans):
    history = sorted(fitting.latent_fit_checkpoint(spark, data_dir).collect())
    n_train, best, no_improvement_count = 9 * len(loans) // 10, None, 0
    assert [row.round_no for row in history] == [5, 10, 12]
    for row in history:
        improved = best is None or row.swd < best.swd - 1e-4
        best, no_improvement_count = (
            (row, 0) if improved else (best, no_improvement_count + 1)
        )
        assert (row.n_train, row.n_holdout, row.saved, row.misses) == (
            n_train,
            len(loans) - n_train,
            improved,
            no_improvement_count,
        )
    assert 0 < best.swd <= 0.55 + 2 / math.sqrt(best.n_holdout)
    assert [row.reloaded_swd for row in history] == [
        pytest.approx(row.swd, abs=1e-9) if row is best else None for row in history
    ]


@pytest.mark.parametrize(
    ("job", "networks"),
    [
        (
            partial(
                fitting.neural_adversarial_training,
                config=AdversarialConfig(rounds=15, covariance_weight=1.0),
            ),
            {"generator", "averaged", "best", "critic"},
        ),
        (
            fitting.neural_autoencoder_training,
            {"encoder", "level_decoder", "score_decoder"},
        ),
    ],
)
def test_training_jobs_return_complete_weights(spark, small_dir, job, networks):
    layers = job(spark, small_dir).collect()
    assert {layer.network for layer in layers} == networks
    for layer in layers:
        assert (
            len(layer.weights) == layer.n_inputs * layer.n_outputs
            and len(layer.bias) == layer.n_outputs
        )
        assert np.isfinite(layer.weights).all() and np.any(layer.weights)


@pytest.mark.parametrize(
    "job",
    [
        partial(
            synthesis.adversarial_synthesis,
            config=replace(synthesis.ADVERSARIAL_RELEASE_CONFIG, **TEN_ROUND_PARAMS),
        ),
        partial(
            synthesis.csv_latent_synthesis,
            config=replace(synthesis.LATENT_RELEASE_CONFIG, **TEN_ROUND_PARAMS),
        ),
        synthesis.copula_synthesis,
        synthesis.merchant_synthesis,
    ],
)
def test_fit_and_rows_do_not_depend_on_partitioning(
    spark, small_dir, scattered_dir, request, job
):
    expected = job(spark, small_dir).collect()
    request.getfixturevalue("large_plans")
    assert_same_rows(job(spark, scattered_dir).collect(), expected)
