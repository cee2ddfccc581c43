"""Approximate jobs stay within their stated error bounds of a brute-force reference."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabweave.metrics.sliced import random_directions
from tabweave.plans import distributions, encoding, features, fidelity, preparation
from tabweave.plans.catalog import LOANS, PAYMENTS
from tabweave.plans.catalog_sql import (
    LOAN_MEASURES,
    LOANS_AND_CANDIDATES,
    fitted_scores_sql,
    valid_vector_sql,
)
from tabweave.synthesizers.factors import FactorModel
from tests.support import (
    convert_datetimes_to_epoch,
    load_clean_table,
    get_latest_run_dir,
    distances,
    normal_cdf,
    run_sql,
)


def auc(scores, labels):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def load_loan_and_candidate_scores(data_dir):
    return run_sql(
        data_dir,
        f"WITH {LOANS_AND_CANDIDATES} {fitted_scores_sql('sides', LOAN_MEASURES, 'maker IS NULL')}",
    ).df()


def fit_logistic_regression(x, y):
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-50, 50)))
        weights += np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + 0.01 * np.eye(x.shape[1]),
            x.T @ (y - p) - 0.01 * weights,
        )
    return weights


def test_approx_level_counts_are_within_tolerance(spark, any_dir):
    rows = preparation.approx_level_counts(spark, any_dir).collect()
    assert len(rows) == 10
    for row in rows:
        values = pq.read_table(f"{any_dir}/{row.source_table}.parquet")[
            row.field_name
        ].drop_null()
        assert row.n_values == len(values)
        assert row.n_levels == pytest.approx(len(values.unique()), rel=0.02)


def test_quantile_grid_has_bounded_rank_error(spark, any_dir):
    payments = load_clean_table(any_dir, "clean_payments")
    grid = distributions.approx_quantile_grid(spark, any_dir).toPandas()
    quantiles = grid.pivot(
        index="grid_index", columns="field_name", values="field_value"
    )
    probs = np.arange(1001) / 1000
    tolerance = 0.001 + 1 / len(payments)
    for name in PAYMENTS.continuous.names:
        values = np.sort(payments[name])
        assert (quantiles[name][0], quantiles[name][1000]) == (
            values[0],
            values[-1],
        ) and quantiles[name].is_monotonic_increasing
        assert np.all(
            np.searchsorted(values, quantiles[name], "left") / len(values)
            <= probs + tolerance
        )
        assert np.all(
            np.searchsorted(values, quantiles[name], "right") / len(values)
            >= probs - tolerance
        )


def test_grid_scores_are_monotonic_and_close_to_exact_ranks(spark, any_dir):
    payments = load_clean_table(any_dir, "single_payments")
    rows = (
        distributions.approx_rank_scores(spark, any_dir)
        .toPandas()
        .merge(payments, how="outer", validate="1:1")
    )
    for name in PAYMENTS.continuous.names:
        scores = rows.groupby(name)[f"{name}_score"]
        assert (scores.nunique() == 1).all() and scores.first().is_monotonic_increasing
        errors = normal_cdf(rows[f"{name}_score"]) - rows[name].rank() / (len(rows) + 1)
        assert np.abs(errors).max() <= 0.003 + 1 / len(rows)


def test_approx_column_distances_are_within_tolerance(spark, any_dir):
    loans = load_clean_table(any_dir, "clean_loans")
    candidates = load_clean_table(any_dir, "clean_candidates")
    rows = fidelity.approx_column_distances(spark, any_dir).collect()
    assert len(rows) == 5 * candidates.maker.nunique()
    for row in rows:
        synthetic = candidates[candidates.maker == row.maker][row.field_name]
        wasserstein, ks = distances(loans[row.field_name], synthetic)
        assert row.n_synthetic == len(synthetic) and abs(row.ks - ks) <= 0.005
        assert (
            abs(row.wasserstein - wasserstein)
            <= 0.02 * wasserstein + 0.01 * loans[row.field_name].std()
        )


def test_approx_decoding_has_bounded_rank_error(spark, data_dir):
    loans = load_clean_table(data_dir, "clean_loans")
    outputs = run_sql(
        data_dir,
        f"SELECT row_id, recon FROM autoencoder_rows WHERE {valid_vector_sql('recon', 5)}",
    ).df()
    decoded = convert_datetimes_to_epoch(
        encoding.approx_decode_outputs(spark, data_dir).toPandas(), LOANS
    )
    rows = decoded.merge(outputs, how="outer", validate="1:1")
    for name, probs in zip(LOAN_MEASURES, normal_cdf(np.stack(rows.recon)).T):
        values = np.sort(loans[name])
        assert np.all(
            np.searchsorted(values, rows[name], "left") / len(values) <= probs + 0.005
        )
        assert np.all(
            np.searchsorted(values, rows[name], "right") / len(values) >= probs - 0.005
        )


def test_sliced_wasserstein_matches_brute_force(spark, any_dir):
    scored = load_loan_and_candidate_scores(any_dir)
    directions = np.stack(list(random_directions(5, seed=43).values()))
    np.testing.assert_allclose(np.linalg.norm(directions, axis=1), 1)
    projected = (
        scored[[f"{name}_score" for name in LOAN_MEASURES]].to_numpy() @ directions.T
    )
    rows = fidelity.sliced_wasserstein_random(spark, any_dir).collect()
    assert len(rows) == scored.maker.nunique()
    for row in rows:
        real, synthetic = (
            projected[scored.maker.isna()],
            projected[scored.maker == row.maker],
        )
        assert row.n_synthetic == len(synthetic)
        assert row.swd == pytest.approx(
            np.mean([distances(a, b)[0] for a, b in zip(real.T, synthetic.T)])
        )


def test_latent_factors_span_principal_subspace(spark, any_dir, tmp_path):
    real = run_sql(
        any_dir,
        f"SELECT row_id, features FROM critic_rows WHERE is_real AND {valid_vector_sql('features', 16)}",
    ).df()
    rows = (
        features.latent_factor_encoding(spark, any_dir, str(tmp_path))
        .toPandas()
        .merge(real, how="outer")
    )
    x = np.stack(rows.features)
    reconstructed = np.stack(rows.reconstruction)
    np.testing.assert_allclose(rows.mse, np.mean((x - reconstructed) ** 2, axis=1))
    assert rows.mse.mean() == pytest.approx(
        np.linalg.eigvalsh(np.cov(x.T, bias=True))[:-4].sum() / 16
    )
    model = FactorModel.load(
        spark, str(get_latest_run_dir(spark, tmp_path) / "factors.json")
    )
    np.testing.assert_allclose(
        np.stack(rows.latent) @ model.axes + model.mean, reconstructed, atol=1e-9
    )


def test_discriminator_auc_is_close_to_converged_classifier(spark, data_dir):
    scored = load_loan_and_candidate_scores(data_dir)
    scores = scored[[f"{name}_score" for name in LOAN_MEASURES]].to_numpy()
    is_real = scored.maker.isna().to_numpy()
    i, j = np.triu_indices(5)
    indicators = [
        scored[name] == level
        for name in LOANS.categorical.names
        for level in scored[name][is_real].unique()
    ]
    x = np.column_stack(
        [np.ones(len(scored)), scores, scores[:, i] * scores[:, j], *indicators]
    ).astype(float)
    rows = fidelity.discriminator_auc(spark, data_dir).collect()
    assert len(rows) == scored.maker.nunique()
    for row in rows:
        maker_mask = (scored.maker == row.maker).to_numpy()
        assert (row.n_real, row.n_synthetic) == (is_real.sum(), maker_mask.sum())
        if (n_minority := min(row.n_real, row.n_synthetic)) < 100:
            assert row.auc is None
            continue
        folds = np.random.default_rng(0).integers(5, size=len(x))
        fold_aucs = []
        for fold in range(5):
            train = (maker_mask | is_real) & (folds != fold)
            test = (maker_mask | is_real) & (folds == fold)
            fold_aucs.append(
                auc(
                    x[test] @ fit_logistic_regression(x[train], is_real[train]),
                    is_real[test],
                )
            )
        assert abs(row.auc - np.mean(fold_aucs)) <= 0.03 + 2.5 / math.sqrt(n_minority)


def test_training_on_synthetic_data_gives_comparable_auc(spark, data_dir, tmp_path):
    loans = load_clean_table(data_dir, "clean_loans")
    rows = (
        fidelity.synthetic_utility(spark, data_dir, str(tmp_path))
        .toPandas()
        .merge(loans, validate="1:1")
    )
    assert len(rows) == -(-len(loans) // 5)
    aucs = {name: auc(rows[name], rows.defaulted) for name in ("p_real", "p_synthetic")}
    sampling_error = 1 / math.sqrt(rows.defaulted.value_counts().min())
    assert (
        aucs["p_real"] >= auc(rows.rate, rows.defaulted) - 0.01 - 0.6 * sampling_error
    )
    assert aucs["p_synthetic"] >= aucs["p_real"] - 0.05 - 1.5 * sampling_error
    assert json.loads(
        (get_latest_run_dir(spark, tmp_path) / "auc.json").read_text()
    ) == pytest.approx(aucs)
