"""Check job results against NumPy reference implementations and validate their side outputs."""

import json
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabweave.plans import (
    distributions,
    encoding,
    features,
    fidelity,
    objectives,
    preparation,
    run_history,
    streams,
)
from tabweave.plans.catalog import LEDGER, LOANS, LOGIT_BLOCKS, PAYMENTS
from tests.support import (
    convert_datetimes_to_epoch,
    assert_same_rows,
    load_clean_table,
    get_latest_run_dir,
    scores_by,
)

MEASURES = LOANS.continuous.names
LEVELS = LOANS.categorical.names


@pytest.fixture(scope="module")
def read(small_dir):
    def read_table(name, vector_col=None, vector_size=0):
        rows = pd.read_parquet(f"{small_dir}/{name}.parquet")
        return (
            rows[
                [
                    np.shape(v) == (vector_size,) and np.isfinite(v).all()
                    for v in rows[vector_col]
                ]
            ]
            if vector_col
            else rows
        )

    return read_table


@pytest.fixture(scope="module")
def loans(small_dir):
    return load_clean_table(small_dir, "clean_loans")


@pytest.fixture(scope="module")
def makers(small_dir):
    return load_clean_table(small_dir, "clean_candidates").groupby("maker")


@pytest.fixture(scope="module")
def check(spark, small_dir):
    def assert_job_output(job, expected):
        expected_rows = [
            [np.asarray(value).tolist() for value in row] for row in expected
        ]
        assert expected_rows
        assert_same_rows(
            job(spark, small_dir).collect(),
            [[None if x != x else x for x in row] for row in expected_rows],
        )

    return assert_job_output


def standardize(matrix):
    return (matrix - matrix.mean(axis=0)) / (matrix.std(axis=0, ddof=1) + 1e-6)


def scored(reference, rows, columns=MEASURES):
    return np.column_stack([scores_by(reference[name], rows[name]) for name in columns])


def test_feature_statistics(read, check):
    rows = read("critic_rows", "features", 16)
    all_features = np.stack(rows.features)
    expected_corr = []
    expected_std = []
    check(
        features.standardise_features,
        zip(
            rows.row_id,
            all_features - all_features.mean(axis=0),
            standardize(all_features),
        ),
    )
    for key, batch in rows.groupby(["run_id", "epoch", "is_real"]):
        if len(matrix := np.stack(batch.features)) == 1:
            expected_std.append((batch.row_id.iloc[0], None, None))
            continue
        corr, mean_std = (
            standardize(matrix).T @ standardize(matrix) / len(batch),
            matrix.std(axis=0, ddof=1).mean(),
        )
        expected_corr += [
            (*key, i, j, len(batch), corr[i, j]) for i, j in zip(*np.triu_indices(16))
        ]
        expected_std += [
            (row_id, mean_std, [*vector, mean_std])
            for row_id, vector in zip(batch.row_id, matrix)
        ]
    check(features.batch_correlation, expected_corr)
    check(features.batch_std_feature, expected_std)


def test_adversarial_losses(read, check):
    def iter_batches(rows, min_class_size):
        for key, batch in (
            rows[np.isfinite(rows.critic_score)]
            .sort_values("row_id")
            .groupby(["run_id", "epoch"])
        ):
            if min(batch.is_real.sum(), (~batch.is_real).sum()) >= min_class_size:
                yield key, batch[batch.is_real], batch[~batch.is_real]

    expected_critic, expected_generator = [], []
    for key, real, synthetic in iter_batches(read("critic_rows"), 1):
        r, s = real.critic_score, synthetic.critic_score
        wasserstein = r.mean() - s.mean()
        drift = (r**2).mean() + (s**2).mean()
        hinge = (1 - r).clip(lower=0).mean() + (1 + s).clip(lower=0).mean()
        expected_critic.append(
            (
                *key,
                len(r),
                len(s),
                wasserstein,
                hinge,
                drift,
                0.0005 * drift - wasserstein,
                -s.mean(),
            )
        )
    for key, real, synthetic in iter_batches(read("critic_rows", "features", 16), 2):
        stat_fns = (
            lambda x: x.mean(axis=0),
            lambda x: np.cov(x.T),
            lambda x: np.diff(x, axis=0).mean(axis=0),
        )
        matching_losses = [
            np.mean(
                (fn(np.stack(real.features)) - fn(np.stack(synthetic.features))) ** 2
            )
            for fn in stat_fns
        ]
        terms = [-synthetic.critic_score.mean(), *matching_losses]
        expected_generator.append(
            (*key, *terms, np.dot(terms, [1, 1, 1, 5 * min(1, key[1] / 100)]))
        )
    check(objectives.critic_losses, expected_critic)
    check(objectives.generator_objective, expected_generator)


def test_autoencoder_losses(read, check, loans):
    rows = read("autoencoder_rows", "recon", 5).merge(loans)
    rows["mse"] = ((np.stack(rows.recon) - scored(loans, rows)) ** 2).mean(axis=1)
    batch_means = rows.groupby(["run_id", "epoch"]).mse.transform("mean")
    check(
        objectives.reconstruction_error,
        zip(rows.row_id, rows.loan_id.astype(int), rows.mse, batch_means),
    )

    labels = read("loans").assign(
        defaulted=lambda df: df.defaulted.astype(str).str.lower()
    )
    rows = read("autoencoder_rows", "logits", 13).merge(
        labels[labels[LEVELS].isin(LOGIT_BLOCKS.levels).all(axis=1)]
    )
    for name, logits in zip(LEVELS, np.hsplit(np.stack(rows.logits), [5, 11])):
        codes = [LOGIT_BLOCKS.levels[name].index(level) for level in rows[name]]
        rows[name] = (
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(rows)), codes]
        )
    batches = [
        (key, len(batch), batch[LEVELS].mean())
        for key, batch in rows.groupby(["run_id", "epoch"])
    ]
    check(
        objectives.category_log_loss,
        [(*key, n_rows, *means, means.mean()) for key, n_rows, means in batches],
    )


def test_training_log_summaries(read, check):
    steps = (
        read("train_steps").replace([np.inf, -np.inf], np.nan).sort_values("entry_id")
    )
    expected_means = []
    for key, entries in steps.groupby(["run_id", "epoch"]):
        latest = entries.drop_duplicates("batch_no", keep="last")
        counts = len(latest), entries.entry_id.nunique() - len(latest)
        expected_means.append(
            (
                *key,
                *counts,
                latest.w_est.mean(),
                latest.d_loss.mean(),
                latest.g_loss.count(),
                latest.g_loss.sum(),
            )
        )
    check(run_history.epoch_means, expected_means)

    checks = (
        read("validation_checks")
        .sort_values("entry_id")
        .drop_duplicates(["run_id", "epoch"], keep="last")
    )
    checks = checks.merge(read("train_runs"), how="left").fillna(
        {"kl_max": 0.5, "beta_warmup": 30}
    )
    terms = pd.DataFrame([terms or {} for terms in checks.loss_terms]).replace(
        [np.inf, -np.inf], np.nan
    )
    beta = checks.kl_max * (checks.epoch / checks.beta_warmup).clip(upper=1)
    recon_loss, penalty = terms.eval("mse + 2 * log_loss"), terms.eval(
        "kl + 5 * sliced + 10 * corr_gap + 2 * share_kl"
    )
    check(
        run_history.autoencoder_objective,
        zip(
            checks.run_id,
            checks.epoch,
            beta,
            recon_loss,
            penalty,
            recon_loss + beta * penalty,
        ),
    )


def test_row_deltas(small_dir, check):
    rows = load_clean_table(small_dir, "clean_payments").sort_values("payment_id")
    deltas = np.diff(scored(rows, rows, PAYMENTS.continuous.names), axis=0)
    check(
        distributions.row_deltas,
        zip(rows.payment_id.iloc[1:], rows.payment_id, *deltas.T),
    )


def test_categorical_counts_and_divergences(check, loans, makers):
    expected_counts = []
    expected_kl = []
    expected_jsd = []
    for maker, synthetic in makers:
        for name in LEVELS:
            counts = (
                pd.concat(
                    [loans[name].value_counts(), synthetic[name].value_counts()], axis=1
                )
                .fillna(0)
                .astype(int)
            )
            probs = (counts / [len(loans), len(synthetic)]).to_numpy()
            terms = probs * np.log(
                np.where(probs > 0, probs / probs.mean(axis=1, keepdims=True), 1)
            )
            expected_jsd.append((maker, name, terms.sum() / 2))

            seen_counts = counts[probs[:, 0] > 0]
            (real_counts, synthetic_counts), (p, q), k = (
                seen_counts.to_numpy().T,
                probs[probs[:, 0] > 0].T,
                len(seen_counts),
            )
            labels = [
                str(level).lower() if name == "defaulted" else level
                for level in seen_counts.index
            ]
            expected_counts += [
                (maker, name, *row)
                for row in zip(labels, real_counts, synthetic_counts, p, q)
            ]
            raw_kl = np.mean(p * np.log(p / q)) if synthetic_counts.all() else None
            smoothed_kl = np.mean(
                p * np.log(p * (len(synthetic) + k) / (synthetic_counts + 1))
            )
            expected_kl.append(
                (maker, name, k, np.sum(synthetic_counts == 0), raw_kl, smoothed_kl)
            )
    check(fidelity.aligned_level_counts, expected_counts)
    check(fidelity.category_kl, expected_kl)
    check(
        lambda *args: fidelity.fidelity_report(*args)
        .select("maker", "field_name", "jsd")
        .dropna(),
        expected_jsd,
    )


def test_association_and_correlation_metrics(check, loans, makers):
    def cramers_v(rows, pair):
        observed = pd.crosstab(rows[pair[0]], rows[pair[1]]).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(rows)
        return np.sqrt(
            np.sum((observed - expected) ** 2 / expected)
            / len(rows)
            / (min(observed.shape) - 1 or np.nan)
        )

    associations, correlations = [], []
    for maker, synthetic in makers:
        for pair in combinations(LEVELS, 2):
            real_v = cramers_v(loans, pair)
            synthetic_v = cramers_v(synthetic, pair)
            associations.append(
                (maker, *pair, real_v, synthetic_v, abs(real_v - synthetic_v))
            )
        standardized = (
            standardize(scored(loans, synthetic))
            if len(synthetic) > 1
            else np.full((1, 5), np.nan)
        )
        corr_diffs = np.abs(
            standardized.T @ standardized / len(synthetic)
            - np.corrcoef(scored(loans, loans).T)
        )
        correlations.append(
            (maker, len(synthetic), corr_diffs.mean(), corr_diffs.max())
        )
    check(fidelity.cramers_v_gap, associations)
    check(fidelity.correlation_gap, correlations)


def test_layout_describes_every_training_matrix_column(
    spark, small_dir, loans, tmp_path
):
    matrix = (
        encoding.encode_training_matrix(spark, small_dir, str(tmp_path))
        .toPandas()
        .merge(loans)
    )
    layout = pd.read_parquet(
        get_latest_run_dir(spark, tmp_path) / "layout"
    ).sort_values("position")
    labels = matrix.assign(defaulted=matrix.defaulted.astype(str).str.lower())
    expected_layout = [(name, None) for name in MEASURES] + [
        (name, x) for name in LEVELS for x in sorted(set(labels[name]))
    ]
    assert list(layout.itertuples(index=False)) == [
        (position, *entry) for position, entry in enumerate(expected_layout)
    ]
    expected = [
        scores_by(loans[name], matrix[name]) if x is None else labels[name] == x
        for name, x in expected_layout
    ]
    np.testing.assert_allclose(
        np.stack(matrix.encoded), np.column_stack(expected), atol=1e-12
    )


def test_every_csv_line_is_ingested_or_quarantined(spark, small_dir, read, tmp_path):
    lines = preparation.ingest_csv_lines(spark, small_dir, str(tmp_path)).toPandas()
    ledger, quarantine = (
        pd.read_parquet(get_latest_run_dir(spark, tmp_path) / name)
        for name in ("ledger", "quarantine")
    )
    assert sorted([*ledger.line_id, *quarantine.line_id]) == sorted(lines.line_id)
    assert (
        len(quarantine.merge(read("csv_lines")))
        == len(quarantine)
        == (lines.status != "ok").sum()
        > 0
    )
    raw_lines = ledger.merge(read("csv_lines")).line_text
    assert ledger[LEDGER.names].values.tolist() == [
        [float(x.strip(' "')) for x in line.split(",")] for line in raw_lines
    ]


def test_reports_count_unparsable_and_malformed_rows(spark, small_dir, read, tmp_path):
    def run_and_load_report(job):
        job(spark, small_dir, str(tmp_path))
        return json.loads(
            (get_latest_run_dir(spark, tmp_path) / "report.json").read_text()
        )

    paid_at = read("payments").paid_at
    datetime_format = "%Y/%m/%d %H:%M"
    n_valid = (
        pd.to_datetime(paid_at, format=datetime_format, errors="coerce").dt.strftime(
            datetime_format
        )
        == paid_at
    ).sum()
    assert run_and_load_report(preparation.datetime_seconds) == {
        "n_rows": len(paid_at),
        "n_unparsable": paid_at.count() - n_valid,
    }
    n_decodable = len(
        read("autoencoder_rows", "recon", 5).index.intersection(
            read("autoencoder_rows", "logits", 13).index
        )
    )
    n_malformed = len(read("autoencoder_rows")) - n_decodable
    assert run_and_load_report(encoding.decode_model_outputs) == {
        "n_decoded": n_decodable,
        "n_malformed": n_malformed,
    }


def test_streaming_applies_per_request_temperatures(spark, awkward_dir, tmp_path):
    streams.stream_synth_requests(spark, awkward_dir, str(tmp_path))
    requests = pd.read_parquet(f"{awkward_dir}/synth_requests.parquet").drop_duplicates(
        "request_id"
    )
    synthetic = convert_datetimes_to_epoch(
        spark.read.parquet(f"{tmp_path}/generated/*").toPandas(), LOANS
    ).merge(requests)
    medians = load_clean_table(awkward_dir, "clean_loans")[MEASURES].quantile(
        0.5, interpolation="lower"
    )
    zero_temp_rows = synthetic[
        (synthetic.temperature == 0) & synthetic.column_temperatures.isna()
    ]
    zero_date_temp_rows = synthetic[
        synthetic.column_temperatures.map(
            lambda factors: np.array_equal(factors, [1, 1, 1, 1, 0])
        )
    ]
    assert len(zero_temp_rows) and (zero_temp_rows[MEASURES] == medians).all().all()
    assert (
        set(zero_date_temp_rows.opened_on) == {medians.opened_on}
        and zero_date_temp_rows.income.nunique() > 1
    )
