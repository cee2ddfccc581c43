"""Test sampling jobs for exact sample sizes, unbiased draws and results that do not depend on partitioning."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabweave.plans import sampling
from tabweave.plans.catalog import LOGIT_BLOCKS
from tabweave.plans.catalog_sql import valid_vector_sql
from tests.support import (
    assert_count_near,
    assert_same_rows,
    load_clean_table,
    get_latest_run_dir,
    ks_distance_to_uniform,
    normal_cdf,
    run_sql,
)


def assert_independent_normals(matrix):
    std_error = 1 / math.sqrt(len(matrix))
    assert (
        max(ks_distance_to_uniform(normal_cdf(column)) for column in matrix.T)
        <= 3 * std_error
    )
    assert (
        np.abs(np.corrcoef(matrix.T) - np.eye(matrix.shape[1])).max() <= 6 * std_error
    )


def test_holdout_split_has_exact_sizes_and_no_bias(spark, any_dir, tmp_path):
    payments = load_clean_table(any_dir, "single_payments")
    flags = (
        sampling.holdout_split(spark, any_dir, str(tmp_path))
        .toPandas()
        .merge(payments, validate="1:1")
    )
    n = len(payments)
    assert (len(flags), flags.gan_holdout.sum(), flags.vae_holdout.sum()) == (
        n,
        -(-n // 5),
        n - 9 * n // 10,
    )
    assert_count_near((flags.gan_holdout & flags.vae_holdout).sum(), n / 50)
    for groups in (
        flags.groupby("channel"),
        flags.groupby(flags.paid_at // (30 * 86400)),
    ):
        assert_count_near(groups.gan_holdout.sum(), groups.size() / 5)
    for name, mask in (("holdout", flags.gan_holdout), ("train", ~flags.gan_holdout)):
        stored_pdf = pd.read_parquet(get_latest_run_dir(spark, tmp_path) / name)
        assert sorted(stored_pdf.payment_id) == sorted(flags.payment_id[mask])


def test_shuffled_batches_use_independent_permutation_per_epoch(spark, any_dir):
    pdf = sampling.shuffled_batches(spark, any_dir).toPandas()
    positions = pdf.pivot(index="payment_id", columns="epoch", values="row_no")
    n = len(positions)
    assert list(positions.index) == sorted(
        load_clean_table(any_dir, "single_payments").payment_id
    )
    assert sorted(positions[1]) == sorted(positions[2]) == list(range(n))
    assert np.abs(
        np.corrcoef([range(n), positions[1], positions[2]]) - np.eye(3)
    ).max() <= 6 / math.sqrt(n)
    assert (positions.diff().abs() == 1).mean().max() < 0.01
    assert (pdf.batch_no == pdf.row_no // 256).all()
    assert (pdf.in_short_batch == (pdf.batch_no == n // 256)).all()


def test_latent_noise_is_independent_and_scaled(spark, any_dir):
    noise = np.stack(sampling.latent_noise(spark, any_dir).toPandas().noise)
    assert noise.shape == (len(pd.read_parquet(f"{any_dir}/loans.parquet")), 128)
    assert len(np.unique(noise, axis=0)) == len(noise)
    assert_independent_normals(noise / 0.5)


def test_conditions_are_sampled_independently_from_marginals(spark, any_dir):
    real_pdf, sampled_pdf = (
        load_clean_table(any_dir, "clean_payments"),
        sampling.draw_conditions(spark, any_dir).toPandas(),
    )
    assert sorted(sampled_pdf.row_no) == list(range(len(real_pdf)))
    # Escape values with repr because pandas ignores text after a NUL character when grouping.
    real_pdf, sampled_pdf = real_pdf.map(repr), sampled_pdf.map(repr)
    marginals = {
        name: real_pdf[name].value_counts(normalize=True)
        for name in ("channel", "sector", "abroad")
    }
    marginals["uniform_channel"] = marginals["channel"] * 0 + 1 / len(
        marginals["channel"]
    )
    for name, marginal in marginals.items():
        assert set(sampled_pdf[name]) <= set(marginal.index)
        assert_count_near(
            sampled_pdf[name].value_counts().reindex(marginal.index, fill_value=0),
            marginal * len(real_pdf),
        )
    for a, b in combinations(marginals, 2):
        joint_counts = pd.crosstab(sampled_pdf[a], sampled_pdf[b]).reindex(
            index=marginals[a].index, columns=marginals[b].index, fill_value=0
        )
        assert_count_near(
            joint_counts.to_numpy(),
            np.outer(marginals[a], marginals[b]) * len(real_pdf),
        )


def test_levels_are_sampled_from_per_row_softmax(spark, any_dir):
    logits_pdf = run_sql(
        any_dir,
        f"SELECT row_id, logits FROM autoencoder_rows WHERE {valid_vector_sql('logits', 13)}",
    ).df()
    sampled_pdf = (
        sampling.draw_levels_from_logits(spark, any_dir)
        .toPandas()
        .merge(logits_pdf, how="outer", validate="1:1")
    )
    blocks = np.hsplit(np.stack(sampled_pdf.logits), np.cumsum(LOGIT_BLOCKS.sizes)[:-1])
    for i, (name, levels) in enumerate(LOGIT_BLOCKS.levels.items()):
        exp_logits = np.exp(blocks[i] - blocks[i].max(axis=1, keepdims=True))
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        codes = np.array(
            [
                value if isinstance(value, bool) else levels.index(value)
                for value in sampled_pdf[name]
            ],
            int,
        )
        assert_count_near(np.bincount(codes, minlength=len(levels)), probs.sum(axis=0))
        assert_count_near(
            np.sum(codes == probs.argmax(axis=1)), probs.max(axis=1).sum()
        )
        assert np.stack(sampled_pdf.top_probabilities)[:, i] == pytest.approx(
            probs.max(axis=1), abs=1e-12
        )


def test_bootstrap_samples_whole_strings_with_replacement(spark, any_dir):
    real_counts = (
        load_clean_table(any_dir, "clean_payments").memo.map(repr).value_counts()
    )
    pdf = sampling.bootstrap_strings(spark, any_dir).toPandas()
    sampled_counts = (
        pdf.memo.map(repr).value_counts().reindex(real_counts.index, fill_value=0)
    )
    assert (
        sorted(pdf.row_no) == list(range(real_counts.sum()))
        and sampled_counts.sum() == real_counts.sum()
    )
    assert_count_near(sampled_counts, real_counts)
    assert abs(
        (sampled_counts[real_counts == 1] == 0).mean() - math.exp(-1)
    ) <= 3 / math.sqrt((real_counts == 1).sum())


def test_providers_populate_every_row(spark, data_dir):
    pdf = sampling.provider_strings(spark, data_dir).toPandas()
    assert (
        pdf.reference_code.str.fullmatch(r"LN-\d{8}-[A-Z]{4}").all()
        and pdf.reference_code.is_unique
    )
    assert pdf.word.str.fullmatch("[a-z]{2,20}").all() and pdf.word.nunique() >= 50
    for position, n_choices in ((3, 10), (10, 10), (12, 26), (15, 26)):
        assert_count_near(
            pdf.reference_code.str[position].value_counts(), len(pdf) / n_choices
        )


def test_jitter_is_normally_distributed_around_latent_mean(spark, any_dir):
    encoded_pdf = run_sql(
        any_dir,
        f"FROM autoencoder_rows WHERE {valid_vector_sql('mu', 8)} AND {valid_vector_sql('logvar', 8)}",
    ).df()
    pdf = (
        sampling.latent_jitter(spark, any_dir)
        .toPandas()
        .merge(encoded_pdf, how="outer", validate="1:1")
    )
    mu, logvar, sigma, latent = (
        np.stack(pdf[name]) for name in ("mu", "logvar", "sigma", "latent")
    )
    np.testing.assert_allclose(sigma, np.exp(logvar.clip(-6, 6) / 2))
    assert_independent_normals((latent - mu) / sigma)


def test_interpolation_pairs_rows_by_position(spark, any_dir, either_plan):
    numbered_sql = f"""(SELECT *, row_number() OVER (PARTITION BY run_id, epoch, is_real ORDER BY row_id) AS place
                  FROM critic_rows WHERE {valid_vector_sql("features", 16)})"""
    pairs_pdf = run_sql(
        any_dir,
        f"""SELECT r.row_id AS real_row_id, s.row_id AS synthetic_row_id, r.features AS a, s.features AS b
            FROM {numbered_sql} r JOIN {numbered_sql} s USING (run_id, epoch, place) WHERE r.is_real AND NOT s.is_real""",
    ).df()
    pdf = (
        sampling.mix_real_and_synthetic(spark, any_dir)
        .toPandas()
        .merge(pairs_pdf, how="outer", validate="1:1")
    )
    alpha = pdf.alpha.to_numpy()[:, None]
    np.testing.assert_allclose(
        np.stack(pdf.mixed), alpha * np.stack(pdf.a) + (1 - alpha) * np.stack(pdf.b)
    )
    assert ks_distance_to_uniform(pdf.alpha) <= 3 / math.sqrt(len(pdf))


@pytest.mark.parametrize(
    "job",
    [
        sampling.holdout_split,
        sampling.shuffled_batches,
        sampling.latent_noise,
        sampling.draw_conditions,
        sampling.draw_levels_from_logits,
        sampling.bootstrap_strings,
        sampling.provider_strings,
        sampling.latent_jitter,
        sampling.mix_real_and_synthetic,
    ],
)
def test_results_do_not_depend_on_partitioning(
    spark, small_dir, scattered_dir, request, job
):
    expected = job(spark, small_dir).collect()
    request.getfixturevalue("large_plans")
    assert_same_rows(job(spark, scattered_dir).collect(), expected)
