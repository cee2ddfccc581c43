"""Check comparisons on packed vectors, which avoid one Spark row per value, against reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tabweave import Field, FieldType, TableSpec
from tabweave.functions.vectors import assemble_vector
from tabweave.metrics.dependence import spearman_difference
from tabweave.metrics.ranked import RankComparator, pack_vectors
from tabweave.synthesizers import refinement
from tests.support import assert_same_rows, distances, ks, compute_spearman_diffs

COLUMN_NAMES = ["smooth", "tied", "constant"]
SPEC = TableSpec(Field(name, FieldType.DECIMAL) for name in COLUMN_NAMES)


def sample(n_rows, shift):
    x, noise = np.random.default_rng(n_rows).standard_normal((2, n_rows))
    tied = (shift * x + noise).round().clip(min=0)
    return pd.DataFrame(
        {"id": range(n_rows), "smooth": x + shift, "tied": tied, "constant": 7.0}
    )


def packed(df):
    return pack_vectors(
        df.repartition(3), assemble_vector(COLUMN_NAMES), len(COLUMN_NAMES)
    )


def test_distances_and_rank_correlations_are_exact(spark, either_plan):
    real_pdf = sample(700, 0.0)
    synthetic_pdf = sample(450, 1.0)
    real_df = spark.createDataFrame(real_pdf)
    synthetic_df = spark.createDataFrame(synthetic_pdf)
    comparator = RankComparator(
        packed(real_df), packed(synthetic_df), len(COLUMN_NAMES)
    )
    expected = [
        (i, 700, 450, *distances(real_pdf[name], synthetic_pdf[name]))
        for i, name in enumerate(COLUMN_NAMES)
    ]
    assert_same_rows(comparator.distances().collect(), expected)
    assert spearman_difference(comparator) == pytest.approx(
        compute_spearman_diffs(real_pdf, synthetic_pdf, COLUMN_NAMES).mean(), abs=1e-12
    )

    real_only_comparator = RankComparator(
        packed(real_df), packed(synthetic_df.where("id < 0")), len(COLUMN_NAMES)
    )
    assert (
        real_only_comparator.distances().collect(),
        spearman_difference(real_only_comparator),
    ) == ([], 0.0)


def test_refinement_packs_real_rows_once_across_reports(spark, tmp_path, monkeypatch):
    def pack_vectors_spy(df, *args):
        row_counts.append(df.count())
        return pack_vectors(df, *args)

    real_pdf = sample(700, 0.0)
    pool_pdf = sample(450, 1.0)
    row_counts = []
    monkeypatch.setattr(refinement, "pack_vectors", pack_vectors_spy)
    refiner = refinement.Refinement(
        spark.createDataFrame(real_pdf),
        spark.createDataFrame(pool_pdf),
        SPEC,
        "id",
        str(tmp_path),
    )
    refined_pdf = refiner.run(stop_after=1).toPandas()
    assert row_counts == [700, 450, len(refined_pdf)]
    for report, pdf in zip(refiner.reports(), [pool_pdf, refined_pdf], strict=True):
        expected_gap = (
            np.mean([ks(real_pdf[name], pdf[name]) for name in COLUMN_NAMES])
            + compute_spearman_diffs(real_pdf, pdf, COLUMN_NAMES).mean()
        )
        assert report["gap"] == pytest.approx(expected_gap, abs=1e-12)
