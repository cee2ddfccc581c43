"""Large holdout sets are compared as packed arrays and give the same distances as small ones."""

from tabweave.metrics import distances as measures
from tests.support import assert_same_rows, distances
from tests.test_ranked import COLUMN_NAMES, SPEC, sample


def test_large_holdout_distances_avoid_ordered_scan(spark, large_plans, monkeypatch):
    left, right = sample(700, 0.0), sample(450, 1.0)
    real_df = spark.createDataFrame(left).selectExpr(
        "if(id < 600, smooth, NULL) AS smooth", "tied", "constant"
    )
    synthetic_df = spark.createDataFrame(right).selectExpr(
        "smooth", "tied", "double(NULL) AS constant"
    )
    monkeypatch.delattr(measures, "scan_ordered")
    expected = [
        (name, n, 450, *distances(left[name][:n], right[name]))
        for name, n in zip(COLUMN_NAMES, [600, 700])
    ]
    assert_same_rows(
        measures.field_distances(real_df, synthetic_df, SPEC, at_most=1150).collect(),
        expected,
    )
