"""Ranks, normal scores and the inverse transform match reference implementations over sorted lists."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tabweave import Field, FieldType, TableSpec
from tabweave.operators.encoding import RowEncoder
from tabweave.operators.estimators import NormalScorer
from tabweave.operators.incremental import StoredMargins
from tabweave.operators.intervals import ValueIntervals
from tabweave.operators.margins import MANY_FIELDS, Margins
from tabweave.operators.ranking import normal_scores_by
from tabweave.workspace import BROADCAST_BYTES_KEY
from tests.support import assert_same_rows, normal_cdf, settings

SAMPLES = {
    "even": list(np.linspace(-1, 1, 100)),
    "tied": [0.0] * 250 + [-0.0] * 50 + [float(i) for i in range(-60, 300)] + [1e9],
    "constant": [7.0] * 5,
    "single": [3.25],
}
SPEC = TableSpec([Field("a.b c", FieldType.DECIMAL, decimal_places=3)])


def create_samples_df(spark, samples):
    records = [
        (name, float(value), float(value))
        for name, values in samples.items()
        for value in values
    ]
    return spark.createDataFrame(records, "sample string, given double, `a.b c` double")


def score(value, fitted):
    n_below = np.sum(np.less(fitted, value))
    n_equal = np.sum(np.equal(fitted, value))
    return NormalDist().inv_cdf((n_below + (n_equal + 1) / 2) / (len(fitted) + 1))


def inverse(z, fitted):
    clipped = np.sort(np.clip(fitted, *np.quantile(fitted, [0.0025, 0.9975])))
    return float(np.round(clipped[int(normal_cdf(z) * (len(fitted) - 1))], 3))


@pytest.mark.parametrize("by", [[], ["sample"]])
@pytest.mark.parametrize("many_fields", [0, MANY_FIELDS])
def test_transform_and_inverse_match_reference(
    spark, either_plan, by, many_fields, monkeypatch
):
    monkeypatch.setattr("tabweave.operators.margins.MANY_FIELDS", many_fields)
    all_values = [value for values in SAMPLES.values() for value in values]
    fitted = SAMPLES if by else dict.fromkeys(SAMPLES, all_values)
    inputs = dict.fromkeys(SAMPLES, [-1e12, -3.1, -1.0, 0.0, 0.4, 3.25, 7.0, 1e12])
    margins = Margins.fit(create_samples_df(spark, SAMPLES), SPEC, by)
    for method, reference_fn in (
        (margins.transform, score),
        (margins.inverse, inverse),
    ):
        expected = [
            (name, x, reference_fn(x, fitted[name]))
            for name, values in inputs.items()
            for x in values
        ]
        assert_same_rows(method(create_samples_df(spark, inputs)).collect(), expected)


def test_normal_scores_by_group(spark, either_plan):
    df = SPEC.model_values(create_samples_df(spark, SAMPLES), ["sample"])
    expected = [
        (name, score(x, values), len(values))
        for name, values in SAMPLES.items()
        for x in values
    ]
    assert_same_rows(normal_scores_by(df, SPEC, ["sample"]).collect(), expected)


def test_transform_and_inverse_preserve_nulls(spark):
    margins = Margins.fit(create_samples_df(spark, SAMPLES), SPEC)
    null_df = spark.createDataFrame([(None,)], "`a.b c` double")
    assert (
        margins.transform(null_df).collect()
        == margins.inverse(null_df).collect()
        == [(None,)]
    )


def test_inverse_restores_declared_types_and_formats(spark):
    spec = TableSpec(
        [
            Field("count", FieldType.INTEGER),
            Field("whole", FieldType.DECIMAL, decimal_places=0),
            Field("usual", FieldType.DECIMAL),
            Field("when", FieldType.DATETIME, datetime_format="%Y/%m/%d %H:%M"),
        ]
    )
    df = spark.createDataFrame([(3, 2.5, 2.345, "1969/12/31 23:59")], spec.names)
    model = Pipeline(
        stages=[
            NormalScorer(spec),
            VectorAssembler(inputCols=spec.names, outputCol="all"),
        ]
    ).fit(df)
    scored_df = model.transform(df)
    assert list(scored_df.first().all) == [0.0] * 4
    assert model.stages[0].inverse(scored_df.drop("all")).collect() == [
        (3, 2.0, 2.35, "1969/12/31 23:59")
    ]


def test_unseen_levels_are_flagged_or_rejected_in_strict_mode(spark):
    spec = TableSpec([Field("kind", FieldType.CATEGORICAL)])
    encoder = RowEncoder(
        Margins.fit(spark.createDataFrame([(9,), (10,)], "kind int"), spec)
    )
    df = spark.createDataFrame([(1, 9), (2, None), (3, 11)], "id int, kind int")
    expected = [(1, 1, [0, 1], 0), (2, None, [0, 0], 0), (3, None, [0, 0], 1)]
    assert sorted(encoder.encode_levels(df, ["id"]).collect()) == expected
    assert (
        sorted(encoder.encode_levels(df.limit(2), ["id"], strict=True).collect())
        == expected[:2]
    )
    with pytest.raises(Exception, match="unseen level in row 3"):
        encoder.encode_levels(df, ["id"], strict=True).collect()


def test_encodes_high_cardinality_categorical_field(spark):
    df = spark.range(10_500).selectExpr("id", "id + 10000 AS kind")
    spec = TableSpec([Field("kind", "categorical")])
    encoder = RowEncoder(Margins.fit(df, spec))
    last_row_df = df.filter("id = 10499")
    expected = [0] * 10_499 + [1]
    assert (
        encoder.encode(last_row_df, []).first().encoded
        == encoder.encode_levels(last_row_df, []).first().one_hot
        == expected
    )
    assert max(encoder.layout().collect()) == (10_499, "kind", "20499")


def test_shuffle_count_does_not_grow_with_number_of_large_fields(spark):
    def count_exchanges(n_fields):
        spec = TableSpec(Field(f"x{i}", FieldType.DECIMAL) for i in range(n_fields))
        df = spark.range(50).selectExpr(
            *(f"sin(id + {i}) AS x{i}" for i in range(n_fields))
        )
        return (
            Margins.fit(df, spec)
            .transform(df, seen=True)
            ._jdf.queryExecution()
            .toString()
            .count("Exchange")
        )

    with settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        assert 0 < count_exchanges(2) == count_exchanges(7)


def test_interval_index_matches_reference_scores_without_extra_sort(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr("tabweave.operators.intervals._QUANTILES", 7)
    fitted = SAMPLES["tied"] + SAMPLES["even"]
    intervals = ValueIntervals(
        Margins.fit(create_samples_df(spark, {"": fitted}), SPEC)
    )
    for module in ("intervals", "margins"):
        monkeypatch.delattr(f"tabweave.operators.{module}.scan_ordered")
    inputs = [-1e300, *fitted, *(value + 0.004 for value in fitted), 5e8, 1e300]
    expected = [("", float(value), score(value, fitted)) for value in inputs]
    assert_same_rows(
        intervals.transform(create_samples_df(spark, {"": inputs})).collect(), expected
    )


def test_reloaded_pipeline_inverts_scores_to_exact_positions(spark, tmp_path):
    values = [float(i) for i in range(999)]
    Pipeline(stages=[NormalScorer(SPEC)]).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(
        create_samples_df(spark, {"": values})
    ).save(f"{tmp_path}/fitted")
    [model] = PipelineModel.load(f"{tmp_path}/fitted").stages
    rows = model.inverse(
        model.transform(
            create_samples_df(spark, {"": [3.0, 499.0, 500.0, float("inf")]})
        )
    ).collect()
    assert model.spec == SPEC and [row[2] for row in sorted(rows)] == [
        3.0,
        499.0,
        499.0,
        None,
    ]


def test_incremental_merges_match_full_fit_and_are_idempotent(spark, tmp_path):
    for name in [*SAMPLES, "tied"]:
        StoredMargins(spark, str(tmp_path), SPEC).merge(
            name, create_samples_df(spark, {name: SAMPLES[name]})
        )
    merged = StoredMargins(spark, str(tmp_path), SPEC).margins()
    assert_same_rows(
        merged.table.frame.collect(),
        Margins.fit(create_samples_df(spark, SAMPLES), SPEC).table.frame.collect(),
    )
