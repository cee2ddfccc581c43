"""Tests that a training round does not incur driver or scheduler overhead for every shard."""

import numpy as np
import pytest

from tabweave import Field, FieldType, TableSpec
from tabweave.synthesizers import LatentConfig
from tabweave.synthesizers.base import Source
from tabweave.synthesizers.training import TrainingSet

SPEC = TableSpec([Field("x", FieldType.DECIMAL)])


@pytest.fixture(scope="module", params=[40, 100])
def data(spark, request):
    metadata, clean_df = Source.clean(
        spark.range(2000).selectExpr("id", "sin(id) AS x"), SPEC, SPEC, ["id"]
    )
    return TrainingSet.prepare(
        metadata, clean_df, SPEC, ["id"], LatentConfig(shard_rows=1800 // request.param)
    )


def test_driver_collects_single_result_weighted_by_row_count(data, monkeypatch):
    dataframe_cls = type(data.holdout)
    collected_tables = []
    to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls,
        "toArrow",
        lambda df: collected_tables.append(to_arrow(df)) or collected_tables[-1],
    )
    actual = data.run_round(
        1,
        lambda batches, _: {"square": np.mean(np.vstack(list(batches)) ** 2, axis=0)},
        8,
    )
    expected = data.margins.table.frame.selectExpr(
        "sum(n_rows * score * score) / sum(n_rows)"
    ).first()[0]
    assert actual["square"] == pytest.approx([expected], rel=1e-6)
    assert [len(table) for table in collected_tables] == [1]


def test_each_task_trains_multiple_shards(data):
    assert data.shards.frame.rdd.getNumPartitions() == 4
