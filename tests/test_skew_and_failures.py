"""Test that core operators return complete results with bounded partition sizes under data skew and task failures."""

import math
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, spark_partition_id

from tabweave import Field, FieldType, TableSpec
from tabweave.operators.cleaning import stage_complete_rows
from tabweave.operators.lookups import lookup_join, map_cells, repeat_rows
from tabweave.operators.ordering import number_rows, scan_ordered
from tabweave.operators.sampling import (
    holdout_size,
    is_held_out,
    with_group_holdouts,
    with_row_key,
)
from tabweave.workspace import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, stage
from tests.support import assert_same_rows, settings

AQE_DISABLED_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("by", [["group"], []])
def test_ordered_scan_matches_sequential_scan_per_group(spark, either_plan, by):
    groups = (
        ["hot"] * 300
        + [None] * 90
        + [f"g{i // 3}" for i in range(60)]
        + ["", "\U0001f4f1"]
    )
    records = [
        (group, i * 7919 % 1009 - 500.5, i % 5) for i, group in enumerate(groups)
    ]
    df = spark.createDataFrame(records, "group string, x double, weight long")

    def get_group_key(record):
        return repr(record[0]) if by else ""

    expected = []
    for _, group_records in groupby(
        sorted(records, key=lambda record: (get_group_key(record), record[1])),
        get_group_key,
    ):
        names, xs, weights = zip(*group_records)
        prefix_sums = accumulate([0, *weights])
        totals = [sum(weights)] * len(xs)
        expected += zip(
            names, xs, weights, prefix_sums, totals, [None, *xs], [*xs[1:], None]
        )
    scanned_df = scan_ordered(
        df, by, ["x"], {"w": col("weight")}, previous=["x"], following=["x"]
    )
    assert_same_rows(scanned_df.collect(), expected)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_number_rows_handles_empty_and_single_row_input(spark, n_rows):
    assert (
        number_rows(spark.range(n_rows), [], ["id"], "place").collect()
        == [(0, 0, 1)] * n_rows
    )


def test_skewed_group_is_sorted_across_partitions(spark):
    df = spark.range(30_000).withColumn("group", expr("if(id % 3 = 0, -1, id div 10)"))
    with settings(spark, {TASK_ROWS_KEY: "2000"}):
        assert (
            get_max_partition_rows(
                stage(number_rows(df, ["group"], ["id"], "place")).frame
            )
            < 3000
        )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(spark, hot_key):
    df = spark.range(0, 30_000, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(-1, 20_000).selectExpr("id AS key", "2 * id AS value")
    with settings(
        spark, {TASK_ROWS_KEY: "500", BROADCAST_BYTES_KEY: "1000", **AQE_DISABLED_CONF}
    ):
        joined_df = stage(lookup_join(df, lookup_df, ["key"])).frame
        assert get_max_partition_rows(joined_df) < 5000
        assert_same_rows(
            joined_df.collect(), df.join(lookup_df, "key", "left").collect()
        )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark, capsys):
    lookup_df = spark.range(10).withColumn("text", expr("repeat('x', 1000)"))
    for threshold, is_broadcast in ((20_000, True), (10_000, False)):
        with settings(spark, {BROADCAST_BYTES_KEY: str(threshold)}):
            assert (
                "Broadcast"
                in get_query_plan(
                    lookup_join(spark.range(100), lookup_df, ["id"]), capsys
                )
            ) == is_broadcast


@pytest.mark.parametrize(
    "value",
    ["array(text)", "array(array(text))", "map(1, text)", "array(struct(text))"],
)
def test_size_estimate_includes_nested_strings(spark, value):
    df = (
        spark.range(10)
        .selectExpr("repeat('é', 500) AS text")
        .selectExpr(f"{value} AS `odd.name`")
    )
    assert 10_000 < stage(df).n_bytes < 12_000


def test_map_cells_avoids_shuffle_for_single_column(spark, capsys):
    df = spark.range(5).selectExpr("id", "-id AS `odd.name`")
    mapped_df = map_cells(
        df,
        [col("id") + 1],
        [],
        lambda cells_df: cells_df.withColumn("_result", 2 * col("_cell")),
    )
    assert "Exchange" not in get_query_plan(mapped_df, capsys)
    assert sorted(mapped_df.collect()) == [(i, -i, [2 * i + 2]) for i in range(5)]


def test_repeat_rows_spreads_large_fanout_across_partitions(spark):
    df = spark.createDataFrame(
        [("many", 400_000), ("one", 1), ("none", 0), ("odd", -1), ("null", None)],
        "k string, n int",
    )
    repeated_df = stage(repeat_rows(df, col("n"), "i")).frame
    summary_df = repeated_df.groupBy("k").agg(
        count("*"), count_distinct("i"), F.min("i"), F.max("i")
    )
    assert sorted(summary_df.collect()) == [
        ("many", 400_000, 400_000, 0, 399_999),
        ("one", 1, 1, 0, 0),
    ]
    assert get_max_partition_rows(repeated_df) < 200_000


@pytest.mark.parametrize(
    ("n_rows", "share", "size"),
    [(100, 0.07, 7), (3, 0.2, 1), (5, 0.0, 0), (100_001, 0.2, 20_001)],
)
def test_holdouts_have_exact_sizes(spark, n_rows, share, size):
    staged = stage(spark.range(n_rows))
    assert (
        staged.frame.filter(is_held_out(staged, ["id"], share, seed=1)).count()
        == holdout_size(n_rows, share)
        == size
    )


def test_stratified_holdouts_have_exact_sizes(spark, either_plan):
    df = spark.range(116).selectExpr(
        "id", "CASE WHEN id < 100 THEN 'even' WHEN id < 101 THEN 'one' END AS side"
    )
    holdout_df = with_group_holdouts(df, ["side"], ["id"], 0.2, seed=1).filter(
        "held_out"
    )
    assert dict(holdout_df.groupBy("side").count().collect()) == {
        "even": 20,
        "one": 1,
        None: 3,
    }


def test_duplicate_rows_get_unique_keys(spark):
    keyed_df = with_row_key(spark.range(1000).selectExpr("id % 2 AS x"), "key")
    assert keyed_df.groupBy("x").agg(count_distinct("key")).orderBy("x").collect() == [
        (0, 500),
        (1, 500),
    ]


def test_task_retry_does_not_change_rows_or_counts(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    df = spark.createDataFrame(
        pa.table({"x": [1.0, math.nan, None, 2.0] * 25_000})
    ).repartition(2)
    spec = TableSpec([Field("x", FieldType.DECIMAL)])
    staged, counts = stage_complete_rows(
        df.mapInArrow(fail_at_end_of_first_attempt, df.schema), spec, spec
    )
    assert (
        staged.n_rows
        == staged.frame.count()
        == counts["n_complete"]
        == counts["n_missing"]
        == 50_000
    )
