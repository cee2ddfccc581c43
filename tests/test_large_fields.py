"""High-cardinality fields are not materialized or indexed unnecessarily."""

import pytest
from pyspark.sql.functions import col

from tabweave import Field, FieldType, TableSpec, workspace
from tabweave.operators.margins import Margins
from tests.support import assert_same_rows, settings

SPEC = TableSpec(Field(name, FieldType.DECIMAL) for name in ("many", "few", "fewer"))
LOW_BROADCAST_THRESHOLD_CONF = {workspace.BROADCAST_BYTES_KEY: "20000"}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(4000).selectExpr(
        "id", "if(id % 4 = 0, 2000, id) AS many", "id % 7 AS few", "id % 3 AS fewer"
    )


@pytest.fixture
def stored_lengths(monkeypatch):
    """Record the row count of every staged DataFrame."""
    row_counts = []
    original_getter = workspace.Observation.get.fget
    spy = property(
        lambda observation: row_counts.append(original_getter(observation)["n_rows"])
        or original_getter(observation)
    )
    monkeypatch.setattr(workspace.Observation, "get", spy)
    return row_counts


def test_size_check_does_not_materialize_high_cardinality_field(
    spark, rows, stored_lengths
):
    margins = Margins.fit(rows, SPEC)
    subset_df = rows.filter("id < 50")
    expected = margins.transform(subset_df, seen=True).collect()
    stored_lengths.clear()
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_same_rows(margins.transform(subset_df, seen=True).collect(), expected)
    assert max(stored_lengths) == 50


def test_small_lookup_does_not_index_every_value(spark, rows, stored_lengths):
    margins = Margins.fit(rows, SPEC)
    position_fns = dict.fromkeys(SPEC.names, lambda _: col("at"))
    # Cover the first and last positions, both sides of a block boundary, and the edges and middle of a long run of ties.
    positions = [0, 0, 1, 511, 512, 1499, 1500, 2100, 2499, 2500, 3998, 3999, None]
    positions_df = spark.createDataFrame(
        [(position,) for position in positions], "at bigint"
    )
    expected = (
        Margins(margins.table, SPEC).values_at(positions_df, position_fns).collect()
    )
    stored_lengths.clear()
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_same_rows(
            margins.values_at(
                positions_df, position_fns, at_most=len(positions)
            ).collect(),
            expected,
        )
    assert max(stored_lengths) < margins.table.n_rows / 4
