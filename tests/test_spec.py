"""Test how field definitions determine column roles, schema validation and row completeness."""

import math

import pytest

from tabweave import Field, FieldType, TableSpec
from tabweave.operators.cleaning import (
    filter_complete_rows,
    parse_complete_rows,
    count_dropped_rows,
)

SPEC = TableSpec(
    [
        Field("seen", FieldType.DATETIME, datetime_format="%Y-%m-%d"),
        Field("note", FieldType.STRING),
        Field("open", FieldType.BOOLEAN),
        Field("weight", FieldType.DECIMAL, decimal_places=1),
        Field("kind", FieldType.CATEGORICAL),
        Field("size", FieldType.INTEGER),
    ]
)
SCHEMA = "seen string, note string, open boolean, weight double, kind string, size int, undeclared int"


def test_field_order_within_each_role():
    assert SPEC.continuous.names == ["weight", "size", "seen"]
    assert SPEC.categorical.names == ["open", "kind"]
    assert SPEC.strings.names == ["note"]


def test_invalid_field_definitions_are_rejected():
    with pytest.raises(ValueError, match="needs a datetime_format"):
        Field("seen", FieldType.DATETIME)
    with pytest.raises(ValueError, match="more than once"):
        SPEC + [Field("size", FieldType.DECIMAL)]
    with pytest.raises(ValueError, match="not a valid"):
        Field("size", "float")


def test_schema_validation_rejects_missing_columns_and_type_mismatches(spark):
    df = spark.createDataFrame([], SCHEMA)
    SPEC.check(df)
    with pytest.raises(
        ValueError, match="weight is missing; size is declared int but holds string"
    ):
        SPEC.check(df.drop("weight").withColumn("size", df.note))


def test_spec_round_trips_without_serializing_callables():
    assert TableSpec.from_records(SPEC.to_records()) == SPEC
    spec = TableSpec(
        [Field("note", FieldType.STRING, provider=str, provider_args={"object": 1})]
    )
    assert TableSpec.from_records(spec.to_records(), {"note": str}) == spec
    with pytest.raises(ValueError, match="callable provider"):
        TableSpec.from_records(spec.to_records())


def test_drops_rows_with_missing_or_invalid_value_in_any_column(spark):
    valid_row = {
        "seen": "1970-01-02",
        "note": "",
        "open": True,
        "weight": 1.5,
        "kind": "a",
        "size": 1,
        "undeclared": 0,
    }
    invalid_overrides = [
        {"undeclared": None},
        {"weight": math.nan},
        {"weight": -math.inf},
        {"seen": None},
        {"seen": ""},
    ]
    df = spark.createDataFrame(
        [valid_row, *({**valid_row, **override} for override in invalid_overrides)],
        SCHEMA,
    )
    assert [row.asDict() for row in filter_complete_rows(df, SPEC).collect()] == [
        valid_row
    ]
    assert [row.asDict() for row in parse_complete_rows(df, SPEC).collect()] == [
        {**valid_row, "seen": 86400.0}
    ]
    assert count_dropped_rows(df, SPEC).first().asDict() == {
        "n_rows": 6,
        "n_missing": 4,
        "n_bad_date": 1,
        "n_complete": 1,
    }
