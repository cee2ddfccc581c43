"""Validate and load field specs stored in a table with one row per field.

The columns are ``field_id``, ``spec_name``, ``source_table``, ``field_no``, ``field_name``,
``data_type``, ``decimal_places``, ``datetime_format``, ``provider`` and ``provider_args`` (JSON).
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, row_number, when

from tabweave.operators.cleaning import count_missing_values
from tabweave.spec import DEFAULT_DECIMAL_PLACES, ROLES, Field, FieldType, TableSpec

# Stored specs are shared with other tools, so datetime formats are restricted to numeric directives.
_UNPORTABLE_CODE = "%(?![YmdHMS])"


def validate_specs(specs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each stored field and assign its ``field_role`` and ``status``.

    The status is the first of ``unknown_type``, ``no_such_column``, ``repeated_field`` and
    ``bad_format`` that applies, otherwise ``ok``. Valid fields also get ``role_index`` (their position among
    the spec's fields of that role), ``places`` and ``n_missing`` (the number of missing values in the source).
    """
    missing_counts = reduce(
        DataFrame.unionByName,
        (
            count_missing_values(df).withColumn("source_table", lit(name))
            for name, df in tables.items()
        ),
    )
    field_counts = specs.groupBy("spec_name", "field_name").agg(
        count("*").alias("n_mentions")
    )
    data_type = col("data_type")
    datetime_format = col("datetime_format")
    role = coalesce(
        *(
            when(data_type == field_type.value, role)
            for field_type, role in ROLES.items()
        )
    )
    status = (
        when(role.isNull(), "unknown_type")
        .when(col("n_missing").isNull(), "no_such_column")
        .when(col("n_mentions") > 1, "repeated_field")
        .when(
            (role == "dt")
            & (datetime_format.isNull() | datetime_format.rlike(_UNPORTABLE_CODE)),
            "bad_format",
        )
        .otherwise("ok")
    )
    # The broadcast side has one row per column of the source tables.
    validated_df = (
        specs.join(broadcast(missing_counts), ["source_table", "field_name"], "left")
        .join(field_counts, ["spec_name", "field_name"])
        .withColumns({"field_role": role, "status": status})
    )
    is_valid = col("status") == "ok"
    # Window partitions stay small: valid fields are distinct source columns, and each invalid field gets its own.
    role_window = Window.partitionBy(
        "spec_name", "field_role", when(~is_valid, col("field_id"))
    )
    decimal_places = when(data_type == FieldType.INTEGER.value, 0).when(
        data_type == FieldType.DECIMAL.value,
        coalesce("decimal_places", lit(DEFAULT_DECIMAL_PLACES)),
    )
    return validated_df.select(
        "field_id",
        "spec_name",
        "field_name",
        "field_role",
        "status",
        when(
            is_valid, row_number().over(role_window.orderBy("field_no", "field_id")) - 1
        ).alias("role_index"),
        when(is_valid, decimal_places).alias("places"),
        when(is_valid, col("n_missing")).alias("n_missing"),
    )


def load_spec(specs: DataFrame, name: str) -> TableSpec:
    """Load the stored spec called ``name``. Raise ``ValueError`` if it is missing or invalid."""
    rows = (
        specs.filter(col("spec_name") == name).orderBy("field_no", "field_id").collect()
    )
    if not rows:
        raise ValueError(f"there is no spec {name!r}")
    return TableSpec(
        Field(
            row.field_name,
            row.data_type,
            row.decimal_places,
            row.datetime_format,
            row.provider,
            json.loads(row.provider_args or "{}"),
        )
        for row in rows
    )
