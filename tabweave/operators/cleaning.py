"""Find, count and drop incomplete rows.

A row is complete when no column, declared or not, is null, NaN or infinite and every declared
datetime parses. Empty strings do not count as missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tabweave.functions.columns import col, evaluate_once
from tabweave.functions.numeric import is_finite
from tabweave.spec import TableSpec
from tabweave.workspace import Staged, spread_scan, stage


def is_complete(df: DataFrame, spec: TableSpec) -> Column:
    """Return a boolean column, never null, that is true for complete rows."""
    return _has_no_missing_values(df) & _has_valid_dates(df, spec)


def filter_complete_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the complete rows unchanged. Raises ``ValueError`` if the schema does not match ``spec``."""
    spec.check(df)
    return df.filter(is_complete(df, spec))


def parse_complete_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the complete rows with datetimes converted to UTC epoch seconds, parsing each value only once."""
    spec.check(df)
    date_fields = spec.with_roles("dt")
    parsed_df = df.filter(_has_no_missing_values(df))
    for field in date_fields:
        parsed_df = parsed_df.withColumn(
            field.name, evaluate_once(field.model_value(df))
        )
    return parsed_df.filter(_all(col(name).isNotNull() for name in date_fields.names))


def observe_complete_rows(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, Observation]:
    """Return the complete rows and the :func:`count_dropped_rows` metrics, observed by the first action on them.

    Write the rows without an intervening shuffle: a task retried upstream of a shuffle would be counted twice.
    """
    spec.check(df)
    return _observe_and_filter(_with_validity_flags(df, spec))


def stage_complete_rows(
    df: DataFrame, spec: TableSpec, fields: TableSpec, keep_cols: Sequence[str] = ()
) -> tuple[Staged, dict[str, int]]:
    """Stage ``keep_cols`` and the model values of ``fields`` for the complete rows, and count the dropped rows."""
    spec.check(df)
    flagged_df = spread_scan(df.withColumn("_filled", _has_no_missing_values(df)))
    parsed_df = flagged_df.withColumns(
        {field.name: field.model_value(df) for field in spec.with_roles("dt")}
    )
    complete_df, observation = _observe_and_filter(
        parsed_df.withColumn("_dated", _has_valid_dates(parsed_df, spec))
    )
    return stage(fields.model_values(complete_df, keep_cols)), observation.get


def count_dropped_rows(
    df: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_rows`` per group, split into ``n_missing``, ``n_bad_date`` (no missing values) and ``n_complete``."""
    return (
        _with_validity_flags(df, spec).groupBy(*map(col, by)).agg(*_drop_count_exprs())
    )


def build_quality_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each column's nulls, non-finite numbers and invalid dates, and the rows dropped solely because of it.

    Rows are first aggregated by their combination of errors, so the table is scanned only once.
    """
    float_cols = _float_columns(df)
    date_cols = spec.with_roles("dt").names

    def classify_error(name: str) -> Column:
        error_type = when(col(name).isNull(), "null")
        if name in float_cols:
            error_type = error_type.when(~is_finite(col(name)), "non_finite")
        if name in date_cols:
            error_type = error_type.when(
                spec[name].model_value(df).isNull(), "bad_date"
            )
        return error_type.alias(name)

    patterns_df = df.groupBy(*map(classify_error, df.columns)).agg(
        count("*").alias("_rows")
    )
    # Add a zero-count row so that every column appears in the report even if the table is empty.
    patterns_df = patterns_df.unionByName(
        df.sparkSession.range(1).toDF("_rows"), allowMissingColumns=True
    )
    n_errors = array_size(array_compact(array(*map(col, df.columns))))
    long_df = patterns_df.withColumn("_faults", n_errors).unpivot(
        ["_rows", "_faults"], None, "field_name", "fault"
    )
    conditions = {
        "n_rows": "true",
        **{
            f"n_{error_type}": f"fault = '{error_type}'"
            for error_type in ("null", "non_finite", "bad_date")
        },
        "n_sole_fault": "fault IS NOT NULL AND _faults = 1",
        "n_complete": "_faults = 0",
    }
    count_exprs = [
        expr(f"sum(if({condition}, _rows, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
    return long_df.groupBy("field_name").agg(*count_exprs)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``field_name`` and its count of null or NaN values, ``n_missing``."""
    float_cols = _float_columns(df)
    column_counts = [
        struct(
            lit(name).alias("field_name"),
            count_if(
                col(name).isNull() | (isnan(col(name)) if name in float_cols else False)
            ).alias("n_missing"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_counts).alias("report")).select(inline("report"))


def _float_columns(df: DataFrame) -> set[str]:
    return {
        column.name
        for column in df.schema
        if isinstance(column.dataType, (DoubleType, FloatType))
    }


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def _has_no_missing_values(df: DataFrame) -> Column:
    float_cols = _float_columns(df)
    return _all(
        is_finite(col(name)) if name in float_cols else col(name).isNotNull()
        for name in df.columns
    )


def _has_valid_dates(df: DataFrame, spec: TableSpec) -> Column:
    return _all(field.model_value(df).isNotNull() for field in spec.with_roles("dt"))


def _with_validity_flags(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumns(
        {"_filled": _has_no_missing_values(df), "_dated": _has_valid_dates(df, spec)}
    )


def _observe_and_filter(flagged_df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        flagged_df.observe(observation, *_drop_count_exprs())
        .filter("_filled AND _dated")
        .drop("_filled", "_dated"),
        observation,
    )


def _drop_count_exprs() -> list[Column]:
    return [
        expr("count(*) AS n_rows"),
        expr("count_if(NOT _filled) AS n_missing"),
        expr("count_if(_filled AND NOT _dated) AS n_bad_date"),
        expr("count_if(_filled AND _dated) AS n_complete"),
    ]
