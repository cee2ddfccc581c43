"""Helpers for column references, array literals, and controlling expression evaluation and codegen."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json, lit


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.expr(quote(name))


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated only once per row.

    Spark inlines a projected expression into the filters and lambdas that reference it, but does not
    inline through an explode.
    """
    return explode(array(expr))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitioning.

    Spark fuses a stage's operators into one method, and the JVM does not JIT-compile very large methods.
    Coalescing to more partitions than exist moves no data, but prevents the fusion.
    """
    return df.coalesce(2**31 - 1)


def double_array_literal(values: Iterable[float]) -> Column:
    """A constant ``array<double>``, handed to Spark in one piece rather than entry by entry."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def texts(values: Iterable[str]) -> Column:
    """Build a constant ``array<string>`` from a single JSON literal."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing a map type, which Spark cannot hash."""
    return [col(name) for name, dtype in df.dtypes if "map<" not in dtype]
