"""Row-level validation of synthetic data against the real table before release."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tabweave.functions.columns import col
from tabweave.functions.numeric import is_finite
from tabweave.operators.cleaning import is_complete
from tabweave.operators.lookups import lookup_join
from tabweave.spec import TableSpec
from tabweave.workspace import stage_all


def validate_synthetic_rows(
    real_df: DataFrame, synthetic_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the synthetic rows unchanged, adding a ``status`` and the first modelled ``field_name`` that causes it.

    The first matching status applies: ``incomplete``; ``copied`` (equal to a real row, even an incomplete one, in
    all modelled fields); ``unknown_level`` and ``out_of_range`` (checked against the complete real rows); otherwise
    ``released``. Each row is validated independently of the other synthetic rows.
    """
    fields = spec.modelled
    fields.check(synthetic_df)
    aliases = {field.name: f"_value{i}" for i, field in enumerate(fields)}

    def build_value_cols(df: DataFrame) -> list[Column]:
        return [field.model_value(df).alias(aliases[field.name]) for field in fields]

    staged_real, staged_synthetic = stage_all(
        real_df.select(
            *build_value_cols(real_df), is_complete(real_df, spec).alias("is_complete")
        ),
        synthetic_df.select("*", *build_value_cols(synthetic_df)),
    )
    complete_df = staged_real.frame.filter("is_complete")
    distinct_real, *level_tables = stage_all(
        staged_real.frame.drop("is_complete")
        .distinct()
        .withColumn("_copied", lit(True)),
        *(
            complete_df.selectExpr(aliases[n], f"true AS _known{aliases[n]}").distinct()
            for n in fields.categorical.names
        ),
    )
    joined_df = lookup_join(
        staged_synthetic.frame, distinct_real, list(aliases.values())
    )
    for name, table in zip(fields.categorical.names, level_tables, strict=True):
        joined_df = lookup_join(
            joined_df, table, [aliases[name]], probes=staged_synthetic.frame
        )
    numeric_cols = {name: F.col(aliases[name]) for name in fields.continuous.names}
    min_max_exprs = [
        array(F.min(value), F.max(value)).alias(aliases[name])
        for name, value in numeric_cols.items()
    ]
    bounds = complete_df.agg(count("*"), *min_max_exprs).first()

    is_missing = {
        name: ~is_finite(numeric_cols[name]) if name in numeric_cols else isnull(alias)
        for name, alias in aliases.items()
    }
    status_expr = coalesce(
        *_build_status_exprs("incomplete", is_missing),
        *_build_status_exprs("copied", {None: F.col("_copied")}),
        *_build_status_exprs(
            "unknown_level",
            {
                name: isnull(f"_known{aliases[name]}")
                for name in fields.categorical.names
            },
        ),
        *_build_status_exprs(
            "out_of_range",
            {
                name: ~value.between(*bounds[aliases[name]])
                for name, value in numeric_cols.items()
            },
        ),
        *_build_status_exprs("released", {None: lit(True)}),
    )
    return joined_df.select(*map(col, synthetic_df.columns), inline(array(status_expr)))


def _build_status_exprs(
    status: str, conditions: Mapping[str | None, Column]
) -> list[Column]:
    return [
        when(
            condition,
            struct(
                lit(status).alias("status"),
                lit(name).cast("string").alias("field_name"),
            ),
        )
        for name, condition in conditions.items()
    ]
