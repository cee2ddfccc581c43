"""Measure synthetic row novelty: a table of copied real rows or duplicates can still score well on every distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

from tabweave.functions.columns import col
from tabweave.spec import TableSpec


def novelty(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count total (``n_synthetic``), distinct (``n_distinct``) and copied (``n_copied``) rows per synthetic table.

    A row is copied if it matches a real row on all modelled fields. ``n_exposed`` counts the copied
    real rows that are unique and could therefore re-identify a person. Both tables are deduplicated
    before the join to avoid fan-out.
    """
    fields = spec.modelled
    row_key = struct(*map(col, fields.names)).alias("_content")
    real_counts = (
        fields.model_values(real).groupBy(row_key).agg(count("*").alias("n_real"))
    )
    synthetic_counts = (
        fields.model_values(synthetic, by)
        .groupBy(*map(col, by), row_key)
        .agg(count("*").alias("n"))
    )
    return (
        synthetic_counts.join(real_counts, "_content", "left")
        .groupBy(*map(col, by))
        .agg(
            expr("sum(n) AS n_synthetic"),
            expr("count(*) AS n_distinct"),
            expr("sum(if(n_real > 0, n, 0)) AS n_copied"),
            expr("count_if(n_real = 1) AS n_exposed"),
        )
    )
