"""Rank-based normal scores computed from the input itself, for when no fitted model is needed afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, rank

from tabweave.functions.columns import add_codegen_barrier, col
from tabweave.functions.normal import with_normal_quantile
from tabweave.operators.lookups import lookup_join
from tabweave.operators.margins import Margins
from tabweave.spec import TableSpec
from tabweave.workspace import Staged, stage, get_max_task_rows


def normal_scores(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace each continuous value with the standard normal quantile of ``average_rank / (n + 1)``."""
    return Margins.fit(df, spec.continuous).transform(df, seen=True)


def normal_scores_by(
    data: DataFrame | Staged, spec: TableSpec, group_by: Sequence[str]
) -> DataFrame:
    """Compute :func:`normal_scores` of model values per group, and add the group size as ``n_rows``.

    Groups that fit in one task are ranked with window functions, using a single shuffle for all fields.
    The few oversized groups are ranked separately from their value counts.
    """
    data, fields = stage(data), spec.continuous
    max_task_rows = get_max_task_rows(data.frame.sparkSession)
    sizes_df = data.frame.groupBy(*map(col, group_by)).agg(count("*").alias("n_rows"))
    if (
        data.n_rows <= max_task_rows
        or not (
            large_groups := stage(sizes_df.filter(F.col("n_rows") > max_task_rows))
        ).n_rows
    ):
        return _scores_by_windows(data.frame, fields, group_by)
    joined_df = lookup_join(data.frame, large_groups, group_by)
    small_df = joined_df.filter("n_rows IS NULL").drop("n_rows")
    large_df = joined_df.filter("n_rows IS NOT NULL")
    return _scores_by_windows(small_df, fields, group_by).unionByName(
        Margins.fit(large_df, fields, group_by).transform(large_df, seen=True)
    )


def _scores_by_windows(
    df: DataFrame, fields: TableSpec, group_by: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*map(col, group_by))
    ranks = {}
    for name in fields.names:
        # The running count includes all tied rows, so it equals their maximum rank.
        ordered_window = group_window.orderBy(col(name))
        ranks[name] = (
            rank().over(ordered_window) + count("*").over(ordered_window)
        ) / 2
    scored_df = df.withColumns({**ranks, "n_rows": count("*").over(group_window)})
    for name in fields.names:
        scored_df = with_normal_quantile(
            add_codegen_barrier(scored_df), col(name) / expr("n_rows + 1"), name
        )
    return scored_df
