"""Running sums, lag and lead over ordered groups, without sorting a large group in one task.

A window function processes each group in a single task. To handle skew, rows are first range-partitioned
on (group, order) into *slices* of roughly equal size. Windows run within each slice, and the few groups
that span several slices are corrected using a carryover table with at most two rows per slice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from tabweave.functions.columns import col, evaluate_once
from tabweave.workspace import Staged, get_broadcast_threshold, stage, get_max_task_rows

_SAMPLES_PER_SLICE = 32


def scan_ordered(
    data: DataFrame | Staged,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    at_most: float = math.inf,
) -> DataFrame:
    """Add running sums and lag/lead columns per group, in ascending ``order_by`` (must be unique per group).

    Each entry of ``sums`` adds ``<name>_before``, the sum over the group's preceding rows, and
    ``<name>_total``. The columns in ``previous`` and ``following`` must not contain nulls. Their lag
    and lead values are added as ``previous_<name>`` and ``following_<name>``.

    The input is staged to get its row count, unless it is grouped and the upper bound ``at_most`` fits in one task.
    """
    sums = dict(sums or {})
    df = data.frame if isinstance(data, Staged) else data
    max_task_rows = get_max_task_rows(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not group_by or at_most > max_task_rows:
        data = stage(data)
        df, at_most = data.frame, data.n_rows
    if group_by and at_most <= max_task_rows:
        return df.repartition(cores, *map(col, group_by)).select(
            "*", *_build_window_columns(group_by, order_by, sums, previous, following)
        )

    n_slices = max(math.ceil(at_most / max_task_rows), cores)
    sliced_df = _with_slices(data, group_by, order_by, n_slices)
    slice_keys = [*group_by, "_slice"]
    partitioned_df = sliced_df.drop("_at_edge").repartitionById(n_slices, "_slice")
    partial_df = partitioned_df.select(
        "*", *_build_window_columns(slice_keys, order_by, sums, previous, following)
    )

    carryover_df = _compute_slice_carryover(
        sliced_df.filter("_at_edge"), group_by, order_by, sums, previous, following
    )
    can_broadcast = 4 * n_slices * data.n_bytes / max(
        data.n_rows, 1
    ) <= get_broadcast_threshold(df.sparkSession)
    joined_df = partial_df.join(
        carryover_df.hint("broadcast" if can_broadcast else "merge"),
        _piece_join_condition(slice_keys),
        "left",
    )
    carryover = F.col("_carried")
    lag_lead_cols = [
        *(f"previous_{name}" for name in previous),
        *(f"following_{name}" for name in following),
    ]
    merged_cols = {name: coalesce(col(name), carryover[name]) for name in lag_lead_cols}
    for name in sums:
        merged_cols[f"{name}_before"] = col(f"{name}_before") + coalesce(
            carryover[f"{name}_before"], lit(0)
        )
        merged_cols[f"{name}_total"] = coalesce(
            carryover[f"{name}_total"], col(f"{name}_total")
        )
    return joined_df.withColumns(merged_cols).drop("_slice", "_piece", "_carried")


def number_rows(
    data: DataFrame | Staged,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``, and the group size as ``<output_col>_total``."""
    return scan_ordered(
        data, group_by, order_by, {output_col: lit(1)}
    ).withColumnRenamed(f"{output_col}_before", output_col)


def _piece_join_condition(slice_keys: Sequence[str]) -> Column:
    """Build a null-safe join condition on ``slice_keys``. Struct comparison treats null fields as equal."""
    return struct(*map(col, slice_keys)) == F.col("_piece")


def _build_window_columns(
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: Sequence[str],
    following: Sequence[str],
    prefixes: tuple[str, str] = ("", ""),
) -> list[Column]:
    """Build the sum, lag and lead window expressions. ``prefixes`` apply to the lag and lead input columns."""
    window = Window.partitionBy(*map(col, group_by)).orderBy(*map(col, order_by))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return [
        *(
            coalesce(F.sum(weight).over(preceding_window), lit(0)).alias(
                f"{name}_before"
            )
            for name, weight in sums.items()
        ),
        *(
            F.sum(weight).over(full_window).alias(f"{name}_total")
            for name, weight in sums.items()
        ),
        *(
            lag(col(prefixes[0] + name)).over(window).alias(f"previous_{name}")
            for name in previous
        ),
        *(
            lead(col(prefixes[1] + name)).over(window).alias(f"following_{name}")
            for name in following
        ),
    ]


def _compute_slice_carryover(
    boundary_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    """Compute cross-slice sums and lag/lead values (``_carried``) for each (group, slice) key (``_piece``).

    Only the first and last group of a slice can cross its boundaries, so the result has at most two rows per slice.
    """
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*map(col, order_by))
    slice_stats_df = boundary_df.groupBy(*map(col, group_by), "_slice").agg(
        *(F.sum(weight).alias(name) for name, weight in sums.items()),
        *(max_by(col(name), sort_key).alias(f"_last_{name}") for name in previous),
        *(min_by(col(name), sort_key).alias(f"_first_{name}") for name in following),
    )
    carryover_cols = _build_window_columns(
        group_by,
        ["_slice"],
        {name: col(name) for name in sums},
        previous,
        following,
        ("_last_", "_first_"),
    )
    return slice_stats_df.select(
        struct(*map(col, group_by), "_slice").alias("_piece"),
        struct(*carryover_cols).alias("_carried"),
    )


def _with_slices(
    staged: Staged, group_by: Sequence[str], order_by: Sequence[str], n_slices: int
) -> DataFrame:
    """Add ``_slice``, a range partition ID on (group, order), and ``_at_edge``, which flags boundary groups.

    Boundaries come from a few sampled keys per slice and are inlined as literals, so task retries are deterministic.
    """
    group_key = struct(
        lit(0).alias("g"),
        *(col(name).alias(f"g{i}") for i, name in enumerate(group_by)),
    )
    sort_key = struct(
        group_key.alias("group"),
        *(col(name).alias(f"o{i}") for i, name in enumerate(order_by)),
    )
    fraction = min(1.0, max(n_slices, 64) * _SAMPLES_PER_SLICE / max(staged.n_rows, 1))
    sample_df = staged.frame.sample(fraction, seed=0).agg(
        sort_array(collect_list(sort_key)).alias("keys")
    )
    starts_slice = f"i > 0 AND i * {n_slices}L div size(keys) > (i - 1) * {n_slices}L div size(keys)"
    bounds_df = sample_df.selectExpr(
        f"filter(keys, (key, i) -> {starts_slice}) AS cuts"
    )
    bounds_json, n_bounds = bounds_df.selectExpr(
        "to_json(cuts)", "size(cuts)"
    ).collect()[0]
    bounds = from_json(lit(bounds_json), bounds_df.schema["cuts"].dataType)
    slice_id = col("_slice")

    # Binary search with one projection per step. Unlike a higher-order function, this supports codegen.
    sliced_df = staged.frame.withColumns({"_key": sort_key, "_slice": lit(0)})
    for step in (1 << power for power in reversed(range(n_bounds.bit_length()))):
        reached_bound = get(bounds, slice_id + (step - 1)) <= col("_key")
        sliced_df = sliced_df.withColumn(
            "_slice", slice_id + when(reached_bound, step).otherwise(0)
        )
    at_lower, at_upper = (
        get(bounds, index)["group"].eqNullSafe(group_key)
        for index in (slice_id - 1, slice_id)
    )
    return sliced_df.withColumn("_at_edge", evaluate_once(at_lower | at_upper)).drop(
        "_key"
    )
