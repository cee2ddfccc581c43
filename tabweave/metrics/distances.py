"""Exact distances between empirical cumulative distribution functions (CDFs).

``wasserstein`` is the area between two CDFs and ``ks`` is their maximum difference. The samples may
differ in size and contain ties. All computations use counts of distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, stack

from tabweave.functions.columns import col, quote, texts
from tabweave.functions.vectors import assemble_vector
from tabweave.metrics.ranked import RankComparator, pack_vectors
from tabweave.operators.lookups import join_range_index, build_range_index, lookup_join
from tabweave.operators.margins import unpivot_fields, value_counts
from tabweave.operators.ordering import scan_ordered
from tabweave.operators.sketches import QuantileGrid, cell_edges, cell_number
from tabweave.spec import TableSpec
from tabweave.workspace import Staged, run_concurrently, stage, get_max_task_rows

_EVEN_CUTS = 512
_CROSSES = "real_before + real < level AND level < following_real_before"


def union_real_and_synthetic(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Union both tables' model values with an ``is_real`` flag. A ``keep`` column missing from one table is null."""

    def tag_source(rows: DataFrame, is_real: bool) -> DataFrame:
        available_columns = [name for name in keep if name in rows.columns]
        return spec.model_values(rows, available_columns).withColumn(
            "is_real", lit(is_real)
        )

    return tag_source(real, True).unionByName(
        tag_source(synthetic, False), allowMissingColumns=True
    )


def count_values_by_source(
    real: DataFrame,
    synthetic: DataFrame,
    spec: TableSpec,
    by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> Staged:
    """Count the values of both tables in one pass, per ``is_real``, synthetic table (``by``) and ``within`` group."""
    combined_df = union_real_and_synthetic(
        real.drop(*by), synthetic, spec, [*by, *within]
    )
    return stage(value_counts(combined_df, spec, [*by, *within, "is_real"]))


def paired_distances(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    is_left: Column,
    at_most: float = math.inf,
) -> DataFrame:
    """Compare two samples within each group, returning ``n_left``, ``n_right``, ``wasserstein`` and ``ks``.

    Groups where either sample is empty are dropped. ``at_most`` is an upper bound on the row count, if known.
    """
    counts = rows.groupBy(*map(col, by), value.alias("x")).agg(
        count_if(is_left).alias("left"), count_if(~is_left).alias("right")
    )
    sums = {"left": col("left"), "right": col("right")}
    cumulative_df = scan_ordered(
        counts, by, ["x"], sums, following=["x"], at_most=at_most
    )
    cdf_diff = (
        "abs((left_before + left) / left_total - (right_before + right) / right_total)"
    )
    return (
        cumulative_df.filter("left_total > 0 AND right_total > 0")
        .groupBy(*map(col, by))
        .agg(
            expr("sum(left) AS n_left"),
            expr("sum(right) AS n_right"),
            expr(f"sum({cdf_diff} * coalesce(following_x - x, 0)) AS wasserstein"),
            expr(f"max({cdf_diff}) AS ks"),
        )
    )


def field_distances(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, at_most: float = math.inf
) -> DataFrame:
    """Compute :func:`paired_distances` for every continuous ``field_name``, with the real table on the left.

    Values are shuffled as packed arrays unless the row bound ``at_most`` shows that they fit in one task.
    """
    spark, fields = real.sparkSession, spec.continuous
    if at_most * len(fields) <= get_max_task_rows(spark):
        values = unpivot_fields(
            union_real_and_synthetic(real, synthetic, fields), fields, ["is_real"]
        )
        return paired_distances(
            values,
            ["field_name"],
            col("field_value"),
            col("is_real"),
            at_most * len(fields),
        )

    def pack_sample(rows: DataFrame) -> Staged:
        # Stage first: generated rows come from a Python worker, and packing in the same task would need a second one.
        return pack_vectors(
            stage(fields.model_values(rows)).frame,
            assemble_vector(fields.names),
            len(fields),
        )

    comparator = RankComparator(
        *run_concurrently(
            spark, partial(pack_sample, real), partial(pack_sample, synthetic)
        ),
        len(fields),
    )
    return (
        comparator.distances()
        .select(texts(fields.names)[F.col("entry")].alias("field_name"), "*")
        .drop("entry")
    )


def column_distances(
    counts: Staged, by: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Compare the continuous fields from :func:`count_values_by_source`, per synthetic table and ``within`` group.

    Returns the output of :func:`distances_to_real`, with ``field_name`` as an additional key.
    """
    columns = [
        *map(col, [*by, *within]),
        "field_name",
        "is_real",
        expr("field_value AS x"),
        expr("n_rows AS n"),
    ]
    continuous_counts = counts.view(
        lambda rows: rows.filter("field_value IS NOT NULL").select(*columns)
    )
    return distances_to_real(continuous_counts, by, [*within, "field_name"])


def sketched_column_distances(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`column_distances` with a few thousand bins per field to minimise the shuffle.

    Values are replaced by their bin mean. Bin edges at 1,000 real quantiles keep the ``ks`` error near
    0.002. Evenly spaced edges keep bins narrow in long tails, to which ``wasserstein`` is sensitive.
    """
    grid = QuantileGrid.fit(real, spec)
    stack_args = []
    for name, quantiles in grid.points.items():
        uniform_edges = (
            np.linspace(quantiles[0], quantiles[-1], _EVEN_CUTS)
            if len(quantiles)
            else []
        )
        stack_args += [
            lit(name),
            cell_number(
                col(name), cell_edges(np.concatenate([quantiles, uniform_edges]))
            ),
            col(name),
        ]
    stacked = stack(lit(len(grid.spec)), *stack_args).alias("field_name", "cell", "x")
    binned_df = union_real_and_synthetic(
        real.drop(*by), synthetic, grid.spec, by
    ).select(*map(col, by), "is_real", stacked)
    # Clamp the mean: rounding could move it outside a bin of equal values and break ties between the two samples.
    bin_mean = expr("least(greatest(avg(x), min(x)), max(x)) AS x")
    counts = binned_df.groupBy(*map(col, by), "field_name", "is_real", "cell").agg(
        bin_mean, count("*").alias("n")
    )
    return distances_to_real(counts.drop("cell"), by, ["field_name"])


def distances_to_real(
    counts: DataFrame | Staged, by: Sequence[str], on: Sequence[str]
) -> DataFrame:
    """Compare many synthetic samples with one real sample, without replicating the real data.

    ``counts`` holds the count ``n`` of each distinct value ``x`` in a sample. Its ``is_real`` rows form one
    real sample per ``on`` key; the rest form one synthetic sample per ``by`` and ``on`` key. Returns ``n_real``,
    ``n_synthetic``, ``wasserstein`` and ``ks`` per synthetic sample. Both distances are null without real rows.

    A sample's CDF is constant between consecutive values. The area between that segment and the real
    CDF is derived from the real CDF's integral at both endpoints and at the single point where they
    may cross. The cost therefore scales with the sum of the real and synthetic value counts rather than
    their product. Offsets and extreme outliers do not reduce precision; see :func:`_build_real_cdf`.
    """
    counts, keys = stage(counts), [*by, *on]
    real_cdf = _build_real_cdf(counts, on)

    def build_synthetic_cdf() -> DataFrame:
        joined_df = lookup_join(
            counts.frame.filter("NOT is_real").drop("is_real"), real_cdf, [*on, "x"]
        )
        lead_columns = ["x", "real_before", "to_x", "to_area"]
        steps_df = scan_ordered(
            joined_df,
            keys,
            ["x"],
            {"n": col("n")},
            following=lead_columns,
            at_most=counts.n_rows,
        )
        return steps_df.withColumn(
            "level", expr("double(n_before + n) * real_total / n_total")
        )

    def build_real_rank_index() -> Staged:
        keep = [*map(col, on), expr("x AS x_cross"), expr("area AS area_cross")]
        return build_range_index(real_cdf, keep, "real_before", "real", "block_width")

    crossings_df = _with_crossings(
        *run_concurrently(
            real_cdf.frame.sparkSession, build_synthetic_cdf, build_real_rank_index
        ),
        on,
    )
    segment_area = f"""CASE
        WHEN following_x IS NULL THEN 0
        WHEN following_real_before = real_before + real THEN abs(real_before + real - level) * (following_x - x)
        ELSE abs(real_before + real - level) * (from_x - x)
            + abs(following_real_before - level) * (following_x - following_to_x)
            + if({_CROSSES},
                abs(level * (x_cross - from_x) - (area_cross - from_area))
                    + abs(following_to_area - area_cross - level * (following_to_x - x_cross)),
                abs(following_to_area - from_area - level * (following_to_x - from_x)))
    END"""
    cdf_diff = "greatest(abs(real_before + real - level), abs(real_before - double(n_before) * real_total / n_total))"
    sample_stats = crossings_df.groupBy(*map(col, keys)).agg(
        expr("max(real_total) AS n_real"),
        expr("sum(n) AS n_synthetic"),
        expr(f"sum({segment_area}) AS _inner"),
        expr("if(min(real_before) > 0, min(area), NULL) AS _first"),
        expr("if(max(real_before + real - real_total) < 0, max(lack), NULL) AS _last"),
        expr(f"try_divide(max({cdf_diff}), max(real_total)) AS ks"),
    )
    # Add the area of any real tails below the sample's minimum and above its maximum.
    endpoints_df = real_cdf.frame.groupBy(*map(col, on)).agg(
        expr("min(area) AS _lowest"), expr("max(lack) AS _highest")
    )
    tail_area = "coalesce(_first - _lowest, 0) + coalesce(_highest - _last, 0)"
    wasserstein = expr(f"try_divide(_inner + {tail_area}, n_real) AS wasserstein")
    return sample_stats.join(endpoints_df, list(on), "left").select(
        *map(col, keys), "n_real", "n_synthetic", wasserstein, "ks"
    )


def _build_real_cdf(counts: Staged, on: Sequence[str]) -> Staged:
    """Compute the real counts at and below each value ``x`` of any sample, and two integrals from the real median.

    ``area`` integrates the cumulative real count up to ``x``, and ``lack`` integrates the total minus that count.
    Both sum rectangles between adjacent values, outwards from the median. This preserves precision: only
    differences between values are used, and an outlier's rectangle is added last.

    For an interval that starts or ends at ``x``, the outermost rectangle is handled separately because it may be
    very large. The rest starts at ``from_x`` or ends at ``to_x``, with integrals ``from_area`` and ``to_area``.
    """
    real_counts = counts.frame.groupBy(*map(col, on), "x").agg(
        expr("sum(if(is_real, n, 0)) AS real")
    )
    sums = {"real": col("real"), "values": expr("int(real > 0)")}
    median_split_df = scan_ordered(
        real_counts, on, ["x"], sums, ["x"], ["x"], counts.n_rows
    ).selectExpr(
        "*",
        "if(2 * (real_before + real) >= real_total, 1, -1) AS side",
        "side * x AS outwards",
        "CASE WHEN side < 0 THEN following_x WHEN 2 * real_before >= real_total THEN previous_x ELSE x END AS inner_x",
        "real_before + if(side < 0, real, 0) AS height",
    )
    increments = {
        "area": "height * (x - inner_x)",
        "lack": "(real_total - height) * (x - inner_x)",
    }
    sums = {name: expr(increment) for name, increment in increments.items()}
    return stage(
        scan_ordered(
            median_split_df, [*on, "side"], ["outwards"], sums, at_most=counts.n_rows
        ).selectExpr(
            *map(quote, [*on, "x", "real", "real_before", "real_total"]),
            *(
                f"{name}_before + {increment} AS {name}"
                for name, increment in increments.items()
            ),
            "greatest(x, inner_x) AS from_x",
            "greatest(area, area_before) AS from_area",
            "least(x, inner_x) AS to_x",
            "least(area, area_before) AS to_area",
            "real_total div greatest(1, values_total) + 1 AS block_width",
        )
    )


def _with_crossings(steps_df: DataFrame, index: Staged, on: Sequence[str]) -> DataFrame:
    """Add ``x_cross`` and ``area_cross`` for the point where the real CDF crosses a synthetic CDF step."""
    join_keys = {
        **{name: col(name) for name in on},
        "_block": expr("floor(level) div block_width"),
    }
    if index.is_small:
        return join_range_index(steps_df, index, join_keys, "floor(level)")
    # Few steps have a crossing, so join only those to reduce the shuffle.
    steps_df = stage(steps_df).frame
    crossings_df = join_range_index(
        steps_df.filter(_CROSSES), index, join_keys, "floor(level)"
    )
    return crossings_df.unionByName(
        steps_df.filter(f"({_CROSSES}) IS NOT TRUE"), allowMissingColumns=True
    )
