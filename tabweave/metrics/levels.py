"""Compare the categorical fields of synthetic tables with the real ones.

``by`` lists the columns that identify each synthetic table. All computations use level counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tabweave.functions.columns import col
from tabweave.functions.numeric import jensen_shannon_term, relative_entropy
from tabweave.operators.lookups import lookup_join, repeat_rows
from tabweave.operators.margins import Margins, value_counts
from tabweave.spec import TableSpec
from tabweave.workspace import Staged, run_concurrently, stage, stage_all

_LEVEL_KEY = ["field_name", "level_text"]


def level_counts(rows: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for each group, categorical ``field_name`` and ``level_text``."""
    return value_counts(rows, spec.categorical, by).drop("field_value")


def align_levels(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return both tables' counts and proportions per real level, with 0 for levels missing from a synthetic table."""
    margins, synthetic_counts = run_concurrently(
        real.sparkSession,
        lambda: Margins.fit(real, spec.categorical),
        lambda: stage(
            level_counts(synthetic, spec, by).withColumnRenamed("n_rows", "n_synthetic")
        ),
    )
    real_levels = margins.table.part(
        lambda table: table.selectExpr(
            *_LEVEL_KEY, "code", "n_rows AS n_real", "n_rows / n_total AS real_share"
        )
    )
    sizes = synthetic_counts.frame.groupBy(*map(col, by), "field_name").agg(
        F.sum("n_synthetic").alias("size")
    )
    n_levels = coalesce(
        *(
            when(F.col("field_name") == name, margins.n_levels(name))
            for name in margins.spec.names
        )
    )
    expected_levels = lookup_join(
        repeat_rows(sizes, n_levels, "code"), real_levels, ["field_name", "code"]
    )
    return (
        lookup_join(expected_levels, synthetic_counts, [*by, *_LEVEL_KEY])
        .fillna({"n_synthetic": 0})
        .select(
            *by,
            *_LEVEL_KEY,
            "n_real",
            "n_synthetic",
            "real_share",
            expr("n_synthetic / size AS synthetic_share"),
        )
    )


def compare_levels(counts: Staged, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`level_divergences` for the categorical fields in the output of ``count_values_by_source``."""
    real = counts.part(
        lambda rows: rows.filter("is_real AND level_text IS NOT NULL").select(
            *_LEVEL_KEY, "n_rows"
        )
    )
    synthetic = counts.part(
        lambda rows: rows.filter("NOT is_real AND level_text IS NOT NULL")
    )
    return level_divergences(real, synthetic, by)


def level_divergences(
    real: Staged, synthetic: Staged, by: Sequence[str] = ()
) -> DataFrame:
    """Compute divergences between two outputs of :func:`level_counts`, per synthetic table and field.

    ``kl`` is the Kullback-Leibler divergence KL(real || synthetic) divided by ``n_levels``. It is null
    (infinite) if any real levels are missing, as counted by ``n_absent``. ``smoothed_kl`` applies add-one
    smoothing to the synthetic counts. ``jsd`` is the Jensen-Shannon divergence in nats. All three are null
    without real rows. Missing levels are accounted for using totals, so no rows are materialised for them.
    """
    counts = synthetic.frame
    keys = [*by, "field_name"]
    field_stats = real.frame.groupBy("field_name").agg(
        expr("sum(n_rows) AS n_real"),
        expr("count(*) AS n_levels"),
        expr("ln(sum(n_rows)) - sum(n_rows * ln(n_rows)) / sum(n_rows) AS entropy"),
    )
    sizes = counts.groupBy(*map(col, keys)).agg(F.sum("n_rows").alias("size"))
    joined_df = lookup_join(
        counts,
        real.part(lambda levels: levels.selectExpr(*_LEVEL_KEY, "n_rows AS real")),
        _LEVEL_KEY,
    )
    # The broadcast side has one row per declared field.
    level_stats = lookup_join(joined_df, sizes, keys, probes=counts).join(
        broadcast(field_stats), "field_name", "left"
    )

    p = expr("coalesce(real, 0) / n_real")
    q = expr("n_rows / size")
    observed_totals = level_stats.groupBy(
        *map(col, keys), "n_real", "n_levels", "entropy", "size"
    ).agg(
        count("real").alias("n_present"),
        coalesce(F.sum("real"), lit(0)).alias("real_present"),
        F.sum(relative_entropy(p, q)).alias("kl"),
        F.sum(relative_entropy(p, expr("(n_rows + 1) / (size + n_levels)"))).alias(
            "smoothed"
        ),
        F.sum(-relative_entropy(p, lit(1.0))).alias("entropy_present"),
        F.sum(jensen_shannon_term(p, q)).alias("jsd"),
    )
    absent_proportion = expr("(n_real - real_present) / n_real")
    has_all_levels = expr("n_present = n_levels")
    absent_kl = absent_proportion * expr("ln(size + n_levels)") - expr(
        "entropy - entropy_present"
    )
    return observed_totals.select(
        *map(col, keys),
        expr("coalesce(n_real, 0) AS n_real"),
        expr("size AS n_synthetic"),
        expr("coalesce(n_levels, 0) AS n_levels"),
        expr("coalesce(n_levels, 0) - n_present AS n_absent"),
        when(has_all_levels, expr("kl / n_levels")).alias("kl"),
        (
            (F.col("smoothed") + when(has_all_levels, 0.0).otherwise(absent_kl))
            / F.col("n_levels")
        ).alias("smoothed_kl"),
        (F.col("jsd") + absent_proportion * (math.log(2) / 2)).alias("jsd"),
    )


def cramers_v(rows: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Compute Cramér's V (``v``) for each pair ``field_a``, ``field_b``; null if either has a single level.

    Empty cells of the contingency table contribute to the statistic but are never materialised.
    """
    pairs = [
        struct(
            lit(a.name).alias("field_a"),
            lit(b.name).alias("field_b"),
            a.model_value(rows).alias("a"),
            b.model_value(rows).alias("b"),
        )
        for a, b in combinations(spec.categorical, 2)
    ]
    if not pairs:
        raise ValueError("association needs at least two categorical fields")
    keys = [*by, "field_a", "field_b"]
    pairs_df = rows.select(*map(col, by), inline(array(*pairs)))
    contingency_df = stage(
        pairs_df.groupBy(*keys, "a", "b").agg(expr("double(count(*)) AS observed"))
    ).frame

    groupings = {"n": keys, "n_a": [*keys, "a"], "n_b": [*keys, "b"]}
    totals = stage_all(
        *(
            contingency_df.groupBy(*on).agg(F.sum("observed").alias(name))
            for name, on in groupings.items()
        )
    )
    with_totals = contingency_df
    for table, on in zip(totals, groupings.values(), strict=True):
        with_totals = lookup_join(with_totals, table, on, probes=contingency_df)

    # An empty cell contributes its expected count to chi-squared, and all expected counts sum to n.
    chi2 = "sum(pow(observed - n_a * n_b / n, 2) / (n_a * n_b / n)) + greatest(0, max(n * n) - sum(n_a * n_b)) / max(n)"
    n_levels = "round(least(sum(observed / n_a), sum(observed / n_b)))"
    return with_totals.groupBy(*keys).agg(
        expr(f"sqrt(try_divide({chi2}, max(n) * ({n_levels} - 1))) AS v")
    )


def association_differences(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``v_real``, ``v_synthetic`` and their absolute difference ``gap`` for each pair of fields."""
    join_keys = ["field_a", "field_b"]
    real_v, synthetic_v = run_concurrently(
        real.sparkSession,
        lambda: cramers_v(real, spec),
        lambda: cramers_v(synthetic, spec, by),
    )
    # The broadcast side has one row per pair of declared fields.
    joined_df = synthetic_v.join(
        broadcast(real_v.withColumnRenamed("v", "v_real")), join_keys, "left"
    )
    return joined_df.select(
        *by,
        *join_keys,
        "v_real",
        expr("v AS v_synthetic"),
        expr("abs(v_real - v) AS gap"),
    )
