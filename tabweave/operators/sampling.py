"""Deterministic splits, shuffles and sampling. Results depend on the seed and row keys, never on partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    element_at,
    exp,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftright,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from tabweave.functions.columns import col
from tabweave.functions.draws import normal, row_seed, uniform
from tabweave.functions.numeric import clip
from tabweave.operators.lookups import lookup_join, repeat_rows
from tabweave.operators.margins import Margins, share_position
from tabweave.operators.ordering import number_rows
from tabweave.workspace import Staged, stage

# Log-variances are clipped to [-LOGVAR_LIMIT, LOGVAR_LIMIT].
LOGVAR_LIMIT = 6.0

_ROWS_PER_GENERATING_TASK = 2_000_000
_SELECTION_BITS = 14


def generate_row_numbers(spark: SparkSession, n_rows: int, start: int = 0) -> DataFrame:
    """Generate consecutive ``row_no`` values from ``start``, scaling the partition count with ``n_rows``."""
    if n_rows < 0:
        raise ValueError(f"cannot make {n_rows} rows")
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_GENERATING_TASK),
    )
    return spark.range(
        start, start + n_rows, numPartitions=n_partitions
    ).withColumnRenamed("id", "row_no")


def with_row_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a surrogate key by hashing each row's values and its index among duplicate rows."""
    columns = [col(column) for column in df.columns]
    indexed_df = repeat_rows(
        df.groupBy(*columns).agg(count("*").alias("_copies")), F.col("_copies"), "_copy"
    )
    return indexed_df.select(*columns, xxhash64(*columns, "_copy").alias(output_col))


def holdout_size(n_rows: int, fraction: float) -> int:
    """Return ``ceil(fraction * n_rows)`` using exact arithmetic (with doubles, 0.07 * 100 rounds up to 8)."""
    return math.ceil(Fraction(fraction).limit_denominator(10**6) * n_rows)


def is_held_out(
    staged: Staged, key: Sequence[str], fraction: float, seed: int
) -> Column:
    """Return a predicate that selects exactly :func:`holdout_size` random rows. ``key`` must be unique.

    The rows with the smallest key hashes are held out. Only the hash threshold is computed, so
    the rows are neither sorted nor shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a hold-out share lies between 0 and 1, not {fraction}")
    row_hash = row_seed(seed, "holdout", *key)
    n_holdout = holdout_size(staged.n_rows, fraction)
    if n_holdout == 0:
        return lit(False)
    return row_hash <= _find_kth_smallest(
        staged.frame.select(row_hash.alias("draw")), n_holdout, staged.n_rows
    )


def with_group_holdouts(
    df: DataFrame,
    group_by: Sequence[str],
    key: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Add a stratified ``held_out`` flag, true for exactly :func:`holdout_size` random rows per group."""
    ratio = Fraction(fraction).limit_denominator(10**6)
    numbered_df = number_rows(
        df.withColumn("_draw", row_seed(seed, "holdout", *key)),
        group_by,
        ["_draw", *key],
        "_place",
    )
    held_out = expr(
        f"_place * {ratio.denominator} < _place_total * {ratio.numerator} AS held_out"
    )
    return numbered_df.select(*map(col, df.columns), held_out)


def shuffle_into_batches(
    df: DataFrame,
    key: Sequence[str],
    epochs: int,
    batch_size: int,
    seed: int,
    drop_last: bool = False,
) -> DataFrame:
    """Emit each row once per ``epoch``, with ``row_no`` (its position in that epoch's random order) and ``batch_no``.

    ``in_short_batch`` flags rows in an incomplete final batch; ``drop_last`` filters them out.
    """
    repeated_df = df.withColumn("epoch", explode(sequence(lit(1), lit(epochs), lit(1))))
    hashed_df = repeated_df.withColumn(
        "_draw", row_seed(seed, "shuffle", "epoch", *key)
    )
    batches_df = number_rows(hashed_df, ["epoch"], ["_draw", *key], "row_no").select(
        "epoch",
        *map(col, df.columns),
        "row_no",
        expr(f"row_no div {batch_size} AS batch_no"),
        expr(f"row_no >= row_no_total - row_no_total % {batch_size} AS in_short_batch"),
    )
    return batches_df.filter("NOT in_short_batch") if drop_last else batches_df


def sample_by_frequency(
    df: DataFrame, margins: Margins, field_names: Sequence[str], seed_col: Column
) -> DataFrame:
    """Add each field, sampled independently from its fitted frequencies. For free text this is a bootstrap."""
    return margins.values_at(
        df, {name: share_position(uniform(seed_col, name)) for name in field_names}
    )


def sample_uniformly(
    df: DataFrame, margins: Margins, field_name: str, seed_col: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, sampled uniformly from the observed levels of ``field_name`` regardless of frequency."""
    levels = margins.table.part(
        lambda table: table.filter(
            (F.col("field_name") == field_name) & (F.col("n_rows") > 0)
        ).select(F.col("code").alias("_code"), F.col("level_text").alias(output_col))
    )
    sampled_df = df.withColumn(
        "_code", floor(uniform(seed_col, output_col) * margins.n_levels(field_name))
    )
    return lookup_join(sampled_df, levels, ["_code"]).drop("_code")


def clamped_logvar(logvar: Column) -> Column:
    """Clip each element of a log-variance vector to ``[-LOGVAR_LIMIT, LOGVAR_LIMIT]``."""
    return transform(logvar, lambda x: clip(x, -LOGVAR_LIMIT, LOGVAR_LIMIT))


def jitter(
    df: DataFrame, mean_col: str, logvar_col: str, seed_col: Column
) -> DataFrame:
    """Add ``sigma``, the standard deviations, and ``latent``, a Gaussian sample centred on each row's mean."""
    sigma_df = df.withColumn(
        "sigma", transform(clamped_logvar(col(logvar_col)), lambda x: exp(x / 2))
    )
    latent = transform(
        "sigma", lambda sigma, i: col(mean_col)[i] + sigma * normal(seed_col, i)
    )
    return sigma_df.withColumn("latent", latent)


def interpolate_pairs(
    df: DataFrame,
    group_by: Sequence[str],
    is_real_col: str,
    key: str,
    vector_col: str,
    seed: int,
) -> DataFrame:
    """Pair each group's real and synthetic rows by position in ``key`` order and interpolate their vectors.

    Returns ``real_<key>``, ``synthetic_<key>``, a uniform ``alpha`` and ``mixed``, which is
    ``alpha * real + (1 - alpha) * synthetic``. Unmatched rows are dropped.
    """
    numbered_df = stage(
        number_rows(
            df.select(*group_by, is_real_col, key, vector_col),
            [*group_by, is_real_col],
            [key],
            "place",
        )
    ).frame

    def select_side(condition: Column, name: str) -> DataFrame:
        return numbered_df.filter(condition).select(
            *group_by,
            "place",
            col(key).alias(f"{name}_{key}"),
            col(vector_col).alias(name),
        )

    pairs_df = select_side(col(is_real_col), "real").join(
        select_side(~col(is_real_col), "synthetic"), [*group_by, "place"]
    )
    alpha = F.col("alpha")
    interpolated = zip_with(
        "real",
        "synthetic",
        lambda real, synthetic: alpha * real + (1 - alpha) * synthetic,
    )
    return pairs_df.withColumn(
        "alpha", uniform(row_seed(seed, "mix", f"real_{key}"))
    ).select(f"real_{key}", f"synthetic_{key}", "alpha", interpolated.alias("mixed"))


def _find_kth_smallest(hashes_df: DataFrame, k: int, n_rows: int) -> int:
    """Return the ``k``-th smallest ``draw`` (1-based), using radix selection on its leading bits."""
    shift = 64
    while n_rows > 1 << _SELECTION_BITS and shift > 0:
        shift = max(
            0,
            shift - _SELECTION_BITS // 2 - (n_rows.bit_length() - _SELECTION_BITS) // 4,
        )
        prefix = shiftright("draw", shift)
        for bucket, n_rows in sorted(hashes_df.groupBy(prefix).count().collect()):
            if k <= n_rows:
                hashes_df = hashes_df.filter(prefix == bucket)
                break
            k -= n_rows
    if shift == 0:
        raise ValueError("the key of a split must not repeat")
    return hashes_df.agg(element_at(sort_array(collect_list("draw")), k)).collect()[0][
        0
    ]
