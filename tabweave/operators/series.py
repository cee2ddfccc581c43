"""Stateful metric trackers, and operators that apply such update rules to many series in parallel.

The trainers update the trackers online, one step at a time. :func:`fold_series` applies update rules
written in SQL to logs of any size, inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    expr,
    first,
    inline,
    sort_array,
    struct,
)

from tabweave.functions.columns import col, quote
from tabweave.operators.ordering import number_rows
from tabweave.sources.tables import write_table
from tabweave.workspace import Staged, make_staging_path, stage, get_max_task_rows

SMOOTHING_RATE = 0.1
MIN_GAIN = 1e-4
# The critic gets more steps while its smoothed distance is below LOW_SIGNAL, and fewer above HIGH_SIGNAL.
LOW_SIGNAL, HIGH_SIGNAL = 0.015, 0.04
# Stop early after more than MAX_MISSES checks without improvement. WORST_DISTANCE is the initial best value.
MAX_MISSES, WORST_DISTANCE = 20, 1e9

# Appending to an array copies it, so states are accumulated in chunks of this size.
_CHUNK_SIZE = 512


@dataclass
class EmaSmoother:
    """An exponential moving average, initialised with the first value."""

    rate: float = SMOOTHING_RATE
    value: float | None = None

    def update(self, x: float) -> float:
        """Update the average with ``x`` and return it."""
        self.value = (
            x if self.value is None else (1 - self.rate) * self.value + self.rate * x
        )
        return self.value


@dataclass
class PlateauDetector:
    """Counts steps since a loss last improved by more than ``min_gain``. To maximise a metric, negate it."""

    patience: int
    best: float = math.inf
    min_gain: float = MIN_GAIN
    misses: int = 0

    def update(self, loss: float | None) -> bool:
        """Record ``loss`` and return whether it is a new best. A missing or non-finite loss is no improvement."""
        improved = (
            loss is not None
            and math.isfinite(loss)
            and loss < self.best - self.min_gain
        )
        self.best, self.misses = (loss, 0) if improved else (self.best, self.misses + 1)
        return improved

    @property
    def exhausted(self) -> bool:
        """Whether the number of steps without improvement has reached ``patience``."""
        return self.misses >= self.patience


def validation_plateau(
    max_misses: int = MAX_MISSES, min_gain: float = MIN_GAIN
) -> PlateauDetector:
    """Create a detector for holdout distances that stops after more than ``max_misses`` checks without improvement."""
    return PlateauDetector(max_misses + 1, WORST_DISTANCE, min_gain)


@dataclass
class HysteresisController:
    """Keeps a level between 1 and ``limit``, raising it when a signal is below ``low`` and lowering it above ``high``."""

    limit: int
    low: float = LOW_SIGNAL
    high: float = HIGH_SIGNAL
    level: int = field(init=False)

    def __post_init__(self) -> None:
        self.level = self.limit

    def update(self, signal: float) -> int:
        """Update the level from ``signal`` and return it."""
        self.level = min(
            self.limit, max(1, self.level + (signal < self.low) - (signal > self.high))
        )
        return self.level


def ema_step_sql(average_sql: str, value_sql: str, rate: float = SMOOTHING_RATE) -> str:
    """Build SQL for one :class:`EmaSmoother` update. ``average_sql`` is the current average, initially null."""
    return f"coalesce({1 - rate!r}D * {average_sql} + {rate!r}D * {value_sql}, {value_sql})"


def fold_series(
    data: DataFrame | Staged,
    group_by: Sequence[str],
    order_by: Sequence[str],
    init_sql: str,
    step_sql: str,
) -> DataFrame:
    """Add ``state``, the result of folding each group's ordered rows up to and including the current row.

    ``init_sql`` gives the initial state, and ``step_sql`` computes the next one from ``state`` and the struct ``row``.
    The fold is sequential, so aggregate the input to one row per step first. A series too long for one
    task is processed in segments of bounded length, each starting from the previous segment's final state.
    """
    staged = stage(data)
    if _groups_fit_in_task(staged, group_by):
        return _fold_groups(staged.frame, group_by, order_by, init_sql, step_sql)

    spark = staged.frame.sparkSession
    staging_dir = make_staging_path(spark, "relay")
    segments_df = _with_segments(staged, group_by, order_by)
    segments_df.write.partitionBy("leg_no").parquet(f"{staging_dir}/steps")
    carryover_df = None
    for segment_no in count():
        segment_df = spark.read.schema(segments_df.drop("leg_no").schema).parquet(
            f"{staging_dir}/steps/leg_no={segment_no}"
        )
        results_df = write_table(
            _fold_groups(
                segment_df, group_by, order_by, init_sql, step_sql, carryover_df
            ),
            f"{staging_dir}/results/leg_no={segment_no}",
        )
        carryover_df = results_df.filter("_hands_on").select(
            *map(col, group_by), "state"
        )
        if carryover_df.isEmpty():
            return spark.read.parquet(f"{staging_dir}/results").drop(
                "_hands_on", "leg_no"
            )


def with_ema(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    rate: float = SMOOTHING_RATE,
) -> DataFrame:
    """Add ``output_col``, the exponential moving average of ``value_col`` within each series.

    The EMA is linear, so segments of a long series run in parallel. Each computes its partial average (``own``) and
    the decay factor for earlier segments (``weight``). A short fold over the segments then supplies the carryover.
    """
    staged = stage(df)
    value_sql = f"row.{quote(value_col)}"
    if _groups_fit_in_task(staged, group_by):
        return _fold_groups(
            staged.frame,
            group_by,
            order_by,
            "double(NULL)",
            ema_step_sql("state", value_sql, rate),
        ).withColumnRenamed("state", output_col)
    segment_keys = [*group_by, "leg_no"]
    partial_sql = ema_step_sql(
        "coalesce(state.own, if(row.leg_no > 0, 0D, NULL))", value_sql, rate
    )
    init_sql = "(double(NULL) AS own, 1D AS weight)"
    step_sql = f"({partial_sql} AS own, {1 - rate!r}D * state.weight AS weight)"
    partial_df = stage(
        _fold_groups(
            _with_segments(staged, group_by, order_by),
            segment_keys,
            order_by,
            init_sql,
            step_sql,
        )
    ).frame
    segment_ends_df = partial_df.filter("_hands_on").select(
        *map(col, group_by), expr("leg_no + 1 AS leg_no"), "state.*"
    )
    folded_df = fold_series(
        segment_ends_df, group_by, ["leg_no"], "0D", "row.own + row.weight * state"
    )
    carryover_df = folded_df.select(
        struct(*map(col, segment_keys)).alias("_leg"), F.col("state").alias("_before")
    )
    joined_df = partial_df.join(
        carryover_df, struct(*map(col, segment_keys)) == F.col("_leg"), "left"
    )
    return joined_df.select(
        *map(col, df.columns),
        expr("state.own + state.weight * coalesce(_before, 0)").alias(output_col),
    )


def _groups_fit_in_task(staged: Staged, group_by: Sequence[str]) -> bool:
    max_task_rows = get_max_task_rows(staged.frame.sparkSession)
    return (
        staged.n_rows <= max_task_rows
        or staged.frame.groupBy(*map(col, group_by))
        .count()
        .filter(F.col("count") > max_task_rows)
        .isEmpty()
    )


def _with_segments(
    staged: Staged, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the segment index ``leg_no``, and ``_hands_on``, which flags the last row of each non-final segment."""
    segment_size = get_max_task_rows(staged.frame.sparkSession)
    return number_rows(staged, group_by, order_by, "_step").select(
        *map(col, staged.frame.columns),
        expr(
            f"(_step + 1) % {segment_size} = 0 AND _step + 1 < _step_total AS _hands_on"
        ),
        expr(f"_step div {segment_size} AS leg_no"),
    )


def _fold_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    init_sql: str,
    step_sql: str,
    states_df: DataFrame | None = None,
) -> DataFrame:
    """Fold groups that each fit in one task, resuming from the group's state in ``states_df`` if provided."""
    record = struct(*map(col, dict.fromkeys([*order_by, *df.columns])))
    records_df = df.select(*map(col, group_by), record.alias("_record"))
    records_df = (
        records_df.withColumn("state", expr(init_sql))
        if states_df is None
        else records_df.unionByName(states_df, True)
    )
    series_df = records_df.groupBy(*map(col, group_by)).agg(
        sort_array(collect_list("_record")).alias("_rows"),
        first("state", ignorenulls=True).alias("_start"),
    )
    next_state_sql = f"transform(array(element_at(seen, -1)), state -> {step_sql})"
    chunk_states_sql = f"""slice(aggregate(
        slice(_rows, first_row, {_CHUNK_SIZE}), array(element_at(element_at(pieces, -1), -1)),
        (seen, row) -> concat(seen, {next_state_sql})), 2, {_CHUNK_SIZE})"""
    all_states_sql = f"""slice(flatten(aggregate(
        sequence(1, size(_rows), {_CHUNK_SIZE}), array(array(_start)),
        (pieces, first_row) -> concat(pieces, array({chunk_states_sql})))), 2, size(_rows))"""
    folded_df = series_df.withColumn("state", expr(all_states_sql)).select(
        inline(arrays_zip("_rows", "state"))
    )
    return folded_df.select(
        *(F.col("_rows")[name].alias(name) for name in df.columns), "state"
    )
