"""Derive per-epoch history, schedules and early stopping points from the raw logs of many training runs.

Step logs have one entry per batch (``w_est``, ``d_loss``, ``g_loss``), and check logs have one per
validation (``swd``). Entries can arrive late or duplicated, and a restarted run logs some again, so
each batch or check is deduplicated by keeping its highest ``entry_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    when,
)

from tabweave.functions.numeric import finite_or_null
from tabweave.operators.lookups import lookup_join
from tabweave.operators.ordering import scan_ordered
from tabweave.operators.series import (
    HIGH_SIGNAL,
    LOW_SIGNAL,
    MAX_MISSES,
    MIN_GAIN,
    WORST_DISTANCE,
    fold_series,
    ema_step_sql,
)
from tabweave.workspace import stage

EPOCH = ["run_id", "epoch"]

# Defaults for runs that leave these settings unset.
DEFAULT_PATIENCE = 320
DEFAULT_CRITIC_STEPS = 4


def get_latest_entries(
    log_df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    counted: bool = False,
) -> DataFrame:
    """Return the latest ``entry_id`` per ``key`` with its ``value_cols``, even if they are null.

    If ``counted`` is set, also add ``n_entries``, the number of distinct entry IDs.
    """
    agg_exprs = [
        F.max("entry_id").alias("entry_id"),
        *(max_by(name, log_df["entry_id"]).alias(name) for name in value_cols),
    ]
    if counted:
        agg_exprs.append(count_distinct(log_df["entry_id"]).alias("n_entries"))
    return log_df.groupBy(*key).agg(*agg_exprs)


def epoch_history(steps_df: DataFrame) -> DataFrame:
    """Aggregate step logs to one row per run and epoch, with counts and the means of the finite values."""
    batches_df = get_latest_entries(
        steps_df, [*EPOCH, "batch_no"], ["w_est", "d_loss", "g_loss"], counted=True
    )
    w_est, d_loss, g_loss = (
        finite_or_null(col(name)) for name in ("w_est", "d_loss", "g_loss")
    )
    return batches_df.groupBy(*EPOCH).agg(
        count("*").alias("n_batches"),
        F.sum(col("n_entries") - 1).alias("n_replaced"),
        avg(w_est).alias("w_distance"),
        avg(d_loss).alias("d_loss"),
        count(g_loss).alias("n_g_steps"),
        coalesce(F.sum(g_loss), lit(0.0)).alias("g_loss_sum"),
    )


def replay_critic_schedule(steps_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each epoch's smoothed distance, resulting critic step count and loss per generator step."""
    history_df = (
        epoch_history(steps_df)
        .select(*EPOCH, "w_distance", "n_batches", "g_loss_sum")
        .dropna()
    )
    max_critic_steps = when(col("n_critic_initial") >= 1, col("n_critic_initial"))
    epochs_df = _with_setting(
        history_df, runs_df, max_critic_steps, DEFAULT_CRITIC_STEPS
    )
    ema_sql = ema_step_sql("state.w_smooth", "row.w_distance")
    n_critic_sql = f"coalesce(state.n_critic, row.setting) + int({ema_sql} < {LOW_SIGNAL}D) - int({ema_sql} > {HIGH_SIGNAL}D)"
    init_sql = "(double(NULL) AS w_smooth, int(NULL) AS n_critic)"
    step_sql = f"({ema_sql} AS w_smooth, least(row.setting, greatest(1, {n_critic_sql})) AS n_critic)"
    return fold_series(epochs_df, ["run_id"], ["epoch"], init_sql, step_sql).selectExpr(
        *EPOCH,
        "w_distance",
        "state.*",
        "g_loss_sum / greatest(1, n_batches / state.n_critic) AS g_loss",
    )


def find_adversarial_stops(steps_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's early stopping point and best epoch, maximising the smoothed, negated critic loss."""
    history_df = epoch_history(steps_df).select(*EPOCH, "d_loss").dropna()
    epochs_df = _with_setting(history_df, runs_df, col("patience"), DEFAULT_PATIENCE)
    states_df = _track_plateau(
        epochs_df,
        ema_step_sql("state.loss", "row.d_loss"),
        "row.setting",
        "double('inf')",
    )
    return _get_final_states(states_df).selectExpr(
        "run_id",
        "stopped",
        "last_epoch",
        "misses",
        "best_epoch",
        "0D - best AS best_value",
    )


def find_validation_stops(checks_df: DataFrame) -> DataFrame:
    """Return each run's early stopping point and the checkpoint to restore, minimising the holdout distance."""
    return _get_final_states(_track_validation_checks(checks_df)).selectExpr(
        "run_id",
        "stopped",
        "n_steps AS n_checks",
        "last_epoch",
        "misses",
        "best_epoch",
        "best AS best_swd",
    )


def get_saved_checkpoints(checks_df: DataFrame) -> DataFrame:
    """Return the checks that set a new best before their run stopped; ``is_best`` flags the last one per run."""
    checkpoints = stage(
        _track_validation_checks(checks_df)
        .filter("epoch = state.best_epoch")
        .drop("state")
    )
    with_next_df = scan_ordered(checkpoints, ["run_id"], ["epoch"], following=["epoch"])
    return with_next_df.selectExpr(*EPOCH, "swd", "following_epoch IS NULL AS is_best")


def _track_validation_checks(checks_df: DataFrame) -> DataFrame:
    latest_df = get_latest_entries(checks_df, EPOCH, ["swd"]).select(*EPOCH, "swd")
    return _track_plateau(
        latest_df, "row.swd", str(MAX_MISSES + 1), f"{WORST_DISTANCE}D"
    )


def _track_plateau(
    epochs_df: DataFrame, loss_sql: str, patience_sql: str, initial_best_sql: str
) -> DataFrame:
    """Follow a ``loss`` as :class:`~tabweave.operators.series.Plateau` does. Once ``stopped``, the state stays."""
    improved_sql = f"abs({loss_sql}) < double('inf') AND {loss_sql} < coalesce(state.best, {initial_best_sql}) - {MIN_GAIN}D"
    misses_sql = f"if({improved_sql}, 0, state.misses + 1)"
    state_exprs = {
        "loss": ("double(NULL)", loss_sql),
        "best": ("double(NULL)", f"if({improved_sql}, {loss_sql}, state.best)"),
        "best_epoch": ("int(NULL)", f"if({improved_sql}, row.epoch, state.best_epoch)"),
        "last_epoch": ("int(NULL)", "row.epoch"),
        "n_steps": ("0L", "state.n_steps + 1"),
        "misses": ("0", misses_sql),
        "stopped": ("false", f"{misses_sql} >= {patience_sql}"),
    }
    init_sql, step_sql = (
        ", ".join(f"{sql[i]} AS {name}" for name, sql in state_exprs.items())
        for i in (0, 1)
    )
    return fold_series(
        epochs_df,
        ["run_id"],
        ["epoch"],
        f"({init_sql})",
        f"if(state.stopped, state, ({step_sql}))",
    )


def _get_final_states(states_df: DataFrame) -> DataFrame:
    return (
        states_df.groupBy("run_id")
        .agg(max_by("state", "epoch").alias("state"))
        .select("run_id", "state.*")
    )


def _with_setting(
    history_df: DataFrame, runs_df: DataFrame, setting: Column, default: int
) -> DataFrame:
    return lookup_join(
        history_df,
        runs_df.select("run_id", setting.alias("setting")).dropna(),
        ["run_id"],
    ).fillna({"setting": default})
