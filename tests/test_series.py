"""Test stateful update rules, both in isolation and across multiple series of varying length."""

import math

import pandas as pd

from tabweave.operators.series import (
    HysteresisController,
    PlateauDetector,
    EmaSmoother,
    fold_series,
    validation_plateau,
    with_ema,
)
from tabweave.operators.training_logs import (
    get_saved_checkpoints,
    find_validation_stops,
)
from tests.support import assert_same_rows


def test_ema_is_initialized_with_first_value():
    smoother = EmaSmoother(rate=0.5)
    assert [smoother.update(x) for x in (4.0, 0.0, 4.0)] == [4.0, 2.0, 3.0]


def test_hysteresis_level_changes_only_outside_deadband_and_is_clamped():
    controller = HysteresisController(limit=3, low=0.1, high=0.9)
    assert [controller.update(x) for x in (0.0, 1.0, 0.9, 1.0, 1.0, 0.1, 0.0)] == [
        3,
        2,
        2,
        1,
        1,
        1,
        2,
    ]


def test_plateau_detector_ignores_negligible_and_non_finite_improvements():
    plateau = PlateauDetector(patience=4)
    assert [plateau.update(x) for x in (1.0, 1.0, 0.9, 0.89995, None, -math.inf)] == [
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    assert (plateau.best, plateau.misses, plateau.exhausted) == (0.9, 3, False)
    assert not plateau.update(math.nan) and plateau.exhausted


def test_early_stopping_triggers_only_after_exceeding_max_misses():
    plateau = validation_plateau(max_misses=2)
    assert [plateau.update(None) or plateau.exhausted for _ in range(3)] == [
        False,
        False,
        True,
    ]


def test_ema_matches_pandas_for_long_and_short_series(spark, either_plan):
    lengths = {"long": 130, "two full legs": 80, None: 41, "single": 1}
    records = [
        (name, 3 * i, math.sin(i))
        for name, length in lengths.items()
        for i in range(length)
    ]
    df = spark.createDataFrame(records[::-1], "name string, step int, x double")
    smoothed = (
        pd.Series([math.sin(i) for i in range(130)]).ewm(alpha=0.1, adjust=False).mean()
    )
    expected = [(*record, float(smoothed[record[1] // 3])) for record in records]
    assert_same_rows(
        with_ema(df, ["name"], ["step"], "x", "smoothed").collect(), expected
    )


def test_task_sized_series_is_folded_without_python_udf(spark):
    df = spark.range(200_000).selectExpr("0 AS name", "id AS step")
    folded_df = fold_series(df, ["name"], ["step"], "0L", "state + row.step")
    assert folded_df.where("state = step * (step + 1) div 2").count() == 200_000
    assert "Arrow" not in folded_df._jdf.queryExecution().toString()


def test_early_stop_persists_across_later_chunks(spark, either_plan):
    def simulate_swd(epoch, best_epoch):
        return 0.0 if epoch == 150 else 10 - min(epoch, best_epoch) / 100

    best_epochs = {1: 19, 2: 30, 3: 149}
    records = [
        (run, epoch, epoch, simulate_swd(epoch, best))
        for run, best in best_epochs.items()
        for epoch in range(1, 151)
    ]
    validation_df = spark.createDataFrame(
        records, "run_id long, epoch int, entry_id long, swd double"
    )
    expected = [
        (1, True, 40, 40, 21, 19, 9.81),
        (2, True, 51, 51, 21, 30, 9.7),
        (3, False, 150, 150, 0, 150, 0.0),
    ]
    assert_same_rows(find_validation_stops(validation_df).collect(), expected)
    checkpoints = get_saved_checkpoints(validation_df).collect()
    assert len(checkpoints) == 19 + 30 + 150 and sorted(
        row.epoch for row in checkpoints if row.is_best
    ) == [19, 30, 150]
