"""Refine generated synthetic rows by rejection sampling against a critic (Azadi et al. 2019)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, percentile_approx

from tabweave.functions.columns import col, double_array_literal
from tabweave.functions.draws import row_seed, uniform
from tabweave.functions.vectors import assemble_vector
from tabweave.metrics.classifiers import (
    HOLDOUT_FRACTION,
    area_under_curve,
    encode_tables,
    fit_log_odds,
)
from tabweave.metrics.dependence import spearman_difference
from tabweave.metrics.ranked import RankComparator, pack_vectors
from tabweave.operators.series import PlateauDetector
from tabweave.sources import files
from tabweave.sources.commits import CommitLog
from tabweave.spec import TableSpec
from tabweave.workspace import Staged, run_concurrently, stage


@dataclass(frozen=True)
class RefinementConfig:
    """Rejection sampling settings.

    Each round accepts about ``keep_share`` of its rows or more. The result retains at least ``min_share`` of the pool.
    """

    rounds: int = 3
    keep_share: float = 0.42
    min_share: float = 0.05
    seed: int = 42


class Refinement:
    """A refinement run, checkpointed to a directory so that it can resume after the last completed round.

    Each round trains a critic to distinguish real rows from the remaining candidates, then accepts each candidate
    with probability proportional to its odds of being real. Rounds are compared by their ``gap``: the mean
    Kolmogorov-Smirnov distance plus the mean difference of Spearman correlations. Round 0 is the unfiltered pool.
    """

    def __init__(
        self,
        real: DataFrame,
        pool: DataFrame,
        spec: TableSpec,
        key: str,
        folder: str,
        config: RefinementConfig = RefinementConfig(),
    ) -> None:
        self.spark = pool.sparkSession
        self.pool = pool
        self.key = key
        self.folder = folder
        self.config = config
        self.names = spec.continuous.names
        files.pin_settings(
            self.spark,
            f"{folder}/settings.json",
            {"config": asdict(config), "spec": spec.to_records()},
        )
        self.kept = CommitLog(self.spark, f"{folder}/kept")
        raw_vector = assemble_vector(self.names)
        input_dfs = (
            spec.modelled.model_values(df, [key]).withColumn("_values", raw_vector)
            for df in (real, pool)
        )
        self.rows = stage(
            encode_tables(*input_dfs, spec, [key, "_values"], products=True)
        ).frame

    def run(self, stop_after: int | None = None) -> DataFrame:
        """Run the remaining rounds, up to round ``stop_after``, and return the pool rows accepted by the best one."""
        reports = self.reports()
        plateau = PlateauDetector(patience=1)
        best_round = 0
        for round_no in range(
            min(self.config.rounds, stop_after or self.config.rounds) + 1
        ):
            if round_no == len(reports):
                reports.append(self._play(round_no))
            too_few_rows = reports[round_no]["n_rows"] < max(
                1, self.config.min_share * reports[0]["n_rows"]
            )
            if too_few_rows or not plateau.update(reports[round_no]["gap"]):
                break
            best_round = round_no
        return (
            self.pool.join(
                self.kept.read([best_round]).select(self.key), self.key, "left_semi"
            )
            if best_round
            else self.pool
        )

    def reports(self) -> list[dict]:
        """Load each completed round's report: ``n_rows``, hold-out ``auc``, distances in ``columns`` and ``gap``."""
        file_names = files.glob_paths(self.spark, f"{self.folder}/reports", "*.json")
        return [
            files.read_json(self.spark, f"{self.folder}/reports/{name}")
            for name in file_names
        ]

    def _after(self, round_no: int) -> DataFrame:
        return (
            self.rows.filter("is_real").unionByName(self.kept.read([round_no]))
            if round_no
            else self.rows
        )

    def _values(self, rows: DataFrame) -> Staged:
        return pack_vectors(rows, F.col("_values"), len(self.names))

    @cached_property
    def _real_values(self) -> Staged:
        return self._values(self.rows.filter("is_real"))

    def _play(self, round_no: int) -> dict:
        auc = self._thin(round_no) if round_no else None
        remaining_df = (
            self.kept.read([round_no]) if round_no else self.rows.filter("NOT is_real")
        )
        comparator = RankComparator(
            self._real_values, self._values(remaining_df), len(self.names)
        )
        distances, spearman_diff = run_concurrently(
            self.spark,
            comparator.distances().collect,
            lambda: spearman_difference(comparator),
        )
        report = {
            "round_no": round_no,
            "n_rows": distances[0].n_right if distances else 0,
            "auc": auc,
            "columns": {
                self.names[row.entry]: {"wasserstein": row.wasserstein, "ks": row.ks}
                for row in sorted(distances)
            },
            "gap": (
                np.mean([row.ks for row in distances]) + spearman_diff
                if distances
                else None
            ),
        }
        files.write_json(
            self.spark, f"{self.folder}/reports/{round_no:04d}.json", report
        )
        return report

    def _thin(self, round_no: int) -> float | None:
        """Run one round of rejection sampling, commit the accepted rows and return the critic's hold-out AUC."""
        df = self._after(round_no - 1)
        is_real = F.col("is_real")
        seed_col = row_seed(
            self.config.seed, f"refinement {round_no}", is_real, self.key
        )
        is_holdout = uniform(seed_col, "holdout") < HOLDOUT_FRACTION
        log_odds = fit_log_odds(df.filter(~is_holdout), is_real)
        scored_df = stage(
            df.filter(is_holdout | ~is_real).withColumn("log_odds", log_odds)
        ).frame

        def commit_accepted_rows() -> None:
            candidates_df = scored_df.filter(~is_real)
            quantile_probs = double_array_literal(np.arange(0.5, 200) / 200)
            quantiles = candidates_df.agg(
                percentile_approx("log_odds", quantile_probs)
            ).collect()[0][0]
            accept_prob = exp(
                F.col("log_odds")
                - _find_acceptance_threshold(quantiles, self.config.keep_share)
            )
            self.kept.commit(
                round_no,
                candidates_df.filter(uniform(seed_col, "keep") < accept_prob).select(
                    *map(col, df.columns)
                ),
            )

        def compute_holdout_auc() -> float | None:
            return (
                area_under_curve(
                    scored_df.filter(is_holdout), F.col("log_odds"), is_real
                )
                .collect()[0]
                .auc
            )

        return run_concurrently(self.spark, commit_accepted_rows, compute_holdout_auc)[
            1
        ]


def _find_acceptance_threshold(
    log_odds: Sequence[float], min_acceptance_rate: float
) -> float:
    """Find the highest log-odds threshold that accepts at least ``min_acceptance_rate`` of the rows.

    Rows at or above the threshold are always accepted. It is rounded down to a multiple of 0.25
    so that small errors in the approximate quantiles rarely affect the result.
    """
    quantiles = np.array(log_odds)
    acceptance_rates = np.exp(np.minimum(quantiles - quantiles[:, None], 0)).mean(
        axis=1
    )
    return math.floor(4 * quantiles[acceptance_rates >= min_acceptance_rate].max()) / 4
