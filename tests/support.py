"""Helpers for comparing results, and brute-force reference implementations of the metrics."""

import math
from contextlib import contextmanager
from pathlib import Path
from statistics import NormalDist

import duckdb
import numpy as np
import pandas as pd

from tabweave.plans.catalog import SCHEMAS
from tabweave.plans.catalog_sql import CLEAN_PAYMENTS, LOANS_AND_CANDIDATES
from tabweave.sources.versions import current_version
from tabweave.workspace import BROADCAST_BYTES_KEY, TASK_ROWS_KEY

# Low thresholds force the large-table query plans (slicing, salting, no broadcast joins) on small test tables.
LARGE_TABLE_CONF = {
    TASK_ROWS_KEY: "40",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_latest_run_dir(spark, output_dir):
    """Return the directory of a job's latest completed run."""
    return Path(current_version(spark, str(output_dir)))


def count_size_estimate_digits(df):
    """Return the base-10 exponent of the optimizer's size estimate for ``df``, or 0 if it is printed without one."""
    stats = df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    return int(stats.partition("E+")[2].partition(" ")[0] or 0)


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(statement)


def load_clean_table(data_dir, name):
    """Load a cleaned table as a pandas DataFrame, with datetimes as epoch seconds.

    ``name`` is ``clean_payments``, ``single_payments``, ``clean_loans`` or ``clean_candidates``.
    """
    return run_sql(
        data_dir, f"WITH {CLEAN_PAYMENTS}, {LOANS_AND_CANDIDATES} SELECT * FROM {name}"
    ).df()


def is_close(got, expected):
    if isinstance(got, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(got) == len(expected) and all(map(is_close, got, expected))
    if isinstance(got, float) and isinstance(expected, (int, float)):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def assert_same_rows(got, expected):
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    got, expected = sorted(map(tuple, got), key=sort_key), sorted(
        map(tuple, expected), key=sort_key
    )
    assert len(got) == len(expected)
    mismatches = [pair for pair in zip(got, expected) if not is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def distances(left, right):
    """Compute the Wasserstein and Kolmogorov-Smirnov distances directly from the empirical CDFs."""
    left = np.sort(np.asarray(left, float))
    right = np.sort(np.asarray(right, float))
    grid = np.union1d(left, right)
    cdf_diffs = np.abs(
        np.searchsorted(left, grid, "right") / len(left)
        - np.searchsorted(right, grid, "right") / len(right)
    )
    return float(cdf_diffs[:-1] @ np.diff(grid)), float(cdf_diffs.max())


def ks(left, right):
    return distances(left, right)[1]


def ks_distance_to_uniform(samples):
    samples = np.sort(samples)
    return np.abs(
        samples - (np.arange(len(samples)) + 0.5) / len(samples)
    ).max() + 0.5 / len(samples)


def normal_cdf(z_scores):
    return np.vectorize(math.erfc)(-np.asarray(z_scores, float) / math.sqrt(2)) / 2


def scores_by(reference, values):
    """Return the normal scores of ``values`` based on their average ranks in ``reference``."""
    reference = np.sort(np.asarray(reference, float))
    ranks = (
        np.searchsorted(reference, values, "left")
        + np.searchsorted(reference, values, "right")
        + 1
    ) / 2
    return np.vectorize(NormalDist().inv_cdf)(ranks / (len(reference) + 1))


def compute_spearman_diffs(left, right, columns):
    """Return the absolute difference in Spearman correlation for each column pair, or 0 where it is undefined."""
    diffs = (
        (
            left[columns].astype(float).rank().corr()
            - right[columns].astype(float).rank().corr()
        )
        .abs()
        .fillna(0)
    )
    return diffs.to_numpy()[np.triu_indices(len(columns), 1)]


def max_proportion_diff(left, right):
    return (
        left.value_counts(normalize=True)
        .sub(right.value_counts(normalize=True), fill_value=0)
        .abs()
        .max()
    )


def convert_datetimes_to_epoch(pdf, spec):
    """Return a pandas DataFrame with the spec's datetime string columns converted to epoch seconds."""
    timestamps = {
        f.name: pd.to_datetime(pdf[f.name], format=f.datetime_format)
        for f in spec.with_roles("dt")
    }
    return pdf.assign(
        **{
            name: (ts - pd.Timestamp(0)).dt.total_seconds()
            for name, ts in timestamps.items()
        }
    )


def assert_count_near(count, expected):
    """Assert that ``count`` is within six Poisson standard deviations of ``expected``, plus a margin of six."""
    assert np.all(np.abs(count - expected) <= 6 * np.sqrt(expected) + 6)
