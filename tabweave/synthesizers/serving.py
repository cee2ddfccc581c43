"""Serve batches of generation requests from one model, and write very large tables in resumable parts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, coalesce, col, expr, get, lit, when

from tabweave.functions.numeric import is_finite
from tabweave.functions.vectors import is_finite_vector
from tabweave.operators.lookups import repeat_rows
from tabweave.sources import files
from tabweave.sources.commits import CommitLog
from tabweave.synthesizers.base import Synthesizer

ROWS_PER_PART = 1 << 32


def validate_requests(requests_df: DataFrame, model: Synthesizer) -> DataFrame:
    """Add ``status``: the first of ``bad_size``, ``bad_temperature`` and ``bad_list`` that applies, else ``served``.

    A request has a ``request_id``, ``n_rows``, a ``temperature`` (null defaults to 1) and optionally
    ``column_temperatures``, one for each of the model's continuous fields.
    """
    temperature = coalesce("temperature", lit(1.0))
    column_temps = col("column_temperatures")
    is_valid_list = is_finite_vector(column_temps, len(model.spec.continuous)) & (
        array_min(column_temps) >= 0
    )
    status = (
        when(expr("n_rows IS NULL OR n_rows < 0"), "bad_size")
        .when(~is_finite(temperature) | (temperature < 0), "bad_temperature")
        .when(column_temps.isNotNull() & ~is_valid_list, "bad_list")
        .otherwise("served")
    )
    return requests_df.withColumn("status", status)


def serve_requests(requests_df: DataFrame, model: Synthesizer, seed: int) -> DataFrame:
    """Generate the rows for each valid request, with ``request_id``, ``row_no`` and the model's fields.

    Requests must be distinct and have a ``status`` from :func:`validate_requests`. Each request's
    output is independent of the others, and large requests are distributed across tasks.
    """
    valid_df = requests_df.filter("status = 'served'").select(
        "request_id", "n_rows", "temperature", "column_temperatures"
    )
    column_temps = col("column_temperatures")
    temperature = coalesce(when(column_temps.isNull(), col("temperature")), lit(1.0))
    factors = [
        coalesce(get(column_temps, i), lit(1.0))
        for i in range(len(model.spec.continuous))
    ]
    exploded_df = repeat_rows(valid_df, col("n_rows"), "row_no")
    return model.fill(exploded_df, ["request_id", "row_no"], seed, temperature, factors)


def generate_into(
    spark: SparkSession,
    model_path: str,
    folder: str,
    n_rows: int,
    rows_per_part: int = ROWS_PER_PART,
    temperature: float = 1.0,
    seed: int = 42,
    max_parts: int | None = None,
) -> CommitLog:
    """Write up to ``max_parts`` missing parts of an ``n_rows`` table to ``folder``.

    Each part is a range of row numbers, written by one distributed job and committed atomically. Each
    row is determined by its row number, so interrupting and resuming the job does not change the result.
    """
    plan = {
        "model": model_path,
        "n_rows": n_rows,
        "rows_per_part": rows_per_part,
        "temperature": temperature,
        "seed": seed,
    }
    files.pin_settings(spark, f"{folder}/_plan.json", plan)
    commit_log = CommitLog(spark, folder)
    committed = set(commit_log.labels())
    missing = [
        part
        for part in range(max(1, math.ceil(n_rows / rows_per_part)))
        if str(part) not in committed
    ]
    if missing:
        model = Synthesizer.load(spark, model_path)
        for part in missing[:max_parts]:
            start = part * rows_per_part
            commit_log.commit(
                part,
                model.generate(
                    min(rows_per_part, n_rows - start), temperature, seed, start
                ),
            )
    return commit_log
