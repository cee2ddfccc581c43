"""Job outputs as numbered versions, so that a job can run again into the same folder.

Each run writes to a folder of its own, which counts once it is marked with ``_SUCCESS``. A run that is
cut short leaves the version before it current. Nothing is overwritten or removed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabweave.sources import files
from tabweave.workspace import make_staging_path

_VERSION_GLOB = "version-[0-9]*"


def write_version(
    spark: SparkSession, folder: str, write: Callable[[str], DataFrame]
) -> DataFrame:
    """Have ``write`` fill the next version of ``folder``, make that version current, and return what it gave."""
    taken = [
        int(name.partition("-")[2])
        for name in files.glob_paths(spark, folder, _VERSION_GLOB)
    ]
    version = f"{folder}/version-{max(taken, default=0) + 1:06d}"
    result = write(version)
    if not files.exists(spark, f"{version}/_SUCCESS"):
        files.write_bytes(spark, f"{version}/_SUCCESS", b"")
    return result


def current_version(spark: SparkSession, folder: str) -> str:
    """The path of the last finished version in ``folder``, or ``folder`` itself if it has none."""
    finished = files.glob_paths(spark, folder, f"{_VERSION_GLOB}/_SUCCESS")
    return f"{folder}/{finished[-1].partition('/')[0]}" if finished else folder


def versioned(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job with its ``out_dir`` set to a new version of the caller's, by default one in the shared folder."""

    @wraps(job)
    def run(
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        *args: Any,
        **kwargs: Any,
    ) -> DataFrame:
        folder = out_dir or make_staging_path(spark, job.__name__)
        return write_version(
            spark,
            folder,
            lambda version: job(spark, data_dir, version, *args, **kwargs),
        )

    return run
