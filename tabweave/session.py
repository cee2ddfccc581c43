"""SparkSession setup with the library's recommended settings. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime settings that can be changed on an active session.
QUERY_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, a limit that chained joins over many fields exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark would otherwise copy expensive expressions into null filters on the other side of each join.
    "spark.sql.constraintPropagation.enabled": "false",
}

START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training rounds and micro-batches repeat the same plans, so they can reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession."""
    builder = SparkSession.builder.appName("tabweave").config(
        map={**START_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, QUERY_SETTINGS)
    return spark


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session, unsetting them on exit."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
