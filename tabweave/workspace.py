"""Staging of intermediate results in shared storage, and the size thresholds used to choose query plans.

Broadcasts and single-task sorts rely on measured sizes rather than estimates. A result is first *staged*:
checkpointed to shared storage, where it survives executor loss, and measured in the same pass.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from tabweave.functions.columns import quote
from tabweave.session import unless_set
from tabweave.sources import files

TASK_ROWS_KEY = "spark.tabweave.taskRows"
BROADCAST_BYTES_KEY = "spark.tabweave.broadcastBytes"
_MAX_CONCURRENT_ACTIONS = 8
_FILE_BYTES_PER_CORE = 6 << 20
_ROW_BYTES_PER_CORE = 8 << 20
# Assumed size of a value that is opaque to Spark SQL, such as an MLlib vector.
_DEFAULT_VALUE_BYTES = 1024
_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may sort or join before the key is split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "250000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for work that is much larger than its input."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext, setting it if needed.

    Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tabweave-")
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Staged:
    """A DataFrame in shared storage, with upper bounds on its row count and in-memory size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> Staged:
        """Apply a filter or projection, reusing the same storage and size bounds."""
        return Staged(transform(self.frame), self.n_rows, self.n_bytes)

    def part(self, transform: Callable[[DataFrame], DataFrame]) -> Staged:
        """Return a :meth:`view` if the table is small. Otherwise restage the subset, which may be broadcastable."""
        return self.view(transform) if self.is_small else stage(transform(self.frame))

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast join hint if it is small, or a sort-merge join hint otherwise."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def spread(self) -> DataFrame:
        """Repartition across all cores before expensive per-row work. Large tables already have enough partitions."""
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        return (
            self.frame.repartition(n_cores)
            if self.n_bytes < n_cores * _ROW_BYTES_PER_CORE
            else self.frame
        )


def stage(rows: DataFrame | Staged) -> Staged:
    """Checkpoint ``rows`` to shared storage and measure the row count and size in one pass.

    The metrics are observed in the job's result stage, where Spark counts each task once even if it is retried.
    """
    if isinstance(rows, Staged):
        return rows
    get_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    row_bytes = " + ".join(
        _size_sql(quote(field.name), field.dataType) for field in rows.schema
    )
    observed_df = rows.observe(
        observation,
        F.expr("count(*) AS n_rows"),
        F.expr(f"sum(8L + {row_bytes}) AS n_bytes"),
    )
    checkpointed_df = observed_df.checkpoint()
    metrics = observation.get
    return Staged(checkpointed_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def stage_and_clean_shuffle(rows: DataFrame) -> Staged:
    """:func:`stage` one step of a long job, and have Spark clean up its shuffle files immediately."""
    with unless_set(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return stage(rows)


def stage_and_reset_stats(rows: DataFrame) -> Staged:
    """Run :func:`stage_and_clean_shuffle` and reset the plan statistics, for use in iterative self-joins.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its inputs' estimates.
    The number of digits would grow exponentially across iterations, until the multiplication stalled the driver.
    Recreating the DataFrame from the checkpointed RDD discards the estimate.
    """
    spark = rows.sparkSession

    def reset_stats(df: DataFrame) -> DataFrame:
        return DataFrame(
            spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()),
            spark,
        )

    return stage_and_clean_shuffle(rows).view(reset_stats)


def stage_all(*tables: DataFrame | Staged) -> list[Staged]:
    """Stage several independent tables concurrently."""
    if not tables:
        return []
    first_df = tables[0].frame if isinstance(tables[0], Staged) else tables[0]
    return run_concurrently(
        first_df.sparkSession, *(partial(stage, table) for table in tables)
    )


def spread_scan(rows: DataFrame, from_bytes: int = 2 << 20) -> DataFrame:
    """Repartition across all cores if the input has too few files for a fully parallel scan.

    Inputs below ``from_bytes`` are not worth the extra stage, and large files are split by the scan itself.
    """
    spark = rows.sparkSession
    paths = rows.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if len(paths) >= n_cores:
        return rows
    n_bytes = sum(files.size(spark, path) for path in paths)
    return (
        rows.repartition(n_cores)
        if from_bytes < n_bytes < n_cores * _FILE_BYTES_PER_CORE
        else rows
    )


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a Spark action in the caller's job group, and wait for all actions on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results."""
    with background(spark) as submit:
        return [future.result() for future in [submit(action) for action in actions]]


def _size_sql(expr: str, dtype: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{expr}.{quote(field.name)}", field.dataType, depth)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, UserDefinedType):
        return f"{_DEFAULT_VALUE_BYTES}L"
    if isinstance(dtype, MapType):
        keys_type = ArrayType(dtype.keyType)
        values_type = ArrayType(dtype.valueType)
        return f"{_size_sql(f'map_keys({expr})', keys_type, depth)} + {_size_sql(f'map_values({expr})', values_type, depth)}"
    if isinstance(dtype, ArrayType):
        element_size = _size_sql(f"entry{depth}", dtype.elementType, depth + 1)
        total_size = f"aggregate({expr}, 0L, (total{depth}, entry{depth}) -> total{depth} + {element_size})"
        return f"24L + coalesce({f'8L * array_size({expr})' if element_size == '8L' else total_size}, 0)"
    return "24L" if isinstance(dtype, DecimalType) else "8L"
