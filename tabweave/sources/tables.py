"""Read and write tables in any Spark-supported format, including the staged tables of saved models."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabweave.sources.csv_files import read_csv, write_csv
from tabweave.workspace import Staged


class IncompleteModelError(ValueError):
    """Raised when a model directory is missing some of its saved data."""


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a file or directory. Passing ``schema`` skips schema inference."""
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return spark.read.load(path, format=file_format, schema=schema)


def write_table(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``rows`` to a new directory and return the stored table. Fail if the directory exists."""
    if file_format == "csv":
        write_csv(rows, path)
    else:
        rows.write.save(path, format=file_format)
    return read_table(rows.sparkSession, path, file_format, rows.schema)


def save_staged(table: Staged, path: str, name: str) -> dict[str, Any]:
    """Write a table to a new directory under ``path`` and return JSON-serializable metadata for :func:`load_staged`."""
    folder = f"{name}-{uuid.uuid4().hex[:12]}"
    table.frame.write.parquet(f"{path}/{folder}")
    schema = table.frame.schema.jsonValue()
    return {
        "folder": folder,
        "n_rows": table.n_rows,
        "n_bytes": table.n_bytes,
        "schema": schema,
    }


def load_staged(
    spark: SparkSession, path: str, folder: str, n_rows: int, n_bytes: int, schema: dict
) -> Staged:
    """Load a table written by :func:`save_staged`. Raise :class:`IncompleteModelError` on a row count mismatch."""
    df = spark.read.schema(StructType.fromJson(schema)).parquet(f"{path}/{folder}")
    if (actual_count := df.count()) != n_rows:
        raise IncompleteModelError(
            f"{path}/{folder} has {actual_count} of its {n_rows} rows"
        )
    return Staged(df, n_rows, n_bytes)
