"""Append-only Parquet tables with labelled commits for idempotent writes.

Each commit is a regular Spark write to its own directory and becomes visible once Spark writes the
``_SUCCESS`` marker. Incomplete writes are never read. The protocol needs no renames or deletes,
so it also works on object stores. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tabweave.functions.columns import col, hashable_columns
from tabweave.operators.lookups import lookup_join
from tabweave.sources import files
from tabweave.workspace import Staged

# Maximum number of lookup keys to push down to the Parquet scan as a filter.
_MAX_PUSHDOWN_KEYS = 500


class CommitLog:
    """An append-only table whose commits are directories named ``<number>.<label>.<attempt>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._schema: StructType | None = None
        self._written: dict[str, str] | None = None

    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first."""
        return list(self._folders())

    def commit(self, label: str | int, rows: DataFrame) -> bool:
        """Append ``rows`` unless ``label`` is already committed. Return whether anything was written."""
        if not re.fullmatch(r"[\w-]+", str(label)):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -: {label!r}"
            )
        commit_dirs = self._folders()
        if str(label) in commit_dirs:
            return False
        dir_name, self._written = (
            f"{len(commit_dirs):08d}.{label}.{uuid.uuid4().hex[:12]}",
            None,
        )
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{dir_name}")
        self._schema, self._written = rows.schema, {**commit_dirs, str(label): dir_name}
        return True

    def read(self, labels: Sequence[str | int] | None = None) -> DataFrame:
        """Read the commits with the given labels, or all commits by default."""
        commit_dirs = self._folders()
        if not commit_dirs:
            raise FileNotFoundError(f"nothing is committed in {self.path}")
        paths = [
            f"{self.path}/{commit_dirs[str(label)]}"
            for label in (commit_dirs if labels is None else labels)
        ]
        return self.spark.read.load(paths, format="parquet", schema=self._schema)

    def _folders(self) -> dict[str, str]:
        """Map labels to commit directories. The single writer caches this, so only readers and new writers list files."""
        if self._written is not None:
            return self._written
        commit_dirs: dict[str, str] = {}
        for marker in files.glob_paths(self.spark, self.path, "*.*.*/_SUCCESS"):
            commit_dirs.setdefault(marker.split(".")[1], marker.partition("/")[0])
        return commit_dirs


class MergedTable:
    """A merge-on-read table that applies ``merge`` to all appended rows, e.g. to sum them or keep the latest versions.

    Appends write only the new rows, except that every ``snapshot_every``-th commit stores a fully merged snapshot.
    A read therefore scans at most that many commits, regardless of the table's age. Snapshots are sorted
    by their first column so that selective key lookups benefit from data skipping.
    """

    snapshot_every = 32

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.log = CommitLog(spark, path)
        self.merge = merge

    def add(self, label: str | int, rows: DataFrame) -> bool:
        """Append ``rows`` unless ``label`` is already committed. Return whether anything was written."""
        labels = self.log.labels()
        if (
            labels
            and len(labels) % self.snapshot_every == 0
            and str(label) not in labels
        ):
            rows = self.merge(self._since_snapshot().unionByName(rows)).select(
                *map(col, rows.columns)
            )
            # Salt the sort with a row hash to spread skewed values of the first column across tasks.
            rows = rows.orderBy(col(rows.columns[0]), F.hash(*hashable_columns(rows)))
        return self.log.commit(label, rows)

    def read(self, only: Staged | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``, which must be distinct."""
        df = self._since_snapshot()
        if only is None:
            return self.merge(df)
        if only.n_rows <= _MAX_PUSHDOWN_KEYS:
            leading_key = col(only.frame.columns[0])
            df = df.filter(
                leading_key.isin(
                    [row[0] for row in only.frame.select(leading_key).collect()]
                )
            )
        return self.merge(lookup_join(df, only, only.frame.columns, how="inner"))

    def _since_snapshot(self) -> DataFrame:
        labels = self.log.labels()
        return self.log.read(
            labels[(len(labels) - 1) // self.snapshot_every * self.snapshot_every :]
        )


class KeyedTable:
    """An upsert table in which each commit replaces all rows for the affected keys without rewriting other rows."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        self.changes = MergedTable(spark, path, self._last_of_each_key)
        self.key = list(key)

    def replace(
        self, label: str | int, rows: DataFrame, touched: DataFrame | None = None
    ) -> bool:
        """Upsert ``rows``, replacing all rows for their keys. Delete keys in ``touched`` that have no new rows."""
        changes = rows.withColumn("_live", lit(True))
        if touched is not None:
            tombstones = touched.select(*map(col, self.key), lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self.changes.add(
            label, changes.withColumn("_commit", lit(len(self.changes.log.labels())))
        )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.changes.read().drop("_live", "_commit")

    def _last_of_each_key(self, changes: DataFrame) -> DataFrame:
        key = struct(*map(col, self.key))
        latest_commits = changes.groupBy(key.alias("_whole_key")).agg(
            F.max("_commit").alias("_commit")
        )
        return lookup_join(
            changes.filter("_live"),
            latest_commits,
            {"_whole_key": key, "_commit": col("_commit")},
            how="inner",
        )
