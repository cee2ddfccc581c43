"""A reusable interval index over fitted values, for scoring many small batches of new rows.

:meth:`Margins.transform` sorts new values together with the fitted ones, which suits one large table.
Here each value is matched to its interval by an equi-join on a *bucket* ID: a non-decreasing function
of the value, computed from a small set of quantiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, when

from tabweave.functions.columns import add_codegen_barrier, col
from tabweave.functions.normal import with_normal_quantile
from tabweave.operators.lookups import build_range_index, lookup_join
from tabweave.operators.margins import Margins
from tabweave.operators.ordering import scan_ordered
from tabweave.workspace import Staged, run_concurrently, stage

_QUANTILES = 4096


class ValueIntervals:
    """An index of the intervals between consecutive fitted values, per continuous field of an ungrouped model."""

    def __init__(self, margins: Margins) -> None:
        self.margins = margins
        self.fields = margins.spec.continuous
        fitted = margins.table.view(
            lambda df: df.filter("field_value IS NOT NULL AND n_rows > 0")
        )
        is_knot = f"code % (n_levels div {_QUANTILES} + 1) = 0 OR code = n_levels - 1"
        knots = (
            fitted.frame.filter(is_knot)
            .select("field_value", "code", "field_name")
            .collect()
        )
        self._knots = {
            f.name: sorted(row[:2] for row in knots if row.field_name == f.name)
            for f in self.fields
        }
        intervals = stage(
            scan_ordered(
                fitted, ["field_name"], ["field_value"], following=["field_value"]
            )
        ).frame
        builders = [
            lambda name=name: self._index(intervals, name) for name in self.fields.names
        ]
        self._indexes = dict(
            zip(
                self.fields.names,
                run_concurrently(intervals.sparkSession, *builders),
                strict=True,
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Score rows like :meth:`Margins.transform`. A large index is scanned for matching buckets, never shuffled."""
        values = df.withColumns(
            {field.name: field.model_value(df) for field in self.fields}
        )
        scored = values.withColumns(
            {
                f"_bucket{i}": self._bucket(n, col(n))
                for i, n in enumerate(self.fields.names)
            }
        )
        for i, (name, index) in enumerate(self._indexes.items()):
            if not index.is_small:
                batch_buckets = stage(
                    values.select(
                        self._bucket(name, col(name)).alias("_block")
                    ).distinct()
                )
                index = stage(
                    index.frame.join(batch_buckets.for_join(), "_block", "left_semi")
                )
            value = col(name)
            in_interval = (F.col("_from") <= value) & (
                (value < F.col("_to")) | F.col("_to").isNull()
            )
            joined = lookup_join(
                add_codegen_barrier(scored),
                index,
                {"_block": F.col(f"_bucket{i}")},
                in_interval,
            )
            tie_offset = when(value == F.col("_from"), F.col("_ties") / 2).otherwise(
                F.col("_ties")
            )
            rank = when(
                value.isNotNull(), coalesce(F.col("_below") + tie_offset, lit(0)) + 0.5
            )
            probability = rank / (self.margins.n_rows + 1)
            scored = with_normal_quantile(joined, probability, name).select(
                *map(col, scored.columns)
            )
        return scored.select(*map(col, df.columns))

    def _index(self, intervals: DataFrame, name: str) -> Staged:
        field_df = intervals.filter(F.col("field_name") == name).selectExpr(
            "field_value AS _from",
            "following_field_value AS _to",
            "n_below AS _below",
            "n_rows AS _ties",
        )
        bounds = {
            "low": self._bucket(name, F.col("_from")),
            "high": self._bucket(name, coalesce("_to", "_from")),
        }
        return build_range_index(
            stage(field_df.withColumns(bounds)),
            field_df.columns,
            "low",
            "(high - low + 1)",
            "1",
        )

    def _bucket(self, name: str, value: Column) -> Column:
        """Estimate the number of distinct fitted values below ``value`` by interpolating between the knots."""
        knots, codes = np.array(self._knots[name] or [(0.0, 0)]).T
        widths = np.diff(knots, append=np.inf)
        code_deltas = np.diff(codes, append=codes[-1])

        @arrow_udf("bigint")
        def interpolate(values: pa.Array) -> pa.Array:
            clipped = np.nan_to_num(values.to_numpy(zero_copy_only=False)).clip(
                knots[0], knots[-1]
            )
            idx = knots.searchsorted(clipped, "right") - 1
            return pa.array(
                (
                    codes[idx] + (clipped - knots[idx]) / widths[idx] * code_deltas[idx]
                ).astype(np.int64)
            )

        return interpolate(value)
