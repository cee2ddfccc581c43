"""Fixed-size sketches that approximate distributions. Built in one pass and applied without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    count,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tabweave.functions.columns import col, double_array_literal
from tabweave.functions.normal import with_normal_cdf
from tabweave.functions.numeric import clip
from tabweave.operators.margins import LOWER_TAIL, UPPER_TAIL
from tabweave.spec import TableSpec
from tabweave.workspace import get_parallelism


@dataclass(frozen=True)
class QuantileGrid:
    """Evenly spaced quantiles of each continuous field, from its exact minimum to its exact maximum.

    The grid size is independent of the row count, and its transforms are projections that also run on streams.
    """

    spec: TableSpec
    n_rows: int
    points: Mapping[str, np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, spec: TableSpec, n_steps: int = 1000) -> QuantileGrid:
        """Fit the grid on complete rows. Each point has a rank error of at most one fifth of a grid step."""
        fields = spec.continuous
        probabilities = double_array_literal(np.arange(1, n_steps) / n_steps)
        grid_exprs = [
            concat(
                array(F.min(value)),
                percentile_approx(value, probabilities, 5 * n_steps),
                array(F.max(value)),
            )
            for value in map(col, fields.names)
        ]
        n_rows, *grids = (
            _limit_sketch_partitions(fields.model_values(df))
            .agg(count("*"), *grid_exprs)
            .collect()[0]
        )
        return cls(
            fields,
            n_rows,
            {
                name: np.sort(grid or [])
                for name, grid in zip(fields.names, grids, strict=True)
            },
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid point, with ``field_name``, ``grid_index`` and ``field_value``."""
        records = [
            {"field_name": name, "grid_index": index, "field_value": value}
            for name, grid in self.points.items()
            for index, value in enumerate(grid)
        ]
        schema = pa.schema(
            {
                "field_name": pa.string(),
                "grid_index": pa.int32(),
                "field_value": pa.float64(),
            }
        )
        return spark.createDataFrame(pa.Table.from_pylist(records, schema))

    def transform(self, df: DataFrame) -> DataFrame:
        """Convert continuous values to normal scores. The rank error is about one grid step, even with many ties."""
        values_df = df.withColumns(
            {field.name: field.model_value(df) for field in self.spec}
        )
        return values_df.withColumns(
            {name: self._score(name) for name in self.spec.names}
        )

    def inverse(self, scores_df: DataFrame) -> DataFrame:
        """Convert normal scores to declared values using the grid point at or below each, clipping the tails."""

        def lookup_quantile(name: str) -> Column:
            n_steps = len(self.points[name]) - 1
            index_bounds = int(np.ceil(LOWER_TAIL * n_steps)), int(UPPER_TAIL * n_steps)
            return get(
                double_array_literal(self.points[name]),
                clip(floor(col(name) * n_steps), *index_bounds).cast("int"),
            )

        cdf_df = with_normal_cdf(scores_df, self.spec.names)
        values_df = cdf_df.withColumns(
            {name: lookup_quantile(name) for name in self.spec.names}
        )
        return values_df.withColumns(
            {field.name: field.declared_value(field.name) for field in self.spec}
        )

    def _score(self, name: str) -> Column:
        grid = self.points[name]
        edges = cell_edges(grid)
        lower_bounds = np.concatenate([[-np.inf], edges])
        midranks = (
            np.searchsorted(grid, lower_bounds, "left")
            + np.searchsorted(grid, lower_bounds, "right")
            - 1
        ) / 2
        ranks = (
            np.clip(midranks / max(len(grid) - 1, 1), 0, 1) * max(self.n_rows - 1, 0)
            + 1
        )
        scores = map(NormalDist().inv_cdf, ranks / (max(self.n_rows, 1) + 1))
        return get(double_array_literal(scores), cell_number(col(name), edges))


def cell_edges(points: np.ndarray) -> np.ndarray:
    """Return lower bin edges such that each point, and each gap between points, has its own bin."""
    return np.unique([points, np.nextafter(points, np.inf)])


def cell_number(value: Column, edges: np.ndarray) -> Column:
    """Return the bin index of ``value``, or 0 below all ``edges``. Uses a UDF, as Spark SQL has no binary search."""

    @arrow_udf("int")
    def search(values: pa.Array) -> pa.Array:
        np_values = values.to_numpy(zero_copy_only=False)
        return pa.array(
            np.searchsorted(edges, np_values, "right"),
            pa.int32(),
            mask=np.isnan(np_values),
        )

    return search(value)


def estimate_level_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count ``n_values`` and approximate distinct count ``n_levels`` per ``field_name``.

    The distinct count is typically accurate to within 1%.
    """

    def summarize_column(name: str) -> Column:
        # The HLL sketch ignores empty strings, so hash the values first.
        sketch = hll_sketch_agg(when(col(name).isNotNull(), xxhash64(col(name))), 15)
        return struct(
            lit(name).alias("field_name"),
            count(col(name)).alias("n_values"),
            hll_sketch_estimate(sketch).alias("n_levels"),
        )

    report = array(*map(summarize_column, df.columns)).alias("report")
    return _limit_sketch_partitions(df).agg(report).select(inline("report"))


def _limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count. One task merges all partial sketches, so their number must not grow with the file count."""
    return df.coalesce(get_parallelism(df.sparkSession))
