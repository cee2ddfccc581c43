"""The sliced Wasserstein distance: exact one-dimensional distances along many directions.

With 128 directions there are 128 projections per row, too many to shuffle. Each direction is therefore split
into narrow bins (*cells*), and a first pass only aggregates the count and sum of each sample's projections per
cell. Where the counts show that no synthetic CDF crosses the real CDF, a cell's values can be replaced by their
mean without changing the area between the CDFs. A second pass shuffles only the values in the remaining *open*
cells, as packed arrays. Each *range* of consecutive cells is then processed by one task, given each sample's
cumulative count before that range. Values equal to a bin edge are shuffled only as a count, so heavy ties
cannot cause skew. A small table uses a single open cell.

With very many ranges, each block of rows would contribute only a value or two per range. In that case values
are partitioned in two stages: first into coarse ranges, whose chunks are merged across blocks and split again.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exists,
    explode,
    from_json,
    get,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tabweave.functions.arrow import rebatch, vectors_to_matrix
from tabweave.functions.columns import col
from tabweave.functions.vectors import is_finite_vector
from tabweave.workspace import Staged, stage, get_max_task_rows

_DIRECTIONS_AT_ONCE = 1024
_RANGES_AT_ONCE = 100_000
_CELLS_AT_ONCE = 1 << 20
_DIRECT_RANGES = 1024
_SAMPLES_PER_CELL = 32
_ENTRIES_PER_BLOCK = 1_000_000
_DIRECTIONS_PER_BATCH = 8
_TALLIES_HELD = 1 << 23
_RANGE = ["direction", "range"]
_PIECE = "direction int, range int, sample string, count bigint, packed binary"
_TALLY = np.dtype([("cell", np.int32), ("count", np.int64), ("total", np.float64)])

Directions = Mapping[int, np.ndarray]
"""Unit vectors by direction id."""


class _Grid(NamedTuple):
    """Projection ``weights`` and cell ``edges`` for each direction. A cell includes its upper edge."""

    weights: np.ndarray
    edges: np.ndarray
    per_range: int

    def bounds_in(
        self, direction: int, projection: np.ndarray, side: str = "right"
    ) -> np.ndarray:
        """Return the insertion index of each edge in a sorted projection."""
        return np.concatenate(
            [
                [0],
                projection.searchsorted(self.edges[direction, 1:-1], side),
                [len(projection)],
            ]
        )


def random_directions(width: int, count: int = 128, seed: int = 0) -> Directions:
    """Sample ``count`` directions uniformly from the unit sphere."""
    weights = np.random.default_rng(seed).standard_normal((count, width))
    return dict(enumerate(weights / np.linalg.norm(weights, axis=1, keepdims=True)))


def stored_directions(table: DataFrame, width: int) -> Directions:
    """Collect the finite, nonzero ``weights`` vectors of size ``width`` as unit vectors keyed by ``direction_id``."""
    valid_df = table.filter(
        is_finite_vector(F.col("weights"), width)
        & exists("weights", lambda weight: weight != 0)
    )
    rows = valid_df.select("direction_id", "weights").orderBy("direction_id").collect()
    return {
        row.direction_id: np.array(row.weights) / math.hypot(*row.weights)
        for row in rows
    }


def sliced_distances(
    points: DataFrame | Staged,
    vector: str,
    directions: Directions,
    by: str | None = None,
) -> DataFrame:
    """Compute the ``distance`` between real and synthetic projections for each ``direction_id``.

    ``points`` must have an ``is_real`` column; ``by`` optionally identifies multiple synthetic samples. The real
    projections are shuffled once regardless of the number of samples. The result is empty without real rows.

    The number of ranges grows with the row count, so directions are batched to limit the tasks per job.
    """
    points, ids = stage(points), list(directions)
    n_ranges = _choose_task_count(points, points.n_rows)
    is_large = ids and points.n_rows > get_max_task_rows(points.frame.sparkSession)
    per_range = math.ceil(math.sqrt(points.n_rows) / n_ranges) if is_large else 1
    batch_size = max(
        1,
        min(
            _DIRECTIONS_AT_ONCE,
            _RANGES_AT_ONCE // n_ranges,
            _CELLS_AT_ONCE // (n_ranges * per_range),
        ),
    )
    compute_distances = partial(
        _distances_along_directions, points, vector, by, n_ranges, per_range
    )
    if len(ids) <= batch_size:
        return compute_distances(directions)
    batches = (
        {key: directions[key] for key in ids[i : i + batch_size]}
        for i in range(0, len(ids), batch_size)
    )
    return reduce(
        DataFrame.union, (stage(compute_distances(batch)).frame for batch in batches)
    )


def _choose_task_count(points: Staged, n_values: int) -> int:
    """Return the task count for ``n_values``. Packed doubles are far smaller than rows, so more fit in each task."""
    return max(
        1, math.ceil(n_values / (8 * get_max_task_rows(points.frame.sparkSession)))
    )


def _distances_along_directions(
    points: Staged,
    vector: str,
    by: str | None,
    n_ranges: int,
    per_range: int,
    directions: Directions,
) -> DataFrame:
    sc = points.frame.sparkSession.sparkContext
    cores = sc.defaultParallelism
    label = when(~F.col("is_real"), col(by).cast("string") if by else lit("")).alias(
        "sample"
    )
    samples_df = (
        points.spread()
        .select(label, col(vector).alias("vector"))
        .filter(lit(bool(directions)))
    )
    # Every task emits partial aggregates for all cells, so prefer a few large partitions.
    samples_df = samples_df.coalesce(cores * math.ceil(n_ranges / cores))
    weights = np.array(list(directions.values())).reshape(
        len(directions), -1 if directions else 0
    )
    n_cells = n_ranges * per_range if directions else 1
    grid = sc.broadcast(
        _Grid(weights, _choose_bin_edges(points, vector, weights, n_cells), per_range)
    )

    is_open = np.full((len(weights), n_cells), n_cells == 1)
    n_open = len(weights) * points.n_rows
    stats_df = None
    if n_cells > 1:
        partial_stats = samples_df.mapInArrow(
            partial(_aggregate_projections, grid), _PIECE
        ).groupBy(*_RANGE)
        stats_df = _with_boundary_counts(
            stage(partial_stats.applyInArrow(_merge_range_stats, _PIECE)).frame,
            n_ranges,
        )
        open_cells = (
            stats_df.groupBy(*_RANGE)
            .applyInArrow(_find_crossing_cells, "direction int, cell int, count bigint")
            .toArrow()
        )
        is_open[open_cells["direction"].to_numpy(), open_cells["cell"].to_numpy()] = (
            True
        )
        n_open = open_cells["count"].to_numpy().sum()
    open_mask = sc.broadcast(is_open)
    n_tasks = max(cores, _choose_task_count(points, n_open))
    stride = math.isqrt(n_ranges) if n_ranges > _DIRECT_RANGES else 1

    def split_coarse_range(key: tuple, parts: pa.Table) -> pa.Table:
        direction, _, sample, _ = (part.as_py() for part in key)
        projection = np.sort(_unpack_array(parts["packed"], np.float64))
        return pa.Table.from_batches(
            [_to_record_batch(sample, _cut(grid.value, direction, 1, projection))]
        )

    def compute_areas(key: tuple, parts: pa.Table) -> pa.Table:
        return _areas_in_range(
            grid.value, open_mask.value, *(part.as_py() for part in key), parts
        )

    chunks_df = samples_df.mapInArrow(
        partial(_filter_projections, grid, open_mask, stride), _PIECE
    )
    if stride > 1:
        # Salt each coarse range with one bucket per range it covers, so that no group is larger than a range.
        salted_key = [*_RANGE, "sample", "lane"]
        salted_df = chunks_df.withColumn(
            "lane", spark_partition_id() % stride
        ).repartition(n_tasks, *salted_key)
        chunks_df = salted_df.groupBy(*salted_key).applyInArrow(
            split_coarse_range, _PIECE
        )
    chunks_df = chunks_df.selectExpr(
        *_RANGE,
        "sample",
        "packed",
        "binary(NULL) AS tallies",
        "0L AS before",
        "0L AS after",
    )
    if stats_df is not None:
        chunks_df = chunks_df.unionByName(stats_df, allowMissingColumns=True)
    ranges = chunks_df.repartition(n_tasks, *_RANGE).groupBy(*_RANGE)
    areas = ranges.applyInArrow(
        compute_areas, "direction int, sample string, area double"
    ).groupBy("sample", "direction")
    ids = from_json(
        lit(str([int(direction_id) for direction_id in directions])), "array<bigint>"
    )
    return areas.agg(F.sum("area").alias("distance")).select(
        *(
            [F.col("sample").cast(points.frame.schema[by].dataType).alias(by)]
            if by
            else []
        ),
        get(ids, F.col("direction")).alias("direction_id"),
        "distance",
    )


def _project(vectors: np.ndarray, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted projection of ``vectors`` onto each direction.

    Matrix multiplication may round differently between blocks. Summing in a fixed order gives
    identical rows identical projections in every block, so ties can match a bin edge exactly.
    """
    features = np.ascontiguousarray(vectors.T)
    for direction in weights:
        projection = np.zeros(len(vectors))
        for feature, weight in zip(features, direction, strict=True):
            projection += weight * feature
        projection.sort()
        yield projection


def _iter_projections(
    weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str | None, Iterator[tuple[int, np.ndarray]]]]:
    """Yield each sample in each block of rows with its (direction index, sorted projection) pairs."""
    for block in rebatch(
        batches, math.ceil(_ENTRIES_PER_BLOCK / max(weights.shape[1], 8))
    ):
        vectors = vectors_to_matrix(block["vector"], weights.shape[1])
        for sample, indices in _group_indices_by_sample(block).items():
            yield sample, enumerate(_project(vectors[indices], weights))


def _choose_bin_edges(
    points: Staged, vector: str, weights: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return approximately equal-frequency bin edges for each direction, ascending from -inf to inf."""
    quantiles = np.empty((len(weights), 0))
    if n_cells > 1:
        fraction = min(1.0, n_cells * _SAMPLES_PER_CELL / points.n_rows)
        sample = (
            points.frame.select(col(vector))
            .sample(fraction, seed=0)
            .toArrow()
            .column(0)
        )
        ranks = np.arange(1, n_cells) * len(sample) // n_cells
        quantiles = np.array(
            [
                values[ranks]
                for values in _project(
                    vectors_to_matrix(sample, weights.shape[1]), weights
                )
            ]
        )
    return np.column_stack(
        [np.full(len(quantiles), -np.inf), quantiles, np.full(len(quantiles), np.inf)]
    )


def _aggregate_projections(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the per-cell count and sum of a partition's projections, packed by sample, direction and range."""
    grid, buffers = shared.value, {}
    shape = len(grid.edges), grid.edges.shape[1] - 1

    def pack_stats(counts: np.ndarray, totals: np.ndarray) -> Iterator[tuple]:
        for direction, cell_counts in enumerate(counts):
            cells = np.flatnonzero(cell_counts)
            stats = _compute_range_stats(
                cells, cell_counts[cells], totals[direction, cells]
            )
            for chunk in np.split(
                stats, np.flatnonzero(np.diff(cells // grid.per_range)) + 1
            ):
                yield direction, chunk["cell"][0] // grid.per_range, chunk[
                    "count"
                ].sum(), chunk.tobytes()

    def flush_buffers(max_buffers: int) -> Iterator[pa.RecordBatch]:
        while len(buffers) > max_buffers:
            sample, aggregates = buffers.popitem()
            yield _to_record_batch(sample, pack_stats(*aggregates))

    for sample, projections in _iter_projections(grid.weights, batches):
        if sample not in buffers:
            yield from flush_buffers(_TALLIES_HELD // math.prod(shape))
            buffers[sample] = np.zeros(shape, np.int64), np.zeros(shape)
        counts, totals = buffers[sample]
        for direction, projection in projections:
            bounds = grid.bounds_in(direction, projection)
            cells = np.flatnonzero(sizes := np.diff(bounds))
            counts[direction] += sizes
            totals[direction, cells] += np.add.reduceat(projection, bounds[cells])
    yield from flush_buffers(0)


def _merge_range_stats(key: tuple, parts: pa.Table) -> pa.Table:
    """Merge a range's partial aggregates into one row per sample."""
    batches = []
    for sample, indices in _group_indices_by_sample(parts).items():
        stats = _unpack_array(parts["packed"].take(indices), _TALLY)
        cells, inverse = np.unique(stats["cell"], return_inverse=True)
        merged = _compute_range_stats(
            cells,
            np.bincount(inverse, stats["count"]),
            np.bincount(inverse, stats["total"]),
        )
        batches.append(
            _to_record_batch(
                sample,
                [
                    (
                        key[0].as_py(),
                        key[1].as_py(),
                        merged["count"].sum(),
                        merged.tobytes(),
                    )
                ],
            )
        )
    return pa.Table.from_batches(batches).combine_chunks()


def _find_crossing_cells(key: tuple, parts: pa.Table) -> pa.Table:
    """Return the cells of a range in which a synthetic sample's CDF may cross the real CDF."""
    samples = {
        sample: parts.take(indices)
        for sample, indices in _group_indices_by_sample(parts).items()
    }
    range_stats = _unpack_array(parts["tallies"], _TALLY)
    cells, inverse = np.unique(range_stats["cell"], return_inverse=True)

    def compute_cdf(group: pa.Table) -> np.ndarray:
        stats = _unpack_array(group["tallies"], _TALLY)
        return _compute_cdf_values(
            group,
            np.bincount(cells.searchsorted(stats["cell"]), stats["count"], len(cells)),
        )

    is_open = ~np.isfinite(np.bincount(inverse, range_stats["total"]))
    if None in samples:
        real_cdf = compute_cdf(samples.pop(None))
        for synthetic_cdf in map(compute_cdf, samples.values()):
            is_open |= (real_cdf[1:] > synthetic_cdf[:-1]) & (
                synthetic_cdf[1:] > real_cdf[:-1]
            )
    counts = np.bincount(inverse, range_stats["count"]).astype(np.int64)
    return pa.table(
        {"direction": pa.repeat(key[0], len(cells)), "cell": cells, "count": counts}
    ).filter(is_open)


def _filter_projections(
    shared: Broadcast, opened: Broadcast, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield values strictly inside open cells, one row per block, sample, direction and run of ``stride`` ranges."""
    grid = shared.value

    def pack_open_values(direction: int, projection: np.ndarray) -> Iterator[tuple]:
        starts = grid.bounds_in(direction, projection)
        n_inside = (
            grid.bounds_in(direction, projection, "left")[1:] - starts[:-1]
        ).clip(min=0) * opened.value[direction]
        lengths = np.column_stack([n_inside, np.diff(starts) - n_inside]).ravel()
        return _cut(
            grid,
            direction,
            stride,
            projection[np.repeat(np.tile([True, False], len(n_inside)), lengths)],
        )

    for sample, projections in _iter_projections(grid.weights, batches):
        while projection_batch := list(islice(projections, _DIRECTIONS_PER_BATCH)):
            if chunks := [
                chunk for pair in projection_batch for chunk in pack_open_values(*pair)
            ]:
                yield _to_record_batch(sample, chunks)


def _cut(
    grid: _Grid, direction: int, stride: int, projection: np.ndarray
) -> Iterator[tuple]:
    """Split a sorted projection into packed chunks, one per non-empty run of ``stride`` ranges."""
    step = stride * grid.per_range
    bounds = np.concatenate(
        [
            [0],
            projection.searchsorted(grid.edges[direction, step:-1:step], "right"),
            [len(projection)],
        ]
    )
    for range_id in np.flatnonzero(np.diff(bounds)):
        values = projection[bounds[range_id] : bounds[range_id + 1]]
        yield direction, range_id, len(values), values.tobytes()


def _compute_range_stats(
    cells: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    stats = np.empty(len(cells), _TALLY)
    stats["cell"], stats["count"], stats["total"] = cells, counts, totals
    return stats


def _to_record_batch(sample: str | None, chunks: Iterable[tuple]) -> pa.RecordBatch:
    directions, ranges, counts, packed = zip(*chunks, strict=True)
    return pa.record_batch(
        {
            "direction": pa.array(directions, pa.int32()),
            "range": pa.array(ranges, pa.int32()),
            "sample": pa.repeat(pa.scalar(sample, pa.string()), len(counts)),
            "count": pa.array(counts, pa.int64()),
            "packed": pa.array(packed, pa.binary()),
        }
    )


def _unpack_array(packed: pa.ChunkedArray, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.drop_null().to_pylist()), kind)


def _with_boundary_counts(stats_df: DataFrame, n_ranges: int) -> DataFrame:
    """Return ``tallies`` (if any) and the value counts ``before`` and ``after`` each range, by direction and sample."""
    range_ids = explode(sequence(lit(0), lit(n_ranges - 1)))
    ranges_df = (
        stats_df.select("direction", "sample")
        .distinct()
        .withColumns({"range": range_ids, "count": lit(0)})
    )
    # Each window partition has only one row per range.
    window = Window.partitionBy("direction", "sample")
    running_count = F.sum("count").over(window.orderBy("range"))
    return (
        ranges_df.unionByName(stats_df, allowMissingColumns=True)
        .groupBy(*_RANGE, "sample")
        .agg(F.sum("count").alias("count"), F.max("packed").alias("tallies"))
        .withColumns(
            {
                "before": running_count - F.col("count"),
                "after": F.sum("count").over(window) - running_count,
            }
        )
        .drop("count")
    )


def _group_indices_by_sample(rows: pa.Table) -> dict[str | None, np.ndarray]:
    indexed = pa.table({"sample": rows["sample"], "row": np.arange(len(rows))})
    groups = indexed.group_by("sample", use_threads=False).aggregate([("row", "list")])
    return {
        s.as_py(): idx.values.to_numpy()
        for s, idx in zip(groups["sample"], groups["row_list"], strict=True)
    }


def _compute_cdf_values(group: pa.Table, counts: np.ndarray) -> np.ndarray:
    """Return a sample's CDF at the start of a range and after each of the ``counts`` in it."""
    before, after = (group[name].to_numpy().sum() for name in ("before", "after"))
    return (before + np.append(0, np.cumsum(counts))) / (before + counts.sum() + after)


def _areas_in_range(
    grid: _Grid, is_open: np.ndarray, direction: int, number: int, parts: pa.Table
) -> pa.Table:
    """Compute the area between each synthetic sample's CDF and the real CDF within a range."""
    edges = grid.edges[direction]

    def get_value_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted values and counts. Aggregated values map to their cell's upper edge if open, else its mean."""
        raw = np.sort(_unpack_array(group["packed"], np.float64))
        stats = _unpack_array(group["tallies"], _TALLY)
        lower = edges[stats["cell"]]
        upper = edges[stats["cell"] + 1]
        n_agg = (
            stats["count"]
            - raw.searchsorted(upper, "right")
            + raw.searchsorted(lower, "right")
        )
        means = (stats["total"] / stats["count"]).clip(lower, upper)
        agg_values = np.where(is_open[direction, stats["cell"]], upper, means)[
            n_agg > 0
        ]
        indices = raw.searchsorted(agg_values)
        return np.insert(raw, indices, agg_values), np.insert(
            np.ones(len(raw), np.int64), indices, n_agg[n_agg > 0]
        )

    samples = {
        sample: parts.take(indices)
        for sample, indices in _group_indices_by_sample(parts).items()
    }
    value_counts = {
        sample: get_value_counts(group) for sample, group in samples.items()
    }
    limits = edges[[number * grid.per_range, (number + 1) * grid.per_range]]
    endpoints = np.concatenate(
        [
            limits[np.isfinite(limits)],
            *(x[[0, -1]] for x, _ in value_counts.values() if len(x)),
        ]
    )

    def build_cdf(
        group: pa.Table, values: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(
            [[endpoints.min()], values, [endpoints.max()]]
        ), _compute_cdf_values(group, counts)

    cdfs = {
        sample: build_cdf(group, *value_counts.pop(sample))
        for sample, group in samples.items()
    }
    areas = {}
    if None in cdfs:
        knots, real_cdf = cdfs.pop(None)
        integral = np.append(0, np.cumsum(real_cdf * np.diff(knots)))
        for sample, (x, synthetic_cdf) in cdfs.items():
            # Within each step of the synthetic CDF, the real CDF is below it before the crossing and above it after.
            crossing = np.clip(
                knots[np.searchsorted(real_cdf, synthetic_cdf)], x[:-1], x[1:]
            )
            at_x = np.interp(x, knots, integral)
            at_crossing = np.interp(crossing, knots, integral)
            area_below = synthetic_cdf * (crossing - x[:-1]) - (at_crossing - at_x[:-1])
            area_above = at_x[1:] - at_crossing - synthetic_cdf * (x[1:] - crossing)
            areas[sample] = max(0.0, np.sum(area_below + area_above))
    return pa.table(
        {
            "direction": pa.array([direction] * len(areas), pa.int32()),
            "sample": pa.array(list(areas), pa.string()),
            "area": pa.array(list(areas.values()), pa.float64()),
        }
    )
