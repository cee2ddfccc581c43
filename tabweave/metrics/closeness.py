"""Compute exact distances from each synthetic row to its two nearest real neighbours without a cross join.

Real rows are spatially partitioned into boxes that each fit in a task. Each synthetic row is first queried
against its own box to get a search radius, then only against the other boxes within that radius. Both inputs
are deduplicated beforehand, and boxes with many queries are salted to spread them across tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    transform,
    xxhash64,
)

from tabweave.functions.arrow import matrix_to_vectors, vectors_to_matrix
from tabweave.functions.columns import col
from tabweave.functions.vectors import assemble_vector
from tabweave.metrics.distances import union_real_and_synthetic
from tabweave.operators.boxes import BoxTree, squared_lengths
from tabweave.operators.lookups import lookup_join
from tabweave.operators.margins import Margins
from tabweave.spec import TableSpec
from tabweave.workspace import get_parallelism, stage, get_max_task_rows

_SAMPLES_PER_BOX = 32
_POINTS_PER_LEAF = 32
_QUERIES_AT_ONCE = 512
# Query-leaf pairs per batch, small enough for their coordinate differences to fit in the CPU cache.
_VISITS_AT_ONCE = 512


def find_closest_real_records(
    real: DataFrame, synthetic: DataFrame, spec: TableSpec, key: str, keep: list[str]
) -> DataFrame:
    """Return ``keep``, the nearest real row's ``key`` and the ``distance`` to it for each complete synthetic row.

    Rows are compared using normal scores based on the real ranks and one-hot encoded categories. Ties are broken
    by the smallest key, which must be an integer. ``second_distance`` is the distance to the second-nearest real
    row, or null if there is none. The result is empty if there are no real rows.
    """
    combined = stage(
        union_real_and_synthetic(real, synthetic.drop(key), spec.modelled, [key, *keep])
    ).frame
    margins = Margins.fit(combined, spec.modelled, weight=F.col("is_real").cast("int"))
    encoded = margins.codes(margins.transform(combined, seen=True))
    point = transform(
        assemble_vector(spec.modelled.names), lambda x: coalesce(x, lit(-1.0))
    )
    staged = stage(
        encoded.select(
            col(key).cast("bigint").alias("_id"),
            *map(col, keep),
            "is_real",
            point.alias("point"),
        )
    )
    queries = staged.frame.filter("NOT is_real").drop("_id", "is_real")
    neighbours = _find_two_nearest(
        staged.frame.filter("is_real"), queries.select("point").distinct(), spec
    )
    return lookup_join(queries, neighbours, ["point"], how="inner").select(
        *map(col, keep),
        expr("nearest[0].id").alias(key),
        expr("sqrt(nearest[0].square) AS distance"),
        expr("sqrt(get(nearest, 1).square) AS second_distance"),
    )


def _find_two_nearest(
    real: DataFrame, queries: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each query ``point`` with ``nearest``, a sorted array of up to two (squared distance, ID) structs."""
    spark = real.sparkSession
    n_continuous = len(spec.continuous)
    width = len(spec.modelled)
    points = stage(
        real.groupBy("point").agg(
            F.min("_id").alias("id"), expr("count(*) > 1 AS has_copy")
        )
    )
    n_boxes = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(points.n_rows / get_max_task_rows(spark)),
    )
    sample = points.frame.select("point").sample(
        min(1.0, n_boxes * _SAMPLES_PER_BOX / max(points.n_rows, 1)), seed=0
    )
    tree = BoxTree(
        vectors_to_matrix(sample.toArrow()["point"], width),
        n_continuous,
        _SAMPLES_PER_BOX,
    )

    @arrow_udf("bigint")
    def assign_box(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.home(vectors_to_matrix(vectors, width)))

    @arrow_udf("array<bigint>")
    def find_nearby_boxes(vectors: pa.Array, sq_radii: pa.Array) -> pa.Array:
        matrix = vectors_to_matrix(vectors, width)
        rows, boxes = tree.within(matrix, sq_radii.fill_null(math.inf).to_numpy())
        is_other_box = boxes != tree.home(matrix)[rows]
        offsets = rows[is_other_box].searchsorted(np.arange(len(matrix) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), boxes[is_other_box])

    real_points = points.frame.withColumn("box", assign_box("point"))
    own_box_matches = stage(
        _search_boxes(
            real_points,
            queries.withColumn("box", assign_box("point")),
            n_continuous,
            width,
        )
    ).frame
    probes = own_box_matches.select(
        "point",
        find_nearby_boxes("point", expr("get(nearest, 1).square")).alias("boxes"),
    )
    other_box_matches = _search_boxes(
        real_points,
        probes.select("point", explode("boxes").alias("box")),
        n_continuous,
        width,
    )
    top_two = F.slice(sort_array(flatten(collect_list("nearest"))), 1, 2)
    return (
        own_box_matches.union(other_box_matches)
        .groupBy("point")
        .agg(top_two.alias("nearest"))
    )


def _search_boxes(
    real_points: DataFrame, queries: DataFrame, n_continuous: int, width: int
) -> DataFrame:
    """Find the ``nearest`` neighbours of each query ``point`` within its given ``box``."""
    spark = queries.sparkSession
    queries = stage(queries).frame
    salt_counts = stage(
        queries.groupBy("box").agg(
            ceil(count("*") / get_max_task_rows(spark)).alias("ways")
        )
    )
    salted_queries = lookup_join(queries, salt_counts, ["box"]).withColumn(
        "way", pmod(xxhash64("point"), "ways")
    )
    replicated_points = real_points.join(salt_counts.for_join(), "box").withColumn(
        "way", expr("explode(sequence(0L, ways - 1))")
    )
    tiles = replicated_points.unionByName(
        salted_queries, allowMissingColumns=True
    ).repartition(get_parallelism(spark), "box", "way")
    return tiles.groupBy("box", "way").applyInArrow(
        lambda tile: _search_tile(tile, n_continuous, width),
        "point array<double>, nearest array<struct<square: double, id: bigint>>",
    )


def _search_tile(tile: pa.Table, n_continuous: int, width: int) -> pa.Table:
    """Run the same two-phase search within one box, using leaves small enough for brute-force comparison."""
    real_rows = tile.filter(tile["id"].is_valid()).sort_by("id")
    query_rows = tile.filter(tile["id"].is_null()) if len(real_rows) else real_rows
    points = vectors_to_matrix(real_rows["point"], width)
    queries = vectors_to_matrix(query_rows["point"], width)
    tree = BoxTree(points, n_continuous, _POINTS_PER_LEAF)
    repeats = 1 + real_rows["has_copy"].to_numpy()
    leaves = np.full((max(tree.members) + 1, _POINTS_PER_LEAF), -1)
    for leaf, members in tree.members.items():
        leaves[leaf, : len(members)] = members
    tree.shrink_to(points)
    coords_by_axis = np.ascontiguousarray(
        np.vstack([points, np.zeros(width)]).T[:, leaves]
    )

    def compute_sq_distances(vectors: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        diffs = coords_by_axis.take(leaf, axis=1)
        diffs -= vectors.T[:, :, None]
        return np.where(
            leaves[leaf] < 0,
            np.nan,
            squared_lengths(diffs.transpose(1, 2, 0), n_continuous),
        )

    def search_leaves(
        rows: np.ndarray, leaf_ids: np.ndarray, best: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, ...]:
        candidates = [best]
        for start in range(0, len(rows), _VISITS_AT_ONCE):
            row, leaf = (
                rows[start : start + _VISITS_AT_ONCE],
                leaf_ids[start : start + _VISITS_AT_ONCE],
            )
            sq_distances = compute_sq_distances(queries[row], leaf)
            pair_idx, slot = np.nonzero(sq_distances <= sq_radii[row, None])
            point_idx = leaves[leaf[pair_idx], slot]
            matches = (
                np.repeat(column, repeats[point_idx])
                for column in (row[pair_idx], sq_distances[pair_idx, slot], point_idx)
            )
            candidates.append(_top_two_per_query(*matches))
        return _top_two_per_query(*map(np.concatenate, zip(*candidates, strict=True)))

    results = [(np.empty(0, int), np.empty(0), np.empty(0, int))]
    sq_radii = np.empty(len(queries))
    for batch_start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = slice(batch_start, batch_start + _QUERIES_AT_ONCE)
        sq_radii[batch] = np.nan_to_num(
            np.sort(compute_sq_distances(queries[batch], tree.home(queries[batch])))[
                :, 1
            ],
            nan=np.inf,
        )
        rows, leaf_ids = tree.within(queries[batch], sq_radii[batch])
        rows += batch_start
        # Search leaves within half the radius first. Their matches shrink the radius, pruning most other leaves.
        is_near = tree.comes_within(queries[rows], leaf_ids, sq_radii[rows] / 4)
        query_idx, sq_distances, _ = best = search_leaves(
            rows[is_near], leaf_ids[is_near], results[0]
        )
        second_nearest_idx = np.flatnonzero(query_idx[1:] == query_idx[:-1]) + 1
        sq_radii[query_idx[second_nearest_idx]] = sq_distances[second_nearest_idx]
        needs_search = ~is_near & tree.comes_within(
            queries[rows], leaf_ids, sq_radii[rows]
        )
        results.append(search_leaves(rows[needs_search], leaf_ids[needs_search], best))
    query_idx, sq_distances, point_idx = map(np.concatenate, zip(*results, strict=True))
    nearest = pa.StructArray.from_arrays(
        [sq_distances, real_rows["id"].to_numpy()[point_idx]], ["square", "id"]
    )
    offsets = query_idx.searchsorted(np.arange(len(queries) + 1)).astype(np.int32)
    return pa.table(
        {
            "point": matrix_to_vectors(queries),
            "nearest": pa.ListArray.from_arrays(offsets, nearest),
        }
    )


def _top_two_per_query(
    query: np.ndarray, square: np.ndarray, point_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((point_idx, square, query))
    top_two = order[np.arange(len(order)) - query[order].searchsorted(query[order]) < 2]
    return query[top_two], square[top_two], point_idx[top_two]
