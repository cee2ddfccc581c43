"""k-nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Starting from random neighbour lists, each
iteration joins every list to its members' vectors, compares the members pairwise (the local join), and keeps
each node's nearest candidates. Every iteration is checkpointed, and a task holds only one block of lists at a time.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_prepend, col, expr

from tabweave.llm.arrays import to_ragged, concat_ranges
from tabweave.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    NeighbourEdges,
    VectorLookup,
    group_by_block,
    choose_block_count,
    apply_with_vectors,
)
from tabweave.workspace import Staged, stage_and_reset_stats

_LISTS_PER_BATCH = 32
# Candidates kept per member from each list. A node appears in dozens of lists, so the recall loss is negligible.
_LOCAL_JOIN_CANDIDATES = 4


def run_nn_descent(
    nodes: Staged, degree: int, tolerance: float, seed: int
) -> DataFrame:
    """Return each node (``owner``) with its neighbours (``near``), nearest first. Nodes must be numbered from 0.

    Each list holds a node's ``degree`` nearest neighbours and up to ``degree`` reverse neighbours. The algorithm
    stops once the fraction of entries updated in an iteration is at most ``tolerance``.
    """
    vectors = nodes.frame.select("node", "vector")
    n_nodes = nodes.n_rows
    n_members = 2 * degree * n_nodes
    node_bytes = nodes.n_bytes / max(n_nodes, 1)
    n_blocks = choose_block_count(
        vectors.sparkSession,
        _LOCAL_JOIN_CANDIDATES * n_members,
        n_members,
        n_nodes,
        node_bytes,
    )
    lists = vectors.selectExpr(
        "node AS owner",
        f"transform(sequence(1, {2 * degree}), draw -> pmod(xxhash64(node, draw, {seed}), {max(n_nodes, 1)})) AS near",
        f"array_repeat(float('inf'), {2 * degree}) AS distance",
        f"array_repeat(true, {2 * degree}) AS is_new",
    )
    while True:
        radii = lists.selectExpr(
            "owner AS node", f"get(distance, {degree - 1}) AS radius"
        )
        members = lists.withColumn("members", array_prepend("near", col("owner")))
        vectors_with_radii = vectors.join(radii.hint("merge"), "node", "left")
        candidates = apply_with_vectors(
            members,
            "members",
            vectors_with_radii,
            n_blocks,
            partial(_local_join, degree),
        )
        bidirectional = group_by_block(candidates, n_blocks).applyInArrow(
            lambda group: _keep_nearest_with_reverse_edges(group, degree),
            NEIGHBOUR_LIST_SCHEMA,
        )
        merged = group_by_block(bidirectional, n_blocks).applyInArrow(
            lambda group: _keep_nearest(group, 2 * degree), NEIGHBOUR_LIST_SCHEMA
        )

        progress = Observation()
        metrics = expr("sum(size(array_remove(is_new, false))) AS renewed"), expr(
            "sum(size(near)) AS entries"
        )
        lists = stage_and_reset_stats(merged.observe(progress, *metrics)).frame
        if (progress.get["renewed"] or 0) <= tolerance * (progress.get["entries"] or 0):
            return lists.select("owner", "near")


def _local_join(degree: int, lists: pa.Table, vectors: VectorLookup) -> pa.Table:
    """Generate candidate edges between each list's members and merge them with the existing edges, marked as old."""
    members = to_ragged(lists["members"])
    existing_edges = NeighbourEdges.of(lists)
    member_coords = members.owners, concat_ranges(0, members.lengths)
    vector_idx = np.full(
        (len(lists), max(members.lengths.max(), _LOCAL_JOIN_CANDIDATES)), -1
    )
    vector_idx[member_coords] = vectors.find(members.values)
    is_old = np.ones(vector_idx.shape, bool)
    is_old[member_coords] = ~np.insert(
        existing_edges.is_new, members.offsets[:-1] - np.arange(len(lists)), False
    )

    nodes = vectors.rows["node"].to_numpy()
    sq_radii = (
        vectors.rows["radius"].fill_null(np.inf).to_numpy().astype(np.float64) ** 2
    )
    edge_batches = [
        existing_edges._replace(is_new=np.zeros(len(existing_edges.near), bool)).take(
            np.isfinite(existing_edges.distance)
        )
    ]
    for start in range(0, len(lists), _LISTS_PER_BATCH):
        batch_rows = vector_idx[start : start + _LISTS_PER_BATCH]
        batch_is_old = is_old[start : start + _LISTS_PER_BATCH]
        sq_distances = _squared_distances(vectors.matrix[batch_rows], batch_rows < 0)
        np.putmask(
            sq_distances,
            (batch_is_old[:, :, None] & batch_is_old[:, None, :])
            | (batch_rows[:, :, None] == batch_rows[:, None, :]),
            np.inf,
        )
        cutoff = np.partition(sq_distances, _LOCAL_JOIN_CANDIDATES - 1, axis=2)[
            :, :, _LOCAL_JOIN_CANDIDATES - 1
        ]
        cutoff = np.minimum(np.nextafter(cutoff, np.inf), sq_radii[batch_rows])
        selected = np.flatnonzero(sq_distances < cutoff[:, :, None])
        list_idx, src, dst = np.unravel_index(selected, sq_distances.shape)
        distances = np.sqrt(np.abs(sq_distances.take(selected))).astype(np.float32)
        edge_batches.append(
            NeighbourEdges(
                nodes[batch_rows[list_idx, src]],
                nodes[batch_rows[list_idx, dst]],
                distances,
                np.ones(len(selected), bool),
            )
        )
    return NeighbourEdges.concatenate(edge_batches).nearest(degree).to_lists()


def _squared_distances(groups: np.ndarray, is_missing: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances per group, centring on its first vector to keep small distances precise."""
    centred = np.subtract(groups, groups[:, :1], dtype=np.float64)
    sq_distances = centred @ (-2 * centred).transpose(0, 2, 1)
    sq_norms = np.where(
        is_missing, np.inf, -0.5 * sq_distances.diagonal(axis1=1, axis2=2)
    )
    sq_distances += sq_norms[:, :, None]
    sq_distances += sq_norms[:, None, :]
    return sq_distances


def _keep_nearest(lists: pa.Table, k: int) -> pa.Table:
    return NeighbourEdges.of(lists).nearest(k).to_lists()


def _keep_nearest_with_reverse_edges(lists: pa.Table, degree: int) -> pa.Table:
    """Keep each node's ``degree`` nearest neighbours and add the reverse edges, capped at ``2 * degree`` per node."""
    forward = NeighbourEdges.of(lists).nearest(degree)
    reverse = forward._replace(owner=forward.near, near=forward.owner).nearest(
        2 * degree
    )
    return pa.concat_tables([forward.to_lists(), reverse.to_lists()])
