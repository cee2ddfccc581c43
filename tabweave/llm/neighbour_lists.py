"""Nearest-neighbour lists, and Spark helpers that cogroup each block of lists with the vectors it references."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabweave.llm.arrays import RaggedArray, position_in_run, to_ragged, is_run_start

NEIGHBOUR_LIST_SCHEMA = (
    "owner bigint, near array<bigint>, distance array<float>, is_new array<boolean>"
)
_NODE_BITS = 39
_BLOCK_ENTRIES = 2_500_000
_BLOCK_BYTES = 128 << 20


class NeighbourEdges(NamedTuple):
    """A task's neighbour lists as flat edge arrays. An edge is new until its target's neighbours are explored."""

    owner: np.ndarray
    near: np.ndarray
    distance: np.ndarray
    is_new: np.ndarray

    @classmethod
    def of(cls, lists: pa.Table) -> NeighbourEdges:
        """Flatten :data:`NEIGHBOUR_LIST_SCHEMA` rows into edges."""
        neighbours = to_ragged(lists["near"])
        owner = np.repeat(lists["owner"].to_numpy(), neighbours.lengths)
        return cls(
            owner,
            neighbours.values,
            to_ragged(lists["distance"]).values,
            to_ragged(lists["is_new"]).values,
        )

    @classmethod
    def concatenate(cls, parts: list[NeighbourEdges]) -> NeighbourEdges:
        """Concatenate the edges of all parts."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, rows: np.ndarray) -> NeighbourEdges:
        """Return the edges selected by ``rows``."""
        return NeighbourEdges(*(column[rows] for column in self))

    def nearest(self, k: int) -> NeighbourEdges:
        """Return each owner's top ``k`` distinct neighbours by distance, then id. Duplicates keep the old edge."""
        owner = (
            pa.array(self.owner).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        edge_key = owner << _NODE_BITS | self.near
        rows = np.argsort(edge_key << 1 | self.is_new)
        rows = rows[is_run_start(edge_key[rows])]
        rows = rows[
            np.argsort(
                owner[rows] << 32 | self.distance[rows].view(np.uint32), kind="stable"
            )
        ]
        return self.take(rows[position_in_run(is_run_start(owner[rows])) < k])

    def to_lists(self) -> pa.Table:
        """Convert to :data:`NEIGHBOUR_LIST_SCHEMA` rows, one per run of consecutive edges with the same owner."""
        run_starts = np.flatnonzero(is_run_start(self.owner))
        offsets = np.append(run_starts, len(self.owner))
        lists = [RaggedArray(offsets, column).to_arrow() for column in self[1:]]
        return pa.table([self.owner[run_starts], *lists], self._fields)


class VectorLookup:
    """A lookup by node id over the vectors sent to a block."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.matrix = to_ragged(rows["vector"]).values.reshape(
            len(rows), -1 if len(rows) else 0
        )

    def find(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row index of each node."""
        return pc.index_in(nodes, self.rows["node"]).to_numpy()


def choose_block_count(
    spark: SparkSession,
    n_entries: int,
    n_requests: int,
    n_vectors: int,
    vector_bytes: float,
    n_resident: int = 0,
) -> int:
    """Return the smallest block count that keeps each task within its entry and vector byte limits.

    Each additional block needs its own copy of the vectors it references, up to at most ``n_vectors``.
    Another ``n_resident`` vectors are partitioned across the blocks.
    """
    n_in_memory = n_resident + (
        n_requests if n_vectors * vector_bytes > _BLOCK_BYTES else 0
    )
    n_vector_blocks = math.ceil(n_in_memory * vector_bytes / _BLOCK_BYTES)
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_entries / _BLOCK_ENTRIES),
        n_vector_blocks,
    )


def group_by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows into blocks by a hash of ``owner``, with one block per partition."""
    return _partition_and_group(_with_block(rows, n_blocks), n_blocks)


def apply_with_vectors(
    rows: DataFrame,
    node_ids_col: str,
    nodes: DataFrame,
    n_blocks: int,
    func: Callable[[pa.Table, VectorLookup], pa.Table],
) -> DataFrame:
    """Build neighbour lists by applying ``func`` to each block and the ``nodes`` in its ``node_ids_col`` arrays.

    A block receives each vector once, however many of its rows reference it. Requests and vectors are batched.
    """
    rows = _with_block(rows, n_blocks)
    requests = _partition_and_group(
        rows.select("block", node_ids_col), n_blocks
    ).applyInArrow(
        lambda block: _build_vector_requests(block, node_ids_col, n_blocks),
        "block int, asker int, nodes array<bigint>",
    )
    responses = cogroup_with_nodes(
        requests, nodes, n_blocks, _serve_vector_requests, "block int, parcel binary"
    )
    cogrouped = _partition_and_group(rows, n_blocks).cogroup(
        _partition_and_group(responses, n_blocks)
    )
    return cogrouped.applyInArrow(
        lambda block, payloads: func(block, _deserialise_vectors(payloads)),
        NEIGHBOUR_LIST_SCHEMA,
    )


def cogroup_with_nodes(
    rows: DataFrame,
    nodes: DataFrame,
    n_blocks: int,
    func: Callable[[pa.Table, VectorLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``block`` and the ``nodes`` where ``node % n_blocks`` equals that block."""
    nodes_with_block = nodes.withColumn(
        "block", pmod("node", lit(n_blocks)).cast("int")
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    cogrouped = _partition_and_group(rows, n_blocks).cogroup(
        _partition_and_group(nodes_with_block, n_blocks)
    )
    return cogrouped.applyInArrow(
        lambda block, vectors: (
            func(block, VectorLookup(vectors)) if len(block) else empty_result
        ),
        schema,
    )


def _build_vector_requests(
    rows: pa.Table, node_ids_col: str, n_blocks: int
) -> pa.Table:
    nodes = np.sort(pc.unique(pc.list_flatten(rows[node_ids_col])).to_numpy())
    nodes = nodes[np.argsort(nodes % n_blocks, kind="stable")]
    node_blocks = (nodes % n_blocks).astype(np.int32)
    run_starts = np.flatnonzero(is_run_start(node_blocks))
    lists = RaggedArray(np.append(run_starts, len(nodes)), nodes).to_arrow()
    return pa.table(
        {
            "block": node_blocks[run_starts],
            "asker": pa.repeat(rows["block"][0], len(run_starts)),
            "nodes": lists,
        }
    )


def _serve_vector_requests(requests: pa.Table, vectors: VectorLookup) -> pa.Table:
    requested = to_ragged(requests["nodes"])
    vector_table = vectors.rows.combine_chunks()
    payloads = []
    for rows in np.split(vectors.find(requested.values), requested.offsets[1:-1]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, vector_table.schema) as stream:
            stream.write_table(vector_table.take(rows))
        payloads.append(pa.array([sink.getvalue().to_pybytes()]))
    return pa.table({"block": requests["asker"], "parcel": pa.chunked_array(payloads)})


def _deserialise_vectors(payloads: pa.Table) -> VectorLookup:
    return VectorLookup(
        pa.concat_tables(
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in payloads["parcel"]
        )
    )


def _with_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.withColumn("block", pmod(xxhash64("owner"), lit(n_blocks)).cast("int"))


def _partition_and_group(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Repartition and group by ``block``, re-aliasing columns to avoid ambiguity when cogroup sides share a source."""
    return rows.toDF(*rows.columns).repartitionById(n_blocks, "block").groupBy("block")
