"""Approximate nearest neighbour search by Euclidean distance, using beam search over an NN-descent graph.

The graph is stored as a DataFrame and all queries traverse it together. Each iteration joins the frontier
nodes to their adjacency lists, then shuffles the queries to the blocks that hold the candidates' vectors.
The full graph never has to fit on one machine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    transform,
    zip_with,
)

from tabweave.llm.arrays import RaggedArray, to_ragged, is_run_start
from tabweave.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    NeighbourEdges,
    VectorLookup,
    cogroup_with_nodes,
    group_by_block,
    choose_block_count,
)
from tabweave.llm.nn_descent import run_nn_descent
from tabweave.operators.ordering import number_rows
from tabweave.sources import files
from tabweave.workspace import stage, stage_and_reset_stats, stage_and_clean_shuffle

_PAIRS_PER_BATCH = 2048


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph. ``nodes`` has one row per distinct ``vector``, with its ``node`` number, ``ids`` and ``links``.

    Duplicate vectors share a node. It stores their ``max_k + 1`` smallest ids, since no search can return others.
    """

    nodes: DataFrame
    n_nodes: int
    width: int
    degree: int
    max_k: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 32,
        tolerance: float = 0.15,
        max_k: int = 10,
        seed: int = 0,
    ) -> NeighbourGraph:
        """Index each ``embedding`` by ``vec_id``. See :func:`run_nn_descent` for ``degree`` and ``tolerance``.

        Rows are dropped if the id is null, or if the vector is null, is all zeros, does not have the most common
        dimension, or contains a null or non-finite value. Duplicate ids keep their smallest vector. Other columns
        are ignored.
        """
        valid_df = stage_and_clean_shuffle(_clean_vectors(embeddings)).frame
        top_widths = (
            valid_df.groupBy(size("vector").alias("width"))
            .count()
            .orderBy(desc("count"), "width")
            .head(1)
        )
        width = top_widths[0].width if top_widths else 0
        id_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        smallest_ids = (
            valid_df.filter(size("vector") == width)
            .withColumn("place", id_rank)
            .filter(col("place") <= max_k + 1)
        )
        distinct_vectors = smallest_ids.groupBy("vector").agg(
            F.min("id").alias("first"), collect_list("id").alias("ids")
        )
        nodes = stage_and_clean_shuffle(
            number_rows(distinct_vectors, [], ["first"], "node").select(
                "node", "vector", "ids"
            )
        )
        links = run_nn_descent(nodes, degree, tolerance, seed).toDF("node", "links")
        nodes_with_links = nodes.frame.join(links.hint("merge"), "node", "left")
        return cls(
            stage_and_clean_shuffle(nodes_with_links).frame,
            nodes.n_rows,
            width,
            degree,
            max_k,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 256,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries follow the same schema and validation rules as in :meth:`build`. ``score`` is the exact distance in
        double precision, with ties broken by the smaller id. With ``exclude_self``, a query's own id is excluded.

        Each query keeps and expands the ``beam`` nearest nodes seen so far, until an iteration adds no new node to
        the top quarter of the beam. Its entry points are ``beam`` evenly spaced nodes, plus the neighbours of the
        node with an identical vector, if there is one.
        """
        if not 0 < k <= self.max_k or beam < 2 * (k + 1):
            raise ValueError(
                f"k must be from 1 to {self.max_k}, and the beam at least twice as wide"
            )
        staged_queries = stage(
            _clean_vectors(queries)
            .filter(size("vector") == self.width)
            .toDF("owner", "query")
        )
        beams = self._walk(staged_queries.frame, staged_queries.n_rows, beam)

        diffs = zip_with(
            "query", "vector", lambda x, y: x.cast("double") - y.cast("double")
        )
        candidates = (
            beams.select(
                "owner", explode(F.slice("near", 1, 2 * (k + 1))).alias("node")
            )
            .join(self.nodes.hint("merge"), "node")
            .join(staged_queries.frame.hint("merge"), "owner")
            .withColumn(
                "score",
                sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)),
            )
            .select(
                col("owner").alias("query_id"), explode("ids").alias("vec_id"), "score"
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        filtered = (
            candidates.filter("vec_id != query_id") if exclude_self else candidates
        )
        return filtered.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def save(self, path: str) -> None:
        """Write the graph to a new directory."""
        self.nodes.write.parquet(f"{path}/nodes")
        metadata = {
            name: value for name, value in vars(self).items() if name != "nodes"
        }
        files.write_json(self.nodes.sparkSession, f"{path}/graph.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourGraph:
        """Load a graph written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/nodes"),
            **files.read_json(spark, f"{path}/graph.json"),
        )

    def _walk(self, queries: DataFrame, n_queries: int, beam: int) -> DataFrame:
        """Run beam search to convergence and return each query's final beam."""
        n_candidates = n_queries * beam * 2 * self.degree
        n_blocks = choose_block_count(
            queries.sparkSession,
            n_candidates,
            n_candidates,
            n_queries,
            8 * self.width,
            self.n_nodes,
        )
        stride = self.n_nodes // beam or 1
        n_entry_points = min(beam, self.n_nodes)
        entry_points = transform(
            array_repeat(F.hash("owner"), n_entry_points),
            lambda offset, i: pmod(
                offset + i.cast("bigint") * stride, lit(self.n_nodes or 1)
            ),
        )
        exact_matches = queries.join(
            self.nodes.hint("merge"), col("query") == col("vector")
        )
        candidates = queries.select("owner", entry_points.alias("links")).union(
            exact_matches.select("owner", "links")
        )
        search_state = _union_all(queries, candidates)
        vectors = self.nodes.select("node", "vector")
        previous_beams = []
        visit_schema = f"block int, owner bigint, query {dict(queries.dtypes)['query']}, radius float, links array<bigint>"
        while True:
            visits = group_by_block(search_state, n_blocks).applyInArrow(
                lambda group: _plan_visits(group, n_blocks), visit_schema
            )
            scored = _union_all(
                cogroup_with_nodes(
                    visits,
                    vectors,
                    n_blocks,
                    partial(_measure, beam),
                    NEIGHBOUR_LIST_SCHEMA,
                ),
                *previous_beams,
            )
            next_beams = group_by_block(scored, n_blocks).applyInArrow(
                lambda group: NeighbourEdges.of(group).nearest(beam).to_lists(),
                NEIGHBOUR_LIST_SCHEMA,
            )
            progress = Observation()
            is_active = array_contains(F.slice("is_new", 1, beam // 4), True)
            beams = stage_and_reset_stats(
                next_beams.observe(progress, count_if(is_active).alias("moving"))
            ).frame
            if not progress.get["moving"]:
                return beams
            active_entries = beams.filter(is_active).select(
                "owner", inline(arrays_zip("near", "is_new"))
            )
            candidates = active_entries.filter("is_new").join(
                self.nodes.hint("merge"), col("near") == col("node")
            )
            radii = beams.select("owner", get("distance", beam - 1).alias("radius"))
            search_state = _union_all(
                queries, candidates.select("owner", "links"), radii
            )
            previous_beams = [
                beams.withColumn("is_new", array_repeat(lit(False), size("near")))
            ]


def _clean_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _plan_visits(search_state: pa.Table, n_blocks: int) -> pa.Table:
    """Group distinct candidates into one row per query and node block, with the query's beam ``radius``."""
    queries = search_state.filter(search_state["query"].is_valid()).sort_by("owner")
    links = to_ragged(search_state["links"])
    row_to_query = (
        queries["owner"].to_numpy().searchsorted(search_state["owner"].to_numpy())
    )
    radii = np.full(len(queries), np.inf, np.float32)
    if "radius" in search_state.column_names:
        np.minimum.at(
            radii, row_to_query, search_state["radius"].fill_null(np.inf).to_numpy()
        )

    local_idx, block = np.divmod(links.values, n_blocks)
    block_size = local_idx.max(initial=0) + 1
    candidate_keys = np.sort(
        (np.repeat(row_to_query, links.lengths) * n_blocks + block) * block_size
        + local_idx
    )
    visit_keys, local_idx = np.divmod(
        candidate_keys[is_run_start(candidate_keys)], block_size
    )
    run_starts = np.flatnonzero(is_run_start(visit_keys))
    query_idx, block = np.divmod(visit_keys[run_starts], n_blocks)
    return pa.table(
        {
            "block": block.astype(np.int32),
            "owner": queries["owner"].take(query_idx),
            "query": queries["query"].take(query_idx),
            "radius": radii[query_idx],
            "links": RaggedArray(
                np.append(run_starts, len(visit_keys)),
                local_idx * n_blocks + visit_keys % n_blocks,
            ).to_arrow(),
        }
    )


def _measure(beam: int, visits: pa.Table, vectors: VectorLookup) -> pa.Table:
    """Compute query-to-candidate distances in one node block and keep the candidates that could enter each beam."""
    query_vectors = to_ragged(visits["query"]).values.reshape(len(visits), -1)
    links = to_ragged(visits["links"])
    query_idx = links.owners
    vector_idx = vectors.find(links.values)
    distances = np.empty(len(query_idx), np.float32)
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        diffs = np.subtract(
            query_vectors[query_idx[batch]],
            vectors.matrix[vector_idx[batch]],
            dtype=np.float64,
        )
        distances[batch] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    candidates = NeighbourEdges(
        visits["owner"].to_numpy()[query_idx],
        links.values,
        distances,
        np.ones(len(vector_idx), bool),
    )
    return (
        candidates.take(distances <= visits["radius"].to_numpy()[query_idx])
        .nearest(beam)
        .to_lists()
    )
