"""Test graph-based nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tabweave.llm.neighbours import NeighbourGraph
from tests.support import count_size_estimate_digits

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.sqrt(((matrix - matrix[ids == query_id]) ** 2).sum(axis=1))
        nearest = [row for row in np.lexsort((ids, distances)) if ids[row] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, ids[row], distances[row])
            for rank, row in enumerate(nearest, 1)
        )


def test_recall_on_random_clustered_and_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((6000, 24))
    matrix[:2000], matrix[2000:2400] = (
        matrix[0],
        matrix[2000] + 0.01 * matrix[2000:2400],
    )
    vectors = dict(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    embeddings_df = spark.createDataFrame(list(vectors.items()), EMBEDDINGS_SCHEMA)
    NeighbourGraph.build(embeddings_df, degree=16).save(f"{tmp_path}/graph")
    graph = NeighbourGraph.load(spark, f"{tmp_path}/graph")
    neighbours = graph.search(
        embeddings_df.filter("vec_id % 20 = 0"), beam=64
    ).collect()
    actual = {(row.query_id, row.vec_id): row.score for row in neighbours}
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(vectors, range(0, 6000, 20))
    }
    assert graph.n_nodes == 4001 and len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12)
        for pair in actual.keys() & expected.keys()
    )


def test_search_is_exact_on_small_input_with_ties_and_invalid_vectors(spark):
    valid_vectors = {
        5: [1.0, 0.0],
        3: [0.0, 1.0],
        4: [0.0, -1.0],
        9: [1.0, -0.0],
        -1: [3e30, 4e30],
    }
    edge_cases = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [math.nan, 1.0]),
        (15, [-math.inf, 1.0]),
    ]
    edge_cases += [
        (16, [1.0, 2.0, 3.0]),
        (None, [1.0, 1.0]),
        (5, [1.0, 0.0]),
        (5, [2.0, 0.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_vectors.items(), *edge_cases], EMBEDDINGS_SCHEMA
    ).withColumn("node", lit("clashes"))
    actual = sorted(NeighbourGraph.build(embeddings_df).search(embeddings_df).collect())
    assert actual == [
        (*row[:3], pytest.approx(row[3]))
        for row in brute_force_knn(valid_vectors, sorted(valid_vectors))
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    assert NeighbourGraph.build(embeddings_df).search(embeddings_df).collect() == []


def test_plan_size_estimate_stays_bounded_across_build_and_search_iterations(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).standard_normal((400, 4)).tolist())
    )
    embeddings_df = spark.createDataFrame(list(vectors.items()), EMBEDDINGS_SCHEMA)
    graph = NeighbourGraph.build(embeddings_df, degree=8)
    neighbours_df = graph.search(embeddings_df.filter("vec_id < 3"), beam=32)
    assert sorted(neighbours_df.collect()) == [
        (*row[:3], pytest.approx(row[3])) for row in brute_force_knn(vectors, range(3))
    ]
    assert (
        count_size_estimate_digits(graph.nodes) < 100
        and count_size_estimate_digits(neighbours_df) < 150
    )
