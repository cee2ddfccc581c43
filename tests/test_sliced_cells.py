"""Test that sliced distances stay exact while limiting the projections shuffled or held in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tabweave.functions.arrow import matrix_to_vectors
from tabweave.metrics import sliced
from tabweave.workspace import TASK_ROWS_KEY
from tests.support import assert_same_rows, distances, settings


def test_only_projections_near_cdf_crossings_are_shuffled(spark, monkeypatch):
    def areas_in_range_spy(*args):
        shuffled_bytes.add(args[-1].nbytes)
        return original_areas(*args)

    rng = np.random.default_rng(0)
    original_areas = sliced._areas_in_range
    shuffled_bytes = spark.sparkContext.accumulator(0)
    real, wide, tied = rng.standard_normal((3, 20_000, 2))
    synthetic = {"wide": 1.5 * wide, "tied": (tied + [2, 0]).round()}
    directions = sliced.random_directions(2, count=3)
    sources = np.repeat(["real", *synthetic], len(real))
    vectors = matrix_to_vectors(np.vstack([real, *synthetic.values()]))
    table = pa.table({"maker": sources, "is_real": sources == "real", "v": vectors})
    monkeypatch.setattr(sliced, "_areas_in_range", areas_in_range_spy)
    with settings(spark, {TASK_ROWS_KEY: "3000"}):
        actual = sliced.sliced_distances(
            spark.createDataFrame(table), "v", directions, "maker"
        ).collect()
    expected = [
        (name, direction_id, distances(real @ direction, sample @ direction)[0])
        for name, sample in synthetic.items()
        for direction_id, direction in directions.items()
    ]
    assert_same_rows(actual, expected)
    assert 0 < shuffled_bytes.value < 8 * len(table) * len(directions) / 5


def test_projections_are_materialized_one_direction_at_a_time():
    vectors = np.ones((20_000, 2))
    weights = np.array(list(sliced.random_directions(2).values()))
    tracemalloc.start()
    first_values = [projection[0] for projection in sliced._project(vectors, weights)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(first_values, weights.sum(axis=1))
    assert peak_bytes < 8 * vectors.nbytes
