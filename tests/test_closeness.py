"""Nearest-neighbor search within a tile is exact and computes few pairwise distances."""

import numpy as np
import pyarrow as pa

from tabweave.functions.arrow import matrix_to_vectors
from tabweave.metrics import closeness
from tabweave.operators.boxes import squared_lengths


def test_tile_search_finds_exact_neighbors_with_few_comparisons(monkeypatch):
    rng = np.random.default_rng(0)
    ids = np.arange(20_200)
    pair_counts = []
    points = np.hstack(
        [rng.standard_normal((len(ids), 5)), rng.integers(4, size=(len(ids), 2))]
    )
    is_query = ids < 200
    columns = {
        "id": pa.array(ids, mask=is_query),
        "has_copy": pa.array(ids < 0, mask=is_query),
    }
    monkeypatch.setattr(
        closeness,
        "squared_lengths",
        lambda diffs, n: pair_counts.append(diffs[..., 0].size)
        or squared_lengths(diffs, n),
    )
    neighbors = closeness._search_tile(
        pa.table({"point": matrix_to_vectors(points), **columns}), 5, 7
    )["nearest"].to_pylist()
    for query, nearest in zip(points[is_query], neighbors, strict=True):
        sq_distances = squared_lengths(points[200:] - query, 5)
        assert nearest == [
            {"square": sq_distances[i], "id": 200 + i}
            for i in np.argsort(sq_distances)[:2]
        ]
    assert sum(pair_counts) < 500 * len(neighbors)
