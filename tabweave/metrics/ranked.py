"""Exact distances and rank correlations for two samples of vectors, without exploding to one Spark row per value.

Each sample is stored in *blocks* of rows. For each vector entry, a block's distinct values and their counts are
partitioned into *ranges* and shuffled as packed arrays, so heavy ties cannot cause skew. Each range is processed by
one task, using the number of preceding values as an offset. Ranks are shuffled back to the blocks the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from tabweave.functions.arrow import matrix_to_vectors, rebatch, vectors_to_matrix
from tabweave.workspace import Staged, stage, get_max_task_rows

_ENTRIES_PER_BLOCK = 500_000
_SAMPLES_PER_RANGE = 256
_RANGE_KEY = ["entry", "range"]
_LOCATION_SCHEMA = "side int, block bigint, entry int, range int"


def pack_vectors(rows: DataFrame, vector: Column, width: int) -> Staged:
    """Pack one sample into binary blocks for :class:`RankComparator`. The result can be reused across comparisons."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, math.ceil(_ENTRIES_PER_BLOCK / max(width, 1))):
            yield pa.record_batch(
                {"packed": [vectors_to_matrix(block["vector"], width).T.tobytes()]}
            )

    vectors = rows.select(vector.cast("array<double>").alias("vector")).filter(
        lit(width > 0)
    )
    return stage(
        vectors.mapInArrow(pack, "packed binary").withColumn(
            "block", monotonically_increasing_id()
        )
    )


class RankComparator:
    """Compare two outputs of :func:`pack_vectors`. Only a small summary of each range is collected to the driver."""

    def __init__(self, left: Staged, right: Staged, width: int) -> None:
        spark, self.width = left.frame.sparkSession, width
        self._blocks = left.frame.withColumn("side", lit(0)).union(
            right.frame.withColumn("side", lit(1))
        )
        # Packed doubles are much smaller than rows, so a range can hold several times the usual per-task row limit.
        n_rows = (left.n_bytes + right.n_bytes) // (8 * max(width, 1))
        n_ranges = max(1, math.ceil(n_rows / (4 * get_max_task_rows(spark))))
        self._cuts = _choose_range_bounds(self._blocks, width, n_rows, n_ranges)
        chunks = self._blocks.mapInArrow(
            partial(_cut, self._cuts),
            f"{_LOCATION_SCHEMA}, n bigint, values binary, counts binary",
        )

        sizes = np.zeros((width, n_ranges + 1, 2), np.int64)
        for entry, range_id, side, size in (
            chunks.groupBy(*_RANGE_KEY, "side").agg(F.sum("n")).collect()
        ):
            sizes[entry, range_id + 1, side] = size
        self._before = sizes.cumsum(axis=1)
        n_tasks = max(spark.sparkContext.defaultParallelism, n_ranges)
        with_task_ids = chunks.withColumn(
            "task", expr(f"(entry * {n_ranges} + range) % {n_tasks}")
        )
        self._ranges = with_task_ids.repartitionById(n_tasks, "task").groupBy(
            "task", *_RANGE_KEY
        )

    def distances(self) -> DataFrame:
        """Return ``n_left``, ``n_right``, ``wasserstein`` and ``ks`` per ``entry`` with non-null values on both sides."""
        cuts, offsets = self._cuts, self._before

        def compute_range_distances(chunks: pa.Table) -> pa.Table:
            entry, range_id, values, counts, _ = _merge_range_chunks(chunks)
            cumulative_counts = offsets[entry, range_id, :, None] + np.insert(
                counts.cumsum(axis=1), 0, 0, axis=1
            )
            cdf_diffs = np.abs(
                np.subtract(
                    *(cumulative_counts / offsets[entry, -1, :, None].clip(min=1))
                )
            )
            area = np.sum(
                cdf_diffs[:-1]
                * np.diff(
                    values, prepend=cuts[entry, range_id - 1] if range_id else values[0]
                )
            )
            stats = {
                "left": counts[0].sum(),
                "right": counts[1].sum(),
                "area": area,
                "gap": cdf_diffs.max(),
            }
            return pa.table(
                {
                    "entry": chunks["entry"][:1],
                    **{name: [value] for name, value in stats.items()},
                }
            )

        range_stats = self._ranges.applyInArrow(
            compute_range_distances,
            "entry int, left bigint, right bigint, area double, gap double",
        )
        entry_stats = range_stats.groupBy("entry").agg(
            expr("sum(left) AS n_left"),
            expr("sum(right) AS n_right"),
            expr("sum(area) AS wasserstein"),
            expr("max(gap) AS ks"),
        )
        return entry_stats.filter("n_left > 0 AND n_right > 0")

    def correlations(self) -> list[np.ndarray]:
        """Return the Spearman matrix of each non-empty sample. Rows must have no nulls. Undefined correlations are 0."""
        offsets, width = self._before, self.width

        def compute_ranks(chunks: pa.Table) -> pa.Table:
            entry, range_id, _, counts, inverse_indices = _merge_range_chunks(chunks)
            centred = (
                counts.cumsum(axis=1)
                - counts / 2
                + (offsets[entry, range_id] - offsets[entry, -1] / 2)[:, None]
            )
            ranks = [
                centred[side, indices].tobytes()
                for side, indices in zip(
                    chunks["side"].to_pylist(), inverse_indices, strict=True
                )
            ]
            return chunks.select(["side", "block", *_RANGE_KEY]).append_column(
                "packed", pa.array(ranks)
            )

        def compute_gram_matrix(parts: pa.Table) -> pa.Table:
            # The original block has a null entry, so it sorts after the ranks of its distinct values.
            *rank_chunks, block = parts.sort_by(
                [(name, "ascending") for name in _RANGE_KEY]
            )["packed"].to_pylist()
            remaining_ranks = np.frombuffer(b"".join(rank_chunks))
            ranks = _unpack_block(block, width).copy()
            for entry_values in ranks:
                distinct, inverse_indices = np.unique(entry_values, return_inverse=True)
                entry_values[:], remaining_ranks = (
                    remaining_ranks[inverse_indices],
                    remaining_ranks[len(distinct) :],
                )
            side = pa.repeat(parts["side"][0], width**2)
            dot_products = (ranks @ ranks.T).ravel()
            return pa.table(
                {"side": side, "place": np.arange(width**2), "amount": dot_products}
            )

        ranks_df = self._ranges.applyInArrow(
            compute_ranks, f"{_LOCATION_SCHEMA}, packed binary"
        )
        n_tasks = max(
            ranks_df.sparkSession.sparkContext.defaultParallelism, offsets.shape[1]
        )
        blocks = ranks_df.unionByName(
            self._blocks, allowMissingColumns=True
        ).repartition(n_tasks, "side", "block")
        products = blocks.groupBy("side", "block").applyInArrow(
            compute_gram_matrix, "side int, place bigint, amount double"
        )
        totals = sorted(
            products.groupBy("side", "place")
            .agg(F.sum("amount").alias("amount"))
            .collect()
        )
        matrices = []
        for side in sorted({row.side for row in totals}):
            sums = np.reshape(
                [row.amount for row in totals if row.side == side], (width, width)
            )
            scale = np.sqrt(np.outer(sums.diagonal(), sums.diagonal()))
            matrices.append(
                np.divide(sums, scale, out=np.zeros_like(sums), where=scale > 0)
            )
        return matrices


def _unpack_block(packed: bytes, width: int) -> np.ndarray:
    """Unpack a block into a matrix with one row per vector entry. Nulls are represented as NaN."""
    return np.frombuffer(packed).reshape(width, -1)


def _choose_range_bounds(
    blocks: DataFrame, width: int, n_rows: int, n_ranges: int
) -> np.ndarray:
    """Choose each entry's inclusive upper bound for every range except the last.

    The bounds only affect load balancing, never the results.
    """
    cuts = np.full((width, n_ranges - 1), np.inf)
    stride = math.ceil(n_rows / (n_ranges * _SAMPLES_PER_RANGE))

    def sample_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            rows = _unpack_block(block["packed"].as_py(), width).T
            rng = np.random.default_rng(block["block"].as_py())
            yield pa.record_batch(
                {"vector": matrix_to_vectors(rows[rng.random(len(rows)) * stride < 1])}
            )

    if n_ranges > 1:
        sampled = vectors_to_matrix(
            blocks.mapInArrow(sample_rows, "vector array<double>").toArrow()["vector"],
            width,
        )
        for entry_cuts, entry_values in zip(cuts, sampled.T, strict=True):
            if len(entry_values := np.sort(entry_values[~np.isnan(entry_values)])):
                entry_cuts[:] = entry_values[
                    np.arange(1, n_ranges) * len(entry_values) // n_ranges
                ]
    return cuts


def _cut(
    cuts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each block into one chunk of distinct values and counts per entry and non-empty range."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        for entry, entry_values in enumerate(
            _unpack_block(block["packed"].as_py(), len(cuts))
        ):
            values, counts = np.unique(
                entry_values[~np.isnan(entry_values)], return_counts=True
            )
            bounds = np.concatenate(
                [[0], values.searchsorted(cuts[entry], "right"), [len(values)]]
            )
            slices = {
                range_id: slice(bounds[range_id], bounds[range_id + 1])
                for range_id in np.flatnonzero(np.diff(bounds))
            }
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(block[name], len(slices))
                        for name in ("side", "block")
                    },
                    "entry": np.full(len(slices), entry, np.int32),
                    "range": pa.array(list(slices), pa.int32()),
                    "n": pa.array(
                        [counts[span].sum() for span in slices.values()], pa.int64()
                    ),
                    "values": pa.array(
                        [values[span].tobytes() for span in slices.values()],
                        pa.binary(),
                    ),
                    "counts": pa.array(
                        [
                            counts[span].astype(np.int32).tobytes()
                            for span in slices.values()
                        ],
                        pa.binary(),
                    ),
                }
            )


def _merge_range_chunks(
    chunks: pa.Table,
) -> tuple[int, int, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Merge the chunks of one range.

    Returns the entry, range ID, distinct values, counts per side, and each chunk's indices into the distinct values.
    """
    chunk_values = [np.frombuffer(packed) for packed in chunks["values"].to_pylist()]
    lengths = [len(array) for array in chunk_values]
    weights = np.frombuffer(b"".join(chunks["counts"].to_pylist()), np.int32)
    values, inverse_indices = np.unique(
        np.concatenate(chunk_values), return_inverse=True
    )
    flat_indices = inverse_indices + len(values) * chunks["side"].to_numpy().repeat(
        lengths
    )
    counts = (
        np.bincount(flat_indices, weights, 2 * len(values))
        .astype(np.int64)
        .reshape(2, -1)
    )
    entry, range_id = (chunks[name][0].as_py() for name in _RANGE_KEY)
    return (
        entry,
        range_id,
        values,
        counts,
        np.split(inverse_indices, np.cumsum(lengths)[:-1]),
    )
