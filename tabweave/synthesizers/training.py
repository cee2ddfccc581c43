"""Data-parallel training in rounds: each shard trains from the same weights, and Spark averages the results.

Each round is one Spark job. A task processes shards of about ``shard_rows`` rows and iterates over each ``passes``
times, regardless of table size. Rows are assigned to shards by a hash of their key, so the weights do not
depend on the cluster or the input partitioning, and task retries are deterministic.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import itemgetter
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabweave.functions.arrow import vectors_to_matrix
from tabweave.functions.draws import uniform_int, row_seed
from tabweave.functions.vectors import assemble_vector
from tabweave.operators.encoding import LevelBlocks
from tabweave.operators.margins import Margins
from tabweave.operators.sampling import holdout_size, is_held_out, with_row_key
from tabweave.spec import TableSpec
from tabweave.synthesizers.base import Source, Weights
from tabweave.workspace import Staged, stage

# Maximum number of shard results received by a single task or collect.
FAN_IN = 32

_ENTRIES_AT_ONCE = 1 << 22
_ENTRIES_EXPANDED = 1 << 15
_LINEAR_BATCH = 512
_RESULT = "shard int, n_rows bigint, arrays binary"

ShardFunction = Callable[[Iterator[np.ndarray], np.random.Generator], Weights]
"""A function that computes named arrays from a shard's minibatches and a per-shard random generator."""


class TrainingConfig(Protocol):
    """Settings shared by all trainable synthesizers."""

    seed: int
    holdout_share: float
    margins_from_all: bool
    shard_rows: int


class LinearFit(NamedTuple):
    """Model that initializes the networks: scores are ``[one-hot, 1] @ effects`` plus normal noise ``z @ loadings``."""

    effects: np.ndarray
    loadings: np.ndarray
    correlation: np.ndarray
    shares: np.ndarray


class _ShardResult(NamedTuple):
    """The output arrays of one shard, or their weighted mean across several shards."""

    shard: int
    n_rows: int
    arrays: Weights


@dataclass(frozen=True)
class TrainingSet:
    """A cleaned table, split into encoded training shards and unencoded holdout rows.

    ``shards`` has one row per shard, holding its data as a serialized matrix, with ``per_task`` shards per partition.
    """

    source: Source
    margins: Margins
    blocks: LevelBlocks
    shards: Staged
    n_shards: int
    per_task: int
    n_train: int
    holdout: DataFrame
    seed: int

    @classmethod
    def prepare(
        cls,
        source: Source,
        values: Staged,
        fields: TableSpec,
        key: Sequence[str],
        config: TrainingConfig,
    ) -> TrainingSet:
        """Split, encode and shard the result of :meth:`Source.clean`. Derive a row key if ``key`` is empty.

        Holdout rows are never used to train the networks. They are used to fit the marginal distributions
        only if ``margins_from_all`` is set.
        """
        holdout_share = config.holdout_share
        seed = config.seed
        if not key:
            values = stage(with_row_key(values.frame, "_key"))
            key = ["_key"]
        n_train = values.n_rows - holdout_size(values.n_rows, holdout_share)
        if not 0 < n_train < values.n_rows:
            raise ValueError(
                f"cannot hold out {holdout_share} of {values.n_rows} rows and train on the rest"
            )
        is_holdout = is_held_out(values, key, holdout_share, seed)
        train_df = values.frame.where(~is_holdout)
        margins = Margins.fit(
            values.frame if config.margins_from_all else train_df, fields
        )
        blocks = LevelBlocks.from_margins(margins)

        n_shards = math.ceil(n_train / config.shard_rows)
        seeded_df = train_df.withColumn("_bits", row_seed(seed, "training", *key))
        encoded_df = margins.codes(margins.transform(seeded_df, seen=True)).select(
            "_bits",
            uniform_int(n_shards, col("_bits"), "shard").cast("int").alias("shard"),
            assemble_vector(source.spec.modelled.names)
            .cast("array<float>")
            .alias("row"),
        )
        per_task = _shards_per_task(
            n_shards, train_df.sparkSession.sparkContext.defaultParallelism
        )
        assigned_df = encoded_df.withColumn("task", expr(f"int(shard div {per_task})"))
        by_shard = assigned_df.repartitionById(
            math.ceil(n_shards / per_task), "task"
        ).groupBy("task", "shard")
        shards = stage(
            by_shard.applyInArrow(
                _serialize_shard, "shard int, n_rows bigint, matrix binary"
            )
        )
        return cls(
            source,
            margins,
            blocks,
            shards,
            n_shards,
            per_task,
            n_train,
            values.frame.where(is_holdout),
            seed,
        )

    @property
    def n_holdout(self) -> int:
        """The number of holdout rows."""
        return self.source.row_counts["n_complete"] - self.n_train

    def run_round(
        self, round_no: int, shard_fn: ShardFunction, batch_size: int, passes: int = 1
    ) -> Weights:
        """Run ``shard_fn`` on each shard's reshuffled rows and average the results, weighted by shard size.

        Minibatches contain score columns followed by one-hot blocks. Each pass visits every row exactly once.
        """
        n_scores = len(self.source.spec.continuous)
        block_sizes = self.blocks.sizes
        seed = self.seed
        merge_in_task = self.per_task == FAN_IN < self.n_shards

        def process_shard(shard: int, n_rows: int, matrix: bytes) -> _ShardResult:
            rows = np.frombuffer(matrix, np.float32).reshape(
                n_rows, n_scores + len(block_sizes)
            )
            rng = np.random.default_rng([seed % 2**64, round_no, shard])
            return _ShardResult(
                shard,
                n_rows,
                shard_fn(
                    _iter_minibatches(
                        rows, n_scores, block_sizes, batch_size, passes, rng
                    ),
                    rng,
                ),
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = sorted(
                (shard for batch in batches for shard in batch.to_pylist()),
                key=itemgetter("shard"),
            )
            results = (process_shard(**shard) for shard in shards)
            if merge_in_task and shards:
                results = [_weighted_mean(shards[0]["shard"] // FAN_IN, results)]
            yield from map(_serialize_result, results)

        def merge_results(key: tuple, results: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    _serialize_result(
                        _weighted_mean(
                            key[0].as_py(), _deserialize_sorted_results(results)
                        )
                    )
                ]
            )

        results_df = self.shards.frame.mapInArrow(process_partition, _RESULT)
        n_results = (
            math.ceil(self.n_shards / FAN_IN) if merge_in_task else self.n_shards
        )
        while n_results > FAN_IN:
            by_parent = results_df.withColumn(
                "parent", expr(f"shard div {FAN_IN}")
            ).groupBy("parent")
            results_df = by_parent.applyInArrow(merge_results, _RESULT)
            n_results = math.ceil(n_results / FAN_IN)
        if self.n_shards > FAN_IN:
            # Run the final merge on an executor, so the driver collects one set of weights regardless of table size.
            results_df = (
                results_df.withColumn("parent", lit(0))
                .groupBy("parent")
                .applyInArrow(merge_results, _RESULT)
            )
        means = _weighted_mean(
            0, _deserialize_sorted_results(results_df.toArrow())
        ).arrays
        return {name: mean.astype(np.float32) for name, mean in means.items()}

    def linear_fit(self) -> LinearFit:
        """Regress the scores on their per-level means in two passes, without building a level co-occurrence matrix."""
        d = len(self.source.spec.continuous)
        offsets = np.cumsum([0, *self.blocks.sizes])

        def compute_level_sums(
            batches: Iterator[np.ndarray], _: np.random.Generator
        ) -> Weights:
            total = sum(
                _add_intercept_column(batch[:, d:]).T
                @ _add_intercept_column(batch[:, :d])
                for batch in batches
            )
            return {"sums": total / total[-1, -1]}

        sums = self.run_round(0, compute_level_sums, _LINEAR_BATCH)["sums"][:-1].astype(
            float
        )
        shares = sums[:, -1]
        means = sums[:, :-1] / sums[:, -1:].clip(min=1e-30)
        target_encoding = np.zeros((len(means), d * (len(offsets) - 1)))
        for field_idx, (start, stop) in enumerate(pairwise(offsets)):
            target_encoding[start:stop, d * field_idx : d * field_idx + d] = means[
                start:stop
            ]

        def compute_gram_matrix(
            batches: Iterator[np.ndarray], _: np.random.Generator
        ) -> Weights:
            encoded_batches = (
                _add_intercept_column(
                    np.hstack([batch[:, :d], batch[:, d:] @ target_encoding])
                )
                for batch in batches
            )
            total = sum(batch.T @ batch for batch in encoded_batches)
            return {"products": total / total[-1, -1]}

        gram = self.run_round(0, compute_gram_matrix, _LINEAR_BATCH)["products"].astype(
            float
        )
        ridge = np.diag(np.append(np.full(target_encoding.shape[1], 1e-5), 0))
        coefficients = np.linalg.solve(gram[d:, d:] + ridge, gram[d:, :d])
        effects = np.vstack([target_encoding @ coefficients[:-1], coefficients[-1:]])
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram[:d, :d] - gram[:d, d:] @ coefficients
        )
        covariance = gram[:d, :d] - np.outer(gram[-1, :d], gram[-1, :d])
        stddev = np.sqrt(np.diag(covariance).clip(min=1e-12))
        loadings = np.sqrt(eigenvalues.clip(min=0))[:, None] * eigenvectors.T
        return LinearFit(
            effects, loadings, covariance / np.outer(stddev, stddev), shares
        )


def one_hot_encode(codes: np.ndarray, block_sizes: Sequence[int]) -> np.ndarray:
    """One-hot encode a matrix that has one column of category codes per field."""
    encoded = np.zeros((len(codes), sum(block_sizes)), np.float32)
    _mark(encoded, codes, accumulate(block_sizes, initial=0))
    return encoded


def row_blocks(n_rows: int, width: int) -> list[slice]:
    """Return row slices that bound memory use for a matrix of the given ``width``, regardless of cardinality."""
    rows_per_block = max(1, _ENTRIES_AT_ONCE // max(width, 1))
    return [
        slice(start, start + rows_per_block)
        for start in range(0, n_rows, rows_per_block)
    ]


def cosine_decay_factor(round_no: int, rounds: int, min_factor: float) -> float:
    """Return a learning-rate multiplier that decays from 1 in the first round towards ``min_factor``."""
    return (
        min_factor
        + (1 - min_factor) * math.cos(math.pi / 2 * (round_no - 1) / rounds) ** 2
    )


def records_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of records, such as one per round."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(StructType.fromDDL(schema)))
    )


def _iter_minibatches(
    rows: np.ndarray,
    n_scores: int,
    block_sizes: Sequence[int],
    batch_size: int,
    passes: int,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield shuffled minibatches of nearly equal size, one-hot encoding several at a time up to a size limit."""
    n_batches = math.ceil(len(rows) / batch_size)
    width = n_scores + sum(block_sizes)
    base_size, remainder = divmod(len(rows), n_batches)
    bounds = [i * base_size + min(i, remainder) for i in range(n_batches + 1)]
    batches_per_chunk = max(1, _ENTRIES_EXPANDED // (batch_size * max(width, 1)))
    for _ in range(passes):
        permutation = rng.permutation(len(rows))
        for first_batch in range(0, n_batches, batches_per_chunk):
            chunk_bounds = bounds[first_batch : first_batch + batches_per_chunk + 1]
            chunk = rows.take(permutation[chunk_bounds[0] : chunk_bounds[-1]], axis=0)
            encoded = np.zeros((len(chunk), width), np.float32)
            encoded[:, :n_scores] = chunk[:, :n_scores]
            _mark(
                encoded, chunk[:, n_scores:], accumulate(block_sizes, initial=n_scores)
            )
            yield from (
                encoded[start - chunk_bounds[0] : stop - chunk_bounds[0]]
                for start, stop in pairwise(chunk_bounds)
            )


def _mark(matrix: np.ndarray, codes: np.ndarray, block_offsets: Iterable[int]) -> None:
    """Set the one-hot entries of ``matrix`` in place, at each field's block offset plus its category code."""
    flat = matrix.ravel()
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    for field_codes, offset in zip(codes.T.astype(int), block_offsets):
        flat[offset:][row_offsets + field_codes] = 1


def _add_intercept_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _shards_per_task(n_shards: int, n_cores: int) -> int:
    """Divide shards evenly across cores, or use a full merge group (``FAN_IN``) if that keeps half the cores busy."""
    shards_per_core = math.ceil(n_shards / n_cores)
    return FAN_IN if 2 * shards_per_core > FAN_IN else shards_per_core


def _serialize_shard(rows: pa.Table) -> pa.Table:
    matrix = vectors_to_matrix(rows.sort_by("_bits")["row"], len(rows["row"][0]))
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "n_rows": [len(rows)],
            "matrix": [matrix.tobytes()],
        }
    )


def _serialize_result(result: _ShardResult) -> pa.RecordBatch:
    shard = pa.array([result.shard], pa.int32())
    return pa.record_batch(
        {
            "shard": shard,
            "n_rows": [result.n_rows],
            "arrays": [pickle.dumps(result.arrays)],
        }
    )


def _deserialize_sorted_results(results: pa.Table) -> Iterator[_ShardResult]:
    for row in results.sort_by("shard").to_pylist():
        yield _ShardResult(row["shard"], row["n_rows"], pickle.loads(row["arrays"]))


def _weighted_mean(parent_id: int, results: Iterable[_ShardResult]) -> _ShardResult:
    """Average results weighted by row count. Input must be in shard order so that summation is deterministic."""
    n_rows, totals = 0, {}
    for result in results:
        n_rows += result.n_rows
        for name, array in result.arrays.items():
            totals[name] = totals.get(name, 0) + result.n_rows * array.astype(float)
    return _ShardResult(
        parent_id, n_rows, {name: total / n_rows for name, total in totals.items()}
    )
