"""Prefix filtering: keep just enough of each set's rarest signatures that every similar pair still shares one.

A set has about as many signatures as features, too many to join and sort as rows. Sets are instead
hash-partitioned into blocks of bounded size. Each block pre-aggregates its signature counts, sends them in
packed messages to the blocks that total them, receives the totals for shared signatures, and selects signatures
for all its sets. Even a signature that occurs in every set therefore costs only one entry per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from tabweave.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged,
    is_run_start,
    whole,
)
from tabweave.llm.partenum import PartEnum
from tabweave.llm.texts import text_bytes
from tabweave.workspace import Staged

_BLOCK_BYTES = 4 << 20
_COUNT_DTYPE = np.dtype(
    [("signature", np.int64), ("n", np.int64), ("leader", np.int64)]
)
_MESSAGE_SCHEMA = "block int, sender int, counts binary"


def select_rarest_shared_signatures(sets: Staged, scheme: PartEnum) -> DataFrame:
    """Return each set's ``doc_id`` and ``size`` with the ``leader`` (lowest id) of each shared signature it keeps."""
    n_blocks = max(
        sets.frame.sparkSession.sparkContext.defaultParallelism,
        math.ceil(sets.n_bytes / _BLOCK_BYTES),
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).repartitionById(n_blocks, "block").groupBy("block")

    sets_with_block = sets.frame.select(
        pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int").alias("block"),
        "doc_id",
        "set",
    )
    requests = group_by_block(sets_with_block).applyInArrow(
        lambda block_sets: _build_count_requests(block_sets, scheme, n_blocks),
        _MESSAGE_SCHEMA,
    )
    cogrouped = group_by_block(sets_with_block).cogroup(
        group_by_block(
            group_by_block(requests).applyInArrow(
                _serve_count_requests, _MESSAGE_SCHEMA
            )
        )
    )
    return cogrouped.applyInArrow(
        lambda block_sets, responses: _select_signatures(block_sets, responses, scheme),
        "doc_id bigint, size int, leader bigint",
    )


def _build_count_requests(sets: pa.Table, scheme: PartEnum, n_blocks: int) -> pa.Table:
    signatures = scheme.sign(to_ragged(sets["set"]))
    doc_ids = sets["doc_id"].to_numpy()[signatures.row][signatures.hashes.owners]
    counts, _ = _aggregate_counts(
        signatures.hashes.values.view(np.int64),
        np.ones(len(doc_ids), np.int64),
        doc_ids,
    )
    target_blocks = (counts["signature"] % n_blocks).astype(
        np.min_scalar_type(n_blocks)
    )
    order = np.argsort(target_blocks, kind="stable")
    return _build_messages(target_blocks[order], sets["block"][0], counts[order])


def _serve_count_requests(parcels: pa.Table) -> pa.Table:
    data, offsets = text_bytes(whole(parcels["counts"]))
    partial_counts = np.frombuffer(data, _COUNT_DTYPE)
    senders = np.repeat(
        parcels["sender"].to_numpy(), np.diff(offsets) // _COUNT_DTYPE.itemsize
    )
    totals, inverse = _aggregate_counts(
        *(partial_counts[name] for name in _COUNT_DTYPE.names)
    )
    is_shared = totals["n"][inverse] > 1
    return _build_messages(
        senders[is_shared], parcels["block"][0], totals[inverse[is_shared]]
    )


def _select_signatures(sets: pa.Table, parcels: pa.Table, scheme: PartEnum) -> pa.Table:
    feature_sets = to_ragged(sets["set"])
    shared_counts = np.frombuffer(b"".join(parcels["counts"].to_pylist()), _COUNT_DTYPE)
    signatures = scheme.sign(feature_sets)
    unique_hashes, inverse = np.unique(
        signatures.hashes.values.view(np.int64), return_inverse=True
    )
    frequencies, leaders = np.ones((2, len(unique_hashes)), np.int64)
    shared_idx = unique_hashes.searchsorted(shared_counts["signature"])
    frequencies[shared_idx], leaders[shared_idx] = (
        shared_counts["n"],
        shared_counts["leader"],
    )
    frequency_rank = np.empty(len(unique_hashes), np.int64)
    frequency_rank[np.argsort(frequencies, kind="stable")] = np.arange(
        len(unique_hashes)
    )

    # Any signature rarer than a similar pair's rarest shared one must be a mismatch. That costs one difference for
    # a part's first signature and another for its last, so prune once the cost exceeds the maximum distance (reach).
    entry_idx = signatures.hashes.owners
    part_ranks = frequency_rank[inverse].reshape(-1, scheme.cells)
    costs = (part_ranks == part_ranks.min(axis=1, keepdims=True)) | (
        part_ranks == part_ranks.max(axis=1, keepdims=True)
    )
    rarest_first = np.argsort(entry_idx * len(unique_hashes) + part_ranks.ravel())
    cumulative_cost = lengths_to_offsets(costs.ravel()[rarest_first])
    sorted_hash_idx = inverse[rarest_first]
    is_selected = (
        cumulative_cost[:-1]
        <= (cumulative_cost[signatures.hashes.offsets[:-1]] + signatures.reach)[
            entry_idx
        ]
    ) & (frequencies[sorted_hash_idx] > 1)
    rows = signatures.row[entry_idx[is_selected]]
    sizes = feature_sets.lengths.astype(np.int32)
    selected = pa.table(
        {
            "doc_id": sets["doc_id"].take(rows),
            "size": sizes[rows],
            "leader": leaders[sorted_hash_idx[is_selected]],
        }
    )
    return selected.group_by(selected.column_names, use_threads=False).aggregate([])


def _aggregate_counts(
    hashes: np.ndarray, frequencies: np.ndarray, leaders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and lowest leader per distinct signature, and each input's index into that result."""
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    counts = np.empty(len(unique_hashes), _COUNT_DTYPE)
    counts["signature"], counts["n"], counts["leader"] = (
        unique_hashes,
        np.bincount(inverse, frequencies),
        leaders.max(),
    )
    np.minimum.at(counts["leader"], inverse, leaders)
    return counts, inverse


def _build_messages(
    target_blocks: np.ndarray, sender: pa.Scalar, counts: np.ndarray
) -> pa.Table:
    """Pack each run of counts with the same target block into one message."""
    run_starts = np.flatnonzero(is_run_start(target_blocks))
    columns = [
        target_blocks[run_starts].astype(np.int32),
        pa.repeat(sender, len(run_starts)),
        to_binary_array(counts, run_starts),
    ]
    return pa.table(columns, ["block", "sender", "counts"])
