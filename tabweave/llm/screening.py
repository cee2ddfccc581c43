"""Prefilter a large corpus for the few documents that share keys, when almost all keys are unique.

Keys are shuffled to buckets of bounded size in packed messages (``parcels``), at about five bytes per key. Only
31 bits of a key are compared within its bucket, so false positives are possible but false negatives are not.

With millions of buckets, a message per bucket would hold a single key. Messages then cover ranges of buckets,
and a second shuffle routes their keys, so that no task builds more than a few thousand messages at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabweave.llm.arrays import RaggedArray, to_binary_array, mix, is_run_start, whole
from tabweave.llm.texts import text_blocks, text_bytes

_KEYS_PER_BUCKET = 1_000_000
_DIRECT_BUCKETS = 8192
_BUCKETS_PER_TASK = 16
_TEXT_BYTES_PER_PACK = 8 << 20
# "places" holds the offset of each key's bucket from the first bucket of its message.
_PACKED_DTYPES = {
    "marks": np.uint32,
    "doc_ids": np.int64,
    "quotas": np.int32,
    "places": np.uint16,
}
_MESSAGE_SCHEMA = "bucket int, " + ", ".join(
    f"{name} binary" for name in _PACKED_DTYPES
)


class KeyLists(NamedTuple):
    """Lists of 64-bit keys, each with its document ID and ``quota``, the minimum shared keys needed to match."""

    doc_id: np.ndarray
    quota: np.ndarray
    keys: RaggedArray


def prefilter_documents(
    documents: DataFrame, keys_of: Callable[[pa.RecordBatch], KeyLists], n_keys: int
) -> DataFrame:
    """Return the ``doc_id`` of every document with a key list that meets its quota, plus any false positives.

    ``n_keys`` is the estimated total number of keys. The bucket of a duplicate key depends on the neighbouring
    rows, so a retried task must receive its documents in the same order.
    """
    n_buckets = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_keys / _KEYS_PER_BUCKET),
    )
    buckets_per_task = min(_BUCKETS_PER_TASK, math.ceil(n_buckets / _DIRECT_BUCKETS))
    buckets_per_message = math.isqrt(n_buckets) if n_buckets > _DIRECT_BUCKETS else 1

    def repartition_by_bucket(parcels: DataFrame, bucket_expr: str) -> DataFrame:
        routed = parcels.withColumn(
            "task", expr(f"int(({bucket_expr}) div {buckets_per_task})")
        )
        return routed.repartitionById(math.ceil(n_buckets / buckets_per_task), "task")

    messages = documents.mapInArrow(
        partial(_pack_keys, keys_of, n_buckets, buckets_per_message), _MESSAGE_SCHEMA
    )
    if buckets_per_message > 1:
        messages = repartition_by_bucket(
            messages, f"bucket + spark_partition_id() % {buckets_per_message}"
        ).mapInArrow(_split_messages, _MESSAGE_SCHEMA)
    buckets = repartition_by_bucket(messages, "bucket").groupBy("task", "bucket")
    counts = buckets.applyInArrow(
        _count_shared_keys, "doc_id bigint, quota int, n_shared bigint"
    )
    totals = counts.groupBy("doc_id", "quota").agg(F.sum("n_shared").alias("n_shared"))
    return totals.filter("n_shared >= quota").select("doc_id").distinct()


def _pack_keys(
    keys_of: Callable[[pa.RecordBatch], KeyLists],
    n_buckets: int,
    run: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each key to its bucket once per chunk. Duplicates are flagged as shared and bucketed by document."""
    for chunk in text_blocks(batches, _TEXT_BYTES_PER_PACK):
        key_lists = [keys_of(block) for block in text_blocks([chunk])]
        keys = np.concatenate([part.keys.values for part in key_lists])
        doc_ids = np.concatenate([part.doc_id for part in key_lists])
        quotas = np.concatenate([part.quota for part in key_lists]).astype(np.int32)
        list_idx = np.repeat(
            np.arange(len(doc_ids), dtype=np.int32),
            np.concatenate([x.keys.lengths for x in key_lists]),
        )

        is_shared, is_duplicate = _duplicate_masks(keys)
        bucket_hashes = (keys >> np.uint64(32)).astype(np.uint32)
        bucket_hashes[is_duplicate] = mix(doc_ids)[list_idx[is_duplicate]]
        flagged_keys = keys.astype(np.uint32) << 1 | is_shared
        yield _build_messages(
            bucket_hashes % n_buckets,
            run,
            flagged_keys,
            doc_ids[list_idx],
            quotas[list_idx],
        )


def _split_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split messages that cover bucket ranges into single-bucket messages."""
    for messages in batches:
        *columns, bucket_offsets = _unpack_messages(messages)
        key_counts = (
            pc.binary_length(messages["places"]).to_numpy() // bucket_offsets.itemsize
        )
        yield _build_messages(
            np.repeat(messages["bucket"].to_numpy(), key_counts) + bucket_offsets,
            1,
            *columns,
        )


def _count_shared_keys(parcels: pa.Table) -> pa.Table:
    flagged_keys, doc_ids, quotas, _ = _unpack_messages(parcels)
    is_shared = _duplicate_masks(flagged_keys >> 1)[0] | (flagged_keys & 1).astype(bool)
    doc_ids = doc_ids[is_shared]
    quotas = quotas[is_shared]
    starts = np.flatnonzero(is_run_start(doc_ids, quotas))
    counts = np.diff(starts, append=len(doc_ids))
    return pa.table(
        {"doc_id": doc_ids[starts], "quota": quotas[starts], "n_shared": counts}
    )


def _build_messages(
    buckets: np.ndarray, run: int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one message for each non-empty range of ``run`` consecutive buckets."""
    range_ids, bucket_offsets = np.divmod(buckets, run)
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(range_ids[order]))
    packed = [
        to_binary_array(column[order], starts)
        for column in (*columns, bucket_offsets.astype(_PACKED_DTYPES["places"]))
    ]
    return pa.record_batch(
        [(range_ids[order[starts]] * run).astype(np.int32), *packed],
        ["bucket", *_PACKED_DTYPES],
    )


def _unpack_messages(parcels: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(text_bytes(whole(parcels[name]))[0], dtype)
        for name, dtype in _PACKED_DTYPES.items()
    ]


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are not the one occurrence that stands for the others."""
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    duplicate_idx = np.flatnonzero(~is_first)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_idx]] = True
    is_shared = is_duplicate.copy()
    is_shared[order[duplicate_idx - 1]] = True
    return is_shared, is_duplicate
