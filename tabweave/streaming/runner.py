"""Helpers to deduplicate streams, start checkpointed queries and replay a stored table as a stream."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tabweave.functions.columns import double_array_literal
from tabweave.session import unless_set
from tabweave.sources import files
from tabweave.workspace import get_parallelism, stage

_STATE_STORE = "spark.sql.streaming.stateStore"
_BYTES_PER_TASK = 128 << 20


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, no matter how late a duplicate arrives.

    This rules out a watermark, so one small state entry per key is retained indefinitely. Spark shuffles
    every duplicate to its key's task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    folder: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ID, checkpointing under ``folder``.

    A failed micro-batch is retried with the same batch ID, so a handler that uses the ID as its
    commit label gets exactly-once writes. The batch is staged first, so the handler can read it
    repeatedly without recomputing the stream's stateful operators.
    """
    spark = stream_df.sparkSession
    # State that never expires would outgrow the heap, so default to RocksDB unless the session overrides it.
    default_conf = {
        f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    # A query copies the session config at startup, so the defaults only need to be set until then.
    with unless_set(spark, default_conf):
        return writer.foreachBatch(
            lambda df, batch_id: handler(stage(df).frame, batch_id)
        ).start()


def replay(
    df: DataFrame,
    arrival_order: Column,
    folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_chunks: int = 3,
) -> None:
    """Replay a stored table through a streaming job, e.g. for a backfill, by the numeric ``arrival_order``.

    The rows are moved to an inbox directory in ``n_chunks`` chunks of roughly equal size and read with
    their declared schema. Halfway through, the job is stopped and restarted from its checkpoint. An
    interrupted replay resumes with the pending chunks.
    """
    spark = df.sparkSession
    if not files.exists(spark, f"{folder}/pending"):
        _lay_out(df, arrival_order, folder, n_chunks)
    pending = files.glob_paths(spark, f"{folder}/pending", "delivery=*")
    chunks = sorted(pending, key=lambda name: int(name.partition("=")[2]))
    midpoint = (len(chunks) + 1) // 2
    for chunk_group in (chunks[:midpoint], chunks[midpoint:]):
        reader = spark.readStream.schema(df.schema).option(
            "maxBytesPerTrigger", get_parallelism(spark) * _BYTES_PER_TASK
        )
        query = start_query(reader.parquet(f"{folder}/inbox/*"))
        try:
            for chunk in chunk_group:
                files.move(
                    spark,
                    f"{folder}/pending/{chunk}",
                    f"{folder}/inbox/{chunk.replace('=', '-')}",
                )
                query.processAllAvailable()
            # Even with no pending chunks, an interrupted run may have left unprocessed rows in the inbox.
            query.processAllAvailable()
        finally:
            query.stop()


def _lay_out(df: DataFrame, arrival_order: Column, folder: str, n_chunks: int) -> None:
    percentiles = double_array_literal(i / n_chunks for i in range(1, n_chunks))
    boundaries = (
        df.agg(percentile_approx(arrival_order, percentiles, 100)).collect()[0][0] or []
    )
    chunk_id = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    staging_path = f"{folder}/draft-{uuid.uuid4().hex}"
    df.withColumn("delivery", coalesce(chunk_id, lit(0))).write.partitionBy(
        "delivery"
    ).parquet(staging_path)
    if not boundaries:
        df.limit(0).write.parquet(f"{staging_path}/delivery={n_chunks}")
    files.move(df.sparkSession, staging_path, f"{folder}/pending")
