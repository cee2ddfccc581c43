"""Web archives stored as seekable Zstandard bundles of WARC 1.1 records, with an index for random access.

An archive is a directory. ``bundles`` holds files of :mod:`~tabweave.llm.seekable` frames, each containing
complete records. ``index`` is a Parquet table that maps each record ID to its bundle, its frame and its
offset within that frame.

Every task attempt writes uniquely named bundles, and Spark commits the index. Readers locate bundles only
through the index, so orphaned files from a lost executor are never read. Executors access the directory
through PyArrow, so it must be on a file system that PyArrow supports, such as HDFS, S3 or a mount.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, nullif, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from tabweave.llm.seekable import FrameReader, FrameWriter
from tabweave.llm.texts import text_slices
from tabweave.operators.lookups import lookup_join
from tabweave.sources import files
from tabweave.workspace import get_parallelism, stage

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "declared_digest": pa.string(),
        "declared_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
# The WARC 1.1 profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleConfig:
    """Writer settings. Frames roll over at ``frame_bytes`` uncompressed, and bundles at ``bundle_bytes`` on disk.

    Payloads below ``min_revisit_bytes`` are not deduplicated, since a revisit's headers would be longer.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 100


class _Record(NamedTuple):
    record_id: str
    page_id: int | None
    content: bytes


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    config: BundleConfig = BundleConfig(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads, those with the
    smallest ID become response records and the rest become revisit records. Null IDs sort last. Duplicate rows
    produce duplicate records, a null URL omits the target URI header, and other columns are ignored.
    ``captured_at`` defaults to the current time.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    digests = stage(
        hashed_pages.where(F.length("payload") >= config.min_revisit_bytes).select(
            "page_id", "digest"
        )
    ).frame
    duplicates = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    with_first_id = lookup_join(
        hashed_pages, duplicates.drop("n"), ["digest"], probes=digests
    )
    records = with_first_id.select(
        "page_id",
        "url",
        "digest",
        nullif("first", "page_id").alias("refers_to"),
        "payload",
    )
    bundles_uri = files.qualify_path(pages.sparkSession, f"{archive_dir}/bundles")
    index = records.mapInArrow(
        partial(_write_bundles, bundles_uri, config, date),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, in-frame ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records from the bundles. Frames are distributed across tasks to read large bundles in parallel.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to``, the ``declared_digest``
    and ``declared_bytes`` of the full payload, and the ``payload`` itself, which is null for a revisit.
    """
    frames = (
        read_index(spark, archive_dir)
        .where("offset = 0")
        .withColumn("length", lit(None).cast("bigint"))
    )
    return _read_records(frames, archive_dir)


def fetch_records(
    lookup_keys: DataFrame, archive_dir: str, key: str = "record_id"
) -> DataFrame:
    """Fetch records whose ``record_id`` or ``page_id`` is in ``lookup_keys``, decompressing only their frames."""
    return _read_records(
        read_index(lookup_keys.sparkSession, archive_dir).join(
            lookup_keys.select(key).distinct(), key, "left_semi"
        ),
        archive_dir,
    )


def _read_records(locations: DataFrame, archive_dir: str) -> DataFrame:
    spark = locations.sparkSession
    return (
        locations.select("bundle", "frame", "offset", "length")
        .repartition(
            get_parallelism(spark), "bundle", floor(col("frame") / _FRAMES_PER_READ)
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(
            partial(
                _read_record_batches,
                files.qualify_path(spark, f"{archive_dir}/bundles"),
            ),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def _write_bundles(
    uri: str, config: BundleConfig, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundles_dir = pyarrow.fs.FileSystem.from_uri(uri)
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["payload"])
    )
    frames = _group_into_frames(
        (_format_record(date, *row) for row in _rows(blocks)), config.frame_bytes
    )
    for first_frame in frames:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(bundles_dir)
        with fs.open_output_stream(
            f"{bundles_dir}/{bundle_name}", compression=None
        ) as stream:
            writer = FrameWriter(stream, config.level)
            for records in chain([first_frame], frames):
                frame_idx, offset, entries = (
                    writer.write(b"".join(record.content for record in records)),
                    0,
                    [],
                )
                for record in records:
                    entries.append(
                        (
                            record.record_id,
                            record.page_id,
                            bundle_name,
                            frame_idx,
                            offset,
                            len(record.content),
                        )
                    )
                    offset += len(record.content)
                yield _to_record_batch(entries, _INDEX_SCHEMA)
                if writer.n_bytes >= config.bundle_bytes:
                    break
            writer.finish()


def _read_record_batches(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundles_dir = pyarrow.fs.FileSystem.from_uri(uri)
    for bundle_name, bundle_rows in groupby(_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as file:
            reader = FrameReader(file)
            for frame_idx, locations in groupby(bundle_rows, itemgetter(1)):
                content = reader.read(frame_idx)
                chunks = (
                    content if length is None else content[offset : offset + length]
                    for _, _, offset, length in locations
                )
                yield _to_record_batch(
                    [record for chunk in chunks for record in _parse_records(chunk)],
                    _RECORD_SCHEMA,
                )


def _group_into_frames(
    records: Iterable[_Record], frame_bytes: int
) -> Iterator[list[_Record]]:
    frame, size = [], 0
    for record in records:
        frame.append(record)
        size += len(record.content)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    refers_to: int | None,
    payload: bytes,
) -> _Record:
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers + payload if refers_to is None else http_headers
    record_id = _format_record_id(page_id, digest)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # The URI cannot contain spaces or line breaks. If escaping changes it, also store a reversible encoding.
        target_uri = quote(url, safe=string.punctuation)
        lines += [
            f"WARC-Target-URI: {target_uri}",
            *([f"Original-URL: {quote(url)}"] if target_uri != url else []),
        ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: {_format_record_id(refers_to, digest)}",
            f"WARC-Profile: {_REVISIT_PROFILE}",
        ]
    return _Record(
        record_id,
        page_id,
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
    )


def _parse_records(content: bytes) -> Iterator[tuple]:
    start = 0
    while start < len(content):
        warc_headers, block_start = _parse_headers(content, start)
        http_headers, payload_start = _parse_headers(content, block_start)
        block_end = block_start + int(warc_headers["Content-Length"])
        yield (
            warc_headers["WARC-Record-ID"],
            _parse_page_id(warc_headers["WARC-Record-ID"]),
            (
                unquote(warc_headers["Original-URL"])
                if "Original-URL" in warc_headers
                else warc_headers.get("WARC-Target-URI")
            ),
            warc_headers["WARC-Type"],
            (
                _parse_page_id(warc_headers["WARC-Refers-To"])
                if "WARC-Refers-To" in warc_headers
                else None
            ),
            warc_headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            int(http_headers["Content-Length"]),
            (
                content[payload_start:block_end]
                if warc_headers["WARC-Type"] == "response"
                else None
            ),
        )
        start = block_end + len(_BLANK_LINE)


def _parse_headers(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header fields after the line at ``start`` and return them with the offset of the body."""
    end = content.index(_BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in content[start:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:16]}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.split(":")[2]
    return int(raw_id) if raw_id else None


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )
