"""Test WARC round trips via full scan, record ID lookup and a standard zstd decoder. All pages are synthetic."""

import hashlib
import io
import random

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tabweave.llm import warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
SMALL_FRAMES_CONFIG = warc.BundleConfig(frame_bytes=2000, bundle_bytes=3000)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(0)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/é b%20\r\nX: y", embedded_header),
        (None, "u", "é" * 50),
    ]
    rows += [
        (4, "u", "x" * 99),
        (5, "u", "x" * 99),
        *[(-6, "u", "é" * 50)] * 2,
        (7, "u", "z" * 3_000_000),
    ]
    rows += [
        (page_id, f"http://a.example/{page_id}", "é" * 50)
        for page_id in range(100, 200)
    ]
    return rows + [
        (page_id, "u", rng.randbytes(200).hex()) for page_id in range(200, 300)
    ]


@pytest.fixture
def archive(spark, pages, tmp_path):
    archive_dir = tmp_path / "an archive"
    conflicting_cols_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        {"digest": lit(0), "first": lit(0)}
    )
    warc.write_archive(conflicting_cols_df, str(archive_dir), SMALL_FRAMES_CONFIG)
    return archive_dir


def test_pages_round_trip_and_payloads_are_deduplicated(
    spark, pages, either_plan, archive
):
    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", -6)
            if html == "é" * 50 and page_id != -6
            else ("response", None)
        )
        stored_payload = payload if type_and_ref[0] == "response" else None
        expected.append(
            (
                page_id,
                url,
                *type_and_ref,
                hashlib.sha256(payload).hexdigest(),
                len(payload),
                stored_payload,
            )
        )
    (archive / "bundles" / "left-by-a-lost-task.warc.zst").write_bytes(b"cut short")
    actual = [row[1:] for row in warc.read_archive(spark, str(archive)).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_standard_zstd_decoder_reads_records_at_indexed_positions(
    spark, pages, archive
):
    index = (
        warc.read_index(spark, str(archive))
        .orderBy("bundle", "frame", "offset")
        .collect()
    )
    bundles = {entry.bundle for entry in index}
    assert (
        len(index) == len(pages)
        and len(bundles) > 4
        and max(entry.frame for entry in index) > 1
    )
    for bundle in bundles:
        compressed = io.BytesIO((archive / "bundles" / bundle).read_bytes())
        decompressed = io.BytesIO(
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        for entry in (entry for entry in index if entry.bundle == bundle):
            record = decompressed.read(entry.length)
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and f"Record-ID: {entry.record_id}\r\n".encode() in record
            )
        assert not decompressed.read()


def test_fetch_records_reads_only_required_frames(spark, pages, archive):
    entry = (
        warc.read_index(spark, str(archive))
        .filter("frame > 0 AND offset > 0 AND page_id >= 200")
        .first()
    )
    bundle = archive / "bundles" / entry.bundle
    # Deliberately corrupt the first frame.
    bundle.write_bytes(bytes(20) + bundle.read_bytes()[20:])
    record_ids_df = spark.createDataFrame(
        [(entry.record_id,), ("<urn:unknown>",)], "record_id string"
    )
    [record] = warc.fetch_records(record_ids_df, str(archive)).collect()
    assert (record.page_id, "u", record.payload.decode()) in pages
    with pytest.raises(PythonException):
        warc.read_archive(spark, str(archive)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/empty")
    assert warc.read_archive(spark, f"{tmp_path}/empty").collect() == []
