"""Test exactly-once ingestion for stored tables and streams under retries and partial failures."""

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tabweave import Field, FieldType, TableSpec
from tabweave.operators.incremental import MetricHistory, StoredMargins
from tabweave.plans import release, streams, synthesis
from tabweave.plans.catalog import LOANS
from tabweave.sources.commits import CommitLog, KeyedTable, MergedTable
from tabweave.sources.csv_files import read_csv
from tabweave.sources.tables import write_table
from tabweave.streaming.models import EncodingStream
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, get_latest_run_dir


def test_csv_round_trips_edge_case_strings_and_nulls_and_validates_header(
    spark, tmp_path
):
    df = spark.createDataFrame(
        list(enumerate([*EDGE_CASE_STRINGS, None])), "id int, text string"
    )
    assert_same_rows(
        write_table(df, str(tmp_path / "t"), "csv").collect(), df.collect()
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "t"), "id int, other string").collect()


def test_commits_are_idempotent_and_atomic(spark, tmp_path):
    path = str(tmp_path / "odd name")
    log = CommitLog(spark, path)
    assert log.commit("a", spark.range(2)) and not log.commit("a", spark.range(9))
    with pytest.raises(Exception, match="made up for the test"):
        log.commit(
            "b",
            spark.range(9).select(
                raise_error("made up for the test").cast("long").alias("id")
            ),
        )
    spark.range(9).write.parquet(f"{path}/00000001.b.0")
    (tmp_path / "odd name/00000001.b.0/_SUCCESS").unlink()
    assert log.commit("b", spark.range(2, 3))
    assert CommitLog(spark, path).labels() == ["a", "b"]
    assert sorted(CommitLog(spark, path).read().collect()) == [(0,), (1,), (2,)]


def test_keyed_table_upserts_and_deletes_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergedTable, "snapshot_every", 2)
    expected = {}
    for load_id, updates in enumerate(
        [
            {"a": [1, 2], None: [3]},
            {"a": [4], "b": [5]},
            {"b": []},
            {None: [6]},
            {"c": [7]},
        ]
    ):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        updates_df = spark.createDataFrame(
            [(key, x) for key, xs in updates.items() for x in xs], "key string, x int"
        )
        table.replace(
            load_id,
            updates_df,
            touched=spark.createDataFrame([(key,) for key in updates], "key string"),
        )
        expected |= updates
        assert_same_rows(
            table.read().collect(),
            [(key, x) for key, xs in expected.items() for x in xs],
        )


def test_sums_are_correct_across_snapshots_and_duplicate_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergedTable, "snapshot_every", 2)
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id"))
    )
    for load_id in (1, 2, 2, 3, 3, 4, 5, 1):
        table.add(load_id, spark.range(load_id, load_id + 1))
    assert table.read().collect() == [(15,)]


def test_loads_store_only_deltas_and_snapshots_preserve_counts(
    spark, tmp_path, monkeypatch
):
    def merge_and_read(load_id, values):
        margins = StoredMargins(
            spark, str(tmp_path), TableSpec([Field("x", FieldType.INTEGER)])
        )
        margins.merge(load_id, spark.createDataFrame([(x,) for x in values], "x int"))
        return sorted(
            margins.table()
            .select("field_value", "n_before", "n_rows", "n_below")
            .collect()
        )

    monkeypatch.setattr(MergedTable, "snapshot_every", 2)
    assert merge_and_read("a", [1, 3, 3, 5]) == [
        (1, 0, 1, 0),
        (3, 0, 2, 1),
        (5, 0, 1, 3),
    ]
    assert merge_and_read("b", [2, 3]) == [
        (1, 1, 1, 0),
        (2, 0, 1, 1),
        (3, 2, 3, 2),
        (5, 1, 1, 5),
    ]
    assert CommitLog(spark, str(tmp_path)).read(["b"]).count() == 2
    assert (
        merge_and_read("c", [1])
        == merge_and_read("b", [2, 3])
        == [(1, 1, 2, 0), (2, 1, 1, 2), (3, 3, 3, 3), (5, 1, 1, 6)]
    )
    assert merge_and_read("d", []) == [
        (1, 2, 2, 0),
        (2, 1, 1, 2),
        (3, 3, 3, 3),
        (5, 1, 1, 6),
    ]


@pytest.mark.parametrize("order", ["aab", "ba"])
def test_metric_history_does_not_depend_on_load_order(spark, tmp_path, order):
    steps = {
        "a": [(1, 1, 1, 1, 1.0, 5.0), (2, 1, 1, 2, 3.0, None)],
        "b": [(3, 1, 1, 1, 2.0, None)],
    }
    validations = {"a": [(9, 1, 1, 0.5)], "b": [(8, 1, 1, 0.7)]}
    history = MetricHistory(spark, str(tmp_path))
    key_schema = "entry_id long, run_id long, epoch int"
    for load_id in order:
        steps_df = spark.createDataFrame(
            steps[load_id], f"{key_schema}, batch_no int, w_est double, d_loss double"
        )
        history.merge(
            load_id,
            steps_df,
            spark.createDataFrame(validations[load_id], f"{key_schema}, swd double"),
        )
    assert sorted(history.read().collect()) == [
        (1, 1, "swd", 0.5, 1),
        (1, 1, "w_distance", 2.5, 2),
    ]


@pytest.mark.parametrize(
    "job", [streams.stream_level_shares, synthesis.bulk_generation_restart]
)
def test_rerunning_completed_job_is_idempotent(spark, small_dir, tmp_path, job):
    expected_rows = job(spark, small_dir, str(tmp_path)).collect()
    expected_files = set(tmp_path.rglob("*.parquet"))
    assert_same_rows(job(spark, small_dir, str(tmp_path)).collect(), expected_rows)
    assert set(tmp_path.rglob("*.parquet")) == expected_files


def test_release_is_replaced_only_by_successful_run(
    spark, small_dir, tmp_path, monkeypatch
):
    def write_and_fail(df, path):
        write_table(df.limit(1), path)
        raise OSError("a failure made up for the test")

    status_pdf = release.release_synthetic_rows(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    first_run_dir = get_latest_run_dir(spark, tmp_path)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(release, "write_table", write_and_fail)
        release.release_synthetic_rows(spark, small_dir, str(tmp_path))
    assert get_latest_run_dir(spark, tmp_path) == first_run_dir

    release.release_synthetic_rows(spark, small_dir, str(tmp_path))
    latest_run_dir = get_latest_run_dir(spark, tmp_path)
    released, quarantine, counts = (
        pd.read_parquet(latest_run_dir / name)
        for name in ("released", "quarantine", "counts")
    )
    assert (
        latest_run_dir != first_run_dir
        and list(released.columns[3:]) == LOANS.modelled.names
    )
    assert (
        len(released)
        == (status_pdf.status == "released").sum()
        == len(status_pdf) - len(quarantine)
    )
    expected = status_pdf.value_counts(["maker", "status"]).to_dict()
    assert counts.set_index(["maker", "status"]).n_rows.to_dict() == expected


def test_micro_batch_that_fails_after_commit_is_not_duplicated(
    spark, tmp_path, monkeypatch
):
    def append_input(*records):
        spark.createDataFrame(records, schema).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )

    def run_stream(job):
        query = job.start(
            spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def commit_and_fail(label, df):
        CommitLog.commit(failing_job.encoded, label, df)
        raise OSError("a failure made up for the test")

    schema = "id int, x double"
    spec = TableSpec([Field("x", FieldType.DECIMAL)])
    model = StoredMargins(spark, str(tmp_path / "model"), spec)
    model.merge("fit", spark.createDataFrame([(0, 1.0)], schema))
    failing_job, restarted_job = (
        EncodingStream(spark, str(tmp_path), spec, "id", model) for _ in range(2)
    )
    monkeypatch.setattr(failing_job.encoded, "commit", commit_and_fail)

    append_input((1, 1.0), (1, 1.0), (2, None))
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run_stream(failing_job)
    append_input((1, 1.0), (2, None), (3, 1.0))
    run_stream(restarted_job)
    assert sorted(restarted_job.encoded.read().collect()) == [(1, 0.0), (3, 0.0)]
    assert restarted_job.quarantine.read().collect() == [(2, None)]
