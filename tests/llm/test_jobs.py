"""Test the corpus jobs on the standard tables: against reference SQL where possible, otherwise by held-out accuracy."""

import duckdb
import pytest
from pyspark.sql.functions import avg, col, expr, when

from tabweave.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    "name", ["archive_pages", "link_similar_documents", "benchmark_overlap"]
)
def test_exact_jobs_match_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'"
        )
    expected = connection.sql(getattr(jobs_sql, name.upper()))
    actual = getattr(jobs, name)(spark, small_dir)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    ("job", "truth", "is_right"),
    [
        (jobs.identify_languages, "documents", "lang_pred = lang"),
        (jobs.score_quality, "labels", "predicted = quality"),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, data_dir, job, truth, is_right
):
    eval_df = (
        job(spark, data_dir)
        .filter("held_out")
        .join(jobs.table(spark, data_dir, truth), "doc_id")
    )
    assert eval_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= 0.97


def test_held_out_rows_do_not_leak_into_training(spark, small_dir):
    documents, labels = (
        jobs.table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality",
        when(jobs.is_held_out(), 1 - col("quality")).otherwise(col("quality")),
    )
    assert (
        jobs.fit_quality(documents, flipped_labels).weights
        == jobs.fit_quality(documents, labels).weights
    ).all()
    relabelled_documents = documents.withColumn(
        "lang", when(jobs.is_held_out(), "zz").otherwise(col("lang"))
    )
    assert ["zz"] not in jobs.fit_languages(relabelled_documents).families
