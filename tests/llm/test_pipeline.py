"""Test that each pipeline stage drops the injected documents it targets and that clean documents pass every stage."""

import hashlib
import random

from pyspark.sql.functions import lit

import corpus_pipeline
from tabweave.llm.jobs import table


def test_each_stage_drops_expected_injected_documents(spark, small_dir, tmp_path):
    documents, labels, benchmark = (
        table(spark, small_dir, name) for name in ("documents", "labels", "benchmark")
    )
    high_quality_rows = (
        documents.join(labels.filter("quality = 1"), "doc_id")
        .filter("lang = 'en'")
        .orderBy("doc_id")
        .collect()
    )
    rng = random.Random(0)
    words = " ".join(row.text for row in high_quality_rows).split()
    clean_text, other_text = (" ".join(rng.sample(words, 300)) for _ in range(2))
    # Synthetic documents built from the corpus vocabulary.
    injected_texts = {
        9000: clean_text,
        9001: " | ".join(clean_text.split()),
        9002: " ".join(map(str, range(300))),
        9003: clean_text,
        9004: f"{clean_text} {words[0]}",
        9005: f"{other_text} {benchmark.orderBy('item_id').first().text}",
        9006: None,
        9007: "",
    }
    injected_df = spark.createDataFrame(
        [*injected_texts.items(), (9000, clean_text)], "doc_id bigint, text string"
    )
    corpus = documents.unionByName(injected_df, allowMissingColumns=True).withColumn(
        "score", lit("clashes")
    )
    for name, df in {
        "documents": corpus,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    remaining_ids = [
        sorted(row.doc_id for row in df.filter("doc_id >= 9000").collect())
        for df in stage_outputs
    ]
    assert 9001 not in remaining_ids[0]
    assert remaining_ids[1:] == [
        [9000, 9000, 9003, 9004, 9005],
        [9000, 9005],
        [9000],
        [9000],
    ]
    assert all(df.columns == corpus.columns for df in stage_outputs[:-1])
    assert tokens.count() == stage_outputs[-2].count() > 0.6 * documents.count()
    assert (
        tokens.filter("doc_id = 9000").first().decoded_sha256
        == hashlib.sha256(clean_text.encode()).hexdigest()
    )


def test_every_stage_handles_empty_input(spark, small_dir):
    empty_df = table(spark, small_dir, "documents").filter("doc_id IS NULL")
    assert [
        stage(spark, empty_df, small_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
