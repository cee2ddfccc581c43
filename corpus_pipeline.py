"""Corpus pipeline: quality filtering, language filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the directory of input tables.
The four filter stages only drop rows and preserve the input schema. Every stage accepts an empty
DataFrame. Run it with ``python corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabweave.llm import jobs
from tabweave.llm.decontamination import drop_contaminated
from tabweave.llm.jaccard import drop_near_duplicates
from tabweave.llm.phrase_index import PhraseIndex
from tabweave.session import build_session
from tabweave.sources.tables import write_table
from tabweave.workspace import make_staging_path, spread_scan

MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and keep documents that score at least 0.7.

    Null text is scored as an empty string. If no document is labeled, the input is returned unchanged.
    """
    classifier = jobs.fit_quality(docs, jobs.table(spark, sf_dir, "labels"))
    if not classifier.weights.any():
        return docs
    return spread_scan(docs).filter(classifier.score(col("text")) >= jobs.GOOD_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus and drop documents with no letters or a low language score.

    A document can pass without a ``lang`` label. If no document has one, the input is returned unchanged.
    """
    identifier = jobs.fit_languages(docs)
    if not identifier.families:
        return docs
    return spread_scan(docs).filter(
        identifier.predict(col("text"))["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group.

    Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    index = PhraseIndex.build(docs, make_staging_path(spark, "phrase-index"))
    return drop_contaminated(docs, index, jobs.table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded bytes. Null text is treated as empty."""
    return jobs.round_trip_tokens(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is written under ``out_dir`` for the next to read."""
    out_dir = out_dir or make_staging_path(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out_dir", help="a folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
