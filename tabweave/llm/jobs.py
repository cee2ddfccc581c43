"""Jobs that apply the corpus operators to the team's tables. Each job takes a Spark session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tabweave.functions.columns import evaluate_once
from tabweave.llm import chat, sharding, warc
from tabweave.llm.bpe import BytePairCodec
from tabweave.llm.decontamination import measure_contamination
from tabweave.llm.html_text import extract_main_text
from tabweave.llm.jaccard import similarity_join
from tabweave.llm.language import LanguageIdentifier
from tabweave.llm.neighbours import NeighbourGraph
from tabweave.llm.phrase_index import PhraseIndex
from tabweave.llm.quality import QualityClassifier
from tabweave.workspace import make_staging_path, spread_scan, stage

GOOD_QUALITY = 0.7
N_SHARDS = 8
RANK_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, which no classifier trains on. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, deduplicating payloads, then read it back and list its records.

    Size and digest are computed from the payload for response records; revisit records use their declared values.
    """
    archive_dir = out_dir or make_staging_path(spark, "archive")
    warc.write_archive(table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id",
        coalesce(length("payload"), "declared_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "declared_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with at least 80% Jaccard similarity on five-word shingles and assign connected components."""
    return similarity_join(table(spark, data_dir, "documents"))


def audit_conversations(
    turns: DataFrame, template: chat.ChatTemplate = chat.INSTRUCTION_TAGS
) -> DataFrame:
    """Format conversations, then compute counts and digests of the turns and loss-mask text in the output.

    Each part is formatted and parsed independently. Only the digests need a whole conversation in one row.
    """
    parts = chat.format_conversations(turns, template).select(
        "conv_id",
        "part",
        evaluate_once(template.parse(col("formatted"))).alias("turns"),
        chat.loss_text(col("formatted"), col("loss_spans"), template).alias("loss"),
        length("formatted").alias("n_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )

    def hash_parts(text: Column) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", text.alias("text"))))
        return sha2(array_join(sorted_parts["text"], ""), 256)

    return parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_parts(array_join(lines, "")).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_parts(col("loss")).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )


def round_trip_tokens(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's ``token_ids``, their count and digest, and the digest of the decoded text.

    The rank file is read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    codec = BytePairCodec.from_rank_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )
    return documents.select(
        "doc_id", evaluate_once(codec.round_trip(col("text"))).alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        col("coded.ids").alias("token_ids"),
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of both results."""
    return round_trip_tokens(
        spread_scan(table(spark, data_dir, "documents")), tokenizer_dir
    ).drop("token_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = table(spark, data_dir, "embeddings")
    return NeighbourGraph.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Partition documents into eight shards balanced by byte size; ``slot`` is a document's position in its shard.

    The slot map is derived from the latest version in ``map_dir`` and saved there as a new version.
    """
    sized_documents = sharding.with_size_and_group(table(spark, data_dir, "documents"))
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    records = stage(sized_documents.select("doc_id", "size", "group", checksum)).frame
    map_dir = map_dir or make_staging_path(spark, "slot-map")
    slot_map = sharding.plan_shards(
        records, N_SHARDS, sharding.SlotMap.load(spark, map_dir)
    )
    slot_map.save(spark, map_dir)
    return sharding.number_within_shards(
        sharding.assign_shards(records, slot_map)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Index all documents and count the words in each that are covered by a 10-gram match with the benchmark."""
    documents = spread_scan(table(spark, data_dir, "documents"))
    index = PhraseIndex.build(
        documents, index_dir or make_staging_path(spark, "phrase-index")
    )
    return measure_contamination(index, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = spread_scan(table(spark, data_dir, "pages"))
    articles = pages.select(
        "page_id", "url", evaluate_once(extract_main_text(col("html"))).alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def fit_languages(documents: DataFrame) -> LanguageIdentifier:
    """Train a language identifier, excluding held-out documents."""
    return LanguageIdentifier.fit(documents.filter(~is_held_out()))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document."""
    documents = table(spark, data_dir, "documents")
    prediction = evaluate_once(fit_languages(documents).predict(col("text"))).alias(
        "guess"
    )
    return (
        spread_scan(documents)
        .select("doc_id", prediction)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            col("guess.lang").alias("lang_pred"),
            "guess.score",
        )
    )


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a quality classifier, excluding held-out labels."""
    return QualityClassifier.fit(documents, labels.filter(~is_held_out()))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 75% of the labels and score every document."""
    documents = table(spark, data_dir, "documents")
    score = evaluate_once(
        fit_quality(documents, table(spark, data_dir, "labels")).score(col("text"))
    )
    scored = spread_scan(documents).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= GOOD_QUALITY).cast("int"))
