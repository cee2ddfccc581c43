"""Detect and remove training documents that overlap a benchmark, using phrase search over a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, sort_array

from tabweave.llm.phrase_index import PhraseIndex
from tabweave.workspace import stage

_ROW_KEY = ["segment", "place"]


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted ids of the matching ``items`` for each indexed row.

    A word counts as a hit if it falls within a :meth:`PhraseIndex.search` match of any ``window`` consecutive
    words of a benchmark item. Each word and each item id is counted once. Rows with null or duplicate ids
    each get their own result. An empty benchmark produces no hits.
    """
    preceding_rows = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding_rows)), lit(0)
    )
    hits = (
        index.search(benchmark, window, slop)
        .withColumn("n_new", newly_covered)
        .groupBy(*_ROW_KEY)
        .agg(
            F.sum("n_new").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    return (
        index.documents()
        .join(hits, _ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Drop the indexed ``documents`` whose id has a hit. Rows sharing an id, even null, are dropped together."""
    contaminated_ids = stage(
        index.search(benchmark, window, slop).select("doc_id").distinct()
    ).for_join()
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
