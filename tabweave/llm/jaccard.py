"""Exact Jaccard similarity self-join of documents on their word shingles, using PartEnum signatures.

1. Documents with identical shingle sets are deduplicated to one representative, the one with the smallest id.
2. A prefilter drops documents that share too few signatures to have any match, which is nearly all of them.
3. Each remaining set keeps its rarest signatures, just enough that every similar pair still shares one.
4. Sets that share a retained signature form a candidate group. In a large group, those close to a common centre
   form a core (see :mod:`~tabweave.llm.cores`), whose links are guaranteed without pairwise comparison.
5. All other pairs in a group are partitioned into tiles of bounded size, in which the sets are compared exactly.
   A tile returns one row per document, never one per pair.
6. The cores and the per-tile components are merged into the connected components of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    greatest,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tabweave.functions.columns import col
from tabweave.llm.arrays import (
    RaggedArray,
    mix,
    lengths_to_offsets,
    to_ragged,
    is_run_start,
)
from tabweave.llm.components import connected_components
from tabweave.llm.cores import find_cores
from tabweave.llm.partenum import PartEnum
from tabweave.llm.rarest import select_rarest_shared_signatures
from tabweave.llm.screening import KeyLists, prefilter_documents
from tabweave.llm.texts import (
    build_byte_class_table,
    hash_ngrams,
    hash_words,
    text_blocks,
    text_bytes,
)
from tabweave.operators.lookups import lookup_join
from tabweave.workspace import (
    Staged,
    get_parallelism,
    spread_scan,
    stage_and_reset_stats,
    stage_and_clean_shuffle,
)

_NOT_WHITE_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_BLOCK_SHINGLES = 500_000
_MATRIX_CELLS = 1 << 22


def similarity_join(
    documents: DataFrame,
    scheme: PartEnum = PartEnum(),
    shingle_words: int = 5,
    block_rows: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` (the number of similar documents) per ``doc_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle;
    a null text, or one without words, has no shingles and no links. ``component_id`` is the smallest id in the
    connected component. Documents are compared in pairs of blocks of ``block_rows`` each. If ``count_links`` is
    false, ``n_links`` is omitted and the same components are found with fewer comparisons.

    Rows with a null id are dropped. Rows with the same id are deduplicated, keeping the text that sorts first.
    Other columns are ignored.
    """
    deduplicated = _deduplicate_by_id(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    )
    texts = spread_scan(deduplicated)
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprints = stage_and_clean_shuffle(
        texts.mapInArrow(
            fingerprint_fn, "doc_id bigint, size bigint, high bigint, low bigint"
        )
    ).frame
    by_fingerprint = fingerprints.filter("size > 0").groupBy("high", "low")
    distinct_sets = by_fingerprint.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    members = stage_and_clean_shuffle(
        _skew_safe_join(
            fingerprints, distinct_sets.filter("n > 1"), "high", "low"
        ).selectExpr(
            "doc_id",
            "size",
            "coalesce(first, doc_id) AS first",
            "coalesce(n, 1) AS copies",
        )
    ).frame

    duplicate_ids = stage_and_clean_shuffle(
        members.filter("first != doc_id").select("doc_id")
    )
    n_shingles = members.filter("first = doc_id").agg(F.sum("size")).first()[0] or 0
    representatives = texts.join(duplicate_ids.for_join(), "doc_id", "left_anti")
    if texts is not deduplicated:
        # Scans and merge joins keep row order deterministic across task reruns; a plain shuffle does not.
        representatives = representatives.sortWithinPartitions("doc_id")
    prefiltered = prefilter_documents(
        representatives, partial(_signature_lists, scheme, shingle_words), n_shingles
    )
    candidates = stage_and_clean_shuffle(
        members.select("doc_id", "copies").join(prefiltered.hint("merge"), "doc_id")
    )
    shingle_fn = partial(_shingle_lists, shingle_words)
    staged_sets = stage_and_clean_shuffle(
        texts.join(candidates.for_join(), "doc_id").mapInArrow(
            shingle_fn, "doc_id bigint, copies bigint, set array<bigint>"
        )
    )

    sets = staged_sets.frame
    groups = stage_and_reset_stats(_find_candidate_groups(staged_sets, scheme)).frame
    cores = find_cores(sets, groups, scheme.percent, block_rows, all_linked=count_links)
    groups_with_cores = groups.join(
        cores.selectExpr("doc_id", "root AS core").hint("merge"), "doc_id", "left"
    )
    local_components = stage_and_clean_shuffle(
        _compare_in_tiles(sets, groups_with_cores, scheme.percent, block_rows).union(
            cores
        )
    ).frame
    links = connected_components(
        local_components.select("doc_id", "root")
    ).withColumnRenamed("node", "first")
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, first) AS component_id",
    ]
    if count_links:
        degrees = local_components.groupBy(F.col("doc_id").alias("first")).agg(
            F.sum("n_links").alias("n_links")
        )
        links = degrees.join(links.hint("merge"), "first", "left")
        columns.append("coalesce(n_links, 0) + copies - 1 AS n_links")
    return _skew_safe_join(members, links, "first").selectExpr(*columns)


def drop_near_duplicates(
    documents: DataFrame, scheme: PartEnum = PartEnum(), shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each component, plus all rows with a null id."""
    components = similarity_join(documents, scheme, shingle_words, count_links=False)
    duplicate_ids = stage_and_clean_shuffle(
        components.filter("component_id != doc_id").select("doc_id")
    )
    deduplicated = _deduplicate_by_id(documents).join(
        duplicate_ids.for_join(), "doc_id", "left_anti"
    )
    return documents.filter("doc_id IS NULL").unionByName(deduplicated)


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    rows = documents.filter("doc_id IS NOT NULL")
    if not rows.groupBy("doc_id").count().filter("count > 1").count():
        return rows
    min_text_row = min_by(struct(*map(col, rows.columns)), coalesce("text", lit("")))
    return rows.groupBy("doc_id").agg(min_text_row.alias("row")).select("row.*")


def _skew_safe_join(
    rows: DataFrame, table: DataFrame, *on: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table without broadcasting it, splitting hot keys to handle skew."""
    return lookup_join(
        rows, stage_and_clean_shuffle(table), on, how=how, may_broadcast=False
    )


def _find_candidate_groups(sets: Staged, scheme: PartEnum) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``size`` rows such that any two similar sets share at least one group."""
    signatures = stage_and_clean_shuffle(
        select_rarest_shared_signatures(sets, scheme)
    ).frame

    # Any function of the signature is a valid group key. Using its leader's leader puts a cluster of near duplicates
    # in one or two groups instead of one per signature, and cannot chain unrelated documents together.
    hubs = signatures.groupBy(F.col("doc_id").alias("leader")).agg(
        F.min("leader").alias("hub")
    )
    return (
        _skew_safe_join(signatures, hubs, "leader")
        .selectExpr("coalesce(hub, leader) AS group", "doc_id", "size")
        .distinct()
    )


def _plan_tile_layouts(groups: DataFrame, block_rows: int) -> DataFrame:
    """Compute the block ``layout`` of each group that has pairs to compare.

    The largest ``core`` fills ``n_closed`` blocks, not compared with each other; other rows fill ``n_open`` blocks.
    """

    def count_blocks(n_rows: Column, n_shingles: Column) -> Column:
        return least(
            n_rows, ceil(greatest(n_rows / block_rows, n_shingles / _BLOCK_SHINGLES))
        )

    by_core = groups.groupBy("group", "core").agg(
        count("*").alias("n"), F.sum("size").alias("size")
    )
    largest_core = F.max(
        when(F.col("core").isNotNull(), struct("n", "size", "core"))
    ).alias("largest")
    totals = (
        by_core.groupBy("group")
        .agg(F.sum("n").alias("n"), F.sum("size").alias("size"), largest_core)
        .filter("n > 1")
    )
    core_rows = zeroifnull("largest.n")
    core_size = zeroifnull("largest.size")
    n_open = count_blocks(F.col("n") - core_rows, F.col("size") - core_size).alias(
        "n_open"
    )
    layout = struct(
        "group",
        "largest.core",
        n_open,
        count_blocks(core_rows, core_size).alias("n_closed"),
    )
    return totals.select("group", layout.alias("layout")).filter("layout.n_open > 0")


def _compare_in_tiles(
    sets: DataFrame, groups: DataFrame, percent: int, block_rows: int
) -> DataFrame:
    """Return the local component ``root`` and ``n_links`` for each linked ``doc_id`` in each tile."""
    sorted_layouts = sort_array(collect_list("layout")).alias("groups")
    with_layouts = _skew_safe_join(
        groups, _plan_tile_layouts(groups, block_rows), "group", how="inner"
    )
    by_document = with_layouts.groupBy("doc_id").agg(
        sorted_layouts, coalesce(F.min("core"), "doc_id").alias("core")
    )
    n_tasks = get_parallelism(sets.sparkSession)
    closed_block = "n_open + pmod(xxhash64(doc_id), n_closed)"
    open_block = "pmod(xxhash64(doc_id), n_open)"
    return (
        sets.join(by_document.hint("shuffle_hash"), "doc_id")
        .selectExpr("*", "posexplode(groups) AS (place, own)")
        .selectExpr(
            "*",
            "own.group",
            "own.n_open",
            "own.n_closed",
            "core <=> own.core AS is_closed",
        )
        .selectExpr("*", f"if(is_closed, {closed_block}, {open_block}) AS block")
        .selectExpr(
            "*",
            "explode(sequence(0L, n_open + if(is_closed, 0, n_closed) - 1)) AS other",
        )
        .selectExpr(
            "group",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            # Assign a group's tiles to consecutive tasks; hash partitioning would give some tasks several of them.
            f"int(pmod(hash(group) + low * (n_open + n_closed) - low * (low + 1) div 2 + high, {n_tasks})) AS task",
            "block",
            "core",
            "slice(groups.group, 1, place) AS earlier_groups",
            *sets.columns,
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "group", "low", "high")
        .applyInArrow(
            lambda rows: _compare_tile(rows, percent),
            "doc_id bigint, root bigint, n_links bigint",
        )
    )


def _shingle_sets(texts: pa.Array, n_words: int) -> RaggedArray:
    data, offsets = text_bytes(texts)
    shingles = hash_ngrams(hash_words(data.lower(), offsets, _NOT_WHITE_SPACE), n_words)
    bounds = shingles.offsets.tolist()
    for start, stop in zip(bounds, bounds[1:], strict=False):
        shingles.values[start:stop].sort()
    is_first = is_run_start(shingles.values)
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return RaggedArray(
        lengths_to_offsets(is_first)[shingles.offsets],
        shingles.values[is_first].view(np.int64),
    )


def _compute_fingerprints(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        sets = _shingle_sets(block["text"], n_words)
        hash_halves = [
            np.diff(lengths_to_offsets(hashes)[sets.offsets])
            for hashes in (sets.values, mix(sets.values).view(np.int64))
        ]
        yield pa.record_batch(
            [block["doc_id"], sets.lengths, *hash_halves],
            ["doc_id", "size", "high", "low"],
        )


def _signature_lists(scheme: PartEnum, n_words: int, block: pa.RecordBatch) -> KeyLists:
    signatures = scheme.sign(_shingle_sets(block["text"], n_words))
    return KeyLists(
        block["doc_id"].to_numpy()[signatures.row],
        scheme.fewest_shared(signatures),
        signatures.hashes,
    )


def _shingle_lists(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        sets = _shingle_sets(block["text"], n_words).to_arrow()
        yield pa.record_batch(
            [block["doc_id"], block["copies"], sets], ["doc_id", "copies", "set"]
        )


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Link similar sets across a tile's blocks. A pair is counted in its core, if any, else its first shared group."""
    tile = tile.sort_by("doc_id")
    doc_ids, copies, block, core = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block", "core")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    sets = to_ragged(tile["set"])
    summed_sizes = sets.lengths[left, None] + sets.lengths[right]
    is_linked = (100 + percent) * _intersection_sizes(
        sets, left, right
    ) >= percent * summed_sizes
    is_linked &= (core[left, None] != core[right]) & (
        _intersection_sizes(to_ragged(tile["earlier_groups"]), left, right) == 0
    )
    src, dst = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    src, dst = np.concatenate([left[src], right[dst]]), np.concatenate(
        [right[dst], left[src]]
    )

    root = np.arange(len(doc_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    n_links = np.bincount(src, copies[dst], len(doc_ids)).astype(np.int64)
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[root], "n_links": n_links}
    ).filter(n_links > 0)


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the values each ``left`` set shares with each other ``right`` set, using indicator matrix products."""
    order = np.argsort(sets.values)
    is_first = is_run_start(sets.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_rows = len(sets.offsets) - 1
    n_columns = int(is_first[is_shared].sum())
    width = max(_MATRIX_CELLS // n_rows, 1)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, width):
        cells = slice(*columns.searchsorted([start, start + width]))
        indicator = np.zeros((n_rows, min(width, n_columns - start)), np.float32)
        indicator[rows[cells], columns[cells] - start] = 1
        counts += (indicator[left] @ indicator[right].T).astype(np.int64)
    return counts
