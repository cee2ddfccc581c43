"""A positional inverted index over a corpus, for exact phrase and proximity search.

The index is a document-partitioned Parquet table. Each row is a *segment* covering a few megabytes of
whole documents, with its sorted terms and their posting lists. Phrases never span documents, so
segments are built and searched without a shuffle, and frequent terms cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tabweave.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
    whole,
)
from tabweave.llm.texts import (
    build_byte_class_table,
    hash_words,
    text_blocks,
    text_bytes,
)
from tabweave.workspace import stage

# Words are runs of ASCII letters, digits and non-ASCII bytes. A-Z must be lowercased first.
_WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_POSTING_DTYPES = {"terms": "<u8", "counts": "<i4", "positions": "<i4"}
_SEGMENT_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, terms binary, counts binary, positions binary"
_MATCH_SCHEMA = "segment bigint, place bigint, doc_id bigint, item_id string, start bigint, stop bigint"
# Segment rows are large, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_CANDIDATES_PER_BATCH = 1 << 20
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. ``segment`` and ``place`` uniquely identify a row, even if its id is null or duplicated."""

    segments: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = 3 << 20
    ) -> PhraseIndex:
        """Index the words of each ``text`` by ``doc_id`` and write a new table. Null text is treated as empty."""
        texts = documents.select(col("doc_id").cast("bigint"), "text")
        segments = texts.mapInArrow(
            partial(_build_segments, segment_bytes), _SEGMENT_SCHEMA
        )
        segments.withColumn("segment", monotonically_increasing_id()).write.options(
            **_WRITE_OPTIONS
        ).parquet(path)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an index written by :meth:`build`."""
        return cls(
            spark.read.schema(f"{_SEGMENT_SCHEMA}, segment bigint").parquet(path)
        )

    def documents(self) -> DataFrame:
        """Return ``segment``, ``place``, ``doc_id`` and ``n_words`` for each indexed row, without reading postings."""
        exploded = self.segments.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, lengths)) AS (place, entry)"
        )
        return exploded.selectExpr("segment", "bigint(place)", "entry.*").toDF(
            "segment", "place", "doc_id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words of an item's ``text``; shorter items must match in full.

        ``slop`` allows that many intervening words in total, but word order must match. Each result identifies
        an indexed row, an ``item_id`` cast to string (empty if null), and the word span ``[start, stop)`` formed
        by merging overlapping occurrences of that item. Items without words match nothing.

        Items are sent to the segments in blocks of about ``block_bytes``, with one index scan per block.
        Distinct texts with the same id, or a null id, are separate items, so a frequent id cannot skew a block.
        """
        item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
        staged = stage(items.select(item_id, "text").distinct())
        n_blocks = max(1, math.ceil(staged.n_bytes / block_bytes))
        match_dfs = []
        for block in range(n_blocks):
            block_items = staged.frame.filter(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
            ).toArrow()
            search_fn = partial(_search_segments, _Windows(block_items, window), slop)
            match_dfs.append(
                stage(self.segments.mapInArrow(search_fn, _MATCH_SCHEMA)).frame
            )
        return reduce(DataFrame.union, match_dfs)


class _Windows:
    """Sliding windows over a block of items. Each spans ``length`` words from offset ``first`` in ``words``."""

    def __init__(self, items: pa.Table, width: int) -> None:
        data, offsets = text_bytes(whole(items["text"]))
        words = hash_words(data.lower(), offsets, _WORD_BYTES)
        window_counts = np.minimum(
            words.lengths, np.maximum(words.lengths - width + 1, 1)
        )
        self.width = width
        self.words = words.values
        self.item_ids = whole(items["item_id"])
        self.first = concat_ranges(words.offsets[:-1], window_counts)
        self.length = np.repeat(np.minimum(words.lengths, width), window_counts)
        self.item = np.repeat(np.arange(len(items)), window_counts)


class _Postings:
    """One segment's posting lists, looked up by index into the ``words`` of a :class:`_Windows`."""

    def __init__(
        self,
        words: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        term_ids = np.minimum(terms.searchsorted(words), len(terms) - 1)
        self.frequency = np.where(terms[term_ids] == words, counts[term_ids], 0).astype(
            np.int64
        )
        self._list_start = lengths_to_offsets(counts)[term_ids]
        self._positions = positions
        self._term_key = term_ids << 32
        self._keys = np.append(
            np.repeat(np.arange(len(terms)) << 32, counts) | positions,
            np.iinfo(np.int64).max,
        )

    def positions(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given words."""
        return self._positions[
            concat_ranges(self._list_start[word_idx], self.frequency[word_idx])
        ]

    def gap(self, word_idx: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the distance to each word's next occurrence: 0 if at ``position``, and very large if there is none."""
        search_keys = self._term_key[word_idx] + position
        return self._keys[self._keys.searchsorted(search_keys)] - search_keys


def _build_segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, segment_bytes):
        data, offsets = text_bytes(block["text"])
        words = hash_words(data.lower(), offsets, _WORD_BYTES)
        encoded = pa.array(words.values).dictionary_encode()
        terms, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        term_ids = rank[encoded.indices.to_numpy()]
        positions = (
            np.sort(term_ids << 32 | np.arange(len(term_ids))) & _LOW_32_BITS_MASK
        )
        posting_columns = zip(
            _POSTING_DTYPES.items(),
            (terms, np.bincount(term_ids), positions),
            strict=True,
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "lengths": pa.ListArray.from_arrays([0, len(block)], words.lengths),
                **{
                    name: pa.array([values.astype(dtype).tobytes()])
                    for (name, dtype), values in posting_columns
                },
            }
        )


def _search_segments(
    windows: _Windows, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            doc_offsets = lengths_to_offsets(batch["lengths"][row].values.to_numpy())
            if not doc_offsets[-1]:
                continue
            posting_columns = (
                np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in _POSTING_DTYPES.items()
            )
            starts = stops = np.empty(0, np.int64)
            for window_idx, start, stop in _find_occurrences(
                windows, _Postings(windows.words, *posting_columns), slop
            ):
                is_within_doc = (
                    stop <= doc_offsets[doc_offsets.searchsorted(start, "right")]
                )
                item_key = windows.item[window_idx] << 32
                starts, stops = _merge_spans(
                    np.append(starts, (item_key | start)[is_within_doc]),
                    np.append(stops, (item_key | stop)[is_within_doc]),
                )
            doc_idx = doc_offsets.searchsorted(starts & _LOW_32_BITS_MASK, "right") - 1
            yield pa.record_batch(
                {
                    "segment": pa.repeat(batch["segment"][row], len(doc_idx)),
                    "place": doc_idx,
                    "doc_id": batch["doc_ids"][row].values.take(doc_idx),
                    "item_id": windows.item_ids.take(starts >> 32),
                    "start": (starts & _LOW_32_BITS_MASK) - doc_offsets[doc_idx],
                    "stop": (stops & _LOW_32_BITS_MASK) - doc_offsets[doc_idx],
                }
            )


def _find_occurrences(
    windows: _Windows, postings: _Postings, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window index, start and stop of each occurrence by intersecting posting lists, rarest word first."""
    cumulative_missing = lengths_to_offsets(postings.frequency == 0)
    candidate_windows = np.flatnonzero(
        cumulative_missing[windows.first + windows.length]
        == cumulative_missing[windows.first]
    )
    first_word = windows.first[candidate_windows]
    length = windows.length[candidate_windows]
    word_offsets = np.minimum(np.arange(windows.width), length[:, None] - 1)
    word_offsets = np.take_along_axis(
        word_offsets,
        postings.frequency[first_word[:, None] + word_offsets].argsort(axis=1),
        axis=1,
    )
    rarest_word = first_word + word_offsets[:, 0]

    for chunk in slices_by_weight(
        postings.frequency[rarest_word] * (slop + 1), _CANDIDATES_PER_BATCH
    ):
        candidate_idx = np.repeat(
            np.arange(chunk.start, chunk.stop), postings.frequency[rarest_word[chunk]]
        )
        starts = (
            postings.positions(rarest_word[chunk]) - word_offsets[candidate_idx, 0]
        )[:, None] - np.arange(slop + 1)
        candidate_idx = np.broadcast_to(candidate_idx[:, None], starts.shape)[
            starts >= 0
        ]
        start = starts[starts >= 0]
        for rank in range(1, windows.width):
            offset = word_offsets[candidate_idx, rank]
            is_within_slop = (
                postings.gap(first_word[candidate_idx] + offset, start + offset) <= slop
            )
            candidate_idx = candidate_idx[is_within_slop]
            start = start[is_within_slop]

        # Every word is within slop of its expected position. Scan forward to verify word order and find the match end.
        stop = start
        for offset in range(windows.width):
            step = (
                postings.gap(
                    first_word[candidate_idx]
                    + np.minimum(offset, length[candidate_idx] - 1),
                    stop,
                ).clip(max=slop + 1)
                + 1
            )
            stop = np.where(offset < length[candidate_idx], stop + step, stop)
            is_match = stop - start <= np.minimum(offset + 1, length[candidate_idx]) + (
                slop if offset else 0
            )
            candidate_idx = candidate_idx[is_match]
            start = start[is_match]
            stop = stop[is_match]
        yield candidate_windows[candidate_idx], start, stop


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Spans that are only adjacent stay separate."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= max_stops[:-1]
    return starts[is_span_start], max_stops[np.roll(is_span_start, -1)]
