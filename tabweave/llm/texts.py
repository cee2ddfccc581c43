"""Executor-side helpers that batch texts into blocks of bounded size and hash their words and n-grams.

Each block is processed as one contiguous byte buffer to avoid creating a Python object per word. Words
and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tabweave.llm.arrays import (
    RaggedArray,
    mix,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)

BLOCK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching regex class, or 0 if none match."""
    matches = (
        (
            class_id
            for class_id, pattern in enumerate(patterns, 1)
            if re.match(pattern, bytes([b]))
        )
        for b in range(256)
    )
    return bytes(next(class_ids, 0) for class_ids in matches)


def text_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of up to about ``block_bytes``. An oversized text gets its own slice.

    Python workers are reused across tasks, so unused memory is released to the OS after the last slice.
    """
    yield from slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        block_bytes,
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in blocks. Nulls are passed as empty strings and invalid UTF-8 as U+FFFD."""

    @arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, block_bytes):
                yield func(texts[row_slice])

    return map_blocks(make_valid_utf8(coalesce(text, lit(""))))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        b"" if data is None else data[offsets[0] : offsets[-1]].to_pybytes()
    ), offsets - offsets[0]


def hash_words(data: bytes, offsets: np.ndarray, class_table: bytes) -> RaggedArray:
    """Return the word hashes of each text.

    A word is a maximal run of bytes with the same nonzero class from :func:`build_byte_class_table`.
    """
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
    return RaggedArray(
        np.searchsorted(starts, offsets), _hash_spans(data, starts, lengths)
    )


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Return each text's n-gram hashes in order. A text with 1 to ``n - 1`` words produces a single n-gram."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], n - 1), 0)
    n_windows = max(len(padded) - n + 1, 0)
    rolling_hashes = padded[:n_windows].copy()
    for shift in range(1, n):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[shift : shift + n_windows]
    counts = np.minimum(words.lengths, np.maximum(words.lengths - n + 1, 1))
    starts = words.offsets[:-1] + (n - 1) * np.arange(len(counts))
    return RaggedArray(
        lengths_to_offsets(counts), mix(rolling_hashes[concat_ranges(starts, counts)])
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of any length, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(hashes, span_idx, mix(chunks + mix(offsets)))
    return mix(hashes)
