"""Shared utilities for the linear text classifiers: sparse hashed features and training sample text lookup."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from tabweave.llm.arrays import RaggedArray, is_run_start, whole
from tabweave.llm.texts import text_slices
from tabweave.workspace import Staged


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self.rows, weights[self.features] * self.values, self.n_rows
        ).astype(np.float64)

    def only(self, row_mask: np.ndarray) -> SparseRows:
        """Return a copy in which the rows not selected by ``row_mask`` are empty."""
        entry_mask = row_mask[self.rows]
        return SparseRows(
            self.n_rows,
            self.rows[entry_mask],
            self.features[entry_mask],
            self.values[entry_mask],
        )


def count_features(hash_arrays: Sequence[RaggedArray], bits: int) -> SparseRows:
    """Count each of ``2**bits`` features per text, using the leading bits of a hash as its feature index."""
    n_rows = len(hash_arrays[0].offsets) - 1
    key_type = np.uint32 if n_rows << bits <= 1 << 32 else np.uint64
    row_keys = np.arange(n_rows, dtype=key_type) << bits
    keys = np.concatenate(
        [
            np.repeat(row_keys, hashes.lengths)
            | (hashes.values >> (8 * hashes.values.itemsize - bits)).astype(key_type)
            for hashes in hash_arrays
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    unique_keys = keys[run_starts].astype(np.int64)
    return SparseRows(
        n_rows,
        unique_keys >> bits,
        unique_keys & ((1 << bits) - 1),
        np.diff(run_starts, append=len(keys)),
    )


def sqrt_normalise(counts: SparseRows) -> SparseRows:
    """Take the square root of each feature's relative frequency in its row, giving every row unit L2 norm."""
    totals = np.bincount(counts.rows, counts.values, counts.n_rows)
    return counts._replace(values=np.sqrt(counts.values / totals[counts.rows]))


def build_examples(
    texts: pa.ChunkedArray, featurise: Callable[[pa.Array], SparseRows]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the feature indices and values of each text, for online learners that take one example at a time."""
    texts, examples = whole(texts), []
    for block in text_slices(texts):
        matrix = featurise(texts[block])
        order = np.argsort(matrix.rows, kind="stable")
        row_splits = np.searchsorted(matrix.rows[order], np.arange(1, matrix.n_rows))
        features = matrix.features[order].astype(np.int32)
        values = matrix.values[order].astype(np.float32)
        examples += zip(
            np.split(features, row_splits), np.split(values, row_splits), strict=True
        )
    return examples


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def join_texts(sample: Staged, documents: DataFrame) -> DataFrame:
    """Join ``text`` to each distinct ``sample`` row on ``doc_id``, taking the minimum text for duplicate ids."""
    joined = documents.select("doc_id", "text").join(sample.for_join(), "doc_id")
    return joined.groupBy(*sample.frame.columns).agg(
        make_valid_utf8(F.min("text")).alias("text")
    )
