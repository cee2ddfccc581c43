r"""Byte-level byte-pair encoding (BPE) and decoding using a merge rank file.

Texts are first split into pre-tokens, equivalent to matching this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each task stores the distinct pre-tokens of a block of texts in a single doubly linked list of bytes. A
:class:`RankQueue` then yields adjacent pairs in rank order, and all pairs with the same rank are merged in
one step. Pre-tokens are never rescanned, so a million-byte pre-token costs no more than a million bytes of
short ones. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tabweave.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    position_in_run,
    to_ragged,
    concat_ranges,
    slices_by_weight,
    is_run_start,
)
from tabweave.llm.rank_queue import RankQueue
from tabweave.llm.texts import BLOCK_BYTES, map_texts, text_bytes

_BLOCK_BYTES = 4 << 20
_BLOCK_TOKENS = 1 << 20
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that the pattern matches after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's id is also its merge rank."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ids = {token: rank for rank, token in enumerate(tokens)}
        if len(ids) < len(tokens) or any(
            bytes([byte]) not in ids for byte in range(256)
        ):
            raise ValueError(
                "a vocabulary needs all 256 single bytes and no token twice"
            )
        # Sentinel (last id + 1) used both as the pre-token separator and as the rank of an unmergeable pair.
        self._none = len(tokens)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        merges = sorted(
            (ids[token[:split]] << 32 | ids[token[split:]], rank)
            for rank, token in enumerate(tokens)
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (sys.maxsize, self._none)], np.int64
        ).T.copy()
        self._char_kinds = _char_kinds()

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a local file with one Base64 token and its rank per line. Ranks must be contiguous from 0."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens_by_rank[rank] for rank in range(len(lines))])

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null or empty text yields no ids; special tokens are treated as plain text."""
        return map_texts(text, self.encode_block, "array<int>", _BLOCK_BYTES)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null list yields empty bytes; a null or unknown id yields null."""

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for rows in _token_slices(id_lists):
                    yield self.decode_block(id_lists[rows])

        return decode_batches(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_block(texts)
            decoded = pa.concat_arrays(
                [self.decode_block(ids[rows]) for rows in _token_slices(ids)]
            )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return map_texts(
            text,
            encode_and_decode,
            "struct<ids: array<int>, decoded: binary>",
            _BLOCK_BYTES,
        )

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts within a task. See :meth:`encode`."""
        data, offsets = text_bytes(texts)
        split_offsets = []
        for rows in slices_by_weight(np.diff(offsets), BLOCK_BYTES):
            start = offsets[rows.start]
            stop = offsets[rows.stop]
            split_offsets.append(
                start + self._pre_token_starts(data[start:stop], offsets[rows] - start)
            )
        bounds = np.concatenate([*split_offsets, [len(data)]])
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, *map(pa.py_buffer, (bounds, data))],
        )
        dict_encoded = pre_tokens.dictionary_encode()
        id_lists = (
            self._merge(dict_encoded.dictionary).to_arrow().take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(np.searchsorted(bounds, offsets)), id_lists.values
        )

    def decode_block(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists within a task. See :meth:`decode`."""
        offsets, ids = to_ragged(id_lists)
        valid = (ids >= 0) & (ids < self._none)
        tokens = self._tokens.cast(pa.binary()).take(
            pa.array(np.where(valid, ids, 0).astype(np.int32), mask=~valid)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), b""
        )

    def _pre_token_starts(self, data: bytes, text_starts: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token in a buffer of concatenated texts."""
        chars = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        kinds = self._char_kinds.take(chars)
        is_text_start = np.zeros(len(chars) + 1, bool)
        is_text_start[np.searchsorted(char_offsets, text_starts)] = is_text_start[
            -1
        ] = True
        starts = np.append(is_run_start(kinds), True) | is_text_start

        # Split off the last whitespace character before other text, and attach it to that text if it is a plain space.
        is_last_space = (
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_text_start[1:-1]
        )
        starts[:-2] |= is_last_space
        starts[1:-1] &= ~(is_last_space & (chars[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(starts[:-1] & (chars == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + step]]
                matches = matches[chars[matches + step] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return char_offsets[starts[:-1]]

    def _ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Look up the merge rank of each token pair."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._none
        ).astype(np.int32)

    def _lay_out(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial token ids, with separators around each pre-token, and the separator positions.

        A pre-token that is already in the vocabulary maps directly to a single token.
        """
        data, offsets = text_bytes(pre_tokens)
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(-1).to_numpy()
        tokens = self._byte_ids.take(np.frombuffer(data, np.uint8))
        in_vocab = vocab_ids >= 0
        tokens[offsets[:-1][in_vocab]] = vocab_ids[in_vocab]
        lengths = np.where(in_vocab, 1, np.diff(offsets))
        bounds = lengths_to_offsets(lengths)
        return np.insert(
            tokens[concat_ranges(offsets[:-1], lengths)], bounds, self._none
        ), bounds + np.arange(len(bounds))

    def _merge(self, pre_tokens: pa.Array) -> RaggedArray:
        """Return each pre-token's ids, equivalent to repeatedly merging its lowest-ranked pair (leftmost on ties)."""
        tokens, separators = self._lay_out(pre_tokens)
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = self._ranks(tokens, np.roll(tokens, -1))
        queue = RankQueue(self._none)
        queue.push(pair_ranks, positions)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            # Pairs overlap in a run such as "aaaa", so merge only every other pair.
            is_disjoint = np.append(True, next_pos[candidates[:-1]] != candidates[1:])
            merge_pos = (
                candidates
                if is_disjoint.all()
                else candidates[position_in_run(is_disjoint) % 2 == 0]
            )
            left, right = prev_pos[merge_pos], next_pos[next_pos[merge_pos]]
            left_token = tokens[left]
            adjacent = np.flatnonzero(right[:-1] == merge_pos[1:]) + 1
            left[adjacent], left_token[adjacent] = merge_pos[adjacent - 1], rank
            left_rank, right_rank = self._ranks(left_token, rank), self._ranks(
                rank, tokens[right]
            )

            # If a merge creates a lower-ranked pair, that pair must be merged next, so defer the remaining merges.
            creates_lower_rank = np.minimum(left_rank, right_rank) < rank
            if creates_lower_rank.any():
                prefix = slice(creates_lower_rank.argmax() + 1)
                merge_pos, left, right, left_rank, right_rank = (
                    x[prefix] for x in (merge_pos, left, right, left_rank, right_rank)
                )
                queue.push(np.full(len(candidates), rank), candidates)

            tokens[next_pos[merge_pos]] = pair_ranks[next_pos[merge_pos]] = self._none
            tokens[merge_pos], next_pos[merge_pos], prev_pos[right] = (
                rank,
                right,
                merge_pos,
            )
            pair_ranks[merge_pos] = right_rank
            pair_ranks[left] = left_rank
            queue.push(
                np.concatenate([left_rank, right_rank]),
                np.concatenate([left, merge_pos]),
            )
        remaining = np.flatnonzero(tokens != self._none)
        return RaggedArray(np.searchsorted(remaining, separators), tokens[remaining])


def _token_slices(id_lists: pa.Array) -> Iterator[slice]:
    return slices_by_weight(
        id_lists.value_lengths().fill_null(0).to_numpy(), _BLOCK_TOKENS
    )


def _char_kinds() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, number, whitespace or other."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    buffers = map(
        pa.py_buffer,
        (
            lengths_to_offsets(widths),
            code_points.tobytes().decode("utf-32-le").encode(),
        ),
    )
    chars = pa.Array.from_buffers(pa.large_string(), len(code_points), [None, *buffers])
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    kinds[code_points[pc.utf8_is_alpha(chars).to_numpy(zero_copy_only=False)]] = _LETTER
    kinds[code_points[pc.utf8_is_numeric(chars).to_numpy(zero_copy_only=False)]] = (
        _NUMBER
    )
    kinds[list(_WHITE_SPACE)] = _SPACE
    return kinds
