"""A priority queue of positions keyed by merge rank, with one bucket per rank indexed by a hierarchical bitmap."""

from __future__ import annotations

import numpy as np

from tabweave.llm.arrays import is_run_start

_WORD_BITS = 64


class RankQueue:
    """A bucket queue that finds the lowest rank in time independent of the number of queued positions.

    A set bit in the leaf level marks a non-empty bucket; in any other level, it marks a non-zero word
    in the level below. Three levels cover 262,144 ranks. Deletion is lazy: entries stay in a bucket
    until it is popped, so the caller must skip stale positions.
    """

    def __init__(self, n_ranks: int) -> None:
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        n_words = n_ranks
        while n_words > 1 or not self._levels:
            n_words = -(-n_words // _WORD_BITS)
            self._levels.append([0] * n_words)

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to its rank's bucket. Ranks of ``n_ranks`` or higher mean no merge and are ignored."""
        is_mergeable = ranks < self._n_ranks
        entries = ranks[is_mergeable].astype(np.int64) << 32 | positions[is_mergeable]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_starts = np.flatnonzero(is_run_start(ranks))
        bounds = [*run_starts.tolist(), len(ranks)]
        for rank, start, stop in zip(
            ranks[run_starts].tolist(), bounds, bounds[1:], strict=False
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions, using find-first-set from the top level down."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._clear(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _clear(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
