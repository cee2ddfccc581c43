"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sets that meet the similarity threshold always share one.

Similarly sized sets with a high Jaccard similarity have a small Hamming distance, say at most ``k``. The
feature space is partitioned into more than ``k / 2`` *parts*, so some part contains at most one difference.
Each part is subdivided into *cells*, and every leave-one-out subset of its cells is hashed to a signature.
The subset that omits the differing cell is then identical in both sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabweave.llm.arrays import RaggedArray, mix, lengths_to_offsets, concat_ranges


class Signatures(NamedTuple):
    """Signatures with one entry per set and size band in which the set may have a match.

    ``reach`` is the maximum Hamming distance between the set and a match in that band. ``hashes``
    holds the entry's signatures, ordered by part.
    """

    row: np.ndarray
    band: np.ndarray
    reach: np.ndarray
    hashes: RaggedArray


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for a Jaccard similarity of at least ``percent``, with ``cells`` cells per part.

    It uses ``surplus`` times as many parts as the guarantee requires. Similar sets then share many
    signatures, so each set can drop its most frequent ones, such as those from boilerplate or empty cells.
    """

    percent: int = 80
    cells: int = 3
    surplus: float = 1.2

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.cells < 2 or self.surplus < 1:
            raise ValueError(
                "needs a percentage from 1 to 100, two or more cells and a surplus of at least 1"
            )

    def sign(self, sets: RaggedArray) -> Signatures:
        """Compute signatures for sets of uniformly distributed 64-bit features. Pairs match in the larger set's band."""
        sizes = sets.lengths
        band_limits = self._band_limits()
        max_match_size = sizes * 100 // self.percent
        min_band = band_limits.searchsorted(sizes)
        max_band = band_limits.searchsorted(max_match_size)
        nonempty_rows = np.flatnonzero(sizes)
        cross_band_rows = np.flatnonzero(max_band > min_band)
        row = np.concatenate([nonempty_rows, cross_band_rows])
        band = np.concatenate([min_band[nonempty_rows], max_band[cross_band_rows]])
        max_distance = self._most_differences(
            sizes[row] + np.minimum(max_match_size[row], band_limits[band])
        )

        n_parts = np.ceil(
            self.surplus * (self._most_differences(2 * band_limits[band]) // 2 + 1)
        ).astype(np.int64)
        n_cells = n_parts * self.cells
        offsets = lengths_to_offsets(n_cells)
        features = sets.values.view(np.uint64)[
            concat_ranges(sets.offsets[row], sizes[row])
        ]
        cell_idx = (features >> np.uint64(33)).view(np.int64) * np.repeat(
            n_cells, sizes[row]
        ) >> 31
        cell_sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(cell_sums, cell_idx + np.repeat(offsets[:-1], sizes[row]), features)

        part_sums = sum(cell_sums[i :: self.cells] for i in range(self.cells))
        subset_salts = mix(concat_ranges(0, n_cells) << 8 | np.repeat(band, n_cells))
        hashes = mix(np.repeat(part_sums, self.cells) - cell_sums + subset_salts)
        return Signatures(row, band, max_distance, RaggedArray(offsets, hashes))

    def fewest_shared(self, signatures: Signatures) -> np.ndarray:
        """Return each entry's minimum signature overlap with a match. A part needs two differences to share none."""
        return signatures.hashes.lengths // self.cells - signatures.reach // 2

    def _most_differences(self, summed_sizes: np.ndarray) -> np.ndarray:
        return summed_sizes * (100 - self.percent) // (100 + self.percent)

    def _band_limits(self) -> np.ndarray:
        """Return each band's maximum set size, spaced so that matching sets fall in the same or adjacent bands."""
        limits = [4]
        growth_factor = max(1.5, (100 / self.percent) ** 2)
        while limits[-1] < 1 << 38:
            limits.append(int(limits[-1] * growth_factor) + 1)
        return np.array(limits)
