"""Static binary fuse filters with 8-bit fingerprints.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). A key hashes
to one cell in each of three consecutive segments, and the three cells XOR to its fingerprint. A
large filter uses about 9 bits per key, with no false negatives and a false positive rate of 1/256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from tiffin.llm.arrays import distinct, mix64


@dataclass(frozen=True)
class FuseFilter:
    """An immutable approximate membership filter for 64-bit keys."""

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = distinct(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for 3-wise filters.
        segment_length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(3, math.ceil(capacity / segment_length))
        candidates = (
            cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed // 4) * segment_length, np.uint8),
            )
            for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership; False means the key is definitely absent."""
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's three cell indices and its fingerprint."""
        hash1 = mix64(keys.view(np.uint64) + self.seed)
        hash2 = mix64(hash1)
        segment = (hash1 >> 8) % (len(self.cells) // self.segment_length - 2)
        cell_indices = [
            (segment + i) * self.segment_length
            + (hash2 >> 20 * i) % self.segment_length
            for i in range(3)
        ]
        return np.stack(cell_indices, axis=1).astype(np.int64), hash1.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse order.

        Returns False if some keys cannot be peeled.
        """
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        # Once a cell has only one key left, its sum of key indices is that key's index.
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, cell_indices.ravel(), np.arange(len(keys)).repeat(3))
        peel_rounds = []
        singleton_cells = np.flatnonzero(key_counts == 1)
        while len(singleton_cells):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_cells], return_index=True
            )
            peel_rounds.append((peeled, singleton_cells[first_indices]))
            affected_cells = cell_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, peeled.repeat(3))
            singleton_cells = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_cells in reversed(peel_rounds):
            partial_xor = np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
            self.cells[assigned_cells] = fingerprints[peeled] ^ partial_xor
        return True
