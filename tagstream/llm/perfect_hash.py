"""Minimal perfect hash functions: n keys to the numbers 0 to n - 1, in a few bits a key.

A key takes a random cell of a bit table; keys that share a cell try again in
the next, smaller table.  The number of a key is the number of cells taken
before its own.  Keys outside the set get numbers too, so callers keep the keys
and compare.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tagstream.llm.words import mix


@dataclass
class PerfectHash:
    """``cells`` are the bits of all tables in turn, ``sizes`` the words of 64 bits of each table."""

    sizes: np.ndarray
    cells: np.ndarray

    def __post_init__(self) -> None:
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.cells), dtype=np.int64)])

    @staticmethod
    def _places(keys: np.ndarray, table: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(table)) % np.uint64(64 * size)).astype(np.int64)

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """A function for distinct 64-bit keys."""
        sizes, cells = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = len(keys) // 32 + 1
            places = PerfectHash._places(keys, len(sizes), size)
            taken = np.bincount(places, minlength=64 * size) == 1
            cells.append(np.packbits(taken, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~taken[places]]
        return PerfectHash(np.array(sizes, np.int64), np.concatenate(cells))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys outside the set."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for table, size in enumerate(self.sizes.tolist()):
            places = self._places(keys[left], table, size)
            word, bit = start + (places >> 6), np.uint64(1) << (places & 63).astype(np.uint64)
            hit = (self.cells[word] & bit) != 0
            below = np.bitwise_count(self.cells[word] & (bit - np.uint64(1)))
            found[left[hit]] = (self.before[word] + below)[hit]
            left, start = left[~hit], start + size
        return found
