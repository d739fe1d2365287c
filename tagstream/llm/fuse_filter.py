"""Static binary-fuse filters: an immutable set of 64-bit keys in about 9 bits each.

A key's fingerprint is the XOR of three table cells in neighbouring segments.
Building peels off, round by round, all keys that are alone in a cell, then
fills the cells in reverse order.  Lookups never miss a member and accept
about one stranger in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tagstream.llm.words import mix


@dataclass
class FuseFilter:
    seed: int
    segment: int  # cells in a segment, a power of two
    segments: int  # where a key's first cell can stand
    cells: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three cells and the fingerprint of each key."""
        hashes = mix(keys ^ np.uint64(self.seed))
        first = ((hashes >> np.uint64(32)) * np.uint64(self.segments * self.segment)) >> np.uint64(32)
        mask = np.uint64(self.segment - 1)
        second = (first + np.uint64(self.segment)) ^ ((hashes >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * self.segment)) ^ (hashes & mask)
        return np.stack([first, second, third]).astype(np.int64), mix(hashes).astype(np.uint8)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys)
        return np.bitwise_xor.reduce(self.cells[places], axis=0) == prints

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
        room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        segments = max(1, math.ceil(room / segment) - 2)
        for seed in range(1, 1000):
            made = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
            if made._fill(keys):
                return made
            if seed % 10 == 0:
                segments += max(1, segments // 10)
        raise RuntimeError("no seed gives a filter for these keys")

    def _fill(self, keys: np.ndarray) -> bool:
        places, prints = self._places(keys)
        size, rows = len(self.cells), np.arange(len(keys))
        count = np.bincount(places.reshape(-1), minlength=size)
        alone = np.zeros(size, np.int64)  # XOR of the keys left in a cell: the key itself once it is alone
        np.bitwise_xor.at(alone, places, rows)
        layers = []
        cells = np.flatnonzero(count == 1)
        while len(cells):
            row, at = np.unique(alone[cells], return_index=True)
            layers.append((row, cells[at]))
            gone = places[:, row]
            np.subtract.at(count, gone, 1)
            np.bitwise_xor.at(alone, gone, row)
            touched = np.unique(gone)
            cells = touched[count[touched] == 1]
        if sum(len(row) for row, _ in layers) < len(keys):
            return False
        for row, cell in reversed(layers):
            others = np.bitwise_xor.reduce(self.cells[places[:, row]], axis=0) ^ self.cells[cell]
            self.cells[cell] = prints[row] ^ others
        return True
