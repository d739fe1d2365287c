"""Byte-pair merges as a rule on neighbours, so that segmentations can be found by relaxation.

Merging always joins the pair of lowest rank first.  A sequence of pieces is
what merging yields exactly when every two neighbours in it are: neither
piece's history held a moment at which a pair across their border would have
been joined first.  Going forward over a text, each prefix therefore has one
last piece, found from shorter prefixes alone.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np

_NEVER = 1 << 30


@dataclass
class Merges:
    """Pieces that merging can make, by number; ``ids`` are their ids in the vocabulary.

    Piece number ``len(pieces)`` stands for a character outside the vocabulary.
    """

    pieces: list[bytes]
    ids: np.ndarray
    ranks: np.ndarray  # -1 for what texts are first cut into
    left: np.ndarray  # the two parts that a piece was joined from
    right: np.ndarray
    pairs: np.ndarray  # sorted left * (n + 1) + right of all pairs that can be joined
    pair_ranks: np.ndarray
    screen: np.ndarray

    def _joined_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank at which two pieces are joined, or never."""
        ranks = np.full(len(a), _NEVER)
        keys = a * len(self.ranks) + b
        maybe = np.flatnonzero(self.screen[(keys ^ (keys >> 20)) & (len(self.screen) - 1)])
        at = np.minimum(np.searchsorted(self.pairs, keys[maybe]), len(self.pairs) - 1)
        found = self.pairs[at] == keys[maybe]
        ranks[maybe[found]] = self.pair_ranks[at[found]]
        return ranks

    def admits(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece of ``after`` next to the one ``before`` it."""
        allowed = np.ones(len(before), bool)
        rows, a, b = np.arange(len(before)), before.astype(np.int64), after.astype(np.int64)
        until_a = until_b = np.full(len(rows), _NEVER)
        while len(rows):
            joined = self._joined_rank(a, b)
            split = (joined < until_a) & (joined <= until_b) & (joined < _NEVER)  # of equal pairs the leftmost is joined first
            allowed[rows[split]] = False
            rank_a, rank_b = self.ranks[a], self.ranks[b]
            going = ~split & (np.maximum(rank_a, rank_b) >= 0)
            rows, a, b, until_a, until_b, rank_a, rank_b = (x[going] for x in (rows, a, b, until_a, until_b, rank_a, rank_b))
            back_b = rank_b >= rank_a  # undo the later of the two last joins
            until_a, until_b = np.where(back_b, until_a, rank_a), np.where(back_b, rank_b, until_b)
            a, b = np.where(back_b, a, self.right[a]), np.where(back_b, self.left[b], b)
        return allowed


def build_merges(vocabulary: dict[bytes, int], ranks: dict[bytes, int], *, characters: bool) -> Merges:
    """Prepare a vocabulary; ``characters`` tells whether texts are first cut into characters or bytes."""

    def first_cut(piece: bytes) -> list[bytes]:
        return [c.encode() for c in piece.decode()] if characters else [piece[i : i + 1] for i in range(len(piece))]

    parts: dict[bytes, tuple[bytes, bytes] | None] = {}
    for piece in vocabulary:
        row = first_cut(piece)
        while len(row) > 2:
            best = min(range(len(row) - 1), key=lambda i: ranks.get(row[i] + row[i + 1], _NEVER))
            if row[best] + row[best + 1] not in ranks:
                break
            row[best : best + 2] = [row[best] + row[best + 1]]
        if len(row) <= 2:
            parts[piece] = (row[0], row[1]) if len(row) == 2 else None
    pieces = sorted(parts, key=lambda p: ranks[p])
    number = {p: i for i, p in enumerate(pieces)}
    n = len(pieces) + 1
    rank, left, right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
    joins = {}
    for i, piece in enumerate(pieces):
        if parts[piece]:
            rank[i], left[i], right[i] = ranks[piece], number[parts[piece][0]], number[parts[piece][1]]
        for cut in range(1, len(piece)):
            a, b = number.get(piece[:cut]), number.get(piece[cut:])
            if a is not None and b is not None:
                joins[a * n + b] = ranks[piece]
    keys = np.array(sorted(joins), np.int64)
    screen = np.zeros(1 << 23, bool)
    screen[(keys ^ (keys >> 20)) & (len(screen) - 1)] = True
    ids = np.array([*(vocabulary[p] for p in pieces), -1])
    return Merges(pieces, ids, rank, left, right, keys, np.array([joins[k] for k in keys.tolist()]), screen)


def read_ranks(path: str) -> Merges:
    """Merges of a rank file: base64 bytes and their rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return build_merges(ranks, ranks, characters=False)


def numbered() -> defaultdict:
    """A dictionary that numbers new keys in the order in which they are looked up."""
    return defaultdict(count().__next__)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
