"""Words and word shingles of whole Arrow text columns, hashed without making Python strings.

A word is a run of digits, ASCII letters and any characters beyond ASCII; A-Z
count as a-z.  Word hashes are 64-bit and depend on the word alone, so they
can be compared between tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text is hashed in pieces of about this many bytes, so memory does not grow with a batch.
CHUNK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def make_screen(keys: np.ndarray) -> np.ndarray:
    """A table that tells most hashes outside a set of hashes by their low bits."""
    table = np.zeros(1 << max(16, int(16 * len(keys)).bit_length()), bool)
    table[(keys & np.uint64(len(table) - 1)).astype(np.int64)] = True
    return table


def screened(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set that the table was made from."""
    return table[(hashes & np.uint64(len(table) - 1)).view(np.int64)]


def _byte_values() -> np.ndarray:
    """The hash value of each byte; 0 for bytes between words, and equal for both cases of a letter."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    code = np.arange(256)
    upper = (code >= ord("A")) & (code <= ord("Z"))
    values[upper] = values[code[upper] + 32]
    digit = (code >= ord("0")) & (code <= ord("9"))
    lower = (code >= ord("a")) & (code <= ord("z"))
    values[~(digit | upper | lower | (code >= 0x80))] = 0
    return values


_VALUES = _byte_values()
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 0 to n - 1."""
    kept = _POWERS.get(0)
    if kept is None or len(kept[0]) < n:
        up, down = np.full(max(n, 1), _BASE), np.full(max(n, 1), _BASE_INVERSE)
        up[0] = down[0] = 1
        kept = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        if n <= 2 * CHUNK_BYTES:
            _POWERS[0] = kept
    return kept[0][:n], kept[1][:n]


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` owns words ``offsets[i]`` to ``offsets[i + 1]``.

    ``first`` is the chunk's first text in its column; ``starts`` and ``ends``
    are where each word stands in the column's bytes.
    """

    first: int
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def texts(self) -> np.ndarray:
        """The text (counted from this chunk's first) that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = len(self.hashes)
        count = max(0, n - size + 1)
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = total * _STEP + self.hashes[k : k + count]
        last = np.repeat(self.offsets[1:], np.diff(self.offsets))[:count]
        return mix(total), np.arange(count) + size <= last


def beginnings(data: np.ndarray, words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word, or of the whole word if it is shorter."""
    total = np.full(len(words.starts), size, np.uint64)
    for k in range(size):
        at = words.starts + k
        total = total * _STEP + np.where(at < words.ends, _VALUES[data[np.minimum(at, len(data) - 1)]], np.uint64(0))
    return mix(total)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offsets of its texts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds.astype(np.int64)


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes; a longer text stands alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def hashed_words(column: pa.Array) -> Iterator[Words]:
    """The words of every text of a column, in chunks of whole texts."""
    data, bounds = text_bytes(column)
    for first, last in chunks(bounds):
        start = int(bounds[first])
        inner = bounds[first : last + 1] - start
        values = _VALUES[data[start : int(bounds[last])]]
        n = len(values)
        inside = np.zeros(n + 1, bool)
        np.not_equal(values, 0, out=inside[:n])
        cut = np.zeros(n + 1, bool)
        cut[inner] = True
        before = np.zeros(n + 1, bool)
        before[1:] = inside[:-1]
        begins = np.flatnonzero(inside & (cut | ~before))
        ends = np.flatnonzero(before & (cut | ~inside))
        up, down = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * down[begins])
        yield Words(first, np.searchsorted(begins, inner), hashes, begins + start, ends + start)
