"""The words of whole Arrow text columns as numbers into a list of distinct words.

Which bytes make up words is the caller's choice; everything happens on the
UTF-8 bytes of a column at once, so no Python string is made per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tagstream.llm.words import chunks, text_bytes

#: Text is read in pieces of about this many bytes, so memory does not grow with a batch.
CHUNK_BYTES = 8 << 20


def byte_map(separators: bytes) -> np.ndarray:
    """What each byte becomes inside a word: A-Z in lower case, separators 0, all others themselves."""
    kept = np.arange(256, dtype=np.uint8)
    kept[ord("A") : ord("Z") + 1] += 32
    kept[list(separators)] = 0
    return kept


@dataclass
class Terms:
    """The words of consecutive texts, in order.

    ``texts`` says which text of the column each occurrence belongs to,
    ``codes`` which of the distinct ``words`` it is, and ``pieces`` rises
    wherever a text ends or a breaking character stands between two words.
    """

    texts: np.ndarray
    codes: np.ndarray
    pieces: np.ndarray
    words: pa.StringArray


def distinct(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values (from 0 to ``size`` - 1), the place of each value among them, and their counts."""
    if size > 8 * len(values) + 1024:
        found, places, counts = np.unique(values, return_inverse=True, return_counts=True)
        return found, places, counts
    counts = np.bincount(values, minlength=size)
    found = np.flatnonzero(counts)
    places = np.cumsum(counts > 0) - 1
    return found, places[values], counts[found]


def read_terms(column: pa.Array, kept: np.ndarray, breaks: bytes = b"", size: int = CHUNK_BYTES) -> Iterator[Terms]:
    """The words of every text of a column, in chunks of whole texts; null is an empty text.

    ``kept`` comes from :func:`byte_map`; ``breaks`` are separators that also end a piece.  A chunk has about ``size`` bytes.
    """
    breaking = np.zeros(256, bool)
    breaking[list(breaks)] = True
    data, bounds = text_bytes(column)
    for first, last in chunks(bounds, size):
        start, end = int(bounds[first]), int(bounds[last])
        own = data[start:end]
        mapped = kept[own]
        inside = mapped != 0
        cut = np.zeros(len(own) + 1, bool)
        cut[bounds[first : last + 1] - start] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        begins = np.flatnonzero(after & (cut | ~before))
        ends = np.flatnonzero(before & (cut | ~after))
        offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int64)
        found = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(mapped[inside]))
        coded = found.dictionary_encode()
        breaks_at = np.flatnonzero(cut[:-1] | breaking[own])
        yield Terms(
            first + np.searchsorted(bounds[first + 1 : last + 1] - start, begins, side="right"),
            coded.indices.to_numpy(),
            np.searchsorted(breaks_at, begins, side="right"),
            coded.dictionary.cast(pa.string()),
        )
