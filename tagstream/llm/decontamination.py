"""Benchmark decontamination: which words of a document repeat a passage of a benchmark item.

An item's passages are all its windows of 13 consecutive words (a shorter item
is one window).  A document contains a window only if it contains all of the
window's shingles, so each window is looked up by one of them: the one that is
rarest over all documents.  A document position that matches it must leave
room for the whole window, and only then are all the window's words compared.

The benchmark is the stated query set and the documents are never shuffled.
Items are read in blocks of a bounded number of words; a block's index is
broadcast, and documents pass through the blocks one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.words import Words, hashed_words, make_screen, screened

#: Words in a passage, and in the shingles by which passages are looked up.
WINDOW, SHINGLE = 13, 5

#: Most benchmark words in one broadcast block; its index takes about 100 bytes a word.
BLOCK_WORDS = 500_000

FOUND = "struct<n_words:bigint,hits:array<int>,items:array<string>>"


@dataclass
class Windows:
    """The distinct windows of one length in a block, indexed by their rarest shingle."""

    length: int
    words: np.ndarray  # one row of word hashes per window
    item_bounds: np.ndarray  # window -> its range in item_rows
    item_rows: np.ndarray
    keys: np.ndarray  # sorted shingle hashes; entry i leads to window owners[i]
    owners: np.ndarray
    shifts: np.ndarray  # where in the window the shingle stands
    screen: np.ndarray  # which low bits occur among the keys, to pass most shingles over

    def matches(self, words: Words, shingles: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Start word and window of every occurrence in the chunk."""
        hashes, whole = shingles
        found = np.flatnonzero(screened(self.screen, hashes) & whole)
        low = np.searchsorted(self.keys, hashes[found])
        count = np.searchsorted(self.keys, hashes[found], side="right") - low
        at = np.repeat(found, count)
        entry = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        start, window = at - self.shifts[entry], self.owners[entry]
        text = np.searchsorted(words.offsets, at, side="right") - 1
        room = (start >= words.offsets[text]) & (start + self.length <= words.offsets[text + 1])
        start, window = start[room], window[room]
        for k in range(self.length):
            same = words.hashes[start + k] == self.words[window, k]
            start, window = start[same], window[same]
        return start, window


def _window_rows(items: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each window length: the word hashes of all windows, and the item each comes from."""
    found: dict[int, list] = {}
    for row, words in enumerate(items):
        if len(words):
            windows = np.lib.stride_tricks.sliding_window_view(words, min(WINDOW, len(words)))
            found.setdefault(windows.shape[1], []).append((windows, np.full(len(windows), row)))
    return {n: tuple(np.concatenate(x) for x in zip(*parts, strict=True)) for n, parts in found.items()}


def _window_shingles(windows: np.ndarray) -> np.ndarray:
    """The shingle hashes of each window, one row per window."""
    n, length = windows.shape
    size = min(SHINGLE, length)
    flat = Words(0, np.arange(n + 1) * length, np.ascontiguousarray(windows).reshape(-1))
    hashes, whole = flat.shingles(size)
    return hashes[whole].reshape(n, length - size + 1)


def _index(rows: dict[int, tuple[np.ndarray, np.ndarray]], counts: dict[tuple[int, int], int]) -> list[Windows]:
    built = []
    for length, (windows, items) in rows.items():
        distinct, of = np.unique(windows, axis=0, return_inverse=True)
        order = np.argsort(of, kind="stable")
        shingles, size = _window_shingles(distinct), min(SHINGLE, length)
        values, at = np.unique(shingles, return_inverse=True)
        seen = np.array([counts.get((size, v), 0) for v in values.view(np.int64).tolist()])
        rarest = np.argmin(seen[at.reshape(shingles.shape)], axis=1)
        keys = shingles[np.arange(len(distinct)), rarest]
        by_key = np.argsort(keys, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(of.reshape(-1), minlength=len(distinct)))])
        built.append(Windows(length, distinct, bounds, items[order.reshape(-1)], keys[by_key], by_key, rarest[by_key], make_screen(keys)))
    return built


def _shingle_counts(documents: DataFrame, text: str, rows: dict[int, tuple[np.ndarray, np.ndarray]]) -> dict:
    """How often the block's shingles occur in all documents: (size, hash) -> count."""
    wanted: dict[int, list] = {}
    for length, (windows, _) in rows.items():
        wanted.setdefault(min(SHINGLE, length), []).append(_window_shingles(windows).reshape(-1))
    sorted_keys = {size: np.unique(np.concatenate(parts)) for size, parts in wanted.items()}
    screens = {size: make_screen(keys) for size, keys in sorted_keys.items()}
    shared = documents.sparkSession.sparkContext.broadcast((sorted_keys, screens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, screens = shared.value
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                for size, keys in wanted.items():
                    hashes, whole = words.shingles(size)
                    hashes = hashes[screened(screens[size], hashes) & whole]
                    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    totals[size] += np.bincount(at[keys[at] == hashes], minlength=len(keys))
        for size, keys in wanted.items():
            seen = totals[size] > 0
            columns = [np.full(seen.sum(), size, np.int32), keys[seen].view(np.int64), totals[size][seen]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "shingle", "n"])

    counted = documents.select(F.col(text).cast("string")).mapInArrow(count, "size int, shingle bigint, n bigint")
    return {(r["size"], r["shingle"]): r["n"] for r in counted.groupBy("size", "shingle").agg(F.sum("n").alias("n")).collect()}


def _scanner(shared: Broadcast):
    """A column function that adds one block's finds to those of the blocks before."""

    def scan(text: pa.Array, before: pa.Array) -> pa.Array:
        names, index = shared.value
        n_words, hits, items = [], [], []
        for words in hashed_words(text):
            n = len(words.offsets) - 1
            covered = np.zeros(len(words.hashes) + 1, np.int32)
            pairs = [np.zeros((0, 2), np.int64)]
            shingles: dict[int, tuple] = {}
            for windows in index:
                size = min(SHINGLE, windows.length)
                if size not in shingles:
                    shingles[size] = words.shingles(size)
                start, window = windows.matches(words, shingles[size])
                np.add.at(covered, start, 1)
                np.add.at(covered, start + windows.length, -1)
                in_text = np.searchsorted(words.offsets, start, side="right") - 1
                found = np.unique(np.stack([in_text, window], axis=1), axis=0)
                low = windows.item_bounds[found[:, 1]]
                count = windows.item_bounds[found[:, 1] + 1] - low
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                pairs.append(np.stack([np.repeat(found[:, 0], count), windows.item_rows[at]], axis=1))
            hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
            bounds = np.searchsorted(hit, words.offsets)
            pairs = np.unique(np.concatenate(pairs), axis=0)
            owners = np.searchsorted(pairs[:, 0], np.arange(n + 1))
            n_words.append(np.diff(words.offsets))
            for i in range(n):
                earlier = before[words.first + i].as_py() if before.null_count < len(before) else None
                own = hit[bounds[i] : bounds[i + 1]] - words.offsets[i]
                own_items = {names[r] for r in pairs[owners[i] : owners[i + 1], 1]}
                if earlier:
                    own = np.union1d(own, np.array(earlier["hits"], np.int64))
                    own_items |= set(earlier["items"])
                hits.append(own.astype(np.int32))
                items.append(sorted(own_items))
        total = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "hits", "items"],
        )

    return F.arrow_udf(scan, FOUND)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """The items, a bounded number of words at a time; a longer item stands alone."""
    names, items, size = [], [], 0
    for row in benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("string")).toLocalIterator():
        words = next(hashed_words(pa.array([row[1]], pa.string()))).hashes
        if items and size + len(words) > BLOCK_WORDS:
            yield names, items
            names, items, size = [], [], 0
        names.append(row[0])
        items.append(words)
        size += len(words)
    if items:
        yield names, items


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "passages",
) -> DataFrame:
    """Add a struct column: ``n_words``, ``hits`` (positions of words inside an item's window) and ``items``.

    ``items`` are the sorted distinct ids of items with a window in the
    document.  Null texts have no words; items without words never match; a
    null item id reads as ''.  Without items every document has no hits.  An
    input column named like ``output`` is replaced.
    """
    found = F.lit(None).cast(FOUND)
    blocks = 0
    for names, items in _blocks(benchmark, item_id, item_text):
        rows = _window_rows(items)
        if rows or not blocks:
            index = _index(rows, _shingle_counts(documents, text, rows)) if rows else []
            found = _scanner(documents.sparkSession.sparkContext.broadcast((names, index)))(F.col(text).cast("string"), found)
            blocks += 1
    if not blocks:
        found = _scanner(documents.sparkSession.sparkContext.broadcast(([], [])))(F.col(text).cast("string"), found)
    return documents.withColumn(output, found)


def contaminated(n_hit, n_words):
    """Whether at least one word in twenty repeats a benchmark passage."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
