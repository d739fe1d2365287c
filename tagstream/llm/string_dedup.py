"""Remove every string of a given length that a corpus has shown before, wherever it starts.

Sorting all suffixes of a corpus would shuffle many times its size.  A cover of
sampled positions does the same work: whenever two strings of ``length`` bytes
are equal, both hold a sampled position at the same distance from their start.
The cover is chosen by content, as the least-hashed group of ``COVER`` bytes in
every string, so only about one position in 35 is sampled.

1. Each sampled position stands for the run of strings that hold it, and the
   whole run gets one name.  Runs are sorted by the bytes at the sampled position,
   then by name and place, and compared with their neighbours: a run whose name
   came before is repeated as a whole.
2. Runs with the same sampled bytes but different names may still share some of
   their strings.  These alone are cut into shorter runs, which are named and
   compared again by the bytes that all strings of such a run have in common,
   down to single strings.
3. The places found are merged per document, and their bytes removed.

Equal names are equal 64-bit digests of whole strings.  A task first settles
repeats among its own documents, so a passage that fills a third of the corpus
crosses the shuffle once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tagstream.llm.words import chunks, mix, text_bytes
from tagstream.session import ensure_checkpoint_dir, new_run_folder

#: Bytes that tell sampled positions apart.
COVER = 32

#: Strings in the runs of each later comparison.
WIDTHS = (8, 1)

#: Bytes of text whose runs make up one group of the comparison, about.
GROUP_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)

_RUN = np.dtype([("sample", "<u4"), ("name", "<u8"), ("key", "<i8"), ("start", "<i4"), ("strings", "<u2"), ("ahead", "<u2")])
_PACKED = "group bigint, runs binary"
_PLACES = "key bigint, open array<bigint>, repeated array<bigint>"


class Digests:
    """Digests of any part of a piece of text, from running sums."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        np.cumprod(up, out=up)
        self.down = np.cumprod(down, out=down)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_VALUES[data] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        made = (self.sums[starts + sizes] - self.sums[starts]) * self.down[starts]
        return mix(made + np.asarray(sizes).astype(np.uint64))


def _least_of_each(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n, size = len(x) - width + 1, 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:n], x[width - size : width - size + n])


def sampled_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings around each sampled position.

    Text, start in ``data``, number of strings, bytes from the start to the
    sampled position, and the digests of the sampled bytes and of the whole run.

    ``bounds`` are where the texts in ``data`` begin and end.
    """
    cover = min(COVER, length)
    n = len(data) - length + 1
    ends = np.repeat(bounds[1:], np.diff(bounds))[: max(n, 0)]
    starts = np.flatnonzero(np.arange(len(ends)) + length <= ends)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    digests = Digests(data)
    places = np.arange(len(data) - cover + 1)
    low = np.uint64((1 << 31) - 1)
    ordered = (digests.of(places, cover) & ~low) | places.astype(np.uint64)
    sampled = (_least_of_each(ordered, length - cover + 1)[starts] & low).astype(np.int64)
    first = np.flatnonzero((np.diff(sampled, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1) | np.isin(starts, bounds))
    begins, strings = starts[first], np.diff(first, append=len(starts))
    texts = np.searchsorted(bounds, begins, side="right") - 1
    return texts, begins, strings, sampled[first] - begins, digests.of(sampled[first], cover), digests.of(begins, strings + length - 1)


def _sorted(runs: np.ndarray) -> np.ndarray:
    return runs[np.lexsort((runs["start"], runs["key"], runs["name"], runs["sample"]))]


def _new_names(runs: np.ndarray) -> np.ndarray:
    """Which of the sorted runs differ from their neighbour in sample or name."""
    return np.concatenate([[True], (runs["name"][1:] != runs["name"][:-1]) | (runs["sample"][1:] != runs["sample"][:-1])])[: len(runs)]


def _deal(runs: list[np.ndarray], groups: int) -> Iterator[pa.RecordBatch]:
    """Pack the runs of a batch by group; runs that it repeats itself are marked by a name of 0 and dealt by document."""
    made = _sorted(np.concatenate([np.zeros(0, _RUN), *runs]))
    if not len(made):
        return
    repeated = ~_new_names(made)
    group = (made["sample"] % np.uint64(groups)).astype(np.int64)
    made["name"][repeated] = 0
    group[repeated] = made["key"][repeated] % groups
    order = np.argsort(group, kind="stable")
    made, group = made[order], group[order]
    found, firsts = np.unique(group, return_index=True)
    packed = [made[a:b].tobytes() for a, b in zip(firsts, [*firsts[1:], len(made)], strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(packed, pa.binary())], ["group", "runs"])


def _runs(keys: np.ndarray, starts: np.ndarray, strings: np.ndarray, ahead: np.ndarray, samples: np.ndarray, names: np.ndarray) -> np.ndarray:
    made = np.empty(len(keys), _RUN)
    made["key"], made["start"], made["strings"], made["ahead"] = keys, starts, strings, ahead
    made["sample"], made["name"] = samples >> np.uint64(32), np.maximum(names, 1)
    return made


def _name_runs(length: int, groups: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch["key"].to_numpy(), []
            data, bounds = text_bytes(batch["text"])
            for first, last in chunks(bounds):
                own = bounds[first : last + 1] - bounds[first]
                texts, begins, *rest = sampled_runs(data[bounds[first] : bounds[last]], own, length)
                found.append(_runs(keys[first + texts], begins - own[texts], *rest))
            yield from _deal(found, groups)

    return name


def _places(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Which text each listed run is of, its start there, its number of strings and the bytes to its sampled position."""
    values = column.flatten().to_numpy()
    texts = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    return texts, values >> 32, values >> 16 & 0xFFFF, values & 0xFFFF


def shorter_runs(starts: np.ndarray, strings: np.ndarray, ahead: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut runs where the distance to the sampled position passes a multiple of ``width``.

    For each part: its run, start, number of strings and distance, and the start of the bytes common to all such strings.
    """
    least = ahead - strings + 1
    parts = ahead // width - least // width + 1
    run = np.repeat(np.arange(len(starts)), parts)
    low = (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts) + (least // width)[run]) * width
    far = np.minimum(low + width - 1, ahead[run])
    sampled = (starts + ahead)[run]
    return run, sampled - far, far - np.maximum(low, least[run]) + 1, far, sampled - low


def _name_parts(length: int, groups: int, width: int):
    """Name the parts of the open runs."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch["key"].to_numpy(), []
            data, bounds = text_bytes(batch["text"])
            texts, *runs = _places(batch["open"])
            for first, last in chunks(bounds):
                own = slice(*np.searchsorted(texts, [first, last]))
                run, starts, strings, ahead, common = shorter_runs(*(x[own] for x in runs), width)
                text = texts[own][run]
                base = bounds[text] - bounds[first]
                digests = Digests(data[bounds[first] : bounds[last]])
                samples = digests.of(base + common, length - width + 1)
                found.append(_runs(keys[text], starts, strings, ahead, samples, digests.of(base + starts, strings + length - 1)))
            yield from _deal(found, groups)

    return name


def _compare(rows: pa.Table) -> pa.Table:
    """Tell repeated runs from first ones, and of these the open ones, whose sampled bytes have other names too."""
    runs = np.concatenate([np.frombuffer(x.as_buffer(), _RUN) for x in rows["runs"]])
    known, runs = runs[runs["name"] == 0], _sorted(runs[runs["name"] != 0])
    new = _new_names(runs)
    sample = np.cumsum(np.diff(runs["sample"].astype(np.int64), prepend=-1) != 0) - 1
    names = np.bincount(sample[new], minlength=1)
    kinds = np.concatenate([np.where(new, (names[sample] > 1).astype(int), 2), np.full(len(known), 2)]) if len(runs) else np.full(len(known), 2)
    runs = np.concatenate([runs, known])
    runs, kinds = runs[kinds > 0], kinds[kinds > 0]
    order = np.lexsort((runs["start"], runs["key"]))
    runs, kinds = runs[order], kinds[order]
    keys, owners = np.unique(runs["key"], return_inverse=True)
    values = runs["start"].astype(np.int64) << 32 | runs["strings"].astype(np.int64) << 16 | runs["ahead"]

    def listed(kind: int) -> pa.Array:
        ends = np.cumsum(np.bincount(owners[kinds == kind], minlength=len(keys)))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values[kinds == kind]))

    return pa.table({"key": keys, "open": listed(1), "repeated": listed(2)})


def _compared(packed: DataFrame) -> DataFrame:
    """Per document, the runs that are open and those that are repeated."""
    found = packed.groupBy("group").applyInArrow(_compare, _PLACES).groupBy("key")
    merged = found.agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("open", "repeated")))
    return merged.checkpoint()


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            texts, starts, strings, _ = _places(batch["repeated"])
            made = {"n_bytes": np.diff(bounds), "n_removed": [], "n_spans": [], "kept": []}
            for first, last in chunks(bounds):
                base = bounds[first]
                own = bounds[first : last + 1] - base
                part = slice(*np.searchsorted(texts, [first, last]))
                at, n = bounds[texts[part]] - base + starts[part], own[-1] + 1
                change = np.bincount(at, minlength=n) - np.bincount(at + strings[part] + length - 1, minlength=n)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
                inner = own[:-1][own[:-1] < own[1:]]
                begins[inner] = gone[inner]
                for name, marks in (("n_removed", gone), ("n_spans", begins)):
                    made[name].append(np.diff(np.concatenate([[0], np.cumsum(marks)])[own]))
                left = data[base : bounds[last]][~gone].tobytes()
                cuts = np.concatenate([[0], np.cumsum(~gone)])[own].tolist()
                made["kept"] += [left[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *made[n]]) if n != "n_bytes" else made[n], pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")]
            yield pa.RecordBatch.from_arrays([batch["id"], *counts, pa.array(made["kept"], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each finished step drop its shuffle files; its result stands in a checkpoint."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _keyed(documents: DataFrame, id: str, text: str) -> tuple[DataFrame, int]:
    """The texts with a whole number of their own, ``key``, in the order of their ids; and the bytes in all of them."""
    rows = documents.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    ids = rows.groupBy("id").agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("size"))
    found = ids.agg(F.max("rows"), F.sum("size"), F.count("*") - F.count("id")).first()
    if found[0] in (None, 1) and not found[2] and rows.schema["id"].dataType.typeName() in ("byte", "short", "integer", "long"):
        return rows.withColumn("key", F.col("id").cast("bigint")), found[1] or 0
    path = new_run_folder(rows.sparkSession, "texts")
    rows.orderBy(F.asc_nulls_last("id"), "text").withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path), found[1] or 0


def remove_repeated_strings(documents: DataFrame, *, id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which also starts earlier in the corpus.

    Earlier is a smaller id, or an earlier start in the same text.  Strings are
    judged on the texts as given, so overlaps count.  Returns ``id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the other
    bytes, which need not be whole characters.

    Null texts are empty.  Ids of any ordered type will do; null ids come last,
    and rows that share an id are ordered by text, so of repeated rows one stays.
    Other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows, size = _keyed(documents, id, text)
    groups = max(size // GROUP_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with _short_lived_shuffles(spark):
        found = [_compared(rows.select("key", "text").mapInArrow(_name_runs(length, groups), _PACKED))]
        for width in WIDTHS:
            open_runs = found[-1].filter(F.size("open") > 0).select("key", "open")
            found.append(_compared(rows.select("key", "text").join(open_runs, "key").mapInArrow(_name_parts(length, groups, width), _PACKED)))
    repeated = reduce(DataFrame.unionByName, [x.filter(F.size("repeated") > 0).select("key", "repeated") for x in found])
    merged = repeated.groupBy("key").agg(F.flatten(F.collect_list("repeated")).alias("repeated"))
    told = rows.join(merged, "key", "left").select("id", "text", "repeated")
    kind = documents.select(F.col(id).alias("id")).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        kind = kind.add(name, LongType())
    return told.mapInArrow(_remove(length), kind.add("kept", BinaryType()))
