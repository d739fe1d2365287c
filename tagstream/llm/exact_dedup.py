"""Exact deduplication of texts against immutable snapshots of what came before.

Texts are equal when nothing but white space sets them apart.  A snapshot keeps
one row per distinct text, dealt into buckets by digest, with a static
binary-fuse filter for each bucket.  An incoming batch is first grouped on its
own; the filters then screen its digests, and only those they know are joined
with the snapshot's exact digests.  Both grouping steps combine before they
shuffle, so a text that fills a third of the table costs one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.fuse_filter import FuseFilter
from tagstream.llm.words import text_bytes
from tagstream.session import ensure_checkpoint_dir

#: White space that does not tell texts apart.
BLANKS = b" \t\n\v\f\r"

#: Distinct texts in a filter's bucket, about.
BUCKET_KEYS = 100_000

_FILTERS = "bucket bigint, seed bigint, segment bigint, segments bigint, cells binary"


def _text_digest(text: pa.Array) -> pa.Array:
    data, bounds = text_bytes(text)
    digests, sizes = [], []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = data[start:end]
        digests.append(sha256(own.tobytes().translate(None, BLANKS)).digest())
        sizes.append(int(np.count_nonzero((own & 0xC0) != 0x80)))
    return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(sizes, pa.int64())], ["digest", "n_chars"])


def text_digests(documents: DataFrame, id: str, text: str) -> DataFrame:
    """One row per document: ``id``, ``digest`` (SHA-256 without white space) and ``n_chars``."""
    digest = F.arrow_udf(_text_digest, "struct<digest:binary,n_chars:bigint>")
    made = documents.select(F.col(id).alias("id"), digest(F.col(text).cast("string")).alias("made"))
    return made.select("id", "made.digest", "made.n_chars")


def group_batch(digests: DataFrame) -> DataFrame:
    """The distinct texts of a batch: ``digest``, ``size`` and ``best`` (length and id of the row to keep)."""
    best = F.min(F.struct((-F.col("n_chars")).alias("minus_chars"), F.col("id").isNull().alias("no_id"), "id"))
    return digests.groupBy("digest").agg(F.count("*").alias("size"), best.alias("best"))


@dataclass
class Snapshot:
    """Distinct texts seen so far, never changed once made: their rows and the filters over them."""

    classes: DataFrame
    filters: DataFrame
    buckets: int


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    joined = b"".join(x[:8] for x in digests.to_pylist())
    return np.frombuffer(joined, np.uint64)


def _build_filter(rows: pa.Table) -> pa.Table:
    made = FuseFilter.build(_keys(rows["digest"]))
    values = [rows["bucket"][0].as_py(), made.seed, made.segment, made.segments, made.cells.tobytes()]
    return pa.table({name: [x] for name, x in zip(("bucket", "seed", "segment", "segments", "cells"), values, strict=True)})


def make_snapshot(classes: DataFrame) -> Snapshot:
    """Freeze distinct texts (rows of :func:`group_batch`) and build a filter for each bucket of them."""
    spark = classes.sparkSession
    ensure_checkpoint_dir(spark)
    classes = classes.checkpoint()
    buckets = max(classes.count() // BUCKET_KEYS, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    filters = classes.select(_bucket(buckets), "digest").groupBy("bucket").applyInArrow(_build_filter, _FILTERS)
    return Snapshot(classes, filters, buckets)


def _screen(rows: pa.Table, filters: pa.Table) -> pa.Table:
    known = np.zeros(len(rows), bool)
    if len(rows) and len(filters):
        f = filters.to_pylist()[0]
        cells = np.frombuffer(f["cells"], np.uint8)
        known = FuseFilter(f["seed"], f["segment"], f["segments"], cells).contains(_keys(rows["digest"]))
    return pa.table({"digest": rows["digest"], "size": rows["size"], "best": rows["best"], "known": known})


def add_batch(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """The distinct texts of the snapshot and a grouped batch together, sizes and best rows combined."""
    incoming = batch.select(_bucket(snapshot.buckets), "digest", "size", "best").groupBy("bucket")
    schema = batch.select("digest", "size", "best").schema.add("known", "boolean")
    screened = incoming.cogroup(snapshot.filters.groupBy("bucket")).applyInArrow(_screen, schema).checkpoint()
    maybe = screened.filter("known").select("digest", F.col("size").alias("more"), F.col("best").alias("other"))
    merged = snapshot.classes.join(maybe, "digest", "full_outer").select(
        "digest",
        (F.coalesce("size", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("size"),
        F.least("best", "other").alias("best"),
    )
    return merged.unionByName(screened.filter("not known").drop("known"))


def find_copies(digests: DataFrame, classes: DataFrame) -> DataFrame:
    """Every document with its class: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
    shared = classes.select("digest", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"))
    found = digests.join(shared, "digest")
    return found.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def exact_copies(documents: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group equal texts; of each group the longest original, then the smallest id, is kept.

    Half of the rows (by id) make the first snapshot and the others arrive as a
    batch against it, so every digest takes the path of a growing corpus; the
    result does not depend on the split.  Null text counts as empty.  ``id`` is
    of any type that has an order; rows that repeat an id are kept or dropped
    together, and a null id is kept only when its whole group has none of the
    same length.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    digests = text_digests(documents, id, text).checkpoint()
    later = F.pmod(F.xxhash64("id"), F.lit(2)) == 1
    snapshot = make_snapshot(group_batch(digests.filter(~later)))
    classes = add_batch(snapshot, group_batch(digests.filter(later))).checkpoint()
    return find_copies(digests, classes)
