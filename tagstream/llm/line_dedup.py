"""Drop lines that many documents repeat, keeping each in one document.

Two Bloom filters of fixed size hold the hashes of lines seen once and of those
seen twice or more; only lines that the second one knows are suspected repeats,
and only their digests are shuffled to count exactly in how many documents each
stands.  A filter too full for its input lets more lines through to the exact
count, which alone decides, so results never depend on the filter's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.words import text_bytes
from tagstream.session import ensure_checkpoint_dir

#: White space cut from both ends of a line before it is compared.
BLANKS = b" \t\n\v\f\r"
_LOWER = bytes(range(256)).lower()

#: Bits of each filter; 10 or more per distinct line let few unique lines through.
FILTER_BITS = 1 << 25

#: Most filters merged at once, however many files the input has.
FILTER_TASKS = 2048

SUSPECTS = "array<binary>"
KEPT = "struct<text:string,n_lines:bigint,n_dropped:bigint>"


def line_key(line: bytes) -> bytes:
    """What two lines of UTF-8 must share to count as repeats: trimmed, A-Z as a-z."""
    return line.strip(BLANKS).translate(_LOWER)


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def _has_chars(key: bytes, n: int) -> bool:
    return len(key) >= n and (key.isascii() or len(key) >= 4 * n or len(key.decode()) >= n)


def _lines(texts: pa.Array) -> Iterator[list[bytes]]:
    """The lines of each text; null is one empty line."""
    data, bounds = text_bytes(texts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield data[start:end].tobytes().split(b"\n")


def _long_keys(lines: list[bytes], min_chars: int) -> list[bytes]:
    keys = {line_key(line) for line in lines if len(line) >= min_chars}
    return [key for key in keys if _has_chars(key, min_chars)]


def _slots(keys: list[bytes], bits: int) -> np.ndarray:
    """Two bit positions for each key."""
    hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
    mask = np.uint64(bits - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32)) & mask]).astype(np.int64)


def seen_twice(documents: DataFrame, text: str, min_chars: int, bits: int) -> np.ndarray:
    """Bits of the twice-seen filter over the long lines of all documents."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for lines in _lines(batch.column(0)):
                slots = _slots(_long_keys(lines, min_chars), bits)
                repeated = once[slots].all(axis=0)
                twice[slots[:, repeated]] = True
                once[slots] = True
        packed = [pa.array([np.packbits(x).tobytes()], pa.binary()) for x in (once, twice)]
        yield pa.RecordBatch.from_arrays(packed, ["once", "twice"])

    def merge(a, b):
        (once_a, twice_a), (once_b, twice_b) = ([np.frombuffer(x, np.uint8) for x in pair] for pair in (a, b))
        return (once_a | once_b).tobytes(), (twice_a | twice_b | (once_a & once_b)).tobytes()

    filters = documents.select(F.col(text).cast("string")).coalesce(FILTER_TASKS).mapInArrow(fill, "once binary, twice binary")
    empty = bytes(bits // 8)
    _, twice = filters.rdd.map(tuple).treeAggregate((empty, empty), merge, merge, depth=5)
    return np.frombuffer(twice, np.uint8)


def drop_repeated_lines(
    documents: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    min_chars: int = 20,
    min_documents: int = 3,
    filter_bits: int = FILTER_BITS,
    output: str = "lines",
) -> DataFrame:
    """Add a struct column: the kept ``text``, ``n_lines`` before dropping and ``n_dropped``.

    Lines whose key has ``min_chars`` characters and stands in ``min_documents``
    rows stay only in the row with the largest id.  Null or empty text is one
    empty line.  Rows that share an id are separate documents but keep or lose
    a line together; null ids count as the smallest.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    known = spark.sparkContext.broadcast(seen_twice(documents, text, min_chars, filter_bits))

    def suspects(texts: pa.Array) -> pa.Array:
        bits, found = known.value, []
        for lines in _lines(texts):
            keys = _long_keys(lines, min_chars)
            slots = _slots(keys, filter_bits)
            maybe = ((bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1).all(axis=0)
            found.append([_digest(keys[i]) for i in np.flatnonzero(maybe)])
        return pa.array(found, pa.list_(pa.binary()))

    def keep(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for lines, digests in zip(_lines(texts), dropped, strict=True):
            gone = set(digests.as_py() or ())
            left = lines
            if gone:
                left = [x for x in lines if len(x) < min_chars or _digest(line_key(x)) not in gone]
            kept.append(b"\n".join(left))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])

    found = F.arrow_udf(suspects, SUSPECTS)(F.col(text).cast("string"))
    held = documents.select(F.col(id).alias("_id"), F.explode(found).alias("_line")).checkpoint()
    repeated = held.groupBy("_line").agg(F.count("*").alias("_n"), F.max("_id").alias("_keeper"))
    repeated = repeated.filter(F.col("_n") >= min_documents).drop("_n").checkpoint()
    gone = held.join(repeated, "_line").filter(~F.col("_id").eqNullSafe(F.col("_keeper")))
    gone = gone.groupBy("_id").agg(F.collect_set("_line").alias("_gone"))
    joined = documents.join(gone, documents[id].eqNullSafe(gone["_id"]), "left")
    return joined.withColumn(output, F.arrow_udf(keep, KEPT)(documents[text].cast("string"), F.col("_gone"))).drop("_id", "_gone")
