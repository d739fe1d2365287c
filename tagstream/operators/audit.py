"""Delivery audits: repeated messages, repeated status ids, offset ranges.

Delivery is at-least-once, so topics hold repeated messages and the landed
status table holds repeated rows.  These reports measure that without
removing anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def repeated_messages(records: DataFrame) -> DataFrame:
    """Payloads held by two or more records, compared byte for byte.

    Columns value, copies, first_offset, last_offset (smallest and largest
    offset among the copies, across partitions).  Null payloads are ignored.
    """
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )


def _leaves(col: Column, dtype: DataType) -> list[Column]:
    """Every leaf of a column with a null marker for it and for each enclosing struct."""
    out = [col.isNull()]
    if isinstance(dtype, StructType):
        for field in dtype.fields:
            out.extend(_leaves(col.getField(field.name), field.dataType))
    else:
        out.append(col)
    return out


def row_fingerprint(df: DataFrame) -> Column:
    """A 96-bit fingerprint of every column of a row, nested fields and nulls included.

    Two independent hashes run over every leaf of the row and a null marker
    for each leaf and struct (hashing skips nulls, so the markers keep
    ``(null, 'a')`` and ``('a', null)`` apart).  An accidental match between
    two different rows of one id has a chance of about one in 2**96.
    """
    parts = [p for field in df.schema.fields for p in _leaves(F.col(field.name), field.dataType)]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def repeated_status_ids(statuses: DataFrame) -> DataFrame:
    """Status ids delivered more than once.

    Columns id, copies (rows with the id), versions (distinct rows among
    them, every column compared, nulls equal to nulls) and max_retweet_count.
    Only an id, a fingerprint and a counter per row cross the shuffle, never
    the text; exact repeats collapse in the partial aggregation before it.
    """
    per_version = statuses.select(
        "id", row_fingerprint(statuses).alias("fp"), "retweet_count"
    ).groupBy("id", "fp").agg(
        F.count(F.lit(1)).alias("n"), F.max("retweet_count").alias("max_rc")
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.max("max_rc").alias("max_retweet_count"),
        )
        .where(F.col("copies") >= 2)
        .select("id", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"), "max_retweet_count")
    )


def topic_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic and partition with records: first_offset, last_offset, records.

    Offsets may have gaps, so records can be fewer than the range's width.
    Payloads are never read: the scan is pruned to three columns.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
    )
