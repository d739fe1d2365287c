"""Record dumps: print-style lines and raw payload text, in log order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import payloads as pl


def record_line() -> Column:
    """'offset = <offset>, key = <key>, value = <value>' for the record in the current row.

    Key and value are read as UTF-8 (invalid bytes become U+FFFD); a null key
    or value reads ``null``, and newlines inside a payload stay in the line.
    """
    return F.format_string(
        "offset = %d, key = %s, value = %s",
        F.col("offset"),
        pl.readable_text("key"),
        pl.readable_text("value"),
    )


def record_lines(records: DataFrame) -> DataFrame:
    """One print-style line per record: topic, partition, offset, line."""
    return records.select("topic", "partition", "offset", record_line().alias("line"))


def payload_texts(records: DataFrame) -> DataFrame:
    """Every payload as text, unfiltered and unparsed: topic, partition, offset, value."""
    return records.select("topic", "partition", "offset", pl.readable_text("value").alias("value"))


def in_log_order(rows: DataFrame) -> DataFrame:
    """Rows sorted by topic, partition, offset (a range-partitioned sort, no single task)."""
    return rows.orderBy("topic", "partition", "offset")
