"""One current row per status out of all its deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.schemas import STATUS

#: What decides between the copies of a status, most important first; null is lowest.
COPY_ORDER = ("retweet_count", "favorite_count", "created_at", "text", "geo", "source", "user")


def current_rows(deliveries: DataFrame) -> DataFrame:
    """The copy with the largest counters of each id, whole, and the sum of ``deliveries`` of all its copies.

    ``deliveries`` has the columns of a status and a count in ``deliveries``,
    so earlier results and new rows can be combined.  The order covers every
    column, which makes the result independent of how the rows arrive.
    """
    best = F.max(F.struct(*COPY_ORDER)).alias("best")
    found = deliveries.groupBy("id").agg(best, F.sum("deliveries").alias("deliveries"))
    kept = [F.col("id") if c == "id" else F.col(f"best.{c}").alias(c) for c in STATUS.fieldNames()]
    return found.select(*kept, "deliveries")
