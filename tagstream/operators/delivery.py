"""Whether and when tracked statuses reached a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is known of a status: when it was posted, or how many messages were appended at one moment.
DELIVERY = "id bigint, posted_at timestamp, appended_at timestamp, messages bigint"


def merged_deliveries(rows: DataFrame) -> DataFrame:
    """One row per status with its earliest posting time, and one per status and time of appending."""
    return rows.groupBy("id", "appended_at").agg(F.min("posted_at").alias("posted_at"), F.sum("messages").alias("messages"))


def delivery_report(rows: DataFrame, wait_hours: int = 48) -> DataFrame:
    """Every posted status with the messages appended at most ``wait_hours`` after it.

    ``rows`` come from :func:`merged_deliveries`.  Columns id, created_at,
    messages, first_appended_at and delay_seconds; a status without a message
    has 0 and nulls.
    """
    posted = rows.filter(F.col("posted_at").isNotNull()).select("id", F.col("posted_at").alias("created_at"))
    appended = rows.filter(F.col("appended_at").isNotNull()).select(F.col("id").alias("status"), "appended_at", "messages")
    in_time = F.unix_micros("appended_at") - F.unix_micros("created_at") <= wait_hours * 3_600_000_000
    found = posted.join(appended, (F.col("id") == F.col("status")) & in_time, "left").groupBy("id", "created_at")
    counted = found.agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"), F.min("appended_at").alias("first_appended_at"))
    delay = (F.unix_micros("first_appended_at") - F.unix_micros("created_at")) / 1_000_000
    return counted.withColumn("delay_seconds", delay)


def lost_statuses(rows: DataFrame, wait_hours: int = 48) -> DataFrame:
    """The statuses given up so far: no message came, and the latest event seen is ``wait_hours`` past their posting."""
    latest = rows.agg(F.max(F.greatest("posted_at", "appended_at"))).first()[0]
    waited = F.unix_micros(F.lit(latest).cast("timestamp")) - F.unix_micros("created_at") > wait_hours * 3_600_000_000
    return delivery_report(rows, wait_hours).filter((F.col("messages") == 0) & waited).select("id", "created_at")
