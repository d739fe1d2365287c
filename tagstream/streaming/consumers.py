"""Continuous consumers of topic logs and of the landed status stream.

Every consumer owns one checkpoint folder; restarting it on the same
checkpoint resumes exactly where it stopped.  Outputs are one of:

* an **append file sink** (Parquet): Spark's file sink records each batch in
  the folder's ``_spark_metadata`` commit log and readers see only
  committed files, so a re-run batch never shows twice;
* a **full table** replaced after every batch, for running aggregates in
  complete mode (at most one row per label or zone, so the table is small);
* a **current table** of which a batch replaces only the parts it changes.

Both kinds of table are read with :func:`tagstream.streaming.tables.read_table`,
which finds a complete table at any moment.

Invalid payloads go to a quarantine folder through their own query and
checkpoint, so a bad message never stops the main output.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagstream.functions.tags import has_whole_tag, hashtag_label
from tagstream.operators.envelopes import decode_payloads, quarantined, reencode_envelope, valid_envelopes
from tagstream.operators.feed import STATUS_COLUMNS, classify_feed_lines, feed_quarantine
from tagstream.operators.tables import flatten_envelope
from tagstream.operators.current import current_rows
from tagstream.schemas import CURRENT_STATUS, FLU, LEAGUES
from tagstream.sources.statuses import feed_line_stream, status_stream
from tagstream.sources.topics import topic_subscribe
from tagstream.streaming.tables import create_table, has_batch, read_table, replace_parts

# Ids hold milliseconds above 22 lower bits; ids that agree above this many bits were posted within 19 hours.
PART_BITS = 48

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "value", "reason"]


def append_parquet(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """An exactly-once append of a stream to a Parquet folder (not yet started)."""
    return df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode(
        "append"
    )


def full_table(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """A running aggregate whose whole table is replaced after every batch."""
    create_table(df.sparkSession, path)

    def replace(batch: DataFrame, batch_id: int) -> None:
        replace_parts(batch.withColumn("part", F.lit(0).cast("bigint")), path, batch_id)

    return df.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)


def topic_sink(messages: DataFrame, location: str, checkpoint: str, transport: str = "files") -> DataStreamWriter:
    """Publish a stream of messages (key, value, topic) to a topic log (not yet started).

    ``files`` appends to the records folder ``location`` exactly once;
    ``kafka`` sends to the brokers ``location``, at least once.
    """
    if transport == "files":
        return append_parquet(messages, location, checkpoint)
    if transport == "kafka":
        return (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", location)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
    raise ValueError(f"unknown transport {transport!r}")


def consumer_checkpoint(root: str, consumer: str) -> str:
    """The checkpoint folder of a named consumer under ``root``."""
    return f"{root.rstrip('/')}/{consumer}"


# --- plain subscriptions -------------------------------------------------------


def subscription_writer(
    spark: SparkSession,
    location: str,
    sink: str,
    checkpoints: str,
    consumer: str,
    topics: Iterable[str] = ("Twitter", "testtopic"),
    max_files_per_trigger: int | None = None,
    transport: str = "files",
) -> DataStreamWriter:
    """Land every record of ``topics`` once in ``sink``, under the named consumer's checkpoint.

    Nothing is parsed, filtered or de-duplicated: a message sent twice lands
    at both offsets.
    """
    records = topic_subscribe(spark, location, topics, transport, max_files_per_trigger)
    landed = records.select("topic", "partition", "offset", "key", "value", "timestamp")
    return append_parquet(landed, sink, consumer_checkpoint(checkpoints, consumer))


# --- decoded topics --------------------------------------------------------------


def decoded_stream(
    spark: SparkSession,
    location: str,
    topic: str,
    max_files_per_trigger: int | None = None,
    transport: str = "files",
    keep_parsed: bool = False,
) -> DataFrame:
    """Records of ``topic`` past the length guard, with reason and envelope leaves.

    ``location`` is a records folder (``files``) or the bootstrap servers
    (``kafka``).
    """
    records = topic_subscribe(spark, location, [topic], transport, max_files_per_trigger)
    return decode_payloads(records, keep_parsed=keep_parsed)


def quarantine_writer(decoded: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """Append invalid payloads with their reason to a quarantine folder."""
    return append_parquet(quarantined(decoded).select(*QUARANTINE_COLUMNS), sink, checkpoint)


def league_table_writers(
    spark: SparkSession,
    location: str,
    table_sink: str,
    quarantine_sink: str,
    checkpoints: str,
    topic: str = "Twitter",
    tags: Iterable[str] = LEAGUES,
    max_files_per_trigger: int | None = None,
    transport: str = "files",
) -> list[DataStreamWriter]:
    """Flatten a topic's valid envelopes into the league table folder, and quarantine the rest."""
    decoded = decoded_stream(spark, location, topic, max_files_per_trigger, transport)
    table = flatten_envelope(valid_envelopes(decoded), tuple(tags), keep=("partition", "offset"))
    return [
        append_parquet(table, table_sink, consumer_checkpoint(checkpoints, "league-table")),
        quarantine_writer(decoded, quarantine_sink, consumer_checkpoint(checkpoints, "league-table-quarantine")),
    ]


def relay_writers(
    spark: SparkSession,
    location: str,
    target_sink: str,
    quarantine_sink: str,
    checkpoints: str,
    topic: str = "Twitter",
    target_topic: str = "Twitter-replay",
    max_files_per_trigger: int | None = None,
    transport: str = "files",
    target_transport: str = "files",
) -> list[DataStreamWriter]:
    """Relay a topic's valid envelopes to another topic, keeping only the envelope fields."""
    decoded = decoded_stream(spark, location, topic, max_files_per_trigger, transport, keep_parsed=True)
    messages = valid_envelopes(decoded).select(
        F.lit(None).cast("binary").alias("key"),
        reencode_envelope(F.col("envelope")).alias("value"),
        F.lit(target_topic).alias("topic"),
    )
    return [
        topic_sink(messages, target_sink, consumer_checkpoint(checkpoints, "relay"), target_transport),
        quarantine_writer(decoded, quarantine_sink, consumer_checkpoint(checkpoints, "relay-quarantine")),
    ]


def label_count_writers(
    spark: SparkSession,
    location: str,
    counts_sink: str,
    quarantine_sink: str,
    checkpoints: str,
    topic: str = "Twitter",
    tags: Iterable[str] = LEAGUES,
    max_files_per_trigger: int | None = None,
    transport: str = "files",
) -> list[DataStreamWriter]:
    """Running label counts of a topic (full table after every batch), and its quarantine."""
    decoded = decoded_stream(spark, location, topic, max_files_per_trigger, transport)
    counts = (
        valid_envelopes(decoded)
        .select(hashtag_label("text", tuple(tags)).alias("hashtags"))
        .where(F.col("hashtags").isNotNull())
        .groupBy("hashtags")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return [
        full_table(counts, counts_sink, consumer_checkpoint(checkpoints, "label-counts")),
        quarantine_writer(decoded, quarantine_sink, consumer_checkpoint(checkpoints, "label-counts-quarantine")),
    ]


# --- status streams ----------------------------------------------------------------


def landing_writer(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Land status files arriving in ``source`` into the Parquet status table ``sink``, each row once."""
    return append_parquet(status_stream(spark, source, fmt, max_files_per_trigger), sink, checkpoint)


def current_status_writer(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    part_bits: int = PART_BITS,
) -> DataStreamWriter:
    """Keep one current row per status in ``table``, with the number of its deliveries.

    Ids rise with posting time, so a part of the table is a range of ids and a
    batch rewrites only the days that its statuses were posted on, however late
    they come.
    """
    create_table(spark, table)
    part = F.coalesce(F.shiftright("id", part_bits), F.lit(0)).cast("bigint").alias("part")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if has_batch(session, table, batch_id):
            return
        changed = {r["part"] for r in batch.select(part).distinct().collect()}
        stored = read_table(session, table, CURRENT_STATUS, changed)
        rows = current_rows(stored.unionByName(batch.withColumn("deliveries", F.lit(1).cast("bigint"))))
        replace_parts(rows.repartitionByRange("id").select("*", part), table, batch_id)

    stream = status_stream(spark, source, fmt, max_files_per_trigger)
    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)


def timezone_count_writer(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    term: str = FLU,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Running counts of ``term`` statuses per author time zone, every delivery counted."""
    statuses = status_stream(spark, source, fmt, max_files_per_trigger)
    counts = (
        statuses.where(has_whole_tag("text", (term,)))
        .select(F.col("user.time_zone").alias("userTimezone"))
        .where(F.col("userTimezone").isNotNull())
        .groupBy("userTimezone")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return full_table(counts, sink, checkpoint)


def windowed_label_count_writer(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    tags: Iterable[str] = LEAGUES,
    window: str = "1 hour",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Event-time counts of tracked statuses per window and label, the full table after every batch.

    Every status counts in its window, however late it arrives; ``latest`` is
    the latest posting time in the window.  State holds one row per window
    and label.
    """
    tags = tuple(tags)
    statuses = status_stream(spark, source, fmt, max_files_per_trigger)
    counts = (
        statuses.where(has_whole_tag("text", tags))
        .select("created_at", hashtag_label("text", tags).alias("hashtags"))
        .groupBy(F.window("created_at", window).alias("w"), "hashtags")
        .agg(F.count(F.lit(1)).alias("count"), F.max("created_at").alias("latest"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "hashtags",
            "count",
            "latest",
        )
    )
    return full_table(counts, sink, checkpoint)


def feed_landing_writers(
    spark: SparkSession,
    source: str,
    sink: str,
    quarantine_sink: str,
    checkpoints: str,
    max_files_per_trigger: int | None = None,
) -> list[DataStreamWriter]:
    """Land feed lines as status rows (with line_id), and malformed lines in quarantine."""
    classified = classify_feed_lines(feed_line_stream(spark, source, max_files_per_trigger))
    posts = classified.where(F.col("kind") == F.lit("post")).select("line_id", *STATUS_COLUMNS)
    return [
        append_parquet(posts, sink, consumer_checkpoint(checkpoints, "feed-posts")),
        append_parquet(feed_quarantine(classified), quarantine_sink, consumer_checkpoint(checkpoints, "feed-quarantine")),
    ]
