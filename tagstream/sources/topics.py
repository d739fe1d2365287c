"""Topic logs: read, subscribe and publish, over Kafka or over files.

A topic log is reached through a *transport*:

* ``files``: a folder (or file) of Parquet records with the columns of a
  log source (key, value, topic, partition, offset, timestamp,
  timestampType), holding one or many topics.  Writes append the columns a
  log sink takes (key, value, topic).  This is what runs without a broker.
* ``kafka``: Spark's Kafka source and sink, for deployment.  It needs the
  Kafka connector on the classpath and a ``bootstrap_servers`` string.

Replays read "up to the offsets present when the job starts": a batch read
of files is bounded by the listing it makes, and a batch Kafka read pins
``endingOffsets=latest`` when the query starts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.filters import topics_filter
from tagstream.schemas import RECORD
from tagstream.session import table_path
from tagstream.sources.paths import stream_path

#: Session setting with the brokers that hold the topics; without it, jobs read topics from the tables folder.
SERVERS = "spark.tagstream.kafka.servers"

RECORD_COLUMNS = [f.name for f in RECORD.fields]


def topic_log(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Location and transport of the log that the session's jobs read."""
    servers = spark.conf.get(SERVERS, None)
    if servers:
        return {"location": servers, "transport": "kafka"}
    return {"location": table_path(tables_dir, "topic_records"), "transport": "files"}


def kafka_options(
    bootstrap_servers: str, topics: Iterable[str], starting: str = "earliest", min_partitions: int | None = None
) -> dict[str, str]:
    """Options of a Kafka read of ``topics`` from ``starting`` offsets.

    ``min_partitions`` lets Spark split a topic partition's offset range over
    several tasks when the topic has fewer partitions than the cluster has
    task slots (the parsing that follows is CPU-heavy).
    """
    names = list(topics)
    if not names:
        raise ValueError("at least one topic is required")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(names),
        "startingOffsets": starting,
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def _records(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) for c in RECORD_COLUMNS])


def topic_scan(
    spark: SparkSession,
    location: str,
    topics: Iterable[str] = ("Twitter",),
    transport: str = "files",
    min_partitions: int | None = None,
) -> DataFrame:
    """All records of ``topics`` present when the read starts, as a batch.

    ``location`` is a records folder for ``files`` or the bootstrap servers
    for ``kafka``.  Nothing is filtered beyond the topic: repeated messages
    and bad payloads are all returned.
    """
    names = list(topics)
    if transport == "files":
        return topics_filter(_records(spark.read.schema(RECORD).parquet(location)), names)
    if transport == "kafka":
        opts = kafka_options(location, names, "earliest", min_partitions)
        opts["endingOffsets"] = "latest"
        return _records(spark.read.format("kafka").options(**opts).load())
    raise ValueError(f"unknown transport {transport!r}")


def topic_subscribe(
    spark: SparkSession,
    location: str,
    topics: Iterable[str] = ("Twitter", "testtopic"),
    transport: str = "files",
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    kafka_extra: dict[str, str] | None = None,
) -> DataFrame:
    """Records of ``topics`` as an unbounded stream.

    Only the listed topics are read.  Where the stream resumes is kept in the
    query's checkpoint, one per consumer (see the streaming consumers).  A
    ``files`` subscription starts at the beginning of the log; a ``kafka``
    one at the earliest offsets when its checkpoint is new.  ``kafka_extra``
    adds source options, such as ``maxOffsetsPerTrigger`` to bound each
    micro-batch.
    """
    names = list(topics)
    if transport == "files":
        reader = spark.readStream.schema(RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return topics_filter(_records(reader.parquet(stream_path(location))), names)
    if transport == "kafka":
        opts = kafka_options(location, names, "earliest", min_partitions)
        opts.update(kafka_extra or {})
        return _records(spark.readStream.format("kafka").options(**opts).load())
    raise ValueError(f"unknown transport {transport!r}")


def message_columns(messages: DataFrame) -> DataFrame:
    """The columns a log sink takes: key, value, topic."""
    return messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.col("topic"))


def topic_write(messages: DataFrame, location: str, transport: str = "files") -> None:
    """Append keyless messages (key, value, topic) to a topic log, as a batch.

    ``files`` appends Parquet files to the records folder ``location``;
    ``kafka`` publishes to the brokers ``location`` (at-least-once).
    """
    out = message_columns(messages)
    if transport == "files":
        out.write.mode("append").parquet(location)
    elif transport == "kafka":
        out.write.format("kafka").option("kafka.bootstrap.servers", location).save()
    else:
        raise ValueError(f"unknown transport {transport!r}")
