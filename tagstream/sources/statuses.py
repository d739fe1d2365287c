"""Sources of landed statuses, batch and streaming.

Statuses are always read with the declared ``STATUS`` schema: the live feed
lands them as Parquet or JSON files in a folder, and an inferred schema would
drift with whatever fields the first files happen to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.schemas import FEED_LINE, STATUS
from tagstream.sources.paths import stream_path


def read_statuses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The landed status table at ``path`` (Parquet or JSON)."""
    return spark.read.format(fmt).schema(STATUS).load(path)


def status_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Statuses landing in ``path`` as an unbounded stream (Parquet or JSON files).

    Each micro-batch picks up the files that arrived since the last one; the
    query's checkpoint records which files were taken, so a restart neither
    loses nor repeats a file.
    """
    reader = spark.readStream.format(fmt).schema(STATUS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(path))


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines (line_id, received_at, value) stored as Parquet."""
    return spark.read.schema(FEED_LINE).parquet(path)


def feed_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(FEED_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def event_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events of the feed with a declared ``schema`` (receipts, counter reads) arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
