"""Jobs that turn raw feed lines into the status table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.feed import STATUS_COLUMNS, classify_feed_lines
from tagstream.session import new_run_folder, table_path
from tagstream.sources.statuses import read_feed_lines


def materialise_feed(lines: DataFrame, path: str) -> DataFrame:
    """Parse feed lines once, write them to ``path`` split by kind, and return them.

    ``kind=post`` is the status table (with line_id), ``kind=quarantined``
    the malformed lines with line_id, reason and value, ``kind=control`` the
    line ids of keep-alives and control objects.
    """
    classified = classify_feed_lines(lines)
    written = classified.select(
        "kind",
        "line_id",
        *STATUS_COLUMNS,
        "reason",
        F.when(F.col("kind") == F.lit("quarantined"), F.col("value")).alias("value"),
    )
    written.write.partitionBy("kind").parquet(path)
    return lines.sparkSession.read.schema(written.schema).parquet(path)


def feed_statuses(feed: DataFrame) -> DataFrame:
    """The status table of a materialised feed."""
    return feed.where(F.col("kind") == "post").select(*STATUS_COLUMNS)


def quarantined_part(feed: DataFrame) -> DataFrame:
    """The quarantined lines of a materialised feed: line_id, reason, value."""
    return feed.where(F.col("kind") == "quarantined").select("line_id", "reason", "value")


def feed_counts(feed: DataFrame) -> DataFrame:
    """One row: posts, control and quarantined lines of a materialised feed."""
    kind = F.col("kind")
    return feed.agg(
        F.count_if(kind == "post").alias("posts"),
        F.count_if(kind == "control").alias("control"),
        F.count_if(kind == "quarantined").alias("quarantined"),
    )


def feed_to_statuses(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse the feed into the nested status table (written as Parquet) and return it.

    Control lines give no row; malformed lines are kept aside with a reason.
    Under ``out`` (a fresh folder by default): ``lines`` holds the parsed
    feed split by kind, and ``counts`` one row of posts, control and
    quarantined line counts.
    """
    out = out or new_run_folder(spark, "feed")
    feed = materialise_feed(read_feed_lines(spark, table_path(tables_dir, "feed_lines")), f"{out}/lines")
    feed_counts(feed).write.parquet(f"{out}/counts")
    return feed_statuses(feed)


def feed_line_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """How the feed's lines split: posts, control lines, quarantined lines (one row)."""
    out = out or new_run_folder(spark, "feed")
    return feed_counts(materialise_feed(read_feed_lines(spark, table_path(tables_dir, "feed_lines")), f"{out}/lines"))


def feed_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Malformed feed lines set aside by parsing: line_id, reason, value.

    Reasons: not_json, bad_id, bad_created_at, bad_user, bad_counter.
    """
    out = out or new_run_folder(spark, "feed")
    return quarantined_part(materialise_feed(read_feed_lines(spark, table_path(tables_dir, "feed_lines")), f"{out}/lines"))
