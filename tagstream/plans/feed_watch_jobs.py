"""Jobs that follow posts after they landed: delivery, sessions, counters, hashtags in use.

Those over streams keep their tables in a fresh folder under the session's
checkpoint folder, drain what is present and return the report over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators import delivery, places, popular_tags, timeline
from tagstream.schemas import GEOTAG, LEAGUES, OPEN_POST, STATUS
from tagstream.session import new_run_folder, table_path
from tagstream.sources.topics import topic_log
from tagstream.streaming import erasure, merging
from tagstream.streaming.runner import drain
from tagstream.streaming.tables import read_table


def delivery_audit(spark: SparkSession, tables_dir: str, topic: str = "Twitter", wait_hours: int = 48) -> DataFrame:
    """Every tracked status with its messages: id, created_at, messages (0 if lost), first_appended_at, delay_seconds."""
    root = new_run_folder(spark, "delivery")
    sources = (table_path(tables_dir, name) for name in ("statuses", "receipts"))
    drain(merging.delivery_writer(spark, *sources, f"{root}/table", f"{root}/checkpoint", topic, LEAGUES))
    return delivery.delivery_report(read_table(spark, f"{root}/table", delivery.DELIVERY), wait_hours)


def statuses_after_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed statuses without deleted posts and withdrawn points, which leave the stored files too."""
    root = new_run_folder(spark, "after-notices")
    replaced = erasure.ReplacedParts(f"{root}/table")
    sources = (table_path(tables_dir, name) for name in ("statuses", "notices"))
    drain(erasure.erasing_writer(spark, *sources, f"{root}/table", f"{root}/standing", f"{root}/checkpoint", replaced))
    replaced.erase(spark)
    return read_table(spark, f"{root}/table", STATUS)


def author_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Runs of each author's posts without a longer gap: user_id, started_at, ended_at, statuses."""
    root = new_run_folder(spark, "sessions")
    drain(merging.post_writer(spark, table_path(tables_dir, "statuses"), f"{root}/table", f"{root}/checkpoint"))
    return timeline.author_sessions(read_table(spark, f"{root}/table", merging.POST), gap_minutes)


def counter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each retweet count held: status_id, retweet_count, valid_from, valid_to."""
    root = new_run_folder(spark, "counters")
    drain(merging.counter_writer(spark, table_path(tables_dir, "counter_reads"), f"{root}/table", f"{root}/checkpoint"))
    return timeline.counter_periods(read_table(spark, f"{root}/table", merging.READ))


def hashtag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index from hashtag to statuses, whole: hashtag, id, created_at."""
    root = new_run_folder(spark, "hashtag-index")
    drain(merging.index_writer(spark, table_path(tables_dir, "statuses"), f"{root}/current", f"{root}/index", f"{root}/checkpoint"))
    return read_table(spark, f"{root}/index", merging.INDEX)


def messages_once(spark: SparkSession, tables_dir: str, topic: str = "Twitter", bound_hours: int = 24) -> DataFrame:
    """The topic's records without repeats inside the bound: partition, offset, timestamp, value."""
    root = new_run_folder(spark, "messages-once")
    tables = {name: f"{root}/{name}" for name in ("seen", "handed", "checkpoint")}
    drain(merging.once_writer(spark, **topic_log(spark, tables_dir), **tables, topic=topic, bound_hours=bound_hours))
    return read_table(spark, tables["handed"], merging.HANDED)


def _open_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(OPEN_POST).parquet(table_path(tables_dir, "open_posts"))


def frequent_hashtags(spark: SparkSession, tables_dir: str, one_in: int = 200) -> DataFrame:
    """Hashtags that at least one post in 200 of the open feed holds: hashtag, posts, share."""
    return popular_tags.frequent_hashtags(_open_posts(spark, tables_dir), one_in)


def hashtag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of three or more hashtags that posts of the open feed often hold together: hashtags, size, posts."""
    return popular_tags.hashtag_sets(_open_posts(spark, tables_dir))


def gathering_places(spark: SparkSession, tables_dir: str, radius: float = 200.0, least: int = 10) -> DataFrame:
    """Places where ten or more posts were sent within 200 metres: place_id, lat, lon, points, authors."""
    return places.gathering_places(spark.read.schema(GEOTAG).parquet(table_path(tables_dir, "geotags")), radius, least)
