"""Jobs over the landed status table.

Each job takes the Spark session and the folder holding the tables, and
returns its result as a DataFrame (nothing is collected).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tagstream.functions import envelope as env
from tagstream.functions.tags import hashtag_label, hashtag_tokens as token_list, relevant_hashtags as tag_list
from tagstream.operators import audience, audit, bursts
from tagstream.operators.envelopes import encode_envelopes as encode
from tagstream.operators.filters import track_filter
from tagstream.operators.tables import flatten_status
from tagstream.plans import leaderboards as lb
from tagstream.schemas import FLU, LEAGUES
from tagstream.session import table_path
from tagstream.sources.statuses import read_statuses


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_statuses(spark, table_path(tables_dir, "statuses"))


def status_league_leaderboard(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Ranks 2 to 6 of league-tag labels among tracked statuses: hashtags, count, rank."""
    return lb.status_league_leaderboard(_statuses(spark, tables_dir), tags)


def tracked_statuses(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """The statuses the ingest filter keeps: id, text."""
    return track_filter(_statuses(spark, tables_dir), tuple(tags)).select("id", "text")


def status_labels(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Every status with its league label: id, hashtags ('' without a tag, null without text)."""
    return _statuses(spark, tables_dir).select("id", hashtag_label("text", tuple(tags)).alias("hashtags"))


def hashtag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status with its distinct '#' tokens, sorted: id, tokens."""
    return _statuses(spark, tables_dir).select("id", token_list("text").alias("tokens"))


def relevant_hashtags(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Every status with the league tags it holds exactly, sorted: id, tags."""
    return _statuses(spark, tables_dir).select("id", tag_list("text", tuple(tags)).alias("tags"))


def format_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status time as envelope text: id, created_text."""
    return _statuses(spark, tables_dir).select("id", env.format_created_at("created_at").alias("created_text"))


def envelope_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status point as envelope coordinates: id, lat, lon ("0" without a point)."""
    loc = env.location_struct("geo")
    return _statuses(spark, tables_dir).select("id", loc.getField("lat").alias("lat"), loc.getField("lon").alias("lon"))


def encode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status as the envelope message ingest would publish: id, value."""
    return encode(_statuses(spark, tables_dir))


def daily_league_counts(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Tracked statuses per UTC posting day and label: day, hashtags, count."""
    return lb.daily_league_counts(_statuses(spark, tables_dir), tags)


def ingest_rate(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Deliveries and tracked statuses per 5-second ingest batch of posting time, with the rate per second."""
    return lb.ingest_rate(_statuses(spark, tables_dir), tuple(tags))


def repeated_status_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once: id, copies, versions, max_retweet_count."""
    return audit.repeated_status_ids(_statuses(spark, tables_dir))


def distinct_authors_per_label_approx(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Estimated distinct authors per league label among tracked statuses: hashtags, authors."""
    return lb.distinct_authors_per_label(_statuses(spark, tables_dir), tags)


def flatten_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status as a row of the fifteen-column search table."""
    return flatten_status(_statuses(spark, tables_dir))


def flu_share_by_timezone(spark: SparkSession, tables_dir: str, term: str = FLU) -> DataFrame:
    """Weekly share of statuses with ``term`` per author time zone: week, userTimezone, statuses, flu_statuses, share."""
    return audience.term_share_by_timezone(_statuses(spark, tables_dir), term)


def league_companion_tags(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Statuses per tracked tag and other hashtag beside it, to choose what to track next: tag, companion, statuses."""
    return audience.companion_tags(_statuses(spark, tables_dir), tuple(tags))


def league_bursts(spark: SparkSession, tables_dir: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Runs of hours in which a league tag is in a burst, such as game nights: tag, started_at, ended_at, statuses."""
    return bursts.tag_bursts(_statuses(spark, tables_dir), tags)
