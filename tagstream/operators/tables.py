"""Flat tables built from envelopes and statuses, and their previews.

* The **league table** has nine string columns taken from a decoded envelope
  plus its hashtag label; it is what the league leaderboards count.
* The **search table** has fifteen typed columns of a status and its author;
  it is what the time-zone leaderboards count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.tags import hashtag_label
from tagstream.schemas import LEAGUE_TABLE_COLUMNS, LEAGUES, SEARCH_TABLE_COLUMNS


def league_table_columns(tags: Iterable[str] = LEAGUES) -> list[Column]:
    """The nine league-table columns over decoded envelope leaves."""
    return [
        F.col("id").alias("tweetID"),
        F.col("text").alias("tweetText"),
        hashtag_label("text", tuple(tags)).alias("hashtags"),
        F.col("created_at").alias("tweetCreated"),
        F.col("location_lat").alias("userLocationLat"),
        F.col("location_lon").alias("userLocationLon"),
        F.col("user_id").alias("userID"),
        F.col("user_screen_name").alias("userScreen"),
        F.col("user_name").alias("userName"),
    ]


def flatten_envelope(envelopes: DataFrame, tags: Iterable[str] = LEAGUES, keep: Iterable[str] = ()) -> DataFrame:
    """League table of decoded envelopes; ``keep`` names record columns to carry in front."""
    return envelopes.select(*keep, *league_table_columns(tags))


def search_table_columns() -> list[Column]:
    """The fifteen search-table columns over a status, types unchanged."""
    u = F.col("user")
    return [
        F.col("id").alias("tweetID"),
        F.col("text").alias("tweetText"),
        F.col("retweet_count").alias("tweetRetweetCt"),
        F.col("favorite_count").alias("tweetFavoriteCt"),
        F.col("source").alias("tweetSource"),
        F.col("created_at").alias("tweetCreated"),
        u.getField("id").alias("userID"),
        u.getField("screen_name").alias("userScreen"),
        u.getField("name").alias("userName"),
        u.getField("created_at").alias("userCreateDt"),
        u.getField("description").alias("userDesc"),
        u.getField("followers_count").alias("userFollowerCt"),
        u.getField("friends_count").alias("userFriendsCt"),
        u.getField("location").alias("userLocation"),
        u.getField("time_zone").alias("userTimezone"),
    ]


def flatten_status(statuses: DataFrame) -> DataFrame:
    """Search table of statuses: one row per status, nothing filtered."""
    return statuses.select(*search_table_columns())


def table_shape(table: DataFrame) -> DataFrame:
    """One row: n_rows and n_cols of a table."""
    return table.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(table.columns)).cast("int").alias("n_cols")
    )


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def head_rows(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first ``n`` rows in an explicit order (a bounded top-n, never a full sort)."""
    return df.orderBy(*order_by).limit(n)


def first_record(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """The first row in an explicit order; no row when ``df`` is empty."""
    return head_rows(df, 1, order_by)


def log_order() -> list[Column]:
    """Order of records within a topic: partition, then offset."""
    return [F.col("partition").asc(), F.col("offset").asc()]


__all__ = [
    "LEAGUE_TABLE_COLUMNS",
    "SEARCH_TABLE_COLUMNS",
    "first_record",
    "flatten_envelope",
    "flatten_status",
    "head_rows",
    "league_table_columns",
    "log_order",
    "row_count",
    "search_table_columns",
    "table_shape",
]
