"""Small hand-made statuses and topic records for tests.

Every post, author and payload here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagstream.schemas import FEED_LINE, RECORD, STATUS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def user(uid: int = 7, time_zone: str | None = "Berlin", **extra) -> dict:
    base = {
        "id": uid,
        "name": f"Name {uid}",
        "screen_name": f"user_{uid}",
        "profile_image_url": f"https://img.example.com/{uid}.png",
        "created_at": ts("2015-01-01 00:00:00"),
        "description": "made-up author",
        "followers_count": 10,
        "friends_count": 3,
        "location": "Nowhere",
        "time_zone": time_zone,
    }
    base.update(extra)
    return base


def status(
    sid: int,
    text: str | None,
    created: str = "2017-12-09 03:04:05",
    retweets: int = 0,
    favorites: int = 0,
    geo: tuple[float, float] | None = None,
    author: dict | None = None,
) -> dict:
    return {
        "id": sid,
        "text": text,
        "created_at": ts(created),
        "retweet_count": retweets,
        "favorite_count": favorites,
        "source": "web",
        "geo": None if geo is None else {"lat": geo[0], "lon": geo[1]},
        "user": author or user(),
    }


def statuses(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, STATUS)


def record(value: bytes | None, offset: int, partition: int = 0, topic: str = "Twitter", key: bytes | None = None) -> dict:
    return {
        "key": key,
        "value": value,
        "topic": topic,
        "partition": partition,
        "offset": offset,
        "timestamp": ts("2017-12-09 03:04:06"),
        "timestampType": 0,
    }


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, RECORD)


def feed_lines(spark: SparkSession, values: list[str]) -> DataFrame:
    rows = [{"line_id": i, "received_at": ts("2017-12-09 03:04:06"), "value": v} for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LINE)


def envelope_json(text: str | None = "go #NFL", sid: str = "9007199254740993", **over) -> bytes:
    import json

    env = {
        "user": {"id": "7", "name": "Sam", "screen_name": "user_7", "profile_image_url": "https://img.example.com/7.png"},
        "location": {"lat": "0", "lon": "0"},
        "id": sid,
        "created_at": "Sat Dec 09 03:04:05 UTC 2017",
        "text": text,
    }
    env.update(over)
    return json.dumps(env, separators=(",", ":"), ensure_ascii=False).encode("utf-8")
