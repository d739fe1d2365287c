"""Row filters of the ingest, leaderboard and search jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions import payloads as pl
from tagstream.functions.tags import has_whole_tag
from tagstream.schemas import LEAGUES, MIN_PAYLOAD_BYTES


def track_filter(statuses: DataFrame, keywords: Iterable[str] = LEAGUES) -> DataFrame:
    """Statuses whose text holds one of ``keywords`` as a whole tag, case ignored.

    Null and empty texts are never tracked.  Repeated rows are all kept.
    """
    return statuses.where(has_whole_tag("text", tuple(keywords)))


def payload_length_filter(records: DataFrame, longer_than: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """Records whose payload has strictly more than ``longer_than`` bytes; nothing is decoded."""
    return records.where(pl.is_longer_than("value", longer_than))


def timezone_not_null(table: DataFrame, column: str = "userTimezone") -> DataFrame:
    """Rows with an author time zone; the empty string is a zone and stays."""
    return table.where(F.col(column).isNotNull())


def hashtags_not_null(table: DataFrame, column: str = "hashtags") -> DataFrame:
    """Rows with a label; the empty label '' stays."""
    return table.where(F.col(column).isNotNull())


def topics_filter(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the listed topics, names compared exactly (case included)."""
    names = list(topics)
    if not names:
        raise ValueError("at least one topic is required")
    return records.where(F.col("topic").isin(names))
