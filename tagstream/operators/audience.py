"""Who posts about the leagues and about a search term, where they live and what else they tag."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.envelope import utc_date
from tagstream.functions.tags import has_whole_tag, hashtag_label, relevant_hashtags, whole_hashtags
from tagstream.operators.envelopes import decode_payloads, valid_envelopes
from tagstream.schemas import FLU, LEAGUES


def author_timezones(statuses: DataFrame) -> DataFrame:
    """The latest known time zone of each author: userID (as text), userTimezone.

    Latest by posting time, then status id, then zone; rows without a zone say nothing.
    """
    zone = F.struct(F.col("created_at"), F.col("id"), F.col("user.time_zone").alias("zone"))
    known = statuses.where(F.col("user.time_zone").isNotNull() & F.col("user.id").isNotNull())
    latest = known.groupBy(F.col("user.id").alias("author")).agg(F.max(zone).alias("latest"))
    return latest.select(F.col("author").cast("string").alias("userID"), F.col("latest.zone").alias("userTimezone"))


def league_timezone_counts(records: DataFrame, statuses: DataFrame, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Valid envelopes per label and author time zone: hashtags, userTimezone, count.

    Messages carry no zone, so it comes from the landed statuses of the same
    author; it is null for authors without one.  Messages are counted per
    author before the join, so a busy author joins as one row per label.
    """
    valid = valid_envelopes(decode_payloads(records))
    counted = valid.groupBy("user_id", hashtag_label("text", tuple(tags)).alias("hashtags")).agg(F.count(F.lit(1)).alias("n"))
    placed = counted.join(author_timezones(statuses), F.col("user_id") == F.col("userID"), "left")
    return placed.groupBy("hashtags", "userTimezone").agg(F.sum("n").alias("count"))


def league_top_authors(records: DataFrame, tags: Iterable[str] = LEAGUES, k: int = 10) -> DataFrame:
    """The ``k`` busiest authors behind each tag: tag, userID, statuses, share, rank.

    ``statuses`` counts distinct status ids, so repeated messages count once;
    ``share`` is their part of all distinct ids holding the tag.  Envelopes
    without a status id or an author are left out.
    """
    valid = valid_envelopes(decode_payloads(records)).where(F.col("id").isNotNull() & F.col("user_id").isNotNull())
    held = valid.select(F.explode(relevant_hashtags("text", tuple(tags))).alias("tag"), F.col("user_id").alias("userID"), "id").distinct()
    totals = held.groupBy(F.col("tag").alias("of")).agg(F.count_distinct("id").alias("total"))
    authors = held.groupBy("tag", "userID").agg(F.count(F.lit(1)).alias("statuses"))
    order = Window.partitionBy("tag").orderBy(F.col("statuses").desc(), F.col("userID"))
    top = authors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, F.col("tag") == F.col("of")).select(
        "tag", "userID", "statuses", (F.col("statuses") / F.col("total")).alias("share"), "rank"
    )


def term_share_by_timezone(statuses: DataFrame, term: str = FLU) -> DataFrame:
    """Weekly share of statuses with ``term`` per author time zone: week, userTimezone, statuses, flu_statuses, share.

    ``week`` is the Monday of the UTC posting date.  Statuses are distinct ids,
    so repeated deliveries change nothing; authors without a zone are left out.
    """
    week = F.date_sub(F.next_day(utc_date("created_at"), "Mon"), 7)
    placed = statuses.where(F.col("user.time_zone").isNotNull())
    per_status = placed.groupBy(week.alias("week"), F.col("user.time_zone").alias("userTimezone"), "id").agg(
        F.max(has_whole_tag("text", (term,))).alias("matched")
    )
    counts = per_status.groupBy("week", "userTimezone").agg(
        F.count("id").alias("statuses"), F.count_if("matched").alias("flu_statuses")
    )
    return counts.withColumn("share", F.col("flu_statuses") / F.col("statuses"))


def companion_tags(statuses: DataFrame, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Distinct statuses per tracked tag and other hashtag beside it: tag, companion, statuses.

    Hashtags compare and show in lower case; a tracked tag can accompany another one.
    """
    found = statuses.where(F.col("text").contains("#")).select("id", whole_hashtags("text").alias("found"))
    held = F.array_compact(F.array(*[F.when(F.array_contains("found", t.lower()), F.lit(t)) for t in tags]))
    beside = found.where(F.size("found") > 1).select("id", "found", F.explode(held).alias("tag"))
    pairs = beside.select("id", "tag", F.explode("found").alias("companion")).where(F.col("companion") != F.lower("tag"))
    return pairs.groupBy("tag", "companion").agg(F.count_distinct("id").alias("statuses"))
