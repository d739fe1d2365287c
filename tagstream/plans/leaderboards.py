"""The leaderboards, as DataFrame-to-DataFrame pipelines.

* League leaderboard: topic records -> length guard -> envelope decode ->
  league table -> label counts -> top six -> drop the first by position
  (the charted ranks 2 to 6).  One shuffle, of partial counts.
* Status league leaderboard: the same ranking straight from landed
  statuses, keeping the rows ingest would publish.
* Time-zone leaderboard: statuses -> newest ``n`` matches of a term ->
  search table -> non-null zones -> counts -> top ten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.envelope import utc_date
from tagstream.functions.tags import has_whole_tag, hashtag_label
from tagstream.operators.envelopes import decode_payloads, valid_envelopes
from tagstream.operators.filters import hashtags_not_null, timezone_not_null, track_filter
from tagstream.operators.ranking import rank_all, top_k, top_k_without, value_counts, count_order
from tagstream.operators.search import best_copies, newest_matches
from tagstream.operators.tables import flatten_envelope, flatten_status
from tagstream.schemas import FLU, LEAGUES

# Labels on the chart: the top six, of which the first is dropped.
CHART_SIZE = 6


def league_table(records: DataFrame, tags: Iterable[str] = LEAGUES, keep: Iterable[str] = ()) -> DataFrame:
    """The nine-column league table of a topic's valid envelopes."""
    return flatten_envelope(valid_envelopes(decode_payloads(records)), tuple(tags), keep=tuple(keep))


def hashtag_counts(table: DataFrame) -> DataFrame:
    """Rows per label (the empty label included): hashtags, count."""
    return value_counts(hashtags_not_null(table), "hashtags")


def league_leaderboard_from_table(table: DataFrame, k: int = CHART_SIZE, drop_empty: bool = False) -> DataFrame:
    """Ranks 2 to ``k`` of the label counts, or the top ``k`` without '' when ``drop_empty``."""
    counts = hashtag_counts(table)
    if drop_empty:
        return top_k_without(counts, "hashtags", k, "")
    return top_k(counts, "hashtags", k, skip=1)


def league_leaderboard(
    records: DataFrame, tags: Iterable[str] = LEAGUES, k: int = CHART_SIZE, drop_empty: bool = False
) -> DataFrame:
    """Replay -> label -> count -> rank.  Columns hashtags, count, rank."""
    return league_leaderboard_from_table(league_table(records, tags), k, drop_empty)


def status_labels(statuses: DataFrame, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """The tracked statuses with their labels: the rows ingest would publish."""
    tags = tuple(tags)
    return track_filter(statuses, tags).select("id", "created_at", "user", hashtag_label("text", tags).alias("hashtags"))


def status_league_leaderboard(statuses: DataFrame, tags: Iterable[str] = LEAGUES, k: int = CHART_SIZE) -> DataFrame:
    """League leaderboard straight from landed statuses (every tracked row counts)."""
    return top_k(hashtag_counts(status_labels(statuses, tags)), "hashtags", k, skip=1)


def daily_league_counts(statuses: DataFrame, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Tracked statuses per UTC posting date and label: day, hashtags, count."""
    labelled = status_labels(statuses, tags)
    return labelled.groupBy(utc_date("created_at").alias("day"), "hashtags").agg(F.count(F.lit(1)).alias("count"))


def ingest_rate(statuses: DataFrame, keywords: Iterable[str] = LEAGUES, batch_seconds: int = 5) -> DataFrame:
    """Deliveries and tracked statuses per ingest micro-batch of posting time.

    Columns batch_start, batch_end, statuses, tracked, tracked_per_second.
    Ingest fires every ``batch_seconds``; replayed over landed statuses, a
    delivery belongs to the ``batch_seconds`` slot of its posting time (slots
    aligned to the epoch).  Every delivery is counted, repeats included, so
    ``tracked`` is what ingest would publish in that batch.  Only slots with
    a delivery appear; deliveries without a posting time form one row with
    null bounds.  Both counts combine map-side, so a burst slot costs one
    row per task in the shuffle.
    """
    if batch_seconds <= 0:
        raise ValueError("batch_seconds must be positive")
    width = batch_seconds * 1_000_000
    micros = F.unix_micros(F.col("created_at"))
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
    counts = statuses.groupBy(start.alias("batch_start")).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(has_whole_tag("text", tuple(keywords))).alias("tracked"),
    )
    return counts.select(
        "batch_start",
        (F.col("batch_start") + F.make_dt_interval(secs=F.lit(batch_seconds))).alias("batch_end"),
        "statuses",
        "tracked",
        (F.col("tracked") / F.lit(float(batch_seconds))).alias("tracked_per_second"),
    )


def distinct_authors_per_label(statuses: DataFrame, tags: Iterable[str] = LEAGUES, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per label among tracked statuses (HyperLogLog++).

    With ``rsd=0.01`` the standard error is about 1%, so estimates stay well
    inside 5% of the exact count; the sketch is merged across tasks, never
    materialising the author set.
    """
    labelled = status_labels(statuses, tags)
    return labelled.groupBy("hashtags").agg(
        F.approx_count_distinct(F.col("user.id"), rsd).cast("double").alias("authors")
    )


def flu_search_table(statuses: DataFrame, term: str = FLU, n: int = 5000) -> DataFrame:
    """The ``n`` newest statuses carrying ``term``, flattened to the search table."""
    return flatten_status(newest_matches(statuses, term, n))


def timezone_counts(search_table: DataFrame) -> DataFrame:
    """Statuses per author time zone of a search table (null zones dropped, '' kept)."""
    return value_counts(timezone_not_null(search_table), "userTimezone")


def timezone_leaderboard(statuses: DataFrame, term: str = FLU, n: int = 5000, k: int = 10) -> DataFrame:
    """The ``k`` zones with most statuses among the ``n`` newest ``term`` matches."""
    zones = newest_matches(statuses, term, n, {"userTimezone": F.col("user.time_zone")})
    return top_k(timezone_counts(zones), "userTimezone", k)


def timezone_counts_all(statuses: DataFrame, term: str = FLU) -> DataFrame:
    """Time-zone counts of every status carrying ``term`` (no cap), ranked.

    One row per zone: userTimezone, count, rank.  The counts come from one
    aggregation over the chosen copy of each status; the rank is numbered
    across tasks (see :func:`tagstream.operators.ranking.rank_all`).
    """
    zones = best_copies(statuses, term, carry=(), extra={"userTimezone": F.col("user.time_zone")})
    return rank_all(value_counts(zones, "userTimezone"), count_order("userTimezone"))
