"""Jobs of the term search over landed statuses (by default #flu).

A status is one id, represented by its copy with the largest retweet_count,
then favorite_count; search order is newest first by created_at, then id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators import search
from tagstream.operators.tables import search_table_columns
from tagstream.plans import leaderboards as lb
from tagstream.schemas import FLU
from tagstream.session import table_path
from tagstream.sources.statuses import read_statuses

# The search walks result pages until it has this many statuses.
SEARCH_CAP = 5000
# Statuses on one result page.
PAGE_SIZE = 15
# Zones on the time-zone chart.
TOP_ZONES = 10
# Rows in the search-table preview.
PREVIEW_ROWS = 5


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_statuses(spark, table_path(tables_dir, "statuses"))


def timezone_leaderboard(
    spark: SparkSession, tables_dir: str, term: str = FLU, n: int = SEARCH_CAP, k: int = TOP_ZONES
) -> DataFrame:
    """The ten zones with most statuses among the 5000 newest matches: userTimezone, count, rank."""
    return lb.timezone_leaderboard(_statuses(spark, tables_dir), term, n, k)


def timezone_counts(spark: SparkSession, tables_dir: str, term: str = FLU, n: int = SEARCH_CAP) -> DataFrame:
    """Statuses per zone among the 5000 newest matches, every zone: userTimezone, count."""
    return lb.timezone_counts(lb.flu_search_table(_statuses(spark, tables_dir), term, n))


def flu_timezone_counts_all(spark: SparkSession, tables_dir: str, term: str = FLU) -> DataFrame:
    """Statuses per zone among all matches, no cap, ranked: userTimezone, count, rank."""
    return lb.timezone_counts_all(_statuses(spark, tables_dir), term)


def flu_search_table(spark: SparkSession, tables_dir: str, term: str = FLU, n: int = SEARCH_CAP) -> DataFrame:
    """The 5000 newest matches as the fifteen-column search table."""
    return lb.flu_search_table(_statuses(spark, tables_dir), term, n)


def search_capped(spark: SparkSession, tables_dir: str, term: str = FLU, n: int = SEARCH_CAP) -> DataFrame:
    """The 5000 newest matches as nested status rows."""
    return search.newest_matches(_statuses(spark, tables_dir), term, n)


def search_page(spark: SparkSession, tables_dir: str, term: str = FLU, size: int = PAGE_SIZE) -> DataFrame:
    """The first result page: id, created_at, text, user_id, rank."""
    return search.search_page(_statuses(spark, tables_dir), term, size)


def search_first_status(spark: SparkSession, tables_dir: str, term: str = FLU) -> DataFrame:
    """The newest matching status as a nested record; no row when nothing matches."""
    return search.newest_matches(_statuses(spark, tables_dir), term, 1)


def search_table_head(spark: SparkSession, tables_dir: str, term: str = FLU, n: int = PREVIEW_ROWS) -> DataFrame:
    """Preview of the search table in search order: its first five rows, seven columns."""
    rows = search.newest_matches(_statuses(spark, tables_dir), term, n)
    return rows.select(*search_table_columns()).select(
        "tweetID", "tweetText", "tweetRetweetCt", "tweetFavoriteCt", "tweetCreated", "userID", "userTimezone"
    )


def search_row_counts(spark: SparkSession, tables_dir: str, term: str = FLU, n: int = SEARCH_CAP) -> DataFrame:
    """Counts along the search path: matches, capped (at most n), with_timezone (among the capped).

    Both counts come from one final aggregation over the union of the
    matches and the capped rows; Spark reuses the shuffle of the per-id
    aggregation for both branches.
    """
    statuses = _statuses(spark, tables_dir)
    best = search.best_copies(statuses, term, carry=("created_at",), extra={"tz": F.col("user.time_zone")})
    every = best.select(F.lit(1).alias("m"), F.lit(0).alias("t"))
    capped = best.orderBy(*search.search_order()).limit(n)
    zoned = capped.select(F.lit(0).alias("m"), F.when(F.col("tz").isNotNull(), 1).otherwise(0).alias("t"))
    totals = every.unionByName(zoned).agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("with_timezone"),
    )
    return totals.select("matches", F.least(F.col("matches"), F.lit(n)).cast("bigint").alias("capped"), "with_timezone")
