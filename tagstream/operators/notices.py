"""What notices of the feed demand of stored statuses: remove deleted posts and withdrawn points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, SCRUB = "delete", "scrub_geo"


def standing_notices(notices: DataFrame) -> DataFrame:
    """Notices in the fewest rows that demand the same: kind, user_id, status_id.

    Each deleted post has one row, and each author with withdrawn points one
    that reaches up to their last notice.  Other kinds demand nothing.
    """
    wanted = (F.col("kind") == DELETE) | (F.col("kind") == SCRUB) & F.col("user_id").isNotNull()
    author, post = F.when(F.col("kind") == SCRUB, F.col("user_id")), F.when(F.col("kind") == DELETE, F.col("status_id"))
    grouped = notices.filter(wanted).groupBy("kind", author.alias("user_id"), post.alias("post"))
    return grouped.agg(F.max("status_id").alias("status_id")).drop("post")


def _marked(statuses: DataFrame, standing: DataFrame) -> DataFrame:
    """Statuses with ``_deleted`` and ``_scrubbed``."""
    deleted = standing.filter(F.col("kind") == DELETE).select(F.col("status_id").alias("id"), F.lit(True).alias("_deleted"))
    scrubs = standing.filter(F.col("kind") == SCRUB).select(F.col("user_id").alias("_author"), F.col("status_id").alias("_until"))
    met = statuses.withColumn("_author", F.col("user.id")).join(deleted, "id", "left").join(scrubs, "_author", "left")
    scrubbed = F.coalesce(F.col("id") <= F.col("_until"), F.lit(False))
    return met.withColumns({"_deleted": F.coalesce("_deleted", F.lit(False)), "_scrubbed": scrubbed})


def after_notices(statuses: DataFrame, standing: DataFrame) -> DataFrame:
    """The statuses that may stay, without the points that were withdrawn."""
    geo = F.when(~F.col("_scrubbed"), F.col("geo")).alias("geo")
    return _marked(statuses, standing).filter("not _deleted").select(*(geo if c == "geo" else c for c in statuses.columns))


def offending(statuses: DataFrame, standing: DataFrame) -> DataFrame:
    """The ids of statuses that hold what notices demand to remove."""
    return _marked(statuses, standing).filter("_deleted or _scrubbed and geo is not null").select("id")
