"""Hashtags, and groups of them, that are common in a feed of posts on any topic."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.tags import whole_hashtags

#: Items that a sketch may track.
MOST_TRACKED = 1_000_000


def frequent_hashtags(posts: DataFrame, one_in: int = 200) -> DataFrame:
    """The hashtags that at least one post in ``one_in`` holds: hashtag, posts, share.

    A sketch of bounded size names the candidates: it misses no hashtag near
    the share, whatever their number.  A second pass counts these exactly.
    """
    tags = posts.select(F.coalesce(whole_hashtags("text"), F.array().cast("array<string>")).alias("tags"))
    total, held = tags.agg(F.count("*"), F.sum(F.size("tags"))).first()
    each = tags.select(F.explode("tags").alias("hashtag"))
    # The sketch is wrong by at most 3.5 / tracked of all hashtags, here a tenth of the share.
    tracked = min(math.ceil(35 * one_in * (held or 0) / max(total, 1)) + 64, MOST_TRACKED)
    wanted = min(math.ceil(1.25 * one_in * (held or 0) / max(total, 1)) + 1, tracked)
    top = each.agg(F.expr(f"approx_top_k(hashtag, {wanted}, {tracked})").alias("top"))
    names = top.select(F.explode("top.item").alias("hashtag"))
    counts = each.join(F.broadcast(names), "hashtag").groupBy("hashtag").agg(F.count("*").alias("posts"))
    common = counts.filter(F.col("posts") * one_in >= total)
    return common.withColumn("share", F.col("posts") / F.lit(float(total)))


def hashtag_sets(posts: DataFrame, least_size: int = 3, least_posts: int = 5, one_in: int = 1000) -> DataFrame:
    """Sets of hashtags held together by ``least_posts`` posts and one in ``one_in``: hashtags, size, posts.

    Spark's parallel growth of frequent patterns does the search: posts are dealt
    by their rarest hashtags, so each task grows its own part of the prefix tree.
    """
    total = posts.count()
    least = max(least_posts, -(-total // one_in))
    items = posts.select(whole_hashtags("text").alias("items")).filter(F.size("items") >= least_size)
    held = items.count()
    if held < least:
        return posts.sparkSession.createDataFrame([], "hashtags string, size int, posts bigint")
    # Half a post below the bound, so that rounding cannot raise it.
    found = FPGrowth(minSupport=(least - 0.5) / held).fit(items).freqItemsets.filter(F.size("items") >= least_size)
    return found.select(F.array_join(F.sort_array("items"), " ").alias("hashtags"), F.size("items").alias("size"), F.col("freq").alias("posts"))
