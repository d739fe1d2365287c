"""Schemas and constants shared by every job.

Statuses, topic records and feed lines are read with these declared schemas,
never with inferred ones, so that batch and streaming reads agree and a
malformed file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The four league tags the ingest job tracks and the leaderboards rank.
LEAGUES: tuple[str, ...] = ("#NFL", "#NHL", "#MLB", "#NBA")

# The search term of the time-zone leaderboard.
FLU = "#flu"

# Characters that separate tokens when a post's text is split into words:
# the characters Python's str.split() treats as white space.
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000 (U+200B, zero width, is not one).
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# Payloads of this many bytes or fewer are skipped before decoding.
MIN_PAYLOAD_BYTES = 50

GEO = StructType(
    [
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

USER = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("screen_name", StringType()),
        StructField("profile_image_url", StringType()),
        StructField("created_at", TimestampType()),
        StructField("description", StringType()),
        StructField("followers_count", LongType()),
        StructField("friends_count", LongType()),
        StructField("location", StringType()),
        StructField("time_zone", StringType()),
    ]
)

# One landed post ("status") as delivered by the live feed.
STATUS = StructType(
    [
        StructField("id", LongType()),
        StructField("text", StringType()),
        StructField("created_at", TimestampType()),
        StructField("retweet_count", LongType()),
        StructField("favorite_count", LongType()),
        StructField("source", StringType()),
        StructField("geo", GEO),
        StructField("user", USER),
    ]
)

# A status as the current table keeps it, with the number of times it was delivered.
CURRENT_STATUS = StructType([*STATUS.fields, StructField("deliveries", LongType())])

# One message-log record, the columns of a log source.
RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# What a producer hands to a topic: the columns a log sink accepts.
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
    ]
)

# One raw line of the live feed.
FEED_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

# The JSON envelope a status is published as; every leaf is a string.
ENVELOPE = StructType(
    [
        StructField(
            "user",
            StructType(
                [
                    StructField("id", StringType()),
                    StructField("name", StringType()),
                    StructField("screen_name", StringType()),
                    StructField("profile_image_url", StringType()),
                ]
            ),
        ),
        StructField(
            "location",
            StructType(
                [
                    StructField("lat", StringType()),
                    StructField("lon", StringType()),
                ]
            ),
        ),
        StructField("id", StringType()),
        StructField("created_at", StringType()),
        StructField("text", StringType()),
    ]
)

# Columns of the league table built from decoded envelopes, in order.
LEAGUE_TABLE_COLUMNS: tuple[str, ...] = (
    "tweetID",
    "tweetText",
    "hashtags",
    "tweetCreated",
    "userLocationLat",
    "userLocationLon",
    "userID",
    "userScreen",
    "userName",
)

# Columns of the search table built from statuses, in order.
SEARCH_TABLE_COLUMNS: tuple[str, ...] = (
    "tweetID",
    "tweetText",
    "tweetRetweetCt",
    "tweetFavoriteCt",
    "tweetSource",
    "tweetCreated",
    "userID",
    "userScreen",
    "userName",
    "userCreateDt",
    "userDesc",
    "userFollowerCt",
    "userFriendsCt",
    "userLocation",
    "userTimezone",
)

# Flat envelope leaves, as decoded rows carry them.
ENVELOPE_LEAVES: tuple[str, ...] = (
    "id",
    "created_at",
    "text",
    "user_id",
    "user_name",
    "user_screen_name",
    "user_profile_image_url",
    "location_lat",
    "location_lon",
)

# Confirmations of messages published for landed posts.
RECEIPT = "receipt_id bigint, status_id bigint, topic string, appended_at timestamp"

# Counters of posts, read again over time.
COUNTER_READ = "read_id bigint, status_id bigint, observed_at timestamp, retweet_count bigint, favorite_count bigint"

# Posts of the unfiltered feed.
OPEN_POST = "post_id bigint, user_id bigint, posted_at timestamp, text string"

# Points that posts were sent from.
GEOTAG = "geotag_id bigint, user_id bigint, posted_at timestamp, lat double, lon double"

# Notices of the feed: posts that were deleted, points that were withdrawn.
NOTICE = "notice_id bigint, received_at timestamp, kind string, user_id bigint, status_id bigint"
