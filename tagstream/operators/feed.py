"""Parsing raw feed lines into the status table.

Each line is classified:

* ``control``     blank or all-white-space keep-alive lines, and objects with
                  a top-level ``delete`` or ``limit`` key: no row;
* ``post``        a JSON object whose id is an integer number, whose
                  created_at reads ``EEE MMM dd HH:mm:ss +0000 yyyy``, whose
                  user is an object and whose counters are integers or absent;
* ``quarantined`` anything else, with a reason: ``not_json``, ``bad_id``,
                  ``bad_created_at``, ``bad_user`` or ``bad_counter``.

Fields are parsed as variants against the declared status layout, never an
inferred schema, so an id beyond 2**53 keeps all 64 bits and a counter given
as a string is caught rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import payloads as pl
from tagstream.functions.feedtime import parse_feed_time
from tagstream.operators.evaluate import with_column_once
from tagstream.schemas import WHITESPACE_CLASS

_FIELDS = [
    "created_at",
    "id",
    "text",
    "source",
    "retweet_count",
    "favorite_count",
    "geo",
    "user",
    "delete",
    "limit",
]

STATUS_COLUMNS = ["id", "text", "created_at", "retweet_count", "favorite_count", "source", "geo", "user"]


def _counter_ok(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v) | pl.is_json_integer(v)


def _status_struct(p: Column) -> list[Column]:
    user = p.getField("user")
    geo = p.getField("geo")
    return [
        pl.leaf(p.getField("id"), "$", "bigint").alias("id"),
        pl.leaf(p.getField("text"), "$", "string").alias("text"),
        parse_feed_time(pl.leaf(p.getField("created_at"), "$", "string")).alias("created_at"),
        pl.leaf(p.getField("retweet_count"), "$", "bigint").alias("retweet_count"),
        pl.leaf(p.getField("favorite_count"), "$", "bigint").alias("favorite_count"),
        pl.leaf(p.getField("source"), "$", "string").alias("source"),
        F.when(
            pl.is_json_object(geo),
            F.struct(pl.leaf(geo, "$.lat", "double").alias("lat"), pl.leaf(geo, "$.lon", "double").alias("lon")),
        ).alias("geo"),
        F.struct(
            pl.leaf(user, "$.id", "bigint").alias("id"),
            pl.leaf(user, "$.name").alias("name"),
            pl.leaf(user, "$.screen_name").alias("screen_name"),
            pl.leaf(user, "$.profile_image_url").alias("profile_image_url"),
            parse_feed_time(pl.leaf(user, "$.created_at")).alias("created_at"),
            pl.leaf(user, "$.description").alias("description"),
            pl.leaf(user, "$.followers_count", "bigint").alias("followers_count"),
            pl.leaf(user, "$.friends_count", "bigint").alias("friends_count"),
            pl.leaf(user, "$.location").alias("location"),
            pl.leaf(user, "$.time_zone").alias("time_zone"),
        ).alias("user"),
    ]


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with ``kind``, ``reason`` and the parsed status columns.

    Status columns are meaningful only for posts.  Keeps line_id, received_at
    and value.  The JSON is parsed once per line; the checks on the parsed
    fields stay in generated code.
    """
    value = F.col("value")
    pl.accept_repeated_keys(lines.sparkSession)
    parsed = with_column_once(lines, "_parsed", pl.parse_fields(value, _FIELDS))
    parsed = parsed.withColumn("_post", pl.single_object(value, F.col("_parsed")))
    p = F.col("_post")
    is_object = p.isNotNull()
    blank = F.coalesce(value.rlike("^" + WHITESPACE_CLASS + "*$"), F.lit(True))
    control = blank | (is_object & (p.getField("delete").isNotNull() | p.getField("limit").isNotNull()))
    created_text = pl.leaf(p.getField("created_at"), "$", "string")
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(~pl.is_json_integer(p.getField("id")), F.lit("bad_id"))
        .when(
            ~pl.is_json_string(p.getField("created_at")) | parse_feed_time(created_text).isNull(),
            F.lit("bad_created_at"),
        )
        .when(~pl.is_json_object(p.getField("user")), F.lit("bad_user"))
        .when(
            ~(_counter_ok(p.getField("retweet_count")) & _counter_ok(p.getField("favorite_count"))),
            F.lit("bad_counter"),
        )
    )
    outcome = F.when(control, F.struct(F.lit("control").alias("kind"), F.lit(None).cast("string").alias("reason"))).otherwise(
        F.struct(
            F.when(reason.isNull(), F.lit("post")).otherwise(F.lit("quarantined")).alias("kind"),
            reason.alias("reason"),
        )
    )
    return parsed.select(
        "line_id",
        "received_at",
        "value",
        outcome.getField("kind").alias("kind"),
        outcome.getField("reason").alias("reason"),
        *_status_struct(p),
    )


def feed_posts(classified: DataFrame, keep_line: bool = False) -> DataFrame:
    """Status rows of the post lines; lines received twice give two rows."""
    cols = (["line_id"] if keep_line else []) + STATUS_COLUMNS
    return classified.where(F.col("kind") == F.lit("post")).select(*cols)


def feed_quarantine(classified: DataFrame) -> DataFrame:
    """Malformed lines: line_id, reason and the raw value."""
    return classified.where(F.col("kind") == F.lit("quarantined")).select("line_id", "reason", "value")


def feed_line_counts(classified: DataFrame) -> DataFrame:
    """One row: posts, control and quarantined line counts (zeros when empty)."""
    kind = F.col("kind")
    return classified.agg(
        F.count_if(kind == F.lit("post")).alias("posts"),
        F.count_if(kind == F.lit("control")).alias("control"),
        F.count_if(kind == F.lit("quarantined")).alias("quarantined"),
    )
