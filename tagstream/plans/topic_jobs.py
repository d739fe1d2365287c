"""Jobs over a topic log: replays, leaderboards, decoding, dumps and audits.

The default topic is ``Twitter``.  The tables folder holds the log as the
``topic_records`` table (the columns of a log source), unless the session names
brokers to read from; every job reads only the records of its topics, up to what
is present when it starts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions import payloads as pl
from tagstream.operators import audience, audit, timeline
from tagstream.operators.dumps import in_log_order, payload_texts, record_lines
from tagstream.operators.envelopes import (
    decode_payloads,
    envelope_reason,
    with_envelope,
    quarantined,
    decode_envelopes,
    valid_envelopes,
)
from tagstream.operators.filters import payload_length_filter as length_filter
from tagstream.operators.ranking import top_k
from tagstream.operators.tables import (
    first_record,
    flatten_envelope,
    head_rows,
    league_table_columns,
    log_order,
    table_shape,
)
from tagstream.plans import leaderboards as lb
from tagstream.schemas import ENVELOPE_LEAVES, LEAGUE_TABLE_COLUMNS, LEAGUES, MIN_PAYLOAD_BYTES, RECORD
from tagstream.session import new_run_folder, table_path
from tagstream.sources.statuses import read_statuses
from tagstream.sources.text import write_text_lines
from tagstream.sources.topics import topic_log, topic_scan

TOPIC = "Twitter"
# Rows in the league-table preview.
PREVIEW_ROWS = 6


def _records(spark: SparkSession, tables_dir: str, topics: Iterable[str] = (TOPIC,)) -> DataFrame:
    return topic_scan(spark, topics=list(topics), **topic_log(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    return valid_envelopes(decode_payloads(_records(spark, tables_dir, [topic])))


# --- the replay: decode once, keep the league table and the quarantine ------------------


def materialise_replay(records: DataFrame, path: str, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Decode a replay once, write it to ``path`` split by outcome, and return it.

    ``outcome=valid`` holds the league table (partition, offset and the nine
    columns); ``outcome=quarantined`` holds the invalid payloads with their
    reason.  One pass parses the JSON; later reports read the columnar
    table instead of parsing again.
    """
    decoded = decode_payloads(records)
    valid = F.col("reason").isNull()
    league = [F.when(valid, c).alias(n) for c, n in zip(league_table_columns(tuple(tags)), LEAGUE_TABLE_COLUMNS)]
    written = decoded.select(
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantined")).alias("outcome"),
        "topic",
        "partition",
        "offset",
        *league,
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
    )
    written.write.partitionBy("outcome").parquet(path)
    return records.sparkSession.read.schema(written.schema).parquet(path)


def replay_league_table(replay: DataFrame) -> DataFrame:
    """The league table part of a materialised replay."""
    return replay.where(F.col("outcome") == "valid").select("partition", "offset", *LEAGUE_TABLE_COLUMNS)


def replay_quarantine(replay: DataFrame) -> DataFrame:
    """The quarantine part of a materialised replay: topic, partition, offset, value, reason."""
    return replay.where(F.col("outcome") == "quarantined").select("topic", "partition", "offset", "value", "reason")


def league_leaderboard(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, tags: Iterable[str] = LEAGUES, out: str | None = None
) -> DataFrame:
    """Replay a topic and return the charted leaderboard: hashtags, count, rank (2 to 6).

    The replay is decoded once into ``out`` (a fresh folder under the
    session's checkpoint folder by default), keeping the league table and
    the quarantined payloads with their reasons; the ranking reads the
    league table's label column only.
    """
    out = out or new_run_folder(spark, "league-leaderboard")
    replay = materialise_replay(_records(spark, tables_dir, [topic]), out, tags)
    return lb.league_leaderboard_from_table(replay_league_table(replay))


def hashtag_counts(spark: SparkSession, tables_dir: str, topic: str = TOPIC, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """Valid envelopes per label, '' included, no cut: hashtags, count."""
    return lb.hashtag_counts(lb.league_table(_records(spark, tables_dir, [topic]), tags))


def top_hashtags(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, tags: Iterable[str] = LEAGUES, k: int = 6
) -> DataFrame:
    """The six most frequent labels, '' competing: hashtags, count, rank."""
    return top_k(lb.hashtag_counts(lb.league_table(_records(spark, tables_dir, [topic]), tags)), "hashtags", k)


def league_leaderboard_drop_empty(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, tags: Iterable[str] = LEAGUES
) -> DataFrame:
    """The top six labels with '' removed by value: hashtags, count, rank (position among the six)."""
    return lb.league_leaderboard(_records(spark, tables_dir, [topic]), tags, drop_empty=True)


def league_counts_by_topic(
    spark: SparkSession,
    tables_dir: str,
    topics: Iterable[str] = ("Twitter", "testtopic", "Twitter-replay"),
    tags: Iterable[str] = LEAGUES,
) -> DataFrame:
    """Label counts of several topics in one pass: topic, hashtags, count."""
    table = lb.league_table(_records(spark, tables_dir, topics), tags, keep=("topic",))
    return table.where(F.col("hashtags").isNotNull()).groupBy("topic", "hashtags").agg(F.count(F.lit(1)).alias("count"))


def league_table_export(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, tags: Iterable[str] = LEAGUES, out: str | None = None
) -> DataFrame:
    """Write the league table of every valid envelope as Parquet and return it.

    Columns partition, offset and the nine league-table strings.
    """
    out = out or new_run_folder(spark, "league-table")
    table = flatten_envelope(_valid(spark, tables_dir, topic), tuple(tags), keep=("partition", "offset"))
    table.write.parquet(out)
    return spark.read.schema(table.schema).parquet(out)


def league_table_shape(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Dimensions of the league table: n_rows (valid envelopes), n_cols (its 9 columns)."""
    return table_shape(flatten_envelope(_valid(spark, tables_dir, topic)))


def league_table_head(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, n: int = PREVIEW_ROWS, tags: Iterable[str] = LEAGUES
) -> DataFrame:
    """The first six league-table rows in log order (partition, then offset)."""
    table = flatten_envelope(_valid(spark, tables_dir, topic), tuple(tags), keep=("partition", "offset"))
    return head_rows(table, n, log_order())


def first_envelope(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """The first valid envelope in log order, as its leaves; no row when there is none."""
    rows = _valid(spark, tables_dir, topic).select("partition", "offset", *ENVELOPE_LEAVES)
    return first_record(rows, log_order())


def decode_envelopes_lenient(spark: SparkSession, tables_dir: str, topic: str = TOPIC, out: str | None = None) -> DataFrame:
    """Valid envelopes as rows of leaves; invalid payloads are set aside with their reason.

    Returns partition, offset and the nine leaves.  The payloads are decoded
    once and written under ``out`` (a fresh folder by default) split by
    outcome: ``outcome=valid`` holds the leaves, ``outcome=quarantined`` the
    payloads with partition, offset and reason.
    """
    decoded = decode_payloads(_records(spark, tables_dir, [topic]))
    valid = F.col("reason").isNull()
    written = decoded.select(
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantined")).alias("outcome"),
        "partition",
        "offset",
        *[F.when(valid, F.col(c)).alias(c) for c in ENVELOPE_LEAVES],
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
    )
    out = out or new_run_folder(spark, "decoded-envelopes")
    written.write.partitionBy("outcome").parquet(out)
    back = spark.read.schema(written.schema).parquet(out)
    return back.where(F.col("outcome") == "valid").select("partition", "offset", *ENVELOPE_LEAVES)


def decode_envelopes_strict(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Valid envelopes as rows of leaves; the job fails on the first invalid payload past the length guard."""
    return decode_envelopes(_records(spark, tables_dir, [topic]), strict=True)


def quarantined_payloads(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Payloads past the length guard that are not envelopes: partition, offset, value, reason."""
    decoded = decode_payloads(_records(spark, tables_dir, [topic]))
    return quarantined(decoded).select("partition", "offset", "value", "reason")


def quarantine_reason_counts(spark: SparkSession, tables_dir: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Payloads past the length guard that fail to decode, per topic and reason: topic, reason, count.

    Every topic of the log by default; a rising count for one topic points at
    a producer writing bad messages.
    """
    path = table_path(tables_dir, "topic_records")
    records = spark.read.schema(RECORD).parquet(path) if topics is None else _records(spark, tables_dir, topics)
    bad = quarantined(decode_payloads(records))
    return bad.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("count"))


def payload_length_filter(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, longer_than: int = MIN_PAYLOAD_BYTES
) -> DataFrame:
    """Records whose payload has more than 50 bytes, undecoded: topic, partition, offset, value."""
    return length_filter(_records(spark, tables_dir, [topic]), longer_than).select("topic", "partition", "offset", "value")


def topic_row_counts(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """One row: all_records, collected (past the length guard), valid (decoded envelopes)."""
    records = _records(spark, tables_dir, [topic])
    reason_col = F.col("reason")
    collected = pl.is_longer_than("value", MIN_PAYLOAD_BYTES)
    decoded = with_envelope(records, F.when(collected, F.col("value"))).select(
        collected.alias("collected"), envelope_reason(F.col("value"), F.col("_envelope")).alias("reason")
    )
    return decoded.agg(
        F.count(F.lit(1)).alias("all_records"),
        F.count_if(F.col("collected")).alias("collected"),
        F.count_if(F.col("collected") & reason_col.isNull()).alias("valid"),
    )


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: first_offset, last_offset, records."""
    records = spark.read.schema(RECORD).parquet(table_path(tables_dir, "topic_records"))
    return audit.topic_offset_ranges(records)


def repeated_messages(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Payloads the topic holds more than once: value, copies, first_offset, last_offset."""
    return audit.repeated_messages(_records(spark, tables_dir, [topic]))


def raw_topic_dump(
    spark: SparkSession, tables_dir: str, topics: Iterable[str] = (TOPIC,), out: str | None = None
) -> DataFrame:
    """Every payload of the topics as text, in log order; also written as text lines to ``out``.

    Returns topic, partition, offset, value (invalid UTF-8 replaced by U+FFFD,
    null kept null).
    """
    rows = payload_texts(_records(spark, tables_dir, topics))
    write_text_lines(in_log_order(rows), "value", out or new_run_folder(spark, "raw-topic-dump"))
    return rows


def record_dump(
    spark: SparkSession, tables_dir: str, topics: Iterable[str] = (TOPIC,), out: str | None = None
) -> DataFrame:
    """One print-style line per record: 'offset = <offset>, key = <key>, value = <value>'.

    Returns topic, partition, offset, line; the lines are also written to a
    text sink in log order.  A null key or value reads ``null``.
    """
    rows = record_lines(_records(spark, tables_dir, topics))
    write_text_lines(in_log_order(rows), "line", out or new_run_folder(spark, "record-dump"))
    return rows


def league_timezone_counts(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, tags: Iterable[str] = LEAGUES
) -> DataFrame:
    """Where each league's posters live: hashtags, userTimezone (from the authors' landed statuses), count."""
    statuses = read_statuses(spark, table_path(tables_dir, "statuses"))
    return audience.league_timezone_counts(_records(spark, tables_dir, [topic]), statuses, tuple(tags))


def league_top_authors(
    spark: SparkSession, tables_dir: str, topic: str = TOPIC, tags: Iterable[str] = LEAGUES, k: int = 10
) -> DataFrame:
    """The ten busiest authors behind each league tag and their share of its statuses: tag, userID, statuses, share, rank."""
    return audience.league_top_authors(_records(spark, tables_dir, [topic]), tuple(tags), k)


def author_at_sending(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Each message with its author as of the time it was sent: partition, offset, snapshot_at, userTimezone, userFollowerCt."""
    return timeline.author_at_sending(_valid(spark, tables_dir, topic), read_statuses(spark, table_path(tables_dir, "statuses")))
