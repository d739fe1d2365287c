"""Streams whose rows are merged into kept tables, so that late rows correct what is already reported.

Each batch is merged with the parts of the table it touches (see
:mod:`tagstream.streaming.tables`).  The merge is the same for any order of
rows, so results do not depend on how the input was split; a batch that runs
again is recognised by its number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagstream.functions.tags import has_whole_tag, whole_hashtags
from tagstream.operators.current import current_rows
from tagstream.operators.delivery import DELIVERY, merged_deliveries
from tagstream.operators.timeline import first_in_silence
from tagstream.schemas import COUNTER_READ, CURRENT_STATUS, LEAGUES, RECEIPT
from tagstream.sources.statuses import event_stream, status_stream
from tagstream.sources.topics import topic_subscribe
from tagstream.streaming.consumers import PART_BITS
from tagstream.streaming.tables import create_table, has_batch, newest_parts, read_table, replace_parts

POST = "user_id bigint, created_at timestamp, id bigint"
READ = "status_id bigint, observed_at timestamp, retweet_count bigint"
INDEX = "hashtag string, id bigint, created_at timestamp"
SEEN = "message binary, timestamp timestamp"
HANDED = "partition int, offset bigint, timestamp timestamp, value binary"

#: Parts into which hashtags, and message digests, are dealt.
TAG_PARTS = 16

#: Parts of the hashtag index also follow the ids, in ranges of some 6 days, so that a batch leaves older ones alone.
INDEX_BITS = 51

#: Posts are kept in parts of so many seconds of posting time.
POST_PART_SECONDS = 7 * 86_400


def id_part(name: str, bits: int = PART_BITS) -> Column:
    """The part of a table that a status belongs to, a range of ids."""
    return F.coalesce(F.shiftright(name, bits), F.lit(0)).cast("bigint")


def _parts(rows: DataFrame, part: Column) -> set[int]:
    return {r["part"] for r in rows.select(part.alias("part")).distinct().collect()}


def merge_writer(
    stream: DataFrame, table: str, checkpoint: str, schema: str, part: Column, order: str, merge: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Merge each batch of a stream with the rows kept in the parts it touches (not yet started).

    ``merge`` takes kept and new rows together and returns those to keep; rows
    are stored in ``order``.
    """
    create_table(stream.sparkSession, table)

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if has_batch(session, table, batch_id):
            return
        stored = read_table(session, table, schema, _parts(batch, part))
        rows = merge(stored.unionByName(batch))
        replace_parts(rows.withColumn("part", part).repartitionByRange("part", order), table, batch_id)

    return stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)


def delivery_writer(
    spark: SparkSession,
    statuses: str,
    receipts: str,
    table: str,
    checkpoint: str,
    topic: str = "Twitter",
    tags: tuple[str, ...] = LEAGUES,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Bring tracked statuses and the receipts of their messages together in ``table``, whichever comes first.

    Read the table with :func:`tagstream.operators.delivery.delivery_report`, or
    :func:`~tagstream.operators.delivery.lost_statuses` while the job runs.
    """
    tracked = status_stream(spark, statuses, max_files_per_trigger=max_files_per_trigger).where(has_whole_tag("text", tags))
    posted = tracked.select("id", F.col("created_at").alias("posted_at"))
    told = event_stream(spark, receipts, RECEIPT, max_files_per_trigger).where(F.col("topic") == topic)
    appended = told.select(F.col("status_id").alias("id"), "appended_at", F.lit(1).cast("bigint").alias("messages"))
    both = posted.unionByName(appended, allowMissingColumns=True).select("id", "posted_at", "appended_at", "messages")
    return merge_writer(both, table, checkpoint, DELIVERY, id_part("id"), "id", merged_deliveries)


def post_writer(spark: SparkSession, statuses: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Keep author, time and id of every post once, for :func:`tagstream.operators.timeline.author_sessions`."""
    stream = status_stream(spark, statuses, max_files_per_trigger=max_files_per_trigger)
    posts = stream.select(F.col("user.id").alias("user_id"), "created_at", "id").where(F.col("user_id").isNotNull())
    part = F.floor(F.unix_seconds("created_at") / POST_PART_SECONDS)
    return merge_writer(posts, table, checkpoint, POST, part, "user_id", DataFrame.distinct)


def counter_writer(spark: SparkSession, reads: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Keep the largest retweet count read of each status at each moment, for :func:`tagstream.operators.timeline.counter_periods`."""
    stream = event_stream(spark, reads, COUNTER_READ, max_files_per_trigger).where(F.col("retweet_count").isNotNull())

    def largest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("status_id", "observed_at").agg(F.max("retweet_count").alias("retweet_count"))

    return merge_writer(stream.select("status_id", "observed_at", "retweet_count"), table, checkpoint, READ, id_part("status_id"), "status_id", largest)


# --- hashtag index -----------------------------------------------------------------


def index_entries(statuses: DataFrame) -> DataFrame:
    """One row per status and distinct hashtag of its text."""
    return statuses.select(F.explode(whole_hashtags("text")).alias("hashtag"), "id", "created_at")


def _tag_part(tag: Column) -> Column:
    return F.pmod(F.xxhash64(tag), F.lit(TAG_PARTS))


def index_writer(
    spark: SparkSession, statuses: str, current: str, index: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataStreamWriter:
    """Keep an index from hashtag to statuses, beside the ``current`` row of each status that it is made from.

    A later copy of a status replaces all its entries.  The index is written
    before the current rows, so a batch that runs again finds what it had to
    replace.  Search it with :func:`find_hashtag`.
    """
    create_table(spark, current)
    create_table(spark, index)
    part = (id_part("id", INDEX_BITS) * TAG_PARTS + _tag_part(F.col("hashtag"))).cast("bigint")

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if has_batch(session, current, batch_id):
            return
        stored = read_table(session, current, CURRENT_STATUS, _parts(batch, id_part("id")))
        rows = current_rows(stored.unionByName(batch.withColumn("deliveries", F.lit(1).cast("bigint"))))
        if not has_batch(session, index, batch_id):
            changed = batch.select("id").distinct()
            old, new = (index_entries(x.join(changed, "id", "left_semi")) for x in (stored, rows))
            touched = _parts(old.unionByName(new), part)
            kept = read_table(session, index, INDEX, touched).join(changed, "id", "left_anti").select("hashtag", "id", "created_at")
            entries = kept.unionByName(new).withColumn("part", part)
            replace_parts(entries.repartitionByRange("part", "hashtag", "id").sortWithinPartitions("part", "hashtag", "id"), index, batch_id, touched)
        replace_parts(rows.withColumn("part", id_part("id")).repartitionByRange("part", "id"), current, batch_id)

    stream = status_stream(spark, statuses, max_files_per_trigger=max_files_per_trigger)
    return stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)


def find_hashtag(spark: SparkSession, index: str, hashtag: str) -> DataFrame:
    """The statuses that carry a hashtag (case ignored): id and created_at, read from that hashtag's parts alone."""
    wanted = F.lower(F.lit(hashtag))
    number = spark.range(1).select(_tag_part(wanted)).first()[0]
    parts = {p for p in newest_parts(spark, index) if p % TAG_PARTS == number}
    return read_table(spark, index, INDEX, parts).filter(F.col("hashtag") == wanted).select("id", "created_at")


# --- messages once --------------------------------------------------------------------


def once_writer(
    spark: SparkSession,
    location: str,
    seen: str,
    handed: str,
    checkpoint: str,
    topic: str = "Twitter",
    bound_hours: int = 24,
    max_files_per_trigger: int | None = None,
    transport: str = "files",
) -> DataStreamWriter:
    """Hand over each message of a topic once, unless it comes again after ``bound_hours`` of silence.

    ``seen`` remembers when each message last came and forgets it after the
    bound; ``handed`` takes the records that stay, a part for each batch.  It is
    written first, so a batch that runs again hands over nothing twice.
    """
    for table in (seen, handed):
        create_table(spark, table)
    part = F.pmod(F.xxhash64("message"), F.lit(TAG_PARTS))

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if has_batch(session, seen, batch_id):
            return
        records = batch.select("partition", "offset", "timestamp", "value", F.unhex(F.sha2("value", 256)).alias("message"))
        known = read_table(session, seen, SEEN)
        if not has_batch(session, handed, batch_id):
            earlier = known.withColumns({"partition": F.lit(-1), "offset": F.lit(-1).cast("bigint"), "value": F.lit(None).cast("binary")})
            stays = first_in_silence(records.unionByName(earlier), bound_hours).filter("partition >= 0")
            replace_parts(stays.drop("message").withColumn("part", F.lit(batch_id).cast("bigint")), handed, batch_id, {batch_id})
        last = known.unionByName(records.filter("message is not null").select("message", "timestamp")).groupBy("message").agg(F.max("timestamp").alias("timestamp"))
        latest = last.agg(F.max("timestamp")).first()[0]
        recent = last.filter(F.unix_micros(F.lit(latest).cast("timestamp")) - F.unix_micros("timestamp") <= bound_hours * 3_600_000_000)
        replace_parts(recent.withColumn("part", part), seen, batch_id, set(range(TAG_PARTS)))

    stream = topic_subscribe(spark, location, [topic], transport, max_files_per_trigger)
    return stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
