"""Streaming jobs: results equal the batch results, across stops and restarts.

Input arrives as files in a landing folder; each test lands part of a table,
drains the stream, lands the rest and drains again on the same checkpoint.
"""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tagstream.operators.envelopes import decode_payloads, valid_envelopes
from tagstream.operators.feed import classify_feed_lines, feed_posts
from tagstream.plans import leaderboards as lb
from tagstream.schemas import FEED_LINE, RECORD, STATUS
from tagstream.streaming import consumers as cs
from tagstream.streaming.runner import drain, drain_all

CUT = "2017-12-01 00:00:00"


def land(df, folder, files):
    df.repartition(files).write.mode("append").parquet(folder)


def split_by_time(df, column):
    return df.where(F.col(column) < F.lit(CUT).cast("timestamp")), df.where(F.col(column) >= F.lit(CUT).cast("timestamp"))


def test_subscription_lands_every_record_once(spark, tables, scratch):
    recs = spark.read.schema(RECORD).parquet(f"{tables['sf0.001']}/topic_records.parquet")
    first, second = split_by_time(recs, "timestamp")
    landing, sink, ckpts = (f"{scratch}/{n}" for n in ("landing", "sink", "ckpts"))
    land(first, landing, 2)
    drain(cs.subscription_writer(spark, landing, sink, ckpts, "reader", ["Twitter", "testtopic"]))
    land(second, landing, 2)
    drain(cs.subscription_writer(spark, landing, sink, ckpts, "reader", ["Twitter", "testtopic"]))
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    got = spark.read.parquet(sink).select(*cols)
    want = recs.where(F.col("topic").isin("Twitter", "testtopic")).select(*cols)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_league_table_stream_and_relay_once(spark, tables, scratch):
    recs = spark.read.schema(RECORD).parquet(f"{tables['sf0.001']}/topic_records.parquet")
    landing, table, q1, relay, q2, ckpts = (f"{scratch}/{n}" for n in ("landing", "table", "q1", "relay", "q2", "ckpts"))
    first, second = split_by_time(recs, "timestamp")
    land(first, landing, 2)
    drain_all(cs.league_table_writers(spark, landing, table, q1, ckpts))
    drain_all(cs.relay_writers(spark, landing, relay, q2, ckpts))
    land(second, landing, 2)
    drain_all(cs.league_table_writers(spark, landing, table, q1, ckpts))
    drain_all(cs.relay_writers(spark, landing, relay, q2, ckpts))
    batch = lb.league_table(recs.where("topic = 'Twitter'"), keep=("partition", "offset"))
    got = spark.read.parquet(table)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, batch.select(*got.columns).collect()))
    relayed = [json.loads(bytes(r.value)) for r in spark.read.parquet(relay).collect()]
    originals = valid_envelopes(decode_payloads(recs.where("topic = 'Twitter'"))).collect()
    assert len(relayed) == len(originals)
    assert Counter(d["text"] for d in relayed) == Counter(r.text for r in originals)
    assert all(set(d) == {"user", "location", "id", "created_at", "text"} for d in relayed)


def test_feed_stream_equals_batch(spark, tables, scratch):
    lines = spark.read.schema(FEED_LINE).parquet(f"{tables['sf0.01']}/feed_lines.parquet")
    landing, sink, quarantine, ckpts = (f"{scratch}/{n}" for n in ("landing", "sink", "q", "ckpts"))
    first, second = split_by_time(lines, "received_at")
    land(first, landing, 2)
    drain_all(cs.feed_landing_writers(spark, landing, sink, quarantine, ckpts))
    land(second, landing, 2)
    drain_all(cs.feed_landing_writers(spark, landing, sink, quarantine, ckpts))
    want = feed_posts(classify_feed_lines(lines), keep_line=True)
    got = spark.read.parquet(sink)
    assert Counter(map(str, got.collect())) == Counter(map(str, want.select(*got.columns).collect()))


def test_landing_reads_json_files_with_the_declared_schema(spark, tables, scratch):
    src = spark.read.schema(STATUS).parquet(f"{tables['sf0.001']}/statuses.parquet")
    landing, sink, ckpt = (f"{scratch}/{n}" for n in ("landing", "sink", "ckpt"))
    first, second = split_by_time(src, "created_at")
    first.repartition(2).write.json(f"{landing}/a")
    drain(cs.landing_writer(spark, f"{landing}/*", sink, ckpt, fmt="json"))
    second.repartition(2).write.json(f"{landing}/b")
    drain(cs.landing_writer(spark, f"{landing}/*", sink, ckpt, fmt="json"))
    got = spark.read.parquet(sink)
    assert got.schema == STATUS or got.schema.simpleString() == STATUS.simpleString()
    assert Counter(map(str, got.collect())) == Counter(map(str, src.collect()))


def test_a_failing_stream_raises_to_the_caller(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    from rows import status, statuses
    from tagstream.streaming.runner import timed_run

    landing = f"{scratch}/landing"
    statuses(spark, [status(1, "#NFL")]).write.parquet(landing)

    def make():
        stream = spark.readStream.schema(STATUS).parquet(landing)
        failing = stream.select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
        return failing.writeStream.format("parquet").option("path", f"{scratch}/out").option(
            "checkpointLocation", f"{scratch}/ckpt"
        )

    with pytest.raises((PySparkException, RuntimeError)):
        timed_run(lambda: [make()], 3, interval="1 second")
    with pytest.raises(PySparkException):
        drain(make())
