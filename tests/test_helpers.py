"""Public helpers not covered elsewhere: replay quarantine, row counts, envelope rows."""

from __future__ import annotations

from rows import status, statuses, user
from tagstream.operators.envelopes import to_envelope
from tagstream.operators.tables import row_count, table_shape
from tagstream.plans import topic_jobs


def test_replay_keeps_its_quarantine(spark, tables, scratch):
    out = f"{scratch}/replay"
    topic_jobs.league_leaderboard(spark, tables["sf0.01"], out=out).collect()
    replay = spark.read.parquet(out)
    got = sorted((r.partition, r.offset, r.reason) for r in topic_jobs.replay_quarantine(replay).collect())
    want = sorted((r.partition, r.offset, r.reason) for r in topic_jobs.quarantined_payloads(spark, tables["sf0.01"]).collect())
    assert got == want and got


def test_row_count_and_shape(spark):
    df = statuses(spark, [status(i, "x") for i in range(7)])
    assert row_count(df).first().n_rows == 7
    assert row_count(df.where("id < 0")).first().n_rows == 0
    assert tuple(table_shape(df).first()) == (7, len(df.columns))


def test_envelope_rows(spark):
    df = statuses(spark, [status(5, "go #NFL", geo=(1.5, 0.0), author=user(9))])
    env = to_envelope(df).first()
    assert env.id == "5" and env.text == "go #NFL" and env.created_at == "Sat Dec 09 03:04:05 UTC 2017"
    assert (env.location.lat, env.location.lon) == ("1.5", "0.0")
    assert env.user.id == "9" and env.user.screen_name == "user_9"
