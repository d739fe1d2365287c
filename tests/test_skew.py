"""One status id holding a third of all rows: results stay exact, and every
aggregation combines map-side, so the hot id crosses the shuffle as at most one
row per task."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

from rows import UTC, status, statuses
from tagstream.operators import search
from tagstream.operators.audit import repeated_status_ids
from tagstream.plans import leaderboards as lb

HOT = 42
TEXTS = ["#NFL go", "#NBA #NFL", "#flu again", "quiet", None]


def skewed_rows(n: int = 1800) -> list[dict]:
    rng = random.Random(5)
    rows = []
    for i in range(n):
        sid = HOT if i % 3 == 0 else 1000 + i
        created = f"2017-12-09 03:{rng.randrange(60):02d}:{rng.randrange(60):02d}"
        rows.append(status(sid, rng.choice(TEXTS), created, retweets=rng.randrange(4), favorites=rng.randrange(4)))
    return rows


def copy_key(row: dict) -> tuple:
    digest = b"" if row["text"] is None else hashlib.md5(row["text"].encode()).digest()
    return (row["retweet_count"], row["favorite_count"], row["created_at"], digest)


def test_hot_id_audit_is_exact(spark):
    rows = skewed_rows()
    hot = [r for r in rows if r["id"] == HOT]
    got = repeated_status_ids(statuses(spark, rows).repartition(6)).collect()
    assert len(got) == 1
    (r,) = got
    assert r["id"] == HOT
    assert r["copies"] == len(hot) == len(rows) // 3
    assert r["versions"] == len({repr(sorted(h.items())) for h in hot})
    assert r["max_retweet_count"] == max(h["retweet_count"] for h in hot)


def test_hot_id_best_copy_is_exact(spark):
    rows = skewed_rows()
    best: dict = {}
    for r in rows:
        if r["id"] not in best or copy_key(r) > copy_key(best[r["id"]]):
            best[r["id"]] = r
    want = {(sid, r["created_at"]) for sid, r in best.items() if r["text"] == "#flu again"}
    got = search.best_copies(statuses(spark, rows).repartition(6), "#flu").collect()
    assert {(r["id"], r["created_at"].astimezone(UTC)) for r in got} == want


def test_aggregations_combine_before_the_shuffle(spark):
    df = statuses(spark, skewed_rows(60)).repartition(6)
    for result in (
        repeated_status_ids(df),
        search.best_copies(df, "#flu"),
        lb.hashtag_counts(lb.status_labels(df)),
        lb.ingest_rate(df),
    ):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan, plan


def test_hot_slot_counts_every_delivery(spark):
    base = dt.datetime(2017, 12, 9, 3, 4, 5, tzinfo=UTC)
    rows = [status(i, "#NHL") for i in range(300)]
    for i, r in enumerate(rows):
        r["created_at"] = base if i % 3 == 0 else base + dt.timedelta(seconds=5 * (i + 1))
    got = {r["batch_start"].astimezone(UTC): r["tracked"] for r in lb.ingest_rate(statuses(spark, rows).repartition(6)).collect()}
    assert got[base] == 100
    assert sum(got.values()) == 300
