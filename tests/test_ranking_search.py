"""Counting, top-k cuts, global ranks and the capped search, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rows import UTC, status, statuses, ts, user
from tagstream.operators.ranking import rank_all, top_k, top_k_without, value_counts
from tagstream.operators import search
from tagstream.plans import leaderboards as lb


def counts_df(spark, pairs):
    return spark.createDataFrame(pairs, "hashtags string, count bigint")


def test_top_k_drops_first_by_position(spark):
    counts = counts_df(spark, [("#NFL", 5), ("", 3), ("#NBA", 1)])
    got = [(r.hashtags, r["count"], r["rank"]) for r in top_k(counts, "hashtags", 6, skip=1).orderBy("rank").collect()]
    assert got == [("", 3, 2), ("#NBA", 1, 3)]


def test_ties_keep_the_smaller_key(spark):
    counts = counts_df(spark, [("b", 2), ("a", 2), ("c", 2), ("d", 9)])
    got = [r.hashtags for r in top_k(counts, "hashtags", 3).orderBy("rank").collect()]
    assert got == ["d", "a", "b"]


def test_drop_empty_keeps_positions(spark):
    counts = counts_df(spark, [("", 9), ("#NFL", 5), ("#NBA", 4), ("#NHL", 3), ("#MLB", 2), ("#MLB #NHL", 1), ("#NBA #NFL", 1)])
    got = [(r.hashtags, r["rank"]) for r in top_k_without(counts, "hashtags", 6, "").orderBy("rank").collect()]
    assert got == [("#NFL", 2), ("#NBA", 3), ("#NHL", 4), ("#MLB", 5), ("#MLB #NHL", 6)]


def test_value_counts_drop_null_keys_keep_empty(spark):
    df = spark.createDataFrame([("x",), ("",), (None,), ("",)], "k string")
    assert {(r.k, r["count"]) for r in value_counts(df, "k").collect()} == {("x", 1), ("", 2)}


def test_rank_all_matches_brute_force(spark):
    rng = random.Random(7)
    pairs = [(f"z{i:03d}", rng.randint(1, 20)) for i in range(300)]
    df = spark.createDataFrame(pairs, "k string, count bigint").repartition(5)
    got = {r.k: r["rank"] for r in rank_all(df, [F.col("count").desc(), F.col("k").asc()]).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(pairs, key=lambda p: (-p[1], p[0])))}
    assert got == expected


def test_search_uses_the_copy_with_most_counters(spark):
    rows = [
        status(1, "a #flu", created="2017-12-01 00:00:00", retweets=1, author=user(1, time_zone=None)),
        status(1, "a #flu", created="2017-12-01 00:00:00", retweets=5, author=user(1, time_zone="Lima")),
        status(2, "#Flu!", created="2017-12-02 00:00:00"),
        status(3, "#fluent", created="2017-12-03 00:00:00"),
        status(4, "no match", created="2017-12-04 00:00:00", retweets=9),
        status(4, "late #flu", created="2017-12-04 00:00:00", retweets=1),
        status(5, None, created="2017-12-05 00:00:00"),
    ]
    df = statuses(spark, rows)
    got = search.newest_matches(df, "#flu", 10).collect()
    assert sorted(r.id for r in got) == [1, 2]
    assert [r.user.time_zone for r in got if r.id == 1] == ["Lima"]
    page = search.search_page(df, "#flu", 15).orderBy("rank").collect()
    assert [(r.id, r["rank"]) for r in page] == [(2, 1), (1, 2)]


def test_copies_that_tie_on_counters_go_by_time_then_text_then_point(spark):
    late = "2017-12-20 00:00:00"
    rows = [status(1, f"{c} #flu") for c in "hgfedcba"]
    rows += [status(2, "z #flu"), status(2, "a #flu", created=late)]
    rows += [status(3, "#flu", geo=g) for g in (None, (1.0, 5.0), (2.0, 1.0), (2.0, None))]
    got = {r.id: (r.text, r.geo and tuple(r.geo)) for r in search.newest_matches(statuses(spark, rows), "#flu", 10).collect()}
    assert got == {1: ("h #flu", None), 2: ("a #flu", None), 3: ("#flu", (2.0, 1.0))}


def test_cap_applies_before_the_time_zone_filter(spark):
    rows = [status(i, "#flu", created=f"2017-12-{i:02d} 00:00:00", author=user(i, time_zone="Lima")) for i in range(1, 6)]
    rows += [status(i, "#flu", created=f"2017-12-{i:02d} 00:00:00", author=user(i, time_zone=None)) for i in range(10, 13)]
    df = statuses(spark, rows)
    assert lb.timezone_leaderboard(df, "#flu", n=3, k=10).count() == 0
    got = lb.timezone_leaderboard(df, "#flu", n=5, k=10).collect()
    assert [(r.userTimezone, r["count"]) for r in got] == [("Lima", 2)]


def test_empty_and_null_time_zones(spark):
    rows = [
        status(1, "#flu", author=user(1, time_zone="")),
        status(2, "#flu", author=user(2, time_zone=None)),
        status(3, "#flu", author=user(3, time_zone="")),
    ]
    got = lb.timezone_counts_all(statuses(spark, rows), "#flu").collect()
    assert [(r.userTimezone, r["count"], r["rank"]) for r in got] == [("", 2, 1)]


def test_counts_sum_to_rows_and_ignore_partitioning(spark):
    rng = random.Random(3)
    texts = ["#NFL", "#NBA #NFL", "#nfl", "(#NHL)", "#MLB x", "x #NHL #MLB"]
    rows = [status(i, rng.choice(texts)) for i in range(400)]
    df = statuses(spark, rows)
    labelled = lb.status_labels(df)
    counts = lb.hashtag_counts(labelled)
    assert counts.agg(F.sum("count")).first()[0] == labelled.count() == 400
    again = lb.hashtag_counts(lb.status_labels(df.repartition(7)))
    assert sorted(counts.collect()) == sorted(again.collect())


def test_repeated_status_ids_tell_versions_apart(spark):
    from tagstream.operators.audit import repeated_status_ids

    rows = [
        status(1, "a"), status(1, "a"),                      # exact repeat: one version
        status(2, "a", retweets=1), status(2, "a", retweets=5),  # refreshed counter
        status(3, None, author=user(3, time_zone="x")), status(3, "x", author=user(3, time_zone=None)),
        status(4, "a", geo=None), status(4, "a", geo=(0.0, 0.0)),
        status(5, "only once"),
    ]
    got = {r.id: (r.copies, r.versions, r.max_retweet_count) for r in repeated_status_ids(statuses(spark, rows)).collect()}
    assert got == {1: (2, 1, 0), 2: (2, 2, 5), 3: (2, 2, 0), 4: (2, 2, 0)}


def test_distinct_author_estimates_within_five_percent(spark, tables):
    from tagstream.schemas import STATUS

    for scale in ("sf0.01", "sf0.1", "odd"):
        src = spark.read.schema(STATUS).parquet(f"{tables[scale]}/statuses.parquet")
        approx = {r.hashtags: r.authors for r in lb.distinct_authors_per_label(src).collect()}
        exact = {
            r.hashtags: r.n
            for r in lb.status_labels(src).groupBy("hashtags").agg(F.countDistinct("user.id").alias("n")).collect()
        }
        assert set(approx) == set(exact)
        for label, n in exact.items():
            assert abs(approx[label] - n) <= 0.05 * n, (scale, label, approx[label], n)


def test_ingest_rate_matches_brute_force(spark):
    # text -> whether ingest tracks it (whole tag, case ignored)
    texts = {
        "go #NFL": True,
        "#nba tonight": True,
        "(#NHL)": True,
        "#NFLX earnings": False,
        "no tags": False,
        "": False,
        None: False,
    }
    rng = random.Random(11)
    base = dt.datetime(2017, 12, 9, 3, 4, 0, tzinfo=UTC)
    rows = []
    for i in range(300):
        text = rng.choice(list(texts))
        row = status(i, text)
        row["created_at"] = base + dt.timedelta(seconds=rng.randrange(0, 40))
        rows.append(row)
    rows.append(dict(rows[0]))  # a repeated delivery counts again
    undated = status(900, "go #NFL")
    undated["created_at"] = None
    rows.append(undated)

    want: dict = {}
    for row in rows:
        t = row["created_at"]
        start = None if t is None else t - dt.timedelta(seconds=t.second % 5)
        n, k = want.get(start, (0, 0))
        want[start] = (n + 1, k + int(texts[row["text"]]))

    got = lb.ingest_rate(statuses(spark, rows).repartition(5)).collect()
    assert {
        (r["batch_start"].astimezone(UTC) if r["batch_start"] else None): (r["statuses"], r["tracked"])
        for r in got
    } == want
    for r in got:
        assert r["tracked_per_second"] == r["tracked"] / 5
        if r["batch_start"] is None:
            assert r["batch_end"] is None
        else:
            assert r["batch_end"] - r["batch_start"] == dt.timedelta(seconds=5)
    assert sum(r["statuses"] for r in got) == len(rows)


def test_ingest_rate_slots_start_on_multiples_of_the_batch(spark):
    rows = [status(1, "#MLB", "2017-12-09 03:04:04"), status(2, "#MLB", "2017-12-09 03:04:05")]
    got = sorted(lb.ingest_rate(statuses(spark, rows)).collect())
    assert [r["batch_start"].astimezone(UTC) for r in got] == [
        ts("2017-12-09 03:04:00"),
        ts("2017-12-09 03:04:05"),
    ]


def test_capped_search_is_one_plan_without_an_upper_limit(spark):
    df = statuses(spark, [status(i, "#flu" if i % 3 else "calm", created=f"2017-12-09 03:{i:02d}:00") for i in range(30)])
    spark.sparkContext.setJobGroup("declare-search", "")
    found = search.newest_matches(df, "#flu", 7)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("declare-search")
    assert sorted(r.id for r in found.collect()) == [20, 22, 23, 25, 26, 28, 29]
    assert search.newest_matches(df, "#flu", 2_000_000).count() == 20
    with pytest.raises(ValueError, match="non-negative"):
        search.newest_matches(df, "#flu", -1)
    assert search.newest_matches(df, "#flu", 0).count() == 0
