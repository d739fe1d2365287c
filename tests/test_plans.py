"""Physical plans: built-in expressions only, pushed-down filters, pruned scans, bounded top-k."""

from __future__ import annotations

import contextlib
import io

import re

import pytest

from tagstream.__main__ import reports
from tagstream.operators.envelopes import encode_messages
from tagstream.operators.filters import track_filter
from tagstream.plans import search_jobs, status_jobs, topic_jobs
from tagstream.schemas import STATUS


def explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan(df) -> str:
    return explained(df, "formatted")


def optimized(df) -> str:
    text = explained(df, "extended")
    return text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        status_jobs.status_league_leaderboard,
        status_jobs.daily_league_counts,
        status_jobs.ingest_rate,
        status_jobs.repeated_status_ids,
        search_jobs.flu_timezone_counts_all,
        search_jobs.search_row_counts,
        topic_jobs.hashtag_counts,
        topic_jobs.top_hashtags,
        topic_jobs.quarantined_payloads,
    ],
)
def test_no_python_in_plans(spark, tables, job):
    text = plan(job(spark, tables["sf0.001"]))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_ingest_transform_needs_no_shuffle(spark, tables):
    src = spark.read.schema(STATUS).parquet(f"{tables['sf0.001']}/statuses.parquet")
    text = plan(encode_messages(track_filter(src), "Twitter"))
    assert "Exchange" not in text


def test_scans_are_pruned_and_filtered(spark, tables):
    tracked = plan(status_jobs.tracked_statuses(spark, tables["sf0.001"]))
    assert "ReadSchema: struct<id:bigint,text:string>" in tracked
    counts = plan(topic_jobs.hashtag_counts(spark, tables["sf0.001"]))
    assert "EqualTo(topic,Twitter)" in counts
    assert "timestampType" not in counts.split("ReadSchema:")[1].split("\n")[0]
    assert "key:binary" not in counts.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_bounded_not_a_full_sort(spark, tables):
    for df in (
        status_jobs.status_league_leaderboard(spark, tables["sf0.001"]),
        topic_jobs.top_hashtags(spark, tables["sf0.001"]),
    ):
        assert "TakeOrderedAndProject" in plan(df)


def test_capped_search_reads_the_table_once_and_cuts_by_top_n(spark, tables):
    page = plan(search_jobs.search_capped(spark, tables["sf0.001"]))
    assert "TakeOrderedAndProject" in page and "Join" not in page
    assert len(re.findall(r"^\(\d+\) Scan parquet", page, re.MULTILINE)) <= 1


def test_payloads_are_parsed_once(spark, tables):
    for job in (topic_jobs.hashtag_counts, topic_jobs.quarantined_payloads, topic_jobs.topic_row_counts):
        assert optimized(job(spark, tables["sf0.001"])).count("from_json") == 1, job


BATCH_REPORTS = {name: fn for name, fn in reports().items() if fn.__module__ != "tagstream.plans.stream_jobs"}


@pytest.mark.parametrize("name", sorted(BATCH_REPORTS))
def test_every_batch_report_stays_in_the_jvm_without_cross_joins(spark, tables, name):
    text = plan(BATCH_REPORTS[name](spark, tables["sf0.001"]))
    for bad in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


# Reports whose broadcast side has a proven bound: the per-partition offsets of a global rank.
BOUNDED_BROADCASTS = {
    "search_capped", "search_first_status", "flu_search_table", "timezone_counts", "timezone_leaderboard",
    "search_table_head", "search_page", "flu_timezone_counts_all",
    "frequent_hashtags",  # the names of a sketch of bounded size
}

# Reports that join two sides of any size: Spark may broadcast one after checking its size, no hint may force it.
JOINED_BY_SIZE = [
    "league_timezone_counts", "league_top_authors", "author_at_sending", "author_sessions", "counter_history", "delivery_audit",
]


@pytest.mark.parametrize("name", JOINED_BY_SIZE)
def test_joins_of_any_size_force_no_broadcast(spark, tables, name):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        assert "BroadcastExchange" not in plan(BATCH_REPORTS[name](spark, tables["sf0.001"]))
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("name", sorted(set(BATCH_REPORTS) - set(JOINED_BY_SIZE)))
def test_broadcasts_only_where_bounded(spark, tables, name):
    if "BroadcastExchange" in plan(BATCH_REPORTS[name](spark, tables["sf0.001"])):
        assert name in BOUNDED_BROADCASTS


def test_ingest_rate_reads_two_columns_and_combines_before_the_shuffle(spark, tables):
    text = plan(status_jobs.ingest_rate(spark, tables["sf0.001"]))
    assert "ReadSchema: struct<text:string,created_at:timestamp>" in text
    assert "partial_count" in text
    assert text.count("hashpartitioning") == 1
