"""Authors, time zones and companion tags on small made-up rows with results written by hand."""

from __future__ import annotations

from rows import status, statuses

from tagstream.operators import audience
from tagstream.operators.envelopes import encode_messages
from pyspark.sql import functions as F


def placed(sid, text, author, zone, created="2017-12-09 03:04:05"):
    row = status(sid, text, created)
    row["user"] = {**row["user"], "id": author, "time_zone": zone}
    return row


def topic(spark, rows):
    sent = encode_messages(statuses(spark, rows), "Twitter")
    return sent.select("*", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))


def test_messages_take_the_latest_zone_of_their_author(spark):
    rows = [
        placed(1, "#NFL", 7, "Old", "2017-12-01 00:00:00"),
        placed(2, "#NFL #NBA", 7, "New"),
        placed(3, "none", 7, None, "2017-12-20 00:00:00"),
        placed(4, "#NFL", 8, None),
    ]
    found = audience.league_timezone_counts(topic(spark, [*rows, rows[0]]), statuses(spark, rows)).collect()
    assert {tuple(r) for r in found} == {("#NFL", "New", 2), ("#NBA #NFL", "New", 1), ("", "New", 1), ("#NFL", None, 1)}


def test_top_authors_count_each_status_once(spark):
    rows = [placed(1, "#NFL #NHL", 7, None), placed(2, "#NFL", 7, None), placed(3, "#NFL", 10, None), placed(4, "#NFL", 9, None)]
    found = audience.league_top_authors(topic(spark, [*rows, rows[2], rows[2]]), k=2).collect()
    assert {tuple(r) for r in found} == {("#NFL", "7", 2, 0.5, 1), ("#NFL", "10", 1, 0.25, 2), ("#NHL", "7", 1, 1.0, 1)}


def test_shares_are_weekly_and_in_distinct_statuses(spark):
    sunday, monday = "2017-12-10 23:59:59", "2017-12-11 00:00:00"
    rows = [placed(1, "#Flu!", 1, "", sunday), placed(1, "no more", 1, "", sunday), placed(2, "#fluent", 1, "", sunday), placed(3, None, 1, "", monday), placed(4, "#flu", 1, None)]
    found = {(str(r.week), r.userTimezone, r.statuses, r.flu_statuses, r.share) for r in audience.term_share_by_timezone(statuses(spark, rows)).collect()}
    assert found == {("2017-12-04", "", 2, 1, 0.5), ("2017-12-11", "", 1, 0, 0.0)}


def test_companions_are_whole_hashtags_in_lower_case(spark):
    texts = ["(#Nba!) #Playoffs #playoffs", "#NFL#NBA x#NBA", "#NBA #nfl", "#NFLDraft #nba", None, "𝒜#NFL #NBA"]
    rows = [status(i, t) for i, t in enumerate(texts)]
    found = {tuple(r) for r in audience.companion_tags(statuses(spark, [*rows, rows[0]])).collect()}
    assert found == {("#NBA", "#playoffs", 1), ("#NBA", "#nfl", 1), ("#NFL", "#nba", 1), ("#NBA", "#nfldraft", 1)}
