"""Parsing raw feed lines: posts, control lines and quarantine reasons."""

from __future__ import annotations

import json

from rows import feed_lines
from tagstream.operators.feed import classify_feed_lines, feed_line_counts, feed_posts


def post(**over):
    # A made-up feed post object.
    base = {
        "created_at": "Wed Nov 01 00:04:52 +0000 2017",
        "id": 925593986579333121,
        "id_str": "925593986579333121",
        "text": "caf\u00e9 #NFL\nsecond line",
        "source": "web",
        "retweet_count": 2,
        "favorite_count": 3,
        "geo": {"lat": 1.5, "lon": 0.0},
        "user": {"id": 1000000000000001, "name": "A", "screen_name": "a", "profile_image_url": "u",
                 "created_at": "Tue Oct 05 01:46:20 +0000 2010", "description": "", "followers_count": 1,
                 "friends_count": 2, "location": " x ", "time_zone": None},
        "lang": "en",
    }
    base.update(over)
    return json.dumps(base)


def test_classification(spark):
    no_user = json.loads(post())
    del no_user["user"]
    values = [
        post(),
        "",
        "   ",
        '{"delete": {"status": {"id": 1}}}',
        '{"limit": {"track": 5}}',
        post()[:-10],
        post(retweet_count="2"),
        post(created_at="2017-11-01 00:04:52"),
        json.dumps(no_user),
        post(id=1.5),
        post(favorite_count=None, geo=None),
        json.dumps(json.loads(post()), ensure_ascii=True),
    ]
    got = {r.line_id: (r.kind, r.reason) for r in classify_feed_lines(feed_lines(spark, values)).collect()}
    assert got == {
        0: ("post", None),
        1: ("control", None),
        2: ("control", None),
        3: ("control", None),
        4: ("control", None),
        5: ("quarantined", "not_json"),
        6: ("quarantined", "bad_counter"),
        7: ("quarantined", "bad_created_at"),
        8: ("quarantined", "bad_user"),
        9: ("quarantined", "bad_id"),
        10: ("post", None),
        11: ("post", None),
    }
    counts = feed_line_counts(classify_feed_lines(feed_lines(spark, values))).first()
    assert (counts.posts, counts.control, counts.quarantined) == (3, 4, 5)


def test_post_fields(spark):
    rows = feed_posts(classify_feed_lines(feed_lines(spark, [post(), post(), json.dumps(json.loads(post()), ensure_ascii=True)]))).collect()
    assert len(rows) == 3
    for r in rows:
        assert r.id == 925593986579333121
        assert r.text == "caf\u00e9 #NFL\nsecond line"
        assert r.created_at.isoformat().startswith("2017-11-01T00:04:52")
        assert (r.retweet_count, r.favorite_count) == (2, 3)
        assert (r.geo.lat, r.geo.lon) == (1.5, 0.0)
        assert r.user.id == 1000000000000001 and r.user.time_zone is None and r.user.location == " x "
        assert r.user.created_at.isoformat().startswith("2010-10-05T01:46:20")


def test_feed_job_writes_status_table_and_counts(spark, tables, scratch):
    from tagstream.plans import feed_jobs

    out = f"{scratch}/feed"
    posts = feed_jobs.feed_to_statuses(spark, tables["sf0.001"], out=out).count()
    counts = spark.read.parquet(f"{out}/counts").first()
    assert counts.posts == posts > 0
    lines = spark.read.parquet(f"{tables['sf0.001']}/feed_lines.parquet").count()
    assert counts.posts + counts.control + counts.quarantined == lines
