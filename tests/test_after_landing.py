"""Reports that follow posts after landing: any split of the input, late rows, restarts, and hot keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from rows import envelope_json, record, records, status, statuses, ts, user
from tagstream.operators import delivery, popular_tags
from tagstream.schemas import RECEIPT, RECORD
from tagstream.streaming import merging
from tagstream.streaming.runner import drain
from tagstream.streaming.tables import newest_parts, read_table
from test_current_and_log import forget_last_commit


def landed(spark, tables, scratch, name, schema, order):
    """The table's rows dealt into three files by another order, each to be taken by a batch of its own."""
    rows = spark.read.schema(schema).parquet(f"{tables['sf0.001']}/{name}.parquet")
    path = f"{scratch}/{order}/{name}"
    rows.repartitionByRange(3, order).write.parquet(path)
    return path


def test_a_lost_status_is_told_once_its_wait_has_passed(spark, scratch):
    def deliver(folder, posts, receipts):
        statuses(spark, posts).write.parquet(f"{scratch}/statuses/{folder}")
        spark.createDataFrame(receipts, RECEIPT).write.parquet(f"{scratch}/receipts/{folder}")
        drain(merging.delivery_writer(spark, f"{scratch}/statuses/*", f"{scratch}/receipts/*", f"{scratch}/table", f"{scratch}/checkpoint"))
        kept = read_table(spark, f"{scratch}/table", delivery.DELIVERY)
        return sorted(r.id for r in delivery.lost_statuses(kept).collect()), {r.id: (r.messages, r.delay_seconds) for r in delivery.delivery_report(kept).collect()}

    start = "2017-12-01 00:00:00"
    lost, report = deliver("a", [status(1, "#NFL", start), status(2, "#nba!", start), status(3, "none", start)], [(1, 9, "Twitter", ts(start))])
    assert lost == [] and report == {1: (0, None), 2: (0, None)}
    late = [(2, 2, "Twitter", ts("2017-12-01 00:00:01.5")), (3, 2, "testtopic", ts(start)), (4, 1, "Twitter", ts("2017-12-03 00:00:01"))]
    lost, report = deliver("b", [status(3, "#MLB", "2017-12-03 00:00:00")], late)
    assert lost == [1] and report == {1: (0, None), 2: (1, 1.5), 3: (0, None)}


def test_a_hashtag_search_reads_its_own_parts_and_forgets_replaced_texts(spark, scratch):
    def deliver(folder, posts):
        statuses(spark, posts).write.parquet(f"{scratch}/landing/{folder}")
        drain(merging.index_writer(spark, f"{scratch}/landing/*", f"{scratch}/current", f"{scratch}/index", f"{scratch}/checkpoint"))
        return lambda tag: sorted(r.id for r in merging.find_hashtag(spark, f"{scratch}/index", tag).collect())

    find = deliver("a", [status(1, "(#Flu!) #NFL#NBA x#MLB"), status(2, "#flu #flu #été"), status(3, None)])
    assert (find("#FLU"), find("#nfl"), find("#nba"), find("#mlb"), find("#ÉTÉ")) == ([1, 2], [1], [], [], [2])
    find = deliver("b", [status(1, "#other", retweets=3), status(2, "#fewer", favorites=-1)])
    assert (find("#flu"), find("#nfl"), find("#other"), find("#fewer")) == ([2], [], [1], [])
    read = merging.find_hashtag(spark, f"{scratch}/index", "#flu").inputFiles()
    parts = {p for p, last in newest_parts(spark, f"{scratch}/index").items() if last["folder"]}
    assert len({f.rsplit("/", 2)[1] for f in read}) == 1 < len(parts)


def test_messages_come_again_only_after_a_day_of_silence(spark, scratch):
    message, other = envelope_json("a"), envelope_json("b")
    days = [[(message, "01 00:00"), (message, "01 12:00"), (None, "01 12:00")], [(message, "02 12:00"), (None, "02 13:00"), (other, "02 13:00")], [(message, "03 12:01"), (other, "03 12:30")]]
    handed, offset = [], 0
    for day, sent in enumerate(days):
        rows = [record(value, offset + i) | {"timestamp": ts(f"2017-12-{time}:00")} for i, (value, time) in enumerate(sent)]
        offset += len(rows)
        records(spark, rows).write.parquet(f"{scratch}/log/{day}")
        for again in (False, True):
            if again:
                forget_last_commit(f"{scratch}/checkpoint")
            drain(merging.once_writer(spark, f"{scratch}/log/*", f"{scratch}/seen", f"{scratch}/handed", f"{scratch}/checkpoint"))
        handed.append(sorted(r.offset for r in read_table(spark, f"{scratch}/handed", merging.HANDED).collect()))
    assert handed == [[0, 2], [0, 2, 4, 5], [0, 2, 4, 5, 6]]
    assert read_table(spark, f"{scratch}/seen", merging.SEEN).count() == 2


def invented_posts(seed, n):
    """Made-up posts: a few hashtags everywhere, most only once, some in groups; null and plain texts too."""
    chance = random.Random(seed)
    groups = [["#A", "#b", "#c"], ["#x", "#Y", "#z", "#w"], ["#top"]]
    return [(i, None if i % 50 == 0 else " ".join([*chance.choice(groups), f"#rare{i}", "#TOP" if chance.random() < 0.5 else "plain"])) for i in range(n)]


def tag_sets(posts):
    return [{w.lower() for w in (text or "").split() if w[0] == "#"} for _, text in posts]


def test_frequent_hashtags_match_an_exact_count(spark):
    posts = invented_posts(1, 3_000)
    counts = Counter(t for tags in tag_sets(posts) for t in tags)
    found = popular_tags.frequent_hashtags(spark.createDataFrame(posts, "post_id int, text string").repartition(5), one_in=5)
    assert {(r.hashtag, r.posts, r.share) for r in found.collect()} == {(t, n, n / 3_000) for t, n in counts.items() if 5 * n >= 3_000}


def test_hashtag_sets_match_an_exact_count(spark):
    posts = invented_posts(2, 400)
    counts = Counter(s for tags in tag_sets(posts) for k in range(3, len(tags) + 1) for s in combinations(sorted(tags), k))
    for least, one_in in ((5, 1000), (2, 4)):
        found = popular_tags.hashtag_sets(spark.createDataFrame(posts, "post_id int, text string"), least_posts=least, one_in=one_in)
        assert {(r.hashtags, r["size"], r.posts) for r in found.collect()} == {(" ".join(s), len(s), n) for s, n in counts.items() if n >= max(least, 400 / one_in)}
