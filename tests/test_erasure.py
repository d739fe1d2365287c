"""Deleted posts and withdrawn points leave the status table and its files, in any order of arrival."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from rows import status, statuses, ts, user
from tagstream.schemas import NOTICE, STATUS
from tagstream.streaming.erasure import ReplacedParts, earlier_versions, erasing_writer
from tagstream.streaming.runner import drain
from tagstream.streaming.tables import read_table
from test_current_and_log import forget_last_commit


def held(rows):
    return Counter(map(str, rows.collect()))


def test_the_order_of_arrival_and_repeated_batches_change_nothing(spark, tables, scratch):
    posts = spark.read.schema(STATUS).parquet(f"{tables['sf0.01']}/statuses.parquet")
    notices = spark.read.schema(NOTICE).parquet(f"{tables['sf0.01']}/notices.parquet")
    results = []
    for order, other in (("id", "status_id"), ("text", "received_at")):
        root = f"{scratch}/{order}"
        posts.repartitionByRange(3, order).write.parquet(f"{root}/statuses")
        notices.repartitionByRange(2, other).write.parquet(f"{root}/notices")
        names = [f"{root}/{n}" for n in ("statuses", "notices", "table", "standing", "checkpoint")]
        drain(erasing_writer(spark, *names, ReplacedParts(names[2]), 1))
        results.append(held(read_table(spark, names[2], STATUS)))
        forget_last_commit(names[4])
        drain(erasing_writer(spark, *names, ReplacedParts(names[2]), 1))
        results.append(held(read_table(spark, names[2], STATUS)))
    assert all(r == results[0] for r in results) and 0 < sum(results[0].values()) < posts.count()


@pytest.mark.parametrize("restarted", [False, True])
def test_erased_posts_leave_the_files(spark, scratch, restarted):
    # Made-up posts and notices; far ids lie in another part of the table.
    names = [f"{scratch}/{n}" for n in ("statuses/*", "notices/*", "table", "standing", "checkpoint")]
    runs = [ReplacedParts(names[2])]

    def deliver(folder, posts, notices):
        statuses(spark, posts).write.parquet(f"{scratch}/statuses/{folder}")
        spark.createDataFrame([(i, ts("2017-12-01 00:00:00"), *n) for i, n in enumerate(notices)], NOTICE).write.parquet(f"{scratch}/notices/{folder}")
        drain(erasing_writer(spark, *names, runs[-1]))
        runs[-1].erase(spark)
        return sorted((r.id, r.text, r.geo and r.geo.lat) for r in read_table(spark, names[2], STATUS).collect())

    far, here = 5 << 50, (1.0, 2.0)
    first = [status(1, "secret", geo=here), status(2, "b", geo=here), status(2, "b", geo=here), status(far, "c", geo=here), status(far + 1, "d", geo=here, author=user(8))]
    assert deliver("a", first, [("delete", None, 99), ("scrub_geo", None, far), ("withhold", 7, 2), (None, 7, far)]) == [(1, "secret", 1.0), (2, "b", 1.0), (2, "b", 1.0), (far, "c", 1.0), (far + 1, "d", 1.0)]
    if restarted:
        runs.append(ReplacedParts(names[2]))
    late = [status(99, "late"), status(3, "e", geo=here)]
    assert deliver("b", late, [("delete", 5, 1), ("scrub_geo", 7, 2), ("scrub_geo", 7, 1)]) == [(2, "b", None), (2, "b", None), (3, "e", 1.0), (far, "c", 1.0), (far + 1, "d", 1.0)]
    assert deliver("c", [status(1, "secret"), status(2, "again", geo=here)], []) == [(2, "again", None), (2, "b", None), (2, "b", None), (3, "e", 1.0), (far, "c", 1.0), (far + 1, "d", 1.0)]
    left = [str(f) for f in Path(names[2]).glob("batch-*/part=*/*.parquet") if "secret" in {r.text for r in spark.read.parquet(str(f)).collect()}]
    named = earlier_versions(spark, names[2])
    assert len(left) == len(named) == int(restarted) and all(f.rsplit("/", 1)[0] in named[0] for f in left)
