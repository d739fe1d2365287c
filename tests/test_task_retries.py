"""Jobs give the same results when tasks fail once and are retried.

Runs in its own Spark process with task retries enabled; a filter made up
for the test fails the first attempt of one task of the scan.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path

SCRIPT = textwrap.dedent(
    """
    import json, sys, tempfile
    sys.path.insert(0, sys.argv[1])
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F, types as T
    spark = (SparkSession.builder.master("local[4,4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    from tagstream.plans import leaderboards as lb
    from tagstream.sources.statuses import read_statuses
    from tagstream.sources.topics import topic_scan

    @F.udf(T.BooleanType())
    def fails_first_attempt(x):
        ctx = TaskContext.get()
        if ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
            raise RuntimeError("made-up task failure for the test")
        return True

    tables = sys.argv[2]
    out = {}
    for flaky in (False, True):
        st = read_statuses(spark, tables + "/statuses.parquet")
        rec = topic_scan(spark, tables + "/topic_records.parquet", ["Twitter"])
        if flaky:
            st = st.where(fails_first_attempt("id"))
            rec = rec.where(fails_first_attempt("offset"))
        out[str(flaky)] = {
            "status": sorted(map(list, lb.status_league_leaderboard(st).collect())),
            "replay": sorted(map(list, lb.league_leaderboard(rec).collect())),
            "zones": sorted(map(list, lb.timezone_counts_all(st, "#flu").collect())),
        }
    print(json.dumps(out))
    """
)


def test_results_survive_task_retries(tables):
    repo = str(Path(__file__).resolve().parent.parent)
    proc = subprocess.run(
        [sys.executable, "-c", SCRIPT, repo, tables["sf0.01"]],
        capture_output=True, text=True, timeout=600, env=dict(os.environ),
    )
    assert proc.returncode == 0, proc.stderr[-2000:]
    result = json.loads(proc.stdout.strip().splitlines()[-1])
    assert result["True"] == result["False"]
    assert result["False"]["status"] and result["False"]["replay"] and result["False"]["zones"]
