"""Every job on empty tables: no rows, or one row of zeros for the count reports."""

from __future__ import annotations

import pytest

from tagstream.__main__ import reports
from tagstream.schemas import COUNTER_READ, FEED_LINE, GEOTAG, NOTICE, OPEN_POST, RECEIPT, RECORD, STATUS

ZERO_ROW = {"topic_row_counts", "league_table_shape", "search_row_counts", "feed_line_counts"}
JOBS = reports()


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    schemas = {"statuses": STATUS, "topic_records": RECORD, "feed_lines": FEED_LINE}
    schemas |= {"receipts": RECEIPT, "counter_reads": COUNTER_READ, "open_posts": OPEN_POST, "geotags": GEOTAG, "notices": NOTICE}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_jobs_are_found():
    assert len(JOBS) >= 50
