"""The current status table and the numbered topic log, across restarts and batches that run again."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from rows import status, statuses
from tagstream.schemas import CURRENT_STATUS, STATUS
from tagstream.streaming.consumers import current_status_writer
from tagstream.streaming.runner import drain
from tagstream.streaming.tables import read_table


def forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as if the job had died before it noted its last batch as done."""
    last = max((p for p in Path(f"{checkpoint}/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for name in (last.name, f".{last.name}.crc"):
        Path(f"{checkpoint}/commits/{name}").unlink()


def test_current_statuses_do_not_depend_on_how_the_input_arrives(spark, tables, scratch):
    src = spark.read.schema(STATUS).parquet(f"{tables['sf0.001']}/statuses.parquet")
    results = []
    for name, order in (("up", "created_at"), ("down", "text")):
        landing, table, checkpoint = (f"{scratch}/{name}/{n}" for n in ("landing", "table", "checkpoint"))
        src.repartitionByRange(3, order).write.parquet(landing)
        drain(current_status_writer(spark, landing, table, checkpoint, max_files_per_trigger=1))
        results.append(Counter(map(str, read_table(spark, table, CURRENT_STATUS).collect())))
    assert results[0] == results[1]
    assert sum(results[0].values()) == src.select("id").distinct().count()


def test_a_late_copy_updates_its_row_and_a_repeated_batch_counts_once(spark, scratch):
    landing, table, checkpoint = (f"{scratch}/{n}" for n in ("landing", "table", "checkpoint"))

    def deliver(folder, rows):
        statuses(spark, rows).coalesce(1).write.parquet(f"{landing}/{folder}")
        drain(current_status_writer(spark, f"{landing}/*", table, checkpoint))

    def held():
        return {r["id"]: (r["text"], r["deliveries"]) for r in read_table(spark, table, CURRENT_STATUS).collect()}

    far = 5 << 50
    deliver("a", [status(1, "first"), status(far, None)])
    before = read_table(spark, table, CURRENT_STATUS)
    deliver("b", [status(1, "second"), status(1, "first")])
    assert held() == {1: ("second", 3), far: (None, 1)}
    assert {r["id"]: r["deliveries"] for r in before.collect()} == {1: 1, far: 1}  # a reader from before still has its table
    forget_last_commit(checkpoint)
    drain(current_status_writer(spark, f"{landing}/*", table, checkpoint))
    assert held() == {1: ("second", 3), far: (None, 1)}
