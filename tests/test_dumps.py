"""Record dumps and payload exports on hand-made records."""

from __future__ import annotations

from rows import record, records
from tagstream.operators.dumps import in_log_order, payload_texts, record_lines
from tagstream.sources.text import write_text_lines


def test_record_lines(spark):
    # Made-up records: a keyed message, a null payload, an empty one, a newline inside, invalid UTF-8.
    recs = records(spark, [
        record(b"hello", 3, key=b"k1"),
        record(None, 4),
        record(b"", 5),
        record(b"a\nb", 6),
        record(b"ok\xffok", 7),
    ])
    got = {r.offset: r.line for r in record_lines(recs).collect()}
    assert got[3] == "offset = 3, key = k1, value = hello"
    assert got[4] == "offset = 4, key = null, value = null"
    assert got[5] == "offset = 5, key = null, value = "
    assert got[6] == "offset = 6, key = null, value = a\nb"
    assert got[7] == "offset = 7, key = null, value = ok\ufffdok"


def test_payload_text_export_in_log_order(spark, scratch):
    recs = records(spark, [record(f"p{p}o{o}".encode(), o, partition=p) for p in (1, 0) for o in (9, 2, 5)])
    rows = payload_texts(recs)
    out = f"{scratch}/dump"
    write_text_lines(in_log_order(rows), "value", out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(r.value for r in rows.collect())
    texts = spark.read.text(out)
    ordered = [r.value for r in in_log_order(rows).collect()]
    assert ordered == ["p0o2", "p0o5", "p0o9", "p1o2", "p1o5", "p1o9"]
    assert texts.count() == 6


def test_dumps_of_whole_tables_match_python_decoding(spark, tables):
    from tagstream.plans import topic_jobs
    from tagstream.schemas import RECORD

    for scale in ("sf0.01", "odd"):
        src = {
            (r.topic, r.partition, r.offset): r
            for r in spark.read.schema(RECORD).parquet(f"{tables[scale]}/topic_records.parquet").collect()
        }
        raw = topic_jobs.raw_topic_dump(spark, tables[scale], ["Twitter", "testtopic"]).collect()
        lines = topic_jobs.record_dump(spark, tables[scale], ["Twitter", "testtopic"]).collect()
        assert len(raw) == len(lines) == sum(1 for k in src if k[0] in ("Twitter", "testtopic"))

        def text(b):
            return None if b is None else bytes(b).decode("utf-8", errors="replace")

        def shown(b):
            return "null" if b is None else text(b)

        for r in raw:
            assert r.value == text(src[(r.topic, r.partition, r.offset)].value)
        for r in lines:
            rec = src[(r.topic, r.partition, r.offset)]
            assert r.line == f"offset = {rec.offset}, key = {shown(rec.key)}, value = {shown(rec.value)}"
