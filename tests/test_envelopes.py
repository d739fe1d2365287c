"""Envelope encoding and payload decoding on hand-made statuses and records."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rows import envelope_json, record, records, status, statuses, user
from tagstream.operators.envelopes import (
    decode_payloads,
    encode_envelopes,
    encode_messages,
    quarantined,
    strict_envelopes,
    valid_envelopes,
)
from tagstream.operators.filters import payload_length_filter


def decoded_rows(spark, payloads):
    recs = records(spark, [record(p, i) for i, p in enumerate(payloads)])
    return {r.offset: r for r in decode_payloads(recs).collect()}


def test_round_trip_keeps_ids_and_text_exactly(spark):
    # Made-up texts with quotes, backslashes, newlines, emoji and odd spaces.
    texts = ['say "hi" \\ there', "line1\nline2\r\n", "emoji \U0001F600 #NFL", "tab\tand\u3000space", ""]
    rows = [status(9007199254740993 + i, t, geo=(1.5, -2.25) if i % 2 else None) for i, t in enumerate(texts)]
    rows.append(status(42, None, author=user(9007199254740995, name=None)))
    src = statuses(spark, rows)
    msgs = encode_messages(src, "Twitter").withColumn("offset", F.monotonically_increasing_id())
    recs = msgs.select("key", "value", "topic", F.lit(0).alias("partition"), "offset",
                       F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = valid_envelopes(decode_payloads(recs.where(F.col("value").isNotNull())))
    back = {int(r.id): r for r in decoded.collect()}
    for row in rows:
        if row["text"] is None:
            assert row["id"] not in back  # a null text is not a string: not a valid envelope
            continue
        got = back[row["id"]]
        assert got.text == row["text"]
        assert got.user_id == str(row["user"]["id"])
        assert got.created_at == "Sat Dec 09 03:04:05 UTC 2017"
        if row["geo"] is None:
            assert (got.location_lat, got.location_lon) == ("0", "0")
        else:
            assert (float(got.location_lat), float(got.location_lon)) == (row["geo"]["lat"], row["geo"]["lon"])


def test_encoded_json_has_every_key_and_nulls(spark):
    src = statuses(spark, [status(5, None, author=user(7, name=None))])
    value = encode_envelopes(src).first().value
    doc = json.loads(bytes(value).decode("utf-8"))
    assert list(doc) == ["user", "location", "id", "created_at", "text"]
    assert doc["text"] is None and doc["user"]["name"] is None
    assert doc["id"] == "5" and doc["location"] == {"lat": "0", "lon": "0"}


def test_other_writers_styles_decode_alike(spark):
    compact = envelope_json("go #NFL")
    spaced = (
        b'{"text" : "go #NFL", "id" : "9007199254740993", "created_at" : "Sat Dec 09 03:04:05 UTC 2017", '
        b'"location" : {"lon" : "0", "lat" : "0"}, "user" : {"screen_name" : "user_7", "id" : "7", '
        b'"name" : "Sam", "profile_image_url" : "https:\\/\\/img.example.com\\/7.png", "time_zone" : "Berlin"}}'
    )
    escaped = envelope_json("g\u00f6 #NFL").decode().replace("\u00f6", "\\u00f6").encode()
    got = decoded_rows(spark, [compact, spaced, escaped])
    assert got[0].reason is None and got[1].reason is None and got[2].reason is None
    fields = ["id", "created_at", "text", "user_id", "user_name", "user_screen_name", "user_profile_image_url",
              "location_lat", "location_lon"]
    assert [getattr(got[0], f) for f in fields] == [getattr(got[1], f) for f in fields]
    assert got[2].text == "g\u00f6 #NFL"


def test_length_guard_counts_bytes(spark):
    payloads = [b"x" * 50, b"x" * 51, ("\u00e9" * 25).encode(), ("\u00e9" * 26).encode(), None, b""]
    recs = records(spark, [record(p, i) for i, p in enumerate(payloads)])
    kept = sorted(r.offset for r in payload_length_filter(recs).collect())
    assert kept == [1, 3]


def test_reasons(spark):
    # Made-up broken payloads: truncated, prefixed by a log line, trailing words, invalid UTF-8,
    # missing text, null text, numeric text, an array.
    good = envelope_json("go #NFL")
    payloads = [
        good[:-5],
        b"2017-12-09 03:04:05 INFO sent " + good,
        good + b" trailing words",
        good[:60] + b"\xff\xfe" + good[60:],
        json.dumps({"user": {}, "location": {}, "id": "1", "created_at": "x", "pad": "y" * 40}).encode(),
        envelope_json(None),
        envelope_json(5),
        b"[" + good + b"]",
        good + b"\n",
    ]
    got = decoded_rows(spark, payloads)
    assert [got[i].reason for i in range(len(payloads))] == [
        "not_json", "not_json", "not_json", "not_utf8", "missing_field", "missing_field", "missing_field",
        "not_json", None,
    ]


def test_strict_decoding_fails_naming_the_record(spark):
    recs = records(spark, [record(envelope_json("ok #NFL"), 0), record(b"{" + b"x" * 60, 7, partition=2)])
    with pytest.raises(PySparkException, match="partition 2 offset 7"):
        strict_envelopes(decode_payloads(recs)).collect()
    fine = records(spark, [record(envelope_json("ok #NFL"), 0), record(b"short", 1)])
    assert strict_envelopes(decode_payloads(fine)).count() == 1


def test_quarantine_and_valid_split_the_guarded_records(spark):
    payloads = [envelope_json("a #NFL"), b"{" + b"x" * 60, envelope_json("b"), b"tiny", None]
    decoded = decode_payloads(records(spark, [record(p, i) for i, p in enumerate(payloads)]))
    assert sorted(r.offset for r in valid_envelopes(decoded).collect()) == [0, 2]
    assert [(r.offset, r.reason) for r in quarantined(decoded).collect()] == [(1, "not_json")]


def test_relay_keeps_leaves_and_drops_extra_fields(spark):
    # Made-up envelopes from two writer styles, one without user.name and with an extra time zone.
    full = envelope_json("a #NFL")
    partial = (
        b'{"user" : {"id" : "7", "screen_name" : "s", "profile_image_url" : null, "time_zone" : "Lima"}, '
        b'"location" : {"lat" : "0.0", "lon" : "0.0"}, "id" : "12", "created_at" : "c", "text" : "b \\u00e9"}'
    )
    from tagstream.operators.envelopes import reencode_envelope

    bare = b'{"user": null, "location": "nowhere", "id": 12, "created_at": "c", "text": "a text of more than fifty bytes", "x": 1}'
    recs = records(spark, [record(full, 0), record(partial, 1), record(bare, 2)])
    out = valid_envelopes(decode_payloads(recs, keep_parsed=True)).select("offset", reencode_envelope(F.col("envelope")).alias("v"))
    got = {r.offset: json.loads(bytes(r.v)) for r in out.collect()}
    assert got[0] == json.loads(full)
    want = json.loads(partial)
    del want["user"]["time_zone"]
    assert got[1] == want
    want = json.loads(bare)
    del want["x"]
    assert got[2] == want
