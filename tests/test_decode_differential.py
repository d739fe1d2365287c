"""Payload validation agrees with Python's json module on tricky and generated payloads.

Every payload here is made up for the test.
"""

from __future__ import annotations

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rows import record, records
from tagstream.operators.envelopes import decode_payloads

FIELDS = ("user", "location", "id", "created_at", "text")


def python_reason(payload: bytes) -> str | None:
    """The reason Python's json module gives a payload (None when it is an envelope)."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    if any(k not in doc for k in FIELDS) or not isinstance(doc["text"], str):
        return "missing_field"
    return None


def spark_reasons(spark, payloads: list[bytes]) -> list[str | None]:
    recs = records(spark, [record(p, i) for i, p in enumerate(payloads)])
    got = {r.offset: r.reason for r in decode_payloads(recs, longer_than=-1).collect()}
    return [got[i] for i in range(len(payloads))]


BASE = {"user": {"id": "1", "name": "n", "screen_name": "s", "profile_image_url": "u"},
        "location": {"lat": "0", "lon": "0"}, "id": "9", "created_at": "c", "text": "t"}

TRICKY = [
    json.dumps(BASE).encode(),
    json.dumps(BASE, indent=2).encode(),
    (" \n" + json.dumps(BASE) + "\r\n\t").encode(),
    json.dumps(BASE).encode() + b"x",
    json.dumps(BASE).encode() + b"] junk {x}",
    json.dumps(BASE).encode() + b'][{"a":1}',
    json.dumps(BASE).encode() + b',{"a":1}',
    json.dumps(BASE).replace('"name": "n"', '"name": "m", "name": "n"').encode(),
    json.dumps(BASE).replace('"lat": "0"', '"lat": "1", "lat": "0"').encode(),
    json.dumps(BASE).encode() + json.dumps(BASE).encode(),
    json.dumps([BASE]).encode(),
    json.dumps({**BASE, "text": None}).encode(),
    json.dumps({**BASE, "text": 3}).encode(),
    json.dumps({**BASE, "text": ["a"]}).encode(),
    json.dumps({k: v for k, v in BASE.items() if k != "location"}).encode(),
    json.dumps({**BASE, "user": None}).encode(),
    json.dumps({**BASE, "extra": {"deep": [1, 2, {"x": None}]}}).encode(),
    json.dumps({**BASE, "text": "\u00e9\U0001F600 \\ \" /"}, ensure_ascii=True).encode(),
    json.dumps({**BASE, "text": "\u00e9\U0001F600"}, ensure_ascii=False).encode(),
    b'{"text": "a\nb"}',
    b"{'text': 'single quotes'}",
    b'{"user": {}, "location": {}, "id": 1, "created_at": 2, "text": "t",}',
    b'{"user": [}]}',
    json.dumps(BASE).encode().replace(b'{"lat": "0", "lon": "0"}', b"[}]"),
    json.dumps(BASE).encode()[:-1],
    b"\xff" + json.dumps(BASE).encode(),
    json.dumps(BASE).encode().replace(b'"t"}', b'"t\xc3"}'),
    json.dumps(BASE).encode()[:-1] + b', "text": 5}',
    json.dumps({**BASE, "text": 5}).encode()[:-1] + b', "text": "last wins"}',
    json.dumps({**BASE, "n": float("nan"), "i": float("inf")}).encode(),
    b"null",
    b'"just a string"',
    b"123",
    b"",
]


def test_tricky_payloads_match_python(spark):
    assert spark_reasons(spark, TRICKY) == [python_reason(p) for p in TRICKY]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3),
    max_leaves=6,
)
ENVELOPES = st.fixed_dictionaries(
    {},
    optional={k: JSON_VALUES for k in FIELDS} | {"text": st.one_of(st.text(max_size=20), JSON_VALUES)},
).map(lambda d: json.dumps(d).encode())
MUTATED = st.tuples(ENVELOPES, st.integers(0, 40), st.sampled_from([b"", b"}", b" x", b"\xff", b"]", b","])).map(
    lambda t: t[0][: t[1]] + t[2] + t[0][t[1]:]
)


@settings(max_examples=int(os.environ.get("DIFF_EXAMPLES", "10")), deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(ENVELOPES, MUTATED), min_size=1, max_size=40))
def test_generated_payloads_match_python(spark, payloads):
    assert spark_reasons(spark, payloads) == [python_reason(p) for p in payloads]
