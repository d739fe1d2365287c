"""Feed-line classification agrees with a plain Python reading of the same rules.

Every feed line here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rows import feed_lines
from tagstream.operators.feed import classify_feed_lines

FEED_TIME = "%a %b %d %H:%M:%S +0000 %Y"


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def python_kind(line: str) -> tuple[str, str | None]:
    if line.strip() == "":
        return "control", None
    try:
        doc = json.loads(line)
    except ValueError:
        return "quarantined", "not_json"
    if not isinstance(doc, dict):
        return "quarantined", "not_json"
    if "delete" in doc or "limit" in doc:
        return "control", None
    if not is_int(doc.get("id")):
        return "quarantined", "bad_id"
    created = doc.get("created_at")
    try:
        if not isinstance(created, str) or len(created.split(" ")[2]) != 2:
            raise ValueError
        dt.datetime.strptime(created, FEED_TIME)
    except (ValueError, IndexError):
        return "quarantined", "bad_created_at"
    if not isinstance(doc.get("user"), dict):
        return "quarantined", "bad_user"
    for counter in ("retweet_count", "favorite_count"):
        if doc.get(counter) is not None and not is_int(doc[counter]):
            return "quarantined", "bad_counter"
    return "post", None


def spark_kinds(spark, lines):
    got = {r.line_id: (r.kind, r.reason) for r in classify_feed_lines(feed_lines(spark, lines)).collect()}
    return [got[i] for i in range(len(lines))]


POST = {
    "created_at": "Wed Nov 01 00:04:52 +0000 2017",
    "id": 925593986579333121,
    "text": "x #NFL",
    "retweet_count": 1,
    "favorite_count": 2,
    "user": {"id": 5, "time_zone": None},
}

TRICKY = [
    json.dumps(POST),
    "",
    " \t\u3000\u00a0",
    json.dumps({"delete": None}),
    json.dumps({"limit": {"track": 1}, "id": "x"}),
    json.dumps({**POST, "id": "925593986579333121"}),
    json.dumps({**POST, "id": 1.5}),
    json.dumps({**POST, "id": True}),
    json.dumps({**POST, "id": 2**64}),
    json.dumps({**POST, "created_at": "Wed Nov 1 00:04:52 +0000 2017"}),
    json.dumps({**POST, "created_at": "Wed Nov 01 00:04:52 +0100 2017"}),
    json.dumps({**POST, "created_at": "Wed Nov 31 00:04:52 +0000 2017"}),
    json.dumps({**POST, "created_at": "Xyz Nov 01 00:04:52 +0000 2017"}),
    json.dumps({**POST, "created_at": 5}),
    json.dumps({**POST, "user": "someone"}),
    json.dumps({**POST, "user": None}),
    json.dumps({**POST, "retweet_count": "2"}),
    json.dumps({**POST, "retweet_count": None}),
    json.dumps({**POST, "favorite_count": 2.5}),
    json.dumps({**POST, "favorite_count": False}),
    json.dumps({k: v for k, v in POST.items() if k != "retweet_count"}),
    json.dumps(POST)[:-3],
    json.dumps([POST]),
    json.dumps(POST) + " trailing",
    "{'id': 1}",
]


def test_tricky_lines_match_python(spark):
    assert spark_kinds(spark, TRICKY) == [python_kind(v) for v in TRICKY]


VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6), st.just("Wed Nov 01 00:04:52 +0000 2017"), st.just({"id": 1}),
)
LINES = st.fixed_dictionaries(
    {}, optional={k: VALUES for k in ("created_at", "id", "user", "retweet_count", "favorite_count", "delete")}
).map(lambda d: json.dumps({**POST, **d}))


@settings(max_examples=int(os.environ.get("DIFF_EXAMPLES", "10")), deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINES, min_size=1, max_size=40))
def test_generated_lines_match_python(spark, lines):
    assert spark_kinds(spark, lines) == [python_kind(v) for v in lines]
