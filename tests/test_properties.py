"""Property tests: decoding inverts encoding; labels ignore token order and repeats."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import status, statuses, user
from tagstream.functions.tags import hashtag_label
from tagstream.operators.envelopes import decode_payloads, encode_messages, valid_envelopes

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)
COORD = st.one_of(st.none(), st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False)))
IDS = st.integers(min_value=0, max_value=2**63 - 1)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(IDS, TEXT, COORD, IDS), min_size=1, max_size=40))
def test_decoding_inverts_encoding(spark, rows):
    src = statuses(spark, [status(sid, text, geo=geo, author=user(uid)) for sid, text, geo, uid in rows])
    msgs = encode_messages(src, "Twitter").select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    # Envelopes of 50 bytes or fewer are skipped by the guard; real ones are longer.
    decoded = valid_envelopes(decode_payloads(msgs)).collect()
    sent = [json.loads(bytes(r.value)) for r in msgs.collect()]
    assert len(decoded) == len(sent)
    got = sorted((r.id, r.text, r.user_id, r.location_lat, r.location_lon) for r in decoded)
    want = sorted((d["id"], d["text"], d["user"]["id"], d["location"]["lat"], d["location"]["lon"]) for d in sent)
    assert got == want
    for (sid, text, geo, uid) in rows:
        assert any(g[0] == str(sid) and g[1] == text and g[2] == str(uid) for g in got)
        if geo is not None:
            assert any(float(g[3]) == geo[0] and float(g[4]) == geo[1] for g in got if g[0] == str(sid))


TOKENS = st.lists(st.sampled_from(["#NFL", "#NBA", "#NHL", "#MLB", "#nfl", "#NBA,", "x", "(#MLB)"]), max_size=8)
SEPARATORS = st.sampled_from([" ", "\t", "\n", "\u00a0", "\u3000", "  "])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TOKENS, SEPARATORS, st.randoms()), min_size=1, max_size=30))
def test_labels_ignore_order_and_repeats(spark, cases):
    rows = []
    for i, (tokens, sep, rnd) in enumerate(cases):
        shuffled = tokens + tokens
        rnd.shuffle(shuffled)
        rows.append(status(2 * i, " ".join(tokens)))
        rows.append(status(2 * i + 1, sep.join(shuffled)))
    got = {r.id: r.label for r in statuses(spark, rows).select("id", hashtag_label("text").alias("label")).collect()}
    for i, (tokens, _, _) in enumerate(cases):
        expected = " ".join(sorted({t for t in tokens if t in {"#NFL", "#NBA", "#NHL", "#MLB"}}))
        assert got[2 * i] == got[2 * i + 1] == expected
