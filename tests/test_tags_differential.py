"""Tracking and labels agree with Python's re (Unicode \\w) and str.split on generated texts.

Every text here is made up for the test.
"""

from __future__ import annotations

import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rows import status, statuses
from tagstream.functions.tags import has_whole_tag, hashtag_label, hashtag_tokens
from tagstream.schemas import LEAGUES

TRACK = re.compile(r"(?<!\w)(?:#NFL|#NHL|#MLB|#NBA)(?!\w)", re.IGNORECASE)

PIECES = st.sampled_from(
    [
        "#NFL", "#nfl", "#Nba", "#NHL", "#MLB", "#NBA", "#flu", "#", "NFL", "x", "_", "9",
        "\u00b2", "\u0663", "\u00e9", "\u4e2d", "\u0301", ",", "(", ")", "!", ".",
        " ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\u00a0", "\u1680",
        "\u2000", "\u2003", "\u200a", "\u200b", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000",
        "\u180e", "\ufeff", "\U0001F600", "\U0001D400",
    ]
)
TEXTS = st.lists(PIECES, max_size=12).map("".join)


def python_label(text: str) -> str:
    return " ".join(sorted(set(text.split()) & set(LEAGUES)))


def python_tokens(text: str) -> list[str]:
    return sorted({t for t in text.split() if t.startswith("#")})


@settings(max_examples=int(os.environ.get("DIFF_EXAMPLES", "10")), deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXTS, min_size=1, max_size=60))
def test_generated_texts_match_python(spark, texts):
    df = statuses(spark, [status(i, t) for i, t in enumerate(texts)]).select(
        "id", has_whole_tag("text").alias("tracked"), hashtag_label("text").alias("label"),
        hashtag_tokens("text").alias("tokens"),
    )
    got = {r.id: (r.tracked, r.label, r.tokens) for r in df.collect()}
    for i, text in enumerate(texts):
        assert got[i] == (bool(TRACK.search(text)), python_label(text), python_tokens(text)), repr(text)
