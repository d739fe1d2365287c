"""Tag tracking, tokens and labels on hand-made texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import status, statuses
from tagstream.functions.tags import (
    has_whole_tag,
    hashtag_label,
    hashtag_tokens,
    relevant_hashtags,
    validate_tags,
)

# text, tracked (whole tag, case ignored), label (exact tokens)
CASES = [
    ("go #NFL", True, "#NFL"),
    ("#NFL #NBA", True, "#NBA #NFL"),
    ("#NFL #NFL", True, "#NFL"),
    ("#NHL #MLB #NFL #NBA", True, "#MLB #NBA #NFL #NHL"),
    ("#NHL\n#MLB", True, "#MLB #NHL"),
    ("a\u00a0#NFL", True, "#NFL"),
    ("a\u3000#NBA", True, "#NBA"),
    ("#nfl", True, ""),
    ("#NBA, #hoops", True, ""),
    ("(#NFL)", True, ""),
    ("#NFL#NBA", True, ""),
    ("#NFLDraft", False, ""),
    ("x#NFL", False, ""),
    ("NFL", False, ""),
    ("", False, ""),
    ("a\u200b#NFL", True, ""),
    ("\t#MLB\u2028#NFL\u3000", True, "#MLB #NFL"),
    ("#NFL_x", False, ""),
    ("\u00e9#NFL", False, ""),
    ("#NFL2", False, ""),
    ("#NFL #NBA #NFL", True, "#NBA #NFL"),
    ("\U0001d400#NFL", False, ""),
    ("#NFL\U0001d400", False, ""),
    ("\U0001f600#NFL", True, ""),
    ("#NFL\U0001f600", True, ""),
    ("\u00b2#NFL", False, ""),
]


@pytest.fixture(scope="module")
def table(spark):
    rows = [status(i, text) for i, (text, _, _) in enumerate(CASES)] + [status(len(CASES), None)]
    return statuses(spark, rows).select(
        "id",
        has_whole_tag("text").alias("tracked"),
        hashtag_label("text").alias("label"),
        relevant_hashtags("text").alias("tags"),
        hashtag_tokens("text").alias("tokens"),
    )


def test_tracking_and_labels(table):
    got = {r.id: (r.tracked, r.label) for r in table.collect()}
    for i, (text, tracked, label) in enumerate(CASES):
        assert got[i] == (tracked, label), text
    assert got[len(CASES)] == (False, None)


def test_tag_arrays_match_labels(table):
    for r in table.collect():
        if r.label is None:
            assert r.tags is None and r.tokens is None
        else:
            assert " ".join(r.tags) == r.label
            assert r.tags == sorted(set(r.tags))


def test_tokens_keep_punctuation(spark):
    df = statuses(spark, [status(1, "#NBA, #Flu! x #a #NBA, ##")]).select(hashtag_tokens("text").alias("t"))
    assert df.first().t == ["##", "#Flu!", "#NBA,", "#a"]


def test_label_ignores_token_order_and_repeats(spark):
    texts = ["#NFL #NBA", "#NBA #NFL", "#NBA #NBA #NFL #NFL", "x #NFL y #NBA z"]
    df = statuses(spark, [status(i, t) for i, t in enumerate(texts)]).select(hashtag_label("text").alias("l"))
    assert {r.l for r in df.collect()} == {"#NBA #NFL"}


def test_custom_tags_are_escaped(spark):
    df = statuses(spark, [status(1, "c++ rocks"), status(2, "cxx rocks")])
    kept = df.where(has_whole_tag("text", ["c++"])).select("id").collect()
    assert [r.id for r in kept] == [1]
    assert df.select(hashtag_label("text", ["c++"]).alias("l")).orderBy(F.col("l").desc()).first().l == "c++"


def test_tag_list_is_validated():
    with pytest.raises(ValueError):
        validate_tags([])
    with pytest.raises(ValueError):
        validate_tags(["#A B"])


def test_case_is_ignored_with_unicode_folding(spark):
    import re

    texts = ["#s\u212ai", "#SKI", "#ski!", "#skis"]  # U+212A is the Kelvin sign, a capital k
    df = statuses(spark, [status(i, t) for i, t in enumerate(texts)])
    got = [r.t for r in df.orderBy("id").select(has_whole_tag("text", ["#ski"]).alias("t")).collect()]
    assert got == [bool(re.search(r"(?<!\w)#ski(?!\w)", t, re.IGNORECASE)) for t in texts] == [True, True, True, False]
