"""Column expressions over a post's text: tag matching, tokens and labels.

Two different rules apply, on purpose:

* **Tracking and search** match a tag anywhere in the text as a whole tag,
  ignoring case: the tag must not be preceded or followed by a Unicode letter,
  digit or underscore.  ``(#NFL)``, ``#nfl`` and ``#NBA,`` are tracked;
  ``#NFLDraft`` and ``x#NFL`` are not.
* **Labelling** is exact: the text is split on runs of white space and only
  tokens equal to a tag, case included, count.  ``#nfl``, ``#NBA,`` and
  ``#NFL#NBA`` give no label.

Everything here is a built-in Spark expression, so it runs inside the JVM and
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.schemas import LEAGUES, WHITESPACE_CLASS, WHITESPACE_RUN

# A character that may not touch a whole tag: letters, digits, underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_NOT_WORD_CHAR = r"[^\p{L}\p{N}_]"


def validate_tags(tags: Iterable[str]) -> tuple[str, ...]:
    """Check a tag list: non-empty strings without white space.

    Labels compare tokens with tags exactly, so a tag with white space could
    never match a token.
    """
    out = tuple(tags)
    if not out:
        raise ValueError("at least one tag is required")
    for tag in out:
        if not isinstance(tag, str) or not tag:
            raise ValueError(f"tags must be non-empty strings, got {tag!r}")
        if re.search(r"\s", tag):
            raise ValueError(f"tag {tag!r} contains white space")
    return out


def whole_tag_pattern(tags: Iterable[str]) -> str:
    """Java regex that finds any of ``tags`` as a whole tag, ignoring case (Unicode case folding)."""
    alternatives = "|".join(re.escape(t) for t in validate_tags(tags))
    # The preceding character is matched, not looked behind at: a look-behind
    # sees only half of a character outside the Basic Multilingual Plane.
    return f"(?iu)(?:^|{_NOT_WORD_CHAR})(?:{alternatives})(?!{_WORD_CHAR})"


def has_whole_tag(text: Column | str, tags: Iterable[str] = LEAGUES) -> Column:
    """True when ``text`` holds one of ``tags`` as a whole tag (case ignored).

    Null text gives false, so the expression can be used directly as a filter
    and never lets a null through.  When every tag starts with the same
    caseless character ('#'), a byte search for it runs first and the regex
    only scans texts that contain it.
    """
    col = F.col(text) if isinstance(text, str) else text
    tags = validate_tags(tags)
    match = col.rlike(whole_tag_pattern(tags))
    firsts = {t[0] for t in tags}
    if len(firsts) == 1:
        first = firsts.pop()
        if first.lower() == first.upper():
            match = col.contains(first) & match
    return F.coalesce(match, F.lit(False))


def tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters (may include '' at the ends)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, WHITESPACE_RUN)


def hashtag_tokens(text: Column | str) -> Column:
    """Distinct tokens that start with '#', sorted by code point.

    Tokens are kept exactly, trailing punctuation included ('#NBA,').
    Null text gives null; text without such tokens gives an empty array.
    """
    col = F.col(text) if isinstance(text, str) else text
    found = F.sort_array(F.array_distinct(F.filter(tokens(col), lambda t: t.startswith("#"))))
    # A text without '#' has no such token: skip the split.
    return F.when(col.contains("#"), found).when(col.isNotNull(), F.array().cast("array<string>"))


def holds_token(text: Column | str, tag: str) -> Column:
    """True when ``tag`` is one of the text's white-space separated tokens, exactly.

    A plain substring test runs first; the token-boundary regex only runs on
    texts that contain the tag at all.  Null text gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    boundary = f"(?:^|{WHITESPACE_CLASS}){re.escape(tag)}(?:{WHITESPACE_CLASS}|$)"
    return F.when(col.contains(tag), col.rlike(boundary)).otherwise(F.lit(False))


def _present_tags(text: Column, tags: Iterable[str]) -> list[Column]:
    # One entry per tag in code-point order: the tag when the text holds it, else null.
    return [F.when(holds_token(text, t), F.lit(t)) for t in sorted(set(validate_tags(tags)))]


def relevant_hashtags(text: Column | str, tags: Iterable[str] = LEAGUES) -> Column:
    """Distinct tokens equal to one of ``tags`` (case matters), sorted by code point.

    Null text gives null; text without a tag gives an empty array.  Each tag
    is tested on its own and the tags are sorted once, when the plan is
    built, so no token array is split, intersected or sorted per row.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.isNotNull(), F.array_compact(F.array(*_present_tags(col, tags))))


def hashtag_label(text: Column | str, tags: Iterable[str] = LEAGUES) -> Column:
    """The sorted combination of tags a text holds exactly, joined by a space.

    '#NFL #NBA #NFL' gives '#NBA #NFL'; text without a tag gives ''; null text
    gives null.  A post holding two leagues gets one combined label, so counts
    per label never double count a post.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.isNotNull(), F.concat_ws(" ", *_present_tags(col, tags)))


def whole_hashtags(text: Column | str) -> Column:
    """Distinct hashtags of a text in lower case: '#' not preceded by a word character, and the word behind it.

    '(#Nba!)' holds '#nba', '#NFL#NBA' only '#nfl', 'x#NFL' none.  Null text gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    pattern = f"(?:^|{_NOT_WORD_CHAR})(#{_WORD_CHAR}+)"
    return F.array_distinct(F.transform(F.regexp_extract_all(col, F.lit(pattern), F.lit(1)), F.lower))
