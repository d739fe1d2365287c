"""The comparison of sources against brute force on made-up texts, and the hash functions under it."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagstream.llm import divergence
from tagstream.llm.perfect_hash import PerfectHash

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def compared(rows, least, best=10):
    """The same rows with Python's integers and one dictionary per source."""
    standing, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        standing[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    kept = {lang: [t for t, n in found.items() if n >= least] for lang, found in standing.items()}

    def shares(lang, counts):
        total = sum(counts[t] for t in kept[lang]) + 2 * len(kept[lang])
        return {t: 1 + 1_000_000_000 * (counts[t] + 2) // total for t in kept[lang]}

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for (lang, source), counts in groups.items():
        p, q = shares(lang, counts), shares(lang, sum((c for (x, _), c in groups.items() if x == lang), Counter()))
        pairs = []
        for (other, name), theirs in groups.items():
            if other == lang and name != source:
                r = shares(lang, theirs)
                pairs.append((-sum(gap(p[t], r[t]) for t in p), name.encode()))
        terms = [(-gap(p[t], q[t]), t.encode()) for t in p if counts[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
            out += [(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return sorted(out)


def invented(seed, n):
    """Made-up texts from a few sources, each with words of its own, and with null, empty and odd values."""
    chance = random.Random(seed)
    words = [a + b for a in "ab éc Dd 漢 x1y z".split() for b in "o po qu's rö".split()]
    rows = []
    for _ in range(n):
        source = chance.choice(["s1", "s2", "s3", "é", None])
        pool = words[: 12 if source == "s1" else 24]
        rows.append((" ".join(chance.choice(pool) for _ in range(chance.randint(0, 40))), chance.choice(["en", "fr", None]), source))
    return [*rows, rows[0], (None, "en", "silent"), ("12 + 3", "zz", "a"), ("", "zz", "b"), ("word " * 30_000, "en", "s1"), ("only", "yy", "one")]


@pytest.mark.parametrize("head", [divergence.HEAD, 9, 0])
def test_sources_compare_as_by_brute_force_whatever_fits_in_the_head(spark, head, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK", 20)
    rows = invented(4, 250)
    frame = spark.createDataFrame([(*r, 1, "b") for r in rows], "text string, lang string, source string, n int, term string").repartition(3)
    assert sorted(map(tuple, divergence.source_divergence(frame, head=head).collect())) == compared(rows, 10)


def test_a_table_without_texts_has_no_sources(spark):
    nothing = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(nothing).count() == 0


def test_relative_frequencies_are_exact_beyond_64_bits():
    chance = random.Random(5)
    for _ in range(200):
        total = chance.randint(1, 9 * 10**15)
        count = chance.randint(0, total)
        assert divergence.relative(np.array([count]), np.array([total]))[0] == 1_000_000_000 * count // total


def test_perfect_hashes_number_their_keys_without_a_gap():
    for n in (0, 1, 2, 70, 30_000):
        keys = np.random.default_rng(n).permutation(np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)))
        made = PerfectHash.build(keys)
        assert sorted(made.numbers(keys).tolist()) == list(range(len(keys)))
        assert len(made.cells) * 64 < 5 * n + 5_000
        assert made.numbers(np.arange(9, dtype=np.uint64)).max(initial=-1) < max(len(keys), 1)
