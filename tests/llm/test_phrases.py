"""Phrase mining against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tagstream.llm import phrases

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def counted(rows, least, longest=4, inside=80, top=2000):
    """The same phrases, found by counting every run of words in Python."""
    found, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            found[lang].update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in often.items():
            for part in (p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)):
                covered[part] = max(covered[part], a)
        scored = []
        for p, a in often.items():
            if 100 * covered[p] < inside * a or not covered[p]:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def invented(seed, n):
    """Made-up texts of few words, with odd spacing, breaks, empty texts and null languages."""
    chance = random.Random(seed)
    word, gap = "a b c dd Éé E f | 🙂 g".split(), [" ", " ", " ", "  ", ". ", ",", "\t", "\n"]
    rows = [("".join(chance.choice(word) + chance.choice(gap) for _ in range(chance.randint(0, 80))), chance.choice(["en", "fr", None])) for _ in range(n)]
    return [*rows, rows[0], (None, "en"), ("", None), ("alone", "xx"), ("A b " * 20_000, "yy"), ("so it goes " * 40, "zz")]


@pytest.mark.parametrize("head", [phrases.HEAD, 7, 0])
def test_phrases_match_brute_force_whatever_fits_in_the_head(spark, head):
    rows = invented(1, 300)
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, left int, f int").repartition(3)
    assert sorted(map(tuple, phrases.mine_phrases(frame, least=20, head=head).collect())) == counted(rows, 20)


def test_only_the_best_phrases_are_returned_and_ties_go_by_phrase(spark):
    rows = invented(2, 200)
    got = phrases.mine_phrases(spark.createDataFrame(rows, "text string, lang string"), least=5, top=7).collect()
    assert sorted(map(tuple, got)) == counted(rows, 5, top=7)


def test_a_table_without_texts_has_no_phrases(spark, nothing, documents):
    assert phrases.mine_phrases(nothing).count() == 0
    assert phrases.mine_phrases(documents, least=10**9).count() == 0


def test_pairs_are_counted_in_tiles_and_as_coordinates():
    chance = np.random.default_rng(3)
    for spread in (40, 3_000, 1 << 40):
        left, right = (np.minimum(chance.geometric(0.002, 300_000), spread) * chance.choice([1, spread], 300_000) for _ in range(2))
        found = {(a, b): n for a, b, n in zip(*(x.tolist() for x in phrases.count_pairs(left, right)), strict=True)}
        assert found == Counter(zip(left.tolist(), right.tolist(), strict=True))


def test_numbers_of_rare_phrases_are_the_same_in_tasks_and_in_sql(spark):
    pairs = [(0, 1), (7, phrases._DIGEST + 5), (-3, 1 << 61)]
    frame = spark.createDataFrame(pairs, "left bigint, right bigint")
    assert [r[0] for r in frame.select(phrases._digest("left", "right")).collect()] == phrases.pair_digests(*np.array(pairs).T).tolist()
    frame = spark.createDataFrame([("en", "é"), ("", "")], "left string, right string")
    assert [r[0] for r in frame.select(phrases._digest("left", "right")).collect()] == phrases.word_digests([b"en", b""], ["é".encode(), b""]).tolist()


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_rare_phrases_are_passed_over_when_the_frequent_ones_outgrow_the_head(spark, kind):
    frequent = spark.range(2_000).selectExpr(f"cast(id as {kind}) left", f"cast(id + 1 as {kind}) right", "30 + id f")
    numbered, held = phrases._rank(frequent, 10)
    ids = {(r["left"], r["right"]): r["id"] for r in numbered.collect()}
    rare = spark.range(10_000).selectExpr(f"cast(id as {kind}) left", f"cast(id + 2 as {kind}) right")
    for frame, wanted in ((frequent, ids), (rare, {})):
        asked = frame.select("left", "right", phrases._digest("left", "right").alias("digest")).toArrow().combine_chunks()
        left, right = (asked[name].combine_chunks() for name in ("left", "right"))
        got = held.value.numbers(asked["digest"].to_numpy(), left, right)
        if wanted:
            assert got.tolist() == [wanted[pair] for pair in zip(left.to_pylist(), right.to_pylist(), strict=True)]
        else:
            assert (got >= 0).sum() < 10


def test_coded_texts_are_counted_row_by_row():
    rows = [[0, 1, 0, 1, -1], [1, 0, -1], [-1]]
    found = list(phrases._count_phrases([])(iter([pa.RecordBatch.from_pydict({"codes": rows})])))
    assert [sorted(zip(*b.to_pydict().values(), strict=True)) for b in found] == [[(0, 1, 2), (1, 0, 1)], [(1, 0, 1)], []]
