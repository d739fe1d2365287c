"""Removal of repeated strings against a search for every string in Python, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from samples import invented_text

from tagstream.llm.string_dedup import remove_repeated_strings, sampled_runs


def removed(rows, length):
    """Per row in order of id: the number of bytes, of removed ones and of their runs, and what is left."""
    seen, out = set(), []
    for id, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone.update(range(i, i + length))
            seen.add(part)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        out.append((id, len(data), len(gone), sum(i - 1 not in gone for i in gone), kept))
    return out


def invented(seed):
    """Made-up texts that share passages of all sizes, some moved, cut or with a letter changed."""
    chance = random.Random(seed)
    base = [invented_text(i, 80) for i in range(6)]
    texts = list(base)
    for _ in range(60):
        parts = []
        for _ in range(chance.randint(1, 5)):
            text = chance.choice(base)
            a = chance.randint(0, len(text))
            part = text[a : a + chance.choice([5, 60, 99, 100, 101, 140, 400])]
            if chance.random() < 0.3 and part:
                at = chance.randrange(len(part))
                part = part[:at] + "é" + part[at + 1 :]
            parts.append(part)
        texts.append("".join(parts))
    return [*texts, None, "", "x" * 700, "ab" * 300, base[0], base[0], "x" * 99, "x" * 100, "漢字🙂" * 40, "字🙂漢" * 40]


@pytest.mark.parametrize("length", [100, 20])
def test_repeated_strings_are_removed_as_by_brute_force(spark, length):
    rows = list(enumerate(invented(length)))
    frame = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id int, text string, key string, open int").repartition(5)
    found = sorted((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(frame, length=length).collect())
    assert found == removed(rows, length)


def test_rows_may_share_ids_or_have_none(spark):
    texts = [t or "" for t in invented(3)]
    rows = sorted((str(i % 20), t) for i, t in enumerate(texts)) + [(None, texts[1]), (None, texts[1])]
    frame = spark.createDataFrame(rows, "name string, text string").repartition(4)
    found = [(r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(frame, id="name").collect()]
    assert sorted(found, key=str) == sorted(removed(rows, 100), key=str)


def test_long_texts_and_empty_tables(spark, documents, nothing):
    long = invented_text(7, 30_000)
    rows = [(1, long), (2, long[50_000:] + long[:40_000])]
    found = sorted((r.id, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_strings(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    assert found == [r[:4] for r in removed(rows, 100)]
    assert remove_repeated_strings(documents).count() == documents.count()
    assert remove_repeated_strings(nothing).count() == 0


def test_equal_strings_hold_a_sampled_position_at_the_same_place():
    text = invented_text(9, 500).encode()
    data = np.frombuffer(text + b"#" * 7 + text[100:], np.uint8)
    _, begins, strings, _, samples, names = sampled_runs(data, np.array([0, len(data)]), 100)
    assert strings.sum() == len(data) - 99
    sample_of = np.repeat(samples, strings)
    shift = len(text) + 7 - 100
    assert (sample_of[100 : len(text) - 99] == sample_of[100 + shift : len(text) - 99 + shift]).all()
    assert len(begins) < len(data) / 20 and len(set(names.tolist())) < len(begins)
