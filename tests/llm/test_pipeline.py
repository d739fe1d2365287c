"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from samples import invented_text

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_are_dropped_by_row_whatever_their_ids(spark, stage):
    one, two, three, four = (invented_text(i, 60) for i in range(4))
    rows = [(None, one), (5, one), (1, one), (1, one), (2, two), (2, one), (None, three), (None, four)]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), "")
    assert kept.columns == ["doc_id", "text"]
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (2, two), (None, three), (None, four)])


def test_documents_without_language_labels_are_kept(spark):
    rows = [(1, invented_text(1, 20), None), (2, "12 + 3", None), (3, None, None), (4, "漢字", None), (5, "", None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def in_syllables(seed, syllables):
    """Made-up prose in a made-up language with syllables of its own."""
    return re.sub("[a-z]{2}", lambda m: syllables["bcdfglmn".index(m[0][0]) % len(syllables)], invented_text(seed, 60))


LANGUAGES = {"one": ["ka", "ro", "ti"], "two": ["zu", "wey", "sch"], "three": ["pne", "öl", "xy"]}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_documents_are_kept_by_their_main_language_and_its_share(spark):
    rows = [(i, in_syllables(i, LANGUAGES[lang]), lang) for i, lang in enumerate([*LANGUAGES] * 15)]
    mixed = " ".join(in_syllables(90, s) for s in LANGUAGES.values())
    frame = spark.createDataFrame([*rows, (100, mixed, "one"), (101, "12 + 3", "one"), (102, None, None)], "doc_id int, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, frame, "")
    assert {r.doc_id for r in kept.collect()} == set(range(45)) and kept.columns == frame.columns
    kept = corpus_pipeline.keep_languages(spark, frame, "", languages=["two", "three"])
    assert {r.doc_id for r in kept.collect()} == {i for i, _, lang in rows if lang != "one"}


def test_every_stage_takes_its_documents_out(spark, scratch):
    texts = {i: in_syllables(i, LANGUAGES["one" if i % 2 else "two"]) for i in range(30)}
    item = texts[7]
    texts |= {40: "12 + 3", 41: texts[3].replace(" ", "  "), 42: texts[4] + " zu", 43: None}
    rows = [(i, t, "one" if i % 2 else "two", "s", 1) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == set(range(30)) - {7, 3} | {41}  # of equal texts the longer original stays
    assert all(r.text == texts[i] and len(r.pieces) > 10 for i, r in found.items())


def test_an_empty_table_passes_all_stages(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "pieces"] and found.count() == 0
