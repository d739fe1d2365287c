"""How the sources of a corpus differ in their use of words, language by language.

A first pass counts exactly in how many documents each term stands and keeps the
common ones.  Their minimal perfect hashes, built in shards by tasks, go to every
task with the terms themselves, so that a second pass can count the kept terms of
each source in dense slots and verify each hit.  Terms beyond the bound of that
table are counted by name and joined with the kept ones, so nothing is lost.

Counts are then compared in blocks of terms.  All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.llm.perfect_hash import PerfectHash
from tagstream.llm.terms import byte_map, distinct, read_terms
from tagstream.session import ensure_checkpoint_dir

#: Terms are runs of letters; every character beyond ASCII counts as one.
_KEPT = byte_map(bytes(c for c in range(128) if not chr(c).isalpha()))

#: Terms that every task may hold, and terms in one shard of them, about.
HEAD, SHARD = 1 << 20, 1 << 16

#: Counts that a task gathers before it hands them on.
SLOTS = 1 << 22

#: Bytes of text that a task reads at once, about.
CHUNK_BYTES = 3 << 20

#: Counts compared in one block, about.
BLOCK = 1 << 17

#: Parts in which a relative frequency is measured.
UNIT = 1_000_000_000

_COUNTS = "lang string, source string, term string, n bigint"


def _hashes(terms: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(t) for t in terms.cast(pa.binary()).to_pylist()), np.uint64, len(terms))


# --- the table of kept terms -------------------------------------------------------


def _build_shard(rows: pa.Table) -> pa.Table:
    terms = rows["term"].combine_chunks()
    hashes, firsts = np.unique(_hashes(terms), return_index=True)  # of terms that share a hash one stays, the rest is counted by name
    made = PerfectHash.build(hashes)
    order = np.empty(len(hashes), np.int64)
    order[made.numbers(hashes)] = firsts
    return pa.table({
        "lang": rows["lang"][:1],
        "part": rows["part"][:1],
        "sizes": pa.array([made.sizes], pa.list_(pa.int64())),
        "cells": pa.array([made.cells.tobytes()]),
        "terms": pa.array([terms.take(pa.array(order)).to_pylist()], pa.list_(pa.string())),
    })


@dataclass
class Language:
    """The kept terms of one language: slot i belongs to ``terms[i]``."""

    shards: dict[int, tuple[int, PerfectHash]]
    terms: pa.Array

    def slots(self, words: pa.Array, parts: int) -> np.ndarray:
        """The slot of each word, -1 for words that are not kept here."""
        hashes = _hashes(words)
        part = hashes % np.uint64(parts)
        slots = np.full(len(words), -1, np.int64)
        for number, (start, shard) in self.shards.items():
            own = np.flatnonzero(part == number)
            found = shard.numbers(hashes[own])
            slots[own] = np.where(found < 0, -1, found + start)
        hit = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[hit])), words.take(pa.array(hit))).to_numpy(zero_copy_only=False)
        slots[hit[~same]] = -1
        return slots


@dataclass
class KeptTerms:
    """The table that tasks hold; ``whole`` says that every kept term is in it."""

    languages: dict[str, Language]
    parts: int
    whole: bool


def _hold(kept: DataFrame, head: int) -> Broadcast[KeptTerms]:
    total = kept.count()
    parts = min(total, head) // SHARD + 1

    def part_of(term: pa.Array) -> pa.Array:
        return pa.array((_hashes(term) % np.uint64(parts)).astype(np.int64))

    top = kept.orderBy(F.desc("documents"), "lang", "term").limit(head).select("lang", F.arrow_udf(part_of, "bigint")("term").alias("part"), "term")
    built = top.groupBy("lang", "part").applyInArrow(_build_shard, "lang string, part bigint, sizes array<bigint>, cells binary, terms array<string>")
    shards: dict[str, list[dict]] = {}
    for row in built.toArrow().to_pylist():
        shards.setdefault(row["lang"], []).append(row)
    languages = {}
    for lang, rows in shards.items():
        starts = np.cumsum([0, *(len(r["terms"]) for r in rows)]).tolist()
        hashed = {r["part"]: (at, PerfectHash(np.array(r["sizes"], np.int64), np.frombuffer(r["cells"], np.uint64))) for at, r in zip(starts, rows, strict=False)}
        languages[lang] = Language(hashed, pa.array([t for r in rows for t in r["terms"]], pa.string()))
    whole = sum(len(x.terms) for x in languages.values()) == total
    return kept.sparkSession.sparkContext.broadcast(KeptTerms(languages, parts, whole))


# --- passes over the text -----------------------------------------------------------


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each language every term stands."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for terms in read_terms(batch["text"], _KEPT, size=CHUNK_BYTES):
            n = max(len(terms.words), 1)
            once = np.sort(terms.texts.astype(np.int64) * n + terms.codes)
            once = once[np.diff(once, prepend=-1) > 0]
            owners = langs.indices.to_numpy()[once // n].astype(np.int64)
            keys, _, counts = distinct(owners * n + once % n, len(langs.dictionary) * n)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(keys // n)), terms.words.take(pa.array(keys % n)), pa.array(counts, pa.int64())],
                ["lang", "term", "documents"],
            )


def _count_sources(held: Broadcast[KeptTerms]):
    """How often each source uses the kept terms, and one row without a term for each source met."""

    def rows(lang: str, source: str, terms: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), terms, pa.array(counts, pa.int64())],
            ["lang", "source", "term", "n"],
        )

    def gathered(slots: dict[tuple[str, str], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in slots.items():
            used = np.flatnonzero(counts)
            yield rows(lang, source, held.value.languages[lang].terms.take(pa.array(used)), counts[used])
        slots.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, slots, met = held.value, {}, set()
        for batch in batches:
            langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            pairs = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            groups, group_of, _ = distinct(pairs, len(langs.dictionary) * len(sources.dictionary))
            lang_of, names = groups // max(len(sources.dictionary), 1), langs.dictionary.to_pylist()
            keys = [(names[i], sources.dictionary[int(j)].as_py()) for i, j in zip(lang_of, groups % max(len(sources.dictionary), 1), strict=True)]
            for lang, source in set(keys) - met:
                yield rows(lang, source, pa.array([None], pa.string()), np.zeros(1, np.int64))
            met.update(keys)
            for terms in read_terms(batch["text"], _KEPT, size=CHUNK_BYTES):
                n = max(len(terms.words), 1)
                used, _, counts = distinct(group_of[terms.texts] * n + terms.codes, len(groups) * n)
                words, owners = used % n, used // n
                for code in np.unique(lang_of[owners]).tolist():
                    own = np.flatnonzero(lang_of[owners] == code)
                    asked, places, _ = distinct(words[own], n)
                    language, lang_words = table.languages.get(names[code]), terms.words.take(pa.array(asked))
                    found = language.slots(lang_words, table.parts) if language else np.full(len(asked), -1, np.int64)
                    slot = found[places]
                    for group in np.unique(owners[own]).tolist():
                        mine = own[owners[own] == group]
                        at = slot[owners[own] == group]
                        if language:
                            if keys[group] not in slots:
                                if sum(map(len, slots.values())) > SLOTS:
                                    yield from gathered(slots)
                                slots[keys[group]] = np.zeros(len(language.terms), np.int64)
                            slots[keys[group]][at[at >= 0]] += counts[mine[at >= 0]]
                        if not table.whole:
                            yield rows(*keys[group], terms.words.take(pa.array(words[mine[at < 0]])), counts[mine[at < 0]])
        yield from gathered(slots)

    return count


# --- comparison ------------------------------------------------------------------------


def relative(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """floor(UNIT * counts / total) by long division, which stays within 64 bits up to totals of 9 * 10^15."""
    quotient, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        quotient = quotient * 1000 + rest // total
        rest = rest % total
    return quotient


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(best: int):
    """Compare all sources of a language over one block of terms."""

    def compare(rows: pa.Table) -> pa.Table:
        marks = rows.filter(pc.is_null(rows["term"]))
        rest = rows.filter(pc.is_valid(rows["term"]))
        names, totals = marks["source"].combine_chunks(), marks["n"].to_numpy()
        coded = rest["term"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(names), len(coded.dictionary)), np.int64)
        counts[pc.index_in(rest["source"].combine_chunks(), names).to_numpy(), coded.indices.to_numpy()] = rest["n"].to_numpy()
        spare = 2 * marks["kept"][0].as_py()
        p = q = counts
        if counts.size:
            p = 1 + relative(counts + 2, totals[:, None] + spare)
            q = 1 + relative(counts.sum(axis=0) + 2, totals.sum() + spare)
        terms = [t.encode() for t in coded.dictionary.to_pylist()]
        sources, out = names.to_pylist(), {"source": [], "part": [], "item": [], "value": []}

        def add(source: str, part: str, items: list[str], values: list[int]) -> None:
            out["source"] += [source] * len(items)
            out["part"] += [part] * len(items)
            out["item"] += items
            out["value"] += values

        for i, source in enumerate(sources):
            gaps = _gap(p[i], p).sum(axis=1).tolist() if counts.size else [0] * len(sources)
            add(source, "pair", sources[:i] + sources[i + 1 :], gaps[:i] + gaps[i + 1 :])
            more = np.flatnonzero((counts[i] > 0) & (p[i] > q)) if counts.size else np.zeros(0, np.int64)
            if len(more):
                values = _gap(p[i][more], q[more])
                least = np.partition(values, -min(best, len(values)))[-min(best, len(values))]
                top = sorted((-v, terms[t]) for v, t in zip(values.tolist(), more.tolist(), strict=True) if v >= least)[:best]
                add(source, "term", [t.decode() for _, t in top], [-v for v, _ in top])
        made = pa.table({k: pa.array(v, pa.int64() if k == "value" else pa.string()) for k, v in out.items()})
        return made.add_column(0, "lang", pa.array([rows["lang"][0].as_py()] * len(made), pa.string()))

    return compare


def source_divergence(
    documents: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least: int = 10,
    best: int = 10,
    head: int = HEAD,
) -> DataFrame:
    """How far the sources of each language stand apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms in at least ``least`` documents of a language are compared by their
    smoothed relative frequency in parts of 10^9.  Rows of part ``pair`` name
    every other source of the language and the summed difference from it; rows
    of part ``term`` the ``best`` terms that the source uses more than its
    language does.  Ranks go by value, then by item.

    Null texts, languages and sources count as empty strings; a source without
    terms is compared too.  Repeated rows count each time, other columns are
    ignored, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    standing = texts.mapInArrow(_count_documents, "lang string, term string, documents bigint")
    kept = standing.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= least).checkpoint()
    held = _hold(kept, head)
    counts = texts.mapInArrow(_count_sources(held), _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    if not held.value.whole:
        counts = counts.filter("term is null").unionByName(counts.join(kept.select("lang", "term"), ["lang", "term"]))
    counts = counts.checkpoint()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = totals.join(sizes, "lang", "left").withColumn("kept", F.coalesce("kept", F.lit(0))).checkpoint()
    widest = totals.groupBy("lang").agg((F.count("*") * F.max("kept")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = widest // BLOCK + 1
    marks = totals.select("lang", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "source", F.lit(None).cast("string").alias("term"), "n", "kept")
    used = counts.filter("term is not null").select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "n", F.lit(None).cast("bigint").alias("kept"))
    compared = marks.unionByName(used).groupBy("lang", "block").applyInArrow(_compare(best), "lang string, source string, part string, item string, value bigint")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).checkpoint()
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = summed.filter("part = 'pair'").withColumn("rank", place)
    terms = summed.filter("part = 'term'").withColumn("rank", place).filter(F.col("rank") <= best)
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
