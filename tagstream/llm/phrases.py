"""Phrases of two to four words that stand together far more often than their parts would.

Words get numbers by falling frequency, so the pairs that matter most fall into a
few tiles of the table of all pairs.  A tile that a batch fills well is counted
by direct addressing (``bincount``); all other pairs are sorted and counted as
coordinates.  Frequent pairs are then ranked in their turn and paired with the
word behind them, which gives phrases of three words, and so on.

Tasks hold the numbers of the ``head`` most frequent words and phrases of each
length, never more.  Other frequent ones go by a 62-bit digest instead, so nothing
is lost when a vocabulary outgrows that bound.  A Bloom filter over the digests of
all frequent ones lets tasks still pass over nearly everything that is rare, as
every part of a frequent phrase is frequent.  All counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.llm.terms import byte_map, distinct, read_terms
from tagstream.session import ensure_checkpoint_dir

#: Characters that end a piece of text; phrases do not cross them.
BREAKS = b".,;:!?\n\v\f\r"
_KEPT = byte_map(b" \t" + BREAKS)

#: Language of documents that name none.
NO_LANGUAGE = "und"

#: Words, or phrases of one length, whose numbers every task holds.
HEAD = 1 << 20

#: The filter has 2 to this power bits (16 MB), in parts of ``PART_BITS`` (what Spark's bitmap functions hold).
FILTER_POWER, PART_BITS = 27, 1 << 15

#: Ranks along a side of a tile, and tiles along a side of the square that may be counted directly.
TILE, TILES = 1024, 8

#: Words of the coded text in one row, about.
ROW_WORDS = 1 << 20

#: The score of a phrase whose parts never stand apart.
FULL_SCORE = 1_000_000

_DIGEST = 1 << 62
_CODED = "codes array<bigint>"


# --- numbers of words and phrases -----------------------------------------------


def _digest(*columns: str) -> Column:
    """The number of what is not in the head; :func:`pair_digests` and :func:`word_digests` give the same."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(_DIGEST - 1)).bitwiseOR(F.lit(_DIGEST))


def _hash_longs(x: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """XXH64 of 64-bit integers."""
    one, two, three, four, five = (np.uint64(p) for p in (
        11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))

    def turn(v: np.ndarray, bits: int) -> np.ndarray:
        return (v << np.uint64(bits)) | (v >> np.uint64(64 - bits))

    h = (seed + five + np.uint64(8)) ^ (turn(x * two, 31) * one)
    h = turn(h, 27) * one + four
    h = (h ^ (h >> np.uint64(33))) * two
    h = (h ^ (h >> np.uint64(29))) * three
    return h ^ (h >> np.uint64(32))


def _numbers(hashes: np.ndarray) -> np.ndarray:
    return ((hashes & np.uint64(_DIGEST - 1)) | np.uint64(_DIGEST)).astype(np.int64)


def pair_digests(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    first = _hash_longs(left.astype(np.uint64), np.full(len(left), 42, np.uint64))
    return _numbers(_hash_longs(right.astype(np.uint64), first))


def word_digests(langs: list[bytes], words: list[bytes]) -> np.ndarray:
    seeds = {lang: xxhash.xxh64_intdigest(lang, 42) for lang in set(langs)}
    made = (xxhash.xxh64_intdigest(word, seeds[lang]) for lang, word in zip(langs, words, strict=True))
    return _numbers(np.fromiter(made, np.uint64, len(words)))


def _filter_places(digests: Column | np.ndarray) -> list:
    """The bits that a digest sets in the filter, for columns and arrays alike."""
    mask = (1 << FILTER_POWER) - 1
    if isinstance(digests, Column):
        return [digests.bitwiseAND(F.lit(mask)), F.shiftright(digests, FILTER_POWER).bitwiseAND(F.lit(mask))]
    return [digests & mask, (digests >> FILTER_POWER) & mask]


def _filter(frequent: DataFrame) -> np.ndarray:
    """The Bloom filter over the digests of ``left`` and ``right``, built in parts by the tasks."""
    places = frequent.select(F.explode(F.array(*_filter_places(_digest("left", "right")))).alias("place"))
    part = F.floor(F.col("place") / PART_BITS).cast("int").alias("part")
    parts = places.groupBy(part).agg(F.bitmap_construct_agg(F.col("place") % PART_BITS).alias("bits")).toArrow()
    bits = np.zeros(((1 << FILTER_POWER) // PART_BITS, PART_BITS // 8), np.uint8)
    for at, held in zip(parts["part"].to_pylist(), parts["bits"], strict=True):
        bits[at] = np.frombuffer(held.as_buffer(), np.uint8)
    return bits.reshape(-1)


@dataclass
class Head:
    """The most frequent words or phrases of one length, found by digest: ``ranks`` are their numbers.

    ``left`` and ``right`` tell apart what shares a digest: language and word,
    or the numbers of a phrase's two parts.  ``beyond`` is the filter over all
    frequent ones, or None when none is missing here.
    """

    digests: np.ndarray
    ranks: np.ndarray
    left: pa.Array
    right: pa.Array
    beyond: np.ndarray | None

    @staticmethod
    def build(rows: pa.Table, digests: np.ndarray, beyond: np.ndarray | None) -> Head:
        order = np.argsort(digests)
        left, right = (rows[name].combine_chunks().take(pa.array(order)) for name in ("left", "right"))
        return Head(digests[order], order, left, right, beyond)

    def _digests_beyond(self, digests: np.ndarray) -> np.ndarray:
        """The digests that the filter lets through, -1 in place of the others."""
        if self.beyond is None:
            return np.full(len(digests), -1, np.int64)
        first, second = ((self.beyond[places >> 3] >> (places & 7).astype(np.uint8)) & 1 for places in _filter_places(digests))
        return np.where(first & second, digests, -1)

    def numbers(self, digests: np.ndarray, left: pa.Array, right: pa.Array) -> np.ndarray:
        """The rank of each word or phrase, its digest if it may be frequent without one, else -1."""
        found = self._digests_beyond(digests)
        if not len(self.digests):
            return found
        at = np.minimum(np.searchsorted(self.digests, digests), len(self.digests) - 1)
        near = np.flatnonzero(self.digests[at] == digests)
        places, asked = pa.array(at[near]), pa.array(near)
        same = pc.and_(pc.equal(self.left.take(places), left.take(asked)), pc.equal(self.right.take(places), right.take(asked)))
        near = near[same.to_numpy(zero_copy_only=False)]
        found[near] = self.ranks[at[near]]
        return found

    def phrases(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The numbers of phrases given by those of their parts; -1 where a part has none."""
        both = np.flatnonzero((left >= 0) & (right >= 0))
        found = np.full(len(left), -1, np.int64)
        a, b = left[both], right[both]
        found[both] = self.numbers(pair_digests(a, b), pa.array(a), pa.array(b))
        return found


def _rank(frequent: DataFrame, head: int) -> tuple[DataFrame, Broadcast[Head]]:
    """Number the frequent words or phrases (``left``, ``right``, ``f``): the table with ``id``, and its head for tasks."""
    spark = frequent.sparkSession
    top = frequent.orderBy(F.desc("f"), "left", "right").limit(head).select("left", "right").toArrow()
    beyond = _filter(frequent) if frequent.count() > head else None
    if pa.types.is_integer(top.schema.field("left").type):
        digests = pair_digests(*(top[name].to_numpy() for name in ("left", "right")))
    else:
        digests = word_digests(*([x.encode() for x in top[name].to_pylist()] for name in ("left", "right")))
    held = spark.sparkContext.broadcast(Head.build(top, digests, beyond))
    if not len(top):
        return frequent.withColumn("id", _digest("left", "right")), held
    ranked = spark.createDataFrame(top.append_column("rank", pa.array(np.arange(len(top)))))
    numbered = frequent.join(ranked, ["left", "right"], "left")
    return numbered.withColumn("id", F.coalesce("rank", _digest("left", "right"))).drop("rank"), held


# --- passes over the text ---------------------------------------------------------


def _languages(batch: pa.RecordBatch) -> pa.DictionaryArray:
    return pc.fill_null(batch["lang"], NO_LANGUAGE).dictionary_encode()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = _languages(batch)
        for terms in read_terms(batch["text"], _KEPT, BREAKS):
            n = len(terms.words)
            owners = langs.indices.to_numpy()[terms.texts].astype(np.int64)
            keys, _, counts = distinct(owners * n + terms.codes, len(langs.dictionary) * n)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(keys // max(n, 1))), terms.words.take(pa.array(keys % max(n, 1))), pa.array(counts, pa.int64())],
                ["left", "right", "f"],
            )


def _code_text(held: Broadcast[Head]):
    """Write texts as word numbers, -1 between pieces and for words too rare for any phrase."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _languages(batch)
            for terms in read_terms(batch["text"], _KEPT, BREAKS):
                if not len(terms.codes):
                    continue
                n = len(terms.words)
                owners = langs.indices.to_numpy()[terms.texts].astype(np.int64)
                keys, places, _ = distinct(owners * n + terms.codes, len(langs.dictionary) * n)
                left, right = langs.dictionary.take(pa.array(keys // n)), terms.words.take(pa.array(keys % n))
                digests = word_digests(*(x.cast(pa.binary()).to_pylist() for x in (left, right)))
                numbers = held.value.numbers(digests, left, right)[places]
                broken = np.cumsum(np.diff(terms.pieces, prepend=terms.pieces[0]) > 0)
                coded = np.full(len(numbers) + broken[-1] + 1, -1, np.int64)
                coded[np.arange(len(numbers)) + broken] = numbers
                gaps = np.flatnonzero(coded < 0) + 1
                cuts = np.unique(gaps[np.minimum(np.searchsorted(gaps, np.arange(ROW_WORDS, len(coded) + ROW_WORDS, ROW_WORDS)), len(gaps) - 1)])
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(np.concatenate([[0], cuts]), pa.int32()), pa.array(coded))], ["codes"])

    return code


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs among numbers that stand side by side, and how often each occurs."""
    side = TILE * TILES
    near = (left < side) & (right < side)
    a, b = left[near], right[near]
    tiles = (a // TILE * TILES + b // TILE).astype(np.int16)
    order = np.argsort(tiles, kind="stable")
    a, b = a[order], b[order]
    ends = np.cumsum(np.bincount(tiles, minlength=TILES * TILES))
    found, rest = [], [(left[~near], right[~near])]
    for tile, (start, end) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends, strict=True)):
        if end - start < TILE * TILE // 16:
            rest.append((a[start:end], b[start:end]))
            continue
        counts = np.bincount(a[start:end] % TILE * TILE + b[start:end] % TILE)
        cells = np.flatnonzero(counts)
        found.append((tile // TILES * TILE + cells // TILE, tile % TILES * TILE + cells % TILE, counts[cells]))
    a, b = (np.concatenate(part) for part in zip(*rest, strict=True))
    small = (a | b) < 1 << 31
    if small.any():
        keys, counts = np.unique(a[small] << 31 | b[small], return_counts=True)
        found.append((keys >> 31, keys & ((1 << 31) - 1), counts))
    if not small.all():
        a, b = a[~small], b[~small]
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        firsts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        found.append((a[firsts], b[firsts], np.diff(firsts, append=len(a))))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part).astype(np.int64) for part in zip(*found, strict=True))


def phrase_parts(codes: np.ndarray, heads: list[Head]) -> tuple[np.ndarray, np.ndarray]:
    """Every phrase one word longer than those of the last head: the number of its beginning and of its last word."""
    units, size = codes, 1
    for head in heads:
        ends = codes[size:]
        units, size = head.phrases(units[: len(ends)], ends), size + 1
    ends = codes[size:]
    begins, shifted = units[: len(ends)], units[1 : len(ends) + 1]
    good = (begins >= 0) & (ends >= 0) & (shifted >= 0)
    return begins[good], ends[good]


def _count_phrases(heads: list[Broadcast[Head]]):
    """Count the phrases of coded texts row by row, so that memory does not grow with a batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["codes"]:
                found = count_pairs(*phrase_parts(row.values.to_numpy(), [h.value for h in heads]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["left", "right", "f"])

    return count


def _frequent(counted: DataFrame, least: int) -> DataFrame:
    return counted.groupBy("left", "right").agg(F.sum("f").alias("f")).filter(F.col("f") >= least).checkpoint()


# --- scores -------------------------------------------------------------------------


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def score_phrases(phrases: DataFrame, longest: int, inside: int) -> DataFrame:
    """Score phrases by their loosest cut, and drop those that seldom stand outside a longer one.

    ``phrases`` has ``lang``, ``words``, ``f`` and holds single words too.
    """
    known = phrases.select("lang", F.array_join("words", " ").alias("part"), "f")
    whole = phrases.filter(F.size("words") > 1)
    size = F.size("words")
    within = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest - 1)), lambda i: F.transform(F.sequence(F.lit(2), F.lit(longest)), lambda k: F.when((k < size) & (i + k - 1 <= size), _part(i, k))))),
        lambda p: p.isNotNull(),
    )
    longer = whole.filter(size > 2).select("lang", F.explode(within).alias("phrase"), "f")
    covered = longer.groupBy("lang", "phrase").agg(F.max("f").alias("covered"))
    cuts = whole.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.size("words")).alias("rest"))
    for name, alias in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(name), F.col("f").alias(alias)), ["lang", name])
    score = F.expr(f"cast(a as decimal(20,0)) * {2 * FULL_SCORE} div (cast(l as decimal(20,0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    alone = best.join(covered, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("covered") < inside * F.col("a"), F.lit(True)))
    return alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _first_of_each(rows: DataFrame, top: int) -> DataFrame:
    """The ``top`` best phrases of each language with their ``rank``; a language is cut in parts before it meets in one task."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", part], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return rows


def mine_phrases(
    documents: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    least: int = 30,
    longest: int = 4,
    inside: int = 80,
    top: int = 2000,
    head: int = HEAD,
) -> DataFrame:
    """The phrases of each language whose words belong together: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase is two to ``longest`` words in a row, found ``a`` >= ``least``
    times.  Of all cuts into two parts, found ``l`` and ``r`` times, the one
    with the lowest score a / ((l + r) / 2) counts.  A phrase goes when a longer
    one holds ``inside`` percent of its occurrences.  ``n`` is the number of
    words of the language.

    Only A-Z are lower-cased.  Null texts are empty, null languages count as
    ``und``; repeated rows count each time; other columns are ignored.  A table
    without frequent phrases gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = texts.mapInArrow(_count_words, "left string, right string, f bigint").groupBy("left", "right").agg(F.sum("f").alias("f")).checkpoint()
    words, held = _rank(counts.filter(F.col("f") >= least), head)
    words = words.select("id", F.col("left").alias("lang"), F.array("right").alias("words"), "f").checkpoint()
    coded = texts.mapInArrow(_code_text(held), _CODED).checkpoint()
    heads, found, shorter = [], words, words
    last = words.select(F.col("id").alias("right"), F.col("words").alias("last"))
    for size in range(2, longest + 1):
        frequent = _frequent(coded.mapInArrow(_count_phrases(heads), "left bigint, right bigint, f bigint"), least)
        if size < longest:
            frequent, held = _rank(frequent, head)
            heads.append(held)
        else:
            frequent = frequent.withColumn("id", F.lit(None).cast("bigint"))
        begins = shorter.select(F.col("id").alias("left"), "lang", F.col("words").alias("begin"))
        shorter = frequent.join(begins, "left").join(last, "right").select("id", "lang", F.concat("begin", "last").alias("words"), "f").checkpoint()
        found = found.unionByName(shorter)
    totals = counts.groupBy(F.col("left").alias("lang")).agg(F.sum("f").alias("n"))
    ranked = _first_of_each(score_phrases(found, longest, inside), top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
