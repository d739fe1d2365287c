"""Personal data in texts: fixed formats first, then what stands in the same contexts.

E-mail and IP addresses, card and phone numbers are found by format.  These
seeds teach lexical patterns (the two words before an identifier).  Patterns
and the identifiers they introduce form a graph; over a few rounds, patterns
are trusted as far as their identifiers are known, and identifiers as far as
their patterns are trusted.  Trusted patterns then reveal identifiers whose
format is not known.  Everything is SQL functions on columns; texts are read
once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.session import ensure_checkpoint_dir

#: Formats, in the order in which kinds are reported.  Possessive quantifiers and the
#: look-behinds keep matching linear; they match what the plain patterns match.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMATS)

#: What every text with a match of the kind contains.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A run of letters, digits and joining signs with three digits in a row may be an identifier.
IDENTIFIER = r"(?<![A-Za-z0-9+@._-])[A-Za-z0-9+@._-]*[0-9]{3}[A-Za-z0-9@_-]*"

#: So may groups of digits joined by single spaces, dots or hyphens, with so many digits in all.
GROUPED, GROUPED_DIGITS = r"(?<![A-Za-z0-9+@._-])[0-9]++(?:[ .-][0-9]++(?![A-Za-z@_]))++", 6

#: Rounds over the graph, and the trust from which a pattern or an identifier counts as known.
ROUNDS, TRUSTED = 3, 0.8

#: Characters before a match in which its context is looked for first.
NEAR = 100

#: Matches whose positions are summed up together.
BLOCK = 256

_SPAN = "array<struct<start:int,end:int,value:string,context:string>>"


def _context(gap: Column) -> Column:
    """The last two words of what stands before a match, however long they are."""
    words = r"(\S++\s++\S++)\s*+$"
    near = F.regexp_extract(F.right(gap, F.lit(NEAR)), r"(?<=\s)" + words, 1)
    whole = F.regexp_extract(gap, r"(?<!\S)" + words, 1)
    return F.lower(F.when((F.length(gap) > NEAR) & (near != ""), near).otherwise(whole))


def _located(text: Column, pattern: str) -> Column:
    """All matches with their code point ranges and the two words before them.

    Positions are summed up in blocks, first over blocks and then inside each,
    since an array that grows by single matches is copied each time.
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def width(pair: Column) -> Column:
        return F.length(pair["gap"]) + F.coalesce(F.length(pair["value"]), F.lit(0))

    def add_block(state: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0), lambda total, pair: total + width(pair))
        return F.struct((state["at"] + size).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = state["at"] + width(pair)
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), _context(pair["gap"]).alias("context"))
        spans = F.when(pair["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.cast(_SPAN).alias("spans"))

    def locate(block: Column, start: Column) -> Column:
        empty = F.struct(start.alias("at"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(block, empty, add, lambda state: state["spans"])

    def in_blocks(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda first: F.slice(pairs, first, F.lit(BLOCK)))
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, first, add_block, lambda state: state["starts"]), locate))

    # The one-element array keeps the matches from being searched for again in every block.
    return F.flatten(F.transform(F.array(pairs), lambda p: F.when(F.size(p) <= BLOCK, locate(p, F.lit(0))).otherwise(in_blocks(p))))


def _last(spans: Column, comes: Callable[[Column], Column]) -> Column:
    """The last of sorted spans for which ``comes`` holds, found by halving; null if it holds for none."""

    def step(at: Column, size: Column) -> Column:
        further = at + size
        return F.when((further <= F.size(spans)) & comes(F.get(spans, further - 1)), further).otherwise(at)

    sizes = F.filter(F.array(*(F.lit(1 << k) for k in range(28, -1, -1))), lambda size: size <= F.size(spans))
    return F.get(spans, F.aggregate(sizes, F.lit(0), step) - 1)


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_formats(documents: DataFrame, id: str, text: str) -> DataFrame:
    """One row per document: ``id``, an array of spans for each kind, and ``unknown`` identifiers."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    none = F.array().cast(_SPAN)

    def spans(kind: str) -> Column:
        valid = F.filter(_located(value, FORMATS[kind]), lambda s: _valid(kind, s["value"]))
        return F.when(F.contains(value, F.lit(_HINTS[kind])), valid).otherwise(none).alias(kind)

    rows = documents.select(F.col(id).alias("id"), *map(spans, KINDS), _located(value, IDENTIFIER).alias("unknown"), _located(value, GROUPED).alias("grouped"))

    def meets(kind: str, u: Column) -> Column:
        """Spans of a kind are sorted and apart, so the last one that starts before the end of ``u`` decides."""
        before = _last(F.col(kind), lambda k: k["start"] < u["end"])
        return F.when(F.size(kind) > 0, F.coalesce(before["end"] > u["start"], F.lit(False))).otherwise(False)

    def apart(spans: str) -> Column:
        return F.filter(spans, lambda u: ~reduce(Column.__or__, [meets(kind, u) for kind in KINDS]))

    enough = F.filter("grouped", lambda g: F.length(F.regexp_replace(g["value"], "[^0-9]", "")) >= GROUPED_DIGITS)
    rows = rows.withColumn("grouped", enough).withColumn("grouped", apart("grouped"))
    single = F.filter(apart("unknown"), lambda u: ~F.coalesce(_last(F.col("grouped"), lambda g: g["start"] <= u["start"])["end"] >= u["end"], F.lit(False)))
    return rows.withColumn("unknown", F.concat("grouped", single)).drop("grouped")


def _mentions(found: DataFrame) -> DataFrame:
    """Distinct identifiers by pattern: ``context``, ``value`` and ``kind``, which is null for unknown ones."""

    def tagged(spans: str, kind: str | None) -> Column:
        marked = F.transform(spans, lambda s: F.struct(s["context"], s["value"], F.lit(kind).cast("string").alias("kind")))
        return marked.cast("array<struct<context:string,value:string,kind:string>>")

    every = F.concat(*(tagged(kind, kind) for kind in KINDS), tagged("unknown", None))
    return found.select(F.explode(every).alias("m")).select("m.*").filter("context <> ''").distinct()


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns that introduce one kind of personal data: ``context``, ``kind``.

    A pattern's trust is the known share of its distinct identifiers, one
    stranger added, so a few lucky hits are not enough.
    """
    shares = [F.sum(F.when(F.col("kind") == kind, F.col("trust")).otherwise(0.0)).alias(kind) for kind in KINDS]
    known = mentions.withColumn("trust", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    for step in range(ROUNDS):
        totals = known.groupBy("context").agg(F.count_distinct("value").alias("n"), *shares)
        best = F.greatest(*(F.struct(F.col(k).alias("sum"), F.lit(k).alias("kind")) for k in KINDS))
        patterns = totals.select("context", best["kind"].alias("kind"), (best["sum"] / (F.col("n") + 1)).alias("trust"))
        patterns = patterns.filter(F.col("trust") >= TRUSTED).checkpoint()
        if step == ROUNDS - 1:
            return patterns.select("context", "kind")
        learned = mentions.filter("kind is null").drop("kind").join(patterns, "context")
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        values = learned.groupBy("value", "kind").agg((1 - doubt).alias("trust")).groupBy("value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"), F.max("trust").alias("trust"))
        unknown = mentions.filter("kind is null").drop("kind").join(values.checkpoint(), "value", "left")
        unknown = unknown.select("context", "value", "kind", F.coalesce("trust", F.lit(0.0)).alias("trust"))
        known = mentions.filter("kind is not null").withColumn("trust", F.lit(1.0)).unionByName(unknown)


def find_personal_data(documents: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``base`` (spans by format) and ``spans`` (those and the revealed ones).

    Spans are structs of kind, start and end in code points, ordered by kind
    (as in KINDS) and start.  Null text is empty.  Rows that repeat an id each
    keep their own spans by format and share none of the revealed ones' places
    unless their texts agree there.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    found = find_formats(documents, id, text).checkpoint()
    patterns = trusted_patterns(_mentions(found).checkpoint())
    unknown = found.select("id", F.explode("unknown").alias("u")).select("id", "u.*")
    revealed = unknown.join(patterns, "context").groupBy("id").agg(F.collect_set(F.struct("kind", "start", "end", "value")).alias("revealed"))
    joined = found.join(revealed.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")), "left")
    joined = joined.withColumn("own", F.array_sort(F.transform("unknown", lambda u: F.struct(u["start"].alias("start"), u["end"].alias("end"), u["value"].alias("value")))))

    def is_own(r: Column) -> Column:
        place = F.struct(r["start"].alias("start"), r["end"].alias("end"), r["value"].alias("value"))
        return F.coalesce(_last(F.col("own"), lambda u: u <= place) == place, F.lit(False))

    more = F.filter(F.coalesce("revealed", F.array()), is_own)
    plain = "array<struct<place:int,kind:string,start:int,end:int>>"

    def placed(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"), s["start"], s["end"])).cast(plain)

    base = F.concat(*(placed(F.col(kind), kind) for kind in KINDS))
    added = F.transform(more, lambda r: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), r["kind"]).cast("int") - 1, r["kind"], r["start"], r["end"])).cast(plain)
    return joined.select("id", base.alias("base"), F.array_sort(F.concat(base, added)).alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: str, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
