"""Main text of web pages by consensus: the pages of a host vote on where its articles stand.

On each page, containers are scored by the running text they hold.  The page's
candidate is the innermost one with most of it, or the article or main element
around that one, which also holds headings and lead paragraphs.  Its generalised
path of tags and classes is the page's vote.  Every page of the host is then read again
at the winning path, so a page with little text or a long advert follows the
others; a page without that path keeps its own candidate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import new_run_folder

#: Share of a page's running text that its candidate container must hold.
MOST_TEXT = 0.7

#: Elements that hold no text for readers; everything up to their end tag is passed over.
_SILENT = "script|style|noscript|template|textarea|select|svg|iframe|title|object|button"

# Quantifiers are possessive and quotes count only behind an equals sign, so every
# character is read once, also where tags or quotes are never closed.
_ATTRIBUTES = r"(?:[\s/]++(?:[^\s/<>=\"']++(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'<>][^\s<>]*+))?+)?+)*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})(?:{_ATTRIBUTES}|[^<>]*+)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)(?:({_ATTRIBUTES})|([^<>]*+))>|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:^|[\s/])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s<>]++))", re.IGNORECASE)

#: Elements that can hold an article or a part beside it.
_CONTAINERS = frozenset(
    "html body div section article main aside nav header footer form table tbody thead tr td th ul ol li dl blockquote figure details dialog center".split()
)
#: Elements that begin a new block of text without being containers.
_BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 pre hr dt dd figcaption caption address fieldset legend head option summary".split())

#: Elements that hold the article itself; nothing around them can be beside it.
_WHOLE = ("article", "main")

#: Elements, and words in class names, ids and roles, of what surrounds an article.
_BESIDE_TAGS = frozenset("nav aside footer dialog head".split())
_BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner promo sponsor sponsored cookie cookies consent gdpr notice popup modal newsletter subscribe signup "
    "breadcrumb breadcrumbs footer comment comments reply replies respond disqus recommended share sharing social widget login pagination pager".split()
)
#: Words that also name the layout of a page, such as has-sidebar: what holds half of its text is no such part.
_LAYOUT_WORDS = frozenset("sidebar menu nav navbar navigation toolbar search discussion related".split())
_HEADER_WORDS = frozenset("header masthead topbar".split())
#: Words that also name sections of an article: inside one, such a part goes only if most of it is links.
_SECTION_WORDS = frozenset("discussion related search".split())


@dataclass
class Container:
    """An element with its generalised path, kept as a digest, and the running text inside."""

    tag: str
    path: str
    parent: Container | None
    in_article: bool
    words: frozenset[str]
    depth: int
    size: int = 0
    linked: int = 0
    holds_article: bool = False
    beside: bool = False

    def is_beside(self, total: int) -> bool:
        """Whether this part, taken alone, stands beside the article of a page with so much text."""
        if self.tag in ("html", "body", *_WHOLE) or self.holds_article:
            return False
        if self.tag in _BESIDE_TAGS or self.words & _BESIDE_WORDS:
            return True
        layout = self.words & _LAYOUT_WORDS
        if self.in_article and self.tag != "form" and layout and layout <= _SECTION_WORDS:
            return 2 * self.linked >= self.size
        header = not self.in_article and (self.tag == "header" or self.words & _HEADER_WORDS)
        return bool(layout or header or self.tag == "form") and 2 * self.size < total

    def whole(self) -> Container:
        """The outermost article around this container, else the main element, else the container itself."""
        around, at = {}, self
        while at is not None:
            around[at.tag] = at
            at = at.parent
        return around.get("article") or around.get("main") or self


@dataclass
class Page:
    """A page's containers in the order they open, and its blocks of text, each with the container it stands in."""

    containers: list[Container] = field(default_factory=list)
    blocks: list[tuple[Container, str]] = field(default_factory=list)

    def settle(self) -> None:
        """Sum up the text of each container and tell the parts beside the article."""
        for c in reversed(self.containers[1:]):
            c.parent.size += c.size
            c.parent.linked += c.linked
            c.parent.holds_article |= c.holds_article or c.tag in _WHOLE
        for c in self.containers[1:]:
            c.beside = c.parent.beside or c.is_beside(self.containers[0].size)

    def candidate(self) -> Container | None:
        """The innermost container that holds most of the page's running text, or the whole article around it."""
        held = {id(c): 0 for c in self.containers}
        for container, text in self.blocks:
            if not container.beside:
                held[id(container)] += len(text)
        for c in reversed(self.containers[1:]):
            held[id(c.parent)] += held[id(c)]
        total = held[id(self.containers[0])]
        fit = [c for c in self.containers if held[id(c)] >= max(MOST_TEXT * total, 1)]
        found = max(fit, key=lambda c: c.depth, default=None)
        return found and found.whole()

    def text_at(self, path: str | None) -> str | None:
        """The blocks inside containers of this path, or nothing when the page has none."""
        inside = set()
        for c in self.containers:
            if c.path == path or id(c.parent) in inside:
                inside.add(id(c))
        within = [(container, text) for container, text in self.blocks if id(container) in inside]
        return "\n".join(text for container, text in within if not container.beside) if within else None


def _open(tag: str, attributes: str, parent: Container) -> Container:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    general = ".".join(sorted(w for w in re.sub(r"[0-9]+", "#", names).split() if w))
    path = xxhash.xxh3_128_hexdigest(f"{parent.path}/{tag}.{general}")
    words = frozenset(re.split(r"[^a-z]+", names)) if names else frozenset()
    return Container(tag, path, parent, parent.in_article or parent.tag in _WHOLE, words, parent.depth + 1)


#: A new element of these kinds ends an open one of the same group.
_ENDED_BY = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


def read_page(source: str) -> Page:
    """Cut a page into blocks of text; tags need not be closed or nested well."""
    at, parts, linked, in_link = Container("", "", None, False, frozenset(), 0), [], 0, False
    page, opened = Page([at]), Counter()

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                page.blocks.append((at, text))
                at.size += len(text)
                at.linked += min(linked, len(text))
        linked = 0

    last = 0
    for token in _TOKEN.finditer(source):
        if token.start() > last:
            parts.append(source[last : token.start()])
            linked += in_link * (token.start() - last)
        last = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not token[2]
        elif tag in _CONTAINERS:
            end_block()
            if not token[2]:
                if tag in _ENDED_BY and at.tag in _ENDED_BY[tag]:
                    opened[at.tag] -= 1
                    at = at.parent
                at = _open(tag, token[4] or token[5], at)
                page.containers.append(at)
                opened[tag] += 1
            elif opened[tag]:
                while at.tag != tag:
                    opened[at.tag] -= 1
                    at = at.parent
                opened[tag] -= 1
                at = at.parent
        elif tag in _BREAKS:
            end_block()
    parts.append(source[last:])
    end_block()
    page.settle()
    return page


def _vote(pages: pa.Array) -> pa.Array:
    found = (read_page(p.as_py() or "").candidate() for p in pages)
    return pa.array([None if c is None else {"path": c.path, "size": c.size} for c in found], pa.struct([("path", pa.string()), ("size", pa.int64())]))


def _extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    texts = []
    for source, path in zip(pages, paths, strict=True):
        page = read_page(source.as_py() or "")
        text = page.text_at(path.as_py()) if path.is_valid else None
        if text is None:
            own = page.candidate()
            text = page.text_at(own.path) if own else ""
        texts.append(text)
    return pa.array(texts, pa.string())


def host_paths(pages: DataFrame, *, url: str = "url", source: str = "html") -> DataFrame:
    """The winning article path of each host: most pages, then most text, then the least path digest."""
    vote = F.arrow_udf(_vote, "struct<path:string,size:bigint>")(F.col(source).cast("string"))
    votes = pages.select(_host(url).alias("host"), vote.alias("vote")).filter("vote is not null")
    counted = votes.groupBy("host", "vote.path").agg(F.count("*").alias("pages"), F.sum("vote.size").alias("size"))
    best = F.min_by("path", F.struct(-F.col("pages"), -F.col("size"), F.col("path")))
    return counted.groupBy("host").agg(best.alias("path"))


def _host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"^[^/]*//([^/:?#]+)", 1), F.lit("")))


def extract_main_text(pages: DataFrame, *, url: str = "url", source: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each page, its blocks joined by line ends; empty if there is none.

    A null page is empty; pages without a host vote together.  Repeated rows
    each vote, and an empty table stays empty.  An input column named like
    ``output`` is replaced, all others are kept.
    """
    spark = pages.sparkSession
    # Written as a table, the winners have a known size, and Spark sends them to the pages if they are few.
    path = new_run_folder(spark, "host-paths")
    host_paths(pages, url=url, source=source).write.parquet(path)
    rows = pages.select(F.struct(*pages.columns).alias("page"), _host(url).alias("host"))
    joined = rows.join(spark.read.parquet(path), "host", "left")
    found = joined.select("page", F.arrow_udf(_extract, "string")(F.col("page")[source].cast("string"), F.col("path")).alias("found"))
    kept = [F.col("found").alias(c) if c == output else F.col("page")[c].alias(c) for c in pages.columns]
    return found.select(*kept, *([] if output in pages.columns else [F.col("found").alias(output)]))
