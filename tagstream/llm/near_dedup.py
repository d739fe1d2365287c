"""N-gram Jaccard join: which documents share at least 0.8 of their five-word shingles.

Texts with the same words are one node.  A forest of prefix tries over MinHash
signatures proposes candidates: two nodes meet when they share a prefix in any
tree, and the prefix is the longest one for which the forest still reaches the
target recall.  Each connected group of candidates is then dealt out in blocks
of bounded size, and every pair of blocks is compared exactly, so a group of
thousands of near copies is split over many tasks and its pairs are counted
where they are found, never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.operators.components import components
from tagstream.llm.words import hashed_words, mix
from tagstream.session import ensure_checkpoint_dir

SHINGLE, SIMILARITY = 5, 0.8

#: Trees of the forest, the longest prefix tried and the recall that pairs at the threshold must reach.
TREES, LONGEST_PREFIX, RECALL = 32, 16, 0.995

#: Most nodes in a block; two blocks are compared in one task.
BLOCK = 400


def prefix_length(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """Shorten the matched prefix until a pair at ``similarity`` meets in some tree often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _shingle_sets(text: pa.Array) -> Iterator[tuple]:
    """Chunks of words with their shingle hashes and the text of each; a shorter text is one shingle."""
    for words in hashed_words(text):
        sizes = np.diff(words.offsets)
        hashes, whole = words.shingles(SHINGLE)
        texts = words.texts()[: len(hashes)][whole]
        hashes = hashes[whole]
        short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
        if len(short):
            own = [mix(np.array([int(np.bitwise_xor.reduce(mix(words.hashes[words.offsets[i] : words.offsets[i + 1]] + np.arange(sizes[i], dtype=np.uint64))))], np.uint64)) for i in short]
            texts, hashes = np.concatenate([texts, short]), np.concatenate([hashes, *own])
            order = np.argsort(texts, kind="stable")
            texts, hashes = texts[order], hashes[order]
        yield words, texts, hashes


def _node_digests(words) -> np.ndarray:
    """128 bits for the sequence of words of each text; two columns."""
    sizes = np.diff(words.offsets)
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], sizes)
    digests = np.zeros((len(sizes), 2), np.uint64)
    full = np.flatnonzero(sizes)
    for k in range(2):
        value = mix(words.hashes ^ mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(k)))
        if len(full):
            digests[full, k] = np.add.reduceat(value, words.offsets[full]) + sizes[full].astype(np.uint64)
    return digests


def _signer(length: int):
    """A column function: the node of a text and its prefix in every tree; null without words."""
    random = np.random.default_rng(5)
    flips = random.integers(0, 1 << 32, (TREES, length), dtype=np.uint32)
    factors = random.integers(0, 1 << 32, (TREES, length), dtype=np.uint32) | np.uint32(1)

    def sign(text: pa.Array) -> pa.Array:
        nodes, prefixes = [], []
        for words, texts, hashes in _shingle_sets(text):
            n = len(words.offsets) - 1
            digests = _node_digests(words)
            full = np.flatnonzero(np.diff(words.offsets))
            nodes += [digests[i].tobytes() if words.offsets[i] < words.offsets[i + 1] else None for i in range(n)]
            found = np.zeros((n, TREES), np.uint64)
            if len(full):
                starts, low = np.searchsorted(texts, full), (hashes >> np.uint64(32)).astype(np.uint32)
                for t in range(TREES):
                    prefix = np.full(len(full), t + 1, np.uint64)
                    for k in range(length):
                        least = np.minimum.reduceat((low ^ flips[t, k]) * factors[t, k], starts)
                        prefix = mix(prefix + least)
                    found[full, t] = prefix
            prefixes += list(found.view(np.int64))
        columns = [pa.array(nodes, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["node", "prefixes"])

    return F.arrow_udf(sign, "struct<node:binary,prefixes:array<bigint>>")


def candidate_edges(nodes: DataFrame) -> DataFrame:
    """Link each node to the least node that shares a prefix with it: ``a``, ``b``."""
    leaves = nodes.select("node", F.explode("prefixes").alias("prefix"))
    shared = leaves.groupBy("prefix").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    shared = shared.filter("least <> most").select("prefix", "least")
    return leaves.join(shared, "prefix").filter("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def _intersections(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each of ``b``."""
    total = np.zeros((len(a), len(b)), np.float32)
    values_a, values_b = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(values_a, values_b)
    rows_a, rows_b = np.repeat(np.arange(len(a)), [len(x) for x in a]), np.repeat(np.arange(len(b)), [len(x) for x in b])
    kept_a, kept_b = np.isin(values_a, common), np.isin(values_b, common)
    at_a, at_b = np.searchsorted(common, values_a[kept_a]), np.searchsorted(common, values_b[kept_b])
    rows_a, rows_b = rows_a[kept_a], rows_b[kept_b]
    order_a, order_b = np.argsort(at_a, kind="stable"), np.argsort(at_b, kind="stable")
    at_a, rows_a, at_b, rows_b = at_a[order_a], rows_a[order_a], at_b[order_b], rows_b[order_b]
    for low in range(0, len(common), 4096):
        x, y = np.zeros((len(a), 4096), np.float32), np.zeros((len(b), 4096), np.float32)
        for matrix, at, rows in ((x, at_a, rows_a), (y, at_b, rows_b)):
            first, last = np.searchsorted(at, [low, low + 4096])
            matrix[rows[first:last], at[first:last] - low] = 1
        total += x @ y.T
    return total


def _least_reached(linked: np.ndarray) -> np.ndarray:
    """The first node that each one reaches, over any number of links; ``linked`` is symmetric."""
    least = np.full(len(linked), -1)
    for first in range(len(linked)):
        reached = np.array([first] if least[first] < 0 else [], np.int64)
        while len(reached):
            least[reached] = first
            reached = np.flatnonzero(linked[reached].any(axis=0) & (least < 0))
    return least


def compare_blocks(rows: pa.Table) -> pa.Table:
    """Exact links among one pair of blocks: for each node the documents it is linked to and the least node it reaches.

    Nodes that hang together over links all get the same least node, so no link
    is lost although one row per node is returned.
    """
    text = rows["text"].combine_chunks()
    text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
    true_nodes, sets = [], []
    for words, texts, hashes in _shingle_sets(text):
        n = len(words.offsets) - 1
        true_nodes += [x.tobytes() for x in _node_digests(words)]
        bounds = np.searchsorted(texts, np.arange(n + 1))
        sets += [np.unique(hashes[bounds[i] : bounds[i + 1]]) for i in range(n)]
    nodes, sides, sizes = (rows[c].to_pylist() for c in ("node", "side", "size"))
    seen: dict[bytes, int] = {}
    for i, node in enumerate(nodes):
        if true_nodes[i] == node:  # an id that several rows share brings their other texts too
            seen.setdefault(node, i)
    order = sorted(seen.values(), key=lambda i: nodes[i])
    left = [k for k, i in enumerate(order) if sides[i] == 0]
    right = [k for k, i in enumerate(order) if sides[i] == 1] or left
    linked = np.zeros((len(order), len(order)), bool)
    if left:
        count_l, count_r = (np.array([len(sets[order[k]]) for k in part]) for part in (left, right))
        shared = _intersections([sets[order[k]] for k in left], [sets[order[k]] for k in right])
        similar = shared >= SIMILARITY * (count_l[:, None] + count_r[None, :] - shared) - 1e-3
        linked[np.ix_(left, right)] = similar
        linked[np.ix_(right, left)] = similar.T
        np.fill_diagonal(linked, False)
    links, least = linked @ np.array([sizes[i] for i in order], np.int64), _least_reached(linked)
    kept = np.flatnonzero(linked.any(axis=1))
    return pa.table({
        "node": pa.array([nodes[order[k]] for k in kept], pa.binary()),
        "links": pa.array(links[kept], pa.int64()),
        "least": pa.array([nodes[order[least[k]]] for k in kept], pa.binary()),
    })


def _deal_out(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Send each candidate to every pair of blocks of its group that holds its own block."""
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "root").join(nodes.select("node", "id", "size"), "node")
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    dealt = placed.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return dealt.select(
        "node", "id", "size", "root", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), (F.col("own") > other).cast("int").alias("side")
    )


def similar_documents(documents: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``class_id``, ``class_size`` and ``n_links``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    0.8 or more, and a class is everything reachable over links, named after
    its smallest id.  ``n_links`` counts the other documents linked to a
    document, copies included.  Texts under five words are one shingle; texts
    without words have no links and stand alone.  Rows that repeat an id are
    documents of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    value = F.col(text).cast("string")
    signed = documents.select(F.col(id).alias("id"), _signer(prefix_length(SIMILARITY))(value).alias("made"))
    signed = signed.select("id", "made.node", "made.prefixes").checkpoint()
    nodes = signed.filter("node is not null").groupBy("node")
    nodes = nodes.agg(F.min("id").alias("id"), F.count("*").alias("size"), F.first("prefixes").alias("prefixes")).checkpoint()
    dealt = _deal_out(nodes, components(candidate_edges(nodes)))
    texts = documents.select(F.col(id).alias("text_id"), value.alias("text"))
    candidates = dealt.join(texts, dealt["id"].eqNullSafe(texts["text_id"])).select("node", "size", "side", "text", "root", "low", "high")
    found = candidates.groupBy("root", "low", "high").applyInArrow(compare_blocks, "node binary, links bigint, least binary").checkpoint()
    classes = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = nodes.select("node", "id", "size").join(classes, "node", "left").join(links, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node")).checkpoint()
    names = rooted.groupBy("root").agg(F.min("id").alias("class_id"), F.sum("size").alias("class_size"))
    per_node = rooted.join(names, "root").select("node", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    joined = signed.select("id", "node").join(per_node.checkpoint(), "node", "left")
    return joined.select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
