"""Exact, near-duplicate and line deduplication and decontamination against brute force on made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from samples import invented_text

from tagstream.llm import near_dedup
from tagstream.operators.components import components
from tagstream.llm.decontamination import find_passages
from tagstream.llm.exact_dedup import exact_copies
from tagstream.llm.fuse_filter import FuseFilter
from tagstream.llm.line_dedup import drop_repeated_lines
from tagstream.llm.near_dedup import compare_blocks, prefix_length, similar_documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_fuse_filter_knows_its_members_and_few_others():
    for n in (0, 1, 2, 50, 20_000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
        made = FuseFilter.build(keys)
        assert made.contains(keys).all()
        assert made.contains(np.arange(50_000, dtype=np.uint64)).mean() < 0.01


def test_exact_copies_match_brute_force(documents, nothing):
    groups = defaultdict(list)
    rows = documents.select("doc_id", "text").collect()
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    size = {i: len(g) for g in groups.values() for _, i in g}
    found = exact_copies(documents).collect()
    assert len(found) == len(rows)
    assert all(r.group_size == size[r.id] for r in found if r.id is not None)
    best = {i: min((x for x in g if x[1] is not None))[1] for g in groups.values() for _, i in g}
    assert all(r.keep_id == best[r.id] for r in found if r.id is not None)
    assert exact_copies(nothing).count() == 0


def test_near_copies_match_brute_force(documents, nothing):
    rows = documents.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = words(r.text)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = similar_documents(documents).collect()
    assert Counter((r.id, r.n_links) for r in found) == Counter((r.doc_id, n) for r, n in zip(rows, links, strict=True))
    classes = {r.id: r.class_id for r in found}
    assert classes[12] == 0 and classes[13] == 1 and classes[18] == 17 and classes[2] == 2
    assert similar_documents(nothing).count() == 0


def test_a_chain_of_near_copies_is_one_class_in_every_order_of_digests(spark):
    # The middle text is like both others (0.85), which are not like each other (0.7).
    chains, orders = [], set()
    for seed in range(40):
        w = words(invented_text(seed, 104))
        texts = [" ".join(part) for part in (w[15:], w, w[:-15])]
        digests = [d.tobytes() for found, _, _ in near_dedup._shingle_sets(pa.array(texts)) for d in near_dedup._node_digests(found)]
        orders.add(tuple(np.argsort(np.array(digests, object))))
        chains += [(3 * seed + k, t) for k, t in enumerate(texts)]
        for sides in ([0, 0, 0], [0, 1, 0], [1, 0, 1]):
            made = compare_blocks(pa.table({"text": texts, "node": pa.array(digests, pa.binary()), "side": sides, "size": [1, 1, 1]})).to_pylist()
            assert {r["node"]: (r["links"], r["least"]) for r in made} == {d: (1 + (k == 1), min(digests)) for k, d in enumerate(digests)}
    assert len(orders) == 6
    found = similar_documents(spark.createDataFrame(chains, "doc_id int, text string")).collect()
    assert {(r.id, r.class_id, r.class_size, r.n_links) for r in found} == {(i, i - i % 3, 3, 1 + (i % 3 == 1)) for i, _ in chains}


def test_prefixes_are_shortened_until_the_recall_is_reached():
    length = prefix_length(0.8)
    assert 1 - (1 - 0.8**length) ** 32 >= 0.995 > 1 - (1 - 0.8 ** (length + 1)) ** 32


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_lines_in_three_documents_stay_in_the_last_one(spark, documents, nothing):
    shared = "This line stands in many of them"
    texts = {1: f"a\n{shared}\nb", 2: f"{shared.upper()}  \n{shared}", 3: f"\t{shared}\nown line of the third document", 4: None, 5: "in two documents only, all right", 6: "in two documents only, all right"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {r.doc_id: tuple(r.lines) for r in drop_repeated_lines(frame, filter_bits=1 << 10).collect()}
    assert found == {1: ("a\nb", 3, 1), 2: ("", 2, 2), 3: (texts[3], 2, 0), 4: ("", 1, 0), 5: (texts[5], 1, 0), 6: (texts[6], 1, 0)}
    assert drop_repeated_lines(documents).count() == documents.count()
    assert drop_repeated_lines(nothing).count() == 0


def test_passages_of_a_benchmark_are_found_wherever_they_stand(spark, documents, nothing):
    item = invented_text(500, 30)
    thirteen = " ".join(words(item)[4:17])
    texts = [f"{invented_text(1, 40)} {thirteen.upper()} {invented_text(2, 40)}", " ".join(words(item)[4:16]), "so Short an item here", item, None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([("long", item), ("brief", "Short an item"), ("void", ""), ("none", None), (None, item)], "item_id string, text string")
    found = {r.doc_id: (r.passages.n_words, len(r.passages.hits), r.passages["items"]) for r in find_passages(frame, items).collect()}
    assert found == {0: (93, 13, ["", "long"]), 1: (12, 0, []), 2: (5, 3, ["brief"]), 3: (30, 30, ["", "long"]), 4: (0, 0, [])}
    assert find_passages(documents, items.limit(0)).selectExpr("sum(size(passages.hits))").first()[0] == 0
    assert find_passages(nothing, items).count() == 0
