"""Tokenising, extraction, language, toxicity and personal data on made-up rows."""

from __future__ import annotations

import base64
import random
import re

import tiktoken
from samples import invented_text
from sentencepiece import SentencePieceProcessor

from tagstream.llm import personal_data
from tagstream.llm.language import identify_languages, learn_profiles
from tagstream.llm.main_text import extract_main_text
from tagstream.llm.merges import tokenizer_file
from tagstream.llm.piece_coding import PieceCoder
from tagstream.llm.token_counts import PATTERN, count_tokens
from tagstream.llm.toxicity import rate_toxicity, train


def test_token_counts_equal_the_tokenizer(documents, nothing):
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = count_tokens(documents.filter("doc_id < 21")).collect()
    assert all(r.n_tokens == len(own.encode_ordinary(r.text or "")) for r in found)
    assert count_tokens(nothing).count() == 0


def test_pieces_equal_the_model_and_decode_to_the_text(documents, nothing):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    coder = PieceCoder(documents)
    found = coder.decode(coder.encode(documents.filter("doc_id < 21"))).collect()
    assert all(r.pieces == model.encode(r.text or "") and r.decoded == (r.text or "") for r in found)
    assert coder.encode(nothing).count() == 0


def test_main_text_follows_the_pages_of_the_host(spark):
    # Made-up pages of one host; the last one has a longer advert than article.
    def page(article, advert="Buy now"):
        return f"<html><head><title>t</title><body><nav><a href='/'>Home</a></nav><div class=box>{advert}</div><div id='post-7'><h1>T &amp; U</h1><p>{article}<br>end</div><div class='comments'><p>I disagree</div><footer>f"

    pages = [("http://a.example/1", page(invented_text(i, 50))) for i in range(3)]
    pages += [("http://A.example/2?x", page("Brief.", invented_text(9, 80))), (None, None), ("odd", ""), ("http://b.example", "no tags\n at all")]
    found = [r.text for r in extract_main_text(spark.createDataFrame(pages, "url string, html string").coalesce(1)).collect()]
    want = ["T & U\n" + " ".join(invented_text(i, 50).split()) + " end" for i in range(3)]
    assert sorted(found) == sorted([*want, "T & U\nBrief. end", "", "", "no tags at all"])


def test_main_text_keeps_what_stands_beside_the_body_wrapper(spark):
    # Made-up pages; each host has its own layout around the same article.
    lead, body, items = invented_text(1, 12), invented_text(2, 80), [invented_text(i, 30) for i in (3, 4)]
    inner = f"<h1>Title</h1><p>{lead}</p><div class=body><p>{body}</p></div>"
    listed = f"<h1>Title</h1><p>{lead}</p><ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
    pages = [(f"http://a.example/{i}", f"<body><div>Buy now</div><article>{inner}</article>") for i in range(3)]
    pages += [("http://b.example", f"<body><div>Buy now</div><main>{inner}</main>"), ("http://c.example", f"<body><div>Buy now</div><main><article>{listed}</article></main>")]
    pages += [("http://d.example", f"<body><article><h1>Title</h1><p>{lead}</p><article class=body><p>{body}</p></article></article>")]
    found = {r.url: r.text for r in extract_main_text(spark.createDataFrame(pages, "url string, html string")).collect()}
    parts = {url: ["Title", lead, *(items if "c.example" in url else [body])] for url, _ in pages}
    assert found == {url: "\n".join(" ".join(p.split()) for p in kept) for url, kept in parts.items()}


def test_languages_are_told_apart_and_mixed(spark, documents, nothing):
    # Two made-up languages with syllables of their own.
    def text(seed, syllables):
        return re.sub("[a-z]{2}", lambda m: syllables["bcdfglmn".index(m[0][0]) % len(syllables)], invented_text(seed, 40))

    one, two = ["ka", "ro", "ti"], ["zu", "wey", "sch"]
    rows = [(i, text(i, one if i % 2 else two), "one" if i % 2 else "two") for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    profiles = learn_profiles(frame.filter("doc_id < 30"))
    tested = [*rows[30:], (40, text(1, one) + " " + text(2, two), None), (41, "12 + 3", None), (42, None, None)]
    found = {r.doc_id: r.mixture for r in identify_languages(spark.createDataFrame(tested, frame.schema), profiles).collect()}
    assert all(found[i].language == lang for i, _, lang in rows[30:])
    assert {x.language for x in found[40].languages} == {"one", "two"} and 0.3 < found[40].share < 0.7
    assert found[41].language == found[42].language == "und"
    assert identify_languages(documents, profiles).count() == documents.count()
    assert {r.mixture.language for r in identify_languages(documents, learn_profiles(nothing)).collect()} == {"und"}


def test_toxic_sentences_are_learned_from_document_labels(spark, documents, nothing):
    # "Grumbleface" is a made-up insult.
    rows = [(i, invented_text(i, 40) + (". You grumbleface! " if i % 4 == 0 else ". ") + invented_text(i + 500, 40), int(i % 4 == 0)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = train(frame, frame.filter("doc_id < 150").select("doc_id", "toxic"))
    for r in rate_toxicity(frame.filter("doc_id >= 150"), model).collect():
        assert (r.toxicity.score >= 0.5) == bool(r.toxic)
        assert [r.text[s.start : s.end].strip() for s in r.toxicity.sentences] == ["You grumbleface!"] * r.toxic
    clean = [(text + "\n") * 300 for _, text, toxic in rows[150:] if not toxic][:10]
    long = spark.createDataFrame([(text + end,) for text in clean for end in ("", "You grumbleface!")], "text string")
    assert [r.toxicity.score >= 0.5 for r in rate_toxicity(long, model).collect()] == [False, True] * 10  # length alone offends nobody
    assert rate_toxicity(documents, model).filter("toxicity.score between 0 and 1").count() == documents.count()
    assert rate_toxicity(documents, train(nothing, frame)).count() == documents.count()


def test_contexts_of_known_identifiers_reveal_others(spark, documents, nothing):
    # Made-up addresses, numbers and names.
    rows = [(i, f"{invented_text(i, 5)} please call +1 (555) 010-{1000 + i} today") for i in range(20)]
    rows += [(50, "you can please call 5550199 or mail a.b@mail.example.org, 4111 1111 1111 1111, 10.0.0.256 or 10.0.0.1"), (51, None), (52, "about 1234567 people")]
    found = {r.id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).select("id", "base", personal_data.spans_text("spans").alias("spans")).collect()}
    text = rows[20][1]

    def span(kind, part):
        return f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"

    want = [("email", "a.b@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "5550199")]
    at = text.rindex("10.0.0.1")
    assert found[50].spans == ",".join(f"ip:{at}:{at + 8}" if k == "ip" else span(k, p) for k, p in want)
    assert len(found[50].base) == 3 and found[51].spans == found[52].spans == ""
    assert personal_data.find_personal_data(documents).count() == documents.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_contexts_reveal_numbers_written_in_groups(spark):
    # Made-up numbers.
    rows = [(i, f"{invented_text(i, 5)} please call +1 (555) 010-{1000 + i} today") for i in range(40)]
    numbers = ["01 42 68 53 09", "12-34-56-78", "12.34.56", "5550199"]
    rows += [(50 + i, f"you can please call {n} {after}") for i, (n, after) in enumerate(zip(numbers, ["today", "3rd floor", "or not", "10.0.0.1"], strict=True))]
    rows += [(60, "please call 24 7 today"), (61, "about 01 42 68 53 09 people")]
    found = {r.id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    texts = dict(rows)
    assert [[texts[i][s.start : s.end] for s in found[i] if s.kind == "phone"] for i in range(50, 54)] == [[n] for n in numbers]
    assert found[60] == found[61] == []


def test_spans_by_format_match_python_on_generated_texts(spark):
    # Made-up texts of the signs that the formats are built from.
    chance = random.Random(11)
    pieces = ["a.b", "@", "ex-1.org", ".", "10", "255", "256", "4111 1111", "1111-1111", "+", "(55)", " ", " ", "7", "é", "🙂", "\n", "x" * 120, "00012", "word "]
    texts = ["".join(chance.choice(pieces) for _ in range(chance.randint(0, 60))) for _ in range(400)]
    texts.append(" ".join(f"host 10.0.{i // 250}.{i % 250} call +1 555 010 {i:04d}" for i in range(1_000)))
    formats = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = {r.id: r.base for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for i, text in enumerate(texts):
        want = [(kind, m.start(), m.end()) for kind, form in formats.items() for m in re.finditer(form, text) if valid(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in found[i]] == want, text


def test_contexts_are_whole_words_however_long(spark):
    # Made-up number after two words of 200 letters.
    text = f"so {'a' * 200} {'b' * 200} +1 (555) 010-1234, then the next: +1 (555) 010-1235 x +1 (555) 010-1236"
    found = personal_data.find_formats(spark.createDataFrame([(1, text)], "doc_id int, text string"), "doc_id", "text").first()
    assert [s.context for s in found.phone] == [f"{'a' * 200} {'b' * 200}", "the next:", ""]
