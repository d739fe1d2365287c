"""Corpus jobs: each applies one operator to a whole table, ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm import decontamination, divergence, exact_dedup, language, line_dedup, main_text, near_dedup, personal_data, phrases, piece_coding, string_dedup, token_counts, toxicity
from tagstream.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat a benchmark passage, and of which items.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted,
    comma-joined item ids) and contaminated (one word in twenty or more).
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, _table(spark, tables_dir, "benchmark"))
    n_hit = F.size("passages.hits").cast("bigint")
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("passages.items"), ","), 256).alias("items_sha256"),
        decontamination.contaminated(n_hit, F.col("passages.n_words")).alias("contaminated"),
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays for its text: doc_id, keep_id, group_size, kept, text_sha256."""
    found = exact_dedup.exact_copies(_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left once lines that three documents share stay in one: doc_id, n_lines, n_dropped, kept_sha256."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = line_dedup.drop_repeated_lines(documents)
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def _remainder(divisor: int):
    """A stable share of the documents, for keeping some of them out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document: doc_id, held_out, lang_pred, score (its share of the words).

    Profiles are learned from the labelled two thirds of the documents; the held-out third tests them.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(documents.filter(_remainder(3) != 1))
    found = language.identify_languages(documents.select("doc_id", "text"), profiles)
    return found.select(
        "doc_id",
        (_remainder(3) == 1).alias("held_out"),
        F.col("mixture.language").alias("lang_pred"),
        F.col("mixture.share").alias("score"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    The model is fitted on labelled documents; a fifth of all documents is held out to test it.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(_remainder(5) != 0)
    model = toxicity.train(documents, labels)
    rated = toxicity.rate_toxicity(documents, model)
    score = F.col("toxicity.score")
    return rated.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies: doc_id, class_id, class_size, n_links."""
    found = near_dedup.similar_documents(_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level 50k vocabulary in TOKENIZER_DIR: doc_id, n_tokens."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents).select("doc_id", "n_tokens")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids: doc_id, pieces, n_pieces, and whether decoding restores the text."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coder = piece_coding.PieceCoder(documents)
    coded = coder.decode(coder.encode(documents))
    same = F.col("decoded") == F.replace("text", F.lit("▁"), F.lit(" "))
    return coded.select("doc_id", "pieces", F.size("pieces").cast("bigint").alias("n_pieces"), same.alias("restored"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    found = main_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: doc_id, counts by format, base_sha256 (of those spans) and all spans."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [personal_data.span_count("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    base = F.sha2(personal_data.spans_text("base"), 256).alias("base_sha256")
    return found.select(F.col("id").alias("doc_id"), *counts, base, personal_data.spans_text("spans").alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents").select("text", "lang"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words: lang, source, part, item, value, rank."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents").select("text", "lang", "source"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left without strings of 100 bytes seen before: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = string_dedup.remove_repeated_strings(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
