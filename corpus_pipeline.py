"""Prepare a text corpus for training: from raw documents to SentencePiece ids.

Each stage takes the documents that the one before it kept and returns those it
keeps, with their columns unchanged; the last one adds the ids.  Between stages
the documents are written as Parquet, so a stage can be repeated on its own.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm import decontamination, exact_dedup, language, near_dedup, piece_coding
from tagstream.session import new_run_folder, table_path


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key of their own for each row, ``_row``, ordered by doc_id with nulls last.

    They are written once, so that every later read finds the same keys.
    """
    path = new_run_folder(spark, "rows")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    docs.withColumn("_row", key).write.parquet(path)
    return spark.read.parquet(path)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of :func:`_keyed` whose key is not among the ``id`` of ``dropped``."""
    numbers = dropped.select(F.col("id.number").alias("_dropped"))
    return rows.join(numbers, F.col("_row.number") == F.col("_dropped"), "left_anti").drop("_row")


#: Share of a document's words that its main language must hold.
LEAST_SHARE = 0.5


def keep_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Keep documents mainly written in one of ``languages``, or in any language known from the labels.

    A mixture in which no language holds ``least_share`` of the words goes, and
    so does a text without a letter.  Without any labelled document to learn
    from, only the latter are dropped.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, profiles, output="_mixture")
    wanted = F.col("_mixture.language").isin(*(languages or profiles.names))
    return found.filter(wanted & (F.col("_mixture.share") >= least_share)).drop("_mixture")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of each text that differs only in white space."""
    rows = _keyed(spark, docs)
    return _without(rows, exact_dedup.exact_copies(rows, id="_row").filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    rows = _keyed(spark, docs)
    found = near_dedup.similar_documents(rows, id="_row")
    return _without(rows, found.filter("id.number <> class_id.number"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which one word in twenty or more repeats a benchmark passage."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_passages(docs, benchmark, output="_passages")
    hit = decontamination.contaminated(F.size("_passages.hits"), F.col("_passages.n_words"))
    return found.filter(~hit).drop("_passages")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text as ``pieces``."""
    return piece_coding.PieceCoder(docs).encode(docs)


STAGES = [
    ("languages", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages: its columns and ``pieces``."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
