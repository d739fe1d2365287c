"""Toxicity by multiple-instance learning: documents carry labels, sentences carry the blame.

A logistic model scores each sentence by its words, and a document is toxic
unless all its sentences are clean (noisy-or).  Only document labels are needed
to train it, and the trained model points at the sentences that gave offence.
Sentences that are likelier clean share one chance for the whole document, so a
text does not become toxic by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.words import beginnings, hashed_words, text_bytes
from tagstream.session import ensure_checkpoint_dir

#: Cells into which words are hashed.
FEATURES = 1 << 20

#: Besides whole words, their first bytes are features, so that inflected forms share a weight.
BEGINNINGS = (4, 5, 6)

#: A feature gets a weight only when so many sampled documents hold it and so many standard
#: deviations more of them are toxic than of all; others would be learned by heart.
LEAST_DOCUMENTS, LEAST_DEVIATIONS = 5, 4.0

#: About how many labelled documents a model is fitted on; all of them when there are fewer.
SAMPLE_ROWS = 12_000

#: Pull of every weight towards 0.
RIDGE = 0.1

RATED = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"

_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


@dataclass
class Sentences:
    """Sentences of consecutive texts that hold words, and the words' features."""

    first: int
    features: np.ndarray  # one row for whole words, one for each kind of beginning
    starts: np.ndarray  # first word of each sentence
    texts: np.ndarray  # text of each sentence, from the chunk's first
    spans: np.ndarray  # its first and last byte in the column
    n_texts: int


def _sentences(text: pa.Array) -> Iterator[Sentences]:
    data, bounds = text_bytes(text)
    for words in hashed_words(text):
        n = len(words.offsets) - 1
        low, high = int(bounds[words.first]), int(bounds[words.first + n])
        ends = np.flatnonzero(_ENDS[data[low:high]]) + low
        texts = words.texts()
        sentence = np.searchsorted(ends, words.starts)
        new = np.ones(len(texts), bool)
        new[1:] = (np.diff(sentence) > 0) | (np.diff(texts) > 0)
        starts = np.flatnonzero(new)
        own = texts[starts]
        until = np.append(ends + 1, high)[sentence[starts]]
        spans = np.stack([words.starts[starts], np.minimum(until, bounds[words.first + own + 1])], axis=1)
        hashes = np.stack([words.hashes, *(beginnings(data, words, size) for size in BEGINNINGS)])
        yield Sentences(words.first, (hashes >> np.uint64(44)).astype(np.int32), starts, own, spans, n)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    usual: float  # sentences of an average text

    def sentence_odds(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds that each sentence is toxic."""
        kind, word = np.nonzero(self.weights[features])
        sentence = np.searchsorted(starts, word, side="right") - 1
        held = np.unique(sentence * FEATURES + features[kind, word])
        return np.bincount(held // FEATURES, self.weights[held % FEATURES], minlength=len(starts)) + self.bias

    def shared_odds(self, odds: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """The odds with which sentences count in their text: in a longer one than usual, those likelier clean count less."""
        length = np.bincount(texts)[texts]
        return np.where(odds < 0, odds - np.log(np.maximum(length / self.usual, 1)), odds)

    @staticmethod
    def document_scores(odds: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """Noisy-or of the sentences of each of ``n`` texts; 0 for a text without sentences."""
        clean = np.bincount(texts, -np.logaddexp(0, odds), minlength=n)
        return -np.expm1(clean)


@dataclass
class Sample:
    """Labelled documents as sentences: ``texts`` of sentences, and the features ``held`` by each sentence ``of``."""

    labels: np.ndarray
    texts: np.ndarray
    held: np.ndarray
    of: np.ndarray


def fit(sample: Sample, rounds: int = 200) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient descent with step sizes per weight."""
    rate = min(max(sample.labels.mean(), 1e-3), 0.5) if len(sample.labels) else 0.01
    per_text = max(1.0, len(sample.texts) / max(len(sample.labels), 1))
    model = ToxicityModel(np.zeros(FEATURES, np.float32), float(np.log(rate / per_text)), per_text)
    if not len(sample.texts) or not sample.labels.any():
        return model
    features, held = np.unique(sample.held, return_inverse=True)
    of, toxic_text = sample.of, sample.labels > 0
    weights, squares, bias_square = np.zeros(len(features)), np.full(len(features), 1e-8), 1e-8
    for _ in range(rounds):
        odds = model.shared_odds(np.bincount(of, weights[held], minlength=len(sample.texts)) + model.bias, sample.texts)
        score = np.maximum(model.document_scores(odds, sample.texts, len(sample.labels)), 1e-6)
        pull = np.where(toxic_text, -(1 - score) / score, 1.0)[sample.texts] * _sigmoid(odds)
        slope = np.bincount(held, pull[of], minlength=len(features)) + RIDGE * weights
        squares += slope**2
        bias_square += pull.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        model.bias -= 0.5 * pull.sum() / np.sqrt(bias_square)
    model.weights[features] = weights
    return model


def _held_features(text: pa.Array) -> Iterator[tuple[Sentences, np.ndarray, np.ndarray]]:
    """Chunks of sentences with the distinct features that each sentence holds: sentence and feature."""
    for s in _sentences(text):
        sentence = np.repeat(np.arange(len(s.starts)), np.diff(np.append(s.starts, s.features.shape[1])))
        pairs = np.unique(sentence.astype(np.int64) * FEATURES + s.features)
        yield s, pairs // FEATURES, pairs % FEATURES


def telling_features(sample: DataFrame, toxic_share: float) -> np.ndarray:
    """Features that toxic documents hold clearly more often than all documents do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for s, sentence, feature in _held_features(batch.column(0)):
                pairs = np.unique(s.texts[sentence] * FEATURES + feature)
                totals[0] += np.bincount(pairs % FEATURES, minlength=FEATURES)
                toxic = labels[s.first + pairs // FEATURES] > 0
                totals[1] += np.bincount(pairs[toxic] % FEATURES, minlength=FEATURES)
        seen = np.flatnonzero(totals[0])
        columns = [pa.array(x) for x in (seen, totals[0][seen], totals[1][seen])]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "documents", "toxic"])

    counted = sample.select("text", "label").coalesce(8).mapInArrow(count, "feature bigint, documents bigint, toxic bigint")
    totals = counted.groupBy("feature").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
    expected = F.col("documents") * toxic_share
    clear = F.col("toxic") - expected >= LEAST_DEVIATIONS * F.sqrt(expected * (1 - toxic_share))
    rows = totals.filter((F.col("documents") >= LEAST_DOCUMENTS) & clear).select("feature").toArrow()
    return np.sort(rows["feature"].to_numpy())


def train(documents: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model on about SAMPLE_ROWS labelled documents, chosen by a hash of their ids.

    Null labels, and labels without a document, are left out; without any
    toxic document every text scores low.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = labels.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("label")).filter("label is not null")
    share = SAMPLE_ROWS / max(marked.count(), 1)
    chosen = marked.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.select(F.col(id).alias("_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "_id").checkpoint()
    telling = telling_features(sample, sample.agg(F.mean(F.greatest("label", F.lit(0)))).first()[0] or 0.0)

    def featurise(value: pa.Array) -> pa.Array:
        held, counts = [], []
        for s, sentence, feature in _held_features(value):
            kept = np.isin(feature, telling)
            sentence, feature = sentence[kept], feature[kept]
            ends = np.searchsorted(s.texts, np.arange(s.n_texts + 1))
            bounds = np.searchsorted(sentence, ends)
            counts += np.diff(ends).tolist()
            held += [
                (sentence[a:b] - e) * FEATURES + feature[a:b]
                for a, b, e in zip(bounds[:-1], bounds[1:], ends[:-1], strict=True)
            ]
        columns = [pa.array(held, pa.list_(pa.int64())), pa.array(counts, pa.int32())]
        return pa.StructArray.from_arrays(columns, ["held", "sentences"])

    made = F.arrow_udf(featurise, "struct<held:array<bigint>,sentences:int>")(F.col("text")).alias("made")
    rows = sample.select(made, "label").select("made.held", "made.sentences", "label").toArrow().combine_chunks()
    sentences = rows["sentences"].to_numpy()
    sizes = np.array([len(x) for x in rows["held"]], np.int64)
    pairs = np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in rows["held"] if len(x))])
    of = pairs // FEATURES + np.repeat(np.cumsum(sentences) - sentences, sizes)
    return fit(Sample(rows["label"].to_numpy(), np.repeat(np.arange(len(sentences)), sentences), pairs % FEATURES, of))


def rate_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add a struct column: the document's ``score`` and its offending ``sentences``.

    Sentences are code point ranges with a score of their own of 0.5 or more.
    Null, empty and wordless texts score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rate(value: pa.Array) -> pa.Array:
        own, scores, blamed = shared.value, [], []
        data, bounds = text_bytes(value)
        for s in _sentences(value):
            odds = own.sentence_odds(s.features, s.starts)
            scores.append(own.document_scores(own.shared_odds(odds, s.texts), s.texts, s.n_texts))
            lists: list[list] = [[] for _ in range(s.n_texts)]
            for k in np.flatnonzero(odds >= 0):
                begin = bounds[s.first + s.texts[k]]
                start, end = (int(np.count_nonzero((data[begin:x] & 0xC0) != 0x80)) for x in s.spans[k])
                lists[s.texts[k]].append({"start": start, "end": end, "score": float(_sigmoid(odds[k]))})
            blamed += lists
        sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        total = np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(total), pa.array(blamed, pa.list_(sentence))], ["score", "sentences"])

    return documents.withColumn(output, F.arrow_udf(rate, RATED)(F.col(text).cast("string")))
