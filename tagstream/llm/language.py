"""Which languages a document is written in, as shares of a mixture.

Each language's profile is the likelihood of its three-byte grams, counted over
all labelled documents.  A document is a mixture: every word comes from one of
its languages.  Expectation-maximisation estimates the shares, and languages
are then taken away as long as that costs less likelihood than the penalty for
keeping one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.words import chunks, text_bytes

#: Cells into which grams are hashed; a profile holds one number for each.
GRAMS = 1 << 16

#: What a text without letters is said to be.
UNDETERMINED = "und"

#: Weight of the languages' overall shares in a document's mixture, in words.
PRIOR_WORDS = 0.5

MIXTURE = "struct<language:string,share:double,languages:array<struct<language:string,share:double>>>"


def _folded() -> np.ndarray:
    """Bytes with A-Z as a-z and everything that is not part of a letter as a space."""
    code = np.arange(256)
    letter = ((code >= ord("a")) & (code <= ord("z"))) | (code >= 0x80)
    folded = np.where(letter, code, ord(" "))
    folded[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return folded.astype(np.uint32)


_FOLDED = _folded()
_SPACE = ord(" ")


def _grams(data: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram around every letter byte, which of them begin a word, and their places.

    Each text is preceded by one space, so places count from there.

    ``inner`` bounds the texts in ``data``; grams never reach over a text's end.
    """
    padded = np.full(len(data) + len(inner) + 1, _SPACE, np.uint32)
    at = np.arange(len(data)) + np.repeat(np.arange(1, len(inner)), np.diff(inner))
    padded[at] = _FOLDED[data]
    middle = np.flatnonzero(padded != _SPACE)
    codes = (padded[middle - 1] << np.uint32(16)) | (padded[middle] << np.uint32(8)) | padded[middle + 1]
    codes = (codes * np.uint32(2654435761)) >> np.uint32(16)
    return codes.astype(np.int64), np.flatnonzero(padded[middle - 1] == _SPACE), middle


def gram_counts(documents: DataFrame, text: str, label: str) -> DataFrame:
    """How often each gram occurs in each language's documents: ``label``, ``gram``, ``n``; no null labels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            data, bounds = text_bytes(batch.column(0))
            for first, last in chunks(bounds):
                own, inner = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
                codes, _, middle = _grams(own, inner)
                text_of = np.searchsorted(inner + np.arange(len(inner)), middle, side="right") - 1
                names, index = np.unique(labels[first:last].astype(str), return_inverse=True)
                for k, name in enumerate(names):
                    total = totals.setdefault(str(name), np.zeros(GRAMS, np.int64))
                    total += np.bincount(codes[index[text_of] == k], minlength=GRAMS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            columns = [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["label", "gram", "n"])

    rows = documents.select(F.col(text).cast("string"), F.col(label).cast("string")).filter(F.col(label).isNotNull())
    counted = rows.mapInArrow(count, "label string, gram bigint, n bigint")
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Profiles:
    """Log-likelihood of each gram in each language, and the languages' overall shares."""

    names: list[str]
    grams: np.ndarray  # one row per language
    shares: np.ndarray


def learn_profiles(documents: DataFrame, *, text: str = "text", label: str = "lang") -> Profiles:
    """Profiles from all rows with a label; at most GRAMS numbers per language reach the driver."""
    rows = gram_counts(documents, text, label).toArrow()
    labels = np.array(rows["label"].to_pylist(), object).astype(str)
    names, of = np.unique(labels, return_inverse=True)
    counts = np.zeros((len(names), GRAMS))
    counts[of, rows["gram"].to_numpy()] = rows["n"].to_numpy()
    total = counts.sum(axis=1, keepdims=True)
    grams = np.log((counts + 0.1) / (total + 0.1 * GRAMS)).astype(np.float32)
    return Profiles([str(x) for x in names], grams, (total / max(total.sum(), 1)).reshape(-1))


def _expect(likelihood: np.ndarray, shares: np.ndarray, words: np.ndarray, starts: np.ndarray, prior: np.ndarray):
    """One round: the shares that the words' languages imply, and the log-likelihood of each text."""
    joint = likelihood * np.repeat(shares, words, axis=0)
    total = joint.sum(axis=1)
    fit = np.add.reduceat(np.log(total), starts)
    joint /= total[:, None]
    allowed = np.where(shares > 0, prior, 0) * PRIOR_WORDS
    new = np.add.reduceat(joint, starts, axis=0) + allowed
    return new / new.sum(axis=1, keepdims=True), fit


def mixtures(likelihood: np.ndarray, words: np.ndarray, prior: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Language shares of each text, from each word's likelihood in each language.

    ``words`` is the number of words of each text, one at least.
    """
    starts = np.cumsum(words) - words
    shares = np.repeat(prior[None, :], len(words), axis=0)
    for _ in range(rounds):
        shares, fit = _expect(likelihood, shares, words, starts, prior)
    penalty = 1 + np.log(words + 1)
    for _ in range(len(prior) - 1):
        least = np.argmin(np.where(shares > 0, shares, 2), axis=1)
        fewer = shares.copy()
        fewer[np.arange(len(words)), least] = 0
        more_than_one = (shares > 0).sum(axis=1) > 1
        fewer[~more_than_one] = shares[~more_than_one]
        fewer /= fewer.sum(axis=1, keepdims=True)
        for _ in range(2):
            fewer, fit_fewer = _expect(likelihood, fewer, words, starts, prior)
        better = more_than_one & (fit - fit_fewer < penalty)
        if not better.any():
            break
        shares[better], fit[better] = fewer[better], fit_fewer[better]
    return shares


def _predictor(shared):
    def predict(text: pa.Array) -> pa.Array:
        profiles: Profiles = shared.value
        names = np.array(profiles.names, object)
        prior = np.maximum(profiles.shares, 1e-3) / np.maximum(profiles.shares, 1e-3).sum()
        found = []
        data, bounds = text_bytes(text)
        for first, last in chunks(bounds):
            own, inner = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            codes, word_starts, middle = _grams(own, inner)
            words = np.diff(np.searchsorted(middle[word_starts], inner + np.arange(len(inner))))
            shares = np.zeros((last - first, len(names)))
            if len(word_starts) and len(names):
                likelihood = np.stack([np.add.reduceat(row[codes], word_starts) for row in profiles.grams], axis=1)
                likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True)) + np.float32(1e-9)
                shares[words > 0] = mixtures(likelihood, words[words > 0], prior)
            for row in shares:
                held = np.flatnonzero(row > 0)
                held = held[np.argsort(-row[held], kind="stable")]
                listed = [{"language": names[k], "share": float(row[k])} for k in held]
                found.append({"language": UNDETERMINED, "share": 0.0, "languages": []} if not listed else listed[0] | {"languages": listed})
        entry = pa.struct([("language", pa.string()), ("share", pa.float64())])
        return pa.array(found, pa.struct([*entry, ("languages", pa.list_(entry))]))

    return F.arrow_udf(predict, MIXTURE)


def identify_languages(documents: DataFrame, profiles: Profiles, *, text: str = "text", output: str = "mixture") -> DataFrame:
    """Add a struct column: the main ``language``, its ``share`` of the words and all ``languages`` kept.

    A null text, or one without a letter, is ``und`` with share 0 and no
    languages; so is every text when no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)
    value = F.col(text).cast("string")
    lettered = F.when(value.rlike(r"\p{L}"), value)
    return documents.withColumn(output, _predictor(shared)(lettered))
