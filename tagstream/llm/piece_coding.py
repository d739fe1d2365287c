"""SentencePiece encoding and decoding of whole text columns.

A batch's distinct words are laid end to end and indexed by a suffix array.
Binary search finds the range of suffixes that each piece of the vocabulary
begins, so every occurrence of every piece becomes an edge.  Sorted by where
they end, the edges are relaxed from left to right: a position is reached by
the one piece that merging leaves next to the piece before it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagstream.llm.merges import Merges, build_merges, numbered, tokenizer_file
from tagstream.llm.words import chunks, text_bytes

#: Words whose pieces a worker keeps between texts, and bytes of new words indexed at once.
KEPT_WORDS, INDEXED_BYTES = 300_000, 1 << 19

#: A word takes the spaces before it along; no piece reaches over the end of one.
_WORDS = re.compile(rb" *[^ ]+| +")

_MARK = "▁"  # how vocabularies write a space


@dataclass
class PieceModel:
    """A byte-pair vocabulary with the ids of single bytes for characters it lacks."""

    merges: Merges
    byte_ids: np.ndarray
    surfaces: list[bytes]  # what each id reads as


def read_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model of the byte-pair kind with byte fallback and no normalisation."""
    model = SentencePieceProcessor(model_file=path)
    vocabulary, scores, byte_ids, surfaces = {}, {}, np.zeros(256, np.int64), []
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(name[3:5], 16)] = i
            surfaces.append(bytes([int(name[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surfaces.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
        else:
            surfaces.append(name.replace(_MARK, " ").encode())
            vocabulary[surfaces[-1]], scores[surfaces[-1]] = i, model.get_score(i)
    if any(b" " in piece.lstrip(b" ") for piece in vocabulary):
        raise ValueError("a piece reaches over the end of a word")
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    ranks = {piece: order[score] for piece, score in scores.items()}
    return PieceModel(build_merges(vocabulary, ranks, characters=True), byte_ids, surfaces)


def _heads(data: np.ndarray) -> np.ndarray:
    """The first eight bytes from each position on, as a number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    heads = np.zeros(len(data), np.uint64)
    for k in range(8):
        heads = (heads << np.uint64(8)) | padded[k : k + len(data)]
    return heads


class PieceMatcher:
    """Encodes many words at once with one model."""

    def __init__(self, model: PieceModel):
        self.model = model
        pieces = model.merges.pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.bytes = np.zeros((len(pieces), int(self.sizes.max())), np.uint8)
        for i, piece in enumerate(pieces):
            self.bytes[i, : len(piece)] = np.frombuffer(piece, np.uint8)
        low, high = np.zeros(len(pieces), np.uint64), np.zeros(len(pieces), np.uint64)
        for k in range(8):
            own = self.bytes[:, k] if k < self.bytes.shape[1] else np.zeros(len(pieces), np.uint8)
            low = (low << np.uint64(8)) | own
            high = (high << np.uint64(8)) | np.where(self.sizes > k, own, 255).astype(np.uint64)
        self.low, self.high = low, high

    def _edges(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, piece and length of every occurrence; ``left`` is how many bytes each word still has there."""
        heads = _heads(data)
        suffixes = np.argsort(heads, kind="stable")
        heads = heads[suffixes]
        first = np.searchsorted(heads, self.low)
        count = np.searchsorted(heads, self.high, side="right") - first
        piece = np.repeat(np.arange(len(count)), count)
        start = suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
        fits = self.sizes[piece] <= left[start]
        piece, start = piece[fits], start[fits]
        checked = 8
        longer = np.flatnonzero(self.sizes[piece] > checked)
        wrong = np.zeros(len(piece), bool)
        while len(longer):
            differs = data[start[longer] + checked] != self.bytes[piece[longer], checked]
            wrong[longer[differs]] = True
            checked += 1
            longer = longer[~differs & (self.sizes[piece[longer]] > checked)]
        piece, start = piece[~wrong], start[~wrong]
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        letter_sizes = np.diff(np.append(letters, len(data)))
        width = np.zeros(len(data), np.int64)
        width[letters] = letter_sizes
        known = np.zeros(len(data), bool)
        known[start[self.sizes[piece] == width[start]]] = True
        strange = letters[~known[letters]]
        start = np.concatenate([start, strange])
        size = np.concatenate([self.sizes[piece], width[strange]])
        return start, np.concatenate([piece, np.full(len(strange), len(self.sizes))]), size

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.arange(len(data)) - begin
        start, piece, size = self._edges(data, np.repeat(sizes, sizes) - place)
        end = place[start] + size
        order = np.argsort(end, kind="stable")
        start, piece, size, end = start[order], piece[order], size[order], end[order]
        last, step = np.full(len(data), -1, np.int64), np.zeros(len(data), np.int64)  # of the prefix ending with each byte
        bounds = np.searchsorted(end, np.arange(1, int(end.max(initial=0)) + 2))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            s, p, n = start[low:high], piece[low:high], size[low:high]
            initial = place[s] == 0
            before = np.where(initial, 0, last[s - 1])
            fits = initial.copy()
            reached = np.flatnonzero(~initial & (before >= 0))
            fits[reached] = self.model.merges.admits(before[reached], p[reached])
            at = s[fits] + n[fits] - 1
            last[at], step[at] = p[fits], n[fits]
        on_path, cursor = np.zeros(len(data), bool), np.cumsum(sizes) - 1
        while len(cursor):
            on_path[cursor] = True
            going = place[cursor] + 1 > step[cursor]
            cursor = cursor[going] - step[cursor[going]]
        ends = np.flatnonzero(on_path)
        strange = last[ends] == len(self.sizes)
        width = np.where(strange, step[ends], 1)
        ids = np.repeat(self.model.merges.ids[last[ends]], width)
        spelled = np.repeat(strange, width)
        offset = np.arange(len(ids)) - np.repeat(np.cumsum(width) - width, width)
        source = np.repeat(ends - step[ends] + 1, width) + offset
        ids[spelled] = self.model.byte_ids[data[source[spelled]]]
        word = np.repeat(np.arange(len(words)), sizes)[np.repeat(ends, width)]
        return ids.astype(np.int32), np.bincount(word, minlength=len(words))


def _slabs(words: list[bytes]):
    first, size = 0, 0
    for i, word in enumerate(words):
        if size and size + len(word) > INDEXED_BYTES:
            yield words[first:i]
            first, size = i, 0
        size += len(word)
    if first < len(words):
        yield words[first:]


def _encoder(shared):
    def encode(texts: pa.Array) -> pa.Array:
        matcher = PieceMatcher(shared.value)
        data, bounds = text_bytes(texts)
        known = numbered()
        pieces, ends = [np.zeros(0, np.int32)], np.zeros(1, np.int64)
        found, sizes = [np.zeros(0, np.int32)], []
        for first, last in chunks(bounds):
            if len(known) > KEPT_WORDS:
                known, pieces, ends = numbered(), [np.zeros(0, np.int32)], np.zeros(1, np.int64)
            before, words, n_words = len(known), [], []
            for start, end in zip(bounds[first:last].tolist(), bounds[first + 1 : last + 1].tolist(), strict=True):
                text = data[start:end].tobytes().replace(_MARK.encode(), b" ")
                own = _WORDS.findall(b" " + text) if text else []
                words += map(known.__getitem__, own)
                n_words.append(len(own))
            for slab in _slabs(list(known)[before:]):
                ids, count = matcher.encode(slab)
                pieces.append(ids)
                ends = np.concatenate([ends, ends[-1] + np.cumsum(count)])
            pieces = [np.concatenate(pieces)]
            word = np.array(words, np.int64)
            count = ends[word + 1] - ends[word]
            total = np.concatenate([[0], np.cumsum(count)])
            found.append(pieces[0][np.arange(total[-1]) + np.repeat(ends[word] - total[:-1], count)])
            cut = np.concatenate([[0], np.cumsum(n_words)])
            sizes.append(np.diff(total[cut]))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))

    return F.arrow_udf(encode, "array<int>")


def _decoder(shared):
    def decode(pieces: pa.Array) -> pa.Array:
        surfaces, texts = shared.value.surfaces, []
        ends = pieces.offsets.to_numpy()
        ids = pieces.values.to_numpy()
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            text = b"".join(map(surfaces.__getitem__, ids[start:end].tolist()))
            texts.append(text.removeprefix(b" ").decode("utf-8", "replace"))
        return pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")


class PieceCoder:
    """Encodes and decodes columns with one model, read where the job is declared."""

    def __init__(self, frame: DataFrame, model: str | None = None):
        pieces = read_pieces(model or tokenizer_file("piece_bpe_32k.model"))
        self._shared = frame.sparkSession.sparkContext.broadcast(pieces)

    def encode(self, frame: DataFrame, *, text: str = "text", output: str = "pieces") -> DataFrame:
        """Add the ids of each text's pieces; null and empty texts have none."""
        return frame.withColumn(output, _encoder(self._shared)(F.col(text).cast("string")))

    def decode(self, frame: DataFrame, *, pieces: str = "pieces", output: str = "decoded") -> DataFrame:
        """Add the text that ids spell; null ids give an empty text, bytes that are no text U+FFFD."""
        ids = F.coalesce(F.col(pieces), F.array().cast("array<int>"))
        return frame.withColumn(output, _decoder(self._shared)(ids))
