"""Token counts of texts by dynamic programming over a trie of their distinct words.

Texts are cut into pre-tokens by the tokenizer's pattern.  The distinct ones
form a trie, and the state of the forward pass (the last token and how many
there are) is computed once for each shared prefix; a pre-token's count is the
one at its end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.merges import Merges, numbered, read_ranks, tokenizer_file
from tagstream.llm.words import chunks, make_screen, mix, screened, text_bytes

#: How byte-level tokenizers cut texts before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens whose counts a worker keeps between texts before it starts afresh.
KEPT_WORDS = 300_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class TrieCounter:
    """Counts the tokens of many pre-tokens at once."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.by_length: list[tuple[int, np.uint64, np.ndarray, np.ndarray, np.ndarray]] = []
        lengths = np.array([len(p) for p in merges.pieces])
        for length in sorted(set(lengths.tolist()), reverse=True):
            numbers = np.flatnonzero(lengths == length)
            data = np.frombuffer(b"".join(merges.pieces[i] for i in numbers), np.uint8).reshape(-1, length)
            hashes = np.zeros(len(numbers), np.uint64)
            for k in range(length):
                hashes = hashes * _BASE + _BYTES[data[:, k]]
            order = np.argsort(hashes)
            factor = np.uint64(pow(int(_BASE), length, 1 << 64))
            self.by_length.append((length, factor, hashes[order], numbers[order], make_screen(hashes)))

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; ``words`` are distinct, sorted and not empty."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(sizes) - sizes
        at = begin + np.arange(len(words))  # states of a word start with that of its empty prefix
        states = len(data) + len(words)
        hashes, tokens, last = np.zeros(states, np.uint64), np.zeros(states, np.int32), np.full(states, -1, np.int32)
        rows, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        for depth in range(1, int(sizes.max(initial=0)) + 1):
            alive = sizes[rows] >= depth
            rows, node = rows[alive], node[alive]
            byte = data[begin[rows] + depth - 1]
            new = np.ones(len(rows), bool)
            new[1:] = (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])
            node = np.cumsum(new) - 1
            first = at[rows[new]] + depth
            own = hashes[first - 1] * _BASE + _BYTES[byte[new]]
            found, total = np.full(len(first), -1, np.int32), np.zeros(len(first), np.int32)
            open_ = np.arange(len(first))
            for length, factor, keys, numbers, screen in self.by_length:
                if length > depth or not len(open_):
                    continue
                part = own[open_] - hashes[first[open_] - length] * factor
                maybe = np.flatnonzero(screened(screen, part))
                place = np.minimum(np.searchsorted(keys, part[maybe]), len(keys) - 1)
                same = keys[place] == part[maybe]
                node_at, piece = open_[maybe[same]], numbers[place[same]]
                before = last[first[node_at] - length]
                if length < depth:
                    fits = self.merges.admits(before, piece)
                    node_at, piece = node_at[fits], piece[fits]
                found[node_at], total[node_at] = piece, tokens[first[node_at] - length] + 1
                open_ = open_[found[open_] < 0]
            here = at[rows] + depth
            hashes[here], last[here], tokens[here] = own[node], found[node], total[node]
        return tokens[at + sizes]


def count_tokens(documents: DataFrame, *, ranks: str | None = None, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens that a byte-level tokenizer makes of each text; 0 for null and empty.

    ``ranks`` is the path of its rank file, read where the job is declared.
    """
    merges = read_ranks(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
    shared = documents.sparkSession.sparkContext.broadcast(merges)

    def count(texts: pa.Array) -> pa.Array:
        counter, cut = TrieCounter(shared.value), regex.compile(PATTERN).findall
        data, bounds = text_bytes(texts)
        known = numbered()
        counts, totals = np.zeros(0, np.int64), []
        for first, last in chunks(bounds):
            if len(known) > KEPT_WORDS:
                known, counts = numbered(), np.zeros(0, np.int64)
            before, words, sizes = len(known), [], []
            for start, end in zip(bounds[first:last].tolist(), bounds[first + 1 : last + 1].tolist(), strict=True):
                own = cut(data[start:end].tobytes().decode())
                words += map(known.__getitem__, own)
                sizes.append(len(own))
            new = [w.encode() for w in list(known)[before:]]
            order = sorted(range(len(new)), key=new.__getitem__)
            fresh = np.zeros(len(new), np.int64)
            fresh[order] = counter.count([new[i] for i in order])
            counts = np.concatenate([counts, fresh])
            sums = np.concatenate([[0], np.cumsum(counts[np.array(words, np.int64)])])
            ends = np.cumsum(sizes)
            totals.append(sums[ends] - sums[ends - sizes])
        return pa.array(np.concatenate(totals) if totals else np.zeros(0, np.int64), pa.int64())

    return documents.withColumn(output, F.arrow_udf(count, "bigint")(F.col(text).cast("string")))
