"""Byte-pair encoding of texts and back, with a segment tree per pretoken.

A pretoken's adjacent pairs are the leaves of a segment tree that holds each
pair's merge rank.  The root names the leftmost pair of lowest rank; applying
that merge changes at most three leaves, each updated in logarithmic time, so
a pretoken of n bytes takes O(n log n) however long it is.  The trees of short
pretokens take their merges side by side, as columns of one array.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import short_batches

# The byte-level split pattern: contractions, letters, numbers, other marks, white space.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PRETOKENS = 150_000
SIDE_BY_SIDE = (8, 16, 32)     # leaves of the trees that merge together
TOGETHER = 1_000_000           # characters split at a time
NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The printable stand-in letter of each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the rest follow from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder built from a byte-level tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            if token not in self.added:
                self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [0] * 256
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        self.rank, self.merged = {}, []
        for r, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.rank.setdefault((vocab[a], vocab[b]), r)
            self.merged.append(vocab[a + b])
        # The same as arrays; ``size`` is the token beside the first and last.
        self.end = size
        pairs = np.array([a * (size + 1) + b for a, b in self.rank], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.pair_ranks = np.fromiter(self.rank.values(), dtype=np.int64)[order]
        self.split = regex.compile(PRETOKEN).findall
        self.specials = (regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split
                         if self.added else lambda text: [text])
        self.packed: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pretoken."""
        ids = [self.byte_ids[b] for b in piece]
        n, rank, merged = len(ids), self.rank, self.merged
        if n < 2:
            return ids
        leaves = 1 << (n - 2).bit_length() if n > 2 else 1
        none = len(merged) * n
        tree = [none] * (2 * leaves)
        for i in range(n - 1):
            r = rank.get((ids[i], ids[i + 1]))
            if r is not None:
                tree[leaves + i] = r * n + i    # ordered by rank, then position
        for i in range(leaves - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(at: int, value: int) -> None:
            at += leaves
            tree[at] = value
            while at > 1:
                a, b = tree[at], tree[at ^ 1]
                at >>= 1
                low = a if a < b else b
                if tree[at] == low:
                    break
                tree[at] = low

        while tree[1] < none:
            r, i = divmod(tree[1], n)
            gone = after[i]
            k = after[gone]
            ids[i], ids[gone], after[i] = merged[r], -1, k
            if gone < n - 1:
                put(gone, none)
            if k < n:
                before[k] = i
                r = rank.get((ids[i], ids[k]))
                put(i, none if r is None else r * n + i)
            else:
                put(i, none)
            h = before[i]
            if h >= 0:
                r = rank.get((ids[h], ids[i]))
                put(h, none if r is None else r * n + h)
        return [i for i in ids if i >= 0]

    def leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaves of adjacent tokens: ordered by rank, then position."""
        pair = left * (self.end + 1) + right
        i = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[i] == pair, self.pair_ranks[i] * SIDE_BY_SIDE[-1] + at, NO_MERGE)

    def merge_together(self, pieces: list[bytes], leaves: int) -> Iterator[bytes]:
        """Packed token ids of pretokens of fewer than ``leaves`` bytes each.

        Column j holds the tree of pretoken j.  Its tokens stand at positions
        1 to n; leaf i is the pair of the token at i and the one after it."""
        n = np.fromiter(map(len, pieces), dtype=np.int64)
        place = np.arange(leaves + 1)[:, None]
        ids = np.full((len(pieces), leaves + 1), self.end)
        ids[((place >= 1) & (place <= n)).T] = np.array(self.byte_ids)[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ids = np.ascontiguousarray(ids.T)
        after, before = (np.repeat(place + step, len(pieces), axis=1) for step in (1, -1))
        tree = np.full((2 * leaves, len(pieces)), NO_MERGE)
        tree[leaves:] = self.leaf(ids[:-1], ids[1:], place[:-1])
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
        merged = np.array(self.merged, dtype=np.int64)
        j = np.flatnonzero(tree[1] < NO_MERGE)
        while len(j):
            rank, at = np.divmod(tree[1, j], SIDE_BY_SIDE[-1])
            gone, prior, new = after[at, j], before[at, j], merged[rank]
            following = after[gone, j]
            after[at, j], before[following, j] = following, at
            ids[at, j], ids[gone, j] = new, self.end
            nodes = np.stack([gone, at, prior]) + leaves
            tree[nodes, j] = np.stack([np.full(len(j), NO_MERGE), self.leaf(new, ids[following, j], at),
                                       self.leaf(ids[prior, j], new, prior)])
            for _ in range(leaves.bit_length() - 1):
                nodes >>= 1
                tree[nodes, j] = np.minimum(tree[2 * nodes, j], tree[2 * nodes + 1, j])
            j = j[tree[1, j] < NO_MERGE]
        left = ids.T != self.end
        packed, ends = ids.T[left].astype("<u4").tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return (packed[a:b] for a, b in zip([0, *ends], ends))

    def learn(self, pieces: set[str]) -> None:
        """Encode pretokens that are not known yet."""
        raw = {p: p.encode() for p in pieces}
        least = 0
        for leaves in SIDE_BY_SIDE:
            some = [p for p, b in raw.items() if least <= len(b) < leaves]
            if some:
                self.packed.update(zip(some, self.merge_together([raw[p] for p in some], leaves)))
            least = leaves
        for p, b in raw.items():
            if len(b) >= least:
                self.packed[p] = np.array(self.merge(b), dtype="<u4").tobytes()

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.  Added
        tokens written out in a text become their own id."""
        waiting, size = [], 0
        for text in texts:
            waiting.append([[p] if p in self.added else self.split(p) for p in self.specials(text)])
            size += len(text)
            if size >= TOGETHER:
                yield from self._pack(waiting)
                waiting, size = [], 0
        yield from self._pack(waiting)

    def _pack(self, texts: list[list[list[str]]]) -> list[bytes]:
        packed = self.packed
        if len(packed) > CACHED_PRETOKENS:
            packed.clear()
        packed.update((t, np.array([i], dtype="<u4").tobytes()) for t, i in self.added.items())
        self.learn({p for parts in texts for pieces in parts for p in pieces if p not in packed})
        return [b"".join([packed[p] for pieces in parts for p in pieces]) for parts in texts]

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
                        ).decode("utf-8", "replace")


class BytePairColumns:
    """Column functions for one tokenizer file (JSON), by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR names.  The definition, of
    fixed size, is sent to each executor once."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        short_batches(spark)
        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as f:
            definition = spark.sparkContext.broadcast(f.read())

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = BytePairCodec(definition.value)
            for texts in batches:
                yield pd.Series(list(codec.encode_all(t or "" for t in texts)), dtype=object)

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = BytePairCodec(definition.value)
            for ids in batches:
                yield pd.Series([codec.decode(i or b"") for i in ids], dtype=object)

        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column | str) -> Column:
        """Packed token ids (little-endian unsigned 32-bit) of a text column;
        null and empty texts have no ids."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of a column of packed ids; null gives the empty text."""
        return self._decode(ids)
