"""Removing passages that already stand earlier in the collection.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier,
in the same or in another document.  Documents are dealt into shards.  Each
string is filed under the smallest hash of its short windows, so equal strings
share a key and neighbouring strings mostly do too; only stretches whose key
repeats are looked at again.  Repeats inside a shard are found with a suffix
array; what is left of a stretch goes, once per shard, to the task of its key,
where the strings of all shards are merged into one sorted array and each is
looked up in it by binary search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.suffixes import common_prefixes, sort_suffixes

LENGTH = 100                      # bytes of a repeated string
GRAM = 24                         # bytes of a hashed window
SPREAD = LENGTH - GRAM + 1        # windows of a string
SHARD_BYTES = 4_000_000
BLOCK = 1_000_000                 # positions hashed at a time
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian integer."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(15, dtype=np.uint8)])
    out = np.empty(n + 7 - (n + 7) % 8 + 8, dtype=np.uint64)
    for r in range(8):
        part = padded[r:r + (len(padded) - r) // 8 * 8].view(">u8")
        room = out[r::8]
        room[:len(part)] = part[:len(room)]
    return out[:n]


def mixed(a: np.ndarray, b: np.ndarray, k: int = 0) -> np.ndarray:
    """A hash of two hashes."""
    h = (a ^ (a >> np.uint64(31))) * _MIX[k] + b
    return (h ^ (h >> np.uint64(29))) * _MIX[(k + 1) % 3]


def shifted(a: np.ndarray, by: int) -> np.ndarray:
    """a[i + by], repeating the last value beyond the end."""
    return np.concatenate([a[by:], np.repeat(a[-1:], min(by, len(a)))])


def string_keys(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a whole string, the smallest hash of its windows, and
    whether the last window has it."""
    w = words_at(text)
    last = h = mixed(mixed(w, shifted(w, 8)), shifted(w, 16), 1)
    span = 1
    while 2 * span <= SPREAD:
        h, span = np.minimum(h, shifted(h, span)), 2 * span
    n = max(len(text) - LENGTH + 1, 0)
    h = np.minimum(h, shifted(h, SPREAD - span))[:n]
    return h, last[SPREAD - 1:][:n] == h


def fingerprints(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the string from each position on."""
    w = words_at(text)
    w16 = mixed(w, shifted(w, 8))
    w32 = mixed(w16, shifted(w16, 16), 1)
    w64 = mixed(w32, shifted(w32, 32), 2)
    return mixed(mixed(w64, shifted(w32, 64)), shifted(w, LENGTH - 8), 1)


class Shard:
    """The documents of a shard end to end, in order of doc_id."""

    def __init__(self, pdf: pd.DataFrame):
        pdf = pdf.sort_values(["doc_id", "body"], ignore_index=True, na_position="first")
        self.ids = pdf["doc_id"]
        self.bytes = b"".join(pdf["body"])
        self.text = np.frombuffer(self.bytes, dtype=np.uint8)
        self.ends = np.cumsum(pdf["body"].map(len).to_numpy(dtype=np.int64))
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first start, past the last start, key, looping) of runs of strings
        that share a key; no string crosses the end of a document.  A run may
        hold one string twice only if it loops: its key's window comes again
        while the run goes on."""
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
        stops = np.maximum(self.ends - LENGTH + 1, self.starts)
        for at in range(0, len(self.text), BLOCK):
            keys, again = string_keys(self.text[at:at + BLOCK + LENGTH - 1])
            edge = np.concatenate([self.starts, stops]) - at
            turn = np.zeros(len(keys) + 1, dtype=bool)
            turn[[0, -1]] = True
            turn[1:-1] = keys[1:] != keys[:-1]
            turn[edge[(edge >= 0) & (edge <= len(keys))]] = True
            cut = np.flatnonzero(turn)
            first, past = cut[:-1] + at, cut[1:] + at
            doc = np.searchsorted(self.ends, first, side="right")
            real = first < stops[np.minimum(doc, len(stops) - 1)]
            again = np.concatenate([[0], np.cumsum(again & ~turn[:-1])])
            out.append((first[real], past[real], keys[cut[:-1]][real], (again[cut[1:]] > again[cut[:-1]])[real]))
        return tuple(np.concatenate(c) for c in zip(*out))


def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first``, one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - length), length)


def repeated_in_shard(shard: Shard, first: np.ndarray, past: np.ndarray) -> np.ndarray:
    """Starts within the given stretches whose string also starts earlier in
    the shard, by suffix array."""
    if not len(first):
        return np.zeros(0, dtype=np.int64)
    # Stretches that overlap in the text are copied once.
    fresh = np.concatenate([[True], first[1:] > past[:-1] + LENGTH - 2])
    begin = first[fresh]
    end = np.concatenate([past[np.flatnonzero(fresh)[1:] - 1], past[-1:]]) + LENGTH - 1
    place = ranges(begin, end - begin)
    text = shard.text[place]
    order = sort_suffixes(words_at(text), 8, len(text))
    shared = common_prefixes(text, order, LENGTH)[order]
    wanted = np.zeros(len(shard.text) + 1, dtype=bool)
    wanted[ranges(first, past - first)] = True
    group = np.cumsum(shared < LENGTH)
    real = wanted[place[order]]
    order, group = order[real], group[real]
    earliest = np.full(group[-1] + 1 if len(group) else 0, len(text))
    np.minimum.at(earliest, group, order)
    return np.sort(place[order[order > earliest[group]]])


def as_runs(starts: np.ndarray) -> np.ndarray:
    """Sorted numbers as (first, last) pairs of consecutive runs."""
    if not len(starts):
        return np.zeros((0, 2), dtype=np.int64)
    gap = np.flatnonzero(np.diff(starts) > 1)
    return np.stack([starts[np.concatenate([[0], gap + 1])],
                     starts[np.concatenate([gap, [len(starts) - 1]])]], axis=1)


_PACK = "bucket long, shard long, runs binary, docs binary, at binary, sizes binary, body binary"


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, removed (array of start, end in bytes,
    end exclusive) and kept (the remaining bytes).

    ``docs`` has doc_id and text; texts are judged as UTF-8 bytes, null as
    empty, and strings never cross documents.  Of rows with one doc_id the one
    whose text sorts first counts as earlier.  Documents shorter than LENGTH
    bytes are kept whole.  Strings are compared by two independent 64-bit
    hashes across shards and byte by byte within one.
    """
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = -(-total // SHARD_BYTES) or 1
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_shards // 8))
    dealt = docs.select("doc_id", body.alias("body"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).alias("shard")).repartition(parts, "shard")

    def keys_of(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(Shard(pdf).stretches()[2]).view(np.int64)
        return pd.DataFrame({"key": keys, "shard": pdf["shard"].iloc[0]})

    def compare(pdf: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        if not len(pdf):
            return pd.DataFrame(columns=["bucket", "shard", "runs", "docs", "at", "sizes", "body"])
        shard, number = Shard(pdf), int(pdf["shard"].iloc[0])
        first, past, key, looping = shard.stretches()
        values, which, times = np.unique(key, return_inverse=True, return_counts=True)
        inside = (times[which] > 1) | looping
        found = repeated_in_shard(shard, first[inside], past[inside])
        out = [(number, number, as_runs(found).tobytes(), b"", b"", b"", b"")]
        elsewhere = np.isin(values, keys["key"].to_numpy(dtype=np.int64).view(np.uint64))[which]
        first, past, key = first[elsewhere], past[elsewhere], key[elsewhere]
        # Only what stands here first is sent: from the first to the last new start.
        old = np.zeros(len(shard.text) + 1, dtype=np.int64)
        old[found + 1] = 1
        old = np.cumsum(old)
        new = past - first - (old[past] - old[first]) > 0
        first, past, key = first[new], past[new], key[new]
        bucket = (mixed(key, key) % np.uint64(n_shards)).astype(np.int64)
        turn = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[turn])) + 1
        doc_ids = shard.ids.fillna(np.iinfo(np.int64).min).to_numpy(dtype=np.int64)
        for part in np.split(turn, cuts) if len(turn) else []:
            a, n = first[part], past[part] - first[part]
            doc = doc_ids[np.searchsorted(shard.ends, a, side="right")]
            out.append((int(bucket[part[0]]), number, b"", doc.tobytes(), a.tobytes(), n.tobytes(),
                        shard.text[ranges(a, n + LENGTH - 1)].tobytes()))
        return pd.DataFrame(out, columns=["bucket", "shard", "runs", "docs", "at", "sizes", "body"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        done = pdf.loc[pdf["runs"].map(len) > 0, ["shard", "runs"]]
        sent = pdf[pdf["at"].map(len) > 0]
        if not len(sent):
            return done
        doc, at, size = (np.frombuffer(b"".join(sent[c]), dtype=np.int64) for c in ("docs", "at", "sizes"))
        owner = np.repeat(sent["shard"].to_numpy(), sent["at"].map(len) // 8)
        text = np.frombuffer(b"".join(sent["body"]), dtype=np.uint8)
        begin = np.cumsum(size + LENGTH - 1) - (size + LENGTH - 1)
        turn = np.lexsort([at, doc])
        doc, at, size, owner, begin = (x[turn] for x in (doc, at, size, owner, begin))
        strings = fingerprints(text)[ranges(begin, size)]
        merged, earliest = np.unique(strings, return_index=True)
        later = earliest[np.searchsorted(merged, strings)] < np.arange(len(strings))
        start, shard = ranges(at, size)[later], np.repeat(owner, size)[later]
        turn = np.lexsort([start, shard])
        start, shard = start[turn], shard[turn]
        cuts = np.flatnonzero(np.diff(shard)) + 1
        rows = [(int(s[0]), as_runs(x).tobytes())
                for s, x in zip(np.split(shard, cuts), np.split(start, cuts)) if len(s)]
        return pd.concat([done, pd.DataFrame(rows, columns=["shard", "runs"])])

    def cut(pdf: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        if not len(pdf):
            return pd.DataFrame(columns=["doc_id", "n_bytes", "removed", "kept"])
        shard = Shard(pdf)
        pairs = np.frombuffer(b"".join(runs["runs"]), dtype=np.int64).reshape(-1, 2)
        edge = np.zeros(len(shard.text) + LENGTH + 1, dtype=np.int32)
        np.add.at(edge, pairs[:, 0], 1)
        np.add.at(edge, pairs[:, 1] + LENGTH, -1)
        gone = np.cumsum(edge[:len(shard.text)]) > 0
        removed, kept = [], []
        for a, b in zip(shard.starts, shard.ends):
            spans = as_runs(np.flatnonzero(gone[a:b]))
            removed.append([{"start": int(s), "end": int(e) + 1} for s, e in spans])
            kept.append(shard.text[a:b][~gone[a:b]].tobytes())
        return pd.DataFrame({"doc_id": shard.ids, "n_bytes": shard.ends - shard.starts,
                             "removed": removed, "kept": kept})

    everywhere = Window.partitionBy("key")
    shared = (dealt.groupBy("shard").applyInPandas(keys_of, "key long, shard long")
              .withColumn("_n", F.count(F.lit(1)).over(everywhere)).where("_n > 1").drop("_n"))
    packs = dealt.groupBy("shard").cogroup(shared.groupBy("shard")).applyInPandas(compare, _PACK)
    runs = packs.groupBy("bucket").applyInPandas(merge, "shard long, runs binary")
    return dealt.groupBy("shard").cogroup(runs.groupBy("shard")).applyInPandas(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
