"""The trie of conversation prefixes, and what sharing each prefix saves.

A node is a distinct sequence of first turns.  Spark counts the nodes by digest
and deals them into shards that hold whole subtrees.  In a shard a minimal
perfect hash gives every node a slot in flat arrays; its digest is kept there,
so a lookup of a stranger is noticed.  Sums then go from slots to their parents'
slots, deepest nodes first.  Prefixes with more turns beneath them than a shard
holds are few; they form the top of the tree, which is summed last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.joins import join_small
from touchline.llm.mixing import word_count

SHARD_TURNS = 100_000      # turns beneath the subtrees that share a shard, about
TOP = -1                   # shard of the prefixes that are too common for one
MAX_LEVELS = 64
NO_ENDS = hashlib.sha256(b"").hexdigest()
KEY, PARENT = ["a", "b"], ["up_a", "up_b"]
SUMS = ["n_children", "n_leaves", "saved_tokens"]
SUMMED = ["depth", *KEY, *PARENT, "conv_id", "parent_conv_id", "n_convs", *SUMS]


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: slots 0 to n - 1.

    Digests that have a cell of a bitmap to themselves get the number of bits
    set before it; the others go on to the next, smaller bitmap."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels, self.a, self.b = [], np.empty_like(a), np.empty_like(b)
        left, given = np.arange(len(a)), 0
        while len(left):
            if len(self.levels) == MAX_LEVELS:
                raise ValueError("two prefixes have one digest")
            cells = self._cells(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            self.levels.append((alone, given + np.cumsum(alone) - 1))
            given += int(alone.sum())
            left = left[~alone[cells]]
        slots = self._find(a, b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def _cells(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        x = a.view(np.uint64) + b.view(np.uint64) * np.uint64(2 * level + 3)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def _find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots = np.full(len(a), -1)
        for level, (alone, rank) in enumerate(self.levels):
            left = np.flatnonzero(slots < 0)
            cells = self._cells(a[left], b[left], level, len(alone))
            slots[left] = np.where(alone[cells], rank[cells], -1)
        return slots

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those not in the table."""
        slots = self._find(a, b)
        hit = np.flatnonzero(slots >= 0)
        strange = (self.a[slots[hit]] != a[hit]) | (self.b[slots[hit]] != b[hit])
        slots[hit[strange]] = -1
        return slots


def sum_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add to nodes their parent's conv_id and the sums over their subtrees; the
    sums given are those of children that are not among ``nodes``."""
    table = SlotTable(nodes["a"].to_numpy(), nodes["b"].to_numpy())
    at = table.slots(nodes["a"].to_numpy(), nodes["b"].to_numpy())
    nodes = nodes.iloc[np.argsort(at)]                      # row n is now slot n
    parent = table.slots(nodes["up_a"].to_numpy(), nodes["up_b"].to_numpy())
    depth = nodes["depth"].to_numpy()
    parent[depth == 0] = -1
    children, leaves, saved = (nodes[c].to_numpy(dtype=np.int64, copy=True) for c in SUMS)
    children += np.bincount(parent[parent >= 0], minlength=len(nodes))
    leaves += children == 0
    saved += (nodes["n_convs"].to_numpy() - 1) * nodes["words"].to_numpy()
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pd.Series(nodes["conv_id"].to_numpy()[parent], index=nodes.index, dtype="Int64").where(parent >= 0)
    return nodes.assign(parent_conv_id=above, n_children=children, n_leaves=leaves, saved_tokens=saved)[SUMMED]


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of one digest; ids stream by."""
    key, sha = None, None
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        if not len(ids):
            continue
        out = []
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(ids)]):
            part = ",".join(map(str, ids[lo:hi].tolist()))
            if key == (a[lo], b[lo]):
                sha.update(f",{part}".encode())
                continue
            if sha:
                out.append((*key, sha.hexdigest()))
            key, sha = (a[lo], b[lo]), hashlib.sha256(part.encode())
        yield _digest_rows(out)
    if sha:
        yield _digest_rows([(*key, sha.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, found = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(found, pa.string())],
                                      ["a", "b", "ends_sha256"])


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, the digests of the prefix it ends and
    of the one before, its words, and how many turns follow from it on."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    one = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), word_count("text").alias("words"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.md5(text.cast("binary")), role).alias("y"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "x", "y")
    placed = one.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", "words", F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "depth", "words", "x", "y", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"),
        (F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth") + 1).alias("left")).select(
        "conv_id", "depth", "words", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct prefix, the empty one included: conv_id (its
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves
    (childless prefixes that start with it), saved_tokens and ends_sha256.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    go by turn, nulls first, those of one number by role and then by a digest of
    the text.  Null roles and texts are empty.  Rows without conv_id take no
    part.  ``conversations`` may name further conv_ids, which have no turns.
    saved_tokens counts, over all prefixes from this one on, the words of the
    last text once for each member but one.  ends_sha256 is the SHA-256 of the
    conv_ids that end here, ascending and joined by commas.  Without
    conversations there are no rows.
    """
    rows = turn_prefixes(turns).checkpoint()
    ids = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    common = (rows.groupBy(*KEY).agg(F.sum("left").alias("n")).where(F.col("n") > shard_turns)
              .select(*KEY, F.lit(True).alias("common"))).checkpoint()
    shards = -(-rows.count() // shard_turns) or 1
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    cut = F.first(F.when(F.col("common").isNull(), F.col("a")), ignorenulls=True).over(path)
    dealt = join_small(rows, common, KEY, "left").withColumn(
        "shard", F.coalesce(F.pmod(F.xxhash64(cut), F.lit(shards)).cast("int") * F.when(F.col("common").isNull(), 1),
                            F.lit(TOP)))
    none = [F.lit(0).cast("long").alias(c) for c in SUMS]
    nodes = (dealt.groupBy("shard", "depth", *KEY, *PARENT)
             .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"))
             .select("*", *none)).checkpoint()
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(TOP).alias("shard"), F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in KEY + PARENT],
        "n_convs", "conv_id", F.lit(0).cast("long").alias("words"), *none)

    schema = ", ".join(f"{c} long" for c in SUMMED)
    below = nodes.where(F.col("shard") != TOP).groupBy("shard").applyInPandas(sum_subtrees, schema).checkpoint()
    tops = below.where("parent_conv_id is null").groupBy(*PARENT).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    tops = tops.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), *SUMS)
    above = nodes.where(F.col("shard") == TOP).unionByName(root).drop(*SUMS).join(tops, KEY, "left").fillna(0, SUMS)
    above = above.groupBy("shard").applyInPandas(sum_subtrees, schema).checkpoint()

    parents = above.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("top_conv_id"))
    linked = join_small(below, parents, PARENT, "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).drop("top_conv_id")
    ends = rows.where("left = 1").select(*KEY, "conv_id")
    if conversations is not None:
        turnless = ids.join(rows.where("depth = 1"), "conv_id", "left_anti")
        ends = ends.union(turnless.select(*[F.lit(0).cast("long").alias(c) for c in KEY], "conv_id"))
    ends = (ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
            .mapInArrow(_end_digests, "a long, b long, ends_sha256 string"))
    return (linked.unionByName(above).join(ends, KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *SUMS,
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
