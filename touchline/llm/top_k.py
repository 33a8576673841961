"""Exact top-k search by inner product with cover trees on both sides.

Rows are dealt into shards, queries into blocks of bounded size.  A task builds
a cover tree over its shard and one over the query block and descends both
together: a pair of nodes is dropped once no row below the one can beat the
worst kth score of the queries below the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64              # rows below which a node is compared directly
SHRINK = 0.7           # a child's radius in relation to its parent's
SHARD_ROWS = 8_000
QUERY_BLOCK = 8_192    # queries sent to the executors at a time


class Node:
    """Rows within ``radius`` of a centre, in children that each cover a part."""

    __slots__ = ("rows", "centre", "norm", "radius", "children")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
        self.rows, self.centre, self.norm = rows, centre, float(np.sqrt((centre ** 2).sum()))
        self.radius, self.children = float(away.max(initial=0.0)), []
        if len(rows) <= LEAF or self.radius == 0:
            return
        # Centres lie more than the children's reach apart and cover all rows.
        reach, left = self.radius * SHRINK, rows
        while len(left):
            lead = points[left[0]]
            near = ((points[left] - lead) ** 2).sum(axis=1) <= reach * reach
            self.children.append((left[near], lead))
            left = left[~near]
        if len(self.children) > max(len(rows) // 8, 2):
            self.children = [(rows[k:k + LEAF], points[rows[k:k + LEAF]].mean(axis=0))
                             for k in range(0, len(rows), LEAF)]
        self.children = [Node(points, r, c) for r, c in self.children]


class Search:
    """The k best rows of each query so far, ties to the smaller id."""

    def __init__(self, queries, query_ids, rows, row_ids, k):
        self.q, self.qid, self.x, self.xid, self.k = queries, query_ids, rows, row_ids, k
        self.score = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def run(self) -> None:
        if len(self.q) and len(self.x):
            roots = [Node(p, np.arange(len(p)), p.mean(axis=0)) for p in (self.q, self.x)]
            self.descend(*roots)

    def bound(self, a: Node, b: Node) -> float:
        """No inner product between the nodes' rows is larger."""
        most = a.centre @ b.centre + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
        return most + 1e-9 * (abs(most) + (a.norm + a.radius) * (b.norm + b.radius))

    def descend(self, a: Node, b: Node) -> None:
        if self.bound(a, b) < self.score[a.rows, -1].min():
            return
        if not a.children and not b.children:
            self.compare(a.rows, b.rows)
        elif a.children and (not b.children or a.radius > b.radius):
            for child in a.children:
                self.descend(child, b)
        else:
            for child in sorted(b.children, key=lambda c: -self.bound(a, c)):
                self.descend(a, child)

    def compare(self, qs: np.ndarray, xs: np.ndarray) -> None:
        # Whole numbers below 2 ** 53 stay exact in double precision.
        new = np.rint(self.q[qs] @ self.x[xs].T).astype(np.int64)
        new[self.qid[qs][:, None] == self.xid[xs][None, :]] = np.iinfo(np.int64).min
        score = np.concatenate([self.score[qs], new], axis=1)
        found = np.concatenate([self.found[qs], np.broadcast_to(self.xid[xs], new.shape)], axis=1)
        best = np.lexsort([found, -score.astype(float)], axis=1)[:, :self.k]
        self.score[qs] = np.take_along_axis(score, best, axis=1)
        self.found[qs] = np.take_along_axis(found, best, axis=1)


def usable(vector: str) -> Column:
    """Whether a vector is there and holds finite components only."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Per query its k highest inner products with other rows: query_id, rank
    (from 1), vec_id, score.  Ties go to the smaller vec_id.

    Both inputs have vec_id and vector (array of whole numbers, all of one
    length).  Rows without vec_id or vector take no part; a query is never
    compared with rows of its own vec_id.  Fewer rows than k give fewer results.
    """
    spark = rows.sparkSession
    rows = rows.where("vec_id is not null and vector is not null").select("vec_id", "vector").checkpoint()
    queries = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    n_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    queries = queries.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).checkpoint()
    dealt = rows.repartition(-(-rows.count() // SHARD_ROWS) or 1)

    def search(block: int) -> DataFrame:
        own = queries.where(F.col("_block") == block).toPandas()
        sent = spark.sparkContext.broadcast((own["vec_id"].to_numpy(dtype=np.int64), _matrix(own["vector"])))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, points = sent.value
            for pdf in batches:
                found = Search(points, ids, _matrix(pdf["vector"]), pdf["vec_id"].to_numpy(dtype=np.int64), k)
                found.run()
                out = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": found.found.ravel(),
                                    "score": found.score.ravel()})
                yield out[out["score"] > np.iinfo(np.int64).min]

        return dealt.mapInPandas(run, "query_id long, vec_id long, score long")

    every = reduce(DataFrame.unionAll, [search(b) for b in range(n_blocks)])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float) if len(vectors) else np.zeros((0, 1))
