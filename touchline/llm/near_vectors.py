"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in halves with a codebook each; the pairs of codes form a grid
of cells.  Every vector lives in its nearest cell and visits further ones in
the order of their distance, as many as the target recall takes, and is
compared with the vectors living there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.top_k import usable
from touchline.operators.graph import connected_components

SAMPLE_ROWS = 4_000     # vectors that codebooks and the number of visits are fitted on
CELL_ROWS = 64          # vectors per cell aimed at, if they were spread evenly
PART_ROWS = 1_000       # vectors of a crowded cell compared in one task


def nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances from points to codes."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ codes.T + (codes ** 2).sum(1), 0)


def codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``size`` clusters, from a fixed start."""
    distinct = np.unique(points, axis=0)
    codes = distinct[np.random.default_rng(0).permutation(len(distinct))[:size]]
    for _ in range(rounds):
        own = nearest(points, codes).argmin(axis=1)
        n = np.bincount(own, minlength=len(codes))
        total = np.zeros_like(codes)
        np.add.at(total, own, points)
        codes = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], codes)
    return codes


def visits(left: np.ndarray, right: np.ndarray) -> Iterator[int]:
    """Cells by rising sum of the distances to their two codes: the
    multi-sequence walk over both sorted lists."""
    a, b = left.argsort(kind="stable"), right.argsort(kind="stable")
    heap, seen = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]) * len(b) + int(b[j])
        for step in ((i + 1, j), (i, j + 1)):
            if step[0] < len(a) and step[1] < len(b) and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (left[a[step[0]]] + right[b[step[1]]], *step))


class MultiIndex:
    """Codebooks of both halves and the number of cells a vector visits."""

    def __init__(self, sample: np.ndarray, n_rows: int, least: float, recall: float):
        self.half = sample.shape[1] // 2
        size = max(int(np.sqrt(n_rows / CELL_ROWS)), 1)
        self.codes = [codebook(sample[:, :self.half], size), codebook(sample[:, self.half:], size)]
        # A large collection's sample holds few linked pairs, so each vector is
        # paired with a turned copy of itself, at cosines from ``least`` to 1.
        rng = np.random.default_rng(1)
        points = sample[:1_000]
        turn = rng.normal(size=points.shape)
        turn -= (turn * points).sum(1)[:, None] * points
        turn /= np.maximum(np.linalg.norm(turn, axis=1), 1e-12)[:, None]
        cosine = rng.uniform(least, 1, len(points))[:, None]
        turned = cosine * points + np.sqrt(1 - cosine ** 2) * turn
        home = [next(w) for w in self.walks(turned)]
        place = [next(i for i, cell in enumerate(w) if cell == h) for w, h in zip(self.walks(points), home)]
        self.most = int(np.quantile(place, recall, method="higher")) + 1

    def walks(self, points: np.ndarray) -> Iterator[Iterator[int]]:
        left, right = nearest(points[:, :self.half], self.codes[0]), nearest(points[:, self.half:], self.codes[1])
        return map(visits, left, right)

    def cells(self, points: np.ndarray) -> list[list[int]]:
        """The cells each point visits, its home first."""
        return [list(islice(w, self.most)) for w in self.walks(points)]


def near_duplicates(rows: DataFrame, least: float = 0.9, recall: float = 0.98) -> DataFrame:
    """Per row of ``rows`` (vec_id, vector): vec_id, n_links, component_id, kept.

    Two vectors link if their cosine, in double precision, is at least
    ``least``.  component_id is the smallest vec_id reachable by links, the
    row's own included; kept marks the rows that have it themselves.  Vectors
    that are null, zero or hold null or non-finite components link with
    nothing.  All vectors are of one length.  Equal vectors are compared once.
    """
    spark = rows.sparkSession
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    unit = (rows.where(usable("vector") & F.col("vec_id").isNotNull())
            .select("vec_id", F.col("vector").cast("array<double>").alias("v")).withColumn("size", size)
            .where("size > 0 and size < double('infinity')")
            .select("vec_id", F.transform("v", lambda x: x / F.col("size")).alias("v"), F.xxhash64("v").alias("h")))
    unit = unit.checkpoint()
    classes = unit.groupBy("h", "v").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("n")).checkpoint()
    n_rows = classes.count()
    own = rows.select("vec_id")
    if not n_rows:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    sample = classes.select("v", F.xxhash64("rep").alias("_o")).orderBy("_o").limit(SAMPLE_ROWS).toPandas()
    index = spark.sparkContext.broadcast(MultiIndex(np.stack(sample["v"].to_numpy()), n_rows, least, recall))

    def place(batches):
        for pdf in batches:
            walks = index.value.cells(np.stack(pdf["v"].to_numpy())) if len(pdf) else []
            yield pdf.assign(cells=walks)

    placed = (classes.select("rep", "n", "v").mapInPandas(place, "rep long, n long, v array<double>, cells array<long>")
              .withColumn("home", F.col("cells")[0])).checkpoint()
    parts = placed.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    living = (placed.join(parts, "home").withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
              .select("rep", "n", "v", "cells", F.col("home").alias("cell"), "part"))
    visiting = (placed.select(F.col("rep").alias("guest"), F.col("n").alias("copies"), F.col("v").alias("at"),
                              F.col("home").alias("from"), F.explode("cells").alias("cell"))
                .join(parts.select(F.col("home").alias("cell"), "parts"), "cell")
                .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                .select("guest", "copies", "at", "from", "cell", "part"))

    def compare(here: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        """Links of guests with residents, counted on both ends; a resident that
        visits the guest's home counts the link there.  For components each
        linked set is written as a star."""
        if not len(here) or not len(guests):
            return pd.DataFrame({"rep": [], "links": [], "low": []})
        y, y_id, y_n = np.stack(here["v"].to_numpy()), here["rep"].to_numpy(), here["n"].to_numpy()
        goes = [set(c) for c in here["cells"]]
        low, links = y_id.copy(), np.zeros(len(here), dtype=np.int64)
        blocks = []
        for k in range(0, len(guests), PART_ROWS):
            g = guests.iloc[k:k + PART_ROWS]
            x_id = g["guest"].to_numpy()
            near = (np.stack(g["at"].to_numpy()) @ y.T >= least) & (x_id[:, None] != y_id[None, :])
            i, j = np.nonzero(near)
            homes = g["from"].to_numpy()
            once = np.fromiter((homes[a] not in goes[b] for a, b in zip(i, j)), dtype=bool, count=len(i))
            found = np.bincount(i, y_n[j], len(g)).astype(np.int64)
            links += np.bincount(j[once], g["copies"].to_numpy()[i[once]], len(here)).astype(np.int64)
            blocks.append((x_id, found, i, j))
        while True:     # spread the smallest id over what is linked here
            before = low.copy()
            lows = []
            for x_id, _, i, j in blocks:
                x_low = x_id.copy()
                np.minimum.at(x_low, i, low[j])
                np.minimum.at(low, j, x_low[i])
                lows.append(x_low)
            if (low == before).all():
                break
        out = [pd.DataFrame({"rep": y_id, "links": links, "low": low})]
        out += [pd.DataFrame({"rep": x_id, "links": found, "low": x_low})
                for (x_id, found, _, _), x_low in zip(blocks, lows)]
        out = pd.concat(out)
        return out[(out["links"] > 0) | (out["low"] != out["rep"])]

    found = (living.groupBy("cell", "part").cogroup(visiting.groupBy("cell", "part"))
             .applyInPandas(compare, "rep long, links long, low long")
             .groupBy("rep", "low").agg(F.sum("links").alias("links"))).checkpoint()
    parts = connected_components(found.select(F.col("rep").alias("src"), F.col("low").alias("dst")))
    totals = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (classes.join(totals, "rep", "left").join(parts.withColumnRenamed("node", "rep"), "rep", "left")
             .select("h", "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    linked = unit.join(known, ["h", "v"]).select(F.col("vec_id").alias("_id"), "n_links", "component_id").distinct()
    return (own.join(linked, F.col("vec_id") == F.col("_id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
