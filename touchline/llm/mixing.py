"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of the mix in words.  All its documents then have
the same expected number of copies; the whole part is certain, the fraction
is decided by pairing documents and moving words from one to the other, at
random but without changing the sum, until one of the two is all in or all
out.  Buckets of documents are rounded side by side; the at most one undecided
document of each bucket goes up a reduction tree.  So a source's words miss
its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ranking import global_rank

BUCKET_ROWS = 1_000    # documents rounded in one group
FAN_IN = 64            # undecided documents that meet at a node of the tree


def word_count(text: Column | str) -> Column:
    """Words of a text: runs without ASCII white space.  Null has none."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], mix_size: float,
                   max_repeats: float) -> DataFrame:
    """One row per source: source, source_size, n_docs, target.

    Sources in code-point order, null last, take the weights in turn and share
    ``mix_size`` times all words.  A target stops at ``max_repeats`` times its
    source's words; the excess is shared again by weight among the others until
    none is above.  Each sharing is one aggregate over the sources."""
    s = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                    F.count(F.lit(1)).alias("n_docs"))
    s = global_rank(s.select("*", F.col("source").isNull().alias("_last"),
                             F.coalesce("source", F.lit("")).alias("_name")),
                    [("_last", False), ("_name", False)], "_nth")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    s = s.select("source", "source_size", "n_docs", (F.col("source_size") * max_repeats).alias("_most"),
                 F.element_at(turn, F.pmod(F.col("_nth") - 1, F.lit(len(weights))) + 1).alias("_w"))
    s = s.checkpoint()
    level = 0.0
    while True:    # level: words per unit of weight; it only rises
        full = F.col("_most") <= F.col("_w") * level
        left = s.agg((mix_size * F.sum("source_size") - F.sum(F.when(full, F.col("_most")).otherwise(0.0)))
                     .alias("words"), F.sum(F.when(full, 0.0).otherwise(F.col("_w"))).alias("weight")).first()
        if not left["weight"] or left["words"] / left["weight"] <= level * (1 + 1e-12):
            break
        level = left["words"] / left["weight"]
    return s.select("source", "source_size", "n_docs",
                    F.least("_most", F.col("_w") * level).alias("target"))


def round_pairs(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move words between paired documents until at most one probability is
    neither 0 nor 1.  sum(p * size) stays; each p keeps its expectation."""
    p = np.where(size > 0, p, 0.0)
    open_ = np.flatnonzero((p > 0) & (p < 1))
    open_ = open_[np.argsort(-size[open_], kind="stable")]
    # A long document is paired with all shorter ones together, so that the
    # one left undecided in the end is short.
    q, s = p[open_], size[open_]
    for k in range(len(open_) - 1):
        room = np.minimum(q[k + 1:], 1 - q[k + 1:])
        words = (s[k + 1:] * room).sum()
        if s[k] * max(q[k], 1 - q[k]) > words:
            continue
        end = float(rng.random() < q[k])
        q[k + 1:] += room * (s[k] * (q[k] - end) / words)
        q[k] = end
    p[open_] = q
    open_ = undecided(p, open_)
    while len(open_) > 1:
        i, j = open_[:len(open_) // 2 * 2:2], open_[1::2]
        to_j = np.minimum(size[i] * p[i], size[j] * (1 - p[j]))
        to_i = np.minimum(size[j] * p[j], size[i] * (1 - p[i]))
        moved = np.where(rng.random(len(i)) * (to_i + to_j) < to_i, to_j, -to_i)
        p[i], p[j] = p[i] - moved / size[i], p[j] + moved / size[j]
        open_ = undecided(p, open_)
    return p


def undecided(p: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Those neither 0 nor 1, after setting what is next to either to it."""
    whole = np.round(p[among])
    near = np.abs(p[among] - whole) < 1e-9
    p[among] = np.where(near, whole, p[among])
    return among[~near]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), mix_size: float = 1.5,
                max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """Add how often the mix takes each row: source_size, target, copies, taken.

    ``docs`` has doc_id, source and size (words; see ``word_count``); other
    columns pass through, those of the added names are replaced.  Rows equal in
    doc_id, source and size are decided on together and differ by at most one
    copy.  Documents without words are never taken.  Empty input gives an empty
    result; the same input and seed give the same mix.
    """
    docs = docs.drop("source_size", "target", "copies", "taken")
    keys = ["doc_id", "source", "size"]
    targets = source_targets(docs, weights, mix_size, max_repeats).checkpoint()
    units = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.select(F.col("source").alias("_source"), share.alias("share"),
                          F.ceil(F.col("n_docs") / BUCKET_ROWS).alias("buckets"))
    units = (units.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("whole", F.floor(F.col("share") * F.col("n") + 1e-12))
             .withColumn("p", F.greatest(F.col("share") * F.col("n") - F.col("whole"), F.lit(0.0)))
             .withColumn("node", F.pmod(F.xxhash64("doc_id", "size"), F.col("buckets")))
             .select(*keys, "n", "whole", "p", "node"))

    def decide(level: int, last: bool):
        def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["doc_id", "size"], ignore_index=True)
            name = np.frombuffer(("" if key[0] is None else str(key[0])).encode() or b"\0", dtype=np.uint8)
            rng = np.random.default_rng([seed, level, int(key[1]), *name.tolist()])
            p = round_pairs(pdf["p"].to_numpy(float), pdf["size"].to_numpy(float), rng)
            if last:
                p = np.where(rng.random(len(p)) < p, 1.0, 0.0)
            return pdf.assign(p=p, node=pdf["node"] // FAN_IN)
        return run

    deepest = targets.agg(F.max("n_docs")).first()[0] or 0
    nodes, level, decided, rows = -(-deepest // BUCKET_ROWS), 0, [], units
    while True:
        last = nodes <= 1
        rows = (rows.groupBy("source", "node").applyInPandas(decide(level, last), units.schema)
                .checkpoint())
        decided.append(rows.where(F.col("p").isin(0.0, 1.0)))
        if last:
            break
        rows = rows.where(~F.col("p").isin(0.0, 1.0))
        nodes, level = -(-nodes // FAN_IN), level + 1
    copies = reduce(DataFrame.unionAll, decided).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("n").alias("_n"), (F.col("whole") + F.col("p")).cast("long").alias("_all"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    # Equal rows get the copies of all of them in turn.
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)).alias("_nth")
    mixed = docs.select("*", nth).join(copies, same).withColumn(
        "copies", F.floor((F.col("_all") + F.col("_n") - F.col("_nth")) / F.col("_n"))).drop(
        *[f"_{k}" for k in keys], "_nth", "_n", "_all")
    totals = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (mixed.join(totals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("taken", F.col("size") * F.col("copies")))
