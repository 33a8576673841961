"""Mining hard negatives with exact inner products from lookup tables.

Vectors of whole numbers are split into bit planes, and eight dimensions of a
plane are packed into a byte.  For each anchor and each eight dimensions a table
holds the sum of the anchor's components for every possible byte.  A plane's
inner product is then one lookup per byte, and the planes are shifted and added
to the full score.

Anchors and the rows they are compared with meet in blocks of bounded size.
Every anchor sees every row, so the work grows with anchors times rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.top_k import usable

PART_ROWS = 8_192        # rows that a task scores at a time
ANCHOR_BLOCK = 2_048     # anchors that a task holds at a time
TABLE_ANCHORS = 64       # anchors whose tables are looked up together
FOUND = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def pack_planes(x: np.ndarray, planes: int) -> np.ndarray:
    """Two's-complement bit planes of whole numbers, eight dimensions to a byte:
    shape (planes, rows, dimensions / 8), the lowest bit first."""
    return np.stack([np.packbits((x >> k) & 1 == 1, axis=1, bitorder="little") for k in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per eight dimensions and possible byte, the sum of the anchors' components
    where the byte has a bit: shape (dimensions / 8, 256, anchors)."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
    return np.ascontiguousarray(np.einsum("agd,vd->gva", groups, BYTE_BITS))


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of packed rows and anchors: shape (rows, anchors)."""
    total = None
    for plane in planes[::-1]:
        part = tables[0][plane[:, 0]]
        for g in range(1, len(tables)):
            part += tables[g][plane[:, g]]
        total = -part if total is None else (total << 1) + part    # the highest bit is the sign
    return total


def best(score: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The k of ``rows`` with the highest scores, equal ones in the given order."""
    s = score[rows]
    if len(rows) > k:
        rows = rows[s >= np.partition(s, len(s) - k)[len(s) - k]]
    return rows[np.argsort(-score[rows], kind="stable")[:k]]


class Shape:
    """Sizes that all blocks share: dimensions, bit planes and number type."""

    def __init__(self, dims: int, most: int):
        self.dims, self.planes = dims, most.bit_length() + 1
        self.kind = np.int32 if dims * most * most < 2 ** 31 else np.int64

    def matrix(self, vectors: pd.Series) -> np.ndarray:
        """Rows of whole numbers; missing dimensions are zero."""
        out = np.zeros((len(vectors), self.dims), dtype=np.int64)
        for row, v in zip(out, vectors):
            row[:len(v)] = v
        return out


def _compare(shape: Shape, choose):
    """A task's work: ``choose`` picks from one anchor's scores of a part."""
    def run(anchors: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if anchors.empty or part.empty:
            return pd.DataFrame(columns=FOUND)
        part = part.sort_values("vec_id", ignore_index=True)
        ids, labels = part["vec_id"].to_numpy(np.int64), part["label"].to_numpy()
        planes, found = pack_planes(shape.matrix(part["vector"]), shape.planes), []
        # Anchors of a label stand together, so that a choice can be made by label.
        anchors = anchors.sort_values(["label", "vec_id"], ignore_index=True)
        for lo in range(0, len(anchors), TABLE_ANCHORS):
            some = anchors.iloc[lo:lo + TABLE_ANCHORS]
            found += choose(some, ids, labels, planes, subset_sums(shape.matrix(some["vector"])).astype(shape.kind))
        return pd.DataFrame(found, columns=FOUND)
    return run


def _positives(k: int):
    def choose(anchors, ids, labels, planes, tables):
        for label, at in anchors.groupby("label").indices.items():
            same = np.flatnonzero(labels == label)
            score = scores(planes[:, same], tables[:, :, at])
            for n, i in enumerate(at):
                anchor = anchors["vec_id"].iloc[i]
                for r in best(score[:, n], np.flatnonzero(ids[same] != anchor), k):
                    yield anchor, -1, -1, ids[same[r]], score[r, n]
    return choose


def _negatives(k: int, low: int, high: int):
    def choose(anchors, ids, labels, planes, tables):
        score = scores(planes, tables)
        for n, (anchor, label, positives) in enumerate(zip(anchors["vec_id"], anchors["label"], anchors["positives"])):
            s, other = score[:, n].astype(np.int64), labels != label
            for p in positives:
                least, most = -(-low * int(p["score"]) // 100), high * int(p["score"]) // 100
                hard = other & (s >= least) & (s <= most)
                for r in best(s, np.flatnonzero(hard), k):
                    yield anchor, p["vec_id"], p["score"], ids[r], s[r]
    return choose


def hard_negatives(rows: DataFrame, is_anchor: Column | str, n_positives: int = 5, n_negatives: int = 10,
                   low: int = 30, high: int = 90, steps: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that
    score highest between ``low`` and ``high`` percent of the positive's score:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.

    ``rows`` has vec_id, label and vector; ``is_anchor`` is a condition on them.
    Components are rounded down to whole steps of 1 / ``steps``, and a score is
    the inner product of those.  An anchor's positives are its
    ``n_positives`` best rows of the same label.  Ties go to the smaller vec_id.
    Rows without vec_id, label or vector, or with a null or non-finite component,
    take no part.  Of rows that share a vec_id the one of the smallest label and
    vector counts.  A shorter vector is filled up with zeros.  Anchors without
    positives or negatives have no rows, nor does an empty table.
    """
    is_anchor = F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * steps))
    rows = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct("label", whole.alias("vector"))).alias("r")).select("vec_id", "r.*")).checkpoint()
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("dims"), F.count_if(is_anchor).alias("anchors"),
                    F.max(F.array_max(F.transform("vector", F.abs))).alias("most")).first()
    shape = Shape(size["dims"] or 1, size["most"] or 0)
    parts, blocks = (-(-n // most) or 1 for n, most in ((size["rows"], PART_ROWS), (size["anchors"], ANCHOR_BLOCK)))

    def one_of(n: int) -> Column:
        # An int like the numbers of every_one: equal keys of two types are shuffled to different tasks.
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every_one(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Renamed, as Spark confuses the columns of two groups that come from one table.
    spread = rows.select(*[F.col(c).alias(c) for c in rows.columns], one_of(parts).alias("part"), every_one(blocks).alias("block"))
    anchors = rows.where(is_anchor)

    def against_all(anchors: DataFrame, choose) -> DataFrame:
        dealt = anchors.withColumn("block", one_of(blocks)).withColumn("part", every_one(parts))
        return dealt.groupBy("part", "block").cogroup(spread.groupBy("part", "block")).applyInPandas(
            _compare(shape, choose), ", ".join(f"{c} long" for c in FOUND))

    def first(found: DataFrame, k: int, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    positives = first(against_all(anchors, _positives(n_positives)), n_positives, "anchor_id")
    positives = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = against_all(anchors.join(positives, "vec_id").checkpoint(), _negatives(n_negatives, low, high))
    return first(found, n_negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
