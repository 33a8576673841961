"""Joining documents whose five-word shingles overlap, with a token-group matrix.

Every document is a set of shingle hashes.  Frequent shingles are ordered last,
and two similar sets must share one of their first quarter.  A first pass
compares, for each such shingle, its smallest document with the others; the
links found partition similar documents into groups.  For each group the
matrix keeps the union of its members' shingles, as counts over hashed cells.
Where two groups still share a shingle and their unions overlap enough, the
documents of the smaller one query the larger.  At first a query meets one member
of the group, which joins most groups that belong together, and drops what they
would still ask each other.  A group that many of the remaining documents query is
opened only where a member can be closer to the document than that first one was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.joins import join_small
from touchline.llm.batches import short_batches
from touchline.operators.graph import connected_components

WORDS = 5
PERCENT = 75                 # least similarity
SAMPLE_SHARE = 16            # one document in so many is read to find frequent shingles
MOST_FREQUENT = 100_000      # frequent shingles ordered last; bounds what is broadcast
MANY_QUERIES = 16            # a group with more queries is opened to chosen members; finding them costs more than that
_BASE = 0x9E3779B97F4A7C15
_SKETCH = "doc_id long, n long, rare long, f1 long, f2 long, cells binary, first array<long>"


def scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def powers(self, n: int) -> None:
        if len(self.up) <= n:
            def run(base):
                steps = np.full(2 * n + 1, base, dtype=np.uint64)
                steps[0] = 1
                return np.cumprod(steps)
            self.up, self.down = run(_BASE), run(pow(_BASE, -1, 1 << 64))

    def words(self, text: str) -> np.ndarray:
        """A hash of each word; A-Z count as a-z."""
        b = np.frombuffer(text.encode().lower(), dtype=np.uint8)
        self.powers(len(b))
        gap = np.ones(len(b) + 2, dtype=bool)
        gap[1:-1] = (b == 32) | ((b >= 9) & (b <= 13))
        turn = np.flatnonzero(gap[1:] != gap[:-1])
        start, end = turn[::2], turn[1::2]
        total = np.zeros(len(b) + 1, dtype=np.uint64)
        np.cumsum((b.astype(np.uint64) + np.uint64(1)) * self.up[:len(b)], out=total[1:])
        return scrambled((total[end] - total[start]) * self.down[start])

    def shingles(self, text: str | None) -> np.ndarray:
        """Hashes of all runs of WORDS words; of the whole text if it has
        fewer; none without words."""
        w = self.words(text or "")
        k = min(WORDS, len(w))
        if not k:
            return w
        n = len(w) - k + 1
        h = np.full(n, k, dtype=np.uint64)
        for i in range(k):
            h = scrambled(h * np.uint64(3) + w[i:i + n])
        return np.unique(h)


def count_cells(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each hashed cell; about two a cell."""
    bits = max(int(len(tokens)).bit_length() - 1, 3)
    return np.minimum(np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits),
                      255).astype(np.uint8).tobytes()


def fold(cells: np.ndarray, size: int) -> np.ndarray:
    """The counts over fewer cells."""
    return cells.reshape(size, -1).sum(axis=1) if len(cells) > size else cells


@F.pandas_udf(T.LongType())
def shared_bound(a: pd.Series, b: pd.Series) -> pd.Series:
    """At most so many tokens are common to the sets behind two count cells."""
    out = []
    for x, y in zip(a, b):
        x, y = (np.frombuffer(v, dtype=np.uint8).astype(np.int64) for v in (x, y))
        size = min(len(x), len(y))
        out.append(int(np.minimum(fold(x, size), fold(y, size)).sum()))
    return pd.Series(out, dtype="int64")


@F.pandas_udf(T.BinaryType())
def union_cells(cells: pd.Series) -> bytes:
    """Counts that no member of a group exceeds."""
    arrays = [np.frombuffer(v, dtype=np.uint8).astype(np.int64) for v in cells]
    size = min(map(len, arrays))
    out = fold(arrays[0], size)
    for x in arrays[1:]:
        out = np.maximum(out, fold(x, size))
    return np.minimum(out, 255).astype(np.uint8).tobytes()


@F.pandas_udf(T.LongType())
def shared_tokens(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many tokens two packed sets have in common."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64),
                                         assume_unique=True)) for x, y in zip(a, b)], dtype="int64")


def _enough(shared, n_a, n_b):
    """Whether ``shared`` common tokens reach the least similarity."""
    return shared * (100 + PERCENT) >= PERCENT * (F.col(n_a) + F.col(n_b))


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles met often in a sample of the documents, at most MOST_FREQUENT.
    They decide only the order in which shingles are looked at."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for pdf in batches:
            sets = [shingler.shingles(t) for t in pdf["text"]]
            if sets:
                values, n = np.unique(np.concatenate(sets), return_counts=True)
                yield pd.DataFrame({"token": values.view(np.int64), "n": n})

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_SHARE)) == 0).select("text")
    top = (sample.mapInPandas(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
           .where("n >= 3").orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).toPandas())
    return np.sort(top["token"].to_numpy(dtype=np.int64).view(np.uint64))


def sketches(docs: DataFrame) -> DataFrame:
    """One row per document: set size, how many of it are not frequent, a
    fingerprint of the set, its count cells, and the shingles one of which any similar set must share."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, last = Shingler(), frequent.value
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                h = shingler.shingles(text)
                n = len(h)
                f1, f2 = (int(scrambled(h + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2))
                late = np.isin(h, last, assume_unique=True)
                first = np.concatenate([h[~late], h[late]])[:n - -(-PERCENT * n // 100) + 1]
                rows.append((doc_id, n, int((~late).sum()), f1, f2, count_cells(h), first.view(np.int64)))
            out = pd.DataFrame(rows, columns=["doc_id", "n", "rare", "f1", "f2", "cells", "first"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, _SKETCH)


def packed_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and tokens, the packed shingles, of the documents whose id is wanted."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"],
                                "tokens": [shingler.shingles(t).tobytes() for t in pdf["text"]]})

    return (join_small(docs.select("doc_id", "text"), wanted, "doc_id", "left_semi")
            .mapInPandas(build, "doc_id long, tokens binary"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def tokens_outside(tokens: pd.Series, core: pd.Series) -> pd.Series:
    """The tokens of one packed set that another lacks."""
    return pd.Series([np.setdiff1d(np.frombuffer(x, dtype=np.int64), np.frombuffer(y, dtype=np.int64), assume_unique=True)
                      for x, y in zip(tokens, core)], dtype=object)


def links_among(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar.  Count cells rule out most; the whole
    sets of the rest are built again from their texts."""
    def side(c: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("cells").alias(f"cells_{c}"))

    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT)
            .where(_enough(shared_bound("cells_a", "cells_b"), "n_a", "n_b")).select("a", "b").checkpoint())
    wanted = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()

    whole = packed_sets(docs, wanted).checkpoint()
    both = (near.join(whole.select(F.col("doc_id").alias("a"), F.col("tokens").alias("t_a")), "a")
            .join(whole.select(F.col("doc_id").alias("b"), F.col("tokens").alias("t_b")), "b")
            .withColumn("n_a", F.octet_length("t_a") / 8).withColumn("n_b", F.octet_length("t_b") / 8))
    return both.where(_enough(shared_tokens("t_a", "t_b"), "n_a", "n_b")).select("a", "b").distinct()


def least_edited(doc_id: str, n: str) -> Column:
    """Orders members of a group by the share of their shingles that are rare."""
    return F.struct(F.col("rare") / F.col(n), doc_id)


def answered_by_one(queries: DataFrame, members: DataFrame, sets: DataFrame,
                    docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare each query (x, q, g, ...: a document, its group and the group asked)
    with the member of the group that has the fewest shingles of its own: among
    edited copies of a text, the least edited.  Returns the links found and the
    queries between groups that these links do not join, directly or through one
    third group."""
    member = F.min_by(F.struct(F.col("doc_id").alias("y")), least_edited("doc_id", "n"))
    met = join_small(queries, members.groupBy("g").agg(member.alias("m")).checkpoint(), "g")
    found = links_among(met.select(F.col("x").alias("a"), F.col("m.y").alias("b")).distinct(), sets, docs).checkpoint()
    joined = join_small(met.withColumn("a", F.col("x")).withColumn("b", F.col("m.y")), found, ["a", "b"], "left_semi") \
        .select("q", "g").distinct().checkpoint()
    through = joined.groupBy("q").agg(F.min("g").alias("_to")).checkpoint()
    left = join_small(queries, joined, ["q", "g"], "left_anti")
    for side in ("q", "g"):
        left = join_small(left, through.select(F.col("q").alias(side), F.col("_to").alias(f"_{side}")), side, "left")
    return found, left.where(F.coalesce("_q", "q") != F.coalesce("_g", "g")).drop("_q", "_g").checkpoint()


def pairs_to_compare(queries: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """Every pair of a query's document and a member of the group it asks that may
    still link: a, b.

    In a group with many queries the least edited member is the core, which has
    answered no to all that are left.  A member that has nothing in common with the
    document but shingles of the core shares no more with it than the core does.  It
    can only link if it is that much smaller than the core.  So such groups are
    opened to members that share a shingle outside the core, and to small ones."""
    sized = members.select("g", F.col("doc_id").alias("b"), F.col("n").alias("n_b"))
    alike = f"100 * n >= {PERCENT} * n_b and 100 * n_b >= {PERCENT} * n"
    busy = queries.groupBy("g").count().where(F.col("count") > MANY_QUERIES).select("g").checkpoint()
    few = join_small(queries, busy, "g", "left_anti").join(sized, "g").where(alike).select(F.col("x").alias("a"), "b")

    asked = join_small(queries, busy, "g").checkpoint()
    inside = join_small(members, busy, "g").select("g", F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "rare").checkpoint()
    ids = asked.select(F.col("x").alias("doc_id")).union(inside.select("b")).distinct().checkpoint()
    sets = packed_sets(docs, ids).checkpoint()
    core = (inside.groupBy("g").agg(F.min_by("b", least_edited("b", "n_b")).alias("doc_id"))
            .join(sets, "doc_id").select("g", F.col("tokens").alias("_core")).checkpoint())
    outside = tokens_outside("tokens", "_core").alias("outside")
    own = (asked.join(sets.withColumnRenamed("doc_id", "x"), "x").join(core, "g")
           .select("x", "n", "g", outside, shared_tokens("tokens", "_core").alias("_common")).checkpoint())
    held = inside.join(sets.withColumnRenamed("doc_id", "b"), "b").join(core, "g").select("g", "b", "n_b", outside)
    beyond = (own.select("x", "n", "g", F.explode("outside").alias("token"))
              .join(held.select("g", "b", "n_b", F.explode("outside").alias("token")), ["g", "token"])
              .where(alike).select(F.col("x").alias("a"), "b"))
    small = (own.join(inside.select("g", "n_b").distinct(), "g").where(alike).where(_enough(F.col("_common"), "n", "n_b"))
             .join(inside.select("g", "b", "n_b"), ["g", "n_b"]).select(F.col("x").alias("a"), "b"))
    return few.unionByName(beyond).unionByName(small).distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link if the share of common shingles in all their shingles
    is at least PERCENT; component_id is the smallest doc_id reachable by
    links, the row's own included.  Null and wordless texts have no shingles
    and no links.  Rows with one doc_id are one document; rows without doc_id
    link with nothing and have no component.
    """
    short_batches(docs.sparkSession)
    all_sets = sketches(docs).checkpoint()
    sets = all_sets.where("n > 0 and doc_id is not null")
    # Equal sets are compared once, under their smallest doc_id.
    classes = (sets.groupBy("n", "f1", "f2").agg(F.min("doc_id").alias("rep"), F.max("doc_id").alias("_last"))
               .where("rep < _last").drop("_last")).checkpoint()
    same = (join_small(sets.select("doc_id", "n", "f1", "f2"), classes, ["n", "f1", "f2"])
            .where("doc_id <> rep").select("doc_id", "n", "f1", "f2", "rep").distinct()).checkpoint()
    reps = join_small(sets, same.drop("rep"), ["doc_id", "n", "f1", "f2"], "left_anti")
    # Dealt by shingle once, for finding the smallest document and for meeting it.
    postings = reps.select("doc_id", F.explode("first").alias("token")).repartition("token")
    lead = (postings.groupBy("token").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("_z"))
            .where(F.col("a") < F.col("_z")).select("token", "a"))
    common = postings.join(lead, "token").select("token", "a", F.col("doc_id").alias("b")).checkpoint()
    found = links_among(common.select("a", "b").where("a < b").distinct(), reps, docs).checkpoint()

    groups = connected_components(found.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    members = (reps.select("doc_id", "n", "rare", "cells")
               .join(common.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi")
               .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("doc_id", "n", "rare", "cells", F.coalesce("component", "doc_id").alias("g"))).checkpoint()
    single = members.groupBy("g").agg(F.count(F.lit(1)).alias("members"), F.min("n").alias("least"),
                                      F.max("n").alias("most"), F.first("cells").alias("cells"))
    several = (members.select("g", "doc_id", "cells").join(single.where("members > 1").select("g", "members"), "g")
               .withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / 1000)))
               .groupBy("g", "_part").agg(union_cells("cells").alias("cells"))
               .groupBy("g").agg(union_cells("cells").alias("_all")))
    matrix = (single.join(several, "g", "left")
              .select("g", "members", "least", "most", F.coalesce("_all", "cells").alias("cells"))).checkpoint()
    uses = common.select("token", F.col("b").alias("doc_id")).join(members.select("doc_id", "g"), "doc_id") \
        .select("token", "g").distinct()
    met = (uses.withColumnRenamed("g", "a").join(uses.withColumnRenamed("g", "b"), "token")
           .where("a < b").select("a", "b").distinct())

    def row(c: str, *names: str) -> DataFrame:
        return matrix.select(F.col("g").alias(c), *[F.col(k).alias(f"{k}_{c}") for k in names])

    sizes = ("least", "most", "members")
    opened = (met.join(row("a", *sizes), "a").join(row("b", *sizes), "b")
              .where(f"100 * most_a >= {PERCENT} * least_b and 100 * most_b >= {PERCENT} * least_a")
              .join(row("a", "cells"), "a").join(row("b", "cells"), "b")
              .where(_enough(shared_bound("cells_a", "cells_b"), "least_a", "least_b")))
    fewer = "members_a <= members_b"
    queries = (opened.selectExpr(f"if({fewer}, a, b) AS q", f"if({fewer}, b, a) AS g",
                                 f"if({fewer}, least_b, least_a) AS least", f"if({fewer}, most_b, most_a) AS most")
               .join(members.select(F.col("g").alias("q"), F.col("doc_id").alias("x"), "n"), "q")
               .where(f"100 * n >= {PERCENT} * least and 100 * most >= {PERCENT} * n")
               .select("x", "q", "n", "g", "least")).checkpoint()
    some, queries = answered_by_one(queries, members, reps, docs)
    more = links_among(pairs_to_compare(queries, members, docs), reps, docs)

    links = found.unionByName(some).unionByName(more).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    copies = same.select(F.col("rep").alias("src"), F.col("doc_id").alias("dst"))
    parts = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    return (all_sets.select("doc_id", F.col("n").alias("n_shingles")).join(parts, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
