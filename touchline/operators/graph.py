"""Graph algorithms over teams: connected components and PageRank.

Both run as Spark jobs over edge tables.  Components link neighbours to ever
smaller nodes, with the edges checkpointed to the shared folder every round so
lineage stays short and a lost executor costs one round.  PageRank is solved exactly
per component (see ``pagerank``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its
    component.  ``edges`` has columns src and dst of one comparable type.
    Returns node, component.

    Alternates two steps until each node but the smallest of its component has
    one edge, which leads there: every node's larger neighbours are linked to
    its smallest neighbour, then every node's smaller ones are.  Each keeps the
    components.  Long chains take about logarithmically many rounds.  The
    driver reads one row per round."""
    given = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    given = given.checkpoint()
    e = _downward(given).checkpoint()
    while not _only_stars(e):
        e = _small_star(_large_star(e)).checkpoint()
    nodes = given.select(F.col("src").alias("node")).union(given.select("dst")).distinct()
    return (nodes.join(e.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("dst", "node").alias("component")))


def _only_stars(e: DataFrame) -> bool:
    """Whether no node of these downward edges leads to two nodes, or leads on
    from a node that another leads to."""
    ends = e.select(F.col("src").alias("node"), F.lit(1).alias("out")).unionAll(
        e.select("dst", F.lit(0)))
    by_node = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return by_node.agg(F.coalesce(F.max("out") <= 1, F.lit(True))
                       & ~F.coalesce(F.max((F.col("out") > 0) & (F.col("least") == 0)), F.lit(False))).first()[0]


def _downward(e: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return (e.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return _downward(both.where(F.col("dst") > F.col("src")).join(low, "src")
                     .select(F.col("dst").alias("src"), F.col("low").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = e.groupBy("src").agg(F.min("dst").alias("low"))
    return _downward(e.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                     .unionByName(low.select("src", F.col("low").alias("dst"))))


def team_components(m: DataFrame) -> DataFrame:
    """Teams linked when they met in a match of ``m``: team, component (the
    smallest team name of the group), group_size."""
    edges = m.select(F.col("home_team").alias("src"), F.col("visitor_team").alias("dst"))
    cc = connected_components(edges).withColumnRenamed("node", "team")
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return cc.join(sizes, "component").select("team", "component", "group_size")


DAMPING = 0.85

_PR_SCHEMA = T.StructType([T.StructField("team", T.StringType()),
                           T.StructField("x", T.DoubleType())])


PR_TOL = 1e-15
PR_MAX_ITER = 10_000


def _solve_component(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve x = 1 + d*M*x for one component, where (M x)[t] sums
    x[u] * w(u, t) / L[u] over edges u -> t.  Rows: kind 'node' (team) or
    'edge' (src, dst, w).  The map is a contraction (factor d), so the
    fixed-point iteration converges geometrically; each step costs one pass
    over the component's edge arrays, with no dense matrix."""
    nodes = sorted(pdf.loc[pdf["kind"] == "node", "src"].unique())
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    e = pdf[pdf["kind"] == "edge"]
    src = e["src"].map(idx).to_numpy(dtype=np.int64)
    dst = e["dst"].map(idx).to_numpy(dtype=np.int64)
    w = e["w"].to_numpy(dtype=float)
    out_w = np.bincount(src, w, n)
    share = w / out_w[src] if len(w) else w
    x = np.ones(n)
    for _ in range(PR_MAX_ITER):
        nxt = 1.0 + DAMPING * np.bincount(dst, share * x[src], n)
        done = np.max(np.abs(nxt - x)) <= PR_TOL * np.max(np.abs(nxt))
        x = nxt
        if done:
            break
    else:
        raise ArithmeticError(f"scores did not settle in {PR_MAX_ITER} steps")
    return pd.DataFrame({"team": nodes, "x": x})


def pagerank(edges: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    """PageRank with damping 0.85 and dangling mass spread evenly.

    ``edges``: src, dst, w (weights add up).  ``nodes``: team.
    ``components``: team, component, with no edge between components.

    The fixed point p = c*1 + d*M*p with c = (1 - d + d*D)/N is, per
    component C, p_C = c * x_C where x_C solves (I - d*M_C) x_C = 1; c then
    follows from sum(p) = 1.  So each component is solved by one grouped
    task over its own edges (bounded by the component, not by the data), and
    one global sum normalises.
    Returns team, score."""
    w = edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w"))
    e = (w.join(components.select(F.col("team").alias("src"), "component"), "src")
         .select("component", F.lit("edge").alias("kind"), "src", "dst", "w"))
    v = (nodes.join(components, "team")
         .select("component", F.lit("node").alias("kind"), F.col("team").alias("src"),
                 F.lit(None).cast("string").alias("dst"), F.lit(None).cast("double").alias("w")))
    x = e.unionByName(v).groupBy("component").applyInPandas(
        lambda pdf: _solve_component(pdf), _PR_SCHEMA)
    x = x.checkpoint()
    total = x.agg(F.sum("x").alias("_s")).withColumn("_one", F.lit(1))
    return (x.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select("team", (F.col("x") / F.col("_s")).alias("score")))
