"""Team ratings: Elo (sequential) and Massey (least squares per season).

Elo is a sequential rule: each match moves two ratings that the next match of
either team reads.  Matches only touch ratings inside one connected group of
teams, so the groups are independent: the matches are shuffled by group and
each group's matches are replayed in order by one grouped pandas task.  A
group is a division-sized competition, so task size is bounded by the league
structure while the number of tasks grows with the data.

Massey ratings solve a small linear system per (season, group): the matches
are first reduced by Spark to per-team margin sums and per-pair meeting
counts, so the grouped task receives O(teams^2) numbers, not matches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import season_of
from touchline.operators.graph import connected_components

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

_ELO_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("match_date", T.DateType()),
    T.StructField("home_team", T.StringType()), T.StructField("visitor_team", T.StringType()),
    T.StructField("home_score", T.IntegerType()), T.StructField("visitor_score", T.IntegerType()),
    T.StructField("home_before", T.DoubleType()), T.StructField("visitor_before", T.DoubleType()),
    T.StructField("home_after", T.DoubleType()), T.StructField("visitor_after", T.DoubleType()),
])


def _replay_elo(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one group's matches in (match_date, match_id) order."""
    pdf = pdf.sort_values(["match_date", "match_id"], kind="mergesort").reset_index(drop=True)
    ratings: dict[str, float] = {}
    n = len(pdf)
    hb, vb, ha, va = (np.empty(n) for _ in range(4))
    homes, visitors = pdf["home_team"].to_numpy(), pdf["visitor_team"].to_numpy()
    hs, vs = pdf["home_score"].to_numpy(), pdf["visitor_score"].to_numpy()
    for i in range(n):
        h, v = homes[i], visitors[i]
        rh, rv = ratings.get(h, ELO_START), ratings.get(v, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((rv - rh) / ELO_SCALE))
        score = 1.0 if hs[i] > vs[i] else (0.5 if hs[i] == vs[i] else 0.0)
        delta = ELO_K * (score - expected)
        hb[i], vb[i] = rh, rv
        ratings[h], ratings[v] = rh + delta, rv - delta
        ha[i], va[i] = ratings[h], ratings[v]
    out = pdf[["match_id", "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]].copy()
    out["home_before"], out["visitor_before"] = hb, vb
    out["home_after"], out["visitor_after"] = ha, va
    return out


def elo_history(m: DataFrame) -> DataFrame:
    """Every played match with both teams' ratings before and after it."""
    played = m.select("match_id", "match_date", "home_team", "visitor_team",
                      "home_score", "visitor_score")
    groups = connected_components(
        played.select(F.col("home_team").alias("src"), F.col("visitor_team").alias("dst")))
    keyed = played.join(groups.select(F.col("node").alias("home_team"), "component"), "home_team")
    return keyed.groupBy("component").applyInPandas(_replay_elo, _ELO_SCHEMA)


def elo_ratings(history: DataFrame) -> DataFrame:
    """Final rating, matches played and peak rating per team."""
    sides = history.selectExpr(
        "stack(2, home_team, match_date, match_id, home_after, "
        "visitor_team, match_date, match_id, visitor_after) AS (team, match_date, match_id, after)")
    return sides.groupBy("team").agg(
        F.max_by("after", F.struct("match_date", "match_id")).alias("rating"),
        F.count(F.lit(1)).alias("games"), F.max("after").alias("peak"))


def elo_upsets(history: DataFrame, gap: float = 200.0) -> DataFrame:
    """Decided matches won by the side rated at least ``gap`` lower before it."""
    home_won = F.col("home_score") > F.col("visitor_score")
    w = F.when(home_won, F.col("home_team")).otherwise(F.col("visitor_team"))
    lo = F.when(home_won, F.col("visitor_team")).otherwise(F.col("home_team"))
    wr = F.when(home_won, F.col("home_before")).otherwise(F.col("visitor_before"))
    lr = F.when(home_won, F.col("visitor_before")).otherwise(F.col("home_before"))
    return (history.where(F.col("home_score") != F.col("visitor_score"))
            .select("match_id", "match_date", w.alias("winner"), lo.alias("loser"),
                    wr.alias("winner_rating"), lr.alias("loser_rating"))
            .where(F.col("loser_rating") - F.col("winner_rating") >= gap))


_MASSEY_SCHEMA = T.StructType([
    T.StructField("season", T.IntegerType()), T.StructField("team", T.StringType()),
    T.StructField("games", T.LongType()), T.StructField("rating", T.DoubleType())])


MASSEY_TOL = 1e-14


def _solve_massey(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-squares strengths of one (season, group), summing to zero.

    The normal equations are L s = b with L the group's match Laplacian
    (games on the diagonal, minus meetings off it) and b the margin sums.
    For a connected group b sums to zero and conjugate gradients started at
    zero stay orthogonal to the constant vector, so they converge to the one
    solution with sum(s) = 0.  L is applied through the pair arrays, never
    formed as a dense matrix."""
    teams = pdf[pdf["kind"] == "team"]
    names = sorted(teams["a"])
    idx = {t: i for i, t in enumerate(names)}
    n = len(names)
    games = np.zeros(n, dtype=np.int64)
    rhs = np.zeros(n)
    ti = teams["a"].map(idx).to_numpy(dtype=np.int64)
    games[ti] = teams["games"].to_numpy(dtype=np.int64)
    rhs[ti] = teams["margin"].to_numpy(dtype=float)
    pairs = pdf[pdf["kind"] == "pair"]
    pa = pairs["a"].map(idx).to_numpy(dtype=np.int64)
    pb = pairs["b"].map(idx).to_numpy(dtype=np.int64)
    pg = pairs["games"].to_numpy(dtype=float)
    diag = games.astype(float)

    def lap(x):
        return diag * x - np.bincount(pa, pg * x[pb], n) - np.bincount(pb, pg * x[pa], n)

    s = np.zeros(n)
    r = rhs - rhs.mean()
    p = r.copy()
    rr = float(r @ r)
    scale = max(float(np.abs(rhs).max(initial=0.0)), 1.0)
    for _ in range(10 * n + 10):
        if np.sqrt(rr) <= MASSEY_TOL * scale:
            break
        lp = lap(p)
        alpha = rr / float(p @ lp)
        s += alpha * p
        r -= alpha * lp
        rr_new = float(r @ r)
        p = r + (rr_new / rr) * p
        rr = rr_new
    else:
        raise ArithmeticError(f"ratings did not settle in {10 * n + 10} steps")
    s -= s.mean()
    season = int(pdf["season"].iloc[0])
    return pd.DataFrame({"season": season, "team": names, "games": games, "rating": 100.0 + s})


def season_groups(p: DataFrame) -> DataFrame:
    """Per season, the groups of teams connected through that season's
    matches (rows of ``p``: season, home_team, visitor_team).
    Returns season, team, component (the group's smallest team name)."""
    def node(team):
        return F.struct(F.col("season").alias("season"), F.col(team).alias("team"))
    groups = connected_components(p.select(node("home_team").alias("src"),
                                           node("visitor_team").alias("dst")))
    return groups.select(F.col("node.season").alias("season"),
                         F.col("node.team").alias("team"),
                         F.col("component.team").alias("component"))


def massey_ratings(m: DataFrame) -> DataFrame:
    """Per season, least-squares ratings on goal margins within each group of
    teams connected by that season's matches; ratings average 100."""
    p = m.select(season_of("match_date").alias("season"), "home_team", "visitor_team",
                 (F.col("home_score") - F.col("visitor_score")).alias("margin"))
    groups = season_groups(p)
    sides = p.selectExpr("season", "stack(2, home_team, margin, visitor_team, -margin) AS (team, margin)")
    per_team = (sides.groupBy("season", "team")
                .agg(F.count(F.lit(1)).alias("games"), F.sum("margin").cast("double").alias("margin")))
    per_pair = (p.groupBy("season", F.least("home_team", "visitor_team").alias("a"),
                          F.greatest("home_team", "visitor_team").alias("b"))
                .agg(F.count(F.lit(1)).alias("games")))
    t_rows = per_team.join(groups, ["season", "team"]).select(
        "season", "component", F.lit("team").alias("kind"), F.col("team").alias("a"),
        F.lit(None).cast("string").alias("b"), "games", "margin")
    p_rows = per_pair.join(groups.withColumnRenamed("team", "a"), ["season", "a"]).select(
        "season", "component", F.lit("pair").alias("kind"), "a", "b", "games",
        F.lit(None).cast("double").alias("margin"))
    return (t_rows.unionByName(p_rows).groupBy("season", "component")
            .applyInPandas(_solve_massey, _MASSEY_SCHEMA))
