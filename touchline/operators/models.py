"""Models of match results: outcome probabilities and Poisson goal rates.

Pre-match features use only matches dated strictly before the match.  They
are running totals per team, computed in two levels so no task sorts a team's
whole history: within (team, season) a date-range window gives the totals of
earlier dates that season, and a per-team window over one summary row per
season adds the totals of earlier seasons.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import season_of
from touchline.operators.matches import team_sides

OUTCOMES = ["home", "draw", "away"]
# Prior pseudo-games that pull a team with little history towards the mean.
PRIOR_GAMES = 5.0
MEAN_POINTS_PER_GAME = 1.35


def _prior_totals(m: DataFrame) -> DataFrame:
    """Per (match_id, side): the team's games, points and goal difference over
    its matches dated strictly before this one, all seasons, plus the same
    within the current season."""
    s = team_sides(m.select("match_id", "match_date", season_of("match_date").alias("season"),
                            "home_team", "visitor_team", "home_score", "visitor_score"),
                   keep=["match_id", "match_date", "season"])
    gf, ga = F.col("goals_for"), F.col("goals_against")
    s = s.select("match_id", "side", "team", "season", "match_date",
                 F.datediff("match_date", F.lit("1970-01-01")).alias("day"),
                 F.lit(1).alias("g"),
                 F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0).alias("p"),
                 (gf - ga).alias("d"))
    earlier = Window.partitionBy("team", "season").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    s = s.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"season_{c}")
                        for c in ("g", "p", "d")])
    per_season = s.groupBy("team", "season").agg(*[F.sum(c).alias(f"tot_{c}") for c in ("g", "p", "d")])
    before = Window.partitionBy("team").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    per_season = per_season.select("team", "season", *[
        F.coalesce(F.sum(f"tot_{c}").over(before), F.lit(0)).alias(f"past_{c}") for c in ("g", "p", "d")])
    s = s.join(per_season, ["team", "season"])
    return s.select("match_id", "side",
                    *[(F.col(f"past_{c}") + F.col(f"season_{c}")).alias(f"all_{c}") for c in ("g", "p", "d")],
                    *[F.col(f"season_{c}") for c in ("g", "p", "d")])


def match_features(m: DataFrame) -> DataFrame:
    """One row per match: match_id, season, label (0 home win, 1 draw, 2 away
    win) and pre-match features of both sides."""
    t = _prior_totals(m)

    def side(name):
        x = t.where(F.col("side") == name)
        g = F.col("all_g") + PRIOR_GAMES
        sg = F.col("season_g") + PRIOR_GAMES
        return x.select(
            "match_id",
            ((F.col("all_p") + PRIOR_GAMES * MEAN_POINTS_PER_GAME) / g).alias(f"{name}_ppg"),
            (F.col("all_d") / g).alias(f"{name}_gd"),
            ((F.col("season_p") + PRIOR_GAMES * MEAN_POINTS_PER_GAME) / sg).alias(f"{name}_season_ppg"),
            (F.col("season_d") / sg).alias(f"{name}_season_gd"))
    hs, vs = F.col("home_score"), F.col("visitor_score")
    base = m.select("match_id", season_of("match_date").alias("season"),
                    F.when(hs > vs, 0.0).when(hs == vs, 1.0).otherwise(2.0).alias("label"))
    f = base.join(side("home"), "match_id").join(side("away"), "match_id")
    return f.select("*", (F.col("home_ppg") - F.col("away_ppg")).alias("ppg_diff"),
                    (F.col("home_gd") - F.col("away_gd")).alias("gd_diff"),
                    (F.col("home_season_ppg") - F.col("away_season_ppg")).alias("season_ppg_diff"),
                    (F.col("home_season_gd") - F.col("away_season_gd")).alias("season_gd_diff"))


FEATURES = ["ppg_diff", "gd_diff", "season_ppg_diff", "season_gd_diff",
            "home_ppg", "away_ppg", "home_gd", "away_gd"]


def fit_outcome_model(train: DataFrame):
    """Multinomial logistic regression on the pre-match features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=200, regParam=1e-4,
                            elasticNetParam=0.0, tol=1e-9)
    return assembler, lr.fit(assembler.transform(train))


def predict_outcomes(m: DataFrame, train_until: int = 2020,
                     predict_seasons: tuple[int, int] = (2021, 2023)) -> DataFrame:
    """Fit on seasons up to ``train_until`` and predict every match of the
    ``predict_seasons`` range: match_id, p_home, p_draw, p_away."""
    f = match_features(m).checkpoint()
    train = f.where(F.col("season") <= train_until)
    test = f.where(F.col("season").between(*predict_seasons))
    assembler, model = fit_outcome_model(train)
    p = vector_to_array(F.col("probability"))
    return (model.transform(assembler.transform(test))
            .select("match_id", p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away")))


def outcome_log_loss(predictions: DataFrame, m: DataFrame, train_until: int = 2020) -> DataFrame:
    """Mean log loss of the predictions and of constant probabilities equal to
    the training seasons' outcome shares: log_loss, baseline_log_loss, matches."""
    hs, vs = F.col("home_score"), F.col("visitor_score")
    lab = m.select("match_id", season_of("match_date").alias("season"),
                   F.when(hs > vs, 0).when(hs == vs, 1).otherwise(2).alias("label"))
    shares = (lab.where(F.col("season") <= train_until)
              .agg(*[F.avg((F.col("label") == i).cast("double")).alias(f"s{i}") for i in range(3)])
              .withColumn("_one", F.lit(1)))
    j = (predictions.join(lab, "match_id").withColumn("_one", F.lit(1))
         .join(F.broadcast(shares), "_one"))
    picked = F.when(F.col("label") == 0, F.col("p_home")).when(F.col("label") == 1, F.col("p_draw")) \
        .otherwise(F.col("p_away"))
    base = F.when(F.col("label") == 0, F.col("s0")).when(F.col("label") == 1, F.col("s1")).otherwise(F.col("s2"))
    return j.agg(F.avg(-F.log(picked)).alias("log_loss"), F.avg(-F.log(base)).alias("baseline_log_loss"),
                 F.count(F.lit(1)).alias("matches"))


_GOAL_SCHEMA = T.StructType([
    T.StructField("season", T.IntegerType()), T.StructField("team", T.StringType()),
    T.StructField("games", T.LongType()), T.StructField("attack", T.DoubleType()),
    T.StructField("defence", T.DoubleType()), T.StructField("home_advantage", T.DoubleType()),
    T.StructField("base_rate", T.DoubleType())])


FIT_MAX_ITER = 100_000
FIT_TOL = 1e-12


def _log(x: np.ndarray) -> np.ndarray:
    """Logarithms, missing where there is none."""
    return np.log(np.where(x > 0, x, np.nan))


def _fit_poisson_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit one (season, group): rows are (home, away, games, home_goals,
    away_goals) per ordered pair.  Cyclic maximum-likelihood updates, each in
    closed form: attack, then conceding, then home advantage."""
    teams = sorted(set(pdf["home"]) | set(pdf["away"]))
    idx = {t: i for i, t in enumerate(teams)}
    h_i = pdf["home"].map(idx).to_numpy()
    a_i = pdf["away"].map(idx).to_numpy()
    n_games = pdf["games"].to_numpy(dtype=float)
    hg = pdf["home_goals"].to_numpy(dtype=float)
    ag = pdf["away_goals"].to_numpy(dtype=float)
    k = len(teams)
    scored = np.bincount(h_i, hg, k) + np.bincount(a_i, ag, k)
    conceded = np.bincount(h_i, ag, k) + np.bincount(a_i, hg, k)
    att, conc, home = np.ones(k), np.ones(k), 1.0
    for _ in range(FIT_MAX_ITER):
        prev = np.concatenate([att, conc, [home]])
        # Attack: goals scored / expected goals with own attack 1.
        exp_att = np.bincount(h_i, n_games * home * conc[a_i], k) + np.bincount(a_i, n_games * conc[h_i], k)
        att = np.where(exp_att > 0, scored / np.where(exp_att > 0, exp_att, 1), 0.0)
        # Conceding: goals conceded / expected goals with own conceding 1.
        exp_conc = np.bincount(a_i, n_games * home * att[h_i], k) + np.bincount(h_i, n_games * att[a_i], k)
        conc = np.where(exp_conc > 0, conceded / np.where(exp_conc > 0, exp_conc, 1), 0.0)
        # Home advantage: home goals / expected home goals at 1.
        exp_home = float(np.sum(n_games * att[h_i] * conc[a_i]))
        home = float(hg.sum() / exp_home) if exp_home > 0 else 1.0
        # Attack and conceding trade a common scale: fix the attack's
        # geometric mean (over teams that scored) at 1.
        pos = att > 0
        g = float(np.exp(np.mean(np.log(att[pos])))) if pos.any() else 1.0
        att, conc = att / g, conc * g
        cur = np.concatenate([att, conc, [home]])
        if np.max(np.abs(cur - prev) / np.maximum(np.abs(prev), 1e-12)) < FIT_TOL:
            break
    else:
        raise ArithmeticError(f"goal rates did not settle in {FIT_MAX_ITER} steps")
    games = np.bincount(h_i, n_games, k) + np.bincount(a_i, n_games, k)
    base = float(np.sum(n_games * (home * att[h_i] * conc[a_i] + att[a_i] * conc[h_i])) / (2 * n_games.sum()))
    return pd.DataFrame({
        "season": int(pdf["season"].iloc[0]), "team": teams, "games": games.astype("int64"),
        "attack": _log(att), "defence": -_log(conc), "home_advantage": _log(np.full(k, home)), "base_rate": base})


def goal_rates(m: DataFrame) -> DataFrame:
    """Per-season Poisson goal model: home goals ~ Poisson(h * a[home] *
    c[visitor]), visitor goals ~ Poisson(a[visitor] * c[home]), with attack a,
    conceding c and home advantage h.

    Parameters of teams that never meet, directly or through others, in a
    season do not interact, so each (season, group of connected teams) is
    fitted on its own: Spark reduces matches to goal totals per ordered pair,
    and one grouped pandas task per (season, group) runs the cyclic
    maximum-likelihood updates to convergence.  Returns season, team, games,
    attack (log a, geometric mean 0 per group), defence (-log c),
    home_advantage (log h of the team's group) and base_rate (mean expected
    goals per side in the group).  A logarithm is null where there is none, as for
    a team that never scored."""
    from touchline.operators.ratings import season_groups
    p = m.select(season_of("match_date").alias("season"), F.col("home_team").alias("home"),
                 F.col("visitor_team").alias("away"), "home_score", "visitor_score")
    pairs = p.groupBy("season", "home", "away").agg(
        F.count(F.lit(1)).alias("games"), F.sum("home_score").cast("double").alias("home_goals"),
        F.sum("visitor_score").cast("double").alias("away_goals"))
    groups = season_groups(p.select("season", F.col("home").alias("home_team"),
                                    F.col("away").alias("visitor_team")))
    keyed = pairs.join(groups.select("season", F.col("team").alias("home"), "component"), ["season", "home"])
    return keyed.groupBy("season", "component").applyInPandas(_fit_poisson_group, _GOAL_SCHEMA)
