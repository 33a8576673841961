"""Outcome model: held-out quality and well-formed probabilities.
Goal-rate model: the fitted rates satisfy the Poisson likelihood equations
(expected goals equal actual goals for every team and for home sides)."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from touchline.plans import ratings as R


def test_outcome_model_beats_base_rates(spark, data_root):
    d = f"{data_root}/sf0.01"
    preds = R.outcome_model(spark, d).collect()
    assert preds
    for r in preds:
        assert 0 < r.p_home < 1 and 0 < r.p_draw < 1 and 0 < r.p_away < 1
        assert abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-9
    seasons = dict(duckdb.sql(f"""SELECT DISTINCT match_id, year(match_date) FROM
        '{d}/match_results.parquet' WHERE home_score IS NOT NULL AND visitor_score IS NOT NULL""").fetchall())
    assert {seasons[r.match_id] for r in preds} <= {2021, 2022, 2023}
    q = R.outcome_model_quality(spark, d).first()
    assert q.log_loss <= 0.99 * q.baseline_log_loss


def test_goal_rates_solve_likelihood_equations(spark, data_root):
    d = f"{data_root}/odd"
    fit = {(r.season, r.team): r for r in R.goal_rate_model(spark, d).collect()}
    rows = duckdb.sql(f"""SELECT DISTINCT match_id, year(match_date), home_team, visitor_team,
        home_score, visitor_score FROM '{d}/match_results.parquet'
        WHERE home_score IS NOT NULL AND visitor_score IS NOT NULL""").fetchall()
    scored, conceded = defaultdict(float), defaultdict(float)
    exp_scored, exp_conceded = defaultdict(float), defaultdict(float)
    home_goals, exp_home = defaultdict(float), defaultdict(float)
    for _, s, h, v, hs, vs in rows:
        fh, fv = fit[(s, h)], fit[(s, v)]
        lam_h = math.exp(fh.home_advantage + fh.attack - fv.defence)
        lam_v = math.exp(fv.attack - fh.defence)
        scored[(s, h)] += hs
        scored[(s, v)] += vs
        conceded[(s, h)] += vs
        conceded[(s, v)] += hs
        exp_scored[(s, h)] += lam_h
        exp_scored[(s, v)] += lam_v
        exp_conceded[(s, h)] += lam_v
        exp_conceded[(s, v)] += lam_h
        key = (s, fh.home_advantage)
        home_goals[key] += hs
        exp_home[key] += lam_h
    for k in scored:
        assert exp_scored[k] == pytest.approx(scored[k], rel=1e-6, abs=1e-6)
        assert exp_conceded[k] == pytest.approx(conceded[k], rel=1e-6, abs=1e-6)
    for k in home_goals:
        assert exp_home[k] == pytest.approx(home_goals[k], rel=1e-6)
