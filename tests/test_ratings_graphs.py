"""Ratings and graph algorithms against plain-Python brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from touchline.plans import ratings as R

PLAYED = ("SELECT DISTINCT match_id, match_date, home_team, visitor_team, home_score, visitor_score "
          "FROM '{d}/match_results.parquet' WHERE home_score IS NOT NULL AND visitor_score IS NOT NULL")


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def played(odd):
    return duckdb.sql(PLAYED.format(d=odd)).fetchall()


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        find(a), find(b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_played_components(spark, odd):
    pairs = duckdb.sql(f"SELECT DISTINCT home_team, visitor_team FROM '{odd}/match_results.parquet'").fetchall()
    want = _union_find(pairs)
    got = {r.team: (r.component, r.group_size) for r in R.played_components(spark, odd).collect()}
    assert got == want


def test_elo(spark, odd, played):
    ratings, games, peak, before = {}, defaultdict(int), {}, {}
    for mid, d, h, v, hs, vs in sorted(played, key=lambda r: (r[1], r[0])):
        rh, rv = ratings.get(h, 1500.0), ratings.get(v, 1500.0)
        e = 1 / (1 + 10 ** ((rv - rh) / 400))
        s = 1.0 if hs > vs else 0.5 if hs == vs else 0.0
        before[mid] = (rh, rv)
        ratings[h], ratings[v] = rh + 20 * (s - e), rv - 20 * (s - e)
        for t in (h, v):
            games[t] += 1
            peak[t] = max(peak.get(t, -math.inf), ratings[t])
    got = {r.team: r for r in R.elo_ratings(spark, odd).collect()}
    assert set(got) == set(ratings)
    for t, r in got.items():
        assert r.rating == pytest.approx(ratings[t], abs=1e-9)
        assert r.peak == pytest.approx(peak[t], abs=1e-9)
        assert r.games == games[t]
    assert np.mean([r.rating for r in got.values()]) == pytest.approx(1500.0, abs=1e-9)
    upsets = {}
    for mid, d, h, v, hs, vs in played:
        if hs == vs:
            continue
        rh, rv = before[mid]
        wr, lr = (rh, rv) if hs > vs else (rv, rh)
        if lr - wr >= 200:
            upsets[mid] = (wr, lr)
    got_u = {r.match_id: (r.winner_rating, r.loser_rating) for r in R.elo_upsets(spark, odd).collect()}
    assert set(got_u) == set(upsets)
    for k, (wr, lr) in upsets.items():
        assert got_u[k] == pytest.approx((wr, lr), abs=1e-9)


def test_pagerank(spark, odd, played):
    teams = sorted({t for r in played for t in (r[2], r[3])})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for _, _, h, v, hs, vs in played:
        if hs != vs:
            loser, winner = (h, v) if hs < vs else (v, h)
            w[idx[winner], idx[loser]] += 1
    out = w.sum(axis=0)
    p = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = p[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (w @ np.where(out > 0, p / np.where(out > 0, out, 1), 0) + dangling / n)
        if np.abs(nxt - p).sum() < 1e-15:
            p = nxt
            break
        p = nxt
    got = {r.team: r for r in R.team_strength_rank(spark, odd).collect()}
    assert sum(r.score for r in got.values()) == pytest.approx(1.0, abs=1e-12)
    for t, r in got.items():
        assert r.score == pytest.approx(p[idx[t]], rel=1e-9, abs=1e-12)
        assert r.score_rank == 1 + sum(1 for o in got.values() if o.score > r.score)


def test_massey(spark, odd, played):
    by_season = defaultdict(list)
    for _, d, h, v, hs, vs in played:
        by_season[d.year].append((h, v, hs - vs))
    got = {(r.season, r.team): r for r in R.massey_ratings(spark, odd).collect()}
    want_keys = set()
    for season, ms in by_season.items():
        comps = _union_find([(h, v) for h, v, _ in ms])
        for comp in {c for c, _ in comps.values()}:
            teams = sorted(t for t, (c, _) in comps.items() if c == comp)
            idx = {t: i for i, t in enumerate(teams)}
            rows = [(idx[h], idx[v], m) for h, v, m in ms if h in idx]
            a = np.zeros((len(rows) + 1, len(teams)))
            b = np.zeros(len(rows) + 1)
            for k, (i, j, m) in enumerate(rows):
                a[k, i], a[k, j], b[k] = 1, -1, m
            a[-1, :] = 1
            s = np.linalg.lstsq(a, b, rcond=None)[0]
            for t in teams:
                want_keys.add((season, t))
                assert got[(season, t)].rating == pytest.approx(100 + s[idx[t]], abs=1e-7)
            assert np.mean([got[(season, t)].rating for t in teams]) == pytest.approx(100, abs=1e-9)
    assert set(got) == want_keys


def test_approximations(spark, odd):
    exact_coaches = dict(duckdb.sql(f"""
        WITH m AS (SELECT DISTINCT * FROM '{odd}/match_results.parquet'),
        c AS (SELECT year(match_date) s, home_coach c FROM m UNION ALL SELECT year(match_date), visitor_coach FROM m)
        SELECT s, count(DISTINCT c) FILTER (WHERE c IS NOT NULL AND c NOT IN ('', ' ')) FROM c GROUP BY s""").fetchall())
    got = {r.season: r.coaches for r in R.approx_distinct_coaches_per_season(spark, odd).collect()}
    assert set(got) == set(exact_coaches)
    for s, n in exact_coaches.items():
        assert abs(got[s] - n) <= 0.05 * n
    exact_pairs = dict(duckdb.sql(f"""
        WITH m AS (SELECT DISTINCT * FROM '{odd}/match_results.parquet')
        SELECT year(match_date), count(DISTINCT (least(home_team, visitor_team), greatest(home_team, visitor_team)))
        FROM m GROUP BY 1""").fetchall())
    got = {r.season: r.pairs for r in R.approx_distinct_team_pairs_per_season(spark, odd).collect()}
    for s, n in exact_pairs.items():
        assert abs(got[s] - n) <= 0.05 * n
    goals = defaultdict(list)
    for st, g in duckdb.sql(f"""
        SELECT regexp_replace(stadium, '^\\s+|\\s+$', '', 'g'), home_score + visitor_score
        FROM (SELECT DISTINCT * FROM '{odd}/match_results.parquet')
        WHERE home_score IS NOT NULL AND visitor_score IS NOT NULL""").fetchall():
        goals[st].append(g)
    for r in R.approx_goal_quantiles_by_stadium(spark, odd).collect():
        vals = sorted(goals[r.stadium])
        n = len(vals)
        assert r.matches == n and r.median_goals <= r.p90_goals
        for q, v in ((0.5, r.median_goals), (0.9, r.p90_goals)):
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= tol for k in ranks)


def test_components_on_long_chain(spark):
    from touchline.operators.graph import connected_components
    # A 300-node path with names rising from one end, plus a separate pair:
    # label chains lead to the smallest name and pointer jumping shortens them.
    names = [f"n{i:04d}" for i in range(300)]
    edges = [(a, b) for a, b in zip(names, names[1:])] + [("x1", "x2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{n: "n0000" for n in names}, "x1": "x1", "x2": "x1"}
