"""Plan shape: reports read only the columns they need, push the played
filter into the scan, run no Python per row, and the one-scan job reads its
input once."""

from __future__ import annotations

import re

import pytest

from touchline.functions.ranking import rows_strictly_after
from touchline.operators import rounds, standings
from touchline.plans import match_reports
from touchline.sources.match_lines import load_match_lines
from touchline.sources.tables import distinct_matches, match_lines, match_results, played_matches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _season_totals(spark, data_dir):
    """The per-team season totals a league table ranks (read before ranking)."""
    cols = ["match_date", "home_team", "visitor_team", "home_score", "visitor_score"]
    return standings.season_table_totals(played_matches(match_results(spark, data_dir), cols))


BUILDERS = {"season_totals": _season_totals,
            **{q: getattr(match_reports, q) for q in
               ["season_summary", "coach_head_to_head", "goal_balance", "biggest_wins", "state_summary"]}}


@pytest.mark.parametrize("query", sorted(BUILDERS))
def test_scan_is_pruned_and_filtered(spark, sf0001, query):
    plan = _plan(BUILDERS[query](spark, sf0001))
    assert "PushedFilters: [IsNotNull(home_score), IsNotNull(visitor_score)" in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans
    for columns in scans:
        assert "kickoff" not in columns and "home_formation" not in columns
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_line_parser_splits_each_line_once(spark, sf0001):
    plan = _plan(load_match_lines(match_lines(spark, sf0001)))
    # Each branch of the quote test cuts a line once.
    assert plan.count("split(") == 1 and plan.count("regexp_extract_all(") == 1
    assert "PythonUDF" not in plan


def test_rows_after_are_counted_in_one_pass(spark):
    rows = [(g, i * 7 % 5, i % 3) for g in range(2) for i in range(20)]
    df = spark.createDataFrame(rows, "g int, a int, b int")
    got = rows_strictly_after(df, ["g"], [("a", True), ("b", False)], "after")
    want = [(g, a, b, sum(h == g and (-c, d) > (-a, b) for h, c, d in rows)) for g, a, b in rows]
    assert sorted(tuple(r) for r in got.select("g", "a", "b", "after").collect()) == sorted(want)
    assert "unboundedfollowing" not in _plan(got).lower()


def test_positions_follow_from_one_shuffle_of_the_rounds(spark, sf0001, monkeypatch):
    monkeypatch.setattr(rounds, "competition_rank", lambda totals, by, order, name: totals.selectExpr("*", f"1 AS {name}"))
    cols = ["round", "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]
    totals = rounds.position_by_round(played_matches(match_results(spark, sf0001), cols))
    assert totals.count() and _plan(totals).count("Exchange hashpartitioning") == 1
