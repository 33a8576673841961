"""Title races, divisions, match sheets, versions and the daily refresh, against
results worked out by hand.  All matches are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same
from touchline.operators import sheets, title_race
from touchline.operators.divisions import division_moves
from touchline.plans import match_reports, match_sheets, refresh
from touchline.sources.tables import distinct_matches, match_results

RESULTS = "match_id int, match_date string, home_team string, visitor_team string, home_score int, visitor_score int"


def _matches(spark, *rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], RESULTS)
    return df.withColumn("match_date", df.match_date.cast("date"))


def test_title_is_open_while_a_lower_team_can_still_catch_up(spark):
    # After day 3 A has 9, B 3 with none left and C 0 with four left: C, the last, holds the title open.
    m = _matches(spark, *[("2010-01-0%d" % d, "A", "B", 1, 0) for d in (1, 2, 3)], ("2010-01-04", "B", "D", 1, 0),
                 *[("2010-02-0%d" % d, "C", "D", *s) for d, s in ((1, (1, 0)), (2, (0, 0)), (3, (2, 0)), (4, (1, 1)))],
                 # 2011 ends level; in 2012 the champion is the last to play.
                 ("2011-01-01", "A", "B", 1, 1),
                 ("2012-01-01", "B", "C", 0, 0), ("2012-01-02", "A", "D", 1, 0), ("2012-01-03", "A", "D", 0, 3),
                 ("2012-01-04", "D", "B", 0, 0))
    got = title_race.title_clinch_dates(m).collect()
    # C can reach 12, then 12, 10 after the draw, 10, 8: A's 9 are enough on the last day only.
    assert sorted((r.season, r.team, str(r.clinch_date), r.points, r.matches_left) for r in got) == [
        (2010, "A", "2010-02-04", 9, 0), (2012, "D", "2012-01-04", 4, 0)]


def test_title_needs_only_the_matches_that_can_still_decide_it(spark, monkeypatch):
    # A leads from the start; B ends with 3 points, so A is ahead of every final total after its second win.
    # C could still catch up then, until it draws for the second time.
    early = [("2010-01-01", "A", "B", 1, 0), ("2010-01-01", "B", "D", 1, 0), ("2010-01-01", "D", "E", 0, 0),
             ("2010-01-02", "A", "D", 1, 0), ("2010-01-02", "E", "D", 0, 0)]
    late = [("2010-01-04", "C", "B", 0, 0), ("2010-01-05", "C", "B", 0, 0), ("2010-01-06", "D", "C", 0, 0)]
    m = _matches(spark, *early, *late)
    followed, paths = [], title_race.team_paths
    monkeypatch.setattr(title_race, "team_paths", lambda part: followed.append(part.count()) or paths(part))
    assert [(r.team, str(r.clinch_date), r.points, r.matches_left) for r in title_race.title_clinch_dates(m).collect()] == [
        ("A", "2010-01-05", 6, 0)]
    assert followed == [2, 3]        # those of the champion, and the late ones


def test_title_with_unknown_teams_and_days_or_without_rivals(spark):
    m = _matches(spark, ("2010-01-01", "A", "B", 1, 0), ("2010-01-01", "A", "B", 1, 0), ("2010-01-03", "B", None, 0, 0),
                 # Without a date, a known rival or a known champion a season has no title.
                 (None, "A", "B", 1, 0), ("2011-01-01", "A", None, 1, 0), ("2012-01-01", None, "A", 1, 0), ("2013-01-01", "A", "A", 1, 0))
    assert [(r.season, r.team, str(r.clinch_date), r.points, r.matches_left)
            for r in title_race.title_clinch_dates(m).collect()] == [(2010, "A", "2010-01-01", 6, 0)]
    assert title_race.title_clinch_dates(m.limit(0)).isEmpty()


def _league(year, groups, order):
    """Every pair of a group meets once; the earlier name in ``order`` wins."""
    return [(f"{year}-05-01", a, b, 1, 0) if order.index(a) < order.index(b) else (f"{year}-05-01", a, b, 0, 1)
            for g in groups for i, a in enumerate(g) for b in g[i + 1:]]


def test_promotion_relegation_and_moves_without_direction(spark):
    a, b = "ABCDE", "PQRST"
    moved_a, moved_b = "ABCDP", "EQRST"
    m = _matches(spark, *_league(2003, [a, b], a + b), *_league(2004, [moved_a, moved_b], a + b),
                 # In 2005 all of the first group are level, and C, who changes places with Q, is level too.
                 *[(f"2005-05-01", x, y, None, None) for i, x in enumerate(moved_a) for y in moved_a[i + 1:]],
                 *_league(2005, [moved_b], a + b),
                 *_league(2006, ["ABDPQ", "CERST"], a + b))
    got = {tuple(r) for r in division_moves(m.union(m), m.dropna()).collect()}
    assert got == {(2004, "E", "A", "E", "relegation"), (2004, "P", "P", "A", "promotion"),
                   (2006, "C", "A", "C", None), (2006, "Q", "E", "A", "promotion")}


SHEETS = ("match_id int, match_date string, home_team string, visitor_team string, home_score int, visitor_score int, "
          "referee string, attendance int, cards array<struct<side: string, shirt: int, minute: int, card: string>>")
Y, R = ("home", 4, 10, "yellow"), ("visitor", None, 20, "red")


@pytest.fixture
def sheet_rows(spark):
    rows = [(1, "2003-05-01", "A", "B", 2, 0, "Ref", 100, [Y, Y, R, None, ("bench", 1, 1, "red"), ("home", 1, 1, "green")]),
            (2, "2003-05-02", "B", "A", 0, 0, "Ref", 0, []), (3, "2003-05-03", "C", "A", 1, 0, "Ref", None, None),
            (4, "2003-05-04", "C", "D", None, None, None, 7, [])]
    return spark.createDataFrame(rows + rows[:2], SHEETS)


def test_cards_inside_lists(spark, sheet_rows):
    assert sorted(map(tuple, sheets.discipline_table(sheet_rows).collect())) == [
        (2003, "A", 2, 2, 0, 3), (2003, "B", 2, 0, 1, 4), (2003, "C", 1, 0, 0, 1), (2003, "D", 1, 0, 0, 1)]
    assert [tuple(r) for r in sheets.referee_records(sheet_rows).collect()] == [("Ref", 2, 2, 1, 1, 1.5, 0.5)]


def test_closed_gates_count_and_unknown_crowds_do_not(spark, sheet_rows):
    assert sorted(map(tuple, sheets.home_crowds(sheet_rows).collect())) == [
        (2003, "A", 1, 100, 100.0, 100), (2003, "B", 1, 0, 0.0, 0), (2003, "C", 1, 7, 7.0, 7)]


LINE = "{},1,05/06/2011,16:00,{},{},4-4-2,4-4-2,C,D,A,S,{},{},SP,RJ"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("plan, query", [
    (match_reports, "title_clinch_dates"), (match_sheets, "division_moves"), (match_sheets, "discipline_table"),
    (match_sheets, "referee_records"), (match_sheets, "attendance_report")])
def test_reports_match_sql(spark, data_root, folder, plan, query):
    assert_same(getattr(plan, query)(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", getattr(plan, f"{query.upper()}_SQL"))
