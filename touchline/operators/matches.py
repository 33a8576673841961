"""Match-level filters and reshapes shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import (is_decided, result_letter, season_of,
                                         total_goals)
from touchline.schema import UNKNOWN_COACH


def decided_matches(m: DataFrame) -> DataFrame:
    """Matches whose winner text is not the draw sentinel."""
    return m.where(is_decided("winner"))


def coached_matches(m: DataFrame) -> DataFrame:
    """Matches where neither coach is the one-space 'unknown' sentinel.
    An empty coach field is an ordinary coach named ''."""
    return m.where((F.col("home_coach") != UNKNOWN_COACH) & (F.col("visitor_coach") != UNKNOWN_COACH))


def derby_matches(m: DataFrame) -> DataFrame:
    """Matches between two teams of the same, non-empty state."""
    return m.where((F.col("home_state") == F.col("visitor_state")) & (F.col("home_state") != ""))


def with_total_goals(m: DataFrame) -> DataFrame:
    return m.withColumn("total_goals", total_goals())


def with_season(m: DataFrame) -> DataFrame:
    return m.withColumn("season", season_of("match_date"))


def _q(name: str) -> str:
    return f"`{name}`"


def team_sides(m: DataFrame, keep: list[str] | None = None,
               side_attrs: list[str] | None = None) -> DataFrame:
    """Unpivot each match into two rows, one from each team's side.

    Output columns: the ``keep`` columns of the match, then ``side`` ('home' or
    'away'), ``team``, ``opponent``, ``goals_for``, ``goals_against`` and, for
    each name in ``side_attrs`` (e.g. 'coach', 'state', 'formation'), that
    side's value of ``home_<name>`` / ``visitor_<name>``.

    One ``stack`` generator produces both rows from a single scan.
    """
    keep = list(keep or [])
    side_attrs = list(side_attrs or [])
    home = ["'home'", "home_team", "visitor_team", "home_score", "visitor_score"] + \
        [f"home_{a}" for a in side_attrs]
    away = ["'away'", "visitor_team", "home_team", "visitor_score", "home_score"] + \
        [f"visitor_{a}" for a in side_attrs]
    names = ["side", "team", "opponent", "goals_for", "goals_against"] + side_attrs
    stack = (f"stack(2, {', '.join(_q(c) if not c.startswith(chr(39)) else c for c in home)}, "
             f"{', '.join(_q(c) if not c.startswith(chr(39)) else c for c in away)}) "
             f"AS ({', '.join(names)})")
    return m.selectExpr(*[_q(c) for c in keep], stack)


def team_appearances(m: DataFrame) -> DataFrame:
    """One row per team per match from that team's side, for team-level reports.

    Columns: match_id, side, season, match_date, team, opponent, coach, state,
    goals_for, goals_against, result ('W', 'D', 'L'; null when a score is null).
    Exactly two rows per match of ``m``.
    """
    sides = team_sides(m, keep=["match_id", "match_date"], side_attrs=["coach", "state"])
    return sides.select(
        "match_id", "side", season_of("match_date").alias("season"), "match_date",
        "team", "opponent", "coach", "state", "goals_for", "goals_against",
        result_letter("goals_for", "goals_against").alias("result"),
    )
