"""Scalar column expressions used across the reports.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schema import DRAW, UNKNOWN_COACH


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of(date: str | Column = "match_date") -> Column:
    """The calendar year of a match date; seasons crossing New Year split."""
    return F.year(col(date)).cast("int")


def total_goals(home: str | Column = "home_score",
                visitor: str | Column = "visitor_score") -> Column:
    return col(home) + col(visitor)


def is_known_coach(c: str | Column) -> Column:
    """A coach is known when not null, not empty and not the one-space sentinel."""
    c = col(c)
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit(UNKNOWN_COACH))


def is_decided(winner: str | Column = "winner") -> Column:
    """The winner text names a side (it is not the draw sentinel)."""
    return col(winner) != F.lit(DRAW)


def is_blank(c: str | Column) -> Column:
    """Null or empty text."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def result_letter(goals_for: str | Column = "goals_for",
                  goals_against: str | Column = "goals_against") -> Column:
    """'W', 'D' or 'L' by score; null when either score is null."""
    gf, ga = col(goals_for), col(goals_against)
    return F.when(gf > ga, "W").when(gf < ga, "L").when(gf == ga, "D")


def points(wins: str | Column = "wins", draws: str | Column = "draws") -> Column:
    """Three points a win, one a draw."""
    return F.lit(3) * col(wins) + col(draws)


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint."""
    return F.count_if(cond)


def win_draw_loss(goals_for: str = "goals_for", goals_against: str = "goals_against") -> list[Column]:
    """The wins, draws and losses aggregates of a set of appearances."""
    gf, ga = F.col(goals_for), F.col(goals_against)
    return [
        count_when(gf > ga).alias("wins"),
        count_when(gf == ga).alias("draws"),
        count_when(gf < ga).alias("losses"),
    ]


def trim_spaces(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
