"""Standings through the rounds of a season.

Matches are first aggregated per (season, team, round), so every window
below runs over at most one row per round of one team's season, never over
raw matches; positions use the histogram ranking of
``touchline.functions.ranking``, so no task holds a whole season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import season_of
from touchline.functions.joins import join_small
from touchline.functions.ranking import competition_rank
from touchline.operators.matches import team_sides


def _per_round(m: DataFrame) -> DataFrame:
    s = team_sides(m.where(F.col("round").isNotNull())
                   .select(season_of("match_date").alias("season"), "round", "home_team",
                           "visitor_team", "home_score", "visitor_score"),
                   keep=["season", "round"])
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return s.groupBy("season", "team", "round").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)).cast("bigint").alias("points"),
        F.sum(gf - ga).cast("bigint").alias("goal_difference"),
        F.sum(gf).cast("bigint").alias("goals_for"))


def cumulative_points_by_round(m: DataFrame) -> DataFrame:
    """Running games and points of each team through the rounds it played."""
    upto = Window.partitionBy("season", "team").orderBy("round") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = _per_round(m)
    return r.select("season", "team", "round",
                    F.sum("games").over(upto).alias("games"),
                    F.sum("points").over(upto).alias("points"))


def position_by_round(m: DataFrame) -> DataFrame:
    """Every team's position after each round of its season (from its first
    round on, whether or not it played that round)."""
    # Read by two branches below: materialised once.
    r = _per_round(m).checkpoint()
    rounds = r.select("season", F.col("round").alias("at")).distinct().checkpoint()
    by_round = Window.partitionBy("season", "team").orderBy("round")
    upto = by_round.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = r.select("season", "team", "round", F.lead("round").over(by_round).alias("next_round"),
                       *[F.sum(c).over(upto).cast("bigint").alias(c) for c in ("points", "goal_difference", "goals_for")])
    # Totals stand until the team's next round.  The (season, round) pairs are
    # few; after a size check they are broadcast, so the season-keyed join does
    # not shuffle every team of a season to one task.
    stands = (F.col("at") >= F.col("round")) & (F.col("next_round").isNull() | (F.col("at") < F.col("next_round")))
    totals = (join_small(running, rounds, "season").where(stands)
              .select("season", F.col("at").alias("round"), "team", "points", "goal_difference", "goals_for"))
    ranked = competition_rank(
        totals, ["season", "round"],
        [("points", True), ("goal_difference", True), ("goals_for", True)], "position")
    return ranked.select("season", "round", "team", "points", "goal_difference", "position")
