"""Season, stadium, state, coach, formation and kickoff summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import (is_blank, is_known_coach, season_of,
                                         total_goals, trim_spaces, win_draw_loss)
from touchline.operators.matches import team_sides


def season_summary(m: DataFrame) -> DataFrame:
    """Per season: matches, goals, mean goals and the shares of home wins,
    draws and away wins by score."""
    hs, vs = F.col("home_score"), F.col("visitor_score")
    return (m.groupBy(season_of("match_date").alias("season"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum(total_goals()).cast("bigint").alias("goals"),
                 F.count_if(hs > vs).alias("_home"), F.count_if(hs == vs).alias("_draw"),
                 F.count_if(hs < vs).alias("_away"))
            .select("season", "matches", "goals",
                    (F.col("goals") / F.col("matches")).alias("avg_goals"),
                    (F.col("_home") / F.col("matches")).alias("home_win_share"),
                    (F.col("_draw") / F.col("matches")).alias("draw_share"),
                    (F.col("_away") / F.col("matches")).alias("away_win_share")))


def stadium_season_usage(m: DataFrame) -> DataFrame:
    """Matches and mean goals per stadium (surrounding spaces removed) and season."""
    return (m.groupBy(trim_spaces("stadium").alias("stadium"),
                      season_of("match_date").alias("season"))
            .agg(F.count(F.lit(1)).alias("matches"), F.avg(total_goals()).alias("avg_goals")))


def state_summary(m: DataFrame) -> DataFrame:
    """Per team state: distinct teams, appearances, results and goals scored.
    Appearances without a state are left out."""
    s = team_sides(m.select("home_team", "visitor_team", "home_score", "visitor_score",
                            "home_state", "visitor_state"), side_attrs=["state"])
    return (s.where(~is_blank("state"))
            .groupBy("state")
            .agg(F.count_distinct("team").alias("teams"),
                 F.count(F.lit(1)).alias("appearances"), *win_draw_loss(),
                 F.sum("goals_for").cast("bigint").alias("goals_for"))
            .select("state", "teams", "appearances", "wins", "draws", "losses", "goals_for"))


def derby_stats_by_season(m: DataFrame) -> DataFrame:
    """Per season and state: goals, games and mean goals of same-state matches."""
    d = m.where((F.col("home_state") == F.col("visitor_state")) & (F.col("home_state") != ""))
    return (d.groupBy(season_of("match_date").alias("season"), F.col("home_state").alias("state"))
            .agg(F.sum(total_goals()).cast("bigint").alias("goals"),
                 F.count(F.lit(1)).alias("games"))
            .withColumn("avg_goals", F.col("goals") / F.col("games")))


def coach_records(m: DataFrame) -> DataFrame:
    """Career record by score of every known coach, and the teams they coached."""
    s = team_sides(m.select("home_team", "visitor_team", "home_score", "visitor_score",
                            "home_coach", "visitor_coach"), side_attrs=["coach"])
    return (s.where(is_known_coach("coach"))
            .groupBy("coach")
            .agg(F.count(F.lit(1)).alias("games"), *win_draw_loss(),
                 F.count_distinct("team").alias("teams")))


def coach_tenures(m: DataFrame) -> DataFrame:
    """First and last match date and number of matches per known (coach, team)."""
    s = team_sides(m.select("match_date", "home_team", "visitor_team", "home_score",
                            "visitor_score", "home_coach", "visitor_coach"),
                   keep=["match_date"], side_attrs=["coach"])
    return (s.where(is_known_coach("coach"))
            .groupBy("coach", "team")
            .agg(F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"),
                 F.count(F.lit(1)).alias("games")))


def coach_turnover(m: DataFrame) -> DataFrame:
    """Distinct known coaches per team and season, and matches with an unknown coach."""
    s = team_sides(m.select(season_of("match_date").alias("season"), "home_team",
                            "visitor_team", "home_score", "visitor_score", "home_coach",
                            "visitor_coach"), keep=["season"], side_attrs=["coach"])
    known = is_known_coach("coach")
    return s.groupBy("season", "team").agg(
        F.count_distinct(F.when(known, F.col("coach"))).alias("coaches"),
        F.count_if(~known).alias("unknown_matches"))


def formation_outcomes(m: DataFrame) -> DataFrame:
    """Per formation text (trimmed): appearances, results and goals."""
    s = team_sides(m.select("home_team", "visitor_team", "home_score", "visitor_score",
                            "home_formation", "visitor_formation"), side_attrs=["formation"])
    s = s.withColumn("formation", trim_spaces("formation")).where(~is_blank("formation"))
    return (s.groupBy("formation")
            .agg(F.count(F.lit(1)).alias("appearances"), *win_draw_loss(),
                 F.sum("goals_for").cast("bigint").alias("goals_for"),
                 F.sum("goals_against").cast("bigint").alias("goals_against")))


def kickoff_outcomes(m: DataFrame) -> DataFrame:
    """Per exact kickoff text (null is its own group): matches, mean goals and
    the share won by the home side."""
    return (m.groupBy("kickoff")
            .agg(F.count(F.lit(1)).alias("matches"), F.avg(total_goals()).alias("avg_goals"),
                 F.avg(F.when(F.col("home_score") > F.col("visitor_score"), 1.0).otherwise(0.0))
                 .alias("home_win_share")))


def scoreline_frequency(m: DataFrame) -> DataFrame:
    """How often each final score occurs and its share of all matches.

    The total is a one-row aggregate joined back, so no window runs over the
    whole table."""
    per_score = m.groupBy("home_score", "visitor_score").agg(F.count(F.lit(1)).alias("matches"))
    # A single-row total, attached by a broadcast join on a constant key.
    total = m.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return (per_score.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select("home_score", "visitor_score", "matches",
                    (F.col("matches") / F.col("_total")).alias("share")))


def biggest_wins(m: DataFrame, top: int = 10) -> DataFrame:
    """Each season's most lopsided results by goal margin, keeping every match
    with fewer than ``top`` matches of its season strictly above it.

    The cut is found on a histogram of (season, margin) counts, which is
    bounded by the range of margins, and joined back: no window sorts a
    season's matches."""
    s = m.select("match_id", season_of("match_date").alias("season"), "home_team",
                 "visitor_team", "home_score", "visitor_score",
                 F.abs(F.col("home_score") - F.col("visitor_score")).alias("margin"))
    hist = s.groupBy("season", "margin").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("season").orderBy(F.col("margin").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    kept = (hist.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))
            .where(F.col("_above") < top).select("season", "margin"))
    return s.join(kept, ["season", "margin"], "left_semi").select(
        "season", "match_id", "home_team", "visitor_team", "home_score", "visitor_score", "margin")


def home_advantage_by_season(m: DataFrame) -> DataFrame:
    """Per season: matches, the home win share minus the away win share, and
    the mean goal difference from the home side's view (by score)."""
    hs, vs = F.col("home_score"), F.col("visitor_score")
    return (m.groupBy(season_of("match_date").alias("season"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(hs > vs).alias("_home"), F.count_if(hs < vs).alias("_away"),
                 F.avg(hs - vs).alias("home_goal_difference"))
            .select("season", "matches",
                    ((F.col("_home") - F.col("_away")) / F.col("matches")).alias("home_advantage"),
                    "home_goal_difference"))
