"""Team records, season standings, league tables and champions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import points, season_of, win_draw_loss
from touchline.functions.ranking import competition_rank, rows_strictly_after
from touchline.operators.matches import team_sides

# Ordering of a league table: points, then goal difference, then goals scored.
TABLE_ORDER = [("points", True), ("goal_difference", True), ("goals_for", True)]


def team_records(m: DataFrame) -> DataFrame:
    """All-time record per team, home and away, outcomes by score.
    -> team, goals, games, wins, losses, draws"""
    s = team_sides(m.select("home_team", "visitor_team", "home_score", "visitor_score"))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return s.groupBy("team").agg(
        F.sum(gf).cast("bigint").alias("goals"), F.count(F.lit(1)).alias("games"),
        F.count_if(gf > ga).alias("wins"), F.count_if(gf < ga).alias("losses"),
        F.count_if(gf == ga).alias("draws"))


def season_records(m: DataFrame) -> DataFrame:
    """The record per calendar-year season and team, without goals.
    -> season, team, games, wins, losses, draws"""
    s = team_sides(m.select(season_of("match_date").alias("season"), "home_team",
                            "visitor_team", "home_score", "visitor_score"), keep=["season"])
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return s.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(gf > ga).alias("wins"), F.count_if(gf < ga).alias("losses"),
        F.count_if(gf == ga).alias("draws"))


def team_stats(records: DataFrame) -> DataFrame:
    """From team records: wins minus losses, and wins as a percentage of games
    (divided first, then multiplied by 100).  Extra key columns of ``records``
    (such as path and line_no) are kept in front.
    -> ..., team, goals, games, win_balance, win_rate"""
    extra = [c for c in records.columns
             if c not in ("team", "goals", "games", "wins", "losses", "draws")]
    return records.select(
        *extra, "team", "goals", "games",
        (F.col("wins") - F.col("losses")).alias("win_balance"),
        (F.col("wins") / F.col("games") * 100).alias("win_rate"))


def season_standings(records: DataFrame) -> DataFrame:
    """Season records scored three points a win and one a draw; every team kept.
    -> ..., season, team, games, wins, losses, draws, points"""
    return records.withColumn("points", points("wins", "draws").cast("bigint"))


def champions(standings: DataFrame) -> DataFrame:
    """Per season, every team whose points equal the season's greatest.
    -> season, team, points (one row per distinct triple)."""
    s = standings.select("season", "team", "points")
    best = s.groupBy("season").agg(F.max("points").alias("points"))
    return s.join(best, ["season", "points"], "left_semi").distinct() \
        .select("season", "team", "points")


def goal_balance(m: DataFrame) -> DataFrame:
    """Goals scored and conceded per team and their difference.
    -> team, goals_for, goals_against, goal_balance"""
    s = team_sides(m.select("home_team", "visitor_team", "home_score", "visitor_score"))
    return (s.groupBy("team")
            .agg(F.sum("goals_for").cast("bigint").alias("goals_for"),
                 F.sum("goals_against").cast("bigint").alias("goals_against"))
            .withColumn("goal_balance", F.col("goals_for") - F.col("goals_against")))


def season_table_totals(m: DataFrame) -> DataFrame:
    """Per season and team: games, wins, draws, losses, goals, difference, points."""
    s = team_sides(m.select(season_of("match_date").alias("season"), "home_team",
                            "visitor_team", "home_score", "visitor_score"), keep=["season"])
    return (s.groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("games"), *win_draw_loss(),
                 F.sum("goals_for").cast("bigint").alias("goals_for"),
                 F.sum("goals_against").cast("bigint").alias("goals_against"))
            .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
            .withColumn("points", points().cast("bigint")))


def league_table(m: DataFrame) -> DataFrame:
    """Each season's full table with competition positions (1, 2, 2, 4) by
    points, goal difference and goals scored."""
    t = season_table_totals(m)
    return competition_rank(t, ["season"], TABLE_ORDER, "position").select(
        "season", "team", "games", "wins", "draws", "losses", "goals_for",
        "goals_against", "goal_difference", "points", "position")


def season_champions(m: DataFrame) -> DataFrame:
    """Teams with the most points in each season, ties kept. -> season, team, points"""
    return champions(season_table_totals(m))


def champion_margin(m: DataFrame) -> DataFrame:
    """Per season: top points, number of leaders, best points below the top and
    the margin between them (null when every team is level).

    Teams are first counted per (season, points); the per-season list of
    distinct point totals is bounded by the points range, not by teams.
    """
    t = season_table_totals(m).select("season", "points")
    per_points = t.groupBy("season", "points").agg(F.count(F.lit(1)).alias("teams"))
    levels = per_points.groupBy("season").agg(
        F.sort_array(F.collect_list(F.struct("points", "teams")), asc=False).alias("levels"))
    top, second = F.element_at("levels", 1), F.try_element_at("levels", F.lit(2))
    return levels.select(
        "season", top["points"].alias("top_points"), top["teams"].alias("leaders"),
        second["points"].alias("second_points"),
        (top["points"] - second["points"]).alias("margin"))


def bottom_four(table: DataFrame) -> DataFrame:
    """Teams in the relegation zone: fewer than four teams of the season have a
    strictly worse position (ties can widen the zone). -> season, team, points, position"""
    worse = rows_strictly_after(table.select("season", "team", "points", "position"),
                                ["season"], [("position", False)], "_worse")
    return worse.where(F.col("_worse") < 4).select("season", "team", "points", "position")


def rank_change(table: DataFrame) -> DataFrame:
    """Final position against the previous season's, per team present in both."""
    cur = table.select("season", "team", "position")
    prev = table.select((F.col("season") + 1).alias("season"), "team",
                        F.col("position").alias("previous_position"))
    return (cur.join(prev, ["season", "team"])
            .withColumn("places_gained", F.col("previous_position") - F.col("position")))


def points_per_game_ranking(m: DataFrame, min_games: int = 38) -> DataFrame:
    """All-time points per game for teams with at least ``min_games`` matches,
    ranked (equal fractions share a rank)."""
    s = team_sides(m.select("home_team", "visitor_team", "home_score", "visitor_score"))
    t = (s.groupBy("team").agg(F.count(F.lit(1)).alias("games"), *win_draw_loss())
         .where(F.col("games") >= min_games)
         .select("team", "games", points().cast("bigint").alias("points"))
         .withColumn("points_per_game", F.col("points") / F.col("games")))
    return competition_rank(t, [], [("points_per_game", True)], "ppg_rank") \
        .select("team", "games", "points", "points_per_game", "ppg_rank")


def home_away_records(m: DataFrame) -> DataFrame:
    """Each team's record split into home and away matches (zeros where none)."""
    s = team_sides(m.select("home_team", "visitor_team", "home_score", "visitor_score"))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    home, away = F.col("side") == "home", F.col("side") == "away"
    return s.groupBy("team").agg(
        F.count_if(home).alias("home_games"), F.count_if(home & (gf > ga)).alias("home_wins"),
        F.count_if(home & (gf == ga)).alias("home_draws"), F.count_if(home & (gf < ga)).alias("home_losses"),
        F.count_if(away).alias("away_games"), F.count_if(away & (gf > ga)).alias("away_wins"),
        F.count_if(away & (gf == ga)).alias("away_draws"), F.count_if(away & (gf < ga)).alias("away_losses"))


def season_goal_records(m: DataFrame) -> DataFrame:
    """Per season and team: goals for and against, clean sheets, blanks."""
    s = team_sides(m.select(season_of("match_date").alias("season"), "home_team",
                            "visitor_team", "home_score", "visitor_score"), keep=["season"])
    return s.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        F.count_if(F.col("goals_for") == 0).alias("failed_to_score"))


def team_seasons_span(m: DataFrame) -> DataFrame:
    """First and last season, number of seasons and matches per team."""
    s = team_sides(m.select(season_of("match_date").alias("season"), "home_team",
                            "visitor_team", "home_score", "visitor_score"), keep=["season"])
    return s.groupBy("team").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"), F.count(F.lit(1)).alias("games"))
