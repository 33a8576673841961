"""When a championship was decided.

After a day a rival can still reach its points so far and three more for each
match left.  That bound never rises, and a champion's points never fall.  So each
rival is out of reach from some day on, and the title is decided on the last of
these days.

No rival ends below its own bound, so nothing is decided before the champion has
more points than the best rival ends with.  Final points alone give that day, and
only matches after it are followed day by day: those in which a rival that was
still in reach falls behind.  The champion's path through a season is a few dozen
numbers; every other team is held against it on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import points, season_of, win_draw_loss
from touchline.functions.joins import join_small
from touchline.operators.matches import team_sides, with_season
from touchline.operators.standings import season_records, season_standings


def team_paths(m: DataFrame) -> DataFrame:
    """Per season, team and day played: points and matches left at its end, and
    the team's matches and points in all, counting only the matches of ``m``."""
    sides = team_sides(m.withColumn("season", season_of("match_date")), keep=["season", "match_date"])
    days = (sides.groupBy("season", "team", "match_date").agg(F.count("*").alias("games"), *win_draw_loss())
            .select("season", "team", "match_date", "games", points().alias("won")))
    team = Window.partitionBy("season", "team")
    so_far = team.orderBy("match_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("season", "team", "match_date", F.sum("won").over(so_far).alias("points"),
                       (F.sum("games").over(team) - F.sum("games").over(so_far)).alias("left"),
                       F.sum("games").over(team).alias("games"), F.sum("won").over(team).alias("total"))


def sole_champions(standings: DataFrame) -> DataFrame:
    """season and team where one team alone ends with the most points."""
    final = standings.groupBy("season", "points").agg(F.count("*").alias("n"), F.min("team").alias("team"))
    return (final.groupBy("season").agg(F.max_by(F.struct("n", "team"), "points").alias("top"))
            .where("top.n = 1").select("season", "top.team"))


def _first_day_above(bound: Column) -> Column:
    """The first day at whose end the champion had more points than ``bound``."""
    return F.array_min(F.transform(F.filter("path", lambda p: p["points"] > bound), lambda p: p["match_date"]))


def title_clinch_dates(m: DataFrame) -> DataFrame:
    """The first day at whose end one team had more points than any other could
    still reach; a season that ends level on top has no row.  ``m`` has one row
    per played match. -> season, team, clinch_date, points, matches_left"""
    m = with_season(m.select("match_date", "home_team", "visitor_team", "home_score", "visitor_score")).checkpoint()
    final = season_standings(season_records(m)).select("season", "team", "points").checkpoint()
    champions = sole_champions(final).withColumnRenamed("team", "champion").checkpoint()
    best = (join_small(final, champions, "season").where("team <> champion")
            .groupBy("season", "champion").agg(F.max("points").alias("best_rival")).checkpoint())
    own = join_small(m, best, "season").where("champion in (home_team, visitor_team)")
    path = join_small(team_paths(own), best, "season").where("team = champion").groupBy("season", "champion", "best_rival").agg(
        F.collect_list(F.struct("match_date", "points", "left")).alias("path"))
    path = path.withColumn("ahead", _first_day_above(F.col("best_rival"))).checkpoint()
    late = team_paths(join_small(m, path.select("season", "ahead"), "season").where("match_date > ahead"))
    rivals = join_small(late, path, "season").where("team <> champion").join(
        final.withColumnRenamed("points", "final"), ["season", "team"])
    # A rival can reach its final points and those it has yet to drop: from each of its late days on, and before them.
    bounds = rivals.select("season", "team", "path", F.inline(F.array(
        F.struct(F.col("match_date").alias("since"),
                 (F.col("final") + 3 * F.col("left") - (F.col("total") - F.col("points"))).alias("bound")),
        F.struct(F.col("ahead").alias("since"), (F.col("final") + 3 * F.col("games") - F.col("total")).alias("bound")))))
    day = _first_day_above(F.col("bound"))
    safe = bounds.groupBy("season", "team").agg(F.min(F.when(day.isNotNull(), F.greatest("since", day))).alias("safe"))
    decided = join_small(path, safe.groupBy("season").agg(F.max("safe").alias("safe")).checkpoint(), "season", "left")
    then = F.array_max(F.filter("path", lambda p: p["match_date"] <= F.col("clinch_date")))
    return decided.withColumn("clinch_date", F.greatest("ahead", "safe")).select(
        "season", F.col("champion").alias("team"), "clinch_date", then["points"].alias("points"), then["left"].alias("matches_left"))
