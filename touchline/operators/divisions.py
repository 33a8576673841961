"""Promotion and relegation, seen from the groups of teams that play each other.

No column names a division.  The teams that are linked by a season's matches
form its groups, and a team that leaves most of its group behind has moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import points, season_of, win_draw_loss
from touchline.operators.graph import connected_components
from touchline.operators.matches import team_sides


def season_groups(matches: DataFrame) -> DataFrame:
    """The connected groups of all seasons at once: season, team, grp (the
    smallest team name of the group).  Unplayed matches link teams too."""
    ends = [F.struct(season_of("match_date").alias("season"), F.col(c).alias("team")).alias(n)
            for c, n in (("home_team", "src"), ("visitor_team", "dst"))]
    return connected_components(matches.select(*ends)).select("node.*", F.col("component.team").alias("grp"))


def season_points(matches: DataFrame) -> DataFrame:
    """Points of each team per season from one row per played match."""
    sides = team_sides(matches.withColumn("season", season_of("match_date")), keep=["season"])
    return (sides.groupBy("season", "team").agg(*win_draw_loss())
            .select("season", "team", points().alias("points")))


def half_of_group(groups: DataFrame) -> DataFrame:
    """Whether more teams of a team's group have fewer points or more: ``side`` is
    1, -1, or 0 when as many do.  Counts go by the distinct point totals."""
    totals = groups.groupBy("season", "grp", "points").agg(F.count("*").alias("n"))
    below = Window.partitionBy("season", "grp").orderBy("points")
    fewer = F.coalesce(F.sum("n").over(below.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    more = F.coalesce(F.sum("n").over(below.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    sides = totals.select("season", "grp", "points", F.signum(fewer - more).alias("side"))
    return groups.join(sides, ["season", "grp", "points"])


def division_moves(matches: DataFrame, played: DataFrame) -> DataFrame:
    """Teams of which fewer than half of last season's group still play among
    them.  ``matches`` may hold unplayed and repeated matches, ``played`` has one
    row per match with both scores.

    Teams of the old group that have left the league are not counted.  direction
    is 'promotion' if more of the old group had fewer points than had more,
    'relegation' if the reverse, null if as many did.
    -> season (the new one), team, old_group, new_group, direction"""
    groups = season_groups(matches).join(season_points(played), ["season", "team"], "left").fillna(0, ["points"]).checkpoint()
    old = half_of_group(groups).select((F.col("season") + 1).alias("season"), "team", F.col("grp").alias("old_group"), "side")
    both = old.join(groups.select("season", "team", F.col("grp").alias("new_group")), ["season", "team"]).checkpoint()
    together = both.groupBy("season", "old_group", "new_group").agg((F.count("*") - 1).alias("together"))
    mates = together.groupBy("season", "old_group").agg((F.sum(F.col("together") + 1) - 1).alias("mates"))
    return (both.join(together, ["season", "old_group", "new_group"]).join(mates, ["season", "old_group"])
            .where(2 * F.col("together") < F.col("mates"))
            .select("season", "team", "old_group", "new_group",
                    F.when(F.col("side") > 0, "promotion").when(F.col("side") < 0, "relegation").alias("direction")))
