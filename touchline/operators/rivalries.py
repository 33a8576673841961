"""Head-to-head reports over unordered pairs of teams and of coaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schema import UNKNOWN_COACH


def team_head_to_head(m: DataFrame) -> DataFrame:
    """How often each unordered pair of teams met, at either ground.
    -> team_a (smaller name), team_b, games"""
    return (m.groupBy(F.least("home_team", "visitor_team").alias("team_a"),
                      F.greatest("home_team", "visitor_team").alias("team_b"))
            .agg(F.count(F.lit(1)).alias("games")))


def rivalry_results(m: DataFrame) -> DataFrame:
    """Per unordered pair of teams: meetings, wins of each, draws, goals of
    each and the last meeting date."""
    a_home = F.col("home_team") <= F.col("visitor_team")
    a_goals = F.when(a_home, F.col("home_score")).otherwise(F.col("visitor_score"))
    b_goals = F.when(a_home, F.col("visitor_score")).otherwise(F.col("home_score"))
    p = m.select(F.least("home_team", "visitor_team").alias("team_a"),
                 F.greatest("home_team", "visitor_team").alias("team_b"),
                 a_goals.alias("ag"), b_goals.alias("bg"), "match_date")
    return p.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("ag") > F.col("bg")).alias("a_wins"),
        F.count_if(F.col("ag") < F.col("bg")).alias("b_wins"),
        F.count_if(F.col("ag") == F.col("bg")).alias("draws"),
        F.sum("ag").cast("bigint").alias("a_goals"), F.sum("bg").cast("bigint").alias("b_goals"),
        F.max("match_date").alias("last_met"))


def coach_head_to_head(m: DataFrame) -> DataFrame:
    """Per unordered pair of coaches who faced each other (neither null nor the
    unknown sentinel; '' is a coach): meetings, wins of each by score, draws
    and the leader (null when level).  When both names are equal, coach_a is
    the home side's."""
    hc, vc = F.col("home_coach"), F.col("visitor_coach")
    known = hc.isNotNull() & vc.isNotNull() & (hc != UNKNOWN_COACH) & (vc != UNKNOWN_COACH)
    a_home = hc <= vc
    margin = (F.col("home_score") - F.col("visitor_score")) * F.when(a_home, 1).otherwise(-1)
    p = m.where(known).select(
        F.when(a_home, hc).otherwise(vc).alias("coach_a"),
        F.when(a_home, vc).otherwise(hc).alias("coach_b"), margin.alias("margin"))
    g = p.groupBy("coach_a", "coach_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("margin") > 0).alias("a_wins"),
        F.count_if(F.col("margin") < 0).alias("b_wins"),
        F.count_if(F.col("margin") == 0).alias("draws"))
    return g.withColumn("leader", F.when(F.col("a_wins") > F.col("b_wins"), F.col("coach_a"))
                        .when(F.col("b_wins") > F.col("a_wins"), F.col("coach_b")))
