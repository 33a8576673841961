"""Runs of results in each team's match sequence, and current form.

A team's matches are ordered by match date, then match id.  Runs are found
in two levels so that no task sorts a team's whole history:

1. per (team, season): gaps-and-islands over that season's matches gives
   each run inside the season, plus the season's leading and trailing runs;
2. per team: runs that cross season boundaries are chained from those
   per-season summaries (one row per season, so this level is tiny).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import season_of
from touchline.operators.matches import team_sides


def _appearances(m: DataFrame) -> DataFrame:
    s = team_sides(m.select("match_id", "match_date", "home_team", "visitor_team",
                            "home_score", "visitor_score"), keep=["match_id", "match_date"])
    return s.select("team", season_of("match_date").alias("season"), "match_date", "match_id",
                    "goals_for", "goals_against")


def longest_runs(app: DataFrame, member: F.Column) -> DataFrame:
    """Longest run of consecutive appearances satisfying ``member`` per team.

    ``app`` has team, season, match_date, match_id.  Returns team, streak
    (0 when no appearance qualifies) and the start and end dates of the
    earliest longest run (null when streak is 0)."""
    a = app.withColumn("_in", member)
    chunk = Window.partitionBy("team", "season").orderBy("match_date", "match_id")
    # One window spec: position, season size, and the number of non-member
    # matches so far, which stays constant along a run and so names it.
    a = (a.withColumn("_pos", F.row_number().over(chunk))
         .withColumn("_n", F.count(F.lit(1)).over(
             chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
         .withColumn("_grp", F.sum(F.when(F.col("_in"), 0).otherwise(1)).over(
             chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    key = F.struct("match_date", "match_id")
    member = F.col("_in")
    # One aggregation per (team, season, run id) gives each run and the
    # season's bounds; it is checkpointed because every later step reads it.
    g = (a.groupBy("team", "season", "_grp")
         .agg(F.count_if(member).alias("len"),
              F.min(F.when(member, F.col("_pos"))).alias("first_pos"),
              F.max(F.when(member, F.col("_pos"))).alias("last_pos"),
              F.min(F.when(member, key)).alias("start"), F.max(F.when(member, key)).alias("end"),
              F.min(key).alias("g_first"), F.max(key).alias("g_last"), F.first("_n").alias("n"))
         .checkpoint())
    runs = g.where(F.col("len") > 0)
    # Level 2: chains of runs across seasons.  Each season is summarised by
    # its match count, its leading run (ends at a chain) and trailing run
    # (starts a chain); a season made of one run carries a chain through.
    seasons = g.groupBy("team", "season").agg(
        F.first("n").alias("n"), F.min("g_first").alias("s_first"), F.max("g_last").alias("s_last"))
    lead = runs.where(F.col("first_pos") == 1).select(
        "team", "season", F.col("len").alias("lead_len"), F.col("end").alias("lead_end"))
    trail = runs.where(F.col("last_pos") == F.col("n")).select(
        "team", "season", F.col("len").alias("trail_len"), F.col("start").alias("trail_start"))
    s = (seasons.join(lead, ["team", "season"], "left").join(trail, ["team", "season"], "left")
         .fillna(0, ["lead_len", "trail_len"]))
    s = s.withColumn("_full", F.col("lead_len") == F.col("n"))
    by_season = Window.partitionBy("team").orderBy("season")
    # Chain id: the number of broken seasons so far.  A broken season's
    # trailing run opens chain g; the next broken season's leading run closes it.
    s = s.withColumn("_g", F.sum(F.when(F.col("_full"), 0).otherwise(1)).over(
        by_season.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    contrib = F.array(
        F.struct(F.col("_g").alias("chain"), (F.col("season") * 2 + 1).alias("ord"),
                 F.when(F.col("_full"), F.col("n")).otherwise(F.col("trail_len")).alias("len"),
                 F.when(F.col("_full"), F.col("s_first")).otherwise(F.col("trail_start")).alias("start"),
                 F.col("s_last").alias("end")),
        F.struct((F.col("_g") - 1).alias("chain"), (F.col("season") * 2).alias("ord"),
                 F.when(F.col("_full"), F.lit(0)).otherwise(F.col("lead_len")).alias("len"),
                 F.col("s_first").alias("start"), F.col("lead_end").alias("end")))
    pieces = (s.select("team", F.explode(contrib).alias("c")).select("team", "c.*")
              .where(F.col("len") > 0))
    chains = pieces.groupBy("team", "chain").agg(
        F.sum("len").alias("len"), F.min_by("start", "ord").alias("start"),
        F.max_by("end", "ord").alias("end"))
    candidates = runs.select("team", "len", "start", "end").unionByName(
        chains.select("team", "len", "start", "end"))
    best = candidates.groupBy("team").agg(
        F.max_by(F.struct("len", "start", "end"),
                 F.struct(F.col("len"), F.struct(-F.datediff(F.col("start.match_date"), F.lit("1970-01-01")),
                                                 -F.col("start.match_id")))).alias("b"))
    teams = seasons.select("team").distinct()
    return (teams.join(best, "team", "left")
            .select("team", F.coalesce(F.col("b.len"), F.lit(0)).cast("bigint").alias("streak"),
                    F.col("b.start.match_date").alias("start_date"),
                    F.col("b.end.match_date").alias("end_date")))


def longest_win_streak(m: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive wins across all seasons."""
    return longest_runs(_appearances(m), F.col("goals_for") > F.col("goals_against"))


def longest_unbeaten_streak(m: DataFrame) -> DataFrame:
    """Each team's longest run of matches without a defeat."""
    return longest_runs(_appearances(m), F.col("goals_for") >= F.col("goals_against"))


def team_form_last_five(m: DataFrame, last: int = 5) -> DataFrame:
    """Results of each team's ``last`` most recent matches, newest first.

    The per-team top-``last`` filter is planned as a window group limit, which
    keeps at most ``last`` rows per team on each map task before the shuffle."""
    a = _appearances(m)
    recent = Window.partitionBy("team").orderBy(F.col("match_date").desc(), F.col("match_id").desc())
    top = a.withColumn("_rn", F.row_number().over(recent)).where(F.col("_rn") <= last)
    letter = F.when(F.col("goals_for") > F.col("goals_against"), "W") \
        .when(F.col("goals_for") < F.col("goals_against"), "L").otherwise("D")
    pts = F.when(letter == "W", 3).when(letter == "D", 1).otherwise(0)
    g = top.groupBy("team").agg(
        F.sort_array(F.collect_list(F.struct("_rn", letter.alias("r"))), asc=True).alias("f"),
        F.sum(pts).cast("bigint").alias("form_points"), F.max("match_date").alias("last_played"))
    return g.select("team", F.array_join(F.transform("f", lambda x: x["r"]), "").alias("form"),
                    "form_points", "last_played")
