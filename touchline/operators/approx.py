"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so the
map side keeps a fixed-size sketch per group and only sketches cross the
shuffle, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import is_known_coach, season_of, total_goals, trim_spaces

# Relative standard deviation of the distinct-count sketches.  At 1% the
# estimate stays well within a 5% error band.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 100_000


def approx_distinct_coaches_per_season(m: DataFrame) -> DataFrame:
    """Estimated number of distinct known coaches per season (either side)."""
    c = m.select(season_of("match_date").alias("season"),
                 F.explode(F.array("home_coach", "visitor_coach")).alias("coach"))
    return (c.groupBy("season")
            .agg(F.approx_count_distinct(F.when(is_known_coach("coach"), F.col("coach")),
                                         DISTINCT_RSD).cast("double").alias("coaches")))


def approx_distinct_team_pairs_per_season(m: DataFrame) -> DataFrame:
    """Estimated number of distinct unordered team pairs that met per season."""
    pair = F.struct(F.least("home_team", "visitor_team"), F.greatest("home_team", "visitor_team"))
    return (m.groupBy(season_of("match_date").alias("season"))
            .agg(F.approx_count_distinct(pair, DISTINCT_RSD).cast("double").alias("pairs")))


def approx_goal_quantiles_by_stadium(m: DataFrame) -> DataFrame:
    """Per trimmed stadium: exact matches, approximate median and 90th
    percentile of goals per match."""
    q = F.percentile_approx(total_goals(), [0.5, 0.9], QUANTILE_ACCURACY)
    return (m.groupBy(trim_spaces("stadium").alias("stadium"))
            .agg(F.count(F.lit(1)).alias("matches"), q.alias("q"))
            .select("stadium", "matches", F.col("q")[0].cast("int").alias("median_goals"),
                    F.col("q")[1].cast("int").alias("p90_goals")))


def top_stadiums(m: DataFrame, share: float = 0.01) -> DataFrame:
    """Stadiums (trimmed) hosting at least ``share`` of all matches, with
    their match counts.

    Counts are combined on the map side, so a stadium hosting a large part of
    all matches still adds only one partial row per input split; the counts
    here are exact, which is within any stated error."""
    per = m.groupBy(trim_spaces("stadium").alias("stadium")).agg(F.count(F.lit(1)).alias("matches"))
    # The grand total is one row, attached by a broadcast join on a constant key.
    total = per.agg(F.sum("matches").alias("_n")).withColumn("_one", F.lit(1))
    return (per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("matches") >= F.lit(share) * F.col("_n"))
            .select("stadium", F.col("matches").cast("double").alias("matches")))
