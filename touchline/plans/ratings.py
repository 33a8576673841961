"""Ratings, rankings and groupings of teams over the distinct played matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.ranking import competition_rank
from touchline.operators import approx, graph, models, ratings
from touchline.sources.tables import distinct_matches, match_results, played_matches

_COLS = ["match_date", "home_team", "visitor_team", "home_score", "visitor_score"]


def played_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of teams linked by having met, directly or through others."""
    return graph.team_components(
        distinct_matches(match_results(spark, data_dir), ["home_team", "visitor_team"]))


def team_strength_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of teams on the graph of who beat whom (loser -> winner)."""
    m = played_matches(match_results(spark, data_dir), _COLS)
    hs, vs = F.col("home_score"), F.col("visitor_score")
    # One pass over the matches: results per ordered pair of teams.  Edges,
    # nodes and components all come from this small table.
    pairs = (m.groupBy("home_team", "visitor_team")
             .agg(F.count_if(hs > vs).alias("home_wins"), F.count_if(hs < vs).alias("away_wins"))
             .checkpoint())
    edges = (pairs.select(F.col("visitor_team").alias("src"), F.col("home_team").alias("dst"),
                          F.col("home_wins").cast("double").alias("w"))
             .unionByName(pairs.select(F.col("home_team").alias("src"), F.col("visitor_team").alias("dst"),
                                       F.col("away_wins").cast("double").alias("w")))
             .where(F.col("w") > 0))
    nodes = pairs.select(F.explode(F.array("home_team", "visitor_team")).alias("team")).distinct()
    comps = graph.team_components(pairs)
    scores = graph.pagerank(edges, nodes, comps)
    return competition_rank(scores, [], [("score", True)], "score_rank") \
        .select("team", "score", "score_rank")


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's final Elo rating, matches and peak rating."""
    return ratings.elo_ratings(ratings.elo_history(
        played_matches(match_results(spark, data_dir), _COLS)))


def elo_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches won by the side rated at least 200 Elo points lower before it."""
    return ratings.elo_upsets(ratings.elo_history(
        played_matches(match_results(spark, data_dir), _COLS)))


def massey_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season least-squares ratings on goal margins."""
    return ratings.massey_ratings(played_matches(match_results(spark, data_dir), _COLS))


def approx_distinct_coaches_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct known coaches per season."""
    return approx.approx_distinct_coaches_per_season(distinct_matches(
        match_results(spark, data_dir), ["match_date", "home_coach", "visitor_coach"]))


def approx_distinct_team_pairs_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct unordered team pairs that met per season."""
    return approx.approx_distinct_team_pairs_per_season(distinct_matches(
        match_results(spark, data_dir), ["match_date", "home_team", "visitor_team"]))


def approx_goal_quantiles_by_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of goals per match per stadium."""
    return approx.approx_goal_quantiles_by_stadium(played_matches(
        match_results(spark, data_dir), ["stadium", "home_score", "visitor_score"]))


def approx_top_stadiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stadiums hosting at least 1% of all matches, with match counts."""
    return approx.top_stadiums(distinct_matches(match_results(spark, data_dir), ["stadium"]))


APPROX_TOP_STADIUMS_SQL = """WITH m AS (SELECT DISTINCT match_id, stadium FROM match_results),
s AS (SELECT regexp_replace(stadium, '^\\s+|\\s+$', '', 'g') AS stadium, count(*) AS matches
      FROM m GROUP BY 1)
SELECT stadium, CAST(matches AS DOUBLE) AS matches FROM s
WHERE matches >= 0.01 * (SELECT count(*) FROM m)"""


def outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win, draw and away win probabilities for the 2021-2023 matches,
    from a model fitted on seasons up to 2020 with pre-match features only."""
    return models.predict_outcomes(played_matches(match_results(spark, data_dir), _COLS))


def outcome_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test log loss of outcome_model and of the training outcome shares."""
    m = played_matches(match_results(spark, data_dir), _COLS)
    return models.outcome_log_loss(models.predict_outcomes(m), m)


def goal_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season Poisson attack and defence strengths and home advantage."""
    return models.goal_rates(played_matches(match_results(spark, data_dir), _COLS))
