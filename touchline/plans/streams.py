"""Streaming jobs over the change feed of a data folder, run to completion.

Each function reads ``match_updates`` as a stream (a Parquet file source on
the table's file or folder), runs the streaming job with an available-now trigger into
fresh tables under the session's checkpoint root, and returns the final
table.  ``touchline.streaming`` holds the jobs themselves, for long-running
use with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.match_table import MERGE_MATCH_UPDATES_SQL
from touchline.session import new_run_dir
from touchline.sources.tables import distinct_matches, match_results
from touchline.streaming import arrivals, feed

FEED_FILE = "match_updates.parquet"


def _run_feed(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = new_run_dir(spark, "change_feed")
    matches_root, standings_root = f"{root}/matches", f"{root}/standings"
    feed.initialise_tables(distinct_matches(match_results(spark, data_dir)),
                           matches_root, standings_root)
    q = feed.start_current_matches(feed.feed_stream(spark, data_dir, FEED_FILE),
                                   matches_root, standings_root, f"{root}/_checkpoint")
    q.awaitTermination()
    return matches_root, standings_root


def stream_current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table after streaming the whole change feed into it."""
    return feed.current_matches(spark, *_run_feed(spark, data_dir))


STREAM_CURRENT_MATCHES_SQL = MERGE_MATCH_UPDATES_SQL


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings kept live while streaming the change feed."""
    _, standings_root = _run_feed(spark, data_dir)
    return feed.current_standings(spark, standings_root)


STREAM_LIVE_STANDINGS_SQL = f"""WITH m AS ({MERGE_MATCH_UPDATES_SQL}),
p AS (SELECT * FROM m WHERE home_score IS NOT NULL AND visitor_score IS NOT NULL),
a AS (SELECT CAST(year(match_date) AS INT) AS season, home_team AS team, home_score AS gf,
             visitor_score AS ga FROM p
      UNION ALL SELECT CAST(year(match_date) AS INT), visitor_team, visitor_score, home_score FROM p)
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
FROM a GROUP BY season, team"""


def updates_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed arrivals per UTC day: upserts, deletes and distinct matches."""
    root = new_run_dir(spark, "updates_per_day")
    q = arrivals.start_updates_per_day(feed.feed_stream(spark, data_dir, FEED_FILE),
                                       f"{root}/counters", f"{root}/_checkpoint")
    q.awaitTermination()
    return arrivals.updates_per_day_report(spark, f"{root}/counters")


UPDATES_PER_DAY_SQL = """WITH u AS (SELECT DISTINCT update_id, match_id, op,
                         CAST(timezone('UTC', received_at) AS DATE) AS received_day FROM match_updates)
SELECT received_day, count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'delete') AS deletes, count(DISTINCT match_id) AS matches
FROM u GROUP BY received_day"""
