"""The daily refresh: new match files, then the change feed, into the match table,
and every season's standings with its champion from the result.

Three writes follow each other: parsed lines, the next version of the table, and
the standings.  Each replaces what a broken run left, and a finished version is not
merged again, so a stopped refresh is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import updates
from touchline.operators.standings import season_records, season_standings
from touchline.plans.loading import loaded_table, run_load_lines
from touchline.session import new_run_dir
from touchline.sources import versioned
from touchline.sources.tables import distinct_matches, match_lines, match_results, match_updates


def standings_with_champions(matches: DataFrame) -> DataFrame:
    """Standings of the matches with a date, two teams and two scores, and whether
    no team of the season has more points.
    -> season, team, games, wins, draws, losses, points, champion"""
    known = matches.dropna(subset=["match_date", "home_team", "visitor_team", "home_score", "visitor_score"])
    t = season_standings(season_records(known)).checkpoint()
    best = t.groupBy("season").agg(F.max("points").alias("best"))
    return t.join(best, "season").select("season", "team", "games", "wins", "draws", "losses", "points",
                                         (F.col("points") == F.col("best")).alias("champion"))


def run_daily_refresh(spark: SparkSession, table_root: str, lines: DataFrame, changes: DataFrame, output: str,
                      version: int | None = None) -> int:
    """Refresh the versioned table at ``table_root`` and publish ``output/standings``;
    rejected lines stay in ``output/lines`` with their reason.

    A change of a match decides over a delivered line of it.  ``version`` is the
    one to make, by default the next.  Naming the version of a stopped run goes on
    where it stopped.  Refreshing again from the same input changes nothing."""
    if version is None:
        version = versioned.latest_or_none(spark, table_root) + 1
    if version not in versioned.versions(spark, table_root):
        run_load_lines(lines, f"{output}/lines")
        delivered = updates.latest_lines(loaded_table(spark, f"{output}/lines"))
        base = versioned.read_version(spark, table_root, version - 1)
        versioned.write_version(updates.apply_decided(base, updates.decided_news(delivered, changes)), table_root, version)
    current = versioned.read_version(spark, table_root, version)
    standings_with_champions(current).write.mode("overwrite").parquet(f"{output}/standings")
    return version


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings after refreshing the stored matches with all lines and changes."""
    root = new_run_dir(spark, "refresh")
    versioned.write_version(distinct_matches(match_results(spark, data_dir)), f"{root}/matches", 0)
    run_daily_refresh(spark, f"{root}/matches", match_lines(spark, data_dir), match_updates(spark, data_dir), root)
    return spark.read.parquet(f"{root}/standings")
