"""Second-stage reports over saved team and season totals (record_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import report_lines as RL
from touchline.operators import standings
from touchline.session import new_run_dir
from touchline.sources.records import load_season_records as _load_season
from touchline.sources.records import load_team_records as _load_team
from touchline.sources.tables import record_lines

# Full-match patterns in SQL (the same text as the loader's patterns).
_TEAM_RE = r"^(.*)\t([0-9]+) ([0-9]+) ([0-9]+) ([0-9]+) ([0-9]+)$"
_SEASON_RE = r"^(.*):([0-9]{4})\t([0-9]+) ([0-9]+) ([0-9]+) ([0-9]+)$"

TEAM_RECORDS_SQL = f"""SELECT * FROM (
  SELECT path, line_no, regexp_extract(line, '{_TEAM_RE}', 1) AS team,
         CAST(regexp_extract(line, '{_TEAM_RE}', 2) AS BIGINT) AS goals,
         CAST(regexp_extract(line, '{_TEAM_RE}', 3) AS BIGINT) AS games,
         CAST(regexp_extract(line, '{_TEAM_RE}', 4) AS BIGINT) AS wins,
         CAST(regexp_extract(line, '{_TEAM_RE}', 5) AS BIGINT) AS losses,
         CAST(regexp_extract(line, '{_TEAM_RE}', 6) AS BIGINT) AS draws
  FROM record_lines WHERE regexp_full_match(line, '{_TEAM_RE}')) WHERE games >= 1"""

SEASON_RECORDS_SQL = f"""SELECT * FROM (
  SELECT path, line_no, regexp_extract(line, '{_SEASON_RE}', 1) AS team,
         CAST(regexp_extract(line, '{_SEASON_RE}', 2) AS INT) AS season,
         CAST(regexp_extract(line, '{_SEASON_RE}', 3) AS BIGINT) AS games,
         CAST(regexp_extract(line, '{_SEASON_RE}', 4) AS BIGINT) AS wins,
         CAST(regexp_extract(line, '{_SEASON_RE}', 5) AS BIGINT) AS losses,
         CAST(regexp_extract(line, '{_SEASON_RE}', 6) AS BIGINT) AS draws
  FROM record_lines WHERE regexp_full_match(line, '{_SEASON_RE}')) WHERE games >= 1"""


def load_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved per-team totals that parse; every other line skipped."""
    return _load_team(record_lines(spark, data_dir))


LOAD_TEAM_RECORDS_SQL = TEAM_RECORDS_SQL


def load_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved per-team season totals that parse; every other line skipped."""
    return _load_season(record_lines(spark, data_dir))


LOAD_SEASON_RECORDS_SQL = SEASON_RECORDS_SQL


def team_stats_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, games, win balance and win rate of each saved team record, also
    written as report lines."""
    stats = standings.team_stats(load_team_records(spark, data_dir)).checkpoint()
    write_team_stats_report(stats, new_run_dir(spark, "team_stats_report"))
    return stats


TEAM_STATS_FROM_RECORDS_SQL = f"""SELECT path, line_no, team, goals, games,
       wins - losses AS win_balance, wins / games * 100 AS win_rate
FROM ({TEAM_RECORDS_SQL})"""


def standings_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every saved season record (3 a win, 1 a draw), also written as
    report lines."""
    table = standings.season_standings(load_season_records(spark, data_dir)).select(
        "path", "line_no", "season", "team", "games", "wins", "losses", "draws", "points").checkpoint()
    write_standings_report(table, new_run_dir(spark, "standings_report"))
    return table


STANDINGS_FROM_RECORDS_SQL = f"""SELECT path, line_no, season, team, games, wins, losses, draws,
       CAST(3 * wins + draws AS BIGINT) AS points
FROM ({SEASON_RECORDS_SQL})"""


def champions_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's champion(s) from saved season records alone."""
    return standings.champions(standings.season_standings(load_season_records(spark, data_dir)))


CHAMPIONS_FROM_RECORDS_SQL = f"""WITH s AS (SELECT season, team, CAST(3 * wins + draws AS BIGINT) AS points
                         FROM ({SEASON_RECORDS_SQL}))
SELECT DISTINCT season, team, points FROM s
WHERE points = (SELECT max(points) FROM s s2 WHERE s2.season = s.season)"""


def write_team_stats_report(df: DataFrame, path: str) -> None:
    """Write team stats as 'team<TAB>goals<TAB>Total Games: ...' lines by team."""
    RL.write_report(RL.team_stats_lines(df), path, RL.TEAM_ORDER)


def write_standings_report(df: DataFrame, path: str) -> None:
    """Write standings as 'season<TAB>games-points<TAB>team' lines."""
    RL.write_report(RL.standings_lines(df), path, RL.STANDINGS_ORDER)
