"""Saved team and season totals: text lines with a tab between key and values.

Team records:   ``TEAM<TAB>goals games wins losses draws``
Season records: ``TEAM:YYYY<TAB>games wins losses draws``

A line counts only when its whole text matches; anything else (garbage,
the other record kind, a trailing space, games of 0) is skipped silently.
Patterns are matched on the JVM and the numbers cast only after the match,
so no bad line can fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# TEAM is everything up to the last tab; numbers are unsigned decimals
# separated by single spaces, and games must be at least 1.
TEAM_RECORD = r"^(.*)\t([0-9]+) ([0-9]+) ([0-9]+) ([0-9]+) ([0-9]+)$"
# TEAM is everything up to the last colon before the tab; YYYY is four digits.
SEASON_RECORD = r"^(.*):([0-9]{4})\t([0-9]+) ([0-9]+) ([0-9]+) ([0-9]+)$"


def _group(line: str, pattern: str, i: int):
    return F.regexp_extract(F.col(line), pattern, i)


def load_team_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows of team records: the other columns of ``lines`` (such as path and
    line_no), then team, goals, games, wins, losses, draws."""
    keep = [c for c in lines.columns if c != line_col]
    m = lines.where(F.col(line_col).rlike(TEAM_RECORD)).select(
        *keep,
        _group(line_col, TEAM_RECORD, 1).alias("team"),
        *[_group(line_col, TEAM_RECORD, i).try_cast("bigint").alias(name)
          for i, name in enumerate(["goals", "games", "wins", "losses", "draws"], start=2)])
    return m.where(F.col("games") >= 1).where(F.col("goals").isNotNull() & F.col("wins").isNotNull()
               & F.col("losses").isNotNull() & F.col("draws").isNotNull())


def load_season_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows of season records: the other columns of ``lines``, then team,
    season, games, wins, losses, draws."""
    keep = [c for c in lines.columns if c != line_col]
    m = lines.where(F.col(line_col).rlike(SEASON_RECORD)).select(
        *keep,
        _group(line_col, SEASON_RECORD, 1).alias("team"),
        _group(line_col, SEASON_RECORD, 2).cast("int").alias("season"),
        *[_group(line_col, SEASON_RECORD, i).try_cast("bigint").alias(name)
          for i, name in enumerate(["games", "wins", "losses", "draws"], start=3)])
    return m.where(F.col("games") >= 1).where(
        F.col("wins").isNotNull() & F.col("losses").isNotNull() & F.col("draws").isNotNull())


def read_saved_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of saved text output under ``path``: path (file) and line."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))
