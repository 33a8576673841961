"""Reports that follow matches in order: rounds, streaks and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import rounds, streaks
from touchline.plans.match_reports import PLAYED_SQL, SIDES_SQL
from touchline.sources.tables import match_results, played_matches

_COLS = ["match_date", "home_team", "visitor_team", "home_score", "visitor_score"]

ROUND_SQL = """r AS (
  SELECT season, team, round, count(*) AS games,
         sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points,
         sum(gf - ga) AS gd, sum(gf) AS gf
  FROM (SELECT a.*, m.round FROM a JOIN m USING (match_id)) WHERE round IS NOT NULL
  GROUP BY season, team, round)"""


def cumulative_points_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's running games and points through the rounds of a season."""
    return rounds.cumulative_points_by_round(
        played_matches(match_results(spark, data_dir), _COLS + ["round"]))


CUMULATIVE_POINTS_BY_ROUND_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}, {ROUND_SQL}
SELECT season, team, round,
       CAST(sum(games) OVER (PARTITION BY season, team ORDER BY round) AS BIGINT) AS games,
       CAST(sum(points) OVER (PARTITION BY season, team ORDER BY round) AS BIGINT) AS points
FROM r"""


def position_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's league position after each round of each season."""
    return rounds.position_by_round(
        played_matches(match_results(spark, data_dir), _COLS + ["round"]))


POSITION_BY_ROUND_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}, {ROUND_SQL},
x AS (SELECT DISTINCT season, round FROM r),
f AS (SELECT season, team, min(round) AS fr FROM r GROUP BY 1, 2),
g AS (SELECT f.season, f.team, x.round FROM f JOIN x ON x.season = f.season AND x.round >= f.fr),
t AS (SELECT g.season, g.round, g.team, CAST(sum(r.points) AS BIGINT) AS points,
             CAST(sum(r.gd) AS BIGINT) AS goal_difference, sum(r.gf) AS gf
      FROM g JOIN r ON r.season = g.season AND r.team = g.team AND r.round <= g.round
      GROUP BY 1, 2, 3)
SELECT season, round, team, points, goal_difference,
       CAST(rank() OVER (PARTITION BY season, round
                         ORDER BY points DESC, goal_difference DESC, gf DESC) AS INT) AS position
FROM t"""


def longest_win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run of consecutive wins, with start and end dates."""
    return streaks.longest_win_streak(played_matches(match_results(spark, data_dir), _COLS))


def _streak_sql(member: str) -> str:
    return f"""WITH {PLAYED_SQL}, {SIDES_SQL},
o AS (SELECT team, match_date, match_id, ({member}) AS w,
             row_number() OVER (PARTITION BY team ORDER BY match_date, match_id) AS rn,
             row_number() OVER (PARTITION BY team, ({member}) ORDER BY match_date, match_id) AS rw
      FROM a),
runs AS (SELECT team, count(*) AS len, min(match_date) AS sd, max(match_date) AS ed, min(rn) AS srn
         FROM o WHERE w GROUP BY team, rn - rw),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY team ORDER BY len DESC, srn) = 1)
SELECT t.team, CAST(coalesce(best.len, 0) AS BIGINT) AS streak, best.sd AS start_date,
       best.ed AS end_date
FROM (SELECT DISTINCT team FROM a) t LEFT JOIN best ON best.team = t.team"""


LONGEST_WIN_STREAK_SQL = _streak_sql("gf > ga")


def longest_unbeaten_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run without a defeat, with start and end dates."""
    return streaks.longest_unbeaten_streak(played_matches(match_results(spark, data_dir), _COLS))


LONGEST_UNBEATEN_STREAK_SQL = _streak_sql("gf >= ga")


def team_form_last_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's last five results, newest first, and the points they earned."""
    return streaks.team_form_last_five(played_matches(match_results(spark, data_dir), _COLS))


TEAM_FORM_LAST_FIVE_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL},
o AS (SELECT team, match_date,
             CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' ELSE 'D' END AS r,
             row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) AS rn
      FROM a)
SELECT team, string_agg(r, '' ORDER BY rn) AS form,
       CAST(sum(CASE r WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS BIGINT) AS form_points,
       max(match_date) AS last_played
FROM o WHERE rn <= 5 GROUP BY team"""
