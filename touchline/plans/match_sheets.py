"""Reports over the ``match_sheets`` table of a data folder.

Rows that share a match_id are copies of one match.  Each ``*_SQL`` constant
states the same result for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import divisions, sheets
from touchline.sources.tables import read_table

SHEET_SQL = "m AS (SELECT DISTINCT ON (match_id) *, CAST(year(match_date) AS INT) AS season FROM match_sheets)"


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_sheets")


def discipline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's fair-play table from the cards shown."""
    return sheets.discipline_table(_sheets(spark, data_dir))


DISCIPLINE_TABLE_SQL = f"""WITH {SHEET_SQL},
a AS (SELECT season, home_team AS team, [c FOR c IN cards IF c.side = 'home'] AS shown FROM m WHERE cards IS NOT NULL
      UNION ALL SELECT season, visitor_team, [c FOR c IN cards IF c.side = 'visitor'] FROM m WHERE cards IS NOT NULL),
t AS (SELECT season, team, count(*) AS games,
             CAST(sum(len([c FOR c IN shown IF c.card = 'yellow'])) AS BIGINT) AS yellows,
             CAST(sum(len([c FOR c IN shown IF c.card = 'red'])) AS BIGINT) AS reds FROM a GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY reds, yellows) AS INT) AS position FROM t"""


def referee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards per side and home wins under each referee."""
    return sheets.referee_records(_sheets(spark, data_dir))


REFEREE_RECORDS_SQL = f"""WITH {SHEET_SQL},
c AS (SELECT referee, home_score > visitor_score AS won,
             len([c FOR c IN cards IF c.side = 'home' AND c.card IN ('yellow', 'red')]) AS h,
             len([c FOR c IN cards IF c.side = 'visitor' AND c.card IN ('yellow', 'red')]) AS v,
             len([c FOR c IN cards IF c.side IN ('home', 'visitor') AND c.card = 'red']) AS r
      FROM m WHERE referee IS NOT NULL AND home_score IS NOT NULL AND visitor_score IS NOT NULL AND cards IS NOT NULL)
SELECT referee, count(*) AS games, CAST(sum(h) AS BIGINT) AS home_cards, CAST(sum(v) AS BIGINT) AS visitor_cards,
       CAST(sum(r) AS BIGINT) AS reds, sum(h + v) / count(*) AS cards_per_game,
       count(*) FILTER (WHERE won) / count(*) AS home_win_share
FROM c GROUP BY referee"""


def attendance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowds at each team's home matches per season."""
    return sheets.home_crowds(_sheets(spark, data_dir))


ATTENDANCE_REPORT_SQL = f"""WITH {SHEET_SQL}
SELECT season, home_team AS team, count(attendance) AS games, CAST(sum(attendance) AS BIGINT) AS total_attendance,
       avg(attendance) AS avg_attendance, max(attendance) AS top_attendance
FROM m WHERE attendance IS NOT NULL GROUP BY ALL"""


def division_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams promoted or relegated between consecutive seasons."""
    columns = ["match_id", "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]
    m = _sheets(spark, data_dir).select(*columns)
    played = m.where("home_score is not null and visitor_score is not null").distinct()
    return divisions.division_moves(m, played)


DIVISION_MOVES_SQL = f"""WITH RECURSIVE {SHEET_SQL},
e AS (SELECT DISTINCT season, home_team AS a, visitor_team AS b FROM m
      UNION SELECT DISTINCT season, visitor_team, home_team FROM m),
near AS (SELECT season, a AS team, a AS other FROM e UNION SELECT near.season, team, b FROM near
         JOIN e ON e.season = near.season AND e.a = near.other),
side AS (SELECT season, home_team AS team, CASE WHEN home_score > visitor_score THEN 3
                WHEN home_score = visitor_score THEN 1 ELSE 0 END AS won FROM m
         UNION ALL SELECT season, visitor_team, CASE WHEN visitor_score > home_score THEN 3
                WHEN home_score = visitor_score THEN 1 ELSE 0 END FROM m),
p AS (SELECT season, team, sum(won) AS points FROM side GROUP BY ALL),
g AS (SELECT near.season, team, min(other) AS grp, any_value(points) AS points FROM near JOIN p USING (season, team) GROUP BY ALL),
pair AS (SELECT o.season + 1 AS season, o.team, o.grp AS old_group, n.grp AS new_group,
                count(mn.team) AS mates, count(*) FILTER (WHERE mn.grp = n.grp) AS kept
         FROM g o JOIN g n ON n.team = o.team AND n.season = o.season + 1
         JOIN g mo ON mo.season = o.season AND mo.grp = o.grp AND mo.team <> o.team
         JOIN g mn ON mn.team = mo.team AND mn.season = n.season GROUP BY ALL)
SELECT CAST(pair.season AS INT) AS season, pair.team, old_group, new_group,
       CASE sign(sum(sign(o.points - r.points))) WHEN 1 THEN 'promotion' WHEN -1 THEN 'relegation' END AS direction
FROM pair JOIN g o ON o.team = pair.team AND o.season = pair.season - 1
JOIN g r ON r.season = o.season AND r.grp = o.grp
WHERE 2 * kept < mates GROUP BY ALL"""
