"""Reports over the typed match table.

Every function takes ``(spark, data_dir)`` and reads ``match_results`` from
that folder.  Repeated rows of a match are copies, so each report first keeps
one row per match_id (and, for results-based reports, only played matches),
reading only the columns it needs.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``match_results``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import rivalries, standings, summaries, title_race
from touchline.operators.matches import team_appearances as _team_appearances
from touchline.sources.tables import distinct_matches, match_results, played_matches

# Shared SQL building blocks: the distinct played matches, and their two
# team appearances (one per side).
PLAYED_SQL = ("m AS (SELECT DISTINCT * FROM match_results "
              "WHERE home_score IS NOT NULL AND visitor_score IS NOT NULL)")
SIDES_SQL = """a AS (
  SELECT match_id, CAST(year(match_date) AS INT) AS season, match_date, 'home' AS side,
         home_team AS team, visitor_team AS opponent, home_score AS gf, visitor_score AS ga,
         home_coach AS coach, home_state AS state, home_formation AS formation FROM m
  UNION ALL
  SELECT match_id, CAST(year(match_date) AS INT), match_date, 'away',
         visitor_team, home_team, visitor_score, home_score,
         visitor_coach, visitor_state, visitor_formation FROM m)"""
TABLE_SQL = """t AS (
  SELECT season, team, count(*) AS games, count(*) FILTER (WHERE gf > ga) AS wins,
         count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
         CAST(sum(gf) - sum(ga) AS BIGINT) AS goal_difference,
         CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
  FROM a GROUP BY season, team)"""
POSITION_SQL = """p AS (
  SELECT *, CAST(rank() OVER (PARTITION BY season
                 ORDER BY points DESC, goal_difference DESC, goals_for DESC) AS INT) AS position
  FROM t)"""


def _played(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return played_matches(match_results(spark, data_dir), columns)


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: matches, goals, mean goals, shares of home wins, draws, away wins."""
    return summaries.season_summary(
        _played(spark, data_dir, ["match_date", "home_score", "visitor_score"]))


SEASON_SUMMARY_SQL = f"""WITH {PLAYED_SQL}
SELECT CAST(year(match_date) AS INT) AS season, count(*) AS matches,
       CAST(sum(home_score + visitor_score) AS BIGINT) AS goals,
       sum(home_score + visitor_score) / count(*) AS avg_goals,
       count(*) FILTER (WHERE home_score > visitor_score) / count(*) AS home_win_share,
       count(*) FILTER (WHERE home_score = visitor_score) / count(*) AS draw_share,
       count(*) FILTER (WHERE home_score < visitor_score) / count(*) AS away_win_share
FROM m GROUP BY 1"""


def stadium_season_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and mean goals per trimmed stadium name and season."""
    return summaries.stadium_season_usage(
        _played(spark, data_dir, ["match_date", "stadium", "home_score", "visitor_score"]))


STADIUM_SEASON_USAGE_SQL = f"""WITH {PLAYED_SQL}
SELECT regexp_replace(stadium, '^\\s+|\\s+$', '', 'g') AS stadium,
       CAST(year(match_date) AS INT) AS season, count(*) AS matches,
       avg(home_score + visitor_score) AS avg_goals
FROM m GROUP BY 1, 2"""


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results by the state of the team's side."""
    return summaries.state_summary(_played(spark, data_dir, [
        "home_team", "visitor_team", "home_score", "visitor_score", "home_state", "visitor_state"]))


STATE_SUMMARY_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}
SELECT state, count(DISTINCT team) AS teams, count(*) AS appearances,
       count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
       count(*) FILTER (WHERE gf < ga) AS losses, CAST(sum(gf) AS BIGINT) AS goals_for
FROM a WHERE state IS NOT NULL AND state <> '' GROUP BY state"""


def derby_stats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, games and mean goals of same-state matches per season and state."""
    return summaries.derby_stats_by_season(_played(spark, data_dir, [
        "match_date", "home_state", "visitor_state", "home_score", "visitor_score"]))


DERBY_STATS_BY_SEASON_SQL = f"""WITH {PLAYED_SQL}
SELECT CAST(year(match_date) AS INT) AS season, home_state AS state,
       CAST(sum(home_score + visitor_score) AS BIGINT) AS goals, count(*) AS games,
       sum(home_score + visitor_score) / count(*) AS avg_goals
FROM m WHERE home_state = visitor_state AND home_state <> '' GROUP BY 1, 2"""


def coach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career record by score of every known coach."""
    return summaries.coach_records(_played(spark, data_dir, [
        "home_team", "visitor_team", "home_score", "visitor_score", "home_coach", "visitor_coach"]))


COACH_RECORDS_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}
SELECT coach, count(*) AS games, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       count(DISTINCT team) AS teams
FROM a WHERE coach IS NOT NULL AND coach <> '' AND coach <> ' ' GROUP BY coach"""


def coach_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date and matches of each known coach with each team."""
    return summaries.coach_tenures(distinct_matches(match_results(spark, data_dir), [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score",
        "home_coach", "visitor_coach"]))


COACH_TENURES_SQL = """WITH m AS (SELECT DISTINCT * FROM match_results),
c AS (SELECT home_coach AS coach, home_team AS team, match_date FROM m
      UNION ALL SELECT visitor_coach, visitor_team, match_date FROM m)
SELECT coach, team, min(match_date) AS first_date, max(match_date) AS last_date, count(*) AS games
FROM c WHERE coach IS NOT NULL AND coach <> '' AND coach <> ' ' GROUP BY 1, 2"""


def coach_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known coaches per team and season."""
    return summaries.coach_turnover(distinct_matches(match_results(spark, data_dir), [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score",
        "home_coach", "visitor_coach"]))


COACH_TURNOVER_SQL = """WITH m AS (SELECT DISTINCT * FROM match_results),
c AS (SELECT CAST(year(match_date) AS INT) AS season, home_team AS team, home_coach AS coach FROM m
      UNION ALL SELECT CAST(year(match_date) AS INT), visitor_team, visitor_coach FROM m)
SELECT season, team,
       count(DISTINCT coach) FILTER (WHERE coach IS NOT NULL AND coach <> '' AND coach <> ' ') AS coaches,
       count(*) FILTER (WHERE coach IS NULL OR coach = '' OR coach = ' ') AS unknown_matches
FROM c GROUP BY 1, 2"""


def formation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and goals per trimmed formation text."""
    return summaries.formation_outcomes(_played(spark, data_dir, [
        "home_team", "visitor_team", "home_score", "visitor_score",
        "home_formation", "visitor_formation"]))


FORMATION_OUTCOMES_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL},
f AS (SELECT regexp_replace(formation, '^\\s+|\\s+$', '', 'g') AS formation, gf, ga FROM a)
SELECT formation, count(*) AS appearances, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM f WHERE formation IS NOT NULL AND formation <> '' GROUP BY formation"""


def kickoff_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, mean goals and home-win share per kickoff text."""
    return summaries.kickoff_outcomes(
        _played(spark, data_dir, ["kickoff", "home_score", "visitor_score"]))


KICKOFF_OUTCOMES_SQL = f"""WITH {PLAYED_SQL}
SELECT kickoff, count(*) AS matches, avg(home_score + visitor_score) AS avg_goals,
       count(*) FILTER (WHERE home_score > visitor_score) / count(*) AS home_win_share
FROM m GROUP BY kickoff"""


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team per match (played or not), from that team's side."""
    return _team_appearances(distinct_matches(match_results(spark, data_dir), [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score",
        "home_coach", "visitor_coach", "home_state", "visitor_state"]))


TEAM_APPEARANCES_SQL = """WITH m AS (SELECT DISTINCT * FROM match_results)
SELECT match_id, 'home' AS side, CAST(year(match_date) AS INT) AS season, match_date,
       home_team AS team, visitor_team AS opponent, home_coach AS coach, home_state AS state,
       home_score AS goals_for, visitor_score AS goals_against,
       CASE WHEN home_score > visitor_score THEN 'W' WHEN home_score < visitor_score THEN 'L'
            WHEN home_score = visitor_score THEN 'D' END AS result
FROM m
UNION ALL
SELECT match_id, 'away', CAST(year(match_date) AS INT), match_date, visitor_team, home_team,
       visitor_coach, visitor_state, visitor_score, home_score,
       CASE WHEN visitor_score > home_score THEN 'W' WHEN visitor_score < home_score THEN 'L'
            WHEN visitor_score = home_score THEN 'D' END
FROM m"""


def scoreline_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each final score occurs, and its share of all matches."""
    return summaries.scoreline_frequency(
        _played(spark, data_dir, ["home_score", "visitor_score"]))


SCORELINE_FREQUENCY_SQL = f"""WITH {PLAYED_SQL}
SELECT home_score, visitor_score, count(*) AS matches,
       count(*) / (SELECT count(*) FROM m) AS share
FROM m GROUP BY 1, 2"""


def biggest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's ten most lopsided results, ties at the cut kept."""
    return summaries.biggest_wins(_played(spark, data_dir, [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]))


BIGGEST_WINS_SQL = f"""WITH {PLAYED_SQL},
s AS (SELECT CAST(year(match_date) AS INT) AS season, match_id, home_team, visitor_team,
             home_score, visitor_score, abs(home_score - visitor_score) AS margin FROM m)
SELECT * FROM s
QUALIFY rank() OVER (PARTITION BY season ORDER BY margin DESC) <= 10"""


def team_seasons_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last season, seasons played and matches per team."""
    return standings.team_seasons_span(_played(spark, data_dir, [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]))


TEAM_SEASONS_SPAN_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}
SELECT team, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS seasons, count(*) AS games
FROM a GROUP BY team"""


def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's champion(s) by points, ties kept."""
    return standings.season_champions(_played(spark, data_dir, [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]))


SEASON_CHAMPIONS_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}, {TABLE_SQL}
SELECT season, team, points FROM t
WHERE points = (SELECT max(points) FROM t t2 WHERE t2.season = t.season)"""


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings per unordered pair of teams."""
    return rivalries.team_head_to_head(
        _played(spark, data_dir, ["home_team", "visitor_team"]))


TEAM_HEAD_TO_HEAD_SQL = f"""WITH {PLAYED_SQL}
SELECT least(home_team, visitor_team) AS team_a, greatest(home_team, visitor_team) AS team_b,
       count(*) AS games
FROM m GROUP BY 1, 2"""


def coach_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings, wins, draws and leader per unordered pair of coaches."""
    return rivalries.coach_head_to_head(_played(spark, data_dir, [
        "home_coach", "visitor_coach", "home_score", "visitor_score"]))


COACH_HEAD_TO_HEAD_SQL = f"""WITH {PLAYED_SQL},
k AS (SELECT * FROM m WHERE home_coach IS NOT NULL AND visitor_coach IS NOT NULL
        AND home_coach <> ' ' AND visitor_coach <> ' '),
o AS (SELECT home_coach AS coach_a, visitor_coach AS coach_b, home_score AS a, visitor_score AS b
      FROM k WHERE home_coach <= visitor_coach
      UNION ALL
      SELECT visitor_coach, home_coach, visitor_score, home_score FROM k WHERE home_coach > visitor_coach),
g AS (SELECT coach_a, coach_b, count(*) AS games, count(*) FILTER (WHERE a > b) AS a_wins,
             count(*) FILTER (WHERE a < b) AS b_wins, count(*) FILTER (WHERE a = b) AS draws
      FROM o GROUP BY 1, 2)
SELECT *, CASE WHEN a_wins > b_wins THEN coach_a WHEN b_wins > a_wins THEN coach_b END AS leader
FROM g"""


def goal_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals scored and conceded per team, and the difference."""
    return standings.goal_balance(_played(spark, data_dir, [
        "home_team", "visitor_team", "home_score", "visitor_score"]))


GOAL_BALANCE_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}
SELECT team, CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(sum(gf) - sum(ga) AS BIGINT) AS goal_balance
FROM a GROUP BY team"""


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's full league table with positions."""
    return standings.league_table(_played(spark, data_dir, [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]))


LEAGUE_TABLE_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}, {TABLE_SQL}, {POSITION_SQL}
SELECT season, team, games, wins, draws, losses, goals_for, goals_against, goal_difference,
       points, position FROM p"""


def home_away_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's record split into home and away matches."""
    return standings.home_away_records(_played(spark, data_dir, [
        "home_team", "visitor_team", "home_score", "visitor_score"]))


HOME_AWAY_RECORDS_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}
SELECT team,
  count(*) FILTER (WHERE side = 'home') AS home_games,
  count(*) FILTER (WHERE side = 'home' AND gf > ga) AS home_wins,
  count(*) FILTER (WHERE side = 'home' AND gf = ga) AS home_draws,
  count(*) FILTER (WHERE side = 'home' AND gf < ga) AS home_losses,
  count(*) FILTER (WHERE side = 'away') AS away_games,
  count(*) FILTER (WHERE side = 'away' AND gf > ga) AS away_wins,
  count(*) FILTER (WHERE side = 'away' AND gf = ga) AS away_draws,
  count(*) FILTER (WHERE side = 'away' AND gf < ga) AS away_losses
FROM a GROUP BY team"""


def season_goal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: goals for and against, clean sheets, blanks."""
    return standings.season_goal_records(_played(spark, data_dir, [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]))


SEASON_GOAL_RECORDS_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}
SELECT season, team, count(*) AS games, CAST(sum(gf) AS BIGINT) AS goals_for,
       CAST(sum(ga) AS BIGINT) AS goals_against,
       count(*) FILTER (WHERE ga = 0) AS clean_sheets, count(*) FILTER (WHERE gf = 0) AS failed_to_score
FROM a GROUP BY season, team"""


def rivalry_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unordered pair of teams: wins of each, draws, goals, last meeting."""
    return rivalries.rivalry_results(_played(spark, data_dir, [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]))


RIVALRY_RESULTS_SQL = f"""WITH {PLAYED_SQL},
o AS (SELECT least(home_team, visitor_team) AS team_a, greatest(home_team, visitor_team) AS team_b,
             CASE WHEN home_team <= visitor_team THEN home_score ELSE visitor_score END AS ag,
             CASE WHEN home_team <= visitor_team THEN visitor_score ELSE home_score END AS bg,
             match_date FROM m)
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE ag > bg) AS a_wins,
       count(*) FILTER (WHERE ag < bg) AS b_wins, count(*) FILTER (WHERE ag = bg) AS draws,
       CAST(sum(ag) AS BIGINT) AS a_goals, CAST(sum(bg) AS BIGINT) AS b_goals,
       max(match_date) AS last_met
FROM o GROUP BY 1, 2"""


def champion_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: top points, leaders, runner-up points and the margin."""
    return standings.champion_margin(_played(spark, data_dir, [
        "match_date", "home_team", "visitor_team", "home_score", "visitor_score"]))


CHAMPION_MARGIN_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}, {TABLE_SQL},
top AS (SELECT season, max(points) AS top_points FROM t GROUP BY season)
SELECT top.season, top_points,
       (SELECT count(*) FROM t WHERE t.season = top.season AND t.points = top_points) AS leaders,
       (SELECT max(points) FROM t WHERE t.season = top.season AND t.points < top_points) AS second_points,
       top_points - (SELECT max(points) FROM t WHERE t.season = top.season AND t.points < top_points) AS margin
FROM top"""


def points_per_game_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time points per game ranking of teams with at least 38 matches."""
    return standings.points_per_game_ranking(_played(spark, data_dir, [
        "home_team", "visitor_team", "home_score", "visitor_score"]))


POINTS_PER_GAME_RANKING_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL},
g AS (SELECT team, count(*) AS games,
             CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
      FROM a GROUP BY team HAVING count(*) >= 38)
SELECT team, games, points, points / games AS points_per_game,
       CAST(rank() OVER (ORDER BY points / games DESC) AS INT) AS ppg_rank
FROM g"""


def bottom_four_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams in each season's bottom four places (the relegation zone)."""
    return standings.bottom_four(league_table(spark, data_dir))


BOTTOM_FOUR_BY_SEASON_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}, {TABLE_SQL}, {POSITION_SQL}
SELECT season, team, points, position FROM p
QUALIFY rank() OVER (PARTITION BY season ORDER BY position DESC) <= 4"""


def rank_change_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final position against the previous season's."""
    return standings.rank_change(league_table(spark, data_dir))


RANK_CHANGE_BY_SEASON_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL}, {TABLE_SQL}, {POSITION_SQL}
SELECT c.season, c.team, c.position, p2.position AS previous_position,
       p2.position - c.position AS places_gained
FROM p c JOIN p p2 ON p2.team = c.team AND p2.season = c.season - 1"""


def home_advantage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: home win share minus away win share, and mean home goal difference."""
    return summaries.home_advantage_by_season(
        _played(spark, data_dir, ["match_date", "home_score", "visitor_score"]))


HOME_ADVANTAGE_BY_SEASON_SQL = f"""WITH {PLAYED_SQL}
SELECT CAST(year(match_date) AS INT) AS season, count(*) AS matches,
       (count(*) FILTER (WHERE home_score > visitor_score)
        - count(*) FILTER (WHERE home_score < visitor_score)) / count(*) AS home_advantage,
       avg(home_score - visitor_score) AS home_goal_difference
FROM m GROUP BY 1"""


def title_clinch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each season's champion could no longer be caught."""
    return title_race.title_clinch_dates(
        _played(spark, data_dir, ["match_date", "home_team", "visitor_team", "home_score", "visitor_score"]))


TITLE_CLINCH_DATES_SQL = f"""WITH {PLAYED_SQL}, {SIDES_SQL},
w AS (SELECT season, team, match_date AS day, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS won FROM a),
s AS (SELECT d.season, d.day, w.team, sum(won) FILTER (WHERE w.day <= d.day) AS points,
             count(*) FILTER (WHERE w.day > d.day) AS matches_left
      FROM (SELECT DISTINCT season, day FROM w) d JOIN w USING (season) GROUP BY ALL),
r AS (SELECT *, coalesce(points, 0) + 3 * matches_left AS reach FROM s),
b AS (SELECT season, day, max(reach) AS best, arg_max(team, reach) AS leader, max(reach, 2)[2] AS second FROM r GROUP BY ALL)
SELECT season, team, day AS clinch_date, CAST(coalesce(points, 0) AS BIGINT) AS points, matches_left
FROM r JOIN b USING (season, day) WHERE coalesce(points, 0) > CASE WHEN team = leader THEN second ELSE best END
QUALIFY row_number() OVER (PARTITION BY season ORDER BY day) = 1"""
