"""Reports over match sheets: cards, referees and crowds.

Cards come as a list per match.  They are counted inside the list, so no report
turns a match into one row per card, and only the counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import season_of
from touchline.functions.ranking import competition_rank


def cards_shown(side: str, *kinds: str) -> Column:
    """Entries of ``cards`` for one side and of these kinds; null entries are none."""
    return F.size(F.filter("cards", lambda c: (c["side"] == side) & c["card"].isin(*kinds)))


def discipline_table(sheets: DataFrame) -> DataFrame:
    """Fair-play table per season, fewest red cards first, then fewest yellow.

    Matches without a recorded list of cards do not count; an empty list is a
    match without cards.  Repeated rows of a match count once.
    -> season, team, games, yellows, reds, position"""
    sides = [F.struct(F.col(f"{side}_team").alias("team"), cards_shown(side, "yellow").alias("yellows"),
                      cards_shown(side, "red").alias("reds")) for side in ("home", "visitor")]
    m = sheets.where("cards is not null").select(
        "match_id", season_of("match_date").alias("season"), F.array(*sides).alias("sides")).distinct()
    t = (m.select("season", F.inline("sides")).groupBy("season", "team")
         .agg(F.count("*").alias("games"), F.sum("yellows").alias("yellows"), F.sum("reds").alias("reds")))
    return competition_rank(t, ["season"], [("reds", False), ("yellows", False)]).select(
        "season", "team", "games", "yellows", "reds", "position")


def referee_records(sheets: DataFrame) -> DataFrame:
    """Cards shown to each side and home wins under each referee, over matches
    with a referee, both scores and a recorded list of cards.
    -> referee, games, home_cards, visitor_cards, reds, cards_per_game, home_win_share"""
    m = (sheets.where("referee is not null and home_score is not null and visitor_score is not null and cards is not null")
         .select("match_id", "referee", (F.col("home_score") > F.col("visitor_score")).alias("home_won"),
                 cards_shown("home", "yellow", "red").alias("home"), cards_shown("visitor", "yellow", "red").alias("visitor"),
                 (cards_shown("home", "red") + cards_shown("visitor", "red")).alias("reds")).distinct())
    games = F.count("*")
    return m.groupBy("referee").agg(
        games.alias("games"), F.sum("home").alias("home_cards"), F.sum("visitor").alias("visitor_cards"),
        F.sum("reds").alias("reds"), (F.sum(F.col("home") + F.col("visitor")) / games).alias("cards_per_game"),
        (F.count_if("home_won") / games).alias("home_win_share"))


def home_crowds(sheets: DataFrame) -> DataFrame:
    """Spectators at each team's home matches per season.  Zero is a crowd, null
    is not. -> season, team, games, total_attendance, avg_attendance, top_attendance"""
    m = sheets.where("attendance is not null").select(
        "match_id", season_of("match_date").alias("season"), F.col("home_team").alias("team"), "attendance").distinct()
    return m.groupBy("season", "team").agg(
        F.count("*").alias("games"), F.sum("attendance").alias("total_attendance"),
        F.avg("attendance").alias("avg_attendance"), F.max("attendance").alias("top_attendance"))
