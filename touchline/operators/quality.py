"""Rule checks over the typed match table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import is_blank

RULES = ["unplayed", "winner_case", "winner_mismatch", "coach_unknown", "state_missing",
         "stadium_spaces", "round_missing", "same_team"]


def broken_rules(m: DataFrame) -> DataFrame:
    """One row per (match_id, rule_name) that a match breaks.

    Winner rules compare the winner text with the one the scores imply (home
    team, visitor team or '-') and apply only to matches with both scores."""
    hs, vs, w = F.col("home_score"), F.col("visitor_score"), F.col("winner")
    played = hs.isNotNull() & vs.isNotNull()
    expected = (F.when(hs > vs, F.col("home_team")).when(hs < vs, F.col("visitor_team"))
                .otherwise(F.lit("-")))
    differs = w.isNull() | (w != expected)
    same_ignoring_case = w.isNotNull() & (F.lower(w) == F.lower(expected))

    def unknown(c):
        return is_blank(c) | (F.col(c) == " ")

    checks = {
        "unplayed": ~played,
        "winner_case": played & differs & same_ignoring_case,
        "winner_mismatch": played & differs & ~same_ignoring_case,
        "coach_unknown": unknown("home_coach") | unknown("visitor_coach"),
        "state_missing": is_blank("home_state") | is_blank("visitor_state"),
        "stadium_spaces": F.col("stadium").rlike(r"^\s|\s$"),
        "round_missing": F.col("round").isNull(),
        "same_team": F.col("home_team") == F.col("visitor_team"),
    }
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (m.select("match_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule_name")))
