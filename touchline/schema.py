"""Column layout of the match table and the sentinels its text uses."""

from pyspark.sql import types as T

# The sixteen match columns, in the order of the comma-separated match files.
MATCH_COLUMNS = [
    "match_id", "round", "match_date", "kickoff",
    "home_team", "visitor_team", "home_formation", "visitor_formation",
    "home_coach", "visitor_coach", "winner", "stadium",
    "home_score", "visitor_score", "home_state", "visitor_state",
]

MATCH_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("kickoff", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("visitor_team", T.StringType()),
    T.StructField("home_formation", T.StringType()),
    T.StructField("visitor_formation", T.StringType()),
    T.StructField("home_coach", T.StringType()),
    T.StructField("visitor_coach", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("stadium", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("visitor_score", T.IntegerType()),
    T.StructField("home_state", T.StringType()),
    T.StructField("visitor_state", T.StringType()),
])

# Text columns of a match (everything that is not a number or a date).
MATCH_TEXT_COLUMNS = [
    f.name for f in MATCH_SCHEMA.fields if isinstance(f.dataType, T.StringType)
]

# The winner text of a drawn match.
DRAW = "-"
# A coach field holding exactly one space means the coach is unknown.
UNKNOWN_COACH = " "

# Change-feed operations.
UPSERT = "upsert"
DELETE = "delete"
