"""Applying the match change feed as a stream.

``start_current_matches`` reads the feed with Structured Streaming and, per
micro-batch (``foreachBatch``), merges the batch's deciding changes into the
match table and moves the season standings by the difference between the old
and new versions of the touched matches.

Exactly-once: each micro-batch writes the next version of both tables, under
the name of its feed (the checkpoint folder) and its number there; a batch
replayed after a restart finds itself named and changes nothing.  Several feeds
may follow each other into the same tables, one at a time.

Ordering: the table keeps, per match, the (received_at, update_id) of the
change that produced it, and deleted matches stay as tombstones, so a change
older than the one applied never overwrites it, whatever order the feed
arrives in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.columns import season_of
from touchline.functions.joins import join_small, split_by_ids
from touchline.operators.matches import team_sides
from touchline.operators.updates import deciding_changes
from touchline.schema import DELETE, MATCH_COLUMNS
from touchline.sources import versioned

KEY_COLS = ["_op", "_received_at", "_update_id"]
STANDING_KEYS = ["season", "team"]
SCORED_COLS = ["match_date", "home_team", "visitor_team", "home_score", "visitor_score"]
STANDING_SUMS = ["games", "wins", "draws", "losses", "goals_for", "goals_against"]


def initial_matches(base: DataFrame) -> DataFrame:
    """The base table (one row per match) with empty change keys."""
    return base.select(*MATCH_COLUMNS, F.lit(None).cast("string").alias("_op"),
                       F.lit(None).cast("timestamp").alias("_received_at"),
                       F.lit(None).cast("bigint").alias("_update_id"))


def visible(table: DataFrame, columns: list[str] = MATCH_COLUMNS) -> DataFrame:
    """Current matches: every row that is not a delete tombstone."""
    return table.where(F.col("_op").isNull() | (F.col("_op") != DELETE)).select(*columns)


def standing_contributions(m: DataFrame, sign: int = 1) -> DataFrame:
    """Per (season, team), the totals that matches with both scores add."""
    played = m.where(F.col("home_score").isNotNull() & F.col("visitor_score").isNotNull())
    s = team_sides(played.select(season_of("match_date").alias("season"), "home_team",
                                 "visitor_team", "home_score", "visitor_score"), keep=["season"])
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return s.groupBy(*STANDING_KEYS).agg(
        (F.count(F.lit(1)) * sign).alias("games"),
        (F.count_if(gf > ga) * sign).alias("wins"), (F.count_if(gf == ga) * sign).alias("draws"),
        (F.count_if(gf < ga) * sign).alias("losses"),
        (F.sum(gf) * sign).cast("bigint").alias("goals_for"),
        (F.sum(ga) * sign).cast("bigint").alias("goals_against"))


def with_points(t: DataFrame) -> DataFrame:
    return t.withColumn("points", (F.lit(3) * F.col("wins") + F.col("draws")).cast("bigint"))


def apply_changes(table: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge one batch of changes into ``table`` (with change keys).

    Returns the new table and the standings delta (new minus old
    contributions of the matches the batch actually changed).

    Only matches named in the batch are merged.  The table is parted first, so
    that however many ids the batch has, only the rows that may be among them are
    joined and shuffled, and all others pass through.  What a change
    replaces is kept beside it, so the delta does not read the table again."""
    d = deciding_changes(batch).select(
        *MATCH_COLUMNS, F.col("op").alias("_op"), F.col("received_at").alias("_received_at"),
        F.col("update_id").alias("_update_id")).checkpoint()
    ids = d.select("match_id")
    apart, near = split_by_ids(table, ids)
    near = near.checkpoint()
    untouched = apart.unionByName(join_small(near, ids, "match_id", "left_anti"))
    touched = join_small(near, ids, "match_id", "left_semi")
    cur, new = touched.alias("cur"), d.alias("new")
    j = cur.join(new, F.col("cur.match_id") == F.col("new.match_id"), "right_outer")
    cur_key = F.struct(F.col("cur._received_at"), F.col("cur._update_id"))
    new_key = F.struct(F.col("new._received_at"), F.col("new._update_id"))
    # The batch wins when the match is new, was never changed, or its change is newer.
    take_new = F.col("cur.match_id").isNull() | F.col("cur._received_at").isNull() | (new_key > cur_key)
    cols = MATCH_COLUMNS + KEY_COLS
    merged_touched = j.select(
        *[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in cols],
        take_new.alias("_changed"), F.struct(*[f"cur.{c}" for c in SCORED_COLS + ["_op"]]).alias("_old")).checkpoint()
    changed = merged_touched.where("_changed")
    old_rows = visible(changed.select("_old.*"), SCORED_COLS)       # without scores where the match is new
    delta = standing_contributions(old_rows, -1).unionByName(
        standing_contributions(visible(changed), 1))
    merged = untouched.select(*cols).unionByName(merged_touched.select(*cols))
    return merged, delta


def add_standings(standings: DataFrame, delta: DataFrame) -> DataFrame:
    """Standings plus a delta; (season, team) rows left with no games vanish."""
    both = standings.select(*STANDING_KEYS, *STANDING_SUMS).unionByName(delta)
    return with_points(both.groupBy(*STANDING_KEYS)
                       .agg(*[F.sum(c).cast("bigint").alias(c) for c in STANDING_SUMS])
                       .where(F.col("games") > 0))


class ChangeFeedSink:
    """``foreachBatch`` target keeping the match table and standings current.
    ``feed`` tells this feed's batches from those of others into the same tables."""

    def __init__(self, matches_root: str, standings_root: str, feed: str):
        self.matches_root = matches_root
        self.standings_root = standings_root
        self.feed = feed

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, work = batch.sparkSession, f"{self.feed}#{epoch_id}"
        done = versioned.finished(spark, self.standings_root)
        if work in done.values():
            return                       # a replayed batch: already applied
        # What a batch broke off in the middle wrote lies above the finished standings.
        prior, target = max(done), max(done) + 1
        table = versioned.read_version(spark, self.matches_root, prior)
        standings = versioned.read_version(spark, self.standings_root, prior)
        merged, delta = apply_changes(table, batch)
        merged.write.mode("overwrite").parquet(versioned.version_path(self.matches_root, target))
        # The standings version is written last: it marks the batch as done in both tables.
        versioned.write_version(add_standings(standings, delta), self.standings_root, target, work)


def initialise_tables(base: DataFrame, matches_root: str, standings_root: str) -> None:
    """Version 0 of both tables from the base matches (one row per match)."""
    spark = base.sparkSession
    if versioned.versions(spark, standings_root):
        return
    versioned.write_version(initial_matches(base), matches_root, 0)
    table = versioned.read_version(spark, matches_root, 0)
    versioned.write_version(with_points(
        standing_contributions(visible(table)).select(*STANDING_KEYS, *STANDING_SUMS)),
        standings_root, 0)


def start_current_matches(changes: DataFrame, matches_root: str, standings_root: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream applying ``changes`` (a streaming DataFrame of the
    feed) to the tables, which must have been initialised."""
    writer = (changes.writeStream.foreachBatch(ChangeFeedSink(matches_root, standings_root, checkpoint))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_matches(spark: SparkSession, matches_root: str, standings_root: str) -> DataFrame:
    """The match table (sixteen columns) as of the current standings."""
    return visible(versioned.read_version(spark, matches_root, versioned.latest_or_none(spark, standings_root)))


def current_standings(spark: SparkSession, standings_root: str) -> DataFrame:
    """The current standings: season, team, games, wins, draws, losses,
    goals_for, goals_against, points."""
    return versioned.read_version(spark, standings_root).select(
        *STANDING_KEYS, *STANDING_SUMS, "points")


def feed_stream(spark: SparkSession, folder: str, name_glob: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of the Parquet files under ``folder`` whose
    names match ``name_glob``, or that lie in a folder of such a name; the
    schema is taken from the files present."""
    # A pattern even for a plain name: a stream takes a single file only by pattern.
    path = f"{folder.rstrip('/')}/{{{name_glob}}}"
    schema = spark.read.parquet(path).schema
    # Feed files are taken whatever their age.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
