"""Typed tables stored as Parquet, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.tasks import tasks_for
from touchline.schema import MATCH_COLUMNS

# Most ids of repeated matches that are sent to every executor, 8 bytes each.
REPEATED_IDS = 4_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed match table; may hold repeated rows of one match."""
    return read_table(spark, data_dir, "match_results")


def match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of match changes (upserts and deletes)."""
    return read_table(spark, data_dir, "match_updates")


def match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered match files: file_name, line_no, line."""
    return read_table(spark, data_dir, "match_lines")


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of saved team and season totals: path, line_no, line."""
    return read_table(spark, data_dir, "record_lines")


def distinct_matches(results: DataFrame, columns: list[str] | None = None,
                     played_only: bool = False) -> DataFrame:
    """One row per match_id, keeping ``columns`` (all sixteen by default).

    Rows that share a match_id are copies, so the distinct projected rows are
    exactly one per match_id; only those of repeated ids are shuffled, see
    ``distinct_rows``.  Columns are pruned and the played filter applied first, so
    the scan reads only what the report needs and the filter reaches Parquet.
    """
    cols = list(MATCH_COLUMNS if columns is None else columns)
    if "match_id" not in cols:
        cols = ["match_id"] + cols
    df = results
    if played_only:
        df = df.where(F.col("home_score").isNotNull() & F.col("visitor_score").isNotNull())
    return distinct_rows(df.select(*cols))


def distinct_rows(matches: DataFrame) -> DataFrame:
    """The distinct rows of ``matches``, of which few share a match_id.

    The ids that stand on several rows are found first.  While they are few,
    only their rows are shuffled and compared and all others pass as they are, so
    most matches are neither moved nor held in memory; otherwise all rows are."""
    # Hashed, so that rows without an id are compared too.
    keyed = matches.withColumn("_key", F.xxhash64("match_id"))
    repeated = (keyed.select("_key").repartition(tasks_for(matches), "_key").groupBy("_key")
                .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key").checkpoint())
    if repeated.count() > REPEATED_IDS:
        return matches.distinct()
    once, copies = (keyed.join(F.broadcast(repeated), "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
    return once.unionByName(copies.distinct())


def played_matches(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per match_id with both scores known."""
    return distinct_matches(results, columns, played_only=True)
