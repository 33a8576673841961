"""Streaming jobs: the feed split into several files and batches, applied
out of order, equals the batch merge; a restart changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from touchline.plans import streams
from touchline.schema import MATCH_COLUMNS
from touchline.sources.tables import distinct_matches, match_results, match_updates
from touchline.streaming import arrivals, feed


def _split_feed(spark, d, parts=4):
    """Write the feed as ``parts`` Parquet files, newest changes first, so
    later batches carry older changes."""
    folder = tempfile.mkdtemp(prefix="feed-")
    u = match_updates(spark, d)
    # Slice by arrival day, newest slice first.
    days = F.datediff(F.to_date("received_at"), F.lit("2023-08-01"))
    for i in range(parts):
        (u.where(F.pmod(F.floor(days / 100), F.lit(parts)) == parts - 1 - i)
         .coalesce(1).write.parquet(os.path.join(folder, f"part{i}")))
    return folder


def test_feed_table_may_be_a_file_or_a_folder_of_files(spark, data_root):
    d, folder = f"{data_root}/odd", tempfile.mkdtemp(prefix="feed folder-")
    match_updates(spark, d).repartition(3).write.parquet(f"{folder}/match_updates.parquet")
    match_results(spark, d).repartition(2).write.parquet(f"{folder}/match_results.parquet")
    for job in (streams.stream_current_matches, streams.stream_live_standings, streams.updates_per_day):
        got = rows_of(job(spark, folder))
        assert got and got == rows_of(job(spark, d))


def test_standings_move_without_reading_the_table_again(spark, tmp_path):
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    columns = "match_id bigint, match_date date, home_team string, visitor_team string, home_score int, visitor_score int"
    rest = [f"CAST(NULL AS STRING) AS {c}" for c in MATCH_COLUMNS if c not in columns.replace(",", "").split()]
    day = dt.date(2023, 5, 1)
    keys = f"{columns}, _op string, _received_at timestamp, _update_id bigint"
    rows = [(1, day, "A", "B", 1, 0, None, None, None), (2, day, "A", "C", 0, 0, None, None, None),
            (3, day, "B", "C", 2, 0, "upsert", t[2], 5), (4, day, "C", "A", None, None, None, None, None),
            (5, day, "B", "A", None, None, "delete", t[0], 1), (None, day, "D", "E", 1, 0, None, None, None)]
    spark.createDataFrame(rows, keys).selectExpr("*", *rest).write.parquet(f"{tmp_path}/table")
    table = spark.read.parquet(f"{tmp_path}/table")
    news = [(10, "upsert", t[3], 1, day, "A", "B", 0, 2), (11, "delete", t[3], 2, None, None, None, None, None),
            (4, "upsert", t[1], 3, day, "B", "C", 0, 9), (12, "upsert", t[3], 4, day, "C", "A", 1, 1),
            (13, "upsert", t[3], 5, day, "B", "A", 3, 0), (14, "upsert", t[3], 6, day, "D", None, 1, 0),
            (15, "delete", t[3], 7, None, None, None, None, None), (16, "upsert", t[3], None, day, "D", "E", 4, 0)]
    batch = spark.createDataFrame(news, f"update_id bigint, op string, received_at timestamp, {columns}").selectExpr("*", *rest)
    merged, delta = feed.apply_changes(table, batch)
    assert "FileScan" not in delta._jdf.queryExecution().executedPlan().toString()
    # Old scores go and new ones come; an older change (match 3) moves nothing, and a match without an id is only added.
    moved = feed.add_standings(feed.standing_contributions(feed.visible(table)), delta)
    want = feed.standing_contributions(feed.visible(merged))
    assert rows_of(moved.drop("points")) == rows_of(want)
    assert sorted((r.match_id or 0, r.home_score) for r in feed.visible(merged).collect()) == [
        (0, 1), (0, 4), (1, 0), (3, 2), (4, 1), (5, 3), (6, 1)]


def _steps_above_scans(plan):
    """The lines of a printed plan that a table passes after it is read."""
    above, found = [], []
    for line in plan.splitlines():
        depth = re.search(r"\w", line).start()
        above = [(d, text) for d, text in above if d < depth] + [(depth, line)]
        if "FileScan" in line:
            found += [text for _, text in above]
    return found


def test_updates_per_day_independent_of_batches(spark, data_root):
    d = f"{data_root}/odd"
    folder = _split_feed(spark, d)
    root = tempfile.mkdtemp(prefix="days-")
    schema = match_updates(spark, d).schema
    changes = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(folder)
    arrivals.start_updates_per_day(changes, f"{root}/c", f"{root}/_ckpt").awaitTermination()
    got = rows_of(arrivals.updates_per_day_report(spark, f"{root}/c"))
    u = match_updates(spark, d).dropDuplicates(["update_id"])
    want = (u.groupBy(F.to_date("received_at").alias("received_day"))
            .agg(F.count_if(F.col("op") == "upsert").alias("upserts"),
                 F.count_if(F.col("op") == "delete").alias("deletes"),
                 F.count_distinct("match_id").alias("matches")))
    assert got == rows_of(want)
