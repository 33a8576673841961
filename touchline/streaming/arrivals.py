"""Counting change-feed arrivals per UTC day as a streaming aggregation.

Repeated deliveries are dropped by a streaming deduplication on update_id,
then changes are counted per one-day window of received_at and match_id in
update mode; each micro-batch appends the updated (day, match) counters with
its batch id, and the per-day report takes the newest counter of each
(day, match).  No watermark is set, so a change arriving late still counts in
its own day and the result does not depend on arrival order.  The dedup
state holds one entry per update_id, spread over the shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.schema import DELETE, UPSERT


def day_match_counters(changes: DataFrame) -> DataFrame:
    """Streaming counters per (received_day, match_id): upserts and deletes."""
    return (changes.select("update_id", "match_id", "op", "received_at")
            .dropDuplicates(["update_id"])
            .groupBy(F.window("received_at", "1 day").alias("w"), "match_id")
            .agg(F.count_if(F.col("op") == UPSERT).alias("upserts"),
                 F.count_if(F.col("op") == DELETE).alias("deletes"))
            .select(utc_day(F.col("w.start")).alias("received_day"), "match_id",
                    "upserts", "deletes"))


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


class CounterSink:
    """``foreachBatch`` target appending updated counters under their batch id.
    A replayed batch overwrites its own folder with the same rows."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={epoch_id}")


def start_updates_per_day(changes: DataFrame, sink_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = (day_match_counters(changes).writeStream.outputMode("update")
              .foreachBatch(CounterSink(sink_root)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def updates_per_day_report(spark: SparkSession, sink_root: str) -> DataFrame:
    """received_day, upserts, deletes, matches from the appended counters."""
    c = spark.read.parquet(sink_root)
    latest = (c.groupBy("received_day", "match_id")
              .agg(F.max_by(F.struct("upserts", "deletes"), "batch").alias("c")))
    return (latest.groupBy("received_day")
            .agg(F.sum("c.upserts").cast("bigint").alias("upserts"),
                 F.sum("c.deletes").cast("bigint").alias("deletes"),
                 F.count(F.lit(1)).alias("matches")))
