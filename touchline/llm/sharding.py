"""Dealing a collection into shuffled shards by a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets small enough for a
task's memory, the second shuffles each bucket and writes it.  A shard is a
folder of whole buckets, so its rows are read in random order bucket by bucket.

The id alone decides a row's shard: of the hashes of (shard, id), the shard
with the largest takes the row.  One more shard therefore takes rows from the
others and moves none between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.joins import join_small

BUCKET_BYTES = 32 << 20    # text of the rows that are shuffled together
ROW_BYTES = 64             # counted for each row beside its text
OWN = ["shard", "bucket", "place", "slot"]


def shard_by_key(key: Column | str, shards: int, seed: int = 0) -> Column:
    """The shard (from 0) that takes a key.  Rows without a key share one."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard"))
             for s in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def _shuffled(seed: int):
    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        # Rows arrive in any order; from a fixed one, a rerun gives the same shuffle.
        fixed = np.argsort(rows["_draw"].to_numpy(), kind="stable")
        rng = np.random.default_rng([seed, key[0].as_py(), key[1].as_py()])
        order = rng.permutation(fixed)    # a Fisher-Yates shuffle
        return rows.drop_columns(["_draw"]).take(order).append_column("place", pa.array(np.arange(len(order))))
    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` under ``path``, replacing earlier shards, and return what
    ``read_shards`` gives.

    ``docs`` has doc_id and text; other columns are written too, but for those
    named shard, bucket, place or slot.  Every row is written once, null or
    repeated ones included; rows with one doc_id, or none, share a shard but
    are spread over its buckets.  Without rows there are no shards.  The input
    is read twice, at first only to measure the shards.
    """
    docs = docs.drop(*OWN)
    shard = shard_by_key("doc_id", shards, seed)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    sizes = {r[0]: r[1] for r in docs.groupBy(shard.alias("shard")).agg(F.sum(size)).collect()}
    buckets = F.array(*[F.lit(-(-sizes.get(s, 0) // bucket_bytes) or 1) for s in range(shards)])
    # Copies of a row differ in where they come from, which a repeated task does not change.
    draw = F.xxhash64(F.lit(seed), "doc_id", "text", F.col("_from"))
    dealt = (docs.withColumn("_from", F.spark_partition_id()).withColumn("_draw", draw).drop("_from")
             .withColumn("shard", shard)
             .withColumn("bucket", F.pmod("_draw", F.element_at(buckets, F.col("shard") + 1)).cast("int")))
    kept = [f for f in dealt.schema.fields if f.name != "_draw"]
    done = dealt.groupBy("shard", "bucket").applyInArrow(
        _shuffled(seed), T.StructType([*kept, T.StructField("place", T.LongType())]))
    (done.sortWithinPartitions("shard", "bucket", "place")
     .write.mode("overwrite").partitionBy("shard").parquet(path))
    return read_shards(docs, path)


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """The shards under ``path`` of rows with the columns of ``docs``: those
    columns, shard, and slot, a row's place in its shard from 0."""
    columns = docs.drop(*OWN).schema.fields
    kinds = [*columns, *[T.StructField(n, k) for n, k in (
        ("bucket", T.IntegerType()), ("place", T.LongType()), ("shard", T.IntegerType()))]]
    rows = docs.sparkSession.read.schema(T.StructType(kinds)).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    return (join_small(rows, starts.checkpoint(), ["shard", "bucket"])
            .select(*[f.name for f in columns], "shard", (F.col("_start") + F.col("place")).alias("slot")))
