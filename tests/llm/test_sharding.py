"""Shuffled shards: every row once, gapless slots, and growth by one shard."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from touchline.llm import sharding


def _shards(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.shard, []).append(r)
    return found


def test_every_row_once_in_gapless_slots(spark):
    rows = [(i, f"text {i} " * (i % 7), i % 3) for i in range(3_000)]
    rows += [(None, f"nameless {i}", None) for i in range(1_000)] + [(5, None, 1)] * 2 + [(7, "twice", 7)] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long").repartition(6)
    out = sharding.write_shards(docs, tempfile.mkdtemp(prefix="shards-"), shards=5, bucket_bytes=20_000)
    assert out.columns == ["doc_id", "text", "shard", "slot"]
    found = _shards(out)
    assert Counter((r.doc_id, r.text) for s in found.values() for r in s) == Counter(r[:2] for r in rows)
    for s in found.values():
        assert sorted(r.slot for r in s) == list(range(len(s)))
    assert len({r.shard for s in found.values() for r in s if r.doc_id is None}) == 1


def test_reruns_agree_and_order_is_random(spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    a, b, c = [{r.doc_id: (r.shard, r.slot) for r in sharding.write_shards(
        docs, tempfile.mkdtemp(prefix="shards-"), shards=4, seed=s).collect()} for s in (1, 1, 2)]
    assert a == b != c
    first = [i for i, (s, _) in sorted(a.items(), key=lambda x: x[1]) if s == 0]
    rising = sum(x < y for x, y in zip(first, first[1:]))
    assert 0.45 < rising / len(first) < 0.55


def test_buckets_are_memory_sized_even_for_one_hot_key(spark):
    docs = spark.range(8_000).select(F.lit(1).cast("long").alias("doc_id"), F.repeat(F.lit("x"), F.lit(936)).alias("text"))
    path = tempfile.mkdtemp(prefix="shards-")
    sharding.write_shards(docs.repartition(50), path, shards=3, bucket_bytes=1_000_000)
    sizes = [r[1] for r in spark.read.parquet(path).groupBy("bucket").count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 2_500


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5_000).select(sharding.shard_by_key("id", 16).alias("a"), sharding.shard_by_key("id", 17).alias("b"))
    moved = [r for r in keys.collect() if r.a != r.b]
    assert {r.b for r in moved} == {16} and 150 < len(moved) < 450


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.write_shards(docs, tempfile.mkdtemp(prefix="shards-")).count() == 0
