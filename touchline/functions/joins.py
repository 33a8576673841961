"""Joins against a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor.
BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after counting
    it: within ``max_rows`` it is shipped to every executor and ``big`` is not
    shuffled; beyond that the join is an ordinary shuffle join.  ``small``
    should be cheap to count (materialised or a small aggregate)."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


# Places in the marks of ``split_by_ids``; 64 of them make a row, so at most
# 2 million rows are sent to every executor, however many ids there are.
PLACES = 1 << 27


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str = "match_id") -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` is surely not in ``ids``, and the
    few others, among them all whose key is.

    Every id marks the place its hash gives.  The marks go to all executors, so a
    table is parted without being shuffled, and only its second part needs an exact
    join.  The more ids there are, the more other rows share a marked place."""
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    word, bit = F.shiftright(place, 6).alias("_word"), (place % 64).cast("int")
    marks = (ids.select(word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")).checkpoint())
    marked = rows.select("*", word).join(F.broadcast(marks), "_word", "left")
    near = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.where(~near).select(*rows.columns), marked.where(near).select(*rows.columns)
