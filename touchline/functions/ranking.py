"""Competition ranks (1, 2, 2, 4) that scale with the number of ranked rows.

A window ranked over a whole season sends every team of that season to one
task, and a window over a whole table sends everything to one task.  These
helpers rank through a histogram of the distinct sort keys instead: rows are
first counted per distinct key (a map-side combined aggregate), the prefix sum
runs over the distinct keys only, and the rank joins back on the key.  The
window input is bounded by the number of distinct score tuples, not by rows.

The ranked table is read twice (for the histogram and for the join back), so
it is checkpointed first: inputs here are per-team aggregates, far cheaper to
write once than to recompute from the match table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[tuple[str, bool]]   # (column, descending)


def _sorted(order: Order) -> list:
    return [F.col(c).desc() if descending else F.col(c).asc() for c, descending in order]


def competition_rank(df: DataFrame, by: Sequence[str], order: Order,
                     rank_col: str = "position") -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows in the same ``by`` group that
    sort strictly ahead on ``order``.  Rows equal on every order column share
    a rank, and the next rank skips.  Order columns must not be null.
    With no ``by`` columns the rank is global (see ``global_rank``)."""
    if not by:
        return global_rank(df, order, rank_col)
    df = df.checkpoint()
    keys = [c for c, _ in order]
    hist = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_ties"))
    ahead = (Window.partitionBy(*by) if by else Window).orderBy(*_sorted(order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(*by, *keys,
                       (F.coalesce(F.sum("_ties").over(ahead), F.lit(0)) + 1)
                       .cast("int").alias(rank_col))
    return df.join(hist, on=[*by, *keys], how="inner")


def rows_strictly_after(df: DataFrame, by: Sequence[str], order: Order,
                        out_col: str) -> DataFrame:
    """Add ``out_col`` = the number of rows of the same ``by`` group that sort
    strictly *after* the row on ``order`` (worse, for a ranking)."""
    df = df.checkpoint()
    keys = [c for c, _ in order]
    hist = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_ties"))
    # Counted from the end: a frame up to the end would be summed anew for every row.
    after = (Window.partitionBy(*by) if by else Window).orderBy(*_sorted([(c, not d) for c, d in order])) \
        .rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(*by, *keys,
                       F.coalesce(F.sum("_ties").over(after), F.lit(0)).alias(out_col))
    return df.join(hist, on=[*by, *keys], how="inner")


def global_rank(df: DataFrame, order: Order, rank_col: str = "rank") -> DataFrame:
    """Competition rank over the whole table without a single-task window.

    The distinct sort keys (with their row counts) are range-partitioned on
    the sort order, so every key lands in exactly one partition and earlier
    partitions hold only keys ahead of it.  The partition assignment is
    checkpointed to keep it fixed, each partition ranks its own keys, and
    a prefix sum over the per-partition counts (one row per partition, a
    bounded table) supplies each partition's offset."""
    df = df.checkpoint()
    keys = [c for c, _ in order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ties"))
    ranged = (hist.repartitionByRange(parts, *_sorted(order))
              .withColumn("_part", F.spark_partition_id())).checkpoint()
    sizes = ranged.groupBy("_part").agg(F.sum("_ties").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    ahead = Window.partitionBy("_part").orderBy(*_sorted(order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("_part", *keys,
                          F.coalesce(F.sum("_ties").over(ahead), F.lit(0)).alias("_local"))
    ranks = (local.join(F.broadcast(offsets), "_part")
             .select(*keys, (F.col("_offset") + F.col("_local") + 1).cast("int").alias(rank_col)))
    return df.join(ranks, on=keys, how="inner")
