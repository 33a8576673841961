"""How many texts Python workers get at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = 1_000


def short_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in batches of at most ROWS rows, for
    the rest of the session; Spark's default of 10,000 is meant for short rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS:
        spark.conf.set(name, str(ROWS))
