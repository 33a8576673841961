"""How many tasks a step needs for the rows it handles."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """So many tasks that each gets about ``rows_per_task`` of ``rows`` at most and
    no core is idle: a larger table takes more tasks, not more memory in each.
    ``rows`` should be cheap to count, as a stored table is."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
