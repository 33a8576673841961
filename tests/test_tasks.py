"""Larger tables take more tasks, not larger ones."""

from touchline.functions.tasks import ROWS_PER_TASK, tasks_for


def test_tasks_grow_with_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(0)) == tasks_for(spark.range(1000)) == cores
    assert tasks_for(spark.range(1001), 100) == 11
    assert tasks_for(spark.range(40 * ROWS_PER_TASK)) == 40
