"""Shuffles whose tasks stay small, however large the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` shuffled by ``keys``, with a task for every ``ROWS_PER_TASK`` of its ``rows``.

    Spark sizes shuffled partitions by their compressed bytes, of which narrow rows take
    so few that millions would be sorted in one task.  Small tables are left to Spark.
    """
    tasks = rows // ROWS_PER_TASK
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)
