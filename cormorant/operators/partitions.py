"""Tables in partitions of bounded size, so that a task's memory doesn't grow with its table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows in a partition, about, and the most rows of a table that is left in the partitions it has.
PARTITION_ROWS, SMALL_ROWS = 1_000_000, 4_000_000
#: Rows that are worth a task of their own where a model is fitted.
TASK_ROWS = 10_000


def bounded_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Deal a large table into partitions of about a million rows; rows equal in ``columns`` (or in all) stay together."""
    rows = df.count()
    if rows <= SMALL_ROWS:
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(-(-rows // PARTITION_ROWS), least), *(columns or df.columns))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Deal rows that are read many times evenly over all cores; a few thousand rows stay in the partitions they have."""
    rows = df.count()
    tasks = min(df.sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS)
    return df if tasks <= 1 else df.repartition(max(tasks, -(-rows // PARTITION_ROWS)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once; a task holds the distinct rows of one partition of bounded size."""
    return bounded_partitions(df).dropDuplicates()
