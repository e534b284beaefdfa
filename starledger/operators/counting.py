"""Counting equal rows of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def dealt(df: DataFrame, rows: int, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys``: to more tasks than the
    session's usual number if each would get more than ``rows_per_task`` rows."""
    tasks = -(-rows // rows_per_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


def count_equal(df: DataFrame, name: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every distinct row of ``df`` and, as ``name``, how often it occurs; NULLs are equal.

    Rows are dealt out before they are counted, so that a task's table of counts doesn't grow
    with the files. Equal rows from different parts of the input are counted apart first, so
    that no task gets all copies of a frequent row."""
    keys, part, rows = df.columns, "part of the input", df.count()
    counts = dealt(df.withColumn(part, F.spark_partition_id()), rows, *keys, part,
                   rows_per_task=rows_per_task).groupBy(*keys, part).agg(F.count(F.lit(1)).alias(name))
    return dealt(counts.drop(part), rows, *keys, rows_per_task=rows_per_task) \
        .groupBy(*keys).agg(F.sum(name).alias(name))
