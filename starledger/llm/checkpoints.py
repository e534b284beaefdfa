"""Results kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starledger.session import ensure_checkpoint_dir


#: Spark's setting that shuffle files go as soon as their query has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting of how much a Python worker receives at a time. By default this is
#: counted in rows first, and ten thousand texts take much memory on both sides.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: So many tables are added up by one task.
ADDED_AT_ONCE = 4


@contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored where every executor can read it, so
    that later steps neither repeat the work nor depend on a lost executor.
    What was shuffled for it is not needed any more and leaves the disks."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    with _settings(spark, **{DROP_SHUFFLES: "true", BATCH_BYTES: "4m"}):
        return df.select("*").checkpoint()  # a new query, which the settings concern


def task_per_core(df: DataFrame) -> DataFrame:
    """The stored ``df`` in no more partitions than the cluster has cores, without a
    shuffle. For sums and bit tables of fixed size, of which each task hands one on."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def added_up(tables: DataFrame, add: Callable[[tuple, tuple], tuple]) -> tuple | None:
    """The rows of ``tables``, whose columns are binary, made one by ``add``. Tasks add
    up a few rows each until few are left for the driver. None if there are no rows."""

    def total(batches: Iterable[pa.RecordBatch]) -> tuple | None:
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        first = next(rows, None)
        return None if first is None else reduce(add, rows, first)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (row := total(batches)) is not None:
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.binary()) for value in row], names)

    names, schema = tables.columns, tables.schema
    left = tables.sparkSession.sparkContext.defaultParallelism
    while left > ADDED_AT_ONCE:
        left = -(-left // ADDED_AT_ONCE)
        tables = tables.repartition(left).mapInArrow(together, schema)
    return total(tables.toArrow().to_batches())
