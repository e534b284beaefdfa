"""Dense surrogate keys.

A dimension key is the position 1..N of a row in the order of its natural
key, so keys are dense, distinct and do not depend on how the input is
partitioned or how often the job reruns.

Inputs that are small by nature (a calendar, the carriers) are numbered with
one window. All others are range-partitioned on the order columns and
checkpointed, so that both passes below see the same layout (range bounds come
from a sample and may differ between two executions of the same plan). The
rows of each range are counted, and a range's running offset is added to the
row's position in it. The offsets have one row per range, a size bounded by
the number of shuffle partitions, so broadcasting them is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.session import ensure_checkpoint_dir

def _as_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def dense_keys(df: DataFrame, order_by: Sequence[str | Column], key_name: str,
               bounded: bool = False) -> DataFrame:
    """Add ``key_name`` = position 1..N of each row in ``order_by`` order
    (ascending, NULLs first, strings in binary order). Rows tying on
    ``order_by`` get consecutive keys in an unspecified order.

    ``bounded`` declares that the input does not grow with the orders, so that
    one task can number it."""
    order = _as_cols(order_by)
    if bounded:
        window = Window.orderBy(*order)
        return df.withColumn(key_name, F.row_number().over(window).cast("long"))
    return _dense_keys_by_range(df, order, key_name)


def _dense_keys_by_range(df: DataFrame, order: list[Column], key_name: str) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*order)
                .withColumn("_range", F.spark_partition_id())
                .checkpoint(eager=True))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
                     .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
                     .select("_range", "_offset"))
    within = Window.partitionBy("_range").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_range")
                  .withColumn(key_name,
                              (F.col("_offset") + F.row_number().over(within)).cast("long"))
                  .drop("_range", "_offset"))
