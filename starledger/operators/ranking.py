"""Rankings and shares over aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, value: str, name: str, n: int, rank: str = "rank",
          partition_by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` rows with the highest ``value``, ties broken by ``name``
    ascending, with ``rank`` = 1..n. With ``partition_by`` the ranking is
    done within each group.

    Without groups the limit runs as a distributed top-k (each task keeps
    its own best ``n``), and the rank window then sees only ``n`` rows. With
    groups the rank filter is applied inside each task before the shuffle
    (window group limit), so each group ships at most ``n`` rows per task.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    order = [F.col(value).desc(), F.col(name).asc()]
    if not partition_by:
        best = df.orderBy(*order).limit(n)
        return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(window).cast("int"))
              .where(F.col(rank) <= n))


def best_name(df: DataFrame, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by`` (or overall), the ``name`` with the highest
    ``value``, ties to the smallest name, as columns ``name`` and
    ``value``. A single aggregate: the smallest ``(-value, name)`` pair."""
    pick = F.min(F.struct(F.negative(F.col(value)).alias("v"), F.col(name).alias("n")))
    grouped = df.groupBy(*by) if by else df.groupBy()
    return (grouped.agg(pick.alias("_best"))
                   .select(*by, F.col("_best.n").alias(name),
                           F.negative(F.col("_best.v")).alias(value)))


def with_share(df: DataFrame, value: str, share: str = "share",
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``share`` = ``value`` / sum of ``value`` within the partition;
    NULL when that sum is 0."""
    window = Window.partitionBy(*partition_by)
    total = F.sum(F.col(value)).over(window)
    return df.withColumn(share, F.try_divide(F.col(value).cast("double"), total.cast("double")))
