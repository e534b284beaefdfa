"""Dimension lookups.

Lookups are many-to-one equi-joins from a fact-sized input to a
dimension. They carry no broadcast hint by default: the planner
broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-decides from the actual shuffle sizes
(``spark.sql.adaptive.autoBroadcastJoinThreshold``). A larger dimension
is joined by sort-merge, where adaptive execution splits the partitions
of hot keys (one product or customer may carry a large share of all
lines). Aggregating queries avoid hot keys altogether by aggregating
lines to the dimension's grain before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.counting import dealt


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
           how: str = "left") -> DataFrame:
    """Join ``fact`` to ``dim`` (left by default: a miss gives NULLs and
    keeps the fact row). Project ``dim`` to its key and the wanted
    attributes first, so no column names clash."""
    return fact.join(dim, on, how)


def hot_keys(fact: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of ``fact``'s rows. Counting
    combines map-side, and at most ``1 / min_share`` keys qualify, so the
    result is small enough to broadcast whatever the input size. The row
    total is fetched first as a single number."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    threshold = fact.count() * min_share
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(threshold)).select(key)


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot: DataFrame, salts: int = 16,
                how: str = "left", rows: int | None = None) -> DataFrame:
    """Equi-join on ``key`` that splits the rows of hot keys over ``salts``
    tasks. Fact rows of a hot key get a salt from a hash of the whole row
    (deterministic, so a recomputed task sends each row to the same place);
    the dimension's rows for hot keys are copied once per salt; every other
    key keeps salt 0. ``hot`` lists the hot keys (see :func:`hot_keys`) and
    must be small. For sessions without adaptive skew handling, or when
    the skew must be split regardless of shuffle statistics. With ``rows``, the
    number of fact rows, a large fact is joined in more tasks."""
    flagged = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    salted_fact = (fact.join(flagged, key, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts)))
                               .otherwise(F.lit(0)).cast("int"))
                   .drop("_hot"))
    all_salts = F.sequence(F.lit(0), F.lit(salts - 1))
    salted_dim = (dim.join(flagged, key, "left")
                  .withColumn("_salt", F.explode(F.when(F.col("_hot"), all_salts)
                                                 .otherwise(F.array(F.lit(0)))))
                  .drop("_hot"))
    if rows is not None:
        salted_fact, salted_dim = (dealt(side, rows, key, "_salt") for side in (salted_fact, salted_dim))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def first_key_per_id(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """One row per natural id with its smallest surrogate key, for
    dimensions that may hold copies of a member; joining on it can never
    multiply fact rows."""
    return dim.groupBy(natural).agg(F.min(key).alias(key))
