"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.checkpoints import kept


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (a, b); a component is
    named by its smallest id.

    Two steps alternate until nothing changes: each id's larger neighbours, and
    then its smaller ones, are linked to the smallest id around it. The number
    of links never grows, and long chains shrink to stars in a few rounds.
    """
    stars = kept(links.where("a <> b").select(F.greatest("a", "b").alias("id"),
                                              F.least("a", "b").alias("root")).distinct())
    seen = None
    while True:
        both = stars.union(stars.select("root", "id"))
        least = both.groupBy("id").agg(F.least(F.min("root"), "id").alias("least"))
        larger = both.join(least, "id").where("root > id").select(
            F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").select(
            F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(F.col("root"))
            .alias("id"), F.col("least").alias("root")).distinct()
        stars = kept(smaller)
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(20,0)"))
                          ).first()
        if state == seen:
            break
        seen = state
    return stars.select("id", F.col("root").alias("component")).union(
        stars.select("root", "root").distinct())
