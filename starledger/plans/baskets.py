"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.counting import count_equal
from starledger.operators.joins import hot_keys, salted_join
from starledger.operators.ranking import top_k
from starledger.sources.tables import SourceTables

#: Orders with a larger share of all products in orders are split over several tasks.
HUGE_ORDER = 0.001


def pair_counts(baskets: DataFrame) -> DataFrame:
    """How many orders hold both products, for all pairs (product_id < companion_id)
    of ``baskets`` (order_id, product_id; no row twice). Each task adds up its own
    pairs before they are shuffled, so a popular product is never gathered. Large tables
    are joined in more tasks, so that a task's pairs don't grow with them."""
    others = baskets.withColumnRenamed("product_id", "companion_id")
    pairs = salted_join(baskets, others, "order_id", hot_keys(baskets, "order_id", HUGE_ORDER),
                        how="inner", rows=baskets.count()).where(F.col("product_id") < F.col("companion_id"))
    return pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))


def products_bought_together(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """For every known product the ``n`` others most often found in the same order,
    and the share of its orders that hold them. An order counts once, however many
    of its lines name a product; ties go to the smaller companion id."""
    src = SourceTables(spark, source_dir)
    products = src.product_master.select("product_id", "product_name")
    baskets = count_equal(src.order_lines.select("order_id", "product_id"), "lines").drop("lines").join(
        products.select("product_id"), "product_id", "left_semi")
    pairs = pair_counts(baskets)
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                          F.col("product_id").alias("companion_id"), "orders_together"))
    best = top_k(both, "orders_together", "companion_id", n, partition_by=["product_id"])
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    names = products.select(F.col("product_id").alias("companion_id"),
                            F.col("product_name").alias("companion_name"))
    return best.join(orders, "product_id").join(names, "companion_id").select(
        "product_id", "rank", "companion_id", "companion_name", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("share"))
