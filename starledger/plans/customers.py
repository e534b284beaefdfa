"""Reports on how customers behave over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.expressions import amount_sum, money_sum
from starledger.operators.keys import dense_keys
from starledger.plans.views import SalesModel
from starledger.session import ensure_checkpoint_dir


def monthly_purchases(model: SalesModel) -> DataFrame:
    """customer_code, year_month and the exact amount of each month in which a known
    customer bought. Lines are added up per order before any join."""
    return (model.dated_orders().where(F.col("year_month").isNotNull())
            .groupBy("customer_code", "year_month").agg(F.sum("amount").alias("amount"))
            .join(model.src.customer_master.select("customer_code"), "customer_code", "left_semi"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers won in each month come back later, and what they spend.

    A customer belongs to the month of their earliest purchase by order date,
    whenever it was entered. For every later month with purchases of that cohort:
    its customers, their share of the cohort and their revenue."""
    months = monthly_purchases(SalesModel.open(spark, source_dir))
    own = Window.partitionBy("customer_code")
    placed = months.withColumn("cohort_month", F.min("year_month").over(own)).withColumn(
        "months_after", (12 * (F.year("year_month") - F.year("cohort_month"))
                         + F.month("year_month") - F.month("cohort_month")).cast("int"))
    counted = placed.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("customers"), money_sum(F.col("amount")).alias("revenue"))
    # everyone buys in the cohort's first month, so it counts the whole cohort
    cohort = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_after", "customers",
                          (F.col("customers") / cohort).alias("retention"), "revenue")


def share_scores(rated: DataFrame, measures: Sequence[str], best: int = 5) -> DataFrame:
    """Add ``<measure>_score`` from 1 to ``best`` for each measure (more is better):
    1 + floor(best * w / n), where w of the n rows have a strictly lower value.

    A score depends only on which of ``best - 1`` values of the sorted column lie
    below a row's own. Those are found by sorting all measures in one distributed
    pass; only they reach the driver."""
    ensure_checkpoint_dir(rated.sparkSession)
    rated = rated.checkpoint()
    n = rated.count()
    values = rated.select(F.posexplode(F.array(*[F.col(m).cast("decimal(38,8)") for m in measures]))
                          .alias("measure", "value"))
    places = [[i * n + -(-k * n // best) for k in range(1, best)] for i in range(len(measures))]
    sorted_values = dense_keys(values, ["measure", "value"], "place")
    at = {r.place: r.value for r in
          sorted_values.where(F.col("place").isin(sum(places, []))).collect()} if n else {}
    for measure, own in zip(measures, places):
        above = [(F.col(measure) > F.lit(at[place])).cast("int") for place in own if n]
        rated = rated.withColumn(f"{measure}_score", sum(above, F.lit(1)))
    return rated


def customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate every known customer who bought by how recently, how often and for how
    much, each from 1 to 5 (best), to choose whom to keep, win back or reward.

    Customers with equal figures get equal scores. Orders without a date don't
    count; lines without a price, quantity or discount count as a purchase but add
    no revenue."""
    model = SalesModel.open(spark, source_dir)
    names = model.src.customer_master.select("customer_code", "company_name")
    bought = (model.dated_orders().where(F.col("order_date").isNotNull())
              .groupBy("customer_code").agg(F.max(F.to_date("order_date")).alias("last"),
                                            F.count(F.lit(1)).alias("orders"), amount_sum())
              .join(names, "customer_code"))
    # days since a fixed date stand for recency, so that more is better here too
    rated = share_scores(bought.withColumn("recency", F.unix_date("last")),
                         ["recency", "orders", "amount"])
    latest = rated.agg(F.max("recency")).first()[0]
    return rated.select(
        "customer_code", "company_name", (F.lit(latest) - F.col("recency")).cast("int").alias("days_since_last"),
        "orders", F.col("amount").cast("double").alias("revenue"), "recency_score",
        F.col("orders_score").alias("frequency_score"), F.col("amount_score").alias("revenue_score"))
