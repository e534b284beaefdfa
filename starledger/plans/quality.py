"""Data-quality reports of the star build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.counting import count_equal
from starledger.plans.unify import back_office_lines
from starledger.plans.views import SalesModel
from starledger.sources.tables import SourceTables


def _flag(df: DataFrame, column: str, flag: str) -> DataFrame:
    return df.select(column).distinct().withColumn(flag, F.lit(True))


def _misses(df: DataFrame, conditions: dict[str, F.Column]) -> DataFrame:
    """One row per lookup: lines and revenue of the rows meeting its miss
    condition, from a single aggregate over pre-aggregated rows."""
    sums = []
    for name, cond in conditions.items():
        sums.append(F.coalesce(F.sum(F.when(cond, F.col("lines"))), F.lit(0)).alias(f"{name}_l"))
        sums.append(F.coalesce(F.sum(F.when(cond, F.col("amount"))),
                               F.lit(0).cast("decimal(38,8)")).alias(f"{name}_r"))
    totals = df.agg(*sums)
    rows = [F.struct(F.lit(n).alias("lookup"), F.col(f"{n}_l").cast("long").alias("lines"),
                     F.col(f"{n}_r").cast("double").alias("revenue")) for n in conditions]
    return totals.select(F.inline(F.array(*rows)))


def unmatched_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many fact lines fail each dimension lookup and the revenue they
    carry; every lookup appears, with 0 when nothing misses.

    Lines are aggregated per order and per product before any lookup, and
    order-side rows again per combination of header attributes, so each
    lookup joins aggregated rows, not lines."""
    model = SalesModel.open(spark, source_dir)
    src = model.src
    headers = src.order_headers.select(
        "order_id", "customer_code", "employee_id", "ship_via",
        F.col("order_date").isNull().alias("_no_date"), F.lit(True).alias("_has_order"))
    orders = model.per_order().join(headers, "order_id", "left")
    grouped = orders.groupBy("_has_order", "_no_date", "customer_code", "employee_id",
                             "ship_via").agg(F.sum("amount").alias("amount"),
                                             F.sum("lines").alias("lines"))
    grouped = grouped.join(_flag(src.customer_master, "customer_code", "_c"),
                           "customer_code", "left")
    grouped = grouped.join(_flag(src.staff, "employee_id", "_e"),
                           "employee_id", "left")
    grouped = grouped.join(_flag(
        src.carriers.select(F.col("shipper_id").alias("ship_via")), "ship_via", "_s"),
        "ship_via", "left")
    has_order = F.coalesce(F.col("_has_order"), F.lit(False))
    order_side = _misses(grouped, {
        "order": ~has_order,
        "date": has_order & F.col("_no_date"),
        "customer": has_order & F.col("_c").isNull(),
        "employee": has_order & F.col("_e").isNull(),
        "shipper": has_order & F.col("_s").isNull(),
    })
    products = src.product_master.select("product_id", "category_id", F.lit(True).alias("_p"))
    categories = _flag(src.product_categories, "category_id", "_k")
    per_product = model.per_product().join(products, "product_id", "left")
    per_product = per_product.join(categories, "category_id", "left")
    product_side = _misses(per_product, {
        "product": F.col("_p").isNull(),
        "category": F.col("_p").isNotNull() & F.col("_k").isNull(),
    })
    return order_side.unionByName(product_side)


def _backoffice_misses(src: SourceTables) -> DataFrame:
    """The misses of the back office's lines in its own orders, members and products."""
    def sums(key: str) -> DataFrame:
        return back_office_lines(src).groupBy(key).agg(
            F.sum("line_total").alias("amount"), F.count(F.lit(1)).alias("lines"))

    def members(contacts: str, column: str, flag: str) -> DataFrame:
        listed = src.bo_contacts.where(F.col("list") == contacts)
        return _flag(listed.select(F.col("id").alias(column)), column, flag)

    headers = src.bo_orders.select(
        "order_id", "customer_id", "employee_id", F.col("order_date").isNull().alias("_no_date"),
        F.nanvl("shipper_id", F.lit(None)).cast("long").alias("shipper_id"), F.lit(True).alias("_has_order"))
    orders = sums("order_id").join(headers, "order_id", "left")
    orders = orders.join(_flag(src.bo_customers.select(F.col("id").alias("customer_id")),
                               "customer_id", "_c"), "customer_id", "left")
    orders = orders.join(members("employee", "employee_id", "_e"), "employee_id", "left")
    orders = orders.join(members("shipper", "shipper_id", "_s"), "shipper_id", "left")
    has_order = F.coalesce(F.col("_has_order"), F.lit(False))
    order_side = _misses(orders, {
        "order": ~has_order,
        "date": has_order & F.col("_no_date"),
        "customer": has_order & F.col("_c").isNull(),
        "employee": has_order & F.col("_e").isNull(),
        "shipper": has_order & F.col("_s").isNull(),
    })
    products = src.bo_products.groupBy(F.col("id").alias("product_id")).agg(
        F.lit(True).alias("_p"), F.max("category").alias("_k"))
    return order_side.unionByName(_misses(sums("product_id").join(products, "product_id", "left"), {
        "product": F.col("_p").isNull(),
        "category": F.col("_p").isNotNull() & F.col("_k").isNull(),
    }))


def unified_unmatched_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lookup misses of the unified fact for each order system: a line only
    matches orders, members and products of its own system."""
    own = unmatched_dimension_keys(spark, source_dir).withColumn("source_system", F.lit("A"))
    other = _backoffice_misses(SourceTables(spark, source_dir)).withColumn("source_system", F.lit("B"))
    return own.unionByName(other).select("source_system", "lookup", "lines", "revenue")


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines extracted more than once, with their number of copies.
    NULLs count as equal."""
    lines = SalesModel.open(spark, source_dir).src.order_lines.select(
        "order_id", "product_id", "unit_price", "quantity", "discount")
    return count_equal(lines, "copies").where(F.col("copies") >= 2)
