"""The analysis views every report starts from.

* The **sales view** keeps every order line (repeats included) and widens
  it with its order's customer and date and its product's name and
  category; misses give NULLs, never drop a line.
* The **star view** is the inner join the static report uses: only lines
  whose order date, customer and product all resolve.
* A **slice** is the dashboard's filter: one year (the latest by default)
  and optional lists of category and product names.

Each line carries ``amount``, its exact decimal line total, next to the
``line_total`` double that is shown; sums use ``amount`` so that totals are
exact whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.expressions import exact_line_total, month_start, year_range_filter
from starledger.operators.joins import hot_keys, lookup, salted_join
from starledger.operators.keys import dense_keys
from starledger.sources.tables import SourceTables

SALES_VIEW_COLUMNS = ["order_id", "product_id", "customer_code", "product_name",
                      "category_name", "order_date", "year", "month", "year_month",
                      "quantity", "unit_price", "discount", "line_total"]
SLICE_COLUMNS = ["order_id", "product_id", "customer_code", "product_name", "category_name",
                 "year", "year_month", "discount", "line_total"]
STAR_VIEW_COLUMNS = ["order_id", "product_id", "customer_code", "company_name",
                     "product_name", "year", "discount", "line_total"]


class SalesModel:
    """Building blocks over the source A tables of one source folder."""

    def __init__(self, src: SourceTables, hot_share: float | None = None):
        """``hot_share``: when set, row-level joins of lines to orders and
        products split the keys holding at least that share of the lines
        over several tasks (salted joins) instead of relying on adaptive
        skew handling."""
        self.src = src
        self.hot_share = hot_share

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str,
             hot_share: float | None = None) -> "SalesModel":
        return cls(SourceTables(spark, source_dir), hot_share)

    def _join_lines(self, lines: DataFrame, other: DataFrame, key: str) -> DataFrame:
        """Left join of line rows to a one-row-per-key side."""
        if self.hot_share is None:
            return lookup(lines, other, key)
        return salted_join(lines, other, key, hot_keys(lines, key, self.hot_share))

    # -- inputs ---------------------------------------------------------------------------

    def lines(self) -> DataFrame:
        """Order lines with their exact ``amount`` and ``line_total``."""
        lines = self.src.order_lines
        amount = exact_line_total(F.col("unit_price"), F.col("quantity"), F.col("discount"))
        return lines.withColumn("amount", amount) \
                    .withColumn("line_total", F.col("amount").cast("double"))

    def orders(self) -> DataFrame:
        """Order headers with the date parts reports group by."""
        return self.src.order_headers.select(
            "order_id", "customer_code", "employee_id", "ship_via", "order_date",
            F.year("order_date").alias("year"), F.month("order_date").alias("month"),
            month_start(F.col("order_date")).alias("year_month"))

    def products(self) -> DataFrame:
        """Products with name and category name (NULL when the category is
        missing or unknown). Both inputs are dimension-sized."""
        cats = self.src.product_categories.select("category_id", "category_name")
        return lookup(self.src.product_master.select("product_id", "product_name",
                                                     "category_id"), cats, "category_id") \
            .select("product_id", "product_name", "category_name")

    # -- pre-aggregated lines ----------------------------------------------------------------

    def per_order(self) -> DataFrame:
        """Lines aggregated to one row per order id: exact amount, line
        count. Hash aggregation combines map-side, so a hot order costs
        nothing extra, and the join to the headers that follows is one to
        one."""
        return self.lines().groupBy("order_id").agg(
            F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))

    def per_product(self) -> DataFrame:
        """Lines aggregated to one row per product id."""
        return self.lines().groupBy("product_id").agg(
            F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))

    def per_product_and_month(self) -> DataFrame:
        """Dated lines aggregated to one row per product id and month."""
        months = self.orders().where(F.col("year_month").isNotNull()).select("order_id", "year_month")
        return self.lines().join(months, "order_id").groupBy("product_id", "year_month").agg(
            F.sum("amount").alias("amount"))

    def dated_orders(self) -> DataFrame:
        """Orders that have at least one line, with their line aggregates."""
        return self.per_order().join(self.orders(), "order_id", "inner")

    # -- views ------------------------------------------------------------------------------

    def view(self) -> DataFrame:
        """The sales view, with the internal ``amount`` column."""
        widened = self._join_lines(self.lines(), self.orders().drop("employee_id", "ship_via"),
                                   "order_id")
        return self._join_lines(widened, self.products(), "product_id")

    def latest_year(self) -> DataFrame:
        """One row: the largest year of an order that has a line."""
        return self.dated_orders().agg(F.max("year").cast("int").alias("year"))

    def slice(self, year: int | None = None, categories: Sequence[str] = (),
              products: Sequence[str] = ()) -> DataFrame:
        """Sales-view lines of ``year`` (default: the latest year), limited to
        the given category and product names when those lists are
        non-empty. An empty list filters nothing."""
        view = self.view()
        if year is None:
            view = view.join(F.broadcast(self.latest_year()), "year", "left_semi")
        else:
            view = view.where(year_range_filter(F.col("order_date"), int(year)))
        if categories:
            view = view.where(F.col("category_name").isin(list(categories)))
        if products:
            view = view.where(F.col("product_name").isin(list(products)))
        return view

    def star(self) -> DataFrame:
        """The inner star view with the internal ``amount`` column."""
        orders = self.orders().where(F.col("order_date").isNotNull()) \
                     .select("order_id", "customer_code", "year")
        customers = self.src.customer_master.select("customer_code", "company_name")
        products = self.src.product_master.select("product_id", "product_name")
        joined = self.lines().join(orders, "order_id", "inner")
        joined = joined.join(customers, "customer_code", "inner")
        return joined.join(products, "product_id", "inner")


# -- queries ---------------------------------------------------------------------------------

def line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of every order line: price times quantity less the discount."""
    return SalesModel.open(spark, source_dir).lines().select("order_id", "product_id",
                                                             "line_total")


def lines_with_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines widened with their order header; orphan lines stay."""
    model = SalesModel.open(spark, source_dir)
    headers = model.src.order_headers.select("order_id", "customer_code", "employee_id",
                                             "ship_via", "order_date")
    return model.src.order_lines.join(headers, "order_id", "left").select(
        "order_id", "product_id", "unit_price", "quantity", "discount", "customer_code",
        "employee_id", "ship_via", "order_date")


def sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with product, category, order date and month."""
    return SalesModel.open(spark, source_dir).view().select(*SALES_VIEW_COLUMNS)


def star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only lines whose date, customer and product all resolve."""
    return SalesModel.open(spark, source_dir).star().select(*STAR_VIEW_COLUMNS)


def sales_slice(spark: SparkSession, source_dir: str, year: int | None = None,
                categories: Sequence[str] = (), products: Sequence[str] = ()) -> DataFrame:
    """The dashboard's filtered slice of the sales view."""
    return SalesModel.open(spark, source_dir).slice(year, categories, products) \
        .select(*SLICE_COLUMNS)


def latest_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's default year: the last year in the sales view."""
    return SalesModel.open(spark, source_dir).latest_year()


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years, category names and product names offered by the dashboard's
    filters, each with its rank within its field. Each field is numbered
    on its own; years and categories are few by nature, product names grow
    with the catalogue and are ranked by ranges."""
    model = SalesModel.open(spark, source_dir)
    years = (model.dated_orders().where(F.col("year").isNotNull())
             .select(F.col("year").cast("long").alias("_num")).distinct())
    sold = model.per_product().select("product_id")
    named = sold.join(model.products(), "product_id", "inner")
    categories = named.where(F.col("category_name").isNotNull()) \
        .select(F.col("category_name").alias("value")).distinct()
    names = named.where(F.col("product_name").isNotNull()) \
        .select(F.col("product_name").alias("value")).distinct()

    def ranked(df: DataFrame, field: str, order: str, bounded: bool = True) -> DataFrame:
        keyed = dense_keys(df, [order], "position", bounded)
        value = F.col("_num").cast("string") if order == "_num" else F.col("value")
        return keyed.select(F.lit(field).alias("field"), value.alias("value"),
                            F.col("position").cast("int").alias("position"))

    return ranked(years, "year", "_num").unionByName(ranked(categories, "category", "value")) \
        .unionByName(ranked(names, "product", "value", bounded=False))
