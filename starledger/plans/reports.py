"""Revenue breakdowns, rankings and headline KPIs over source A.

Queries that group by an attribute of one side only (order month,
employee, shipper, customer, product, category) first aggregate the lines
to that side's grain (per order or per product) and join afterwards. The
large join then carries one row per order instead of one per line, hot
keys are combined map-side, and the dimension joins see only aggregated
rows. Queries that need attributes of both sides at once, and every
filtered slice, use the row-level sales view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.expressions import (
    NO_PRODUCT_LABEL,
    amount_sum,
    format_money,
    format_percent,
    money_sum,
)
from starledger.operators.kpis import headline_figures
from starledger.operators.ranking import best_name, top_k, with_share
from starledger.plans.views import SalesModel


def _revenue(col: str = "amount") -> F.Column:
    """An already summed exact amount shown as revenue (0 when NULL)."""
    return F.coalesce(F.col(col).cast("double"), F.lit(0.0)).alias("revenue")


def _sum_revenue(col: str = "amount") -> F.Column:
    """Aggregate: revenue of a group of lines or partial sums."""
    return money_sum(F.col(col)).alias("revenue")


def _filtered(year, categories, products) -> bool:
    return year is not None or bool(categories) or bool(products)


# -- building blocks on a model ----------------------------------------------------------------

def monthly_amounts(model: SalesModel, year: int | None = None, categories: Sequence[str] = (),
                    products: Sequence[str] = (), sliced: bool = False) -> DataFrame:
    """``(year_month, amount)`` with the exact decimal sum per month."""
    if sliced or _filtered(year, categories, products):
        lines = model.slice(year, categories, products)
        return (lines.where(F.col("year_month").isNotNull())
                     .groupBy("year_month").agg(amount_sum()))
    return (model.dated_orders().where(F.col("year_month").isNotNull())
                 .groupBy("year_month").agg(amount_sum()))


def amounts_by_product_name(model: SalesModel, year=None, categories=(), products=(),
                            sliced: bool = False) -> DataFrame:
    """``(product_name, amount)`` over named products."""
    if sliced or _filtered(year, categories, products):
        lines = model.slice(year, categories, products)
        return (lines.where(F.col("product_name").isNotNull())
                     .groupBy("product_name").agg(amount_sum()))
    per_product = model.per_product().join(model.products(),
                                           "product_id", "inner")
    return (per_product.where(F.col("product_name").isNotNull())
                       .groupBy("product_name").agg(amount_sum()))


def amounts_by_category(model: SalesModel, year=None, categories=(), products=(),
                        sliced: bool = False) -> DataFrame:
    """``(category_name, amount)`` over categorised lines."""
    if sliced or _filtered(year, categories, products):
        lines = model.slice(year, categories, products)
        return (lines.where(F.col("category_name").isNotNull())
                     .groupBy("category_name").agg(amount_sum()))
    per_product = model.per_product().join(model.products(),
                                           "product_id", "inner")
    return (per_product.where(F.col("category_name").isNotNull())
                       .groupBy("category_name").agg(amount_sum()))


def star_by_customer_year(model: SalesModel) -> DataFrame:
    """The star view aggregated to ``(year, customer_code, company_name)``
    with exact amount, line count and the discount sum and count.

    Lines whose product is unknown are removed by a semi join, the rest is
    aggregated per order, joined to dated orders one to one, aggregated per
    customer and year, and only then joined to the customers."""
    products = model.src.product_master.select("product_id")
    known = model.lines().join(products, "product_id", "left_semi")
    per_order = known.groupBy("order_id").agg(
        amount_sum(), F.count(F.lit(1)).alias("lines"),
        F.sum("discount").alias("discount_sum"), F.count("discount").alias("discount_n"))
    dated = model.orders().where(F.col("order_date").isNotNull()) \
        .select("order_id", "customer_code", "year")
    per_customer = (per_order.join(dated, "order_id", "inner")
                    .groupBy("year", "customer_code")
                    .agg(amount_sum(), F.sum("lines").alias("lines"),
                         F.sum("discount_sum").alias("discount_sum"),
                         F.sum("discount_n").alias("discount_n")))
    customers = model.src.customer_master.select("customer_code", "company_name")
    return per_customer.join(customers, "customer_code", "inner")


def customer_amounts(model: SalesModel) -> DataFrame:
    """``(company_name, amount)`` over the star view; customers sharing a
    company name merge."""
    return star_by_customer_year(model).groupBy("company_name") \
        .agg(amount_sum())


def _order_attribute_amounts(model: SalesModel, attribute: str) -> DataFrame:
    """Exact amount and line count per value of an order attribute."""
    return (model.dated_orders().groupBy(attribute)
                 .agg(amount_sum(), F.sum("lines").alias("lines")))


# -- revenue breakdowns ---------------------------------------------------------------------------

def revenue_by_month(spark: SparkSession, source_dir: str, year: int | None = None,
                     categories: Sequence[str] = (), products: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue over the sales view, for all lines or for a slice."""
    model = SalesModel.open(spark, source_dir)
    return monthly_amounts(model, year, categories, products) \
        .select("year_month", _revenue())


def revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year over the inner star view."""
    star = star_by_customer_year(SalesModel.open(spark, source_dir))
    return star.groupBy("year").agg(_sum_revenue()).select(F.col("year").cast("int"), "revenue")


def revenue_by_category(spark: SparkSession, source_dir: str, year: int | None = None,
                        categories: Sequence[str] = (), products: Sequence[str] = ()
                        ) -> DataFrame:
    """Revenue per category name over the sales view (or a slice)."""
    model = SalesModel.open(spark, source_dir)
    return amounts_by_category(model, year, categories, products) \
        .select("category_name", _revenue())


def revenue_by_product(spark: SparkSession, source_dir: str, year: int | None = None,
                       categories: Sequence[str] = (), products: Sequence[str] = ()
                       ) -> DataFrame:
    """Revenue per product name; distinct products sharing a name add up."""
    model = SalesModel.open(spark, source_dir)
    return amounts_by_product_name(model, year, categories, products) \
        .select("product_name", _revenue())


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer company name over the inner star view."""
    return customer_amounts(SalesModel.open(spark, source_dir)) \
        .select("company_name", _revenue())


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per country of the customer who placed the order."""
    model = SalesModel.open(spark, source_dir)
    per_code = _order_attribute_amounts(model, "customer_code")
    customers = model.src.customer_master.select("customer_code", "country")
    joined = per_code.join(customers, "customer_code", "inner")
    return (joined.where(F.col("country").isNotNull())
                  .groupBy("country").agg(_sum_revenue()))


def revenue_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per staff member who took the orders."""
    model = SalesModel.open(spark, source_dir)
    per_employee = _order_attribute_amounts(model, "employee_id")
    staff = model.src.staff.select("employee_id", "last_name", "first_name")
    return (per_employee.join(staff, "employee_id", "inner")
                        .select("employee_id", "last_name", "first_name", _revenue()))


def revenue_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and line count per shipping company."""
    model = SalesModel.open(spark, source_dir)
    per_shipper = _order_attribute_amounts(model, "ship_via") \
        .withColumnRenamed("ship_via", "shipper_id")
    carriers = model.src.carriers.select("shipper_id", "company_name")
    return (per_shipper.join(carriers, "shipper_id", "inner")
                       .select("shipper_id", "company_name",
                               F.col("lines").cast("long").alias("lines"), _revenue()))


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of every category, months without lines absent."""
    view = SalesModel.open(spark, source_dir).view()
    return (view.where(F.col("category_name").isNotNull() & F.col("year_month").isNotNull())
                .groupBy("category_name", "year_month").agg(_sum_revenue()))


def sales_slice_by_category_month(spark: SparkSession, source_dir: str, year: int | None = None,
                                  categories: Sequence[str] = (), products: Sequence[str] = ()
                                  ) -> DataFrame:
    """Monthly revenue per category inside a slice: the stacked monthly chart."""
    lines = SalesModel.open(spark, source_dir).slice(year, categories, products)
    return (lines.where(F.col("category_name").isNotNull()).groupBy("category_name", "year_month")
                 .agg(amount_sum()).select("category_name", "year_month", _revenue()))


def category_share(spark: SparkSession, source_dir: str, year: int | None = None,
                   categories: Sequence[str] = (), products: Sequence[str] = ()) -> DataFrame:
    """Each category's share of categorised revenue (the pie chart)."""
    model = SalesModel.open(spark, source_dir)
    amounts = amounts_by_category(model, year, categories, products)
    return with_share(amounts, "amount").select("category_name", _revenue(), "share")


def category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category revenue shares for every year at once."""
    view = SalesModel.open(spark, source_dir).view()
    amounts = (view.where(F.col("year").isNotNull() & F.col("category_name").isNotNull())
                   .groupBy("year", "category_name").agg(amount_sum()))
    return with_share(amounts, "amount", partition_by=["year"]) \
        .select(F.col("year").cast("int"), "category_name", _revenue(), "share")


# -- rankings ---------------------------------------------------------------------------------

def _ranked(amounts: DataFrame, name: str, n: int, partition_by=()) -> DataFrame:
    ranked = top_k(amounts, "amount", name, n, partition_by=partition_by)
    return ranked.select(*partition_by, "rank", name, _revenue())


def top_products(spark: SparkSession, source_dir: str, n: int = 10, year: int | None = None,
                 categories: Sequence[str] = (), products: Sequence[str] = ()) -> DataFrame:
    """The ``n`` best-selling product names by revenue, ties by name."""
    model = SalesModel.open(spark, source_dir)
    return _ranked(amounts_by_product_name(model, year, categories, products),
                   "product_name", n)


def top_products_latest_year(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product names of the latest year: the
    dashboard's bar chart with its default filters."""
    model = SalesModel.open(spark, source_dir)
    return _ranked(amounts_by_product_name(model, sliced=True), "product_name", n)


def top_products_by_year(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product names of every year, in one pass."""
    view = SalesModel.open(spark, source_dir).view()
    amounts = (view.where(F.col("year").isNotNull() & F.col("product_name").isNotNull())
                   .groupBy("year", "product_name").agg(amount_sum()))
    ranked = _ranked(amounts, "product_name", n, partition_by=["year"])
    return ranked.select(F.col("year").cast("int"), "rank", "product_name", "revenue")


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best customer companies over the inner star view."""
    return _ranked(customer_amounts(SalesModel.open(spark, source_dir)), "company_name", n)


def top_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best customer company; no row when the star view is empty."""
    return top_customers(spark, source_dir, 1).select("company_name", "revenue")


def top_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-selling product name over all sales; ``Aucun`` and 0 when no
    line has a product name."""
    model = SalesModel.open(spark, source_dir)
    best = best_name(amounts_by_product_name(model), "amount", "product_name")
    return best.select(F.coalesce("product_name", F.lit(NO_PRODUCT_LABEL)).alias("product_name"),
                       _revenue())


# -- headline figures -------------------------------------------------------------------------

def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue of all order lines, repeats and orphans included."""
    return SalesModel.open(spark, source_dir).lines().agg(_sum_revenue())


def _mean_value(col: str = "amount") -> F.Column:
    return F.coalesce(F.try_divide(F.sum(col).cast("double"), F.count(col)), F.lit(0.0))


def avg_line_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean value per order line (the dashboard's 'average basket')."""
    return SalesModel.open(spark, source_dir).lines() \
        .agg(_mean_value().alias("avg_line_value"))


def known_customer_codes(model: SalesModel, lines: DataFrame, by: Sequence[str] = ()
                         ) -> DataFrame:
    """Distinct ``(*by, customer_code)`` of ``lines`` whose code names a
    customer exactly. Codes are made distinct before the join, so a hot
    customer costs one row per group."""
    codes = lines.where(F.col("customer_code").isNotNull()) \
        .select(*by, "customer_code").distinct()
    customers = model.src.customer_master.select("customer_code")
    return codes.join(customers, "customer_code", "left_semi")


def unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct known customers who bought a line."""
    model = SalesModel.open(spark, source_dir)
    known = known_customer_codes(model, model.dated_orders())
    return known.agg(F.count(F.lit(1)).alias("unique_customers"))


def approx_unique_customers(spark: SparkSession, source_dir: str, rsd: float = 0.01
                            ) -> DataFrame:
    """HyperLogLog estimate of unique_customers (1% relative standard
    deviation by default): one pass, no distinct shuffle."""
    model = SalesModel.open(spark, source_dir)
    customers = model.src.customer_master.select("customer_code")
    orders = model.dated_orders().join(customers, "customer_code", "left_semi")
    return orders.agg(F.approx_count_distinct("customer_code", rsd).cast("long")
                      .alias("approx_unique_customers"))


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str, rsd: float = 0.01
                                     ) -> DataFrame:
    """HyperLogLog estimate of the distinct known buying customers per
    month; a month with lines but no known customer gives 0."""
    model = SalesModel.open(spark, source_dir)
    customers = model.src.customer_master.select("customer_code") \
        .withColumn("_known", F.lit(True))
    orders = model.dated_orders().where(F.col("year_month").isNotNull())
    flagged = orders.join(customers, "customer_code", "left")
    known_code = F.when(F.col("_known"), F.col("customer_code"))
    return flagged.groupBy("year_month").agg(
        F.approx_count_distinct(known_code, rsd).cast("long").alias("approx_customers"))


def mean_discount_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """100 x the mean discount over the star view's lines; NULL if none."""
    star = star_by_customer_year(SalesModel.open(spark, source_dir))
    mean = F.try_divide(F.sum("discount_sum").cast("double"), F.sum("discount_n"))
    return star.agg((mean * F.lit(100.0)).alias("mean_discount_pct"))


def _kpis(model: SalesModel, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, mean line value, known customers and top product of
    ``lines`` per group of ``by`` (one row overall when ``by`` is empty),
    in a single grouping-sets pass over the lines."""
    return headline_figures(lines, by, "customer_code", "product_name", "amount",
                            model.src.customer_master, NO_PRODUCT_LABEL)


def sales_kpis(spark: SparkSession, source_dir: str, year: int | None = None,
               categories: Sequence[str] = (), products: Sequence[str] = ()) -> DataFrame:
    """The dashboard's four headline figures for a slice: revenue, mean
    line value, known customers and top product. Always one row."""
    model = SalesModel.open(spark, source_dir)
    return _kpis(model, model.slice(year, categories, products))


def kpis_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline figures of every year at once, without other filters."""
    model = SalesModel.open(spark, source_dir)
    lines = model.view().where(F.col("year").isNotNull())
    kpis = _kpis(model, lines, ["year"])
    return kpis.select(F.col("year").cast("int"), "revenue", "avg_line_value",
                       "unique_customers", "top_product")


#: Labels of the static report's three lines, in report order: total
#: revenue, best customer, mean discount.
KPI_METRICS = ("CA total", "Meilleur client", "Remise moyenne")


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The static report's three KPI lines: all-time revenue, best customer
    and mean discount, formatted as text."""
    return kpi_report_of(star_by_customer_year(SalesModel.open(spark, source_dir)))


def kpi_report_of(star: DataFrame) -> DataFrame:
    """The three KPI lines from a star view aggregated by customer."""
    totals = star.agg(
        F.sum("amount").alias("_amount"),
        F.try_divide(F.sum("discount_sum").cast("double"), F.sum("discount_n")).alias("_disc"))
    companies = star.groupBy("company_name").agg(amount_sum())
    best = best_name(companies, "amount", "company_name")
    rows = totals.unionByName(best.select(F.lit(None).cast(totals.schema["_amount"].dataType)
                                          .alias("_amount"),
                                          F.lit(None).cast("double").alias("_disc"),
                                          "company_name"),
                              allowMissingColumns=True)
    one = rows.agg(F.sum("_amount").alias("_amount"), F.max("_disc").alias("_disc"),
                   F.max("company_name").alias("_best"))
    total_text = format_money(F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(38,8)")))
    discount_text = format_percent(F.col("_disc") * F.lit(100.0))

    def line(position: int, value: F.Column) -> F.Column:
        return F.struct(F.lit(position).alias("position"),
                        F.lit(KPI_METRICS[position - 1]).alias("metric"),
                        value.cast("string").alias("value"))

    return one.select(F.inline(F.array(line(1, total_text), line(2, F.col("_best")),
                                       line(3, discount_text))))
