"""Bringing the back office (source B) into the star.

Source B stores the same business in other shapes: money as doubles,
integer references written as doubles, one address book for employees,
shippers and suppliers, and category *names* on products. Its ids live
apart from source A's, so the unified dimensions are keyed on
``(source_system, natural id)``: source A's members come first with the
keys they have in the source A star, and source B's members follow in
natural-id order. No member is matched across systems.

``secondary_fact`` keeps the back office's own literal fact (natural ids
renamed to keys), and ``union_facts`` concatenates it with the source A
fact as is. ``unified_fact`` is the conformed fact every report can use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.expressions import NO_PRODUCT_LABEL, float_line_total, month_start
from starledger.operators.joins import first_key_per_id, lookup
from starledger.operators.keys import dense_keys
from starledger.operators.kpis import headline_figures
from starledger.operators.ranking import top_k
from starledger.operators.series import validate_horizon, validate_method
from starledger.plans.star import StarBuilder, build_dim_category, order_dates, with_date_parts
from starledger.plans.views import SalesModel
from starledger.session import default_output_dir
from starledger.sources.tables import SourceTables
from starledger.sources.text_dumps import read_text_dump
from starledger.sources.warehouse import FACT_PARTITION, warehouse_scan, warehouse_write, \
    with_order_year

UNION_FACT_COLUMNS = ["time_key", "customer_key", "product_key", "employee_key", "shipper_key",
                      "quantity", "unit_price", "discount", "line_total", "order_id",
                      "order_date"]
UNIFIED_FACT_COLUMNS = ["source_system", "order_id", "time_key", "customer_key", "product_key",
                        "employee_key", "shipper_key", "quantity", "unit_price", "discount",
                        "line_total"]
UNIFIED_DIMENSIONS = ("unified_dim_customer", "unified_dim_product", "unified_dim_employee",
                      "unified_dim_shipper", "unified_dim_category", "unified_dim_time")


# -- the back office's own fact ------------------------------------------------------------

def back_office_lines(src: SourceTables) -> DataFrame:
    """Back-office lines with their floating-point line total."""
    return src.bo_order_lines.select(
        "order_id", "product_id", "quantity", "unit_price", "discount",
        float_line_total(F.col("unit_price"), F.col("quantity"), F.col("discount"))
        .alias("line_total"))


def build_secondary_fact(bo_order_lines: DataFrame, bo_orders: DataFrame) -> DataFrame:
    """One row per back-office line with its order's ids renamed to keys
    (not looked up) and the order date, time of day kept."""
    lines = bo_order_lines.select(
        "order_id", "product_id", "quantity", "unit_price", "discount",
        float_line_total(F.col("unit_price"), F.col("quantity"), F.col("discount"))
        .alias("line_total"))
    orders = bo_orders.select("order_id", "customer_id", "employee_id", "shipper_id",
                              "order_date")
    joined = lines.join(orders, "order_id", "left")
    return joined.select(
        "order_id", F.col("customer_id").alias("customer_key"),
        F.col("product_id").alias("product_key"), F.col("employee_id").alias("employee_key"),
        F.nanvl("shipper_id", F.lit(None)).cast("long").alias("shipper_key"), "quantity",
        "unit_price", "discount", "line_total", "order_date")


def secondary_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The back office's literal order-line fact."""
    src = SourceTables(spark, source_dir)
    return build_secondary_fact(src.bo_order_lines, src.bo_orders)


#: Headings of the back office's text dumps, with the name and kind of each column.
LINE_HEADINGS = {"Order ID": ("order_id", "id"), "Product ID": ("product_id", "id"),
                 "Quantity": ("quantity", "number"), "Unit Price": ("unit_price", "number"),
                 "Discount": ("discount", "number")}
ORDER_HEADINGS = {"Order ID": ("order_id", "id"), "Customer ID": ("customer_id", "id"),
                  "Employee ID": ("employee_id", "id"), "Shipper ID": ("shipper_id", "id"),
                  "Order Date": ("order_date", "time")}


def fact_from_text_dumps(spark: SparkSession, orders_path: str, lines_path: str) -> DataFrame:
    """The back office's order-line fact from text dumps of its orders and lines
    with the source's own headings. A number or date that can't be read stops the
    run."""
    return build_secondary_fact(read_text_dump(spark, lines_path, LINE_HEADINGS),
                                read_text_dump(spark, orders_path, ORDER_HEADINGS))


def union_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source A fact followed by the back-office fact, matched by column
    name; one-sided columns are NULL, nothing is deduplicated."""
    src = SourceTables(spark, source_dir)
    a = StarBuilder(src).fact()
    b = build_secondary_fact(src.bo_order_lines, src.bo_orders)
    both = a.unionByName(b, allowMissingColumns=True)
    widen = {"quantity": "double", "unit_price": "double", "discount": "double"}
    return both.select(*[F.col(c).cast(widen[c]).alias(c) if c in widen else F.col(c)
                         for c in UNION_FACT_COLUMNS])


# -- unified dimensions ---------------------------------------------------------------------

def build_unified_dim_customer(src: SourceTables) -> DataFrame:
    a = src.customer_master.select(F.lit("A").alias("source_system"),
                                   F.col("customer_code").alias("customer_id"), "company_name",
                                   F.col("customer_code").alias("_a"),
                                   F.lit(None).cast("long").alias("_b"))
    b = src.bo_customers.select(F.lit("B").alias("source_system"),
                                F.col("id").cast("string").alias("customer_id"),
                                F.col("company").alias("company_name"),
                                F.lit(None).cast("string").alias("_a"), F.col("id").alias("_b"))
    keyed = dense_keys(a.unionByName(b), ["source_system", "_a", "_b"], "customer_key")
    return keyed.select("customer_key", "source_system", "customer_id", "company_name")


def build_unified_dim_product(src: SourceTables) -> DataFrame:
    cats = src.product_categories.select("category_id", "category_name")
    a = lookup(src.product_master.select("product_id", "product_name", "category_id",
                                         F.col("unit_price").cast("double").alias("list_price")),
               cats, "category_id").select(F.lit("A").alias("source_system"), "product_id",
                                           "product_name", "category_name", "list_price")
    b = src.bo_products.select(F.lit("B").alias("source_system"),
                               F.col("id").alias("product_id"), "product_name",
                               F.col("category").alias("category_name"), "list_price")
    keyed = dense_keys(a.unionByName(b), ["source_system", "product_id", "product_name",
                                          "category_name", "list_price"], "product_key")
    return keyed.select("product_key", "source_system", "product_id", "product_name",
                        "category_name", "list_price")


def build_unified_dim_employee(src: SourceTables) -> DataFrame:
    a = src.staff.select(F.lit("A").alias("source_system"), "employee_id", "last_name",
                         "first_name", "title")
    b = src.bo_contacts.where(F.col("list") == "employee").select(
        F.lit("B").alias("source_system"), F.col("id").alias("employee_id"), "last_name",
        "first_name", F.col("job_title").alias("title"))
    keyed = dense_keys(a.unionByName(b), ["source_system", "employee_id", "last_name",
                                          "first_name", "title"], "employee_key", bounded=True)
    return keyed.select("employee_key", "source_system", "employee_id", "last_name",
                        "first_name", "title")


def build_unified_dim_shipper(src: SourceTables) -> DataFrame:
    a = src.carriers.select(F.lit("A").alias("source_system"), "shipper_id", "company_name")
    b = src.bo_contacts.where(F.col("list") == "shipper").select(
        F.lit("B").alias("source_system"), F.col("id").alias("shipper_id"),
        F.col("company").alias("company_name"))
    keyed = dense_keys(a.unionByName(b), ["source_system", "shipper_id", "company_name"],
                       "shipper_key", bounded=True)
    return keyed.select("shipper_key", "source_system", "shipper_id", "company_name")


def build_unified_dim_category(src: SourceTables) -> DataFrame:
    """Source A categories keep their keys (a name held by several takes
    the smallest); names only the back office uses follow in binary name
    order. Keys come from one numbering of A's categories followed by B's
    new names, so B's keys start right after A's largest."""
    a = build_dim_category(src.product_categories)
    a_names = a.select("category_name").distinct()
    b_names = (src.bo_products.where(F.col("category").isNotNull())
               .select(F.col("category").alias("category_name")).distinct()
               .join(a_names, "category_name", "left_anti"))
    ordered = a.select(F.lit(0).alias("_src"), "category_id", "category_name").unionByName(
        b_names.select(F.lit(1).alias("_src"), F.lit(None).cast("long").alias("category_id"),
                       "category_name"))
    keyed = dense_keys(ordered, ["_src", "category_id", "category_name"], "category_key",
                       bounded=True)
    return (keyed.groupBy("category_name").agg(F.min("category_key").alias("category_key"))
                 .select("category_key", "category_name"))


def build_unified_dim_time(src: SourceTables) -> DataFrame:
    """Source A dates keep their keys; dates only the back office has
    follow in date order."""
    a = order_dates(src.order_headers)
    b = order_dates(src.bo_orders).join(a, "date", "left_anti")
    ordered = a.select(F.lit(0).alias("_src"), "date") \
        .unionByName(b.select(F.lit(1).alias("_src"), "date"))
    keyed = dense_keys(ordered, ["_src", "date"], "time_key", bounded=True)
    return with_date_parts(keyed).select("time_key", "date", "year", "month", "day")


UNIFIED_BUILDERS = {
    "unified_dim_customer": build_unified_dim_customer,
    "unified_dim_product": build_unified_dim_product,
    "unified_dim_employee": build_unified_dim_employee,
    "unified_dim_shipper": build_unified_dim_shipper,
    "unified_dim_category": build_unified_dim_category,
    "unified_dim_time": build_unified_dim_time,
}


# -- unified fact --------------------------------------------------------------------------

def _b_keys(dim: DataFrame, natural: str, key: str, natural_as: str) -> DataFrame:
    members = dim.where(F.col("source_system") == "B")
    return first_key_per_id(members, natural, key).withColumnRenamed(natural, natural_as)


def build_unified_fact(src: SourceTables, dims: dict[str, DataFrame]) -> DataFrame:
    """Source A lines keyed as in the source A star (their unified keys
    are the same by construction) followed by back-office lines keyed on
    the back-office members of the unified dimensions."""
    a = StarBuilder(src).fact(keep_order_id=True).select(
        F.lit("A").alias("source_system"), "order_id", "time_key", "customer_key",
        "product_key", "employee_key", "shipper_key",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"), "line_total")

    orders = src.bo_orders.select(
        "order_id", F.col("customer_id").cast("string").alias("_customer"),
        F.col("employee_id").alias("_employee"),
        F.nanvl("shipper_id", F.lit(None)).cast("long").alias("_shipper"),
        F.to_date("order_date").alias("_date"))
    cust = _b_keys(dims["unified_dim_customer"], "customer_id", "customer_key", "_customer")
    emp = _b_keys(dims["unified_dim_employee"], "employee_id", "employee_key", "_employee")
    ship = _b_keys(dims["unified_dim_shipper"], "shipper_id", "shipper_key", "_shipper")
    time = dims["unified_dim_time"].select(F.col("date").alias("_date"), "time_key")
    orders = lookup(orders, time, "_date")
    orders = lookup(orders, cust, "_customer")
    orders = lookup(orders, emp, "_employee")
    orders = lookup(orders, ship, "_shipper")
    orders = orders.select("order_id", "time_key", "customer_key", "employee_key", "shipper_key")

    prod = _b_keys(dims["unified_dim_product"], "product_id", "product_key", "product_id")
    lines = back_office_lines(src).join(orders, "order_id", "left")
    lines = lookup(lines, prod, "product_id")
    b = lines.select(F.lit("B").alias("source_system"), *UNIFIED_FACT_COLUMNS[1:])
    return a.unionByName(b)


class UnifiedBuilder:
    """Builds the unified star of one source folder once per builder."""

    def __init__(self, src: SourceTables, dims: dict[str, DataFrame] | None = None):
        self.src = src
        self._dims = dict(dims or {})

    def dim(self, name: str) -> DataFrame:
        if name not in self._dims:
            self._dims[name] = UNIFIED_BUILDERS[name](self.src)
        return self._dims[name]

    def fact(self) -> DataFrame:
        return build_unified_fact(self.src, {n: self.dim(n) for n in UNIFIED_DIMENSIONS})


def _unified(name: str):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return UnifiedBuilder(SourceTables(spark, source_dir)).dim(name)
    query.__name__ = name
    return query


unified_dim_customer = _unified("unified_dim_customer")
unified_dim_customer.__doc__ = "Customers of both systems; source A keys unchanged."
unified_dim_product = _unified("unified_dim_product")
unified_dim_product.__doc__ = "Products of both systems with category names."
unified_dim_employee = _unified("unified_dim_employee")
unified_dim_employee.__doc__ = "Employees of both systems; source A first."
unified_dim_shipper = _unified("unified_dim_shipper")
unified_dim_shipper.__doc__ = "Shippers of both systems; source A first."
unified_dim_category = _unified("unified_dim_category")
unified_dim_category.__doc__ = "Categories merged by exact name; new back-office names last."
unified_dim_time = _unified("unified_dim_time")
unified_dim_time.__doc__ = "Order dates of both systems; source A keys unchanged."


def unified_fact(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
                 ) -> DataFrame:
    """One conformed order-line fact over both systems, written to the
    warehouse in place of an earlier one and read back."""
    target = warehouse_dir or default_output_dir(spark, source_dir, "unified_fact")
    builder = UnifiedBuilder(SourceTables(spark, source_dir))
    warehouse_write(with_order_year(builder.fact(), builder.dim("unified_dim_time")), target,
                    "unified_fact", partition_by=[FACT_PARTITION])
    return warehouse_scan(spark, target, "unified_fact").select(*UNIFIED_FACT_COLUMNS)


# -- reports over both systems --------------------------------------------------------------

def _a_lines(src: SourceTables) -> DataFrame:
    return SalesModel(src).lines()


def revenue_by_source_system(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and revenue of each system in the unified fact."""
    src = SourceTables(spark, source_dir)
    a = _a_lines(src).agg(F.count(F.lit(1)).alias("lines"),
                          F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"))
    b = back_office_lines(src).agg(F.count(F.lit(1)).alias("lines"),
                                   F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("revenue"))
    return a.select(F.lit("A").alias("source_system"), "lines", "revenue").unionByName(
        b.select(F.lit("B").alias("source_system"), "lines", "revenue")).where("lines > 0")


def backoffice_top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best back-office customer companies by revenue, ties by name."""
    src = SourceTables(spark, source_dir)
    companies = src.bo_customers.where(F.col("company").isNotNull()).select(
        F.col("id").alias("customer_id"), F.col("company").alias("company_name"))
    revenue = (_b_dated_orders(src).groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
               .join(companies, "customer_id").groupBy("company_name")
               .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    return top_k(revenue, "revenue", "company_name", n).select("rank", "company_name", "revenue")


def _b_dated_orders(src: SourceTables) -> DataFrame:
    """Back-office lines aggregated per order and joined to their order."""
    per_order = back_office_lines(src).groupBy("order_id").agg(
        F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    orders = src.bo_orders.select("order_id", "customer_id", "order_date",
                                  month_start(F.col("order_date")).alias("year_month"))
    return per_order.join(orders, "order_id", "inner")


def unified_monthly(src: SourceTables) -> DataFrame:
    """``(year_month, revenue)`` over both systems, each line dated by its
    own order; per-order aggregates are joined, not lines."""
    a = (SalesModel(src).dated_orders().where(F.col("year_month").isNotNull())
         .groupBy("year_month").agg(F.sum("amount").cast("double").alias("revenue")))
    b = (_b_dated_orders(src).where(F.col("year_month").isNotNull())
         .groupBy("year_month").agg(F.sum("revenue").alias("revenue")))
    return a.unionByName(b).groupBy("year_month") \
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def unified_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue over both order systems."""
    return unified_monthly(SourceTables(spark, source_dir))


def unified_forecast_revenue(spark: SparkSession, source_dir: str, horizon: int = 12,
                             method: str = "linear") -> DataFrame:
    """Revenue forecast over both systems, by linear trend or mean growth."""
    from starledger.operators.series import fill_month_gaps
    from starledger.plans.forecast import forecast_of
    validate_horizon(horizon)
    validate_method(method)
    filled = fill_month_gaps(unified_monthly(SourceTables(spark, source_dir)))
    return forecast_of(filled, horizon, method)


def backoffice_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, customers and revenue per month of the back office."""
    src = SourceTables(spark, source_dir)
    fact = build_secondary_fact(src.bo_order_lines, src.bo_orders) \
        .where(F.col("order_date").isNotNull())
    return fact.groupBy(month_start(F.col("order_date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("revenue"))


def _b_product_names(src: SourceTables) -> DataFrame:
    """One name per back-office product id (copies of a product agree)."""
    return src.bo_products.groupBy(F.col("id").alias("product_id")) \
        .agg(F.min("product_name").alias("product_name"))


def unified_top_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product names over both systems."""
    src = SourceTables(spark, source_dir)
    model = SalesModel(src)
    a = (model.per_product()
         .join(src.product_master.select("product_id", "product_name"),
               "product_id", "inner")
         .select("product_name", F.col("amount").cast("double").alias("revenue")))
    b = (back_office_lines(src).groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
         .join(_b_product_names(src), "product_id", "inner")
         .select("product_name", "revenue"))
    named = a.unionByName(b).where(F.col("product_name").isNotNull()) \
        .groupBy("product_name").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return top_k(named, "revenue", "product_name", n).select("rank", "product_name", "revenue")


def unified_lines_by_year(src: SourceTables) -> DataFrame:
    """Dated lines of both systems: ``(year, customer, product_name,
    line_total)`` where ``customer`` identifies a known customer of either
    system (NULL when the line's customer is unknown)."""
    def dated(orders: DataFrame, known: DataFrame, code: str, system: str) -> DataFrame:
        """Dated orders with their known customer, who is looked up here: there are fewer orders than lines."""
        orders = orders.select("order_id", code, F.year("order_date").alias("year")).where(F.col("year").isNotNull())
        return lookup(orders, known.select(code).distinct().withColumn("_known", F.lit(True)), code).select(
            "order_id", "year", F.when(F.col("_known"), F.concat(F.lit(f"{system}:"), F.col(code).cast("string")))
            .alias("customer"))

    def sold(lines: DataFrame, orders: DataFrame, names: DataFrame) -> DataFrame:
        lines = lines.select("order_id", "product_id", "line_total").join(orders, "order_id")
        return lookup(lines, names, "product_id").select("year", "customer", "product_name", "line_total")

    a = sold(SalesModel(src).lines(), dated(src.order_headers, src.customer_master, "customer_code", "A"),
             src.product_master.select("product_id", "product_name"))
    b = sold(back_office_lines(src), dated(
        src.bo_orders, src.bo_customers.select(F.col("id").alias("customer_id")), "customer_id", "B"),
        _b_product_names(src))
    return a.unionByName(b)


def unified_sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures per year over both systems together."""
    lines = unified_lines_by_year(SourceTables(spark, source_dir))
    kpis = headline_figures(lines, ["year"], "customer", "product_name", "line_total", None,
                            NO_PRODUCT_LABEL)
    return kpis.select(F.col("year").cast("int"), "revenue", "avg_line_value",
                       "unique_customers", "top_product")
