"""The star schema of source A: six dimensions and the order-line fact.

Dimension keys are dense positions in natural-key order (see
``operators.keys``), so they are the same on every run. The fact holds one
row per extracted order line, repeats included, with five surrogate keys
(NULL where a lookup misses), the three measures and the line total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.expressions import exact_line_total
from starledger.operators.joins import lookup
from starledger.operators.keys import dense_keys
from starledger.sources.tables import SourceTables

DIMENSION_COLUMNS = {
    "dim_customer": ["customer_key", "customer_id", "company_name", "contact_name", "country",
                     "city", "region"],
    "dim_product": ["product_key", "product_id", "product_name", "supplier_id", "category_id",
                    "list_price"],
    "dim_employee": ["employee_key", "employee_id", "last_name", "first_name", "title"],
    "dim_shipper": ["shipper_key", "shipper_id", "company_name", "phone"],
    "dim_category": ["category_key", "category_id", "category_name"],
    "dim_time": ["time_key", "date", "year", "month", "day"],
}
FACT_COLUMNS = ["time_key", "customer_key", "product_key", "employee_key", "shipper_key",
                "quantity", "unit_price", "discount", "line_total"]


# -- dimensions from source DataFrames -------------------------------------------------------

def customer_members(customer_master: DataFrame) -> DataFrame:
    """Every customer with six attributes."""
    return customer_master.select(
        F.col("customer_code").alias("customer_id"), "company_name", "contact_name",
        "country", "city", "region")


def build_dim_customer(customer_master: DataFrame) -> DataFrame:
    """Customers with keys in binary order of the code."""
    return dense_keys(customer_members(customer_master), ["customer_id"], "customer_key") \
        .select(*DIMENSION_COLUMNS["dim_customer"])


def product_members(product_master: DataFrame) -> DataFrame:
    """Every product; the list price is kept apart from the line price."""
    return product_master.select("product_id", "product_name", "supplier_id", "category_id",
                                 F.col("unit_price").alias("list_price"))


def build_dim_product(product_master: DataFrame) -> DataFrame:
    """Products with keys in the order of their ids."""
    return dense_keys(product_members(product_master), ["product_id"], "product_key") \
        .select(*DIMENSION_COLUMNS["dim_product"])


def build_dim_employee(staff: DataFrame) -> DataFrame:
    """Staff, carriers, categories and order dates are small by nature (a
    calendar has a few thousand days), so these dimensions are numbered
    with one window without counting first."""
    members = staff.select("employee_id", "last_name", "first_name", "title")
    return dense_keys(members, ["employee_id"], "employee_key", bounded=True) \
        .select(*DIMENSION_COLUMNS["dim_employee"])


def build_dim_shipper(carriers: DataFrame) -> DataFrame:
    members = carriers.select("shipper_id", "company_name", "phone")
    return dense_keys(members, ["shipper_id"], "shipper_key", bounded=True) \
        .select(*DIMENSION_COLUMNS["dim_shipper"])


def build_dim_category(categories: DataFrame) -> DataFrame:
    members = categories.select("category_id", "category_name")
    return dense_keys(members, ["category_id"], "category_key", bounded=True) \
        .select(*DIMENSION_COLUMNS["dim_category"])


def order_dates(order_headers: DataFrame) -> DataFrame:
    """Distinct non-null calendar dates of the orders (time of day dropped)."""
    return (order_headers.select(F.to_date("order_date").alias("date"))
                         .where(F.col("date").isNotNull()).distinct())


def with_date_parts(dates: DataFrame) -> DataFrame:
    return dates.select("*", F.year("date").alias("year"), F.month("date").alias("month"),
                        F.dayofmonth("date").alias("day"))


def build_dim_time(order_headers: DataFrame) -> DataFrame:
    """Each date with an order (not a full calendar), keyed in date order.
    Orders without lines still contribute their date."""
    keyed = dense_keys(order_dates(order_headers), ["date"], "time_key", bounded=True)
    return with_date_parts(keyed).select(*DIMENSION_COLUMNS["dim_time"])


# -- the fact --------------------------------------------------------------------------------

def resolve_order_keys(order_headers: DataFrame, dim_time: DataFrame, dim_customer: DataFrame,
                       dim_employee: DataFrame, dim_shipper: DataFrame) -> DataFrame:
    """Per order, the four keys that come from the header. Resolving them
    on the headers (one row per order) rather than on the lines keeps the
    lookups at order grain; the lines then need a single join on order_id."""
    orders = order_headers.select("order_id", "customer_code", "employee_id", "ship_via",
                                  F.to_date("order_date").alias("_date"))
    orders = lookup(orders, dim_time.select(F.col("date").alias("_date"), "time_key"), "_date")
    orders = lookup(orders, dim_customer.select(F.col("customer_id").alias("customer_code"),
                                                "customer_key"), "customer_code")
    orders = lookup(orders, dim_employee.select("employee_id", "employee_key"), "employee_id")
    orders = lookup(orders, dim_shipper.select(F.col("shipper_id").alias("ship_via"),
                                               "shipper_key"), "ship_via")
    return orders.select("order_id", "time_key", "customer_key", "employee_key", "shipper_key")


def build_fact_order(order_lines: DataFrame, order_keys: DataFrame, dim_product: DataFrame,
                     keep_order_id: bool = False) -> DataFrame:
    """One row per order line: an orphan line keeps NULL order keys, a line
    whose product is unknown a NULL product key."""
    lines = order_lines.select("order_id", "product_id", "quantity", "unit_price", "discount",
                               exact_line_total(F.col("unit_price"), F.col("quantity"),
                                                F.col("discount")).cast("double")
                               .alias("line_total"))
    fact = lines.join(order_keys, "order_id", "left")
    fact = lookup(fact, dim_product.select("product_id", "product_key"), "product_id")
    cols = (["order_id"] if keep_order_id else []) + FACT_COLUMNS
    return fact.select(*cols)


class StarBuilder:
    """Builds the star of one source folder; dimensions are built once per
    builder and reused by the fact."""

    def __init__(self, src: SourceTables):
        self.src = src
        self._dims: dict[str, DataFrame] = {}

    def dim(self, name: str) -> DataFrame:
        if name not in self._dims:
            s = self.src
            builders = {
                "dim_customer": lambda: build_dim_customer(s.customer_master),
                "dim_product": lambda: build_dim_product(s.product_master),
                "dim_employee": lambda: build_dim_employee(s.staff),
                "dim_shipper": lambda: build_dim_shipper(s.carriers),
                "dim_category": lambda: build_dim_category(s.product_categories),
                "dim_time": lambda: build_dim_time(s.order_headers),
            }
            self._dims[name] = builders[name]()
        return self._dims[name]

    def members(self, name: str) -> DataFrame:
        """The members of a dimension without keys."""
        s = self.src
        members = {
            "dim_customer": lambda: customer_members(s.customer_master),
            "dim_product": lambda: product_members(s.product_master),
            "dim_employee": lambda: s.staff,
            "dim_shipper": lambda: s.carriers,
            "dim_category": lambda: s.product_categories,
            "dim_time": lambda: with_date_parts(order_dates(s.order_headers)),
        }
        return members[name]().select(*DIMENSION_COLUMNS[name][1:])

    def fact(self, keep_order_id: bool = False) -> DataFrame:
        keys = resolve_order_keys(self.src.order_headers, self.dim("dim_time"),
                                  self.dim("dim_customer"), self.dim("dim_employee"),
                                  self.dim("dim_shipper"))
        return build_fact_order(self.src.order_lines, keys, self.dim("dim_product"),
                                keep_order_id)


# -- queries over a source folder ----------------------------------------------------------

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: every source customer, keyed densely by code."""
    return StarBuilder(SourceTables(spark, source_dir)).dim("dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: every product, keyed densely by product id."""
    return StarBuilder(SourceTables(spark, source_dir)).dim("dim_product")


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension: every staff member, keyed densely by employee id."""
    return StarBuilder(SourceTables(spark, source_dir)).dim("dim_employee")


def dim_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipper dimension: every carrier, keyed densely by shipper id."""
    return StarBuilder(SourceTables(spark, source_dir)).dim("dim_shipper")


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension: every category, keyed densely by category id."""
    return StarBuilder(SourceTables(spark, source_dir)).dim("dim_category")


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension: each date with an order, with its parts and a key."""
    return StarBuilder(SourceTables(spark, source_dir)).dim("dim_time")


def fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line fact: five surrogate keys, three measures, line total."""
    return StarBuilder(SourceTables(spark, source_dir)).fact()
