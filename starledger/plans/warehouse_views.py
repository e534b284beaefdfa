"""Analysis over a loaded warehouse instead of the source extracts.

The dashboard reads the star as the refresh and merge jobs stored it: the
unified fact when it has been written, otherwise the source A fact, widened
by the product, category and time dimensions (a left snowflake join that
keeps every fact row). Customers are identified by their surrogate key, so
a customer of each system counts separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.expressions import NO_PRODUCT_LABEL, month_start_of
from starledger.operators.kpis import headline_figures
from starledger.operators.ranking import top_k, with_share
from starledger.operators.series import fill_month_gaps, validate_horizon, validate_method
from starledger.plans.forecast import forecast_of
from starledger.sources.warehouse import FACT_PARTITION, ensure_line_total, is_missing_path, \
    table_location


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def warehouse_sales_view(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every stored fact row with product name, category name, date parts
    and month; rows whose keys match nothing keep NULLs. Uses the unified
    star when present, the source A star otherwise; raises when neither
    fact has been written. ``order_year`` is the fact's partition column
    when it has one (the order's year otherwise)."""
    unified = _read(spark, table_location(warehouse_dir, "unified_fact"))
    if unified is not None:
        fact = ensure_line_total(unified)
        products = spark.read.parquet(table_location(warehouse_dir, "unified_dim_product")) \
            .select("product_key", "product_name", "category_name")
        time = spark.read.parquet(table_location(warehouse_dir, "unified_dim_time"))
    else:
        base = _read(spark, table_location(warehouse_dir, "fact_order"))
        if base is None:
            raise FileNotFoundError(f"no fact table under {warehouse_dir}")
        fact = ensure_line_total(base)
        categories = spark.read.parquet(table_location(warehouse_dir, "dim_category")) \
            .select("category_id", "category_name")
        products = (spark.read.parquet(table_location(warehouse_dir, "dim_product"))
                    .select("product_key", "product_name", "category_id")
                    .join(categories, "category_id", "left")
                    .select("product_key", "product_name", "category_name"))
        time = spark.read.parquet(table_location(warehouse_dir, "dim_time"))
    time = time.select("time_key", "date", "year", "month",
                       month_start_of(F.col("year"), F.col("month")).alias("year_month"))
    partition = F.col(FACT_PARTITION) if FACT_PARTITION in fact.columns else F.col("year")
    view = fact.join(products, "product_key", "left").join(time, "time_key", "left")
    return view.select("customer_key", "product_key", "product_name", "category_name", "date",
                       "year", "month", "year_month",
                       partition.cast("int").alias(FACT_PARTITION),
                       F.col("quantity").cast("double").alias("quantity"),
                       F.col("unit_price").cast("double").alias("unit_price"),
                       F.col("discount").cast("double").alias("discount"),
                       F.col("line_total").cast("double").alias("line_total"))


def warehouse_slice(view: DataFrame, year: int | None = None, categories: Sequence[str] = (),
                    products: Sequence[str] = ()) -> DataFrame:
    """The dashboard's filter over a warehouse view: one year (the latest
    by default), then the category and product lists when non-empty. The
    year is matched on the fact's partition column, so only that year's
    folder is read. The latest year is looked up first: the maximum of a
    partition column needs no data column, only the file listing and
    footers, and the single number it returns lets the main query prune."""
    if year is None:
        year = view.agg(F.max(FACT_PARTITION)).first()[0]
        if year is None:
            return view.limit(0)
    view = view.where(F.col(FACT_PARTITION) == int(year))
    if categories:
        view = view.where(F.col("category_name").isin(list(categories)))
    if products:
        view = view.where(F.col("product_name").isin(list(products)))
    return view


def warehouse_sales_kpis(spark: SparkSession, warehouse_dir: str, year: int | None = None,
                         categories: Sequence[str] = (), products: Sequence[str] = ()
                         ) -> DataFrame:
    """Revenue, mean line value, distinct customers and top product of the
    slice, read from the loaded warehouse. Always one row."""
    lines = warehouse_slice(warehouse_sales_view(spark, warehouse_dir), year, categories,
                            products)
    return headline_figures(lines, [], "customer_key", "product_name", "line_total", None,
                            NO_PRODUCT_LABEL)


def warehouse_revenue_by_month(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Monthly revenue of the loaded fact; undated rows belong to no month."""
    view = warehouse_sales_view(spark, warehouse_dir)
    return (view.where(F.col("year_month").isNotNull()).groupBy("year_month")
                .agg(F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("revenue")))


def _lines(spark: SparkSession, warehouse_dir: str, year, categories, products,
           sliced: bool) -> DataFrame:
    view = warehouse_sales_view(spark, warehouse_dir)
    if sliced or year is not None or categories or products:
        return warehouse_slice(view, year, categories, products)
    return view


def warehouse_top_products(spark: SparkSession, warehouse_dir: str, n: int = 10,
                           year: int | None = None, categories: Sequence[str] = (),
                           products: Sequence[str] = (), sliced: bool = False) -> DataFrame:
    """The ``n`` best-selling product names of the loaded fact (all time,
    or a slice), ties broken by name."""
    lines = _lines(spark, warehouse_dir, year, categories, products, sliced)
    named = (lines.where(F.col("product_name").isNotNull()).groupBy("product_name")
             .agg(F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("revenue")))
    return top_k(named, "revenue", "product_name", n).select("rank", "product_name", "revenue")


def warehouse_category_share(spark: SparkSession, warehouse_dir: str,
                             year: int | None = None, categories: Sequence[str] = (),
                             products: Sequence[str] = (), sliced: bool = False) -> DataFrame:
    """Each category's share of categorised revenue in the loaded fact."""
    lines = _lines(spark, warehouse_dir, year, categories, products, sliced)
    amounts = (lines.where(F.col("category_name").isNotNull()).groupBy("category_name")
               .agg(F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("revenue")))
    return with_share(amounts, "revenue")


def _panel(rows: DataFrame, panel: str, label: str, value: Column) -> DataFrame:
    """Rows of one panel, numbered by ``position`` (or by ``label`` without one). A
    panel has as many rows as a chart shows."""
    if "position" not in rows.columns:
        rows = rows.withColumn("position", F.row_number().over(Window.orderBy(label)))
    return rows.select(F.lit(panel).alias("panel"), F.col("position").cast("int"),
                       F.col(label).cast("string").alias("label"), value.cast("double").alias("value"))


def warehouse_dashboard(spark: SparkSession, warehouse_dir: str, year: int | None = None,
                        categories: Sequence[str] = (), products: Sequence[str] = (),
                        horizon: int = 12, method: str = "linear", base: str = "all") -> DataFrame:
    """The sales page from the loaded warehouse, one row per figure shown: ``panel``,
    ``position``, ``label``, ``value``.

    The slice is one year (the latest by default) of the chosen categories and
    products. Its panels are the headline figures (``kpi``), revenue per month
    (``month``), the ten best products (``top_product``) and the categories' shares
    (``category``). ``forecast`` extends the monthly revenue of all lines, or of the
    slice with ``base="filtered"``. The slice is added up once per month, product
    and category, in exact decimals; the panels read these sums."""
    validate_horizon(horizon)
    validate_method(method)
    if base not in ("all", "filtered"):
        raise ValueError(f"base must be 'all' or 'filtered', got {base!r}")
    view = warehouse_sales_view(spark, warehouse_dir).withColumn(
        "amount", F.col("line_total").cast("decimal(28,8)"))
    lines = warehouse_slice(view, year, categories, products)
    total = F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(38,8)")).alias("revenue")
    sums = lines.groupBy("year_month", "product_name", "category_name").agg(
        total, F.count("amount").alias("lines"))

    def by(name: str) -> DataFrame:
        return sums.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum("revenue").alias("revenue"))

    revenue = F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0))
    customers = lines.agg(F.countDistinct("customer_key").alias("customers"))
    figures = sums.agg(revenue.alias("revenue"), F.coalesce(
        F.try_divide(revenue, F.sum("lines")), F.lit(0.0)).alias("mean")).crossJoin(customers)  # one row each
    kpis = figures.select(F.posexplode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(name).cast("double").alias("value")) for label, name in
        (("revenue", "revenue"), ("avg_line_value", "mean"), ("unique_customers", "customers"))])).alias("at", "kpi"))
    monthly = by("year_month") if base == "filtered" else view.where(
        F.col("year_month").isNotNull()).groupBy("year_month").agg(total)
    panels = [
        _panel(kpis.select((F.col("at") + 1).alias("position"), "kpi.*"), "kpi", "label", F.col("value")),
        _panel(by("year_month"), "month", "year_month", F.col("revenue")),
        _panel(top_k(by("product_name"), "revenue", "product_name", 10, rank="position"),
               "top_product", "product_name", F.col("revenue")),
        _panel(with_share(by("category_name"), "revenue"), "category", "category_name", F.col("share")),
        _panel(forecast_of(fill_month_gaps(monthly), horizon, method), "forecast", "year_month",
               F.col("forecast")),
    ]
    result = panels[0]
    for panel in panels[1:]:
        result = result.unionByName(panel)
    return result
