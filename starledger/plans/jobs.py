"""Batch jobs: warehouse refresh, back-office snapshot and merge, staging
round trip, and the static report.

Each job is one Spark application step with explicit input and output
folders. Any failure raises (a job never reports success after a failed
step), except the back-office snapshot, which reports a failing table and
carries on with the others. Outputs are replaced, never appended to, and
every key is a deterministic function of the data, so running a job again
after a stop leaves exactly the tables of one clean run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.expressions import amount_sum, exact_line_total
from starledger.operators.ranking import top_k
from starledger.plans.reports import kpi_report_of
from starledger.plans.star import DIMENSION_COLUMNS, StarBuilder, build_fact_order, \
    resolve_order_keys
from starledger.plans.unify import UNIFIED_DIMENSIONS, UnifiedBuilder
from starledger.schemas import BACK_OFFICE_TABLES, SOURCE_A_TABLES, SOURCE_SCHEMAS
from starledger.session import default_output_dir, run_concurrently
from starledger.sources.csv import csv_scan, csv_sink
from starledger.sources.tables import SourceTables, read_source
from starledger.sources.warehouse import FACT_PARTITION, is_missing_path, manifest, \
    warehouse_scan, warehouse_write, with_order_year

STAR_TABLES = ("dim_customer", "dim_product", "dim_employee", "dim_shipper", "dim_category",
               "dim_time", "fact_order")

#: Columns the warehouse build reads from each source A table.
REQUIRED_COLUMNS = {
    "order_lines": ["order_id", "product_id", "unit_price", "quantity", "discount"],
    "order_headers": ["order_id", "customer_code", "employee_id", "ship_via", "order_date"],
    "customer_master": ["customer_code", "company_name", "contact_name", "country", "city",
                        "region"],
    "product_master": ["product_id", "product_name", "supplier_id", "category_id",
                       "unit_price"],
    "product_categories": ["category_id", "category_name"],
    "staff": ["employee_id", "last_name", "first_name", "title"],
    "carriers": ["shipper_id", "company_name", "phone"],
}


def _warehouse_dir(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> str:
    return warehouse_dir or default_output_dir(spark, source_dir, "warehouse")


# -- source A star ------------------------------------------------------------------------

def build_warehouse(spark: SparkSession, src: SourceTables, warehouse_dir: str) -> DataFrame:
    """Write the six dimensions, then the fact keyed on the dimensions as
    written, and return the manifest of the seven tables."""
    star = StarBuilder(src)
    dims = {name: star.dim(name) for name in DIMENSION_COLUMNS}
    run_concurrently([lambda n=n: warehouse_write(dims[n], warehouse_dir, n) for n in dims])
    dims = {name: warehouse_scan(spark, warehouse_dir, name) for name in DIMENSION_COLUMNS}
    keys = resolve_order_keys(src.order_headers, dims["dim_time"], dims["dim_customer"],
                              dims["dim_employee"], dims["dim_shipper"])
    fact = build_fact_order(src.order_lines, keys, dims["dim_product"])
    warehouse_write(with_order_year(fact, dims["dim_time"]), warehouse_dir, "fact_order",
                    partition_by=[FACT_PARTITION])
    return manifest(spark, warehouse_dir, STAR_TABLES)


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
                      ) -> DataFrame:
    """Full refresh: read the seven source A tables with declared schemas
    (a missing required column stops the run before anything is written),
    build the star and replace the seven warehouse tables. Returns each
    table's row count as read back."""
    src = SourceTables(spark, source_dir, required=REQUIRED_COLUMNS)
    for name in SOURCE_A_TABLES:
        src.table(name)
    return build_warehouse(spark, src, _warehouse_dir(spark, source_dir, warehouse_dir))


def refresh_warehouse_from(spark: SparkSession, src: SourceTables, warehouse_dir: str
                           ) -> DataFrame:
    """Full refresh from any source (for instance ``jdbc_source_tables``):
    every source A table is read and checked before anything is written."""
    for name in SOURCE_A_TABLES:
        src.table(name)
    return build_warehouse(spark, src, warehouse_dir)


# -- back office -----------------------------------------------------------------------------

MANIFEST_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                T.StructField("row_count", T.LongType()),
                                T.StructField("error", T.StringType())])


def discover_tables(spark: SparkSession, source_dir: str, prefix: str) -> list[str]:
    """Names of the tables under ``source_dir`` whose names start with
    ``prefix`` (a table is a ``<name>.parquet`` file or folder). Files are
    listed by Spark; only the distinct table names reach the driver."""
    root = source_dir.rstrip("/")
    try:
        listing = spark.read.format("binaryFile").load(f"{root}/{prefix}*").select("path")
    except AnalysisException as error:
        if is_missing_path(error):
            return []
        raise
    pattern = rf".*/({prefix}[^/]+)(/.*)?$"
    names = (listing.select(F.regexp_extract("path", pattern, 1).alias("name"))
             .where(F.col("name") != "").distinct().collect())
    return sorted({row.name[:-len(".parquet")] if row.name.endswith(".parquet") else row.name
                   for row in names})


def _read_any(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    if name in SOURCE_SCHEMAS:
        return read_source(spark, source_dir, name)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def snapshot_tables(spark: SparkSession, source_dir: str | None, dump_dir: str,
                    tables: Sequence[str], read=None) -> DataFrame:
    """Dump each table whole to ``dump_dir/<name>`` as CSV (spaces in names
    become ``_``), replacing an earlier dump. A failing table is reported
    with its error and the others continue. ``read`` maps a table name to
    its DataFrame (default: the Parquet table under ``source_dir``)."""
    read = read or (lambda table: _read_any(spark, source_dir, table))

    def dump(table: str) -> tuple:
        name = table.replace(" ", "_")
        try:
            df = read(table)
            path = f"{dump_dir.rstrip('/')}/{name}"
            csv_sink(df, path)
            return name, csv_scan(spark, path, df.schema).count(), None
        except Exception as error:  # reported in the manifest, the others still run
            return name, None, f"{type(error).__name__}: {error}"

    rows = run_concurrently([lambda t=t: dump(t) for t in tables])
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def snapshot_backoffice_tables(spark: SparkSession, source_dir: str,
                               dump_dir: str | None = None,
                               tables: Sequence[str] | None = None) -> DataFrame:
    """Discover the back-office tables and dump each one to its own CSV
    folder; returns ``(table_name, row_count, error)`` per table."""
    found = list(tables) if tables is not None else discover_tables(spark, source_dir, "bo_")
    target = dump_dir or default_output_dir(spark, source_dir, "backoffice_snapshot")
    return snapshot_tables(spark, source_dir, target, found)


def snapshot_jdbc_tables(spark: SparkSession, url: str, dump_dir: str, catalog_query: str,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Discover the user tables of a relational source with a catalog query
    and dump each one to its own CSV folder, as for Parquet sources."""
    from starledger.sources.jdbc import jdbc_read_whole, list_jdbc_tables
    tables = list_jdbc_tables(spark, url, catalog_query, properties)
    return snapshot_tables(spark, None, dump_dir, tables,
                           read=lambda table: jdbc_read_whole(spark, url, table, properties))


def csv_round_trip(spark: SparkSession, source_dir: str, stage_dir: str | None = None
                   ) -> DataFrame:
    """Stage the back-office orders as CSV in ``stage_dir/bo_orders`` and
    read them back with their declared schema; the rows read back equal the
    table exactly."""
    orders = read_source(spark, source_dir, "bo_orders")
    root = stage_dir or default_output_dir(spark, source_dir, "staging")
    target = f"{root.rstrip('/')}/bo_orders"
    csv_sink(orders, target)
    return csv_scan(spark, target, SOURCE_SCHEMAS["bo_orders"])


def merge_backoffice(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                     dump_dir: str | None = None) -> DataFrame:
    """Dump the back office, build the unified dimensions and fact from the
    dumps and source A, and replace them in the warehouse. Returns each
    written table's row count as read back."""
    target = _warehouse_dir(spark, source_dir, warehouse_dir)
    dumps = dump_dir or default_output_dir(spark, source_dir, "merge_dump")
    snapshot = snapshot_tables(spark, source_dir, dumps, BACK_OFFICE_TABLES).collect()
    failed = [r for r in snapshot if r.error is not None]
    if failed:
        raise RuntimeError("back-office dump failed: " +
                           "; ".join(f"{r.table_name}: {r.error}" for r in failed))
    src = SourceTables(spark, source_dir)
    for name in BACK_OFFICE_TABLES:
        src.override(name, csv_scan(spark, f"{dumps.rstrip('/')}/{name}", SOURCE_SCHEMAS[name]))
    builder = UnifiedBuilder(src)
    dims = {name: builder.dim(name) for name in UNIFIED_DIMENSIONS}
    run_concurrently([lambda n=n: warehouse_write(dims[n], target, n) for n in dims])
    written = UnifiedBuilder(src, {n: warehouse_scan(spark, target, n) for n in UNIFIED_DIMENSIONS})
    fact = with_order_year(written.fact(), written.dim("unified_dim_time"))
    warehouse_write(fact, target, "unified_fact", partition_by=[FACT_PARTITION])
    return manifest(spark, target, (*UNIFIED_DIMENSIONS, "unified_fact"))


# -- the static report -----------------------------------------------------------------------

def star_from_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The inner star view rebuilt from the loaded fact and dimensions:
    lines whose date, customer and product keys all resolve, with year,
    company name, discount and the exact line amount."""
    fact = warehouse_scan(spark, warehouse_dir, "fact_order")
    time = warehouse_scan(spark, warehouse_dir, "dim_time").select("time_key", "year")
    customers = warehouse_scan(spark, warehouse_dir, "dim_customer") \
        .select("customer_key", "company_name")
    products = warehouse_scan(spark, warehouse_dir, "dim_product").select("product_key")
    lines = fact.select("time_key", "customer_key", "product_key", "discount",
                        exact_line_total(F.col("unit_price"), F.col("quantity"),
                                         F.col("discount")).alias("amount"))
    joined = (lines.join(time, "time_key").join(customers, "customer_key")
                   .join(products, "product_key"))
    return joined


def publish_report_assets(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                          report_dir: str | None = None, refresh: bool = True) -> DataFrame:
    """The static report from the loaded warehouse: writes the three KPI
    lines as ``metric = value`` text, revenue per year and the ten best
    products, all over the inner star view, and returns the KPI lines.
    With ``refresh`` the warehouse is first rebuilt from ``source_dir``."""
    target = warehouse_dir or default_output_dir(spark, source_dir, "report_warehouse")
    if refresh:
        refresh_warehouse(spark, source_dir, target).collect()
    out = (report_dir or default_output_dir(spark, source_dir, "report")).rstrip("/")
    star = star_from_warehouse(spark, target)
    per_customer = star.groupBy("year", "company_name").agg(
        F.sum("amount").alias("amount"), F.sum("discount").alias("discount_sum"),
        F.count("discount").alias("discount_n"))
    kpis = spark.createDataFrame(kpi_report_of(per_customer).collect(),  # three rows
                                 "position int, metric string, value string")
    (kpis.repartition(1).sortWithinPartitions("position")
         .select(F.concat_ws(" = ", "metric", F.coalesce("value", F.lit(""))).alias("line"))
         .write.mode("overwrite").text(f"{out}/kpis"))
    yearly = star.groupBy("year").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double")
                                      .alias("revenue"))
    csv_sink(yearly.coalesce(1), f"{out}/revenue_by_year")
    products = warehouse_scan(spark, target, "dim_product").select("product_key", "product_name")
    named = (star.join(products, "product_key").where(F.col("product_name").isNotNull())
             .groupBy("product_name").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    best = top_k(named, "amount", "product_name", 10) \
        .select("rank", "product_name", F.col("amount").cast("double").alias("revenue"))
    csv_sink(best.coalesce(1), f"{out}/top_products")
    return kpis.orderBy("position").select("metric", "value")


# -- the interactive dashboard ------------------------------------------------------------------

def sales_dashboard(spark: SparkSession, source_dir: str, year: int | None = None,
                    categories: Sequence[str] = (), products: Sequence[str] = (),
                    horizon: int = 12, method: str = "linear", base: str = "all",
                    output_dir: str | None = None) -> DataFrame:
    """One refresh of the sales page for the chosen filters. Writes the
    data behind each chart (monthly revenue of all lines and of the slice,
    the slice's ten best products and category shares, the forecast and
    the filter options) under ``output_dir`` and returns the KPI row."""
    from starledger.operators.series import validate_horizon, validate_method
    from starledger.operators.ranking import with_share
    from starledger.plans import forecast as fc
    from starledger.plans import reports as rp
    from starledger.plans.views import SalesModel, filter_options

    validate_horizon(horizon)
    validate_method(method)
    out = (output_dir or default_output_dir(spark, source_dir, "dashboard")).rstrip("/")
    model = SalesModel.open(spark, source_dir)
    cut = dict(year=year, categories=categories, products=products)
    monthly_all = rp.monthly_amounts(model).select("year_month", rp._revenue())
    # The slice is joined once and read by its three charts and the KPI row.
    lines = model.slice(**cut).select("year_month", "category_name", "product_name", "customer_code",
                                      "amount").persist(StorageLevel.DISK_ONLY)
    by = lambda column: lines.where(F.col(column).isNotNull()).groupBy(column).agg(amount_sum())
    monthly_slice = by("year_month").select("year_month", rp._revenue())
    top = rp._ranked(by("product_name"), "product_name", 10)
    shares = with_share(by("category_name"), "amount").select("category_name", rp._revenue(), "share")
    kpis = rp._kpis(model, lines)
    try:
        for name, df in (("revenue_by_month_all", monthly_all),
                         ("revenue_by_month_slice", monthly_slice), ("top_products", top),
                         ("category_share", shares),
                         ("filter_options", filter_options(spark, source_dir))):
            df.write.mode("overwrite").parquet(f"{out}/{name}")
        kpis = spark.createDataFrame(kpis.collect(), kpis.schema)  # one row
    finally:
        lines.unpersist()
    fc.forecast_revenue(spark, source_dir, horizon, method, base, year, categories, products,
                        output_dir=out).collect()
    return kpis
