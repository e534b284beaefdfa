"""Warehouse tables: Parquet folders under a warehouse root, one per table.

Loading replaces a table wholesale (overwrite), so loading the same
tables twice leaves the same state as loading them once, and a load that
stopped half-way is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.session import run_concurrently

MANIFEST_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                T.StructField("row_count", T.LongType())])


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def warehouse_write(df: DataFrame, root: str, name: str,
                    partition_by: Sequence[str] = ()) -> str:
    """Write one table, replacing an earlier version; returns its path.
    With ``partition_by`` the files are laid out in one folder per value,
    so filters on those columns skip whole folders when read."""
    path = table_location(root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


#: Partition column of the stored facts: the calendar year of the order.
FACT_PARTITION = "order_year"


def with_order_year(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add the order's year (from the time dimension) as the partition
    column of a stored fact; undated rows get NULL."""
    years = dim_time.select("time_key", F.col("year").alias(FACT_PARTITION))
    return fact.join(years, "time_key", "left")


def warehouse_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table back."""
    return spark.read.parquet(table_location(root, name))


def manifest(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """``(table_name, row_count)`` of written tables, counted by reading
    them back (Parquet counts come from file footers)."""
    names = list(names)
    counts = run_concurrently([lambda n=n: warehouse_scan(spark, root, n).count() for n in names])
    return spark.createDataFrame(list(zip(names, counts)), MANIFEST_SCHEMA)


def is_missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
    return condition() == "PATH_NOT_FOUND"


def scan_first_available(spark: SparkSession, paths: Sequence[str],
                         empty_schema: T.StructType) -> DataFrame:
    """Read the first of ``paths`` that exists. Only a missing path moves
    on to the next; any other error is raised. When none exists the result
    is an empty table with ``empty_schema``."""
    for path in paths:
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            if is_missing_path(error):
                continue
            raise
        return df
    return spark.createDataFrame([], empty_schema)


def ensure_line_total(df: DataFrame) -> DataFrame:
    """Keep an existing ``line_total``; otherwise derive it as price x
    quantity x (1 - discount), an absent discount column counting as 0.
    Without quantity or price the total cannot be derived."""
    if "line_total" in df.columns:
        return df
    missing = [c for c in ("quantity", "unit_price") if c not in df.columns]
    if missing:
        raise ValueError(f"cannot derive line_total without {', '.join(missing)}")
    discount = F.col("discount") if "discount" in df.columns else F.lit(0)
    return df.withColumn("line_total",
                         F.col("unit_price") * F.col("quantity") * (F.lit(1) - discount))


FACT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("time_key", T.LongType()), ("customer_key", T.LongType()), ("product_key", T.LongType()),
    ("employee_key", T.LongType()), ("shipper_key", T.LongType()),
    ("quantity", T.DoubleType()), ("unit_price", T.DoubleType()), ("discount", T.DoubleType()),
    ("line_total", T.DoubleType())]])


def load_fact_with_fallback(spark: SparkSession, unified_path: str, base_path: str
                            ) -> DataFrame:
    """The fact a report should use: the unified fact when it has been
    written, otherwise the source A fact, otherwise an empty fact. Only the
    fact's own columns are returned (not the storage partition column)."""
    fact = ensure_line_total(scan_first_available(spark, [unified_path, base_path], FACT_SCHEMA))
    return fact.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA])
