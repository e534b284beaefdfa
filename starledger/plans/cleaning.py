"""Making the order extract reliable before reports use it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.joins import lookup
from starledger.session import default_output_dir, ensure_checkpoint_dir
from starledger.sources.loads import StoredTables
from starledger.sources.tables import SourceTables

#: Copies of one line are written out in blocks of so many.
COPIES_AT_ONCE = 10_000


def _folded(code: Column) -> Column:
    return F.lower(F.trim(code))


def repair_customer_codes(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """``headers`` with customer codes as ``customers`` writes them. A code that no
    customer has becomes the one code that differs only in case or in spaces around
    it, or null if there is none or more than one."""
    codes = customers.groupBy(_folded(F.col("customer_code")).alias("_folded")).agg(
        F.collect_set("customer_code").alias("_codes"))
    code = F.when(F.array_contains("_codes", F.col("customer_code")), F.col("customer_code")) \
        .when(F.size("_codes") == 1, F.get("_codes", F.lit(0)))
    return lookup(headers.withColumn("_folded", _folded(F.col("customer_code"))), codes, "_folded") \
        .withColumn("customer_code", code).drop("_folded", "_codes")


def lines_with_problems(src: SourceTables) -> DataFrame:
    """Every order line with its repaired customer code and the names of its
    ``problems``, joined by commas; null if it has none.

    Equal lines share all problems but one: each after the first is a repeat.
    They are therefore counted first, looked up once and written out again."""
    lines = src.order_lines
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    headers = repair_customer_codes(
        src.order_headers.select("order_id", "customer_code", "order_date"), src.customer_master)
    products = src.product_master.select("product_id", F.lit(True).alias("_product"))
    known = lookup(lookup(counted, headers.withColumn("_order", F.lit(True)), "order_id"),
                   products, "product_id")
    block = F.explode(F.sequence(F.lit(1), "_copies", F.lit(COPIES_AT_ONCE)))
    copy = F.explode(F.sequence("_block", F.least(F.col("_block") + COPIES_AT_ONCE - 1, "_copies")))
    each = known.withColumn("_block", block).withColumn("_copy", copy)
    missing = F.col("unit_price").isNull() | F.col("quantity").isNull() | F.col("discount").isNull()
    checks = {
        "missing_value": missing,
        "unknown_order": F.col("_order").isNull(),
        "no_date": F.col("_order") & F.col("order_date").isNull(),
        "no_customer": F.col("_order") & F.col("customer_code").isNull(),
        "unknown_product": F.col("_product").isNull(),
        "repeat": F.col("_copy") > 1,
    }
    problems = F.concat_ws(",", *[F.when(check, F.lit(name)) for name, check in checks.items()])
    return each.select(*lines.columns, "customer_code", F.nullif(problems, F.lit("")).alias("problems"))


def clean_order_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the clean order lines in one table and the others, with their problems,
    in another; return the lines of both.

    ``clean_lines`` and ``quarantined_lines`` of the warehouse ``root`` are replaced
    together: a run that stops leaves both as they were."""
    root = root or default_output_dir(spark, source_dir, "clean_lines")
    ensure_checkpoint_dir(spark)
    lines = lines_with_problems(SourceTables(spark, source_dir)).checkpoint()
    load = StoredTables(spark, root).load()
    load.replace(lines.where(F.col("problems").isNull()).drop("problems"), "clean_lines")
    load.replace(lines.where(F.col("problems").isNotNull()), "quarantined_lines")
    stored = load.commit()
    return stored.read("clean_lines").withColumn("problems", F.lit(None).cast("string")) \
        .unionByName(stored.read("quarantined_lines"))
