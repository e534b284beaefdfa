"""A customer dimension that keeps every earlier version of a customer, so that
past sales stay with the country and name of their time.

Open versions are one stored table, ended ones another that is only added to, so a
load never rewrites history. Both change in one step, as described in
``sources.loads``: a load that stops leaves the dimension as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.keys import dense_keys
from starledger.session import ensure_checkpoint_dir
from starledger.sources.loads import StoredTables

ATTRIBUTES = ["company_name", "contact_name", "country", "city", "region"]
COLUMNS = ["customer_key", "customer_id", *ATTRIBUTES, "valid_from", "valid_to"]
SCHEMA = ("customer_key long, customer_id string, company_name string, contact_name string, "
          "country string, city string, region string, valid_from date, valid_to date")
OPEN, ENDED = "customer_open_versions", "customer_ended_versions"


def customer_versions(tables: StoredTables) -> DataFrame:
    """All versions of all customers; ``valid_to`` is null while one is open."""
    return tables.read(OPEN).unionByName(tables.read(ENDED)).select(*COLUMNS)


def load_customer_versions(spark: SparkSession, customers: DataFrame, root: str,
                           day: dt.date) -> StoredTables:
    """Bring the stored versions up to ``customers``, the whole extract of ``day``.

    A version starts when a customer is new, returns, or differs from its open
    version in an attribute; it ends when its customer changes or is missing. New
    versions are numbered after all stored ones, by customer id. An extract that
    changes nothing, such as the latest one repeated, leaves the warehouse at its
    version. If an id stands in several rows, the first by its attributes counts. A day before
    the last stored change is an error."""
    stored = StoredTables(spark, root)
    first = OPEN not in stored
    versions = spark.createDataFrame([], SCHEMA) if first else customer_versions(stored)
    last_key, last_day = versions.agg(
        F.max("customer_key"), F.max(F.greatest("valid_from", "valid_to"))).first()
    if last_day and day < last_day:
        raise ValueError(f"versions of {last_day} are stored; {day} is too early")

    extract = (customers.where(F.col("customer_code").isNotNull())
               .groupBy(F.col("customer_code").alias("customer_id"))
               .agg(F.min(F.struct(*ATTRIBUTES)).alias("_now")))
    before = versions.where(F.col("valid_to").isNull()).withColumn("_before", F.struct(*ATTRIBUTES))
    ensure_checkpoint_dir(spark)
    both = before.join(extract, "customer_id", "full").checkpoint()
    same = F.col("_before").eqNullSafe(F.col("_now"))
    ended = both.where(F.col("_before").isNotNull() & ~same).withColumn("valid_to", F.lit(day))
    started = both.where(F.col("_now").isNotNull() & ~same).select("customer_id", "_now.*")
    if not first and ended.isEmpty() and started.isEmpty():
        return stored
    started = dense_keys(started, ["customer_id"], "customer_key") \
        .withColumn("customer_key", F.col("customer_key") + (last_key or 0)) \
        .withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")})
    load = stored.load()
    load.replace(both.where(same).select(*COLUMNS).unionByName(started.select(*COLUMNS)), OPEN)
    (load.replace if first else load.add)(ended.select(*COLUMNS), ENDED)
    return load.commit()
