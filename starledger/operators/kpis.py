"""Headline figures of a set of lines in one pass.

Revenue, mean line value, distinct known customers and the best-selling
name need three different groupings of the same lines. One grouping-sets
aggregate computes all three from a single scan and a single shuffle:
``(*by)`` for the totals, ``(*by, customer)`` for the customers and
``(*by, product)`` for the per-name revenue. The result has one row per
group, customer and name (never per line), and a final aggregate per
``by`` picks the figures out of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def headline_figures(lines: DataFrame, by: Sequence[str], customer: str, product: str,
                     value: str, known_customers: DataFrame | None, none_label: str
                     ) -> DataFrame:
    """Per group of ``by`` (one row overall when empty): ``revenue`` = sum
    of ``value`` (0 when none), ``avg_line_value`` = its mean over non-null
    values (0 when none), ``unique_customers`` = distinct non-null
    ``customer`` values (only those present in ``known_customers``'
    ``customer`` column when it is given) and ``top_product`` = the
    ``product`` with the highest revenue, ties to the smallest name,
    ``none_label`` when no line has a name."""
    by = list(by)
    sets = [by, by + [customer], by + [product]]
    grouped = lines.groupingSets(sets, *by, customer, product).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_valued"),
        (F.grouping(customer) == 0).alias("_is_customer"),
        (F.grouping(product) == 0).alias("_is_product"))
    if known_customers is not None:
        known = known_customers.select(F.col(customer)).distinct() \
            .withColumn("_known", F.lit(True))
        grouped = grouped.join(known, customer, "left")
    else:
        grouped = grouped.withColumn("_known", F.lit(True))
    is_total = ~F.col("_is_customer") & ~F.col("_is_product")
    zero = F.lit(0).cast(grouped.schema["_sum"].dataType)
    product_revenue = F.coalesce(F.col("_sum"), zero)
    pick = F.struct(F.negative(product_revenue).alias("v"), F.col(product).alias("n"))
    named = F.col("_is_product") & F.col(product).isNotNull()
    out = (grouped.groupBy(*by) if by else grouped.groupBy()).agg(
        F.sum(F.when(is_total, F.col("_sum"))).alias("_total"),
        F.sum(F.when(is_total, F.col("_valued"))).alias("_n"),
        F.count(F.when(F.col("_is_customer") & F.col(customer).isNotNull()
                       & F.col("_known"), F.lit(1))).alias("unique_customers"),
        F.min(F.when(named, pick)).alias("_best"))
    return out.select(
        *by,
        F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.try_divide(F.col("_total").cast("double"), F.col("_n")),
                   F.lit(0.0)).alias("avg_line_value"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        F.coalesce(F.col("_best.n"), F.lit(none_label)).alias("top_product"))
