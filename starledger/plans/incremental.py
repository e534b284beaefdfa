"""Daily loads of the star: new orders are added, given keys stay.

A full load numbers every dimension from 1. Later loads number only new members,
after all stored ones, and append only the lines of orders that have none in the
warehouse yet. Nothing that was loaded changes, so facts of earlier loads stay
valid, and repeating a load adds nothing. The tables are kept as described in
``sources.loads``: a load that stops leaves the warehouse as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.keys import dense_keys
from starledger.plans.star import DIMENSION_COLUMNS, FACT_COLUMNS, StarBuilder, \
    build_fact_order, resolve_order_keys
from starledger.sources.loads import Load, StoredTables
from starledger.sources.tables import SourceTables
from starledger.sources.warehouse import FACT_PARTITION, with_order_year

#: The source's id of a member of each dimension; the first column is its key.
MEMBER_IDS = {"dim_customer": "customer_id", "dim_product": "product_id",
              "dim_employee": "employee_id", "dim_shipper": "shipper_id",
              "dim_category": "category_id", "dim_time": "date"}
#: Orders whose lines are in the fact.
LOADED_ORDERS = "loaded_orders"


def new_members(stored: DataFrame, members: DataFrame, member_id: str, key: str,
                bounded: bool = False) -> DataFrame:
    """The ``members`` that ``stored`` lacks, numbered after its highest ``key`` in
    the order of their ids."""
    last = stored.agg(F.max(key)).first()[0] or 0
    missing = members.join(stored.select(member_id), member_id, "left_anti")
    return dense_keys(missing, [member_id], key, bounded).withColumn(key, F.col(key) + last)


def _add_facts(load: Load, src: SourceTables, lines: DataFrame, first: bool) -> None:
    dims = {name: load.written(name) for name in DIMENSION_COLUMNS}
    keys = resolve_order_keys(src.order_headers, dims["dim_time"], dims["dim_customer"],
                              dims["dim_employee"], dims["dim_shipper"])
    fact = with_order_year(build_fact_order(lines, keys, dims["dim_product"]), dims["dim_time"])
    orders = lines.select("order_id").distinct()
    write = load.replace if first else load.add
    write(fact.select(*FACT_COLUMNS, FACT_PARTITION), "fact_order", [FACT_PARTITION])
    write(orders, LOADED_ORDERS)


def load_star(spark: SparkSession, src: SourceTables, root: str) -> StoredTables:
    """Full load: the seven tables of the star replace those of earlier loads."""
    load, star = StoredTables(spark, root).load(), StarBuilder(src)
    for name in DIMENSION_COLUMNS:
        load.replace(star.dim(name), name)
    _add_facts(load, src, src.order_lines, first=True)
    return load.commit()


def add_to_star(spark: SparkSession, src: SourceTables, root: str) -> StoredTables:
    """Add what is new in ``src`` to the stored star: members, dates, and the lines
    of all orders of which the fact has none, unknown orders included. The lines
    of one order arrive together; attributes of stored members stay as they are.
    Without anything new the warehouse keeps its version."""
    stored = StoredTables(spark, root)
    lines = src.order_lines.join(stored.read(LOADED_ORDERS), "order_id", "left_anti")
    load, star, changed = stored.load(), StarBuilder(src), not lines.isEmpty()
    for name, columns in DIMENSION_COLUMNS.items():
        key, member_id = columns[0], MEMBER_IDS[name]
        more = new_members(stored.read(name), star.members(name), member_id, key,
                           bounded=name not in ("dim_customer", "dim_product"))
        if not more.isEmpty():
            load.add(more.select(*columns), name)
            changed = True
    if not changed:
        return stored
    _add_facts(load, src, lines, first=False)
    return load.commit()


def stored_fact(tables: StoredTables) -> DataFrame:
    """The order-line fact of all loads, with the columns of ``fact_order``."""
    return tables.read("fact_order").select(*FACT_COLUMNS)
