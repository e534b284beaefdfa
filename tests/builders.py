"""Small source folders built by the tests, in the declared schemas."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from starledger.schemas import SOURCE_SCHEMAS


def write_sources(spark, folder: str, **tables) -> str:
    """Write each given table (a list of dicts) as ``<name>.parquet``; every
    other source table is written empty, so all queries can run."""
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(text: str) -> Decimal:
    return Decimal(text)


def kpi_fixture(spark, folder: str) -> str:
    """Two products, two customers, two orders and four lines, one of them
    for a product missing from the product master and one without a
    discount; the expected figures are worked out by hand."""
    return write_sources(
        spark, folder,
        product_categories=[{"category_id": 10, "category_name": "Fruit"},
                            {"category_id": 20, "category_name": "Bakery"}],
        product_master=[{"product_id": 1, "product_name": "Apple", "category_id": 10,
                         "unit_price": dec("10"), "discontinued": False},
                        {"product_id": 2, "product_name": "Bread", "category_id": 20,
                         "unit_price": dec("25"), "discontinued": False}],
        customer_master=[{"customer_code": "C1", "company_name": "Acme", "country": "FR"},
                         {"customer_code": "C2", "company_name": "Bolt", "country": "DE"}],
        order_headers=[{"order_id": 1, "customer_code": "C1", "order_date": ts("2020-01-10"),
                        "entered_at": ts("2020-01-10")},
                       {"order_id": 2, "customer_code": "C2", "order_date": ts("2020-03-05"),
                        "entered_at": ts("2020-03-05")}],
        order_lines=[{"order_id": 1, "product_id": 1, "unit_price": dec("10"), "quantity": 10,
                      "discount": dec("0")},
                     {"order_id": 1, "product_id": 2, "unit_price": dec("25"), "quantity": 5,
                      "discount": dec("0.2")},
                     {"order_id": 2, "product_id": 9, "unit_price": dec("50"), "quantity": 1,
                      "discount": dec("0")},
                     {"order_id": 2, "product_id": 1, "unit_price": dec("10"), "quantity": 1,
                      "discount": None}],
    )
