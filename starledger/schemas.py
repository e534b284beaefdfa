"""Declared schemas of the source extracts.

Source A is the ERP (order headers, order lines and their masters); source
B is the back office, whose money columns are doubles and whose integer
references are sometimes written as doubles (``2.0``). Every reader casts
to these types, so a job never depends on type inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_A = T.DecimalType(19, 4)
RATE_A = T.DecimalType(5, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, I, D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
TS, DT, B = T.TimestampNTZType(), T.DateType(), T.BooleanType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    # source A
    "order_lines": _struct(("order_id", L), ("product_id", L), ("unit_price", MONEY_A),
                           ("quantity", I), ("discount", RATE_A)),
    "order_headers": _struct(("order_id", L), ("customer_code", S), ("employee_id", L),
                             ("ship_via", L), ("order_date", TS), ("required_date", TS),
                             ("shipped_date", TS), ("freight", MONEY_A), ("ship_city", S),
                             ("ship_country", S), ("entered_at", TS)),
    "customer_master": _struct(("customer_code", S), ("company_name", S), ("contact_name", S),
                               ("country", S), ("city", S), ("region", S), ("phone", S)),
    "product_master": _struct(("product_id", L), ("product_name", S), ("supplier_id", L),
                              ("category_id", L), ("unit_price", MONEY_A),
                              ("quantity_per_unit", S), ("discontinued", B)),
    "product_categories": _struct(("category_id", L), ("category_name", S), ("description", S)),
    "staff": _struct(("employee_id", L), ("last_name", S), ("first_name", S), ("title", S),
                     ("hire_date", DT), ("reports_to", L)),
    "carriers": _struct(("shipper_id", L), ("company_name", S), ("phone", S)),
    # source B (back office)
    "bo_orders": _struct(("order_id", L), ("employee_id", L), ("customer_id", L),
                         ("order_date", TS), ("shipped_date", DT), ("shipper_id", D),
                         ("ship_name", S), ("ship_address", S), ("ship_city", S),
                         ("ship_state_province", S), ("ship_zip_postal_code", S),
                         ("ship_country_region", S), ("shipping_fee", D), ("taxes", D),
                         ("payment_type", S), ("paid_date", DT), ("notes", S),
                         ("tax_rate", D), ("tax_status", L), ("status_id", L)),
    "bo_order_lines": _struct(("id", L), ("order_id", L), ("product_id", L), ("quantity", D),
                              ("unit_price", D), ("discount", D), ("status_id", L),
                              ("date_allocated", TS), ("purchase_order_id", D),
                              ("inventory_id", D)),
    "bo_customers": _struct(("id", L), ("company", S), ("last_name", S), ("first_name", S),
                            ("email", S), ("job_title", S), ("business_phone", S),
                            ("address", S), ("city", S), ("state_province", S),
                            ("zip_postal_code", S), ("country_region", S)),
    "bo_products": _struct(("supplier_ids", S), ("id", L), ("product_code", S),
                           ("product_name", S), ("description", S), ("standard_cost", D),
                           ("list_price", D), ("reorder_level", I), ("target_level", I),
                           ("quantity_per_unit", S), ("discontinued", B),
                           ("minimum_reorder_quantity", D), ("category", S)),
    "bo_contacts": _struct(("id", L), ("list", S), ("company", S), ("last_name", S),
                           ("first_name", S), ("email", S), ("job_title", S),
                           ("business_phone", S), ("city", S), ("country", S)),
}

SOURCE_A_TABLES = ("order_lines", "order_headers", "customer_master", "product_master",
                   "product_categories", "staff", "carriers")
BACK_OFFICE_TABLES = ("bo_orders", "bo_order_lines", "bo_customers", "bo_products",
                      "bo_contacts")
