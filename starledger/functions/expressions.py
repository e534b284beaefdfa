"""Column expressions shared by the queries.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label shown for the top product when a slice has no named product.
NO_PRODUCT_LABEL = "Aucun"


def exact_line_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """``unit_price * quantity * (1 - discount)`` in exact decimal arithmetic.

    With price ``decimal(19,4)``, an integer quantity and discount
    ``decimal(5,4)`` the product is ``decimal(37,8)``: no digit is lost, so
    sums of line totals are exact and do not depend on how rows are
    partitioned. NULL when any factor is NULL.
    """
    one = F.lit(1).cast("decimal(1,0)")
    return unit_price * quantity.cast("decimal(10,0)") * (one - discount)


def float_line_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """The same formula in floating point, for sources that store doubles."""
    return unit_price * quantity * (F.lit(1.0) - discount)


def money_sum(col: Column) -> Column:
    """Sum of the non-null values as a double, 0 when there is none."""
    return F.coalesce(F.sum(col).cast("double"), F.lit(0.0))


def amount_sum(col: str = "amount") -> Column:
    """Exact sum of decimal line totals, 0 when the group has no value, so
    that groups whose lines all lack a total rank as revenue 0."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(38,8)")).alias(col)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def month_start_of(year: Column, month: Column) -> Column:
    """First day of ``year``-``month``."""
    return F.make_date(year, month, F.lit(1))


def parse_order_date(col: Column) -> Column:
    """Text or datetime to a zone-less timestamp; malformed text is an
    error under ANSI mode (the default)."""
    return F.to_timestamp_ntz(col.cast("string"))


def normalize_int(col: Column, to: str = "int") -> Column:
    """Integer from text or numbers that may carry a literal ``.0`` suffix
    (``"1996.0"`` becomes 1996); text that is no integer gives NULL."""
    text = F.regexp_replace(col.cast("string"), r"\.0$", "")
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast(to))


def year_range_filter(ts: Column, year: int) -> Column:
    """``year(ts) = year`` written as a range on ``ts`` so that Parquet
    readers can skip row groups (a function of the column cannot be pushed
    down)."""
    start = F.lit(_dt.datetime(year, 1, 1)).cast("timestamp_ntz")
    end = F.lit(_dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def format_money(amount: Column) -> Column:
    """``1,234.50 $``: rounded half-up to the cent, comma thousands
    separators, a point and two decimals, a space and a dollar sign."""
    return F.when(amount.isNotNull(),
                  F.concat(F.format_number(F.round(amount, 2), 2), F.lit(" $")))


def format_percent(value: Column) -> Column:
    """``5.62 %``: two decimals, a space and a percent sign; NULL stays
    NULL."""
    text = F.concat(F.format_string("%.2f", F.round(value, 2)), F.lit(" %"))
    return F.when(value.isNotNull(), text)


def growth_rate(current: Column, previous: Column) -> Column:
    """``current / previous - 1``; 0 when there is no previous value or it
    is 0 (a division by zero), -1 when revenue falls to 0."""
    return F.coalesce(F.try_divide(current, previous) - F.lit(1.0), F.lit(0.0))
