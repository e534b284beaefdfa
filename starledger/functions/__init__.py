"""Scalar column expressions."""

from starledger.functions.expressions import (
    NO_PRODUCT_LABEL,
    amount_sum,
    exact_line_total,
    float_line_total,
    format_money,
    format_percent,
    growth_rate,
    money_sum,
    month_start,
    month_start_of,
    normalize_int,
    parse_order_date,
    year_range_filter,
)

__all__ = [
    "NO_PRODUCT_LABEL", "amount_sum", "exact_line_total", "float_line_total", "format_money",
    "format_percent", "growth_rate", "money_sum", "month_start", "month_start_of",
    "normalize_int", "parse_order_date", "year_range_filter",
]
