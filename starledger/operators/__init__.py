"""Reusable DataFrame operators."""

from starledger.operators.columns import conform_names, project_columns, project_existing
from starledger.operators.joins import (
    first_key_per_id,
    hot_keys,
    lookup,
    salted_join,
)
from starledger.operators.keys import dense_keys
from starledger.operators.kpis import headline_figures
from starledger.operators.ranking import best_name, top_k, with_share
from starledger.operators.series import (
    fill_month_gaps,
    forecast_growth,
    forecast_linear,
    growth_fit,
    trend_fit,
    validate_horizon,
    validate_method,
    with_growth,
)

__all__ = [
    "conform_names", "project_columns", "project_existing",
    "best_name", "dense_keys", "fill_month_gaps", "first_key_per_id",
    "forecast_growth", "forecast_linear", "growth_fit", "headline_figures",
    "hot_keys", "lookup", "salted_join", "top_k",
    "trend_fit", "validate_horizon", "validate_method", "with_growth", "with_share",
]
