"""Monthly revenue series and forecasts over source A.

The dashboard's forecast takes the monthly revenue of a base (all lines,
or the filtered slice), fills months without sales with 0 between the
series' first and last month, and extends it by a least-squares trend or
by the mean month-over-month growth. The per-category and per-product
variants run the same rule on every series at once: revenue is first
aggregated to ``(series, month)``, so the windows and fits below only ever
see one short series per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.expressions import amount_sum
from starledger.operators import series as S
from starledger.plans.reports import monthly_amounts
from starledger.plans.views import SalesModel
from starledger.session import default_output_dir
from starledger.sources.csv import csv_scan, csv_sink

FORECAST_SCHEMA = T.StructType([T.StructField("year_month", T.DateType()),
                                T.StructField("forecast", T.DoubleType())])


def filled_series(model: SalesModel, year: int | None = None, categories: Sequence[str] = (),
                  products: Sequence[str] = (), sliced: bool = False) -> DataFrame:
    """``(year_month, period, revenue)`` of the counted lines, gap-filled;
    revenue stays an exact decimal."""
    monthly = monthly_amounts(model, year, categories, products, sliced) \
        .withColumnRenamed("amount", "revenue")
    return S.fill_month_gaps(monthly)


def _double_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", F.col("revenue").cast("double"))


def monthly_revenue_filled(spark: SparkSession, source_dir: str, year: int | None = None,
                           categories: Sequence[str] = (), products: Sequence[str] = ()
                           ) -> DataFrame:
    """Every month between the series' first and last, missing months 0."""
    filled = filled_series(SalesModel.open(spark, source_dir), year, categories, products)
    return _double_revenue(filled).select("year_month", "period", "revenue")


def monthly_growth(spark: SparkSession, source_dir: str, year: int | None = None,
                   categories: Sequence[str] = (), products: Sequence[str] = ()) -> DataFrame:
    """Month-over-month growth of the gap-filled series."""
    filled = filled_series(SalesModel.open(spark, source_dir), year, categories, products)
    return S.with_growth(_double_revenue(filled)).select("year_month", "revenue", "growth")


def trend_fit(spark: SparkSession, source_dir: str, year: int | None = None,
              categories: Sequence[str] = (), products: Sequence[str] = ()) -> DataFrame:
    """Least-squares line through the gap-filled monthly revenue."""
    filled = filled_series(SalesModel.open(spark, source_dir), year, categories, products)
    return S.trend_fit(filled).select("slope", "intercept", "n")


def growth_fit(spark: SparkSession, source_dir: str, year: int | None = None,
               categories: Sequence[str] = (), products: Sequence[str] = ()) -> DataFrame:
    """Mean monthly growth and the last month's revenue."""
    filled = filled_series(SalesModel.open(spark, source_dir), year, categories, products)
    return S.growth_fit(filled).select("g", "last_month", "last_revenue", "n")


def forecast_of(filled: DataFrame, horizon: int, method: str, by: Sequence[str] = ()
                ) -> DataFrame:
    """Forecast ``horizon`` months after each gap-filled series."""
    S.validate_horizon(horizon)
    S.validate_method(method)
    if method == "linear":
        return S.forecast_linear(S.trend_fit(filled, by), horizon, by)
    return S.forecast_growth(S.growth_fit(filled, by), horizon, by)


def forecast_linear(spark: SparkSession, source_dir: str, horizon: int = 12,
                    year: int | None = None, categories: Sequence[str] = (),
                    products: Sequence[str] = ()) -> DataFrame:
    """Linear-trend forecast, floored at zero."""
    S.validate_horizon(horizon)
    filled = filled_series(SalesModel.open(spark, source_dir), year, categories, products)
    return forecast_of(filled, horizon, "linear")


def forecast_growth(spark: SparkSession, source_dir: str, horizon: int = 12,
                    year: int | None = None, categories: Sequence[str] = (),
                    products: Sequence[str] = ()) -> DataFrame:
    """Mean-growth forecast, each value floored at zero."""
    S.validate_horizon(horizon)
    filled = filled_series(SalesModel.open(spark, source_dir), year, categories, products)
    return forecast_of(filled, horizon, "growth")


def _base_series(model: SalesModel, base: str, year, categories, products) -> DataFrame:
    if base not in ("all", "filtered"):
        raise ValueError(f"base must be 'all' or 'filtered', got {base!r}")
    if base == "all":
        return filled_series(model)
    return filled_series(model, year, categories, products, sliced=True)


def forecast_revenue(spark: SparkSession, source_dir: str, horizon: int = 12,
                     method: str = "linear", base: str = "all", year: int | None = None,
                     categories: Sequence[str] = (), products: Sequence[str] = (),
                     output_dir: str | None = None) -> DataFrame:
    """The dashboard's forecast: validate the parameters, forecast the
    chosen base by the chosen method, export it as CSV (header
    ``year_month,forecast``) to ``output_dir/forecast`` and return the
    exported rows."""
    S.validate_horizon(horizon)
    S.validate_method(method)
    model = SalesModel.open(spark, source_dir)
    forecast = forecast_of(_base_series(model, base, year, categories, products), horizon,
                           method)
    root = output_dir or default_output_dir(spark, source_dir, "exports")
    target = f"{root.rstrip('/')}/forecast"
    csv_sink(forecast.coalesce(1), target)
    return csv_scan(spark, target, FORECAST_SCHEMA)


def history_with_forecast(spark: SparkSession, source_dir: str, horizon: int = 12,
                          method: str = "linear", base: str = "all", year: int | None = None,
                          categories: Sequence[str] = (), products: Sequence[str] = ()
                          ) -> DataFrame:
    """Gap-filled history followed by the forecast, in one value column."""
    S.validate_horizon(horizon)
    S.validate_method(method)
    filled = _base_series(SalesModel.open(spark, source_dir), base, year, categories, products)
    history = filled.select("year_month", F.col("revenue").cast("double").alias("value"))
    future = forecast_of(filled, horizon, method) \
        .select("year_month", F.col("forecast").alias("value"))
    return history.unionByName(future)


# -- many series at once --------------------------------------------------------------------

def _series_by(model: SalesModel, key: str) -> DataFrame:
    """``(key, year_month, revenue)`` gap-filled per non-null ``key``."""
    named = model.per_product_and_month().join(model.products(), "product_id")
    monthly = (named.where(F.col(key).isNotNull())
                    .groupBy(key, "year_month").agg(amount_sum().alias("revenue")))
    return S.fill_month_gaps(monthly, [key])


def forecast_by_category(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """Linear-trend forecast of every category's own monthly series."""
    S.validate_horizon(horizon)
    filled = _series_by(SalesModel.open(spark, source_dir), "category_name")
    return forecast_of(filled, horizon, "linear", ["category_name"])


def growth_forecast_by_category(spark: SparkSession, source_dir: str, horizon: int = 12
                                ) -> DataFrame:
    """Mean-growth forecast of every category's own monthly series."""
    S.validate_horizon(horizon)
    filled = _series_by(SalesModel.open(spark, source_dir), "category_name")
    return forecast_of(filled, horizon, "growth", ["category_name"])


def forecast_by_product(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """Linear-trend forecast of every product name's monthly series."""
    S.validate_horizon(horizon)
    filled = _series_by(SalesModel.open(spark, source_dir), "product_name")
    return forecast_of(filled, horizon, "linear", ["product_name"])


def trend_fit_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slope and intercept of every product name's gap-filled series."""
    filled = _series_by(SalesModel.open(spark, source_dir), "product_name")
    return S.trend_fit(filled, ["product_name"]).select("product_name", "slope", "intercept",
                                                        "n")


def monthly_growth_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month growth of every category's gap-filled series."""
    filled = _double_revenue(_series_by(SalesModel.open(spark, source_dir), "category_name"))
    return S.with_growth(filled, ["category_name"]) \
        .select("category_name", "year_month", "revenue", "growth")


def revenue_by_product_month_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-filled monthly revenue of every product name."""
    filled = _series_by(SalesModel.open(spark, source_dir), "product_name")
    return _double_revenue(filled).select("product_name", "year_month", "period", "revenue")


def compare_forecast_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each forecast would have missed in the past, per category and months
    ahead: the mean absolute error over every past month with at least a year of
    history, itself included. A shorter series has no rows."""
    filled = _series_by(SalesModel.open(spark, source_dir), "category_name")
    past = S.past_forecasts(filled, 12, 11, ["category_name"])
    methods = F.array(*[F.struct(F.lit(method).alias("method"), F.col(method).alias("forecast"))
                        for method in ("linear", "growth")])
    return past.select("category_name", "months_ahead", "actual", F.inline(methods)).groupBy(
        "category_name", "method", "months_ahead").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_abs_error"))
