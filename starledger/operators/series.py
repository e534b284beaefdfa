"""Monthly revenue series and their forecasts.

A series is a long DataFrame ``(*by, year_month, revenue)``; ``by`` names
optional series keys (category, product name, ...) so that thousands of
series are processed in one plan. Every step is a grouped aggregate or a
window over one series, and a series is at most a few hundred months
long, so no step depends on the size of the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.expressions import growth_rate

MAX_HORIZON = 24


def validate_horizon(horizon: object) -> int:
    """A forecast horizon is an integer number of months in 1..24."""
    if isinstance(horizon, bool) or not isinstance(horizon, int):
        raise ValueError(f"horizon must be an integer in 1..{MAX_HORIZON}, got {horizon!r}")
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be in 1..{MAX_HORIZON}, got {horizon}")
    return horizon


def validate_method(method: str) -> str:
    if method not in ("linear", "growth"):
        raise ValueError(f"method must be 'linear' or 'growth', got {method!r}")
    return method


def fill_month_gaps(monthly: DataFrame, by: Sequence[str] = (), month: str = "year_month",
                    value: str = "revenue") -> DataFrame:
    """Every month from each series' own first to last month, with
    ``period`` = 0, 1, ... and ``value`` 0 for months without data. Each
    month is followed by the empty months up to the next one, so the input
    is computed once."""
    by = list(by)
    series = Window.partitionBy(*by).orderBy(month)
    upto = F.coalesce(F.add_months(F.lead(month).over(series), -1), F.col(month))
    first = F.first(month).over(series)
    spread = monthly.withColumns({"_first": first, "_upto": upto}).withColumn(
        "_month", F.explode(F.sequence(month, "_upto", F.expr("INTERVAL 1 MONTH"))))
    period = ((F.year("_month") - F.year("_first")) * 12 + F.month("_month") - F.month("_first"))
    zero = F.lit(0).cast(monthly.schema[value].dataType)
    own = F.when(F.col("_month") == F.col(month), F.col(value))
    return spread.select(*by, F.col("_month").alias(month), period.cast("int").alias("period"),
                         F.coalesce(own, zero).alias(value))


def with_growth(filled: DataFrame, by: Sequence[str] = (), month: str = "year_month",
                value: str = "revenue", growth: str = "growth") -> DataFrame:
    """Month-over-month growth of a gap-filled series: 0 for the first
    month and after a zero month, -1 on a fall to zero."""
    window = Window.partitionBy(*by).orderBy(month)
    y = F.col(value).cast("double")
    return filled.withColumn(growth, growth_rate(y, F.lag(y).over(window)))


def trend_fit(filled: DataFrame, by: Sequence[str] = (), value: str = "revenue",
              month: str = "year_month") -> DataFrame:
    """Least-squares line ``value = slope * period + intercept`` per series,
    with ``n`` months and the series' last month. One month gives slope 0
    and intercept = that month's value."""
    y = F.col(value).cast("double")
    x = F.col("period").cast("double")
    grouped = filled.groupBy(*by) if by else filled.groupBy()
    return grouped.agg(
        F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept(y, x), F.avg(y)).alias("intercept"),
        F.count(F.lit(1)).alias("n"),
        F.max(month).alias("last_month"),
    ).where(F.col("n") > 0)


def growth_fit(filled: DataFrame, by: Sequence[str] = (), value: str = "revenue",
               month: str = "year_month") -> DataFrame:
    """Mean monthly growth ``g`` over all ``n`` months (the first month's 0
    included), the last month and its revenue."""
    grown = with_growth(filled, by, month, value)
    grouped = grown.groupBy(*by) if by else grown.groupBy()
    return grouped.agg(
        F.avg("growth").alias("g"),
        F.max(month).alias("last_month"),
        F.max_by(F.col(value).cast("double"), F.col(month)).alias("last_revenue"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)


def past_forecasts(filled: DataFrame, horizon: int, before: int, by: Sequence[str] = (),
                   value: str = "revenue") -> DataFrame:
    """What both forecasts would have said in the past: ``(*by, period, months_ahead,
    actual, linear, growth)`` for every month of a gap-filled series with at least
    ``before`` months before it, as far ahead as the series reaches.

    A fit needs only sums over the months so far, so all fits of a series come
    from one running window instead of a fit for each month."""
    horizon = validate_horizon(horizon)
    ordered = Window.partitionBy(*by).orderBy("period")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    y, x = F.col(value), F.col("period")
    n = (x + 1).cast("double")
    sum_y = F.sum(y).over(upto).cast("double")
    sum_xy = F.sum(y * x.cast("decimal(5,0)")).over(upto).cast("double")
    sum_x = n * (n - 1) / 2
    spread = n * n * (n * n - 1) / 12  # n times the sum of x squared, less the sum of x, squared
    ahead = F.array(*[F.struct(F.lit(h).alias("months_ahead"), F.lead(y, h).over(ordered)
                               .cast("double").alias("actual")) for h in range(1, horizon + 1)])
    grown = with_growth(filled, by, value=value)
    fits = grown.select(
        *by, "period", y.cast("double").alias("last"), n.alias("n"), sum_y.alias("sum_y"),
        F.coalesce(F.try_divide(n * sum_xy - sum_x * sum_y, spread), F.lit(0.0)).alias("slope"),
        F.avg("growth").over(upto).alias("g"), ahead.alias("ahead")).where(x >= before)
    slope, h = F.col("slope"), F.col("months_ahead")
    mean_x, mean_y = (F.col("n") - 1) / 2, F.col("sum_y") / F.col("n")
    linear = mean_y + slope * (F.col("n") - 1 + h - mean_x)
    growth = F.col("last") * F.pow(1 + F.col("g"), h.cast("double"))
    return fits.select("*", F.inline("ahead")).where(F.col("actual").isNotNull()).select(
        *by, "period", "months_ahead", "actual", F.greatest(linear, F.lit(0.0)).alias("linear"),
        F.greatest(growth, F.lit(0.0)).alias("growth"))


def _future(fit: DataFrame, horizon: int) -> DataFrame:
    return fit.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))


def forecast_linear(fit: DataFrame, horizon: int, by: Sequence[str] = ()) -> DataFrame:
    """``max(0, slope * (n - 1 + h) + intercept)`` for h = 1..horizon
    months after each series' last month."""
    horizon = validate_horizon(horizon)
    future = _future(fit, horizon)
    value = F.col("slope") * (F.col("n") - 1 + F.col("_h")).cast("double") + F.col("intercept")
    return future.select(*by, F.add_months("last_month", F.col("_h")).alias("year_month"),
                         F.greatest(value, F.lit(0.0)).alias("forecast"))


def forecast_growth(fit: DataFrame, horizon: int, by: Sequence[str] = ()) -> DataFrame:
    """``max(0, last_revenue * (1 + g) ** h)`` for h = 1..horizon. Only the
    output is floored: compounding continues from the unfloored value."""
    horizon = validate_horizon(horizon)
    future = _future(fit, horizon)
    value = F.col("last_revenue") * F.pow(F.lit(1.0) + F.col("g"), F.col("_h").cast("double"))
    return future.select(*by, F.add_months("last_month", F.col("_h")).alias("year_month"),
                         F.greatest(value, F.lit(0.0)).alias("forecast"))
