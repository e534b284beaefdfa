"""Invariants that hold on any extract: revenue is conserved across
breakdowns, shares add up to one, keys are dense, forecasts are complete
and non-negative."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starledger.plans import forecast, reports, star, views

EXTRACTS = ["sf0.01", "odd"]


@pytest.fixture(params=EXTRACTS)
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_monthly_revenue_adds_up_to_the_dated_total(spark, source):
    view = views.SalesModel.open(spark, source).view()
    dated = view.where(F.col("year_month").isNotNull()).agg(F.sum("amount")).first()[0]
    monthly = reports.revenue_by_month(spark, source).agg(F.sum("revenue")).first()[0]
    assert monthly == pytest.approx(float(dated or 0), rel=1e-9)
    total = reports.total_revenue(spark, source).first().revenue
    undated = view.where(F.col("year_month").isNull()).agg(F.sum("amount")).first()[0]
    assert total == pytest.approx(monthly + float(undated or 0), rel=1e-9)


def test_shares_add_up_to_one_per_year(spark, source):
    sums = reports.category_share_by_year(spark, source).groupBy("year") \
        .agg(F.sum("share").alias("s")).collect()
    assert sums and all(r.s == pytest.approx(1.0) for r in sums)


def test_dimension_keys_are_dense(spark, source):
    for name, key in (("dim_customer", "customer_key"), ("dim_product", "product_key"),
                      ("dim_time", "time_key")):
        keys = sorted(r[0] for r in getattr(star, name)(spark, source).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_fact_has_one_row_per_line(spark, source):
    lines = spark.read.parquet(os.path.join(source, "order_lines.parquet")).count()
    assert star.fact_order(spark, source).count() == lines


def test_every_category_gets_a_full_non_negative_forecast(spark, source):
    out = forecast.forecast_by_category(spark, source, horizon=5)
    per = out.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"),
                                           F.min("forecast").alias("low")).collect()
    categories = reports.revenue_by_category_month(spark, source) \
        .select("category_name").distinct().count()
    assert len(per) == categories
    assert all(r.n == 5 and r.low >= 0 for r in per)
