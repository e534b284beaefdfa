"""Queries without an exact answer: the distinct-customer estimates are
checked against the exact counts, the preview against the table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starledger.plans import reports
from starledger.plans.views import SalesModel
from starledger.sources.tables import preview_source_rows


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_estimate_within_five_percent(spark, data_dir, extract):
    source = os.path.join(data_dir, extract)
    exact = reports.unique_customers(spark, source).first().unique_customers
    estimate = reports.approx_unique_customers(spark, source).first().approx_unique_customers
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_monthly_estimates_within_five_percent(spark, data_dir, extract):
    source = os.path.join(data_dir, extract)
    model = SalesModel.open(spark, source)
    lines = model.view().where(F.col("year_month").isNotNull())
    known = model.src.customer_master.select("customer_code")
    exact = {r.year_month: r.n for r in
             lines.join(known, "customer_code", "left_semi").groupBy("year_month")
             .agg(F.count_distinct("customer_code").alias("n")).collect()}
    estimates = {r.year_month: r.approx_customers for r in
                 reports.approx_unique_customers_by_month(spark, source).collect()}
    months = {r.year_month for r in lines.select("year_month").distinct().collect()}
    assert set(estimates) == months
    for month, estimate in estimates.items():
        truth = exact.get(month, 0)
        assert abs(estimate - truth) <= 0.05 * truth


def test_preview_rows_come_from_the_table(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    table = spark.read.parquet(os.path.join(source, "order_headers.parquet"))
    preview = preview_source_rows(spark, source)
    rows = preview.collect()
    assert len(rows) == min(10, table.count())
    assert len({r.order_id for r in rows}) == len(rows)
    assert preview.exceptAll(table).count() == 0
    assert preview_source_rows(spark, source, n=0).count() == 0
