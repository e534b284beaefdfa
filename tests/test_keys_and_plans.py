"""Dense keys under any partitioning, and the shape of the physical plans."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.operators.keys import dense_keys
from starledger.plans import forecast, reports, views


def test_range_path_gives_the_same_dense_keys_as_one_window(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    by_window = dense_keys(df, ["k"], "key", bounded=True)
    by_range = dense_keys(df, ["k"], "key")
    expected = [(k, k + 1) for k in range(1000)]
    assert sorted(tuple(r) for r in by_window.collect()) == expected
    assert sorted(tuple(r) for r in by_range.collect()) == expected


def test_range_path_keeps_ties_dense(spark):
    df = spark.createDataFrame([(v,) for v in "bbaccca"], "k string").repartition(3)
    keys = sorted(r.key for r in dense_keys(df, ["k"], "key").collect())
    assert keys == list(range(1, 8))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_plans(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    for df in (reports.kpis_by_year(spark, source), reports.top_products(spark, source),
               views.sales_view(spark, source)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_year_filter_reaches_the_scan(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    plan = _plan(views.sales_slice(spark, source, year=2021))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    plan = _plan(reports.revenue_by_month(spark, source))
    assert "freight" not in plan and "ship_city" not in plan


def test_kpis_by_year_scan_the_lines_once(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    plan = _plan(reports.kpis_by_year(spark, source))
    scans = [line for line in plan.split("\n")
             if "FileScan parquet" in line and "order_lines.parquet" in line]
    assert len(scans) == 1


def test_forecasts_scan_the_lines_once(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    for query in (forecast.forecast_by_product, forecast.forecast_linear):
        plan = _plan(query(spark, source))
        scans = [line for line in plan.split("\n")
                 if "FileScan parquet" in line and "order_lines.parquet" in line]
        assert len(scans) == 1


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=50)), min_size=1,
                max_size=60), st.integers(min_value=1, max_value=6))
def test_dense_keys_are_positions_under_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "k int").repartition(parts)
    expected = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
    for bounded in (True, False):
        rows = dense_keys(df, ["k"], "key", bounded).orderBy("key").collect()
        assert [r.key for r in rows] == list(range(1, len(values) + 1))
        assert [r.k for r in rows] == expected


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    from starledger.operators.joins import hot_keys, salted_join
    # one key holds half of the rows, and some rows repeat exactly
    fact = spark.createDataFrame(
        [(7 if i % 2 else i % 11, i % 5) for i in range(400)] + [(7, 1)] * 20,
        "k int, v int")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(10)], "k int, name string")
    hot = hot_keys(fact, "k", 0.3)
    assert [r.k for r in hot.collect()] == [7]
    salted = salted_join(fact, dim, "k", hot, salts=8)
    plain = fact.join(dim, "k", "left")
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_salted_sales_view_equals_the_plain_one(spark, data_dir):
    from starledger.plans.views import SALES_VIEW_COLUMNS, SalesModel
    source = os.path.join(data_dir, "odd")
    plain = SalesModel.open(spark, source).view().select(*SALES_VIEW_COLUMNS)
    salted = SalesModel.open(spark, source, hot_share=0.05).view().select(*SALES_VIEW_COLUMNS)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert "_salt" in _plan(salted)
