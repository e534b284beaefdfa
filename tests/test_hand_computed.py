"""Queries on a four-line extract whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from starledger.plans import forecast, reports, views
from tests.builders import kpi_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return kpi_fixture(spark, str(tmp_path_factory.mktemp("kpi")))


def test_kpis_of_the_year(spark, fixture_dir):
    row = reports.sales_kpis(spark, fixture_dir, year=2020).first()
    assert row.revenue == pytest.approx(250.0)
    assert row.avg_line_value == pytest.approx(250.0 / 3)
    assert row.unique_customers == 2
    assert row.top_product == "Apple"  # ties with Bread at 100; the smaller name wins


def test_default_year_is_the_latest(spark, fixture_dir):
    assert views.latest_year(spark, fixture_dir).first().year == 2020
    assert reports.sales_kpis(spark, fixture_dir).first().revenue == pytest.approx(250.0)


def test_empty_slice_gives_one_row_of_zeros(spark, fixture_dir):
    rows = reports.sales_kpis(spark, fixture_dir, year=2019).collect()
    assert [tuple(r) for r in rows] == [(0.0, 0.0, 0, "Aucun")]


def test_empty_lists_filter_nothing(spark, fixture_dir):
    assert views.sales_slice(spark, fixture_dir, 2020, [], []).count() == 4
    assert views.sales_slice(spark, fixture_dir, 2020, ["Fruit"], []).count() == 2
    assert views.sales_slice(spark, fixture_dir, 2020, ["Fruit"], ["Bread"]).count() == 0


def test_category_shares_leave_out_unknown_products(spark, fixture_dir):
    rows = {r.category_name: (r.revenue, r.share)
            for r in reports.category_share(spark, fixture_dir).collect()}
    assert rows == {"Bakery": (100.0, 0.5), "Fruit": (100.0, 0.5)}


def test_kpi_report_uses_the_inner_star(spark, fixture_dir):
    rows = [tuple(r) for r in reports.kpi_report(spark, fixture_dir).orderBy("position").collect()]
    assert rows == [(1, "CA total", "200.00 $"), (2, "Meilleur client", "Acme"),
                    (3, "Remise moyenne", "10.00 %")]


def test_months_are_gap_filled(spark, fixture_dir):
    rows = [(r.year_month, r.period, r.revenue)
            for r in forecast.monthly_revenue_filled(spark, fixture_dir).orderBy("year_month")
            .collect()]
    assert rows == [(dt.date(2020, 1, 1), 0, 200.0), (dt.date(2020, 2, 1), 1, 0.0),
                    (dt.date(2020, 3, 1), 2, 50.0)]


def test_top_product_and_total(spark, fixture_dir):
    assert tuple(reports.top_product(spark, fixture_dir).first()) == ("Apple", 100.0)
    assert reports.total_revenue(spark, fixture_dir).first().revenue == pytest.approx(250.0)


def test_kpi_report_on_an_empty_star(spark, tmp_path):
    from tests.builders import write_sources
    empty = write_sources(spark, str(tmp_path))
    rows = [tuple(r) for r in reports.kpi_report(spark, empty).orderBy("position").collect()]
    assert rows == [(1, "CA total", "0.00 $"), (2, "Meilleur client", None),
                    (3, "Remise moyenne", None)]
    assert reports.top_product(spark, empty).first().product_name == "Aucun"
    assert forecast.forecast_linear(spark, empty).count() == 0
