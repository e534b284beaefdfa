"""The sales page from the extract and from the loaded warehouse shows the figures
of the single queries."""

from __future__ import annotations

import math
import os

import pytest

from starledger.plans import forecast, jobs, reports, unify, views
from starledger.plans.views import SalesModel
from starledger.plans.warehouse_views import warehouse_dashboard
from starledger.sources.csv import csv_scan
from starledger.sources.tables import SourceTables
from tests.builders import kpi_fixture

FILTERS = [{}, {"year": 2022, "categories": ["Beverages", "Bakery", "Fruit"]}]


def _rows(df):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)


@pytest.mark.parametrize("filters", FILTERS)
def test_each_part_of_the_page_equals_its_query(spark, data_dir, scratch_dir, filters):
    source = os.path.join(data_dir, "sf0.001")
    year = filters.get("year") or views.latest_year(spark, source).first().year
    chosen = {**filters, "year": year}
    page = jobs.sales_dashboard(spark, source, output_dir=scratch_dir, base="filtered", **filters)
    assert _rows(page) == _rows(reports.sales_kpis(spark, source, **chosen))
    expected = {
        "revenue_by_month_all": reports.revenue_by_month(spark, source),
        "revenue_by_month_slice": reports.revenue_by_month(spark, source, **chosen),
        "top_products": reports.top_products(spark, source, **chosen),
        "category_share": reports.category_share(spark, source, **chosen),
        "filter_options": views.filter_options(spark, source),
    }
    for name, query in expected.items():
        assert _rows(spark.read.parquet(f"{scratch_dir}/{name}")) == _rows(query), name
    written = csv_scan(spark, f"{scratch_dir}/forecast", forecast.FORECAST_SCHEMA)
    assert _rows(written) == _rows(forecast.forecast_linear(spark, source, **chosen))


def test_page_of_the_loaded_warehouse(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    jobs.merge_backoffice(spark, source, scratch_dir).collect()
    panels = {}
    for row in warehouse_dashboard(spark, scratch_dir).orderBy("panel", "position").collect():
        panels.setdefault(row.panel, []).append(row)
    assert all([r.position for r in rows] == list(range(1, len(rows) + 1)) for rows in panels.values())
    months = {str(r.year_month): r.revenue for r in unify.unified_revenue_by_month(spark, source).collect()}
    latest = max(months)[:4]
    shown = {r.label: r.value for r in panels["month"]}
    assert set(shown) == {m for m in months if m.startswith(latest)}
    assert all(math.isclose(shown[m], months[m], abs_tol=0.01) for m in shown)
    kpis = {r.label: r.value for r in panels["kpi"]}
    by_year = {r.year: r for r in unify.unified_sales_kpis(spark, source).collect()}[int(latest)]
    assert math.isclose(kpis["revenue"], by_year.revenue, abs_tol=0.01)
    assert kpis["unique_customers"] == by_year.unique_customers
    ahead = {str(r.year_month): r.forecast for r in unify.unified_forecast_revenue(spark, source).collect()}
    assert all(math.isclose(r.value, ahead[r.label], rel_tol=1e-9, abs_tol=0.01) for r in panels["forecast"])
    assert len(panels["top_product"]) == 10 and math.isclose(sum(r.value for r in panels["category"]), 1)
    assert panels["top_product"][0].value == max(r.value for r in panels["top_product"])


def test_page_of_an_empty_slice(spark, data_dir, scratch_dir):
    jobs.refresh_warehouse(spark, os.path.join(data_dir, "sf0.001"), scratch_dir).collect()
    page = warehouse_dashboard(spark, scratch_dir, products=["none of this name"], base="filtered").collect()
    assert [(r.panel, r.value) for r in page] == [("kpi", 0.0)] * 3
    for wrong in ({"horizon": 0}, {"method": "guess"}, {"base": "some"}):
        with pytest.raises(ValueError):
            warehouse_dashboard(spark, "nowhere", **wrong)


def test_the_dashboard_joins_its_slice_once(spark, tmp_path, monkeypatch):
    slices = []
    whole = SalesModel.slice
    monkeypatch.setattr(SalesModel, "slice", lambda *args, **cut: slices.append(cut) or whole(*args, **cut))
    stored = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = stored()
    source = kpi_fixture(spark, str(tmp_path / "source"))
    row = jobs.sales_dashboard(spark, source, output_dir=str(tmp_path / "page")).first()
    assert (row.revenue, row.unique_customers, row.top_product) == (250.0, 2, "Apple")
    assert len(slices) == 1 and stored() == before


def test_customers_are_looked_up_per_order_and_not_per_line(spark, tmp_path):
    lines = unify.unified_lines_by_year(SourceTables(spark, kpi_fixture(spark, str(tmp_path))))

    def joined(node):
        """The left columns and the condition of every join."""
        children = [node.children().apply(i) for i in range(node.children().size())]
        own = [(children[0].output().mkString(","), node.condition().toString())] if node.nodeName() == "Join" else []
        return own + [join for child in children for join in joined(child)]

    by_customer = [left for left, on in joined(lines._jdf.queryExecution().optimizedPlan())
                   if "customer_code" in on or "customer_id" in on]
    assert len(by_customer) == 2
    assert not any("product_id" in left for left in by_customer)
