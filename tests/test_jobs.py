"""Batch jobs: idempotent reloads, failure on missing columns, isolated
snapshot failures, lossless CSV staging, the back-office merge, the static
report and loading a fact with fallback."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starledger.plans import jobs, reports, unify
from starledger.schemas import SOURCE_SCHEMAS
from starledger.sources.tables import MissingColumnError
from starledger.sources.warehouse import load_fact_with_fallback, warehouse_scan
from tests.builders import write_sources


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_is_idempotent_and_repairs_a_stopped_run(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = dict(jobs.refresh_warehouse(spark, source, scratch_dir).collect())
    lines = spark.read.parquet(os.path.join(source, "order_lines.parquet")).count()
    assert first["fact_order"] == lines
    snapshot = {n: warehouse_scan(spark, scratch_dir, n).collect() for n in jobs.STAR_TABLES}
    # a run stopped half-way through writing the fact
    warehouse_scan(spark, scratch_dir, "fact_order").limit(5).write.mode("overwrite") \
        .parquet(os.path.join(scratch_dir, "fact_order_partial"))
    spark.read.parquet(os.path.join(scratch_dir, "fact_order_partial")).write \
        .mode("overwrite").parquet(os.path.join(scratch_dir, "fact_order"))
    second = dict(jobs.refresh_warehouse(spark, source, scratch_dir).collect())
    assert first == second
    for name in jobs.STAR_TABLES:
        again = warehouse_scan(spark, scratch_dir, name)
        _same(again, spark.createDataFrame(snapshot[name], again.schema))


def test_missing_required_column_stops_before_writing(spark, tmp_path):
    source = write_sources(spark, str(tmp_path / "src"))
    headers = os.path.join(source, "order_headers.parquet")
    spark.read.parquet(headers).drop("ship_via").write.mode("overwrite") \
        .parquet(os.path.join(source, "order_headers.parquet.tmp"))
    spark.read.parquet(os.path.join(source, "order_headers.parquet.tmp")).write \
        .mode("overwrite").parquet(headers)
    target = str(tmp_path / "wh")
    with pytest.raises(MissingColumnError):
        jobs.refresh_warehouse(spark, source, target)
    assert not os.path.exists(target)


def test_snapshot_reports_a_failing_table_and_continues(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    found = jobs.discover_tables(spark, source, "bo_")
    assert found == ["bo_contacts", "bo_customers", "bo_order_lines", "bo_orders", "bo_products"]
    out = {r.table_name: r for r in jobs.snapshot_backoffice_tables(
        spark, source, scratch_dir, tables=["bo_orders", "bo missing", "bo_products"]).collect()}
    assert out["bo_missing"].row_count is None and out["bo_missing"].error
    assert out["bo_orders"].error is None
    assert out["bo_orders"].row_count == spark.read.parquet(
        os.path.join(source, "bo_orders.parquet")).count()


def test_csv_round_trip_loses_nothing(spark, tmp_path):
    # made-up order notes exercising quotes, separators, line breaks and edge spaces
    notes = ['say "hi"', "a,b", "line one\nline two", "  padded  ", "", None, "Zoë café",
             "x" * 5000, "\"quoted\",\n  mixed ", "None"]
    rows = []
    for i, note in enumerate(notes):
        rows.append({"order_id": i, "employee_id": 1, "customer_id": 2,
                     "order_date": dt.datetime(2024, 1, 2, 3, 4, 5, 123456 + i),
                     "shipped_date": dt.date(2024, 1, 3) if i % 2 else None,
                     "shipper_id": 2.0 if i % 3 else None, "ship_name": " edge ",
                     "shipping_fee": 0.1 + i, "taxes": 1e-7, "notes": note, "tax_rate": 0.0,
                     "status_id": 3})
    source = write_sources(spark, str(tmp_path / "src"), bo_orders=rows)
    back = jobs.csv_round_trip(spark, source, str(tmp_path / "stage"))
    original = spark.read.parquet(os.path.join(source, "bo_orders.parquet"))
    assert back.schema == SOURCE_SCHEMAS["bo_orders"]
    _same(back, original)


def test_csv_round_trip_of_odd_extract(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "odd")
    back = jobs.csv_round_trip(spark, source, scratch_dir)
    _same(back, spark.read.parquet(os.path.join(source, "bo_orders.parquet")))


def test_merge_counts_and_conserves_revenue(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    counts = dict(jobs.merge_backoffice(spark, source, scratch_dir).collect())
    def rows(table, where="true"):
        return spark.read.parquet(os.path.join(source, f"{table}.parquet")).where(where).count()

    assert counts["unified_dim_customer"] == rows("customer_master") + rows("bo_customers")
    assert counts["unified_dim_product"] == rows("product_master") + rows("bo_products")
    employees = rows("bo_contacts", "list = 'employee'")
    shippers = rows("bo_contacts", "list = 'shipper'")
    assert counts["unified_dim_employee"] == rows("staff") + employees
    assert counts["unified_dim_shipper"] == rows("carriers") + shippers
    assert counts["unified_fact"] == rows("order_lines") + rows("bo_order_lines")
    fact = warehouse_scan(spark, scratch_dir, "unified_fact")
    total = fact.agg(F.sum("line_total")).first()[0]
    a = reports.total_revenue(spark, source).first().revenue
    b = unify.secondary_fact(spark, source).agg(F.sum("line_total")).first()[0]
    assert total == pytest.approx(a + b, rel=1e-9)
    again = dict(jobs.merge_backoffice(spark, source, scratch_dir).collect())
    assert again == counts
    fact = warehouse_scan(spark, scratch_dir, "unified_fact")
    _same(fact.select("source_system", "order_id", "line_total"),
          unify.unified_fact(spark, source).select("source_system", "order_id", "line_total"))


def test_report_assets(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    report = os.path.join(scratch_dir, "report")
    rows = [tuple(r) for r in jobs.publish_report_assets(
        spark, source, os.path.join(scratch_dir, "wh"), report).collect()]
    expected = [(r.metric, r.value) for r in reports.kpi_report(spark, source)
                .orderBy("position").collect()]
    assert rows == expected
    text = [r.value for r in spark.read.text(os.path.join(report, "kpis")).collect()]
    assert text == [f"{m} = {v}" for m, v in expected]
    assert os.path.isdir(os.path.join(report, "revenue_by_year"))
    assert os.path.isdir(os.path.join(report, "top_products"))


def test_fact_with_fallback(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    unified, base = os.path.join(scratch_dir, "unified"), os.path.join(scratch_dir, "base")
    assert load_fact_with_fallback(spark, unified, base).count() == 0
    jobs.refresh_warehouse(spark, source, scratch_dir).collect()
    base = os.path.join(scratch_dir, "fact_order")
    assert load_fact_with_fallback(spark, unified, base).count() == \
        warehouse_scan(spark, scratch_dir, "fact_order").count()
    broken = os.path.join(scratch_dir, "not_parquet")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as handle:
        handle.write("not a parquet file")
    with pytest.raises(Exception):
        load_fact_with_fallback(spark, broken, base).collect()


def test_dashboard_side_outputs(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    kpis = jobs.sales_dashboard(spark, source, output_dir=scratch_dir).collect()
    expected = reports.sales_kpis(spark, source).collect()
    assert [tuple(r) for r in kpis] == [tuple(r) for r in expected]
    shares = spark.read.parquet(os.path.join(scratch_dir, "category_share"))
    _same(shares, reports.category_share(spark, source, year=None, categories=["x"])
          .limit(0).unionByName(shares))
    top = spark.read.parquet(os.path.join(scratch_dir, "top_products"))
    assert top.count() <= 10


def test_dashboard_over_the_loaded_warehouse(spark, data_dir, scratch_dir):
    from starledger.plans.warehouse_views import warehouse_revenue_by_month, warehouse_sales_kpis
    source = os.path.join(data_dir, "sf0.001")
    with pytest.raises(FileNotFoundError):
        warehouse_sales_kpis(spark, scratch_dir)
    jobs.refresh_warehouse(spark, source, scratch_dir).collect()
    base = warehouse_sales_kpis(spark, scratch_dir).first()
    assert base.revenue == pytest.approx(reports.sales_kpis(spark, source).first().revenue)
    jobs.merge_backoffice(spark, source, scratch_dir).collect()
    by_year = {r.year: r for r in unify.unified_sales_kpis(spark, source).collect()}
    got = warehouse_sales_kpis(spark, scratch_dir).first()
    want = by_year[max(by_year)]
    assert (got.unique_customers, got.top_product) == (want.unique_customers, want.top_product)
    assert got.revenue == pytest.approx(want.revenue)
    monthly = {r.year_month: r.revenue for r in warehouse_revenue_by_month(spark, scratch_dir)
               .collect()}
    expected = {r.year_month: r.revenue for r in unify.unified_revenue_by_month(spark, source)
                .collect()}
    assert monthly.keys() == expected.keys()
    assert all(monthly[m] == pytest.approx(expected[m]) for m in expected)
    from starledger.plans.warehouse_views import warehouse_category_share, warehouse_top_products
    top = [(r.rank, r.product_name) for r in warehouse_top_products(spark, scratch_dir).collect()]
    assert top == [(r.rank, r.product_name)
                   for r in unify.unified_top_products(spark, source).collect()]
    shares = warehouse_category_share(spark, scratch_dir).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)


def test_stored_fact_is_pruned_by_year(spark, data_dir, scratch_dir):
    from starledger.plans.warehouse_views import warehouse_sales_kpis
    source = os.path.join(data_dir, "sf0.001")
    jobs.refresh_warehouse(spark, source, scratch_dir).collect()
    assert any(name.startswith("order_year=")
               for name in os.listdir(os.path.join(scratch_dir, "fact_order")))
    for year in (None, 2021):
        df = warehouse_sales_kpis(spark, scratch_dir, year=year)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "(order_year" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_command_line(spark, data_dir, scratch_dir, capsys):
    from starledger.__main__ import main
    source = os.path.join(data_dir, "sf0.001")
    assert main(["refresh", "--source", source, "--warehouse", scratch_dir]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert int(printed["fact_order"]) == spark.read.parquet(
        os.path.join(source, "order_lines.parquet")).count()
    assert main(["snapshot", "--source", source, "--dump", os.path.join(scratch_dir, "d")]) == 0


def test_discovery_without_matching_tables(spark, tmp_path):
    source = write_sources(spark, str(tmp_path / "src"))
    assert jobs.discover_tables(spark, source, "nothing_") == []
    assert jobs.snapshot_backoffice_tables(spark, str(tmp_path / "empty"),
                                           str(tmp_path / "dump")).count() == 0
