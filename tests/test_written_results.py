"""Jobs return and store exactly what their tables hold, odd texts included."""

from __future__ import annotations

from starledger.plans import jobs, reports, unify
from starledger.sources.csv import csv_scan, csv_sink
from starledger.sources.warehouse import warehouse_scan
from tests.builders import dec, kpi_fixture, ts, write_sources


def _rows(df):
    return [tuple(row) for row in df.collect()]


def test_report_with_a_line_break_in_the_best_customers_name(spark, tmp_path):
    source = write_sources(
        spark, str(tmp_path / "src"),
        product_master=[{"product_id": 1, "product_name": "Apple", "discontinued": False}],
        customer_master=[{"customer_code": "C1", "company_name": "Acme\nSons", "country": "FR"}],
        order_headers=[{"order_id": 1, "customer_code": "C1", "order_date": ts("2020-01-10"),
                        "entered_at": ts("2020-01-10")}],
        order_lines=[{"order_id": 1, "product_id": 1, "unit_price": dec("10"), "quantity": 1,
                      "discount": dec("0")}])
    got = _rows(jobs.publish_report_assets(spark, source, str(tmp_path / "wh"),
                                           str(tmp_path / "report")))
    assert got[1][1] == "Acme\nSons"
    assert sorted(got) == sorted(_rows(reports.kpi_report(spark, source).drop("position")))


def test_report_tables_equal_the_queries(spark, tmp_path):
    source = kpi_fixture(spark, str(tmp_path / "src"))
    out = str(tmp_path / "report")
    jobs.publish_report_assets(spark, source, str(tmp_path / "wh"), out)
    expected = reports.revenue_by_year(spark, source)
    assert sorted(_rows(csv_scan(spark, f"{out}/revenue_by_year", expected.schema))) == \
        sorted(_rows(expected))


def test_unified_fact_is_written_and_replaced(spark, tmp_path):
    source, target = kpi_fixture(spark, str(tmp_path / "src")), str(tmp_path / "wh")
    for _ in range(2):
        fact = unify.unified_fact(spark, source, target)
        assert fact.count() == warehouse_scan(spark, target, "unified_fact").count() == 4


def test_a_system_without_lines_has_no_revenue_row(spark, tmp_path):
    source = kpi_fixture(spark, str(tmp_path / "src"))
    assert [r.source_system for r in unify.revenue_by_source_system(spark, source).collect()] == [
        "A"]


def test_csv_keeps_empty_texts_apart_from_null_and_control_characters(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "\u0001empty\u0001")], "id int, t string")
    csv_sink(df, str(tmp_path / "csv"))
    assert sorted(_rows(csv_scan(spark, str(tmp_path / "csv"), df.schema))) == sorted(_rows(df))
