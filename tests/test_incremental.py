"""Daily loads: stable keys, nothing added twice, and a warehouse that stays
readable when a load stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger.plans import incremental
from starledger.plans.incremental import add_to_star, load_star, stored_fact
from starledger.sources.loads import Load, StoredTables
from starledger.sources.tables import SourceTables
from tests.builders import dec, ts, write_sources

CUSTOMERS = [{"customer_code": code, "company_name": code, "country": "FR"} for code in "BD"]
HEADERS = [{"order_id": 1, "customer_code": "D", "order_date": ts("2024-03-05"), "entered_at": ts("2024-03-05")},
           {"order_id": 2, "customer_code": "B", "order_date": ts("2024-03-01"), "entered_at": ts("2024-03-06")},
           {"order_id": 3, "customer_code": "B", "order_date": ts("2024-03-02"), "entered_at": ts("2024-03-06")}]
#: Entered later; one for an old date, one for a date before all others, one undated.
LATER = [{"order_id": 4, "customer_code": "A", "order_date": ts("2024-03-05"), "entered_at": ts("2024-04-01")},
         {"order_id": 5, "customer_code": "D", "order_date": ts("2024-02-01"), "entered_at": ts("2024-04-02")},
         {"order_id": 6, "customer_code": "C", "order_date": None, "entered_at": ts("2024-04-03")}]


def _line(order, quantity=1):
    return {"order_id": order, "product_id": 7, "quantity": quantity, "unit_price": dec("2"), "discount": dec("0")}


def _sources(spark, folder, more=False):
    lines = [_line(1), _line(1), _line(2)]  # the repeated line counts twice
    return SourceTables(spark, write_sources(
        spark, folder, order_headers=HEADERS + LATER * more,
        customer_master=CUSTOMERS + [{**CUSTOMERS[0], "customer_code": code} for code in "AC"] * more,
        order_lines=lines + [_line(4), _line(5), _line(6), _line(99), _line(99)] * more))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_later_loads_add_without_changing_keys(spark, tmp_path):
    root, early, late = str(tmp_path / "wh"), str(tmp_path / "early"), str(tmp_path / "late")
    first = load_star(spark, _sources(spark, early), root)
    before = {name: _rows(first.read(name)) for name in ("dim_time", "dim_customer", "fact_order")}
    assert [(r.time_key, r.date.isoformat()) for r in first.read("dim_time").orderBy("time_key").collect()] == [
        (1, "2024-03-01"), (2, "2024-03-02"), (3, "2024-03-05")]
    second = add_to_star(spark, _sources(spark, late, more=True), root)
    for name, rows in before.items():
        assert set(rows) <= set(_rows(second.read(name)))
    keys = {r.customer_id: r.customer_key for r in second.read("dim_customer").collect()}
    assert keys == {"B": 1, "D": 2, "A": 3, "C": 4}
    fact = sorted((r.time_key or 0, r.customer_key or 0) for r in stored_fact(second).collect())
    assert fact == [(0, 0), (0, 0), (0, 4), (1, 1), (3, 2), (3, 2), (3, 3), (4, 2)]
    again = add_to_star(spark, SourceTables(spark, late), root)
    assert again.version == second.version and _rows(stored_fact(again)) == _rows(stored_fact(second))


def test_a_stopped_load_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "wh")
    load_star(spark, _sources(spark, str(tmp_path / "early")), root)
    before = _rows(stored_fact(StoredTables(spark, root)))
    late = _sources(spark, str(tmp_path / "late"), more=True)
    written = []

    def stop(self, df, table, *rest, write=Load._write):
        write(self, df, table, *rest)
        written.append(table)
        if table == "fact_order":
            raise RuntimeError("stopped")

    for run in (add_to_star, load_star):
        with monkeypatch.context() as patch:
            patch.setattr(Load, "_write", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                run(spark, late, root)
        assert _rows(stored_fact(StoredTables(spark, root))) == before
    assert written.count("fact_order") == 2
    assert stored_fact(add_to_star(spark, late, root)).count() == 8


def test_full_load_replaces_all_tables(spark, tmp_path):
    root = str(tmp_path / "wh")
    load_star(spark, _sources(spark, str(tmp_path / "late"), more=True), root)
    tables = load_star(spark, _sources(spark, str(tmp_path / "early")), root)
    assert (tables.version, stored_fact(tables).count(), tables.read("dim_customer").count()) == (2, 3, 2)
    assert tables.read(incremental.LOADED_ORDERS).agg(F.max("order_id")).first()[0] == 2
    with pytest.raises(FileNotFoundError):
        StoredTables(spark, str(tmp_path / "none")).read("dim_time")


def test_first_load_without_orders(spark, tmp_path):
    root = str(tmp_path / "wh")
    load_star(spark, SourceTables(spark, write_sources(spark, str(tmp_path / "empty"))), root)
    assert stored_fact(StoredTables(spark, root)).count() == 0
    assert stored_fact(add_to_star(spark, _sources(spark, str(tmp_path / "early")), root)).count() == 3
