"""Text dumps: columns by heading, strict values, awkward fields."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from starledger.plans.unify import fact_from_text_dumps
from starledger.sources.text_dumps import read_text_dump

# Made-up dumps; the note holds a comma, a doubled quote and a line break.
ORDERS = '''Notes,Order Date,Order ID,Shipper ID,Customer ID,Employee ID
"a, ""b""
c",2024-03-01 10:30:00,7,2.0,1,
,2024-03-02T00:00:00,8,,2,3.0
'''
LINES = '''Discount,Unit Price,ID,Quantity,Product ID,Order ID
0.5,10,1,3,4,7
,2.25,2,1.0,5,9
'''


def _write(folder, name, text):
    path = folder / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_fact_from_dumps(spark, tmp_path):
    rows = fact_from_text_dumps(spark, _write(tmp_path, "o.csv", ORDERS), _write(tmp_path, "l.csv", LINES)).collect()
    assert sorted((r.order_id, r.customer_key, r.employee_key, r.shipper_key, r.line_total, str(r.order_date))
                  for r in rows) == [(7, 1, None, 2, 15.0, "2024-03-01 10:30:00"),
                                     (9, None, None, None, None, "None")]


@pytest.mark.parametrize("good, bad", [("10,1,3", "ten,1,3"), ("1,3,4", "1,3,4.5"), ("0.5,", "0.5.1,")])
def test_unreadable_numbers_stop_the_run(spark, tmp_path, good, bad):
    lines = _write(tmp_path, "l.csv", LINES.replace(good, bad))
    with pytest.raises(PySparkException):
        fact_from_text_dumps(spark, _write(tmp_path, "o.csv", ORDERS), lines).collect()


def test_unreadable_dates_and_missing_headings(spark, tmp_path):
    orders = _write(tmp_path, "o.csv", ORDERS.replace("2024-03-02T", "2nd of March "))
    with pytest.raises(PySparkException):
        read_text_dump(spark, orders, {"Order Date": ("order_date", "time")}).collect()
    with pytest.raises(ValueError, match="entered"):
        read_text_dump(spark, orders, {"Entered": ("entered", "time")})
