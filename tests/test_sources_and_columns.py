"""Column helpers, text dates, JDBC discovery and dumps against a database
held inside the test's own process."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.functions.expressions import normalize_int, parse_order_date
from starledger.operators.columns import conform_names, project_columns, project_existing
from starledger.sources.csv import csv_scan


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "`Order ID` long, Quantity double, note string")
    assert project_existing(df, ["note", "missing", "Order ID"]).columns == ["note", "Order ID"]
    with pytest.raises(ValueError):
        project_columns(df, ["note", "missing"])
    renamed = conform_names(df, {"Order ID": "order_id", "Quantity": "quantity", "Nope": "x"})
    assert renamed.columns == ["order_id", "quantity", "note"]


def test_text_dates_and_integers(spark):
    df = spark.createDataFrame([("1996-07-04 00:00:00", "1996.0"), ("2006-06-05 17:03:00", "7"),
                                (None, "abc")], "d string, y string")
    rows = df.select(parse_order_date(F.col("d")).alias("t"),
                     normalize_int(F.col("y")).alias("n")).collect()
    assert [r.t for r in rows] == [dt.datetime(1996, 7, 4), dt.datetime(2006, 6, 5, 17, 3), None]
    assert [r.n for r in rows] == [1996, 7, None]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(
    blacklist_categories=("Cs",), blacklist_characters="\x00\u0001"), max_size=40)),
    min_size=1, max_size=30))
def test_csv_staging_round_trip_of_random_text(spark, values):
    # random text made up for the test: quotes, separators, line breaks, edge spaces
    import tempfile
    from pyspark.sql import types as T
    from starledger.sources.csv import csv_sink
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    path = tempfile.mkdtemp(prefix="run-csv-") + "/t"
    csv_sink(df.repartition(3), path)
    back = sorted(tuple(r) for r in csv_scan(spark, path, schema).collect())
    assert back == sorted(enumerate(values))
