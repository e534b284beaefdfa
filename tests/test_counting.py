"""Equal rows are counted exactly, in more tasks when there are more rows."""

from __future__ import annotations

from collections import Counter

from starledger.operators.counting import count_equal
from starledger.operators.joins import salted_join


def test_equal_rows_are_counted_in_tasks_of_limited_size(spark):
    rows = [(i % 90, None if i % 3 else "a") for i in range(300)] + [(None, None)] * 200
    df = spark.createDataFrame(rows, "k long, v string").repartition(3)
    got = count_equal(df, "copies", rows_per_task=20)
    assert {(r.k, r.v): r.copies for r in got.collect()} == Counter(rows)
    assert got.rdd.getNumPartitions() == 25


def test_a_large_join_has_more_tasks(spark):
    fact = spark.range(100).withColumnRenamed("id", "k")
    joined = salted_join(fact, fact, "k", fact.limit(1), how="inner", rows=7_000_000)
    assert joined.rdd.getNumPartitions() == 7
    assert joined.count() == 100
