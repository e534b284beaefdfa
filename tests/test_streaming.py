"""Streaming loads equal their batch counterparts however the input is
split into micro-batches and however often the job stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starledger.plans import reports
from starledger.plans.views import SalesModel
from starledger.schemas import SOURCE_SCHEMAS
from starledger.streaming import lines as S
from tests.builders import dec, ts, write_sources


@pytest.fixture()
def split_source(spark, data_dir, tmp_path):
    """The small extract with lines and headers each spread over several
    files, so that they arrive over several micro-batches and many lines
    come before their header."""
    source = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "src")
    parts = {"order_lines": 2, "order_headers": 4, "bo_order_lines": 2, "bo_orders": 3}
    for table, n in parts.items():
        df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
        df.repartition(n).write.parquet(os.path.join(target, f"{table}.parquet"))
    return source, target


def _expected_enriched(spark, source):
    model = SalesModel.open(spark, source)
    headers = model.src.order_headers.select("order_id", "customer_code", "employee_id",
                                             "ship_via", "order_date")
    return model.lines().join(headers, "order_id", "left").select(*S.ENRICHED_COLUMNS)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class StopsOnce(S.LineHeaderJoin):
    """Writes part of the second batch, then fails, as a lost driver would."""

    stopped = False

    def process(self, batch, batch_id):
        if batch_id == 1 and not StopsOnce.stopped:
            StopsOnce.stopped = True
            batch.where(F.col("kind") == "header").select(*S.KEY) \
                .write.mode("overwrite").parquet(self._path("headers", batch_id))
            raise RuntimeError("stopped in the middle of a batch")
        super().process(batch, batch_id)


def test_enriched_lines_survive_a_stop(spark, split_source, tmp_path):
    source, split = split_source
    root = str(tmp_path / "out")
    streams = list(S.source_a_envelopes(spark, split, max_files=1))
    with pytest.raises(StreamingQueryException):
        S.run_line_stream(spark, streams, root, job=StopsOnce(spark, root))
    streams = list(S.source_a_envelopes(spark, split, max_files=1))
    job = S.run_line_stream(spark, streams, root)
    _same(job.lines().select(*S.ENRICHED_COLUMNS), _expected_enriched(spark, source))
    # running again with no new input changes nothing
    again = S.run_line_stream(spark, list(S.source_a_envelopes(spark, split, max_files=1)), root)
    _same(again.lines().select(*S.ENRICHED_COLUMNS), _expected_enriched(spark, source))


def test_monthly_revenue_stream(spark, split_source, tmp_path):
    source, split = split_source
    got = S.stream_revenue_by_month(spark, split, root=str(tmp_path / "m"),
                                    max_files_per_trigger=1)
    _same(got, reports.revenue_by_month(spark, source))


def test_unified_line_stream(spark, split_source, tmp_path):
    source, split = split_source
    got = S.stream_unified_lines(spark, split, root=str(tmp_path / "u"), max_files_per_trigger=1)
    a = _expected_enriched(spark, source).select(F.lit("A").alias("source_system"), "order_id",
                                                 "product_id", "order_date", "line_total")
    from starledger.plans.unify import build_secondary_fact
    model = SalesModel.open(spark, source)
    b = build_secondary_fact(model.src.bo_order_lines, model.src.bo_orders).select(
        F.lit("B").alias("source_system"), "order_id", F.col("product_key").alias("product_id"),
        "order_date", "line_total")
    _same(got, a.unionByName(b))


def test_continuous_trigger(spark, split_source, tmp_path):
    source, split = split_source
    query, job = S.start_line_stream(spark, list(S.source_a_envelopes(spark, split, max_files=1)),
                                     str(tmp_path / "c"), processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    job.finish()
    _same(job.lines().select(*S.ENRICHED_COLUMNS), _expected_enriched(spark, source))


def _order(order_id, day):
    return {"order_id": order_id, "customer_code": "C1", "order_date": ts(day),
            "entered_at": ts(day)}


def _line(order_id, price):
    return {"order_id": order_id, "product_id": 1, "unit_price": dec(price), "quantity": 1,
            "discount": dec("0")}


def _add(spark, folder, table, rows):
    schema = SOURCE_SCHEMAS[table]
    spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema) \
        .coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def test_headers_that_come_late_are_joined_once(spark, tmp_path):
    source, root = str(tmp_path / "src"), str(tmp_path / "state")
    _add(spark, source, "order_headers", [])
    _add(spark, source, "order_lines", [_line(1, "10"), _line(2, "20")])

    def load():
        table = S.stream_order_lines_enriched(spark, source, root)
        return sorted((r.order_id, r.order_date is not None) for r in table.collect())

    assert load() == [(1, False), (2, False)]
    _add(spark, source, "order_headers", [_order(1, "2020-01-10")])
    assert load() == [(1, True), (2, False)]
    _add(spark, source, "order_headers", [_order(2, "2020-02-10")])
    assert load() == [(1, True), (2, True)]
    assert load() == [(1, True), (2, True)]


def test_a_given_up_line_never_stands_twice(spark, tmp_path):
    source, root = str(tmp_path / "src"), str(tmp_path / "state")
    _add(spark, source, "order_headers", [])
    _add(spark, source, "order_lines", [_line(1, "10")])
    S.stream_order_lines_enriched(spark, source, root)
    _add(spark, source, "order_headers", [_order(1, "2020-01-10")])
    query, job = S.start_line_stream(spark, list(S.source_a_envelopes(spark, source)), root)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.lines().count() == 1


def test_a_replaced_extract_is_read_anew(spark, tmp_path):
    for price in ("10", "50"):
        source = write_sources(spark, str(tmp_path / "src"), order_lines=[_line(1, price)],
                               order_headers=[_order(1, "2020-01-10")])
        assert [r.revenue for r in S.stream_revenue_by_month(spark, source).collect()] == [
            float(price)]


def test_a_large_batch_is_joined_in_more_tasks(spark, tmp_path):
    source = write_sources(
        spark, str(tmp_path / "source"),
        order_headers=[{"order_id": i, "order_date": ts("2024-01-01"), "entered_at": ts("2024-01-01")}
                       for i in range(0, 300, 2)],
        order_lines=[{"order_id": i, "product_id": 1, "unit_price": dec("2"), "quantity": 1,
                      "discount": dec("0")} for i in range(300)])
    root = str(tmp_path / "stream")
    job = S.LineHeaderJoin(spark, root, rows_per_task=20)
    S.run_line_stream(spark, list(S.source_a_envelopes(spark, source)), root, job=job)
    assert job.lines().count() == 300
    assert job.lines().where("order_date is not null").count() == 150
    parts = list((tmp_path / "stream" / "lines").glob("batch=0*/part-*"))
    assert len(parts) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_batch_in_one_file_is_dealt_out(spark, tmp_path):
    source = write_sources(spark, str(tmp_path / "source"), order_headers=[_order(1, "2024-01-01")],
                           order_lines=[_line(i, "2") for i in range(300)])
    root = str(tmp_path / "stream")
    job = S.LineHeaderJoin(spark, root, rows_per_task=200)
    S.run_line_stream(spark, list(S.source_a_envelopes(spark, source)), root, job=job)
    assert job.lines().count() == 300
    assert len(list((tmp_path / "stream" / "waiting").glob("batch=0*/part-*"))) > 2
