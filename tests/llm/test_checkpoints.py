"""Stored results don't leave shuffled rows behind, and take little memory to compute."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from starledger.llm import checkpoints
from starledger.llm.checkpoints import BATCH_BYTES, DROP_SHUFFLES, added_up, kept


def test_a_stored_result_frees_its_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before, setting = shuffled(), spark.conf.get(DROP_SHUFFLES, None)
    result = kept(spark.range(1000).repartition(3, "id"))
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert result.count() == 1000
    assert spark.conf.get(DROP_SHUFFLES, None) == setting


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    setting = spark.conf.get(BATCH_BYTES)
    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    got = kept(texts.mapInArrow(sizes, "rows long, bytes long")).collect()
    assert sum(r.rows for r in got) == 2000
    assert max(r.bytes for r in got) < 5_000_000
    assert spark.conf.get(BATCH_BYTES) == setting


def test_tables_are_added_up_in_steps(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "ADDED_AT_ONCE", 2)
    add = lambda a, b: tuple(str(int(x) + int(y)).encode() for x, y in zip(a, b))
    rows = spark.range(0, 50, 1, 7).select(F.col("id").cast("string").cast("binary").alias("a"),
                                           F.lit("1").cast("binary").alias("b"))
    assert added_up(rows, add) == (b"1225", b"50")
    assert added_up(rows.limit(0), add) is None
