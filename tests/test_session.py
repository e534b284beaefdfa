"""Session helpers: output folders and concurrent actions."""

from __future__ import annotations

import pytest

from starledger.session import default_output_dir, ensure_checkpoint_dir, run_concurrently


def test_output_folders_differ_per_source(spark):
    a = default_output_dir(spark, "/data/extract-a", "warehouse")
    b = default_output_dir(spark, "/data/extract-b", "warehouse")
    assert a != b and a.endswith("/warehouse") and b.endswith("/warehouse")
    assert default_output_dir(spark, "/data/extract-a", "warehouse") == a


def test_checkpoint_folder_comes_from_the_session(spark):
    assert ensure_checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_concurrent_actions_keep_order_and_raise(spark):
    counts = run_concurrently([lambda n=n: spark.range(n).count() for n in (3, 1, 2)])
    assert counts == [3, 1, 2]

    def broken():
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError):
        run_concurrently([lambda: 1, broken])
