"""Session helpers: a local session for scripts and tests, and the shared
folders a job may use for checkpoints and default outputs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starledger", extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time; the UI stays off because
    the jobs are batch programs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def default_output_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A folder inside the session's warehouse for outputs of jobs run on
    ``source_dir``. Different sources get different folders, so two
    extracts never overwrite each other's tables."""
    tag = os.path.basename(source_dir.rstrip("/")) or "source"
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return f"{warehouse_root(spark)}/starledger/{tag}-{digest}/{purpose}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, reading it from the session.

    The cluster names it in ``spark.checkpoint.dir``. Only when the session
    has none is a folder inside the warehouse used, which is shared storage
    on a cluster as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def run_concurrently(tasks: Iterable[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads so that
    their jobs share the cluster instead of queueing one after another
    (small tables otherwise leave most executors idle). Results come back
    in task order; the first failure is raised."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]
