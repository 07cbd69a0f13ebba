"""Session-level settings the jobs rely on: where tables and checkpoints live."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', keeping URI schemes such as file:/ or s3a://."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def warehouse_root(spark: SparkSession) -> str:
    """The shared warehouse folder configured for the cluster."""
    return spark.conf.get(WAREHOUSE_CONF)


def checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable checkpoints usable and return their folder.

    The folder named by ``spark.checkpoint.dir`` is used when the cluster sets
    one; otherwise checkpoints go under the warehouse folder, which is shared
    storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    target = configured or join_path(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``base`` or the warehouse."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    root = base or join_path(warehouse_root(spark), "martkit_runs")
    return join_path(root, job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def run_together(*steps):
    """Run independent Spark actions concurrently from driver threads (Spark
    schedules jobs of different threads side by side); returns their results
    in order and re-raises the first failure after all have finished."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]
