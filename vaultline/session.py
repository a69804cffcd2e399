"""Session helpers: a local session for tests and tools, and the shared scratch
folder that jobs write intermediate and stored tables to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app: str = "vaultline",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session with adaptive execution on, UTC time and no web UI.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the folder jobs store
    tables and checkpoints in.
    """
    builder = SparkSession.builder
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # One machine: list partition folders directly instead of starting a
        # listing job for tables with many batch partitions.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; where that is unset,
    a folder of the SQL warehouse, which executors share as well."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path
