"""Spark session settings and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

from wagerwatch import config

# Settings the jobs are designed for.  AQE re-plans joins at run time (broadcast of
# small sides it has measured, skew splits, partition coalescing); RocksDB keeps
# streaming state off the JVM heap so member state can grow without GC pressure.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Additional settings for a large cluster (about 1000 executors, ~100 TB of events).
# Many initial shuffle partitions keep map outputs small; AQE coalesces them to
# ~256 MB after measuring, splits skewed join partitions, and broadcasts sides it
# has measured under 64 MB.  Scans read ~256 MB splits.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "40000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "wagerwatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with RECOMMENDED_CONF plus `extra`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, snapshots and streaming checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; a local session without one
    gets a folder under its warehouse directory.  On a cluster that folder could be
    local to the driver, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/wagerwatch-work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under work_root for one run of job `name`."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def resolve_as_of(spark: SparkSession, as_of: _dt.date | str | None = None) -> _dt.date:
    """As-of local date: the argument, else the AS_OF_CONF setting, else DEFAULT_AS_OF."""
    if as_of is None:
        as_of = spark.conf.get(config.AS_OF_CONF, None) or config.DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return as_of
