"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and partition counts from runtime sizes and splits
    skewed join partitions; timestamps are read and written in UTC. On large inputs set
    shuffle_partitions high (adaptive execution coalesces small ones) so that every
    shuffle partition fits an executor's memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # stream state (record keys, per-transfer pairs) grows with the data: keep it off-heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a local master without one, a fresh folder is created and set; on a cluster the
    setting is required, since executors must all see the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-checkpoints-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A stable output location under the shared folder, e.g. for one job's tables."""
    base = spark.conf.get("ledgerflow.output.dir", None) or checkpoint_dir(spark).rstrip("/") + "/ledgerflow"
    return "/".join([base.rstrip("/"), *parts])


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder that no earlier run has used."""
    return output_dir(spark, *parts, uuid.uuid4().hex)
