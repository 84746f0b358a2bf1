"""Spark session helpers: a configured session and the shared folder for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.shopforge.output.dir"


def build_session(master: str = "local[*]", app: str = "shopforge", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC, adaptive execution with skew-join splitting."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming deduplication keeps every seen event id; RocksDB keeps that state off the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "16g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh scratch folder is created and registered, so
    tests and local runs work; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="shopforge-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the rows once and stores them columnar;
    a lost executor later recomputes nothing before this point.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "shopforge-tables", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: under ``spark.shopforge.output.dir`` if set, else the checkpoint folder."""
    base = spark.conf.get(OUTPUT_CONF, None) or os.path.join(checkpoint_dir(spark), "shopforge-output")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")
