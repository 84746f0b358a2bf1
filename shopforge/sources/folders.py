"""Listing folders of any file system that Spark reads, and tables kept as numbered versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def _versions(spark: SparkSession, folder: str, table: str) -> list[int]:
    return sorted(int(n.removeprefix("version=")) for n in names_in(spark, f"{folder}/{table}") if n.startswith("version="))


def new_version(spark: SparkSession, folder: str, table: str) -> str:
    """The path to write the next version of a table to. Earlier ones stay until their owner removes them."""
    return f"{folder}/{table}/version={max(_versions(spark, folder, table), default=0) + 1}"


def read_latest(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The latest version of a table that was written to its end; it replaces the earlier ones."""
    done = [v for v in _versions(spark, folder, table) if "_SUCCESS" in names_in(spark, f"{folder}/{table}/version={v}")]
    if not done:
        raise FileNotFoundError(f"{folder} has no complete version of {table}")
    return spark.read.parquet(f"{folder}/{table}/version={done[-1]}")
