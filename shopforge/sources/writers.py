"""Writers of published tables: Parquet tables, single-file replicated tables, headerless CSV exports and
clustered layouts.

Paths are always arguments. A writer refuses a path that already exists unless the caller passes
``mode="overwrite"`` to replace earlier output on purpose; the jobs write every run to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a Parquet table."""
    df.write.mode(mode).parquet(path)
    return path


def write_replicated(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a small replicated table (a dimension of fixed size) as exactly one Parquet file."""
    df.coalesce(1).write.mode(mode).parquet(path)
    return path


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write headerless CSV in the given column order: ``yyyy-MM-dd HH:mm:ss`` timestamps, ``yyyy-MM-dd`` dates,
    empty fields for nulls, and fields holding a comma, quote or line break quoted with doubled quotes."""
    out = df.select(*(columns or df.columns))
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an ``export_csv`` folder back with a declared schema."""
    # On read, an unquoted empty field is null and a quoted empty field ("") the empty string.
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0000")
            .option("emptyValue", "").option("multiLine", True)
            .option("mode", "FAILFAST").csv(path))


def write_clustered(df: DataFrame, path: str, key: str | None, sort: list[str], mode: str = "errorifexists") -> str:
    """Write a table with all rows of one ``key`` value in one file, each file sorted by ``sort``.

    A replicated table (``key=None``) is written as one file. A distributed one is hash-partitioned on
    its key, so files hold whole keys and the table spreads over ``spark.sql.shuffle.partitions`` files.
    """
    if key is None:
        df.coalesce(1).sortWithinPartitions(*sort).write.mode(mode).parquet(path)
    else:
        (df.repartition(F.col(key)).sortWithinPartitions(*sort)
         .write.mode(mode).option("maxRecordsPerFile", 0).parquet(path))
    return path


def file_layout(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Files and rows of a written table, read back."""
    back = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    return back.agg(F.count_distinct("_file").alias("files"),
                    F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "files", "row_count")
