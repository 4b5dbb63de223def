"""Saved tables: Parquet scans, and writes that never touch an earlier version.

A *data folder* holds one Parquet table per name (``<folder>/<name>.parquet``).
A *saved table* is a folder of versions (``<path>/version=<n>``), each a complete
Parquet table. A write adds a version, which counts once Spark has marked it as
finished, so a stop during a write leaves the table as it was, and readers keep the
version they started with. Older versions stay until their owner removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

VERSION = "version="


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan the table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def saved_versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of each version of a saved table, and whether it is complete."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(root)]
    return {int(n.removeprefix(VERSION)): files.exists(hadoop.Path(f"{path}/{n}/_SUCCESS")) for n in names if n.startswith(VERSION)}


def read_saved(spark: SparkSession, path: str) -> DataFrame:
    """Lazily scan the latest complete version of a saved table."""
    complete = [n for n, done in saved_versions(spark, path).items() if done]
    if not complete:
        raise ValueError(f"no complete version of a saved table at {path}")
    return spark.read.parquet(f"{path}/{VERSION}{max(complete)}")


def next_version(spark: SparkSession, path: str) -> str:
    """The folder of the version that comes after all others, complete or not."""
    return f"{path}/{VERSION}{max(saved_versions(spark, path), default=0) + 1}"


def save_table(df: DataFrame, path: str) -> None:
    """Write the next version of a saved table; ``df`` may read the present one."""
    df.write.parquet(next_version(df.sparkSession, path))
