"""Versioned table folders: a run writes a new version; readers take the newest complete one.

A run never changes or deletes an earlier version, so a stopped run leaves the previous
table readable, and a rerun writes the same content again as a newer version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_version(df: DataFrame, root: str, sort_by: list[str] | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` (zstd Parquet); return its path.

    Spark's commit protocol publishes the files and a _SUCCESS marker only when every
    task has committed.
    """
    version = f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{version}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root`` (None if there is none)."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    complete = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                complete.append(name)
    if not complete:
        return None
    return f"{root.rstrip('/')}/{max(complete)}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete table version under {root}")
    return spark.read.parquet(path)
