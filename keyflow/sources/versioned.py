"""Versioned table folders: publish a new version, read the newest complete one.

A job writes each new version of a table into its own folder
``<table>/v=<millis>-<id>``.  Spark writes ``_SUCCESS`` only when the write
commits, and readers take the newest folder holding it, so a reader never
sees a half-written table and replacing a table is atomic.  Old versions
stay for readers that already hold them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, if it is missing, so that a stream can watch it before anything lands there."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that this run wrote to ``target``, which must not exist yet."""
    fs, path = _fs(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_fs(spark, source)[1], path):
        raise RuntimeError(f"{target} can't be published: it exists or can't be written")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def folder_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes in each folder right below ``path``; none if it is missing."""
    fs, hpath = _fs(spark, path)
    below = [status.getPath() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return {folder.getName(): fs.getContentSummary(folder).getLength() for folder in below}


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return the version folder."""
    version = f"{table_dir.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """All committed version folders of a table, oldest first."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    versions = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        name = p.getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            versions.append((name, p.toString()))
    return [path for _, path in sorted(versions)]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder of a table, or ``None``."""
    return next(reversed(complete_versions(spark, table_dir)), None)
