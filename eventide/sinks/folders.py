"""Names and removal of folders in whatever file system Spark writes to."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple[Any, Any]:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def names(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in a folder, in order; nothing if there is no such folder."""
    files, where = _located(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(where)) if files.exists(where) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote the folder ended."""
    files, where = _located(spark, f"{path}/_SUCCESS")
    return bool(files.exists(where))


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    files, where = _located(spark, path)
    files.delete(where, True)
