"""Folders written in attempts, so that a stop during a write never blocks the next one.

Each write goes to a folder of its own, ``attempt=<id>``. Only an attempt that
Spark finished counts; what a stopped one left is neither read nor removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from posrent.session import path_exists


def _children(spark: SparkSession, folder: str) -> list[str]:
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(str(status.getPath().getName()) for status in found if status.isDirectory())


def complete_attempt(spark: SparkSession, folder: str, last: str = "") -> str | None:
    """The path of the finished attempt in ``folder``, or None. ``last`` names the output that an attempt writes last."""
    done = (f"{folder}/{name}" for name in _children(spark, folder) if name.startswith("attempt="))
    return next((path for path in done if path_exists(spark, f"{path}/{last}/_SUCCESS")), None)


def complete_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """The finished attempt in each folder below ``root``, by the folder's name."""
    found = {name: complete_attempt(spark, f"{root}/{name}") for name in _children(spark, root)}
    return {name: path for name, path in found.items() if path}


def write_once(df: DataFrame, folder: str) -> str:
    """The path of the finished attempt in ``folder``; ``df`` is written there only if there is none."""
    return complete_attempt(df.sparkSession, folder) or write_attempt(df, folder)


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt in ``folder``; return its path."""
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path
