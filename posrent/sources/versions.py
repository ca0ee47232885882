"""Versioned state: each run writes a new dated version and never overwrites one.

Parquet files cannot be updated in place, so a changed lease table is written
to a new folder named by its day; the previous version stays as it was, which
makes a failed run safe to restart from the same input.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from posrent.functions.dates import as_date
from posrent.sources.attempts import complete_attempt, complete_attempts, write_attempt
from posrent.sources.schemas import LEASE_SCHEMA


class VersionExists(FileExistsError):
    """A version for that day has already been written."""


def version_path(root: str, day: date, name: str = "leases") -> str:
    return f"{root.rstrip('/')}/{name}/day={as_date(day).isoformat()}"


def write_version(df: DataFrame, root: str, day: date, name: str = "leases") -> str:
    """Write ``df`` as the version of ``day``; fail if that version is complete already."""
    path = version_path(root, day, name)
    if complete_attempt(df.sparkSession, path):
        raise VersionExists(path)
    return write_attempt(df, path)


def read_version(spark: SparkSession, root: str, day: date, name: str = "leases",
                 schema=LEASE_SCHEMA) -> DataFrame:
    folder = version_path(root, day, name)
    path = complete_attempt(spark, folder)
    if path is None:
        raise FileNotFoundError(folder)
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def has_version(spark: SparkSession, root: str, day: date, name: str = "leases") -> bool:
    return complete_attempt(spark, version_path(root, day, name)) is not None


def stored_days(spark: SparkSession, root: str, name: str = "leases") -> dict[date, str]:
    """The path of every complete version by its day, in order."""
    found = complete_attempts(spark, f"{root.rstrip('/')}/{name}")
    return {as_date(folder.removeprefix("day=")): path for folder, path in sorted(found.items())}


def write_lease_state(leases: DataFrame, root: str, day: date) -> DataFrame:
    """Persist a lease table as the version of ``day`` and return it read back."""
    write_version(leases, root, day)
    return read_version(leases.sparkSession, root, day)
