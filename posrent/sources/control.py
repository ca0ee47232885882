"""The sync control table: last sync time per process code.

``control`` rows are ``(process_code, last_sync_at)``. Seeding adds a row
dated 1900-01-01 for each requested code not yet present; the last-sync lookup
returns, per requested code, its latest time or a fixed floor
(0001-01-01 00:00) when it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrent.functions.dates import ts_literal

SEED_TIME = "1900-01-01 00:00:00"
FLOOR_TIME = "0001-01-01 00:00:00"


def process_codes(spark: SparkSession, codes: list[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in codes], "process_code string")


def seed_control(control: DataFrame, codes: DataFrame) -> DataFrame:
    """The control table plus a 1900-01-01 row for each code not already present."""
    missing = (codes.select("process_code").distinct()
               .join(control.select("process_code"), "process_code", "left_anti")
               .withColumn("last_sync_at", ts_literal(SEED_TIME)))
    return control.select("process_code", "last_sync_at").unionByName(missing)


def last_sync(control: DataFrame, codes: DataFrame) -> DataFrame:
    """Per requested code, its latest sync time, or the floor when it has none."""
    latest = control.groupBy("process_code").agg(F.max("last_sync_at").alias("_latest"))
    return (codes.select("process_code").distinct().join(latest, "process_code", "left")
            .select("process_code", F.coalesce(F.col("_latest"), ts_literal(FLOOR_TIME)).alias("last_sync_at")))
