"""The usage log: which operations each run performed, appended best effort."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from posrent.functions.dates import ts_literal

USAGE_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("calls", LongType()),
    StructField("run_at", TimestampNTZType()),
])


def usage_rows(spark: SparkSession, counts: dict[str, int], as_of: datetime) -> DataFrame:
    return spark.createDataFrame([(k, int(v), as_of) for k, v in counts.items()], USAGE_SCHEMA)


def append_usage(rows: DataFrame, path: str) -> bool:
    """Append usage rows; a failure to log never fails the run."""
    try:
        rows.select("name", F.col("calls").cast("bigint"), "run_at").write.mode("append").parquet(path)
        return True
    except Exception:  # logging is best effort by design
        return False


def stamped(rows: DataFrame, as_of: datetime) -> DataFrame:
    return rows.withColumn("run_at", ts_literal(as_of))


def read_usage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USAGE_SCHEMA).parquet(path)


def usage_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("name").agg(F.sum("calls").cast("bigint").alias("calls"))
