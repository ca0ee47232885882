"""Profiling the source tables after binding them to their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from posrent.sources.schemas import TABLE_SCHEMAS
from posrent.sources.tables import LeaseTables


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: declared type, rows, NULLs and distinct non-NULL values, all exact.

    Each column is read and counted on its own, value by value. Distinct counts of
    several columns in one aggregate would repeat every row for each of them, and a
    task would hold the values of all columns at once.
    """
    return reduce(DataFrame.unionByName, [_profile_column(name, df, f) for f in TABLE_SCHEMAS[name].fields])


def _profile_column(table: str, df: DataFrame, field: StructField) -> DataFrame:
    value, n = F.col(field.name), F.col("_n")
    return (df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
                 F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("nulls"),
                 F.count(value).alias("distinct"))
            .select(F.lit(table).alias("table"), F.lit(field.name).alias("column"),
                    F.lit(field.dataType.simpleString()).alias("spark_type"),
                    *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct")]))


def load_validated_tables(tables: LeaseTables) -> DataFrame:
    """Bind every table to its declared schema (failing on a missing column or type) and profile it."""
    return reduce(DataFrame.unionByName, [profile_table(name, tables.table(name)) for name in TABLE_SCHEMAS])
