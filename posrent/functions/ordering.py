"""Global row numbering without funnelling a result through one task.

A window with no partition would move the whole result to one task. Instead the
result is range-partitioned and sorted by the ordering keys, written to the
shared checkpoint folder (which fixes the partitioning and cuts lineage), and
each row's number is its position within its partition plus the row count of
all earlier partitions. The per-partition counts are one row per partition, so
the table of offsets is bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posrent.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no", kind: str = "int") -> DataFrame:
    """Add ``name``: 1..n in the order given by ``order`` (ties broken by every column), as type ``kind``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    tiebreak = [F.col(c).asc_nulls_first() for c in df.columns]
    ordered = df.orderBy(*keys, *tiebreak).checkpoint(eager=True)
    tagged = (ordered
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    )
    numbered = (tagged.join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast(kind)))
    return numbered.select(name, *df.columns)
