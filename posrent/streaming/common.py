"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrent.sources.attempts import complete_attempt, complete_attempts, write_attempt


def run_to_completion(writer, checkpoint: str):
    """Start a query that processes everything available, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return query


def write_batch(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Write a micro-batch to ``sink/batch=<id>/attempt=<uuid>`` unless that batch is already complete.

    A batch replayed after a restart finds its completed attempt and writes
    nothing, so no row is stored twice; nothing written earlier is removed.
    """
    folder = f"{sink}/batch={batch_id}"
    if not complete_attempt(batch.sparkSession, folder):
        write_attempt(batch, folder)


def read_batches(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Every complete micro-batch of ``sink`` with its ``batch`` number; ``schema`` is that of the rows."""
    paths = list(complete_attempts(spark, sink).values())
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
    return spark.read.option("basePath", sink).parquet(*paths).drop("attempt")


def batch_writer(sink: str):
    """A ``foreachBatch`` function storing each micro-batch once (see :func:`write_batch`)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
    return write


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], schema) -> DataFrame:
    """The most recent row per key across update-mode batch folders."""
    rows = read_batches(spark, sink, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    # max_by is an ordinary aggregate: it combines partially on each map task,
    # so a key updated in many batches never gathers its rows in one place.
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("_row")
    return (rows.groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
            .select(*[f.name for f in schema.fields]))
