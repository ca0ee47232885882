"""The daily sync driven by a stream of roster snapshots.

An upstream job writes each day's complete roster to its own folder and only
then drops a manifest row ``(snapshot_day, path, rows)``. The stream reads the
manifests; for each micro-batch it takes the new days in date order, skips any
day not later than the last applied one (replays and stale days), checks that
the snapshot holds the announced number of rows, and applies the upsert and
sweep of that day to the latest lease version, writing the new version named
by its day. State lives in those versions, so a restart resumes exactly where
the last written day left off.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from posrent.defaults import SYNC_USER
from posrent.functions.dates import sync_time
from posrent.operators import sync
from posrent.sources import versions
from posrent.streaming.common import run_to_completion

MANIFEST_SCHEMA = StructType([
    StructField("snapshot_day", DateType()),
    StructField("path", StringType()),
    StructField("rows", LongType()),
])
ROSTER_SCHEMA = "retailer string, parent_retailer string, consolidate int, amount decimal(28,2), pos_count bigint"


class IncompleteSnapshot(RuntimeError):
    """A snapshot holds fewer or more rows than its manifest announced."""


def applied_days(spark: SparkSession, state_folder: str) -> list[date]:
    return list(versions.stored_days(spark, state_folder))


def _apply_batch(spark: SparkSession, state_folder: str, user: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # The manifest batch is a handful of rows, one per announced snapshot.
        announced = sorted({(r["snapshot_day"], r["path"], r["rows"]) for r in batch.collect()})
        for day, path, rows in announced:
            done = applied_days(spark, state_folder)
            if done and day <= done[-1]:
                continue
            snapshot = spark.read.schema(ROSTER_SCHEMA).parquet(path)
            if snapshot.count() != rows:
                raise IncompleteSnapshot(f"{path}: expected {rows} rows")
            state = versions.read_version(spark, state_folder, done[-1])
            at = sync_time(day)
            new_state = sync.disable_stale(sync.sync_leases(state, snapshot, at, user), at)
            versions.write_version(new_state, state_folder, day)
    return apply


def stream_sync(spark: SparkSession, leases: DataFrame, start_day: date, manifest_folder: str,
                state_folder: str, checkpoint: str, user: str = SYNC_USER) -> DataFrame:
    """Apply every complete snapshot announced in ``manifest_folder``; return the latest lease table.

    ``leases`` is the starting table, stored as the version of ``start_day``
    (the day before the first snapshot) unless a state already exists.
    """
    if not applied_days(spark, state_folder):
        versions.write_version(leases, state_folder, start_day)
    manifests = spark.readStream.schema(MANIFEST_SCHEMA).json(manifest_folder)
    run_to_completion(manifests.writeStream.foreachBatch(_apply_batch(spark, state_folder, user)), checkpoint)
    last = applied_days(spark, state_folder)[-1]
    return versions.read_version(spark, state_folder, last)
