"""The nightly and monthly runs over a range of days, which can stop and go on at any point.

A day writes its lease table and, on a report day, both reports, into a folder of
its own, and last its row of counts. That row is the day's only mark: a day with a
finished row is never run again, and what a stopped day left is ignored.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from posrent.defaults import SYNC_USER
from posrent.functions.dates import days_in_range, report_days, sync_time
from posrent.operators import roster, sync
from posrent.plans.monthly import monthly_reports
from posrent.sources.attempts import complete_attempt, write_attempt
from posrent.sources.schemas import LEASE_SCHEMA
from posrent.sources.tables import LeaseTables

DAY_SCHEMA = ("day date, inserted bigint, updated bigint, disabled bigint, rejected bigint, active bigint, "
              "report boolean, delinquent bigint, inactive bigint")


def cycle_backfill(t: LeaseTables, folder: str, first: date, last: date, advance_days: int = 2,
                   user: str = SYNC_USER) -> DataFrame:
    """Run each night from ``first`` to ``last`` and return a row per day.

    Give the folder of an earlier run with the same parameters to go on from its
    finished days. The rows are those of a run that never stopped.
    """
    spark, state, rows = t.spark, t.leases, []
    finished = {day: complete_attempt(spark, f"{folder}/day={day}", "counts") for day in days_in_range(first, last)}
    pending = [day for day, path in finished.items() if path is None]
    if pending:
        # One pass over terminals, outlets and parents serves all nights.
        rosters = roster.lease_roster(t.terminals, t.businesses, t.affiliations, pending[0], pending[-1])
        rosters = spark.read.parquet(write_attempt(rosters, f"{folder}/rosters"))
        rejected = rejects_by_day(rosters)
    for day, done in finished.items():
        if done is None:
            done = f"{folder}/day={day}/attempt={uuid.uuid4().hex}"
            day_roster = rosters.where(F.lit(day).between(F.col("since"), F.col("until")))
            run_night(t, state, day_roster, rejected.get(day, 0), done, day,
                      report_days(day, day, advance_days)[0] == day, user)
        state = spark.read.schema(LEASE_SCHEMA).parquet(f"{done}/leases")
        rows.append(f"{done}/counts")
    return spark.read.schema(DAY_SCHEMA).parquet(*rows)


def rejects_by_day(rosters: DataFrame) -> dict[date, int]:
    """How many roster rows can't be stored on each day that has any."""
    days = roster.sync_rejects(rosters).select(F.explode(F.sequence("since", "until")).alias("day"))
    return {r["day"]: r["count"] for r in days.groupBy("day").count().collect()}


def run_night(t: LeaseTables, state: DataFrame, day_roster: DataFrame, rejected: int, path: str, day: date,
              report: bool, user: str = SYNC_USER) -> None:
    """One night from the lease table ``state``: its outputs under ``path``, the row of counts last.

    Rows are counted while they are written, so no output is read again for its counts.
    """
    spark, at = t.spark, sync_time(day)
    synced = sync.sync_leases(state, day_roster, at, user, change="change")
    stale = sync.is_stale(at)
    marked = synced.withColumn("change", F.when(stale, "disabled").otherwise(F.col("change")))
    counts = write_counted(
        sync.disable_where(marked, stale, at, sync.STALE_REASON, keep=("change",)), f"{path}/leases",
        **{c: F.col("change") == c for c in ("inserted", "updated", "disabled")}, active=F.col("status") > 0)
    reported = {"delinquency_report": None, "inactive_report": None}
    if report:
        evening = spark.read.schema(LEASE_SCHEMA).parquet(f"{path}/leases")
        for name, rows in zip(reported, monthly_reports(t, evening, at)):
            reported[name] = write_counted(rows, f"{path}/{name}", rows=F.lit(True))["rows"]
    row = (day, counts["inserted"], counts["updated"], counts["disabled"], rejected, counts["active"], report,
           *reported.values())
    spark.createDataFrame([row], DAY_SCHEMA).coalesce(1).write.parquet(f"{path}/counts")


def write_counted(df: DataFrame, path: str, **conditions: Column) -> dict[str, int]:
    """Write ``df`` to ``path``; return how many of its rows meet each condition."""
    seen = Observation()
    df.observe(seen, *[F.count(F.when(c, 1)).alias(name) for name, c in conditions.items()]).write.parquet(path)
    return seen.get
