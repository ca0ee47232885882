"""Replays: running the nightly sync over a range of days, alert cycles, and the history they leave.

Every step writes its state as a new version named by its day (or cycle) in
the run folder and the next step reads that version back, so lineage stays
short and a stopped replay resumes from the last completed step instead of
starting over or applying a step twice.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posrent.defaults import AS_OF, SYNC_USER
from posrent.functions.dates import add_months_py, as_date, days_in_range, sync_time
from posrent.operators import ledger, roster, sync
from posrent.sources import versions
from posrent.sources.attempts import complete_attempt, write_attempt
from posrent.sources.schemas import LEASE_COLUMNS
from posrent.sources.tables import LeaseTables

COMPARED = [c for c in LEASE_COLUMNS if c not in ("modified_by", "modified_at")]


def sync_day(t: LeaseTables, state: DataFrame, day: date, user: str = SYNC_USER) -> DataFrame:
    """One day of the nightly reconciliation: upsert the day's roster, then sweep."""
    at = sync_time(day)
    day_roster = roster.lease_roster(t.terminals, t.businesses, t.affiliations, day)
    return sync.disable_stale(sync.sync_leases(state, day_roster, at, user), at)


def sync_replay(t: LeaseTables, folder: str, first: date, last: date, user: str = SYNC_USER,
                leases: DataFrame | None = None) -> DataFrame:
    """Replay the sync and sweep for each day from ``first`` to ``last``; return the final table.

    The starting table is stored as the version of the day before ``first``.
    Days whose version already exists are skipped, so a rerun resumes.
    """
    spark = t.spark
    start = as_date(first) - timedelta(days=1)
    if not versions.has_version(spark, folder, start):
        versions.write_version(t.leases if leases is None else leases, folder, start)
    previous = start
    for day in days_in_range(first, last):
        if not versions.has_version(spark, folder, day):
            state = versions.read_version(spark, folder, previous)
            versions.write_version(sync_day(t, state, day, user), folder, day)
        previous = day
    return versions.read_version(spark, folder, previous)


def daily_states(folder: str, spark) -> DataFrame:
    """Every stored daily version with its ``day`` column."""
    paths = list(versions.stored_days(spark, folder).values())
    return (spark.read.option("basePath", f"{folder}/leases").parquet(*paths).drop("attempt")
            .withColumn("day", F.to_date(F.col("day").cast("string"))))


def lease_history_scd(states: DataFrame, last_day: date) -> DataFrame:
    """Maximal runs of consecutive days in which a merchant kept one identical row.

    Rows compare on every column but the modification stamps; a merchant with
    several distinct rows on a day is left out for that day. Each merchant's
    window holds at most one row per replayed day.
    """
    value = F.to_json(F.struct(*COMPARED))
    distinct = states.select("retailer", "day", value.alias("_v"), *COMPARED[1:]).distinct()
    per_day = Window.partitionBy("retailer", "day")
    single = (distinct.withColumn("_n", F.count(F.lit(1)).over(per_day))
              .where(F.col("_n") == 1).drop("_n"))
    order = Window.partitionBy("retailer").orderBy("day")
    starts = (single
              .withColumn("_prev_v", F.lag("_v").over(order))
              .withColumn("_prev_day", F.lag("day").over(order))
              .withColumn("_start", (F.col("_prev_v").isNull()
                                     | (F.col("_prev_v") != F.col("_v"))
                                     | (F.datediff("day", "_prev_day") != 1)).cast("int"))
              .withColumn("_run", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    runs = (starts.groupBy("retailer", "_run")
            .agg(F.min("day").alias("valid_from"), F.max("day").alias("_to"),
                 F.first("parent_retailer").alias("parent_retailer"), F.first("consolidate").alias("consolidate"),
                 F.first("amount").alias("amount"), F.first("pos_count").alias("pos_count"),
                 F.first("status").alias("status")))
    valid_to = F.when(F.col("_to") == F.lit(as_date(last_day)), F.lit(None).cast("date")).otherwise(F.col("_to"))
    return runs.select("retailer", "parent_retailer", "consolidate", "amount", "pos_count", "status",
                       "valid_from", valid_to.alias("valid_to"))


def alert_escalation(t: LeaseTables, folder: str, as_of: datetime = AS_OF, cycles: int = 6,
                     limit: int = 3) -> DataFrame:
    """Run ``cycles`` monthly rounds of alert counting and over-alert disabling.

    Each cycle's state is stored as ``alert_state/cycle=k``; a complete cycle
    is reused, so a restart resumes rather than re-increments.
    """
    spark = t.spark
    state = t.leases
    for k in range(cycles):
        path = f"{folder}/alert_state/cycle={k}"
        if not complete_attempt(spark, path):
            at = add_months_py(as_of, k)
            led = ledger.lease_ledger(state, t.lease_charges, at)
            nxt = sync.disable_over_alerted(sync.increment_alerts(state, led), at, limit)
            write_attempt(nxt, path)
        state = spark.read.schema(versions.LEASE_SCHEMA).parquet(complete_attempt(spark, path))
    return state


def lease_state_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per merchant whose set of distinct rows changed: inserted, disabled, ambiguous or updated.

    Changed merchants are found exactly with a null-safe full outer join of the
    two sides' distinct rows; column differences are listed when each side
    holds a single distinct row.
    """
    o = old.select(*LEASE_COLUMNS).distinct()
    n = new.select(*LEASE_COLUMNS).distinct()
    on = [o[c].eqNullSafe(n[c]) for c in LEASE_COLUMNS]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    changed = (o.withColumn("_o", F.lit(1)).alias("o")
               .join(n.withColumn("_n", F.lit(1)).alias("n"), cond, "full_outer")
               .where(F.col("_o").isNull() | F.col("_n").isNull())
               .select(F.coalesce(F.col("o.retailer"), F.col("n.retailer")).alias("retailer"))
               .distinct())
    side_o = o.groupBy("retailer").agg(F.count(F.lit(1)).alias("_no"), F.max("status").alias("_so"),
                                       F.first(F.struct(*LEASE_COLUMNS)).alias("_ro"))
    side_n = n.groupBy("retailer").agg(F.count(F.lit(1)).alias("_nn"), F.max("status").alias("_sn"),
                                       F.first(F.struct(*LEASE_COLUMNS)).alias("_rn"))
    rows = changed.join(side_o, "retailer", "left").join(side_n, "retailer", "left")
    single = (F.col("_no") == 1) & (F.col("_nn") == 1)
    change = (F.when(F.col("_no").isNull(), "inserted")
              .when((F.col("_so") > 0) & (F.col("_sn") == 0), "disabled")
              .when(~single, "ambiguous")
              .otherwise("updated"))
    diffs = F.array(*[F.when(~F.col(f"_ro.{c}").eqNullSafe(F.col(f"_rn.{c}")), F.lit(c))
                      for c in sorted(LEASE_COLUMNS)])
    columns = F.when(single, F.filter(diffs, lambda x: x.isNotNull())).otherwise(F.array().cast("array<string>"))
    return rows.select("retailer", change.alias("change"), columns.alias("columns"))
