"""The nightly run.

Order matters: debit candidates are taken from the lease table as it stood
before the sync; then the day's roster is built, overflowing rows are set aside
with a reason (they never block the others), the roster is upserted and the
sweep disables every active lease not touched that day. The new lease table is
written as a new version next to the side outputs; the input is never changed.
A run that stopped goes on in its folder: outputs that are finished stay, the
others are written again from the same input, and the result is the same.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.defaults import AS_OF, SYNC_USER
from posrent.functions.dates import as_date
from posrent.operators import billing, ledger, roster, sync
from posrent.plans.usage import append_usage, stamped
from posrent.sources import versions
from posrent.sources.attempts import write_once
from posrent.sources.tables import LeaseTables


@dataclass
class DailyResult:
    leases: DataFrame
    candidates: DataFrame
    rejects: DataFrame
    summary: DataFrame
    folder: str


def daily_cycle(t: LeaseTables, folder: str, as_of: datetime = AS_OF, user: str = SYNC_USER,
                leases: DataFrame | None = None, usage_path: str | None = None) -> DailyResult:
    """Run the nightly cycle and write its outputs under ``folder``.

    Writes ``debit_candidates``, the day's ``roster``, ``sync_rejects``,
    ``sync_summary`` and, last, the new lease version ``leases/day=…``; then appends ``sync_leases`` (processed
    rows) and ``disable_stale`` (one call) to the usage log. A day whose lease version stands is not run or
    logged again.
    """
    spark = t.spark
    day = as_date(as_of)
    base = t.leases if leases is None else leases
    old_ledger = ledger.lease_ledger(base, t.lease_charges, as_of)
    lookup = billing.billing_lookup(t.businesses, t.affiliations, t.institutions, t.account_links, t.bank_accounts)
    candidates = spark.read.parquet(write_once(
        billing.debit_candidates(old_ledger, t.payments, t.payment_notices, lookup, day),
        f"{folder}/debit_candidates/day={day}"))
    # The day's roster is written once and read back by the rejects, the
    # summary and the upsert, instead of being recomputed by each of them.
    day_roster = spark.read.parquet(write_once(
        roster.lease_roster(t.terminals, t.businesses, t.affiliations, day), f"{folder}/roster/day={day}"))
    rejects = spark.read.parquet(write_once(roster.sync_rejects(day_roster), f"{folder}/sync_rejects/day={day}"))
    written_summary = spark.read.parquet(write_once(sync.sync_summary(day_roster), f"{folder}/sync_summary/day={day}"))
    if versions.has_version(spark, folder, day):
        return DailyResult(versions.read_version(spark, folder, day), candidates, rejects, written_summary, folder)
    new_leases = sync.disable_stale(sync.sync_leases(base, day_roster, as_of, user), as_of)
    usage = (written_summary.select(F.lit("sync_leases").alias("name"), F.col("processed").alias("calls"))
             .unionByName(written_summary.select(F.lit("disable_stale").alias("name"),
                                                 F.lit(1).cast("bigint").alias("calls"))))
    stored = versions.write_lease_state(new_leases, folder, day)
    append_usage(stamped(usage, as_of), usage_path or f"{folder}/usage_log")
    return DailyResult(stored, candidates, rejects, written_summary, folder)


def sync_sparing_rejects(t: LeaseTables, folder: str, as_of: datetime = AS_OF, user: str = SYNC_USER) -> DataFrame:
    """The upsert and sweep of one night, sparing merchants whose roster row can't be stored.

    One mistyped rent would otherwise leave a lease untouched, so that the sweep
    disables it for good. The rejected rows are written with their reason, then the
    new lease table as the day's version.
    """
    day = as_date(as_of)
    day_roster = roster.lease_roster(t.terminals, t.businesses, t.affiliations, day)
    rejects = t.spark.read.parquet(write_once(roster.sync_rejects(day_roster), f"{folder}/sync_rejects/day={day}"))
    synced = sync.sync_leases(t.leases, day_roster, as_of, user)
    return versions.write_lease_state(sync.disable_stale(synced, as_of, protect=rejects), folder, day)
