"""Runs over many nights, and nightly runs that stop and go on."""

import os
import uuid
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from posrent.functions.dates import sync_time
from posrent.operators import roster, sync
from posrent.plans import cycle, daily, monthly, replay
from posrent.session import checkpoint_root
from posrent.sources.tables import LeaseTables


class Stopped(Exception):
    pass


def fresh(spark):
    return f"{checkpoint_root(spark)}/tests/cycle/{uuid.uuid4().hex}"


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_backfill_counts_each_night_and_goes_on_after_a_stop(spark, sf001, monkeypatch):
    t, folder = LeaseTables(spark, sf001), fresh(spark)
    first, last = date(2025, 10, 28), date(2025, 10, 31)
    whole = cycle.cycle_backfill(t, folder, first, last).orderBy("day").collect()

    state = t.leases
    for r in whole:
        at = sync_time(r.day)
        day_roster = roster.lease_roster(t.terminals, t.businesses, t.affiliations, r.day)
        synced = sync.sync_leases(state, day_roster, at)
        swept = replay.sync_day(t, state, r.day)
        assert r.inserted == synced.count() - state.count()
        assert r.disabled == synced.where("status > 0").count() - swept.where("status > 0").count()
        assert r.active == swept.where("status > 0").count()
        assert r.rejected == roster.sync_rejects(day_roster).count()
        assert r.report == (r.day == date(2025, 10, 29))
        if r.report:
            assert (r.delinquent, r.inactive) == tuple(x.count() for x in monthly.monthly_reports(t, swept, at))
        state = swept
    assert len(whole) == 4 and whole[0].updated > 0

    # The second night stops after its lease table was written.
    again, count = fresh(spark), monthly.monthly_reports

    def stop(*_):
        raise Stopped

    monkeypatch.setattr(cycle, "monthly_reports", stop)
    with pytest.raises(Stopped):
        cycle.cycle_backfill(t, again, first, last)
    monkeypatch.setattr(cycle, "monthly_reports", count)
    assert cycle.cycle_backfill(t, again, first, last).orderBy("day").collect() == whole
    monkeypatch.setattr(cycle, "run_night", stop)  # nothing is left to run
    assert cycle.cycle_backfill(t, again, first, last).orderBy("day").collect() == whole


def test_terminals_are_read_once_for_all_nights(spark, sf001, monkeypatch):
    t, folder, build, built = LeaseTables(spark, sf001), fresh(spark), roster.lease_roster, []
    monkeypatch.setattr(roster, "lease_roster", lambda *a: built.append(a[3:]) or build(*a))
    first, last = date(2025, 11, 1), date(2025, 11, 3)
    cycle.cycle_backfill(t, folder, first, first)
    assert cycle.cycle_backfill(t, folder, first, last).count() == 3
    assert built == [(first, first), (first + timedelta(days=1), last)]


def test_backfill_of_empty_tables(spark, sf001):
    t = LeaseTables(spark, sf001)
    t.leases, t.terminals = t.leases.limit(0), t.terminals.limit(0)
    found = cycle.cycle_backfill(t, fresh(spark), date(2025, 10, 29), date(2025, 10, 29)).collect()
    assert [tuple(r) for r in found] == [(date(2025, 10, 29), 0, 0, 0, 0, 0, True, 0, 0)]


def test_backfill_counts_rejected_rows_of_each_day(spark, sf001):
    t = LeaseTables(spark, sf001)
    # Made up: every third outlet has a terminal with a mistyped rent.
    mistyped = F.when(F.col("business_id") % 3 == 0, 9 * 10 ** 15).otherwise(F.col("lease_amount"))
    t.terminals = t.terminals.withColumn("lease_amount", mistyped.cast("decimal(18,2)"))
    for r in cycle.cycle_backfill(t, fresh(spark), date(2025, 11, 1), date(2025, 11, 2)).collect():
        day_roster = roster.lease_roster(t.terminals, t.businesses, t.affiliations, r.day)
        assert r.rejected == roster.sync_rejects(day_roster).count() > 0


def test_growing_tables_are_not_sent_to_every_task_each_night(spark, sf001):
    t = LeaseTables(spark, sf001)
    nightly = roster.lease_roster(t.terminals, t.businesses, t.affiliations)
    assert "Broadcast" not in nightly._jdf.queryExecution().executedPlan().toString()


def test_nightly_run_goes_on_in_its_folder(spark, sf001, monkeypatch):
    t, folder = LeaseTables(spark, sf001), fresh(spark)
    summary = sync.sync_summary

    def stop(*_):
        raise Stopped

    monkeypatch.setattr(sync, "sync_summary", stop)
    with pytest.raises(Stopped):
        daily.daily_cycle(t, folder)
    monkeypatch.setattr(sync, "sync_summary", summary)
    resumed, whole = daily.daily_cycle(t, folder), daily.daily_cycle(t, fresh(spark))
    again = daily.daily_cycle(t, folder)
    for name in ("leases", "candidates", "rejects", "summary"):
        assert rows(getattr(resumed, name)) == rows(getattr(whole, name)) == rows(getattr(again, name))
    assert spark.read.parquet(f"{folder}/usage_log").count() == 2


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_rejected_merchants_keep_their_leases(spark, sample):
    t = LeaseTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], sample))
    # Made up: every third outlet has a terminal with a mistyped rent.
    mistyped = F.when(F.col("business_id") % 3 == 0, 9 * 10 ** 15).otherwise(F.col("lease_amount"))
    t.terminals = t.terminals.withColumn("lease_amount", mistyped.cast("decimal(18,2)"))
    found = daily.sync_sparing_rejects(t, fresh(spark))
    day_roster = roster.lease_roster(t.terminals, t.businesses, t.affiliations)
    rejects = roster.sync_rejects(day_roster)
    rejected = {r.retailer[:19] for r in rejects.collect()}
    synced = sync.sync_leases(t.leases, day_roster)
    plain = sync.disable_stale(synced)
    want = ([tuple(r) for r in plain.collect() if r.retailer not in rejected]
            + [tuple(r) for r in synced.collect() if r.retailer in rejected])
    assert rows(found) == sorted(map(repr, want)) != rows(plain)
    assert rows(sync.disable_stale(sync.sync_leases(found, day_roster), protect=rejects)) == rows(found)
