"""Replays, resumable runs, exports and history on the smallest sample."""

import os
import uuid
from datetime import date

import numpy as np

from posrent import jobs
from posrent.functions.dates import sync_time
from posrent.operators import exports, sketches, sync
from posrent.plans import daily, monthly, replay
from posrent.session import checkpoint_root
from posrent.sources.tables import LeaseTables


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_replay_equals_applying_days_in_order_and_resumes(spark, sf001):
    t = LeaseTables(spark, sf001)
    folder = fresh(spark, "replay")
    got = replay.sync_replay(t, folder, date(2025, 11, 25), date(2025, 11, 28))
    state = t.leases
    for d in [date(2025, 11, 25), date(2025, 11, 26), date(2025, 11, 27), date(2025, 11, 28)]:
        state = replay.sync_day(t, state, d)
    assert rows(got) == rows(state)
    again = replay.sync_replay(t, folder, date(2025, 11, 25), date(2025, 11, 28))
    assert rows(again) == rows(got)


def test_history_runs_cover_each_day_once(spark, sf001):
    t = LeaseTables(spark, sf001)
    folder = fresh(spark, "history")
    replay.sync_replay(t, folder, date(2025, 11, 26), date(2025, 11, 28))
    states = replay.daily_states(folder, spark)
    hist = replay.lease_history_scd(states, date(2025, 11, 28)).collect()
    covered = {}
    for r in hist:
        end = r["valid_to"] or date(2025, 11, 28)
        d = r["valid_from"]
        while d <= end:
            key = (r["retailer"], d)
            assert key not in covered
            covered[key] = r
            d = date.fromordinal(d.toordinal() + 1)
    singles = (states.groupBy("retailer", "day").count().where("count = 1").count())
    assert len(covered) <= singles + states.select("retailer", "day").distinct().count()


def test_alert_cycles_resume_without_double_increment(spark, sf001):
    t = LeaseTables(spark, sf001)
    folder = fresh(spark, "alerts")
    first = replay.alert_escalation(t, folder, cycles=2)
    resumed = replay.alert_escalation(t, folder, cycles=3)
    fresh_run = replay.alert_escalation(t, fresh(spark, "alerts"), cycles=3)
    assert rows(resumed) == rows(fresh_run)
    assert first.count() == t.leases.count()


def test_daily_cycle_is_sync_then_sweep_and_rerunnable(spark, sf001):
    t = LeaseTables(spark, sf001)
    a = daily.daily_cycle(t, fresh(spark, "daily")).leases
    b = daily.daily_cycle(t, fresh(spark, "daily")).leases
    assert rows(a) == rows(b)
    assert rows(a) == rows(sync.disable_stale(jobs.sync_leases(spark, sf001)))


def test_monthly_cycle_manifest_matches_reports(spark, sf001):
    t = LeaseTables(spark, sf001)
    folder = fresh(spark, "monthly")
    manifest = {(r["output"], r["part"]): r["rows"]
                for r in monthly.monthly_cycle(t, t.leases, folder).collect()}
    delinquency, inactive = monthly.monthly_reports(t, t.leases)
    assert manifest[("inactive_export", "")] == inactive.count()
    sheets = sum(v for (o, _), v in manifest.items() if o == "delinquency_export")
    assert sheets == delinquency.count()
    none = monthly.monthly_cycle(t, t.leases, fresh(spark, "monthly"), mode="None")
    assert none.count() == 0


def test_exports_round_trip(spark, sf001):
    report = jobs.delinquency_report(spark, sf001)
    path = fresh(spark, "export")
    exports.write_delinquency_export(report, path)
    back = exports.read_delinquency_export(spark, path, report.schema)
    assert rows(back.drop("sheet")) == rows(report)
    sheets = sorted(os.listdir(path.replace("file:", "")))
    assert all(s.startswith(("sheet=", "_", ".")) for s in sheets)
    empty = report.limit(0)
    inactive_path = fresh(spark, "inactive")
    exports.write_inactive_export(jobs.inactive_report(spark, sf001).limit(0), inactive_path)
    files = [f for f in os.listdir(inactive_path) if f.endswith(".csv")]
    assert files and open(os.path.join(inactive_path, files[0])).readline().startswith("No,Banco,Retailer")
    assert empty.count() == 0


def test_approximations_within_bounds(spark, sf01):
    from pyspark.sql import functions as F
    t = LeaseTables(spark, sf01)
    approx = {r["day"]: r["payers"] for r in sketches.approx_active_payers(t.payments).collect()}
    exact = {r["day"]: r["n"] for r in t.payments.where("status = 0").groupBy(F.to_date("generated_at").alias("day"))
             .agg(F.countDistinct("retailer").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d] - exact[d]) / max(exact[d], 1) for d in exact]
    assert max(errors) <= 0.15 and np.mean([e <= 0.05 for e in errors]) >= 0.95
    quant = {r["retailer"]: r for r in sketches.approx_payment_quantiles(t.payments).collect()}
    paid = (t.payments.where("status = 0 and retailer is not null and amount is not null")
            .where(F.to_date("generated_at").between("2025-10-01", "2025-10-31")).distinct())
    for r in paid.groupBy("retailer").agg(F.collect_list("amount").alias("a")).collect():
        values = np.sort(np.array([float(x) for x in r["a"]]))
        got = quant[r["retailer"]]
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            lo = np.quantile(values, max(q - 0.01, 0), method="inverted_cdf")
            hi = np.quantile(values, min(q + 0.01, 1), method="inverted_cdf")
            assert lo - 0.005 <= float(got[name]) <= hi + 0.005
    total = t.payments.count()
    counts = {r["retailer"]: r["count"] for r in t.payments.groupBy("retailer").count().collect()}
    heavy = {r["retailer"]: r["rows"] for r in sketches.heavy_hitter_merchants(t.payments).collect()}
    for code, n in counts.items():
        if code is not None and n >= 0.01 * total:
            assert code in heavy and abs(heavy[code] - n) <= 0.001 * total
    assert all(counts[c] >= 0.009 * total for c in heavy)


def test_sync_day_uses_the_nightly_time(spark, sf001):
    t = LeaseTables(spark, sf001)
    out = replay.sync_day(t, t.leases, date(2025, 11, 28))
    touched = out.where(out.modified_at == sync_time(date(2025, 11, 28))).count()
    assert touched > 0 and sync.STALE_REASON


def test_report_rows_come_out_in_number_order(spark, sf01):
    numbers = [r["row_no"] for r in jobs.delinquency_report(spark, sf01).collect()]
    assert numbers == list(range(1, len(numbers) + 1))
    sections = [(r["bucket"], r["row_no"]) for r in jobs.delinquency_sections(spark, sf01).collect()]
    assert sections == sorted(sections)
    debits = [(r["bank"], -r["months_due"]) for r in jobs.debit_candidates(spark, sf01).collect()]
    assert debits == sorted(debits)
