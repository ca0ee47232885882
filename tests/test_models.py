"""Forecast against a brute-force least-squares fit, state diff against a row-by-row comparison,
and the risk model's held-out accuracy."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np

from posrent import jobs
from posrent.operators import forecast, risk
from posrent.plans import replay
from posrent.sources import profile
from posrent.sources.schemas import LEASE_COLUMNS
from posrent.sources.tables import LeaseTables, read_table
from tests.builders import charges, lease, table


def test_forecast_matches_least_squares(spark):
    rows, pid = [], 0
    volumes = {"R1": [100, 120, 140, 160, 180, 200], "R2": [50, 0, 50, 0, 50, 0], "R3": [0, 0, 0, 0, 0, 30]}
    for code, series in volumes.items():
        for k, v in enumerate(series):
            if v:
                pid += 1
                rows.append({"payment_id": pid, "retailer": code, "amount": v, "status": 0,
                             "generated_at": datetime(2025, 5 + k, 3), "post_date": "250503"})
    # Odd rows: an exact repeat, a pending payment, a NULL code and a NULL amount.
    rows += [rows[0], {**rows[1], "payment_id": 999, "status": 1}, {**rows[2], "payment_id": 998, "retailer": None},
             {**rows[3], "payment_id": 997, "amount": None}]
    got = {r["retailer"]: r for r in forecast.payment_volume_forecast(table(spark, "payments", rows),
                                                                        date(2025, 11, 28), 6).collect()}
    assert set(got) == {"R1", "R2", "R3"}
    for code, series in volumes.items():
        x = np.array([2025 * 12 + 4 + k for k in range(6)], dtype=float)
        slope, intercept = np.polyfit(x, np.array(series, dtype=float), 1)
        expected = max(intercept + slope * (2025 * 12 + 11), 0.0)
        assert abs(float(got[code]["forecast"]) - expected) < 0.011
        assert got[code]["forecast_month"] == "2025-12"


def test_state_diff_matches_row_comparison(spark):
    old_rows = [lease("R1", "2024-01-01 00:00:00"), lease("R2", "2024-01-01 00:00:00"),
                lease("R3", "2024-01-01 00:00:00"), lease("R3", "2024-01-01 00:00:00", amount=11),
                lease("R4", "2024-01-01 00:00:00")]
    new_rows = [lease("R1", "2024-01-01 00:00:00", amount=12, modified="2025-07-29 22:00:00"),
                lease("R2", "2024-01-01 00:00:00", status=0, disabled="2025-07-29 22:00:00", reason="x"),
                lease("R3", "2024-01-01 00:00:00", amount=13), lease("R4", "2024-01-01 00:00:00"),
                lease("R4", "2024-01-01 00:00:00"), lease("R5", "2025-07-29 22:00:00")]
    got = {r["retailer"]: (r["change"], r["columns"])
           for r in replay.lease_state_diff(table(spark, "leases", old_rows), table(spark, "leases", new_rows)).collect()}
    assert got == {
        "R1": ("updated", ["amount", "modified_at", "modified_by"]),
        "R2": ("disabled", ["disabled_at", "disabled_reason", "status"]),
        "R3": ("ambiguous", []),
        "R5": ("inserted", []),
    }
    assert set(LEASE_COLUMNS) >= {"amount", "status"}


def test_state_diff_of_the_nightly_run(spark, sf001):
    t = LeaseTables(spark, sf001)
    diff = {r["retailer"]: r["change"] for r in jobs.lease_state_diff(spark, sf001).collect()}
    old = {}
    for r in t.leases.distinct().collect():
        old.setdefault(r["retailer"], set()).add(tuple(r))
    new = {}
    for r in jobs.daily_cycle(spark, sf001).distinct().collect():
        new.setdefault(r["retailer"], set()).add(tuple(r))
    changed = {k for k in set(old) | set(new) if old.get(k) != new.get(k)}
    assert set(diff) == changed


def test_risk_model_scores_active_leases_with_useful_holdout(spark, sf01):
    t = LeaseTables(spark, sf01)
    scored = risk.delinquency_risk_model(t.leases, t.lease_charges, t.payments, t.chargebacks, date(2025, 11, 28))
    rows = scored.collect()
    assert len(rows) == t.leases.where("status = 1 and cast(created_at as date) <= date'2025-11-30'").count()
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)
    assert rows[0]["holdout_auc"] > 0.7
    high = [r["risk"] for r in rows if r["months_due"] > 2]
    low = [r["risk"] for r in rows if r["months_due"] < 0]
    if high and low:
        assert np.mean(high) > np.mean(low)
    assert Decimal("0") <= min(r["rent"] or Decimal("0") for r in rows)


def test_risk_model_without_leases_is_empty(spark):
    none = [table(spark, name, []) for name in ("leases", "lease_charges", "payments", "chargebacks")]
    found = risk.delinquency_risk_model(*none)
    assert found.columns == ["retailer", "months_due", "rent", "risk", "holdout_auc"] and found.count() == 0


def test_risk_model_counts_each_months_facts_and_stores_them(spark):
    month = 2025 * 12
    paid = [{"payment_id": i, "retailer": "R1", "amount": 5, "status": 0, "generated_at": datetime(2025, m, 28)}
            for i, m in ((1, 1), (2, 1), (3, 2), (4, 12))]
    paid += [paid[0], {**paid[1], "retailer": "R2"}, {**paid[2], "status": 1, "payment_id": 5}]
    backs = [{"chargeback_id": i, "payment_id": p, "amount": 5, "registered_at": datetime(2025, m, 28, 23)}
             for i, (p, m) in enumerate([(1, 1), (1, 1), (1, 2), (2, 2), (5, 2), (4, 3), (9, 1)])]
    leases = table(spark, "leases", [lease(r, "2024-12-05 00:00:00") for r in ("R1", "R1", "R2", "R3")])
    facts = [table(spark, "lease_charges", charges("R1", 2)), table(spark, "payments", paid), table(spark, "chargebacks", backs)]
    got = sorted(tuple(r) for r in risk.lease_months(leases, *facts, month, month + 1).select(
        "retailer", "_m", "payments", "paid_amount", "chargebacks", "charges", "months_due").collect())
    assert got == sorted([("R1", month, 2, 10.0, 2, 2, 0.0), ("R1", month + 1, 1, 5.0, 3, 0, 1.0)] * 2 + [
        ("R2", month, 1, 5.0, 0, 0, 2.0), ("R2", month + 1, 0, 0.0, 1, 0, 3.0),
        ("R3", month, 0, 0.0, 0, 0, 2.0), ("R3", month + 1, 0, 0.0, 0, 0, 3.0)])
    scored = risk.delinquency_risk_model(leases, *facts, date(2025, 2, 20))
    # Scoring reads the stored rows; it doesn't gather payments and chargebacks again.
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString() and scored.count() == 4


def test_profile_counts_columns_one_by_one(spark):
    rows = [{"payment_id": i, "generated_at": at} for i, at in
            ((1, datetime(2025, 1, 1)), (1, datetime(2025, 1, 1)), (2, None), (None, datetime(2025, 1, 2)), (None, None))]
    found = profile.profile_table("payment_notices", table(spark, "payment_notices", rows))
    assert sorted(map(tuple, found.collect())) == [
        ("payment_notices", "generated_at", "timestamp_ntz", 5, 2, 2), ("payment_notices", "payment_id", "bigint", 5, 2, 2)]
    assert {r[3:] for r in map(tuple, profile.profile_table("payments", table(spark, "payments", [])).collect())} == {(0, 0, 0)}
    # No row is repeated for each of its columns.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_tables_can_be_read_with_folded_keys(spark, sf001):
    plain = read_table(spark, sf001, "payments").select("payment_id", "retailer").distinct()
    folded = read_table(spark, sf001, "payments", fold_keys=("retailer",)).select("payment_id", "retailer").distinct()
    want = {(r.payment_id, r.retailer and r.retailer.rstrip(" ").upper()) for r in plain.collect()}
    assert {tuple(r) for r in folded.collect()} == want != {tuple(r) for r in plain.collect()}
