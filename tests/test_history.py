"""Historical series and roll rates against a row-by-row computation in Python."""

from collections import Counter
from datetime import date, datetime, timedelta

from posrent.functions.dates import report_days
from posrent.operators import ledger, reports
from posrent.sources.tables import LeaseTables


def _months(a: date, b: date) -> int:
    return (b.year - a.year) * 12 + b.month - a.month


def _start(created: datetime) -> date:
    d = created.date()
    y, m = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    last = (date(y + (m == 12), m % 12 + 1, 1) - timedelta(days=1)).day
    return date(y, m, min(d.day, last))


def _alive(row, day: date) -> bool:
    run_at = datetime(day.year, day.month, day.day, 22)
    if row["created_at"].date() > day:
        return False
    if row["status"] == 1:
        return row["disabled_at"] is None or row["disabled_at"] > run_at
    return row["status"] == 0 and row["disabled_at"] is not None and row["disabled_at"] > run_at


def _state(due: int) -> str:
    return "current" if due <= 1 else {1: "30", 2: "60"}.get(due - 1, "90+")


def _brute(spark, data_dir, days):
    t = LeaseTables(spark, data_dir)
    leases = t.leases.collect()
    collected = [(r["retailer"], r["charged_at"].date()) for r in t.lease_charges.where("status = 1").collect()
                 if r["charged_at"] is not None]

    def due(row, day):
        paid = sum(1 for code, d in collected if code == row["retailer"] and d <= day)
        return _months(_start(row["created_at"]), day) - paid

    return leases, due


def test_series_and_roll_rates_match_python(spark, odd):
    days = report_days(date(2025, 6, 1), date(2025, 11, 1))
    leases, due = _brute(spark, odd, days)
    series = {r["report_day"]: r for r in ledger.monthly_report_series(
        LeaseTables(spark, odd).leases, LeaseTables(spark, odd).lease_charges, days).collect()}
    for day in days:
        late = [(r, due(r, day)) for r in leases if _alive(r, day) and due(r, day) > 1]
        assert series[day]["delinquent"] == len(late)
        # Leases with no rent amount add nothing to the balance, as in a SQL sum.
        assert float(series[day]["balance"]) == sum(float((d - 1) * r["amount"]) for r, d in late
                                                    if r["amount"] is not None)
    t = LeaseTables(spark, odd)
    got = {(r["month"], r["from_state"], r["to_state"]): r["leases"]
           for r in ledger.delinquency_roll_rates(t.leases, t.lease_charges, days).collect()}
    expected = Counter()
    for a, b in zip(days, days[1:]):
        for r in leases:
            if _alive(r, a):
                to = _state(due(r, b)) if _alive(r, b) else "closed"
                expected[(b.strftime("%Y-%m"), _state(due(r, a)), to)] += 1
    assert got == dict(expected)


def test_delinquency_episodes_match_python(spark, odd):
    days = report_days(date(2025, 1, 1), date(2025, 11, 1))
    leases, due = _brute(spark, odd, days)
    keys = ("retailer", "created_at", "status", "amount")
    expected = Counter()
    for r in set(leases):
        live = [d for d in days if _alive(r, d)]
        spell = []
        for i, d in enumerate(live):
            if due(r, d) > 1:
                spell.append(d)
            if spell and (due(r, d) <= 1 or i == len(live) - 1):
                # Ended by a live day with at most one month due, or by the lease's last live day.
                end = spell[-1]
                outcome = "ongoing" if end == days[-1] else "cured" if due(r, d) <= 1 else "closed"
                peak = max(due(r, x) - 1 for x in spell)
                expected[(*(r[k] for k in keys), spell[0], end, len(spell), peak, outcome)] += 1
                spell = []
    t = LeaseTables(spark, odd)
    got = Counter((*(row[k] for k in keys), row["spell_start"], row["spell_end"], row["report_days"],
                   row["peak_months_pending"], row["outcome"])
                  for row in ledger.delinquency_episodes(t.leases, t.lease_charges, days).collect())
    assert got == expected
    assert {k[-1] for k in expected} >= {"cured", "ongoing"}


def test_cure_rates_roll_up_episodes(spark, odd):
    days = report_days(date(2025, 1, 1), date(2025, 11, 1))
    t = LeaseTables(spark, odd)
    episodes = ledger.delinquency_episodes(t.leases, t.lease_charges, days).cache()
    names = reports.merchant_names(t.businesses, t.affiliations, t.institutions)
    banks = {}
    for r in names.collect():
        banks.setdefault(r["retailer"], []).append(r["bank"] or "")
    expected = {}
    for e in episodes.collect():
        for bank in banks.get(e["retailer"], [""]):
            acc = expected.setdefault((bank, e["spell_start"].strftime("%Y-%m")), Counter())
            acc["spells"] += 1
            acc[e["outcome"]] += 1
            if e["outcome"] == "cured":
                acc["cure_days"] += e["report_days"]
    got = {(r["bank"], r["start_month"]): r for r in ledger.cure_rates(episodes, names).collect()}
    assert set(got) == set(expected)
    for key, acc in expected.items():
        r = got[key]
        assert (r["spells"], r["cured"], r["closed"], r["ongoing"]) == (
            acc["spells"], acc["cured"], acc["closed"], acc["ongoing"])
        assert r["cure_rate"] == acc["cured"] / acc["spells"]
        assert r["mean_cure_report_days"] == (acc["cure_days"] / acc["cured"] if acc["cured"] else None)
    episodes.unpersist()
