"""Roster changes against the roster rebuilt day by day in Python."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from posrent.operators import roster
from posrent.sources.tables import LeaseTables
from tests.builders import table


def _rosters(t, days):
    """Per day: {(retailer, parent, consolidate): (amount, count)} from the raw rows."""
    outlets = {r["business_id"]: r for r in t.businesses.collect()}
    parents = {r["affiliation_id"]: r["parent_retailer"] for r in t.affiliations.collect()}
    terminals = t.terminals.collect()
    out = {}
    for day in days:
        midnight = datetime(day.year, day.month, day.day)
        acc = defaultdict(lambda: [Decimal(0), 0])
        for r in terminals:
            starts = [s for s in (r["started_at"], r["started_at_alt"]) if s is not None]
            if not (r["lease_amount"] is not None and r["lease_amount"] > 0 and r["status"] == "0"
                    and any(s < midnight for s in starts)):
                continue
            b = outlets.get(r["business_id"])
            if b is None or b["affiliation_id"] not in parents:
                continue
            key = (b["retailer"], parents[b["affiliation_id"]], b["consolidate"])
            acc[key][0] += r["lease_amount"]
            acc[key][1] += r["terminal"] is not None
        out[day] = {k: (v[0], v[1]) for k, v in acc.items()}
    return out


def test_changes_match_daily_rosters(spark, sf001, odd):
    first, last = date(2025, 10, 20), date(2025, 11, 28)
    days = [first + timedelta(days=i) for i in range(-1, (last - first).days + 1)]
    changes = 0
    for root in (sf001, odd):
        t = LeaseTables(spark, root)
        daily = _rosters(t, days)
        expected = {}
        for prev, day in zip(days, days[1:]):
            for key in set(daily[prev]) | set(daily[day]):
                before = daily[prev].get(key, (Decimal(0), 0))
                after = daily[day].get(key, (Decimal(0), 0))
                if before != after:
                    expected[(day, *key)] = (before, after)
        got = {}
        for r in roster.roster_changes(t.terminals, t.businesses, t.affiliations, first, last).collect():
            got[(r["day"], r["retailer"], r["parent_retailer"], r["consolidate"])] = (
                (r["amount_before"], r["pos_count_before"]), (r["amount_after"], r["pos_count_after"]))
            assert r["amount_after"] - r["amount_before"] == r["added_amount"]
        assert got == expected
        changes += len(got)
        # The running totals at the last day are that day's roster.
        assert {k: v for k, v in daily[last].items()} == {
            (r["retailer"], r["parent_retailer"], r["consolidate"]): (r["amount"], r["pos_count"])
            for r in roster.lease_roster(t.terminals, t.businesses, t.affiliations, last).collect()}
    assert changes > 0


def test_changes_on_the_first_day_are_reported(spark):
    def terminal(name, started):
        return {"terminal": name, "business_id": 1, "lease_amount": 10, "status": "0", "started_at": started}

    terminals = table(spark, "terminals", [terminal("T1", datetime(2025, 9, 1)), terminal("T2", datetime(2025, 10, 31)),
                                           terminal("T3", datetime(2025, 11, 1))])
    businesses = table(spark, "businesses", [{"business_id": 1, "retailer": "R", "affiliation_id": 1}])
    affiliations = table(spark, "affiliations", [{"affiliation_id": 1, "parent_retailer": "P"}])
    found = roster.roster_changes(terminals, businesses, affiliations, date(2025, 11, 1), date(2025, 11, 2)).collect()
    assert sorted((r.day, r.pos_count_before, r.pos_count_after) for r in found) == [
        (date(2025, 11, 1), 1, 2), (date(2025, 11, 2), 2, 3)]


def test_rosters_of_a_range_equal_those_of_each_day(spark):
    """Also with repeated rows, missing codes and times, and outlets without a parent."""
    def terminal(name, outlet, *starts, amount=10):
        return dict(zip(("started_at", "started_at_alt"), starts)) | {
            "terminal": name, "business_id": outlet, "lease_amount": amount, "status": "0"}

    terminals = table(spark, "terminals", [
        terminal("T1", 1, datetime(2025, 9, 1)),
        *[terminal("T2", 1, datetime(2025, 11, 2, 13), datetime(2025, 11, 1))] * 2,
        terminal(None, 2, None, datetime(2025, 11, 3)),
        terminal("T3", 3, datetime(2025, 11, 2), amount=9 * 10 ** 15),
        terminal("T4", 3, datetime(2025, 11, 1), amount=9 * 10 ** 15),
        terminal("T5", 4, datetime(2025, 9, 1)), terminal("T6", 1),
        terminal("T7", 1, datetime(2025, 9, 1), amount=None), terminal("T8", 1, datetime(2025, 11, 4))])
    businesses = table(spark, "businesses", [
        {"business_id": 1, "retailer": "R", "affiliation_id": 1, "consolidate": 1},
        {"business_id": 1, "retailer": "R", "affiliation_id": 1, "consolidate": 1},
        {"business_id": 2, "retailer": None, "affiliation_id": 1},
        {"business_id": 3, "retailer": "R", "affiliation_id": 2},
        {"business_id": 4, "retailer": "S", "affiliation_id": 9}])
    affiliations = table(spark, "affiliations", [{"affiliation_id": 1, "parent_retailer": "P"}, {"affiliation_id": 2}])
    tables, first, last = (terminals, businesses, affiliations), date(2025, 11, 1), date(2025, 11, 4)
    rosters = roster.lease_roster(*tables, first, last)
    assert rosters.count() == 5
    for day in (first + timedelta(days=n) for n in range(4)):
        wanted = roster.lease_roster(*tables, day)
        found = rosters.where(F.lit(day).between(F.col("since"), F.col("until"))).drop("since", "until")
        assert found.dtypes == wanted.dtypes
        assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect())) != []
