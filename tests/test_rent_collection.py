"""Rent taken from payments, the months that charges paid, their entries, and tied merchants."""

import os
import uuid
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from posrent import jobs
from posrent.operators import collection
from posrent.operators.merchant_groups import connected_merchants
from posrent.plans.collection import collect_rent
from posrent.reference_sql import reference_sql
from posrent.session import checkpoint_root
from posrent.sources.tables import LeaseTables

from .builders import lease, table
from .compare import assert_same


def fresh(spark):
    return f"{checkpoint_root(spark)}/tests/collect/{uuid.uuid4().hex}"


def boundaries(a, b):
    return (b.year - a.year) * 12 + b.month - a.month


def collected_row_by_row(leases, charges, payments, notices, first, last):
    """The same collection, a payment at a time."""
    live = defaultdict(set)
    for r in leases:
        if r["status"] > 0:
            live[r["retailer"]].add(tuple(r))
    single = {r["retailer"]: r for r in leases if r["status"] > 0 and len(live[r["retailer"]]) == 1}
    paid, charged = defaultdict(int), set()
    for c in charges:
        if c["status"] == 1:
            paid[c["retailer"]] += 1
            charged.add(c["payment_id"])
    noticed = defaultdict(set)
    for n in notices:
        noticed[n["generated_at"].date()].add(n["payment_id"])
    due = sorted({(p["generated_at"], p["payment_id"], p["retailer"], p["amount"]) for p in payments if p["status"] == 0},
                 key=lambda p: p[:2])
    rows, day = [], first
    while day <= last:
        for _, payment, retailer, amount in due:
            owner = single.get(retailer)
            if payment not in noticed[day] or payment in charged or owner is None or not owner["amount"]:
                continue
            until = owner["disabled_at"].date() if owner["disabled_at"] else day
            owed = boundaries(owner["created_at"].date(), until) + 1 - paid[retailer]
            months = min(int((amount or 0) // owner["amount"]), owed)
            if months > 0:
                charged.add(payment)
                paid[retailer] += months
                rows.append((day, retailer, payment, months, months * owner["amount"], owed - months))
        day += timedelta(days=1)
    return sorted(rows)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_collection_equals_a_payment_at_a_time_and_runs_once(spark, sample):
    t = LeaseTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], sample))
    first, last = date(2025, 10, 20), date(2025, 11, 28)
    run = collect_rent(t, fresh(spark), first, last)
    want = collected_row_by_row(*(df.collect() for df in (t.leases, t.lease_charges, t.payments, t.payment_notices)),
                                first, last)
    assert sorted(map(tuple, run.collected.collect())) == want and want
    new = run.charges.exceptAll(t.lease_charges)
    assert new.count() == sum(r[3] for r in want) == run.charges.count() - t.lease_charges.count()
    assert new.select("charge_id").distinct().count() == new.count()
    assert collect_rent(t, fresh(spark), first, last, run.charges).collected.count() == 0


def test_payments_take_turns_until_nothing_is_owed(spark):
    at = datetime(2025, 11, 3, 9)
    leases = [lease("A", "2025-08-10"), lease("B", "2025-08-10"), lease("B", "2025-08-11"), lease("C", "2025-08-10"),
              lease("C", "2025-08-10")]
    pays = [{"payment_id": n, "retailer": r, "amount": a, "status": 0, "generated_at": at + timedelta(hours=h)}
            for n, r, a, h in ((1, "A", 25, 2), (2, "A", 9, 0), (3, "A", None, 0), (4, "A", 70, 3), (5, "A", 70, 4),
                               (6, "B", 70, 0), (7, "C", 10, 0), (7, "C", 10, 0))]
    notices = [{"payment_id": n % 8, "generated_at": at + timedelta(days=n // 8)} for n in range(24)]
    found = collection.rent_payments(table(spark, "leases", leases), table(spark, "lease_charges", []),
                                     table(spark, "payments", pays), table(spark, "payment_notices", notices),
                                     date(2025, 11, 1), date(2025, 11, 28)).collect()
    assert {(r.payment_id, r.months, r.amount, r.months_left) for r in found} == {
        (1, 2, Decimal(20), 2), (4, 2, Decimal(20), 0), (7, 1, Decimal(10), 3)}
    assert [r.retailer for r in collection.conflicting_leases(table(spark, "leases", leases)).collect()] == ["B"]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["rent_settlement", "connected_merchants"])
def test_queries_match_their_sql(spark, sample, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_entries_balance_per_charge_and_bank(spark, sample):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    entries = jobs.rent_journal(spark, folder).collect()
    charges = {(c.charge_id, c.retailer): c.amount or 0
               for c in LeaseTables(spark, folder).lease_charges.collect() if c.status == 1}
    balance, accrued, lines = defaultdict(Decimal), defaultdict(Decimal), defaultdict(list)
    for e in entries:
        balance[e.bank] += e.debit - e.credit
        accrued[e.charge_id] += (e.debit - e.credit) if e.line in (2, 3) else 0
        lines[e.charge_id, e.retailer].append(e)
    assert set(lines) == set(charges) and not any(balance.values()) and not any(accrued.values())
    for charge, made in lines.items():
        assert sorted(e.line for e in made) == [1, 2, 3, 4, 5]
        assert sum(e.debit for e in made) == sum(e.credit for e in made) == 2 * charges[charge]


def test_merchants_are_tied_through_others(spark):
    links = [(1, 10, 1), (2, 10, 1), (2, 11, 1), (99, 11, 1), (99, 12, 1), (5, 12, 1), (5, 12, 1), (6, 10, 0), (7, 13, 1)]
    account_links = table(spark, "account_links", [
        {"affiliation_id": a, "account_id": b, "status": s} for a, b, s in links])
    parents = table(spark, "affiliations", [{"affiliation_id": a, "parent_retailer": p}
                                            for a, p in ((1, "P1"), (2, "P1"), (5, "P5"), (6, "P6"), (7, "P5"))])
    ledger = spark.createDataFrame([("P1", 1, 5), ("P1", 2, None), ("P5", 1, 7), ("P6", 0, 9)],
                                   "parent_retailer string, status int, balance int")
    found = {r.affiliation_id: tuple(r)[1:] for r in connected_merchants(parents, account_links, ledger).collect()}
    assert found == {1: (1, 4, 3, 12), 2: (1, 4, 3, 12), 5: (1, 4, 3, 12), 6: (6, 1, 0, 0), 7: (7, 1, 1, 7)}
