"""Refunds, reactivated leases and the monthly roll-forward."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from posrent import jobs
from posrent.operators import closing, provision, sync
from posrent.operators.ledger import lease_ledger
from posrent.operators.roster import lease_roster
from posrent.reference_sql import reference_sql
from posrent.sources.tables import LeaseTables

from .builders import lease, table
from .compare import assert_same

SAMPLES = pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])


def tables(spark, sample):
    return LeaseTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], sample))


@SAMPLES
def test_rollforward_matches_its_sql(spark, sample):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    assert_same(jobs.receivables_rollforward(spark, folder), folder, reference_sql("receivables_rollforward"))


@SAMPLES
def test_refunds_are_the_newest_charges_and_come_once(spark, sample):
    t = tables(spark, sample)
    judged = closing.charges_to_refund(t.leases, t.lease_charges)
    rows = defaultdict(set)
    for r in t.leases.collect():
        rows[r.retailer].add(tuple(r))
    ledger = {r.retailer: r for r in lease_ledger(t.leases, t.lease_charges).collect() if len(rows[r.retailer]) == 1}
    charges = defaultdict(list)
    for c in t.lease_charges.collect():
        if c.status == 1:
            charges[c.retailer].append(c)
    want = Counter()
    for retailer, r in ledger.items():
        if r.status == 0 and r.months_due < 0:
            newest = sorted(charges[retailer], key=lambda c: (c.charged_at or datetime.min, c.charge_id), reverse=True)
            want.update(map(tuple, newest[:-r.months_due]))
    assert Counter(map(tuple, judged.where("refund").drop("refund").collect())) == want
    after = closing.refunded_charges(t.lease_charges, judged)
    assert after.count() == t.lease_charges.count()
    assert after.where("status = 1").count() == t.lease_charges.where("status = 1").count() - sum(want.values())
    assert closing.charges_to_refund(t.leases, after).where("refund").count() == 0


@SAMPLES
def test_reactivation_leaves_months_due_and_runs_once(spark, sample):
    t = tables(spark, sample)
    roster = lease_roster(t.terminals, t.businesses, t.affiliations)
    back = sync.reactivate_leases(t.leases, roster)

    def due(leases):
        return Counter((r.retailer, r.months_due) for r in lease_ledger(leases, t.lease_charges).collect())

    assert due(back) == due(t.leases)
    again = sync.reactivate_leases(back, roster)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, back.collect()))


def test_a_reactivated_lease_keeps_its_time_of_day(spark):
    gone = {"status": 0, "reason": sync.STALE_REASON}
    leases = [lease("A", "2025-01-31T08:30:00", disabled="2025-10-31T22:00:00", **gone),
              lease("B", "2025-01-31", disabled="2025-10-31", status=0, reason="other"),
              lease("C", "2025-01-31", disabled="2025-10-31", **gone), lease("C", "2025-01-30"),
              lease("D", "2025-01-31", disabled="2025-10-31", **gone), lease("E", "2025-01-31", **gone)]
    roster = spark.createDataFrame([(r, "P2", None, 30, 2) for r in "ABCE"],
                                   "retailer string, parent_retailer string, consolidate int, amount int, pos_count long")
    found = {(r.retailer, r.status): r for r in sync.reactivate_leases(table(spark, "leases", leases), roster).collect()}
    assert set(found) == {("A", 1), ("B", 0), ("C", 0), ("C", 1), ("D", 0), ("E", 1)}
    a = found["A", 1]
    assert (a.created_at, a.amount, a.parent_retailer, a.consolidate, a.disabled_at, a.disabled_reason) == (
        datetime(2025, 2, 28, 8, 30), 30, "P2", 0, None, None)
    assert found["E", 1].created_at == datetime(2025, 1, 31)


def test_loss_rates_follow_what_became_of_arrears(spark):
    # Made-up histories: on 2024-06-28 A and B owe three months beyond the current one, C one, D none.
    day = date(2024, 6, 28)
    leases = [lease("A", "2024-03-10"), lease("B", "2024-03-10"), lease("B", "2024-05-10"), lease("C", "2024-05-10"),
              lease("D", "2024-06-10"), lease("E", "2024-03-10", status=0, disabled="2024-06-01")]
    paid = [("A", "2024-06-29"), ("A", "2025-06-28"), ("A", "2025-06-29"), *[("C", "2024-07-01")] * 3]
    charges = spark.createDataFrame(
        [(f"{n}", r, 1, datetime.fromisoformat(t)) for n, (r, t) in enumerate(paid)],
        "charge_id string, retailer string, status int, charged_at timestamp_ntz")
    rates = provision.loss_rates(table(spark, "leases", leases), charges, [day])
    assert {r.bucket: r.loss_rate for r in rates.collect()} == {30: 0.0, 90: 4 / 6}
    assert provision.loss_rates(table(spark, "leases", leases), charges, []).count() == 0
