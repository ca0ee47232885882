"""Debit outcomes against a row-by-row computation in Python, and hand-worked cases."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from posrent import jobs
from posrent.operators import billing
from posrent.sources.tables import LeaseTables
from tests.builders import table


def _expected(candidates, charge_rows):
    """Outcome per candidate row, computed charge by charge."""
    distinct = {r["charge_id"]: r for r in charge_rows
                if r["status"] == 1 and r["payment_id"] is not None}
    by_payment = {}
    for r in distinct.values():
        by_payment.setdefault((r["retailer"], r["payment_id"]), []).append(r)
    out = Counter()
    for c in candidates:
        rows = by_payment.get((c["retailer"], c["payment_id"]), [])
        dates = [r["charged_at"].date() for r in rows if r["charged_at"] is not None]
        after = [d for d in dates if d >= c["day"]]
        first = min(after) if after else None
        outcome = "collected" if after else ("collected_before" if dates else "not_collected")
        amount = sum((r["amount"] for r in rows if r["amount"] is not None), Decimal(0))
        out[(c["day"], c["retailer"], c["payment_id"], c["bank"], outcome, first,
             (first - c["day"]).days if first else None, len(rows), amount)] += 1
    return out


def _got(df):
    return Counter((r["day"], r["retailer"], r["payment_id"], r["bank"], r["outcome"], r["collected_on"],
                    r["lag_days"], r["charges"], r["collected_amount"]) for r in df.collect())


def test_outcomes_match_python_on_samples(spark, sf001, odd):
    for root in (sf001, odd):
        t = LeaseTables(spark, root)
        candidates = jobs._candidates_history(t).cache()
        got = billing.debit_outcomes(candidates, t.lease_charges)
        assert _got(got) == _expected(candidates.collect(), t.lease_charges.collect())
        candidates.unpersist()


def test_outcome_rules_by_hand(spark):
    candidates = spark.createDataFrame(
        [(date(2025, 11, 10), "R1", 1, "B1", Decimal("20.00")),
         (date(2025, 11, 12), "R1", 1, "B1", Decimal("20.00")),
         (date(2025, 11, 10), "R2", 2, "B2", Decimal("5.00")),
         (date(2025, 11, 10), "R3", 3, None, Decimal("5.00"))],
        "day date, retailer string, payment_id bigint, bank string, balance decimal(29,2)")
    charges = table(spark, "lease_charges", [
        # Two copies of one charge on the candidate day itself.
        {"charge_id": 1, "retailer": "R1", "payment_id": 1, "amount": 10, "status": 1,
         "charged_at": datetime(2025, 11, 10, 9)},
        {"charge_id": 1, "retailer": "R1", "payment_id": 1, "amount": 10, "status": 1,
         "charged_at": datetime(2025, 11, 10, 9)},
        {"charge_id": 2, "retailer": "R1", "payment_id": 1, "amount": 10, "status": 1,
         "charged_at": datetime(2025, 11, 14)},
        # Not collected, and a charge naming no payment: neither counts.
        {"charge_id": 3, "retailer": "R1", "payment_id": 1, "amount": 99, "status": 0,
         "charged_at": datetime(2025, 11, 11)},
        {"charge_id": 4, "retailer": "R1", "payment_id": None, "amount": 99, "status": 1,
         "charged_at": datetime(2025, 11, 11)},
        # Collected only before the candidate day, plus one with no date.
        {"charge_id": 5, "retailer": "R2", "payment_id": 2, "amount": 7, "status": 1,
         "charged_at": datetime(2025, 11, 1)},
        {"charge_id": 6, "retailer": "R2", "payment_id": 2, "amount": 3, "status": 1, "charged_at": None},
        # Same payment id under another merchant does not match R3.
        {"charge_id": 7, "retailer": "R9", "payment_id": 3, "amount": 1, "status": 1,
         "charged_at": datetime(2025, 11, 20)},
    ])
    rows = {(r["day"], r["retailer"]): r for r in billing.debit_outcomes(candidates, charges).collect()}
    first = rows[(date(2025, 11, 10), "R1")]
    assert (first["outcome"], first["collected_on"], first["lag_days"], first["charges"],
            first["collected_amount"]) == ("collected", date(2025, 11, 10), 0, 2, Decimal("20.00"))
    second = rows[(date(2025, 11, 12), "R1")]
    assert (second["outcome"], second["collected_on"], second["lag_days"]) == ("collected", date(2025, 11, 14), 2)
    before = rows[(date(2025, 11, 10), "R2")]
    assert (before["outcome"], before["collected_on"], before["charges"], before["collected_amount"]) == (
        "collected_before", None, 2, Decimal("10.00"))
    none = rows[(date(2025, 11, 10), "R3")]
    assert (none["outcome"], none["charges"], none["collected_amount"]) == ("not_collected", 0, Decimal("0.00"))
    rate = {(r["day"], r["bank"]): r for r in billing.debit_hit_rate(billing.debit_outcomes(candidates, charges))
            .collect()}
    assert (rate[(date(2025, 11, 10), "B1")]["candidates"], rate[(date(2025, 11, 10), "B1")]["hit_rate"]) == (1, 1.0)
    assert rate[(date(2025, 11, 10), "B2")]["hit_rate"] == 0.0
