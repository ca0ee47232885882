"""Hand-worked cases of the ledger, report and aging rules (as-of 2025-07-29, rent 10.00)."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from posrent.operators import activity, ledger, reports
from tests.builders import charges, lease, table

AS_OF = datetime(2025, 7, 29, 22, 0)


def ledger_of(spark, leases, charge_rows=(), as_of=AS_OF):
    led = ledger.lease_ledger(table(spark, "leases", leases), table(spark, "lease_charges", list(charge_rows)), as_of)
    return {r["retailer"]: r for r in led.collect()}


def names(spark):
    return spark.createDataFrame([], "retailer string, name string, bank string")


def activity_empty(spark):
    return spark.createDataFrame([], "retailer string, payments decimal(28,2), chargebacks decimal(28,2), "
                                     "lease_debits decimal(28,2), max_payment decimal(18,2)")


def test_new_lease_owes_one_month(spark):
    row = ledger_of(spark, [lease("R1", "2025-07-29 09:00:00")])["R1"]
    assert row["start_date"] == date(2025, 6, 29)
    assert row["months_due"] == 1 and row["balance"] == Decimal("10.00")


def test_overpaid_goes_negative(spark):
    row = ledger_of(spark, [lease("R1", "2025-07-01 09:00:00")], charges("R1", 3))["R1"]
    assert row["months_due"] == -2 and row["balance"] == Decimal("-20.00")


def test_month_end_clamping_and_net_of_current_month(spark):
    leases = [lease("R1", "2025-03-31 09:00:00")]
    row = ledger_of(spark, leases, charges("R1", 1))["R1"]
    assert row["start_date"] == date(2025, 2, 28)
    assert row["months_due"] == 4
    assert row["due_month"] == date(2025, 3, 28)
    led = ledger.lease_ledger(table(spark, "leases", leases), table(spark, "lease_charges", charges("R1", 1)), AS_OF)
    rep = reports.delinquency_report(led, activity_empty(spark), names(spark)).collect()
    assert len(rep) == 1
    assert rep[0]["months_pending"] == 3 and rep[0]["balance"] == Decimal("30.00")
    assert rep[0]["due_month"] == "03/2025" and rep[0]["row_no"] == 1
    aged = reports.aging_buckets(reports.delinquency_report(led, activity_empty(spark), names(spark))).collect()
    assert aged[0]["bucket"] == 90 and aged[0]["sheet"] == "90 dias"


def test_month_boundary_counts_one(spark):
    row = ledger_of(spark, [lease("R1", "2025-01-31 09:00:00")], as_of=datetime(2025, 2, 1, 22))["R1"]
    assert row["months_due"] == 2


def test_inactive_report_does_not_subtract(spark):
    leases = [lease("R1", "2025-01-15 09:00:00", status=0, disabled="2025-04-02 10:00:00")]
    led = ledger.lease_ledger(table(spark, "leases", leases), table(spark, "lease_charges", charges("R1", 1)), AS_OF)
    rep = reports.inactive_report(led, names(spark)).collect()
    assert rep[0]["months_pending"] == 3 and rep[0]["balance"] == Decimal("30.00")
    assert rep[0]["status"] == "Inactivo" and rep[0]["end_date"] == date(2025, 4, 2)


def test_status_two_is_billed_but_never_reported(spark):
    leases = [lease("R1", "2025-04-15 09:00:00", status=2)]
    led = ledger.lease_ledger(table(spark, "leases", leases), table(spark, "lease_charges", []), AS_OF)
    assert reports.delinquency_report(led, activity_empty(spark), names(spark)).count() == 0
    assert reports.current_report(led, activity_empty(spark), names(spark)).count() == 0
    assert reports.inactive_report(led, names(spark)).count() == 0


@pytest.mark.parametrize("pending,bucket", [(-1, 90), (0, 90), (1, 30), (2, 60), (3, 90)])
def test_aging_buckets(spark, pending, bucket):
    df = spark.createDataFrame([(1, "R", pending, Decimal("1.00"))],
                               "row_no int, retailer string, months_pending int, balance decimal(29,2)")
    assert reports.aging_buckets(df).first()["bucket"] == bucket


def test_report_numbers_are_one_to_n_in_order(spark):
    leases = [lease(f"R{i}", f"2025-0{1 + i % 5}-1{i % 9} 09:00:00") for i in range(30)]
    led = ledger.lease_ledger(table(spark, "leases", leases).repartition(7), table(spark, "lease_charges", []), AS_OF)
    rep = reports.current_report(led, activity_empty(spark), names(spark)).union(
        reports.delinquency_report(led, activity_empty(spark), names(spark)))
    rows = reports.delinquency_report(led, activity_empty(spark), names(spark)).collect()
    nums = sorted(r["row_no"] for r in rows)
    assert nums == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r["row_no"])
    keys = [(r["months_pending"], r["retailer"]) for r in ordered]
    assert keys == sorted(keys)
    assert rep.count() == 30


def detail_of(spark, payment_rows, chargeback_rows, charge_rows):
    pays = table(spark, "payments", payment_rows)
    cbs = table(spark, "chargebacks", chargeback_rows)
    chs = table(spark, "lease_charges", charge_rows)
    return activity.payment_detail(pays, cbs, chs, date(2025, 6, 1), date(2025, 6, 30))


def payment(pid, amount=100, when="2025-06-10 10:00:00", post="250610", retailer="R1"):
    return {"payment_id": pid, "retailer": retailer, "amount": amount, "status": 0,
            "generated_at": datetime.fromisoformat(when), "post_date": post}


def chargeback(cid, pid, amount):
    return {"chargeback_id": cid, "payment_id": pid, "amount": amount, "registered_at": datetime(2025, 6, 20)}


def test_two_different_chargebacks_double_count(spark):
    detail = detail_of(spark, [payment(1)], [chargeback(1, 1, 5), chargeback(2, 1, 7)],
                       charges("R1", 1, payment_id=1))
    act = activity.payment_activity(detail).first()
    assert act["payments"] == Decimal("200.00") and act["chargebacks"] == Decimal("12.00")
    assert act["lease_debits"] == Decimal("20.00") and act["max_payment"] == Decimal("100.00")


def test_two_equal_chargebacks_collapse_and_double_debit(spark):
    detail = detail_of(spark, [payment(1)], [chargeback(1, 1, 5), chargeback(2, 1, 5)],
                       charges("R1", 1, payment_id=1))
    act = activity.payment_activity(detail).first()
    assert act["payments"] == Decimal("100.00") and act["chargebacks"] == Decimal("5.00")
    assert act["lease_debits"] == Decimal("20.00")


def test_repeated_payment_row_doubles_debit(spark):
    detail = detail_of(spark, [payment(1), payment(1)], [], charges("R1", 2, payment_id=1))
    row = detail.first()
    assert detail.count() == 1 and row["lease_debit"] == Decimal("40.00")


def test_posting_and_generation_must_both_fall_in_period(spark):
    late = payment(1, when="2025-06-30 10:00:00", post="250701")
    assert detail_of(spark, [late], [], []).count() == 0
    detail = activity.payment_detail(table(spark, "payments", [late]), table(spark, "chargebacks", []),
                                     table(spark, "lease_charges", []), date(2025, 7, 1), date(2025, 7, 31))
    assert detail.count() == 0


def test_range_across_century_is_empty(spark):
    pays = table(spark, "payments", [payment(1, when="1999-12-31 10:00:00", post="991231")])
    detail = activity.payment_detail(pays, table(spark, "chargebacks", []), table(spark, "lease_charges", []),
                                     date(1999, 12, 1), date(2000, 1, 31))
    assert detail.count() == 0


def test_no_python_udf_or_cartesian_in_report_plan(spark):
    leases = [lease("R1", "2025-03-31 09:00:00")]
    led = ledger.lease_ledger(table(spark, "leases", leases), table(spark, "lease_charges", []), AS_OF)
    plan = reports.delinquency_report(led, activity_empty(spark), names(spark))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
