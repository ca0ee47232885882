"""The state of streamed notices: what it keeps, and what it forgets."""

import uuid
from datetime import date, datetime

from posrent.functions.dates import days_in_range
from posrent.operators import billing, ledger
from posrent.session import checkpoint_root
from posrent.sources.schemas import TABLE_SCHEMAS
from posrent.streaming.common import batch_writer, read_batches, run_to_completion
from posrent.streaming.feeds import noticed_pairs, stream_debit_candidates

from .builders import charges, lease, table


def test_days_behind_the_lateness_are_forgotten(spark):
    root = f"{checkpoint_root(spark)}/tests/notices/{uuid.uuid4().hex}"
    held = []

    def deliver(rows):
        table(spark, "payment_notices", [{"payment_id": p, "generated_at": datetime.fromisoformat(at)} for p, at in rows]) \
            .coalesce(1).write.mode("append").parquet(f"{root}/feed")
        feed = spark.readStream.schema(TABLE_SCHEMAS["payment_notices"]).parquet(f"{root}/feed")
        pairs = noticed_pairs(feed, date(2025, 1, 1), date(2025, 12, 31), "10 days")
        query = run_to_completion(pairs.writeStream.foreachBatch(batch_writer(f"{root}/sink")), f"{root}/checkpoint")
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])

    deliver([(n, "2025-03-01T09:00:00") for n in range(50)] + [(1, "2025-03-01T18:00:00")])
    deliver([(2, "2025-03-01T20:00:00"), (3, "2025-03-09T08:00:00")])  # one again, one new
    deliver([(4, "2025-06-01T08:00:00")])
    deliver([(5, "2025-06-02T08:00:00"), (6, "2025-03-01T08:00:00")])  # the second is months late
    found = read_batches(spark, f"{root}/sink", "payment_id long, day date").collect()
    want = {(n, date(2025, 3, 1)) for n in range(50)} | {
        (3, date(2025, 3, 9)), (4, date(2025, 6, 1)), (5, date(2025, 6, 2))}
    assert len(found) == len(want) and {(r.payment_id, r.day) for r in found} == want
    assert held[1] == 51 and held[-1] == 2


def test_tables_are_looked_up_only_for_new_notices(spark, monkeypatch):
    root = f"{checkpoint_root(spark)}/tests/candidates/{uuid.uuid4().hex}"
    first, last, by_day, looked_up = date(2025, 11, 1), date(2025, 11, 30), billing.debit_candidates_by_day, []
    leases = table(spark, "leases", [lease("R", "2025-01-05"), lease("R", "2025-01-05"), lease(None, "2025-01-05"),
                                     lease("PAID", "2025-11-05")])
    paid = table(spark, "lease_charges", charges("PAID", 3))
    payments = table(spark, "payments", [{"payment_id": n, "retailer": r, "status": 0}
                                         for n, r in ((1, "R"), (1, "R"), (2, "R"), (3, None), (4, "PAID"))])
    lookup = billing.billing_lookup(*[table(spark, name, []) for name in (
        "businesses", "affiliations", "institutions", "account_links", "bank_accounts")])
    monkeypatch.setattr(billing, "debit_candidates_by_day", lambda *a: looked_up.append(a) or by_day(*a))

    def deliver(rows):
        notices = table(spark, "payment_notices", [
            {"payment_id": p, "generated_at": at and datetime.fromisoformat(at)} for p, at in rows])
        notices.coalesce(1).write.mode("append").parquet(f"{root}/feed")
        found = stream_debit_candidates(spark, f"{root}/feed", leases, paid, payments, lookup, f"{root}/sink",
                                        f"{root}/checkpoint", first, last)
        return sorted(map(repr, found.collect()))

    assert deliver([(1, "2025-10-03T09:00:00"), (1, None)]) == [] == looked_up
    assert len(deliver([(n, "2025-11-03T09:00:00") for n in (1, 1, 2, 3, 4, 5)])) == 2 and len(looked_up) == 1
    found = deliver([(1, "2025-11-03T18:00:00"), (1, "2025-11-20T09:00:00")])  # one again, one new
    assert len(looked_up) == 2
    ledgers = ledger.monthly_ledgers(leases, paid, days_in_range(first, last))
    wanted = by_day(ledgers, payments, spark.read.parquet(f"{root}/feed"), lookup, first, last)
    assert found == sorted(map(repr, wanted.collect())) and len(found) == 3
