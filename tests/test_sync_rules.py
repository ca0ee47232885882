"""Upsert, sweep, roster and debit rules on small tables built in the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from posrent.operators import billing, ledger, roster, sync
from posrent.sources import versions
from tests.builders import lease, table

AS_OF = datetime(2025, 7, 29, 22, 0)
ROSTER_SCHEMA = "retailer string, parent_retailer string, consolidate int, amount decimal(28,2), pos_count bigint"


def roster_df(spark, rows):
    return spark.createDataFrame([(r, p, c, Decimal(str(a)), n) for r, p, c, a, n in rows], ROSTER_SCHEMA)


def by_retailer(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["retailer"], []).append(r)
    return out


def test_disabled_lease_is_not_reactivated(spark):
    leases = table(spark, "leases", [lease("R1", "2024-01-01 00:00:00", status=0, disabled="2025-01-01 00:00:00",
                                           reason="old")])
    out = by_retailer(sync.sync_leases(leases, roster_df(spark, [("R1", "P9", 1, 50, 3)]), AS_OF))
    row = out["R1"][0]
    assert len(out["R1"]) == 1 and row["status"] == 0 and row["amount"] == Decimal("10.00")
    assert row["parent_retailer"] == "P1" and row["modified_at"] is None


def test_duplicate_roster_keys_greatest_parent_wins_and_insert_is_stamped(spark):
    leases = table(spark, "leases", [])
    out = sync.sync_leases(leases, roster_df(spark, [("R1", "P1", 1, 10, 1), ("R1", "P2", 0, 20, 2)]), AS_OF, "u")
    rows = out.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["parent_retailer"] == "P2" and r["amount"] == Decimal("20.00") and r["pos_count"] == 2
    assert r["status"] == 1 and r["alerts"] == 0 and r["created_by"] == "u" and r["modified_by"] == "u"
    assert r["created_at"] == AS_OF and r["modified_at"] == AS_OF and r["disabled_at"] is None


def test_overflowing_row_is_rejected_then_swept_unless_touched(spark):
    leases = table(spark, "leases", [lease("R1", "2024-01-01 00:00:00", modified="2025-07-28 10:00:00"),
                                     lease("R2", "2024-01-01 00:00:00", modified="2025-07-28 10:00:00")])
    day = roster_df(spark, [("R1", "P1", 1, 10 ** 16, 1), ("R2", "P1", 1, 30, 2)])
    assert roster.sync_rejects(day).count() == 1
    summary = sync.sync_summary(day).first()
    assert (summary["processed"], summary["total"]) == (1, 2)
    out = by_retailer(sync.disable_stale(sync.sync_leases(leases, day, AS_OF), AS_OF))
    assert out["R1"][0]["status"] == 0 and out["R1"][0]["disabled_reason"] == sync.STALE_REASON
    assert out["R2"][0]["status"] == 1 and out["R2"][0]["amount"] == Decimal("30.00")


def test_sweep_spares_leases_of_rejected_roster_rows_on_request(spark):
    leases = table(spark, "leases", [lease("R1", "2024-01-01 00:00:00"), lease("R2", "2024-01-01 00:00:00"),
                                     lease(None, "2024-01-01 00:00:00")])
    day = roster_df(spark, [("R1", "P1", 1, 10 ** 16, 1), ("R1", "P2", 1, 10 ** 16, 1), (None, "P1", 1, 10 ** 16, 1)])
    out = sync.disable_stale(leases, AS_OF, protect=roster.sync_rejects(day)).collect()
    assert sorted((r["retailer"] or "", r["status"]) for r in out) == [("", 0), ("R1", 1), ("R2", 0)]


def test_empty_roster_disables_every_untouched_active_lease(spark):
    leases = table(spark, "leases", [lease("R1", "2024-01-01 00:00:00", modified="2025-07-28 10:00:00"),
                                     lease("R2", "2024-01-01 00:00:00", modified="2025-07-29 08:00:00"),
                                     lease("R3", "2025-07-28 00:00:00"), lease("R4", "2025-07-29 01:00:00")])
    swept = by_retailer(sync.disable_stale(sync.sync_leases(leases, roster_df(spark, []), AS_OF), AS_OF))
    assert {k: v[0]["status"] for k, v in swept.items()} == {"R1": 0, "R2": 1, "R3": 0, "R4": 1}
    again = by_retailer(sync.disable_stale(sync.disable_stale(leases, AS_OF), AS_OF))
    assert {k: v[0]["status"] for k, v in again.items()} == {"R1": 0, "R2": 1, "R3": 0, "R4": 1}


def test_upsert_twice_is_stable_and_repeated_rows_all_change(spark):
    leases = table(spark, "leases", [lease("R1", "2024-01-01 00:00:00")] * 2)
    day = roster_df(spark, [("R1", "P5", 2, 15, 4), ("R9", "P5", None, 5, 1)])
    once = sync.sync_leases(leases, day, AS_OF)
    twice = sync.sync_leases(once, day, AS_OF)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    rows = by_retailer(once)
    assert len(rows["R1"]) == 2 and all(r["amount"] == Decimal("15.00") for r in rows["R1"])
    assert rows["R9"][0]["consolidate"] == 0


def test_billable_terminal_start_is_strict(spark):
    midnight = datetime(2025, 7, 29, 0, 0)
    terms = table(spark, "terminals", [
        {"terminal_id": 1, "terminal": "T1", "business_id": 1, "lease_amount": 5, "status": "0",
         "started_at": midnight, "started_at_alt": None},
        {"terminal_id": 2, "terminal": "T2", "business_id": 1, "lease_amount": 7, "status": "0",
         "started_at": midnight, "started_at_alt": datetime(2025, 7, 28, 12)},
        {"terminal_id": 3, "terminal": None, "business_id": 1, "lease_amount": 9, "status": "0",
         "started_at": datetime(2025, 1, 1), "started_at_alt": None},
        {"terminal_id": 4, "terminal": "T4", "business_id": 1, "lease_amount": 9, "status": "0 ",
         "started_at": datetime(2025, 1, 1), "started_at_alt": None},
    ])
    biz = table(spark, "businesses", [{"business_id": 1, "retailer": "R1", "affiliation_id": 1, "consolidate": None}])
    aff = table(spark, "affiliations", [{"affiliation_id": 1, "parent_retailer": "P1"}])
    row = roster.lease_roster(terms, biz, aff, date(2025, 7, 29)).first()
    assert row["amount"] == Decimal("16.00") and row["pos_count"] == 1 and row["consolidate"] is None


def test_primary_account_ties_and_nulls(spark):
    accounts = table(spark, "bank_accounts", [{"account_id": i, "account_number": f"A{i}", "status": 1}
                                              for i in range(1, 7)])
    links = table(spark, "account_links", [
        {"affiliation_id": 1, "account_id": 1, "status": 1, "percentage": None},
        {"affiliation_id": 1, "account_id": 2, "status": 1, "percentage": 50},
        {"affiliation_id": 1, "account_id": 3, "status": 1, "percentage": 50},
        {"affiliation_id": 2, "account_id": 5, "status": 1, "percentage": None},
        {"affiliation_id": 2, "account_id": 4, "status": 1, "percentage": None},
        {"affiliation_id": 2, "account_id": 4, "status": 1, "percentage": None},
    ])
    best = {r["affiliation_id"]: r["account_id"] for r in billing.primary_account(links, accounts).collect()}
    assert best == {1: 2, 2: 4}


def test_debit_candidate_dedup_before_fill(spark):
    leases = table(spark, "leases", [lease("R1", "2025-01-15 09:00:00")])
    led = ledger.lease_ledger(leases, table(spark, "lease_charges", []), AS_OF)
    pays = table(spark, "payments", [{"payment_id": 7, "retailer": "R1", "amount": 3, "status": 0,
                                      "generated_at": datetime(2025, 6, 1), "post_date": "250601"}])
    notes = table(spark, "payment_notices", [{"payment_id": 7, "generated_at": datetime(2025, 7, 29, 8)},
                                             {"payment_id": 7, "generated_at": datetime(2025, 7, 29, 9)}])
    lookup = billing.billing_lookup(
        table(spark, "businesses", [{"business_id": 1, "retailer": "R1", "affiliation_id": 1}]),
        table(spark, "affiliations", [{"affiliation_id": 1, "parent_retailer": "P1", "institution_id": 1}]),
        table(spark, "institutions", [{"institution_id": 1, "name": "Bank", "abbreviation": None}]),
        table(spark, "account_links", []), table(spark, "bank_accounts", []))
    rows = billing.debit_candidates(led, pays, notes, lookup, date(2025, 7, 29)).collect()
    assert len(rows) == 1
    assert rows[0]["bank"] == "" and rows[0]["memo"] is None and rows[0]["account_number"] == ""


def test_versions_are_never_overwritten(spark, tmp_path):
    leases = table(spark, "leases", [lease("R1", "2025-01-15 09:00:00")])
    root = str(tmp_path / "state")
    back = versions.write_lease_state(leases, root, date(2025, 7, 29))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, leases.collect()))
    with pytest.raises(versions.VersionExists):
        versions.write_lease_state(leases, root, date(2025, 7, 29))


def test_key_folding_for_case_insensitive_sources(spark):
    from posrent.sources.tables import conform
    from posrent.sources.schemas import TABLE_SCHEMAS
    raw = table(spark, "leases", [lease("r1  ", "2025-01-01 00:00:00")])
    assert conform(raw, TABLE_SCHEMAS["leases"], "leases").first()["retailer"] == "r1  "
    assert conform(raw, TABLE_SCHEMAS["leases"], "leases", ("retailer",)).first()["retailer"] == "R1"


def test_conform_rejects_missing_or_narrowing_columns(spark):
    from posrent.sources.tables import SchemaMismatch, conform
    from posrent.sources.schemas import TABLE_SCHEMAS
    raw = table(spark, "leases", [lease("R1", "2025-01-01 00:00:00")])
    with pytest.raises(SchemaMismatch):
        conform(raw.drop("amount"), TABLE_SCHEMAS["leases"], "leases")
    with pytest.raises(SchemaMismatch):
        conform(raw.withColumn("status", raw["status"].cast("string")), TABLE_SCHEMAS["leases"], "leases")
    widened = conform(raw.withColumn("status", raw["status"].cast("smallint")), TABLE_SCHEMAS["leases"], "leases")
    assert widened.schema["status"].dataType.simpleString() == "int"
