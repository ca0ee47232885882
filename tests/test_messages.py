"""Report gate, modes, subjects, recipients and payload decoding."""

from datetime import datetime

import pytest

from posrent.functions.payloads import decode_payloads
from posrent.operators import outbox, recipients
from tests.builders import table


def plan(spark, as_of, mode, advance, skip, n):
    runs = outbox.run_settings(spark, 1, [as_of], modes=(mode,), advances=(advance,), skips=(skip,))
    counts = spark.createDataFrame([(as_of.strftime("%Y-%m"), n)], "month string, delinquent_rows bigint")
    return outbox.report_plan(runs, counts).first()


@pytest.mark.parametrize("day", [datetime(2025, 7, 29, 22), datetime(2025, 2, 26, 22), datetime(2024, 2, 27, 22)])
def test_advance_two_fires_two_days_before_month_end(spark, day):
    assert plan(spark, day, "Force", 2, False, 0)["due"]


@pytest.mark.parametrize("advance", [-5, 500])
def test_impossible_advances_never_fire(spark, advance):
    p = plan(spark, datetime(2025, 7, 29, 22), "Force", advance, False, 3)
    assert not p["due"] and p["kind"] == "none"


@pytest.mark.parametrize("mode,n,delinquency,inactive,kind", [
    ("Force", 0, True, True, "normal"),
    ("Flexible", 3, True, True, "normal"),
    ("Flexible", 0, False, True, "info"),
    ("Strict", 3, False, True, "normal"),
    ("None", 3, False, False, "none"),
])
def test_mode_table(spark, mode, n, delinquency, inactive, kind):
    p = plan(spark, datetime(2025, 7, 29, 22), mode, 2, False, n)
    assert (p["delinquency_outputs"], p["inactive_output"], p["kind"]) == (delinquency, inactive, kind)


def destinations(spark, emails):
    # Made-up addresses for the test.
    return table(spark, "destinations", [
        {"destination_id": i, "employee_id": i, "email": e, "employee_status": 1, "system_id": 1, "type_id": t,
         "status": 1} for i, (e, t) in enumerate(emails)])


def test_blank_addresses_mean_no_message(spark):
    dest = destinations(spark, [(None, 1), (" ", 1), ("\t", 1), ("", 1)])
    p = outbox.run_settings(spark, 1, [datetime(2025, 7, 29, 22)], modes=("Force",), advances=(2,), skips=(False,))
    planned = outbox.report_plan(p, spark.createDataFrame([("2025-07", 1)], "month string, delinquent_rows bigint"))
    out = outbox.notification_outbox(planned, recipients.recipients(dest, 1, 1), recipients.recipients(dest, 1, 2))
    assert out.count() == 0


def test_messages_keep_addresses_as_stored_and_errors_win(spark):
    dest = destinations(spark, [("b@x.org", 1), ("A@X.org ", 1), ("b@x.org", 1), ("ops@x.org", 2)])
    p = outbox.run_settings(spark, 1, [datetime(2025, 7, 29, 22)], modes=("Flexible",), advances=(2,), skips=(False,))
    planned = outbox.report_plan(p, spark.createDataFrame([("2025-07", 0)], "month string, delinquent_rows bigint"))
    msg = outbox.notification_outbox(planned, recipients.recipients(dest, 1, 1),
                                     recipients.recipients(dest, 1, 2)).first()
    assert msg["kind"] == "info" and msg["subject"] == f"[INFO] {outbox.BASE_SUBJECT} - Sin Morosidad"
    assert msg["recipients"] == ["A@X.org ", "b@x.org", "b@x.org"] and msg["outputs"] == ["inactive_export"]
    err = outbox.notification_outbox(planned, recipients.recipients(dest, 1, 1), recipients.recipients(dest, 1, 2),
                                     error="boom").first()
    assert err["kind"] == "error" and err["subject"] == f"[ERROR] {outbox.BASE_SUBJECT}"
    assert err["recipients"] == ["ops@x.org"] and err["outputs"] == [] and err["error"] == "boom"


def test_payload_decoding(spark):
    df = spark.createDataFrame([("0x89504E470D0A1A0A",), ("0x89504E47D",), ("0xzz",), ("iVBORw",), ("iVBORw==",),
                                ("",), (None,), ("iVBO Rw==",)], "payload string")
    got = [r["decoded"] for r in decode_payloads(df, "payload").collect()]
    assert got[0] == bytes.fromhex("89504E470D0A1A0A")
    assert got[1] == bytes.fromhex("089504E47D")
    assert got[2] == b"" and got[3] == b""
    assert got[4] == bytes.fromhex("89504E47")
    assert got[5] is None and got[6] is None
    assert got[7] == bytes.fromhex("89504E47")
    raw = spark.createDataFrame([(bytes.fromhex("89504E47"),)], "payload binary")
    assert decode_payloads(raw, "payload").first()["decoded"] == bytes.fromhex("89504E47")
