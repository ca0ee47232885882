"""Runs that stopped while writing finish with the same table as unbroken ones."""

from datetime import date, datetime

from posrent.operators import exports
from posrent.plans import monthly, replay
from posrent.session import path_exists, run_folder
from posrent.sources import versions
from posrent.sources.attempts import complete_attempts
from posrent.sources.tables import LeaseTables
from posrent.streaming.common import read_batches, write_batch

from .compare import spark_rows


def leave_half_written(df, folder):
    """What a stopped write leaves: rows, but no mark that it ended."""
    df.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{folder}/attempt=stopped")


def test_replay_and_alert_cycles_resume(spark, sf001):
    t = LeaseTables(spark, sf001)
    first, last = date(2025, 11, 27), date(2025, 11, 28)
    whole = replay.sync_replay(t, run_folder(spark, "whole"), first, last)
    broken = run_folder(spark, "broken")
    replay.sync_replay(t, broken, first, first)
    leave_half_written(t.leases, versions.version_path(broken, last))
    resumed = replay.sync_replay(t, broken, first, last)
    assert spark_rows(resumed) == spark_rows(whole)
    assert replay.daily_states(broken, spark).select("day").distinct().count() == 3

    whole = replay.alert_escalation(t, run_folder(spark, "whole"), cycles=2)
    leave_half_written(t.leases, f"{broken}/alert_state/cycle=1")
    assert spark_rows(replay.alert_escalation(t, broken, cycles=2)) == spark_rows(whole)


def test_half_written_stream_batches_are_not_read(spark):
    sink = run_folder(spark, "sink")
    rows = spark.range(10)
    leave_half_written(rows, f"{sink}/batch=0")
    assert read_batches(spark, sink, rows.schema).count() == 0
    for _ in range(2):
        write_batch(rows, sink, 0)
    assert len(complete_attempts(spark, sink)) == 1 and read_batches(spark, sink, rows.schema).count() == 10


def test_exports_keep_line_breaks_quotes_and_backslashes(spark, sf001):
    # Invented merchant names with characters that CSV treats specially.
    t = LeaseTables(spark, sf001)
    delinquent, inactive = monthly.monthly_reports(t, t.leases)
    for report, write, read in (
            (delinquent, exports.write_delinquency_export, exports.read_delinquency_export),
            (inactive, exports.write_inactive_export, exports.read_inactive_export)):
        odd = spark.createDataFrame(
            [r.asDict() | {"name": ['a\nb', 'say "x", y', "back\\slash\\", '"'][n % 4]}
             for n, r in enumerate(report.orderBy("row_no").collect())], report.schema)
        path = run_folder(spark, "export")
        write(odd, path)
        found = read(spark, path, report.schema)
        assert sorted((r.row_no, r.name) for r in found.collect()) == sorted(
            (r.row_no, r.name) for r in odd.collect()) != []


def test_nothing_is_written_when_no_report_is_due(spark, sf001):
    t = LeaseTables(spark, sf001)
    folder = run_folder(spark, "monthly")
    found = monthly.monthly_cycle(t, t.leases, folder, datetime(2025, 11, 12, 22))
    assert found.count() == 0 and not path_exists(spark, folder)
