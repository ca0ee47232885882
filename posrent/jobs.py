"""Runnable jobs: each reads the source tables under a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per
table. Parameters take their documented defaults: the run of 2025-11-28 at
22:00, whose activity period is October 2025.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrent.defaults import AS_OF, PERIOD_END, PERIOD_START, REPORT_DAY, SYNC_USER
from posrent.functions.dates import days_in_range, previous_month, report_days, sync_time
from posrent.operators import (
    activity,
    audits,
    billing,
    closing,
    collection,
    exports,
    forecast,
    ledger,
    merchant_groups,
    outbox,
    provision,
    reports,
    risk,
    roster,
    sketches,
    statements,
    sync,
)
from posrent.operators import recipients as recipients_op
from posrent.plans import collection as collection_plan
from posrent.plans import cycle, daily, monthly, replay, usage
from posrent.session import run_folder
from posrent.sources import payment_feed, profile, versions
from posrent.sources.attempts import write_attempt
from posrent.sources.tables import LeaseTables


def _tables(spark: SparkSession, data_dir: str) -> LeaseTables:
    return LeaseTables(spark, data_dir)


def _ledger(t: LeaseTables, as_of=AS_OF) -> DataFrame:
    return ledger.lease_ledger(t.leases, t.lease_charges, as_of)


def _activity(t: LeaseTables, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    return activity.payment_activity(activity.payment_detail(t.payments, t.chargebacks, t.lease_charges, start, end))


def _names(t: LeaseTables) -> DataFrame:
    return reports.merchant_names(t.businesses, t.affiliations, t.institutions)


def lease_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months due, balance and first unpaid month per lease at the default run time."""
    return _ledger(_tables(spark, data_dir))


def payment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """October's paid payments with chargeback and summed rent debit, fan-out kept."""
    t = _tables(spark, data_dir)
    return activity.payment_detail(t.payments, t.chargebacks, t.lease_charges)


def payment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """October's per-merchant payment, chargeback and rent-debit totals."""
    return _activity(_tables(spark, data_dir))


def delinquency_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Active merchants owing more than one month, with last month's activity."""
    t = _tables(spark, data_dir)
    start, end = previous_month(as_of)
    return reports.delinquency_report(_ledger(t, as_of), _activity(t, start, end), _names(t))


def current_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active merchants owing less than two months, in the delinquency report's columns."""
    t = _tables(spark, data_dir)
    start, end = previous_month(AS_OF)
    return reports.current_report(_ledger(t), _activity(t, start, end), _names(t))


def inactive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disabled leases with the balance accrued up to their disable date."""
    t = _tables(spark, data_dir)
    return reports.inactive_report(_ledger(t), _names(t))


def aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delinquency report row placed in the 30, 60 or 90+ day bucket."""
    return reports.aging_buckets(delinquency_report(spark, data_dir))


def delinquency_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquent merchant count and balance per bank and aging bucket."""
    return reports.delinquency_by_bank(delinquency_report(spark, data_dir))


def bank_receivables_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank: active leases, rent billed, balance owed and delinquent count."""
    t = _tables(spark, data_dir)
    return reports.bank_receivables_summary(_ledger(t), _names(t))


def overpaid_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leases with negative months due and the credit it represents."""
    return ledger.overpaid_leases(_ledger(_tables(spark, data_dir)))


def billing_parent_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivable totals per billing parent across its active leases."""
    return ledger.billing_parent_balances(_ledger(_tables(spark, data_dir)))


def lease_vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lease counts, delinquency and balance by creation month."""
    t = _tables(spark, data_dir)
    return ledger.lease_vintage_delinquency(t.leases, t.lease_charges)


def chargeback_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments October's detail counts more than once, or with several chargebacks."""
    t = _tables(spark, data_dir)
    detail = activity.payment_detail(t.payments, t.chargebacks, t.lease_charges)
    return activity.chargeback_fanout_audit(detail, t.chargebacks)


# ---------------------------------------------------------------- roster and sync

def _roster(t: LeaseTables, day=REPORT_DAY) -> DataFrame:
    return roster.lease_roster(t.terminals, t.businesses, t.affiliations, day)


def lease_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rent and billable terminal count per merchant and parent on 2025-11-28."""
    return _roster(_tables(spark, data_dir))


def sync_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows whose rent overflows decimal(18,2), with the reason."""
    return roster.sync_rejects(_roster(_tables(spark, data_dir)))


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed and total roster row counts of the day's sync."""
    return sync.sync_summary(_roster(_tables(spark, data_dir)))


def sync_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lease table after the day's upsert, written as a new version and read back."""
    t = _tables(spark, data_dir)
    updated = sync.sync_leases(t.leases, _roster(t), AS_OF, SYNC_USER)
    return versions.write_lease_state(updated, run_folder(spark, "sync_leases"), REPORT_DAY)


def disable_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lease table after the sweep of leases not touched that day, written as a new version."""
    swept = sync.disable_stale(_tables(spark, data_dir).leases, AS_OF)
    return versions.write_lease_state(swept, run_folder(spark, "disable_stale"), REPORT_DAY)


def reactivate_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lease table with swept leases brought back whose merchant is in the roster of 2025-11-28, as a new version."""
    t = _tables(spark, data_dir)
    return versions.write_lease_state(sync.reactivate_leases(t.leases, _roster(t)),
                                      run_folder(spark, "reactivate_leases"), REPORT_DAY)


def sync_sparing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lease table after the day's upsert and sweep, without disabling merchants whose roster row was rejected."""
    return daily.sync_sparing_rejects(_tables(spark, data_dir), run_folder(spark, "sync_sparing_rejects"), AS_OF)


def sync_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the day's sync did to each merchant."""
    t = _tables(spark, data_dir)
    return sync.sync_outcomes(t.leases, _roster(t), AS_OF, SYNC_USER)


def roster_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants appearing more than once in the day's roster, with the winner."""
    return roster.roster_duplicates(_roster(_tables(spark, data_dir)))


def reactivation_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disabled merchants back in the roster that the sync cannot reactivate."""
    t = _tables(spark, data_dir)
    return sync.reactivation_blocked(t.leases, _roster(t))


def rent_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active leases whose stored rent or terminal count differs from the roster."""
    t = _tables(spark, data_dir)
    return sync.rent_drift(t.leases, _roster(t))


def orphan_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals dropped from the roster because their outlet or parent is missing."""
    t = _tables(spark, data_dir)
    return roster.orphan_terminals(t.terminals, t.businesses, t.affiliations)


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day roster growth per merchant and parent, 2025-11-01..28."""
    t = _tables(spark, data_dir)
    return roster.roster_changes(t.terminals, t.businesses, t.affiliations, date(2025, 11, 1), date(2025, 11, 28))


def write_lease_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lease table persisted as the version of 2025-11-28 and read back."""
    t = _tables(spark, data_dir)
    return versions.write_lease_state(t.leases, run_folder(spark, "write_lease_state"), REPORT_DAY)


# ---------------------------------------------------------------- alerts

def increment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leases with one more alert where the merchant owes more than one month."""
    t = _tables(spark, data_dir)
    return sync.increment_alerts(t.leases, _ledger(t))


def disable_over_alerted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leases with more than three alerts disabled."""
    return sync.disable_over_alerted(_tables(spark, data_dir).leases, AS_OF, 3)


# ---------------------------------------------------------------- billing

def _lookup(t: LeaseTables) -> DataFrame:
    return billing.billing_lookup(t.businesses, t.affiliations, t.institutions, t.account_links, t.bank_accounts)


def primary_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per affiliation, the active account actively linked with the highest share."""
    t = _tables(spark, data_dir)
    return billing.primary_account(t.account_links, t.bank_accounts)


def affiliations_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent merchants with no usable debit account, and why."""
    t = _tables(spark, data_dir)
    return billing.affiliations_without_account(t.affiliations, t.account_links, t.bank_accounts)


def debit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that can be debited for rent on 2025-11-28."""
    t = _tables(spark, data_dir)
    return billing.debit_candidates(_ledger(t), t.payments, t.payment_notices, _lookup(t), REPORT_DAY)


def connected_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent merchants tied by shared bank accounts, with what their group owes."""
    t = _tables(spark, data_dir)
    led = ledger.lease_ledger(t.leases, t.lease_charges, AS_OF, keep=("parent_retailer",))
    return merchant_groups.connected_merchants(t.affiliations, t.account_links, led)


# ---------------------------------------------------------------- collected rent

def collect_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments that rent was taken from on 2025-11-01..28, with the new charges written beside."""
    t = _tables(spark, data_dir)
    folder = run_folder(spark, "collect_rent")
    return collection_plan.collect_rent(t, folder, date(2025, 11, 1), date(2025, 11, 28)).collected


def rent_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lease and month: the charge that paid it and how late, or that it is open."""
    t = _tables(spark, data_dir)
    return collection.rent_settlement(_ledger(t), t.lease_charges)


def rent_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected rent charges as balanced entries on each bank's ledger accounts."""
    t = _tables(spark, data_dir)
    return collection.rent_journal(t.lease_charges, t.businesses, t.affiliations, t.institutions)


def refund_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent charged beyond the end of closed leases, to give back; the new charge table is written beside."""
    t = _tables(spark, data_dir)
    folder = run_folder(spark, "refund_rent")
    judged = spark.read.parquet(write_attempt(closing.charges_to_refund(t.leases, t.lease_charges), f"{folder}/judged"))
    write_attempt(closing.refunded_charges(t.lease_charges, judged), f"{folder}/lease_charges")
    write_attempt(closing.differing_leases(t.leases), f"{folder}/conflicts")
    return closing.refund_rent(judged, t.businesses, billing.primary_account(t.account_links, t.bank_accounts))


def receivables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent receivable per bank, carried from month to month up to November 2025."""
    t = _tables(spark, data_dir)
    write_attempt(closing.differing_leases(t.leases), f"{run_folder(spark, 'receivables_rollforward')}/conflicts")
    return closing.receivables_rollforward(t.leases, t.lease_charges, t.businesses, t.affiliations, t.institutions)


def uncollectable_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue rent on 2025-11-28 per bank and aging bucket, with the loss to expect by what became of past arrears."""
    t = _tables(spark, data_dir)
    a_year_old = report_days(_first_month(t), date(2024, 11, 1), advance_days=2)
    return provision.uncollectable_provision(delinquency_by_bank(spark, data_dir),
                                             provision.loss_rates(t.leases, t.lease_charges, a_year_old))


# ---------------------------------------------------------------- audits and statements

def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids delivered more than once, and whether the copies agree."""
    return audits.duplicate_payments(_tables(spark, data_dir).payments)


def period_mismatch_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """October payments in by generation day or posting text, but not both."""
    return audits.period_mismatch_payments(_tables(spark, data_dir).payments)


def notice_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notice counts and lag per payment month."""
    t = _tables(spark, data_dir)
    return audits.notice_latency(t.payments, t.payment_notices)


def orphan_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent debits naming a missing payment or another merchant's payment."""
    t = _tables(spark, data_dir)
    return audits.orphan_charges(t.lease_charges, t.payments)


def payments_without_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid payments no notice dates."""
    t = _tables(spark, data_dir)
    return audits.payments_without_notice(t.payments, t.payment_notices)


def orphan_payments_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment volume whose merchant code matches no lease, with the likely intended lease."""
    t = _tables(spark, data_dir)
    return audits.orphan_payments_by_code(t.payments, t.leases)


def lease_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants holding more than one lease row."""
    return audits.lease_duplicates(_tables(spark, data_dir).leases)


def merchant_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant codes registered under several outlets."""
    t = _tables(spark, data_dir)
    return audits.merchant_code_conflicts(t.businesses, t.leases)


def inactive_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disabled merchants still paid after their disable time."""
    t = _tables(spark, data_dir)
    return audits.inactive_with_payments(t.leases, t.payments)


def monthly_merchant_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and month: payments, chargebacks and rent collected."""
    t = _tables(spark, data_dir)
    return statements.monthly_merchant_statement(t.payments, t.chargebacks, t.lease_charges)


def chargeback_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant share of October's paid value charged back."""
    t = _tables(spark, data_dir)
    return statements.chargeback_ratio(t.payments, t.chargebacks)


def top_merchants_by_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty merchants paid the most in October."""
    return statements.top_merchants_by_payments(_tables(spark, data_dir).payments)


def collections_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected rent per month and bank."""
    t = _tables(spark, data_dir)
    return statements.collections_by_month(t.lease_charges, _names(t))


def collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent billed against rent collected per month and bank, from the first lease's month to October 2025."""
    t = _tables(spark, data_dir)
    ends = report_days(_first_month(t), date(2025, 10, 1), advance_days=0)
    return statements.collection_efficiency(t.leases, t.lease_charges, _names(t), ends)


# ---------------------------------------------------------------- approximate answers

def approx_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct merchants paid per day."""
    return sketches.approx_active_payers(_tables(spark, data_dir).payments)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each merchant's October payments."""
    return sketches.approx_payment_quantiles(_tables(spark, data_dir).payments)


def heavy_hitter_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants receiving at least one percent of all payment rows."""
    return sketches.heavy_hitter_merchants(_tables(spark, data_dir).payments)


# ---------------------------------------------------------------- subscriptions and messages

def recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of live subscribers for every system and message type."""
    return recipients_op.recipients(_tables(spark, data_dir).destinations)


def recipient_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions that will never be delivered or look malformed."""
    return recipients_op.recipient_audit(_tables(spark, data_dir).destinations)


def _delinquent_counts(t: LeaseTables, days) -> DataFrame:
    """Delinquency report row counts per month of ``days`` (one ledger per month)."""
    months = ledger.monthly_ledgers(t.leases, t.lease_charges, days)
    names = _names(t).select("retailer")
    return (months.where((F.col("status") == 1) & (F.col("months_due") > 1))
            .join(names, "retailer", "left")
            .groupBy("month").agg(F.count(F.lit(1)).alias("delinquent_rows")))


def report_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the monthly report fires, and what it yields, for every November 2025 run setting."""
    t = _tables(spark, data_dir)
    days = [sync_time(d) for d in days_in_range("2025-11-01", "2025-11-30")]
    runs = outbox.run_settings(spark, 1, days)
    return outbox.report_plan(runs, _delinquent_counts(t, [d.date() for d in days]))


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages the monthly run of 2025-11-28 (mode Force, advance 2) would send."""
    t = _tables(spark, data_dir)
    runs = outbox.run_settings(spark, 1, [AS_OF], modes=("Force",), advances=(2,), skips=(False,))
    plan = outbox.report_plan(runs, _delinquent_counts(t, [AS_OF.date()]))
    return outbox.notification_outbox(plan, recipients_op.recipients(t.destinations, 1, recipients_op.REPORTS),
                                      recipients_op.recipients(t.destinations, 1, recipients_op.ERRORS))


# ---------------------------------------------------------------- exports

def delinquency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delinquency report written as one CSV folder per aging sheet, read back."""
    report = delinquency_report(spark, data_dir)
    path = f"{run_folder(spark, 'delinquency_export')}/export"
    exports.write_delinquency_export(report, path)
    return exports.read_delinquency_export(spark, path, report.schema)


def inactive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inactive report written as CSV with a header, read back."""
    report = inactive_report(spark, data_dir)
    path = f"{run_folder(spark, 'inactive_export')}/export"
    exports.write_inactive_export(report, path)
    return exports.read_inactive_export(spark, path, report.schema)


def delinquency_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display-ready delinquency rows in 30, 60 and 90+ day sections."""
    return exports.delinquency_sections(delinquency_report(spark, data_dir))


# ---------------------------------------------------------------- runs

def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run of 2025-11-28: returns the new lease table."""
    t = _tables(spark, data_dir)
    return daily.daily_cycle(t, run_folder(spark, "daily_cycle"), AS_OF).leases


def monthly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly run of 2025-11-28 after the nightly run: manifest of written outputs."""
    t = _tables(spark, data_dir)
    folder = run_folder(spark, "monthly_cycle")
    day = daily.daily_cycle(t, folder, AS_OF)
    return monthly.monthly_cycle(t, day.leases, folder, AS_OF)


def cycle_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nightly sync and monthly report of 2025-10-01..11-28 in order, one row per day."""
    t = _tables(spark, data_dir)
    return cycle.cycle_backfill(t, run_folder(spark, "cycle_backfill"), date(2025, 10, 1), date(2025, 11, 28))


def usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged calls of one nightly and one monthly run on 2025-11-28."""
    t = _tables(spark, data_dir)
    folder = run_folder(spark, "usage_log")
    day = daily.daily_cycle(t, folder, AS_OF)
    monthly.monthly_cycle(t, day.leases, folder, AS_OF)
    return usage.usage_counts(usage.read_usage(spark, f"{folder}/usage_log"))


def sync_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lease table after replaying the nightly sync for 2025-11-01..28."""
    t = _tables(spark, data_dir)
    return replay.sync_replay(t, run_folder(spark, "sync_replay"), date(2025, 11, 1), date(2025, 11, 28))


def lease_history_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each lease kept the same values across the November replay."""
    t = _tables(spark, data_dir)
    folder = run_folder(spark, "lease_history_scd")
    replay.sync_replay(t, folder, date(2025, 11, 1), date(2025, 11, 28))
    return replay.lease_history_scd(replay.daily_states(folder, spark), date(2025, 11, 28))


def alert_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lease table after six monthly alert cycles from 2025-11-28."""
    t = _tables(spark, data_dir)
    return replay.alert_escalation(t, run_folder(spark, "alert_escalation"), AS_OF, 6, 3)


def lease_state_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, what the nightly run of 2025-11-28 changed."""
    t = _tables(spark, data_dir)
    new = daily.daily_cycle(t, run_folder(spark, "lease_state_diff"), AS_OF).leases
    return replay.lease_state_diff(t.leases, new)


def debit_candidates_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit candidates of every day 2025-11-01..28, tagged with the day."""
    t = _tables(spark, data_dir)
    first, last = date(2025, 11, 1), date(2025, 11, 28)
    ledgers = ledger.monthly_ledgers(t.leases, t.lease_charges, days_in_range(first, last))
    return billing.debit_candidates_by_day(ledgers, t.payments, t.payment_notices, _lookup(t), first, last)


def _candidates_history(t: LeaseTables) -> DataFrame:
    first, last = date(2025, 11, 1), date(2025, 11, 28)
    ledgers = ledger.monthly_ledgers(t.leases, t.lease_charges, days_in_range(first, last))
    return billing.debit_candidates_by_day(ledgers, t.payments, t.payment_notices, _lookup(t), first, last)


def debit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each debit candidate of 2025-11-01..28 was collected as a rent charge, and how soon."""
    t = _tables(spark, data_dir)
    return billing.debit_outcomes(_candidates_history(t), t.lease_charges)


def debit_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of 2025-11-01..28 and bank: share of debit candidates collected on or after the day."""
    t = _tables(spark, data_dir)
    return billing.debit_hit_rate(billing.debit_outcomes(_candidates_history(t), t.lease_charges))


def _first_month(t: LeaseTables) -> date:
    """The month in which the oldest lease was created; that of the report day without leases."""
    first = t.leases.agg(F.min("created_at")).first()[0]
    return (first.date() if first else REPORT_DAY).replace(day=1)


def _report_days(t: LeaseTables) -> list[date]:
    return report_days(_first_month(t), date(2025, 11, 1), advance_days=2)


def monthly_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquency counts and balances at each month's report day, from the first lease's month to November 2025."""
    t = _tables(spark, data_dir)
    days = _report_days(t)
    return ledger.monthly_report_series(t.leases, t.lease_charges, days)


# ---------------------------------------------------------------- loading

def ingest_payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment feed stored by posting month without repeats or malformed rows."""
    t = _tables(spark, data_dir)
    folder = run_folder(spark, "ingest_payment_feed")
    return payment_feed.ingest_payment_feed(t.payments, f"{folder}/store", f"{folder}/quarantine")


def load_validated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table bound to its declared schema, profiled per column."""
    return profile.load_validated_tables(_tables(spark, data_dir))


# ---------------------------------------------------------------- models

def payment_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's December 2025 payment volume forecast from all its complete months."""
    return forecast.payment_volume_forecast(_tables(spark, data_dir).payments, REPORT_DAY)


def delinquency_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each active lease owing more than one month at the end of December 2025."""
    t = _tables(spark, data_dir)
    return risk.delinquency_risk_model(t.leases, t.lease_charges, t.payments, t.chargebacks, REPORT_DAY)


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of delinquency per lease across month report days, from the first lease's month to November 2025."""
    t = _tables(spark, data_dir)
    days = _report_days(t)
    return ledger.delinquency_episodes(t.leases, t.lease_charges, days)


def cure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank and start month, how the delinquency spells up to November 2025 ended."""
    t = _tables(spark, data_dir)
    days = _report_days(t)
    return ledger.cure_rates(ledger.delinquency_episodes(t.leases, t.lease_charges, days), _names(t))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month movement of leases between aging states, from the first lease's month to November 2025."""
    t = _tables(spark, data_dir)
    days = _report_days(t)
    return ledger.delinquency_roll_rates(t.leases, t.lease_charges, days)
