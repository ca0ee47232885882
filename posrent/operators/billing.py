"""Rent debits: which of the day's merchant payments can be debited, and to which account.

A payment can be debited on day D when a notice dated D names it, it is paid
(status 0), and its merchant holds an active lease (status > 0) with a positive
balance. Each row carries the merchant's tax identity, the bank's accounting
codes, the affiliation's primary account and a memo for the ledger entry.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posrent.defaults import REPORT_DAY
from posrent.functions.dates import as_date, within_days

MEMO_PREFIX = "ARR EQ POS "
DEBIT_COLUMNS = ["retailer", "parent", "amount", "balance", "due_month", "months_due", "pos_count", "payment_id",
                 "vat_id", "mcc", "name", "address", "legal_name", "tax_id", "bank", "account_number",
                 "third_party_id", "gl_credit", "gl_lease", "gl_accrual", "gl_vat_registered",
                 "gl_vat_unregistered", "memo"]
FILLED_COLUMNS = ["vat_id", "mcc", "name", "address", "legal_name", "tax_id", "bank", "account_number"]


def primary_account(account_links: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Per affiliation, the active, actively linked account with the highest share.

    NULL shares rank below all others; ties (including all-NULL) go to the
    lowest account id. A max over a struct ordering key aggregates partially
    per map task, so an affiliation with very many links never lands whole on
    one task, and repeated link rows change nothing.
    """
    live = (account_links.where(F.col("status") == 1).select("affiliation_id", "account_id", "percentage")
            .join(bank_accounts.where(F.col("status") == 1).select("account_id", "account_number"), "account_id"))
    key = F.struct(F.col("percentage").isNotNull().alias("_has"), F.col("percentage").alias("_pct"),
                   (-F.col("account_id")).alias("_low"), "account_id", "account_number", "percentage")
    return (live.groupBy("affiliation_id").agg(F.max(key).alias("_b"))
            .select("affiliation_id", "_b.account_id", "_b.account_number", "_b.percentage"))


def affiliations_without_account(affiliations: DataFrame, account_links: DataFrame,
                                 bank_accounts: DataFrame) -> DataFrame:
    """Parent merchants with no usable debit account, and why."""
    links = account_links.groupBy("affiliation_id").agg(F.count(F.lit(1)).alias("links"))
    return (affiliations.select("affiliation_id", "parent_retailer")
            .join(primary_account(account_links, bank_accounts).select("affiliation_id"), "affiliation_id",
                  "left_anti")
            .join(links, "affiliation_id", "left")
            .withColumn("links", F.coalesce(F.col("links"), F.lit(0)).cast("bigint"))
            .withColumn("reason", F.when(F.col("links") == 0, "no link").otherwise("no active account")))


def noticed_payments(payments: DataFrame, payment_notices: DataFrame, day: date) -> DataFrame:
    """Paid payments named by a notice dated ``day`` (the payment's own date is irrelevant).

    The day's notices are reduced to distinct payment ids and applied as a semi
    join, so several notices for one payment never multiply it.
    """
    ids = (payment_notices.where(within_days(F.col("generated_at"), day, day))
           .select("payment_id").distinct())
    return (payments.where(F.col("status") == 0).select("retailer", "payment_id")
            .join(ids, "payment_id", "left_semi"))


def billing_lookup(businesses: DataFrame, affiliations: DataFrame, institutions: DataFrame,
                   account_links: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Per merchant code: outlet, tax, bank and account fields, unmatched links kept."""
    accounts = primary_account(account_links, bank_accounts).select("affiliation_id", "account_number")
    banks = institutions.select("institution_id", F.col("abbreviation").alias("bank"), "third_party_id",
                                "gl_credit", "gl_lease", "gl_accrual", "gl_vat_registered", "gl_vat_unregistered")
    return (businesses.select("retailer", "name", "address", "affiliation_id")
            .join(affiliations.select("affiliation_id", "institution_id", "mcc", "vat_id", "legal_name", "tax_id"),
                  "affiliation_id", "left")
            .join(banks, "institution_id", "left")
            .join(accounts, "affiliation_id", "left")
            .drop("affiliation_id", "institution_id"))


SHARES = 16


def spread_rows(df: DataFrame, key: str) -> DataFrame:
    """The large side of a join on a hot merchant, dealt into shares by ``key``."""
    return df.withColumn("share", F.pmod(F.xxhash64(key), F.lit(SHARES)).cast("int"))


def spread_copies(df: DataFrame) -> DataFrame:
    """The small side of that join, with a copy for every share."""
    return df.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))


def debit_candidates(ledger: DataFrame, payments: DataFrame, payment_notices: DataFrame,
                     lookup: DataFrame, day: date = REPORT_DAY) -> DataFrame:
    """Distinct merchant x payment rows that can be debited on ``day``."""
    day = as_date(day)
    owing = (ledger.where((F.col("status") > 0) & (F.col("balance") > 0))
             .select("retailer", "parent", "amount", "balance", "due_month", "months_due", "pos_count"))
    # Enrich the per-merchant side first, then meet the payments once: the
    # payment side is shuffled a single time on the merchant code.
    enriched = owing.join(lookup, "retailer", "left")
    rows = (spread_copies(enriched).join(spread_rows(noticed_payments(payments, payment_notices, day), "payment_id"),
                                         ["retailer", "share"]).drop("share")
            .withColumn("memo", F.concat(F.lit(MEMO_PREFIX), F.col("bank"), F.lit(" "),
                                         F.lit(day.strftime("%d-%m-%Y")))))
    distinct = rows.select(*DEBIT_COLUMNS).distinct()
    filled = distinct.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in FILLED_COLUMNS else F.col(c)
                               for c in DEBIT_COLUMNS])
    # Debit order: bank abbreviation ascending (none first), then months due descending.
    return filled.orderBy(F.col("bank").asc_nulls_first(), F.col("months_due").desc(), "retailer", "payment_id")


HISTORY_COLUMNS = ["day", "retailer", "payment_id", "balance", "months_due", "bank", "account_number", "memo"]


def debit_candidates_by_day(ledgers: DataFrame, payments: DataFrame, payment_notices: DataFrame,
                            lookup: DataFrame, first: date, last: date) -> DataFrame:
    """Debit candidates of every day from ``first`` to ``last``, tagged with ``day``.

    ``ledgers`` holds the ledger of each calendar month in the range, tagged
    with ``month`` (``yyyy-MM``): a ledger only depends on the month of its
    as-of day, so one ledger per month serves all its days. Notices are reduced
    to distinct (day, payment) pairs and meet the payments once; the owing side
    joins on (merchant, month). Rows are made distinct per day on all the
    candidate fields before the narrower history columns are kept.
    """
    noticed = (payment_notices
               .where(within_days(F.col("generated_at"), first, last))
               .select("payment_id", F.to_date("generated_at").alias("day")).distinct())
    pays = (payments.where(F.col("status") == 0).select("retailer", "payment_id")
            .join(noticed, "payment_id")
            .withColumn("month", F.date_format("day", "yyyy-MM")))
    owing = (ledgers.where((F.col("status") > 0) & (F.col("balance") > 0))
             .select("month", "retailer", "parent", "amount", "balance", "due_month", "months_due", "pos_count")
             .join(lookup, "retailer", "left"))
    rows = (spread_copies(owing).join(spread_rows(pays, "payment_id"), ["retailer", "month", "share"]).drop("share")
            .withColumn("memo", F.concat(F.lit(MEMO_PREFIX), F.col("bank"), F.lit(" "),
                                         F.date_format("day", "dd-MM-yyyy"))))
    distinct = rows.select("day", *DEBIT_COLUMNS).distinct()
    filled = distinct.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in FILLED_COLUMNS else F.col(c)
                               for c in ["day", *DEBIT_COLUMNS]])
    return filled.select(*HISTORY_COLUMNS)


OUTCOME_COLUMNS = ["day", "retailer", "payment_id", "bank", "balance", "outcome", "collected_on", "lag_days",
                   "charges", "collected_amount"]


def debit_outcomes(candidates: DataFrame, lease_charges: DataFrame) -> DataFrame:
    """Whether each day's debit candidate was collected as a rent charge, and how soon.

    ``candidates`` holds ``day, retailer, payment_id`` (plus ``bank`` and
    ``balance``), e.g. from :func:`debit_candidates_by_day`. A candidate is
    ``collected`` when a collected charge (status 1) names its merchant and
    payment on or after its day, ``collected_before`` when such charges exist
    only before it, and ``not_collected`` otherwise. Charges with no date count
    towards the totals but cannot be placed in time.

    Copies of a charge (same ``charge_id``) count once. Charges are reduced to
    one row per (merchant, payment, day) and merged with the candidates in a
    window per (merchant, payment), read newest first, so the first collection
    on or after each candidate day is a running minimum: a payment's window
    holds one row per charging day plus one per candidate day, never pairs of
    them.
    """
    charges = (lease_charges.where((F.col("status") == 1) & F.col("payment_id").isNotNull())
               .groupBy("retailer", "payment_id", "charge_id")
               .agg(F.first("amount").alias("_amount"), F.min(F.to_date("charged_at")).alias("_t")))
    by_day = (charges.groupBy("retailer", "payment_id", "_t")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_amount"))
              .select("retailer", "payment_id", "_t", "_n", "_amount",
                      F.lit(None).cast("string").alias("bank"), F.lit(None).cast("decimal(29,2)").alias("balance"),
                      F.lit(0).alias("_marker")))
    marks = (candidates.select("retailer", "payment_id", F.col("day").alias("_t"),
                               F.lit(0).cast("bigint").alias("_n"), F.lit(None).cast(by_day.schema["_amount"].dataType)
                               .alias("_amount"), "bank", F.col("balance").cast("decimal(29,2)").alias("balance"),
                               F.lit(1).alias("_marker")))
    key = Window.partitionBy("retailer", "payment_id")
    later = key.orderBy(F.col("_t").desc_nulls_last(), F.col("_marker").asc()).rowsBetween(Window.unboundedPreceding, 0)
    dated = F.when(F.col("_marker") == 0, F.col("_t"))
    merged = (by_day.unionByName(marks)
              .withColumn("collected_on", F.min(dated).over(later))
              .withColumn("_any_dated", F.max(dated.isNotNull()).over(key))
              .withColumn("charges", F.sum("_n").over(key))
              .withColumn("collected_amount", F.sum("_amount").over(key))
              .where(F.col("_marker") == 1))
    outcome = (F.when(F.col("collected_on").isNotNull(), F.lit("collected"))
               .when(F.col("_any_dated"), F.lit("collected_before"))
               .otherwise(F.lit("not_collected")))
    return merged.select(
        F.col("_t").alias("day"), "retailer", "payment_id", "bank", "balance", outcome.alias("outcome"),
        "collected_on", F.datediff("collected_on", "_t").alias("lag_days"),
        F.col("charges").cast("bigint").alias("charges"),
        F.coalesce(F.col("collected_amount"), F.lit(0)).cast("decimal(28,2)").alias("collected_amount"))


def debit_hit_rate(outcomes: DataFrame) -> DataFrame:
    """Per candidate day and bank: candidates, how many were collected on or after the day, and the rate."""
    return (outcomes.groupBy("day", "bank")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count(F.when(F.col("outcome") == "collected", 1)).alias("collected"),
                 F.avg("lag_days").alias("mean_lag_days"))
            .withColumn("hit_rate", F.col("collected") / F.col("candidates")))
