"""Period payment activity: payments posted and generated in a period.

A payment belongs to a period when it is paid (status 0), its posting text lies
between the period's ``yyMMdd`` bounds (a plain text comparison, so a range that
crosses 1999/2000 is empty) and its generation day lies in the period.

The detail keeps the source's fan-out on purpose: each chargeback amount of a
payment is its own row, two equal chargebacks collapse into one row whose rent
debit is doubled, and a repeated payment row doubles the rent debit as well.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posrent.defaults import PERIOD_END, PERIOD_START
from posrent.functions.dates import within_days, yymmdd


def posted_in(start: date, end: date) -> Column:
    return F.col("post_date").between(F.lit(yymmdd(start)), F.lit(yymmdd(end)))


def generated_in(start: date, end: date) -> Column:
    return within_days(F.col("generated_at"), start, end)


def period_payments(payments: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Paid payments both posted and generated within ``start``..``end``."""
    return payments.where((F.col("status") == 0) & posted_in(start, end) & generated_in(start, end))


def charge_totals(lease_charges: DataFrame) -> DataFrame:
    """Summed charge amount per (merchant, payment), charges of any status.

    Summing per key before the join is exact: every detail row that would meet
    several charges meets their sum once instead, and the later group sum adds
    that sum once per payment copy and chargeback copy, as the row-level join does.
    """
    return (lease_charges.where(F.col("payment_id").isNotNull())
            .groupBy("retailer", "payment_id")
            .agg(F.sum("amount").alias("_charge_sum")))


def payment_detail(payments: DataFrame, chargebacks: DataFrame, lease_charges: DataFrame,
                   start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """One row per (retailer, payment_id, amount, chargeback, payment_date) of the period."""
    paid = period_payments(payments, start, end).select("retailer", "payment_id", "amount", "generated_at")
    cb = chargebacks.select("payment_id", F.col("amount").alias("_cb_amount"))
    joined = (paid.join(cb, "payment_id", "left")
              .join(charge_totals(lease_charges), ["retailer", "payment_id"], "left"))
    return (joined
            .groupBy("retailer", "payment_id", "amount",
                     F.coalesce(F.col("_cb_amount"), F.lit(0)).cast("decimal(18,2)").alias("chargeback"),
                     F.col("generated_at").alias("payment_date"))
            .agg(F.coalesce(F.sum("_charge_sum"), F.lit(0)).cast("decimal(28,2)").alias("lease_debit"))
            .select("retailer", "payment_id", "amount", "chargeback", "lease_debit", "payment_date"))


def payment_activity(detail: DataFrame) -> DataFrame:
    """Per merchant: total payments, chargebacks, rent debits and largest payment.

    Sums and maximum aggregate partially on each map task, so a merchant holding
    a large share of the rows shuffles one partial row per task.
    """
    return (detail.groupBy("retailer")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("payments"),
                 F.sum("chargeback").cast("decimal(28,2)").alias("chargebacks"),
                 F.sum("lease_debit").cast("decimal(28,2)").alias("lease_debits"),
                 F.max("amount").cast("decimal(18,2)").alias("max_payment")))


def chargeback_fanout_audit(detail: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Payments the period detail counts more than once, or with several chargebacks."""
    per_payment = (detail.groupBy("payment_id")
                   .agg(F.count(F.lit(1)).alias("detail_rows"),
                        F.min("retailer").alias("retailer"),
                        F.sum("amount").cast("decimal(28,2)").alias("counted_amount"),
                        F.max("amount").alias("true_amount")))
    cb_counts = chargebacks.groupBy("payment_id").agg(F.count(F.lit(1)).alias("chargebacks"))
    return (per_payment.join(cb_counts, "payment_id", "left")
            .withColumn("chargebacks", F.coalesce(F.col("chargebacks"), F.lit(0)).cast("bigint"))
            .where((F.col("detail_rows") > 1) | (F.col("chargebacks") >= 2))
            .select("payment_id", "retailer", "detail_rows", "chargebacks", "counted_amount",
                    F.col("true_amount").cast("decimal(18,2)").alias("true_amount")))
