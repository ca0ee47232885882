"""Merchant statements and rankings over distinct paid payments.

Payment rows that arrive twice are copies, so statements count distinct rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posrent.defaults import PERIOD_END, PERIOD_START
from posrent.functions.dates import within_days
from posrent.operators.activity import generated_in
from posrent.operators.ledger import live_days


def paid_payments(payments: DataFrame) -> DataFrame:
    """Distinct paid payments of a known merchant."""
    return (payments.where((F.col("status") == 0) & F.col("retailer").isNotNull())
            .select("payment_id", "retailer", "amount", "generated_at").distinct())


def monthly_merchant_statement(payments: DataFrame, chargebacks: DataFrame, lease_charges: DataFrame) -> DataFrame:
    """Per merchant and calendar month: payments, chargebacks against them and rent collected."""
    paid = paid_payments(payments).withColumn("month", F.date_format("generated_at", "yyyy-MM"))
    # Summed per payment first, chargebacks neither repeat a payment nor need a second pass over all payments.
    backs = chargebacks.groupBy("payment_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_cb"))
    pay = (paid.join(backs, "payment_id", "left").groupBy("retailer", "month")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount"),
                F.sum("_n").alias("chargebacks"), F.sum("_cb").alias("chargeback_amount")))
    ch = (lease_charges.where(F.col("status") == 1)
          .groupBy("retailer", F.date_format("charged_at", "yyyy-MM").alias("month"))
          .agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("charged_amount")))
    rows = pay.join(ch, ["retailer", "month"], "full_outer")
    zero = F.lit(0)
    return rows.select(
        "retailer", "month",
        F.coalesce("payments", zero).cast("bigint").alias("payments"),
        F.coalesce("paid_amount", zero).cast("decimal(28,2)").alias("paid_amount"),
        F.coalesce("chargebacks", zero).cast("bigint").alias("chargebacks"),
        F.coalesce("chargeback_amount", zero).cast("decimal(28,2)").alias("chargeback_amount"),
        F.coalesce("charges", zero).cast("bigint").alias("charges"),
        F.coalesce("charged_amount", zero).cast("decimal(28,2)").alias("charged_amount"),
    )


def period_paid(payments: DataFrame, start: date, end: date) -> DataFrame:
    return paid_payments(payments).where(generated_in(start, end))


def chargeback_ratio(payments: DataFrame, chargebacks: DataFrame,
                     start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Per merchant share of the period's paid value that was charged back."""
    cb = chargebacks.groupBy("payment_id").agg(F.sum("amount").alias("_cb"))
    rows = period_paid(payments, start, end).join(cb, "payment_id", "left")
    return (rows.groupBy("retailer")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("paid"),
                 F.coalesce(F.sum("_cb"), F.lit(0)).cast("decimal(28,2)").alias("charged_back"))
            .withColumn("ratio", F.when(F.col("paid") != 0,
                                        F.col("charged_back").cast("double") / F.col("paid").cast("double"))))


def top_merchants_by_payments(payments: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END,
                              k: int = 20) -> DataFrame:
    """The ``k`` merchants paid the most in the period (ties by code).

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per partition ever leave their task.
    """
    totals = (period_paid(payments, start, end).groupBy("retailer")
              .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("amount")))
    top = totals.orderBy(F.col("amount").desc_nulls_last(), F.col("retailer").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("amount").desc_nulls_last(), F.col("retailer").asc()))
    return top.select(rank.cast("int").alias("rank"), "retailer", "payments", "amount")


def collections_by_month(lease_charges: DataFrame, names: DataFrame) -> DataFrame:
    """Collected rent per calendar month and bank (charges of a code under two outlets count under each).

    Charges are summed per (merchant, month) before meeting the bank lookup,
    so a merchant holding a large share of all charges sends one partial row
    per map task and month through the shuffle, not each charge.
    """
    banks = names.select("retailer", "bank")
    per_merchant = (lease_charges.where(F.col("status") == 1)
                    .groupBy("retailer", F.date_format("charged_at", "yyyy-MM").alias("month"))
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))
    rows = (per_merchant.join(banks, "retailer", "left")
            .withColumn("bank", F.coalesce(F.col("bank"), F.lit(""))))
    return (rows.groupBy("month", "bank")
            .agg(F.sum("_n").cast("bigint").alias("charges"),
                 F.sum("_amount").cast("decimal(28,2)").alias("amount"),
                 F.countDistinct("retailer").alias("retailers")))


def collection_efficiency(leases: DataFrame, lease_charges: DataFrame, names: DataFrame,
                          months: list[date]) -> DataFrame:
    """Per calendar month and bank: rent billed, rent collected and their ratio.

    ``months`` are the last days of the months to report. A month's billed rent
    is the monthly amount of every lease live at that day's 22:00 run; its
    collected rent is the collected charges dated in the month. Both sides are
    reduced to (merchant, month) before meeting the bank lookup. A merchant
    code under two outlets counts under each outlet's bank, as in
    :func:`collections_by_month`. ``efficiency`` is NULL where nothing was billed.
    """
    ends = sorted(months)
    first = ends[0].replace(day=1)
    labels = [d.strftime("%Y-%m") for d in ends]
    billed = (leases.withColumn("_end", F.explode(live_days(ends)))
              .groupBy("retailer", F.date_format("_end", "yyyy-MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("_leases"), F.sum("amount").alias("_billed")))
    collected = (lease_charges.where((F.col("status") == 1)
                                     & within_days(F.col("charged_at"), first, ends[-1]))
                 .withColumn("month", F.date_format("charged_at", "yyyy-MM"))
                 .where(F.col("month").isin(labels))
                 .groupBy("retailer", "month")
                 .agg(F.count(F.lit(1)).alias("_charges"), F.sum("amount").alias("_collected")))
    per_merchant = billed.join(collected, ["retailer", "month"], "full")
    rows = (per_merchant.join(names.select("retailer", "bank"), "retailer", "left")
            .withColumn("bank", F.coalesce(F.col("bank"), F.lit(""))))
    out = (rows.groupBy("month", "bank")
           .agg(F.sum("_leases").cast("bigint").alias("leases"),
                F.sum("_billed").cast("decimal(28,2)").alias("billed"),
                F.sum("_charges").cast("bigint").alias("charges"),
                F.sum("_collected").cast("decimal(28,2)").alias("collected")))
    filled = out.select("month", "bank",
                        *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
                          for c, t in (("leases", "bigint"), ("billed", "decimal(28,2)"),
                                       ("charges", "bigint"), ("collected", "decimal(28,2)"))])
    return filled.withColumn(
        "efficiency",
        F.when(F.col("billed") > 0, F.col("collected").cast("double") / F.col("billed").cast("double")))
