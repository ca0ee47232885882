"""Data-quality audits over the raw feeds: repeats, orphans and mismatches.

Each audit explains rows that the billing and report queries silently drop,
double count or cannot match, so an operator can fix the source.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.defaults import PERIOD_END, PERIOD_START
from posrent.operators.activity import generated_in, posted_in
from posrent.operators.billing import spread_copies, spread_rows

EDGE_WHITESPACE = r"^\s+|\s+$"


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payment ids delivered in more than one row, and whether the copies agree."""
    # All copies agree exactly when the smallest and largest whole row are equal
    # (NULLs equal); min and max aggregate partially on each map task.
    whole = F.struct(*payments.columns)
    return (payments.groupBy("payment_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("payment_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def period_mismatch_payments(payments: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Paid payments in the period by exactly one of generation day or posting text."""
    gen = F.coalesce(generated_in(start, end), F.lit(False))
    post = F.coalesce(posted_in(start, end), F.lit(False))
    return (payments.where((F.col("status") == 0) & (gen != post))
            .select("payment_id", "retailer", "amount", "generated_at", "post_date",
                    F.when(gen, "generated only").otherwise("posted only").alias("reason")))


def notice_latency(payments: DataFrame, payment_notices: DataFrame) -> DataFrame:
    """Notice counts and lag in days from payment to notice, per payment month."""
    paid = payments.select("payment_id", F.col("generated_at").alias("_paid_at")).distinct()
    lag = F.datediff(F.to_date(F.col("generated_at")), F.to_date("_paid_at"))
    return (payment_notices.join(paid, "payment_id")
            .withColumn("_lag", lag)
            .groupBy(F.date_format("_paid_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("notices"),
                 F.count(F.when(F.col("_lag") == 0, 1)).alias("same_day"),
                 F.count(F.when(F.col("_lag") >= 1, 1)).alias("late"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def orphan_charges(lease_charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Rent debits naming a missing payment or another merchant's payment.

    Payments are first narrowed to the ids some charge names (a semi join with
    the much smaller charge table), then reduced to one row per id with the set
    of merchant codes of its copies, so each charge meets at most one row.
    """
    charges = lease_charges.where(F.col("payment_id").isNotNull()).distinct()
    named = charges.select("payment_id").distinct()
    owners = (payments.select("payment_id", "retailer").join(named, "payment_id", "left_semi")
              .groupBy("payment_id").agg(F.collect_set("retailer").alias("_owners")))
    reason = (F.when(F.col("_owners").isNull(), F.lit("no payment"))
              .when(~F.coalesce(F.array_contains("_owners", F.col("retailer")), F.lit(False)),
                    F.lit("other merchant")))
    return (charges.join(owners, "payment_id", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("charge_id", "retailer", "payment_id", "amount", "reason"))


def payments_without_notice(payments: DataFrame, payment_notices: DataFrame) -> DataFrame:
    """Paid payments that no notice dates, so they can never be debited."""
    return (payments.where(F.col("status") == 0)
            .select("payment_id", "retailer", "amount", "generated_at").distinct()
            .join(payment_notices.select("payment_id"), "payment_id", "left_anti"))


def orphan_payments_by_code(payments: DataFrame, leases: DataFrame) -> DataFrame:
    """Payment volume whose merchant code matches no lease, and its likely intended lease."""
    volume = (payments.groupBy("retailer")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("amount")))
    codes = leases.select("retailer").distinct()
    tidy = F.upper(F.regexp_replace(F.col("retailer"), EDGE_WHITESPACE, ""))
    fixes = codes.groupBy(tidy.alias("_tidy")).agg(F.min("retailer").alias("fixed_match"))
    unmatched = volume.join(codes, "retailer", "left_anti")
    return (unmatched.join(fixes, tidy == F.col("_tidy"), "left")
            .select("retailer", "rows", "amount", "fixed_match"))


def lease_duplicates(leases: DataFrame) -> DataFrame:
    """Merchants holding more than one lease row."""
    return (leases.groupBy("retailer")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.struct(*leases.columns)).alias("distinct_rows"),
                 F.array_sort(F.collect_set("status")).alias("statuses"))
            .where(F.col("rows") > 1))


def merchant_code_conflicts(businesses: DataFrame, leases: DataFrame) -> DataFrame:
    """Merchant codes registered under several outlets."""
    leased = leases.select("retailer").distinct().withColumn("has_lease", F.lit(True))
    return (businesses.groupBy("retailer")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.array_sort(F.collect_list("business_id")).alias("business_ids"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.col("_n") > 1)
            .join(leased, "retailer", "left")
            .select("retailer", "business_ids", "names",
                    F.coalesce(F.col("has_lease"), F.lit(False)).alias("has_lease")))


def inactive_with_payments(leases: DataFrame, payments: DataFrame) -> DataFrame:
    """Disabled leases whose merchant keeps receiving paid payments after the disable time.

    Payments are first narrowed with a semi join to merchants that have a
    disabled lease and to times after that merchant's earliest disable time,
    so the row-level join only meets the payments that can match.
    """
    disabled = (leases.where((F.col("status") == 0) & F.col("disabled_at").isNotNull())
                .select("retailer", "disabled_at")
                .withColumn("_row", F.monotonically_increasing_id()))
    first = disabled.groupBy(F.col("retailer").alias("_r")).agg(F.min("disabled_at").alias("_first"))
    paid = payments.where(F.col("status") == 0).select("payment_id", "retailer", "amount", "generated_at")
    paid = paid.join(first, (paid["retailer"] == first["_r"]) & (paid["generated_at"] > first["_first"]),
                     "left_semi").distinct()
    p = paid.select(F.col("retailer").alias("_pr"), "payment_id", "amount", "generated_at")
    copies, p = spread_copies(disabled), spread_rows(p, "payment_id")
    joined = copies.join(p, (copies["retailer"] == p["_pr"]) & (copies["share"] == p["share"])
                         & (p["generated_at"] > copies["disabled_at"]))
    per_payment = joined.groupBy("_row", "retailer", "disabled_at", "payment_id").agg(
        F.max("amount").alias("_amount"), F.max("generated_at").alias("_at"))
    return (per_payment.groupBy("_row", "retailer", "disabled_at")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("_amount").cast("decimal(28,2)").alias("amount"),
                 F.max("_at").alias("last_payment"))
            .drop("_row"))
