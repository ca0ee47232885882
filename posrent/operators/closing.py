"""Closing the books: rent to give back on closed leases, and the receivable carried from month to month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posrent.defaults import AS_OF
from posrent.functions.dates import date_literal, ts_literal
from posrent.functions.ordering import number_rows
from posrent.operators.ledger import lease_ledger


def differing_leases(leases: DataFrame) -> DataFrame:
    """Merchants with several different lease rows; what they owe is unclear, so they are set aside."""
    return leases.distinct().groupBy("retailer").agg(F.count(F.lit(1)).alias("leases")).where("leases > 1")


def first_outlet(businesses: DataFrame) -> DataFrame:
    """Each merchant code's parent, by the outlet with the lowest id."""
    return businesses.groupBy("retailer").agg(F.min_by("affiliation_id", "business_id").alias("affiliation_id"))


def charges_to_refund(leases: DataFrame, lease_charges: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """The collected charges of merchants whose closed lease was paid beyond its end, with ``refund`` for the last ones.

    As many charges are given back as months were paid too many. The charges are put
    in order together, the newest of a merchant first, and stored in that order, so
    that equal copies of a charge stay apart.
    """
    single = leases.distinct().join(differing_leases(leases), "retailer", "left_anti")
    over = (lease_ledger(single, lease_charges, as_of).where("status = 0 and months_due < 0")
            .select("retailer", (-F.col("months_due")).alias("over")))
    ordered = number_rows(lease_charges.where("status = 1").join(over, "retailer"),
                          ["retailer", F.col("charged_at").desc_nulls_last(), F.col("charge_id").desc()], "number", "bigint")
    starts = ordered.groupBy("retailer").agg(F.min("number").alias("start"))
    return (ordered.join(starts, "retailer").withColumn("refund", F.col("number") - F.col("start") < F.col("over"))
            .select(*lease_charges.columns, "refund"))


def refunded_charges(lease_charges: DataFrame, judged: DataFrame) -> DataFrame:
    """The charge table after the refunds of ``judged``: those rows are no longer collected, all others stay."""
    merchants = judged.select("retailer").distinct()
    collected = F.coalesce(F.col("status") == 1, F.lit(False))
    same = lease_charges.where(~collected).unionByName(
        lease_charges.where(collected).join(merchants, "retailer", "left_anti").select(lease_charges.columns))
    return same.unionByName(judged.withColumn("status", F.when(F.col("refund"), 0).otherwise(F.col("status")))
                            .drop("refund"))


def refund_rent(judged: DataFrame, businesses: DataFrame, accounts: DataFrame) -> DataFrame:
    """The refunds of ``judged``, each with the primary account (of ``accounts``) to credit."""
    credited = first_outlet(businesses).join(accounts.select("affiliation_id", "account_number"), "affiliation_id")
    return (judged.where("refund").join(credited, "retailer", "left")
            .select("retailer", "charge_id", "payment_id", "charged_at", "amount", "account_number"))


def receivables_rollforward(leases: DataFrame, lease_charges: DataFrame, businesses: DataFrame,
                            affiliations: DataFrame, institutions: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Per bank and month: the rent receivable at its start, accrued, settled and at its end.

    A lease accrues its rent in every month of its life. A collected charge settles
    one month's rent, whatever was charged; ``difference`` is what the money
    collected falls short of that. Accruals and charges are summed per merchant and
    month before they meet the bank.
    """
    today = F.trunc(date_literal(as_of), "month")

    def month(time):
        return F.least(F.coalesce(F.trunc(F.to_date(time), "month"), today), today)

    known = (leases.distinct().join(differing_leases(leases), "retailer", "left_anti")
             .where((F.col("created_at") <= ts_literal(as_of))
                    & (F.col("disabled_at").isNull() | (F.col("disabled_at") >= F.col("created_at"))))
             .withColumn("rent", F.coalesce("amount", F.lit(0))))
    zero = F.lit(0).cast("decimal(38,2)")
    life = F.sequence(F.trunc(F.to_date("created_at"), "month"),
                      F.trunc(F.to_date(F.coalesce("disabled_at", ts_literal(as_of))), "month"), F.expr("interval 1 month"))
    accrued = known.select("retailer", F.explode(F.transform(life, lambda m: F.least(m, today))).alias("month"),
                           F.col("rent").alias("accrued"), zero.alias("settled"), zero.alias("collected"))
    charged = (lease_charges.where("status = 1").groupBy("retailer", month("charged_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("collected")))
    settled = charged.join(known.select("retailer", "rent"), "retailer").select(
        "retailer", "month", zero.alias("accrued"), (F.col("charges") * F.col("rent")).alias("settled"),
        F.coalesce("collected", F.lit(0)).alias("collected"))
    banks = (first_outlet(businesses).join(affiliations.select("affiliation_id", "institution_id"), "affiliation_id")
             .join(institutions.select("institution_id", F.col("name").alias("bank")), "institution_id"))
    sums = [F.sum(c).cast("decimal(38,2)").alias(c) for c in ("accrued", "settled", "collected")]
    moves = (accrued.union(settled).groupBy("retailer", "month").agg(*sums)
             .join(banks.select("retailer", "bank"), "retailer", "left")
             .groupBy(F.coalesce("bank", F.lit("")).alias("bank"), "month").agg(*sums))
    months = moves.groupBy("bank").agg(F.min("month").alias("first")).select(
        "bank", F.explode(F.sequence("first", today, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("bank").orderBy("month")  # a row per month
    filled = months.join(moves, ["bank", "month"], "left").fillna(0, ["accrued", "settled", "collected"])
    closing = F.sum(F.col("accrued") - F.col("settled")).over(so_far)
    money = {"opening": closing - F.col("accrued") + F.col("settled"), "accrued": F.col("accrued"),
             "settled": F.col("settled"), "collected": F.col("collected"),
             "difference": F.col("settled") - F.col("collected"), "closing": closing}
    return filled.select("bank", F.date_format("month", "yyyy-MM").alias("month"),
                         *[value.cast("decimal(38,2)").alias(name) for name, value in money.items()])
