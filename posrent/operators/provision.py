"""How much of today's overdue rent will probably never be paid, judged by what became of past arrears."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.functions.dates import month_boundaries, shift_months
from posrent.operators.ledger import collected_by_day, live_days

MONTHS_TO_PAY = 12


def loss_rates(leases: DataFrame, lease_charges: DataFrame, report_days: list[date],
               months_to_pay: int = MONTHS_TO_PAY) -> DataFrame:
    """Per aging bucket, the share of the months in arrears on ``report_days`` that stayed unpaid.

    A merchant's arrears on a report day are the months it owed beyond the
    current one; of several live leases the one most in arrears counts, as every
    charge of a merchant pays a month of each. Rent charges collected in the
    ``months_to_pay`` months after that day are taken off. Charges are counted
    per merchant and day first, so a merchant with many of them stays small.
    """
    lease_days = leases.select("retailer", "created_at", F.explode(live_days(report_days)).alias("report_day"))
    owed = (lease_days.groupBy("retailer", "report_day")
            .agg(F.max(month_boundaries(shift_months(F.to_date("created_at"), -1), F.col("report_day"))).alias("_months"))
            .withColumn("_later", F.add_months("report_day", months_to_pay)))
    paid = collected_by_day(lease_charges, owed.select("retailer", "report_day").union(owed.select("retailer", "_later")))
    until_then = F.coalesce("_paid", F.lit(0))
    arrears = F.col("_months") - F.col("_then") - 1
    rows = (owed.join(paid.select("retailer", "report_day", until_then.alias("_then")), ["retailer", "report_day"])
            .join(paid.select("retailer", F.col("report_day").alias("_later"), until_then.alias("_since")),
                  ["retailer", "_later"])
            .withColumn("_arrears", arrears).where("_arrears > 0"))
    lost = F.greatest(F.col("_arrears") - (F.col("_since") - F.col("_then")), F.lit(0))
    bucket = F.when(F.col("_arrears") == 1, 30).when(F.col("_arrears") == 2, 60).otherwise(90)
    return rows.groupBy(bucket.alias("bucket")).agg((F.sum(lost) / F.sum("_arrears")).alias("loss_rate"))


def uncollectable_provision(by_bank: DataFrame, rates: DataFrame) -> DataFrame:
    """The overdue balance of each bank and aging bucket with the loss to expect from it.

    ``rates`` has one row per bucket, three at most. A bucket that no past arrears
    fell into has no rate and no provision.
    """
    return by_bank.join(F.broadcast(rates), "bucket", "left").select(
        "bank", "bucket", "balance", "loss_rate", (F.col("balance").cast("double") * F.col("loss_rate")).alias("provision"))
