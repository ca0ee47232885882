"""Monthly reports: delinquency, current and inactive merchants, and their aging.

Reports take ledger rows at the run time and, for active merchants, the payment
activity of the calendar month before it. The delinquency report selects on raw
months due (more than one) but prints months due minus one and the balance
minus one month's rent, i.e. net of the current month; the inactive report
prints the ledger values as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posrent.functions.ordering import number_rows

ACTIVE_LABEL = "Activo"
INACTIVE_LABEL = "Inactivo"
NULL_DATE = "0001-01-01"

REPORT_COLUMNS = ["row_no", "bank", "retailer", "name", "amount", "balance", "months_pending", "start_date",
                  "due_month", "pos_count", "status", "payments", "chargebacks", "lease_debits", "max_payment"]
INACTIVE_COLUMNS = ["row_no", "bank", "retailer", "name", "amount", "balance", "months_pending", "start_date",
                    "end_date", "pos_count", "status"]

# Aging buckets: months pending 1 is 30 days, 2 is 60 days, anything else 90+.
BUCKET_SHEETS = {30: "30 dias", 60: "60 dias", 90: "90 dias"}


def merchant_names(businesses: DataFrame, affiliations: DataFrame, institutions: DataFrame) -> DataFrame:
    """Per merchant code: outlet name and paying bank name, unmatched links kept.

    A code registered under two outlets yields two rows. The bank table is a
    fixed, small list, so the adaptive planner turns its join into a broadcast
    once it has measured the size.
    """
    banks = institutions.select("institution_id", F.col("name").alias("bank"))
    return (businesses.select("retailer", "name", "affiliation_id")
            .join(affiliations.select("affiliation_id", "institution_id"), "affiliation_id", "left")
            .join(banks, "institution_id", "left")
            .select("retailer", "name", "bank"))


def _filled(c: str, kind: str) -> Column:
    if kind == "text":
        return F.coalesce(F.col(c), F.lit(""))
    if kind == "date":
        return F.coalesce(F.col(c), F.lit(NULL_DATE).cast("date"))
    return F.coalesce(F.col(c), F.lit(0))


def _active_report(ledger: DataFrame, activity: DataFrame, names: DataFrame, owing: Column) -> DataFrame:
    rows = (ledger.where((F.col("status") == 1) & owing)
            .join(names, "retailer", "left")
            .join(activity, "retailer", "left"))
    shaped = rows.select(
        _filled("bank", "text").alias("bank"),
        _filled("retailer", "text").alias("retailer"),
        _filled("name", "text").alias("name"),
        _filled("amount", "num").cast("decimal(18,2)").alias("amount"),
        F.coalesce(F.col("balance") - F.col("amount"), F.lit(0)).cast("decimal(29,2)").alias("balance"),
        F.coalesce(F.col("months_due") - 1, F.lit(0)).cast("int").alias("months_pending"),
        _filled("start_date", "date").alias("start_date"),
        F.coalesce(F.date_format("due_month", "MM/yyyy"), F.lit("")).alias("due_month"),
        _filled("pos_count", "num").cast("int").alias("pos_count"),
        F.lit(ACTIVE_LABEL).alias("status"),
        _filled("payments", "num").cast("decimal(28,2)").alias("payments"),
        _filled("chargebacks", "num").cast("decimal(28,2)").alias("chargebacks"),
        _filled("lease_debits", "num").cast("decimal(28,2)").alias("lease_debits"),
        _filled("max_payment", "num").cast("decimal(18,2)").alias("max_payment"),
        F.col("months_due").alias("_months_due"),
    )
    numbered = number_rows(shaped, ["_months_due", "retailer", "name", "bank"])
    return numbered.select(*REPORT_COLUMNS)


def delinquency_report(ledger: DataFrame, activity: DataFrame, names: DataFrame) -> DataFrame:
    """Active merchants owing more than one month, net of the current month."""
    return _active_report(ledger, activity, names, F.col("months_due") > 1)


def current_report(ledger: DataFrame, activity: DataFrame, names: DataFrame) -> DataFrame:
    """Active merchants owing less than two months, in the delinquency report's columns."""
    return _active_report(ledger, activity, names, F.col("months_due") < 2)


def inactive_report(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """Disabled leases with the balance accrued up to their disable date."""
    rows = ledger.where(F.col("status") == 0).join(names, "retailer", "left")
    shaped = rows.select(
        _filled("bank", "text").alias("bank"),
        _filled("retailer", "text").alias("retailer"),
        _filled("name", "text").alias("name"),
        _filled("amount", "num").cast("decimal(18,2)").alias("amount"),
        _filled("balance", "num").cast("decimal(29,2)").alias("balance"),
        _filled("months_due", "num").cast("int").alias("months_pending"),
        _filled("start_date", "date").alias("start_date"),
        _filled("end_date", "date").alias("end_date"),
        _filled("pos_count", "num").cast("int").alias("pos_count"),
        F.lit(INACTIVE_LABEL).alias("status"),
        F.col("months_due").alias("_months_due"),
    )
    return number_rows(shaped, ["_months_due", "retailer", "name", "bank"]).select(*INACTIVE_COLUMNS)


def bucket_of(months_pending: Column) -> Column:
    return F.when(months_pending == 1, 30).when(months_pending == 2, 60).otherwise(90)


def sheet_of(bucket: Column) -> Column:
    return (F.when(bucket == 30, F.lit(BUCKET_SHEETS[30]))
            .when(bucket == 60, F.lit(BUCKET_SHEETS[60]))
            .otherwise(F.lit(BUCKET_SHEETS[90])))


def with_buckets(report: DataFrame) -> DataFrame:
    """The report with its aging ``bucket`` (30/60/90) and ``sheet`` name."""
    bucket = bucket_of(F.col("months_pending"))
    return report.withColumn("bucket", bucket).withColumn("sheet", sheet_of(F.col("bucket")))


def aging_buckets(report: DataFrame) -> DataFrame:
    return with_buckets(report).select("row_no", "retailer", "months_pending", "balance", "bucket", "sheet")


def delinquency_by_bank(report: DataFrame) -> DataFrame:
    """Delinquent merchant count and balance per bank and aging bucket."""
    return (with_buckets(report).groupBy("bank", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("retailer").alias("retailers"),
                 F.sum("balance").cast("decimal(38,2)").alias("balance")))


def bank_receivables_summary(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """Per bank: active leases, monthly rent billed, balance owed and delinquent count."""
    rows = (ledger.where(F.col("status") > 0)
            .join(names.select("retailer", "bank"), "retailer", "left")
            .withColumn("bank", F.coalesce(F.col("bank"), F.lit(""))))
    late = (F.col("status") == 1) & (F.col("months_due") > 1)
    return (rows.groupBy("bank")
            .agg(F.count(F.lit(1)).alias("leases"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount"),
                 F.sum("balance").cast("decimal(38,2)").alias("balance"),
                 F.count(F.when(late, 1)).alias("delinquent")))
