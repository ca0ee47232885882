"""Collecting rent: which payments pay which months, and the entries this makes in the books."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posrent.functions.dates import month_boundaries, shift_months, sync_time, within_days
from posrent.functions.ordering import number_rows
from posrent.operators.billing import MEMO_PREFIX
from posrent.operators.ledger import lease_ledger

# A merchant's payments of a day are first thinned out in so many shares.
SHARES = 16


def conflicting_leases(leases: DataFrame) -> DataFrame:
    """Merchants with several different live lease rows, and how many; what they owe is unclear."""
    return (leases.where(F.col("status") > 0).distinct().groupBy("retailer")
            .agg(F.count(F.lit(1)).alias("leases")).where("leases > 1"))


def rent_payments(leases: DataFrame, lease_charges: DataFrame, payments: DataFrame, payment_notices: DataFrame,
                  first: date, last: date) -> DataFrame:
    """The payments that rent is taken from on each day from ``first`` to ``last``, which lie in one month.

    A merchant owes the ledger's months due, which are the same all month. Its
    noticed, paid payments without a collected charge pay whole months, the oldest
    first, until nothing is owed. A payment noticed on several days counts on the
    first: if it pays nothing then, it can't later in the month.

    Each payment pays a month at least, so of a merchant's payments in any share of
    a day only as many as it owes months can matter. These few are put in order.
    """
    single = leases.distinct().join(conflicting_leases(leases), "retailer", "left_anti")
    owing = (lease_ledger(single, lease_charges, sync_time(last))
             .where((F.col("status") > 0) & (F.col("months_due") > 0) & (F.col("amount") > 0))
             .select("retailer", F.col("amount").alias("rent"), F.col("months_due").alias("owed")))
    noticed = (payment_notices.where(within_days(F.col("generated_at"), first, last))
               .groupBy("payment_id").agg(F.min(F.to_date("generated_at")).alias("day")))
    charged = lease_charges.where((F.col("status") == 1) & F.col("payment_id").isNotNull()).select("payment_id")
    able = (payments.where(F.col("status") == 0).select("payment_id", "retailer", "amount", "generated_at").distinct()
            .join(noticed, "payment_id").join(charged, "payment_id", "left_anti").join(owing, "retailer")
            .where("amount >= rent")  # not for NULL amounts
            .withColumn("covers", F.least(F.expr("amount div rent"), F.col("owed").cast("bigint")))
            .withColumn("share", F.pmod(F.xxhash64("payment_id"), F.lit(SHARES))))
    in_share = Window.partitionBy("retailer", "day", "share").orderBy("generated_at", "payment_id")
    few = able.withColumn("place", F.row_number().over(in_share)).where("place <= owed")
    earlier = (Window.partitionBy("retailer").orderBy("day", "generated_at", "payment_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    left = few.withColumn("left", F.col("owed") - F.coalesce(F.sum("covers").over(earlier), F.lit(0))).where("left > 0")
    months = F.least("covers", "left").cast("int")
    return left.select("day", "retailer", "payment_id", months.alias("months"),
                       (months * F.col("rent")).cast("decimal(29,2)").alias("amount"),
                       (F.col("left") - months).cast("int").alias("months_left"), "rent")


def rent_charges(collected: DataFrame, lease_charges: DataFrame) -> DataFrame:
    """One new collected charge per month that ``collected`` payments pay, numbered on from the given charges."""
    highest = lease_charges.agg(F.max("charge_id")).first()[0] or 0
    monthly = collected.select("day", "retailer", "payment_id", "rent",
                               F.explode(F.sequence(F.lit(1), F.col("months"))).alias("month"))
    numbered = number_rows(monthly, ["day", "retailer", "payment_id", "month"], "number", "bigint")
    return numbered.select((F.col("number") + highest).alias("charge_id"), "retailer", "payment_id",
                           F.col("rent").cast("decimal(18,2)").alias("amount"), F.lit(1).alias("status"),
                           F.to_timestamp_ntz(F.concat(F.col("day").cast("string"), F.lit(" 22:00:00")))
                           .alias("charged_at"))


SETTLEMENT_COLUMNS = ["retailer", "start_date", "end_date", "n", "due_date", "charge_id", "charged_at", "days_late",
                      "state"]


def rent_settlement(ledger: DataFrame, lease_charges: DataFrame) -> DataFrame:
    """Per lease and month: the charge that paid it, how late, and whether it is open, settled or prepaid.

    The n-th collected charge of a merchant pays the n-th month of its lease. All
    charges are put in order together and each finds its number from where its
    merchant starts, so a merchant with very many charges is spread over tasks.
    """
    leases = (ledger.select("retailer", "start_date", "end_date").distinct()
              .withColumn("accrued", month_boundaries(F.col("start_date"), F.col("end_date"))))
    collected = lease_charges.where((F.col("status") == 1) & F.col("retailer").isNotNull())
    ordered = number_rows(collected.select("retailer", "charge_id", "charged_at"),
                          ["retailer", F.col("charged_at").asc_nulls_last(), "charge_id"], "number", "bigint")
    counts = ordered.groupBy("retailer").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("paid"))
    settled = (ordered.join(counts, "retailer").withColumn("n", (F.col("number") - F.col("first") + 1).cast("int"))
               .select("retailer", "n", "charge_id", "charged_at").join(leases, "retailer"))
    paid = F.coalesce("paid", F.lit(0)).cast("int")
    unpaid = (leases.join(counts, "retailer", "left").where(F.col("accrued") > paid)
              .withColumn("n", F.explode(F.sequence(paid + 1, F.col("accrued")))))
    empty = {"charge_id": F.lit(None).cast("bigint"), "charged_at": F.lit(None).cast("timestamp_ntz")}
    columns = ["retailer", "start_date", "end_date", "accrued", "n", "charge_id", "charged_at"]
    months = settled.select(columns).union(unpaid.withColumns(empty).select(columns))
    state = (F.when(F.col("charge_id").isNull(), "open").when(F.col("n") > F.col("accrued"), "prepaid")
             .otherwise("settled"))
    return (months.withColumn("due_date", shift_months(F.col("start_date"), F.col("n") - 1))
            .withColumn("days_late", F.datediff(F.to_date("charged_at"), "due_date"))
            .withColumn("state", state).select(SETTLEMENT_COLUMNS))


VAT_RATE = "0.13"


def rent_journal(lease_charges: DataFrame, businesses: DataFrame, affiliations: DataFrame, institutions: DataFrame,
                 vat_rate: str = VAT_RATE) -> DataFrame:
    """Balanced entries for every collected charge, on the ledger accounts of the merchant's bank.

    The rent is withheld from the merchant's payment (debit ``gl_credit``) and
    gathered on the accrual account; from there it goes to lease income and, for the
    VAT that it includes, to the account of registered or unregistered merchants.
    Copies of a charge count once. The bank is that of the merchant's outlet with
    the lowest id; without one, or without an account code, the account is NULL and
    the entries still balance. NULL amounts count 0.
    """
    charges = (lease_charges.where(F.col("status") == 1)
               .select("charge_id", "retailer", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
                       F.to_date("charged_at").alias("day")).distinct())
    outlets = (businesses.groupBy("retailer").agg(F.min_by("affiliation_id", "business_id").alias("affiliation_id"))
               .join(affiliations.select("affiliation_id", "institution_id", "vat_id"), "affiliation_id", "left")
               .join(institutions, "institution_id", "left"))
    rate = F.lit(vat_rate).cast("decimal(5,4)")
    vat = F.round(F.col("amount") * rate / (1 + rate), 2).cast("decimal(18,2)")
    vat_account = F.when(F.col("vat_id").isNotNull(), F.col("gl_vat_registered")).otherwise(F.col("gl_vat_unregistered"))
    none = F.lit(0).cast("decimal(18,2)")
    lines = [(F.col("gl_credit"), F.col("amount"), none), (F.col("gl_accrual"), none, F.col("amount")),
             (F.col("gl_accrual"), F.col("amount"), none),
             (F.col("gl_lease"), none, (F.col("amount") - F.col("vat")).cast("decimal(18,2)")),
             (vat_account, none, F.col("vat"))]
    entries = F.array(*[F.struct(F.lit(n).alias("line"), account.alias("account"), debit.alias("debit"),
                                 credit.alias("credit")) for n, (account, debit, credit) in enumerate(lines, 1)])
    memo = F.concat(F.lit(MEMO_PREFIX), F.coalesce("abbreviation", F.lit("")), F.lit(" "),
                    F.coalesce(F.date_format("day", "dd-MM-yyyy"), F.lit("")))
    return (charges.join(outlets, "retailer", "left").withColumn("vat", vat)
            .select(F.coalesce("name", F.lit("")).alias("bank"), "day", "charge_id", "retailer", memo.alias("memo"),
                    F.inline(entries))
            .select("bank", "day", "charge_id", "line", "account", "debit", "credit", "retailer", "memo"))
