"""The lease ledger: months due, balance and first unpaid month per lease.

Accrual starts one calendar month before the lease was created (so a new lease
owes one month at once) and ends on the disable date, or on the as-of day when
the lease was never disabled. Every collected rent charge of the merchant pays
one month, whatever its date; the current rent reprices all arrears, and a lease
that paid ahead carries negative months due.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posrent.defaults import AS_OF
from posrent.functions.dates import date_literal, month_boundaries, shift_months

LEDGER_COLUMNS = ["retailer", "parent", "consolidate", "amount", "start_date", "end_date", "balance",
                  "months_due", "due_month", "pos_count", "status", "alerts"]


def collected_months(lease_charges: DataFrame) -> DataFrame:
    """Collected charges per merchant code (status 1, repeats counted).

    Aggregating before the join keeps one row per merchant on the charge side,
    so the join to leases never fans out and a merchant with many charges
    shuffles one partial count per map task instead of every charge.
    """
    return (lease_charges.where(F.col("status") == 1)
            .groupBy("retailer").agg(F.count(F.lit(1)).alias("paid")))


def lease_ledger(leases: DataFrame, lease_charges: DataFrame, as_of: datetime = AS_OF,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One ledger row per lease row (repeats repeat) at ``as_of``.

    ``keep`` names extra lease columns to carry through after the ledger columns.
    """
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast("int")
    start = shift_months(F.to_date("created_at"), -1)
    end = F.coalesce(F.to_date("disabled_at"), date_literal(as_of))
    ledger = (leases.join(collected_months(lease_charges), "retailer", "left")
              .withColumn("start_date", start)
              .withColumn("end_date", end)
              .withColumn("_paid", paid))
    months_due = (month_boundaries(F.col("start_date"), F.col("end_date")) - F.col("_paid")).cast("int")
    return (ledger
            .withColumn("months_due", months_due)
            .select(
                "retailer",
                F.when(F.col("consolidate") == 2, F.col("retailer")).otherwise(F.col("parent_retailer")).alias("parent"),
                "consolidate",
                "amount",
                "start_date",
                "end_date",
                (F.col("months_due") * F.col("amount")).cast("decimal(29,2)").alias("balance"),
                "months_due",
                shift_months(F.col("start_date"), F.col("_paid")).alias("due_month"),
                "pos_count",
                "status",
                "alerts",
                *keep,
            ))


def overpaid_leases(ledger: DataFrame) -> DataFrame:
    """Leases that paid ahead: negative months due and the credit it represents."""
    return (ledger.where(F.col("months_due") < 0)
            .select("retailer", "status", "months_due",
                    (-F.col("balance")).cast("decimal(29,2)").alias("credit")))


def billing_parent_balances(ledger: DataFrame) -> DataFrame:
    """Receivable totals per billing parent over active leases (NULL parent is one group)."""
    return (ledger.where(F.col("status") > 0)
            .groupBy("parent")
            .agg(F.count(F.lit(1)).alias("leases"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount"),
                 F.sum("balance").cast("decimal(38,2)").alias("balance"),
                 F.sum("months_due").cast("bigint").alias("months_due"),
                 F.max("months_due").cast("int").alias("max_months_due")))


def lease_vintage_delinquency(leases: DataFrame, lease_charges: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Delinquency by lease start cohort (yyyy-MM of creation)."""
    ledger = lease_ledger(leases.withColumn("cohort", F.date_format("created_at", "yyyy-MM")),
                          lease_charges, as_of, keep=("cohort",))
    late = is_delinquent(F.col("status"), F.col("months_due"))
    return (ledger.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("leases"),
                 F.count(F.when(F.col("status") == 1, 1)).alias("active"),
                 F.count(F.when(late, 1)).alias("delinquent"),
                 F.coalesce(F.sum(F.when(late, F.col("balance"))), F.lit(0))
                 .cast("decimal(38,2)").alias("balance")))


def is_delinquent(status, months_due):
    """Active (status 1) and owing more than one month."""
    return (status == 1) & (months_due > 1)


def monthly_ledgers(leases: DataFrame, lease_charges: DataFrame, days) -> DataFrame:
    """One ledger per calendar month touched by ``days``, tagged with ``month`` (yyyy-MM).

    Months due depend on the as-of day only through its month, so any day of
    the month gives the same ledger. The number of months is a run parameter.
    """
    by_month = {}
    for d in days:
        by_month.setdefault(d.strftime("%Y-%m"), d)
    frames = [lease_ledger(leases, lease_charges, datetime(d.year, d.month, d.day, 22))
              .withColumn("month", F.lit(m)) for m, d in sorted(by_month.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def collected_by_day(lease_charges: DataFrame, markers: DataFrame) -> DataFrame:
    """Collected charges of each merchant up to and including each ``(retailer, report_day)`` marker.

    Charges with no date cannot be placed in time and are left out. Charges are
    counted per merchant and day, then a running sum per merchant is read off
    at each marker: a merchant's window holds one row per charging
    day plus one per marker, however many charges it has.
    """
    charged = (lease_charges.where((F.col("status") == 1) & F.col("charged_at").isNotNull())
               .groupBy("retailer", F.to_date("charged_at").alias("_t"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_marker", F.lit(0)))
    marks = (markers.select("retailer", F.col("report_day").alias("_t")).distinct()
             .withColumn("_n", F.lit(0).cast("bigint")).withColumn("_marker", F.lit(1)))
    running = Window.partitionBy("retailer").orderBy("_t", "_marker").rowsBetween(Window.unboundedPreceding, 0)
    return (charged.unionByName(marks)
            .withColumn("_paid", F.sum("_n").over(running))
            .where(F.col("_marker") == 1)
            .select("retailer", F.col("_t").alias("report_day"), "_paid"))


def alive_at(day: Column) -> Column:
    """Whether a lease row was live at the 22:00 run of ``day``, judged from its current row.

    Live: created by then, and either active (status 1) and not disabled before
    it, or disabled after it. Status 2 leases never appear in the reports; a
    disabled lease with no disable time cannot be placed in time.
    """
    run_at = F.to_timestamp_ntz(F.concat(day.cast("string"), F.lit(" 22:00:00")))
    live = (((F.col("status") == 1) & (F.col("disabled_at").isNull() | (F.col("disabled_at") > run_at)))
            | ((F.col("status") == 0) & (F.col("disabled_at") > run_at)))
    return (F.to_date("created_at") <= day) & F.coalesce(live, F.lit(False))


def live_days(days) -> Column:
    """The given days on which a lease row was live. A lease takes part only in the days of its own life."""
    return F.filter(F.array(*[F.lit(d) for d in sorted(days)]).cast("array<date>"), alive_at)


def aging_state(months_due: Column) -> Column:
    """'current' (at most one month due), '30', '60' or '90+' by months pending (months due - 1)."""
    pending = months_due - 1
    return (F.when(months_due <= 1, "current").when(pending == 1, "30").when(pending == 2, "60")
            .otherwise("90+"))


def delinquency_roll_rates(leases: DataFrame, lease_charges: DataFrame, report_days) -> DataFrame:
    """How leases move between aging states from one report day to the next.

    Each lease row is expanded to the consecutive pairs of report days at
    whose first day it was live; its months due at
    both days use the charges collected by then. A lease no longer live at the
    second day moves to 'closed'. ``share`` is the fraction of the leases in
    ``from_state`` at the first day that moved to ``to_state``.
    """
    days = sorted(report_days)
    pairs = F.array(*[F.struct(F.lit(a).alias("from_day"), F.lit(b).alias("to_day"))
                      for a, b in zip(days, days[1:])])
    rows = (leases.withColumn("_p", F.explode(F.filter(pairs, lambda pair: alive_at(pair["from_day"]))))
            .select("*", "_p.from_day", "_p.to_day").drop("_p")
            .withColumn("_alive_next", alive_at(F.col("to_day"))))
    markers = (rows.select("retailer", F.col("from_day").alias("report_day"))
               .unionByName(rows.select("retailer", F.col("to_day").alias("report_day"))))
    paid = collected_by_day(lease_charges, markers)
    start = shift_months(F.to_date("created_at"), -1)
    with_paid = (rows
                 .join(paid.withColumnRenamed("report_day", "from_day").withColumnRenamed("_paid", "_p1"),
                       ["retailer", "from_day"], "left")
                 .join(paid.withColumnRenamed("report_day", "to_day").withColumnRenamed("_paid", "_p2"),
                       ["retailer", "to_day"], "left"))
    due1 = month_boundaries(start, F.col("from_day")) - F.coalesce(F.col("_p1"), F.lit(0))
    due2 = month_boundaries(start, F.col("to_day")) - F.coalesce(F.col("_p2"), F.lit(0))
    moves = with_paid.select(
        F.date_format("to_day", "yyyy-MM").alias("month"),
        aging_state(due1).alias("from_state"),
        F.when(F.col("_alive_next"), aging_state(due2)).otherwise(F.lit("closed")).alias("to_state"))
    counts = moves.groupBy("month", "from_state", "to_state").agg(F.count(F.lit(1)).alias("leases"))
    # One row per (month, from, to): at most months x 5 x 5 rows per window partition.
    total = F.sum("leases").over(Window.partitionBy("month", "from_state"))
    return counts.withColumn("share", F.col("leases") / total)


def delinquency_episodes(leases: DataFrame, lease_charges: DataFrame, report_days) -> DataFrame:
    """Spells of delinquency of each lease across the given report days, and how each ended.

    A lease is delinquent at a report day when it is live then and owes more
    than one month with the charges collected by then. A spell is a run of
    consecutive report days on which it was delinquent (a lease's live report
    days are contiguous). It ended ``cured`` when the lease was live and no
    longer delinquent at the next report day, ``closed`` when it was no longer
    live, and is ``ongoing`` at the last report day. Identical copies of a lease
    row count once; distinct rows of one merchant are separate leases.

    Each lease is expanded to the report days of its life (a number fixed by
    the run) and spells are found with windows per lease over those days.
    """
    days = sorted(report_days)
    lease = F.struct(*[F.col(c) for c in leases.columns])
    lease_days = (leases.distinct().withColumn("_lease", lease)
                  .withColumn("report_day", F.explode(live_days(days))))
    paid = collected_by_day(lease_charges, lease_days.select("retailer", "report_day"))
    due = (month_boundaries(shift_months(F.to_date("created_at"), -1), F.col("report_day"))
           - F.coalesce(F.col("_paid"), F.lit(0)))
    order = Window.partitionBy("_lease").orderBy("report_day")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = (lease_days.join(paid, ["retailer", "report_day"], "left")
            .withColumn("_due", due)
            .withColumn("_late", F.col("_due") > 1)
            .withColumn("_changed", F.coalesce(F.lag("_late").over(order) != F.col("_late"), F.lit(True)))
            .withColumn("_spell", F.sum(F.col("_changed").cast("int")).over(running))
            .withColumn("_next_late", F.lead("_late").over(order)))
    spells = (rows.where("_late")
              .groupBy("_lease", "_spell")
              .agg(F.min("report_day").alias("spell_start"), F.max("report_day").alias("spell_end"),
                   F.count(F.lit(1)).alias("report_days"),
                   F.max(F.col("_due") - 1).alias("peak_months_pending"),
                   F.max_by("_next_late", "report_day").alias("_after")))
    outcome = (F.when(F.col("spell_end") == F.lit(days[-1]), F.lit("ongoing"))
               .when(F.col("_after").isNull(), F.lit("closed"))
               .otherwise(F.lit("cured")))
    return spells.select(
        "_lease.retailer", "_lease.created_at", "_lease.status", "_lease.amount",
        "spell_start", "spell_end", F.col("report_days").cast("bigint").alias("report_days"),
        F.col("peak_months_pending").cast("int").alias("peak_months_pending"), outcome.alias("outcome"))


def cure_rates(episodes: DataFrame, names: DataFrame) -> DataFrame:
    """Per bank and month a delinquency spell began: spells, how many were cured, closed or are ongoing.

    ``episodes`` comes from :func:`delinquency_episodes`; ``names`` maps each
    merchant code to its bank (a code under two outlets counts under each).
    Spells are counted per (merchant, start month, outcome) before meeting the
    bank lookup. ``mean_cure_report_days`` is the mean length of cured spells.
    """
    per_merchant = (episodes.groupBy("retailer", F.date_format("spell_start", "yyyy-MM").alias("start_month"))
                    .agg(F.count(F.lit(1)).alias("_spells"),
                         F.count(F.when(F.col("outcome") == "cured", 1)).alias("_cured"),
                         F.count(F.when(F.col("outcome") == "closed", 1)).alias("_closed"),
                         F.count(F.when(F.col("outcome") == "ongoing", 1)).alias("_ongoing"),
                         F.sum(F.when(F.col("outcome") == "cured", F.col("report_days"))).alias("_cure_days")))
    rows = (per_merchant.join(names.select("retailer", "bank"), "retailer", "left")
            .withColumn("bank", F.coalesce(F.col("bank"), F.lit(""))))
    out = (rows.groupBy("bank", "start_month")
           .agg(*[F.sum(f"_{c}").cast("bigint").alias(c) for c in ("spells", "cured", "closed", "ongoing")],
                F.sum("_cure_days").alias("_cure_days")))
    return (out.withColumn("cure_rate", F.col("cured") / F.col("spells"))
            .withColumn("mean_cure_report_days",
                        F.when(F.col("cured") > 0, F.col("_cure_days") / F.col("cured")))
            .drop("_cure_days"))


def monthly_report_series(leases: DataFrame, lease_charges: DataFrame, report_days) -> DataFrame:
    """Delinquency counts and balances at each given report day, rebuilt from history.

    For each report day, a lease counts when it existed and was not yet
    disabled at the day's 22:00 run, and its months due are measured with the
    rent charges collected up to that time. Leases are expanded to the report
    days that fall within their life (a number bounded by the run's report
    days) and charges are counted per merchant and day with a running sum,
    so no merchant's history is ever gathered whole.
    """
    spark = leases.sparkSession
    days = sorted(report_days)
    cal = spark.createDataFrame([(d,) for d in days], "report_day date")
    lease_days = leases.withColumn("report_day", F.explode(live_days(days)))
    paid = collected_by_day(lease_charges, lease_days.select("retailer", "report_day"))
    rows = (lease_days.join(paid, ["retailer", "report_day"], "left")
            .withColumn("_due", month_boundaries(shift_months(F.to_date("created_at"), -1), F.col("report_day"))
                        - F.coalesce(F.col("_paid"), F.lit(0)))
            .where(F.col("_due") > 1))
    pending = F.col("_due") - 1
    out = (rows.groupBy("report_day")
           .agg(F.count(F.lit(1)).alias("delinquent"),
                F.sum(pending * F.col("amount")).cast("decimal(38,2)").alias("balance"),
                F.count(F.when(pending == 1, 1)).alias("bucket_30"),
                F.count(F.when(pending == 2, 1)).alias("bucket_60"),
                F.count(F.when(pending > 2, 1)).alias("bucket_90")))
    return (cal.join(out, "report_day", "left")
            .select("report_day", F.coalesce("delinquent", F.lit(0)).cast("bigint").alias("delinquent"),
                    F.coalesce("balance", F.lit(0)).cast("decimal(38,2)").alias("balance"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bucket_30", "bucket_60", "bucket_90")]))
