"""The daily rent roster: what each merchant should pay per month.

A terminal is billable when its rent is positive, its status is exactly the
text ``'0'`` and either start date falls before midnight of the roster day.
Billable terminals roll up through their outlet to the parent merchant; a
terminal whose outlet or parent is missing is silently dropped (see
:func:`orphan_terminals`).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posrent.defaults import REPORT_DAY
from posrent.functions.dates import as_date, date_literal, ts_literal

# A roster amount must fit decimal(18,2): sixteen integer digits.
STORABLE_LIMIT = 10 ** 16
OVERFLOW_REASON = "amount overflows decimal(18,2)"


def billable(day: date) -> Column:
    midnight = ts_literal(f"{as_date(day).isoformat()} 00:00:00")
    started = (F.col("started_at") < midnight) | (F.col("started_at_alt") < midnight)
    return (F.col("lease_amount") > 0) & (F.col("status") == "0") & F.coalesce(started, F.lit(False))


def lease_roster(terminals: DataFrame, businesses: DataFrame, affiliations: DataFrame,
                 day: date = REPORT_DAY, last: date | None = None) -> DataFrame:
    """Monthly rent and billable terminal count per (retailer, parent, consolidate).

    Terminals are summed per outlet before joining, so an outlet holding a
    large share of all terminals sends one partial row per map task through the
    shuffle instead of all its terminals, and the joins see one row per outlet.
    Outlets and parents are merged by key, not broadcast: both tables grow, and
    would otherwise go through the driver.

    With ``last``, the tables are read once for the rosters of every day from
    ``day`` to ``last``. Each row then also names the days ``since`` and ``until``
    between which it holds, so a merchant's row is repeated only when it changes.
    """
    found, by = terminals.where(billable(last or day)), []
    if last:
        billable_from = F.date_add(F.to_date(F.least("started_at", "started_at_alt")), 1)
        found, by = found.withColumn("since", F.greatest(billable_from, date_literal(as_date(day)))), ["since"]
    per_outlet = (found.groupBy("business_id", *by)
                  .agg(F.sum("lease_amount").alias("_amount"), F.count("terminal").alias("_count")))
    outlets = businesses.select("business_id", "retailer", "affiliation_id", "consolidate").hint("merge")
    parents = affiliations.select("affiliation_id", "parent_retailer").hint("merge")
    rolled = per_outlet.join(outlets, "business_id").join(parents, "affiliation_id")
    amount, count = F.sum("_amount"), F.sum("_count")
    keys = ["retailer", "parent_retailer", "consolidate"]
    if not last:
        return rolled.groupBy(*keys).agg(amount.cast("decimal(28,2)").alias("amount"),
                                         count.cast("bigint").alias("pos_count"))
    # Terminals only ever join the roster, so a running sum over the days they do so is the roster.
    days = Window.partitionBy(*keys).orderBy("since")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("since").over(days), 1), date_literal(as_date(last)))
    return (rolled.groupBy(*keys, "since").agg(amount.alias("_amount"), count.alias("_count"))
            .select(*keys, amount.over(so_far).cast("decimal(28,2)").alias("amount"),
                    count.over(so_far).cast("bigint").alias("pos_count"), "since", until.alias("until")))


def roster_changes(terminals: DataFrame, businesses: DataFrame, affiliations: DataFrame,
                   first: date, last: date) -> DataFrame:
    """Day-over-day growth of the roster from ``first`` to ``last``, per merchant and parent.

    A terminal's rent, status and start times are fixed in the table, so it is
    billable from the day after its earlier start onwards and the roster only
    changes when terminals pass that day. Each terminal is placed once, at that
    day (or at the day before ``first`` when already billable then, as the
    opening balance), summed per outlet and day, rolled up like :func:`lease_roster`, and a running sum per (merchant,
    parent, consolidate) gives the roster before and after each change: the
    window holds one row per changing day, however many terminals there are.
    The running totals at any day equal ``lease_roster`` of that day.
    """
    eve, stop = as_date(first) - timedelta(days=1), as_date(last)
    base = (F.col("lease_amount") > 0) & (F.col("status") == "0")
    billable_from = F.date_add(F.to_date(F.least("started_at", "started_at_alt")), 1)
    placed = (terminals.where(base & billable_from.isNotNull() & (billable_from <= F.lit(stop)))
              .withColumn("day", F.greatest(billable_from, F.lit(eve))))
    per_outlet = (placed.groupBy("business_id", "day")
                  .agg(F.sum("lease_amount").alias("_amount"), F.count("terminal").alias("_count")))
    rolled = (per_outlet
              .join(businesses.select("business_id", "retailer", "affiliation_id", "consolidate"), "business_id")
              .join(affiliations.select("affiliation_id", "parent_retailer"), "affiliation_id")
              .groupBy("retailer", "parent_retailer", "consolidate", "day")
              .agg(F.sum("_amount").alias("added_amount"), F.sum("_count").alias("added_terminals")))
    running = (Window.partitionBy("retailer", "parent_retailer", "consolidate").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, 0))
    after_amount = F.sum("added_amount").over(running)
    after_count = F.sum("added_terminals").over(running)
    out = (rolled.withColumn("amount_after", after_amount).withColumn("pos_count_after", after_count)
           .where(F.col("day") > F.lit(eve)))
    return out.select(
        "day", "retailer", "parent_retailer", "consolidate",
        F.col("added_terminals").cast("bigint").alias("added_terminals"),
        F.col("added_amount").cast("decimal(28,2)").alias("added_amount"),
        (F.col("amount_after") - F.col("added_amount")).cast("decimal(28,2)").alias("amount_before"),
        F.col("amount_after").cast("decimal(28,2)").alias("amount_after"),
        (F.col("pos_count_after") - F.col("added_terminals")).cast("bigint").alias("pos_count_before"),
        F.col("pos_count_after").cast("bigint").alias("pos_count_after"))


def overflows(amount: Column) -> Column:
    return F.abs(amount) >= F.lit(STORABLE_LIMIT)


def sync_rejects(roster: DataFrame) -> DataFrame:
    """Roster rows whose rent does not fit decimal(18,2), with the reason."""
    return roster.where(overflows(F.col("amount"))).withColumn("reason", F.lit(OVERFLOW_REASON))


def accepted(roster: DataFrame) -> DataFrame:
    """Roster rows that can be stored (the complement of :func:`sync_rejects`)."""
    return roster.where(~overflows(F.col("amount")))


def roster_winners(roster: DataFrame) -> DataFrame:
    """Per retailer, the roster row with the greatest (parent_retailer, consolidate).

    A max over a struct is an ordinary aggregate: it combines partially on each
    map task, so a retailer with many roster rows never gathers them in one place.
    NULL orders lowest.
    """
    best = F.max(F.struct("parent_retailer", "consolidate", "amount", "pos_count")).alias("_w")
    return (roster.groupBy("retailer").agg(best)
            .select("retailer", "_w.parent_retailer", "_w.consolidate", "_w.amount", "_w.pos_count"))


def roster_duplicates(roster: DataFrame) -> DataFrame:
    """Merchants appearing more than once in the roster, with their parents and the winner."""
    best = F.max(F.struct("parent_retailer", "consolidate", "amount"))
    return (roster.groupBy("retailer")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("parent_retailer")).alias("parents"),
                 best.alias("_w"))
            .where(F.col("rows") > 1)
            .select("retailer", "rows", "parents",
                    F.col("_w.parent_retailer").alias("winner_parent"),
                    F.col("_w.consolidate").alias("winner_consolidate"),
                    F.col("_w.amount").cast("decimal(28,2)").alias("winner_amount")))


def orphan_terminals(terminals: DataFrame, businesses: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Terminals the roster drops because their outlet or parent merchant is missing."""
    parents = affiliations.select("affiliation_id", F.lit(True).alias("_has_parent"))
    outlets = (businesses.select("business_id", "affiliation_id")
               .join(parents, "affiliation_id", "left")
               .groupBy("business_id")
               .agg(F.max(F.coalesce(F.col("_has_parent"), F.lit(False))).alias("_linked")))
    joined = terminals.join(outlets, "business_id", "left")
    reason = (F.when(F.col("_linked").isNull(), F.lit("no business"))
              .when(~F.col("_linked"), F.lit("no affiliation")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("terminal_id", "terminal", "business_id", "lease_amount", "reason"))
