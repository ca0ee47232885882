"""Reconciling the lease table with the day's roster.

The upsert inserts merchants never seen before, refreshes every active lease of
a merchant in the roster, and leaves disabled leases alone (a disabled merchant
that returns is not reactivated). The sweep then disables every active lease
the day's sync did not touch. Both are pure functions from the old table to the
new one; the caller writes the result as a new version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.defaults import AS_OF, SYNC_USER
from posrent.functions.dates import date_literal, month_boundaries, ts_literal
from posrent.operators.roster import accepted, overflows, roster_winners
from posrent.sources.schemas import LEASE_COLUMNS

STALE_REASON = "DEBITO SUSPENDIDO POR ADMINISTRATIVOS"
OVER_ALERTED_REASON = "DEBITO SUSPENDIDO POR FALTA DE TRANSACCIONES"
CODE_WIDTH = 19
USER_WIDTH = 25


def storable_roster(roster: DataFrame) -> DataFrame:
    """Accepted roster rows as stored: codes cut to 19 characters, NULL consolidate as 0."""
    return (accepted(roster)
            .select(F.substring("retailer", 1, CODE_WIDTH).alias("retailer"),
                    F.substring("parent_retailer", 1, CODE_WIDTH).alias("parent_retailer"),
                    F.coalesce(F.col("consolidate"), F.lit(0)).cast("int").alias("consolidate"),
                    F.col("amount").cast("decimal(18,2)").alias("amount"),
                    F.col("pos_count").cast("int").alias("pos_count")))


def sync_leases(leases: DataFrame, roster: DataFrame, as_of: datetime = AS_OF,
                user: str = SYNC_USER, change: str | None = None) -> DataFrame:
    """Upsert the roster into the lease table at ``as_of``.

    One full outer join on the merchant code: matched active rows take the
    winning roster values and the modification stamp, roster-only merchants are
    inserted, and everything else passes unchanged. ``change`` names an extra
    column that tells ``inserted`` and ``updated`` rows from the others (NULL).
    """
    winners = roster_winners(storable_roster(roster))
    r = winners.select(F.col("retailer").alias("_r_retailer"),
                       *[F.col(c).alias(f"_r_{c}") for c in ("parent_retailer", "consolidate", "amount", "pos_count")])
    left = leases.select(*LEASE_COLUMNS).withColumn("_in_leases", F.lit(True))
    joined = left.join(r, left["retailer"] == r["_r_retailer"], "full_outer")
    stamp, who = ts_literal(as_of), F.lit(user[:USER_WIDTH])
    inserted = F.col("_in_leases").isNull()
    refreshed = F.col("_in_leases") & F.col("_r_retailer").isNotNull() & (F.col("status") > 0)

    def pick(col: str, roster_value, insert_value=None):
        insert_value = roster_value if insert_value is None else insert_value
        return (F.when(inserted, insert_value)
                .when(refreshed, roster_value)
                .otherwise(F.col(col)))

    typed_null = {c: F.lit(None).cast(t) for c, t in (("disabled_at", "timestamp_ntz"),
                                                       ("disabled_reason", "string"))}
    return joined.select(
        F.coalesce(F.col("retailer"), F.col("_r_retailer")).alias("retailer"),
        pick("parent_retailer", F.col("_r_parent_retailer")).alias("parent_retailer"),
        pick("consolidate", F.col("_r_consolidate")).alias("consolidate"),
        pick("amount", F.col("_r_amount")).alias("amount"),
        pick("pos_count", F.col("_r_pos_count")).alias("pos_count"),
        F.when(inserted, F.lit(1)).otherwise(F.col("status")).alias("status"),
        F.when(inserted, F.lit(0)).otherwise(F.col("alerts")).alias("alerts"),
        F.when(inserted, who).otherwise(F.col("created_by")).alias("created_by"),
        F.when(inserted, stamp).otherwise(F.col("created_at")).alias("created_at"),
        pick("modified_by", who).alias("modified_by"),
        pick("modified_at", stamp).alias("modified_at"),
        F.when(inserted, typed_null["disabled_at"]).otherwise(F.col("disabled_at")).alias("disabled_at"),
        F.when(inserted, typed_null["disabled_reason"]).otherwise(F.col("disabled_reason")).alias("disabled_reason"),
        *([F.when(inserted, "inserted").when(refreshed, "updated").alias(change)] if change else []),
    )


def is_stale(as_of: datetime):
    day = date_literal(as_of)
    touched_before = F.to_date("modified_at") < day
    never_modified = F.col("modified_at").isNull() & (F.to_date("created_at") < day)
    return (F.col("status") > 0) & F.coalesce(touched_before | never_modified, F.lit(False))


def disable_where(leases: DataFrame, condition, as_of: datetime, reason: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Set status 0, the disable time and reason on rows meeting ``condition``; ``keep`` names extra columns to keep."""
    hit = F.coalesce(condition, F.lit(False))
    return leases.select(*[
        F.when(hit, F.lit(0)).otherwise(F.col(c)).alias(c) if c == "status" else
        F.when(hit, ts_literal(as_of)).otherwise(F.col(c)).alias(c) if c == "disabled_at" else
        F.when(hit, F.lit(reason)).otherwise(F.col(c)).alias(c) if c == "disabled_reason" else
        F.col(c)
        for c in (*LEASE_COLUMNS, *keep)
    ])


def disable_stale(leases: DataFrame, as_of: datetime = AS_OF, reason: str = STALE_REASON,
                  protect: DataFrame | None = None) -> DataFrame:
    """Disable active leases not touched on the day of ``as_of`` (idempotent).

    A roster row that can't be stored leaves its merchant's lease untouched, so
    the sweep disables it. Pass these rows (``sync_rejects``) as ``protect`` to
    keep such leases active.
    """
    if protect is None:
        return disable_where(leases, is_stale(as_of), as_of, reason)
    rejected = protect.select(F.substring("retailer", 1, CODE_WIDTH).alias("_rejected")).distinct()
    marked = leases.join(rejected, leases["retailer"] == rejected["_rejected"], "left")
    return disable_where(marked, is_stale(as_of) & F.col("_rejected").isNull(), as_of, reason)


def disable_over_alerted(leases: DataFrame, as_of: datetime = AS_OF, limit: int = 3,
                         reason: str = OVER_ALERTED_REASON) -> DataFrame:
    """Disable active leases whose alert count exceeds ``limit``; NULL alerts never qualify."""
    return disable_where(leases, (F.col("status") > 0) & (F.col("alerts") > limit), as_of, reason)


def increment_alerts(leases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add one alert to active leases whose merchant has an active ledger row owing over a month.

    The ledger side is reduced to distinct merchant codes first, so each lease
    row changes once however many ledger rows match.
    """
    owing = (ledger.where((F.col("status") > 0) & (F.col("months_due") > 1))
             .select(F.col("retailer").alias("_owing")).distinct())
    joined = leases.join(owing, leases["retailer"] == owing["_owing"], "left")
    hit = (F.col("status") > 0) & F.col("_owing").isNotNull()
    return joined.select(*[
        F.when(hit, F.col("alerts") + 1).otherwise(F.col("alerts")).alias("alerts") if c == "alerts" else F.col(c)
        for c in LEASE_COLUMNS
    ])


def sync_summary(roster: DataFrame) -> DataFrame:
    """One row: roster rows processed (not rejected) and in total."""
    return roster.agg(
        (F.count(F.lit(1)) - F.count(F.when(overflows(F.col("amount")), 1))).cast("bigint").alias("processed"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )


def sync_outcomes(leases: DataFrame, roster: DataFrame, as_of: datetime = AS_OF,
                  user: str = SYNC_USER) -> DataFrame:
    """What the day's sync did to each merchant found in the roster or the lease table."""
    roster_stats = (roster.groupBy("retailer")
                    .agg(F.count(F.lit(1)).alias("roster_rows"),
                         F.count(F.when(~overflows(F.col("amount")), 1)).alias("_accepted")))
    lease_stats = (leases.groupBy("retailer")
                   .agg(F.count(F.lit(1)).alias("lease_rows"),
                        F.max((F.col("status") > 0).cast("int")).alias("_active")))
    swept = (sync_leases(leases, roster, as_of, user)
             .where(is_stale(as_of))
             .select("retailer").distinct()
             .withColumn("_disabled", F.lit(True)))
    stats = (roster_stats.join(lease_stats, "retailer", "full_outer")
             .join(swept, "retailer", "left")
             .fillna(0, ["roster_rows", "_accepted", "lease_rows", "_active"]))
    outcome = (F.when((F.col("_accepted") > 0) & (F.col("lease_rows") == 0), "inserted")
               .when((F.col("_accepted") > 0) & (F.col("_active") == 1), "updated")
               .when(F.col("_accepted") > 0, "skipped")
               .when(F.col("_disabled"), "disabled")
               .when(F.col("roster_rows") > 0, "rejected")
               .otherwise("unchanged"))
    return stats.select("retailer", outcome.alias("outcome"),
                        F.col("roster_rows").cast("bigint"), F.col("lease_rows").cast("bigint"))


def reactivation_blocked(leases: DataFrame, roster: DataFrame) -> DataFrame:
    """Disabled leases whose merchant is back in the roster with an accepted row."""
    winners = roster_winners(accepted(roster))
    return (leases.where(F.col("status") == 0)
            .join(winners.select("retailer", F.col("amount").alias("roster_amount"),
                                 F.col("pos_count").alias("roster_pos_count")), "retailer")
            .select("retailer", "disabled_at", "disabled_reason",
                    F.col("roster_amount").cast("decimal(28,2)"), F.col("roster_pos_count").cast("bigint")))


def reactivate_leases(leases: DataFrame, roster: DataFrame, as_of: datetime = AS_OF, user: str = SYNC_USER) -> DataFrame:
    """The lease table with leases brought back that the sweep disabled and whose merchant is in the roster again.

    They take the roster's values as an active lease would. Their creation moves on
    by the months that they were disabled, so these months are never owed. Merchants
    with differing lease rows, and leases disabled for another reason, stay as they are.
    """
    winners = roster_winners(storable_roster(roster))
    alike = (leases.distinct().groupBy("retailer").agg(F.count(F.lit(1)).alias("rows")).where("rows = 1")
             .join(winners, "retailer").select("retailer", F.struct("parent_retailer", "consolidate", "amount", "pos_count")
                                               .alias("now")))
    back = ((F.col("status") == 0) & (F.col("disabled_reason") == STALE_REASON) & F.col("now").isNotNull())
    away = F.coalesce(month_boundaries(F.col("disabled_at"), date_literal(as_of)), F.lit(0))
    values = {**{c: F.col(f"now.{c}") for c in ("parent_retailer", "consolidate", "amount", "pos_count")},
              "status": F.lit(1), "created_at": F.col("created_at") + F.make_ym_interval(F.lit(0), away),
              "modified_by": F.lit(user[:USER_WIDTH]), "modified_at": ts_literal(as_of),
              "disabled_at": F.lit(None), "disabled_reason": F.lit(None)}
    return leases.join(alike, "retailer", "left").select(*[
        F.when(back, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in LEASE_COLUMNS])


def rent_drift(leases: DataFrame, roster: DataFrame) -> DataFrame:
    """Active leases whose stored rent or terminal count differs from the roster's winner."""
    winners = roster_winners(accepted(roster))
    joined = (leases.where(F.col("status") > 0)
              .join(winners.select("retailer", F.col("amount").alias("roster_amount"),
                                   F.col("pos_count").alias("roster_pos_count")), "retailer"))
    differs = ~(F.col("amount").eqNullSafe(F.col("roster_amount"))) | \
        ~(F.col("pos_count").cast("bigint").eqNullSafe(F.col("roster_pos_count")))
    return (joined.where(differs)
            .select("retailer", F.col("amount").alias("lease_amount"),
                    F.col("roster_amount").cast("decimal(28,2)"),
                    F.col("pos_count").alias("lease_pos_count"),
                    F.col("roster_pos_count").cast("bigint"),
                    (F.col("roster_amount") - F.col("amount")).cast("decimal(29,2)").alias("change")))
