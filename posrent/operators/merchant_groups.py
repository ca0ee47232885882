"""Parent merchants tied by shared bank accounts, and what each group owes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.functions.components import connected_components


def merchant_groups(account_links: DataFrame) -> DataFrame:
    """``(affiliation_id, group_id)`` of every parent merchant tied to another.

    Two parents are tied when both have an active link to the same account,
    directly or through others. Each parent is tied to the smallest one of each of
    its accounts, so an account with very many parents costs one tie per parent.
    """
    live = account_links.where(F.col("status") == 1).select("affiliation_id", "account_id").distinct()
    smallest = live.groupBy("account_id").agg(F.min("affiliation_id").alias("a"))
    ties = live.join(smallest, "account_id").select("a", F.col("affiliation_id").alias("b"))
    return connected_components(ties).select(F.col("node").alias("affiliation_id"), F.col("component").alias("group_id"))


def connected_merchants(affiliations: DataFrame, account_links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per parent merchant its group, the group's size, and the live leases and balance of the whole group.

    ``ledger`` must carry ``parent_retailer``. Leases are summed per parent code
    first; a code that several parents of a group share counts once. Ids that occur
    in links only tie others and count as members.
    """
    groups = merchant_groups(account_links)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    grouped = (affiliations.select("affiliation_id", "parent_retailer").join(groups, "affiliation_id", "left")
               .withColumn("group_id", F.coalesce("group_id", "affiliation_id")))
    owed = (ledger.where(F.col("status") > 0).groupBy("parent_retailer")
            .agg(F.count(F.lit(1)).alias("leases"), F.sum("balance").alias("balance")))
    totals = (grouped.select("group_id", "parent_retailer").distinct().join(owed, "parent_retailer")
              .groupBy("group_id").agg(F.sum("leases").alias("leases"), F.sum("balance").alias("balance")))
    return (grouped.join(sizes, "group_id", "left").join(totals, "group_id", "left")
            .select("affiliation_id", "group_id", F.coalesce("members", F.lit(1)).cast("bigint").alias("members"),
                    F.coalesce("leases", F.lit(0)).cast("bigint").alias("leases"),
                    F.coalesce("balance", F.lit(0)).cast("decimal(38,2)").alias("balance")))
