"""Report subscriptions: who receives the monthly reports (type 1) and the error mails (type 2).

Addresses are used exactly as stored: never trimmed, lower-cased or
deduplicated. An address with no visible character (NULL, empty, spaces or
tabs only) is never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.functions.text import has_visible_char

REPORTS = 1
ERRORS = 2


def recipients(destinations: DataFrame, system_id: int | None = None, type_id: int | None = None) -> DataFrame:
    """Addresses of live subscribers, for one system and message type or for all."""
    live = ((F.col("status") == 1) & (F.col("employee_status") == 1) & has_visible_char(F.col("email")))
    if system_id is not None:
        live = live & (F.col("system_id") == system_id)
    if type_id is not None:
        live = live & (F.col("type_id") == type_id)
    return destinations.where(live).select("destination_id", "system_id", "type_id", "email")


def recipient_audit(destinations: DataFrame) -> DataFrame:
    """One row per subscription problem: blank, inactive employee or subscription, untidy address."""
    blank = ~has_visible_char(F.col("email"))
    untidy = ~blank & (F.col("email").rlike(r"^\s|\s$") | (F.col("email") != F.lower(F.col("email"))))
    problems = F.array(
        F.when(blank, F.lit("blank address")),
        F.when(~F.coalesce(F.col("employee_status") == 1, F.lit(False)), F.lit("inactive employee")),
        F.when(~F.coalesce(F.col("status") == 1, F.lit(False)), F.lit("inactive subscription")),
        F.when(untidy, F.lit("untidy address")),
    )
    return (destinations.select("destination_id", "email", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull())
            .select("destination_id", "problem", "email"))
