"""Collecting rent over a range of days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame

from posrent.functions.dates import days_in_range
from posrent.operators.collection import conflicting_leases, rent_charges, rent_payments
from posrent.sources.attempts import write_attempt
from posrent.sources.tables import LeaseTables

COLLECTED_COLUMNS = ["day", "retailer", "payment_id", "months", "amount", "months_left"]


@dataclass
class RentCollection:
    collected: DataFrame
    charges: DataFrame
    conflicts: DataFrame


def collect_rent(t: LeaseTables, folder: str, first: date, last: date,
                 lease_charges: DataFrame | None = None) -> RentCollection:
    """Take the rent owed from the payments of each day and write the charges that this makes.

    Under ``folder``, ``collected`` holds a row per payment charged, ``charges`` the
    new charges, and ``conflicts`` the merchants set aside. ``charges`` of the result
    is the whole new table: the given charges and the new ones. Each month starts
    from the charges of the months before, as a run of its own would, so a second run
    over the new table charges nothing.
    """
    spark = t.spark
    charges = t.lease_charges if lease_charges is None else lease_charges
    collected = []
    for month, days in groupby(days_in_range(first, last), lambda day: day.replace(day=1)):
        days = list(days)
        paying = rent_payments(t.leases, charges, t.payments, t.payment_notices, days[0], days[-1])
        paying = spark.read.parquet(write_attempt(paying, f"{folder}/collected/month={month}"))
        new = write_attempt(rent_charges(paying, charges), f"{folder}/charges/month={month}")
        charges = charges.unionByName(spark.read.parquet(new))
        collected.append(paying.select(COLLECTED_COLUMNS))
    conflicts = spark.read.parquet(write_attempt(conflicting_leases(t.leases), f"{folder}/conflicts"))
    for more in collected[1:]:
        collected[0] = collected[0].union(more)
    return RentCollection(collected[0], charges, conflicts)
