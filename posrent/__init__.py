"""Equipment-lease billing and receivables analytics on Spark.

The library turns raw tables of terminals, merchants, leases, payments, notices,
rent charges and chargebacks into the monthly rent roster, the reconciled lease
table, months due and balances, the payments that can be debited for rent, and
the 30/60/90-day delinquency and inactive-merchant reports.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst prunes, pushes down and plans the work.
"""

from posrent.defaults import AS_OF, PERIOD_END, PERIOD_START, REPORT_DAY, SYNC_USER

__all__ = ["AS_OF", "PERIOD_END", "PERIOD_START", "REPORT_DAY", "SYNC_USER"]
