"""Default run parameters.

The nightly sync runs at 22:00; the default run is the report day 2025-11-28,
whose activity period is the previous calendar month.
"""

from datetime import date, datetime

AS_OF = datetime(2025, 11, 28, 22, 0, 0)
REPORT_DAY = date(2025, 11, 28)
PERIOD_START = date(2025, 10, 1)
PERIOD_END = date(2025, 10, 31)
SYNC_USER = "svc_sync"
SYNC_HOUR = 22
