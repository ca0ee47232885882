"""Next-month payment volume per merchant from its monthly history.

Volume is the sum of a merchant's distinct paid payments per calendar month.
Each merchant seen in the history window is expanded to every month of the
window (a fixed, small number), so months without payments count as zero;
the forecast is the least-squares line through those months, evaluated at the
next month and floored at zero. The line's slope and intercept are ordinary
aggregates (``regr_slope`` / ``regr_intercept``), computed partially per task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.defaults import REPORT_DAY
from posrent.functions.dates import as_date
from posrent.operators.statements import paid_payments


def month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def payment_volume_forecast(payments: DataFrame, as_of: date = REPORT_DAY, history_months: int | None = None) -> DataFrame:
    """Forecast each merchant's volume for the month after ``as_of``.

    The line runs through the complete months before that of ``as_of``: all
    from the merchant's first payment on, or the last ``history_months``. One
    month alone is its own forecast.
    """
    d = as_date(as_of)
    now = d.year * 12 + d.month - 1
    target = now + 1
    first = 0 if history_months is None else now - history_months
    monthly = (paid_payments(payments)
               .withColumn("_m", month_index(F.col("generated_at")))
               .where((F.col("_m") >= first) & (F.col("_m") < now))
               .groupBy("retailer", "_m").agg(F.sum("amount").alias("_volume")))
    begin = F.min("_m") if history_months is None else F.lit(first)
    grid = (monthly.groupBy("retailer").agg(begin.alias("_first"))
            .select("retailer", F.explode(F.sequence(F.col("_first"), F.lit(now - 1))).alias("_m")))
    series = (grid.join(monthly, ["retailer", "_m"], "left")
              .withColumn("_v", F.coalesce(F.col("_volume"), F.lit(0)).cast("double"))
              .withColumn("_x", F.col("_m").cast("double")))
    fit = series.groupBy("retailer").agg(
        F.coalesce(F.regr_slope("_v", "_x"), F.lit(0.0)).alias("trend"),
        F.coalesce(F.regr_intercept("_v", "_x"), F.avg("_v")).alias("_b"),
        F.avg("_v").alias("_mean"),
        F.max(F.when(F.col("_m") == now - 1, F.col("_v"))).alias("_last"),
        F.count(F.when(F.col("_volume").isNotNull(), 1)).alias("active_months"))
    y, m = divmod(target, 12)
    forecast = F.greatest(F.col("_b") + F.col("trend") * F.lit(float(target)), F.lit(0.0))
    return fit.select(
        "retailer",
        F.lit(f"{y:04d}-{m + 1:02d}").alias("forecast_month"),
        F.col("active_months").cast("int"),
        F.col("_last").cast("decimal(28,2)").alias("last_volume"),
        F.col("_mean").cast("decimal(28,2)").alias("mean_volume"),
        "trend",
        forecast.cast("decimal(28,2)").alias("forecast"),
    )
