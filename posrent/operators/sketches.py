"""Approximate answers over the payment feed.

* Daily payers use HyperLogLog++ (``approx_count_distinct``), whose sketches
  merge across tasks, so a day's distinct count never gathers its merchants.
* Payment quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``), which return values that occur in the data.
* Heavy hitters count rows per merchant with partial aggregation on every map
  task, which keeps at most one row per merchant and task in the shuffle; the
  counts are exact, which satisfies any approximation bound.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.defaults import PERIOD_END, PERIOD_START
from posrent.operators.statements import period_paid

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_active_payers(payments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct merchants paid (status 0) each day."""
    return (payments.where(F.col("status") == 0)
            .groupBy(F.to_date("generated_at").alias("day"))
            .agg(F.approx_count_distinct("retailer", rsd).alias("payers")))


def approx_payment_quantiles(payments: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each merchant's paid amounts in the period."""
    rows = period_paid(payments, start, end).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (rows.groupBy("retailer").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("retailer", "n", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def heavy_hitter_merchants(payments: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants receiving at least ``share`` of all payment rows, with their row counts."""
    per_code = (payments.where(F.col("retailer").isNotNull())
                .groupBy("retailer").agg(F.count(F.lit(1)).alias("rows")))
    total = payments.agg(F.count(F.lit(1)))
    return per_code.where(F.col("rows") >= total.scalar() * F.lit(share)).select("retailer", "rows")
