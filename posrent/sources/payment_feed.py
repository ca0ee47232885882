"""Loading the raw payment feed into a store partitioned by posting month.

A row is malformed when its id, merchant code, amount or generation time is
missing, or its posting text is not six digits forming a real ``yyMMdd`` day.
Malformed rows go to quarantine once per occurrence with their reasons; the
well-formed rows are stored without exact repeats, partitioned by posting
month. Each load writes a new store folder (an existing one is never replaced),
and the result depends only on the feed, so rerunning the same feed yields the
same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_COLUMNS = ["payment_id", "retailer", "amount", "status", "generated_at", "post_date", "post_month"]


def malformed_reasons(payments: DataFrame):
    six_digits = F.coalesce(F.col("post_date").rlike(r"^[0-9]{6}$"), F.lit(False))
    real_day = F.try_to_date(F.col("post_date"), "yyMMdd").isNotNull()
    good_post = six_digits & F.coalesce(real_day, F.lit(False)) & (
        F.date_format(F.try_to_date(F.col("post_date"), "yyMMdd"), "yyMMdd") == F.col("post_date"))
    checks = [
        (F.col("payment_id").isNull(), "missing payment_id"),
        (F.col("retailer").isNull(), "missing retailer"),
        (F.col("amount").isNull(), "missing amount"),
        (F.col("generated_at").isNull(), "missing generated_at"),
        (~F.coalesce(good_post, F.lit(False)), "bad post_date"),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())


def split_feed(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows without exact repeats plus ``post_month``, quarantined rows with ``reasons``)."""
    tagged = payments.withColumn("reasons", malformed_reasons(payments))
    good = (tagged.where(F.size("reasons") == 0).drop("reasons").distinct()
            .withColumn("post_month", F.concat(F.lit("20"), F.substring("post_date", 1, 4))))
    quarantine = tagged.where(F.size("reasons") > 0)
    return good.select(*STORE_COLUMNS), quarantine


def ingest_payment_feed(payments: DataFrame, store_path: str, quarantine_path: str) -> DataFrame:
    """Write the store (by posting month) and the quarantine; return the stored rows read back."""
    good, quarantine = split_feed(payments)
    good.write.mode("errorifexists").partitionBy("post_month").parquet(store_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    spark = payments.sparkSession
    schema = "payment_id bigint, retailer string, amount decimal(18,2), status int, " \
             "generated_at timestamp_ntz, post_date string, post_month string"
    return spark.read.schema(schema).parquet(store_path).select(*STORE_COLUMNS)
