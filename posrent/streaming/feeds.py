"""Payment, chargeback and notice feeds read as streams.

* Period activity: paid payments of the period meet the static chargebacks and
  per-payment charge sums as they arrive; a streaming aggregate keeps one row
  per detail group (merchant, payment, amount, chargeback, time), so repeats
  and late rows update their group exactly as the batch detail would. The
  merchant totals are taken from the latest group rows.
* Chargeback totals: each chargeback meets its payment's merchant (static,
  one row per payment id) and a streaming aggregate keeps per-merchant totals.
* Debit candidates: notices are deduplicated per (payment, day) in the stream,
  so each pair is emitted once however often it is delivered. A day is forgotten
  when later notices are ahead of it by more than the stated lateness; notices
  for it that come still later are dropped. Each batch's new
  pairs meet the static ledger and lookups and their rows are written in the
  batch's folder.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from posrent.defaults import PERIOD_END, PERIOD_START
from posrent.functions.dates import days_in_range, within_days
from posrent.operators import activity, billing, ledger
from posrent.sources.schemas import TABLE_SCHEMAS
from posrent.streaming.common import batch_writer, latest_per_key, read_batches, run_to_completion, write_batch

DETAIL_STATE_SCHEMA = StructType([
    StructField("retailer", StringType()), StructField("payment_id", LongType()),
    StructField("amount", DecimalType(18, 2)), StructField("chargeback", DecimalType(18, 2)),
    StructField("payment_date", TimestampNTZType()), StructField("lease_debit", DecimalType(28, 2)),
])
CHARGEBACK_TOTALS_SCHEMA = StructType([
    StructField("retailer", StringType()), StructField("chargebacks", LongType()),
    StructField("amount", DecimalType(28, 2)), StructField("last_registered", TimestampNTZType()),
])


def stream_payment_activity(spark: SparkSession, payments_folder: str, chargebacks: DataFrame,
                            lease_charges: DataFrame, sink: str, checkpoint: str,
                            start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Process every payment file in ``payments_folder``; return the period's merchant totals."""
    feed = spark.readStream.schema(TABLE_SCHEMAS["payments"]).parquet(payments_folder)
    paid = activity.period_payments(feed, start, end).select("retailer", "payment_id", "amount", "generated_at")
    cb = chargebacks.select("payment_id", F.col("amount").alias("_cb_amount"))
    joined = (paid.join(cb, "payment_id", "left")
              .join(activity.charge_totals(lease_charges), ["retailer", "payment_id"], "left"))
    groups = (joined.groupBy("retailer", "payment_id", "amount",
                             F.coalesce(F.col("_cb_amount"), F.lit(0)).cast("decimal(18,2)").alias("chargeback"),
                             F.col("generated_at").alias("payment_date"))
              .agg(F.coalesce(F.sum("_charge_sum"), F.lit(0)).cast("decimal(28,2)").alias("lease_debit")))
    run_to_completion(groups.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)
    detail = latest_per_key(spark, sink, ["retailer", "payment_id", "amount", "chargeback", "payment_date"],
                            DETAIL_STATE_SCHEMA)
    return activity.payment_activity(detail)


def stream_chargeback_totals(spark: SparkSession, chargebacks_folder: str, payments: DataFrame,
                             sink: str, checkpoint: str) -> DataFrame:
    """Process every chargeback file; return per-merchant running totals."""
    owners = payments.select("payment_id", "retailer").distinct()
    feed = spark.readStream.schema(TABLE_SCHEMAS["chargebacks"]).parquet(chargebacks_folder)
    totals = (feed.join(owners, "payment_id", "left")
              .groupBy("retailer")
              .agg(F.count(F.lit(1)).alias("chargebacks"),
                   F.sum("amount").cast("decimal(28,2)").alias("amount"),
                   F.max("registered_at").alias("last_registered")))
    run_to_completion(totals.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)
    return latest_per_key(spark, sink, ["retailer"], CHARGEBACK_TOTALS_SCHEMA)


LATENESS = "45 days"


def noticed_pairs(feed: DataFrame, first: date, last: date, lateness: str = LATENESS) -> DataFrame:
    """Each (payment, day) of a stream of notices once; its state holds only days within ``lateness`` of the newest."""
    day = F.to_date("generated_at")
    return (feed.where(within_days(F.col("generated_at"), first, last))
            .select("payment_id", day.cast("timestamp").alias("at"))
            .withWatermark("at", lateness).dropDuplicates(["payment_id", "at"])
            .select("payment_id", F.to_date("at").alias("day")))


def stream_debit_candidates(spark: SparkSession, notices_folder: str, leases: DataFrame, lease_charges: DataFrame,
                            payments: DataFrame, lookup: DataFrame, sink: str, checkpoint: str,
                            first: date, last: date, lateness: str = LATENESS) -> DataFrame:
    """Emit each day's debit candidates as notices arrive; return every emitted row.

    Notices may come in any order, as long as none is older than the newest by more than ``lateness``.
    """
    ledgers = ledger.monthly_ledgers(leases, lease_charges, days_in_range(first, last))
    feed = spark.readStream.schema(TABLE_SCHEMAS["payment_notices"]).parquet(notices_folder)
    pairs = noticed_pairs(feed, first, last, lateness)

    def emit(batch: DataFrame, batch_id: int) -> None:
        # Stored first, so that the planner knows how few notices there are: it then takes them to the payments
        # instead of shuffling every payment. Runs often end with an empty batch, only to forget old days.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            if batch.count():
                notices = batch.select("payment_id", F.col("day").cast("timestamp_ntz").alias("generated_at"))
                rows = billing.debit_candidates_by_day(ledgers, payments, notices, lookup, first, last)
                write_batch(rows, sink, batch_id)
        finally:
            batch.unpersist()

    run_to_completion(pairs.writeStream.outputMode("append").foreachBatch(emit), checkpoint)
    schema = "day date, retailer string, payment_id bigint, balance decimal(29,2), months_due int, " \
             "bank string, account_number string, memo string"
    return read_batches(spark, sink, schema).select(*billing.HISTORY_COLUMNS)
