"""The monthly report run.

On a report day the run builds the delinquency report (activity of the
previous calendar month) and the inactive report from the lease table as the
nightly run left it, writes the exports its mode calls for, and the outbox of
messages. It returns a manifest: one row per written output part with its row
count. When the run is not due, or the mode is None, nothing is written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from posrent.defaults import AS_OF
from posrent.functions.dates import previous_month
from posrent.operators import activity, exports, ledger, outbox, reports
from posrent.operators.recipients import ERRORS, REPORTS, recipients
from posrent.plans.usage import append_usage, usage_rows
from posrent.sources.tables import LeaseTables

MANIFEST_SCHEMA = StructType([
    StructField("output", StringType()),
    StructField("part", StringType()),
    StructField("rows", LongType()),
])


def monthly_reports(t: LeaseTables, leases: DataFrame, as_of: datetime = AS_OF):
    """Delinquency and inactive reports at ``as_of`` over ``leases``.

    Tables that grow are merged by key, not broadcast, so a run over many months
    doesn't send them through the driver again for each report.
    """
    start, end = previous_month(as_of)
    charges, chargebacks, parents = (df.hint("merge") for df in (t.lease_charges, t.chargebacks, t.affiliations))
    led = ledger.lease_ledger(leases, charges, as_of)
    act = activity.payment_activity(activity.payment_detail(t.payments, chargebacks, charges, start, end)).hint("merge")
    names = reports.merchant_names(t.businesses, parents, t.institutions).hint("merge")
    return reports.delinquency_report(led, act, names), reports.inactive_report(led, names)


def plan_for(report: DataFrame, runs: DataFrame, as_of: datetime) -> DataFrame:
    """The report plan of ``runs`` (all in the month of ``as_of``) given that month's report."""
    counts = report.agg(F.count(F.lit(1)).alias("delinquent_rows")).withColumn(
        "month", F.lit(as_of.strftime("%Y-%m")))
    return outbox.report_plan(runs, counts)


def monthly_cycle(t: LeaseTables, leases: DataFrame, folder: str, as_of: datetime = AS_OF, mode: str = "Force",
                  advance_days: int = 2, skip_date_check: bool = False, system_id: int = 1,
                  usage_path: str | None = None, error: str | None = None) -> DataFrame:
    """Run the monthly reports at ``as_of`` and return the manifest of written parts."""
    spark = t.spark
    runs = outbox.run_settings(spark, system_id, [as_of], modes=(mode,), advances=(advance_days,),
                               skips=(skip_date_check,))
    # Whether the run fires doesn't depend on the reports, so ask before building them.
    no_counts = spark.createDataFrame([], "month string, delinquent_rows long")
    if outbox.report_plan(runs, no_counts).where("inactive_output").isEmpty():
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    delinquency, inactive = monthly_reports(t, leases, as_of)
    plan = plan_for(delinquency, runs, as_of)
    decision = plan.select("delinquency_outputs", "inactive_output").first()
    parts = []
    if decision["delinquency_outputs"]:
        export_path = f"{folder}/delinquency_export"
        exports.write_delinquency_export(delinquency, export_path)
        written = exports.read_delinquency_export(spark, export_path, delinquency.schema)
        parts.append(written.groupBy(F.lit("delinquency_export").alias("output"), F.col("sheet").alias("part"))
                     .agg(F.count(F.lit(1)).alias("rows")))
        sections_path = f"{folder}/delinquency_sections"
        exports.write_sections(exports.delinquency_sections(delinquency), sections_path)
        sections = spark.read.parquet(sections_path)
        parts.append(sections.groupBy(F.lit("delinquency_sections").alias("output"), F.col("section").alias("part"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    inactive_path = f"{folder}/inactive_export"
    exports.write_inactive_export(inactive, inactive_path)
    written_inactive = exports.read_inactive_export(spark, inactive_path, inactive.schema)
    parts.append(written_inactive.agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("inactive_export").alias("output"), F.lit("").alias("part"), "rows"))
    report_to = recipients(t.destinations, system_id, REPORTS)
    errors_to = recipients(t.destinations, system_id, ERRORS)
    outbox.notification_outbox(plan, report_to, errors_to, error).write.mode("errorifexists").parquet(
        f"{folder}/outbox")
    append_usage(usage_rows(spark, {"delinquency_report": 1, "inactive_report": 1, "recipients": 1}, as_of),
                 usage_path or f"{folder}/usage_log")
    manifest = parts[0]
    for part in parts[1:]:
        manifest = manifest.unionByName(part)
    return manifest.select("output", "part", F.col("rows").cast("bigint"))
