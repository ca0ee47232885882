"""When the monthly report fires, what it produces, and the messages it would send.

The report fires on the day that lies ``advance_days`` before the month's last
day, or on any day when the date check is skipped; an advance that is negative
or at least the month's length never fires. The mode then decides the outputs:

==========  ===============  ====================  ==============  ============
mode        delinquent rows  delinquency outputs   inactive output message kind
==========  ===============  ====================  ==============  ============
Force       any              yes, even if empty    yes             normal
Flexible    some             yes                   yes             normal
Flexible    none             no                    yes             info
Strict      any              no                    yes             normal
None        any              no                    no              none
==========  ===============  ====================  ==============  ============

Nothing is sent: the outbox is a table of messages with their recipients.
"""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MODES = ("Force", "Flexible", "Strict", "None")
# Mail subject of the monthly report run.
BASE_SUBJECT = "Reportes Mensuales de Arrendamiento de Equipo Pos."
OUTPUT_NAMES = ("delinquency_export", "delinquency_sections", "inactive_export")

RUN_SCHEMA = StructType([
    StructField("system_id", LongType()),
    StructField("as_of", TimestampNTZType()),
    StructField("mode", StringType()),
    StructField("advance_days", IntegerType()),
    StructField("skip_date_check", BooleanType()),
])


def run_settings(spark: SparkSession, system_id: int, days: list[datetime], modes=MODES,
                 advances=(-5, 0, 2, 20, 500), skips=(False, True)) -> DataFrame:
    """The grid of run settings to plan (a parameter table, not data)."""
    rows = [(system_id, d, m, a, s) for d, m, a, s in product(days, modes, advances, skips)]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def is_report_day(as_of: Column, advance_days: Column) -> Column:
    d = F.to_date(as_of)
    return F.datediff(F.last_day(d), d) == advance_days


def report_plan(runs: DataFrame, delinquent_counts: DataFrame) -> DataFrame:
    """Per run setting: whether the report is due, which outputs it yields and the message kind.

    ``delinquent_counts`` holds ``(month, delinquent_rows)`` with ``month`` the
    ``yyyy-MM`` of a run time; it is small (one row per month planned).
    """
    due = F.col("skip_date_check") | is_report_day(F.col("as_of"), F.col("advance_days"))
    fires = due & (F.col("mode") != "None")
    n = F.coalesce(F.col("delinquent_rows"), F.lit(0))
    delinquency = fires & ((F.col("mode") == "Force") | ((F.col("mode") == "Flexible") & (n > 0)))
    kind = (F.when(~fires, "none")
            .when((F.col("mode") == "Flexible") & (n == 0), "info")
            .otherwise("normal"))
    return (runs.withColumn("month", F.date_format("as_of", "yyyy-MM"))
            .join(F.broadcast(delinquent_counts), "month", "left")
            .select("system_id", "as_of", "mode", "advance_days", "skip_date_check",
                    due.alias("due"), delinquency.alias("delinquency_outputs"), fires.alias("inactive_output"),
                    kind.alias("kind")))


def subject_for(kind: Column, base: str = BASE_SUBJECT) -> Column:
    return (F.when(kind == "error", F.lit(f"[ERROR] {base}"))
            .when(kind == "info", F.lit(f"[INFO] {base} - Sin Morosidad"))
            .otherwise(F.lit(base)))


def produced_outputs(delinquency_outputs: Column, inactive_output: Column) -> Column:
    """Sorted names of the outputs a planned run produces."""
    names = F.array(F.when(delinquency_outputs, F.lit(OUTPUT_NAMES[0])),
                    F.when(delinquency_outputs, F.lit(OUTPUT_NAMES[1])),
                    F.when(inactive_output, F.lit(OUTPUT_NAMES[2])))
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def address_list(recipient_rows: DataFrame) -> DataFrame:
    """Per system, the sorted address list (duplicates kept); systems with none have no row.

    The subscription table is a small, fixed list of employees, so each list is
    bounded by it.
    """
    return (recipient_rows.groupBy("system_id")
            .agg(F.array_sort(F.collect_list("email")).alias("recipients")))


def notification_outbox(plan: DataFrame, report_recipients: DataFrame, error_recipients: DataFrame,
                        error: str | None = None) -> DataFrame:
    """The messages of planned runs: kind, subject, recipient list, attached outputs and error text.

    With ``error``, each run sends one error message to the error recipients of
    its system instead, with no outputs. Runs and recipient lists meet on the
    system id.
    """
    runs = plan.select("system_id", "kind", "delinquency_outputs", "inactive_output")
    if error is not None:
        return (runs.select("system_id").distinct()
                .join(address_list(error_recipients), "system_id")
                .select(F.lit("error").alias("kind"), subject_for(F.lit("error")).alias("subject"), "recipients",
                        F.array().cast("array<string>").alias("outputs"), F.lit(error).alias("error")))
    return (runs.where(F.col("kind") != "none")
            .join(address_list(report_recipients), "system_id")
            .select("kind", subject_for(F.col("kind")).alias("subject"), "recipients",
                    produced_outputs(F.col("delinquency_outputs"), F.col("inactive_output")).alias("outputs"),
                    F.lit(None).cast("string").alias("error")))
