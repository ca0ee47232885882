"""Report exports: typed, relabelled rows written as partitioned datasets.

The delinquency export writes one folder per non-empty aging sheet
(``sheet=90 dias`` …), the inactive export one folder with a header even when
empty, and the display sections carry text ready for a page: money with comma
thousands separators, dates as dd/MM/yyyy and a severity colour per section.
Column labels are the Spanish headings the reports are read with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from posrent.functions.text import money_text
from posrent.operators.reports import INACTIVE_COLUMNS, REPORT_COLUMNS, with_buckets

# Column headings of the delinquency export, in report column order.
DELINQUENCY_LABELS = [
    "No", "Banco", "Retailer", "Comercio", "Valor de Arrendamiento", "Saldo",
    "Cantidad de Meses Pendientes de liquidar", "Inicio", "Mes Pendiente de cobrar a la fecha",
    "Cantidad de POS", "Estado", "Abonos al comercio", "Debitos por Contracargos",
    "Debitos por Arrendamiento", "Pago Maximo en el mes",
]
# Column headings of the inactive export, in report column order.
INACTIVE_LABELS = [
    "No", "Banco", "Retailer", "Comercio", "Valor de Arrendamiento", "Saldo",
    "Cantidad de Meses Pendientes de liquidar", "Inicio", "Fecha Desactivacion",
    "Cantidad de POS", "Estado",
]
# Section titles and colours of the display sections, by aging bucket.
SECTION_TITLES = {
    30: "Comercios con 30 días de Incobrabilidad",
    60: "Comercios con 60 días de Incobrabilidad",
    90: "Comercios con 90 días o más de Incobrabilidad",
}
SEVERITY = {30: "green", 60: "orange", 90: "red"}

SECTION_COLUMNS = ["bucket", "severity", "row_no", "retailer", "name", "bank", "amount_text", "balance_text",
                   "months_pending", "start_text", "due_month"]


# Keep text exactly as stored: no whitespace trimming on either side of a CSV round trip.
# A quote in a text is doubled, so that backslashes stay as they are, and a text may hold line breaks.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "multiLine": True, "escape": '"'}


def _text_filled(df: DataFrame) -> DataFrame:
    """CSV stores an empty text like a missing one; report text is never NULL, so read it back as ''."""
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def _labelled_schema(schema: StructType, columns: list[str], labels: list[str]) -> StructType:
    by_name = {f.name: f.dataType for f in schema.fields}
    return StructType([StructField(label, by_name[c], True) for c, label in zip(columns, labels)])


def write_delinquency_export(report: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write one folder per non-empty sheet (90, 60, 30 days), rows by row number, with headers."""
    aged = with_buckets(report)
    labelled = aged.select("sheet", *[F.col(c).alias(label) for c, label in zip(REPORT_COLUMNS, DELINQUENCY_LABELS)])
    # Range partitioning on (sheet, row number) spreads a large sheet over many
    # tasks and files while keeping every file in row order.
    writer = (labelled.repartitionByRange("sheet", "No").sortWithinPartitions("sheet", "No")
              .write.mode("errorifexists").partitionBy("sheet"))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def read_delinquency_export(spark: SparkSession, path: str, report_schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read an export back, typed and with the report's column names, sheets 90, 60, 30 and rows in order."""
    schema = _labelled_schema(report_schema, REPORT_COLUMNS, DELINQUENCY_LABELS)
    reader = spark.read.schema(schema.add("sheet", "string"))
    df = reader.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path)
    renamed = df.select("sheet", *[F.col(label).alias(c) for c, label in zip(REPORT_COLUMNS, DELINQUENCY_LABELS)])
    return _text_filled(renamed).orderBy(F.col("sheet").desc(), "row_no")


def write_inactive_export(report: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write the inactive report with its headers; an empty report still writes a header-only file."""
    labelled = report.select(*[F.col(c).alias(label) for c, label in zip(INACTIVE_COLUMNS, INACTIVE_LABELS)])
    writer = labelled.orderBy("No").write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def read_inactive_export(spark: SparkSession, path: str, report_schema: StructType, fmt: str = "csv") -> DataFrame:
    schema = _labelled_schema(report_schema, INACTIVE_COLUMNS, INACTIVE_LABELS)
    reader = spark.read.schema(schema)
    df = reader.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path)
    renamed = df.select(*[F.col(label).alias(c) for c, label in zip(INACTIVE_COLUMNS, INACTIVE_LABELS)])
    return _text_filled(renamed).orderBy("row_no")


def delinquency_sections(report: DataFrame) -> DataFrame:
    """Display-ready rows in 30, 60 and 90+ day sections with a severity colour."""
    aged = with_buckets(report)
    severity = (F.when(F.col("bucket") == 30, SEVERITY[30]).when(F.col("bucket") == 60, SEVERITY[60])
                .otherwise(SEVERITY[90]))
    return (aged.select("bucket", severity.alias("severity"), "row_no", "retailer", "name", "bank",
                        money_text(F.col("amount")).alias("amount_text"),
                        money_text(F.col("balance")).alias("balance_text"),
                        "months_pending", F.date_format("start_date", "dd/MM/yyyy").alias("start_text"),
                        "due_month")
            .orderBy("bucket", "row_no"))


def section_title(bucket) -> F.Column:
    return (F.when(bucket == 30, SECTION_TITLES[30]).when(bucket == 60, SECTION_TITLES[60])
            .otherwise(SECTION_TITLES[90]))


def write_sections(sections: DataFrame, path: str) -> None:
    """Write the display sections, one folder per section title."""
    (sections.withColumn("section", section_title(F.col("bucket")))
     .repartitionByRange("bucket", "row_no").sortWithinPartitions("section", "row_no")
     .write.mode("errorifexists").partitionBy("section").parquet(path))
