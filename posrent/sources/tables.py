"""Table access: read a named table, bind its columns by name to the declared schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from posrent.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds one of an unconvertible type."""


_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def _widens_to(actual: DataType, declared: DataType) -> bool:
    """Whether ``actual`` converts to ``declared`` without loss."""
    if actual == declared:
        return True
    a, d = type(actual), type(declared)
    if a in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[a] <= _INTEGRAL_RANK[d]
    if a in _INTEGRAL_RANK and d is DecimalType:
        digits = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}[a]
        return declared.precision - declared.scale >= digits
    if a is DecimalType and d is DecimalType:
        return (declared.scale >= actual.scale
                and declared.precision - declared.scale >= actual.precision - actual.scale)
    if a is TimestampType and d is TimestampNTZType:
        return True
    return False


def conform(df: DataFrame, schema: StructType, table: str = "table",
            fold_keys: tuple[str, ...] = ()) -> DataFrame:
    """Bind ``df``'s columns by name to ``schema``.

    Columns are matched by name (case-sensitive), extra columns are dropped, and
    each column is converted to its declared type when that is lossless. A
    missing column or an unconvertible type raises :class:`SchemaMismatch`.
    Values are never filled or trimmed, except that the text columns named in
    ``fold_keys`` are upper-cased with trailing spaces removed, for sources
    whose keys compare case-insensitively.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"{table}.{field.name}: missing")
        elif not _widens_to(actual[field.name], field.dataType):
            problems.append(f"{table}.{field.name}: {actual[field.name].simpleString()} "
                            f"is not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    # One SQL expression per column, passed in a single call: binding a wide
    # table then costs the driver one round trip instead of several per column.
    def bound(f):
        name = _quoted(f.name)
        c = name if actual[f.name] == f.dataType else f"CAST({name} AS {f.dataType.simpleString()})"
        return f"{f'upper(rtrim({c}))' if f.name in fold_keys else c} AS {name}"

    return df.selectExpr(*[bound(f) for f in schema.fields])


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               fold_keys: tuple[str, ...] = ()) -> DataFrame:
    """Read table ``name`` stored under ``root`` and bind it to its declared schema (see :func:`conform`)."""
    schema = TABLE_SCHEMAS[name]
    path = f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    df = spark.read.format(fmt).load(path)
    return conform(df, schema, name, fold_keys)


def read_jdbc_table(spark: SparkSession, url: str, name: str, source_table: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int, properties: dict[str, str],
                    query_timeout_s: int = 240, fold_keys: tuple[str, ...] = ()) -> DataFrame:
    """Read table ``name`` from a database in ``num_partitions`` parallel range reads.

    The numeric ``partition_column`` and its bounds split the read into
    ranges, one per task, so no single connection pulls the whole table; the
    result is bound to the declared schema like any other source.
    """
    df = (spark.read.format("jdbc")
          .option("url", url).option("dbtable", source_table)
          .option("partitionColumn", partition_column)
          .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
          .option("numPartitions", str(num_partitions))
          .option("queryTimeout", str(query_timeout_s))
          .options(**properties)
          .load())
    return conform(df, TABLE_SCHEMAS[name], name, fold_keys)


class LeaseTables:
    """Lazy accessor for the source tables under one folder.

    Each table is read once per accessor; reads are lazy, so only the columns a
    query uses are scanned.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @cached_property
    def institutions(self) -> DataFrame:
        return self.table("institutions")

    @cached_property
    def affiliations(self) -> DataFrame:
        return self.table("affiliations")

    @cached_property
    def businesses(self) -> DataFrame:
        return self.table("businesses")

    @cached_property
    def terminals(self) -> DataFrame:
        return self.table("terminals")

    @cached_property
    def bank_accounts(self) -> DataFrame:
        return self.table("bank_accounts")

    @cached_property
    def account_links(self) -> DataFrame:
        return self.table("account_links")

    @cached_property
    def leases(self) -> DataFrame:
        return self.table("leases")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def payment_notices(self) -> DataFrame:
        return self.table("payment_notices")

    @cached_property
    def lease_charges(self) -> DataFrame:
        return self.table("lease_charges")

    @cached_property
    def chargebacks(self) -> DataFrame:
        return self.table("chargebacks")

    @cached_property
    def destinations(self) -> DataFrame:
        return self.table("destinations")
