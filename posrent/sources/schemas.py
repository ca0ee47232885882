"""Declared schemas of the twelve source tables.

Money is decimal(18,2); timestamps carry no zone (timestamp_ntz); merchant and
account codes stay text so leading zeros and stray spaces survive.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
SHARE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, StructType] = {
    "institutions": _schema(
        ("institution_id", LongType()), ("name", StringType()), ("abbreviation", StringType()),
        ("third_party_id", StringType()), ("gl_credit", StringType()), ("gl_lease", StringType()),
        ("gl_accrual", StringType()), ("gl_vat_registered", StringType()),
        ("gl_vat_unregistered", StringType()),
    ),
    "affiliations": _schema(
        ("affiliation_id", LongType()), ("parent_retailer", StringType()), ("institution_id", LongType()),
        ("mcc", StringType()), ("vat_id", StringType()), ("legal_name", StringType()), ("tax_id", StringType()),
    ),
    "businesses": _schema(
        ("business_id", LongType()), ("retailer", StringType()), ("affiliation_id", LongType()),
        ("consolidate", IntegerType()), ("name", StringType()), ("address", StringType()),
    ),
    "terminals": _schema(
        ("terminal_id", LongType()), ("terminal", StringType()), ("business_id", LongType()),
        ("lease_amount", MONEY), ("status", StringType()), ("started_at", TimestampNTZType()),
        ("started_at_alt", TimestampNTZType()),
    ),
    "bank_accounts": _schema(
        ("account_id", LongType()), ("account_number", StringType()), ("status", IntegerType()),
    ),
    "account_links": _schema(
        ("affiliation_id", LongType()), ("account_id", LongType()), ("status", IntegerType()),
        ("percentage", SHARE),
    ),
    "leases": _schema(
        ("retailer", StringType()), ("parent_retailer", StringType()), ("consolidate", IntegerType()),
        ("amount", MONEY), ("pos_count", IntegerType()), ("status", IntegerType()), ("alerts", IntegerType()),
        ("created_by", StringType()), ("created_at", TimestampNTZType()), ("modified_by", StringType()),
        ("modified_at", TimestampNTZType()), ("disabled_at", TimestampNTZType()),
        ("disabled_reason", StringType()),
    ),
    "payments": _schema(
        ("payment_id", LongType()), ("retailer", StringType()), ("amount", MONEY), ("status", IntegerType()),
        ("generated_at", TimestampNTZType()), ("post_date", StringType()),
    ),
    "payment_notices": _schema(
        ("payment_id", LongType()), ("generated_at", TimestampNTZType()),
    ),
    "lease_charges": _schema(
        ("charge_id", LongType()), ("retailer", StringType()), ("payment_id", LongType()), ("amount", MONEY),
        ("status", IntegerType()), ("charged_at", TimestampNTZType()),
    ),
    "chargebacks": _schema(
        ("chargeback_id", LongType()), ("payment_id", LongType()), ("amount", MONEY),
        ("registered_at", TimestampNTZType()),
    ),
    "destinations": _schema(
        ("destination_id", LongType()), ("employee_id", LongType()), ("email", StringType()),
        ("employee_status", IntegerType()), ("system_id", LongType()), ("type_id", LongType()),
        ("status", IntegerType()),
    ),
}

LEASE_SCHEMA = TABLE_SCHEMAS["leases"]
LEASE_COLUMNS = [f.name for f in LEASE_SCHEMA.fields]
