"""Decoding a mixed-encoding payload column into bytes.

Text that starts with ``0x`` or ``0X`` is hexadecimal (an odd digit count is
left-padded with a zero); other text is base64, whose length without whitespace
must be a multiple of four; invalid text decodes to empty bytes; NULL or empty
text gives NULL. Binary values pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType


def decode_payload(c: Column, source_type=StringType()) -> Column:
    if isinstance(source_type, BinaryType):
        return c
    text = c
    is_hex = F.lower(F.substring(text, 1, 2)) == F.lit("0x")
    hex_digits = F.substring(text, 3, 1 << 30)
    hex_ok = hex_digits.rlike("^[0-9A-Fa-f]*$")
    from_hex = F.when(hex_ok, F.unhex(hex_digits))
    compact = F.regexp_replace(text, r"\s", "")
    b64_ok = (F.length(compact) % 4 == 0) & compact.rlike("^[A-Za-z0-9+/]*={0,2}$")
    from_b64 = F.when(b64_ok, F.try_to_binary(compact, F.lit("base64")))
    decoded = F.when(is_hex, from_hex).otherwise(from_b64)
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast("binary"))
            .otherwise(F.coalesce(decoded, F.lit(b"").cast("binary"))))


def decode_payloads(df: DataFrame, column: str, output: str = "decoded") -> DataFrame:
    """Add ``output``: the bytes of ``column`` decoded row by row with built-in expressions."""
    source_type = df.schema[column].dataType
    return df.withColumn(output, decode_payload(F.col(column), source_type))
