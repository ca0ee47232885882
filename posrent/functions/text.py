"""Text expressions: blank tests, fills and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_visible_char(c: Column) -> Column:
    """True when ``c`` holds a non-whitespace character (tabs count as blank)."""
    return F.coalesce(c.rlike(r"\S"), F.lit(False))


def money_text(c: Column) -> Column:
    """Two decimals with comma thousands separators: ``1,234.50``, ``-7.00``."""
    return F.format_number(c, 2)


def fill_text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))
