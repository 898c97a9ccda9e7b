"""Parsing of published energy values.

Energy files publish values as text: plain decimals, exponent notation such as
``1.234560E+04``, and words such as ``Not Available`` or ``nan``.  Only decimal
numbers count; everything else is a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent; nothing else reads as a number.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Declared type of stored energy values.
ENERGY_VALUE_TYPE = "decimal(12,3)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    """True when the text, blanks trimmed, is a decimal number (exponent allowed)."""
    return F.coalesce(F.trim(_col(c).cast("string")).rlike(DECIMAL_TEXT_PATTERN), F.lit(False))


def parse_energy_value(c: str | Column, type_name: str = ENERGY_VALUE_TYPE) -> Column:
    """The value as ``decimal(12,3)``, rounded half up; NULL for words and overflow.

    ``nan``, ``inf``, ``Not Available``, blank text and numbers too large for the
    declared type all give NULL.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(is_decimal_text(text), text.try_cast(type_name))


def energy_value_overflows(c: str | Column, type_name: str = ENERGY_VALUE_TYPE) -> Column:
    """True for a decimal number that does not fit the declared value type."""
    text = F.trim(_col(c).cast("string"))
    return is_decimal_text(text) & text.try_cast(type_name).isNull()
