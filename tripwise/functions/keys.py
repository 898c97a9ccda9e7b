"""Identifier and month-key expressions.

Survey identifiers are zero-padded text that may carry trailing blanks (``"01 "``);
every comparison ignores them.  Months arrive as ``YYYYMM`` text in the survey and
as integers in the energy files; analyses join on one integer ``yyyymm`` key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The text without trailing blanks; leading blanks and case are kept."""
    return F.rtrim(_col(c))


def month_key(c: str | Column) -> Column:
    """A ``YYYYMM`` text month as an integer; NULL when it does not read as one."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def integer_code(c: str | Column) -> Column:
    """A text code read as an integer after trailing blanks are removed, else NULL.

    ``"01"`` gives 1 and ``"-9"`` gives -9; text such as ``"XX"`` or ``"1.5"`` gives NULL.
    """
    text = trimmed(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def positive_vehicle_id(c: str | Column = "vehid") -> Column:
    """True when a trip's vehicle id names a household vehicle (an integer above 0)."""
    return F.coalesce(integer_code(c) > 0, F.lit(False))


def period_matches(period: str | Column, pattern: str) -> Column:
    """True when an integer ``YYYYMM`` period, written as text, matches a SQL ``LIKE`` pattern.

    ``'%13'`` finds annual totals and ``'2014%'`` the periods of 2014.  Numeric ranges
    (``between``) push down to Parquet and are preferred in plans; this serves filters
    written as patterns.
    """
    return _col(period).cast("string").like(pattern)
