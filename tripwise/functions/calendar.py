"""Month lengths used to turn one sampled travel day into a monthly total."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwise.functions.constants import REPORT_FIRST_MONTH, REPORT_MONTH_DAYS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_months(first: int = REPORT_FIRST_MONTH, count: int = len(REPORT_MONTH_DAYS)) -> list[int]:
    """``count`` consecutive ``YYYYMM`` months starting at ``first``."""
    year, month = divmod(first, 100)
    out = []
    for i in range(count):
        y, m = divmod(month - 1 + i, 12)
        out.append((year + y) * 100 + m + 1)
    return out


def calendar_days_sql(key: str) -> str:
    """SQL for the true Gregorian length of month ``key`` (``YYYYMM``); NULL unless 01..12."""
    return (f"CASE WHEN {key} % 100 BETWEEN 1 AND 12 THEN "
            f"CAST(dayofmonth(last_day(make_date(CAST({key} / 100 AS INT), {key} % 100, 1))) AS INT) END")


def report_days_sql(key: str, true_calendar: bool = False) -> str:
    """SQL for the days the reports count for month ``key``; see ``report_days``."""
    if true_calendar:
        return calendar_days_sql(key)
    listed = " ".join(f"WHEN {m} THEN {d}" for m, d in zip(report_months(), REPORT_MONTH_DAYS))
    return f"CAST(CASE {key} {listed} ELSE {calendar_days_sql(key)} END AS INT)"


def _sql_name(c: str | Column) -> str | None:
    return f"`{c}`" if isinstance(c, str) else None


def calendar_days(yyyymm: str | Column) -> Column:
    """True Gregorian length of month ``YYYYMM``; NULL when the month is not 01..12."""
    name = _sql_name(yyyymm)
    if name:
        return F.expr(calendar_days_sql(name))
    key = _col(yyyymm)
    year = (key / 100).cast("int")
    month = key % 100
    return F.when(
        month.between(1, 12),
        F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))),
    ).cast("int")


def report_days(yyyymm: str | Column, true_calendar: bool = False) -> Column:
    """Days the reports count for a month.

    The survey months 200803..200904 take the report's published list; any other
    month, or every month when ``true_calendar`` is set, takes the calendar length.
    """
    name = _sql_name(yyyymm)
    if name:
        return F.expr(report_days_sql(name, true_calendar))
    key = _col(yyyymm)
    if true_calendar:
        return calendar_days(key)
    expr = None
    for month, days in zip(report_months(), REPORT_MONTH_DAYS):
        expr = (F.when(key == month, F.lit(days)) if expr is None
                else expr.when(key == month, F.lit(days)))
    return expr.otherwise(calendar_days(key)).cast("int")
