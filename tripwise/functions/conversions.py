"""Unit conversions of the emission reports.

Gallons are miles over rated mpg; one gallon releases ``CO2_MMT_PER_GALLON`` million
metric tons of CO2.  An electric vehicle covers ``mpg * MILES_PER_KWH_PER_MPG`` miles per
kWh, and each kWh releases the grid's carbon intensity in metric tons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwise.functions.constants import CO2_MMT_PER_GALLON, MILES_PER_KWH_PER_MPG


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a double; NULL when either is NULL or ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def gasoline_co2_mmt(gallons: str | Column, factor: float = CO2_MMT_PER_GALLON) -> Column:
    """Million metric tons of CO2 from burning ``gallons`` of gasoline."""
    return _col(gallons).cast("double") * F.lit(factor)


def kwh_from_gallons(gallons: str | Column, k: float = MILES_PER_KWH_PER_MPG) -> Column:
    """kWh an electric vehicle needs for the miles a gasoline vehicle covers on ``gallons``.

    ``miles / (mpg * k)`` equals ``(miles / mpg) / k``, so sums of gallon-equivalents
    convert to kWh after aggregation.
    """
    return _col(gallons).cast("double") / F.lit(k)


def electric_co2_mmt(kwh: str | Column, intensity: str | Column) -> Column:
    """Million metric tons of CO2 from ``kwh`` at ``intensity`` metric tons per kWh."""
    return _col(kwh).cast("double") * _col(intensity).cast("double") / F.lit(1e6)


def change_from_baseline(baseline: str | Column, *legs: str | Column) -> tuple[Column, Column]:
    """(delta, delta_pct): CO2 saved against the baseline, absolute and in percent.

    ``delta = baseline - sum(legs)``; positive means less CO2.  ``delta_pct`` is NULL when
    the baseline is 0 or NULL; a NULL leg makes both NULL.
    """
    base = _col(baseline).cast("double")
    delta = base
    for leg in legs:
        delta = delta - _col(leg).cast("double")
    return delta, F.lit(100.0) * F.try_divide(delta, base)
