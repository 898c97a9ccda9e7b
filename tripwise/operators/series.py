"""Monthly energy series: typed observations, revisions and carbon intensities.

Energy files are long tables of (series code, period, value text).  A period ``YYYY13``
is the year's total, never a month.  When a series publishes a period twice, the later
row in table order is the revision a reader keeps.  The files are small and fixed in
size, and every series extract below is cut to a range of months before it is joined to
survey aggregates, so those joins broadcast a table bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.conversions import ratio
from tripwise.functions.values import parse_energy_value


def observations(energy: dict[str, DataFrame]) -> DataFrame:
    """Typed rows of all energy tables: source, msn, yyyymm, value, value_text, row_order.

    ``energy`` maps a table name to its rows in table order (with ``row_order``).  The
    six fields bind by position: code, period, value, ordinal, description, unit.
    """
    parts = []
    for source, df in energy.items():
        msn, period, value = df.columns[0], df.columns[1], df.columns[2]
        order = F.col("row_order") if "row_order" in df.columns else F.monotonically_increasing_id()
        parts.append(df.select(
            F.lit(source).alias("source"),
            F.rtrim(F.col(msn).cast("string")).alias("msn"),
            F.col(period).cast("int").alias("yyyymm"),
            parse_energy_value(F.col(value)).alias("value"),
            F.col(value).cast("string").alias("value_text"),
            order.alias("row_order")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_observations(obs: DataFrame) -> DataFrame:
    """One row per (source, msn, yyyymm): the value of the last row in table order."""
    return (obs.groupBy("source", "msn", "yyyymm")
            .agg(F.max_by("value", "row_order").alias("value"),
                 F.max_by("value_text", "row_order").alias("value_text"),
                 F.count(F.lit(1)).alias("rows")))


def month_range(first: int, last: int) -> F.Column:
    """Periods from ``first`` to ``last`` that are months (period 13 is a year's total)."""
    key = F.col("yyyymm")
    return key.between(first, last) & (key % 100).between(1, 12)


def series_months(latest: DataFrame, source: str, msn: str, first: int, last: int,
                  name: str = "value") -> DataFrame:
    """(yyyymm, ``name``) for one series and month range, revisions resolved."""
    return (latest.where((F.col("source") == source) & (F.col("msn") == msn)
                         & month_range(first, last))
            .select("yyyymm", F.col("value").alias(name)))


def grid_intensity(latest: DataFrame, first: int, last: int,
                   co2_source: str = "energy_co2_electricity", co2_series: str = "TXEIEUS",
                   kwh_source: str = "energy_generation", kwh_series: str = "ELETPUS") -> DataFrame:
    """(yyyymm, co2_mmt, mkwh, intensity) for months having both series.

    ``intensity`` is million metric tons per million kWh, that is metric tons per kWh;
    NULL when either value is NULL or generation is 0.
    """
    co2 = series_months(latest, co2_source, co2_series, first, last, "co2")
    kwh = series_months(latest, kwh_source, kwh_series, first, last, "kwh")
    return co2.join(kwh, "yyyymm").select(
        "yyyymm",
        F.col("co2").cast("double").alias("co2_mmt"),
        F.col("kwh").cast("double").alias("mkwh"),
        ratio("co2", "kwh").alias("intensity"))


def mix_intensity(latest: DataFrame, year: int,
                  sources: Sequence[str] = ("NUETPUS", "NGETPUS", "WYETPUS"),
                  co2_series: str = "NNEIEUS",
                  co2_source: str = "energy_co2_electricity",
                  kwh_source: str = "energy_generation") -> DataFrame:
    """(yyyymm, co2_mmt, mkwh, intensity) of a generation mix in the months of ``year``.

    A month needs a row of every source series and of the CO2 series.  ``mkwh`` sums
    the sources and is NULL when any of them is NULL.
    """
    first, last = year * 100 + 1, year * 100 + 12
    wanted = list(dict.fromkeys(sources))
    gen = (latest.where((F.col("source") == kwh_source) & F.col("msn").isin(wanted)
                        & month_range(first, last))
           .groupBy("yyyymm")
           .agg(F.count_distinct("msn").alias("_series"),
                F.count("value").alias("_values"),
                F.sum("value").alias("_total"))
           .where(F.col("_series") == len(wanted))
           .select("yyyymm",
                   F.when(F.col("_values") == len(wanted), F.col("_total")).alias("kwh")))
    co2 = series_months(latest, co2_source, co2_series, first, last, "co2")
    return co2.join(gen, "yyyymm").select(
        "yyyymm",
        F.col("co2").cast("double").alias("co2_mmt"),
        F.col("kwh").cast("double").alias("mkwh"),
        ratio("co2", "kwh").alias("intensity"))
