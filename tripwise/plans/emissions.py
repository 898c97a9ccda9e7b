"""Emission reports: the household share of transport CO2 and electrification scenarios.

One sampled travel day per household is scaled to the nation and the month:
``national = days(m) * scale(m) * sampled``, where ``scale(m)`` is the number of US
households each sampled household of month ``m`` represents (integer division) and
``days(m)`` the report's month length.

The scenario reports share one plan: distinct trips collapse to vehicle-days (one row
per household, vehicle and month), join their vehicle's rated mpg once, and feed the
range sweep (``tripwise.operators.scenarios``) that evaluates every electric range in a
single aggregation.  Monthly factor tables are cut to the report months before they are
joined, so their broadcast is bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.calendar import calendar_days, report_days, report_months
from tripwise.functions.constants import (
    CO2_MMT_PER_GALLON,
    ELECTRIC_VEHICLE_RANGES,
    GRID_CO2_SERIES,
    GRID_GENERATION_SERIES,
    MILES_PER_KWH_PER_MPG,
    MIX_CO2_SERIES,
    MIX_GENERATION_SERIES,
    MIX_PERIOD_OFFSET,
    MIX_YEAR,
    PLUGIN_HYBRID_RANGES,
    REPORT_FIRST_MONTH,
    REPORT_LAST_MONTH,
    REPORT_MONTH_DAYS,
    TRANSPORT_TOTAL_SERIES,
    US_HOUSEHOLDS,
)
from tripwise.functions.conversions import change_from_baseline, kwh_from_gallons, ratio
from tripwise.functions.keys import month_key
from tripwise.operators.scenarios import range_sweep
from tripwise.operators.series import grid_intensity, latest_observations, mix_intensity, observations
from tripwise.operators.survey import (
    distinct_households,
    distinct_trips,
    distinct_vehicles,
    household_trips,
    vehicle_day_mpg,
    vehicle_days,
)
from tripwise.plans.travel import DISTINCT_TRIPS_SQL, DISTINCT_VEHICLES_SQL
from tripwise.sources.tables import read_energy, read_table

ALL_RANGES = tuple(sorted({*PLUGIN_HYBRID_RANGES, *ELECTRIC_VEHICLE_RANGES}))
KINDS = {"hybrid": PLUGIN_HYBRID_RANGES, "electric": ELECTRIC_VEHICLE_RANGES}


def _in_period(first: int, last: int) -> Column:
    return F.col("yyyymm").between(first, last)


def _national(days: Column, scale: Column, sampled: Column) -> Column:
    return days.cast("double") * scale.cast("double") * sampled.cast("double")


# --- households and month lengths ----------------------------------------------------------

def households_per_month(households: DataFrame) -> DataFrame:
    """Distinct sampled households per travel-day month, every month present."""
    return (distinct_households(households)
            .select(month_key("tdaydate").alias("yyyymm"), "houseid")
            .groupBy("yyyymm").agg(F.count_distinct("houseid").alias("households")))


HOUSEHOLDS_PER_MONTH_SQL = """
SELECT CAST(tdaydate AS INTEGER) AS yyyymm, COUNT(DISTINCT rtrim(houseid)) AS households
FROM households GROUP BY 1
"""


def household_scale(households: DataFrame, population: int = US_HOUSEHOLDS) -> DataFrame:
    """National households per sampled household, by month: ``population div households``."""
    return households_per_month(households).select(
        "yyyymm", "households",
        F.expr(f"CAST({int(population)} AS BIGINT) div households").alias("scale"))


HOUSEHOLD_SCALE_SQL = f"""
SELECT yyyymm, households, {US_HOUSEHOLDS} // households AS scale FROM ({HOUSEHOLDS_PER_MONTH_SQL}) h
"""


def survey_month_days(households: DataFrame) -> DataFrame:
    """Days counted for each household month: the report's list and the true calendar."""
    months = distinct_households(households).select(month_key("tdaydate").alias("yyyymm")).distinct()
    return months.select("yyyymm", report_days("yyyymm").alias("report_days"),
                         calendar_days("yyyymm").alias("calendar_days"))


def _report_days_sql(col: str = "yyyymm") -> str:
    pairs = ", ".join(f"({m}, {d})" for m, d in zip(report_months(), REPORT_MONTH_DAYS))
    return f"(SELECT d FROM (VALUES {pairs}) r(m, d) WHERE r.m = {col})"


SURVEY_MONTH_DAYS_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(tdaydate AS INTEGER) AS yyyymm FROM households),
c AS (SELECT yyyymm, CAST(day(last_day(make_date(yyyymm // 100, yyyymm % 100, 1))) AS INTEGER) AS calendar_days FROM m)
SELECT yyyymm, CAST(COALESCE({_report_days_sql('c.yyyymm')}, calendar_days) AS INTEGER) AS report_days, calendar_days
FROM c
"""


# --- sampled trips joined to their vehicle ------------------------------------------------

def trip_vehicle_mpg(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Household-vehicle trips joined to their vehicle's mpg on household and vehicle id.

    The month is not compared.  A trip-level join: adaptive execution splits a
    household-vehicle key that holds a large share of all trips.
    """
    t = household_trips(distinct_trips(trips)).select("houseid", "personid", "tdtrpnum", "vehid", "trpmiles")
    v = distinct_vehicles(vehicles).select("houseid", "vehid", "epatmpg")
    return t.join(v, ["houseid", "vehid"]).select("houseid", "personid", "tdtrpnum", "vehid",
                                                  "trpmiles", "epatmpg")


TRIP_VEHICLE_MPG_SQL = f"""
SELECT t.houseid, t.personid, t.tdtrpnum, t.vehid, t.trpmiles, v.epatmpg
FROM ({DISTINCT_TRIPS_SQL}) t JOIN ({DISTINCT_VEHICLES_SQL}) v USING (houseid, vehid)
WHERE regexp_matches(t.vehid, '^[+-]?[0-9]+$') AND TRY_CAST(t.vehid AS BIGINT) > 0
"""


def trip_vehicle_month_mpg(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trips joined to their vehicle's mpg when household, vehicle id and month all match."""
    t = distinct_trips(trips).select("houseid", "personid", "tdtrpnum", "vehid",
                                     month_key("tdaydate").alias("yyyymm"), "trpmiles")
    v = distinct_vehicles(vehicles).select("houseid", "vehid", month_key("tdaydate").alias("yyyymm"),
                                           "epatmpg")
    return t.join(v, ["houseid", "vehid", "yyyymm"]).select(
        "houseid", "personid", "tdtrpnum", "vehid", "yyyymm", "trpmiles", "epatmpg")


TRIP_VEHICLE_MONTH_MPG_SQL = f"""
SELECT t.houseid, t.personid, t.tdtrpnum, t.vehid, CAST(t.tdaydate AS INTEGER) AS yyyymm, t.trpmiles, v.epatmpg
FROM ({DISTINCT_TRIPS_SQL}) t JOIN ({DISTINCT_VEHICLES_SQL}) v
  ON t.houseid = v.houseid AND t.vehid = v.vehid AND CAST(t.tdaydate AS INTEGER) = CAST(v.tdaydate AS INTEGER)
"""

# Trips that the baseline keeps: household, vehicle and month match, positive miles and mpg.
KEPT_TRIPS_SQL = f"""
SELECT * FROM ({TRIP_VEHICLE_MONTH_MPG_SQL}) j WHERE trpmiles > 0 AND epatmpg > 0
"""


def vehicle_daily_miles(trips: DataFrame) -> DataFrame:
    """Miles per vehicle id and trip month over all trips (no sign filter), and trip rows."""
    return vehicle_days(distinct_trips(trips)).select("houseid", "vehid", "yyyymm", "mpd", "trips")


VEHICLE_DAILY_MILES_SQL = f"""
SELECT houseid, vehid, CAST(tdaydate AS INTEGER) AS yyyymm, SUM(trpmiles) AS mpd, COUNT(*) AS trips
FROM ({DISTINCT_TRIPS_SQL}) t GROUP BY 1, 2, 3
"""


def vehicle_day_mpg_report(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicle daily miles joined to the vehicle's mpg for the same month."""
    return vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles)).select(
        "houseid", "vehid", "yyyymm", "mpd", "epatmpg")


VEHICLE_DAY_MPG_SQL = f"""
SELECT d.houseid, d.vehid, d.yyyymm, d.mpd, v.epatmpg
FROM ({VEHICLE_DAILY_MILES_SQL}) d JOIN ({DISTINCT_VEHICLES_SQL}) v
  ON d.houseid = v.houseid AND d.vehid = v.vehid AND d.yyyymm = CAST(v.tdaydate AS INTEGER)
"""


def vehicle_day_co2(trips: DataFrame, vehicles: DataFrame,
                    co2_per_gallon: float = CO2_MMT_PER_GALLON,
                    miles_per_kwh_per_mpg: float = MILES_PER_KWH_PER_MPG) -> DataFrame:
    """Gallons, sampled CO2 and electric kWh of every joined vehicle-day (NULL when mpg is 0 or NULL)."""
    d = vehicle_day_mpg_report(trips, vehicles)
    gallons = ratio("mpd", "epatmpg")
    return d.select("houseid", "vehid", "yyyymm", "mpd",
                    gallons.alias("gallons"),
                    (gallons * F.lit(co2_per_gallon)).alias("co2_mmt"),
                    F.try_divide(F.col("mpd").cast("double"),
                                 F.col("epatmpg").cast("double") * F.lit(miles_per_kwh_per_mpg)).alias("kwh"))


VEHICLE_DAY_CO2_SQL = f"""
SELECT houseid, vehid, yyyymm, mpd,
       mpd::DOUBLE / NULLIF(epatmpg::DOUBLE, 0) AS gallons,
       {CO2_MMT_PER_GALLON} * mpd::DOUBLE / NULLIF(epatmpg::DOUBLE, 0) AS co2_mmt,
       mpd::DOUBLE / NULLIF(epatmpg::DOUBLE * {MILES_PER_KWH_PER_MPG}, 0) AS kwh
FROM ({VEHICLE_DAY_MPG_SQL}) d
"""


def _baseline_days(vdm: DataFrame) -> DataFrame:
    """Vehicle-days that hold baseline trips: positive miles on a vehicle with positive mpg."""
    return vdm.where((F.col("epatmpg") > 0) & (F.col("positive_trips") > 0)).select(
        "houseid", "vehid", "yyyymm",
        (F.col("positive_miles") / F.col("epatmpg")).alias("gallons"),
        F.col("positive_trips"))


def monthly_trip_co2(trips: DataFrame, vehicles: DataFrame,
                     co2_per_gallon: float = CO2_MMT_PER_GALLON) -> DataFrame:
    """Sampled gasoline CO2 of the kept household-vehicle trips of each month, before scaling."""
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles))
    return (_baseline_days(vdm).groupBy("yyyymm")
            .agg(F.sum("gallons").alias("_g"), F.sum("positive_trips").alias("trips"))
            .select("yyyymm", F.col("_g").cast("double").alias("gallons"),
                    (F.col("_g").cast("double") * F.lit(co2_per_gallon)).alias("sampled_mmt"),
                    F.col("trips").cast("long").alias("trips")))


MONTHLY_TRIP_CO2_SQL = f"""
SELECT yyyymm, SUM(trpmiles::DOUBLE / epatmpg::DOUBLE) AS gallons,
       {CO2_MMT_PER_GALLON} * SUM(trpmiles::DOUBLE / epatmpg::DOUBLE) AS sampled_mmt, COUNT(*) AS trips
FROM ({KEPT_TRIPS_SQL}) k GROUP BY yyyymm
"""


def _scale_in_period(households: DataFrame, first: int, last: int, population: int,
                     true_calendar: bool) -> DataFrame:
    return (household_scale(households, population).where(_in_period(first, last))
            .withColumn("days", report_days("yyyymm", true_calendar)))


def baseline_from_vehicle_days(vdm: DataFrame, scale: DataFrame,
                               co2_per_gallon: float = CO2_MMT_PER_GALLON) -> DataFrame:
    """(yyyymm, scale, days, sampled_gallons, baseline_mmt) for months with households and kept trips."""
    sampled = _baseline_days(vdm).groupBy("yyyymm").agg(F.sum("gallons").alias("sampled_gallons"))
    return sampled.join(F.broadcast(scale), "yyyymm").select(
        "yyyymm", "scale", "days", "sampled_gallons",
        _national(F.col("days"), F.col("scale"),
                  F.col("sampled_gallons").cast("double") * F.lit(co2_per_gallon)).alias("baseline_mmt"))


def baseline_emissions(households: DataFrame, trips: DataFrame, vehicles: DataFrame,
                       first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                       population: int = US_HOUSEHOLDS, true_calendar: bool = False) -> DataFrame:
    """National monthly CO2 of household vehicles on gasoline over the survey period."""
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles)).where(_in_period(first, last))
    scale = _scale_in_period(households, first, last, population, true_calendar)
    return baseline_from_vehicle_days(vdm, scale).select(
        "yyyymm", F.col("scale").cast("long"), F.col("days").cast("int"), "baseline_mmt")


BASELINE_EMISSIONS_SQL = f"""
WITH s AS ({HOUSEHOLD_SCALE_SQL}), c AS ({MONTHLY_TRIP_CO2_SQL})
SELECT c.yyyymm, s.scale, CAST({_report_days_sql('c.yyyymm')} AS INTEGER) AS days,
       {_report_days_sql('c.yyyymm')} * s.scale * c.sampled_mmt AS baseline_mmt
FROM c JOIN s USING (yyyymm) WHERE c.yyyymm BETWEEN 200803 AND 200904
"""


def baseline_by_vehicle_type(households: DataFrame, trips: DataFrame, vehicles: DataFrame,
                             first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                             population: int = US_HOUSEHOLDS) -> DataFrame:
    """National monthly household vehicle CO2 split by the vehicle's type."""
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles, "vehtype"),
                          extra_cols=["vehtype"]).where(_in_period(first, last))
    scale = _scale_in_period(households, first, last, population, False)
    kept = vdm.where((F.col("epatmpg") > 0) & (F.col("positive_trips") > 0))
    sampled = (kept.groupBy("vehtype", "yyyymm")
               .agg(F.sum(F.col("positive_miles") / F.col("epatmpg")).alias("g")))
    return sampled.join(F.broadcast(scale), "yyyymm").select(
        "vehtype", "yyyymm",
        _national(F.col("days"), F.col("scale"),
                  F.col("g").cast("double") * F.lit(CO2_MMT_PER_GALLON)).alias("baseline_mmt"))


BASELINE_BY_VEHICLE_TYPE_SQL = f"""
WITH s AS ({HOUSEHOLD_SCALE_SQL}),
k AS (SELECT t.yyyymm, v.vehtype, t.trpmiles::DOUBLE / t.epatmpg::DOUBLE AS g
      FROM ({KEPT_TRIPS_SQL}) t
      JOIN (SELECT DISTINCT houseid, vehid, CAST(tdaydate AS INTEGER) AS yyyymm, epatmpg, vehtype
            FROM ({DISTINCT_VEHICLES_SQL}) v0) v USING (houseid, vehid, yyyymm, epatmpg))
SELECT k.vehtype, k.yyyymm, {_report_days_sql('k.yyyymm')} * s.scale * {CO2_MMT_PER_GALLON} * SUM(k.g) AS baseline_mmt
FROM k JOIN s USING (yyyymm) WHERE k.yyyymm BETWEEN 200803 AND 200904 GROUP BY k.vehtype, k.yyyymm, s.scale
"""


def household_emissions_by_state(trips: DataFrame, vehicles: DataFrame,
                                 households: DataFrame) -> DataFrame:
    """Sampled one-day household vehicle CO2 by household state and month, unscaled."""
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles))
    states = distinct_households(households).select("houseid", "hhstate").distinct()
    kept = _baseline_days(vdm).join(states, "houseid", "left")
    return (kept.groupBy("hhstate", "yyyymm")
            .agg(F.sum("gallons").alias("g"), F.sum("positive_trips").alias("trips"),
                 F.count_distinct("houseid").alias("households"))
            .select("hhstate", "yyyymm",
                    (F.col("g").cast("double") * F.lit(CO2_MMT_PER_GALLON)).alias("sampled_mmt"),
                    F.col("trips").cast("long"), "households"))


HOUSEHOLD_EMISSIONS_BY_STATE_SQL = f"""
WITH h AS (SELECT DISTINCT rtrim(houseid) AS houseid, hhstate FROM households)
SELECT h.hhstate, k.yyyymm, {CO2_MMT_PER_GALLON} * SUM(k.trpmiles::DOUBLE / k.epatmpg::DOUBLE) AS sampled_mmt,
       COUNT(*) AS trips, COUNT(DISTINCT k.houseid) AS households
FROM ({KEPT_TRIPS_SQL}) k LEFT JOIN h USING (houseid) GROUP BY 1, 2
"""


def weighted_household_emissions(trips: DataFrame, vehicles: DataFrame, households: DataFrame,
                                 first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH) -> DataFrame:
    """Monthly national household vehicle CO2 scaled by household weights instead of a flat factor."""
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles)).where(_in_period(first, last))
    weights = (distinct_households(households).where(F.col("wthhfin") > 0)
               .select("houseid", F.col("wthhfin").cast("double").alias("w")))
    kept = _baseline_days(vdm).join(weights, "houseid", "left")
    return (kept.groupBy("yyyymm")
            .agg(F.coalesce(F.sum(F.col("gallons").cast("double") * F.col("w")), F.lit(0.0)).alias("wg"))
            .select("yyyymm", (report_days("yyyymm").cast("double") * F.lit(CO2_MMT_PER_GALLON)
                               * F.col("wg")).alias("weighted_mmt")))


WEIGHTED_HOUSEHOLD_EMISSIONS_SQL = f"""
WITH h AS (SELECT DISTINCT rtrim(houseid) AS houseid, wthhfin FROM households WHERE wthhfin > 0)
SELECT k.yyyymm, {_report_days_sql('k.yyyymm')} * {CO2_MMT_PER_GALLON}
       * COALESCE(SUM(k.trpmiles::DOUBLE / k.epatmpg::DOUBLE * h.wthhfin), 0) AS weighted_mmt
FROM ({KEPT_TRIPS_SQL}) k LEFT JOIN h USING (houseid)
WHERE k.yyyymm BETWEEN 200803 AND 200904 GROUP BY k.yyyymm
"""


# --- energy series for the reports -----------------------------------------------------

def _latest(energy: dict[str, DataFrame]) -> DataFrame:
    return latest_observations(observations(energy))


def transport_co2_monthly(transport: DataFrame, series: str = TRANSPORT_TOTAL_SERIES,
                          first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH) -> DataFrame:
    """Total transport CO2 per month of the period from the transport energy file."""
    latest = _latest({"energy_co2_transport": transport})
    return (latest.where((F.col("msn") == series) & F.col("yyyymm").between(first, last)
                         & (F.col("yyyymm") % 100).between(1, 12))
            .select("yyyymm", F.col("value").alias("transport_mmt")))


def _latest_sql(table: str) -> str:
    return f"""
SELECT rtrim(msn) AS msn, yyyymm,
       arg_max(CASE WHEN regexp_matches(trim(value), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN TRY_CAST(TRY_CAST(trim(value) AS DOUBLE) AS DECIMAL(12,3)) END, rn) AS value
FROM (SELECT *, row_number() OVER () AS rn FROM {table}) GROUP BY 1, 2
"""


TRANSPORT_CO2_MONTHLY_SQL = f"""
SELECT yyyymm, value AS transport_mmt FROM ({_latest_sql('energy_co2_transport')}) l
WHERE msn = 'TEACEUS' AND yyyymm BETWEEN 200803 AND 200904 AND yyyymm % 100 BETWEEN 1 AND 12
"""


def grid_carbon_intensity(electricity: DataFrame, generation: DataFrame,
                          first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH) -> DataFrame:
    """Metric tons of CO2 per kWh of grid electricity, by month of the period."""
    latest = _latest({"energy_co2_electricity": electricity, "energy_generation": generation})
    return grid_intensity(latest, first, last)


GRID_CARBON_INTENSITY_SQL = f"""
WITH e AS ({_latest_sql('energy_co2_electricity')}), g AS ({_latest_sql('energy_generation')})
SELECT e.yyyymm, e.value::DOUBLE AS co2_mmt, g.value::DOUBLE AS mkwh,
       e.value::DOUBLE / NULLIF(g.value::DOUBLE, 0) AS intensity
FROM e JOIN g USING (yyyymm)
WHERE e.msn = 'TXEIEUS' AND g.msn = 'ELETPUS' AND e.yyyymm BETWEEN 200803 AND 200904 AND e.yyyymm % 100 BETWEEN 1 AND 12
"""


def mix_carbon_intensity(electricity: DataFrame, generation: DataFrame, year: int = MIX_YEAR,
                         sources: Sequence[str] = MIX_GENERATION_SERIES,
                         co2_series: str = MIX_CO2_SERIES) -> DataFrame:
    """CO2 per kWh of an alternative generation mix in the months of one year."""
    latest = _latest({"energy_co2_electricity": electricity, "energy_generation": generation})
    return mix_intensity(latest, year, sources, co2_series)


MIX_CARBON_INTENSITY_SQL = f"""
WITH e AS ({_latest_sql('energy_co2_electricity')}), g AS ({_latest_sql('energy_generation')}),
s AS (SELECT yyyymm, CASE WHEN COUNT(value) = 3 THEN SUM(value) END AS mkwh FROM g
      WHERE msn IN ('NUETPUS', 'NGETPUS', 'WYETPUS') AND yyyymm BETWEEN 201401 AND 201412
      GROUP BY yyyymm HAVING COUNT(DISTINCT msn) = 3)
SELECT e.yyyymm, e.value::DOUBLE AS co2_mmt, s.mkwh::DOUBLE AS mkwh, e.value::DOUBLE / NULLIF(s.mkwh::DOUBLE, 0) AS intensity
FROM e JOIN s USING (yyyymm) WHERE e.msn = 'NNEIEUS'
"""


def intensity_comparison(electricity: DataFrame, generation: DataFrame,
                         first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                         year: int = MIX_YEAR, offset: int = MIX_PERIOD_OFFSET) -> DataFrame:
    """Grid and alternative-mix intensity side by side for each survey month."""
    spark = electricity.sparkSession
    months = spark.createDataFrame([(m,) for m in _months_between(first, last)], "yyyymm int")
    latest = _latest({"energy_co2_electricity": electricity, "energy_generation": generation})
    grid = grid_intensity(latest, first, last).select("yyyymm", F.col("intensity").alias("grid_intensity"))
    mix = mix_intensity(latest, year).select(F.col("yyyymm").alias("mix_period"),
                                             F.col("intensity").alias("mix_intensity"))
    return (months.join(grid, "yyyymm", "left")
            .withColumn("mix_period", (F.col("yyyymm") + offset).cast("int"))
            .join(mix, "mix_period", "left")
            .select("yyyymm", "grid_intensity", "mix_period", "mix_intensity",
                    ratio("mix_intensity", "grid_intensity").alias("ratio")))


def _months_between(first: int, last: int) -> list[int]:
    out, m = [], first
    while m <= last:
        out.append(m)
        y, mm = divmod(m, 100)
        m = (y + 1) * 100 + 1 if mm >= 12 else m + 1
    return out


# --- the household share of transport CO2 ----------------------------------------------

def household_share_from_monthly(monthly: DataFrame, households: DataFrame, transport: DataFrame,
                                 first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                                 population: int = US_HOUSEHOLDS, true_calendar: bool = False,
                                 series: str = TRANSPORT_TOTAL_SERIES,
                                 co2_per_gallon: float = CO2_MMT_PER_GALLON) -> DataFrame:
    """The household share of transport CO2 from sampled monthly gallons (yyyymm, gallons).

    ``monthly`` is small (one row per month), so the scale, month lengths and transport
    totals are joined to it directly.
    """
    scale = _scale_in_period(households, first, last, population, true_calendar)
    sampled = monthly.where(_in_period(first, last)).select("yyyymm", F.col("gallons").alias("sampled_gallons"))
    national = sampled.join(scale, "yyyymm").select(
        "yyyymm", _national(F.col("days"), F.col("scale"),
                            F.col("sampled_gallons").cast("double") * F.lit(co2_per_gallon)).alias("household_mmt"))
    total = transport_co2_monthly(transport, series, first, last)
    return (national.join(total, "yyyymm")
            .select("yyyymm", "household_mmt", F.col("transport_mmt").cast("double").alias("transport_mmt"))
            .withColumn("share_pct", F.lit(100.0) * ratio("household_mmt", "transport_mmt"))
            .orderBy("yyyymm"))


def household_emissions_share(households: DataFrame, trips: DataFrame, vehicles: DataFrame,
                              transport: DataFrame, first: int = REPORT_FIRST_MONTH,
                              last: int = REPORT_LAST_MONTH, population: int = US_HOUSEHOLDS,
                              true_calendar: bool = False,
                              series: str = TRANSPORT_TOTAL_SERIES,
                              vehicle_days_mpg: DataFrame | None = None) -> DataFrame:
    """National monthly household vehicle CO2 as a percentage of all transport CO2.

    A month needs households, a kept trip and a transport row; a NULL or zero
    transport value leaves ``share_pct`` NULL.  ``true_calendar`` replaces the report's
    month lengths with the calendar's.  ``vehicle_days_mpg`` may pass vehicle-days
    already joined to mpg (see ``vehicle_day_mpg``) to share them between reports.
    """
    vdm = vehicle_days_mpg if vehicle_days_mpg is not None else vehicle_day_mpg(
        distinct_trips(trips), distinct_vehicles(vehicles))
    monthly = (_baseline_days(vdm.where(_in_period(first, last))).groupBy("yyyymm")
               .agg(F.sum("gallons").alias("gallons")))
    return household_share_from_monthly(monthly, households, transport, first, last, population,
                                        true_calendar, series)


HOUSEHOLD_EMISSIONS_SHARE_SQL = f"""
WITH b AS ({BASELINE_EMISSIONS_SQL}), t AS ({TRANSPORT_CO2_MONTHLY_SQL})
SELECT b.yyyymm, b.baseline_mmt AS household_mmt, t.transport_mmt::DOUBLE AS transport_mmt,
       100 * b.baseline_mmt / NULLIF(t.transport_mmt::DOUBLE, 0) AS share_pct
FROM b JOIN t USING (yyyymm)
"""


HOUSEHOLD_EMISSIONS_SHARE_TRUE_CALENDAR_SQL = f"""
WITH s AS ({HOUSEHOLD_SCALE_SQL}), c AS ({MONTHLY_TRIP_CO2_SQL}), t AS ({TRANSPORT_CO2_MONTHLY_SQL}),
b AS (SELECT c.yyyymm, day(last_day(make_date(c.yyyymm // 100, c.yyyymm % 100, 1))) * s.scale * c.sampled_mmt AS household_mmt
      FROM c JOIN s USING (yyyymm) WHERE c.yyyymm BETWEEN 200803 AND 200904)
SELECT b.yyyymm, b.household_mmt, t.transport_mmt::DOUBLE AS transport_mmt,
       100 * b.household_mmt / NULLIF(t.transport_mmt::DOUBLE, 0) AS share_pct
FROM b JOIN t USING (yyyymm)
"""


# --- electrification scenarios ----------------------------------------------------------

def _shifted_month(col: Column, months: int) -> Column:
    index = (col / 100).cast("int") * 12 + (col % 100) - 1 + months
    return ((index / 12).cast("int") * 100 + index % 12 + 1).cast("int")


def scenario_savings(households: DataFrame, trips: DataFrame, vehicles: DataFrame,
                     electricity: DataFrame, generation: DataFrame,
                     ranges: Sequence[int], kind: str | Sequence[str] = "hybrid",
                     grid: str = "grid", charge_first_miles: bool = False,
                     drop_missing_codes: bool = False, month_shift: int | None = None,
                     first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                     population: int = US_HOUSEHOLDS, true_calendar: bool = False,
                     mix_year: int = MIX_YEAR, mix_offset: int = MIX_PERIOD_OFFSET,
                     co2_per_gallon: float = CO2_MMT_PER_GALLON,
                     miles_per_kwh_per_mpg: float = MILES_PER_KWH_PER_MPG,
                     vehicle_days_mpg: DataFrame | None = None,
                     by_state: bool = False) -> DataFrame:
    """Monthly national CO2 saved if household vehicles had electric range ``R``.

    For each range and survey month with households and baseline trips:

    * ``electric_mmt`` - days x scale x intensity / 1e6 x kWh of vehicle-days within
      range (with ``charge_first_miles``, also the first ``R`` miles of longer days);
    * ``fuel_mmt`` - days x scale x CO2 of the gasoline left: the miles beyond range
      (``kind="hybrid"``) or the whole day of a vehicle over range (``"electric"``);
    * ``delta_mmt = baseline - electric - fuel`` and ``delta_pct`` of the baseline.

    ``grid="grid"`` uses the month's grid intensity; ``grid="mix"`` the alternative
    mix of ``mix_year`` at period ``m + mix_offset`` (or ``month_shift`` calendar months
    later), a month without a mix row giving no row.  ``drop_missing_codes`` sums only
    positive trip miles and drops vehicles without a positive mpg from both legs.
    ``vehicle_days_mpg`` may pass vehicle-days already joined to mpg, to share one trip
    scan between reports.  ``by_state`` splits every row by the household's state
    (NULL when the household is missing), scaled with the national monthly factor, so
    the states of a month add up to the national row.  Several kinds share one sweep and are told
    apart by a first column ``kind``.
    """
    kinds = [kind] if isinstance(kind, str) else list(kind)
    if not kinds or not set(kinds) <= set(KINDS):
        raise ValueError("kind must be 'hybrid' or 'electric'")
    vdm = vehicle_days_mpg if vehicle_days_mpg is not None else vehicle_day_mpg(
        distinct_trips(trips), distinct_vehicles(vehicles))
    vdm = vdm.where(_in_period(first, last))
    scale = _scale_in_period(households, first, last, population, true_calendar)
    kept = (F.col("epatmpg") > 0) & (F.col("positive_trips") > 0)
    group_cols: list[str] = []
    months = scale.select("yyyymm")
    if by_state:
        states = distinct_households(households).select("houseid", "hhstate").distinct()
        vdm = vdm.join(states, "houseid", "left")
        group_cols = ["hhstate"]
        months = None
    swept = range_sweep(
        vdm, ranges, months=months, group_cols=group_cols,
        miles_col="positive_miles" if drop_missing_codes else "mpd",
        include=kept if drop_missing_codes else None,
        month_sums={"sampled_gallons": F.when(kept, F.col("positive_miles") / F.col("epatmpg")),
                    "baseline_days": kept.cast("int")})
    swept = (swept.where(F.col("baseline_days") > 0).join(F.broadcast(scale), "yyyymm")
             .withColumn("baseline_mmt", _national(F.col("days"), F.col("scale"),
                                                   F.col("sampled_gallons").cast("double")
                                                   * F.lit(co2_per_gallon))))

    latest = _latest({"energy_co2_electricity": electricity, "energy_generation": generation})
    if grid == "grid":
        intensity = grid_intensity(latest, first, last).select("yyyymm", "intensity")
        with_intensity = swept.join(F.broadcast(intensity), "yyyymm", "left")
    elif grid == "mix":
        mix = mix_intensity(latest, mix_year).select(F.col("yyyymm").alias("mix_period"), "intensity")
        period = (_shifted_month(F.col("yyyymm"), month_shift) if month_shift is not None
                  else (F.col("yyyymm") + mix_offset).cast("int"))
        with_intensity = (swept.withColumn("mix_period", period)
                          .join(F.broadcast(mix), "mix_period").drop("mix_period"))
    else:
        raise ValueError("grid must be 'grid' or 'mix'")

    r = F.col("range_miles").cast("double")
    gallons_within = F.col("gallons_within").cast("double")
    gallons_over = F.col("gallons_over").cast("double")
    inverse_over = F.col("inverse_mpg_over").cast("double")
    electric_gallons = gallons_within + r * inverse_over if charge_first_miles else gallons_within
    if len(kinds) > 1:
        with_intensity = with_intensity.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds])))
        group_cols = ["kind", *group_cols]
    hybrid = F.col("kind") == "hybrid" if len(kinds) > 1 else F.lit(kinds == ["hybrid"])
    fuel_gallons = F.when(hybrid, gallons_over - r * inverse_over).otherwise(gallons_over)
    kwh = kwh_from_gallons(electric_gallons, miles_per_kwh_per_mpg)

    out = with_intensity.select(
        *group_cols, F.col("range_miles").cast("int"), "yyyymm", "baseline_mmt",
        _national(F.col("days"), F.col("scale"),
                  kwh * F.col("intensity") / F.lit(1e6)).alias("electric_mmt"),
        _national(F.col("days"), F.col("scale"),
                  fuel_gallons * F.lit(co2_per_gallon)).alias("fuel_mmt"))
    delta, delta_pct = change_from_baseline("baseline_mmt", "electric_mmt", "fuel_mmt")
    return (out.withColumn("delta_mmt", delta).withColumn("delta_pct", delta_pct)
            .orderBy(*group_cols, "range_miles", "yyyymm"))


def _scenario_sql(ranges: Sequence[int], kind: str, grid: str, charge_first: bool = False,
                  clean: bool = False, mix_join: str = "i.yyyymm = b.yyyymm + 598") -> str:
    """Reference SQL of one scenario report, written per range with direct conditions."""
    r_list = ", ".join(str(r) for r in ranges)
    miles = "d.positive_miles" if clean else "d.mpd"
    clean_filter = "WHERE d.epatmpg > 0 AND d.positive_miles IS NOT NULL" if clean else ""
    fuel_expr = (f"({miles} - r.range_miles) / d.epatmpg::DOUBLE" if kind == "hybrid"
                 else f"{miles} / d.epatmpg::DOUBLE")
    elec_expr = (f"CASE WHEN {miles} > r.range_miles THEN r.range_miles ELSE {miles} END / NULLIF(d.epatmpg::DOUBLE * {MILES_PER_KWH_PER_MPG}, 0)"
                 if charge_first else
                 f"CASE WHEN {miles} <= r.range_miles THEN {miles} / NULLIF(d.epatmpg::DOUBLE * {MILES_PER_KWH_PER_MPG}, 0) END")
    if grid == "grid":
        intensity = f"LEFT JOIN ({GRID_CARBON_INTENSITY_SQL}) i ON i.yyyymm = b.yyyymm"
    else:
        intensity = f"JOIN ({MIX_CARBON_INTENSITY_SQL}) i ON {mix_join}"
    return f"""
WITH b AS ({BASELINE_EMISSIONS_SQL}),
d AS (SELECT v.houseid, v.vehid, v.yyyymm, v.mpd, v.epatmpg,
             (SELECT SUM(t.trpmiles) FROM ({DISTINCT_TRIPS_SQL}) t
              WHERE t.houseid = v.houseid AND t.vehid = v.vehid AND CAST(t.tdaydate AS INTEGER) = v.yyyymm
                AND t.trpmiles > 0) AS positive_miles
      FROM ({VEHICLE_DAY_MPG_SQL}) v),
dd AS (SELECT * FROM d {clean_filter}),
br AS (SELECT yyyymm, CAST(unnest([{r_list}]) AS INTEGER) AS range_miles FROM b),
legs AS (SELECT r.range_miles, b.yyyymm,
                COALESCE((SELECT SUM({elec_expr}) FROM dd d WHERE d.yyyymm = b.yyyymm), 0) AS kwh,
                COALESCE((SELECT SUM(CASE WHEN {miles} > r.range_miles AND d.epatmpg <> 0 THEN {fuel_expr} END)
                          FROM dd d WHERE d.yyyymm = b.yyyymm), 0) AS fuel_gallons
         FROM br r JOIN b USING (yyyymm)),
s AS (SELECT l.range_miles, b.yyyymm, b.baseline_mmt,
             b.days * b.scale * i.intensity / 1e6 * l.kwh AS electric_mmt,
             b.days * b.scale * {CO2_MMT_PER_GALLON} * l.fuel_gallons AS fuel_mmt
      FROM legs l JOIN b USING (yyyymm) {intensity})
SELECT range_miles, yyyymm, baseline_mmt, electric_mmt, fuel_mmt,
       baseline_mmt - electric_mmt - fuel_mmt AS delta_mmt,
       100 * (baseline_mmt - electric_mmt - fuel_mmt) / NULLIF(baseline_mmt, 0) AS delta_pct
FROM s
"""


PLUGIN_HYBRID_SAVINGS_SQL = _scenario_sql(PLUGIN_HYBRID_RANGES, "hybrid", "grid")
PLUGIN_HYBRID_SAVINGS_CHARGED_SQL = _scenario_sql(PLUGIN_HYBRID_RANGES, "hybrid", "grid", charge_first=True)
ELECTRIC_VEHICLE_SAVINGS_SQL = _scenario_sql(ELECTRIC_VEHICLE_RANGES, "electric", "grid")
ELECTRIC_VEHICLE_SAVINGS_CLEAN_SQL = _scenario_sql(ELECTRIC_VEHICLE_RANGES, "electric", "grid", clean=True)
ALTERNATIVE_GRID_SAVINGS_SQL = _scenario_sql(ELECTRIC_VEHICLE_RANGES, "electric", "mix")
ALTERNATIVE_GRID_SAVINGS_MONTH_ALIGNED_SQL = _scenario_sql(
    ELECTRIC_VEHICLE_RANGES, "electric", "mix",
    mix_join="i.yyyymm = ((b.yyyymm // 100) * 12 + b.yyyymm % 100 - 1 + 70) // 12 * 100 "
             "+ ((b.yyyymm // 100) * 12 + b.yyyymm % 100 - 1 + 70) % 12 + 1")


def plugin_hybrid_savings(households, trips, vehicles, electricity, generation,
                          ranges: Sequence[int] = PLUGIN_HYBRID_RANGES, **options) -> DataFrame:
    """Savings with plug-in hybrids: electric up to ``R`` miles a day, gasoline for the miles beyond."""
    return scenario_savings(households, trips, vehicles, electricity, generation, ranges, "hybrid", **options)


def electric_vehicle_savings(households, trips, vehicles, electricity, generation,
                             ranges: Sequence[int] = ELECTRIC_VEHICLE_RANGES, **options) -> DataFrame:
    """Savings with electric cars: a day beyond range ``R`` is driven wholly on gasoline."""
    return scenario_savings(households, trips, vehicles, electricity, generation, ranges, "electric", **options)


def alternative_grid_savings(households, trips, vehicles, electricity, generation,
                             ranges: Sequence[int] = ELECTRIC_VEHICLE_RANGES, **options) -> DataFrame:
    """Electric-car savings on the alternative mix, month ``m`` paired with period ``m + 598``."""
    return scenario_savings(households, trips, vehicles, electricity, generation, ranges, "electric",
                            grid="mix", **options)


def electric_vehicle_savings_by_state(households, trips, vehicles, electricity, generation,
                                      ranges: Sequence[int] = ELECTRIC_VEHICLE_RANGES, **options) -> DataFrame:
    """Electric-car savings split by household state; the states of a month sum to the nation."""
    return scenario_savings(households, trips, vehicles, electricity, generation, ranges, "electric",
                            by_state=True, **options)


def electrification_range_sweep(households, trips, vehicles, electricity, generation,
                                ranges: Sequence[int] = (*range(10, 310, 10), *ELECTRIC_VEHICLE_RANGES),
                                **options) -> DataFrame:
    """Savings of both vehicle kinds over many ranges, with each kind and range's total delta."""
    both = scenario_savings(households, trips, vehicles, electricity, generation, ranges, tuple(KINDS), **options)
    group = Window.partitionBy("kind", "range_miles")
    total = F.when(F.count("delta_mmt").over(group) == F.count(F.lit(1)).over(group),
                   F.sum("delta_mmt").over(group))
    return both.select("kind", "range_miles", "yyyymm", "baseline_mmt", "electric_mmt", "fuel_mmt",
                       "delta_mmt", "delta_pct", total.alias("total_delta_mmt"))


def range_for_target_savings(households, trips, vehicles, electricity, generation,
                             targets: Sequence[int] = (10, 25, 50, 75),
                             max_range: int = 1000, **options) -> DataFrame:
    """Smallest integer range (0..``max_range``) saving at least each target share of baseline CO2.

    All 1,001 ranges of both kinds come from one range sweep; only the per-range totals
    (at most ``max_range + 1`` rows per kind) are searched.
    """
    savings = scenario_savings(households, trips, vehicles, electricity, generation, range(max_range + 1),
                               tuple(KINDS), **options)
    share = F.lit(100.0) * ratio("d", "b")
    totals = (savings.where(F.col("delta_mmt").isNotNull()).groupBy("kind", "range_miles")
              .agg(F.sum("delta_mmt").alias("d"), F.sum("baseline_mmt").alias("b"))
              .select("kind", "range_miles", share.alias("total_pct")))
    # The smallest range that is enough, with its share; no input at all still gives a row per kind and target.
    enough = [F.min(F.when(F.col("total_pct") >= t, F.struct("range_miles", "total_pct"))).alias(f"t{t}") for t in targets]
    found = totals.groupBy("kind").agg(*enough)
    kinds = savings.sparkSession.createDataFrame([(k,) for k in KINDS], "kind string")
    rows = F.array(*[F.struct(F.lit(int(t)).alias("target_pct"), F.col(f"t{t}").alias("first")) for t in targets])
    return kinds.join(found, "kind", "left").select("kind", F.inline(rows)).select(
        "kind", "target_pct", F.col("first.range_miles").cast("int").alias("range_miles"), "first.total_pct")


# --- scenario building blocks ---------------------------------------------------------

def _vehicle_day_legs(trips: DataFrame, vehicles: DataFrame, ranges: Sequence[int]) -> DataFrame:
    """Range legs per month that has a joined vehicle-day (one pass over the trip rows)."""
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles))
    return range_sweep(vdm, ranges)


def monthly_electric_kwh(trips: DataFrame, vehicles: DataFrame, ranges: Sequence[int] = ALL_RANGES,
                         miles_per_kwh_per_mpg: float = MILES_PER_KWH_PER_MPG) -> DataFrame:
    """Sampled kWh of vehicle-days within each range, per range and month with any vehicle-day."""
    legs = _vehicle_day_legs(trips, vehicles, ranges)
    return legs.select("range_miles", "yyyymm",
                       (F.col("gallons_within").cast("double") / F.lit(miles_per_kwh_per_mpg)).alias("kwh"),
                       F.col("days_within").cast("long").alias("vehicle_days"))


MONTHLY_ELECTRIC_KWH_SQL = f"""
WITH d AS (SELECT *, CAST(unnest([{', '.join(map(str, ALL_RANGES))}]) AS INTEGER) AS range_miles
           FROM ({VEHICLE_DAY_MPG_SQL}) v)
SELECT d.range_miles, d.yyyymm,
       COALESCE(SUM(CASE WHEN d.mpd <= d.range_miles THEN d.mpd / NULLIF(d.epatmpg::DOUBLE * {MILES_PER_KWH_PER_MPG}, 0) END), 0) AS kwh,
       COUNT(*) FILTER (WHERE d.mpd <= d.range_miles) AS vehicle_days
FROM d GROUP BY 1, 2
"""


def monthly_excess_fuel_co2(trips: DataFrame, vehicles: DataFrame,
                            ranges: Sequence[int] = PLUGIN_HYBRID_RANGES) -> DataFrame:
    """Sampled gasoline CO2 of the miles beyond a plug-in hybrid's range, per range and month."""
    legs = _vehicle_day_legs(trips, vehicles, ranges)
    gallons = (F.col("gallons_over").cast("double")
               - F.col("range_miles").cast("double") * F.col("inverse_mpg_over").cast("double"))
    return legs.select("range_miles", "yyyymm", (gallons * F.lit(CO2_MMT_PER_GALLON)).alias("sampled_mmt"))


def monthly_fallback_fuel_co2(trips: DataFrame, vehicles: DataFrame,
                              ranges: Sequence[int] = ELECTRIC_VEHICLE_RANGES) -> DataFrame:
    """Sampled gasoline CO2 of whole days of vehicles beyond an electric car's range."""
    legs = _vehicle_day_legs(trips, vehicles, ranges)
    return legs.select("range_miles", "yyyymm",
                       (F.col("gallons_over").cast("double") * F.lit(CO2_MMT_PER_GALLON)).alias("sampled_mmt"))


def _fuel_leg_sql(ranges: Sequence[int], kind: str) -> str:
    expr = "(d.mpd - d.range_miles)" if kind == "hybrid" else "d.mpd"
    return f"""
WITH d AS (SELECT *, CAST(unnest([{', '.join(map(str, ranges))}]) AS INTEGER) AS range_miles
           FROM ({VEHICLE_DAY_MPG_SQL}) v)
SELECT d.range_miles, d.yyyymm,
       {CO2_MMT_PER_GALLON} * COALESCE(SUM(CASE WHEN d.mpd > d.range_miles AND d.epatmpg <> 0
                                  THEN {expr} / d.epatmpg::DOUBLE END), 0) AS sampled_mmt
FROM d GROUP BY 1, 2
"""


MONTHLY_EXCESS_FUEL_CO2_SQL = _fuel_leg_sql(PLUGIN_HYBRID_RANGES, "hybrid")
MONTHLY_FALLBACK_FUEL_CO2_SQL = _fuel_leg_sql(ELECTRIC_VEHICLE_RANGES, "electric")


def share_of_vehicles_within_range(trips: DataFrame, vehicles: DataFrame,
                                   ranges: Sequence[int] = ALL_RANGES,
                                   first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH) -> DataFrame:
    """Share of joined vehicle-days whose miles fit within each range, by survey month."""
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles)).where(_in_period(first, last))
    legs = range_sweep(vdm, ranges)
    return legs.select("range_miles", "yyyymm", F.col("vehicle_days").cast("long"),
                       F.col("days_within").cast("long").alias("within"),
                       ratio("days_within", "vehicle_days").alias("share"))


SHARE_OF_VEHICLES_WITHIN_RANGE_SQL = f"""
WITH d AS (SELECT *, CAST(unnest([{', '.join(map(str, ALL_RANGES))}]) AS INTEGER) AS range_miles
           FROM ({VEHICLE_DAY_MPG_SQL}) v)
SELECT d.range_miles, d.yyyymm, COUNT(*) AS vehicle_days, COUNT(*) FILTER (WHERE d.mpd <= d.range_miles) AS within,
       (COUNT(*) FILTER (WHERE d.mpd <= d.range_miles))::DOUBLE / COUNT(*) AS share
FROM d WHERE d.yyyymm BETWEEN 200803 AND 200904 GROUP BY 1, 2
"""


def _legs_on_household_months(households, trips, vehicles, ranges, first, last, population):
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles)).where(_in_period(first, last))
    scale = _scale_in_period(households, first, last, population, False)
    legs = range_sweep(vdm, ranges, scale.select("yyyymm"))
    return legs.join(F.broadcast(scale), "yyyymm")


def scenario_electric_emissions(households, trips, vehicles, electricity, generation,
                                ranges: Sequence[int] = ALL_RANGES,
                                first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                                population: int = US_HOUSEHOLDS) -> DataFrame:
    """National CO2 of the electric miles within each range on the grid mix, per survey month."""
    legs = _legs_on_household_months(households, trips, vehicles, ranges, first, last, population)
    intensity = grid_carbon_intensity(electricity, generation, first, last).select("yyyymm", "intensity")
    kwh = F.col("gallons_within").cast("double") / F.lit(MILES_PER_KWH_PER_MPG)
    return legs.join(F.broadcast(intensity), "yyyymm", "left").select(
        "range_miles", "yyyymm",
        _national(F.col("days"), F.col("scale"), kwh * F.col("intensity") / F.lit(1e6)).alias("electric_mmt"))


def scenario_fuel_emissions(households, trips, vehicles, kind: str | None = None,
                            first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                            population: int = US_HOUSEHOLDS) -> DataFrame:
    """National CO2 of the gasoline left in each scenario, per kind, range and survey month.

    ``kind`` is ``"hybrid"`` (miles beyond range) or ``"electric"`` (whole days beyond
    range); by default both kinds are returned.
    """
    ranges = {k: KINDS[k] for k in ([kind] if kind else KINDS)}
    legs = _legs_on_household_months(households, trips, vehicles, sorted({r for rs in ranges.values() for r in rs}),
                                     first, last, population)
    kinds = F.array_compact(F.array(*[F.when(F.col("range_miles").isin(*rs), F.lit(k)) for k, rs in ranges.items()]))
    beyond = F.when(F.col("kind") == "hybrid", F.col("range_miles") * F.col("inverse_mpg_over").cast("double"))
    gallons = F.col("gallons_over").cast("double") - F.coalesce(beyond, F.lit(0.0))
    return legs.withColumn("kind", F.explode(kinds)).select(
        "kind", "range_miles", "yyyymm",
        _national(F.col("days"), F.col("scale"), gallons * F.lit(CO2_MMT_PER_GALLON)).alias("fuel_mmt"))


def scenario_electric_demand_kwh(households, trips, vehicles, ranges: Sequence[int] = ALL_RANGES,
                                 first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                                 population: int = US_HOUSEHOLDS) -> DataFrame:
    """National monthly grid electricity (million kWh) that electric vehicles within each range draw."""
    legs = _legs_on_household_months(households, trips, vehicles, ranges, first, last, population)
    kwh = F.col("gallons_within").cast("double") / F.lit(MILES_PER_KWH_PER_MPG)
    return legs.select("range_miles", "yyyymm",
                       _national(F.col("days"), F.col("scale"), kwh / F.lit(1e6)).alias("demand_mkwh"))


def report_input_coverage(households, trips, vehicles, electricity, transport, generation,
                          first: int = REPORT_FIRST_MONTH, last: int = REPORT_LAST_MONTH,
                          offset: int = MIX_PERIOD_OFFSET) -> DataFrame:
    """For each survey month, which inputs of the emission reports exist."""
    spark = households.sparkSession
    months = spark.createDataFrame([(m,) for m in _months_between(first, last)], "yyyymm int")
    hh = households_per_month(households)
    kept = monthly_trip_co2(trips, vehicles).select("yyyymm", F.col("trips").alias("baseline_trips"))
    obs = observations({"energy_co2_electricity": electricity, "energy_co2_transport": transport,
                        "energy_generation": generation})
    present = obs.select("source", "msn", "yyyymm").distinct()

    def has(pairs, shift=0):
        wanted = F.lit(False)
        for source, msn in pairs:
            wanted = wanted | ((F.col("source") == source) & (F.col("msn") == msn))
        found = (present.where(wanted).groupBy("yyyymm")
                 .agg(F.count_distinct("source", "msn").alias("n"))
                 .where(F.col("n") == len(pairs))
                 .select((F.col("yyyymm") - shift).cast("int").alias("yyyymm"), F.lit(True).alias("flag")))
        return found

    transport_rows = has([("energy_co2_transport", TRANSPORT_TOTAL_SERIES)]).withColumnRenamed("flag", "has_transport")
    grid_rows = has([("energy_co2_electricity", GRID_CO2_SERIES),
                     ("energy_generation", GRID_GENERATION_SERIES)]).withColumnRenamed("flag", "has_grid")
    mix_rows = has([("energy_co2_electricity", MIX_CO2_SERIES),
                    *[("energy_generation", s) for s in MIX_GENERATION_SERIES]],
                   shift=offset).withColumnRenamed("flag", "has_mix")
    out = (months.join(hh, "yyyymm", "left").join(kept, "yyyymm", "left")
           .join(transport_rows, "yyyymm", "left").join(grid_rows, "yyyymm", "left")
           .join(mix_rows, "yyyymm", "left"))
    return out.select("yyyymm",
                      F.coalesce("households", F.lit(0).cast("long")).alias("households"),
                      F.coalesce("baseline_trips", F.lit(0).cast("long")).alias("baseline_trips"),
                      F.coalesce("has_transport", F.lit(False)).alias("has_transport"),
                      F.coalesce("has_grid", F.lit(False)).alias("has_grid"),
                      F.coalesce("has_mix", F.lit(False)).alias("has_mix"))


# Survey months of the report period, with their listed days.
_PERIOD_MONTHS_SQL = "SELECT CAST(unnest([" + ", ".join(str(m) for m in report_months()) + "]) AS INTEGER) AS yyyymm"

INTENSITY_COMPARISON_SQL = f"""
WITH m AS ({_PERIOD_MONTHS_SQL}), g AS ({GRID_CARBON_INTENSITY_SQL}), x AS ({MIX_CARBON_INTENSITY_SQL})
SELECT m.yyyymm, g.intensity AS grid_intensity, CAST(m.yyyymm + 598 AS INTEGER) AS mix_period,
       x.intensity AS mix_intensity, x.intensity / NULLIF(g.intensity, 0) AS ratio
FROM m LEFT JOIN g USING (yyyymm) LEFT JOIN x ON x.yyyymm = m.yyyymm + 598
"""

_SCALED_MONTHS_SQL = f"""
SELECT s.yyyymm, s.scale, {_report_days_sql('s.yyyymm')} AS days
FROM ({HOUSEHOLD_SCALE_SQL}) s WHERE s.yyyymm BETWEEN 200803 AND 200904
"""

SCENARIO_ELECTRIC_EMISSIONS_SQL = f"""
WITH s AS ({_SCALED_MONTHS_SQL}),
sr AS (SELECT yyyymm, scale, days, CAST(unnest([{', '.join(map(str, ALL_RANGES))}]) AS INTEGER) AS range_miles FROM s),
k AS ({MONTHLY_ELECTRIC_KWH_SQL}), g AS ({GRID_CARBON_INTENSITY_SQL})
SELECT sr.range_miles, sr.yyyymm, sr.days * sr.scale * g.intensity / 1e6 * COALESCE(k.kwh, 0) AS electric_mmt
FROM sr LEFT JOIN k USING (range_miles, yyyymm) LEFT JOIN g USING (yyyymm)
"""

SCENARIO_ELECTRIC_DEMAND_KWH_SQL = f"""
WITH s AS ({_SCALED_MONTHS_SQL}),
sr AS (SELECT yyyymm, scale, days, CAST(unnest([{', '.join(map(str, ALL_RANGES))}]) AS INTEGER) AS range_miles FROM s),
k AS ({MONTHLY_ELECTRIC_KWH_SQL})
SELECT sr.range_miles, sr.yyyymm, sr.days * sr.scale * COALESCE(k.kwh, 0) / 1e6 AS demand_mkwh
FROM sr LEFT JOIN k USING (range_miles, yyyymm)
"""

SCENARIO_FUEL_EMISSIONS_SQL = f"""
WITH s AS ({_SCALED_MONTHS_SQL}),
h AS (SELECT 'hybrid' AS kind, yyyymm, scale, days,
             CAST(unnest([{', '.join(map(str, PLUGIN_HYBRID_RANGES))}]) AS INTEGER) AS range_miles FROM s),
e AS (SELECT 'electric' AS kind, yyyymm, scale, days,
             CAST(unnest([{', '.join(map(str, ELECTRIC_VEHICLE_RANGES))}]) AS INTEGER) AS range_miles FROM s),
x AS ({MONTHLY_EXCESS_FUEL_CO2_SQL}), f AS ({MONTHLY_FALLBACK_FUEL_CO2_SQL})
SELECT h.kind, h.range_miles, h.yyyymm, h.days * h.scale * COALESCE(x.sampled_mmt, 0) AS fuel_mmt
FROM h LEFT JOIN x USING (range_miles, yyyymm)
UNION ALL
SELECT e.kind, e.range_miles, e.yyyymm, e.days * e.scale * COALESCE(f.sampled_mmt, 0) AS fuel_mmt
FROM e LEFT JOIN f USING (range_miles, yyyymm)
"""

REPORT_INPUT_COVERAGE_SQL = f"""
WITH m AS ({_PERIOD_MONTHS_SQL}), h AS ({HOUSEHOLDS_PER_MONTH_SQL}), c AS ({MONTHLY_TRIP_CO2_SQL}),
o AS (SELECT DISTINCT 'T' AS f, rtrim(msn) AS msn, yyyymm FROM energy_co2_transport
      UNION ALL SELECT DISTINCT 'E', rtrim(msn), yyyymm FROM energy_co2_electricity
      UNION ALL SELECT DISTINCT 'G', rtrim(msn), yyyymm FROM energy_generation)
SELECT m.yyyymm, COALESCE(h.households, 0) AS households, COALESCE(c.trips, 0) AS baseline_trips,
       EXISTS (SELECT 1 FROM o WHERE f = 'T' AND msn = 'TEACEUS' AND o.yyyymm = m.yyyymm) AS has_transport,
       EXISTS (SELECT 1 FROM o WHERE f = 'E' AND msn = 'TXEIEUS' AND o.yyyymm = m.yyyymm)
         AND EXISTS (SELECT 1 FROM o WHERE f = 'G' AND msn = 'ELETPUS' AND o.yyyymm = m.yyyymm) AS has_grid,
       EXISTS (SELECT 1 FROM o WHERE f = 'E' AND msn = 'NNEIEUS' AND o.yyyymm = m.yyyymm + 598)
         AND EXISTS (SELECT 1 FROM o WHERE f = 'G' AND msn = 'NUETPUS' AND o.yyyymm = m.yyyymm + 598)
         AND EXISTS (SELECT 1 FROM o WHERE f = 'G' AND msn = 'NGETPUS' AND o.yyyymm = m.yyyymm + 598)
         AND EXISTS (SELECT 1 FROM o WHERE f = 'G' AND msn = 'WYETPUS' AND o.yyyymm = m.yyyymm + 598) AS has_mix
FROM m LEFT JOIN h USING (yyyymm) LEFT JOIN c USING (yyyymm)
"""


ELECTRIC_VEHICLE_SAVINGS_BY_STATE_SQL = f"""
WITH s AS ({_SCALED_MONTHS_SQL}),
h AS (SELECT DISTINCT rtrim(houseid) AS houseid, hhstate FROM households),
k AS (SELECT h.hhstate, kt.yyyymm, SUM(kt.trpmiles::DOUBLE / kt.epatmpg::DOUBLE) AS g
      FROM ({KEPT_TRIPS_SQL}) kt LEFT JOIN h USING (houseid) GROUP BY 1, 2),
d AS (SELECT v.*, h.hhstate FROM ({VEHICLE_DAY_MPG_SQL}) v LEFT JOIN h USING (houseid)),
b AS (SELECT k.hhstate, k.yyyymm, s.scale, s.days, s.days * s.scale * {CO2_MMT_PER_GALLON} * k.g AS baseline_mmt
      FROM k JOIN s USING (yyyymm)),
br AS (SELECT b.*, CAST(unnest([{', '.join(map(str, ELECTRIC_VEHICLE_RANGES))}]) AS INTEGER) AS range_miles FROM b),
legs AS (SELECT br.*,
           COALESCE((SELECT SUM(CASE WHEN d.mpd <= br.range_miles
                                     THEN d.mpd / NULLIF(d.epatmpg::DOUBLE * {MILES_PER_KWH_PER_MPG}, 0) END)
                     FROM d WHERE d.yyyymm = br.yyyymm AND d.hhstate IS NOT DISTINCT FROM br.hhstate), 0) AS kwh,
           COALESCE((SELECT SUM(CASE WHEN d.mpd > br.range_miles AND d.epatmpg <> 0 THEN d.mpd / d.epatmpg::DOUBLE END)
                     FROM d WHERE d.yyyymm = br.yyyymm AND d.hhstate IS NOT DISTINCT FROM br.hhstate), 0) AS fuel_gallons
         FROM br),
x AS (SELECT l.hhstate, l.range_miles, l.yyyymm, l.baseline_mmt,
             l.days * l.scale * g.intensity / 1e6 * l.kwh AS electric_mmt,
             l.days * l.scale * {CO2_MMT_PER_GALLON} * l.fuel_gallons AS fuel_mmt
      FROM legs l LEFT JOIN ({GRID_CARBON_INTENSITY_SQL}) g USING (yyyymm))
SELECT hhstate, range_miles, yyyymm, baseline_mmt, electric_mmt, fuel_mmt,
       baseline_mmt - electric_mmt - fuel_mmt AS delta_mmt,
       100 * (baseline_mmt - electric_mmt - fuel_mmt) / NULLIF(baseline_mmt, 0) AS delta_pct
FROM x
"""


# --- jobs over a dataset folder -----------------------------------------------------------

def _survey(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "households"), read_table(spark, data_dir, "trips"),
            read_table(spark, data_dir, "vehicles"))


def _grid_files(spark: SparkSession, data_dir: str):
    e = read_energy(spark, data_dir, ("energy_co2_electricity", "energy_generation"))
    return e["energy_co2_electricity"], e["energy_generation"]


def _transport_file(spark: SparkSession, data_dir: str):
    return read_energy(spark, data_dir, ("energy_co2_transport",))["energy_co2_transport"]


def households_per_month_job(spark, data_dir):
    return households_per_month(read_table(spark, data_dir, "households"))


def household_scale_job(spark, data_dir):
    return household_scale(read_table(spark, data_dir, "households"))


def survey_month_days_job(spark, data_dir):
    return survey_month_days(read_table(spark, data_dir, "households"))


def trip_vehicle_mpg_job(spark, data_dir):
    return trip_vehicle_mpg(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "vehicles"))


def trip_vehicle_month_mpg_job(spark, data_dir):
    return trip_vehicle_month_mpg(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "vehicles"))


def vehicle_daily_miles_job(spark, data_dir):
    return vehicle_daily_miles(read_table(spark, data_dir, "trips"))


def vehicle_day_mpg_job(spark, data_dir):
    return vehicle_day_mpg_report(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "vehicles"))


def vehicle_day_co2_job(spark, data_dir):
    return vehicle_day_co2(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "vehicles"))


def monthly_trip_co2_job(spark, data_dir):
    return monthly_trip_co2(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "vehicles"))


def baseline_emissions_job(spark, data_dir):
    return baseline_emissions(*_survey(spark, data_dir))


def baseline_by_vehicle_type_job(spark, data_dir):
    return baseline_by_vehicle_type(*_survey(spark, data_dir))


def household_emissions_by_state_job(spark, data_dir):
    h, t, v = _survey(spark, data_dir)
    return household_emissions_by_state(t, v, h)


def weighted_household_emissions_job(spark, data_dir):
    h, t, v = _survey(spark, data_dir)
    return weighted_household_emissions(t, v, h)


def transport_co2_monthly_job(spark, data_dir):
    return transport_co2_monthly(_transport_file(spark, data_dir))


def grid_carbon_intensity_job(spark, data_dir):
    return grid_carbon_intensity(*_grid_files(spark, data_dir))


def mix_carbon_intensity_job(spark, data_dir):
    return mix_carbon_intensity(*_grid_files(spark, data_dir))


def intensity_comparison_job(spark, data_dir):
    return intensity_comparison(*_grid_files(spark, data_dir))


def household_emissions_share_job(spark, data_dir):
    return household_emissions_share(*_survey(spark, data_dir), _transport_file(spark, data_dir))


def household_emissions_share_true_calendar_job(spark, data_dir):
    return household_emissions_share(*_survey(spark, data_dir), _transport_file(spark, data_dir),
                                     true_calendar=True)


def plugin_hybrid_savings_job(spark, data_dir):
    return plugin_hybrid_savings(*_survey(spark, data_dir), *_grid_files(spark, data_dir))


def plugin_hybrid_savings_charged_job(spark, data_dir):
    return plugin_hybrid_savings(*_survey(spark, data_dir), *_grid_files(spark, data_dir),
                                 charge_first_miles=True)


def electric_vehicle_savings_job(spark, data_dir):
    return electric_vehicle_savings(*_survey(spark, data_dir), *_grid_files(spark, data_dir))


def electric_vehicle_savings_clean_job(spark, data_dir):
    return electric_vehicle_savings(*_survey(spark, data_dir), *_grid_files(spark, data_dir),
                                    drop_missing_codes=True)


def alternative_grid_savings_job(spark, data_dir):
    return alternative_grid_savings(*_survey(spark, data_dir), *_grid_files(spark, data_dir))


def alternative_grid_savings_month_aligned_job(spark, data_dir):
    return alternative_grid_savings(*_survey(spark, data_dir), *_grid_files(spark, data_dir), month_shift=70)


def electric_vehicle_savings_by_state_job(spark, data_dir):
    return electric_vehicle_savings_by_state(*_survey(spark, data_dir), *_grid_files(spark, data_dir))


def electrification_range_sweep_job(spark, data_dir):
    return electrification_range_sweep(*_survey(spark, data_dir), *_grid_files(spark, data_dir))


def range_for_target_savings_job(spark, data_dir):
    return range_for_target_savings(*_survey(spark, data_dir), *_grid_files(spark, data_dir))


def monthly_electric_kwh_job(spark, data_dir):
    return monthly_electric_kwh(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "vehicles"))


def monthly_excess_fuel_co2_job(spark, data_dir):
    return monthly_excess_fuel_co2(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "vehicles"))


def monthly_fallback_fuel_co2_job(spark, data_dir):
    return monthly_fallback_fuel_co2(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "vehicles"))


def share_of_vehicles_within_range_job(spark, data_dir):
    return share_of_vehicles_within_range(read_table(spark, data_dir, "trips"),
                                          read_table(spark, data_dir, "vehicles"))


def scenario_electric_emissions_job(spark, data_dir):
    return scenario_electric_emissions(*_survey(spark, data_dir), *_grid_files(spark, data_dir))


def scenario_fuel_emissions_job(spark, data_dir):
    return scenario_fuel_emissions(*_survey(spark, data_dir))


def scenario_electric_demand_kwh_job(spark, data_dir):
    return scenario_electric_demand_kwh(*_survey(spark, data_dir))


def report_input_coverage_job(spark, data_dir):
    e = read_energy(spark, data_dir)
    return report_input_coverage(*_survey(spark, data_dir), e["energy_co2_electricity"],
                                 e["energy_co2_transport"], e["energy_generation"])
