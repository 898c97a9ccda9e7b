"""Electrification in detail: which vehicle types to start with, and when the grid would feel it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.constants import (
    ELECTRIC_VEHICLE_RANGES,
    GRID_GENERATION_SERIES,
    MILES_PER_KWH_PER_MPG,
    PLUGIN_HYBRID_RANGES,
    REPORT_FIRST_MONTH,
    REPORT_LAST_MONTH,
)
from tripwise.functions.calendar import report_days
from tripwise.functions.conversions import change_from_baseline, electric_co2_mmt, gasoline_co2_mmt, kwh_from_gallons
from tripwise.functions.keys import month_key
from tripwise.operators.scenarios import range_sweep
from tripwise.operators.series import latest_observations, observations, series_months
from tripwise.operators.survey import distinct_trips, distinct_vehicles, vehicle_day_mpg, vehicle_fuel_economy
from tripwise.plans.emissions import (
    ALL_RANGES,
    BASELINE_EMISSIONS_SQL,
    GRID_CARBON_INTENSITY_SQL,
    HOUSEHOLD_SCALE_SQL,
    SCENARIO_ELECTRIC_DEMAND_KWH_SQL,
    grid_carbon_intensity,
    household_scale,
    scenario_electric_demand_kwh,
)
from tripwise.plans.travel import DISTINCT_TRIPS_SQL, DISTINCT_VEHICLES_SQL
from tripwise.sources.tables import read_energy, read_table


def _survey_months(households: DataFrame) -> DataFrame:
    """(yyyymm, scale, days) of the report's months that have households."""
    return (household_scale(households).where(F.col("yyyymm").between(REPORT_FIRST_MONTH, REPORT_LAST_MONTH))
            .select("yyyymm", F.col("scale").cast("double").alias("scale"), report_days("yyyymm").alias("days")))


def vehicle_type_savings(households: DataFrame, trips: DataFrame, vehicles: DataFrame, electricity: DataFrame,
                         generation: DataFrame) -> DataFrame:
    """Monthly national CO2 saved by electrifying each vehicle type, as plug-in hybrids and as electric cars.

    The types of a month add up to ``plugin_hybrid_savings`` (``kind`` hybrid) and
    ``electric_vehicle_savings`` (electric).  A type has a row in each of their months in which one of
    its vehicles was driven; vehicles without a type form one of their own.  One sweep serves both kinds.
    """
    days = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles, "vehtype"), ["vehtype"]).where(
        F.col("yyyymm").between(REPORT_FIRST_MONTH, REPORT_LAST_MONTH))
    kept = (F.col("epatmpg") > 0) & (F.col("positive_trips") > 0)
    swept = range_sweep(days, ALL_RANGES, group_cols=["vehtype"], month_sums={
        "sampled_gallons": F.when(kept, F.col("positive_miles") / F.col("epatmpg")), "baseline_days": kept.cast("int")})
    month = Window.partitionBy("yyyymm", "range_miles")
    intensity = grid_carbon_intensity(electricity, generation).select("yyyymm", "intensity")
    rows = (swept.withColumn("month_days", F.sum("baseline_days").over(month)).where("month_days > 0")
            .join(F.broadcast(_survey_months(households)), "yyyymm").join(F.broadcast(intensity), "yyyymm", "left"))
    hybrid = F.col("range_miles").isin(*PLUGIN_HYBRID_RANGES)
    within, over, inverse = (F.col(c).cast("double") for c in ("gallons_within", "gallons_over", "inverse_mpg_over"))
    left = over - F.when(hybrid, F.col("range_miles") * inverse).otherwise(0.0)
    national = F.col("days") * F.col("scale")
    rows = rows.select(
        F.when(hybrid, "hybrid").otherwise("electric").alias("kind"), F.col("range_miles").cast("int").alias("range_miles"),
        "vehtype", "yyyymm",
        (national * gasoline_co2_mmt(F.coalesce("sampled_gallons", F.lit(0)))).alias("baseline_mmt"),
        (national * electric_co2_mmt(kwh_from_gallons(within), "intensity")).alias("electric_mmt"),
        (national * gasoline_co2_mmt(left)).alias("fuel_mmt"))
    delta, delta_pct = change_from_baseline("baseline_mmt", "electric_mmt", "fuel_mmt")
    return rows.withColumn("delta_mmt", delta).withColumn("delta_pct", delta_pct)


def minute_of_day(text: str) -> Column:
    """The minute of the day of an ``HHMM`` text; NULL unless it is four digits from 0000 to 2359."""
    return F.when(F.col(text).rlike("^([01][0-9]|2[0-3])[0-5][0-9]$"),
                  F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 3, 2).cast("int"))


def arrival_minute() -> Column:
    """The minute at which a trip arrives, past 1,440 if after midnight; NULL unless both its times can be read."""
    start, end = minute_of_day("strttime"), minute_of_day("endtime")
    return end + F.when(end < start, 24 * 60).when(start.isNotNull(), 0)


def charging_demand_by_hour(households: DataFrame, trips: DataFrame, vehicles: DataFrame,
                            ranges: Sequence[int] = ELECTRIC_VEHICLE_RANGES) -> DataFrame:
    """Grid demand of one day by hour, if electric vehicles recharged on their last arrival of the day.

    Each vehicle-day within range draws its whole day's electricity in the hour of its latest arrival;
    an arrival earlier than its start is after midnight.  ``hour`` is NULL where no trip of the day has
    readable times.  ``demand_mkwh`` summed over the hours, times the days of the month, is that of
    ``scenario_electric_demand_kwh``.
    """
    rows = distinct_trips(trips, "strttime", "endtime").select(
        "houseid", "vehid", month_key("tdaydate").alias("yyyymm"), "trpmiles", arrival_minute().alias("arrival"))
    days = (rows.groupBy("houseid", "vehid", "yyyymm").agg(F.sum("trpmiles").alias("mpd"), F.max("arrival").alias("arrival"))
            .join(vehicle_fuel_economy(distinct_vehicles(vehicles)), ["houseid", "vehid", "yyyymm"]))
    hour = F.floor(F.col("arrival") / 60) % 24
    within = F.filter(F.array(*[F.lit(int(r)) for r in ranges]), lambda r: F.col("mpd") <= r)
    summed = (days.select("yyyymm", hour.cast("int").alias("hour"), F.try_divide("mpd", "epatmpg").alias("gallons"),
                          F.explode(within).alias("range_miles"))
              .groupBy("range_miles", "yyyymm", "hour")
              .agg(F.count("*").alias("vehicle_days"), F.sum("gallons").cast("double").alias("gallons")))
    demand = F.col("scale") * kwh_from_gallons(F.coalesce("gallons", F.lit(0.0))) / 1e6
    return summed.join(F.broadcast(_survey_months(households)), "yyyymm").select(
        "range_miles", "yyyymm", "hour", "vehicle_days", demand.alias("demand_mkwh"))


_TIME = "CASE WHEN regexp_full_match({0}, '([01][0-9]|2[0-3])[0-5][0-9]') THEN {0}[1:2]::INTEGER * 60 + {0}[3:4]::INTEGER END"
CHARGING_DEMAND_BY_HOUR_SQL = f"""
WITH t AS (SELECT *, {_TIME.format('strttime')} AS s, {_TIME.format('endtime')} AS e FROM ({DISTINCT_TRIPS_SQL}) x),
d AS (SELECT houseid, vehid, CAST(tdaydate AS INTEGER) AS yyyymm, SUM(trpmiles) AS mpd,
             MAX(CASE WHEN e < s THEN e + 1440 WHEN e >= s THEN e END) AS arrival FROM t GROUP BY 1, 2, 3),
r AS (SELECT CAST(unnest([{', '.join(map(str, ELECTRIC_VEHICLE_RANGES))}]) AS INTEGER) AS range_miles)
SELECT range_miles, d.yyyymm, CAST(arrival // 60 % 24 AS INTEGER) AS hour, COUNT(*) AS vehicle_days,
       any_value(h.scale) * COALESCE(SUM(mpd / NULLIF(v.epatmpg::DOUBLE * {MILES_PER_KWH_PER_MPG}, 0)), 0) / 1e6 AS demand_mkwh
FROM d JOIN ({DISTINCT_VEHICLES_SQL}) v ON d.houseid = v.houseid AND d.vehid = v.vehid AND d.yyyymm = CAST(v.tdaydate AS INTEGER)
JOIN ({HOUSEHOLD_SCALE_SQL}) h ON h.yyyymm = d.yyyymm JOIN r ON mpd <= range_miles
WHERE d.yyyymm BETWEEN {REPORT_FIRST_MONTH} AND {REPORT_LAST_MONTH} GROUP BY 1, 2, 3
"""


def electric_demand_peak_month(households: DataFrame, trips: DataFrame, vehicles: DataFrame,
                               generation: DataFrame) -> DataFrame:
    """The month with the largest added grid demand for each electric range, next to its net generation.

    The earliest month counts if several tie.  ``generation_mkwh`` and ``share_pct`` are NULL where the
    month's generation is unknown.
    """
    demand = scenario_electric_demand_kwh(households, trips, vehicles)
    peak = demand.groupBy("range_miles").agg(
        F.max(F.struct("demand_mkwh", (-F.col("yyyymm")).alias("month"))).alias("peak"))
    latest = latest_observations(observations({"energy_generation": generation}))
    known = series_months(latest, "energy_generation", GRID_GENERATION_SERIES, REPORT_FIRST_MONTH, REPORT_LAST_MONTH,
                          "generation")
    generated = F.col("generation").cast("double")
    return (peak.select(F.col("range_miles").cast("int").alias("range_miles"), (-F.col("peak.month")).alias("yyyymm"),
                        "peak.demand_mkwh")
            .join(F.broadcast(known), "yyyymm", "left")
            .select("range_miles", "yyyymm", "demand_mkwh", generated.alias("generation_mkwh"),
                    F.try_divide(100 * F.col("demand_mkwh"), generated).alias("share_pct")))


ELECTRIC_DEMAND_PEAK_MONTH_SQL = f"""
WITH p AS (SELECT range_miles, yyyymm, demand_mkwh FROM ({SCENARIO_ELECTRIC_DEMAND_KWH_SQL}) d
           QUALIFY row_number() OVER (PARTITION BY range_miles ORDER BY demand_mkwh DESC, yyyymm) = 1),
g AS (SELECT yyyymm, TRY_CAST(arg_max(value, place) AS DOUBLE) AS generation_mkwh
      FROM (SELECT *, row_number() OVER () AS place FROM energy_generation) e
      WHERE msn = '{GRID_GENERATION_SERIES}' GROUP BY yyyymm)
SELECT range_miles, p.yyyymm, demand_mkwh, generation_mkwh, 100 * demand_mkwh / NULLIF(generation_mkwh, 0) AS share_pct
FROM p LEFT JOIN g USING (yyyymm)
"""


# Power of the chargers at stops: none, a household socket and a wall box.
CHARGER_WATTS = (0, 1400, 7200)


def gasoline_miles(drives: Column, battery: Column, miles_per_minute: Column) -> Column:
    """Miles of a day's ``drives`` left to gasoline by a battery that also charges while the vehicle is parked.

    ``drives`` are structs of ``start`` and ``arrival`` (minutes) and ``miles``, in order.  The battery holds
    ``battery`` miles, is full at first, and gains ``miles_per_minute`` from the latest arrival so far to the
    next start.  A drive without a start finds no time to charge.
    """
    def after(state: Column, drive: Column) -> Column:
        parked = F.greatest(drive["start"] - state["arrival"], F.lit(0))
        charged = F.least(battery, state["charge"] + miles_per_minute * parked)
        electric = F.least(charged, drive["miles"])
        return F.struct((charged - electric).alias("charge"), F.greatest(state["arrival"], drive["arrival"]).alias("arrival"),
                        (state["gasoline"] + drive["miles"] - electric).alias("gasoline"))

    first = F.struct(battery.alias("charge"), F.lit(None).cast("int").alias("arrival"), F.lit(0.0).alias("gasoline"))
    return F.aggregate(drives, first, after, lambda state: state["gasoline"])


def plugin_hybrid_stop_charging(households: DataFrame, trips: DataFrame, vehicles: DataFrame, electricity: DataFrame,
                                generation: DataFrame, ranges: Sequence[int] = PLUGIN_HYBRID_RANGES,
                                charger_watts: Sequence[int] = CHARGER_WATTS) -> DataFrame:
    """Monthly national CO2 saved if plug-in hybrids also recharged wherever they park between trips.

    Compares bigger batteries (``range_miles``) with chargers at stops (``charger_watts``).  Only the trips of
    the gasoline baseline count.  Trips without readable times come last in their day.  Trips that start in
    the same minute leave no time to charge between them and are summed first, so a vehicle-day has at
    most 1,441 drives, however many trips it has.
    """
    arrival = arrival_minute()
    rows = distinct_trips(trips, "strttime", "endtime").where("trpmiles > 0").select(
        "houseid", "vehid", month_key("tdaydate").alias("yyyymm"), "trpmiles", arrival.alias("arrival"),
        F.when(arrival.isNotNull(), minute_of_day("strttime")).alias("start"))
    vehicle_day = ["houseid", "vehid", "yyyymm"]
    drives = (rows.where(F.col("yyyymm").between(REPORT_FIRST_MONTH, REPORT_LAST_MONTH)).groupBy(*vehicle_day, "start")
              .agg(F.sum("trpmiles").cast("double").alias("miles"), F.max("arrival").alias("arrival")))
    days = (drives.groupBy(*vehicle_day).agg(F.sum("miles").alias("miles"), F.sort_array(F.collect_list(
                F.struct(F.col("start").isNull().alias("untimed"), "start", "arrival", "miles"))).alias("drives"))
            .join(vehicle_fuel_economy(distinct_vehicles(vehicles)).where("epatmpg > 0"), vehicle_day)
            .withColumn("epatmpg", F.col("epatmpg").cast("double")))
    choices = F.array(*[F.struct(F.lit(int(r)).alias("range_miles"), F.lit(int(w)).alias("charger_watts"))
                        for r in ranges for w in charger_watts])
    miles_per_watt_minute = F.col("epatmpg") * MILES_PER_KWH_PER_MPG / 60_000
    driven = days.select("yyyymm", "miles", "epatmpg", F.inline(F.transform(choices, lambda c: F.struct(
        c["range_miles"].alias("range_miles"), c["charger_watts"].alias("charger_watts"),
        gasoline_miles(F.col("drives"), c["range_miles"].cast("double"), c["charger_watts"] * miles_per_watt_minute)
        .alias("gasoline")))))
    summed = driven.groupBy("range_miles", "charger_watts", "yyyymm").agg(
        F.sum(F.col("miles") / F.col("epatmpg")).alias("baseline"), F.sum(F.col("gasoline") / F.col("epatmpg")).alias("fuel"),
        F.sum((F.col("miles") - F.col("gasoline")) / F.col("epatmpg")).alias("electric"))
    intensity = grid_carbon_intensity(electricity, generation).select("yyyymm", "intensity")
    national = F.col("days") * F.col("scale")
    rows = (summed.join(F.broadcast(_survey_months(households)), "yyyymm").join(F.broadcast(intensity), "yyyymm", "left")
            .select("range_miles", "charger_watts", "yyyymm", (national * gasoline_co2_mmt("baseline")).alias("baseline_mmt"),
                    (national * electric_co2_mmt(kwh_from_gallons("electric"), "intensity")).alias("electric_mmt"),
                    (national * gasoline_co2_mmt("fuel")).alias("fuel_mmt")))
    delta, delta_pct = change_from_baseline("baseline_mmt", "electric_mmt", "fuel_mmt")
    return rows.withColumn("delta_mmt", delta).withColumn("delta_pct", delta_pct)


# Follows each vehicle trip by trip.
PLUGIN_HYBRID_STOP_CHARGING_SQL = f"""
WITH RECURSIVE t AS (SELECT *, {_TIME.format('strttime')} AS s, {_TIME.format('endtime')} AS e FROM ({DISTINCT_TRIPS_SQL}) x),
a AS (SELECT *, CASE WHEN e < s THEN e + 1440 WHEN e >= s THEN e END AS arrival FROM t),
k AS MATERIALIZED (
  SELECT dense_rank() OVER (ORDER BY a.houseid, a.vehid, a.tdaydate) AS day, CAST(a.tdaydate AS INTEGER) AS yyyymm,
         row_number() OVER (PARTITION BY a.houseid, a.vehid, a.tdaydate ORDER BY arrival IS NULL, s) AS n,
         CASE WHEN arrival IS NOT NULL THEN s END AS s, arrival, trpmiles::DOUBLE AS miles, v.epatmpg::DOUBLE AS mpg
  FROM a JOIN ({DISTINCT_VEHICLES_SQL}) v ON a.houseid = v.houseid AND a.vehid = v.vehid
    AND CAST(a.tdaydate AS INTEGER) = CAST(v.tdaydate AS INTEGER)
  WHERE trpmiles > 0 AND epatmpg > 0 AND CAST(a.tdaydate AS INTEGER) BETWEEN {REPORT_FIRST_MONTH} AND {REPORT_LAST_MONTH}),
c AS (SELECT r, w FROM (SELECT unnest([{', '.join(map(str, PLUGIN_HYBRID_RANGES))}]) AS r) x,
                       (SELECT unnest([{', '.join(map(str, CHARGER_WATTS))}]) AS w) y),
d AS (SELECT r, w, day, n, yyyymm, mpg, miles, arrival, r::DOUBLE AS charged FROM k, c WHERE n = 1
      UNION ALL
      SELECT r, w, k.day, k.n, k.yyyymm, k.mpg, k.miles, greatest(d.arrival, k.arrival),
             least(r, greatest(charged - d.miles, 0)
                      + w / 1000 * k.mpg * {MILES_PER_KWH_PER_MPG} * greatest(coalesce(k.s - d.arrival, 0), 0) / 60)
      FROM d JOIN k ON k.day = d.day AND k.n = d.n + 1),
g AS (SELECT r, w, yyyymm, SUM(miles / mpg) AS baseline, SUM(least(charged, miles) / mpg) AS electric,
             SUM(greatest(miles - charged, 0) / mpg) AS fuel FROM d GROUP BY ALL),
m AS (SELECT r, w, b.yyyymm, b.baseline_mmt, b.baseline_mmt * fuel / baseline AS fuel_mmt,
             b.days * b.scale * i.intensity / 1e6 * electric / {MILES_PER_KWH_PER_MPG} AS electric_mmt
      FROM g JOIN ({BASELINE_EMISSIONS_SQL}) b USING (yyyymm) LEFT JOIN ({GRID_CARBON_INTENSITY_SQL}) i ON i.yyyymm = b.yyyymm)
SELECT CAST(r AS INTEGER) AS range_miles, CAST(w AS INTEGER) AS charger_watts, yyyymm, baseline_mmt, electric_mmt, fuel_mmt,
       baseline_mmt - electric_mmt - fuel_mmt AS delta_mmt,
       100 * (baseline_mmt - electric_mmt - fuel_mmt) / NULLIF(baseline_mmt, 0) AS delta_pct
FROM m
"""


def _survey(spark: SparkSession, data_dir: str):
    return [read_table(spark, data_dir, name) for name in ("households", "trips", "vehicles")]


def vehicle_type_savings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    energy = read_energy(spark, data_dir, ("energy_co2_electricity", "energy_generation"))
    return vehicle_type_savings(*_survey(spark, data_dir), *energy.values())


def charging_demand_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charging_demand_by_hour(*_survey(spark, data_dir))


def electric_demand_peak_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    energy = read_energy(spark, data_dir, ("energy_generation",))
    return electric_demand_peak_month(*_survey(spark, data_dir), energy["energy_generation"])


def plugin_hybrid_stop_charging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    energy = read_energy(spark, data_dir, ("energy_co2_electricity", "energy_generation"))
    return plugin_hybrid_stop_charging(*_survey(spark, data_dir), *energy.values())
