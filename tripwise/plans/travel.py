"""Travel reports: how far travellers go in a day and how fuel economy varies with trip length.

All reports count each distinct trip row once (ids compared without trailing blanks)
and aggregate per person or per vehicle before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.constants import DISTANCE_THRESHOLDS
from tripwise.functions.conversions import ratio
from tripwise.functions.keys import month_key
from tripwise.operators.survey import (
    distinct_households,
    distinct_persons,
    distinct_trips,
    distinct_vehicles,
    household_trips,
    person_distances,
    vehicle_day_mpg,
)
from tripwise.operators.thresholds import threshold_band, threshold_sweep
from tripwise.sources.tables import read_table

# Distinct trip rows with ids trimmed, as the reference SQL below reads them.
DISTINCT_TRIPS_SQL = """
SELECT DISTINCT * REPLACE (rtrim(houseid) AS houseid, rtrim(personid) AS personid,
                           rtrim(tdtrpnum) AS tdtrpnum, rtrim(vehid) AS vehid)
FROM trips
"""
DISTINCT_VEHICLES_SQL = """
SELECT DISTINCT * REPLACE (rtrim(houseid) AS houseid, rtrim(vehid) AS vehid)
FROM vehicles
"""


def _thresholds_sql(thresholds: Sequence[int] = DISTANCE_THRESHOLDS) -> str:
    return "SELECT CAST(unnest([" + ", ".join(str(t) for t in thresholds) + "]) AS INTEGER) AS threshold_miles"


def _below_and_total(t: int) -> dict[str, str]:
    return {"persons_below": f"count_if(miles < {t})", "persons_total": "count(1)"}


def _share_columns(below: str, total: str):
    return [F.col("threshold_miles"), F.col(below), F.col(total),
            ratio(below, total).alias("share")]


# --- travellers and their daily distance -------------------------------------------------

def travellers_count(trips: DataFrame) -> DataFrame:
    """One row: the number of distinct (houseid, personid) with any trip row."""
    pairs = trips.select(F.rtrim("houseid").alias("houseid"), F.rtrim("personid").alias("personid"))
    return pairs.distinct().agg(F.count(F.lit(1)).alias("persons"))


TRAVELLERS_COUNT_SQL = """
SELECT COUNT(*) AS persons
FROM (SELECT DISTINCT rtrim(houseid), rtrim(personid) FROM trips)
"""


def person_daily_miles(trips: DataFrame) -> DataFrame:
    """Each traveller's sum of positive trip miles (exact decimal; NULL if none) and trip rows."""
    return person_distances(distinct_trips(trips)).select("houseid", "personid", "miles", "trips")


PERSON_DAILY_MILES_SQL = f"""
SELECT houseid, personid, SUM(CASE WHEN trpmiles > 0 THEN trpmiles END) AS miles, COUNT(*) AS trips
FROM ({DISTINCT_TRIPS_SQL}) t GROUP BY houseid, personid
"""


def daily_distance_distribution(trips: DataFrame,
                                thresholds: Sequence[int] = DISTANCE_THRESHOLDS) -> DataFrame:
    """Share of travellers whose positive miles of the day sum to less than each threshold.

    ``persons_total`` counts everyone with a trip row; a person with no positive trip
    has no distance and is never below a threshold.
    """
    return distance_shares(person_distances(distinct_trips(trips)), thresholds)


def distance_shares(persons: DataFrame, thresholds: Sequence[int] = DISTANCE_THRESHOLDS) -> DataFrame:
    """Share of ``persons`` (one row each) whose ``miles`` are less than each threshold."""
    return threshold_sweep(persons, thresholds, _below_and_total).select(
        *_share_columns("persons_below", "persons_total"))


DAILY_DISTANCE_DISTRIBUTION_SQL = f"""
WITH p AS ({PERSON_DAILY_MILES_SQL}),
th AS ({_thresholds_sql()}),
below AS (SELECT th.threshold_miles, COUNT(p.houseid) AS n
          FROM th LEFT JOIN p ON p.miles < th.threshold_miles GROUP BY th.threshold_miles)
SELECT threshold_miles, n AS persons_below, (SELECT COUNT(*) FROM p) AS persons_total,
       n::DOUBLE / NULLIF((SELECT COUNT(*) FROM p), 0) AS share
FROM below
"""


def daily_distance_by_month(trips: DataFrame,
                            thresholds: Sequence[int] = DISTANCE_THRESHOLDS) -> DataFrame:
    """The daily distance distribution of each trip month, persons split by month."""
    t = distinct_trips(trips).withColumn("yyyymm", month_key("tdaydate"))
    persons = person_distances(t, group_cols=["yyyymm"])
    return threshold_sweep(persons, thresholds, _below_and_total, group_cols=["yyyymm"]).select(
        "yyyymm", *_share_columns("persons_below", "persons_total"))


DAILY_DISTANCE_BY_MONTH_SQL = f"""
WITH p AS (SELECT CAST(tdaydate AS INTEGER) AS yyyymm, houseid, personid,
                  SUM(CASE WHEN trpmiles > 0 THEN trpmiles END) AS miles
           FROM ({DISTINCT_TRIPS_SQL}) t GROUP BY 1, 2, 3),
th AS ({_thresholds_sql()}),
m AS (SELECT yyyymm, COUNT(*) AS n FROM p GROUP BY yyyymm),
mt AS (SELECT yyyymm, unnest([{', '.join(str(t) for t in DISTANCE_THRESHOLDS)}]) AS threshold_miles FROM m),
below AS (SELECT mt.yyyymm, CAST(mt.threshold_miles AS INTEGER) AS threshold_miles, COUNT(p.houseid) AS n
          FROM mt LEFT JOIN p ON p.yyyymm = mt.yyyymm AND p.miles < mt.threshold_miles
          GROUP BY 1, 2)
SELECT below.yyyymm, below.threshold_miles, below.n AS persons_below, m.n AS persons_total,
       below.n::DOUBLE / m.n AS share
FROM below JOIN m USING (yyyymm)
"""


def daily_distance_by_state(trips: DataFrame, households: DataFrame,
                            thresholds: Sequence[int] = DISTANCE_THRESHOLDS) -> DataFrame:
    """The daily distance distribution by the household's state (NULL when the household is missing)."""
    persons = person_distances(distinct_trips(trips))
    states = distinct_households(households).select("houseid", "hhstate").distinct()
    grouped = persons.join(states, "houseid", "left")
    return threshold_sweep(grouped, thresholds, _below_and_total, group_cols=["hhstate"]).select(
        "hhstate", *_share_columns("persons_below", "persons_total"))


DAILY_DISTANCE_BY_STATE_SQL = f"""
WITH p0 AS ({PERSON_DAILY_MILES_SQL}),
h AS (SELECT DISTINCT rtrim(houseid) AS houseid, hhstate FROM households),
p AS (SELECT p0.*, h.hhstate FROM p0 LEFT JOIN h USING (houseid)),
th AS ({_thresholds_sql()}),
s AS (SELECT hhstate, COUNT(*) AS n FROM p GROUP BY hhstate),
st AS (SELECT hhstate, unnest([{', '.join(str(t) for t in DISTANCE_THRESHOLDS)}]) AS threshold_miles FROM s),
below AS (SELECT st.hhstate, CAST(st.threshold_miles AS INTEGER) AS threshold_miles, COUNT(p.houseid) AS n
          FROM st
          LEFT JOIN p ON p.hhstate IS NOT DISTINCT FROM st.hhstate AND p.miles < st.threshold_miles
          GROUP BY 1, 2)
SELECT below.hhstate, below.threshold_miles, below.n AS persons_below, s.n AS persons_total,
       below.n::DOUBLE / s.n AS share
FROM below JOIN s ON below.hhstate IS NOT DISTINCT FROM s.hhstate
"""


def weighted_daily_distance_distribution(trips: DataFrame, persons: DataFrame,
                                         thresholds: Sequence[int] = DISTANCE_THRESHOLDS) -> DataFrame:
    """Population-weighted share of persons under each daily distance threshold.

    Each traveller counts with their person weight; travellers without a person row or
    with a NULL or non-positive weight are left out of both sums.
    """
    distances = person_distances(distinct_trips(trips))
    weights = (distinct_persons(persons).where(F.col("wtperfin") > 0)
               .select("houseid", "personid", F.col("wtperfin").cast("double").alias("w")))
    weighted = distances.join(weights, ["houseid", "personid"])
    return threshold_sweep(weighted, thresholds, lambda t: {
        "weight_below": f"coalesce(sum(CASE WHEN miles < {t} THEN w END), 0D)",
        "weight_total": "sum(w)",
    }).select("threshold_miles", "weight_below", "weight_total",
              ratio("weight_below", "weight_total").alias("share"))


WEIGHTED_DAILY_DISTANCE_DISTRIBUTION_SQL = f"""
WITH d AS ({PERSON_DAILY_MILES_SQL}),
w AS (SELECT DISTINCT * REPLACE (rtrim(houseid) AS houseid, rtrim(personid) AS personid) FROM persons),
p AS (SELECT d.miles, w.wtperfin::DOUBLE AS w FROM d JOIN w USING (houseid, personid) WHERE w.wtperfin > 0),
th AS ({_thresholds_sql()}),
below AS (SELECT th.threshold_miles, COALESCE(SUM(p.w), 0) AS wb
          FROM th LEFT JOIN p ON p.miles < th.threshold_miles GROUP BY 1)
SELECT threshold_miles, wb AS weight_below, (SELECT SUM(w) FROM p) AS weight_total,
       wb / NULLIF((SELECT SUM(w) FROM p), 0) AS share
FROM below
"""


# --- exact and approximate percentiles of daily distance ---------------------------------

def _rank_targets(n: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """(percentile, persons, k) with k the nearest rank ``ceil(p * n / 100)``."""
    return n.select(F.explode(F.array(*[F.lit(int(p)) for p in percentiles])).alias("percentile"),
                    "persons").withColumn(
        "k", ((F.col("percentile") * F.col("persons") + 99) / 100).cast("long"))


def daily_distance_quantiles(trips: DataFrame,
                             percentiles: Sequence[int] = (10, 20, 30, 40, 50, 60, 70, 80, 90)) -> DataFrame:
    """Exact nearest-rank percentiles of travellers' daily positive miles.

    ``miles`` is the smallest distance ``d`` such that at least ``p``% of persons with a
    distance have a distance ``<= d``.  Exact ranks come from two distributed counting
    passes: whole-mile buckets locate the bucket holding each rank, and only the
    distinct distances inside those buckets are ranked.  A bucket holds at most 100,000
    distinct distances (five decimal places), whatever the number of persons.
    """
    d = person_distances(distinct_trips(trips)).where(F.col("miles").isNotNull()).select("miles")
    d = d.withColumn("bucket", F.floor("miles"))
    targets = _rank_targets(d.agg(F.count(F.lit(1)).alias("persons")), percentiles)
    buckets = d.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("upto", F.sum("n").over(ordered)).withColumn("before", F.col("upto") - F.col("n"))
    hits = F.broadcast(targets).join(buckets, (F.col("k") > F.col("before")) & (F.col("k") <= F.col("upto")))
    hits = hits.select("percentile", "k", "bucket", "before")
    values = (d.join(F.broadcast(hits.select("bucket").distinct()), "bucket")
              .groupBy("bucket", "miles").agg(F.count(F.lit(1)).alias("n")))
    ranked = values.join(F.broadcast(hits), "bucket")
    within = Window.partitionBy("percentile").orderBy("miles").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("rank_upto", F.col("before") + F.sum("n").over(within))
    chosen = (ranked.where(F.col("rank_upto") >= F.col("k"))
              .groupBy("percentile").agg(F.min("miles").alias("miles")))
    return (targets.join(chosen, "percentile", "left")
            .select(F.col("percentile").cast("int"), "miles", "persons"))


DAILY_DISTANCE_QUANTILES_SQL = f"""
WITH d AS (SELECT miles FROM ({PERSON_DAILY_MILES_SQL}) p WHERE miles IS NOT NULL),
n AS (SELECT COUNT(*) AS persons FROM d),
r AS (SELECT miles, ROW_NUMBER() OVER (ORDER BY miles) AS rn FROM d),
pc AS (SELECT CAST(unnest([10, 20, 30, 40, 50, 60, 70, 80, 90]) AS INTEGER) AS percentile)
SELECT pc.percentile,
       (SELECT r.miles FROM r WHERE r.rn = CAST(ceil(pc.percentile * (SELECT persons FROM n) / 100.0) AS BIGINT)) AS miles,
       (SELECT persons FROM n) AS persons
FROM pc
"""


def approx_daily_distance_quantiles(trips: DataFrame,
                                    percentiles: Sequence[int] = (10, 20, 30, 40, 50, 60, 70, 80, 90),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of daily positive miles, for very large surveys.

    ``percentile_approx`` keeps a bounded sketch per partition; with the default accuracy
    the rank error is at most ``n / accuracy``.
    """
    d = person_distances(distinct_trips(trips)).where(F.col("miles").isNotNull())
    fractions = [p / 100.0 for p in percentiles]
    summary = d.agg(F.percentile_approx(F.col("miles").cast("double"), fractions, accuracy).alias("q"),
                    F.count(F.lit(1)).alias("persons"))
    rows = F.array(*[F.struct(F.lit(int(p)).alias("percentile"), F.col("q")[i].alias("miles"))
                     for i, p in enumerate(percentiles)])
    return summary.select(F.inline(rows), "persons").select("percentile", "miles", "persons")


def approx_travellers_per_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct travellers per trip month (HyperLogLog) and exact trip rows."""
    t = trips.select(month_key("tdaydate").alias("yyyymm"),
                     F.struct(F.rtrim("houseid"), F.rtrim("personid")).alias("person"))
    return t.groupBy("yyyymm").agg(F.approx_count_distinct("person", rsd).alias("persons"),
                                   F.count(F.lit(1)).alias("trips"))


def trip_rate_by_month(trips: DataFrame) -> DataFrame:
    """Travellers, trip rows and trips per traveller for each trip month."""
    t = distinct_trips(trips).withColumn("yyyymm", month_key("tdaydate"))
    return (t.groupBy("yyyymm")
            .agg(F.count_distinct("houseid", "personid").alias("persons"),
                 F.count(F.lit(1)).alias("trips"))
            .withColumn("trips_per_person", ratio("trips", "persons")))


TRIP_RATE_BY_MONTH_SQL = f"""
SELECT CAST(tdaydate AS INTEGER) AS yyyymm, COUNT(DISTINCT (houseid, personid)) AS persons,
       COUNT(*) AS trips, COUNT(*)::DOUBLE / COUNT(DISTINCT (houseid, personid)) AS trips_per_person
FROM ({DISTINCT_TRIPS_SQL}) t GROUP BY 1
"""


# --- fuel economy by trip length --------------------------------------------------------

def _trip_mpg_bands(trips: DataFrame, vehicles: DataFrame, thresholds: Sequence[int],
                    positive_mpg_only: bool) -> DataFrame:
    """(band, mpg_sum, trips) over household-vehicle trips joined to their vehicle.

    Trips are counted per vehicle and band before the join, so a vehicle with a huge
    number of trips is one row per band on the join's trip side.
    """
    top = max(thresholds)
    miles = F.col("trpmiles")
    counts = (household_trips(distinct_trips(trips))
              .where((miles > 0) & (miles < top))
              .select("houseid", "vehid", threshold_band("trpmiles", thresholds).alias("band"))
              .groupBy("houseid", "vehid", "band").agg(F.count(F.lit(1)).alias("n")))
    mpg = F.col("epatmpg")
    v = distinct_vehicles(vehicles).select("houseid", "vehid", "epatmpg")
    v = v.where(mpg > 0) if positive_mpg_only else v.where(mpg.isNotNull())
    return (counts.join(v, ["houseid", "vehid"])
            .groupBy("band")
            .agg(F.sum(F.col("n") * mpg).alias("mpg_sum"), F.sum("n").alias("trips")))


def fuel_economy_by_trip_length(trips: DataFrame, vehicles: DataFrame,
                                thresholds: Sequence[int] = DISTANCE_THRESHOLDS,
                                positive_mpg_only: bool = False) -> DataFrame:
    """Trip-weighted mean rated mpg of household-vehicle trips shorter than each threshold.

    A trip qualifies for ``t`` when ``0 < trpmiles < t`` and its vehicle id is an integer
    above 0; it joins the vehicle with the same household and vehicle id, whatever the
    month.  Missing-value codes such as -9 are averaged as they are unless
    ``positive_mpg_only``; NULL mpg is skipped.
    """
    bands = _trip_mpg_bands(trips, vehicles, thresholds, positive_mpg_only)
    swept = threshold_sweep(bands, thresholds, lambda t: {
        "mpg_sum": f"sum(CASE WHEN band <= {t} THEN mpg_sum END)",
        "trips": f"coalesce(sum(CASE WHEN band <= {t} THEN trips END), 0L)",
    })
    return swept.select("threshold_miles", ratio("mpg_sum", "trips").alias("avg_mpg"),
                        F.col("trips").cast("long").alias("trips"))


def fuel_economy_by_trip_length_report(trips: DataFrame, vehicles: DataFrame,
                                       thresholds: Sequence[int] = DISTANCE_THRESHOLDS) -> DataFrame:
    """The published report: threshold and trip-weighted mean mpg, codes averaged as they are."""
    return fuel_economy_by_trip_length(trips, vehicles, thresholds).select("threshold_miles", "avg_mpg")


def _fuel_economy_sql(mpg_filter: str, with_trips: bool) -> str:
    trips_col = ", COUNT(j.epatmpg) AS trips" if with_trips else ""
    return f"""
WITH t AS ({DISTINCT_TRIPS_SQL}),
v AS (SELECT houseid, vehid, epatmpg FROM ({DISTINCT_VEHICLES_SQL}) v0 WHERE {mpg_filter}),
q AS (SELECT houseid, vehid, trpmiles FROM t
      WHERE trpmiles > 0 AND regexp_matches(vehid, '^[+-]?[0-9]+$') AND TRY_CAST(vehid AS BIGINT) > 0),
th AS ({_thresholds_sql()}),
j AS (SELECT th.threshold_miles, v.epatmpg
      FROM th JOIN q ON q.trpmiles < th.threshold_miles JOIN v USING (houseid, vehid))
SELECT th.threshold_miles, AVG(j.epatmpg::DOUBLE) AS avg_mpg{trips_col}
FROM th LEFT JOIN j USING (threshold_miles) GROUP BY th.threshold_miles
"""


FUEL_ECONOMY_BY_TRIP_LENGTH_SQL = _fuel_economy_sql("epatmpg IS NOT NULL", False)
FUEL_ECONOMY_BY_TRIP_LENGTH_CLEAN_SQL = _fuel_economy_sql("epatmpg > 0", True)


def fuel_economy_by_vehicle_type(trips: DataFrame, vehicles: DataFrame,
                                 band_width: int = 5, top_band: int = 100) -> DataFrame:
    """Trip-weighted mean mpg by vehicle type and 5-mile trip-length band (100 = 100 miles or more)."""
    miles = F.col("trpmiles")
    band = F.least((F.floor(miles / band_width) * band_width), F.lit(top_band)).cast("int")
    counts = (household_trips(distinct_trips(trips)).where(miles > 0)
              .select("houseid", "vehid", band.alias("band_miles"))
              .groupBy("houseid", "vehid", "band_miles").agg(F.count(F.lit(1)).alias("n")))
    v = (distinct_vehicles(vehicles, "vehtype").where(F.col("epatmpg") > 0)
         .select("houseid", "vehid", "vehtype", "epatmpg"))
    return (counts.join(v, ["houseid", "vehid"])
            .groupBy("vehtype", "band_miles")
            .agg(F.sum("n").alias("trips"), F.sum(F.col("n") * F.col("epatmpg")).alias("mpg_sum"))
            .select("vehtype", "band_miles", F.col("trips").cast("long"),
                    ratio("mpg_sum", "trips").alias("avg_mpg")))


FUEL_ECONOMY_BY_VEHICLE_TYPE_SQL = f"""
WITH t AS ({DISTINCT_TRIPS_SQL}),
v AS (SELECT houseid, vehid, vehtype, epatmpg FROM ({DISTINCT_VEHICLES_SQL}) v0 WHERE epatmpg > 0),
q AS (SELECT houseid, vehid, CAST(LEAST(FLOOR(trpmiles / 5) * 5, 100) AS INTEGER) AS band_miles FROM t
      WHERE trpmiles > 0 AND regexp_matches(vehid, '^[+-]?[0-9]+$') AND TRY_CAST(vehid AS BIGINT) > 0)
SELECT v.vehtype, q.band_miles, COUNT(*) AS trips, AVG(v.epatmpg::DOUBLE) AS avg_mpg
FROM q JOIN v USING (houseid, vehid) GROUP BY 1, 2
"""


# --- trip mix summaries -----------------------------------------------------------------

def travel_mode_share(trips: DataFrame) -> DataFrame:
    """Share of person trips and of positive person miles by travel mode."""
    miles = F.col("trpmiles")
    modes = (distinct_trips(trips, "trptrans").groupBy("trptrans")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.when(miles > 0, miles)).alias("miles")))
    everything = Window.partitionBy()
    return modes.select(
        "trptrans", "trips", "miles",
        ratio(F.col("trips"), F.sum("trips").over(everything)).alias("trip_share"),
        ratio(F.col("miles"), F.sum("miles").over(everything)).alias("mile_share"))


TRAVEL_MODE_SHARE_SQL = f"""
WITH m AS (SELECT trptrans, COUNT(*) AS trips, SUM(CASE WHEN trpmiles > 0 THEN trpmiles END) AS miles
           FROM ({DISTINCT_TRIPS_SQL}) t GROUP BY trptrans)
SELECT trptrans, trips, miles, trips::DOUBLE / SUM(trips) OVER () AS trip_share,
       miles::DOUBLE / NULLIF(SUM(miles) OVER (), 0) AS mile_share
FROM m
"""


def trip_purpose_summary(trips: DataFrame) -> DataFrame:
    """Trips, positive trips, miles and mean trip length by purpose group and weekday/weekend."""
    miles = F.col("trpmiles")
    return (distinct_trips(trips, "trippurp", "tdwknd").groupBy("trippurp", "tdwknd")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(miles > 0).alias("positive_trips"),
                 F.sum(F.when(miles > 0, miles)).alias("miles"))
            .withColumn("avg_miles", ratio("miles", "positive_trips")))


TRIP_PURPOSE_SUMMARY_SQL = f"""
SELECT trippurp, tdwknd, COUNT(*) AS trips, COUNT(*) FILTER (WHERE trpmiles > 0) AS positive_trips,
       SUM(CASE WHEN trpmiles > 0 THEN trpmiles END) AS miles,
       SUM(CASE WHEN trpmiles > 0 THEN trpmiles END)::DOUBLE
         / NULLIF(COUNT(*) FILTER (WHERE trpmiles > 0), 0) AS avg_miles
FROM ({DISTINCT_TRIPS_SQL}) t GROUP BY 1, 2
"""


def vehicle_fleet_summary(vehicles: DataFrame) -> DataFrame:
    """Vehicles by type and fuel: count, mean positive mpg, missing mpg and mean age."""
    mpg, age = F.col("epatmpg"), F.col("vehage")
    return (distinct_vehicles(vehicles, "vehtype", "fueltype", "vehage").groupBy("vehtype", "fueltype")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.avg(F.when(mpg > 0, mpg.cast("double"))).alias("avg_mpg"),
                 F.count_if(mpg.isNull() | (mpg <= 0)).alias("missing_mpg"),
                 F.avg(F.when(age >= 0, age.cast("double"))).alias("avg_age")))


VEHICLE_FLEET_SUMMARY_SQL = f"""
SELECT vehtype, fueltype, COUNT(*) AS vehicles,
       AVG(CASE WHEN epatmpg > 0 THEN epatmpg::DOUBLE END) AS avg_mpg,
       COUNT(*) FILTER (WHERE epatmpg IS NULL OR epatmpg <= 0) AS missing_mpg,
       AVG(CASE WHEN vehage >= 0 THEN vehage::DOUBLE END) AS avg_age
FROM ({DISTINCT_VEHICLES_SQL}) v GROUP BY 1, 2
"""


def household_vehicle_miles_share(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Share of positive person miles travelled in a household vehicle, by trip month.

    A trip is in a household vehicle when a vehicle row with its household and vehicle
    id exists, whatever the month.  Miles are summed per vehicle id and month first.
    """
    miles = F.col("trpmiles")
    per_vehicle = (distinct_trips(trips).where(miles > 0)
                   .select("houseid", "vehid", month_key("tdaydate").alias("yyyymm"), "trpmiles")
                   .groupBy("houseid", "vehid", "yyyymm").agg(F.sum("trpmiles").alias("miles")))
    owned = (distinct_vehicles(vehicles).select("houseid", "vehid").distinct()
             .withColumn("owned", F.lit(True)))
    flagged = per_vehicle.join(owned, ["houseid", "vehid"], "left")
    return (flagged.groupBy("yyyymm")
            .agg(F.sum("miles").cast("decimal(24,5)").alias("total_miles"),
                 F.coalesce(F.sum(F.when(F.col("owned"), F.col("miles"))), F.lit(0))
                 .cast("decimal(24,5)").alias("vehicle_miles"))
            .withColumn("share", ratio("vehicle_miles", "total_miles")))


HOUSEHOLD_VEHICLE_MILES_SHARE_SQL = f"""
WITH t AS (SELECT * FROM ({DISTINCT_TRIPS_SQL}) t0 WHERE trpmiles > 0),
o AS (SELECT DISTINCT houseid, vehid FROM ({DISTINCT_VEHICLES_SQL}) v)
SELECT CAST(t.tdaydate AS INTEGER) AS yyyymm, SUM(t.trpmiles) AS total_miles,
       COALESCE(SUM(CASE WHEN o.houseid IS NOT NULL THEN t.trpmiles END), 0) AS vehicle_miles,
       COALESCE(SUM(CASE WHEN o.houseid IS NOT NULL THEN t.trpmiles END), 0)::DOUBLE
         / NULLIF(SUM(t.trpmiles), 0) AS share
FROM t LEFT JOIN o USING (houseid, vehid) GROUP BY 1
"""


def top_vehicle_days(trips: DataFrame, vehicles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` joined vehicle-days with the most miles; ties by houseid, vehid, yyyymm."""
    days = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles)).where(
        F.col("mpd").isNotNull())
    order = [F.col("mpd").desc(), F.col("houseid"), F.col("vehid"), F.col("yyyymm")]
    top = days.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "houseid", "vehid", "yyyymm", "mpd", "epatmpg")


TOP_VEHICLE_DAYS_SQL = f"""
WITH d AS (SELECT dd.houseid, dd.vehid, dd.yyyymm, dd.mpd, v.epatmpg
           FROM (SELECT t.houseid, t.vehid, CAST(t.tdaydate AS INTEGER) AS yyyymm, SUM(t.trpmiles) AS mpd
                 FROM ({DISTINCT_TRIPS_SQL}) t GROUP BY 1, 2, 3) dd
           JOIN (SELECT houseid, vehid, CAST(tdaydate AS INTEGER) AS yyyymm, epatmpg FROM ({DISTINCT_VEHICLES_SQL}) v0) v
             ON v.houseid = dd.houseid AND v.vehid = dd.vehid AND v.yyyymm = dd.yyyymm
           WHERE dd.mpd IS NOT NULL)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY mpd DESC, houseid, vehid, yyyymm) AS INTEGER) AS rank,
                      houseid, vehid, yyyymm, mpd, epatmpg FROM d) WHERE rank <= 100
"""


# --- jobs over a dataset folder -----------------------------------------------------------

def travellers_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return travellers_count(read_table(spark, data_dir, "trips"))


def person_daily_miles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_daily_miles(read_table(spark, data_dir, "trips"))


def daily_distance_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_distance_distribution(read_table(spark, data_dir, "trips"))


def daily_distance_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_distance_by_month(read_table(spark, data_dir, "trips"))


def daily_distance_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_distance_by_state(read_table(spark, data_dir, "trips"),
                                   read_table(spark, data_dir, "households"))


def weighted_daily_distance_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_daily_distance_distribution(read_table(spark, data_dir, "trips"),
                                                read_table(spark, data_dir, "persons"))


def daily_distance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_distance_quantiles(read_table(spark, data_dir, "trips"))


def approx_daily_distance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_distance_quantiles(read_table(spark, data_dir, "trips"))


def approx_travellers_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_travellers_per_month(read_table(spark, data_dir, "trips"))


def trip_rate_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_rate_by_month(read_table(spark, data_dir, "trips"))


def fuel_economy_by_trip_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_economy_by_trip_length_report(read_table(spark, data_dir, "trips"),
                                              read_table(spark, data_dir, "vehicles"))


def fuel_economy_by_trip_length_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_economy_by_trip_length(read_table(spark, data_dir, "trips"),
                                       read_table(spark, data_dir, "vehicles"),
                                       positive_mpg_only=True)


def fuel_economy_by_vehicle_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_economy_by_vehicle_type(read_table(spark, data_dir, "trips"),
                                        read_table(spark, data_dir, "vehicles"))


def travel_mode_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_mode_share(read_table(spark, data_dir, "trips"))


def trip_purpose_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_purpose_summary(read_table(spark, data_dir, "trips"))


def vehicle_fleet_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_fleet_summary(read_table(spark, data_dir, "vehicles"))


def household_vehicle_miles_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_vehicle_miles_share(read_table(spark, data_dir, "trips"),
                                         read_table(spark, data_dir, "vehicles"))


def top_vehicle_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vehicle_days(read_table(spark, data_dir, "trips"),
                            read_table(spark, data_dir, "vehicles"))
