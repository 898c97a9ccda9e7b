"""Survey-row normalisation and the aggregates every travel report starts from.

Survey files repeat some rows verbatim and pad some ids with trailing blanks.  Every
report first trims the ids and keeps each distinct row once (``distinct_trips`` etc.), then
aggregates *before* joining: trips collapse to one row per person or per vehicle and
day, so a household with a tenth of all trips becomes a handful of rows before any
shuffle join, and map-side partial aggregation absorbs its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.keys import month_key, positive_vehicle_id, trimmed
from tripwise.sources.schemas import SURVEY_ID_COLUMNS


TRIP_COLUMNS = ("houseid", "personid", "tdtrpnum", "vehid", "tdaydate", "trpmiles")
VEHICLE_COLUMNS = ("houseid", "vehid", "tdaydate", "epatmpg")
HOUSEHOLD_COLUMNS = ("houseid", "tdaydate", "hhstate", "wthhfin")
PERSON_COLUMNS = ("houseid", "personid", "wtperfin")

# The columns that hold a row's digest.
DIGEST = ("_digest_1", "_digest_2")


def trimmed_ids(df: DataFrame, table: str) -> DataFrame:
    """The rows of a survey table, their ids without trailing blanks."""
    return df.withColumns({c: trimmed(c) for c in SURVEY_ID_COLUMNS[table] if c in df.columns})


def _wanted(df: DataFrame, usual: tuple[str, ...], also: tuple[str, ...]) -> list[str]:
    """The ``usual`` columns that the table has, and those asked for."""
    return [*(c for c in usual if c in df.columns), *also]


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Whole rows of a survey table with ids trimmed of trailing blanks, each distinct row once."""
    return trimmed_ids(df, table).distinct()


def row_digest(columns) -> list[Column]:
    """128 bits, in two columns, that tell apart rows which differ in any of ``columns``.

    Spark's hashes skip NULLs, so each value is followed by whether it is NULL.
    """
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(salt), *parts).alias(name) for salt, name in enumerate(DIGEST, 1)]


def distinct_trips(trips: DataFrame, *also: str) -> DataFrame:
    """``TRIP_COLUMNS`` and the columns ``also`` of the distinct trip rows.

    Trips are the same when they agree in every column, so all are read; what is shuffled is
    the columns asked for and a digest of the row.
    """
    rows, wanted = trimmed_ids(trips, "trips"), _wanted(trips, TRIP_COLUMNS, also)
    return rows.select(*wanted, *row_digest(rows.columns)).distinct().select(*wanted)


def distinct_vehicles(vehicles: DataFrame, *also: str) -> DataFrame:
    """``VEHICLE_COLUMNS`` and the columns ``also``, once per vehicle; rows of one key are copies."""
    return trimmed_ids(vehicles.select(_wanted(vehicles, VEHICLE_COLUMNS, also)), "vehicles").distinct()


def distinct_households(households: DataFrame, *also: str) -> DataFrame:
    """``HOUSEHOLD_COLUMNS`` and the columns ``also``, once per household; rows of one key are copies."""
    return trimmed_ids(households.select(_wanted(households, HOUSEHOLD_COLUMNS, also)), "households").distinct()


def distinct_persons(persons: DataFrame, *also: str) -> DataFrame:
    """``PERSON_COLUMNS`` and the columns ``also``, once per person; rows of one key are copies."""
    return trimmed_ids(persons.select(_wanted(persons, PERSON_COLUMNS, also)), "persons").distinct()


def person_distances(trips: DataFrame, group_cols=()) -> DataFrame:
    """One row per traveller: ``miles`` (sum of positive trip miles) and ``trips``.

    ``trips`` must already be distinct rows.  ``miles`` is an exact decimal and is NULL
    for a person whose trips have no positive miles.  ``group_cols`` (for example the
    trip month) split a person into one row per group value.
    """
    keys = [*group_cols, "houseid", "personid"]
    return trips.groupBy(*keys).agg(
        F.sum(F.when(F.col("trpmiles") > 0, F.col("trpmiles"))).alias("miles"),
        F.count(F.lit(1)).alias("trips"),
    )


def vehicle_days(trips: DataFrame) -> DataFrame:
    """One row per household, vehicle id and trip month, whatever the vehicle id.

    ``mpd`` sums all trip miles (negative codes included, NULL skipped),
    ``positive_miles`` and ``positive_trips`` cover trips with miles above 0, and
    ``trips`` counts rows.  ``trips`` must already be distinct rows.
    """
    miles = F.col("trpmiles")
    return (trips
            .select("houseid", "vehid", month_key("tdaydate").alias("yyyymm"), "trpmiles")
            .groupBy("houseid", "vehid", "yyyymm")
            .agg(F.sum(miles).alias("mpd"),
                 F.sum(F.when(miles > 0, miles)).alias("positive_miles"),
                 F.count_if(miles > 0).alias("positive_trips"),
                 F.count(F.lit(1)).alias("trips")))


def vehicle_fuel_economy(vehicles: DataFrame, extra_cols=()) -> DataFrame:
    """Each distinct vehicle row as (houseid, vehid, yyyymm, epatmpg, extra columns)."""
    return vehicles.select("houseid", "vehid", month_key("tdaydate").alias("yyyymm"),
                           "epatmpg", *extra_cols)


def vehicle_day_mpg(trips: DataFrame, vehicles: DataFrame, extra_cols=()) -> DataFrame:
    """Vehicle-days joined to their vehicle's fuel economy for the same month.

    Vehicle-days without a vehicle row drop out, and so do vehicles without trips.  The
    trip side is joined after aggregation, so the join is one row per vehicle-day.
    """
    return vehicle_days(trips).join(vehicle_fuel_economy(vehicles, extra_cols),
                                    ["houseid", "vehid", "yyyymm"])


def household_trips(trips: DataFrame) -> DataFrame:
    """Trips made in a household vehicle: the vehicle id reads as an integer above 0."""
    return trips.where(positive_vehicle_id("vehid"))
