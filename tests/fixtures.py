"""A small worked example: four households, five vehicles, nine trips and energy series.

The rows are invented for the tests.  Household 3 has no trips (and makes the March
scale factor truncate); the trips hold a person total equal to a threshold, a vehicle
total equal to a range, negative miles, trips without a vehicle and a person with no
positive trip.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

HOUSEHOLDS = [("00000001", "200803"), ("00000002", "200803"), ("00000003", "200803"), ("00000004", "200804")]

VEHICLES = [("00000001", "01", "200803", 20), ("00000001", "02", "200803", 40),
            ("00000002", "01", "200803", 25), ("00000004", "01", "200804", 30),
            ("00000004", "02", "200804", 10)]

TRIPS = [("00000001", "01", "1", "01", "200803", 4), ("00000001", "01", "2", "01", "200803", 6),
         ("00000001", "02", "1", "02", "200803", 300), ("00000001", "02", "2", "-1", "200803", 1),
         ("00000002", "01", "1", "01", "200803", 20), ("00000002", "01", "2", "01", "200803", -9),
         ("00000002", "02", "1", "-1", "200803", -9), ("00000004", "01", "1", "01", "200804", 20),
         ("00000004", "02", "1", "02", "200804", 280)]

TRANSPORT = [("TEACEUS", 200803, "160"), ("TEACEUS", 200804, "150"), ("TEACEUS", 200813, "1900")]
ELECTRICITY = [("TXEIEUS", 200803, "180"), ("TXEIEUS", 200804, "170"),
               ("NNEIEUS", 201401, "40"), ("NNEIEUS", 201402, "30")]
GENERATION = [("ELETPUS", 200803, "300000"), ("ELETPUS", 200804, "340000"),
              ("NUETPUS", 201401, "70000"), ("NUETPUS", 201402, "60000"),
              ("NGETPUS", 201401, "80000"), ("NGETPUS", 201402, "70000"),
              ("WYETPUS", 201401, "10000"), ("WYETPUS", 201402, "20000")]

TRIP_SCHEMA = "houseid string, personid string, tdtrpnum string, vehid string, tdaydate string, trpmiles decimal(14,5)"
VEHICLE_SCHEMA = "houseid string, vehid string, tdaydate string, epatmpg decimal(14,5)"
HOUSEHOLD_SCHEMA = "houseid string, tdaydate string"
ENERGY_SCHEMA = "msn string, yyyymm int, value string, column_order int, description string, unit string"


def _dec(rows, pos):
    return [tuple(Decimal(v) if i == pos and v is not None else v for i, v in enumerate(r)) for r in rows]


def trips_df(spark: SparkSession, rows=TRIPS):
    return spark.createDataFrame(_dec(rows, 5), TRIP_SCHEMA)


def vehicles_df(spark: SparkSession, rows=VEHICLES):
    return spark.createDataFrame(_dec(rows, 3), VEHICLE_SCHEMA)


def households_df(spark: SparkSession, rows=HOUSEHOLDS):
    return spark.createDataFrame(rows, HOUSEHOLD_SCHEMA)


def energy_df(spark: SparkSession, rows):
    full = [(m, p, v, i + 1, f"series {m}", "unit") for i, (m, p, v) in enumerate(rows)]
    return spark.createDataFrame(full, ENERGY_SCHEMA).coalesce(1)


def golden(spark: SparkSession):
    return {
        "households": households_df(spark), "vehicles": vehicles_df(spark), "trips": trips_df(spark),
        "transport": energy_df(spark, TRANSPORT), "electricity": energy_df(spark, ELECTRICITY),
        "generation": energy_df(spark, GENERATION),
    }
