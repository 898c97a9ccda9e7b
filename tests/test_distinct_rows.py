"""Repeated survey rows are dropped without reading or shuffling more than needed."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import dataset
from tripwise.operators.survey import distinct_trips, distinct_vehicles
from tripwise.plans import quality
from tripwise.plans.quality import survey_orphan_rows
from tripwise.plans.travel import household_vehicle_miles_share
from tripwise.sources.tables import read_survey


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_that_differ_in_where_a_null_stands_both_stay(spark):
    trips = read_survey(spark, dataset("sf0.001"))["trips"].limit(1)
    null = lambda c: F.lit(None).cast(trips.schema[c].dataType)
    same = trips.withColumns({"whyfrom": F.lit("01"), "whyto": F.lit("01")})
    rows = same.withColumn("whyfrom", null("whyfrom")).union(same.withColumn("whyto", null("whyto")))
    assert distinct_trips(rows.union(rows)).count() == 2


def test_only_needed_columns_are_read_or_shuffled(spark):
    survey = read_survey(spark, dataset("sf0.001"))
    read = re.search(r"ReadSchema: struct<([^>]*)", _plan(distinct_vehicles(survey["vehicles"])))[1]
    assert set(re.findall(r"(\w+):", read)) == {"houseid", "vehid", "tdaydate", "epatmpg"}
    shuffled = re.search(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(distinct_trips(survey["trips"])))[1]
    assert {c.split("#")[0].strip() for c in shuffled.split(",")} == {
        "houseid", "personid", "tdtrpnum", "vehid", "tdaydate", "trpmiles", "_digest_1", "_digest_2"}


def test_a_trip_key_with_two_missing_vehicles_counts_once(spark):
    survey = read_survey(spark, dataset("sf0.001"))
    trip = survey["trips"].limit(1).withColumns({"houseid": F.lit("99999999"), "vehid": F.lit("01")})
    trips = trip.union(trip.withColumn("vehid", F.lit("02")))
    rows = {r.check_name: (r.rows, r.keys) for r in survey_orphan_rows(
        survey["households"], survey["persons"], survey["vehicles"], trips).collect()}
    assert rows["trips_vehicle"] == (2, 1)


def test_miles_keep_their_declared_type(spark):
    survey = read_survey(spark, dataset("sf0.001"))
    types = dict(household_vehicle_miles_share(survey["trips"], survey["vehicles"]).dtypes)
    assert types["total_miles"] == types["vehicle_miles"] == "decimal(24,5)"


@pytest.mark.parametrize("broadcast, grouped", [(quality.BROADCAST_HASHES, 5), (0, 7)])
def test_only_trips_whose_key_comes_again_are_grouped(spark, scratch, monkeypatch, broadcast, grouped):
    trip = read_survey(spark, dataset("sf0.001"))["trips"].limit(1).drop("houseid", "personid", "trpmiles")
    keys = spark.createDataFrame([("1", "01 ", 1), ("2", "01", 1), ("2", "01 ", 1), ("3", "01", 1), ("3", "01", 2),
                                  ("3", "01", 2), (None, "01", 1)], "houseid string, personid string, miles int")
    trips = keys.crossJoin(trip).withColumn("trpmiles", F.col("miles").cast("decimal(14,5)")).drop("miles")
    counts, split = [], quality.split_trip_keys
    monkeypatch.setattr(quality, "BROADCAST_HASHES", broadcast)
    monkeypatch.setattr(quality, "split_trip_keys", lambda rows: (counts.append(rows.count()), split(rows))[1])
    folders = quality.write_clean_trip_table(trips, scratch + "/out")
    assert counts == [grouped]
    rows = {name: sorted((r.houseid or "", r.personid, int(r.trpmiles)) for r in spark.read.parquet(folder).collect())
            for name, folder in folders.items()}
    assert rows == {"trips_clean": [("", "01", 1), ("1", "01", 1), ("2", "01", 1)],
                    "trips_quarantine": [("3", "01", 1), ("3", "01", 2)]}
