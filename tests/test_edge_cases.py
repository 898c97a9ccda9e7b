"""Edge cases of the reports' decisions, on small rows built here (all invented for the tests)."""

import os

import pytest

from tests.fixtures import (ELECTRICITY, GENERATION, HOUSEHOLDS, TRANSPORT, TRIPS, VEHICLES, energy_df,
                            households_df, trips_df, vehicles_df)
from tripwise.functions.calendar import report_days
from tripwise.operators.series import latest_observations, mix_intensity, observations
from tripwise.plans import emissions, travel
from tripwise.sources.csv import read_survey_csv


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_month_lengths(spark):
    df = spark.createDataFrame([(200808,), (200902,), (200813,), (201202,)], "yyyymm int")
    got = {r["yyyymm"]: (r["listed"], r["calendar"]) for r in df.select(
        "yyyymm", report_days("yyyymm").alias("listed"), report_days("yyyymm", True).alias("calendar")).collect()}
    assert got[200808] == (30, 31)
    assert got[200902] == (28, 28)
    assert got[200813] == (None, None)
    assert got[201202] == (29, 29)


def test_missing_transport_month_drops_only_that_month(spark):
    households = households_df(spark, HOUSEHOLDS + [("00000005", "200805")])
    vehicles = vehicles_df(spark, VEHICLES + [("00000005", "01", "200805", 25)])
    trips = trips_df(spark, TRIPS + [("00000005", "01", "1", "01", "200805", 10)])
    transport = energy_df(spark, [r for r in TRANSPORT if r[1] != 200804] + [("TEACEUS", 200805, "140")])
    rows = _rows(emissions.household_emissions_share(households, trips, vehicles, transport), "yyyymm")
    assert sorted(m for (m,) in rows) == [200803, 200805]
    assert rows[(200803,)]["household_mmt"] == pytest.approx(94.985341, abs=1e-6)


def test_no_vehicle_over_range_keeps_the_row_with_zero_fuel(spark):
    trips = trips_df(spark, [r for r in TRIPS if r[5] < 100])
    args = (households_df(spark), trips, vehicles_df(spark), energy_df(spark, ELECTRICITY), energy_df(spark, GENERATION))
    rows = _rows(emissions.electric_vehicle_savings(*args, ranges=(270,)), "range_miles", "yyyymm")
    assert rows and all(r["fuel_mmt"] == 0 for r in rows.values())


def test_missing_mpg_code_counts_in_trip_length_and_scenarios_not_baseline(spark):
    vehicles = vehicles_df(spark, [v if v[:2] != ("00000002", "01") else v[:3] + (-9,) for v in VEHICLES])
    q2 = _rows(travel.fuel_economy_by_trip_length_report(trips_df(spark), vehicles), "threshold_miles")
    assert q2[(25,)]["avg_mpg"] == pytest.approx((20 + 20 - 9 + 30) / 4)
    base = _rows(emissions.baseline_emissions(households_df(spark), trips_df(spark), vehicles), "yyyymm")
    plain = _rows(emissions.baseline_emissions(households_df(spark), trips_df(spark), vehicles_df(spark)), "yyyymm")
    assert base[(200803,)]["baseline_mmt"] < plain[(200803,)]["baseline_mmt"]
    args = (households_df(spark), trips_df(spark), vehicles, energy_df(spark, ELECTRICITY), energy_df(spark, GENERATION))
    kwh = _rows(emissions.monthly_electric_kwh(trips_df(spark), vehicles, ranges=(84,)), "range_miles", "yyyymm")
    assert kwh[(84, 200803)]["vehicle_days"] == 2
    # Vehicle 00000002/01 drove 20 - 9 = 11 miles on mpg -9: it contributes as computed.
    assert kwh[(84, 200803)]["kwh"] == pytest.approx((10 / 20 + 11 / -9) / 0.090634441)
    assert emissions.electric_vehicle_savings(*args).count() == 8


def test_plus_598_pairs_2008_only_and_month_shift_keeps_2009(spark):
    households = households_df(spark, HOUSEHOLDS + [("00000006", "200901")])
    vehicles = vehicles_df(spark, VEHICLES + [("00000006", "01", "200901", 25)])
    trips = trips_df(spark, TRIPS + [("00000006", "01", "1", "01", "200901", 12)])
    electricity = energy_df(spark, ELECTRICITY + [("NNEIEUS", 201411, "35")])
    generation = energy_df(spark, GENERATION + [("NUETPUS", 201411, "1"), ("NGETPUS", 201411, "1"),
                                                ("WYETPUS", 201411, "1")])
    args = (households, trips, vehicles, electricity, generation)
    plain = {m for (_, m) in _rows(emissions.alternative_grid_savings(*args), "range_miles", "yyyymm")}
    assert 200901 not in plain and plain == {200803, 200804}
    shifted = {m for (_, m) in _rows(emissions.alternative_grid_savings(*args, month_shift=70), "range_miles", "yyyymm")}
    assert 200901 in shifted


def test_zero_mpg_text_vehicle_id_and_empty_bucket(spark):
    vehicles = vehicles_df(spark, VEHICLES + [("00000004", "03", "200804", 0)])
    trips = trips_df(spark, [r for r in TRIPS if r[5] >= 5] + [("00000004", "03", "1", "03", "200804", 50),
                                                               ("00000004", "03", "2", "XX", "200804", 3)])
    q2 = _rows(travel.fuel_economy_by_trip_length_report(trips, vehicles), "threshold_miles")
    assert q2[(5,)]["avg_mpg"] is None
    args = (households_df(spark), trips, vehicles, energy_df(spark, ELECTRICITY), energy_df(spark, GENERATION))
    for r in emissions.plugin_hybrid_savings(*args).collect():
        assert r["fuel_mmt"] is not None and r["baseline_mmt"] is not None


def test_month_mismatch_kept_by_trip_length_dropped_by_baseline(spark):
    trips = trips_df(spark, [("00000002", "01", "1", "01", "200804", 3)])
    households = households_df(spark, [("00000002", "200803")])
    vehicles = vehicles_df(spark, [("00000002", "01", "200803", 25)])
    q2 = _rows(travel.fuel_economy_by_trip_length_report(trips, vehicles), "threshold_miles")
    assert q2[(5,)]["avg_mpg"] == pytest.approx(25.0)
    assert emissions.baseline_emissions(households, trips, vehicles).count() == 0


def test_incomplete_mix_month_is_dropped_and_null_value_gives_null(spark):
    electricity = energy_df(spark, [("NNEIEUS", 201401, "40"), ("NNEIEUS", 201402, "30")])
    generation = energy_df(spark, [("NUETPUS", 201401, "70000"), ("NGETPUS", 201401, "80000"),
                                   ("WYETPUS", 201401, "Not Available"),
                                   ("NUETPUS", 201402, "60000"), ("NGETPUS", 201402, "70000")])
    latest = latest_observations(observations({"energy_co2_electricity": electricity,
                                               "energy_generation": generation}))
    rows = _rows(mix_intensity(latest, 2014), "yyyymm")
    assert list(rows) == [(201401,)]
    assert rows[(201401,)]["mkwh"] is None and rows[(201401,)]["intensity"] is None


def test_ragged_survey_row_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "trips.csv")
    with open(path, "w") as f:
        f.write("HOUSEID,PERSONID,TDTRPNUM\n00000001,01,1\n00000001,01\n")
    with pytest.raises(Exception):
        read_survey_csv(spark, path).collect()
