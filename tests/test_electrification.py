"""Splits of the national reports add up to them, and fits agree with a direct solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import dataset
from tripwise.plans import electrification, emissions, households


@pytest.mark.parametrize("kind, report", [("hybrid", emissions.plugin_hybrid_savings_job),
                                          ("electric", emissions.electric_vehicle_savings_job)])
def test_vehicle_types_add_up_to_the_report(spark, kind, report):
    folder = dataset("odd")
    legs = ["baseline_mmt", "electric_mmt", "fuel_mmt", "delta_mmt"]
    types = electrification.vehicle_type_savings_job(spark, folder).where(F.col("kind") == kind)
    assert types.groupBy("range_miles", "vehtype", "yyyymm").count().where("count > 1").isEmpty()
    summed = {(r.range_miles, r.yyyymm): r[2:] for r in
              types.groupBy("range_miles", "yyyymm").agg(*[F.sum(c) for c in legs]).collect()}
    whole = {(r.range_miles, r.yyyymm): [r[c] for c in legs] for r in report(spark, folder).collect()}
    assert summed.keys() == whole.keys() and whole
    for key, values in whole.items():
        assert list(summed[key]) == pytest.approx(values, rel=1e-7, abs=1e-9)


def test_hours_add_up_to_the_monthly_demand(spark):
    folder = dataset("odd")
    hours = electrification.charging_demand_by_hour_job(spark, folder)
    days = emissions.survey_month_days_job(spark, folder).select("yyyymm", "report_days")
    found = {(r.range_miles, r.yyyymm): r.total for r in hours.join(days, "yyyymm").groupBy("range_miles", "yyyymm")
             .agg(F.sum(F.col("demand_mkwh") * F.col("report_days")).alias("total")).collect()}
    demand = {(r.range_miles, r.yyyymm): r.demand_mkwh for r in
              emissions.scenario_electric_demand_kwh_job(spark, folder).where("range_miles >= 84 AND demand_mkwh > 0").collect()}
    assert demand and {k: found[k] for k in demand} == pytest.approx(demand, rel=1e-9)


# Invented survey: one vehicle and one trip per household, 20 miles a gallon.
def invented(spark, facts):
    ids = [f"{i:08d}" for i in range(len(facts))]
    home = spark.createDataFrame([(i, "200803", *f[1:]) for i, f in zip(ids, facts)],
                                 "houseid string, tdaydate string, hhsize short, hhvehcnt short, wrkcount short, urbrur string")
    trips = spark.createDataFrame(
        [(i, "01", "1", "01", "200803", float(f[0])) for i, f in zip(ids, facts) if f[0]],
        "houseid string, personid string, tdtrpnum string, vehid string, tdaydate string, trpmiles double")
    cars = spark.createDataFrame([(i, "01", "200803", 20.0) for i in ids],
                                 "houseid string, vehid string, tdaydate string, epatmpg double")
    return (home, trips.withColumn("trpmiles", F.col("trpmiles").cast("decimal(14,5)")),
            cars.withColumn("epatmpg", F.col("epatmpg").cast("decimal(14,5)")))


def test_drivers_equal_a_direct_fit(spark):
    rng = np.random.default_rng(4)
    facts = [(round(float(rng.lognormal(3)), 2) + 0.01, int(rng.integers(1, 6)), int(rng.integers(1, 4)),
              int(rng.integers(0, 3)), "01" if rng.random() < 0.6 else "02") for _ in range(200)]
    odd = [(0, 2, 1, 1, "01"), (5.0, -8, 1, 1, "01"), (5.0, 2, 0, 1, "01"), (5.0, 2, 1, -1, "01"), (5.0, 2, 1, 1, None)]
    rows = households.household_emissions_drivers(*invented(spark, facts + odd)).collect()
    x = np.array([[1, np.log(s), np.log(v), w, u == "01"] for _, s, v, w, u in facts], float)
    y = np.log([8.887 * m / 20 for m, *_ in facts])
    fit, squares, *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(squares[0] / (len(y) - 5) * np.diag(np.linalg.inv(x.T @ x)))
    assert [r.term for r in rows] == list(households.TERMS) and {r.households for r in rows} == {200}
    assert [r.estimate for r in rows] == pytest.approx(fit.tolist(), rel=1e-6)
    assert [r.std_error for r in rows] == pytest.approx(errors.tolist(), rel=1e-6)


def test_drivers_that_households_do_not_determine(spark):
    rows = households.household_emissions_drivers(*invented(spark, [(m, 2, 1, 1, "01") for m in range(1, 9)])).collect()
    assert {(r.estimate, r.std_error, r.households) for r in rows} == {(None, None, 8)}


def test_concentration_with_ties_and_few_households(spark):
    tables = invented(spark, [(m, 2, 1, 1, "01") for m in (10, 10, 10, 0, 0, 70)])
    rows = {r.percent: r for r in households.emissions_concentration(*tables).collect()}
    assert sorted(rows) == list(range(1, 101))
    shares = {p: (rows[p].households, round(rows[p].share_pct, 6)) for p in (1, 16, 17, 34, 50, 67, 100)}
    assert shares == {1: (1, 70.0), 16: (1, 70.0), 17: (2, 80.0), 34: (3, 90.0), 50: (3, 90.0), 67: (5, 100.0), 100: (6, 100.0)}
    home, trips, cars = tables
    assert households.emissions_concentration(home.limit(0), trips, cars).isEmpty()
    assert households.emissions_concentration(home, trips.limit(0), cars).where("share_pct IS NOT NULL").isEmpty()


def test_charging_at_stops_helps(spark):
    """Without chargers a vehicle drives min(range, miles) on electricity; more power or range never costs fuel."""
    folder = dataset("odd")
    rows = {(r.range_miles, r.charger_watts, r.yyyymm): r for r in electrification.plugin_hybrid_stop_charging_job(spark, folder).collect()}
    report = {(r.range_miles, r.yyyymm): r.baseline_mmt for r in emissions.plugin_hybrid_savings_job(spark, folder).collect()}
    assert {(r, m) for r, _, m in rows} == set(report) and len(rows) == 3 * len(report)
    for (miles, watts, month), row in rows.items():
        assert row.baseline_mmt == pytest.approx(report[miles, month], rel=1e-9)
        for other in [(miles, w, month) for w in (1400, 7200) if w > watts] + [(r, watts, month) for r in (40, 60) if r > miles]:
            assert rows[other].fuel_mmt <= row.fuel_mmt + 1e-9


# Invented day of one vehicle: 60 minutes parked after each drive, then a drive without times.
def test_a_day_with_stops(spark):
    drives = spark.sql("""SELECT array(named_struct('start', 480, 'arrival', 500, 'miles', 30D), named_struct('start', 560, 'arrival', 580,
        'miles', 15D), named_struct('start', 570, 'arrival', 575, 'miles', 5D), named_struct('start', NULL, 'arrival', NULL, 'miles', 5D)) AS drives""")
    left = [electrification.gasoline_miles(F.col("drives"), F.lit(20.0), F.lit(rate)) for rate in (0.0, 0.1, 0.25, 9.0)]
    assert list(drives.select(*left).first()) == pytest.approx([35.0, 29.0, 20.0, 15.0])
