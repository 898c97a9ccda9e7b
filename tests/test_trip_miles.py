"""Estimated trip distances: quality on held-out households, and rows made up for the tests."""

import math
import statistics

from pyspark.sql import functions as F

from tests.support import dataset
from tripwise.operators.survey import distinct_trips
from tripwise.plans.imputation import impute_trip_miles
from tripwise.sources.tables import read_table


def test_better_than_the_median_of_the_mode(spark):
    trips = read_table(spark, dataset("sf0.001"), "trips")
    found = impute_trip_miles(trips).collect()
    assert sorted(found, key=str) == sorted(impute_trip_miles(trips.repartition(5)).collect(), key=str)
    rows = distinct_trips(trips, "trptrans").collect()
    known = [r for r in rows if r.trpmiles is not None and r.trpmiles > 0]
    held = [r for r in found if r.held_out]
    homes, drawn = {r.houseid for r in rows}, {r.houseid for r in held}
    assert abs(len(drawn) - len(homes) / 5) <= 1.6 * math.sqrt(len(homes)) + len(homes) * 0.05
    assert len(held) == sum(r.houseid in drawn for r in known) and len(found) - len(held) == len(rows) - len(known)
    assert all(0 < r.predicted_miles <= max(k.trpmiles for k in known) for r in found)
    modes = {}
    for r in known:
        if r.houseid not in drawn:
            modes.setdefault(r.trptrans, []).append(float(r.trpmiles))
    plain = [abs(float(r.trpmiles) - statistics.median(modes[r.trptrans])) for r in known if r.houseid in drawn and r.trptrans in modes]
    ours = [abs(float(r.trpmiles) - r.predicted_miles) for r in held]
    assert statistics.mean(ours) < 0.6 * statistics.mean(plain)


def made_up(spark, rows):
    return spark.createDataFrame(rows, "houseid string, personid string, tdtrpnum string, vehid string, tdaydate string, "
                                       "trpmiles double, trptrans string, trvl_min double").withColumn(
        "trpmiles", F.col("trpmiles").cast("decimal(14,5)"))


def test_missing_features(spark):
    known = [(f"{i:08d}", "01", "1", "01", "200803", 10.0, "01", 20.0) for i in range(60)]
    odd = [("a", "01 ", str(i), None, None, miles, mode, minutes) for i, (miles, mode, minutes) in enumerate(
        [(None, "01", 20.0), (-9.0, "01", None), (0.0, None, None), (None, "99", 20.0), (None, "99", 9999.0)])]
    found = impute_trip_miles(made_up(spark, known + odd + odd[:1])).where("NOT held_out").collect()
    assert {r.tdtrpnum: round(r.predicted_miles, 1) for r in found} == {str(i): 10.0 for i in range(5)}
    assert len(found) == 5 and {r.personid for r in found} == {"01"}


def test_nothing_to_learn_from(spark):
    row = ("a", "01", "1", "01", "200803", None, "01", 20.0)
    assert [r.predicted_miles for r in impute_trip_miles(made_up(spark, [row])).collect()] == [None]
    assert impute_trip_miles(made_up(spark, [row]).limit(0)).isEmpty()
