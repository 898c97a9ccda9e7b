"""Streaming jobs: results after the whole table has arrived equal the batch reports."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, dataset
from tripwise.plans import emissions, travel
from tripwise.sources.tables import read_energy, read_table
from tripwise.streaming import jobs
from tripwise.streaming import trip_stream as ts


@pytest.fixture(scope="module")
def trips(spark):
    return read_table(spark, dataset("odd"), "trips")


def _arrive(trips, folder, parts, seed):
    """Split the table into ``parts`` files of random rows, repeating some rows across files."""
    shuffled = trips.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    repeats = trips.sample(fraction=0.02, seed=seed).withColumn("_part", F.lit(parts - 1))
    for p in range(parts):
        rows = shuffled.unionByName(repeats).where(F.col("_part") == p).drop("_part")
        rows.coalesce(1).write.parquet(os.path.join(folder, f"arrival_{seed}_{p}"))
        for name in os.listdir(os.path.join(folder, f"arrival_{seed}_{p}")):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(folder, f"arrival_{seed}_{p}", name),
                                os.path.join(folder, f"trips_{seed}_{p}.parquet"))


def _stream(spark, folder, schema):
    return ts.trip_stream(spark, folder, schema, file_filter="trips_*.parquet", max_files_per_trigger=1)


def test_vehicle_daily_miles_survives_a_restart(spark, trips, scratch):
    inbox, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(inbox)
    _arrive(trips, inbox, 3, seed=1)
    ts.vehicle_daily_miles_stream(_stream(spark, inbox, trips.schema), work, compact_every=2).awaitTermination()
    _arrive(trips, inbox, 2, seed=2)
    ts.vehicle_daily_miles_stream(_stream(spark, inbox, trips.schema), work, compact_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(work, "vehicle_daily_miles_snapshots"))
    got = ts.read_vehicle_daily_miles(spark, work).toPandas()
    expected = emissions.vehicle_daily_miles(trips).toPandas()
    assert_same_rows(got, expected)


def test_daily_distance_stream(spark, trips, scratch):
    inbox, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(inbox)
    _arrive(trips, inbox, 3, seed=3)
    ts.daily_distance_stream(_stream(spark, inbox, trips.schema), work).awaitTermination()
    _arrive(trips, inbox, 2, seed=7)
    ts.daily_distance_stream(_stream(spark, inbox, trips.schema), work).awaitTermination()
    assert_same_rows(ts.read_daily_distance(spark, work).toPandas(),
                     travel.daily_distance_distribution(trips).toPandas())


def test_daily_distance_keeps_only_the_seen_rows_as_state(spark, trips, scratch):
    inbox, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(inbox)
    _arrive(trips, inbox, 4, seed=8)
    query = ts.daily_distance_stream(_stream(spark, inbox, trips.schema), work, compact_every=2)
    query.awaitTermination()
    assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["dedupe"]
    assert sorted(os.listdir(os.path.join(work, "person_miles_snapshots"))) == ["upto=1", "upto=3"]
    assert_same_rows(ts.read_daily_distance(spark, work).toPandas(),
                     travel.daily_distance_distribution(trips).toPandas())


def test_a_batch_that_stored_its_snapshot_can_run_again(spark, scratch):
    log = ts.UpdateLog(os.path.join(scratch, "log"))
    for batch_id in (0, 1):
        log.write(spark.createDataFrame([("a", batch_id)], "k string, v int"), batch_id)
    log.compact(spark, ["k"], 1)
    log.compact(spark, ["k"], 1)
    assert [tuple(r) for r in log.latest(spark, ["k"]).collect()] == [("a", 1)]


def test_household_share_stream(spark, trips, scratch):
    folder = dataset("odd")
    households, vehicles = read_table(spark, folder, "households"), read_table(spark, folder, "vehicles")
    transport = read_energy(spark, folder, ("energy_co2_transport",))["energy_co2_transport"]
    inbox, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(inbox)
    _arrive(trips, inbox, 3, seed=4)
    ts.household_share_stream(_stream(spark, inbox, trips.schema), households, vehicles, transport,
                              work).awaitTermination()
    expected = emissions.household_emissions_share(households, trips, vehicles, transport).toPandas()
    assert_same_rows(ts.read_household_share(spark, work).toPandas(), expected, rel=1e-9)


def test_trip_ingest_keeps_each_good_row_once(spark, trips, scratch):
    inbox, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(inbox)
    _arrive(trips, inbox, 3, seed=5)
    ts.trip_ingest_stream(_stream(spark, inbox, trips.schema), work).awaitTermination()
    _arrive(trips, inbox, 2, seed=6)
    ts.trip_ingest_stream(_stream(spark, inbox, trips.schema), work).awaitTermination()
    got = ts.read_ingested_trips(spark, work)
    quarantine = ts.read_quarantine(spark, work)
    from tripwise.operators.survey import distinct_trips
    from tripwise.plans.quality import width_violation_flags
    bad = F.lit(False)
    for _, flag in width_violation_flags(trips, "trips"):
        bad = bad | flag
    for c in ("houseid", "personid", "tdtrpnum"):
        bad = bad | F.col(c).isNull()
    clean = distinct_trips(trips.where(~bad))
    assert got.count() == clean.count()
    assert quarantine.count() == distinct_trips(trips.where(bad)).count()
    assert quarantine.where(F.col("reason") == "").count() == 0
    repeated = clean.groupBy("houseid", "personid", "tdtrpnum").count().where("count > 1").count()
    assert got.where("repeated_key").select("houseid", "personid", "tdtrpnum").distinct().count() == repeated


def _dataset_with_trips(spark, folder, trips, as_folder):
    """A dataset folder whose trip table is one file or a folder of part files, beside an old one."""
    for name in ("households", "vehicles", "energy_co2_transport"):
        shutil.copyfile(os.path.join(dataset("odd"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    written = os.path.join(folder, "parts")
    trips.repartition(4 if as_folder else 1).write.parquet(written)
    files = [f for f in os.listdir(written) if f.endswith(".parquet")]
    if as_folder:
        shutil.copytree(written, os.path.join(folder, "trips.parquet"))
    else:
        shutil.copyfile(os.path.join(written, files[0]), os.path.join(folder, "trips.parquet"))
    shutil.copyfile(os.path.join(dataset("sf0.001"), "trips.parquet"), os.path.join(folder, "trips_old.parquet"))
    return folder


@pytest.mark.parametrize("as_folder", [True, False])
def test_jobs_stream_exactly_the_trip_table(spark, trips, scratch, as_folder):
    folder = _dataset_with_trips(spark, scratch, trips, as_folder)
    assert_same_rows(jobs.stream_daily_distance_distribution_job(spark, folder).toPandas(),
                     travel.daily_distance_distribution(trips).toPandas())
    assert_same_rows(jobs.stream_household_emissions_share_job(spark, folder).toPandas(),
                     emissions.household_emissions_share_job(spark, folder).toPandas())


def test_empty_trip_table_gives_the_batch_result(spark, trips, scratch):
    folder = _dataset_with_trips(spark, scratch, trips.limit(0), False)
    assert_same_rows(jobs.stream_daily_distance_distribution_job(spark, folder).toPandas(),
                     travel.daily_distance_distribution(trips.limit(0)).toPandas())
