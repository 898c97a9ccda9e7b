"""Loading survey and energy files: binding, checks, all-or-nothing writes and resumed runs."""

import os

import pytest
from pyspark.sql import functions as F

from tripwise.plans.loading import UnknownColumnError, bind_survey_columns, load_energy, load_survey
from tripwise.plans.reports import REPORTS, run_all_reports
from tripwise.sources.csv import read_energy_csv, read_survey_csv
from tripwise.sources.schemas import survey_schema
from tripwise.sources.sinks import TableGroupWriter
from tripwise.sources.tables import read_energy, read_survey
from tests.support import dataset


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


# Invented survey rows for the tests: shuffled headers, quotes, an apostrophe, blank fields.
HOUSEHOLDS_CSV = 'TDAYDATE,HOUSEID,HHSTATE,HHSIZE\n200803,00000001,CA,2\n200803,00000002,"N""",1\n200804,00000003,,3\n'
PERSONS_CSV = "HOUSEID,PERSONID,TDAYDATE,R_AGE\n00000001,01,200803,34\n00000001,02,200803,-8\n00000002,01,200803,71\n"
VEHICLES_CSV = "VEHID,HOUSEID,TDAYDATE,EPATMPG,MAKECODE\n01,00000001,200803,20.5,12\n02,00000001,200803,-9,\n01,00000002,200803,31,O'\n"
TRIPS_CSV = ("HOUSEID,PERSONID,TDTRPNUM,VEHID,TDAYDATE,TRPMILES,WHYTO\n"
             "00000001,01,1,01,200803,4.5,01\n00000001,01,2,01,200803,6,13\n00000002,01,1,-1,200803,-9,\n")


def _survey_sources(spark, folder, trips=TRIPS_CSV):
    files = {"households": HOUSEHOLDS_CSV, "persons": PERSONS_CSV, "vehicles": VEHICLES_CSV, "trips": trips}
    return {t: read_survey_csv(spark, _write(os.path.join(folder, "in"), f"{t}.csv", text))
            for t, text in files.items()}


def test_survey_csv_round_trip(spark, scratch):
    target = os.path.join(scratch, "survey")
    report = {r["table_name"]: r for r in load_survey(spark, _survey_sources(spark, scratch), target,
                                                      from_text=True).collect()}
    assert all(r["written"] for r in report.values())
    assert report["trips"]["rows_read"] == 3
    hh = spark.read.parquet(os.path.join(target, "households"))
    assert hh.schema == survey_schema("households")
    rows = {r["houseid"]: r for r in hh.collect()}
    assert rows["00000002"]["hhstate"] == 'N"'
    assert rows["00000003"]["hhstate"] == ""
    assert rows["00000001"]["hhsize"] == 2
    assert rows["00000001"]["wthhfin"] is None
    veh = {r["vehid"] + r["houseid"]: r for r in spark.read.parquet(os.path.join(target, "vehicles")).collect()}
    assert veh["0100000002"]["makecode"] == "O'"
    assert float(veh["0200000001"]["epatmpg"]) == -9


def test_unknown_column_fails(spark, scratch):
    sources = _survey_sources(spark, scratch)
    sources["trips"] = sources["trips"].withColumn("bogus", F.lit("1"))
    with pytest.raises(UnknownColumnError):
        load_survey(spark, sources, os.path.join(scratch, "survey"), from_text=True)


def test_repeated_key_or_wide_text_refuses_the_whole_load(spark, scratch):
    bad = TRIPS_CSV + "00000001,01,1,01,200803,4.5,01\n" + "00000002,01,2,-1,200803,1,123\n"
    target = os.path.join(scratch, "survey")
    report = {r["table_name"]: r for r in load_survey(spark, _survey_sources(spark, scratch, bad), target,
                                                      from_text=True).collect()}
    assert list(report["trips"].asDict()) == ["table_name", "rows_read", "type_violations", "width_violations", "null_keys",
                                              "repeated_keys", "written"]
    assert report["trips"]["repeated_keys"] == 1
    assert report["trips"]["width_violations"] == 1
    assert not any(r["written"] for r in report.values())
    assert not os.path.exists(target)


def test_blank_number_is_a_type_violation(spark):
    df = spark.createDataFrame([("00000001", "200803", "")], "houseid string, tdaydate string, hhsize string")
    bound = bind_survey_columns(df, "households", from_text=True).first()
    assert bound["_type_bad"] is True


def test_second_load_needs_overwrite_and_a_stopped_run_resumes(spark, scratch):
    target = os.path.join(scratch, "survey")
    load_survey(spark, _survey_sources(spark, scratch), target, from_text=True)
    with pytest.raises(FileExistsError):
        load_survey(spark, _survey_sources(spark, scratch), target, from_text=True)
    load_survey(spark, _survey_sources(spark, scratch), target, mode="overwrite", from_text=True)
    stopped = os.path.join(scratch, "stopped")
    sources = _survey_sources(spark, scratch)
    bound = bind_survey_columns(sources["households"], "households", from_text=True).drop("_type_bad", "_width_bad")
    run = TableGroupWriter(spark, stopped, ["households", "persons", "vehicles", "trips"], inputs=sources.values())
    assert run.prepare()[0] == "households"
    run.write("households", bound)
    report = load_survey(spark, sources, stopped, from_text=True).collect()
    assert all(r["written"] for r in report)
    for t in ("households", "persons", "vehicles", "trips"):
        a = sorted(map(tuple, spark.read.parquet(os.path.join(stopped, t)).collect()), key=str)
        b = sorted(map(tuple, spark.read.parquet(os.path.join(target, t)).collect()), key=str)
        assert a == b


# Invented energy file: a series with a comma in its description and a gap-free catalog.
ENERGY_CSV = ('MSN,YYYYMM,Value,Column_Order,Description,Unit\n'
              'TESTAUS,200803,Not Available,1,"Test series, with a comma",Million Metric Tons\n'
              'TEACEUS,200803,160,2,Transport total,Million Metric Tons\n'
              'TEACEUS,200804,1.500000E+02,2,Transport total,Million Metric Tons\n'
              'TEACEUS,200813,1900,2,Transport total,Million Metric Tons\n'
              'TEACEUS,200805,nan,2,Transport total,Million Metric Tons\n'
              'XXXXXUS,200805,5,4,After a gap,Unit\n')


def test_energy_csv_round_trip(spark, scratch):
    path = _write(os.path.join(scratch, "in"), "transport.csv", ENERGY_CSV)
    sources = {"energy_co2_transport": read_energy_csv(spark, path)}
    target = os.path.join(scratch, "energy")
    report = load_energy(spark, sources, target).first()
    assert report["rows_read"] == 6 and report["null_values"] == 2 and report["catalog_rows"] == 2
    assert report["written"]
    facts = {(r["msn"], r["yyyymm"]): r["value"] for r in spark.read.parquet(os.path.join(target, "transport_co2")).collect()}
    assert facts[("TESTAUS", 200803)] is None
    assert float(facts[("TEACEUS", 200804)]) == 150.0
    assert float(facts[("TEACEUS", 200813)]) == 1900.0
    assert facts[("TEACEUS", 200805)] is None
    catalog = spark.read.parquet(os.path.join(target, "series_catalog")).orderBy("column_order").collect()
    assert [(r["msn"], r["column_order"]) for r in catalog] == [("TESTAUS", 1), ("TEACEUS", 2)]
    assert catalog[0]["description"] == "Test series, with a comma"


def test_energy_overflow_or_repeat_refuses(spark, scratch):
    text = ENERGY_CSV + "TEACEUS,200806,1e12,2,Transport total,Million Metric Tons\n" \
                        "TEACEUS,200803,161,2,Transport total,Million Metric Tons\n"
    path = _write(os.path.join(scratch, "in"), "transport.csv", text)
    target = os.path.join(scratch, "energy")
    report = load_energy(spark, {"energy_co2_transport": read_energy_csv(spark, path)}, target).first()
    assert report["overflow"] == 1 and report["repeated_pairs"] == 1 and not report["written"]
    assert not os.path.exists(target)


def test_loaded_sample_tables_refuse_on_their_repeats(spark, scratch):
    report = {r["table_name"]: r for r in load_energy(spark, read_energy(spark, dataset("sf0.001")),
                                                      os.path.join(scratch, "e")).collect()}
    assert set(report) == {"energy_co2_electricity", "energy_co2_transport", "energy_generation"}
    assert all(r["rows_read"] > 4000 for r in report.values())


def test_run_all_reports_resumes_and_matches_each_report(spark, scratch):
    folder = dataset("sf0.001")
    survey, energy = read_survey(spark, folder), read_energy(spark, folder)
    target = os.path.join(scratch, "reports")
    first = {r["report"]: r["rows"] for r in run_all_reports(spark, survey, energy, target).collect()}
    assert set(first) == set(REPORTS) and first["daily_distance_distribution"] == 20
    with pytest.raises(FileExistsError):
        run_all_reports(spark, survey, energy, target)
    stopped = os.path.join(scratch, "stopped")
    run = TableGroupWriter(spark, stopped, REPORTS, inputs=[*survey.values(), *energy.values()])
    run.prepare()
    run.write("daily_distance_distribution", spark.read.parquet(os.path.join(target, "daily_distance_distribution")))
    second = {r["report"]: r["rows"] for r in run_all_reports(spark, survey, energy, stopped).collect()}
    assert second == first
    from tripwise.plans import travel
    alone = sorted(map(tuple, travel.fuel_economy_by_trip_length_report(survey["trips"], survey["vehicles"]).collect()))
    stored = sorted(map(tuple, spark.read.parquet(os.path.join(stopped, "fuel_economy_by_trip_length")).collect()))
    assert alone == stored
