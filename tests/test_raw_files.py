"""Deliveries of raw files: against plain Python on a sample, and small files made up for the tests."""

import csv
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tests.support import dataset
from tripwise.plans.raw_files import TABLES, load_deliveries, load_raw_files, report_deliveries, table_key, table_types

# Invented files: a header in an order of its own, quoted commas and quotes, an apostrophe, trailing blanks.
FILES = {
    "households": 'TDAYDATE,HOUSEID,hhstate,HHSIZE\n200803,"00000001",CA,2\n200804,00000002,"N""",1\n',
    "persons": "HOUSEID,PERSONID,TDAYDATE,R_AGE\n00000001,01,200803,34.126\n00000002,01 ,200804,-8\n",
    "vehicles": "VEHID,HOUSEID,TDAYDATE,EPATMPG,MAKECODE\n01,00000001,200803,20.5,O'\n01,00000002,200804,31,\",\"\n",
    "trips": ("HOUSEID,PERSONID,TDTRPNUM,VEHID,TDAYDATE,TRPMILES\n00000001,01,1,01,200803,4.5\n"
              "00000001,01,2,01,200803,6\n00000002,01,1,01,200804,10\n"),
    "energy_co2_electricity": 'Code,Month,Amount,No,"Text, long",Unit\nTXEIEUS,200803,200.5,1,"All, total",Mt\n'
                              "TXEIEUS,200804,Not Available,1,All,Mt\n",
    "energy_co2_transport": "a,b,c,d,e,f\nTEACEUS,200803,1.6E+02,1,Total,Mt\n",
    "energy_generation": "a,b,c,d,e,f\nELETPUS,200803,300000,1,Total,GWh\n",
}


def write(folder, **changed):
    os.makedirs(folder)
    paths = {}
    for table, text in {**FILES, **changed}.items():
        paths[table] = os.path.join(folder, f"{table}.csv")
        with open(paths[table], "w") as file:
            file.write(text)
    return paths


def problems(report):
    return {(r.table_name, r.column_name) for r in report.collect() if r.violations}


def test_load_from_paths(spark, scratch):
    target = os.path.join(scratch, "out")
    report = load_raw_files(spark, write(os.path.join(scratch, "in")), target)
    rows = {(r.table_name, r.column_name): r for r in report.collect()}
    assert all(r.written and not r.violations for r in rows.values())
    assert rows["persons", "r_age"].total == 26.13 and rows["persons", "personid"].greatest == "01"
    assert rows["energy_co2_electricity", "value"].nulls == 1
    stored = {t: spark.read.parquet(f"{target}/{t}") for t in
              ("households", "persons", "vehicles", "trips", "electricity_co2", "transport_co2", "generation", "series_catalog")}
    assert {t: df.count() for t, df in stored.items()} == {
        "households": 2, "persons": 2, "vehicles": 2, "trips": 3, "electricity_co2": 2, "transport_co2": 1,
        "generation": 1, "series_catalog": 3}
    assert {r.hhstate for r in stored["households"].collect()} == {"CA", 'N"'}
    assert {r.makecode for r in stored["vehicles"].collect()} == {"O'", ","}
    assert "All, total" in {r.description for r in stored["series_catalog"].collect()}
    with pytest.raises(FileExistsError):
        load_raw_files(spark, write(os.path.join(scratch, "again")), target)
    load_raw_files(spark, write(os.path.join(scratch, "third")), target, mode="overwrite")


@pytest.mark.parametrize("table, line, column", [
    ("trips", "00000002,01,2,01,200804,\n", "trpmiles"),
    ("trips", "00000002,01,2,01,200804,1e12\n", "trpmiles"),
    ("households", "200804,000000003,CA,1\n", "houseid"),
    ("energy_generation", "ELETPUS,200804,1e12,1,Total,GWh\n", "value"),
    ("persons", "00000001,01,200803,34\n", None),
])
def test_a_problem_refuses_the_whole_delivery(spark, scratch, table, line, column):
    """A blank or too large number, too wide text, or a repeated key in one file: no table is written."""
    target = os.path.join(scratch, "out")
    report = load_raw_files(spark, write(os.path.join(scratch, "in"), **{table: FILES[table] + line}), target)
    assert problems(report) == ({(table, column)} if column else set())
    assert report.where("written").isEmpty() and not os.path.exists(target)
    assert report.where("repeated_keys > 0").select("table_name").distinct().count() == (column is None)


def test_unknown_header_and_missing_file(spark, scratch):
    changed = {"persons": FILES["persons"].replace("R_AGE", "SHOE_SIZE")}
    target = os.path.join(scratch, "out")
    report = load_raw_files(spark, write(os.path.join(scratch, "in"), **changed), target)
    assert problems(report) == {("persons", "shoe_size")} and not os.path.exists(target)
    with pytest.raises(ValueError):
        load_raw_files(spark, {"trips": "x.csv"}, target)


def read_value(text, declared):
    """(value, whether it breaks its type or width) of one field."""
    if declared.startswith("char("):
        text = text.rstrip(" ")
        return text, len(text) > int(declared[5:-1])
    try:
        number = Decimal(text.strip())
    except InvalidOperation:
        return None, True
    if not number.is_finite():
        return None, True
    if declared == "double":
        return number, False
    digits, scale = {"smallint": (5, 0), "int": (10, 0)}.get(declared) or map(int, declared[8:-1].split(","))
    number = number.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    limit = {"smallint": 2 ** 15, "int": 2 ** 31}.get(declared, 10 ** (digits - scale))
    return number, abs(number) >= limit


def test_sample_against_plain_python(spark, scratch):
    lines = spark.read.parquet(os.path.join(dataset("sf0.001"), "raw_files.parquet"))
    files = {}
    for r in sorted(lines.collect(), key=lambda r: r.line_id):
        files.setdefault((r.delivery, r.table_name, r.file_name), []).append(next(csv.reader([r.line])))
    expected, clean = {}, {}
    for (delivery, table, _), (header, *rows) in files.items():
        types = table_types(table)
        names = list(types) if table.startswith("energy") else [h.strip().lower() for h in header]
        read = {n: [read_value(row[i], types[n]) for row in rows] for i, n in enumerate(names)}
        keys = list(zip(*[[v for v, _ in read[k]] for k in table_key(table)]))
        repeated = len({k for k in keys if keys.count(k) > 1}) if len(keys) < 1000 else len(keys) - len(set(keys))
        for n, values in read.items():
            unread = sum(v is None for v, _ in values) if table.startswith("energy") and n == "value" else 0
            bad = sum(b for _, b in values) - unread
            good = [v for v, b in values if not b]
            text = types[n].startswith("char(")
            expected[delivery, table, n] = (len(rows), bad, unread, None if text else float(sum(good)),
                                            max(good) if text else None, repeated)
            clean[delivery] = clean.get(delivery, True) and not bad and not repeated
    found = {}
    for r in load_deliveries(lines, scratch).collect():
        found[r.delivery, r.table_name, r.column_name] = (
            r.rows_read, r.violations, r.nulls, None if r.total is None else pytest.approx(r.total), r.greatest, r.repeated_keys)
        assert r.written == clean[r.delivery]
    assert found == expected and set(clean.values()) == {True, False}
    for delivery, accepted in clean.items():
        assert os.path.exists(f"{scratch}/delivery={delivery}") == accepted


def test_reports_of_accepted_deliveries(spark, scratch):
    lines = [(delivery, table, f"{table}.csv", 1000 * delivery + 100 * i + n, line)
             for delivery in (1, 2) for i, table in enumerate(TABLES) for n, line in enumerate(FILES[table].splitlines())]
    lines.append((2, "persons", "persons.csv", 9999, "00000001,01,200803,1"))
    table = spark.createDataFrame(lines, "delivery long, table_name string, file_name string, line_id long, line string")
    values = report_deliveries(table, scratch)
    found = {(r.report, r.level, r.yyyymm): r.value for r in values.where(F.col("delivery") == 1).collect()}
    assert values.where("delivery = 2").isEmpty() and not os.path.exists(f"{scratch}/delivery=2")
    assert found["daily_distance_distribution", 15, None] == 1.0
    assert found["fuel_economy_by_trip_length", 10, None] == 20.5
    assert ("household_emissions_share", None, 200803) in found and ("plugin_hybrid_savings", 20, 200803) in found
    assert sorted(os.listdir(f"{scratch}/delivery=1/reports"))[-1] == "plugin_hybrid_savings"
