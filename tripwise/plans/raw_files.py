"""Loading whole deliveries of raw files: four survey files and three energy files in one call.

A delivery is checked as a whole before its first table is written, and refused as a whole.  Lines are
split in Spark: each file's header says where its columns stand, so files of one table may
differ in the order of their columns, and all files of a table are read in one pass.  Only the header
lines, one a file, and the counts per column come to the driver.

Deliveries may also be stored as a table of lines (``delivery``, ``table_name``, ``file_name``, ``line_id``,
``line``); each delivery in it is then loaded or refused on its own.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.values import is_decimal_text
from tripwise.plans.energy import series_catalog
from tripwise.plans.reports import REPORTS, run_all_reports
from tripwise.session import fresh_work_dir
from tripwise.sources.schemas import (
    ENERGY_FACT_TABLES,
    ENERGY_FIELDS,
    ENERGY_TEXT_WIDTHS,
    SURVEY_KEYS,
    declared_types,
    spark_type_name,
)
from tripwise.sources.sinks import TableGroupWriter
from tripwise.sources.tables import ENERGY_TABLES, SURVEY_TABLES, read_table

TABLES = (*SURVEY_TABLES, *ENERGY_TABLES)
ENERGY_TYPES = {"msn": f"char({ENERGY_TEXT_WIDTHS['msn']})", "yyyymm": "int", "value": "decimal(12,3)",
                "column_order": "int", "description": f"char({ENERGY_TEXT_WIDTHS['description']})",
                "unit": f"char({ENERGY_TEXT_WIDTHS['unit']})"}
COLUMN_REPORT = ("table_name string, column_name string, rows_read long, violations long, nulls long, total double, "
                 "greatest string, repeated_keys long, written boolean")


def table_types(table: str) -> dict[str, str]:
    """Declared type of each column that a file of ``table`` may have."""
    return ENERGY_TYPES if table in ENERGY_TABLES else declared_types(table)


def table_key(table: str) -> tuple[str, ...]:
    return ("msn", "yyyymm") if table in ENERGY_TABLES else SURVEY_KEYS[table]


def read_lines(spark: SparkSession, paths: dict[str, str | list[str]]) -> DataFrame:
    """The lines of raw files, given the path or paths of each table's files, as one delivery.

    ``line_id`` follows the order of lines within a file, across its splits.
    """
    parts = [spark.read.text(path).select(
        F.lit(1).cast("long").alias("delivery"), F.lit(table).alias("table_name"),
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("line_id"),
        F.col("value").alias("line")) for table, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


class Deliveries:
    """The raw files in a table of lines, with their headers read and each table's columns bound."""

    def __init__(self, lines: DataFrame) -> None:
        self.lines = lines
        heads = lines.groupBy("delivery", "table_name", "file_name").agg(
            F.min_by("line", "line_id").alias("header"), F.min("line_id").alias("first")).collect()
        self._files: dict[str, list[Row]] = {table: [] for table in TABLES}
        self.columns: dict[tuple[int, str], set[str]] = {}
        self.unknown: dict[tuple[int, str], set[str]] = {}
        for head in heads:
            if head.table_name not in self._files:
                raise ValueError(f"no table is called {head.table_name!r}")
            names = [name.strip().lower() for name in next(csv.reader([head.header or ""]), [])]
            if head.table_name in ENERGY_TABLES:
                names = list(ENERGY_FIELDS)
            key = head.delivery, head.table_name
            self.columns.setdefault(key, set()).update(names)
            self.unknown.setdefault(key, set()).update(
                n for n in names if n not in table_types(head.table_name) or names.count(n) > 1)
            self._files[head.table_name].append(
                Row(delivery=head.delivery, file_name=head.file_name, first=head["first"],
                    places={name: place for place, name in enumerate(names)}))

    def numbers(self) -> list[int]:
        return sorted({delivery for delivery, _ in self.columns})

    def texts(self, table: str) -> DataFrame:
        """The fields of a table's rows as text, by column name; NULL where a file lacks the column."""
        files, types = self._files[table], table_types(table)
        width = max((len(f.places) for f in files), default=1)
        order = self.lines.schema["line_id"].dataType.simpleString()
        heads = self.lines.sparkSession.createDataFrame(
            files, f"delivery long, file_name string, first {order}, places map<string, int>")
        schema = ", ".join(f"_{i} string" for i in range(width))
        fields = F.from_csv("line", schema, {"quote": '"', "escape": '"'})
        rows = (self.lines.where(F.col("table_name") == table).join(F.broadcast(heads), ["delivery", "file_name"])
                .where(F.col("line_id") != F.col("first")).withColumn("fields", fields)
                .withColumn("fields", F.array(*[F.col(f"fields._{i}") for i in range(width)])))
        return rows.select("delivery", "line_id", *[
            F.expr(f"CASE WHEN map_contains_key(places, '{name}') "
                   f"THEN coalesce(get(fields, try_element_at(places, '{name}')), '') END").alias(name)
            for name in types if any(name in f.places for f in files)])


def typed(text: Column, declared: str) -> tuple[Column, Column]:
    """The value of a text field under its declared type, and whether it breaks type or width.

    Numbers are rounded to the scale; text loses trailing blanks.  A NULL field is a column that
    the file lacks, and no violation.
    """
    if declared.startswith("char("):
        value = F.rtrim(text)
        bad = F.char_length(value) > int(declared[5:-1])
    else:
        plain = F.when(is_decimal_text(text), F.trim(text))
        if declared in ("smallint", "int"):
            plain = plain.try_cast("decimal(38,0)")
        value = plain.try_cast(spark_type_name(declared))
        bad = text.isNotNull() & value.isNull()
    return value, F.coalesce(bad, F.lit(False))


def _column_counts(texts: DataFrame, table: str) -> DataFrame:
    """Per delivery and column of ``table``: rows, violations, unreadable energy values, sum or greatest text."""
    types, values, found = table_types(table), [], []
    names = [c for c in texts.columns if c in types]
    for i, name in enumerate(names):
        value, bad = typed(F.col(name), types[name])
        unread = (~is_decimal_text(name) if table in ENERGY_TABLES and name == "value" else F.lit(False))
        text = types[name].startswith("char(")
        values += [F.when(~bad, value).alias(f"value_{i}"), (bad & ~unread).cast("int").alias(f"bad_{i}"),
                   unread.cast("int").alias(f"unread_{i}")]
        found.append((name, text, i))
    sums = [s for _, text, i in found for s in (
        F.sum(f"bad_{i}").alias(f"bad_{i}"), F.sum(f"unread_{i}").alias(f"unread_{i}"),
        (F.max if text else F.sum)(f"value_{i}").alias(f"value_{i}"))]
    counted = texts.select("delivery", *values).groupBy("delivery").agg(F.count("*").alias("rows_read"), *sums)
    return counted.select("delivery", "rows_read", F.inline(F.array(*[F.struct(
        F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.col(f"bad_{i}").alias("violations"),
        F.col(f"unread_{i}").alias("nulls"),
        (F.lit(None) if text else F.col(f"value_{i}")).cast("double").alias("total"),
        (F.col(f"value_{i}") if text else F.lit(None)).cast("string").alias("greatest")) for name, text, i in found])))


def _repeated_keys(texts: DataFrame, table: str) -> DataFrame:
    """Keys of ``table`` that several rows of a delivery hold, counted; a column that is missing is NULL in all."""
    types = table_types(table)
    key = [typed(F.col(name), types[name])[0].alias(name) for name in table_key(table) if name in texts.columns]
    return (texts.select("delivery", *key).groupBy("delivery", *[c for c in table_key(table) if c in texts.columns])
            .agg(F.count("*").alias("rows")).where("rows > 1")
            .groupBy("delivery").agg(F.count("*").alias("repeated_keys")).withColumn("table_name", F.lit(table)))


def _tables_of(deliveries: Deliveries, number: int) -> dict[str, DataFrame]:
    """The tables to write for one delivery: four survey tables, three fact tables and the series catalog."""
    out, energy = {}, {}
    for table in TABLES:
        types, texts = table_types(table), deliveries.texts(table).where(F.col("delivery") == number)
        if table in SURVEY_TABLES:
            out[table] = texts.select(*[
                (typed(F.col(c), types[c])[0] if c in texts.columns else F.lit(None).cast(spark_type_name(types[c])))
                .alias(c) for c in sorted(types)])
        else:
            rows = texts.select(*[typed(F.col(c), types[c])[0].alias(c) for c in types], F.col("line_id").alias("row_order"))
            out[ENERGY_FACT_TABLES[table]] = rows.select("msn", "yyyymm", "value")
            energy[table] = rows
    catalogs = [series_catalog({t: rows}).drop("source") for t, rows in energy.items()]
    return out | {"series_catalog": reduce(DataFrame.unionByName, catalogs)}


def delivery_dir(target_dir: str, number: int) -> str:
    """Where the tables of a stored delivery lie."""
    return f"{target_dir.rstrip('/')}/delivery={number}"


def _load(deliveries: Deliveries, targets: dict[int, str], mode: str) -> list[tuple]:
    """Check all deliveries, write those without a problem to their folder, and return the report's rows."""
    texts = {table: deliveries.texts(table) for table in TABLES if any(t == table for _, t in deliveries.columns)}
    counts = reduce(DataFrame.unionByName, [_column_counts(df, t) for t, df in texts.items()]).collect()
    counts = {(r.delivery, r.table_name, r.column_name): r for r in counts}
    repeats = reduce(DataFrame.unionByName, [_repeated_keys(df, t) for t, df in texts.items()]).collect()
    repeats = {(r.delivery, r.table_name): r.repeated_keys for r in repeats}
    rows = []
    for number in deliveries.numbers():
        found = []
        for table in TABLES:
            read = max((r.rows_read for k, r in counts.items() if k[:2] == (number, table)), default=0)
            for name in sorted(deliveries.columns.get((number, table), ())):
                r = counts.get((number, table, name))
                unknown = name in deliveries.unknown[number, table]
                found.append((table, name, read, read if unknown else r.violations if r else 0, r.nulls if r else 0,
                              None if unknown or not r else r.total, None if unknown or not r else r.greatest,
                              repeats.get((number, table), 0)))
        complete = all((number, table) in deliveries.columns and not deliveries.unknown[number, table]
                       and set(table_key(table)) <= deliveries.columns[number, table] for table in TABLES)
        accepted = complete and not any(r[3] or r[7] for r in found)
        if accepted:
            tables = _tables_of(deliveries, number)
            group = TableGroupWriter(deliveries.lines.sparkSession, targets[number], list(tables), mode, [deliveries.lines])
            for name in group.prepare():
                group.write(name, tables[name])
            group.finish()
        rows += [(number, *r, accepted) for r in found]
    return rows


def load_raw_files(spark: SparkSession, paths: dict[str, str | list[str]], target_dir: str,
                   mode: str = "errorifexists") -> DataFrame:
    """Load one delivery from the path or paths of each table's files, or write nothing.

    ``paths`` has an entry for each of the four survey and three energy tables.  Survey columns bind by
    header name, case ignored; energy files have six fields in a fixed order.  The delivery is refused
    when a header names an unknown column or no key column, a value breaks its type or width, a number
    is blank, or several rows hold one key.  Energy values that are not numbers load as NULL.

    Returns one row per table and column: rows read, violations, NULLs, the sum of a numeric column
    or the greatest text, repeated keys of the table, and whether the delivery was written.  Existing
    tables fail the load unless ``mode="overwrite"``; a load that stopped is resumed.
    """
    missing = sorted(set(TABLES) ^ set(paths))
    if missing:
        raise ValueError(f"one path or list of paths is needed for each table; check {missing}")
    rows = _load(Deliveries(read_lines(spark, paths)), {1: target_dir}, mode)
    return spark.createDataFrame([r[1:] for r in rows], COLUMN_REPORT)


def load_deliveries(lines: DataFrame, target_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Load each delivery in a table of lines into a folder of its own; rows as in ``load_raw_files``."""
    deliveries = Deliveries(lines)
    targets = {number: delivery_dir(target_dir, number) for number in deliveries.numbers()}
    return lines.sparkSession.createDataFrame(_load(deliveries, targets, mode), f"delivery long, {COLUMN_REPORT}")


# The column that each report's result is about, and the one that holds its threshold or range.
REPORT_VALUES = {
    "daily_distance_distribution": ("threshold_miles", "share"),
    "fuel_economy_by_trip_length": ("threshold_miles", "avg_mpg"),
    "household_emissions_share": (None, "share_pct"),
    "plugin_hybrid_savings": ("range_miles", "delta_pct"),
    "electric_vehicle_savings": ("range_miles", "delta_pct"),
    "alternative_grid_savings": ("range_miles", "delta_pct"),
}
REPORT_ROWS = "delivery long, report string, level int, yyyymm int, value double"


def report_deliveries(lines: DataFrame, target_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Load each delivery in a table of lines and run the six survey reports on those accepted.

    The loaded tables and the full reports are stored in each delivery's folder; a refused delivery
    leaves nothing.  Returns the reports' main values: ``delivery``, ``report``, ``level`` (threshold or
    range in miles), ``yyyymm`` and ``value``.
    """
    spark = lines.sparkSession
    accepted = [r.delivery for r in load_deliveries(lines, target_dir, mode).where("written")
                .select("delivery").distinct().orderBy("delivery").collect()]
    found = [spark.createDataFrame([], REPORT_ROWS)]
    for number in accepted:
        folder = delivery_dir(target_dir, number)
        survey = {t: spark.read.parquet(f"{folder}/{t}") for t in SURVEY_TABLES}
        energy = {t: spark.read.parquet(f"{folder}/{ENERGY_FACT_TABLES[t]}") for t in ENERGY_TABLES}
        run_all_reports(spark, survey, energy, f"{folder}/reports", mode)
        found += [_report_values(spark.read.parquet(f"{folder}/reports/{name}"), number, name) for name in REPORTS]
    return reduce(DataFrame.union, found)


def _report_values(report: DataFrame, number: int, name: str) -> DataFrame:
    level, value = REPORT_VALUES[name]
    return report.select(
        F.lit(number).cast("long").alias("delivery"), F.lit(name).alias("report"),
        (F.col(level) if level else F.lit(None)).cast("int").alias("level"),
        (F.col("yyyymm") if "yyyymm" in report.columns else F.lit(None)).cast("int").alias("yyyymm"),
        F.col(value).cast("double").alias("value"))


def load_raw_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the deliveries in the ``raw_files`` table of a dataset folder into a fresh shared folder."""
    return load_deliveries(read_table(spark, data_dir, "raw_files"), fresh_work_dir(spark, "raw-files"))


def reports_from_raw_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the deliveries of a dataset folder and reports on those accepted, in a fresh shared folder."""
    return report_deliveries(read_table(spark, data_dir, "raw_files"), fresh_work_dir(spark, "raw-reports"))
