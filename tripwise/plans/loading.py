"""Loading jobs: survey files and energy files into typed, checked tables.

Both jobs check every input before the first write and write all of their tables or
none.  Checks run as one aggregation per table; the tables are then written from the
same inputs.  Spark commits each table separately, so a crash while writing can leave
some tables in place: a rerun resumes that unfinished load (see
``tripwise.sources.sinks``) and ends with the same tables as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.values import energy_value_overflows, is_decimal_text, parse_energy_value
from tripwise.plans.energy import series_catalog
from tripwise.session import fresh_work_dir
from tripwise.sources.schemas import (
    ENERGY_FACT_TABLES,
    ENERGY_TEXT_WIDTHS,
    SURVEY_KEYS,
    declared_types,
    spark_type_name,
)
from tripwise.sources.sinks import TableGroupWriter
from tripwise.sources.tables import read_energy, read_survey

SURVEY_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("type_violations", T.LongType()),
    T.StructField("width_violations", T.LongType()),
    T.StructField("null_keys", T.LongType()),
    T.StructField("repeated_keys", T.LongType()),
    T.StructField("written", T.BooleanType()),
])

ENERGY_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("null_values", T.LongType()),
    T.StructField("overflow", T.LongType()),
    T.StructField("width_violations", T.LongType()),
    T.StructField("repeated_pairs", T.LongType()),
    T.StructField("catalog_rows", T.LongType()),
    T.StructField("written", T.BooleanType()),
])


class UnknownColumnError(ValueError):
    """A survey file has a column its table does not declare."""


def bind_survey_columns(df: DataFrame, table: str, from_text: bool = False) -> DataFrame:
    """Bind a survey file to its declared schema by column name, case ignored.

    Declared columns absent from the file are NULL; a column the table does not declare
    fails the load.  Text keeps its value without trailing blanks, and numbers are cast
    to their declared type.  The result carries two flags per row: ``_type_bad`` (a
    value that does not fit its type) and ``_width_bad`` (text longer than its width).
    With ``from_text`` (CSV input) a blank text field is an empty string and a blank
    numeric field is a type violation.
    """
    types = declared_types(table)
    by_lower = {c.lower(): c for c in df.columns}
    unknown = sorted(c for c in by_lower if c not in types)
    if unknown:
        raise UnknownColumnError(f"{table}: columns not in the declared schema: {unknown}")
    exprs, type_bad, width_bad = [], [], []
    for name in sorted(types):
        declared = types[name]
        spark_type = spark_type_name(declared)
        if name not in by_lower:
            exprs.append(f"CAST(NULL AS {spark_type}) AS `{name}`")
            continue
        src = f"`{by_lower[name]}`"
        if declared.startswith("char("):
            text = f"coalesce(CAST({src} AS STRING), '')" if from_text else f"CAST({src} AS STRING)"
            value = f"rtrim({text})"
            width_bad.append(f"coalesce(char_length({value}) > {int(declared[5:-1])}, false)")
        else:
            is_text = from_text or isinstance(df.schema[by_lower[name]].dataType, T.StringType)
            raw = f"trim(CAST({src} AS STRING))" if is_text else src
            value = f"try_cast({raw} AS {spark_type})"
            if from_text:
                type_bad.append(f"({src} IS NULL)")
            type_bad.append(f"({src} IS NOT NULL AND {value} IS NULL)")
        exprs.append(f"{value} AS `{name}`")
    exprs.append(f"({' OR '.join(type_bad) or 'false'}) AS _type_bad")
    exprs.append(f"({' OR '.join(width_bad) or 'false'}) AS _width_bad")
    return df.selectExpr(*exprs)


def survey_checks(bound: DataFrame, table: str) -> DataFrame:
    """One row of check counts for a bound survey table, from one grouping by key."""
    key = list(SURVEY_KEYS[table])
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    per_key = (bound.groupBy(*key)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if("_width_bad").alias("w"),
                    F.count_if("_type_bad").alias("t"))
               .withColumn("null_key", null_key))
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("width_violations"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("type_violations"))


def load_survey(spark: SparkSession, sources: dict[str, DataFrame], target_dir: str,
                mode: str = "errorifexists", from_text: bool = False) -> DataFrame:
    """Check the four survey files and write them as typed tables, or write none.

    ``sources`` maps ``households``, ``persons``, ``vehicles`` and ``trips`` to their
    rows (a CSV read with ``from_text=True``, or stored tables).  Returns one row per
    table with its check counts and whether the load was written.
    """
    bound = {t: bind_survey_columns(df, t, from_text) for t, df in sources.items()}
    checks = None
    for t, b in bound.items():
        c = survey_checks(b, t)
        checks = c if checks is None else checks.unionByName(c)
    counts = checks.collect()
    clean = all(r["width_violations"] == 0 and r["null_keys"] == 0 and r["repeated_keys"] == 0
                and r["type_violations"] == 0 for r in counts)
    if clean:
        group = TableGroupWriter(spark, target_dir, list(bound), mode, sources.values())
        for t in group.prepare():
            group.write(t, bound[t].drop("_type_bad", "_width_bad"))
        group.finish()
    rows = [(r["table_name"], r["rows_read"], r["type_violations"], r["width_violations"], r["null_keys"],
             r["repeated_keys"], clean) for r in counts]
    return spark.createDataFrame(rows, SURVEY_REPORT_SCHEMA)


def energy_checks(df: DataFrame, table: str) -> DataFrame:
    """One row of check counts for an energy file bound by position."""
    msn, period, value, _, description, unit = df.columns[:6]
    too_wide = (F.coalesce(F.char_length(F.col(msn)) > ENERGY_TEXT_WIDTHS["msn"], F.lit(False))
                | F.coalesce(F.char_length(F.col(description)) > ENERGY_TEXT_WIDTHS["description"], F.lit(False))
                | F.coalesce(F.char_length(F.col(unit)) > ENERGY_TEXT_WIDTHS["unit"], F.lit(False)))
    per_pair = (df.groupBy(F.rtrim(F.col(msn)).alias("msn"), F.col(period).cast("int").alias("yyyymm"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(~is_decimal_text(value)).alias("nulls"),
                     F.count_if(energy_value_overflows(value)).alias("over"),
                     F.count_if(too_wide).alias("wide")))
    return per_pair.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("null_values"),
        F.coalesce(F.sum("over"), F.lit(0)).cast("long").alias("overflow"),
        F.coalesce(F.sum("wide"), F.lit(0)).cast("long").alias("width_violations"),
        F.count_if(F.col("n") > 1).alias("repeated_pairs"))


def energy_facts(df: DataFrame) -> DataFrame:
    """The fact rows of an energy file: msn, yyyymm and the value as decimal(12,3)."""
    msn, period, value = df.columns[:3]
    return df.select(F.rtrim(F.col(msn)).alias("msn"), F.col(period).cast("int").alias("yyyymm"),
                     parse_energy_value(F.col(value)).alias("value"))


def load_energy(spark: SparkSession, sources: dict[str, DataFrame], target_dir: str,
                mode: str = "errorifexists") -> DataFrame:
    """Check the three energy files and write three fact tables and one catalog, or nothing.

    ``sources`` maps each energy table name to its rows in file order (with
    ``row_order``).  Values that are not numbers load as NULL; overflow, over-wide text
    and a series period published twice refuse the load.
    """
    checks, catalogs = None, {}
    for t, df in sources.items():
        c = energy_checks(df, t)
        checks = c if checks is None else checks.unionByName(c)
        catalogs[t] = series_catalog({t: df})
    catalog_counts = {t: c.count() for t, c in catalogs.items()}
    counts = checks.collect()
    clean = all(r["overflow"] == 0 and r["width_violations"] == 0 and r["repeated_pairs"] == 0 for r in counts)
    if clean:
        tables = {ENERGY_FACT_TABLES[t]: energy_facts(df) for t, df in sources.items()}
        catalog = None
        for t in sources:
            c = catalogs[t].select("msn", "column_order", "description", "unit")
            catalog = c if catalog is None else catalog.unionByName(c)
        tables["series_catalog"] = catalog
        group = TableGroupWriter(spark, target_dir, list(tables), mode, sources.values())
        for name in group.prepare():
            group.write(name, tables[name])
        group.finish()
    rows = [(r["table_name"], r["rows_read"], r["null_values"], r["overflow"], r["width_violations"],
             r["repeated_pairs"], catalog_counts[r["table_name"]], clean) for r in counts]
    return spark.createDataFrame(rows, ENERGY_REPORT_SCHEMA)


# --- jobs over a dataset folder -----------------------------------------------------------

def load_survey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the survey tables of a dataset folder into a fresh shared folder."""
    return load_survey(spark, read_survey(spark, data_dir), fresh_work_dir(spark, "survey"))


def load_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the energy tables of a dataset folder into a fresh shared folder."""
    return load_energy(spark, read_energy(spark, data_dir), fresh_work_dir(spark, "energy"))


