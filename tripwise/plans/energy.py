"""Energy-file reports: typed observations, unreadable values, the series catalog and checks.

The three monthly files are small and fixed in size, but the reports are written as
ordinary distributed plans: every step is a projection, a grouping or a window over
one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.conversions import ratio
from tripwise.functions.values import is_decimal_text
from tripwise.operators.series import latest_observations, observations
from tripwise.sources.tables import read_energy

# Reference SQL reads the energy tables with a position column; this is one file's typed rows.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _obs_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source, rtrim(msn) AS msn, yyyymm, value AS value_text,
       CASE WHEN regexp_matches(trim(value), '{_NUMBER}') THEN TRY_CAST(trim(value) AS DECIMAL(12,3)) END AS value,
       row_number() OVER () AS rn
FROM {table}"""


OBSERVATIONS_SQL = " UNION ALL ".join(
    _obs_sql(t) for t in ("energy_co2_electricity", "energy_co2_transport", "energy_generation"))


def energy_observations(energy: dict[str, DataFrame]) -> DataFrame:
    """Every row of the energy tables as (source, msn, yyyymm, value decimal(12,3))."""
    return observations(energy).select("source", "msn", "yyyymm", "value")


ENERGY_OBSERVATIONS_SQL = f"SELECT source, msn, yyyymm, value FROM ({OBSERVATIONS_SQL}) o"


def energy_unparsed_values(energy: dict[str, DataFrame]) -> DataFrame:
    """Value texts that do not read as numbers, per table, series and exact text."""
    obs = observations(energy).where(~is_decimal_text("value_text"))
    return (obs.groupBy("source", "msn", "value_text")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("yyyymm").alias("first_period"),
                 F.max("yyyymm").alias("last_period")))


ENERGY_UNPARSED_VALUES_SQL = f"""
SELECT source, msn, value_text, COUNT(*) AS rows, MIN(yyyymm) AS first_period, MAX(yyyymm) AS last_period
FROM ({OBSERVATIONS_SQL}) o
WHERE value_text IS NULL OR NOT regexp_matches(trim(value_text), '{_NUMBER}')
GROUP BY 1, 2, 3
"""


def series_catalog(energy: dict[str, DataFrame], stop_at_gap: bool = True) -> DataFrame:
    """The series catalog each file gives: code, ordinal, description and unit.

    For ordinals ``k = 1, 2, ...`` the first row in table order with ordinal ``k`` is
    taken; with ``stop_at_gap`` the catalog ends at the first missing ordinal.  Catalogs
    of different files are appended without de-duplication.
    """
    parts = []
    for source, df in energy.items():
        msn, _, _, order_col, description, unit = df.columns[:6]
        rows = df.select(F.col(order_col).cast("int").alias("column_order"),
                         F.struct(F.col("row_order").alias("row_order"),
                                  F.col(msn).cast("string").alias("msn"),
                                  F.col(description).cast("string").alias("description"),
                                  F.col(unit).cast("string").alias("unit")).alias("row"))
        first = (rows.where(F.col("column_order") >= 1).groupBy("column_order")
                 .agg(F.min("row").alias("row")))
        if stop_at_gap:
            w = Window.orderBy("column_order")
            first = first.withColumn("_pos", F.row_number().over(w)).where(
                F.col("_pos") == F.col("column_order"))
        parts.append(first.select(F.lit(source).alias("source"), F.col("row.msn").alias("msn"),
                                  "column_order", F.col("row.description").alias("description"),
                                  F.col("row.unit").alias("unit")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _catalog_sql(table: str) -> str:
    return f"""
SELECT * FROM (
  SELECT '{table}' AS source, arg_min(msn, rn) AS msn, column_order, arg_min(description, rn) AS description,
         arg_min(unit, rn) AS unit, row_number() OVER (ORDER BY column_order) AS pos
  FROM (SELECT *, row_number() OVER () AS rn FROM {table}) x WHERE column_order >= 1 GROUP BY column_order)
WHERE pos = column_order"""


SERIES_CATALOG_SQL = "SELECT source, msn, column_order, description, unit FROM (" + " UNION ALL ".join(
    _catalog_sql(t) for t in ("energy_co2_electricity", "energy_co2_transport", "energy_generation")) + ")"


def energy_repeated_periods(energy: dict[str, DataFrame]) -> DataFrame:
    """Series periods published more than once, with the number of distinct texts and the last one."""
    return (latest_observations(observations(energy)).where(F.col("rows") > 1)
            .join(observations(energy).groupBy("source", "msn", "yyyymm")
                  .agg(F.count_distinct("value_text").alias("distinct_values")),
                  ["source", "msn", "yyyymm"])
            .select("source", "msn", "yyyymm", "rows", "distinct_values",
                    F.col("value_text").alias("last_value")))


ENERGY_REPEATED_PERIODS_SQL = f"""
SELECT source, msn, yyyymm, COUNT(*) AS rows, COUNT(DISTINCT value_text) AS distinct_values,
       arg_max(value_text, rn) AS last_value
FROM ({OBSERVATIONS_SQL}) o GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""


def energy_series_coverage(energy: dict[str, DataFrame]) -> DataFrame:
    """Per series: first and last month, months present, months with a number and missing months."""
    obs = observations(energy).where((F.col("yyyymm") % 100).between(1, 12))
    periods = (obs.groupBy("source", "msn", "yyyymm")
               .agg(F.max(F.col("value").isNotNull().cast("int")).alias("numeric")))
    index = (F.col("yyyymm") / 100).cast("int") * 12 + F.col("yyyymm") % 100
    return (periods.groupBy("source", "msn")
            .agg(F.min("yyyymm").alias("first_period"), F.max("yyyymm").alias("last_period"),
                 F.count(F.lit(1)).alias("months_present"),
                 F.sum("numeric").cast("long").alias("months_numeric"),
                 F.min(index).alias("_i0"), F.max(index).alias("_i1"))
            .select("source", "msn", "first_period", "last_period", "months_present", "months_numeric",
                    (F.col("_i1") - F.col("_i0") + 1 - F.col("months_present")).cast("long")
                    .alias("months_missing")))


ENERGY_SERIES_COVERAGE_SQL = f"""
WITH p AS (SELECT source, msn, yyyymm, MAX(CASE WHEN value IS NOT NULL THEN 1 ELSE 0 END) AS numeric
           FROM ({OBSERVATIONS_SQL}) o WHERE yyyymm % 100 BETWEEN 1 AND 12 GROUP BY 1, 2, 3)
SELECT source, msn, MIN(yyyymm) AS first_period, MAX(yyyymm) AS last_period, COUNT(*) AS months_present,
       SUM(numeric) AS months_numeric,
       (MAX(yyyymm) // 100 * 12 + MAX(yyyymm) % 100) - (MIN(yyyymm) // 100 * 12 + MIN(yyyymm) % 100) + 1 - COUNT(*)
         AS months_missing
FROM p GROUP BY 1, 2
"""


def energy_annual_totals_check(energy: dict[str, DataFrame]) -> DataFrame:
    """Each published annual total next to the sum of that year's monthly values."""
    latest = latest_observations(observations(energy)).withColumn(
        "year", (F.col("yyyymm") / 100).cast("int")).withColumn("month", F.col("yyyymm") % 100)
    annual = latest.where(F.col("month") == 13).select("source", "msn", "year", F.col("value").alias("annual"))
    monthly = (latest.where(F.col("month").between(1, 12)).groupBy("source", "msn", "year")
               .agg(F.count("value").alias("months"), F.sum("value").alias("month_sum")))
    return (annual.join(monthly, ["source", "msn", "year"], "left")
            .select("source", "msn", "year", "annual",
                    F.coalesce("months", F.lit(0).cast("long")).alias("months"),
                    "month_sum", (F.col("annual") - F.col("month_sum")).alias("difference")))


ENERGY_ANNUAL_TOTALS_CHECK_SQL = f"""
WITH l AS (SELECT source, msn, yyyymm, arg_max(value, rn) AS value FROM ({OBSERVATIONS_SQL}) o GROUP BY 1, 2, 3),
a AS (SELECT source, msn, yyyymm // 100 AS year, value AS annual FROM l WHERE yyyymm % 100 = 13),
m AS (SELECT source, msn, yyyymm // 100 AS year, COUNT(value) AS months, SUM(value) AS month_sum
      FROM l WHERE yyyymm % 100 BETWEEN 1 AND 12 GROUP BY 1, 2, 3)
SELECT a.source, a.msn, CAST(a.year AS INTEGER) AS year, a.annual, COALESCE(m.months, 0) AS months,
       CASE WHEN m.months > 0 THEN m.month_sum END AS month_sum,
       a.annual - CASE WHEN m.months > 0 THEN m.month_sum END AS difference
FROM a LEFT JOIN m USING (source, msn, year)
"""


def grid_mix_shares(generation: DataFrame, total_series: str = "ELETPUS") -> DataFrame:
    """Monthly share of total net generation from each other generation series."""
    latest = latest_observations(observations({"energy_generation": generation})).where(
        (F.col("yyyymm") % 100).between(1, 12))
    total = latest.where(F.col("msn") == total_series).select("yyyymm", F.col("value").alias("total"))
    parts = latest.where(F.col("msn") != total_series)
    return parts.join(total, "yyyymm").select(
        "msn", "yyyymm", F.col("value").cast("double").alias("mkwh"), ratio("value", "total").alias("share"))


GRID_MIX_SHARES_SQL = f"""
WITH l AS (SELECT msn, yyyymm, arg_max(value, rn) AS value FROM ({_obs_sql('energy_generation')}) o
           WHERE yyyymm % 100 BETWEEN 1 AND 12 GROUP BY 1, 2)
SELECT p.msn, p.yyyymm, p.value::DOUBLE AS mkwh, p.value::DOUBLE / NULLIF(t.value::DOUBLE, 0) AS share
FROM l p JOIN l t ON t.yyyymm = p.yyyymm AND t.msn = 'ELETPUS' WHERE p.msn <> 'ELETPUS'
"""


# --- jobs over a dataset folder -----------------------------------------------------------

def energy_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_observations(read_energy(spark, data_dir))


def energy_unparsed_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_unparsed_values(read_energy(spark, data_dir))


def series_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_catalog(read_energy(spark, data_dir))


def energy_repeated_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_repeated_periods(read_energy(spark, data_dir))


def energy_series_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_series_coverage(read_energy(spark, data_dir))


def energy_annual_totals_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_annual_totals_check(read_energy(spark, data_dir))


def grid_mix_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_mix_shares(read_energy(spark, data_dir, ("energy_generation",))["energy_generation"])
