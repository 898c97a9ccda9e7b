"""How household vehicle CO2 is spread over households, and what it varies with."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.constants import CO2_MMT_PER_GALLON
from tripwise.operators.survey import distinct_households, distinct_trips, distinct_vehicles, vehicle_day_mpg
from tripwise.plans.emissions import KEPT_TRIPS_SQL
from tripwise.sources.tables import read_table

# Households are put in classes by their gallons, this many for each doubling.
CLASSES = 4_096


def household_gallons(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """(houseid, gallons) of the households with kept trips: positive miles in a vehicle with positive mpg."""
    days = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles))
    return (days.where((F.col("epatmpg") > 0) & (F.col("positive_trips") > 0))
            .groupBy("houseid").agg(F.sum(F.col("positive_miles") / F.col("epatmpg")).alias("gallons")))


def emissions_concentration(households: DataFrame, trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Share of sampled household vehicle CO2 caused by the highest-emitting 1 to 100 % of households.

    Returns ``percent``, ``households`` (that share of all, rounded up), ``sampled_mmt`` (their CO2),
    ``least_mmt`` (of the last of them) and ``share_pct`` (of all CO2; NULL if there is none).

    Households with equal emissions become one row with a count, those without trips included.  Rows
    are put in classes of similar emissions.  Running totals over the classes, whose number does not
    grow with the survey, say which of them hold a percent limit; only those are sorted, each by itself.
    """
    everyone = distinct_households(households).select("houseid").distinct()
    emitting = everyone.join(household_gallons(trips, vehicles), "houseid", "left")
    gallons = F.coalesce("gallons", F.lit(0)).cast("decimal(24,12)")
    values = (emitting.groupBy(gallons.alias("gallons")).agg(F.count("*").alias("n"))
              .withColumn("class", F.when(F.col("gallons") > 0, F.floor(F.log2(F.col("gallons").cast("double")) * CLASSES))))
    product = F.col("gallons") * F.col("n").cast("decimal(12,0)")
    sums = [F.sum("n").alias("n"), F.sum(product).alias("sum")]
    down = Window.orderBy(F.desc_nulls_last("class"))
    every = Window.partitionBy()
    classes = (values.groupBy("class").agg(*sums)
               .select("class", (F.sum("n").over(down) - F.col("n")).alias("n_above"), F.col("n").alias("n_in"),
                       (F.sum("sum").over(down) - F.col("sum")).alias("sum_above"),
                       F.sum("n").over(every).alias("n_all"), F.sum("sum").over(every).alias("sum_all"))
               .where(F.expr("100 * n_above div n_all < 100 * (n_above + n_in) div n_all")))
    within = Window.partitionBy("class").orderBy(F.desc("gallons"))
    placed = (values.join(F.broadcast(classes.withColumnRenamed("class", "of_class")),
                          F.col("class").eqNullSafe(F.col("of_class")))
              .withColumn("above", F.col("n_above") + F.sum("n").over(within) - F.col("n"))
              .withColumn("sum_above", F.col("sum_above") + F.sum(product).over(within) - product)
              .withColumns({"low": F.expr("100 * above div n_all + 1"), "high": F.expr("100 * (above + n) div n_all")})
              .where("low <= high").withColumn("percent", F.explode(F.sequence("low", "high")))
              .withColumn("households", F.expr("(percent * n_all + 99) div 100")))
    total = F.col("sum_above").cast("double") + (F.col("households") - F.col("above")) * F.col("gallons").cast("double")
    return placed.select(
        F.col("percent").cast("int").alias("percent"), "households", (total * CO2_MMT_PER_GALLON).alias("sampled_mmt"),
        (F.col("gallons").cast("double") * CO2_MMT_PER_GALLON).alias("least_mmt"),
        F.when(F.col("percent") == 100, F.when(F.col("sum_all") > 0, F.lit(100.0)))
        .otherwise(F.try_divide(100 * total, F.col("sum_all").cast("double"))).alias("share_pct")).orderBy("percent")


EMISSIONS_CONCENTRATION_SQL = f"""
WITH h AS (SELECT DISTINCT rtrim(houseid) AS houseid FROM households),
g AS (SELECT houseid, SUM(trpmiles::DOUBLE / epatmpg::DOUBLE) * {CO2_MMT_PER_GALLON} AS mmt FROM ({KEPT_TRIPS_SQL}) k GROUP BY 1),
r AS (SELECT COALESCE(mmt, 0) AS mmt, row_number() OVER (ORDER BY COALESCE(mmt, 0) DESC) AS place,
             SUM(COALESCE(mmt, 0)) OVER (ORDER BY COALESCE(mmt, 0) DESC ROWS UNBOUNDED PRECEDING) AS upto,
             COUNT(*) OVER () AS n, SUM(COALESCE(mmt, 0)) OVER () AS total
      FROM h LEFT JOIN g USING (houseid)),
p AS (SELECT CAST(unnest(range(1, 101)) AS INTEGER) AS percent)
SELECT percent, place AS households, upto AS sampled_mmt, mmt AS least_mmt, 100 * upto / NULLIF(total, 0) AS share_pct
FROM p JOIN r ON place = (percent * n + 99) // 100
"""

TERMS = ("intercept", "hhsize", "hhvehcnt", "wrkcount", "urban")
DRIVERS = "term string, estimate double, std_error double, households long"


def household_emissions_drivers(households: DataFrame, trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """How a household's vehicle CO2 varies with its size, vehicles, workers and location.

    Least-squares fit of ln(kg CO2) on ln(``hhsize``), ln(``hhvehcnt``), ``wrkcount`` and ``urban`` (``urbrur``
    is 01), over the households with CO2 and all four values known.  Returns one row per ``term`` with
    its ``estimate``, ``std_error`` and the number of ``households``; both are NULL where the
    households do not determine all terms.  Spark sums the products; only 21 sums reach the driver.
    """
    facts = distinct_households(households, "hhsize", "hhvehcnt", "wrkcount", "urbrur")
    rows = (facts.where("hhsize > 0 AND hhvehcnt > 0 AND wrkcount >= 0 AND urbrur IS NOT NULL")
            .join(household_gallons(trips, vehicles), "houseid").where("gallons > 0")
            .select(F.lit(1.0).alias("intercept"), F.log("hhsize").alias("hhsize"), F.log("hhvehcnt").alias("hhvehcnt"),
                    F.col("wrkcount").cast("double").alias("wrkcount"),
                    (F.rtrim("urbrur") == "01").cast("double").alias("urban"),
                    F.log(F.col("gallons").cast("double") * CO2_MMT_PER_GALLON * 1e9).alias("y")))
    names = [*TERMS, "y"]
    pairs = [(i, j) for i in range(6) for j in range(i, 6)]
    sums = rows.agg(*[F.coalesce(F.sum(F.col(names[i]) * F.col(names[j])), F.lit(0.0)) for i, j in pairs]).first()
    products = np.zeros((6, 6))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    count, x = int(round(products[0, 0])), products[:5, :5]
    scale = np.sqrt(np.diag(x))
    estimates = errors = [None] * 5
    if count > 5 and scale.all() and np.linalg.eigvalsh(x / np.outer(scale, scale))[0] > 1e-10:
        inverse = np.linalg.inv(x / np.outer(scale, scale)) / np.outer(scale, scale)
        fit = inverse @ products[:5, 5]
        residual = max(products[5, 5] - fit @ products[:5, 5], 0) / (count - 5)
        estimates, errors = fit.tolist(), np.sqrt(residual * np.diag(inverse)).tolist()
    return households.sparkSession.createDataFrame(
        [(term, e, s, count) for term, e, s in zip(TERMS, estimates, errors)], DRIVERS)


def _survey(spark: SparkSession, data_dir: str):
    return [read_table(spark, data_dir, name) for name in ("households", "trips", "vehicles")]


def emissions_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_concentration(*_survey(spark, data_dir))


def household_emissions_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_emissions_drivers(*_survey(spark, data_dir))
