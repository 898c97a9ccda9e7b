"""Household samples for fast trial runs, and bootstrap intervals of the household share.

Survey households are sampled as clusters: a chosen household keeps all of its trips.
The choice is a pure function of the household id and the seed (a hash compared with
the fraction), so it needs no shuffle, is the same on every run and partitioning, and a
trip's household is chosen or not as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.calendar import report_days
from tripwise.functions.constants import (
    CO2_MMT_PER_GALLON,
    REPORT_FIRST_MONTH,
    REPORT_LAST_MONTH,
    US_HOUSEHOLDS,
)
from tripwise.functions.conversions import ratio
from tripwise.functions.keys import month_key, trimmed
from tripwise.operators.survey import distinct_households, distinct_trips, distinct_vehicles, vehicle_day_mpg
from tripwise.plans.emissions import _baseline_days, transport_co2_monthly
from tripwise.sources.tables import read_energy, read_table

_UNIT = float(1 << 53)


def uniform_draw(seed: int, *cols: Column) -> Column:
    """A deterministic draw in [0, 1) from the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def household_cluster_sample(households: DataFrame, trips: DataFrame, fraction: float = 0.1,
                             seed: int = 42) -> DataFrame:
    """Every trip row (repeats included) of a random fraction of the households.

    Each distinct household id is chosen independently with probability ``fraction``;
    ``sample_weight`` is ``1 / fraction``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    chosen = (households.select(trimmed("houseid").alias("houseid")).distinct()
              .where(uniform_draw(seed, F.col("houseid")) < fraction))
    t = trips.select(trimmed("houseid").alias("houseid"), trimmed("personid").alias("personid"),
                     trimmed("tdtrpnum").alias("tdtrpnum"), "trpmiles")
    picked = t.where(uniform_draw(seed, F.col("houseid")) < fraction).join(chosen, "houseid", "left_semi")
    return picked.select("houseid", "personid", "tdtrpnum", "trpmiles",
                         F.lit(1.0 / fraction).alias("sample_weight"))


def _poisson_one(u_sql: str, terms: int = 12) -> Column:
    """A Poisson(1) count from a uniform draw, by inverting its cumulative distribution."""
    branches, cumulative = [], 0.0
    for k in range(terms):
        cumulative += math.exp(-1.0) / math.factorial(k)
        branches.append(f"WHEN {u_sql} < {cumulative!r} THEN {k}")
    return F.expr(f"CASE {' '.join(branches)} ELSE {terms} END")


def household_share_bootstrap(households: DataFrame, trips: DataFrame, vehicles: DataFrame,
                              transport: DataFrame, replicates: int = 200, seed: int = 7,
                              confidence: float = 0.95, first: int = REPORT_FIRST_MONTH,
                              last: int = REPORT_LAST_MONTH, population: int = US_HOUSEHOLDS) -> DataFrame:
    """Bootstrap confidence intervals of the monthly household share of transport CO2.

    Households are resampled within their month with the Poisson bootstrap: in each
    replicate every household gets a Poisson(1) weight from a hash of (seed, replicate,
    household), so no data moves to draw it.  A replicate's share recomputes both the
    household count behind the scale factor and the sampled gallons with those weights
    (trips of a household missing from the household table add gallons but no household).
    Output per month: the point share, the replicates' standard error and the
    percentile interval.
    """
    vdm = vehicle_day_mpg(distinct_trips(trips), distinct_vehicles(vehicles)).where(
        F.col("yyyymm").between(first, last))
    gallons = (_baseline_days(vdm).groupBy("houseid", "yyyymm")
               .agg(F.sum("gallons").cast("double").alias("g")))
    homes = (distinct_households(households)
             .select("houseid", month_key("tdaydate").alias("yyyymm")).distinct()
             .where(F.col("yyyymm").between(first, last)))
    per_home = (homes.withColumn("listed", F.lit(1)).join(gallons, ["houseid", "yyyymm"], "full")
                .fillna(0.0, ["g"]).fillna(0, ["listed"]))
    draws = per_home.select("houseid", "yyyymm", "g", "listed",
                            F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))).alias("replicate"))
    draws = draws.withColumn("u", uniform_draw(seed, F.col("replicate"), F.col("houseid")))
    totals = (draws.withColumn("w", _poisson_one("u")).groupBy("yyyymm", "replicate")
              .agg(F.sum(F.col("w") * F.col("listed")).alias("homes"), F.sum(F.col("w") * F.col("g")).alias("g")))
    point = per_home.groupBy("yyyymm").agg(F.sum("listed").alias("homes"), F.sum("g").alias("g"))
    total = transport_co2_monthly(transport, first=first, last=last).select(
        "yyyymm", F.col("transport_mmt").cast("double").alias("t"))

    def share(df: DataFrame) -> Column:
        scale = F.when(df["homes"] > 0, F.floor(F.lit(float(population)) / df["homes"]))
        mmt = report_days("yyyymm").cast("double") * scale * df["g"] * F.lit(CO2_MMT_PER_GALLON)
        return F.lit(100.0) * ratio(mmt, "t")

    reps = totals.join(F.broadcast(total), "yyyymm")
    reps = reps.withColumn("share", share(reps))
    alpha = (1.0 - confidence) / 2.0
    spread = (reps.groupBy("yyyymm")
              .agg(F.count("share").alias("replicates"), F.stddev_samp("share").alias("std_error"),
                   F.percentile("share", F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("q")))
    est = point.join(F.broadcast(total), "yyyymm")
    est = est.select("yyyymm", share(est).alias("share_pct"))
    return (est.join(spread, "yyyymm")
            .select("yyyymm", "share_pct", "std_error", F.col("q")[0].alias("lower_pct"),
                    F.col("q")[1].alias("upper_pct"), F.col("replicates").cast("long"))
            .orderBy("yyyymm"))


def household_cluster_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_cluster_sample(read_table(spark, data_dir, "households"), read_table(spark, data_dir, "trips"))


def household_share_bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    transport = read_energy(spark, data_dir, ("energy_co2_transport",))["energy_co2_transport"]
    return household_share_bootstrap(read_table(spark, data_dir, "households"), read_table(spark, data_dir, "trips"),
                                     read_table(spark, data_dir, "vehicles"), transport)
