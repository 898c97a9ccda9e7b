"""Estimating what the survey lacks: the fuel economy of vehicles and the distance of trips.

The estimate of fuel economy is a hierarchy of group medians learned from vehicles that report mpg:
vehicle type, then type with fuel and hybrid flag, then make, model and model year.
Below the vehicle type, each level's estimate is shrunk toward its parent level in
proportion to how few vehicles it has (``(n * estimate + k * parent) / (n + k)``), so a
rare model borrows strength from its make and type.  The group statistic (mean or
median, the latter suiting a small mean absolute error) and the depth of the hierarchy
are chosen on a validation share of the training vehicles; a candidate replaces the
plain vehicle-type mean only when it is clearly better there, so levels that carry no
signal are left out.

Every level is one grouping of the training rows (a bounded quantile sketch per group)
and predictions are joins on the group keys, so fitting and scoring are distributed
aggregations.  A prediction is a weighted average of training medians and so always lies
within the range of the training labels.

A trip's distance follows from its duration and the usual pace of its travel mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.survey import VEHICLE_COLUMNS, distinct_trips, distinct_vehicles
from tripwise.plans.sampling import uniform_draw
from tripwise.sources.tables import read_table

# Feature groups from coarse to fine; each level adds columns to the previous one.
LEVELS = (
    ("vehtype",),
    ("vehtype", "fueltype", "hybrid"),
    ("vehtype", "fueltype", "hybrid", "makecode"),
    ("vehtype", "fueltype", "hybrid", "makecode", "modlcode"),
    ("vehtype", "fueltype", "hybrid", "makecode", "modlcode", "vehyear"),
)
FEATURES = sorted({c for level in LEVELS for c in level})


def vehicle_rows(vehicles: DataFrame) -> DataFrame:
    """One row per distinct vehicle (household and vehicle id) with mpg and features."""
    v = distinct_vehicles(vehicles, *(c for c in FEATURES if c not in VEHICLE_COLUMNS)).select(
        "houseid", "vehid", "epatmpg", *FEATURES)
    return v.groupBy("houseid", "vehid").agg(
        F.max("epatmpg").alias("epatmpg"), *[F.first(c, ignorenulls=True).alias(c) for c in FEATURES])


class MpgModel:
    """Shrunken group estimates (means or medians) over a prefix of ``LEVELS``."""

    def __init__(self, overall: float, stats: list[DataFrame], levels: Sequence[Sequence[str]],
                 shrinkage: float):
        self.overall, self.stats, self.levels, self.shrinkage = overall, stats, levels, shrinkage

    def depth(self, depth: int) -> "MpgModel":
        return MpgModel(self.overall, self.stats[:depth], self.levels[:depth], self.shrinkage)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Rows with ``predicted_mpg``; group keys match NULL to NULL."""
        out = rows.withColumn("_p", F.lit(self.overall).cast("double"))
        for i, (level, st) in enumerate(zip(self.levels, self.stats)):
            renamed = st.select(*[F.col(c).alias(f"_k{i}_{c}") for c in level],
                                F.col("n").alias("_n"), F.col("median").alias("_m"))
            cond = [out[c].eqNullSafe(renamed[f"_k{i}_{c}"]) for c in level]
            out = out.join(renamed, cond, "left").drop(*[f"_k{i}_{c}" for c in level])
            n = F.coalesce(F.col("_n").cast("double"), F.lit(0.0))
            m = F.coalesce(F.col("_m"), F.col("_p"))
            k = F.lit(float(self.shrinkage) if i > 0 else 0.0)
            blended = F.when(n + k > 0, (n * m + k * F.col("_p")) / (n + k)).otherwise(F.col("_p"))
            out = out.withColumn("_p", blended).drop("_n", "_m")
        return out.withColumnRenamed("_p", "predicted_mpg")


def fit_group_estimates(training: DataFrame, levels: Sequence[Sequence[str]] = LEVELS,
                        statistic: str = "median", shrinkage: float = 10.0,
                        accuracy: int = 10_000) -> MpgModel:
    """Group statistics (level keys..., n, estimate) of every level over the training labels."""
    y = F.col("epatmpg").cast("double")

    def estimate():
        return F.avg(y) if statistic == "mean" else F.percentile_approx(y, 0.5, accuracy)

    overall = training.agg(estimate().alias("m")).first()["m"]
    stats = [training.groupBy(*level).agg(F.count(F.lit(1)).alias("n"), estimate().alias("median"))
             for level in levels]
    return MpgModel(float(overall), stats, list(levels), shrinkage)


def mean_absolute_error(scored: DataFrame) -> float:
    return scored.agg(F.avg(F.abs(F.col("predicted_mpg") - F.col("epatmpg").cast("double")))).first()[0]


def fit_mpg_model(training: DataFrame, levels: Sequence[Sequence[str]] = LEVELS,
                  shrinkage: float = 10.0, validation: float = 0.2, seed: int = 5,
                  margin: float = 0.01) -> MpgModel:
    """Fit the hierarchy and keep the statistic and depth with the smallest validation error.

    A share ``validation`` of the training vehicles (by a hash of the vehicle key) scores
    every candidate; the vehicle-type mean is kept unless another candidate's error is
    lower by more than ``margin`` (relative).  The choice is then refitted on all
    training vehicles.
    """
    draw = uniform_draw(seed, F.col("houseid"), F.col("vehid"))
    fit_part, check_part = training.where(draw >= validation), training.where(draw < validation)
    scores = {}
    for statistic in ("mean", "median"):
        trial = fit_group_estimates(fit_part, levels, statistic, shrinkage)
        for depth in range(1, len(levels) + 1):
            scores[(statistic, depth)] = mean_absolute_error(trial.depth(depth).predict(check_part))
    baseline = scores[("mean", 1)]
    best = min(scores, key=lambda c: (scores[c] if scores[c] is not None else float("inf"), c[1]))
    if baseline is None or scores[best] is None or scores[best] >= baseline * (1.0 - margin):
        best = ("mean", 1)
    statistic, depth = best
    return fit_group_estimates(training, levels[:depth], statistic, shrinkage)


def impute_vehicle_mpg(vehicles: DataFrame, shrinkage: float = 10.0) -> DataFrame:
    """One row per distinct vehicle with missing mpg (NULL or not above 0) and its estimate."""
    rows = vehicle_rows(vehicles)
    training = rows.where(F.col("epatmpg") > 0)
    missing = rows.where(F.col("epatmpg").isNull() | (F.col("epatmpg") <= 0))
    model = fit_mpg_model(training, shrinkage=shrinkage)
    return model.predict(missing).select("houseid", "vehid", "predicted_mpg")


def evaluate_mpg_imputation(vehicles: DataFrame, holdout: float = 0.2, seed: int = 11,
                            shrinkage: float = 10.0) -> DataFrame:
    """Mean absolute error on held-out vehicles: the model against each type's mean mpg.

    A random fifth of the vehicles with mpg (by a hash of the vehicle key) is held out
    from fitting.
    """
    rows = vehicle_rows(vehicles).where(F.col("epatmpg") > 0)
    draw = uniform_draw(seed, F.col("houseid"), F.col("vehid"))
    train, test = rows.where(draw >= holdout), rows.where(draw < holdout)
    model = fit_mpg_model(train, shrinkage=shrinkage)
    scored = model.predict(test)
    y = F.col("epatmpg").cast("double")
    type_mean = train.groupBy(F.col("vehtype").alias("_t")).agg(F.avg(y).alias("type_mean"))
    overall_mean = train.agg(F.avg(y)).first()[0]
    scored = scored.join(type_mean, scored["vehtype"].eqNullSafe(type_mean["_t"]), "left")
    baseline = F.coalesce(F.col("type_mean"), F.lit(overall_mean))
    return scored.agg(F.count(F.lit(1)).alias("held_out"),
                      F.avg(F.abs(F.col("predicted_mpg") - y)).alias("model_mae"),
                      F.avg(F.abs(baseline - y)).alias("type_mean_mae"))


# Medians are taken over logarithms in steps of half a percent, so a group has few distinct values to keep.
LOG_STEPS = 200

# A group's pace counts from this many trips on; below it, all modes of that duration are taken together.
MIN_TRIPS = 10


def _median(values: Column) -> Column:
    """The median of positive values within half a percent: exact counts, so the same rows always give the same."""
    return F.exp(F.percentile(F.round(F.ln(values) * LOG_STEPS), 0.5) / LOG_STEPS)


def impute_trip_miles(trips: DataFrame, holdout: float = 0.2, seed: int = 17) -> DataFrame:
    """A distance for each trip that lacks one, and for those of held-out households to show how good it is.

    A distance is known when ``trpmiles`` is above 0.  The estimate is the trip's duration times the median
    pace of trips of the same mode and a similar duration; without a duration, the median distance of
    the mode, or else of all trips.  ``holdout`` is the share of households, drawn by ``seed``, whose trips
    are not learned from; their known trips have ``held_out`` true.  Without any known distance to learn
    from, the estimates are NULL.
    """
    minutes = F.when(F.col("trvl_min") > 0, F.col("trvl_min").cast("double"))
    rows = distinct_trips(trips, "trptrans", "trvl_min").select(
        "houseid", "personid", "tdtrpnum", "trpmiles", F.coalesce(F.rtrim("trptrans"), F.lit("")).alias("mode"),
        minutes.alias("minutes"), F.floor(F.log2(minutes) * 4).alias("duration"),
        F.coalesce(F.col("trpmiles") > 0, F.lit(False)).alias("known"),
        (uniform_draw(seed, F.col("houseid")) < holdout).alias("drawn"))
    learned = rows.where("known AND NOT drawn").withColumn("miles", F.col("trpmiles").cast("double"))
    pace = _median(F.col("miles") / F.col("minutes"))
    by_mode = (learned.groupBy("mode", "duration").agg(pace.alias("mode_pace"), F.count("*").alias("trips"))
               .where(F.col("trips") >= MIN_TRIPS).drop("trips"))
    by_duration = learned.groupBy("duration").agg(pace.alias("any_pace"))
    distances = learned.groupBy("mode").agg(_median(F.col("miles")).alias("mode_miles"))
    overall = learned.agg(_median(F.col("miles")).alias("any_miles"), F.max("miles").alias("greatest"))
    # Modes are codes of two characters and durations a few dozen bands, whatever the number of trips.
    scored = (rows.where("drawn OR NOT known").join(F.broadcast(by_mode), ["mode", "duration"], "left")
              .join(F.broadcast(by_duration), "duration", "left").join(F.broadcast(distances), "mode", "left")
              .crossJoin(F.broadcast(overall)))
    estimate = F.coalesce(F.col("minutes") * F.coalesce("mode_pace", "any_pace"), "mode_miles", "any_miles")
    return scored.select("houseid", "personid", "tdtrpnum", "trpmiles",
                         F.when(F.col("greatest").isNotNull(), F.least(estimate, "greatest")).alias("predicted_miles"),
                         F.col("known").alias("held_out"))


def impute_trip_miles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_trip_miles(read_table(spark, data_dir, "trips"))


def impute_vehicle_mpg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_vehicle_mpg(read_table(spark, data_dir, "vehicles"))
