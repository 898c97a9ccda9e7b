"""Streaming jobs over arriving trip files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwise.functions.constants import DISTANCE_THRESHOLDS
from tripwise.functions.keys import month_key, trimmed
from tripwise.operators.survey import DIGEST, distinct_vehicles, row_digest
from tripwise.functions.conversions import ratio
from tripwise.sources.schemas import SURVEY_ID_COLUMNS, SURVEY_KEYS


def trip_stream(spark: SparkSession, folder: str, schema, file_filter: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip rows of the Parquet files arriving in ``folder``, as a stream.

    ``file_filter`` (a glob such as ``"trips*.parquet"``) picks the trip files when the
    folder holds other tables too.
    """
    reader = spark.readStream.schema(schema)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_trip_stream(trips: DataFrame) -> DataFrame:
    """Trip rows with ids trimmed, each distinct row once across the whole stream.

    The state keeps each row's trip key and digest, not the row.
    """
    ids = [c for c in SURVEY_ID_COLUMNS["trips"] if c in trips.columns]
    rows = trips.withColumns({c: trimmed(c) for c in ids})
    return (rows.select("*", *row_digest(rows.columns)).dropDuplicates([*SURVEY_KEYS["trips"], *DIGEST])
            .drop(*DIGEST))


class VersionedTable:
    """A small result table that is replaced as a whole while others read it.

    Each version is a folder of its own; readers take the newest that was committed, so
    there is always one to read, also after a stop in the middle of a replacement.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, df: DataFrame, version: int) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/version={int(version)}")

    def read(self, spark: SparkSession) -> DataFrame:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/version=*/_SUCCESS")
        done = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
        newest = max((status.getPath().getParent() for status in done),
                     key=lambda p: int(p.getName().partition("=")[2]))
        return spark.read.parquet(newest.toString())


class UpdateLog:
    """Changed rows of each micro-batch, stored as ``batch_id=N`` folders of one table.

    Writing a batch replaces its own folder only, so a replayed batch is idempotent.
    ``compact`` stores the latest row of every key as a snapshot ``upto=N``; reads then
    take the newest snapshot and only the batches after it (partition pruning skips the
    rest), so a read does not grow with the number of batches.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.snapshots = f"{self.folder}_snapshots"

    def batch(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={int(batch_id)}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch(batch_id))

    def _newest_snapshot(self, spark: SparkSession, before: int | None) -> int | None:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.snapshots)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        done = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name[len("upto="):]))
        return max((upto for upto in done if before is None or upto < before), default=None)

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest snapshot, if there is one, and the batches after it.

        While batch N is handled, ``before=N`` leaves out a snapshot that an interrupted run of
        the same batch has stored.
        """
        log = spark.read.parquet(self.folder)
        upto = self._newest_snapshot(spark, before)
        if upto is not None:
            snapshot = (spark.read.parquet(f"{self.snapshots}/upto={upto}")
                        .withColumn("batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType)))
            log = snapshot.unionByName(log.where(F.col("batch_id") > upto))
        return log

    def latest(self, spark: SparkSession, key: Sequence[str], before: int | None = None) -> DataFrame:
        """The latest logged row of each key."""
        log = self.rows(spark, before)
        values = [c for c in log.columns if c not in (*key, "batch_id")]
        return (log.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
                .select(*key, "_v.*"))

    def compact(self, spark: SparkSession, key: Sequence[str], batch_id: int) -> None:
        """Store the latest row of every key up to ``batch_id`` as a snapshot."""
        self.store_snapshot(self.latest(spark, key, batch_id), batch_id)

    def store_snapshot(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` in place of all rows up to ``batch_id``."""
        df.write.mode("overwrite").parquet(f"{self.snapshots}/upto={int(batch_id)}")


def _run(query_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
         output_mode: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- vehicle daily miles ------------------------------------------------------------------

def vehicle_daily_miles_stream(trips: DataFrame, work_dir: str, available_now: bool = True,
                               processing_time: str | None = None, compact_every: int = 20) -> StreamingQuery:
    """Keep miles per household, vehicle id and trip month current as trips arrive.

    The stored result is the update log under ``work_dir/vehicle_daily_miles``, compacted
    into a snapshot every ``compact_every`` batches; read it with
    ``read_vehicle_daily_miles``.
    """
    log = UpdateLog(f"{work_dir}/vehicle_daily_miles")
    key = ["houseid", "vehid", "yyyymm"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact(batch.sparkSession, key, batch_id)

    days = (distinct_trip_stream(trips)
            .select("houseid", "vehid", month_key("tdaydate").alias("yyyymm"), "trpmiles")
            .groupBy("houseid", "vehid", "yyyymm")
            .agg(F.sum("trpmiles").alias("mpd"), F.count(F.lit(1)).alias("trips")))
    return _run(days, f"{work_dir}/checkpoints/vehicle_daily_miles", handle, "update",
                available_now, processing_time)


def read_vehicle_daily_miles(spark: SparkSession, work_dir: str) -> DataFrame:
    log = UpdateLog(f"{work_dir}/vehicle_daily_miles")
    return log.latest(spark, ["houseid", "vehid", "yyyymm"]).select("houseid", "vehid", "yyyymm", "mpd", "trips")


# --- daily distance distribution --------------------------------------------------------

# Snapshots of sums are summed again, so their type stays the same.
PERSON_MILES = "decimal(24,5)"


def daily_distance_stream(trips: DataFrame, work_dir: str,
                          thresholds: Sequence[int] = DISTANCE_THRESHOLDS,
                          available_now: bool = True, processing_time: str | None = None,
                          compact_every: int = 20) -> StreamingQuery:
    """Keep the daily distance distribution current as trips arrive.

    A micro-batch logs one row for each person with new trips: their positive miles in it.  The
    log, summed per person, gives the new version of the result table
    ``work_dir/daily_distance_distribution``.  Every ``compact_every`` batches these sums
    are stored as a snapshot, so a batch reads little more than one row per person.
    """
    from tripwise.plans.travel import distance_shares

    log = UpdateLog(f"{work_dir}/person_miles")
    result = VersionedTable(f"{work_dir}/daily_distance_distribution")
    person = ["houseid", "personid"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log.write(batch.groupBy(*person).agg(F.sum(F.when(F.col("trpmiles") > 0, F.col("trpmiles")))
                                             .cast(PERSON_MILES).alias("miles")), batch_id)
        persons = (log.rows(spark, batch_id).groupBy(*person)
                   .agg(F.sum("miles").cast(PERSON_MILES).alias("miles")))
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.store_snapshot(persons, batch_id)
        result.write(distance_shares(persons, thresholds), batch_id)

    return _run(distinct_trip_stream(trips).select(*person, "trpmiles"), f"{work_dir}/checkpoints/daily_distance",
                handle, "append", available_now, processing_time)


def read_daily_distance(spark: SparkSession, work_dir: str) -> DataFrame:
    return VersionedTable(f"{work_dir}/daily_distance_distribution").read(spark)


# --- household share of transport CO2 ------------------------------------------------------

def household_share_stream(trips: DataFrame, households: DataFrame, vehicles: DataFrame,
                           transport: DataFrame, work_dir: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep the monthly household share of transport CO2 current as trips arrive.

    Households, vehicles and the transport file are read whole.  The miles of each
    micro-batch are summed per vehicle and month before they meet the vehicle's fuel
    economy, so a vehicle with very many trips is one row in that join.  The batch's gallons
    per month are stored under its id, and a new version of the result table
    ``work_dir/household_emissions_share`` (one row per month) is made from all of them.
    """
    from tripwise.plans.emissions import household_share_from_monthly

    log = UpdateLog(f"{work_dir}/monthly_gallons")
    result = VersionedTable(f"{work_dir}/household_emissions_share")
    mpg_dir = f"{work_dir}/vehicle_mpg/{uuid.uuid4().hex}"
    (distinct_vehicles(vehicles).where(F.col("epatmpg") > 0)
     .select("houseid", "vehid", month_key("tdaydate").alias("yyyymm"), "epatmpg").write.parquet(mpg_dir))
    kept = (distinct_trip_stream(trips).where(F.col("trpmiles") > 0)
            .select("houseid", "vehid", month_key("tdaydate").alias("yyyymm"), "trpmiles"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_vehicle = (batch.groupBy("houseid", "vehid", "yyyymm")
                       .agg(F.sum("trpmiles").alias("miles"), F.count(F.lit(1)).alias("trips")))
        log.write(per_vehicle.join(spark.read.parquet(mpg_dir), ["houseid", "vehid", "yyyymm"])
                  .groupBy("yyyymm").agg(F.sum(F.col("miles") / F.col("epatmpg")).alias("gallons"),
                                         F.sum("trips").alias("trips")), batch_id)
        current = (spark.read.parquet(log.folder).groupBy("yyyymm")
                   .agg(F.sum("gallons").alias("gallons"), F.sum("trips").alias("trips")))
        result.write(household_share_from_monthly(current, households, transport), batch_id)

    return _run(kept, f"{work_dir}/checkpoints/household_share", handle, "append",
                available_now, processing_time)


def read_household_share(spark: SparkSession, work_dir: str) -> DataFrame:
    return VersionedTable(f"{work_dir}/household_emissions_share").read(spark)


# --- trip ingest -------------------------------------------------------------------------

def trip_ingest_stream(trips: DataFrame, work_dir: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append each distinct valid trip row once to ``work_dir/trips``; bad rows go to quarantine.

    A row is bad when a key part is NULL or a text value is longer than its declared
    width; quarantined rows carry the reason.  Files may arrive in any order and a
    restart resumes from the checkpoint.
    """
    from tripwise.plans.quality import width_violation_flags

    table = UpdateLog(f"{work_dir}/trips")
    quarantine = UpdateLog(f"{work_dir}/trips_quarantine")
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null key: {c}")) for c in SURVEY_KEYS["trips"]]
    reasons += [F.when(bad, F.lit(f"too wide: {c}")) for c, bad in width_violation_flags(trips, "trips")]
    checked = distinct_trip_stream(trips).withColumn(
        "reason", F.concat_ws("; ", F.filter(F.array(*reasons), lambda r: r.isNotNull())))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.write(batch.where(F.col("reason") == "").drop("reason"), batch_id)
            quarantine.write(batch.where(F.col("reason") != ""), batch_id)
        finally:
            batch.unpersist()

    return _run(checked, f"{work_dir}/checkpoints/trips", handle, "append", available_now, processing_time)


def read_ingested_trips(spark: SparkSession, work_dir: str) -> DataFrame:
    """The ingested trip table with ``repeated_key``: its key holds more than one distinct row."""
    rows = spark.read.parquet(f"{work_dir}/trips").drop("batch_id")
    key = list(SURVEY_KEYS["trips"])
    repeated = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .select(*key, (F.col("_n") > 1).alias("repeated_key")))
    return rows.join(repeated, key).select("houseid", "personid", "tdtrpnum", "vehid", "tdaydate",
                                           "trpmiles", "repeated_key")


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/trips_quarantine").drop("batch_id")


