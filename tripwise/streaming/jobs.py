"""Streaming jobs over a dataset folder: the trip table is streamed until it is all read.

Each job streams the folder's trip files into a fresh shared work folder, runs until
every available file is processed, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.session import fresh_work_dir
from tripwise.sources.tables import read_energy, read_table, table_path
from tripwise.streaming import trip_stream as ts


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table as a stream: all part files of its folder, or exactly its one file."""
    table = table_path(data_dir, "trips")
    schema = spark.read.parquet(table).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return ts.trip_stream(spark, table, schema)
    return ts.trip_stream(spark, data_dir, schema, file_filter=path.getName())


def stream_vehicle_daily_miles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-vehicle-daily-miles")
    ts.vehicle_daily_miles_stream(_trips(spark, data_dir), work).awaitTermination()
    return ts.read_vehicle_daily_miles(spark, work)


def stream_daily_distance_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-daily-distance")
    ts.daily_distance_stream(_trips(spark, data_dir), work).awaitTermination()
    return ts.read_daily_distance(spark, work)


def stream_household_emissions_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-household-share")
    transport = read_energy(spark, data_dir, ("energy_co2_transport",))["energy_co2_transport"]
    ts.household_share_stream(_trips(spark, data_dir), read_table(spark, data_dir, "households"),
                              read_table(spark, data_dir, "vehicles"), transport, work).awaitTermination()
    return ts.read_household_share(spark, work)


def stream_trip_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-trip-ingest")
    ts.trip_ingest_stream(_trips(spark, data_dir), work).awaitTermination()
    return ts.read_ingested_trips(spark, work)
