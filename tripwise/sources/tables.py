"""Readers of the stored survey and energy tables.

A dataset folder holds one Parquet table per name: ``households``, ``persons``,
``vehicles``, ``trips`` and the three energy files ``energy_co2_electricity``,
``energy_co2_transport`` and ``energy_generation``.  A table may be a single
``NAME.parquet`` file or a folder of part files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SURVEY_TABLES = ("households", "persons", "vehicles", "trips")
ENERGY_TABLES = ("energy_co2_electricity", "energy_co2_transport", "energy_generation")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a dataset folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a dataset folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_in_table_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with ``row_order``: its position in file order (file path, then row).

    Energy files are published in order and a later row revises an earlier one, so
    "the last row in table order" needs the stored position of each row.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(
        "*",
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("row_order"),
    )


def read_energy(spark: SparkSession, data_dir: str, names=ENERGY_TABLES) -> dict[str, DataFrame]:
    """The energy tables of a dataset folder, each with its ``row_order``."""
    return {name: read_in_table_order(spark, data_dir, name) for name in names}


def read_survey(spark: SparkSession, data_dir: str, names=SURVEY_TABLES) -> dict[str, DataFrame]:
    """The survey tables of a dataset folder."""
    return {name: read_table(spark, data_dir, name) for name in names}
