"""CSV readers of the published survey and energy files.

Survey files are comma-separated with a header; columns bind by header name, in any
order.  Energy files have six fields that bind by position, and their rows keep file
order (later rows revise earlier ones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.sources.schemas import ENERGY_FIELDS

# A null marker no published file contains, so quoted empty fields read as "" (not NULL).
_NULL_MARKER = "\u0001"


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """A survey file as text columns named by its header (lower-cased).

    Quotes are doubled inside quoted fields; a row with the wrong number of fields fails
    the read.  Unquoted blank fields read as NULL and are restored to empty text when the
    columns are bound to the declared schema.
    """
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("mode", "FAILFAST").option("nullValue", _NULL_MARKER)
          .option("enforceSchema", False).csv(path))
    return df.toDF(*[c.strip().lower() for c in df.columns])


def read_energy_csv(spark: SparkSession, path: str) -> DataFrame:
    """An energy file's six fields by position, as text, with ``row_order`` in file order.

    The header line is skipped without being read.  ``row_order`` is (file, split start,
    position within the split), which follows line order across splits.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in ENERGY_FIELDS])
    df = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
          .option("mode", "FAILFAST").csv(path))
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"))
    return df.select(F.col("msn"), F.col("yyyymm").cast("int").alias("yyyymm"), "value",
                     F.col("column_order").cast("int").alias("column_order"), "description", "unit",
                     order.alias("row_order"))
