"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.session import fresh_work_dir


class Scratch:
    """Tables that one run writes to a folder of its own and may drop when it needs them no more.

    Steps that read a stored table see the same rows each time, and a lost executor costs
    only its own tasks.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = fresh_work_dir(spark, name)
        self._written: dict[str, str] = {}
        self._count = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet and read back."""
        self._count += 1
        path = f"{self._folder}/{self._count:03d}-{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``store``; drops the table last stored under ``name`` afterwards."""
        old = self._written.get(name)
        table = self.store(df, name)
        if old:
            self._delete(old)
        return table

    def drop(self, *names: str) -> None:
        """Delete the tables last stored under ``names``; nothing may read them any more."""
        for name in names:
            self._delete(self._written.pop(name))

    def _delete(self, path: str) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
