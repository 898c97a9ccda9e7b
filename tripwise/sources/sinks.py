"""Writing stored tables with all-or-nothing checks and resumable runs.

Spark commits each table on its own, so a group of tables (the four survey tables, the
energy tables, the report tables) is written with a run manifest:

* ``mode="errorifexists"`` (default) refuses to start when any target table exists,
  unless the folder holds an unfinished run of the same group, which is resumed.
* ``mode="overwrite"`` starts a new run that replaces the targets.
* The manifest names the run and the tables it has written so far.  A rerun after a stop,
  in either kind of run, writes only the others.
* The manifest also holds a fingerprint of the input files.  If they have changed since,
  the unfinished run is not resumed, so that tables of different inputs never mix.

A group is finished when its ``_COMPLETE`` marker names the run of the manifest.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_RUN_STARTED"
COMPLETE = "_COMPLETE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a marker file; empty when there is none."""
    if not path_exists(spark, path):
        return ""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def input_fingerprint(inputs: Iterable[DataFrame]) -> str:
    """Changes when the files behind ``inputs`` are others or were written anew; other tables do not count.

    Sizes and times of change come from listing the files, which Spark distributes; none is opened.
    """
    inputs = list(inputs)
    files = sorted({unquote(f) for df in inputs for f in df.inputFiles()})
    if not files:
        return ""
    found = inputs[0].sparkSession.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    sums = found.agg(F.count("*"), *[F.sum(F.xxhash64(F.lit(salt), *found.columns).cast("decimal(38,0)"))
                                     for salt in (1, 2)]).first()
    return hashlib.sha256(str(tuple(sums)).encode()).hexdigest()


class TableGroupWriter:
    """Writes a named group of tables under one folder, all-or-nothing per run.

    ``prepare()`` checks the targets before anything is written and returns the
    names that still need writing; ``write(name, df)`` commits one table;
    ``finish()`` marks the group complete.
    """

    def __init__(self, spark: SparkSession, target_dir: str, names, mode: str = "errorifexists",
                 inputs: Iterable[DataFrame] = ()):
        if mode not in ("errorifexists", "overwrite"):
            raise ValueError("mode must be 'errorifexists' or 'overwrite'")
        self.spark = spark
        self.target_dir = target_dir.rstrip("/")
        self.names = list(names)
        self.mode = mode
        self.resuming = False
        self.run = {"run": uuid.uuid4().hex, "inputs": input_fingerprint(inputs), "written": []}

    def table_dir(self, name: str) -> str:
        return f"{self.target_dir}/{name}"

    def prepare(self) -> list[str]:
        spark = self.spark
        earlier = json.loads(read_marker(spark, f"{self.target_dir}/{MANIFEST}") or "null")
        complete = read_marker(spark, f"{self.target_dir}/{COMPLETE}")
        existing = [n for n in self.names if path_exists(spark, self.table_dir(n))]
        if earlier and earlier["run"] != complete:
            if earlier["inputs"] == self.run["inputs"]:
                self.resuming, self.run = True, earlier
            elif self.mode != "overwrite":
                raise ValueError(f"the inputs of the unfinished run in {self.target_dir} have changed; "
                                 "pass mode='overwrite' to start anew")
        elif existing and self.mode != "overwrite":
            raise FileExistsError(f"target tables already exist in {self.target_dir}: {existing}; "
                                  "pass mode='overwrite' to replace them")
        self._note()
        return [n for n in self.names if n not in self.run["written"]]

    def _note(self) -> None:
        write_marker(self.spark, f"{self.target_dir}/{MANIFEST}", json.dumps(self.run))

    def write(self, name: str, df: DataFrame, partition_by=None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_dir(name))
        self.run["written"].append(name)
        self._note()

    def finish(self) -> None:
        write_marker(self.spark, f"{self.target_dir}/{COMPLETE}", self.run["run"])
