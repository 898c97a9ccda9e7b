"""The history of published energy values, release by release.

Each delivery of energy files publishes every series anew, with corrections.  The stored history keeps a
row for each unbroken run of releases in which a period held one value, so that any report can be
rerun with the numbers known at an earlier release.

A new release is compared only with the last run of each period.  It writes one folder, with the last
runs and those that it replaced; a small state file then names the folder.  A stop before that leaves the
history as it was.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.values import parse_energy_value
from tripwise.plans.raw_files import Deliveries, typed
from tripwise.session import fresh_work_dir
from tripwise.sources.sinks import read_marker, write_marker
from tripwise.sources.tables import ENERGY_TABLES, read_table

STATE = "_HISTORY"
PERIOD = ("source", "msn", "yyyymm")
RUN = "revision int, value decimal(12,3), first_delivery long, last_delivery long, change decimal(13,3)"
STORED = f"source string, msn string, yyyymm int, {RUN}, part string, replaced boolean"


def released_values(deliveries: Deliveries) -> DataFrame:
    """``delivery``, ``source``, ``msn``, ``yyyymm`` and ``value`` of the energy files; the last line of a period counts."""
    rows = reduce(DataFrame.unionByName, [deliveries.texts(table).select(
        "delivery", "line_id", F.lit(table).alias("source"), F.rtrim("msn").alias("msn"),
        typed(F.col("yyyymm"), "int")[0].alias("yyyymm"), parse_energy_value("value").alias("value"))
        for table in ENERGY_TABLES if any(t == table for _, t in deliveries.columns)])
    return (rows.where("yyyymm IS NOT NULL").groupBy("delivery", *PERIOD)
            .agg(F.max_by("value", "line_id").alias("value")))


class ReleaseHistory:
    """The runs of equal values stored in a folder, to which releases are added in rising order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        stored = read_marker(spark, f"{self.folder}/{STATE}")
        self.state = json.loads(stored) if stored else {"releases": {}, "parts": []}

    def releases(self, source: str) -> list[int]:
        """The numbers of the releases of one energy table."""
        return self.state["releases"].get(source, [])

    def _newest(self) -> int | None:
        return max((numbers[-1] for numbers in self.state["releases"].values()), default=None)

    def _stored(self) -> DataFrame:
        if not self.state["parts"]:
            return self.spark.createDataFrame([], STORED)
        parts = self.state["parts"]
        stored = (self.spark.read.schema(STORED).option("basePath", self.folder)
                  .parquet(*[f"{self.folder}/part={part}" for part in parts]))
        return stored.where(F.col("replaced") | (F.col("part") == parts[-1]))

    def runs(self) -> DataFrame:
        """One row per period and run: its number, value, first and last release, and change from the run before.

        ``last_delivery`` is NULL while the value still holds in the newest release of its table.
        """
        return self._stored().select(*PERIOD, "revision", "value", "first_delivery", "last_delivery", "change")

    def as_of(self, delivery: int) -> DataFrame:
        """``source``, ``msn``, ``yyyymm`` and ``value`` as published in release ``delivery``."""
        # An open run lasts to the newest release of its table, and no further.
        held = F.col("source").isin([s for s, numbers in self.state["releases"].items() if delivery in numbers])
        return self.runs().where(held & (F.col("first_delivery") <= delivery) & (
            F.col("last_delivery").isNull() | (F.col("last_delivery") >= delivery))).select(*PERIOD, "value")

    def add(self, delivery: int, sources: list[str], values: DataFrame) -> None:
        """Add the ``values`` (source, msn, yyyymm, value) that release ``delivery`` published for the tables ``sources``.

        A period that the release lacks ends its run.  Tables without files in the release stay as they are.
        """
        newest = self._newest()
        if newest is not None and delivery <= newest:
            raise ValueError(f"release {delivery} does not follow release {newest}")
        before = {source: self.releases(source)[-1] for source in sources if self.releases(source)}
        last = self._stored().where(~F.col("replaced")).select(*PERIOD, F.struct(
            "revision", "value", "first_delivery", "last_delivery", "change").alias("run"))
        both = last.join(values.select(*PERIOD, F.struct("value").alias("now")), list(PERIOD), "full_outer")
        part = f"{delivery}-{uuid.uuid4().hex}"
        (both.select(*PERIOD, F.inline(_next_runs(delivery, before)))
         .write.partitionBy("replaced").parquet(f"{self.folder}/part={part}"))
        releases = self.state["releases"] | {source: [*self.releases(source), delivery] for source in sources}
        self.state = {"releases": releases, "parts": [*self.state["parts"], part]}
        write_marker(self.spark, f"{self.folder}/{STATE}", json.dumps(self.state))


def _next_runs(delivery: int, before: dict[str, int]) -> Column:
    """The runs that follow from the last ``run`` of a period and the value ``now`` of a release, either may be NULL.

    ``before`` has the release that came before this one, for each table that it publishes again.
    """
    run, now = F.col("run"), F.col("now")
    previous = F.coalesce(*[F.when(F.col("source") == source, F.lit(n)) for source, n in before.items()], F.lit(None)).cast("long")

    def row(replaced: bool, revision: Column, value: Column, first: Column, last: Column, change: Column) -> Column:
        return F.struct(revision.cast("int").alias("revision"), value.alias("value"), first.cast("long").alias("first_delivery"),
                        last.cast("long").alias("last_delivery"), change.cast("decimal(13,3)").alias("change"),
                        F.lit(replaced).alias("replaced"))

    def held(replaced: bool, last: Column) -> Column:
        return row(replaced, run["revision"], run["value"], run["first_delivery"], last, run["change"])

    ended = F.coalesce(run["last_delivery"], previous)
    started = row(False, F.coalesce(run["revision"], F.lit(0)) + 1, now["value"], F.lit(delivery), F.lit(None),
                  now["value"] - run["value"])
    goes_on = run["last_delivery"].isNull() & run["value"].eqNullSafe(now["value"])
    return (F.when(now.isNull(), F.array(held(False, ended)))
            .when(run.isNull(), F.array(started))
            .when(goes_on, F.array(held(False, run["last_delivery"])))
            .otherwise(F.array(held(True, ended), started)))


def add_releases(lines: DataFrame, folder: str) -> ReleaseHistory:
    """Add the energy files in a table of raw lines to the history in ``folder``, by delivery number.

    Deliveries that the history already holds are passed over, so a run that stopped can be repeated.
    """
    history = ReleaseHistory(lines.sparkSession, folder)
    deliveries = Deliveries(lines.where(F.col("table_name").isin(*ENERGY_TABLES)))
    for number in deliveries.numbers():
        sources = sorted(table for delivery, table in deliveries.columns if delivery == number)
        if not all(number in history.releases(source) for source in sources):
            history.add(number, sources, released_values(deliveries).where(F.col("delivery") == number))
    return history


def energy_release_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the deliveries in the ``raw_files`` table of a dataset folder, stored in a fresh shared folder."""
    return add_releases(read_table(spark, data_dir, "raw_files"), fresh_work_dir(spark, "energy-history")).runs()
