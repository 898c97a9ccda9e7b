"""Reproducible shuffle of a table into shards, computed row by row.

Rows are numbered from 0 without gaps.  A keyed Feistel network permutes the numbers; where a
result falls outside the table, the network is applied again until it falls inside (cycle
walking).  A row's new number gives its shard and its slot there, so anyone who knows the key
and the row count can compute where a row went, and back.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripwise.llm.tables import Scratch
from tripwise.sources.tables import read_table

SHARDS = 40
KEY = 20_240
ROUNDS = 4


def _state(left: Column, right: Column) -> Column:
    return F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))


def permute(number: Column, count: int, key: int = KEY) -> Column:
    """``number`` in 0..count-1 mapped to another such number, one to one.

    The network works on pairs (left, right) of a grid that holds at most one row more than
    needed, so that few numbers fall outside.  A walk never meets one of those twice, which
    bounds its length for small tables; for large ones, sixteen steps outside in a row do not
    happen (probability below 1e-24 for any row), and the expression fails if they do.
    """
    if count <= 1:
        return number.cast("long")
    width = math.isqrt(count - 1) + 1
    height = -(-count // width)
    outside = width * height - count

    def one_round(pair: Column, i: Column) -> Column:
        left = F.pmod(pair["left"] + F.pmod(F.xxhash64(pair["right"], i, F.lit(key)), F.lit(width)), F.lit(width))
        moved = _state(left, pair["right"])
        return F.transform(F.array(moved), lambda p: _state(
            p["left"], F.pmod(p["right"] + F.pmod(F.xxhash64(p["left"], i, F.lit(~key)), F.lit(height)),
                              F.lit(height))))[0]

    def walk(at: Column, step: Column) -> Column:
        through = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)),
                              _state(at % width, F.floor(at / width)), one_round,
                              lambda pair: pair["right"] * width + pair["left"])
        return F.when((step > 0) & (at < count), at).otherwise(through)

    walked = F.aggregate(F.sequence(F.lit(0), F.lit(min(outside, 16))), number.cast("long"), walk)
    return F.when(walked < count, walked).otherwise(F.raise_error(F.lit("permutation left the table")).cast("long"))


def numbered(rows: DataFrame, order: list[str | Column], scratch: Scratch) -> DataFrame:
    """Each row as ``document``, with ``row_number``: its place, from 0, in the order of ``order``.

    Rows are sorted by range, so no task holds more than its part; equal rows can part
    company anywhere.
    """
    keys = [f"order_{i}" for i in range(len(order))]
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("document"), *[
        (F.col(c) if isinstance(c, str) else c).alias(key) for c, key in zip(order, keys)])
    ranged = scratch.store(keyed.repartitionByRange(*keys, F.monotonically_increasing_id())
                           .withColumn("part", F.spark_partition_id()), "ranged")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*keys))
    return (ranged.withColumn("place", place).join(F.broadcast(parts), "part")
            .select("document", (F.col("first") + F.col("place") - 1).alias("row_number")))


def shuffled_into_shards(rows: DataFrame, order: list[str | Column], shards: int = SHARDS, key: int = KEY) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Shard sizes differ by one row at most.  The result depends only on the rows, ``order`` and
    the key; rows equal in everything they are ordered by are interchangeable.  NULLs sort first.
    Samples of what rows are ordered by go to the driver, so order by a hash of long texts.  Input
    columns with the name of one of the three new ones are replaced.
    """
    table = numbered(rows, order, Scratch(rows.sparkSession, "shards"))
    target = permute(F.col("row_number"), table.count(), key)
    kept = [F.col("document")[c].alias(c) for c in rows.columns if c.lower() not in ("row_number", "shard", "slot")]
    return table.withColumn("target", target).select(
        *kept, "row_number", (F.col("target") % shards).cast("int").alias("shard"),
        F.floor(F.col("target") / shards).alias("slot"))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of the ``documents`` table, in 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_into_shards(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
