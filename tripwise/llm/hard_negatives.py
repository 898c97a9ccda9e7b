"""Hard negatives for contrastive training: near vectors of another label, by exact integer scores.

Vectors are quantised to integers and scored by inner product with the method of the Four
Russians.  For each anchor and each group of eight dimensions, a table holds the sums of all 256
subsets of the anchor's components there.  A candidate is split into bit planes; eight
dimensions of one plane are one byte, and that byte picks the table entry which the plane adds
to the score.  Looking up all bytes, plane by plane with a doubling in between, gives the exact
inner product without a multiplication per dimension.

Anchors go to the tasks in blocks of bounded size, so the table of candidates is read twice a block
and never shuffled; a task keeps only the best few rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripwise.llm.tables import Scratch

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative scores from this percentage of the positive's score up to all of it.
PERCENT = 80
# Anchors sent to the tasks at once, anchors whose tables are held at once, and candidates scored at once.
ANCHORS, TABLES, ROWS = 16_384, 256, 4_096
LOOKUPS = 512

LOWEST = np.iinfo(np.int64).min
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, byte, anchor): the sum of the components that the byte's bits select in the group."""
    count, width = anchors.shape
    groups = np.zeros((count, -(-width // 8) * 8), anchors.dtype)
    groups[:, :width] = anchors
    groups = groups.reshape(count, -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 1, count), anchors.dtype)
    for place in range(7, -1, -1):
        sums = np.concatenate([sums, sums + groups[:, place, None]], axis=1)
    return sums


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """(plane, vector, group): the two's complement bits of ``vectors``, eight dimensions a byte."""
    return np.stack([np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1) for bit in range(bits)])


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(vector, anchor): exact inner products from subset sums and bit planes."""
    out = np.zeros((planes.shape[1], tables.shape[2]), tables.dtype)
    for begin in range(0, len(out), LOOKUPS):
        total = out[begin:begin + LOOKUPS]
        part = np.empty_like(total)
        for plane in range(len(planes) - 1, -1, -1):
            total += total
            for group, places in enumerate(planes[plane, begin:begin + LOOKUPS].T):
                np.take(tables[group], places, axis=0, out=part, mode="clip")
                if plane == len(planes) - 1:
                    total -= part
                else:
                    total += part
    return out


@dataclass(frozen=True)
class Anchors:
    """A block of anchors; with ``lowest`` and ``highest``, the scores wanted for each of their positives."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    bits: int
    positive_ids: np.ndarray | None = None
    lowest: np.ndarray | None = None
    highest: np.ndarray | None = None


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, filled up to ``width`` with zeros."""
    lists = column.combine_chunks()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return out


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches in tables of about ``ROWS`` rows."""
    waiting: list[pa.RecordBatch] = []
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            waiting.append(whole.slice(at, ROWS))
            if sum(b.num_rows for b in waiting) >= ROWS:
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _merge(best: list[np.ndarray], rows: slice, found: np.ndarray, ids: np.ndarray) -> None:
    """Take the highest of ``found`` (anchor, vector) into ``best`` (scores, ids), ties to smaller ids.

    ``ids`` are in ascending order, so a score and a place in one number put rows in order.
    """
    keep, count = best[0].shape[1], len(ids)
    keys = np.where(found == LOWEST, LOWEST, found * count + np.arange(count - 1, -1, -1))
    if count > keep:
        keys = np.partition(keys, count - keep, axis=1)[:, count - keep:]
    place = count - 1 - keys % count
    all_scores = np.concatenate([best[0][rows], np.where(keys == LOWEST, LOWEST, keys // count)], axis=1)
    all_ids = np.concatenate([best[1][rows], ids[place]], axis=1)
    order = np.lexsort((all_ids, -all_scores.astype(np.float64), all_scores == LOWEST), axis=1)[:, :keep]
    best[0][rows] = np.take_along_axis(all_scores, order, 1)
    best[1][rows] = np.take_along_axis(all_ids, order, 1)


def _search(block, keep: int):
    """The ``keep`` best rows of a task for each anchor, or for each anchor and positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = block.value
        negatives = anchors.lowest is not None
        slots = anchors.lowest.shape[1] if negatives else 1
        best = [[np.full((len(anchors.ids), keep), LOWEST), np.zeros((len(anchors.ids), keep), np.int64)]
                for _ in range(slots)]
        for table in _gathered(batches):
            table = table.sort_by("vec_id")
            ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
            planes = bit_planes(_matrix(table["vector"], anchors.vectors.shape[1]), anchors.bits)
            for begin in range(0, len(anchors.ids), TABLES):
                rows = slice(begin, begin + TABLES)
                found = np.ascontiguousarray(scores(subset_sums(anchors.vectors[rows]), planes).T).astype(np.int64)
                same = anchors.labels[rows, None] == labels
                if not negatives:
                    other = same & (anchors.ids[rows, None] != ids)
                    _merge(best[0], rows, np.where(other, found, LOWEST), ids)
                for slot in range(slots if negatives else 0):
                    fits = ((found >= anchors.lowest[rows, slot, None]) & (found <= anchors.highest[rows, slot, None]))
                    _merge(best[slot], rows, np.where(fits & ~same, found, LOWEST), ids)
        for slot, (score, ids) in enumerate(best):
            anchor, place = np.nonzero(score != LOWEST)
            yield pa.record_batch([
                pa.array(anchors.ids[anchor]),
                pa.array(anchors.positive_ids[anchor, slot]) if negatives else pa.nulls(len(anchor), pa.int64()),
                pa.array(anchors.highest[anchor, slot]) if negatives else pa.nulls(len(anchor), pa.int64()),
                pa.array(ids[anchor, place]), pa.array(score[anchor, place]),
            ], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores of each group with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def quantised(table: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector, anchor) with each component x as the integer floor(scale * x).

    Rows with a NULL id, label or vector, or with a NULL or non-finite component are left out.
    Of rows that share an id, the one with the smallest label, then the smallest vector stays.
    """
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                    F.struct(F.col("label").cast("long").alias("label"),
                             F.transform(vector, lambda x: F.floor(x * scale)).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
            .select("vec_id", "row.label", "row.vector", "anchor"))


def mine_hard_negatives(table: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, percent: int = PERCENT) -> DataFrame:
    """Hard negatives for each row of ``table`` (vec_id, embedding, label) that ``is_anchor``.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores.  For
    each of them, its negatives are the first ``negatives`` rows of other labels that score at most
    as high and at least ``percent`` % of that.  Ties go to the smaller ``vec_id``.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    ``quantised`` says which rows take part.  Missing components of shorter vectors count as 0.
    An anchor without positives, or a positive without negatives, has no row; other columns are
    ignored.  Components so large that scores need over 50 bits raise a ValueError.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    rows = scratch.store(quantised(table, is_anchor, scale), "vectors")
    size = rows.agg(F.max(F.size("vector")).alias("width"), F.max(F.array_max("vector")).alias("high"),
                    F.min(F.array_min("vector")).alias("low"), F.count_if("anchor").alias("anchors")).first()
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")
    if not size["anchors"]:
        return result
    width, largest = max(size["width"], 1), max(abs(size["high"] or 0), abs(size["low"] or 0)) + 1
    if width * largest ** 2 >= 1 << 50:
        raise ValueError(f"components up to {largest} are too large for exact scores")
    kind = np.int32 if width * largest ** 2 < 1 << 31 else np.int64
    blocks = -(-size["anchors"] // ANCHORS)
    found = []
    for number in range(blocks):
        chosen = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)).toArrow()
        if not chosen.num_rows:
            continue
        chosen = chosen.sort_by("vec_id")
        anchors = Anchors(chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(),
                          _matrix(chosen["vector"], width).astype(kind), largest.bit_length() + 1)
        near = _first(rows.mapInArrow(_search(spark.sparkContext.broadcast(anchors), positives), FOUND),
                      ["anchor_id"], positives)
        wanted = _with_positives(anchors, near.toArrow(), positives, percent)
        hard = _first(rows.mapInArrow(_search(spark.sparkContext.broadcast(wanted), negatives), FOUND),
                      ["anchor_id", "positive_id"], negatives)
        found.append(scratch.store(hard.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                               "positive_score", F.col("score").alias("negative_score")), "found"))
    return reduce(DataFrame.union, found, result)


def _with_positives(anchors: Anchors, near: pa.Table, positives: int, percent: int) -> Anchors:
    """``anchors`` with the scores that negatives of each positive may have; an empty range where there is none."""
    shape = len(anchors.ids), positives
    ids, lowest, highest = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.full(shape, -1)
    at = np.searchsorted(anchors.ids, near["anchor_id"].to_numpy()), near["rank"].to_numpy() - 1
    score = near["score"].to_numpy()
    ids[at], highest[at], lowest[at] = near["vec_id"].to_numpy(), score, -(-score * percent // 100)
    return Anchors(anchors.ids, anchors.labels, anchors.vectors, anchors.bits, ids, lowest, highest)
