"""Approximate nearest neighbours from balanced posting lists.

Vectors are assigned to the centroids next to them; one near a border joins several lists.  The
centroids form a graph that is small enough for every task's memory and is searched from
neighbour to neighbour.  A query reads the lists whose centroids are not much further away
than the nearest, and distances to the vectors in them are exact.  How far away they may be, and how
many lists that is at most, follows from the true neighbours of some trial queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripwise.llm.tables import Scratch
from tripwise.sources.tables import read_table

NEIGHBOURS = 10
# Centroids are fitted to a sample of this many vectors; there is one for about LIST_VECTORS
# vectors, up to MAX_CENTROIDS.  Lists longer than LIST_ROWS are split over several groups.
SAMPLE = 20_000
LIST_VECTORS = 64
MAX_CENTROIDS = 16_384
LIST_ROWS = 4_096
# A vector joins up to COPIES lists within (1 + BORDER) of its nearest centroid's distance; a
# query reads the nearest LEAST_PROBES lists in any case.
COPIES, BORDER = 4, 0.2
LEAST_PROBES = 32
# Both limits on a query's further lists leave room for this share of the neighbours of TRIALS queries.
TRIALS, FOUND = 64, 0.985
LINKS = 24


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Cluster centres of ``sample``; crowded clusters are split by moving empty or small ones there."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), count, replace=False)].copy()
    for _ in range(rounds):
        nearest = np.concatenate([squared_distances(part, centres).argmin(1)
                                  for part in np.array_split(sample, max(1, len(sample) // 2048))])
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        crowded = np.flatnonzero(sizes > 3 * len(sample) / count)
        for small, large in zip(np.argsort(sizes, kind="stable"), crowded):
            centres[small] = sample[rng.choice(np.flatnonzero(nearest == large))]
    return centres


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with links to their nearest ones, and a few to far ones as short cuts."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray, seed: int = 5) -> CentroidGraph:
        rng = np.random.default_rng(seed)
        n = len(centres)
        near = [np.argsort(squared_distances(part, centres), axis=1)[:, 1:LINKS + 1]
                for part in np.array_split(centres, max(1, n // 1024))]
        links = np.concatenate([np.concatenate(near), rng.integers(0, n, (n, 4))], axis=1)
        return cls(centres, links, rng.choice(n, min(n, 32), replace=False))

    def search(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``count`` nearest centroids of each vector: numbers and distances, nearest first.

        All vectors walk at once.  Each keeps the best centroids met so far and looks at the links
        of the nearest one it has not yet left; it stops when there is none.
        """
        rows, n = np.arange(len(vectors))[:, None], len(self.centres)
        width = min(n, max(count + 8, len(self.entries)))
        best = np.full((len(vectors), width), -1)
        dist = np.full((len(vectors), width), np.inf)
        best[:, :len(self.entries)] = self.entries
        dist[:, :len(self.entries)] = np.sqrt(squared_distances(vectors, self.centres[self.entries]))
        met = np.zeros((len(vectors), n), dtype=bool)
        met[:, self.entries] = True
        left = np.zeros((len(vectors), n), dtype=bool)
        going = np.arange(len(vectors))
        while len(going):
            waiting = np.where(left[going[:, None], best[going]] | (best[going] < 0), np.inf, dist[going])
            pick = waiting.argmin(1)
            open_ = np.isfinite(waiting[np.arange(len(going)), pick])
            going, pick = going[open_], pick[open_]
            at = best[going, pick]
            left[going, at] = True
            links = self.links[at]
            new = np.sqrt(((self.centres[links] - vectors[going][:, None]) ** 2).sum(2))
            seen = met[going[:, None], links]
            again = np.tril(links[:, :, None] == links[:, None, :], -1).any(2)
            new[seen | again] = np.inf
            met[going[:, None], links] = True
            pool, where = np.concatenate([dist[going], new], 1), np.concatenate([best[going], links], 1)
            order = np.argpartition(pool, width - 1, axis=1)[:, :width]
            dist[going], best[going] = np.take_along_axis(pool, order, 1), np.take_along_axis(where, order, 1)
        order = np.argsort(dist, axis=1)[:, :count]
        return best[rows, order], dist[rows, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assign(graph, id_column: str, count: int, reach: float, least: int = 1):
    """Rows (list, id, vector) for the ``least`` nearest lists and those at most (1 + ``reach``) times as far as the last of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                lists, dist = graph.value.search(_matrix(batch.column("vector")), count)
                last = min(least, dist.shape[1]) - 1
                near = dist <= (1 + reach) * dist[:, last:last + 1]
                rows, places = np.nonzero(np.isfinite(dist) & near)
                taken = batch.take(pa.array(rows))
                yield pa.record_batch([pa.array(lists[rows, places]), taken.column(id_column), taken.column("vector")],
                                      names=["list", id_column, "vector"])
    return run


def _true_neighbours(graph, trials: tuple[np.ndarray, np.ndarray], count: int):
    """The nearest vectors of each trial query in a partition, by all distances, and where the index keeps them.

    ``lists`` is how many lists a query must read to find the vector, and ``ratio`` how far away the
    last of them is, in distances of the query's centroid number ``LEAST_PROBES``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asked = trials
        ids = np.zeros((len(asked), 0), np.int64)
        dist, vectors = np.zeros((len(asked), 0)), np.zeros((len(asked), 0, asked.shape[1]))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                data, new_ids = _matrix(part.column("vector")), part.column("vec_id").to_numpy()
                new = np.where(new_ids == own[:, None], np.inf, np.sqrt(squared_distances(asked, data)))
                best = np.argsort(new, axis=1)[:, :count]
                ids = np.concatenate([ids, new_ids[best]], 1)
                dist = np.concatenate([dist, np.take_along_axis(new, best, 1)], 1)
                vectors = np.concatenate([vectors, data[best]], 1)
                order = np.argsort(dist, axis=1)[:, :count]
                ids, dist = np.take_along_axis(ids, order, 1), np.take_along_axis(dist, order, 1)
                vectors = np.take_along_axis(vectors, order[:, :, None], 1)
        query, place = np.nonzero(np.isfinite(dist))
        ranks, ratios = np.zeros(len(query), np.int64), np.zeros(len(query))
        if len(query):
            lists, far = graph.value.search(vectors[query, place], COPIES)
            centroids = np.sqrt(squared_distances(asked, graph.value.centres))
            own_lists = np.where(far <= (1 + BORDER) * far[:, :1], centroids[query[:, None], lists], np.inf).min(1)
            ranks = (centroids[query] <= own_lists[:, None]).sum(1)
            least = np.sort(centroids, axis=1)[:, :LEAST_PROBES][:, -1]
            ratios = own_lists / np.maximum(least[query], 1e-300)
        yield pa.record_batch([pa.array(query), pa.array(ids[query, place]), pa.array(dist[query, place]),
                               pa.array(ranks), pa.array(ratios)], names=["query", "vec_id", "score", "lists", "ratio"])
    return run


def lists_to_read(listed: DataFrame, asked: DataFrame, graph, count: int) -> tuple[int, float]:
    """How many lists a query reads at most, and how far away, in distances of centroid ``LEAST_PROBES``."""
    some = asked.select("query_id", "vector").orderBy(F.xxhash64("query_id", "vector")).limit(TRIALS).toArrow()
    if not some.num_rows:
        return LEAST_PROBES, 1.0
    trials = some.column("query_id").to_numpy(), _matrix(some.column("vector").combine_chunks())
    nearest = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    true = (listed.select("vec_id", "vector").mapInArrow(
        _true_neighbours(graph, trials, count), "query long, vec_id long, score double, lists long, ratio double")
        .withColumn("place", nearest).where(F.col("place") <= count).select("lists", "ratio").toPandas())
    if true.empty:
        return LEAST_PROBES, 1.0
    return max(LEAST_PROBES, int(np.ceil(true["lists"].quantile(FOUND)))), max(1.0, float(true["ratio"].quantile(FOUND)))


def _compare(count: int):
    """The ``count`` nearest vectors of one list for each query that reads it."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [], [], []
        if vectors.num_rows and queries.num_rows:
            ids = vectors.column("vec_id").to_numpy()
            data = _matrix(vectors.column("vector").combine_chunks())
            asked = _matrix(queries.column("vector").combine_chunks())
            for query, vector in zip(queries.column("query").to_numpy(), asked):
                dist = np.sqrt(((data - vector) ** 2).sum(1))
                order = np.lexsort((ids, dist))[:count]
                out[0].append(np.full(len(order), query))
                out[1].append(ids[order])
                out[2].append(dist[order])
        kinds = np.int64, np.int64, np.float64
        return pa.table([np.concatenate([np.zeros(0, k), *c]) for k, c in zip(kinds, out)], names=["query", "vec_id", "score"])
    return run


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector in doubles) without vectors that are null, zero or hold null or non-finite parts."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists(vector, lambda x: x != 0))
            .select("vec_id", vector.alias("vector")))


def nearest_neighbours(table: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest found rows of ``table`` (vec_id, embedding) for each row that ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance; ties go to
    the smaller ``vec_id``.  Rows with a query's own id are never its neighbours.  Of equal vectors
    only the ``count`` + 1 smallest ids can be among the nearest, so only those are listed.  All
    embeddings must have the same length.  Vectors that are null, zero or hold null or
    non-finite parts take no part; without any there are no rows.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "nearest")
    rows = usable_vectors(table).withColumn("same", F.xxhash64("vector"))
    place = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    listed = scratch.store(rows.dropDuplicates(["vec_id", "same"]).withColumn("place", place)
                           .where(F.col("place") <= count + 1).drop("place"), "listed")
    total = listed.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = listed.select("vector").orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE).toArrow()
    sample = _matrix(sample.column("vector").combine_chunks())
    centroids = int(min(MAX_CENTROIDS, len(sample), max(1, total // LIST_VECTORS)))
    graph = spark.sparkContext.broadcast(CentroidGraph.build(fit_centroids(sample, centroids)))

    postings = scratch.store(listed.select("vec_id", "vector").mapInArrow(
        _assign(graph, "vec_id", COPIES, BORDER), "list long, vec_id long, vector array<double>"), "postings")
    asked = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "same", "vector")
    most, ratio = lists_to_read(listed, asked, graph, count)
    probes = asked.groupBy(F.col("same").alias("query")).agg(F.first("vector").alias("vector")).mapInArrow(
        _assign(graph, "query", most, ratio - 1, LEAST_PROBES), "list long, query long, vector array<double>")
    parts = F.broadcast(postings.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).alias("parts")))
    postings = postings.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    probes = probes.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    found = (postings.select("list", "part", "vec_id", "vector").groupBy("list", "part")
             .cogroup(probes.select("list", "part", "query", "vector").groupBy("list", "part"))
             .applyInArrow(_compare(count + 1), "query long, vec_id long, score double"))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = (found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (asked.select("query_id", F.col("same").alias("query")).distinct().join(found, "query")
            .where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest rows of ``embeddings`` for every hundredth id."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
