"""Near-duplicate documents by MinHash: signatures, bands, verified links and connected components.

* **Signatures.**  A document is the set of its word shingles.  Each of 200 universal hash functions
  keeps the least hash of the set; two sets agree on it with the probability of their similarity.
* **Bands.**  Five minima form a band.  Sets that share any of the 40 bands are candidates; a pair
  at a similarity of exactly 0.8 misses all of them with a probability of 2e-7.
* **Links.**  A candidate pair whose signatures agree too seldom is dropped.  The others are confirmed on
  their full sets.  First, all sets of a band are compared with up to three of them.  Where that leaves a
  band in several components, sets with too many shingles of their own leave it, as they have no
  neighbour.  The rest are measured against the set that shares most with others, and only pairs whose
  differences from it overlap enough are compared.  So no link between components is lost, while
  a large group of copies never meets itself pair by pair.
* **Components** come from alternating large-star and small-star steps.

Equal sets are one node from the start, so exact copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.components import connected_components
from tripwise.llm.jaccard_join import shingle_sets
from tripwise.llm.tables import Scratch
from tripwise.llm.text import list_column, mix
from tripwise.sources.tables import read_table

WORDS = 2
PERCENT = 80
BANDS, BAND_ROWS = 40, 5
MINIMA = BANDS * BAND_ROWS
# Shingles hashed at once.
BLOCK = 1 << 18
# A set's number, with these bits flipped, is compared to choose the sets that others of a band are compared with.
CENTRES = (0, -1, 0x2AAAAAAAAAAAAAAA)
# Where a set differs from another is kept as a mask of this many 64-bit words.
MASK = 8
MASKS = [f"mask_{i}" for i in range(MASK)]

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(1001, MINIMA + 1001, dtype=np.uint64)).astype(np.uint32)
_BAND_STEPS = mix(np.arange(2001, MINIMA + 2001, dtype=np.uint64)) | np.uint64(1)


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set of shingles."""
    return int(mix(mix(shingles).sum(keepdims=True) ^ np.uint64(len(shingles)))[0].astype(np.int64))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """(set, function): the least value of each universal hash function over each set; no set is empty."""
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0, *(len(s) for s in sets[:-1])])
    return np.stack([np.minimum.reduceat(shingles * factor + shift, begins)
                     for factor, shift in zip(_FACTORS, _SHIFTS)], axis=1)


def _in_blocks(sets: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    block: list[np.ndarray] = []
    size = 0
    for one in sets:
        block.append(one)
        size += len(one)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _sign(words: int):
    """Per document: size and number of its set, the bands, and the last byte of each minimum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in _in_blocks(shingle_sets(batch.column("text"), words)):
                filled = [s for s in sets if len(s)]
                least = minima(filled) if filled else np.zeros((0, MINIMA), np.uint32)
                bands = mix((least * _BAND_STEPS).reshape(-1, BANDS, BAND_ROWS).sum(axis=2)).view(np.int64)
                has = np.array([len(s) > 0 for s in sets])
                prints = iter(least.astype(np.uint8))
                yield pa.record_batch([
                    batch.column("doc_id").slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_number(s) if len(s) else None for s in sets], pa.int64()),
                    list_column(bands.ravel(), (has * BANDS).tolist(), pa.int64()),
                    pa.array([next(prints).tobytes() if h else None for h in has], pa.binary()),
                ], names=["doc_id", "n_shingles", "node", "bands", "print"])
                row += len(sets)
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in _in_blocks(shingle_sets(batch.column("text"), words)):
                yield pa.record_batch([pa.array([set_number(s) for s in sets], pa.int64()),
                                       list_column(np.concatenate(sets).view(np.int64), [len(s) for s in sets],
                                                   pa.int64())], names=["node", "shingles"])
    return run


def _agreeing(least: int):
    """Pairs whose signatures agree in ``least`` places or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, MINIMA)
                    for c in ("print_a", "print_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))
    return run


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links among ``pairs`` (a, b): first by sizes and signatures, then on the full sets."""
    sides = [nodes.select(F.col("node").alias(s), F.col("size").alias(f"size_{s}"), F.col("print").alias(f"print_{s}"))
             for s in "ab"]
    share = percent / 100
    least = math.floor(MINIMA * share - 5.5 * math.sqrt(MINIMA * share * (1 - share)))
    likely = (pairs.join(sides[0], "a").join(sides[1], "b")
              .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
              .select("a", "b", "print_a", "print_b").mapInArrow(_agreeing(least), "a long, b long"))
    full = [sets.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"]
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(full[0], "a").join(full[1], "b")
            .withColumn("both", both)
            .where(F.col("both") * 100 >= (F.size("set_a") + F.size("set_b") - F.col("both")) * percent)
            .select("a", "b"))


def _pairs(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near-duplicates that each row of ``documents`` belongs to.

    Two documents are linked when their sets of distinct ``words``-word shingles A and B satisfy
    ``100 * |A & B| >= percent * |A | B|``.  Returns one row per input row: ``doc_id``, ``n_shingles``
    (size of its set), ``component_id`` (smallest ``doc_id`` reachable over links, its own included) and
    ``kept`` (whether the document names its group).

    NULL and wordless texts are linked with nothing.  Repeated rows come back repeated.  A NULL ``doc_id``
    never names a group unless nothing else in it has an id, and is then kept.  Other columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    signed = scratch.store(docs.mapInArrow(
        _sign(words), "doc_id long, n_shingles long, node long, bands array<long>, print binary"), "signatures")
    nodes = scratch.store(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("print").alias("print")), "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    centres = [F.min(F.col("node").bitwiseXOR(F.lit(c))).bitwiseXOR(F.lit(c)) for c in CENTRES]
    bands = (members.groupBy("band").agg(F.count("*").alias("sets"), F.array_distinct(F.array(*centres)).alias("centres"))
             .where("sets > 1"))
    members = scratch.store(members.join(bands, "band"), "members")
    sets = scratch.store(_sets_of(docs, nodes.join(members.select("node"), "node", "left_semi"), words), "sets")

    stars = members.select("node", F.explode("centres").alias("centre")).where("node != centre")
    links = scratch.store(_confirmed(stars.select(*_pairs("node", "centre")).distinct(), nodes, sets, percent), "stars")
    groups = connected_components(links, scratch)
    # Only a band with more sets than its centres and one more holds pairs that were not compared.
    left = members.where(F.col("sets") > F.size("centres") + 1).select("band", "node")
    left = scratch.store(_able(_divided(left, groups), sets, percent), "left")
    left = left.join(left.groupBy("band").agg(F.max_by("node", F.col("shared") / F.col("size")).alias("centre")), "band")
    measured = scratch.store(_differences(left.select("node", "centre").distinct(), sets), "differences")
    links = measured.where((F.col("node") != F.col("centre")) & _near("differing", "sizes", percent))
    groups = connected_components(_links(groups).union(links.select("node", "centre")), scratch)
    left = scratch.store(_divided(left.drop("root"), groups).join(measured.drop("sizes"), ["node", "centre"]), "strays")
    links = scratch.store(_confirmed(_apart(_outside_largest(left), left, percent), nodes, sets, percent), "last")
    groups = connected_components(_links(groups).union(links), scratch)

    named = (nodes.select("node", "least_id").join(groups, "node", "left")
             .select("node", "least_id", F.coalesce("root", "node").alias("root")))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(names, "root").select("node", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def _links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _divided(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` of bands that hold several groups, with the ``root`` of each one's group."""
    placed = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return placed.join(several.select("band"), "band", "left_semi")


def _able(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``members`` that share enough shingles with others of them to have a neighbour there.

    Two neighbours have at least ``percent`` % of the larger set in common, so a set with more shingles of its
    own than that leaves has none.  Adds ``size`` and ``shared``, the shingles that occur in other sets.
    """
    parts = sets.join(members.select("node"), "node", "left_semi").select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = parts.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1").select("shingle")
    shared = (parts.join(common, "shingle").groupBy("node", "size").agg(F.count("*").alias("shared"))
              .where(F.col("shared") * 100 >= F.col("size") * percent))
    return members.join(shared, "node")


def _near(differing: str, sizes: str, percent: int) -> Column:
    """Whether two sets are similar enough, given their symmetric difference and the sum of their sizes."""
    return F.expr(f"({differing}) * {100 + percent} <= ({sizes}) * {100 - percent}")


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (node, centre) with the sum of their sizes and the size of their symmetric difference.

    The difference is kept as a bit mask as well; ``hidden`` of its shingles share a bit with another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing, masks = [], np.zeros((batch.num_rows, 64 * MASK), np.uint8)
            for row, (a, b) in enumerate(zip(batch.column("shingles"), batch.column("centre_shingles"))):
                own = np.setxor1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True)
                masks[row, own % (64 * MASK)] = 1
                differing.append(len(own))
            words = np.packbits(masks, axis=1).view(np.int64)
            hidden = np.array(differing, np.int64) - masks.sum(axis=1, dtype=np.int64)
            sizes = [len(a) + len(b) for a, b in zip(batch.column("shingles"), batch.column("centre_shingles"))]
            yield pa.record_batch([batch.column("node"), batch.column("centre"), pa.array(sizes, pa.int64()),
                                   pa.array(differing, pa.int64()), pa.array(hidden),
                                   *(pa.array(np.ascontiguousarray(w)) for w in words.T)],
                                  names=["node", "centre", "sizes", "differing", "hidden", *MASKS])
    centres = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("centre_shingles"))
    return pairs.join(sets, "node").join(centres, "centre").mapInArrow(
        run, ", ".join(f"{c} long" for c in ("node", "centre", "sizes", "differing", "hidden", *MASKS)))


def _apart(some: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``some`` and ``members`` of a band that are of different groups and may be neighbours.

    Sets x and y differ from each other where just one of them differs from the band's centre.  Their
    masks bound how many differences they can have in common, and so how similar they can be.
    """
    others = members.select("band", *[F.col(c).alias(f"other_{c}") for c in
                                      ("node", "root", "size", "differing", "hidden", *MASKS)])
    common = " + ".join(f"bit_count({m} & other_{m})" for m in MASKS) + " + least(hidden, other_hidden)"
    enough = _near(f"differing + other_differing - 2 * ({common})", "size + other_size", percent)
    return some.join(others, "band").where((F.col("root") != F.col("other_root")) & enough).select(
        *_pairs("node", "other_node")).distinct()


def _outside_largest(members: DataFrame) -> DataFrame:
    """The ``members`` (band, node, root) that are not in the largest group of their band."""
    largest = (members.groupBy("band", "root").agg(F.count("*").alias("sets"))
               .groupBy("band").agg(F.max_by("root", "sets").alias("largest")))
    return members.join(largest, "band").where("root != largest").drop("largest")


def _sets_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of ``nodes``, from the text of the document with each one's smallest id."""
    wanted = nodes.select(F.col("least_id").alias("wanted")).distinct()
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").where("text is not null")
    return (texts.mapInArrow(_full_sets(words), "node long, shingles array<long>")
            .join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"]))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates of the ``documents`` table: 2-word shingles, similarity 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
