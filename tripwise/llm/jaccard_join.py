"""Exact similarity join of documents under the Jaccard distance of their word n-grams.

Jaccard distance is a metric, and the join uses it as one:

* **Pivots and regions.**  Every n-gram is a pivot; pivots are ordered by hash.  A document
  lies nearest the pivots it contains, and its regions are those of the first of them.
* **Windows.**  Two documents within distance ``r`` of each other miss few of each other's
  n-grams, so a document is copied to as many regions as it takes for any neighbour to share
  several of them.  Documents that share fewer have no neighbour and leave the join.  For the
  rest, pivots are ordered anew, rarest first, which splits the crowded regions.
* **Recursion.**  In each region some documents become centres and their exact distance to the
  others is measured.  By the triangle inequality, documents whose distances to a centre
  differ by more than ``r`` cannot be neighbours.  The components of all links found so far
  are worked out after each pass, and documents of one component need no further comparison.
  What is left of a region is joined again around eight times as many new centres, until
  nothing is left.
* **Links.**  Neighbours always share a component, so each set's links are counted afterwards
  among the members of its component, block by block; only the counts leave a block.

Equal n-gram sets are joined as one node from the start, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripwise.llm.components import connected_components
from tripwise.llm.tables import Scratch
from tripwise.llm.text import NOT_SPACE, find_words, hash_words, list_column, mix, text_blocks
from tripwise.sources.tables import read_table

WORDS = 5
PERCENT = 80
# Up to this many representatives (16 bytes each) are sent to every task that looks for their
# texts; more are found with a shuffled join.
BROADCAST_ROWS = 1_000_000

# Regions before each of its own that a document remembers, so that a pair seldom meets twice.
REMEMBERED = 8

# A block of a component has about this many sets, and n-grams in them, at most.
BLOCK_SETS = 1_000
BLOCK_GRAMS = 1_000_000
# Columns of the table of sets by n-grams that are multiplied at once.
COLUMNS = 2_048

_STEPS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams.

    A text of fewer words has its whole sequence as one n-gram; without words, none.
    """
    for block in text_blocks(column):
        found = find_words(block, NOT_SPACE)
        hashes = hash_words(block.data, found)
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for i in range(words if len(rolled) else 0):
            rolled += hashes[i:i + len(rolled)] * _STEPS[i]
        rolled = mix(rolled)
        for begin, end in zip(found.bounds[:-1], found.bounds[1:]):
            count = end - begin
            if count >= words:
                grams = np.sort(rolled[begin:end - words + 1])
                yield grams[np.append(True, grams[1:] != grams[:-1])]
            elif count:
                terms = np.append(hashes[begin:end] * _STEPS[:count], _STEPS[count + words])
                yield mix(terms.sum(keepdims=True))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _set_key(grams: np.ndarray) -> int | None:
    """A 64-bit digest of a set of n-grams; None for the empty set."""
    if not len(grams):
        return None
    return int(mix(mix(grams).sum(keepdims=True) ^ np.uint64(len(grams)))[0].astype(np.int64))


def _shared_at_least(size, percent: int):
    """Regions that two neighbours share at least, the smaller one having ``size`` n-grams."""
    return size * (100 - percent) // 400 + 1


def _window(size: int, percent: int) -> int:
    """Regions that a document of ``size`` n-grams is copied to."""
    missing = size - (size * percent + 99) // 100
    return min(size, missing + _shared_at_least(size, percent))


def _signatures(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, windows = [], [], []
            for grams in shingle_sets(batch.column("text"), words):
                sizes.append(len(grams))
                keys.append(_set_key(grams))
                windows.append(grams[:_window(len(grams), percent)].astype(np.int64))
            flat = np.concatenate(windows) if windows else np.zeros(0, np.int64)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                list_column(flat, [len(w) for w in windows], pa.int64()),
            ], names=["doc_id", "n_shingles", "node", "regions"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(0, batch.num_rows, 256):
                part = batch.slice(block, 256)
                sets = list(shingle_sets(part.column("text"), words))
                flat = np.concatenate(sets).astype(np.int64)
                yield pa.record_batch([pa.array([_set_key(s) for s in sets], pa.int64()),
                                       list_column(flat, [len(s) for s in sets], pa.int64())],
                                      names=["node", "grams"])
    return run


def similar_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT,
                      count_links: bool = True) -> DataFrame:
    """The component of near-equal documents that each row of ``documents`` belongs to.

    Two documents are linked when their sets of distinct ``words``-grams A and B satisfy
    ``100 * |A & B| >= percent * |A | B|``.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest ``doc_id`` reachable over
    links, its own included) and ``n_links`` (other distinct sets that its set is linked with;
    copies have the same set and count once).  Without ``count_links`` that column is left out, which saves
    comparing the members of each component.

    NULL and wordless texts are linked with nothing.  Repeated rows come back repeated.  A
    NULL ``doc_id`` never names a component unless nothing else in it has an id.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    docs = documents.select("doc_id", "text")
    scratch = Scratch(documents.sparkSession, "similar-documents")
    signed = scratch.store(docs.mapInArrow(
        _signatures(words, percent), "doc_id long, n_shingles long, node long, regions array<long>"),
        "signatures")
    rows = scratch.store(signed.drop("regions"), "rows")
    windows = scratch.store(
        signed.where("node is not null").groupBy("node")
        .agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("size"),
             F.first("regions").alias("regions")), "windows")
    nodes = scratch.store(windows.drop("regions"), "nodes")
    scratch.drop("signatures")
    able = scratch.store(_may_have_neighbour(windows, percent).join(nodes, "node"), "able")
    scratch.drop("windows")
    sets = scratch.store(_sets_of(docs, able, words), "sets")
    roots = _join_regions(_rarest_regions(sets, percent), sets, percent, scratch)
    linked = scratch.store(roots.join(nodes, "node").select("node", "root", "least_id"), "linked")
    named = linked.groupBy("root").agg(F.min("least_id").alias("component"))
    members = linked.join(named, "root").select("node", "component")
    if count_links:
        degree = scratch.store(_count_links(linked.select("node", "root"), sets, percent), "links")
        members = members.join(degree, "node")
    copies = nodes.select("node", "least_id").join(members, "node", "left")
    links = [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    return rows.join(copies, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "least_id", "doc_id").alias("component_id"), *links)


def _may_have_neighbour(windows: DataFrame, percent: int) -> DataFrame:
    """The nodes that share as many regions with others as a neighbour would need."""
    members = windows.select("node", "size", F.explode("regions").alias("region"))
    shared = members.groupBy("region").agg(F.count("*").alias("nodes")).where("nodes > 1").select("region")
    smallest_neighbour = F.ceil(F.col("size") * percent / 100)
    return (members.join(shared, "region").groupBy("node", "size").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= F.floor(smallest_neighbour * (100 - percent) / 400) + 1)
            .select("node"))


def _rarest_regions(sets: DataFrame, percent: int) -> DataFrame:
    """(region, node, size, rest, earlier): the regions that are left when rare pivots come first.

    A node shares ``percent`` of its n-grams with any neighbour.  Nodes of which fewer occur
    elsewhere drop out; the others keep their rarest regions, as many as make sure that
    neighbours meet.  A passage that very many documents quote so seldom forms a region.

    ``earlier`` lists the node's regions just before this one.  All nodes keep one order of
    regions, so two nodes whose lists overlap have met before.
    """
    members = sets.select("node", F.size("grams").alias("size"), F.explode("grams").alias("region"))
    shared = members.groupBy("region").agg(F.count("*").alias("nodes")).where("nodes > 1")
    of_node = Window.partitionBy("node")
    in_order = of_node.orderBy("nodes", "region")
    kept = F.col("shared") - F.ceil(F.col("size") * percent / 100) + 1
    return (members.join(shared, "region")
            .withColumns({"place": F.row_number().over(in_order),
                          "earlier": F.collect_list("region").over(in_order.rowsBetween(-REMEMBERED, -1)),
                          "shared": F.count("*").over(of_node)})
            .where(F.col("place") <= kept)
            .select("region", "node", "size", (F.col("shared") - F.col("place") + 1).alias("rest"), "earlier"))


def _join_regions(members: DataFrame, sets: DataFrame, percent: int,
                  scratch: Scratch) -> DataFrame:
    """The components (node, root) of the links found by measuring distances to centres."""
    left = scratch.store(members.select(
        "region", "node", "size", "rest", "earlier", F.col("node").alias("component"),
        F.lit(None).cast("double").alias("distance")), "regions")
    radius = 1 - percent / 100
    stars, centres = None, 1
    while True:
        place = F.row_number().over(Window.partitionBy("region").orderBy("node"))
        chosen = left.withColumn("place", place).where(F.col("place") <= centres)
        chosen = chosen.select(
            "region", "place", F.col("node").alias("centre"), F.col("size").alias("centre_size"),
            F.col("rest").alias("centre_rest"), F.col("earlier").alias("centre_earlier"),
            F.col("component").alias("centre_component"), F.col("distance").alias("centre_distance"))
        near = ((F.least("size", "centre_size") * 100 >= F.greatest("size", "centre_size") * percent)
                & (F.least("rest", "centre_rest") * (100 + percent)
                   >= (F.col("size") + F.col("centre_size")) * percent))
        apart = F.abs(F.col("distance") - F.col("centre_distance")) > radius + 1e-9
        pairs = (left.join(chosen, "region")
                 .where((F.col("node") != F.col("centre")) & near & ~F.coalesce(apart, F.lit(False))
                        & (F.col("component") != F.col("centre_component"))
                        & ~F.arrays_overlap("earlier", "centre_earlier"))
                 .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
                 .distinct())
        measured = scratch.store(_measure(pairs, sets), "distances")
        found = measured.where(F.col("common") * 100 >= F.col("either") * percent).select("a", "b")
        roots = connected_components(found if stars is None else stars.union(found), scratch)
        stars = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        left = scratch.replace(_what_is_left(left, chosen, measured, roots), "regions")
        if left.isEmpty():
            return roots
        centres *= 8


def _sets_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, grams): the full n-gram set of each node, from the text of one of its documents."""
    ids = nodes.select(F.col("least_id").alias("wanted_id")).distinct()
    if nodes.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = texts.mapInArrow(_full_sets(words), "node long, grams array<long>")
    return sets.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the sizes of the intersection and the union of their sets."""
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"),
                    (F.size("grams_a") + F.size("grams_b") - common).alias("either")))


def _what_is_left(left: DataFrame, chosen: DataFrame, measured: DataFrame, roots: DataFrame) -> DataFrame:
    """Region members that may still have an unknown neighbour there in another component.

    The centres leave their regions, having been compared with every member.  The others
    take along their distance to the region's first centre, where it was measured, and
    their component so far.
    """
    first = chosen.where("place = 1").select("region", F.col("centre").alias("first_centre"))
    distances = measured.select("a", "b", (1 - F.col("common") / F.col("either")).alias("measured"))
    rest = (left.join(chosen.select("region", F.col("centre").alias("node")), ["region", "node"], "left_anti")
            .join(first, "region")
            .withColumns({"a": F.least("node", "first_centre"), "b": F.greatest("node", "first_centre")})
            .join(distances, ["a", "b"], "left")
            .join(roots, "node", "left")
            .select("region", "node", "size", "rest", "earlier", F.coalesce("root", "node").alias("component"),
                    F.col("measured").alias("distance")))
    several = (rest.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("region"))
    return rest.join(several, "region")


def _count_links(roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, n_links) for every node of ``roots`` (node, root).

    The sets of a component are dealt into blocks, and each pair of blocks is compared in one
    place.  A component of two has one link.
    """
    members = roots.join(sets.select("node", F.size("grams").alias("size")), "node")
    blocks = members.groupBy("root").agg(
        F.count("*").alias("nodes"),
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_GRAMS)).alias("blocks"))
    placed = roots.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    several = (placed.where("nodes > 2")
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("node", "root", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")))
    counted = (several.join(sets, "node").groupBy("root", "low", "high")
               .applyInArrow(_links_between_blocks(percent), "node long, n long")
               .groupBy("node").agg(F.sum("n").alias("n_links")))
    return placed.where("nodes = 2").select("node", F.lit(1).cast("long").alias("n_links")).union(counted)


def _links_between_blocks(percent: int):
    def run(table: pa.Table) -> pa.Table:
        grams = table["grams"].combine_chunks()
        sizes = grams.value_lengths().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        _, column, uses = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = uses[column] > 1
        place = np.cumsum(uses > 1) - 1
        row, column = row[shared], place[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        lower = table["block"].to_numpy() == table["low"].to_numpy()
        within = table["low"][0].as_py() == table["high"][0].as_py()
        first = np.flatnonzero(lower)
        second = first if within else np.flatnonzero(~lower)
        common = np.zeros((len(first), len(second)), np.float32)
        for begin in range(0, int((uses > 1).sum()), COLUMNS):
            part = slice(*np.searchsorted(column, [begin, begin + COLUMNS]))
            has = np.zeros((len(sizes), COLUMNS), np.float32)
            has[row[part], column[part] - begin] = 1
            common += has[first] @ has[second].T
        either = sizes[first][:, None] + sizes[second] - common
        linked = common * 100.0 >= either * percent
        if within:
            np.fill_diagonal(linked, False)
        counts = np.zeros(len(sizes), np.int64)
        counts[first] = linked.sum(axis=1)
        if not within:
            counts[second] = linked.sum(axis=0)
        return pa.table({"node": table["node"], "n": pa.array(counts)})
    return run


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal documents of the ``documents`` table: 5-word shingles, similarity 0.8."""
    return similar_documents(read_table(spark, data_dir, "documents"))
