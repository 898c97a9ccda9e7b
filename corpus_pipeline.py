"""Prepares a corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir) and returns a table that is written as Parquet and read
back as the next one's docs.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.decontamination import find_benchmark_text
from tripwise.llm.jaccard_join import similar_documents
from tripwise.llm.mixing import layout_topic, mix_documents
from tripwise.llm.sharding import shuffled_into_shards
from tripwise.llm.tables import Scratch
from tripwise.llm.toxicity import THRESHOLD, score_toxicity
from tripwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return scored.where(F.col("score") < THRESHOLD).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal ones: the one that names the group.

    Rows that repeat its id and text are dropped as well.  Documents without an id cannot be told
    apart by their groups and stay.
    """
    named = F.col("doc_id") == F.col("component_id")
    ids = Scratch(spark, "similar").store(
        similar_documents(docs, count_links=False).where("doc_id is not null").groupBy("doc_id")
        .agg(F.max(named).alias("kept"), F.count("*").alias("rows")).where("rows > 1 or not kept"), "ids")
    repeated = docs.join(ids.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").unionByName(repeated).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no text of a benchmark item."""
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("items") == 0).select("document.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares of tokens."""
    return mix_documents(docs, layout_topic(F.col("text"))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their place in the shuffled training set: ``shard`` and ``slot``."""
    return shuffled_into_shards(docs, ["doc_id", F.xxhash64("text")])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the sharded training set."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
