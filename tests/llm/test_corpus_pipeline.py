"""Stages of the corpus pipeline on small tables made up for the tests."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_of_similar_documents_stays(spark, documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents([(3, text), (1, text + " end"), (7, text), (7, text), (9, "another text of its own"), (4, None),
                      (None, "no id at all"), (5, "")])
    left = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in left.collect()))) == ["1", "4", "5", "9", "None"]


def test_contaminated_documents_go(spark, documents, scratch):
    question = "which of these planets has the most moons in our solar system"
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    docs = documents([(1, f"Quoted: {question}, they ask"), (2, "moons of planets"), (3, None)])
    left = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 3}


def test_sharding_keeps_all_rows_and_columns(spark, documents):
    docs = documents([(i, "x" * i) for i in range(90)] + [(None, None), (3, "xxx")]).withColumn("part", F.lit("own"))
    found = corpus_pipeline.shard(spark, docs, "")
    assert found.columns == [*docs.columns, "row_number", "shard", "slot"]
    assert found.select(docs.columns).exceptAll(docs).isEmpty() and found.count() == 92
    sizes = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert len(sizes) == 40 and max(sizes) - min(sizes) <= 1


def test_no_documents(spark, documents, scratch):
    docs = documents([])
    assert corpus_pipeline.keep_one_of_similar(spark, docs, "").isEmpty()
    assert corpus_pipeline.mix_to_targets(spark, docs, "").isEmpty()
    assert corpus_pipeline.shard(spark, docs, "").isEmpty()
