"""The permutation is one to one, and shards are even, gapless and reproducible."""

import pytest
from pyspark.sql import functions as F

from tripwise.llm.sharding import permute, shuffled_into_shards


@pytest.mark.parametrize("count", [1, 2, 3, 5, 17, 100, 1009])
def test_permutation_is_one_to_one(spark, count):
    table = spark.range(count).select("id", permute(F.col("id"), count).alias("to")).collect()
    assert sorted(r.to for r in table) == list(range(count))
    if count > 100:
        assert sum(r.id == r.to for r in table) < 10


def test_shards_are_even_gapless_and_reproducible(spark, documents):
    rows = [(i, f"t{i % 7}") for i in range(195)] + [(None, None), (None, None), (3, "t3"), (3, None), (4, "")]
    table = documents(rows)
    first = shuffled_into_shards(table, ["doc_id", "text"], 8).collect()
    again = shuffled_into_shards(table.repartition(5), ["doc_id", "text"], 8).collect()
    key = lambda r: (r.shard, r.slot, r.doc_id, r.text)
    assert sorted(map(key, first), key=str) == sorted(map(key, again), key=str)
    for shard in range(8):
        assert sorted(r.slot for r in first if r.shard == shard) == list(range(25))


def test_empty_table(documents):
    assert shuffled_into_shards(documents([]), ["doc_id"]).count() == 0


def test_input_columns_keep_their_values(spark):
    names = ["part", "place", "target", "first", "document", "order_0", "a.b", "shard"]
    rows = spark.createDataFrame([(i, *[f"{n}{i}" for n in names]) for i in range(50)], ["id", *names])
    found = shuffled_into_shards(rows, [F.col("id") % 7, "id"], shards=4)
    assert found.columns == ["id", *names[:-1], "row_number", "shard", "slot"]
    for r in found.collect():
        assert list(r)[1:8] == [f"{n}{r.id}" for n in names[:-1]] and r.shard in range(4)
