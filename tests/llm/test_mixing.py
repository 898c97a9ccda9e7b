"""Raked weights meet every margin, and the sample follows them."""

import pytest
from pyspark.sql import functions as F

from tripwise.llm.mixing import (MARGINS, keep_probabilities, mix_documents, rake, tempered_targets,
                                 token_count)
from tripwise.llm.tables import Scratch


def test_weights_meet_all_margins(spark):
    rows = [(s, l, t, 10 * (i + 1) ** 2) for i, (s, l, t) in enumerate(
        (s, l, t) for s in ("a", "b", None) for l in ("en", "de") for t in ("x", "y"))]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    targets = tempered_targets(cells, 0.3)
    fitted = rake(cells, targets, Scratch(spark, "test")).cache()
    for margin in MARGINS:
        got = {r[0]: r[1] for r in fitted.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("weight"))).collect()}
        for row in targets[margin].collect():
            assert got[row.value] == pytest.approx(row.target, rel=0.01)
    kept = keep_probabilities(fitted, 0.9)
    total, expected, most = kept.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("probability")),
                                     F.max("probability")).first()
    assert most <= 1 and expected == pytest.approx(0.9 * total, rel=1e-6)


def test_final_probabilities_meet_all_margins(spark, documents):
    """Small categories beside a large source cannot fill their share of a sample of 60%."""
    rows = [(i, f"{'@' if i % 20 == 0 else 'w'} {i}" + " word" * 8) for i in range(4000)]
    table = documents(rows).withColumns({
        "source": F.when(F.col("doc_id") % 9 == 0, "small").when(F.col("doc_id") % 31 == 0, "tiny").otherwise("hot"),
        "lang": F.when(F.col("doc_id") % 7 == 0, "de").otherwise("en")})
    topic = F.when(F.col("text").contains("@"), "contact").otherwise("prose")
    cells = (table.withColumn("topic", topic).groupBy(*MARGINS).agg(F.sum(token_count(F.col("text"))).alias("tokens")))
    known = mix_documents(table, topic).select("document.source", "document.lang", "topic", "probability").distinct()
    kept = cells.join(known, list(MARGINS)).withColumn("kept", F.col("tokens") * F.col("probability")).cache()
    assert kept.count() == cells.count()
    whole, most = kept.agg(F.sum("kept"), F.max("probability")).first()
    assert most <= 1 and 0.1 * 40_000 < whole < 0.6 * 40_000
    for margin, targets in tempered_targets(cells).items():
        got = {r[0]: r[1] / whole for r in kept.groupBy(margin).agg(F.sum("kept")).collect()}
        assert got == pytest.approx({r.value: r.target for r in targets.collect()}, rel=0.01)


def test_sample_is_repeatable_and_whole_rows_come_back(documents):
    rows = [(i, "word " * (1 + i % 9)) for i in range(400)] + [(None, None), (7, "word word"), (8, "")]
    table = documents(rows).withColumns({
        "source": F.when(F.col("doc_id") % 10 == 0, "rare").otherwise("common"), "topic": F.lit("clash"),
        "weight": F.lit(1)})
    first = mix_documents(table, F.lit("t"), keep_share=0.5).select("document.*").collect()
    again = mix_documents(table.repartition(3), F.lit("t"), keep_share=0.5).select("document.*").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert 120 < len(first) < 280
    assert set(first[0].asDict()) == set(table.columns)


def test_tokens_and_empty_table(spark, documents):
    texts = spark.createDataFrame([("a b c",), ("",), (None,), ("a",)], "text string")
    assert [r[0] for r in texts.select(token_count(F.col("text"))).collect()] == [3, 0, 0, 1]
    assert mix_documents(documents([]), F.lit("t")).count() == 0
