"""Quality scores on held-out invented documents, and the parts of the model."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripwise.llm.text_quality import STATISTICS, isotonic, score_quality, text_statistics


def test_isotonic_pools_falling_steps():
    values, heights = isotonic(np.arange(5.0), np.array([0.0, 0.6, 0.2, 0.5, 1.0]), np.array([1.0, 1, 1, 2, 1]))
    assert np.allclose(heights, [0, 0.4, 0.5, 1]) and np.allclose(values, [0, 1.5, 3, 4])


def test_statistics_do_not_depend_on_neighbours():
    texts = ["One two. Three!", None, "", "é ß | 12", "a" * 9000, "x y x y x y"]
    together = text_statistics(pa.array(texts))
    assert together.shape == (6, STATISTICS) and np.isfinite(together).all()
    for text, row in zip(texts, together):
        assert np.allclose(text_statistics(pa.array([text], pa.string()))[0], row)


def test_held_out_documents(spark, documents):
    """Invented prose against shouting, symbol noise and endless repetition."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
        kind = i % 6
        text = {1: " ".join(words).upper() + "!!", 3: "$ ".join(words), 5: "spam ham " * 30}.get(kind, " ".join(words) + ".")
        rows.append((i, text))
        labels.append((i, int(kind not in (1, 3, 5))))
    rows += [(2000, None), (2001, ""), (None, "some text"), (2, rows[2][1])]
    table = documents(rows).withColumns({"x": F.lit("clash"), "score": F.lit(1)})
    scored = score_quality(table, spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, quality int"),
                           F.col("doc_id") < 600).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held_out = [(r.score >= 0.5, r.document.doc_id % 2 == 0) for r in scored if 600 <= (r.document.doc_id or 0) < 900]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(documents([(1, "a")]), none, F.lit(True)).collect()] == [0.5]
    assert score_quality(documents([]), none, F.lit(True)).count() == 0
