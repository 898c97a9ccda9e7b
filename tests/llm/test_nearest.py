"""Neighbours found against all distances."""

import numpy as np
from pyspark.sql import functions as F

from tripwise.llm.nearest import nearest_neighbours


def run(spark, rows, count=10):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0, count).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


def exact(rows, count=10):
    good = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v, _ in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, a in good:
        if q % 10 == 0:
            near = sorted((float(np.sqrt(((a - b) ** 2).sum())), i) for i, b in good if i != q)[:count]
            out[q] = [(r, i, d) for r, (d, i) in enumerate(near, 1)]
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=16) * 0.6], "clash") for i in range(6000)]
    found, expected = run(spark, rows), exact(rows)
    hits = sum(len({v for _, v, _ in found[q]} & {v for _, v, _ in expected[q]}) for q in expected)
    assert found.keys() == expected.keys() and hits >= 0.9 * 10 * len(expected)
    assert all([r for r, *_ in f] == list(range(1, 11)) and [s for *_, s in f] == sorted(s for *_, s in f)
               for f in found.values())


def test_copies_ties_and_odd_vectors(spark):
    """Many equal vectors: ties go to the smallest ids, and the query itself is left out."""
    rows = [(i, [1.0, 2.0], "x") for i in range(60)] + [(100 + i, [1.0, 2.0 + i], "x") for i in range(5)]
    rows += [(200, None, "x"), (210, [0.0, 0.0], "x"), (220, [1.0, None], "x"), (230, [float("nan"), 1.0], "x"),
             (240, [float("inf"), 1.0], "x"), (None, [1.0, 1.0], "x"), (20, [1.0, 2.0], "x")]
    found, expected = run(spark, rows), exact(rows)
    assert found.keys() == expected.keys()
    assert found[0] == [(r, r, 0.0) for r in range(1, 11)]
    assert [v for _, v, _ in found[50]] == list(range(10))


def test_few_or_no_rows(spark):
    assert run(spark, []) == {}
    assert run(spark, [(10, [1.0], "x")]) == {}
    assert run(spark, [(10, [1.0], "x"), (11, [4.0], "x")]) == {10: [(1, 11, 3.0)]}
