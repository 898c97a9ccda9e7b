"""Hard negatives against a plain search with Python integers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums


def run(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string, anchor string")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in found.collect())


def exact(rows):
    good = {}
    for i, v, label, *_ in sorted((r for r in rows if None not in r[:3]), reverse=True, key=lambda r: str(r[2])):
        if all(x is not None and math.isfinite(x) for x in v):
            good[i] = label, [math.floor(256 * float(np.float32(x))) for x in v]
    out = []
    for a, (label, vector) in good.items():
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in good.items() if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            out += [(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


def test_lookups_give_inner_products():
    rng = np.random.default_rng(1)
    for width in (1, 8, 13):
        anchors, vectors = rng.integers(-300, 300, (5, width)), rng.integers(-512, 512, (1100, width))
        assert (scores(subset_sums(anchors), bit_planes(vectors, 10)) == vectors @ anchors.T).all()


def test_equals_plain_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 12))
    rows = [(i, [float(x) for x in centres[i % 4] + rng.normal(size=12) * 0.5], int(rng.integers(0, 3)), "clash", "x")
            for i in range(700)]
    found = run(spark, rows)
    assert found == exact(rows) and len(found) > 1000


def test_ties_copies_and_odd_rows(spark):
    """One very common vector, repeated rows, short vectors, and rows that take no part."""
    rows = [(i, [0.5, 0.25], i % 2, "x", "x") for i in range(300)] + [(i, [0.5, 0.25], i % 2, "x", "x") for i in range(20)]
    rows += [(400, None, 1, "x", "x"), (410, [1.0, None], 1, "x", "x"), (420, [float("nan"), 1.0], 1, "x", "x"),
             (430, [float("inf"), 1.0], 1, "x", "x"), (440, [1.0, 1.0], None, "x", "x"), (None, [1.0, 1.0], 1, "x", "x"),
             (450, [0.6], 1, "x", "x"), (460, [], 1, "x", "x"), (470, [-1.0, -1.0], 0, "x", "x")]
    found = run(spark, rows)
    assert found == exact(rows)
    assert [r[3] for r in found if r[:2] == (0, 2)] == [1, 3, 5, 7, 9]


def test_few_or_no_rows(spark):
    assert run(spark, []) == []
    assert run(spark, [(10, [1.0], 1, "x", "x")]) == []
    assert run(spark, [(10, [1.0], 1, "x", "x"), (11, [1.0], 1, "x", "x"), (12, [0.9], 2, "x", "x")]) == [
        (10, 11, 1, 12, 65536, 58880)]


def test_too_large_components(spark):
    with pytest.raises(ValueError):
        run(spark, [(10, [1e12], 1, "x", "x")])
