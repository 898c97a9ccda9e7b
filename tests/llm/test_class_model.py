"""Scores against plain counting, and the class model against unigrams on held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripwise.llm import class_model
from tripwise.llm.class_model import exchange_clusters, score_texts

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD)) + ["\n"]


def invented_texts():
    """Sentences of an invented grammar: a name, an action, a thing, and now and then a rare word."""
    rng = random.Random(7)
    word = lambda kind: f"{kind}{int(rng.random() ** 2 * 30)}"
    rows = []
    for i in range(500):
        words = [w for _ in range(rng.randint(1, 12)) for w in (word("Name"), word("does"), word("thing"))]
        rows.append((i, " ".join(words + [f"rare{rng.randrange(400)}"] * (i % 3 == 0))))
    return rows + [(900, None), (901, ""), (None, "Name1 does1"), (3, rows[3][1]), (902, "é " * 3000)]


@pytest.mark.parametrize(("shared", "gain"), [(200_000, 0.8), (20, 1.0)])
def test_scores(documents, monkeypatch, shared, gain):
    """With 20 words to cluster, the classes know little of the grammar but must still help."""
    monkeypatch.setattr(class_model, "SHARED_COUNTS", shared)
    rows = invented_texts()
    training = lambda doc_id: doc_id is not None and doc_id % 5 != 0
    counts = Counter(t for i, text in rows if training(i) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                       sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))) for i, t in rows)
    table = documents(rows).withColumns({"word": F.lit("clash"), "row": F.lit(1)})
    scored = score_texts(table, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))).collect()
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in scored)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected])
    assert {r.train_tokens for r in scored} == {total}
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 500]
    assert sum(r.score for r in held_out) > gain * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in scored)


@pytest.mark.parametrize("shared", [200_000, 20])
def test_words_outside_the_start_join_the_classes_of_their_kind(documents, monkeypatch, shared):
    """In this invented grammar rare nouns stand where frequent ones do, and rare verbs likewise."""
    monkeypatch.setattr(class_model, "START_WORDS", 20)
    monkeypatch.setattr(class_model, "SHARED_COUNTS", shared)
    monkeypatch.setattr(class_model, "CLASSES", 2)
    monkeypatch.setattr(class_model, "CLASS_GROWTH", 0)
    rng = random.Random(3)
    word = lambda kind: f"{kind}{rng.randrange(10) if rng.random() < 0.6 else rng.randrange(10, 150)}"
    rows = [(i, " ".join(word(kind) for _ in range(6) for kind in ("noun", "verb"))) for i in range(800)]
    right = "noun20 verb30 noun40 verb50 noun60 verb70"
    rows += [(1000, right), (1001, " ".join(sorted(right.split())))]
    scores = {r.doc_id: r for r in score_texts(documents(rows), F.col("doc_id") < 1000).collect()}
    assert scores[1000].base_score == pytest.approx(scores[1001].base_score)
    assert scores[1000].score > scores[1001].score + 3


def test_counts_of_a_word_are_summed_over_batches(monkeypatch):
    """One word fills many rows, between others; its class is that of all its neighbours together."""
    monkeypatch.setattr(class_model, "ROWS_AT_ONCE", 3)
    between = np.array([[1, 9, 1, 1], [9, 1, 1, 1], [1, 1, 1, 1], [1, 1, 1, 1]], float)
    rows = [(1, [0, 5], [2, 2])] + [(5, [0], [1])] * 4 + [(5, [1, 4], [1, 2])] * 7 + [(8, [1], [4])]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("word", "sides", "counts"), r)) for r in part])
               for part in (rows[:2], [], rows[2:9], rows[9:]) if part]
    got = [tuple(r.values()) for b in class_model._likeliest_class(between, 2)(iter(batches)) for r in b.to_pylist()]
    once = [(1, [0, 5], [2, 2]), (5, [0, 1, 4], [4, 7, 14]), (8, [1], [4])]
    monkeypatch.setattr(class_model, "ROWS_AT_ONCE", 100)
    whole = pa.RecordBatch.from_pylist([dict(zip(("word", "sides", "counts"), r)) for r in once])
    assert got == [tuple(r.values()) for b in class_model._likeliest_class(between, 2)(iter([whole])) for r in b.to_pylist()]
    assert [r[:2] for r in got] == [(1, 2), (5, 11), (8, 4)]


def test_exchange_finds_alternating_classes():
    bigrams = np.zeros((9, 9))
    bigrams[np.ix_(range(0, 8, 2), range(1, 8, 2))] = 10
    bigrams[np.ix_(range(1, 8, 2), range(0, 8, 2))] = 10
    member = exchange_clusters(bigrams, 8, 2)
    assert len(set(member[0:8:2])) == 1 and len(set(member[1:8:2])) == 1 and member[0] != member[1]


def test_without_training_rows_or_documents(documents):
    (row,) = score_texts(documents([(1, "a b")]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert score_texts(documents([]), F.lit(True)).count() == 0
