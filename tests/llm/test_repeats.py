"""Runs against a plain search of all periods; the texts are made up for the tests."""

import random

import numpy as np

from tripwise.llm.repeats import find_repeats, find_runs
from tripwise.llm.suffix_tree import SuffixTree


def all_runs(words, least):
    out = []
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - p:
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            run = words[start:end + p]
            primitive = not any(run[q:] == run[:-q] for q in range(1, p))
            if len(run) >= max(least, 2 * p) and primitive:
                out.append((start, len(run), p))
            start = max(end, start) + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def random_words(rng, size, letters):
    words = [rng.choice(letters) for _ in range(size)]
    if size and rng.random() < 0.6:
        at, period = rng.randrange(size), rng.randint(1, 20)
        words = [w if i < at else words[min(at + (i - at) % period, size - 1)] for i, w in enumerate(words)]
    return words


def test_runs_of_random_sequences():
    rng = random.Random(5)
    for _ in range(400):
        words = random_words(rng, rng.randint(1, 70), "abc"[:rng.randint(1, 3)])
        assert [tuple(r) for r in find_runs(words, 2).tolist()] == all_runs(words, 2)


def test_common_prefixes():
    rng = np.random.default_rng(6)
    words = np.tile(rng.integers(0, 3, 40), 6)
    a, b = rng.integers(0, 241, (2, 500))
    a, b = a[a != b], b[a != b]
    expected = [next((k for k in range(240) if max(x, y) + k >= 240 or words[x + k] != words[y + k]), 0)
                for x, y in zip(a, b)]
    assert SuffixTree(words.tolist()).common_prefixes(a, b).tolist() == expected


def test_documents(spark, documents):
    rng = random.Random(7)
    texts = [" ".join(random_words(rng, rng.randint(0, 90), ["a", "B", "b", "é", "日本"])) for _ in range(150)]
    texts += [None, "", " \t ", "one", "x " * 40, "\t".join("ab" * 9), "A a " * 9, "a b " * 12,
              " ".join(str(i) for i in range(300)) + " again and" * 20, "same row " * 8, "same row " * 8]
    rows = list(enumerate(texts)) + [(None, "no id " * 9)]
    table = documents(rows).selectExpr("*", "'clash' as runs", "1 as collapsed", "2 as document")
    found = find_repeats(table).select("document.doc_id", "document.runs", "runs", "collapsed").collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for doc_id, clash, runs, short in found:
        words = (texts[doc_id] or "").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        expected = all_runs(words, 12)
        assert clash == "clash" and [tuple(r) for r in runs] == expected
        assert short == collapsed(words, expected)


def test_no_documents(spark, documents):
    assert find_repeats(documents([])).collect() == []
