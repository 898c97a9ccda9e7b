"""Benchmark text found by the automaton against a direct search for every window."""

import random
import re

from pyspark.sql import functions as F

from tripwise.llm import decontamination
from tripwise.llm.decontamination import find_benchmark_text

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def expected(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        for i in range(max(1, len(other) - window + 1) if other else 0):
            part = other[i:i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def cases():
    """Invented items and documents that quote them whole, in part, twice, or just too little."""
    rng = random.Random(3)
    text = lambda n: " ".join(f"{rng.choice('aéßz')}{rng.randrange(60)}" for _ in range(n))
    items = [(i, text(30)) for i in range(12)] + [(50, "Short one"), (51, None), (52, "..."), (53, "short ONE")]
    docs = ["", None, "SHORT, one! short one", "shorter one"]
    for _, item in items[:12]:
        own = item.split()
        docs += [text(9) + " " + item.upper().replace("É", "é") + "; " + text(9), text(5) + "\n" + ", ".join(own[4:14]),
                 " ".join(own[:9]) + " x " + " ".join(own[9:]), item + " -- " + item]
    return items, list(enumerate(docs))


def check(spark, documents, **options):
    items, docs = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = documents(docs).withColumn("items", F.lit("clash"))
    texts = dict(docs)
    rows = find_benchmark_text(table, benchmark, **options).collect()
    assert len(rows) == len(docs)
    for row in rows:
        text = texts[row.document.doc_id]
        hit = [i for a, b in zip(row.hit_words[::2], row.hit_words[1::2]) for i in range(a, b)]
        assert (row.n_words, hit, row.items) == expected(text, items)
        found = [w for span in row.spans for w in words(text[span.start:span.end])]
        assert found == [words(text)[i] for i in hit]


def test_hits_equal_a_direct_search(spark, documents):
    check(spark, documents)


def test_several_automata_give_the_same_hits(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_TEXT_BYTES", 700)
    check(spark, documents)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_words for r in find_benchmark_text(documents([(1, "a b")]), none).collect()] == [2]
    assert find_benchmark_text(documents([]), none).count() == 0
