"""Term matching against plain edit distances, and scores on held-out invented documents."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tripwise.llm.levenshtein import EXACT, MISSPELLED, NONE, Lexicon, compile_lexicon
from tripwise.llm.text import ALPHANUMERIC, find_words, text_blocks
from tripwise.llm.toxicity import quotation, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def expected(word, lexicon):
    best = NONE
    for terms, wholes in ((lexicon.words, [word]), (lexicon.stems, [word[:n] for n in range(len(word) + 1)])):
        for term in terms:
            near = min(distance(whole, term) for whole in wholes)
            if near == 0:
                best = EXACT
            elif near == 1 and len(term) >= lexicon.fuzzy_letters:
                best = max(best, MISSPELLED)
    return best


def test_automaton_equals_edit_distances():
    rng = random.Random(2)
    letters = "abcß"
    term = lambda low, high: "".join(rng.choice("abc") for _ in range(rng.randint(low, high)))
    lexicon = Lexicon(frozenset(term(3, 7) for _ in range(6)), frozenset(term(4, 6) for _ in range(3)))
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(3000)}
    words = sorted(words | lexicon.words | lexicon.stems)
    automaton = compile_lexicon(lexicon)
    (block,) = text_blocks(pa.array([" ".join(words).replace("b", "B")]))
    got = automaton.match(block, find_words(block, ALPHANUMERIC))
    assert list(got) == [expected(w, lexicon) for w in words]


def test_empty_lexicon_matches_nothing():
    (block,) = text_blocks(pa.array(["any word", None, ""]))
    kinds = compile_lexicon(Lexicon(frozenset(), frozenset())).match(block, find_words(block, ALPHANUMERIC))
    assert list(kinds) == [NONE, NONE]


def test_quotation_and_abuse_differ():
    assert quotation(b'he said "the word ', b'" is rude') > 0.5
    assert quotation(b"you are such a ", b", go away") == 0


def test_held_out_documents(spark, documents):
    """Invented words stand for abusive ones; every fifth toxic document misspells its term."""
    rng = random.Random(4)
    bad, good = ["grubwort", "snarfling", "blipperd"], [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(300)]
    rows, labels = [], []
    for i in range(900):
        words = rng.choices(good, k=40)
        if i % 4 == 0:
            term = rng.choice(bad)
            words[rng.randrange(40)] = term[:3] + "q" + term[4:] if i % 20 == 0 else term
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(2000, None), (2001, ""), (None, "snarfling"), (3, rows[3][1]), (2002, "wax " * 20_000)]
    labels += [(1, None), (None, 1)]
    table = documents(rows).withColumns({"score": F.lit("clash"), "label": F.lit(2)})
    scored = score_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") < 600)
    scores = [(r.document.doc_id, r.document.text, r.score) for r in scored.collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for *_, s in scores)
    held_out = [((s >= 0.3), i % 4 == 0) for i, _, s in scores if i and 600 <= i < 900]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(s < 0.3 for i, _, s in scores if i in (2000, 2001, 2002))


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score < 0.01 for r in score_toxicity(documents([(1, "a")]), none, F.lit(True)).collect()] == [True]
    assert score_toxicity(documents([]), none, F.lit(True)).count() == 0
