"""Groups of near-duplicates against every pair of documents compared directly; all texts are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tripwise.llm.minhash import MINIMA, minima, near_duplicates

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    if len(words) < 2:
        return {tuple(words)} if words else set()
    return set(zip(words, words[1:]))


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    group = [doc_id for doc_id, _ in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i)
              if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in linked:
            group[i] = group[j] = min(group[i], group[j])
    return sorted((r[0], len(s), g, r[0] == g) for r, s, g in zip(rows, sets, group))


def found(df):
    assert df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    return sorted(tuple(r) for r in df.collect())


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    return words


def test_groups_equal_those_of_all_pairs(documents):
    """Copies, chains of edited copies, a passage that many texts quote, and a crowd around the threshold."""
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    quoted, rows = text(60), ["", None, " \t\n", "One two", "one  TWO", "word", "WORD", "é" * 9, "x" * 70_000]
    for _ in range(12):
        words = text(rng.choice([8, 60, 300]))
        for _ in range(5):
            rows.append(" ".join(words))
            words = edited(rng, words, max(1, len(words) // 30))
    rows += [" ".join(text(40) + quoted + text(40)) for _ in range(40)]
    core = text(120)
    rows += [" ".join(edited(rng, core, rng.choice([1, 4, 7, 10]))) for _ in range(120)]
    rng.shuffle(rows)
    rows = list(enumerate(rows, start=3))
    assert found(near_duplicates(documents(rows))) == expected(rows)


def test_minima_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(9)
    for share in (0.5, 0.8, 0.95):
        sets = []
        for _ in range(60):
            common = rng.integers(0, 1 << 63, round(400 * share), dtype=np.uint64)
            own = rng.integers(0, 1 << 63, (2, (400 - len(common)) // 2), dtype=np.uint64)
            sets += [np.concatenate([common, own[0]]), np.concatenate([common, own[1]])]
        least = minima(sets)
        assert least.shape == (120, MINIMA)
        assert abs((least[::2] == least[1::2]).mean() - share) < 0.02


def test_repeated_rows_null_ids_and_clashing_columns(documents):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (2, "A b c d  e f"), (9, None), (None, "a b c d e f")]
    table = documents(rows).withColumns({"node": F.lit(1), "band": F.lit("x"), "kept": F.lit(0)})
    got = {tuple(r) for r in near_duplicates(table).collect()}
    assert got == {(2, 5, 2, True), (7, 5, 2, False), (9, 0, 9, True), (None, 5, 2, False)}
    assert near_duplicates(documents([(None, "a b"), (None, None)])).where("kept").count() == 2


def test_empty_table(documents):
    assert found(near_duplicates(documents([]))) == []
