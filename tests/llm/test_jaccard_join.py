"""The similarity join against every pair of documents compared directly."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tripwise.llm import jaccard_join
from tripwise.llm.jaccard_join import similar_documents

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected_components(rows):
    sets = [shingles(text) for _, text in rows]
    component = [doc_id for doc_id, _ in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i)
              if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in linked:
            component[i] = component[j] = min(component[i], component[j])
    return sorted(zip([r[0] for r in rows], map(len, sets), component))


def found(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def invented_corpus():
    """Invented texts: copies, edited copies in chains, a passage that many quote, odd rows."""
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    quoted, rows = text(60), []
    for _ in range(12):
        words = text(rng.choice([8, 60, 300]))
        for _ in range(5):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    rows += [" ".join(text(40) + quoted + text(40)) for _ in range(40)]
    rows += ["", None, " \t\n", "One two", "one  TWO", "one two three four five", "é" * 9, "x" * 70_000]
    rng.shuffle(rows)
    return list(enumerate(rows, start=3))


def test_components_equal_those_of_all_pairs(documents):
    rows = invented_corpus()
    assert found(similar_documents(documents(rows))) == expected_components(rows)


def crowded_group():
    """Copies of one invented text whose pairs lie on both sides of the threshold."""
    rng = random.Random(8)
    core, rows = [f"w{i}" for i in range(120)], []
    for _ in range(90):
        words = list(core)
        for _ in range(rng.choice([1, 2, 3, 4])):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        rows.append(" ".join(words))
    return list(enumerate(rows))


def test_one_crowded_group_of_edited_copies(documents):
    rows = crowded_group()
    assert found(similar_documents(documents(rows))) == expected_components(rows)


@pytest.mark.parametrize("block", [1_000, 25])
def test_every_link_is_counted(documents, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rows = invented_corpus() + [(1000 + i, text) for i, text in crowded_group()]
    sets = {i: frozenset(shingles(text)) for i, text in rows}
    distinct = {s for s in sets.values() if s}
    links = {s: sum(s != t and 100 * len(s & t) >= 80 * len(s | t) for t in distinct) for s in distinct}
    got = {r.doc_id: r.n_links for r in similar_documents(documents(rows)).collect()}
    assert got == {i: links.get(s, 0) for i, s in sets.items()}


def test_repeated_rows_and_clashing_columns(documents):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (2, "A b c d  e f"), (9, None)]
    table = documents(rows).withColumns({"node": F.lit(1), "size": F.lit("x"), "component": F.lit(0)})
    assert found(similar_documents(table)) == [(2, 2, 2), (7, 2, 2), (7, 2, 2), (9, 0, 9)]


def test_empty_table(documents):
    assert found(similar_documents(documents([]))) == []


def test_null_ids_do_not_name_a_component(documents):
    rows = similar_documents(documents([(None, "a b c d e f"), (4, "a b c d e f")])).collect()
    assert {r.component_id for r in rows} == {4}
