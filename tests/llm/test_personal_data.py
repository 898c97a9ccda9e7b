"""Base spans against the plain patterns, the tagger's gradient, and spans it adds."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tripwise.llm.personal_data import base_spans, find_personal_data, passes_luhn, reconcile, tagged_spans
from tripwise.llm.tagger import Tagger

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    digits = lambda t: len(re.findall("[0-9]", t))
    checks = [lambda t: True, lambda t: all(int(p) <= 255 for p in t.split(".")),
              lambda t: 12 <= digits(t) <= 19 and passes_luhn(t), lambda t: 9 <= digits(t) <= 15]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(zip(PATTERNS, checks))
                  for m in re.finditer(p, text) if ok(m[0]))


def test_base_spans_equal_the_patterns():
    rng = random.Random(8)
    pieces = ["a", "b.c", "@", ".", "_", "-", " ", "é", "+1", "(555)", "12", "0.0.0.0", "4111111111111111", "255", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert base_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    assert base_spans("9" * 200_000) == [] and base_spans("a" * 200_000 + "@") == []


def test_gradient():
    tagger, rng = Tagger(4, 3), np.random.default_rng(0)
    x, y = rng.integers(0, 4, (6, 5)), rng.integers(0, 3, (6, 5))
    _, grads = tagger.gradient(x, y)
    for name, grad in grads.items():
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        values = []
        for step in (1e-5, -1e-5):
            tagger.p[name][place] += step
            values.append(tagger.gradient(x, y)[0])
            tagger.p[name][place] -= step
        assert np.isclose((values[0] - values[1]) / 2e-5, grad[place], rtol=1e-4), name


def test_reconciled_spans_are_the_heaviest_disjoint_ones():
    assert reconcile({(0, 1, 5): 5.0, (4, 1, 9): 4.0, (9, 2, 12): 1.0, (3, 0, 10): 5.5}) == [(0, 1, 5), (9, 2, 12)]
    assert reconcile({}) == []


class MarksAddresses:
    """Stands in for a trained tagger: letters, dots and @ signs (classes 0, 3 and 4) are an address, all else is text."""

    def decode(self, x):
        return np.isin(x, (0, 3, 4)).astype(int)


def test_spans_longer_than_a_window_are_joined():
    """The addresses are made up; the tagger sees 64 characters at a time."""
    for before in range(0, 70, 7):
        for name, domain in ((3, 150), (150, 3), (90, 90), (2, 2)):
            address = "a" * name + "@" + "b" * domain + ".cd"
            text = "1" * before + " " + address + " 2"
            assert tagged_spans([text, "", "plain"], MarksAddresses()) == [
                [(before + 1, 0, before + 1 + len(address))], [], []]


def test_tagger_finds_long_spaced_addresses_whole(documents):
    """All addresses are made up; the strict patterns find none of those with a space."""
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choices(["some", "plain", "words", "in", "between"], k=rng.randint(3, 20)))
    rows = [(i, f"{filler()} user{i}@mail.example.com {filler()}") for i in range(300)]
    long = "firstname.lastname-office @ department.of.university.edu"
    rows += [(1000 + i, f"{filler()} {long} {filler()}") for i in range(20)]
    found = {r.document.doc_id: r for r in find_personal_data(documents(rows + rows[-1:])).collect()}
    whole = [any(r.document.text[s.start:s.end] == long for s in r.spans) for i, r in found.items() if i >= 1000]
    assert sum(whole) >= 18


def test_tagger_adds_spans_and_keeps_base_ones(documents):
    """All addresses and numbers are made up."""
    rng = random.Random(1)
    filler = lambda: " ".join(rng.choices(["some", "plain", "words", "in", "between", "x1", "Number"], k=rng.randint(3, 20)))
    number = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    kinds = [number, lambda: f"ab{rng.randint(1, 99)}@mail.example.com", lambda: "4111 1111 1111 1111",
             lambda: f"10.{rng.randint(0, 255)}.3.{rng.randint(0, 255)}"]
    rows = [(i, f"{filler()} {kinds[i % 4]()} {filler()}") for i in range(300)]
    rows += [(i, f"{filler()} (212) 555-{i} {filler()}") for i in range(1000, 1040)]
    rows += [(5000, None), (5001, ""), (None, number()), (5002, "plain words " * 9000), (5003, "order 12345, page 7")]
    found = find_personal_data(documents(rows).withColumn("spans", F.lit("clash"))).collect()
    assert len(found) == len(rows)
    added = 0
    for row in found:
        base = [(s.start, s.kind, s.end) for s in row.base_spans]
        spans = [(s.start, s.kind, s.end) for s in row.spans]
        assert base == plain(row.document.text or "") and set(base) <= set(spans)
        added += 1000 <= (row.document.doc_id or 0) < 1040 and len(spans) > 0
        if (row.document.doc_id or 0) >= 5000:
            assert spans == []
    assert added >= 30


def test_empty_table(documents):
    assert find_personal_data(documents([])).count() == 0
