"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns with checks give the base spans.  A character tagger learns from them, and from
the same data written in other ways, and adds spans that the patterns miss, such as phone
numbers without a country code.  It reads overlapping windows; the spans of all windows of a
text are reconciled together.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.rows import field, packed, schema_with, with_columns
from tripwise.llm.tagger import Tagger
from tripwise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# The tagger learns from about this many different texts that look as if they held personal data, and
# from as many others with digits; a random sample if there are more.
TRAINING_TEXTS = 2_000
TRAINING_STEPS = 500
REWRITINGS = 4
WINDOW, STRIDE = 64, 32
WINDOWS_AT_ONCE = 512

Span = tuple[int, int, int]  # start, kind, end

_TRIGGER = re.compile("[0-9@]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = r"[A-Za-z0-9]@[A-Za-z0-9]|\+[0-9]|[0-9](\.[0-9]{1,3}){3}|([0-9]{4}[ -]?){3}"
_MAYBE = re.compile(r"[0-9][0-9() .-]+[0-9]")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]++ ?@ ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile("[0-9]")
_AROUND = " .,;:-\n"
_NUMBER = re.compile("[0-9]+")


def _digits(text: str) -> int:
    return len(_DIGITS.findall(text))


def passes_luhn(text: str) -> bool:
    """Whether the digits of ``text`` have the check digit of card numbers."""
    digits = [int(d) for d in _DIGITS.findall(text)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in _NUMBER.findall(text))


def _is_card(text: str) -> bool:
    return 12 <= _digits(text) <= 19 and passes_luhn(text)


def _is_phone(text: str) -> bool:
    return 9 <= _digits(text) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, found from each @ in linear time."""
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """The spans of the strict patterns, by start and kind."""
    if not _TRIGGER.search(text):
        return []
    spans = [(a, 0, b) for a, b in _emails(text)]
    for kind, pattern, check in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if check(m[0])]
    return sorted(spans)


_CLASSES = np.full(129, 15, dtype=np.int64)
for _i, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", "@", "+",
                             "-", "(", ")", " ", "_%", ",", "\n\r\t", ":;/", "\"'!?")):
    for _char in _chars:
        _CLASSES[ord(_char)] = _i
N_CLASSES = 16


def _encode(text: str) -> np.ndarray:
    return _CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), 128)]


def _rewritten(kind: int, text: str, rng: random.Random) -> str:
    """The same data as people also write it."""
    if kind == 0:
        letters = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 12)))
        name, domain = text.split("@")
        name = rng.choice(".-_").join([letters() for _ in range(rng.randrange(3))] + [name] * rng.randrange(2)) or name
        domain = ".".join([letters() for _ in range(rng.randrange(3))] + [domain])
        return name + rng.choice(["@", " @ ", "@ "]) + domain
    if kind == 3:
        digits = "".join(_DIGITS.findall(text))[-10:]
        a, b, c = digits[:-7], digits[-7:-4], digits[-4:]
        return rng.choice([text, f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{a} {b} {c}"])
    if kind == 2:
        digits = "".join(_DIGITS.findall(text))
        return rng.choice([text, rng.choice(" .-").join(digits[i:i + 4] for i in range(0, len(digits), 4))])
    return text


def training_windows(texts: list[str], seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character classes and their tags: 0 for plain text, else 1 + kind.

    Texts with personal data are used several times, written anew each time.  What could be personal
    data but matches no strict pattern is neither one nor the other, so windows with it are left out.
    """
    rng, rows = random.Random(seed), []
    for text in texts:
        spans = base_spans(text)
        for _ in range(REWRITINGS if spans else 1):
            parts, tags, at = [], [], 0
            for start, kind, end in spans:
                if start >= at:
                    new = _rewritten(kind, text[start:end], rng)
                    parts += [text[at:start], new]
                    tags += [np.zeros(start - at, np.int64), np.full(len(new), 1 + kind)]
                    at = end
            new, tag = "".join([*parts, text[at:]]), np.concatenate([*tags, np.zeros(len(text) - at, np.int64)])
            unsure = [m for m in _MAYBE.finditer(new) if _is_card(m[0]) or _is_phone(m[0])]
            for maybe in [*unsure, *_ADDRESS.finditer(new)]:
                if not tag[maybe.start():maybe.end()].any():
                    tag[maybe.start():maybe.end()] = -1
            codes = np.pad(_encode(new), WINDOW, constant_values=9)
            tag = np.pad(tag, WINDOW)
            places = [m.start() for m in _TRIGGER.finditer(new)]
            for place in rng.sample(places, min(2, len(places))):
                begin = place + WINDOW - rng.randrange(WINDOW)
                if tag[begin:begin + WINDOW].min() >= 0:
                    rows.append((codes[begin:begin + WINDOW], tag[begin:begin + WINDOW]))
    if not rows:
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.int64)
    return np.stack([r[0] for r in rows]), np.stack([r[1] for r in rows])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands around the base spans of each text, or its digits and @ signs: up to four pieces, evenly spread."""
    for batch in batches:
        pieces = []
        for text in batch.column("text").to_pylist():
            places = [s[0] for s in base_spans(text)] or [m.start() for m in _TRIGGER.finditer(text)]
            pieces += [text[max(0, at - 100):at + 150] for at in places[::max(1, len(places) // 4)][:4]]
        yield pa.record_batch([pa.array(pieces, pa.string())], names=["text"])


def training_pieces(documents: DataFrame) -> list[str]:
    """Pieces of about ``TRAINING_TEXTS`` different texts of each sort, chosen by the texts' hashes.

    Only the chosen pieces leave their tasks, and copies of a text count as one.
    """
    digest, telling = F.xxhash64("text"), F.col("text").rlike(_TELLING)
    texts = documents.select("text").where(F.col("text").contains("@") | F.col("text").rlike("[0-9]"))
    sizes = dict(texts.groupBy(telling).agg(F.approx_count_distinct(digest)).collect())
    bound = {sort: int((2 * min(1.0, TRAINING_TEXTS / max(1, size)) - 1) * (2 ** 63 - 1024)) if size > TRAINING_TEXTS
             else 2 ** 63 - 1 for sort, size in sizes.items()}
    some = texts.where((digest <= bound.get(True, 0)) & telling | (digest <= bound.get(False, 0)) & ~telling)
    return sorted(r.text for r in some.mapInArrow(_surroundings, "text string").distinct().toLocalIterator())


def _plausible(kind: int, text: str) -> bool:
    if kind == 0:
        return bool(_ADDRESS.fullmatch(text))
    if kind == 1:
        return len(_NUMBER.findall(text)) == 4 and _is_ip(text)
    shape = re.fullmatch(r"[0-9]+([ .-][0-9]+)*" if kind == 2 else r"[+(]?[0-9][0-9() .-]*[0-9]", text)
    return bool(shape) and (_is_card(text) if kind == 2 else _is_phone(text))


def reconcile(spans: dict[Span, float]) -> list[Span]:
    """The disjoint spans of the largest total weight."""
    order = sorted(spans, key=lambda s: (s[2], s))
    ends, best = [s[2] for s in order], [(0.0, None)]
    for i, span in enumerate(order):
        before = bisect_right(ends, span[0], 0, i)
        taken = best[before][0] + spans[span]
        best.append((taken, before) if taken > best[-1][0] else (best[-1][0], None))
    chosen, i = [], len(order)
    while i:
        before = best[i][1]
        if before is None:
            i -= 1
        else:
            chosen.append(order[i - 1])
            i = before
    return sorted(chosen)


def _runs(tags: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, begin, kind, end) of the tagged stretches of each window."""
    edges = np.flatnonzero(np.diff(np.pad(tags, ((0, 0), (1, 1)), constant_values=-1), axis=1).ravel())
    rows, columns = np.divmod(edges, WINDOW + 1)
    for row, begin, end in zip(rows.tolist(), columns.tolist(), columns[1:].tolist()):
        if begin < end and tags[row, begin]:
            yield row, begin, int(tags[row, begin]) - 1, end


def _joined(runs: set[Span]) -> Iterator[Span]:
    """Stretches of one kind that meet or overlap, as one."""
    for kind in range(len(KINDS)):
        begin = end = -1
        for start, _, stop in sorted(r for r in runs if r[1] == kind):
            if start > end:
                if end >= 0:
                    yield begin, kind, end
                begin, end = start, stop
            end = max(end, stop)
        if end >= 0:
            yield begin, kind, end


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans of each text.

    Every kind of data has a digit or an @, so decoding starts with the windows that have one.  Where a
    span runs over the edge of a window, the next window is decoded too, and the parts are joined, so a
    span may be of any length.  A part that is cut off by an edge counts half as much as a whole span.
    """
    codes = [np.pad(_encode(t), (0, WINDOW), constant_values=9) if _TRIGGER.search(t) else None for t in texts]
    waiting = {(i, max(0, m.start() // STRIDE - back)) for i, text in enumerate(texts) if codes[i] is not None
               for m in _TRIGGER.finditer(text) for back in (0, 1)}
    seen = set(waiting)
    runs: list[dict[Span, float]] = [{} for _ in texts]
    while waiting:
        places, waiting = sorted(waiting), set()
        for part in range(0, len(places), WINDOWS_AT_ONCE):
            group = places[part:part + WINDOWS_AT_ONCE]
            tags = tagger.decode(np.stack([codes[i][w * STRIDE:w * STRIDE + WINDOW] for i, w in group]))
            for row, begin, kind, end in _runs(tags):
                i, w = group[row]
                at = w * STRIDE
                cut = [w - 1] * (begin == 0 and w > 0) + [w + 1] * (end == WINDOW and at + end < len(texts[i]))
                waiting |= {(i, other) for other in cut} - seen
                span = at + begin, kind, min(at + end, len(texts[i]))
                runs[i][span] = runs[i].get(span, 0) + (0.5 if cut else 1.0)
        seen |= waiting
    found = []
    for text, parts in zip(texts, runs):
        spans: dict[Span, float] = {}
        for start, kind, end in _joined(set(parts)):
            parts.setdefault((start, kind, end), 1.0)
        for (start, kind, end), weight in parts.items():
            piece = text[start:end].lstrip(_AROUND)
            start, piece = end - len(piece), piece.rstrip(_AROUND)
            if piece and _plausible(kind, piece):
                span = start, kind, start + len(piece)
                spans[span] = spans.get(span, 0) + len(piece) * weight
        found.append(reconcile(spans))
    return found


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` packed in ``document``, with ``base_spans`` and ``spans`` of personal data.

    A span has ``start``, ``kind`` (place in ``KINDS``) and ``end``, in code points, end exclusive.
    ``spans`` holds the base spans and those of the tagger that overlap none of them.  NULL and
    empty texts have none.  If no text holds personal data, there is nothing to learn from
    and only base spans can be found.  Repeated rows are each searched and keep their own row.
    """
    spark = documents.sparkSession
    x, y = training_windows(training_pieces(documents))
    tagger = None
    if y.any():
        tagger = Tagger(N_CLASSES, 1 + len(KINDS))
        tagger.fit(x, y, TRAINING_STEPS)
    shared = spark.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    as_rows = lambda spans: [[{"start": a, "kind": k, "end": b} for a, k, b in row] for row in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = [t or "" for t in field(batch, "text").to_pylist()]
                base = [base_spans(t) for t in texts]
                more = tagged_spans(texts, shared.value) if shared.value else [[]] * len(texts)
                spans = [sorted(b + [s for s in m if all(s[2] <= o[0] or s[0] >= o[2] for o in b)]) if m else b
                         for b, m in zip(base, more)]
                yield with_columns(batch, {"base_spans": pa.array(as_rows(base), kind), "spans": pa.array(as_rows(spans), kind)})

    rows = packed(documents)
    span = "array<struct<start: long, kind: int, end: long>>"
    return rows.mapInArrow(run, schema_with(rows, f"base_spans {span}, spans {span}"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts per kind of base span, and all places."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.col("base_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("document.doc_id", *counts, F.sha2(written("base_spans"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
