"""Finds text of benchmark items inside documents.

Benchmark texts and documents are normalised alike: words of letters and digits, A-Z in lower
case, one space between them.  Every ten consecutive words of an item form a window; one
Aho-Corasick automaton holds all windows and reads each document once.  Hits are mapped back
to places in the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.rows import field, packed, schema_with, with_columns
from tripwise.llm.tables import Scratch
from tripwise.llm.text import ALPHANUMERIC, LOWER
from tripwise.sources.tables import read_table

WINDOW_WORDS = 10
# An automaton takes about 300 bytes for each byte of benchmark text.  Larger benchmarks are
# split over several automata, which read the documents one after the other.
AUTOMATON_TEXT_BYTES = 512 << 10

_NORMAL = bytes(int(LOWER[b]) if ALPHANUMERIC[b] else 0x20 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

_COLUMNS = ("n_words long, hit_words array<long>, items array<string>, "
            "spans array<struct<start: long, end: long>>")


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as they are compared."""
    return (text or "").encode().translate(_NORMAL).split()


def build_automaton(items: Iterable[tuple[str, str | None]], window: int) -> ahocorasick.Automaton:
    """The automaton of all windows of (item id, text) pairs; values are (words, item ids)."""
    owners: dict[bytes, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            key = b" %s " % b" ".join(part)
            owners[key] = (len(part), owners[key][1] | {item})
    automaton = ahocorasick.Automaton()
    for key, value in owners.items():
        automaton.add_word(key.decode("latin-1"), value)
    automaton.make_automaton()
    return automaton


def find_hits(words: list[bytes], automaton: ahocorasick.Automaton, hit: bytearray) -> set[str]:
    """Mark in ``hit`` the words inside any window; returns the items whose windows occur."""
    items: set[str] = set()
    if not len(automaton) or not words:
        return items
    line = (b" %s " % b" ".join(words)).decode("latin-1")
    seen, upto = 0, 0
    for end, (length, owners) in automaton.iter(line):
        upto += line.count(" ", seen, end)
        seen = end
        hit[upto - length:upto] = b"\1" * length
        items |= owners
    return items


def _runs(hit: bytearray) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(b"\1+", hit)]


def _scan(items, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items.value, window)
        for batch in batches:
            n_words, hits, found, spans = [], [], [], []
            before = [[]] * batch.num_rows, [[]] * batch.num_rows
            if "items" in batch.schema.names:
                before = batch.column("hit_words").to_pylist(), batch.column("items").to_pylist()
            for text, old_hits, old_items in zip(field(batch, "text"), *before):
                text = text.as_py() or ""
                words = normal_words(text)
                hit = bytearray(len(words))
                for begin, end in zip(old_hits[::2], old_hits[1::2]):
                    hit[begin:end] = b"\1" * (end - begin)
                items_here = find_hits(words, automaton, hit) | set(old_items)
                runs = _runs(hit)
                places = [m.span() for m in _WORD.finditer(text)] if runs else []
                n_words.append(len(words))
                hits.append([x for run in runs for x in run])
                found.append(sorted(items_here))
                spans.append([{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs])
            yield with_columns(batch, {
                "n_words": pa.array(n_words, pa.int64()),
                "hit_words": pa.array(hits, pa.list_(pa.int64())),
                "items": pa.array(found, pa.list_(pa.string())),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            })
    return run


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of an item of ``benchmark``.

    An item of fewer words is one window; one without words never occurs.  Returns a row per
    input row: ``document`` (the row as it came, with all its columns), ``n_words``,
    ``hit_words`` (first and last-plus-one word of each run of hit words, flat), ``items``
    (sorted ids of the items found) and ``spans`` (the runs as code points of the original
    text, end exclusive).  A NULL text has no words and no hits.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / AUTOMATON_TEXT_BYTES))
    spark = documents.sparkSession
    scratch = Scratch(spark, "benchmark-text")
    rows = packed(documents)
    schema = schema_with(rows, _COLUMNS)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        held = spark.sparkContext.broadcast([tuple(r) for r in own.toLocalIterator()])
        rows = rows.mapInArrow(_scan(held, window), schema)
        if part < parts - 1:
            rows = scratch.replace(rows, "scanned")
    return rows


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in the ``documents`` table, counted per document."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate(
        F.sequence(F.lit(0), F.size("hit_words") - 1), F.lit(0).cast("long"),
        lambda total, i: total + F.get("hit_words", i) * F.when(i % 2 == 1, 1).otherwise(-1))
    return found.select(
        "document.doc_id", "n_words",
        F.when(F.size("hit_words") == 0, 0).otherwise(n_hit).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
