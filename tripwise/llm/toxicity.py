"""Scores documents for toxicity by abusive terms and the way they are used.

A lexicon of terms and stems is mined from labelled documents.  One automaton finds its terms
in every text, misspelled ones included.  The words around each hit tell abuse from quotation;
a logistic model turns the hits of a document into a probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.labels import id_remainder, one_label_each, sample_of_labels
from tripwise.llm.levenshtein import EXACT, NONE, Lexicon, compile_lexicon
from tripwise.llm.rows import field, packed, schema_with, with_columns
from tripwise.llm.text import ALPHANUMERIC, find_words, text_blocks
from tripwise.sources.tables import read_table

# Labelled documents used to mine the lexicon and to fit the model; a random sample if there are more.
TRAINING_ROWS = 20_000
STEM_LETTERS = range(4, 8)
LEXICON_SIZE = 5_000
THRESHOLD = 0.3

CONTEXT_BYTES = 80
# Straight, curly and angled double quotes in UTF-8.
_QUOTES = re.compile(rb"\"|\xe2\x80[\x9c\x9d\x9e]|\xc2[\xab\xbb]")
_REPORTED = re.compile(rb"\b(said|says|called|wrote|quote[ds]?|word|term|calling|so-called|dijo|dit|sagte)\b", re.I)
_ADDRESSED = re.compile(rb"\b(you|your|you're|u|ur|du|dich|toi|vous|tu|te)\b", re.I)

FEATURES = 7


def mine_lexicon(texts: DataFrame) -> Lexicon:
    """The words and stems that are far more frequent in toxic than in other texts.

    ``texts`` has (text, label).  A term is kept when its split over the labels is less likely to be
    chance than one in twenty among all candidates.  Documents nominate terms; what counts in
    the end is how many different words a term follows, which copies of one text do not raise.
    Terms that begin alike are kept as one, the longest that still has nearly all their contexts.
    """
    share = texts.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return Lexicon(frozenset(), frozenset())
    counts = (texts.mapInArrow(_count_terms, "term string, toxic long, other long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic + other >= 4").cache())
    limit = math.log(20 * max(1, counts.count()))
    nominated = _surprising(counts, share, limit)
    terms = frozenset(r.term for r in nominated.collect())
    contexts = (texts.mapInArrow(_find_contexts(terms), "term string, before long, label int").distinct()
                .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")))
    found = _surprising(contexts, share, limit).collect()
    counts.unpersist()
    support = {r.term: r.toxic for r in found}
    shortest: set[str] = set()
    for term in sorted(support, key=lambda t: (len(t.rstrip("$")), t)):
        if not any(term[:n] in shortest for n in STEM_LETTERS):
            shortest.add(term)
    kept = {max((t for t in support if t.startswith(first) and support[t] >= 0.9 * support[first]), key=len)
            for first in shortest}
    return Lexicon(frozenset(t[:-1] for t in kept if t.endswith("$")), frozenset(t for t in kept if not t.endswith("$")))


def _surprising(counts: DataFrame, share: float, limit: float) -> DataFrame:
    """The rows (term, toxic, other) whose split differs from ``share`` by more than chance allows."""
    seen = F.col("toxic") + F.col("other")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (seen * (1 - share)))).otherwise(0))
    return (counts.where((F.col("toxic") >= 0.8 * seen) & (F.col("toxic") > seen * share) & (surprise > limit))
            .orderBy(F.desc(surprise), "term").limit(LEXICON_SIZE))


_TERM = re.compile("[a-z\x80-\U0010ffff]{3,30}")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            terms = set()
            for word in set(_TERM.findall((text or "").lower())):
                terms.add(word + "$")
                terms.update(word[:n] for n in STEM_LETTERS if n <= len(word))
            counts[label].update(terms)
    # A term of few documents in every partition can still be frequent overall, so all are passed on.
    terms = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at:at + 50_000]
        yield pa.record_batch([pa.array(part), pa.array([counts[1][t] for t in part], pa.int64()),
                               pa.array([counts[0][t] for t in part], pa.int64())], names=["term", "toxic", "other"])


def _find_contexts(terms: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                before = ""
                for word in _TERM.findall((text or "").lower()):
                    for term in (word + "$", *(word[:n] for n in STEM_LETTERS)):
                        if term in terms:
                            found.add((term, zlib.crc32(before.encode()), label))
                    before = word
            rows = list(zip(*found)) or [[], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(rows, (pa.string(), pa.int64(), pa.int32()))],
                                  names=["term", "before", "label"])
    return run


def quotation(before: bytes, after: bytes) -> float:
    """How much the text around a term reads like a quotation: 0 for abuse, 1 for a report of it."""
    opened, closed = len(_QUOTES.findall(before)) % 2, bool(_QUOTES.search(after))
    score = 0.6 * (opened and closed) + 0.3 * bool(_REPORTED.search(before)) - 0.3 * bool(_ADDRESSED.search(before + after))
    return min(1.0, max(0.0, score))


def hit_features(column: pa.Array, automaton) -> np.ndarray:
    """One row per text: counts of exact, misspelled and quoted hits, their density and a constant."""
    out = np.zeros((len(column), FEATURES))
    out[:, 0] = 1
    for block in text_blocks(column):
        words = find_words(block, ALPHANUMERIC)
        kinds = automaton.match(block, words)
        hits = np.flatnonzero(kinds != NONE)
        rows = np.searchsorted(words.bounds, hits, side="right") - 1
        sums = np.zeros((len(block), 3))
        for hit, row in zip(hits, rows):
            begin, end = words.starts[hit], words.ends[hit]
            before = block.data[max(block.bounds[row], begin - CONTEXT_BYTES):begin].tobytes()
            after = block.data[end:min(block.bounds[row + 1], end + CONTEXT_BYTES)].tobytes()
            quoted = quotation(before, after)
            sums[row] += (1 - quoted, 0, quoted) if kinds[hit] == EXACT else (0, 1 - quoted, quoted)
        part = out[block.first_row:block.first_row + len(block)]
        part[:, 1:4] = np.log1p(sums)
        part[:, 4] = sums[:, 0] > 0.5
        part[:, 5] = sums[:, 1] > 0.5
        part[:, 6] = 100 * sums[:, :2].sum(axis=1) / (np.diff(words.bounds) + 20)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic model, by Newton's method."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``documents`` packed in ``document``, with ``score``: the probability of being toxic.

    ``labels`` has (doc_id, toxic); only its rows that satisfy ``training`` are learned from, at most
    ``TRAINING_ROWS`` of them.  Scores depend on the text alone, so repeated rows score alike.
    NULL and empty texts get the score of a text without hits.  Without labels of both kinds
    every score is the share of toxic labels, or 0.
    """
    spark = documents.sparkSession
    chosen = sample_of_labels(one_label_each(labels, "toxic", training), TRAINING_ROWS)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    automaton = compile_lexicon(mine_lexicon(texts))
    shared = spark.sparkContext.broadcast(automaton)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = hit_features(batch.column("text"), shared.value)
            yield pa.record_batch([pa.array(list(x), pa.list_(pa.float64())), batch.column("label")], names=["x", "label"])

    rows = texts.mapInArrow(features, "x array<double>, label int").toPandas()
    weights = np.zeros(FEATURES)
    weights[0] = -30
    if len(rows):
        weights = fit_logistic(np.stack(rows["x"]), rows["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logit = hit_features(field(batch, "text"), shared.value) @ weights
            yield with_columns(batch, {"score": pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))})

    table = packed(documents)
    return table.mapInArrow(score, schema_with(table, "score double"))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a quarter of the ids is held out from training."""
    held_out = lambda doc_id: id_remainder(doc_id, 4) == 2
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                            ~held_out(F.col("doc_id")))
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
