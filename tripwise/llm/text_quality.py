"""Scores the quality of documents with a kernel model of simple text statistics.

Random Fourier features approximate a Gaussian kernel over the statistics of a text.  Every
partition sums its part of the normal equations, so fitting takes one pass over any number of
labelled documents.  Isotonic regression on scores of documents left out of the fit turns
ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.labels import id_remainder, one_label_each
from tripwise.llm.rows import field, packed, schema_with, with_columns
from tripwise.llm.tables import Scratch
from tripwise.llm.text import NOT_SPACE, find_words, hash_words, mix, text_blocks
from tripwise.sources.tables import read_table

FOURIER = 192
FOLDS = 4
RIDGE = 1.0
# Partial sums are added up in tasks until at most this many are left for the driver.
SUMS_TO_DRIVER = 16

_PUNCTUATION = b".,!?#$%&*|@-()/:;<>\"'=+_"
_GROUPS = np.full(256, 5, dtype=np.int64)
_GROUPS[0x61:0x7B], _GROUPS[0x41:0x5B], _GROUPS[0x30:0x3A] = 0, 1, 2
_GROUPS[[0x20, 0x09]], _GROUPS[[0x0A, 0x0D]] = 3, 4
for _i, _byte in enumerate(_PUNCTUATION):
    _GROUPS[_byte] = 6 + _i
_N_GROUPS = 6 + len(_PUNCTUATION)
STATISTICS = _N_GROUPS + 6


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row per text: shares of character groups, lengths, and how much repeats itself."""
    out = np.zeros((len(column), STATISTICS))
    for block in text_blocks(column):
        n, sizes = len(block), np.diff(block.bounds)
        cell = np.repeat(np.arange(n) * _N_GROUPS, sizes) + _GROUPS[block.data]
        groups = np.bincount(cell, minlength=n * _N_GROUPS).reshape(n, _N_GROUPS)
        words = find_words(block, NOT_SPACE)
        counts = np.diff(words.bounds)
        hashes = hash_words(block.data, words)
        triples = hashes.copy()
        triples[:-2] = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:])))
        lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        part = out[block.first_row:block.first_row + n]
        part[:, :_N_GROUPS] = np.sqrt(groups / np.maximum(sizes, 1)[:, None])
        part[:, -6] = np.log1p(sizes)
        part[:, -5] = np.log1p(counts)
        part[:, -4] = np.log1p((lengths[words.bounds[1:]] - lengths[words.bounds[:-1]]) / np.maximum(counts, 1))
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            part[i, -3] = _distinct_share(hashes[a:b])
            part[i, -2] = _distinct_share(triples[a:max(a, b - 2)])
        part[:, -1] = sizes == 0
    return out


def _distinct_share(values: np.ndarray) -> float:
    if len(values) < 2:
        return 1.0
    values = np.sort(values)
    return (1 + np.count_nonzero(values[1:] != values[:-1])) / len(values)


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random features, ridge weights (one column per fold left out, the last for none) and calibration."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.spread, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(x), 1))], axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), self.steps[1][0])
        return np.interp(self.raw(x)[:, -1], *self.steps)


def isotonic(values: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising function closest to ``targets`` over sorted ``values``: centres and heights of its steps."""
    steps: list[list[float]] = []
    for value, target, weight in zip(values, targets, weights):
        steps.append([value * weight, target * weight, weight])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    table = np.array(steps)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for part in batch.column("sums"):
            part = np.frombuffer(part.as_buffer(), dtype=np.float64)
            total = part.copy() if total is None else total + part
    if total is not None:
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["sums"])


def fit_quality(training: DataFrame, seed: int = 7) -> QualityModel:
    """The model of ``training`` rows (x: statistics, label: 0 or 1, fold)."""
    moments = training.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v"), F.stddev_pop("v"))
    moments = sorted(tuple(r) for r in moments.collect())
    share = training.agg(F.avg("label")).first()[0]
    rng = np.random.default_rng(seed)
    table = np.array(moments) if moments else np.zeros((STATISTICS, 3))
    model = QualityModel(table[:, 1], np.maximum(table[:, 2], 1e-3),
                         rng.normal(size=(STATISTICS, FOURIER)) / np.sqrt(STATISTICS),
                         rng.uniform(0, 2 * np.pi, FOURIER))
    if share in (None, 0, 1):
        return QualityModel(model.centre, model.spread, model.directions, model.phases,
                            steps=(np.array([0.0]), np.array([0.5 if share is None else float(share)])))
    size = FOURIER + 2

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            x, y, fold = _arrays(batch)
            z = np.concatenate([model.features(x), y[:, None]], axis=1)
            for i in range(FOLDS):
                sums[i] += z[fold == i].T @ z[fold == i]
        yield pa.record_batch([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    sums = training.mapInArrow(normal_equations, "sums binary")
    parts = training.rdd.getNumPartitions()
    while parts > SUMS_TO_DRIVER:
        parts = -(-parts // SUMS_TO_DRIVER)
        sums = sums.repartition(parts).mapInArrow(_sum_parts, "sums binary")
    folds = sum(np.frombuffer(r.sums, dtype=np.float64).reshape(FOLDS, size, size) for r in sums.toLocalIterator())
    penalty = np.eye(size - 1) * RIDGE / FOURIER
    penalty[-1, -1] = 1e-6
    weights = np.stack([np.linalg.solve(s[:-1, :-1] + penalty, s[:-1, -1])
                        for s in [*(folds.sum(axis=0) - folds), folds.sum(axis=0)]], axis=1)
    fitted = QualityModel(model.centre, model.spread, model.directions, model.phases, weights)

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, fold = _arrays(batch)
            raw = fitted.raw(x)[np.arange(len(x)), fold]
            yield pa.record_batch([pa.array(np.round(np.clip(raw, -1, 2) * 200) / 200), pa.array(y)], names=["raw", "y"])

    bins = training.mapInArrow(left_out, "raw double, y double").groupBy("raw").agg(F.avg("y"), F.count("*"))
    raw, y, n = np.array(sorted(tuple(r) for r in bins.collect()), dtype=float).T
    return QualityModel(model.centre, model.spread, model.directions, model.phases, weights, isotonic(raw, y, n))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = batch.column("x").flatten().to_numpy().reshape(-1, STATISTICS)
    return x, batch.column("label").to_numpy().astype(float), batch.column("fold").to_numpy()


def score_quality(documents: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``documents`` packed in ``document``, with ``score``: the probability of being a good text.

    ``labels`` has (doc_id, quality); only its rows that satisfy ``training`` are learned from, all of
    them.  Scores depend on the text alone; NULL and empty texts are scored like any other.
    Without labels of both kinds every score is the share of good labels, or 0.5.
    """
    scratch = Scratch(documents.sparkSession, "quality")
    rows = packed(documents)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(list(x), pa.list_(pa.float64()))],
                                  names=["doc_id", "x"])

    known = one_label_each(labels, "quality", training)
    measured = documents.select("doc_id", "text").mapInArrow(labelled, "doc_id long, x array<double>")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    train = scratch.store(measured.join(known, "doc_id").select("x", "label", fold.alias("fold")), "training")
    model = documents.sparkSession.sparkContext.broadcast(fit_quality(train))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(field(batch, "text"))
            yield with_columns(batch, {"score": pa.array(np.clip(model.value.score(x), 0, 1))})

    return rows.mapInArrow(score, schema_with(rows, "score double"))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``; a third of the ids is held out from training."""
    held_out = lambda doc_id: id_remainder(doc_id, 3) == 1
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                           ~held_out(F.col("doc_id")))
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
