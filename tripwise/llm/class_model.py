"""Scores texts with a class-based bigram language model.

Words are clustered into classes by the exchange algorithm: each word moves to the class where it
most raises the likelihood of the class bigrams.  The most frequent words start, one move at a time;
then all training words move together, in a few rounds over the whole corpus.  The end of a text has
a class of its own, and so have words that training did not show.  A text's probability is the
product of class transitions and of each word's probability within its class.

Counts and classes of the most frequent words are small enough to be sent to every task; those
of the others are looked up with a join, which no frequent word can skew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.labels import id_remainder
from tripwise.llm.tables import Scratch
from tripwise.llm.text import NOT_SPACE, find_words, hash_words, list_column, text_blocks
from tripwise.sources.tables import read_table

# Clustering starts with this many words; in the rounds after that, all words take part.
START_WORDS = 1_000
ROUNDS = 2
# The number of classes is this power of the number of distinct words, or CLASSES if that is more.
CLASSES = 24
CLASS_GROWTH = 0.3
SWEEPS = 4
ROWS_AT_ONCE = 2_048
# Counts and classes of this many words (32 bytes each) are sent to every task.
SHARED_COUNTS = 200_000
# The key of the token that ends each text; words hash to other values.
END = 0


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word, and the end of a text, occurs in the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [hash_words(b.data, find_words(b, NOT_SPACE)) for b in text_blocks(batch.column("text"))]
            words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
            yield pa.record_batch([pa.array(np.append(words.astype(np.int64), END)),
                                   pa.array(np.append(counts, batch.num_rows))], names=["word", "n"])
    return texts.mapInArrow(run, "word long, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_clusters(bigrams: np.ndarray, words: int, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each of the first ``words`` symbols of a square table of bigram counts.

    Symbols after those keep classes of their own, numbered from ``classes`` on.
    """
    symbols = len(bigrams)
    member = np.concatenate([np.arange(words) % classes, classes + np.arange(symbols - words)])
    total = classes + symbols - words
    one = np.zeros((symbols, total))
    one[np.arange(symbols), member] = 1
    table = one.T @ bigrams @ one
    follows, precedes = bigrams @ one, bigrams.T @ one
    gain = lambda x: x * np.log(np.maximum(x, 1e-300))
    for _ in range(sweeps):
        moves = 0
        for word in range(words):
            old, after, before, self_count = member[word], follows[word], precedes[word], bigrams[word, word]
            outer = after.copy(), before.copy()
            outer[0][old] -= self_count
            outer[1][old] -= self_count
            table[old] -= outer[0]
            table[:, old] -= outer[1]
            table[old, old] -= self_count
            rest, inner = table[:classes], np.arange(classes)
            change = gain(rest + outer[0]) - gain(rest)
            columns = (gain(table[:, :classes] + outer[1][:, None]) - gain(table[:, :classes])).T
            both = table[inner, inner]
            score = (change.sum(axis=1) - change[inner, inner] + columns.sum(axis=1) - columns[inner, inner]
                     + gain(both + outer[0][inner] + outer[1][inner] + self_count) - gain(both))
            for sums, own in ((table.sum(axis=1)[:classes], after.sum()), (table.sum(axis=0)[:classes], before.sum())):
                score -= gain(sums + own) - gain(sums)
            new = int(np.argmax(score)) if score.max() > score[old] + 1e-9 else old
            table[new] += outer[0]
            table[:, new] += outer[1]
            table[new, new] += self_count
            if new != old:
                moves += 1
                member[word] = new
                for side, source in ((follows, bigrams[:, word]), (precedes, bigrams[word])):
                    side[:, old] -= source
                    side[:, new] += source
        if not moves:
            break
    return member


@dataclass(frozen=True)
class WordClasses:
    """Classes of the training words; ``keys`` (sorted), ``counts`` and ``symbols`` of those that every task has.

    ``sizes`` has the log10 number of tokens of each class.  The class after those of words is that of
    unseen words, the next that of the ends of texts.
    """

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    sizes: np.ndarray

    @property
    def unseen(self) -> int:
        return len(self.sizes)

    @property
    def end(self) -> int:
        return len(self.sizes) + 1


def _look_up(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return place, keys[place] == words


def _sequence(column: pa.Array, of_word) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: word keys, positions of the texts' ends in the token sequence, and symbols with ends."""
    for block in text_blocks(column):
        found = find_words(block, NOT_SPACE)
        words = hash_words(block.data, found).astype(np.int64)
        ends = found.bounds[1:] + np.arange(len(block))
        is_end = np.zeros(len(words) + len(block), dtype=bool)
        is_end[ends] = True
        symbols = np.empty(len(is_end), dtype=np.int64)
        symbols[~is_end], symbols[is_end] = of_word(words)
        yield words, ends, symbols


def _numbered(shared, size: int):
    """Gives words the numbers that ``shared`` holds for them, others ``size`` - 2 and ends of texts ``size`` - 1."""
    def symbol(words: np.ndarray) -> tuple[np.ndarray, int]:
        keys, numbers = shared.value
        place, known = _look_up(keys, words)
        return (np.where(known, numbers[place], size - 2) if len(keys) else np.full(len(words), size - 2)), size - 1
    return symbol


def _count_pairs(shared, size: int):
    """How often each number follows each other one, as ``before * size + after``."""
    symbol = _numbered(shared, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for _, _, symbols in _sequence(batch.column("text"), symbol):
                before = np.concatenate([[size - 1], symbols[:-1]])
                total += np.bincount(before * size + symbols, minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])
    return run


def _count_neighbours(shared, size: int):
    """Per word of a batch: how often each class precedes it (0 on) and follows it (``size`` on)."""
    symbol = _numbered(shared, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sides = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
            for words, ends, symbols in _sequence(batch.column("text"), symbol):
                place = np.delete(np.arange(len(symbols)), ends)
                found.append(words)
                sides.append(np.stack([np.concatenate([[size - 1], symbols[:-1]])[place], size + symbols[place + 1]]))
            words, row = np.unique(np.concatenate(found), return_inverse=True)
            pairs, n = np.unique(row * (2 * size) + np.concatenate(sides, axis=1), return_counts=True)
            lengths = np.bincount(pairs // (2 * size), minlength=len(words))
            yield pa.record_batch([pa.array(words), list_column(pairs % (2 * size), lengths, pa.int16()),
                                   list_column(n, lengths, pa.int32())], names=["word", "sides", "counts"])
    return run


def _likeliest_class(between: np.ndarray, classes: int):
    """Per word: its count, and the class that makes its tokens likeliest between their neighbours.

    Rows come sorted by word.  Those of one word are summed as they pass, so a frequent word takes no
    more memory than a rare one.
    """
    onward = np.log(between / between.sum(axis=1, keepdims=True))
    entering = onward[:, :classes] - np.log(between.sum(axis=0)[:classes])
    gains = np.concatenate([entering, onward[:classes].T])
    width = len(gains)

    def choose(words: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([
            pa.array(words), pa.array(table[:, :width // 2].sum(axis=1).astype(np.int64)),
            pa.array((table @ gains).argmax(axis=1).astype(np.int64))], names=["word", "n", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, summed = np.zeros(0, np.int64), np.zeros((0, width))
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                words, row = np.unique(np.concatenate([last, batch.column("word").to_numpy()]), return_inverse=True)
                sides = batch.column("sides")
                place = np.repeat(row[len(last):], sides.value_lengths().to_numpy()) * width + sides.flatten().to_numpy()
                table = np.bincount(place, batch.column("counts").flatten().to_numpy(), len(words) * width)
                table = table.reshape(len(words), width)
                table[row[:len(last)]] += summed
                yield choose(words[:-1], table[:-1])
                last, summed = words[-1:], table[-1:]
        yield choose(last, summed)
    return run


def _pair_table(pairs: DataFrame, size: int) -> np.ndarray:
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[found["pair"].to_numpy(np.int64)] = found["n"]
    return table.reshape(size, size)


def _most_frequent(words: DataFrame, limit: int) -> DataFrame:
    """The most frequent ``words``, ``limit`` at most; of words about equally frequent (within a tenth), all or none.

    The driver sees how many words each frequency has, and then only the words that it keeps.
    """
    level = F.floor(F.log2("n") * 8)
    lowest, room = None, limit
    for row in words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        room -= row["words"]
        if room < 0:
            break
        lowest = row["level"]
    return words.where(level >= F.lit(lowest).cast("long"))


def classify_words(texts: DataFrame, counts: DataFrame, scratch: Scratch) -> tuple[DataFrame, WordClasses]:
    """(word, n, class) for every word of the column ``text`` of ``texts``, whose word counts are ``counts``.

    The most frequent words are clustered first.  In each round after that, every word moves to its best
    class given the classes that its neighbours had in the round before.
    """
    spark = texts.sparkSession
    words = counts.where(F.col("word") != END)
    classes = max(CLASSES, round(words.count() ** CLASS_GROWTH))
    start = words.orderBy(F.desc("n"), "word").limit(min(START_WORDS, SHARED_COUNTS)).toPandas()["word"].to_numpy(np.int64)
    order, size = np.argsort(start), len(start) + 2
    shared = spark.sparkContext.broadcast((start[order], order))
    bigrams = _pair_table(texts.mapInArrow(_count_pairs(shared, size), "pair long, n long"), size)
    keys, of_key, size = start[order], exchange_clusters(bigrams, len(start), classes)[order], classes + 2

    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast((keys, of_key))
        between = _pair_table(texts.mapInArrow(_count_pairs(shared, size), "pair long, n long"), size) + 0.5
        neighbours = texts.mapInArrow(_count_neighbours(shared, size), "word long, sides array<short>, counts array<int>")
        known = scratch.replace(neighbours.repartition("word").sortWithinPartitions("word").mapInArrow(
            _likeliest_class(between, classes), "word long, n long, class long"), "classes")
        frequent = _most_frequent(known, SHARED_COUNTS).toPandas().sort_values("word")
        keys, of_key = (frequent[c].to_numpy(np.int64) for c in ("word", "class"))

    sizes = np.ones(classes)
    for row in known.groupBy("class").agg(F.sum("n").alias("n")).collect():
        sizes[row["class"]] = row["n"]
    return known, WordClasses(keys, frequent["n"].to_numpy(np.int64), of_key, np.log10(sizes))


def _code_texts(shared):
    """Texts as sequences of classes, -1 for words that not every task knows; those are listed in ``rare``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        base, within = np.log10(m.counts + 1.0), np.log10(m.counts) - m.sizes[m.symbols]

        def symbol(words: np.ndarray) -> tuple[np.ndarray, int]:
            place, known = _look_up(m.keys, words)
            return (np.where(known, m.symbols[place], -1) if len(m.keys) else np.full(len(words), -1)), m.end

        for batch in batches:
            columns, coded, rare, rare_lengths = [], [], [], []
            for words, last, symbols in _sequence(batch.column("text"), symbol):
                place, known = _look_up(m.keys, words)
                bounds = np.concatenate([[0], last - np.arange(len(last))])
                per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
                pick = lambda values: per_text(np.where(known, values[place], 0.0)) if len(m.keys) else np.zeros(len(last))
                columns.append((np.diff(bounds) + 1, per_text(known), pick(base), pick(within)))
                coded.append(symbols)
                rare.append(words[~known])
                rare_lengths.extend(per_text(~known))
            tokens, n_known, base_sum, within_sum = (
                np.concatenate(c) for c in zip(*columns)) if columns else [np.zeros(0)] * 4
            keys = np.frombuffer(os.urandom(8 * batch.num_rows), dtype=np.int64)
            flat = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("training"), pa.array(keys), pa.array(tokens.astype(np.int64)),
                pa.array(n_known.astype(np.int64)), pa.array(base_sum), pa.array(within_sum),
                list_column(flat(coded).astype(np.int16), tokens.astype(np.int64), pa.int16()),
                list_column(flat(rare), rare_lengths, pa.int64()),
            ], names=["doc_id", "training", "row", "n_tokens", "n_known", "base", "within", "symbols", "rare"])
    return run


def _fill_in(shared):
    """Puts the classes ``found`` for rare words in their places; what is left is unseen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            lengths = batch.column("symbols").value_lengths().to_numpy()
            symbols = batch.column("symbols").flatten().to_numpy().copy()
            gaps = np.flatnonzero(symbols < 0)
            text_of = np.repeat(np.arange(batch.num_rows), lengths)
            gaps_of = np.bincount(text_of[gaps], minlength=batch.num_rows)
            found = batch.column("found")
            text = np.repeat(np.arange(batch.num_rows), found.value_lengths().fill_null(0).to_numpy())
            place, of_class, n = (found.flatten().field(i).to_numpy() for i in range(3))
            symbols[gaps[(np.cumsum(gaps_of) - gaps_of)[text] + place]] = of_class
            symbols[symbols < 0] = m.unseen
            more = lambda values: np.bincount(text, values, batch.num_rows)
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("training"), batch.column("n_tokens"),
                pa.array(batch.column("n_known").to_numpy() + np.bincount(text, minlength=batch.num_rows)),
                pa.array(batch.column("base").to_numpy() + more(np.log10(n + 1.0))),
                pa.array(batch.column("within").to_numpy() + more(np.log10(n) - m.sizes[of_class])),
                list_column(symbols, lengths, pa.int16()),
            ], names=["doc_id", "training", "n_tokens", "n_known", "base", "within", "symbols"])
    return run


def _moves(symbols: pa.Array, end: int, size: int) -> np.ndarray:
    """Each token's class and the one before it as one number; every text follows an end."""
    flat = symbols.flatten().to_numpy().astype(np.int64)
    return np.concatenate([[end], flat[:-1]])[:len(flat)] * size + flat


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text of ``documents`` under a model of its ``training`` rows.

    Returns a row per input row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score`` (the class
    model).  NULL and empty texts consist of their end.  Without training rows all tokens are
    unknown.  Perplexity is ``10 ** (-score / n_tokens)``.
    """
    scratch = Scratch(documents.sparkSession, "class-model")
    train = documents.where(training).select("text")
    counts = scratch.store(count_words(train), "counts")
    tokens, distinct, ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
        F.coalesce(F.max(F.when(F.col("word") == END, F.col("n"))), F.lit(0))).first()
    known, model = classify_words(train, counts, scratch)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    end, size = model.end, model.end + 1

    sums = "n_tokens long, n_known long, base double, within double, symbols array<short>"
    coded = scratch.store(
        documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
        .mapInArrow(_code_texts(shared), f"doc_id long, training boolean, row long, {sums}, rare array<long>"), "coded")
    found = (coded.select("row", F.posexplode("rare").alias("place", "word")).join(known, "word")
             .groupBy("row").agg(F.collect_list(F.struct("place", "class", "n")).alias("found")))
    filled = scratch.store(coded.drop("rare").join(found, "row", "left").mapInArrow(
        _fill_in(shared), f"doc_id long, training boolean, {sums}"), "filled")

    def count_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_moves(batch.column("symbols"), end, size), minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    between = _pair_table(filled.where("training").select("symbols").mapInArrow(count_moves, "pair long, n long"), size)
    between[model.unseen] = between.sum(axis=0) / max(1.0, between.sum())
    between += 0.5
    transitions = np.log10(between / between.sum(axis=1, keepdims=True)).ravel()

    def add_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = np.concatenate([[0], np.cumsum(transitions[_moves(batch.column("symbols"), end, size)])])
            bounds = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())])
            yield pa.record_batch([
                *(batch.column(c) for c in ("doc_id", "n_tokens", "n_known", "base")),
                pa.array(batch.column("within").to_numpy() + np.diff(moved[bounds]))],
                names=["doc_id", "n_tokens", "n_known", "base", "score"])

    unit = float(np.log10(tokens + distinct + 1))
    return filled.drop("training").mapInArrow(
        add_moves, "doc_id long, n_tokens long, n_known long, base double, score double").select(
        "doc_id", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1)) - F.col("n_tokens") * unit).alias("base_score"), "score")


def text_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every row of ``documents``; a seventh of the ids is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    return score_texts(documents, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
