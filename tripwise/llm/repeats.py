"""Periodic stretches of words: lines, phrases or words written again and again in a row.

A run is a stretch of words that repeats with its smallest period at least twice and that no neighbouring
word extends.  Every run contains a Lyndon word as long as its period, in one of two orders of words,
and it is the longest Lyndon word from its place.  So each place gives two candidates; each is
extended to both sides as far as the period lasts, by the common extensions that suffix trees of the
words and of their reversal give in constant time.

A run of twelve words or more is covered by sequences of six words that occur twice in it.  Only
stretches covered by such sequences get suffix trees, which loses no run and spares most texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripwise.llm.rows import field, packed, schema_with, with_columns
from tripwise.llm.suffix_tree import SuffixTree
from tripwise.llm.text import NOT_SPACE, TextBlock, Words, find_words, hash_words, mix, text_blocks

# A run has this many words at least, and twice its period.
LEAST_WORDS = 12


def _following(order: np.ndarray) -> tuple[list[int], list[int]]:
    """For each place, the next one whose suffix sorts lower, and the next one whose suffix sorts higher."""
    size = len(order)
    ranks = np.empty(size, np.int64)
    ranks[order] = np.arange(size)
    out = []
    for rank in (ranks.tolist(), (-ranks).tolist()):
        after, waiting = [size] * size, []
        for at, value in enumerate(rank):
            while waiting and rank[waiting[-1]] > value:
                after[waiting.pop()] = at
            waiting.append(at)
        out.append(after)
    return out[0], out[1]


def find_runs(words: list, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, length, period) of every run of ``words``, by start, then period."""
    size = len(words)
    numbers: dict = {}
    sequence = [numbers.setdefault(w, len(numbers)) for w in words]
    forward, backward = SuffixTree(sequence), SuffixTree(sequence[::-1])
    place = np.arange(size)
    found = []
    for after in _following(forward.order):
        root_end = np.array(after[:size])
        real = root_end < size
        start, root_end = place[real], root_end[real]
        right = forward.common_prefixes(start, root_end)
        left = backward.common_prefixes(size - start, size - root_end)
        period = root_end - start
        found.append(np.stack([start - left, left + period + right, period], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least, 2 * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repeating_stretches(hashes: np.ndarray, bounds: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches of words, each inside one text, that are covered by sequences occurring twice there.

    A stretch may split when only occurrences inside it count, so the search goes on until none does.
    """
    grams = (least + 1) // 2
    stretches = np.stack([bounds[:-1], bounds[1:]], axis=1)
    rolled = np.zeros(max(0, len(hashes) - grams + 1), np.uint64)
    for i in range(grams if len(rolled) else 0):
        rolled = mix(rolled + hashes[i:i + len(rolled)])
    while True:
        stretches = stretches[stretches[:, 1] - stretches[:, 0] >= least]
        counts = stretches[:, 1] - stretches[:, 0] - grams + 1
        number = np.repeat(np.arange(len(stretches)), counts)
        places = np.arange(counts.sum()) + np.repeat(stretches[:, 0] - np.cumsum(counts) + counts, counts)
        keys = mix(rolled[places] + mix(number.astype(np.uint64)))
        order = np.argsort(keys)
        equal = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        # Places covered by a repeated sequence, counted up and down at its ends.
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, places[twice], 1)
        np.add.at(change, places[twice] + grams, -1)
        covered = np.append(np.cumsum(change[:-1]) > 0, False)
        opens = covered.copy()
        opens[1:] &= ~covered[:-1]
        # Two stretches that touch stay apart, as no sequence crosses from one to the other.
        opens[stretches[:, 0]] = covered[stretches[:, 0]]
        begins = np.flatnonzero(opens)
        limits = np.union1d(np.flatnonzero(~covered), begins)
        ends = limits[np.searchsorted(limits, begins, side="right")]
        smaller = np.stack([begins, ends], axis=1)
        if len(smaller) == len(stretches) and (smaller == stretches).all():
            return [tuple(s) for s in stretches.tolist()]
        stretches = smaller


def _kept_text(block: TextBlock, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words joined by one space.

    Where a kept word has another after it in its text, the byte behind it is white space and becomes the space.
    """
    change = np.zeros(len(block.data) + 1, np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept]] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    at = np.flatnonzero(kept)
    text = np.searchsorted(words.bounds, at, side="right")
    spaces = words.ends[at[:-1][text[1:] == text[:-1]]]
    data = block.data.copy()
    data[spaces], taken[spaces] = 0x20, True
    before = np.append(0, np.cumsum(taken))
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(before[block.bounds].astype(np.int64)),
                                            pa.py_buffer(data[taken]))


def _runs_of(block: TextBlock, least: int) -> tuple[list[np.ndarray], pa.Array]:
    """The runs of each text of ``block`` and its text without their repetitions."""
    words = find_words(block, NOT_SPACE)
    runs: list[list[np.ndarray]] = [[] for _ in range(len(block))]
    dropped = np.zeros(len(words.starts) + 1, np.int64)
    for begin, end in _repeating_stretches(hash_words(block.data, words), words.bounds, least):
        raw = block.data[words.starts[begin]:words.ends[end - 1]].tobytes()
        first = words.starts[begin]
        found = find_runs([raw[s - first:e - first] for s, e in zip(words.starts[begin:end].tolist(),
                                                                    words.ends[begin:end].tolist())], least)
        if len(found):
            start, length, period = found.T
            np.add.at(dropped, begin + start + period, 1)
            np.add.at(dropped, begin + start + length, -1)
            text = int(np.searchsorted(words.bounds, begin, side="right")) - 1
            runs[text].append(found + [begin - words.bounds[text], 0, 0])
    none = np.zeros((0, 3), np.int64)
    return [np.concatenate([none, *r]) for r in runs], _kept_text(block, words, np.cumsum(dropped[:-1]) == 0)


def _run_column(runs: list[np.ndarray]) -> pa.Array:
    start, length, period = (np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)).T
    offsets = np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array(start), pa.array(length), pa.array(period)], names=["start", "length", "period"]))


def find_repeats(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of each text of ``documents``, and the text without their repetitions.

    Words are parted by white space and compared byte by byte.  A run has at least ``least`` words and
    twice its smallest period.  Returns one row per input row: ``document`` (all its columns),
    ``runs`` (start and length in words, numbered from 0, and period; by start, then period) and
    ``collapsed`` (the words that no run contains after its first period, joined by single spaces).

    NULL, empty and wordless texts have no runs and collapse to an empty text.  Repeated rows come back
    repeated.  A task holds one text with its suffix trees, about 1 KB a word of a repeating stretch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(field(batch, "text")):
                runs, collapsed = _runs_of(block, least)
                yield with_columns(batch.slice(block.first_row, len(block)),
                                   {"runs": _run_column(runs), "collapsed": collapsed.cast(pa.string())})

    rows = packed(documents)
    return rows.mapInArrow(run, schema_with(
        rows, "runs array<struct<start: long, length: long, period: long>>, collapsed string"))
