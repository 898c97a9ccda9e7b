"""Common extensions of two places of a sequence, in constant time, by a suffix tree.

The tree is built from left to right by Ukkonen's algorithm.  An Euler tour lists the string depths of
its nodes; the least depth between the first visits of two leaves is that of their lowest common
ancestor, which is the length of the longest common prefix of the two suffixes.
"""

from __future__ import annotations

import numpy as np

# Depths are kept as the least of each block of this many, and looked up singly at the two ends.
BLOCK = 16


class SuffixTree:
    """Suffix tree of a list of integers from 0; an end mark below all of them is added."""

    def __init__(self, sequence: list[int]) -> None:
        self.size = len(sequence)
        self._text = [*sequence, -1]
        self._build()
        self._walk()

    def _build(self) -> None:
        text, end = self._text, self.size + 1
        # A node's incoming edge reads text[start:stop]; leaves stop at the end of the text.
        starts, stops, links, children = [0], [0], [0], [{}]
        node = edge = length = pending = 0
        for at, symbol in enumerate(text):
            pending += 1
            last = 0
            while pending:
                if not length:
                    edge = at
                branch = children[node]
                child = branch.get(text[edge])
                if child is None:
                    branch[text[edge]] = len(starts)
                    starts.append(at)
                    stops.append(end)
                    links.append(0)
                    children.append(None)
                    if last:
                        links[last] = node
                    last = 0
                else:
                    start = starts[child]
                    span = stops[child] - start
                    if length >= span:
                        node = child
                        edge += span
                        length -= span
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if last:
                            links[last] = node
                        break
                    split = len(starts)
                    starts += [start, at]
                    stops += [start + length, end]
                    links += [0, 0]
                    children += [{text[start + length]: child, symbol: split + 1}, None]
                    branch[text[edge]] = split
                    starts[child] = start + length
                    if last:
                        links[last] = split
                    last = split
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = at - pending + 1
        self._starts, self._stops, self._children = starts, stops, children

    def _walk(self) -> None:
        """The Euler tour, children in the order of their symbols, so that leaves come in suffix order."""
        starts, stops, children, end = self._starts, self._stops, self._children, self.size + 1
        tour, leaves, places = [], [], []
        waiting, depths = [0], [0]
        while waiting:
            node, depth = waiting.pop(), depths.pop()
            if node < 0:
                tour.append(depth)
                continue
            depth += stops[node] - starts[node]
            branch = children[node]
            if branch is None:
                leaves.append(end - depth)
                places.append(len(tour))
                tour.append(depth)
                continue
            tour.append(depth)
            for symbol in sorted(branch, reverse=True):
                waiting += (-1, branch[symbol])
                depths += (depth, depth)
        del self._starts, self._stops, self._children
        self.order = np.array(leaves)
        self._first = np.empty(end, np.int64)
        self._first[self.order] = places
        padded = np.full(-(-len(tour) // BLOCK) * BLOCK, end, np.int32)
        padded[:len(tour)] = tour
        blocks = padded.reshape(-1, BLOCK)
        self._from_left = np.minimum.accumulate(blocks, axis=1).ravel()
        self._from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self._tour = padded
        self._levels = [blocks.min(axis=1)]
        while 2 << len(self._levels) <= 2 * len(blocks):
            below, step = self._levels[-1], 1 << len(self._levels) - 1
            self._levels.append(np.minimum(below[:-step], below[step:]))

    def common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far the suffixes from ``a[i]`` and from ``b[i]`` agree; places up to the size are allowed."""
        low, high = np.minimum(self._first[a], self._first[b]), np.maximum(self._first[a], self._first[b])
        first, last = low // BLOCK, high // BLOCK
        out = np.minimum(self._from_right[low], self._from_left[high])
        between = last - first - 1
        far = np.flatnonzero(between > 0)
        level = np.frexp(between[far].astype(np.float64))[1] - 1
        for k in np.unique(level):
            rows = far[level == k]
            part = self._levels[k]
            out[rows] = np.minimum(out[rows], np.minimum(part[first[rows] + 1], part[last[rows] - (1 << int(k))]))
        near = np.flatnonzero(between < 0)
        if len(near):
            places = low[near, None] + np.arange(BLOCK)
            inside = places <= high[near, None]
            out[near] = np.where(inside, self._tour[np.minimum(places, len(self._tour) - 1)], self.size + 1).min(axis=1)
        return out.astype(np.int64)
