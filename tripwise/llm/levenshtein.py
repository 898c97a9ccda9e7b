"""One automaton that recognises the terms of a lexicon, misspelled ones included.

The lexicon is a trie.  Its intersection with the Levenshtein automata of all words is found by
following, for every prefix read so far, the trie nodes reachable with few enough edits; each
set of such nodes is one state of the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripwise.llm.text import LOWER, TextBlock, Words

NONE, MISSPELLED, EXACT = 0, 1, 2
# Later bytes of a character are skipped, so that an edit changes a character, not a byte.
_LATER_BYTES = range(0x80, 0xC0)


@dataclass(frozen=True)
class Lexicon:
    """``words`` match whole; ``stems`` match any word that begins with them."""

    words: frozenset[str]
    stems: frozenset[str]
    fuzzy_letters: int = 5


@dataclass(frozen=True)
class TermAutomaton:
    """Transition table by (state, byte class) and what a word ending in each state is."""

    classes: np.ndarray
    table: np.ndarray
    result: np.ndarray

    def match(self, block: TextBlock, words: Words) -> np.ndarray:
        """NONE, MISSPELLED or EXACT for each word; all words take each step together."""
        state = np.ones(len(words.starts), dtype=np.int32)
        going, step = np.arange(len(state)), 0
        while len(going):
            at = words.starts[going] + step
            inside = at < words.ends[going]
            going, at = going[inside], at[inside]
            state[going] = self.table[state[going], self.classes[block.data[at]]]
            going = going[state[going] > 0]
            step += 1
        return self.result[state]


def _first_bytes(term: str) -> bytes:
    return bytes(LOWER[ch.encode()[0]] for ch in term)


def compile_lexicon(lexicon: Lexicon) -> TermAutomaton:
    """The automaton of ``lexicon``; one edit is allowed in terms of ``fuzzy_letters`` or more."""
    trie: list[dict[int, int]] = [{}]
    ends: dict[int, set[tuple[bool, bool]]] = {}
    fuzzy_below = [False]
    for stem, terms in ((False, lexicon.words), (True, lexicon.stems)):
        for term in sorted(terms):
            fuzzy, node = len(term) >= lexicon.fuzzy_letters, 0
            fuzzy_below[0] |= fuzzy
            for byte in _first_bytes(term):
                if byte not in trie[node]:
                    trie[node][byte] = len(trie)
                    trie.append({})
                    fuzzy_below.append(False)
                node = trie[node][byte]
                fuzzy_below[node] |= fuzzy
            ends.setdefault(node, set()).add((stem, fuzzy))

    letters = sorted({b for node in trie for b in node})
    classes = np.full(256, len(letters), dtype=np.int32)
    for i, letter in enumerate(letters):
        classes[letter] = i
        if 0x61 <= letter <= 0x7A:
            classes[letter - 32] = i
    same = len(letters) + 1
    classes[list(_LATER_BYTES)] = same

    def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """``places`` with those reached by a letter left out; best one per trie node."""
        places |= {(child, 1) for node, edits in places if not edits
                   for child in trie[node].values() if fuzzy_below[child]}
        return frozenset((n, e) for n, e in places if not e or (n, 0) not in places)

    def worth(places: frozenset[tuple[int, int]], stems_only: bool) -> int:
        best = NONE
        for node, edits in places:
            for stem, fuzzy in ends.get(node, ()):
                if (stem or not stems_only) and (fuzzy or not edits):
                    best = max(best, MISSPELLED if edits else EXACT)
        return best

    dead, start = frozenset(), closed({(0, 0)})
    numbers, order = {(dead, NONE): 0, (start, NONE): 1}, [(dead, NONE), (start, NONE)]
    table, result = [], []
    for places, held in order:
        result.append(max(held, worth(places, stems_only=False)))
        row = []
        for i in range(len(letters) + 1):
            letter = letters[i] if i < len(letters) else None
            moved = {(trie[n][letter], e) for n, e in places if letter in trie[n]}
            moved |= {(child, 1) for n, e in places if not e for child in trie[n].values() if fuzzy_below[child]}
            moved |= {(n, 1) for n, e in places if not e and fuzzy_below[n]}
            after = closed(moved)
            key = (after, max(held, worth(after, stems_only=True)))
            if not after and key[1] == NONE:
                key = (dead, NONE)
            if key not in numbers:
                numbers[key] = len(order)
                order.append(key)
            row.append(numbers[key])
        table.append([*row, len(table)])
    return TermAutomaton(classes, np.array(table, dtype=np.int32), np.array(result, dtype=np.int8))
