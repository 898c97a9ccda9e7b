"""Words and word hashes of Arrow text columns, computed for a whole block of texts at once.

Texts are looked at as UTF-8 bytes.  Word alphabets are sets of byte values, which is exact
for alphabets that exclude only ASCII characters: every byte of a longer character is then
a word byte.  Case folding touches A-Z alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[_SPACES] = False

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass(frozen=True)
class TextBlock:
    """Consecutive texts of a column: their bytes, and where each begins and ends in them."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass(frozen=True)
class Words:
    """Byte spans of the words of a block; text ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of ``column`` in blocks of about ``block_bytes``; a NULL text is empty.

    A text is never cut, so a longer one forms a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def find_words(block: TextBlock, alphabet: np.ndarray) -> Words:
    """Longest runs of ``alphabet`` bytes inside each text."""
    inside = alphabet[block.data]
    filled = block.bounds[:-1] < block.bounds[1:]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first, last = block.bounds[:-1][filled], block.bounds[1:][filled] - 1
    opens[first], closes[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C17
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[LOWER]
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        size = 1 << (length - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def hash_words(data: np.ndarray, words: Words, block_bytes: int = BLOCK_BYTES) -> np.ndarray:
    """A 64-bit hash of each word, letters A-Z counting as a-z.

    A word's hash is a polynomial in its bytes, read off running sums over the data, so
    the cost does not depend on how the bytes split into words.
    """
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        begin = words.starts[at]
        upto = int(np.searchsorted(words.ends, begin + block_bytes, side="right"))
        upto = max(upto, at + 1)
        part = data[begin:words.ends[upto - 1]]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[part] * up[:len(part)], out=sums[1:])
        starts, ends = words.starts[at:upto] - begin, words.ends[at:upto] - begin
        out[at:upto] = mix((sums[ends] - sums[starts]) * down[starts])
        at = upto
    return out


def hash_word(word: str) -> int:
    """The hash that ``hash_words`` gives this one word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(hash_words(data, Words(np.array([0]), np.array([len(data)]), np.array([0, 1])))[0])


def list_column(values: np.ndarray, lengths: list[int], kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose rows take ``lengths`` consecutive ``values`` each."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
