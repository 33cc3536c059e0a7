"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Python tasks read texts as Arrow columns. These helpers find the words of a
whole column slice and give each a 64-bit hash without creating a Python
string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20
#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection with good avalanche)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words separated by ASCII white space only.
SPACED = _byte_table(bytes([*range(0x09, 0x0E), 0x20]))
#: Words of letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[_LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, factor in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` covers bytes ``start[i]`` to
    ``end[i]`` of ``data``; text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def text(self, i: int, j: int) -> str:
        """Words ``i`` to ``j`` (exclusive) in lower case, joined by blanks."""
        return " ".join(_LOWER[self.data[a:b]].tobytes().decode("utf-8", "replace")
                        for a, b in zip(self.start[i:j], self.end[i:j], strict=True))


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of about ``SLICE_BYTES`` of text.

    Yields first row, last row (exclusive), the bytes, and where each text
    begins in them, with the total length at the end. NULL reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        to = min(max(to, row + 1), len(column))
        yield row, to, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts that begin at ``offsets`` in ``data``.

    ``word_bytes`` tells for each lower-cased byte whether it belongs to a
    word. Equal words have equal hashes; different ones differ but for a
    chance of about 2**-64.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[_LOWER][data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # A word ends with its text, also where the next text goes on with a word.
    between = np.unique(offsets[(offsets > 0) & (offsets < n)])
    between = between[inside[between] & inside[between + 1]]
    if len(between):
        edges = np.sort(np.concatenate([edges, between, between]), kind="stable")
    start, end = edges[::2], edges[1::2]
    up, down = _power_tables(n)
    codes = _BYTE_CODES[data]
    codes *= up
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes, out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; run ``i`` starts at word ``i``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + hashes[k:k + n]
        out ^= out >> np.uint64(29)
    return mix(out)


def whole_runs(words: Words, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that stay inside one text."""
    count = np.maximum(np.diff(words.first) - size + 1, 0)
    base = np.repeat(words.first[:-1] - (np.cumsum(count) - count), count)
    return base + np.arange(count.sum())
