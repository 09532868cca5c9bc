"""Word hashes of whole text columns, computed on the raw UTF-8 bytes of an Arrow batch.

A word is a run of bytes other than space and the control characters tab to carriage return,
unless other separators are given.
Its 64-bit hash is a polynomial of per-byte values, taken from running sums over the buffer,
so the cost is a few array operations per batch, whatever the number of words. Texts are
handled in blocks of about ``BLOCK_BYTES``; a longer text forms a block of its own and is
never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
#: Every ASCII byte but letters and digits: with these, words match whatever their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; kept per worker and grown on demand."""
    if len(_powers[0]) < n + 1:
        for slot, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES) + 1, factor, np.uint64)
            steps[0] = 1
            _powers[slot] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of one block: ``part`` numbers the text (or line) a word stands in."""
    part: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@dataclass
class Block:
    """Whole texts ``first`` to ``first + len(bounds) - 1`` of a batch, as bytes."""
    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def line_bounds(self) -> np.ndarray:
        """Bounds of the lines: a line ends after its line feed or with its text. An empty
        text has one line of no bytes."""
        feeds = np.flatnonzero(self.data == 10) + 1
        return np.sort(np.concatenate([self.bounds, feeds]), kind="stable")


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        low, high = offsets[first], offsets[last]
        yield Block(first, data[low:high], offsets[first:last + 1] - low)
        first = last


def words_of(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True,
             separators: np.ndarray = WHITE_SPACE) -> Words:
    """All words between the given bounds; a bound ends a word. ``fold_case`` reads A-Z as
    a-z."""
    solid = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.ones(len(data), bool)
    before[1:] = ~solid[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~solid[1:]
    start = np.flatnonzero(solid & (before | edge[:-1]))
    end = np.flatnonzero(solid & (after | edge[1:])) + 1
    up, down = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[:len(data)], out=sums[1:])
    part = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
    return Words(part, start, end,
                 mix((sums[end] - sums[start]) * down[start]))


def shingles(words: Words, size: int, short: bool = True,
             recode: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> tuple[np.ndarray, np.ndarray]:
    """(part, hash) of the distinct runs of ``size`` words within each part, ordered by part
    and hash. A part with fewer words gives its whole sequence as one run, or nothing if
    ``short`` is off. ``recode`` maps hashes one to one before they are ordered."""
    value, count = words.hash.copy(), np.bincount(words.part)
    for step in range(1, size):
        value[:-step] = mix(value[:-step]) + words.hash[step:]
    whole = np.zeros(len(value), bool)
    if len(value) >= size:
        whole[:len(value) - size + 1] = words.part[:len(value) - size + 1] == words.part[size - 1:]
    if short and len(value):
        first = np.flatnonzero(np.r_[True, words.part[1:] != words.part[:-1]])
        for at in first[count[words.part[first]] < size]:
            n = int(count[words.part[at]])
            run = np.array([n], np.uint64)
            for one in words.hash[at:at + n]:
                run = mix(run) + one
            value[at], whole[at] = run[0], True
    part, value = words.part[whole], recode(value[whole])
    order = np.argsort(value)
    # Numbers of 16 bits are sorted in linear time.
    few = len(part) and part[-1] < 1 << 16
    order = order[np.argsort(part[order].astype(np.uint16) if few else part[order], kind="stable")]
    part, value = part[order], value[order]
    fresh = np.ones(len(part), bool)
    fresh[1:] = (part[1:] != part[:-1]) | (value[1:] != value[:-1])
    return part[fresh], value[fresh]
