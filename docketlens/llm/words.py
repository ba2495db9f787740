"""Words and word-window hashes of whole Arrow text batches, in numpy.

Words are maximal runs of bytes other than ASCII white space. A word's hash
is a polynomial over its bytes modulo 2**64, taken from one running sum, and
then mixed; a window's hash is built the same way over its words' hashes. So
the cost is a few array operations per batch, whatever the number of words,
and equal words or windows hash alike on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, seed: int = 0):
        self.base = (_BASE + 2 * seed * 0x632BE59BD9B4E019) & _MASK | 1
        self.inverse = pow(self.base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, n: int) -> None:
        if n > len(self.up):
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Running sums from which the hash of any range of ``values`` follows."""
        n = len(values)
        self.grow(n + 1)
        sums = np.empty(n + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(values * self.up[:n], out=sums[1:])
        return sums

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mixed hash of values ``starts[i]`` to ``ends[i] - 1`` for each i."""
        return mix((sums[ends] - sums[starts]) * self.down[starts])


class Texts(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch, as UTF-8 bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = 256 << 10) -> Iterator[Texts]:
    """The column's whole texts in blocks of about ``block_bytes`` (a longer
    text is a block of its own); a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Byte ranges of all words of a block; text i has words ``ptr[i]`` to ``ptr[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    ptr: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ptr) - 1), np.diff(self.ptr))


def find_words(texts: Texts) -> Words:
    data, offsets = texts.data, texts.offsets
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    space = SPACE[data]
    before, after = np.ones(n, dtype=bool), np.ones(n, dtype=bool)
    before[1:] = space[:-1]
    after[:-1] = space[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = True
    after[edges - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


class Hasher:
    """Hashes words and windows of words; equal seeds give equal hashes."""

    def __init__(self, seed: int = 0):
        self.bytes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.by_byte, self.by_word = Powers(1), Powers(2 + seed)

    def words(self, data: np.ndarray, words: Words) -> np.ndarray:
        return self.by_byte.ranges(self.by_byte.sums(self.bytes[data]), words.starts, words.ends)

    def windows(self, hashes: np.ndarray, starts: np.ndarray, sizes: int | np.ndarray) -> np.ndarray:
        return self.by_word.ranges(self.by_word.sums(hashes), starts, starts + sizes)


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return values.view(np.int64)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``starts[i] .. starts[i] + counts[i] - 1``."""
    total = int(counts.sum())
    first = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - first, counts)


def sorted_within(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` sorted within each text, where those of one text stand together. Many
    short sorts take a fraction of the time of one by text and value."""
    values = values.copy()
    edges = [0, *(np.flatnonzero(text[1:] != text[:-1]) + 1).tolist(), len(text)]
    for first, last in zip(edges[:-1], edges[1:]):
        values[first:last].sort()
    return values
