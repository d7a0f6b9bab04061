"""Words and word shingles of Arrow text columns as numpy arrays.

Whole columns are cut into words and hashed by array operations, so no step
runs once per word in Python.  Hashes are 64 bits wide: two different words
or shingles are taken as equal with a probability of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 250_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Chunk:
    """Consecutive rows of a text column: code points, and where each row begins."""

    row: int
    chars: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[Chunk]:
    """Cut a string column into runs of rows of about ``limit`` bytes; a longer text is a run of its own.

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield _chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _chunk(row: int, data: np.ndarray, offsets: np.ndarray) -> Chunk:
    """Code points of UTF-8 ``data``, and the offsets of its rows in them."""
    leads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    text = data.tobytes().decode("utf-8", "replace")
    return Chunk(row, np.frombuffer(text.encode("utf-32-le"), np.uint32), leads[offsets])


@dataclass
class Words:
    """Words of a chunk: code point spans, 64-bit hashes, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def is_space(chars: np.ndarray) -> np.ndarray:
    """Blank, tab, line feed, vertical tab, form feed and carriage return."""
    return (chars == 0x20) | (chars - np.uint32(9) < 5)


def lowered(chars: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all else as it is."""
    return np.where(chars - np.uint32(65) < 26, chars + np.uint32(32), chars)


def span_hashes(chars: np.ndarray):
    """A function that hashes spans of ``chars`` given by arrays of their starts and ends."""
    size = 1 << max(16, int(len(chars)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * powers[: len(chars)], out=sums[1:])

    def hashes(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))

    return hashes


def cut(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of set flags within each row: starts, ends, and the first run of each row."""
    before = np.zeros(len(flags) + 1, bool)
    before[1:] = flags
    before[offsets] = False
    after = np.zeros(len(flags) + 1, bool)
    after[:-1] = flags
    after[offsets] = False
    start = np.flatnonzero(flags & ~before[:-1])
    end = np.flatnonzero(flags & ~after[1:]) + 1
    return start, end, np.searchsorted(start, offsets)


def words(chunk: Chunk, lower: bool = True) -> Words:
    """Words of a chunk: runs of characters other than white space."""
    start, end, first = cut(~is_space(chunk.chars), chunk.offsets)
    chars = lowered(chunk.chars) if lower else chunk.chars
    return Words(start, end, span_hashes(chars)(start, end), first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each row: sorted hashes, and where each row begins.

    A row of fewer words, but not none, has one shingle: all its words.
    """
    n = np.diff(found.first)
    rolled = np.zeros(len(found.hash), np.uint64)
    for i in range(size):
        rolled[: len(rolled) - i] += found.hash[i:] * np.uint64(pow(int(_BASE), i, 1 << 64))
    rolled = mix(rolled)
    parts = []
    for first, words_in in zip(found.first[:-1].tolist(), n.tolist()):
        if words_in >= size:
            own = rolled[first : first + words_in - size + 1]
            own.sort()
            parts.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif words_in:
            short = sum(int(h) * pow(int(_BASE), i, 1 << 64) for i, h in enumerate(found.hash[first : first + words_in]))
            parts.append(mix(np.array([(short + words_in) % (1 << 64)], np.uint64)))
        else:
            parts.append(np.zeros(0, np.uint64))
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
    return np.concatenate(parts), offsets
