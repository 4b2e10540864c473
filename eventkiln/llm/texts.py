"""Vectorised reading of text columns inside Arrow tasks.

``utf8`` exposes an Arrow string column as one byte array with document offsets; ``words`` finds and hashes every
word of it without a Python loop. A word is a maximal run of bytes other than ASCII white space. Null texts read as
empty texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
ROWS = 1 << 16
"""Rows of a result that are handed over at once."""


def _release() -> None:
    """Hand free memory back to the system: what Arrow keeps for later, and the rest where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow`` with less memory on both sides.

    Results go to the JVM in small batches, and memory is given back at the end: Python workers live on and serve later tasks.
    """

    def task(batches: Iterator) -> Iterator:
        try:
            for batch in run(batches):
                for first in range(0, max(1, batch.num_rows), ROWS):
                    yield batch.slice(first, ROWS)
        finally:
            _release()

    return task


class Words(NamedTuple):
    """Words of a block of documents: byte range, 64-bit hash, and the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    docs: np.ndarray
    """``docs[i]:docs[i + 1]`` are the words of document ``i``."""


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its rows in them."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = pc.fill_null(column.cast(pa.large_binary() if binary else pa.large_string()), b"" if binary else "")
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column with about ``size`` bytes each, so that work arrays stay small."""
    _, offsets = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_ranges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word of the documents starts and ends, given which bytes lie inside words."""
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    return starts, np.flatnonzero(inside & ~after[1:]) + 1


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> Words:
    """Every word of the documents, hashed with A-Z lower-cased; ``space`` tells which bytes lie between words."""
    inside = ~space[data]
    starts, ends = word_ranges(inside, offsets)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    hashes = np.add.reduceat(_BYTE_CODES[LOWER[data[inside]]] * powers[place], first)
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))
