"""Words of whole texts as arrays, read straight from Arrow buffers.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``.  Tasks walk
through an Arrow batch in blocks of whole documents, so memory follows the
block size, or the longest single text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
_LETTERS = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * 2 + 1
_PLACES = np.random.default_rng(11).integers(1 << 63, size=1 << 16, dtype=np.uint64) * 2 + 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole documents: first row, UTF-8 bytes, document offsets.

    Null texts count as empty.
    """
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of a block in text order: byte spans, documents and 64-bit hashes.

    ``bounds[d]:bounds[d + 1]`` are the words of document ``d``.
    """

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, split: np.ndarray | None = None,
               fold_case: bool = True) -> Words:
    """Words of a block; A-Z count as a-z in the hashes unless told otherwise.

    ``split`` marks bytes where another word begins although no space stands
    before them.
    """
    inside = ~_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    if split is not None:
        fresh[:-1] |= split
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    here = np.append(inside, False)
    start = np.flatnonzero(here & (~before | fresh))
    end = np.flatnonzero(before & (~here | fresh))
    bounds = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    if not len(start):
        return Words(start, end, doc, bounds, np.empty(0, np.uint64))
    # The words' bytes without the spaces between them.
    return Words(start, end, doc, bounds, hash_spans(data[inside], end - start, fold_case))


def hash_spans(data: np.ndarray, length: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte strings that follow each other in ``data``."""
    first = np.cumsum(length) - length
    place = np.arange(len(data)) - np.repeat(first, length)
    letters = _LETTERS[_LOWER[data] if fold_case else data] * _PLACES[place & 0xFFFF]
    return mix(np.add.reduceat(letters, first) + length.astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, their first words and each
    document's bounds among them; runs never cross documents."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(words.bounds), np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + words.hash[k:n + k])
    first = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    return h[first], first, np.searchsorted(first, words.bounds)


def hash_runs(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the word runs ``first:last``, which may overlap."""
    if not len(first):
        return np.empty(0, np.uint64)
    length = last - first
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    weighed = hashes[np.repeat(first, length) + place] * _PLACES[place & 0xFFFF]
    return mix(np.add.reduceat(weighed, np.cumsum(length) - length) + length.astype(np.uint64))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])
