"""Vectorised hashing of words, shingles and byte substrings in Arrow batches.

A batch's texts lie in one byte buffer, so NumPy hashes all of them at once.
Work is done in chunks of about ``CHUNK_BYTES``: temporary arrays stay small
whatever the batch size, and only a single longer text makes a larger chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_rng = np.random.default_rng(20240101)
BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a string column and their offsets; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges ``[first, last)`` of about ``limit`` bytes each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs without ASCII white space) of the texts
    ``data[offsets[i]:offsets[i + 1]]`` and each text's first word: words of
    text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.  ``lower`` folds A-Z."""
    base = int(offsets[0])
    data = data[base:int(offsets[-1])]
    ends = np.asarray(offsets, dtype=np.int64) - base
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(ends), dtype=np.int64)
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = ends[:-1][ends[:-1] < len(data)]
    begins[firsts] = ~space[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.full(int(lengths.max()), ODD, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    terms = (LOWER_CODES if lower else BYTE_CODES)[data[starts[0]:]]
    terms *= powers[np.arange(starts[0], len(data)) - np.repeat(starts, lengths)]
    terms[space[starts[0]:]] = 0
    return mix(np.add.reduceat(terms, starts - starts[0])), bounds


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, words: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words; a
    shorter text is one shingle, and a text without words has none."""
    total = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        total = total * ODD + hashes[k:k + len(total)]
    total = mix(total)
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= words:
            out.append(np.unique(total[first:last - words + 1]))
        elif last > first:
            whole = np.full(1, last - first, dtype=np.uint64)
            for k in range(first, last):
                whole = whole * ODD + hashes[k:k + 1]
            out.append(mix(mix(whole)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def text_shingles(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Shingle set of every text of a string column, letters A-Z folded."""
    data, offsets = text_buffer(column)
    for first, last in chunks(offsets):
        yield from shingle_sets(*word_hashes(data, offsets[first:last + 1], lower=True), words)
