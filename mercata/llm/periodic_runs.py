"""Stretches of a text that repeat a few words over and over.

A run with period ``q`` is a stretch in which words ``q`` apart are equal, at
least two periods long.  All runs of a text are found by recompression:

1.  The words of a batch become symbols.  Blocks of equal symbols, and then
    pairs of a left and a right symbol (symbols are dealt to the two sides by a
    hash), are replaced by new symbols, level by level.  Equal symbols stand for
    equal words, and a level has about three quarters of the symbols below it.
2.  A run holds a multiple of its period.  So for every period, only the places
    on its grid are tried, about ``n log n`` for ``n`` words, and only where the
    word one period on is the same.
3.  From there the run is extended both ways: as long as two places hold equal
    symbols, they are passed as a whole and compared further up, otherwise
    further down.  A place thus costs steps in proportion to the levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.text_hash import ODD, SPACE, chunks, mix, text_buffer, word_hashes

SHORTEST = 12
MOST_PLACES = 1 << 20


class Grammar:
    """Levels of symbols over a sequence whose first and last symbols occur nowhere else."""

    def __init__(self, sequence: np.ndarray, least: int):
        """``sequence`` holds symbols below its length; levels are added until ``least`` symbols are left."""
        symbols, sizes, down, up, base = [], [], [], [], 0
        now, size, names = sequence, np.ones(len(sequence), dtype=np.int64), len(sequence)
        below = np.full(len(now), -1)
        while True:
            symbols.append(now)
            sizes.append(size)
            down.append(below)
            if len(now) <= least:
                up.append(np.full(len(now), -1))
                break
            first = np.flatnonzero(np.concatenate([[True], now[1:] != now[:-1]]))
            blocks, names = self._named(now[first], np.diff(np.append(first, len(now))), 1, names)
            side = mix((blocks.astype(np.uint64) + ODD) * ODD ^ np.uint64(len(symbols))) & np.uint64(1)
            joined = np.concatenate([side[:-1] < side[1:], [False]])
            starts = np.flatnonzero(~np.concatenate([[False], joined[:-1]]))
            after = np.where(joined[starts], blocks[np.minimum(starts + 1, len(blocks) - 1)] + 1, 0)
            upper, names = self._named(blocks[starts], after, 0, names)
            first = first[starts]
            above = np.full(len(now), -1)
            above[first] = base + len(now) + np.arange(len(first))
            up.append(above)
            size = np.add.reduceat(size, first)
            below = base + first
            base, now = base + len(now), upper
        self.symbols, self.sizes, self.down, self.up = map(np.concatenate, (symbols, sizes, down, up))

    @staticmethod
    def _named(symbols: np.ndarray, other: np.ndarray, plain: int, names: int) -> tuple[np.ndarray, int]:
        """A new symbol for each different pair of ``symbols`` and ``other``; the old one where ``other`` is ``plain``."""
        out, new = symbols.copy(), np.flatnonzero(other != plain)
        kinds, number = np.unique(symbols[new] << 32 | other[new], return_inverse=True)
        out[new] = names + number
        return out, names + len(kinds)

    def common(self, a: np.ndarray, b: np.ndarray, back: int) -> np.ndarray:
        """Number of equal symbols after places ``a`` and ``b``, or before them if ``back`` is 1."""
        total = np.zeros(len(a), dtype=np.int64)
        left = np.arange(len(a))
        while len(left):
            same = self.symbols[a - back] == self.symbols[b - back]
            total[left[same]] += self.sizes[a[same] - back]
            a, b = a + same * (1 - 2 * back), b + same * (1 - 2 * back)
            higher = same & (self.up[a] >= 0) & (self.up[b] >= 0)
            a, b = np.where(higher, self.up[a], a), np.where(higher, self.up[b], b)
            a, b = np.where(same, a, self.down[a]), np.where(same, b, self.down[b])
            going = a >= 0
            a, b, left = a[going], b[going], left[going]
        return total


def places(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of ``(text, period, place)`` on the grids of all periods for texts of ``counts`` words."""
    text = np.repeat(np.arange(len(counts)), counts // 2)
    period = 1 + np.arange(len(text)) - np.repeat(np.cumsum(counts // 2) - counts // 2, counts // 2)
    many = (counts[text] - 1) // period
    ends = np.cumsum(many)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - many[first] + MOST_PLACES, side="right")))
        part = many[first:last]
        rank = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
        step = np.repeat(period[first:last], part)
        yield np.repeat(text[first:last], part), step, rank * step
        first = last


def runs(words: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of texts whose words are ``words[bounds[i]:bounds[i + 1]]``:
    rows of text, start, length and period, in that order.  ``shortest`` is 3 at least."""
    counts = np.diff(bounds)
    texts, total = len(counts), len(words) + len(counts) + 1
    begins = bounds[:-1] + 1 + np.arange(texts)
    sequence = np.empty(total, dtype=np.int64)
    sequence[np.concatenate([[0], begins + counts])] = total - 1 - np.arange(texts + 1)
    inner = np.arange(len(words)) + 1 + np.repeat(np.arange(texts), counts)
    sequence[inner] = np.unique(words, return_inverse=True)[1]
    grammar, found = None, [np.zeros((0, 4), dtype=np.int64)]
    for text, period, place in places(counts):
        a = begins[text] + place
        same = np.flatnonzero(sequence[a] == sequence[a + period])
        if not len(same):
            continue
        grammar = grammar or Grammar(sequence, texts + 1)
        text, period, a = text[same], period[same], a[same]
        # In a run of three words or more, a neighbour's word comes again after the period too.
        same = (sequence[a + 1] == sequence[a + 1 + period]) | (sequence[a - 1] == sequence[a - 1 + period])
        text, period, a = text[same], period[same], a[same]
        before = grammar.common(a, a + period, 1)
        length = before + grammar.common(a, a + period, 0) + period
        long = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([text, a - before - begins[text], length, period], axis=1)[long])
    every = np.concatenate(found)
    every = every[np.lexsort(every.T[::-1])]
    # A run is also found by multiples of its period; the smallest comes first.
    return every[np.concatenate([[True], (every[1:, :3] != every[:-1, :3]).any(axis=1)])[:len(every)]]


def _inside(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the places of ``range(size)`` inside any stretch."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def collapse(data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of texts with their words less the ``dropped`` ones, one blank between two."""
    space = SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | edge[:-1]))
    ends = 1 + np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | edge[1:]))
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(bounds, kept, side="right") - 1
    blank = np.concatenate([text[1:] == text[:-1], [False]])[:len(kept)]
    starts, ends = starts[kept], ends[kept]
    out = data.copy()
    out[ends[blank]] = 32
    sizes = np.bincount(text, ends - starts + blank, minlength=len(offsets) - 1).astype(np.int64)
    return out[_inside(len(data), starts, ends + blank)], np.concatenate([[0], np.cumsum(sizes)])


def _find(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in chunks(offsets):
                part = offsets[first:last + 1] - offsets[first]
                text = data[offsets[first]:offsets[last]]
                words, bounds = word_hashes(text, part, lower=False)
                found = runs(words, bounds, shortest)
                start = bounds[found[:, 0]] + found[:, 1]
                left, ends = collapse(text, part, bounds, _inside(len(words), start + found[:, 3], start + found[:, 2]))
                places = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(found[:, 0], np.arange(last - first + 1)), pa.int32()), places),
                    pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(ends), pa.py_buffer(left)).cast(pa.string())],
                    names=["id", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Every text's runs of repeating words, and the text with each run cut to its first period.

    Words are separated by ASCII white space.  A run is as long as it can be, at
    least ``shortest`` words and two periods, and has its smallest period.
    Returns one row per row of ``docs``: ``key``, ``n_words``, ``runs`` (word
    number, length and period, by start and then period) and ``collapsed`` (the
    words left, one blank between two).  Null texts and those of white space have
    no words.  Keys may be null or repeated; other columns are ignored.
    """
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _find(shortest), f"id {dict(docs.dtypes)[key]}, n_words bigint, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string").withColumnRenamed("id", key)


def longest_run(runs: Column) -> Column:
    """The longest of ``runs``, of equal ones the first by start and then by period; null without runs."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return F.struct((-best["col2"]).alias("start"), best["length"].alias("length"), (-best["col3"]).alias("period"))


def run_digests(found: DataFrame) -> DataFrame:
    """The result of ``periodic_runs`` with its longest run and digests of all runs and of the text left."""
    lines = F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    found = found.withColumn("best", longest_run(F.col("runs")))
    return found.select(
        *[c for c in found.columns if c not in ("runs", "collapsed", "best", "n_words")],
        F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
