"""Packing of tokenized documents into training windows of several lengths.

Every document goes to the shortest window length that holds it; what exceeds
the longest window fills whole windows of its own first.  The longest waiting
piece opens a window of its length class, and the gap behind it is filled with
the largest shorter pieces that fit.  If none fits, one piece is cut, so full
windows have no padding.  Windows are grouped to training steps of equally
many tokens and one shape each.

Each task packs the documents that it reads, so no text or token is shuffled
and no task's work grows with the corpus.  Its last tokens, fewer than one
window, are laid out in sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.tables import read_table

WINDOWS = (512, 1024, 2048, 4096)
#: Texts with these are encoded whole: Python also splits at the first four, and
#: its lower case of the last two depends on their neighbours or has more letters.
SPECIAL = "\x1c\x1d\x1e\x1f\u03a3\u0130"
#: A comma or full stop between a letter and white space is a token of its own.
STOP = re.compile(r"(?<=[^\W\d_])([.,])(?=\s|$)")
CACHED_WORDS = 1 << 19
SLICE = 512
PIECE = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, window bigint, " \
        "step_id bigint, ids binary"


@lru_cache(maxsize=2)
def _load(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), [{}, {}]


def _encode(texts: list[str], definition: str, by_word: bool, end_id: int) -> list[bytes]:
    """32-bit token ids of every text, each followed by ``end_id``.

    Known words are kept in two generations, so that memory stays bounded and
    frequent words aren't forgotten."""
    tokenizer, generations = _load(definition)

    def ids(parts: list[str]) -> list[bytes]:
        """One call for all parts, cut where the tokens of each part begin."""
        found = tokenizer.encode(" ".join(parts), add_special_tokens=False)
        data = np.array(found.ids, dtype="<u4").tobytes()
        begins = np.cumsum([0] + [len(p) + 1 for p in parts])
        at = 4 * np.searchsorted(np.array(found.offsets, dtype=np.int64).reshape(-1, 2)[:, 0], begins)
        return [data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]

    end = end_id.to_bytes(4, "little")
    if not by_word:
        return [ids([text])[0] + end for text in texts]
    split = [[text] if any(c in text for c in SPECIAL) else STOP.sub(r" \1", text.lower()).split() for text in texts]
    if len(generations[0]) > CACHED_WORDS:
        generations[:] = {}, generations[0]
    known, older = generations
    new = set().union(*split).difference(known)
    known.update((w, older[w]) for w in new if w in older)
    new = [w for w in new if w not in known]
    # Plain letters need no normalisation, so they go straight to the model.
    plain = [w for w in new if w.isascii() and w.isalpha()]
    known.update((w, array("I", [t.id for t in tokenizer.model.tokenize(w)]).tobytes()) for w in plain)
    other = [w for w in new if w not in known]
    known.update(zip(other, ids(other)))
    return [b"".join([known[w] for w in words]) + end for words in split]


class _Packer:
    """Packs pieces (length, number, start) of documents into windows."""

    def __init__(self, windows: tuple[int, ...], step_tokens: int, first_id: int):
        self.windows, self.step_tokens, self.next_id, self.next_step = sorted(windows), step_tokens, first_id, first_id
        self.waiting: list[tuple[int, int, int]] = []
        self.steps: dict[int, tuple[int, int]] = {}

    def add(self, number: int, length: int) -> Iterator[tuple]:
        longest, start = self.windows[-1], 0
        while length - start >= longest:
            yield from self.close([(longest, number, start)], longest)
            start += longest
        if length > start:
            insort(self.waiting, (length - start, number, start))

    def close(self, pieces: list[tuple[int, int, int]], window: int) -> Iterator[tuple]:
        step, used = self.steps.get(window, (0, self.step_tokens))
        if used + window > self.step_tokens:
            step, used, self.next_step = self.next_step, 0, self.next_step + 1
        self.steps[window] = step, used + window
        offset = 0
        for length, number, start in pieces:
            yield number, start, length, self.next_id, offset, window, step
            offset += length
        self.next_id += 1

    def fill(self, window: int, pieces: list[tuple[int, int, int]]) -> int:
        """Add waiting pieces up to ``window`` tokens; returns the gap that stays."""
        gap = window - sum(p[0] for p in pieces)
        while gap and self.waiting:
            at = bisect_right(self.waiting, (gap, float("inf"), 0))
            if at:
                piece = self.waiting.pop(at - 1)
            else:
                length, number, start = self.waiting.pop(0)
                piece = gap, number, start
                insort(self.waiting, (length - gap, number, start + gap))
            pieces.append(piece)
            gap -= piece[0]
        return gap

    def pack(self) -> Iterator[tuple]:
        while self.waiting:
            window = next(w for w in self.windows if w >= self.waiting[-1][0])
            pieces = [self.waiting.pop()]
            if self.fill(window, pieces):
                for piece in pieces:
                    insort(self.waiting, piece)
                return
            yield from self.close(pieces, window)

    def finish(self) -> Iterator[tuple]:
        yield from self.pack()
        while self.waiting:
            length = 1 << (sum(p[0] for p in self.waiting).bit_length() - 1)
            pieces: list[tuple[int, int, int]] = []
            self.fill(length, pieces)
            yield from self.close(pieces, length)


def _pack(definition: str, by_word: bool, end_id: int, windows: tuple[int, ...], step_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(windows, step_tokens, TaskContext.get().partitionId() << 33)
        docs: dict[int, tuple[object, bytes]] = {}
        number = 0

        def rows(found: Iterator[tuple], kind: pa.DataType) -> pa.RecordBatch:
            found = list(found)
            columns = list(zip(*found)) if found else [()] * 7
            data = [docs[n][1][4 * start:4 * (start + length)] for n, start, length, *_ in found]
            return pa.RecordBatch.from_arrays(
                [pa.array([docs[n][0] for n in columns[0]], kind), *[pa.array(columns[k], pa.int64()) for k in (1, 2)],
                 pa.array([len(docs[n][1]) // 4 for n in columns[0]], pa.int64()),
                 *[pa.array(columns[k], pa.int64()) for k in (3, 4, 5, 6)], pa.array(data, pa.binary())],
                names=["key", "start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_id", "ids"])

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                encoded = _encode([t or "" for t in part.column(1).to_pylist()], definition, by_word, end_id)
                found: list[tuple] = []
                for key, ids in zip(part.column(0).to_pylist(), encoded):
                    docs[number] = key, ids
                    found.extend(packer.add(number, len(ids) // 4))
                    number += 1
                found.extend(packer.pack())
                yield rows(iter(found), kind)
                docs = {n: docs[n] for _, n, _ in packer.waiting}
        if kind is not None:
            yield rows(packer.finish(), kind)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 2,
                   by_word: bool = False, windows: tuple[int, ...] = WINDOWS, step_tokens: int = 1 << 16) -> DataFrame:
    """Token pieces of all documents and their places in training sequences.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver.  Set
    ``by_word`` if it folds letters to lower case, drops white space, and never
    joins letters with other signs or across white space: words are then encoded
    once and looked up, with equal results.  A document's ids
    are those of its text, then ``end_id``; a null text counts as empty.

    Returns one row per piece: ``key``, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``window`` (the sequence's length), ``step_id`` (the training step) and
    ``ids`` (little-endian 32-bit).  Rows with equal or null keys are documents
    of their own; other columns are ignored.
    """
    if any(w & (w - 1) for w in windows):
        raise ValueError("window lengths must be powers of two")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = dict(docs.dtypes)[key]
    packed = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        _pack(definition, by_word, end_id, tuple(windows), step_tokens), f"key {kind}, {PIECE}")
    return packed.withColumnRenamed("key", key)


def word_tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of the whole document table, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, base_dir, "documents"), word_tokenizer_file(), by_word=True)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_id")
