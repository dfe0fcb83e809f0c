"""Token counts of a byte-pair tokenizer by a finite-state transducer.

The number of tokens of a word changes with every further byte by an amount
that depends on a bounded past only.  So the vocabulary compiles to a
deterministic transducer: it reads bytes, and each transition carries the
tokens that it adds (or takes back, when a byte completes a longer token).

*   A state holds, for every vocabulary entry that may have begun and not ended
    yet, the last token before it.  A new token may follow another exactly if
    the merges turn their joined bytes into these two again, and only one
    token that ends at a byte can follow what stands before it.
*   Transitions are compiled when a text first needs them.
*   A batch of texts is cut into equal chunks that are read side by side.  Each
    chunk's map from entry to exit state is found from one entry first.  The
    maps are then composed in a prefix scan: a chunk whose true entry differs is
    read again only until both ways meet, at the next word at the latest, so
    its exit rarely changes and all chunks settle within a few rounds.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text_hash import chunks, text_buffer
from mercata.sources.tables import read_table

WIDTH = 256
CHUNK_BYTES = 1 << 21
MOST_STATES = 400_000
OTHER, LETTER, NUMBER, SPACE = range(4)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable
    bytes stand for themselves, the others for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Transducer:
    """Counts tokens byte by byte.  State 0 stands before the first byte of a word."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.tokens = [bytes([b]) for b in range(256)]
        known = {t: i for i, t in enumerate(self.tokens)}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.made = [(-1, -1, -1)] * 256
        for rank, (a, b) in enumerate(merges):
            if a + b in known:
                raise ValueError("two merges make the same token")
            known[a + b] = len(self.tokens)
            self.tokens.append(a + b)
            self.made.append((rank, known[a], known[b]))
            self.merges[known[a], known[b]] = rank, known[a + b]
        self.child: dict[int, int] = {}
        self.ends = [-1]
        self.goes_on = [True]
        for token, name in enumerate(self.tokens):
            node = 0
            for byte in name:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.ends)
                    self.ends.append(-1)
                    self.goes_on.append(False)
                    self.goes_on[node] = True
                node = self.child[key]
            self.ends[node] = token
        self.clear()

    def clear(self) -> None:
        """Forget all states; those still needed are compiled again."""
        self.states = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.follows: dict[tuple[int, int], bool] = {}
        self.known = 0
        self.resize(1 << 16)

    def resize(self, slots: int) -> None:
        """An empty table of transitions."""
        self.keys = np.full(1 << slots.bit_length(), -1, dtype=np.int32)
        self.moves = self.keys.copy()

    def encode(self, text: bytes) -> list[int]:
        """Tokens of a word, by its merges in order of their rank."""
        parts = list(text)
        while len(parts) > 1:
            found = [(self.merges[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.merges]
            if not found:
                break
            (_, token), at = min(found)
            parts[at:at + 2] = [token]
        return parts

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before``, or first in a word if that is -1.

        Both sides are taken apart, the latest merge first, to see which tokens
        once met at the border.  A merge of two of them comes first if its rank is
        below that of the merges that use them up; of equal ranks, the left one."""
        key = before, token
        if key in self.follows:
            return self.follows[key]
        if before < 0:
            found = self.encode(self.tokens[token]) == [token]
        else:
            found, left, right = self.may_follow(-1, token), before, token
            left_used = right_used = len(self.tokens)
            while found:
                rank = self.merges.get((left, right), (len(self.tokens),))[0]
                if rank < left_used and rank <= right_used and rank < len(self.tokens):
                    found = False
                (a, _, inner_left), (b, inner_right, _) = self.made[left], self.made[right]
                if a < 0 and b < 0:
                    break
                if a > b:
                    left, left_used = inner_left, a
                else:
                    right, right_used = inner_right, b
        self.follows[key] = found
        return found

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and tokens added.

        A state lists (vocabulary prefix read, last token before it, tokens up
        to there less all tokens so far), the longest prefix first."""
        begun, last, added = [], -1, 0
        for node, before, count in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            if self.goes_on[node]:
                begun.append((node, before, count))
            token = self.ends[node]
            if last < 0 <= token and self.may_follow(before, token):
                last, added = token, count + 1
        key = (*((node, before, count - added) for node, before, count in begun), (0, last, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key], added

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(33 - len(self.keys).bit_length())).astype(np.int64)

    def store(self, keys: np.ndarray, moves: np.ndarray) -> None:
        """Put new transitions into the hash table; the next free slot takes what collides."""
        slot = self.slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            put = self.keys[slot] == keys
            self.moves[slot[put]] = moves[put]
            keys, moves, slot = keys[~put], moves[~put], (slot[~put] + 1) % len(self.keys)

    def move(self, keys: np.ndarray) -> np.ndarray:
        """Transitions of ``state * 256 + byte``: next state * 256 + added tokens."""
        slot = self.slot(keys)
        there = self.keys[slot]
        left = np.flatnonzero((there != keys) & (there >= 0))
        while len(left):
            slot[left] = (slot[left] + 1) % len(self.keys)
            there = self.keys[slot[left]]
            left = left[(there != keys[left]) & (there >= 0)]
        found = self.moves[slot]
        if found.min(initial=0) < 0:
            missing = np.flatnonzero(found < 0)
            new = np.unique(keys[missing])
            steps = [self.step(key >> 8, key & 255) for key in new.tolist()]
            self.known += len(new)
            if 3 * self.known > len(self.keys):
                full = self.keys >= 0
                old = self.keys[full], self.moves[full]
                self.resize(4 * self.known)
                self.store(*old)
            self.store(new, np.array([state << 8 | added & 255 for state, added in steps], dtype=np.int32))
            found[missing] = self.move(keys[missing])
        return found

    def count(self, data: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Tokens added at every byte of ``data``; ``fresh`` marks the first byte of each word."""
        lanes = -(-len(data) // WIDTH)
        symbols = np.zeros(lanes * WIDTH, dtype=np.int32)
        symbols[:len(data)] = data
        symbols = symbols.reshape(lanes, WIDTH).T.copy()
        inner = np.zeros(lanes * WIDTH, dtype=np.int32)
        inner[:len(data)] = ~fresh
        inner = inner.reshape(lanes, WIDTH).T.copy()
        paths = np.full((WIDTH, lanes), -1, dtype=np.int32)
        added = np.zeros((WIDTH, lanes), dtype=np.int8)
        entry, lane = np.zeros(lanes, dtype=np.int32), np.arange(lanes)
        while len(lane):
            state = entry[lane]
            for at in range(WIDTH):
                found = self.move((state * inner[at, lane] << 8) + symbols[at, lane])
                added[at, lane] = found.astype(np.int8)
                state = found >> 8
                apart = state != paths[at, lane]
                if not apart.all():
                    lane, state = lane[apart], state[apart]
                    if not len(lane):
                        break
                paths[at, lane] = state
            exits = np.concatenate([[0], paths[-1, :-1]]).astype(np.int32)
            lane = np.flatnonzero(exits != entry)
            entry = exits
        return added.T.reshape(-1)[:len(data)]


@lru_cache(maxsize=1)
def letter_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    found = np.zeros(0x110000, dtype=np.int8)
    points = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, name in ((LETTER, "L"), (NUMBER, "N")):
        for run in regex.finditer(rf"\p{{{name}}}+", points):
            found[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    found[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return found


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes and the places of their first bytes."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    if len(at) == len(data):
        return lead, at
    size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
    points = np.where(size == 1, lead, lead & (0x7F >> size))
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        points[more] = points[more] << 6 | (data[at[more] + k] & 0x3F)
    return points, at


def word_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Marks the first byte of every word of the texts that begin at ``begins``.

    Letters, numbers and other signs form words, with one blank before them.  Of
    white space before a word, the last sign stands alone, and ``'s 't 're 've
    'm 'll 'd`` are words unless a sign or a blank stands before them.
    """
    points, at = code_points(data)
    kind = letter_kinds()[points]
    n = len(points)
    first = np.zeros(n + 4, dtype=bool)
    first[np.searchsorted(at, begins)] = True
    first[n:] = True
    blank = np.concatenate([[False], points[:-1] == 32])
    before = np.concatenate([[OTHER], kind[:-1]])
    space = kind == SPACE
    word_next = np.concatenate([~space[1:], [False]]) & ~first[1:n + 1]
    fresh = np.where(space, (before != SPACE) | word_next, (before != kind) & ~blank) | first[:n]
    quote = np.flatnonzero((points == 39) & (first[:n] | (before != OTHER) & ~blank))
    if len(quote):
        ahead = np.concatenate([points, [0, 0, 0]])
        one = ~first[quote + 1] & np.isin(ahead[quote + 1], [ord(c) for c in "stmd"])
        pairs = ahead[quote + 1] << 8 | np.minimum(ahead[quote + 2], 255)
        two = ~first[quote + 1] & ~first[quote + 2] & np.isin(pairs, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
        for ends, size in ((quote[one], 2), (quote[two], 3)):
            for k in range(1, size):
                fresh[ends + k] = False
            after = ends + size
            fresh[after[after < n]] = True
    marks = np.zeros(len(data), dtype=bool)
    marks[at] = fresh
    return marks


@lru_cache(maxsize=2)
def _load(definition: str) -> tuple[Transducer, re.Pattern | None]:
    """The transducer and the pattern of special strings of a tokenizer file."""
    given = json.loads(definition)
    split = given["pre_tokenizer"] or {}
    if given["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or given["normalizer"]:
        raise ValueError("the tokenizer must be a byte-level BPE model without normalization or added blanks")
    letters = byte_letters()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in given["model"]["merges"]]
    special = sorted((t["content"] for t in given.get("added_tokens", ())), key=len, reverse=True)
    pattern = re.compile(b"|".join(re.escape(s.encode()) for s in special)) if special else None
    return Transducer([(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs]), pattern


def _without_specials(data: np.ndarray, bounds: np.ndarray, pattern: re.Pattern | None
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut at special strings: bytes left, where pieces begin, bounds of the texts, and special strings in each."""
    rows = len(bounds) - 1
    whole = data.tobytes() if pattern else b""
    if not pattern or not pattern.search(whole):
        return data, bounds[:-1], bounds, np.zeros(rows, dtype=np.int64)
    pieces = [pattern.split(whole[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    sizes = np.array([len(p) for text in pieces for p in text])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    parts = np.array([len(text) for text in pieces])
    return (np.frombuffer(b"".join(p for text in pieces for p in text), dtype=np.uint8), begins[:-1],
            begins[np.concatenate([[0], np.cumsum(parts)])], parts - 1)


def token_numbers(column: pa.Array, definition: str) -> np.ndarray:
    """Number of tokens of every text of a string column; null counts as empty."""
    machine, pattern = _load(definition)
    data, offsets = text_buffer(column)
    out = [np.zeros(0, dtype=np.int64)]
    for first, last in chunks(offsets, CHUNK_BYTES):
        base = offsets[first]
        part, begins, bounds, specials = _without_specials(data[base:offsets[last]], offsets[first:last + 1] - base, pattern)
        sums = np.zeros(len(part) + 1, dtype=np.int64)
        if len(part):
            np.cumsum(machine.count(part, word_starts(part, begins[begins < len(part)])), out=sums[1:])
        out.append(sums[bounds[1:]] - sums[bounds[:-1]] + specials)
        if len(machine.states) > MOST_STATES:
            machine.clear()
    return np.concatenate(out)


def _count(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(text_buffer(batch.column(1))[1])),
                 pa.array(token_numbers(batch.column(1), definition))], names=["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, as the tokenizer itself would give them.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level BPE model,
    read on the driver.  Special strings inside a text count as one token each;
    none are added.  Returns one row per row of ``docs``: ``key``, ``n_bytes``
    (UTF-8) and ``n_tokens``.  Null and empty texts have none of either.  Keys
    may be null or repeated; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    counted = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _count(definition), f"id {dict(docs.dtypes)[key]}, n_bytes bigint, n_tokens bigint")
    return counted.withColumnRenamed("id", key)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the whole document table, and which documents exceed a window of 512 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > 512)
