"""The best documents for each of many questions, by keyword scores.

Documents and questions become vectors over the questions' terms, so that a
score is a product of two vectors without negative parts.

1.  One pass over the texts counts the questions' terms in every document.
    Lengths and document frequencies give all weights.
2.  Questions form a hierarchy, and so does every block of documents.  A node
    holds the greatest value of each coordinate below it, so the product of two
    nodes bounds every score between them.
3.  Both hierarchies are searched together, the most promising pairs first.  A
    pair of nodes goes as a whole once its bound lies below the weakest of the
    best scores so far of each of its questions.  No result is lost by that.
4.  The best scores within a share of the documents are found first.  They bound
    the final ones from below, so that later tasks report few documents.

All parts of a score are whole numbers below 2^53, which products of 64-bit
floats add exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text_hash import chunks, text_buffer, word_hashes
from mercata.operators.ranking import top_n_per_group
from mercata.session import cut_lineage
from mercata.sources.tables import read_table

QUESTION_BYTES = 1 << 22
GROUP = 256
LEAF = 16
CELLS = 1 << 22
SHARE = 64

# Letters, digits and all bytes of other scripts form terms; A-Z are folded.
TERM_BYTES = np.full(256, 32, dtype=np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
TERM_BYTES[65:91] += 32


class Node(NamedTuple):
    top: np.ndarray
    rows: np.ndarray
    parts: tuple[Node, ...]


class Questions(NamedTuple):
    """A group of questions over the terms they hold: term numbers, hierarchy and weights by question."""
    columns: np.ndarray
    tree: Node
    weights: np.ndarray
    first: int


def hierarchy(values: np.ndarray, rows: np.ndarray) -> Node:
    """Rows halved again and again along the coordinate in which they differ most."""
    own = values[rows]
    top = own.max(axis=0)
    if len(rows) <= LEAF:
        return Node(top, rows, ())
    order = np.argsort(own[:, own.var(axis=0).argmax()], kind="stable")
    half = len(rows) // 2
    return Node(top, rows, (hierarchy(values, rows[order[half:]]), hierarchy(values, rows[order[:half]])))


def term_counts(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms in every text, and for the sorted hashes ``terms``: text, number in ``terms`` and count."""
    data, offsets = text_buffer(column)
    sizes, found = [np.zeros(0, dtype=np.int64)], [np.zeros((3, 0), dtype=np.int64)]
    for first, last in chunks(offsets):
        words, bounds = word_hashes(TERM_BYTES[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first], lower=False)
        sizes.append(np.diff(bounds))
        if len(words) and len(terms):
            number = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            known = np.flatnonzero(terms[number] == words)
            text = np.searchsorted(bounds, known, side="right") - 1
            cells, times = np.unique(text * len(terms) + number[known], return_counts=True)
            found.append(np.stack([first + cells // len(terms), cells % len(terms), times]))
    return np.concatenate(sizes), *np.concatenate(found, axis=1)


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), pa.array(values, pa.int32()))


def _count(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, text, number, times = term_counts(batch.column(1), terms)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), _lists(text, number, len(batch)), _lists(text, times, len(batch))],
                names=["id", "n", "terms", "times"])
    return run


class Best:
    """The best ``k`` documents of each question so far, and the score that a further one must reach."""

    def __init__(self, least: np.ndarray, k: int):
        self.least, self.k = least.copy(), k
        self.scores = np.zeros((len(least), 0))
        self.found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, questions: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        for at in np.flatnonzero((scores >= self.least[questions][:, None]).any(axis=1)).tolist():
            question = int(questions[at])
            enough = scores[at] >= self.least[question]
            before = self.found.get(question, (np.zeros(0, dtype=np.int64), np.zeros(0)))
            row, score = np.append(before[0], rows[enough]), np.append(before[1], scores[at][enough])
            best = np.lexsort((row, -score))[:self.k]
            self.found[question] = row[best], score[best]
            if len(best) == self.k:
                self.least[question] = max(self.least[question], score[best[-1]])


def search_pair(items: Node, docs: Node, weights: np.ndarray, values: np.ndarray, first: int, number: np.ndarray, best: Best) -> None:
    """Search two hierarchies; ``number`` ranks the documents of the batch by key."""
    if not items.parts and not docs.parts:
        best.add(first + items.rows, number[docs.rows], weights[items.rows] @ values[docs.rows].T)
        return
    if items.parts and (not docs.parts or len(items.rows) >= len(docs.rows)):
        pairs = [(part, docs) for part in items.parts]
    else:
        pairs = [(items, part) for part in docs.parts]
    bounds = [float(a.top @ b.top) for a, b in pairs]
    for at in sorted(range(len(pairs)), key=lambda k: -bounds[k]):
        if bounds[at] >= best.least[first + pairs[at][0].rows].min():
            search_pair(*pairs[at], weights, values, first, number, best)


def _search(groups: list[Questions], ids: pa.Array, least: np.ndarray, k: int, documents: int, words: int, terms: int):
    """Batches of counted documents to each question's best ones among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = least
        for batch in batches:
            best, rows = Best(bar, k), len(batch)
            number = np.empty(rows, dtype=np.int64)
            order = pc.sort_indices(batch.column(0)).to_numpy()
            number[order] = np.arange(rows)
            ends = batch.column(2).offsets.to_numpy()
            term, times = (batch.column(c).values.to_numpy() for c in (2, 3))
            length = 25 + 75 * batch.column(1).to_numpy() * documents // max(words, 1)
            owner = np.repeat(np.arange(rows), np.diff(ends))
            term, times = term[ends[0]:ends[-1]], times[ends[0]:ends[-1]].astype(np.int64)
            part = (10**9 * times // (1000 * times + 8 * length[owner])).astype(np.float64)
            for group in groups:
                column = np.full(terms, -1)
                column[group.columns] = np.arange(len(group.columns))
                step = max(LEAF, CELLS // len(group.columns))
                for start in range(0, rows, step):
                    cells = slice(*np.searchsorted(owner, [start, start + step]))
                    at, among = column[term[cells]], owner[cells] - start
                    values = np.zeros((min(step, rows - start), len(group.columns)))
                    values[among[at >= 0], at[at >= 0]] = part[cells][at >= 0]
                    some = np.unique(among[at >= 0])
                    if len(some):
                        search_pair(group.tree, hierarchy(values, some), group.weights, values, group.first, number[start:start + step], best)
            bar = best.least
            found = [(question, order[row], int(score)) for question, (row, score) in best.found.items()
                     for row, score in zip(row.tolist(), score.tolist())]
            question, row, score = np.array(found, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(question), ids.take(pa.array(question)), batch.column(0).take(pa.array(row)),
                                              pa.array(score)], names=["question", "item", "id", "score"])
    return run


def _ranked(docs: DataFrame, asked: pa.Table, k: int, kinds: tuple[str, str]) -> DataFrame:
    """Best documents ``(item, rank, id, score)`` for questions held in memory."""
    texts = asked.column(1).combine_chunks()
    data, offsets = text_buffer(texts)
    terms = np.unique(word_hashes(TERM_BYTES[data], offsets, lower=False)[0])
    _, item, term, times = term_counts(texts, terms)
    counted = cut_lineage(docs.mapInArrow(_count(terms), f"id {kinds[1]}, n bigint, terms array<int>, times array<int>"))
    documents, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weight = np.zeros(len(terms))
    for number, count in zip(holders.column(0).to_pylist(), holders.column(1).to_pylist()):
        weight[number] = floor(1000 * log((2 * documents + 2) / (2 * count + 1)))

    groups = []
    for first in range(0, len(asked), GROUP):
        cells = slice(*np.searchsorted(item, [first, first + GROUP]))
        columns = np.unique(term[cells])
        if len(columns):
            weights = np.zeros((min(GROUP, len(asked) - first), len(columns)))
            weights[item[cells] - first, np.searchsorted(columns, term[cells])] = weight[term[cells]] * times[cells]
            groups.append(Questions(columns, hierarchy(weights, np.arange(len(weights))), weights, first))

    def best(rows: DataFrame, least: np.ndarray) -> DataFrame:
        found = rows.mapInArrow(_search(groups, asked.column(0).combine_chunks(), least, k, documents, words, len(terms)),
                                f"question bigint, item {kinds[0]}, id {kinds[1]}, score bigint")
        return top_n_per_group(found, ["question"], [F.col("score").desc(), F.col("id").asc_nulls_last()], k)

    least = np.ones(len(asked))
    share = best(counted.filter(F.pmod(F.xxhash64("id", "n", "terms"), F.lit(SHARE)) == 0), least)
    for number, score in share.filter(F.col("rank") == k).select("question", "score").collect():
        least[number] = score
    return best(counted, least).select("item", "rank", "id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every row of ``items``.

    A term's weight falls with the documents that hold it, and its part of a
    score grows with its share of a document.  Terms are letters and digits of any
    script; A-Z are folded.  Returns ``item_key``, ``rank`` (from 1), ``key`` and
    ``score``; equal scores are ranked by ``key``, nulls last.  Null texts and
    those without terms find nothing and are not found.  Repeated rows of either
    table count on their own; other columns are ignored.

    Questions are taken in blocks of a few megabytes, each of which is sent to all
    tasks.  An item may have up to 300,000 terms.
    """
    kinds = dict(items.dtypes)[item_key], dict(docs.dtypes)[key]
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col(item_key).alias("id"), F.col(text).cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // QUESTION_BYTES
    place = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    parts = [_ranked(docs, items.filter(place == block).toArrow(), k, kinds) for block in range(blocks)]
    return reduce(DataFrame.union, parts).select(
        F.col("item").alias(item_key), F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents of the whole table for every benchmark item."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
