"""Quality classifier: logistic regression on hashed word n-grams.

A text's features are its words and word pairs, once with letters folded to
lower case and once as shapes, in which runs of small letters, capitals and
digits shrink to one sign each ("Hello!!" to "Aa!!").  All are hashed into one
weight table of fixed size.  Follow-the-regularised-leader updates fit the
table in one pass over a bounded, repeatable sample of labelled texts; a score
is then a sparse dot product, computed where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text_hash import ODD, chunks, mix, text_buffer, word_hashes
from mercata.sources.tables import read_table

WEIGHT_BITS = 18
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[97:123], SHAPES[128:] = 97, 97
SHAPES[65:91] = 65
SHAPES[48:58] = 48


def _slots(hashes: np.ndarray, bounds: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of all words and word pairs, and the text of each."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = np.flatnonzero(rows[1:] == rows[:-1])
    values = np.concatenate([hashes + np.uint64(salt), hashes[pairs] * ODD + hashes[pairs + 1] + np.uint64(salt)])
    return (mix(values) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), np.concatenate([rows, rows[pairs]])


def ngram_slots(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk of texts: their number, the slots of their n-grams and the text of each slot."""
    data, offsets = text_buffer(column)
    for first, last in chunks(offsets):
        ends = offsets[first:last + 1]
        slots, rows = _slots(*word_hashes(data, ends, lower=True), salt=1)
        shape = SHAPES[data[ends[0]:ends[-1]]]
        kept = np.ones(len(shape), dtype=bool)
        kept[1:] = (shape[1:] != shape[:-1]) | ~np.isin(shape[1:], (97, 65, 48))
        inner = ends[1:-1] - ends[0]
        kept[inner[inner < len(shape)]] = True
        places = np.concatenate([[0], np.cumsum(kept)])[ends - ends[0]]
        more, more_rows = _slots(*word_hashes(shape[kept], places, lower=False), salt=2)
        yield last - first, np.concatenate([slots, more]), np.concatenate([rows, more_rows])


def _fit(alpha: float, beta: float, l1: float, l2: float):
    """(text, label) batches, in order, to one row with the weight table; the last weight is the intercept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (1 << WEIGHT_BITS) + 1
        z, n = np.zeros(size), np.zeros(size)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

        for batch in batches:
            labels = iter(batch.column(1).to_pylist())
            for texts, slots, rows in ngram_slots(batch.column(0)):
                order = np.argsort(rows, kind="stable")
                slots, bounds = slots[order], np.searchsorted(rows[order], np.arange(texts + 1))
                for a, b in zip(bounds[:-1], bounds[1:]):
                    at, counts = np.unique(slots[a:b], return_counts=True)
                    at = np.append(at, size - 1)
                    x = np.append(counts / np.sqrt(max(1, b - a)), 1.0)
                    w = weights(at)
                    gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - next(labels)) * x
                    squared = n[at] + gradient * gradient
                    z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / alpha * w
                    n[at] = squared
        yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype("<f4").tobytes()])], names=["weights"])
    return run


def fit(labelled: DataFrame, text: str = "text", label: str = "label", order: str = "order", alpha: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> bytes:
    """Weights fitted on ``labelled``, which must be a bounded sample: one task
    reads it in ``order``.  Rows with a null label are left out; a null text
    has no features.  Without rows all weights are 0 and all scores 0.5."""
    rows = labelled.filter(F.col(label).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(label).cast("double").alias("label"),
        F.col(order).alias("order"))
    rows = rows.repartition(1).sortWithinPartitions("order").select("text", "label")
    return bytes(rows.mapInArrow(_fit(alpha, beta, l1, l2), "weights binary").first()[0])


def score(docs: DataFrame, weights: bytes, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the chance that each text has label 1.  Null and empty texts get the intercept's score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # fixed size, about 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(shared.value, dtype="<f4").astype(np.float64)
        for batch in batches:
            parts = []
            for texts, slots, rows in ngram_slots(batch.column(batch.num_columns - 1)):
                total = np.bincount(rows, weights=table[slots], minlength=texts)
                count = np.maximum(1, np.bincount(rows, minlength=texts))
                parts.append(1 / (1 + np.exp(-np.clip(total / np.sqrt(count) + table[-1], -30, 30))))
            scores = pa.array(np.concatenate(parts) if parts else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*names, to])

    names = [c for c in docs.columns if c not in (text, to)]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names), f"`{to}` double"])
    return docs.select(*names, F.col(text).cast("string").alias(to)).mapInArrow(run, schema)


def in_holdout(key: str, folds: int = 5) -> Column:
    """One of ``folds`` parts of the keys, kept out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def document_quality(spark: SparkSession, base_dir: str, examples: int = 8000) -> DataFrame:
    """Quality score of every document, learnt from at most ``examples``
    labelled documents outside the held-out fifth, chosen by a hash of their ids."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").filter(~in_holdout("doc_id") & F.col("quality").isNotNull())
    chosen = labels.select("doc_id", F.col("quality").alias("label"), F.xxhash64("doc_id").alias("order")).orderBy(
        "order", "doc_id").limit(examples)
    weights = fit(docs.join(F.broadcast(chosen), "doc_id"))  # at most ``examples`` ids
    return score(docs, weights).select("doc_id", F.coalesce(in_holdout("doc_id"), F.lit(False)).alias("held_out"), "score",
                                       (F.col("score") >= 0.3).cast("int").alias("predicted"))
