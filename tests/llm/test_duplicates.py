"""Duplicate removal against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.llm import repeated_passages
from mercata.llm.near_duplicates import near_duplicates
from mercata.llm.near_vectors import near_vectors

DOCS = "doc_id BIGINT, text STRING, band STRING, component STRING"


def groups(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def removed(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("most_regions", [500, 3])
def test_repeated_passages(spark, monkeypatch, most_regions):
    monkeypatch.setattr(repeated_passages, "MOST_REGIONS", most_regions)
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choice("abcdé f") for _ in range(n))

    passage, base = text(700), text(1500)
    texts = [None, "", "a" * 399, "a" * 400, "b" * 401, "c" * 3000, "xy" * 900, passage, passage]
    texts += [text(rng.randint(0, 300)) + passage + text(rng.randint(0, 300)) for _ in range(20)]
    texts += [base[:50 * i] + "é" + base[50 * i:] for i in range(20)]
    ids = [None, *range(len(texts) - 3), 5, 5]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts)], DOCS)
    got = repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_bytes", F.col("n_bytes") - F.octet_length("kept"), F.size("spans"), F.sha2("kept", 256))
    assert Counter(map(tuple, got.collect())) == Counter((i, *r) for i, r in zip(ids, removed(texts)))


def test_repeats_of_the_document_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = repeated_passages.document_repeats(spark, small_dir).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(zip(texts, removed(texts.values())))
    assert sum(r.n_removed for r in got) > 0 and len(got) == len(texts)


def test_near_duplicates(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "One two", "one TWO", "one two three"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(5, 150))]
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    # A family whose members are mostly just below the wanted similarity to each other.
    base = [rng.choice(words) for _ in range(150)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(3, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] & sets[j]
             and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == groups(links, range(len(texts)))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (r.component_id == i) for i, r in got.items())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 32))
    rows = [c + rng.standard_normal(32) * s for c in centres for s in (0, 0, .1, .2, .25, .3)]
    m = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    i, j = np.nonzero(m @ m.T >= .95)
    links = [(int(a), int(b)) for a, b in zip(i, j) if a > b]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    vectors = spark.createDataFrame([(k, v if v is None else [None if x is None else float(x) for x in v], "x") for k, v
                                     in enumerate([*rows, *odd])], "vec_id BIGINT, embedding ARRAY<DOUBLE>, links STRING")
    got = {r.vec_id: r for r in near_vectors(vectors).collect()}
    assert {k: r.component_id for k, r in got.items()} == groups(links, range(len(rows) + len(odd)))
    count = Counter(x for link in links for x in link)
    assert all(r.n_links == count[k] for k, r in got.items())
