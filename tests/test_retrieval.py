"""Retrieval jobs against NumPy brute force, recall targets and SQL."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercata.plans import retrieval as rt
from tests.conftest import assert_same_rows


def _exact(base: str, k: int = 10) -> dict:
    e = pd.read_parquet(f"{base}/embeddings.parquet")
    ids = e.vec_id.to_numpy()
    m = np.stack(e.embedding.to_numpy()).astype(np.float64)
    norms = np.linalg.norm(m, axis=1)
    keep = norms > 0
    ids, m, norms = ids[keep], m[keep], norms[keep]
    s = (m / norms[:, None]) @ (m / norms[:, None]).T
    out = {}
    for i, q in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-s[i, j], ids[j]))[:k]
        out[q] = [(int(ids[j]), float(s[i, j])) for j in order]
    return out


@pytest.fixture(scope="module")
def truth(mid_dir):
    return _exact(mid_dir)


def _grouped(rows):
    got = {}
    for r in rows:
        got.setdefault(r.query_id, []).append((r.rank, r.neighbor_id, r.similarity))
    return {q: [(n, s) for _, n, s in sorted(v)] for q, v in got.items()}


def test_vector_knn_is_exact(spark, mid_dir, truth):
    got = _grouped(rt.vector_knn(spark, mid_dir).collect())
    assert set(got) == set(truth)
    for q, exp in truth.items():
        assert [n for n, _ in got[q]] == [n for n, _ in exp]
        assert all(abs(a - b) < 1e-9 for (_, a), (_, b) in zip(got[q], exp))


def _recall(got, truth):
    hits = [len({n for n, _ in got.get(q, [])} & {n for n, _ in exp}) / len(exp) for q, exp in truth.items()]
    return sum(hits) / len(hits)


def test_ivf_probing_every_cluster_is_exact(spark, mid_dir, truth):
    got = _grouped(rt.ivf_search(spark, mid_dir, nprobe=16).collect())
    assert _recall(got, truth) == 1.0


def test_ivf_finds_nine_of_ten_neighbours(spark, mid_dir, truth):
    got = _grouped(rt.ivf_search(spark, mid_dir).collect())
    assert _recall(got, truth) >= 0.9
    for q, rows in got.items():
        sims = [s for _, s in rows]
        assert sims == sorted(sims, reverse=True)


def test_quantized_recall_and_exact_scores(spark, mid_dir, truth):
    got = _grouped(rt.quantized_search(spark, mid_dir).collect())
    assert _recall(got, truth) >= 0.95
    e = pd.read_parquet(f"{mid_dir}/embeddings.parquet").set_index("vec_id")
    for q, rows in list(got.items())[:50]:
        a = np.asarray(e.embedding[q], dtype=np.float64)
        for n, s in rows:
            b = np.asarray(e.embedding[n], dtype=np.float64)
            assert abs(s - a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) < 1e-5


def test_bm25_reads_each_text_once_and_counts_all(spark):
    # Texts here are made up for the test: one repeats, one is null, one is empty, one has no query's term.
    texts = [(1, "red fox"), (2, "red red hen"), (2, "red red hen"), (3, None), (4, ""), (5, "grey owl sleeps here"), (6, "hen")]
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    docs = spark.createDataFrame(texts, "doc_id BIGINT, text STRING").withColumn("text", counted("text"))
    queries = spark.createDataFrame([(1, "Red hen!"), (2, None), (3, "")], "query_id BIGINT, text STRING")
    found = {r.doc_id: r.score for r in rt.bm25(docs, queries, digits=6).collect()}
    assert read.value == len(texts)

    lengths = [len(text.split()) for _, text in texts if text is not None]
    mean = sum(lengths) / len(lengths)

    def score(length, **terms):
        held = {"red": 2, "hen": 2}  # Rows with equal ids and lengths are one document.
        return sum(math.log(1 + (len(texts) - held[t] + 0.5) / (held[t] + 0.5)) * f * 2.2 / (
            f + 1.2 * (0.25 + 0.75 * length / mean)) for t, f in terms.items())

    assert found == pytest.approx({1: score(2, red=1), 2: score(3, red=4, hen=2), 6: score(1, hen=1)}, abs=1e-6)
    assert rt.bm25(docs, queries.limit(0)).count() == rt.bm25(docs.limit(0), queries).count() == 0


def test_bm25_matches_direct_formula(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    qs = pd.read_parquet(f"{small_dir}/benchmark.parquet")
    def tok(s):
        return [t for t in re.split(r"[^\w]+|_", s.lower()) if t]
    dt = {d: Counter(tok(t)) for d, t in zip(docs.doc_id, docs.text)}
    dl = {d: sum(c.values()) for d, c in dt.items()}
    avgdl = sum(dl.values()) / len(dl)
    df = Counter(t for c in dt.values() for t in c)
    n = len(dt)
    got = {}
    for r in rt.document_bm25(spark, small_dir).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.score))
    for qid, text in list(zip(qs.item_id, qs.text))[:40]:
        terms = set(tok(text))
        scores = {}
        for d, c in dt.items():
            s = 0.0
            for t in terms:
                f = c.get(t, 0)
                if f:
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    s += idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl[d] / avgdl))
            if s > 0:
                scores[d] = s
        exp = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]
        mine = [(d, s) for _, d, s in sorted(got.get(qid, []))]
        assert [d for d, _ in mine] == [d for d, _ in exp]
        assert all(abs(a - b) < 1e-6 for (_, a), (_, b) in zip(mine, exp))


def test_review_rrf_matches_sql(spark, mid_dir):
    assert_same_rows(rt.review_rrf_ranking(spark, mid_dir), mid_dir, rt.REVIEW_RRF_RANKING_SQL)


def test_review_embeddings_are_unit_vectors(spark, small_dir):
    rows = rt.review_embeddings(spark, small_dir, dim=64).collect()
    ids = [r.review_id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        assert len(r.embedding) == 64
        norm = math.sqrt(sum(x * x for x in r.embedding))
        assert abs(norm - 1) < 1e-5 or norm == 0
