"""Jobs make more tasks for more rows, rather than larger tasks or a fixed number."""

from __future__ import annotations

import pytest

from mercata.operators import graph
from mercata.plans import learning, lineage, network, retrieval

# Texts, links and users here are made up for the tests.
TEXTS = ["red fox", "red red hen", "blue fox and hen", "grey owl", "hen"]


def test_document_scores_are_dealt_by_their_number(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id BIGINT, text STRING")
    queries = spark.createDataFrame([(1, "red hen"), (2, "fox")], "query_id BIGINT, text STRING")
    whole = sorted(map(tuple, retrieval.bm25(docs, queries, digits=6).collect()))
    monkeypatch.setattr(retrieval, "SCORES_PER_TASK", 3)
    assert sorted(map(tuple, retrieval.bm25(docs, queries, digits=6).collect())) == whole
    assert [(q, d) for q, _, d, _ in whole] == [(1, 1), (1, 0), (1, 4), (1, 2), (2, 0), (2, 2)]


def test_chunk_scores_are_dealt_by_their_number(spark, monkeypatch, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id BIGINT, text STRING").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "red hen")], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    monkeypatch.setattr(retrieval, "SCORES_PER_TASK", 1)
    found = retrieval.answer_context(spark, scratch, size=2).orderBy("position").collect()
    assert [(r.doc_id, r.chunk, r.source) for r in found][:2] == [(1, 0, 1), (1, 1, 1)]
    assert {(r.doc_id, r.chunk) for r in found} == {(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (4, 0)}


def test_friend_suggestions_are_dealt_by_their_number(spark, monkeypatch, scratch):
    links = [(1, 2), (2, 3), (3, 4), (1, 5), (5, 3)]
    spark.createDataFrame([(a, b, "friend") for a, b in links], "src_user BIGINT, dst_user BIGINT, relation STRING").write.parquet(
        f"{scratch}/follows.parquet")
    monkeypatch.setattr(network, "WAYS_PER_TASK", 2)
    found = network.friend_recommendations(spark, scratch)
    assert found.rdd.getNumPartitions() == 12  # 22 ways, two a task, and one more task
    assert {(r.user_id, r.candidate): r.mutual for r in found.collect()} == {
        (1, 3): 2, (3, 1): 2, (2, 5): 2, (5, 2): 2, (2, 4): 1, (4, 2): 1, (4, 5): 1, (5, 4): 1}


def test_small_communities_take_one_task(spark):
    pairs = [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (4, 6), (3, 4)]
    edges = spark.createDataFrame([(*p, 1.0) for a, b in pairs for p in ((a, b), (b, a))], "a BIGINT, b BIGINT, w DOUBLE")
    found = graph.louvain_level(edges.selectExpr("a AS id").distinct(), edges)
    assert found.rdd.getNumPartitions() == 1
    assert found.count() == 6


def test_few_users_train_in_few_tasks(spark, monkeypatch, scratch):
    spread = []

    def split(data, key):
        spread.append(data.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(learning, "churn_features", lambda tables: spark.range(100).repartition(40))
    monkeypatch.setattr(learning, "seeded_split", split)
    with pytest.raises(InterruptedError):
        learning.train_churn(spark, scratch)
    assert spread == [1]


def test_long_traces_keep_their_number_of_tasks(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(6)], "src BIGINT, dst BIGINT")
    found = lineage.trace(edges, spark.createDataFrame([(0,)], "root BIGINT"))
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r.node: r.hops for r in found.collect()} == {n: n for n in range(1, 7)}
