"""Vector search over several blocks finds every neighbour."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.operators.vectors import block_sizes, blocked_top_k, blocks_of
from mercata.plans.retrieval import ivf_search, quantized_search

ROWS = 2500


@pytest.fixture(scope="module")
def vectors():
    return np.random.default_rng(5).normal(size=(ROWS, 8))


def neighbours(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    sims = unit @ unit.T
    np.fill_diagonal(sims, -2)
    return np.argsort(-sims, axis=1)[:, :10]


def stored(spark, vectors: np.ndarray, folder: str):
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    rows.write.parquet(f"{folder}/embeddings.parquet")
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def recall(found, vectors: np.ndarray) -> float:
    truth = {(q, int(n)) for q, row in enumerate(neighbours(vectors)) for n in row}
    return len(truth & {(r.query_id, r.neighbor_id) for r in found.collect()}) / len(truth)


def test_blocks_of_both_sides_meet(spark, vectors, scratch):
    v = stored(spark, vectors, scratch).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"), F.lit(1).cast("bigint").alias("key"))
    assert recall(blocked_top_k(v, v, 10, block_rows=1024), vectors) == 1


def test_clustered_search_over_several_blocks(spark, vectors, scratch):
    stored(spark, vectors, scratch)
    assert recall(ivf_search(spark, scratch), vectors) >= 0.9


def test_quantized_search_over_several_blocks(spark, vectors, scratch):
    stored(spark, vectors, scratch)
    assert recall(quantized_search(spark, scratch), vectors) >= 0.95


def test_vectors_are_not_sent_more_often_in_larger_tables():
    tasks, dim = 24, 64
    sent = [sum(blocks_of(rows, rows, *block_sizes(dim), tasks)) for rows in (200_000, 1_200_000)]
    assert sent[1] <= sent[0]


def test_clusters_are_not_sent_more_often_in_larger_tables():
    # Two tasks per cluster; a cluster holds a quarter of the rows.
    sent = [sum(blocks_of(rows // 4, rows // 4, *block_sizes(64), 2)) for rows in (200_000, 1_200_000)]
    assert sent[1] <= sent[0] + 1


def test_shortlisted_pairs_are_rescored_without_fetching_vectors_again(spark, vectors, scratch):
    stored(spark, vectors, scratch)
    plan = quantized_search(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "neighbor_id" in line]
