"""Cosine top-k search as blocked Spark jobs.

Queries and corpus are cut into blocks of bounded size; each (query block,
corpus block) pair meets in one ``cogroup`` task, where NumPy scores the block
pair tile by tile and keeps each query's best ``k``.  A final per-query
ranking merges the blocks.  No task ever holds all queries or the whole
corpus, and only ``k`` rows per query and corpus block leave a task.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT_SCHEMA = "query_id BIGINT, neighbor_id BIGINT, similarity DOUBLE"


# Each query leaves ``k`` rows per corpus block, so corpus blocks are the larger ones.
QUERY_VALUES, CORPUS_VALUES = 2**23, 2**25
QUERY_TILE, CORPUS_TILE = 1024, 4096


class Quantizer(NamedTuple):
    """Even steps over the range of each dimension."""

    low: np.ndarray
    step: np.ndarray
    levels: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        out = np.empty(vectors.shape, np.min_scalar_type(self.levels - 1))
        for start in range(0, len(out), CORPUS_TILE):
            tile = vectors[start:start + CORPUS_TILE].astype(np.float64)
            out[start:start + CORPUS_TILE] = np.floor((tile - self.low) / self.step + 0.5)
        return out

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return self.low + codes * self.step


class Block(NamedTuple):
    """Ids and vectors as they came; only the tile at work is turned into unit vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    quantizer: Quantizer | None = None

    def units(self, start: int, size: int) -> np.ndarray:
        """Unit vectors of a tile; NaN for those without a direction."""
        tile = self.vectors[start:start + size]
        tile = tile.astype(np.float64) if self.quantizer is None else self.quantizer.decode(tile)
        norms = np.linalg.norm(tile, axis=1)
        return tile / np.where(norms > 0, norms, np.nan)[:, None]


def _block(part: pa.Table) -> Block:
    column = part["vec"].combine_chunks()
    # The cast fails on vectors of different lengths.
    vectors = column.cast(pa.list_(column.type.value_type, len(column[0]))).flatten().to_numpy(zero_copy_only=False)
    return Block(part["id"].to_numpy(), vectors.reshape(len(column), -1))


def _best_of_tile(qid: np.ndarray, qv: np.ndarray, corpus: Block, k: int, exclude_self: bool) -> list[np.ndarray]:
    """The best ``k`` corpus rows of each query, as places in ``qid``, places in ``corpus`` and similarities.

    After the first rows only those count that reach a query's ``k``-th best so far."""
    rows, places, best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    least = np.full(len(qid), -np.inf)
    for start in range(0, len(corpus.ids), CORPUS_TILE):
        other = corpus.ids[start:start + CORPUS_TILE]
        cv = corpus.units(start, CORPUS_TILE)
        sims = qv @ cv.T
        sims[:, np.isnan(cv).any(axis=1)] = -np.inf
        if exclude_self:
            same = np.flatnonzero(np.isin(other, qid))
            r, c = np.nonzero(qid[:, None] == other[same][None, :])
            sims[r, same[c]] = -np.inf
        if start == 0 and len(other) > k:
            least = np.partition(sims, len(other) - k, axis=1)[:, len(other) - k]
        r, c = np.nonzero(sims >= least[:, None])
        rows, places, best = np.concatenate([rows, r]), np.concatenate([places, start + c]), np.concatenate([best, sims[r, c]])
        order = np.lexsort((corpus.ids[places], -best, rows))
        order = order[np.isfinite(best[order])]
        rows, places, best = rows[order], places[order], best[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        least[rows[place == k - 1]] = best[place == k - 1]
        rows, places, best = rows[place < k], places[place < k], best[place < k]
    return [rows, places, best]


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact cosine of each row of ``a`` and the same row of ``b``."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def _top_block(k: int, exclude_self: bool, quantizer: Quantizer | None):
    names = ["query_id", "neighbor_id", "similarity"] + ["exact"] * (quantizer is not None)
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(names, types)))

    def run(_key, q: pa.Table, c: pa.Table) -> pa.Table:
        found = []
        if q.num_rows and c.num_rows:
            queries, corpus = _block(q), _block(c)
            searched = [b if quantizer is None else Block(b.ids, quantizer.encode(b.vectors), quantizer) for b in (queries, corpus)]
            for start in range(0, len(queries.ids), QUERY_TILE):
                tile = queries.ids[start:start + QUERY_TILE]
                rows, places, best = _best_of_tile(tile, searched[0].units(start, QUERY_TILE), searched[1], k, exclude_self)
                columns = [tile[rows], corpus.ids[places], best]
                if quantizer is not None:
                    columns.append(_cosines(queries.vectors[start + rows], corpus.vectors[places]))
                found.append(pa.table(columns, schema=schema))
        return pa.concat_tables(found) if found else schema.empty_table()
    return run


def blocks_of(queries: int, corpus: int, query_rows: int, corpus_rows: int, tasks: int) -> tuple[int, int]:
    """Into how many blocks to cut queries and corpus: as few as fit into memory, since each
    row is sent once per block of the other side, but enough for ``tasks`` tasks."""
    corpus_blocks = max(1, math.ceil(corpus / corpus_rows))
    wanted = min(math.ceil(tasks / corpus_blocks), math.ceil(queries / QUERY_TILE))
    return max(1, math.ceil(queries / query_rows), wanted), corpus_blocks


def block_sizes(dim: int) -> tuple[int, int]:
    """Rows of ``dim`` numbers in a block of queries and in one of the corpus."""
    return max(QUERY_TILE, QUERY_VALUES // max(1, dim)), max(CORPUS_TILE, CORPUS_VALUES // max(1, dim))


def blocked_top_k(queries: DataFrame, corpus: DataFrame, k: int, exclude_self: bool = True,
                  block_rows: int | None = None, quantizer: Quantizer | None = None) -> DataFrame:
    """Top ``k`` corpus rows by cosine similarity for every query.

    ``queries(id, vec, key)`` and ``corpus(id, vec, key)``: a query only meets
    corpus rows of equal ``key`` (one constant key for exhaustive search, a
    cluster id for partitioned search; a query may carry several keys).
    Blocks hold as many rows as ``block_sizes`` allows unless ``block_rows`` is given.
    Returns ``(query_id, neighbor_id, similarity, rank)``.  With a ``quantizer``
    similarity and rank are those of the quantized vectors, and ``exact`` is the
    exact similarity, taken where both vectors are; rows that repeat an id are
    then all returned and share a rank.
    """
    spark = queries.sparkSession
    # Fresh attributes on both sides, so one table may serve as queries and corpus.
    queries = queries.select(F.col("id").alias("id"), F.col("vec").alias("vec"), F.col("key").alias("key"))
    corpus = corpus.select((F.col("id") + 0).alias("id"), F.transform("vec", lambda x: x).alias("vec"),
                           (F.col("key") + 0).alias("key"))
    sizes = (queries.groupBy("key").agg(F.count(F.lit(1)).alias("nq"))
             .join(corpus.groupBy("key").agg(F.count(F.lit(1)).alias("nc"), F.max(F.size("vec")).alias("dim")), "key", "full")
             .fillna(0).collect())
    tasks = math.ceil(2 * spark.sparkContext.defaultParallelism / max(1, len(sizes)))
    # One row per key: the key table is bounded by the number of clusters.
    plan = spark.createDataFrame(
        [(r["key"], *blocks_of(r["nq"], r["nc"], *([block_rows] * 2 if block_rows else block_sizes(r["dim"])), tasks))
         for r in sizes] or [(0, 1, 1)], "key BIGINT, qb INT, cb INT")
    plan = F.broadcast(plan)
    # Block numbers have one type on both sides, or equal ones would be dealt to different tasks.
    q = (queries.join(plan, "key")
         .withColumn("_qb", F.pmod(F.xxhash64("id"), F.col("qb")).cast("int"))
         .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.col("cb") - 1)))
         .select("key", "_qb", "_cb", "id", "vec"))
    c = (corpus.join(plan, "key")
         .withColumn("_cb", F.pmod(F.xxhash64("id"), F.col("cb")).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("qb") - 1)))
         .select("key", "_qb", "_cb", "id", "vec"))
    part = (q.groupBy("key", "_qb", "_cb").cogroup(c.groupBy("key", "_qb", "_cb"))
            .applyInArrow(_top_block(k, exclude_self, quantizer), RESULT_SCHEMA + (", exact DOUBLE" if quantizer else "")))
    # Dealt by query once, for both the repeats and the ranks.
    part = part.repartition("query_id")
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("neighbor_id").asc())
    if quantizer is None:
        best = part.dropDuplicates(["query_id", "neighbor_id"]).withColumn("rank", F.row_number().over(w))
    else:
        best = part.withColumn("rank", F.dense_rank().over(w))
    return best.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def norm_of(c: str) -> F.Column:
    return F.sqrt(F.aggregate(F.col(c), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
