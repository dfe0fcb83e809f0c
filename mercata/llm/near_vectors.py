"""Near-duplicate embeddings by binary codes with correction factors.

Vectors that agree on all signs of one of several groups of random projections
meet in a bucket.  The number of signs follows the number of vectors, and the
number of groups follows from the recall wanted, so work grows little faster
than the input.

Every vector also has a binary code, the signs after a random rotation, and the
cosine between code and vector.  Dividing by it makes the product of one
vector's code with another vector an unbiased estimate of their cosine, with a
known error.  Only pairs whose upper confidence bound reaches the threshold
are computed exactly, in double precision.

Links are counted and joined to groups where they are found: a pair counts in
the first bucket that holds both, so no list of pairs leaves a task.  Large
buckets are compared in blocks, and equal vectors are one vector with a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators.graph import components
from mercata.session import cut_lineage
from mercata.sources.tables import read_table

BLOCK = 1000
PAIRS = 1 << 16
#: Width of the confidence bounds in standard errors of the estimate.
CONFIDENCE = 5.0


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0].astype(np.float32)


def _encode(size: int, bits: int, tables: int):
    """(id, copies, vector) batches with bucket keys, binary codes and correction factors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(11).standard_normal((size, tables * bits)).astype(np.float32)
        rotation = _rotation(size)
        weights = np.random.default_rng(12).integers(0, 2**63, bits, dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column(2)).astype(np.float64)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
            signs = (unit @ planes > 0).reshape(len(unit), tables, bits)
            keys = ((signs @ weights) >> 24).astype(np.int32)
            turned = unit @ rotation
            code = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.ListArray.from_arrays(np.arange(len(unit) + 1, dtype=np.int32) * tables,
                                                         pa.array(keys.reshape(-1))),
                pa.array([c.tobytes() for c in code], pa.binary()),
                pa.array(np.abs(turned).sum(axis=1) / np.float32(math.sqrt(size)), pa.float32())],
                names=["id", "copies", "vector", "keys", "code", "factor"])
    return run


def _link(size: int, threshold: float):
    """Batches sorted by bucket to (id, links, root): each vector's links and
    the smallest id that it reaches in the batch."""
    def compare(rows: pa.Table, rotation: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        place, side, table = (rows.column(c).to_numpy() for c in ("place", "side", "table"))
        vectors = _matrix(rows.column("vector").combine_chunks()).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = vectors.astype(np.float32) @ rotation
        codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), dtype=np.uint8).reshape(len(place), -1)
        signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
        keys, factor = _matrix(rows.column("keys").combine_chunks()), rows.column("factor").to_numpy()
        error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, size - 1))
        a = np.arange(len(place) - 1)
        for step in range(1, len(place)):
            a = a[a + step < len(place)]
            a = a[place[a] == place[a + step]]
            if not len(a):
                break
            for at in range(0, len(a), PAIRS):
                i = a[at:at + PAIRS]
                j = i + step
                apart = (side[i] < 0) | (side[i] != side[j])
                i, j = i[apart], j[apart]
                estimate = np.einsum("ij,ij->i", signs[i], turned[j]) / math.sqrt(size) / factor[i]
                near = estimate + error[i] >= threshold
                i, j = i[near], j[near]
                near = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= threshold
                i, j = i[near], j[near]
                same = keys[i] == keys[j]
                first = same.any(axis=1) & (same.argmax(axis=1) == table[i]) & (table[i] == table[j])
                yield i[first], j[first]

    def links(rows: pa.Table, rotation: np.ndarray) -> pa.RecordBatch:
        found = list(compare(rows, rotation)) or [(np.zeros(0, int), np.zeros(0, int))]
        i, j = (np.concatenate(x) for x in zip(*found))
        ids, at = np.unique(rows.column("id").to_numpy(), return_inverse=True)
        copies = rows.column("copies").to_numpy()
        count = np.bincount(at[i], weights=copies[j], minlength=len(ids)) + np.bincount(
            at[j], weights=copies[i], minlength=len(ids))
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before = root.copy()
            least = np.minimum(root[at[i]], root[at[j]])
            np.minimum.at(root, at[i], least)
            np.minimum.at(root, at[j], least)
            root = root[root]
        has = count > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(count[has].astype(np.int64)),
                                           pa.array(ids[root[has]])], names=["id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, rest = _rotation(size), None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            if not len(rows):
                continue
            place = rows.column("place").to_numpy()
            last = int(np.argmax(place == place[-1]))
            if last:
                yield links(rows.slice(0, last), rotation)
            rest = rows.slice(last)
        if rest is not None and len(rest):
            yield links(rest, rotation)
    return run


def _space_links(vectors: DataFrame, size: int, threshold: float, recall: float) -> DataFrame:
    """``(id, links, root)`` among distinct vectors of one dimension."""
    bits = max(8, math.ceil(math.log2(max(2, vectors.count()))) + 3)
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - meet))
    kind = "id bigint, copies bigint, vector array<double>"
    coded = cut_lineage(vectors.mapInArrow(_encode(size, bits, tables),
                                           f"{kind}, keys array<int>, code binary, factor float"))
    places = coded.select("id", F.posexplode("keys").alias("table", "key"))
    crowded = places.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    places = places.join(crowded, ["table", "key"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    places = places.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    places = places.select(
        "id", "table", F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(
            1).alias("side"), F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("place"))
    return places.join(coded, "id").repartition("place").sortWithinPartitions("place").mapInArrow(
        _link(size, threshold), "id bigint, links bigint, root bigint")


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                 recall: float = 0.999) -> DataFrame:
    """Groups of vectors linked by a cosine of ``threshold`` or more.

    A pair at the threshold is found with a chance of ``recall``, a nearer one
    with a higher one; no pair below it is linked.  Returns one row per row of
    ``vectors``: ``key`` (an integer), ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest key of the group) and ``kept`` (true for that
    row).  Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, nor do those of different dimensions.  Rows
    with equal keys share their links; a null key has none and is kept.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    good = rows.filter(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    distinct = cut_lineage(good.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    found = None
    # Few dimensions occur in one table, usually one.
    for size, in distinct.select(F.size("vector")).distinct().collect():
        links = _space_links(distinct.filter(F.size("vector") == size).select("id", "copies", "vector"), size, threshold, recall)
        found = links if found is None else found.union(links)
    if found is None:
        found = rows.select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("root")).limit(0)
    found = cut_lineage(found.groupBy("id", "root").agg(F.sum("links").alias("links")))
    members = good.join(distinct.filter("copies > 1").withColumnRenamed("id", "first"), "vector").select(
        "id", "first", "copies")
    members = cut_lineage(members)
    edges = found.select(F.col("id").alias("src"), F.col("root").alias("dst")).union(members.select("id", "first"))
    groups = components(edges.select(F.col("src").alias("id")), edges)
    # A copy has the links of the first one, which stands for all, and the other copies.
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_copies = members.join(counts.withColumnRenamed("id", "first"), "first", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    counts = counts.join(of_copies, "id", "left_anti").union(of_copies).groupBy("id").agg(F.max("links").alias("links"))
    return rows.select("id").join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embedding table."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
