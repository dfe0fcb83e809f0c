"""Near-duplicate documents by MinHash.

1.  Each text becomes the set of its hashed word shingles.  Texts with equal
    sets form a class, and only its smallest id goes on.
2.  The minima of many universal hash functions over the set are cut into
    bands; documents that agree on a whole band meet in a bucket.
3.  The smallest member of a bucket is its hub.  Each document is compared with
    the smallest of its hubs first, so thousands of copies cost thousands of
    comparisons, not millions.  A pair is dropped early if its minima rule the
    similarity out; the rest is decided on the full shingle sets.
4.  Large-star and small-star rounds join the links to groups.  Only documents
    that are still in different groups are then compared with their other hubs,
    and at last with all members of their buckets, so no link is lost.  Large
    families of texts below the wanted similarity share many buckets; that last
    join itself tests set sizes, a bound on the shingles not shared and four bits
    of every minimum, so that it writes few of their pairs.

With 40 bands of 5 minima, a pair at a similarity of exactly 0.75 fails to meet
with a probability of 2 in 100,000, and a more similar pair with less.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text_hash import ODD, mix, text_shingles
from mercata.operators.graph import components
from mercata.session import cut_lineage, release_shuffles
from mercata.sources.tables import read_table

BLOCK = 4096
PLANES = 4
PARITIES = 1024


def _minima(shingles: np.ndarray, scale: np.ndarray, shift: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(scale), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(values), BLOCK):
        hashed = values[None, at:at + BLOCK] * scale
        hashed += shift
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _sign(words: int, bands: int, rows: int):
    """Batches of (id, text) to set size, set hashes, band keys and shortened minima."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        scale = rng.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
        shift = rng.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)
        for batch in batches:
            sizes, sums, minima, parity = [], [], [], []
            for shingles in text_shingles(batch.column(1), words):
                sizes.append(len(shingles))
                sums.append((shingles.sum(dtype=np.uint64), mix(shingles ^ ODD).sum(dtype=np.uint64)))
                minima.append(_minima(shingles, scale, shift))
                parity.append(np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1)
            if not sizes:
                continue
            minima = np.stack(minima)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sizes), 1))
            for k in range(rows):
                keys = keys * ODD + minima[:, k::rows]
            keys = mix(keys)
            sums = np.array(sums, dtype=np.uint64).view(np.int64)
            short = mix(minima.astype(np.uint64)).astype(np.uint8).view(np.int8)
            planes = np.stack([np.packbits((short >> k) & 1, axis=1) for k in range(PLANES)], axis=1)
            planes = np.pad(planes, ((0, 0), (0, 0), (0, -planes.shape[2] % 8))).view(np.int64).reshape(len(sizes), -1)
            parity = np.packbits(np.array(parity, dtype=np.uint8), axis=1).view(np.int64)
            starts = np.arange(len(sizes) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                pa.ListArray.from_arrays(starts * bands, pa.array(keys.reshape(-1).view(np.int64))),
                pa.ListArray.from_arrays(starts * bands * rows, pa.array(short.reshape(-1))),
                pa.ListArray.from_arrays(starts * planes.shape[1], pa.array(planes.reshape(-1))),
                pa.ListArray.from_arrays(starts * parity.shape[1], pa.array(parity.reshape(-1))),
            ], names=["id", "n_shingles", "h1", "h2", "bands", "minima", "planes", "parity"])
    return run


def _confirm(words: int, percent: int):
    """Batches of (src, dst, text, text) to the pairs whose shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(text_shingles(batch.column(2), words), text_shingles(batch.column(3), words)):
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _may_match(percent: int, minima: int) -> Column:
    """Whether the brief forms ``_a`` and ``_b`` of two sets leave the similarity possible.

    Sizes decide exactly.  So do parities: each shingle flips one of a set's
    bits, so two sets differ in at least as many shingles as bits.  That tells
    most in sets of up to a thousand shingles.  For longer ones, the limit of
    differing minima lies five standard deviations above the expected count.
    """
    share = (1 - percent / 100) * (1 - 2**-PLANES)
    limit = minima * share + 5 * sqrt(minima * share * (1 - share))
    longs = -(-minima // 64)

    def differing(k: int) -> Column:
        planes = [F.col("_a.planes")[at].bitwiseXOR(F.col("_b.planes")[at]) for at in range(k, PLANES * longs, longs)]
        return F.bit_count(reduce(Column.bitwiseOR, planes))

    flipped = sum((F.bit_count(F.col("_a.parity")[k].bitwiseXOR(F.col("_b.parity")[k]))
                   for k in range(PARITIES // 64)), F.lit(0))
    a, b = F.col("_a.n_shingles"), F.col("_b.n_shingles")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (
        (100 + percent) * flipped <= (100 - percent) * (a + b)) & (
        sum(map(differing, range(longs)), F.lit(0)) <= limit)


def _among(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``texts`` without most of those that are in none of the ``pairs``.

    Hashes of the ids in pairs are marked in 2^23 bits.  That is a table of
    131,072 rows at most, so it is broadcast, and few other texts are shuffled."""
    bit = F.pmod(F.xxhash64("id"), F.lit(1 << 23))
    marks = pairs.select(F.explode(F.array("src", "dst")).alias("id")).select(
        F.shiftright(bit, 6).alias("_word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(id), 64) as int))").alias("_bit")).groupBy(
        "_word").agg(F.bit_or("_bit").alias("_bits"))
    return texts.withColumn("_word", F.shiftright(bit, 6)).join(F.broadcast(marks), "_word").filter(
        F.expr("getbit(_bits, cast(pmod(xxhash64(id), 64) as int)) = 1")).select("id", "text")


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The ``pairs(src, dst)`` whose full shingle sets reach the similarity."""
    kind = dict(pairs.dtypes)["src"]
    short = sets.select("id", "minima")
    equal = F.aggregate(F.zip_with("_a", "_b", lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0),
                        lambda total, x: total + x)
    # 0.2 below the threshold is over six standard deviations of the estimate.
    likely = pairs.join(short.select(F.col("id").alias("src"), F.col("minima").alias("_a")), "src").join(
        short.select(F.col("id").alias("dst"), F.col("minima").alias("_b")), "dst").filter(
        equal >= (percent / 100 - 0.2) * F.size("_a")).select("src", "dst")
    likely = cut_lineage(likely)
    texts = _among(texts, likely)
    return likely.join(texts.select(F.col("id").alias("src"), F.col("text").alias("_a")), "src").join(
        texts.select(F.col("id").alias("dst"), F.col("text").alias("_b")), "dst").select(
        "src", "dst", "_a", "_b").mapInArrow(_confirm(words, percent), f"src {kind}, dst {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75,
                    words: int = 5, bands: int = 40, rows: int = 5) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``key``, ``n_shingles``,
    ``component_id`` (the smallest key of the group) and ``kept`` (true for
    that document).  Null or empty texts, and those of white space only, have
    no shingles and stay alone.  Rows with equal keys count as one document
    that has the links of all of them.  A null key gives a null group and is
    kept.  Other columns are ignored.
    """
    kind = dict(docs.dtypes)[key]
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    signed = cut_lineage(texts.mapInArrow(
        _sign(words, bands, rows),
        f"id {kind}, n_shingles bigint, h1 bigint, h2 bigint, bands array<bigint>, minima array<tinyint>, "
        "planes array<bigint>, parity array<bigint>"))
    known = signed.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    first = known.groupBy("n_shingles", "h1", "h2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("_n"))
    first = cut_lineage(first)
    copies = known.select("id", "n_shingles", "h1", "h2").join(
        first.filter("_n > 1"), ["n_shingles", "h1", "h2"]).filter(F.col("id") != F.col("first")).select(
        F.col("id").alias("src"), F.col("first").alias("dst"))
    sets = known.join(first.select("n_shingles", "h1", "h2", F.col("first").alias("id")),
                      ["id", "n_shingles", "h1", "h2"], "left_semi").dropDuplicates(["id", "h1", "h2"])
    sets = cut_lineage(sets.select("id", "bands", "minima", F.struct("n_shingles", "planes", "parity").alias("brief")))

    members = sets.select("id", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).filter(
        F.col("hub") != F.col("_last")).select("band", "hub")
    members = cut_lineage(members.join(hubs, "band").distinct())

    def linked(pairs: DataFrame) -> DataFrame:
        release_shuffles(docs.sparkSession)
        return cut_lineage(_similar(pairs, sets, texts, percent, words))

    def with_groups(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Groups of ``links``, and ``members`` with the groups of document and hub."""
        groups = cut_lineage(components(links.select(F.col("src").alias("id")), links))
        of = groups.select("id", F.col("component").alias("group"))
        found = members.join(of, "id", "left").join(
            of.select(F.col("id").alias("hub"), F.col("group").alias("_hub_group")), "hub", "left")
        return groups, cut_lineage(found.select("band", "id", "hub", F.coalesce("group", "id").alias("group"), (
            F.coalesce("group", "id") != F.coalesce("_hub_group", "hub")).alias("apart")))

    smallest = members.filter(F.col("id") != F.col("hub")).groupBy("id").agg(F.min("hub").alias("hub"))
    tested = cut_lineage(smallest.select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    links = linked(tested).union(copies)
    _, placed = with_groups(links)
    others = placed.filter("apart").select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct()
    links = links.union(linked(others.join(tested, ["src", "dst"], "left_anti")))
    groups, placed = with_groups(links)
    briefs = sets.select("id", "brief").hint("merge")
    apart = placed.filter("apart").join(briefs, "id").select(
        F.col("band").alias("_band"), F.col("id").alias("src"), F.col("group").alias("_group"), F.col("brief").alias("_a"))
    inner = placed.filter(F.col("id") != F.col("hub")).join(
        placed.filter("apart").select("band").distinct().hint("merge"), "band", "left_semi").join(
        briefs, "id").withColumnRenamed("brief", "_b")
    across = inner.join(apart.hint("merge"), (F.col("band") == F.col("_band")) & (F.col("group") != F.col("_group")) & (
        ~F.col("apart") | (F.col("id") < F.col("src"))) & _may_match(percent, bands * rows)).select(
        F.greatest("src", "id").alias("src"), F.least("src", "id").alias("dst")).distinct()
    more = linked(across)
    if more.limit(1).count():
        groups, _ = with_groups(links.union(more))
    return signed.select("id", "n_shingles").join(groups, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
