"""Mixing of sources to target weights by hash thresholds.

Every source gets a share of all words.  A source with more words than its
target gives the documents whose hash lies below a threshold, so smaller
targets give subsets of larger ones.  A source with fewer words is repeated
whole, and the threshold decides on the last, partial repeat.

The threshold comes from histograms: words are summed per source and hash
bucket, and only the bucket in which the target is reached is split again,
until it holds one document.  Documents are never sorted, and a source of any
size adds up in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.session import cut_lineage
from mercata.sources.tables import read_table

DIGITS = 6
BASE = 1024


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    plain = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_count(plain, F.lit(r"[^\x20\x09-\x0D]++")).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in the order of their names, null last, take ``weights`` in turn.
    A target stops at ``most`` times its source's size, and what is over goes to
    the others by weight.  With sources ordered by size per weight, the ones
    that stop come first, so one running sum finds them all at once."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    names = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(names) - 1) % len(weights)
    totals = totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limit = F.lit(float(most)) * F.col("source_size")
    up = Window.orderBy(limit / F.col("_weight"), F.col("source").asc_nulls_last())
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    rest = up.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    # The target per weight if all sources before this one stop at their limit.  It
    # grows while sources have to stop and falls after that, so the greatest one holds.
    level = (F.sum("source_size").over(everything).cast("double") - F.coalesce(
        F.sum(limit).over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    totals = totals.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return totals.select("source", "source_size", F.least(limit, F.col("_level") * F.col("_weight")).alias("target"))


def _sized(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """``docs`` with ``_source``, ``size`` in words and ``place``, the digits of each row's hash."""
    plain = F.col(text).cast("string")
    hashed = F.xxhash64(F.col(key), plain)
    return docs.withColumns({
        "_source": F.col(source).cast("string"), "size": word_count(plain),
        "place": F.array(*[F.pmod(F.shiftright(hashed, 10 * i), F.lit(BASE)).cast("int") for i in range(DIGITS)])})


def thresholds(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source of ``sized(source, size, place)``: its ``target``, how
    often it is taken ``whole``, and the ``path`` of hash digits to the bucket in
    which ``left`` words of ``words`` complete the target."""
    targets = source_targets(sized, weights, most).withColumn(
        "whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    edges = targets.withColumn("left", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint"))
    edges = cut_lineage(edges.withColumn("path", F.array().cast("array<int>")))
    for digit in range(DIGITS):
        # Only the boundary bucket of each source is summed again.
        edge = edges.select(F.col("source").alias("_edge"), "path", "left")
        here = sized["source"].eqNullSafe(edge["_edge"])
        inside = sized.join(edge, here & (F.slice("place", 1, digit) == F.col("path")) if digit else here)
        sums = inside.groupBy("_edge", F.element_at("place", digit + 1).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"), F.first("left").alias("left"))
        order = Window.partitionBy("_edge").orderBy("bucket")
        sums = sums.withColumn("_before", F.sum("words").over(order) - F.col("words"))
        found = sums.filter((F.col("_before") <= F.col("left")) & (
            F.col("left") < F.col("_before") + F.col("words"))).select(
            "_edge", "bucket", "docs", "words", (F.col("left") - F.col("_before")).alias("_left"))
        edges = cut_lineage(edges.drop("docs", "words").join(
            found, edges["source"].eqNullSafe(found["_edge"]), "left").select(
            "source", "source_size", "target", "whole", F.coalesce("_left", "left").alias("left"),
            F.when(F.col("bucket").isNotNull(), F.concat("path", F.array("bucket"))).otherwise(
                F.col("path")).alias("path"), "docs", "words"))
        if not edges.filter(F.col("docs") > 1).limit(1).count():
            break
    return edges


def _taken(sized: DataFrame, edges: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken`` to rows with ``_source``, ``size`` and ``place``."""
    at = F.slice("place", 1, F.greatest(F.size("path"), F.lit(1)))
    part = F.when(F.size("path") == 0, F.when(F.col("left") > 0, F.col("size")).otherwise(0)) \
        .when(at < F.col("path"), F.col("size")) \
        .when(at == F.col("path"), F.floor(F.col("left") * F.col("size") / F.greatest("words", F.lit(1)))).otherwise(0)
    return sized.join(edges.withColumnRenamed("source", "_edge"), F.col("_source").eqNullSafe(F.col("_edge"))).withColumn(
        "taken", (F.col("whole") * F.col("size") + part).cast("bigint"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row per row of ``docs``: ``key``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``taken`` (words, repeats
    counted; at most ``most`` times ``size``, rounded up).  At most one document
    of a source is taken in part, so that its source meets the target.  A null
    text has no words, null sources form one source, and rows that agree in
    key and text share their last repeat evenly.  Reruns give equal results.
    """
    named = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(text).alias("text"))
    sized = cut_lineage(_sized(named, "key", "source", "text").select("key", "_source", "size", "place"))
    edges = thresholds(sized.withColumnRenamed("_source", "source"), weights, most)
    return _taken(sized, edges).select(F.col("key").alias(key), F.col("_source").alias(source), "size", "source_size",
                                       "target", "taken")


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                    weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mix itself: rows of ``docs``, whole, each as often as ``mix_sources``
    takes it to the nearest repeat.  The thresholds are one row per source, so
    the texts are filtered where they are read."""
    sized = _sized(docs.select(F.col(key), F.col(source), F.col(text)), key, source, text)
    edges = thresholds(cut_lineage(sized.select(F.col("_source").alias("source"), "size", "place")), weights, most)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("_row"), key, source, text)
    packed = _taken(_sized(packed, key, source, text), edges).filter(times > 0)
    return packed.select("_row", F.explode(F.sequence(F.lit(1), times)).alias("_")).select("_row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole document table mixed by source at weights of 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, base_dir, "documents"))
