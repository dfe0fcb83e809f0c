"""Removal of long passages that occur more than once, to the byte.

A byte goes if a string of ``length`` bytes covers it that also starts anywhere
else in the corpus.  Matches are found with a run-length index, one for each
group of texts that can share such a string:

1.  Of every stretch of ``length`` bytes, the part with the smallest hash is its
    anchor.  Equal stretches have equal anchors, so consecutive stretches with
    one anchor go together as one region, and only regions whose anchor occurs
    elsewhere are looked at again.  Equal regions are repeated as a whole.
2.  The different regions of an anchor meet in a shard.  It sorts their
    suffixes, forms the Burrows-Wheeler transform and keeps the text positions
    at the ends of its runs.  Inside a run, the longest match of a position is
    that of the position before it less one byte, so matching statistics stream
    from the sampled run ends, and the long matches at these ends cover all.
3.  An anchor with very many different regions, as at the edges of a passage
    that countless documents quote, would overfill a shard.  Its regions are cut
    into parts with longer anchors until few of them share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text_hash import BYTE_CODES, ODD, chunks, mix, text_buffer
from mercata.session import cut_lineage
from mercata.sources.tables import read_table

ANCHOR = 64
SHARD_BYTES = 1 << 20
MOST_REGIONS = 500
LOW = np.uint64(0xFFFFFFFF)


def _doubled(h: np.ndarray, step: int) -> np.ndarray:
    """Hashes of strings of ``2 * step`` bytes from those of ``step`` bytes."""
    out = h[:-step] * ODD
    out += h[step:]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 64 and of the 256 bytes from each position on."""
    h, step = BYTE_CODES[data], 1
    while step < ANCHOR:
        h, step = _doubled(h, step), step * 2
    anchors = h
    while step < 256:
        h, step = _doubled(h, step), step * 2
    return anchors, h


def _print(h: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of strings of 256 to 768 bytes."""
    middle, last = start + (size - 256) // 2, start + size - 256
    return mix(mix(h[start] + np.asarray(size).astype(np.uint64)) + h[middle] * ODD + mix(h[last]))


def find_regions(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Regions of the texts that end at ``ends`` in ``data``: anchor, hash, start and size."""
    none = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none
    anchors, prints = _hashes(data)
    least = (anchors & ~LOW) | np.arange(len(anchors), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    at = (least & LOW).astype(np.int64)
    inside = np.ones(len(at), dtype=bool)
    for end in ends.tolist():
        inside[max(0, end - length + 1):end] = False
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    starts, stops = edges[:-1], edges[1:]
    starts, stops = starts[inside[starts]], stops[inside[starts]]
    size = stops - starts + length - 1
    return anchors[at[starts]], _print(prints, starts, size), starts, size


def long_matches(regions: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """``(region, start, end)`` of matches of at least ``length`` bytes with
    another place in ``regions``, from the run ends of their transform."""
    sizes = np.array([len(r) for r in regions])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    total, many = int(begins[-1]), len(regions)
    symbols = np.zeros(total, dtype=np.int64)
    inner = np.ones(total, dtype=bool)
    inner[begins[1:] - 1] = False
    symbols[inner] = np.frombuffer(b"".join(regions), dtype=np.uint8).astype(np.int64) + many
    symbols[~inner] = np.arange(many)  # every region ends with a sign of its own
    levels, rank, step = [(1, symbols)], symbols, 1
    while True:
        if step == 1 and many < 50_000:  # four symbols fit into one key
            padded = np.concatenate([symbols + 1, [0, 0, 0]])
            key, step = np.zeros(total, dtype=np.int64), 2
            for k in range(4):
                key = key * (many + 257) + padded[k:k + total]
        else:
            key = rank * np.int64(total + many + 256)
            key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(total, dtype=np.int64)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == total - 1:
            break
        levels.append((step, rank.astype(np.int32)))
    before = symbols[order - 1]
    ends = np.flatnonzero(before[1:] != before[:-1])
    a, b = order[ends], order[ends + 1]
    size = np.zeros(len(a), dtype=np.int64)
    for step, rank in reversed(levels):
        while True:
            x, y = a + size, b + size
            same = (np.maximum(x, y) < total) & (rank[np.minimum(x, total - 1)] == rank[np.minimum(y, total - 1)])
            if not same.any():
                break
            size[same] += step
    long = size >= length
    for start, size in ((a[long], size[long]), (b[long], size[long])):
        region = np.searchsorted(begins, start, side="right") - 1
        yield from zip(region.tolist(), (start - begins[region]).tolist(), (start - begins[region] + size).tolist())


def _regions(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            for first, last in chunks(offsets):
                base = offsets[first]
                bounds = offsets[first:last + 1] - base
                anchor, print_, start, size = find_regions(data[base:offsets[last]], bounds[1:], length)
                row = np.searchsorted(bounds, start, side="right") - 1
                taken = pa.array(row + first)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(taken), batch.column(1).take(taken), pa.array(anchor.view(np.int64)),
                    pa.array(print_.view(np.int64)), pa.array(start - bounds[row]), pa.array(size)],
                    names=["id", "mark", "anchor", "print", "start", "size"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their lists of regions to one row per region with its bytes."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(2))
        places = batch.column(3)
        fields = places.flatten().flatten()
        row = np.repeat(np.arange(len(batch)), np.diff(places.offsets.to_numpy()))
        start = offsets[row] + fields[1].to_numpy()
        cut = [data[a:b].tobytes() for a, b in zip(start.tolist(), (start + fields[2].to_numpy()).tolist())]
        lead = np.zeros(len(cut), dtype=np.int32)
        anchors = fields[0].to_numpy().view(np.uint64) & ~LOW
        for k in np.flatnonzero(fields[4].to_numpy(zero_copy_only=False)).tolist():
            lead[k] = np.argmax(_hashes(np.frombuffer(cut[k], dtype=np.uint8))[0] & ~LOW == anchors[k])
        taken = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(taken), batch.column(1).take(taken), *fields, pa.array(lead), pa.array(cut, pa.binary())],
            names=["id", "mark", "anchor", "start", "size", "copies", "hot", "lead", "region"])


def _index(length: int):
    """Regions sorted by shard to the repeated stretches of those without copies."""
    def matches(rows: pa.Table) -> pa.RecordBatch:
        found = np.array(list(long_matches(rows.column("region").to_pylist(), length)), dtype=np.int64).reshape(-1, 3)
        found = found[rows.column("copies").to_numpy()[found[:, 0]] == 1]
        start = rows.column("start").to_numpy()[found[:, 0]]
        taken = pa.array(found[:, 0])
        return pa.RecordBatch.from_arrays([
            rows.column("id").combine_chunks().take(taken), rows.column("mark").combine_chunks().take(taken),
            pa.array(start + found[:, 1]), pa.array(start + found[:, 2])], names=["id", "mark", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            shard = rows.column("shard").to_numpy()
            edges = np.flatnonzero(np.diff(shard)) + 1
            for a, b in zip([0, *edges[:-1]], edges):
                yield matches(rows.slice(a, b - a))
            rest = rows.slice(edges[-1] if len(edges) else 0)
        if rest is not None and len(rest):
            yield matches(rest)
    return run


def _narrowed(rows: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Regions of crowded anchors to their repeated stretches and to shorter regions that few others can match.

    A stretch begins up to ``length - ANCHOR`` bytes before its anchor.  That
    range is halved again and again.  All stretches of a half share the bytes
    around the anchor, which join the anchor, so only regions equal there stay
    together.  Equal parts are merged and those without a partner go, which
    leaves a region about two parts a round."""
    found, ready, width = [], [], 1 << (length - ANCHOR).bit_length()
    rows = rows.withColumn("low", F.lit(0))
    while width > 1:
        width //= 2
        parts = rows.withColumn("low", F.explode(F.array("low", F.col("low") + width)))
        parts = parts.withColumns({
            "_most": F.least("lead", F.col("low") + width - 1),
            "_least": F.greatest(F.col("lead") - F.octet_length("region") + length, "low")}).filter("_least <= _most")
        parts = parts.select(
            "id", "mark", "anchor", "copies", "low", (F.col("start") + F.col("lead") - F.col("_most")).alias("start"),
            F.substr("region", F.col("lead") - F.col("_most") + 1, F.col("_most") - F.col("_least") + length).alias("region"),
            F.col("_most").alias("lead"))
        top = F.least(F.col("low") + width - 1, F.lit(length - ANCHOR))
        shared = F.substr("region", F.col("lead") - F.col("low") + 1, F.col("low") + length - top)
        parts = cut_lineage(parts.withColumns({"anchor": F.xxhash64("anchor", "low", shared), "print": F.xxhash64("region")}))
        kinds = parts.groupBy("anchor", "print").agg(
            F.min(F.struct("id", "mark", "start")).alias("first"), F.sum("copies").alias("copies"),
            *[F.any_value(c).alias(c) for c in ("region", "lead", "low")])
        found.append(parts.filter("copies = 1").join(kinds.filter("copies > 1").select("anchor", "print"), ["anchor", "print"]).select(
            "id", "mark", "start", (F.col("start") + F.octet_length("region")).alias("end")))
        others = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        rows = cut_lineage(kinds.join(others, "anchor").select("first.*", "anchor", "copies", "region", "lead", "low", "_n"))
        ready.append(rows.filter(F.col("_n") <= MOST_REGIONS).drop("low", "lead", "_n"))
        rows = rows.filter(F.col("_n") > MOST_REGIONS).drop("_n")
        if rows.isEmpty():
            break
    return reduce(DataFrame.union, found), reduce(DataFrame.union, ready)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their repeated stretches to joined spans and the bytes that stay."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        spans, kept = [], []
        for row, places in enumerate(batch.column(2).to_pylist()):
            text = data[offsets[row]:offsets[row + 1]].tobytes()
            joined: list[list[int]] = []
            for place in sorted((p["start"], p["end"]) for p in places or ()):
                if joined and place[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], place[1])
                else:
                    joined.append(list(place))
            gaps = [0, *[x for span in joined for x in span], len(text)]
            spans.append([{"start": a, "end": b} for a, b in joined])
            kept.append(b"".join(text[a:b] for a, b in zip(gaps[::2], gaps[1::2])))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(np.diff(offsets)),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["id", "n_bytes", "spans", "kept"])


def _with(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Texts with the places found in them; ids may be null.  The places have no
    bound, so both sides are always shuffled."""
    places = places.select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), "places").hint("merge")
    return texts.join(places, (F.col("mark") == F.col("_mark")) & F.col("id").eqNullSafe(F.col("_id")), how)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Every text without the passages of ``length`` bytes or more that occur elsewhere too.

    ``length`` may be 400 to 500.  Returns one row per row of ``docs``: ``key``,
    ``n_bytes``, ``spans`` (the maximal removed stretches, in bytes) and ``kept``
    (the bytes that stay, which may begin or end within a character).  A null
    text is empty.  All occurrences go, the first included, also those within
    one text; matches never cross texts.  Rows with equal or null keys are texts
    of their own; other columns are ignored.
    """
    if not 400 <= length <= 500:
        raise ValueError("length must be 400 to 500")
    kind = dict(docs.dtypes)[key]
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("id", "text")).select("id", "mark", "text")
    owner = f"id {kind}, mark bigint"
    regions = cut_lineage(texts.mapInArrow(
        _regions(length), f"{owner}, anchor bigint, print bigint, start bigint, size bigint"))
    repeated = regions.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("_n"), (F.min("print") != F.max("print")).alias("differ")).filter("_n > 1").drop("_n")
    regions = cut_lineage(regions.join(repeated, "anchor"))
    kinds = cut_lineage(regions.groupBy("anchor", "print", "size", "differ").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "mark", "start")).alias("first")))
    copied = regions.join(kinds.filter("copies > 1").select("anchor", "print", "size"), ["anchor", "print", "size"]).select(
        "id", "mark", "start", (F.col("start") + F.col("size")).alias("end"))

    different = kinds.filter("differ")
    crowds = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > MOST_REGIONS).select(
        "anchor", F.lit(True).alias("hot"))
    different = different.join(crowds, "anchor", "left").select("first.id", "first.mark", F.struct(
        "anchor", F.col("first.start").alias("start"), "size", "copies", F.coalesce("hot", F.lit(False)).alias("hot"))
        .alias("place"))
    # A text's regions gather in one row; they are in proportion to its length.
    cut = cut_lineage(_with(texts, different.groupBy("id", "mark").agg(F.collect_list("place").alias("places")), "inner")
                      .select("id", "mark", "text", "places").mapInArrow(
        _cut, f"{owner}, anchor bigint, start bigint, size bigint, copies bigint, hot boolean, lead int, region binary"))
    columns = ["id", "mark", "start", "anchor", "copies", "region"]
    joined, shards = None, cut.filter("not hot").select(columns)
    if not cut.filter("hot").isEmpty():
        joined, parts = _narrowed(cut.filter("hot").drop("hot", "size"), length)
        shards = shards.union(parts.select(columns))
    volume = shards.agg(F.sum(F.octet_length("region"))).first()[0] or 0
    shards = shards.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(1 + volume // SHARD_BYTES)))
    indexed = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _index(length), f"{owner}, start bigint, end bigint")
    copied = copied.union(joined) if joined is not None else copied

    found = copied.union(indexed).groupBy("id", "mark").agg(
        F.collect_set(F.struct("start", "end")).alias("places"))
    return _with(texts, found, "left").select("id", "text", "places").mapInArrow(
        _remove, f"id {kind}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary").withColumnRenamed(
        "id", key)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 400 bytes."""
    left = remove_repeats(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
