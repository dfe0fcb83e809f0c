"""Message-shaped data and tolerant loads.

Rows shaped like broker records (``key``, ``value`` bytes or text, ``topic``,
``partition``, ``offset``) decode to typed columns and encode back, so the
same code serves a broker source where one is installed and files of
records elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode_messages(records: DataFrame, schema: str, topics: Sequence[str] | None = None,
                    topic_pattern: str | None = None) -> DataFrame:
    """Key and JSON value to typed columns, keeping topic, partition and offset;
    filtered to a topic list or pattern.  Unparsed values give null fields."""
    r = records
    if topics:
        r = r.filter(F.col("topic").isin(*topics))
    if topic_pattern:
        r = r.filter(F.col("topic").rlike(topic_pattern))
    value = F.col("value").cast("string")
    return r.select(F.col("key").cast("string").alias("key"), "topic", "partition", "offset",
                    F.from_json(value, schema, {"mode": "PERMISSIVE"}).alias("v")).select(
        "key", "topic", "partition", "offset", "v.*")


def encode_messages(df: DataFrame, key: str, topic: Column | str) -> DataFrame:
    """Rows to keyed JSON messages with a per-row topic."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"),
                     t.alias("topic"))


def load_tolerant(raw: DataFrame, col: str, schema: str, max_bad_ratio: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """Parse JSON text; rows that do not parse go to a dead-letter frame with
    the raw text.  Raises when the bad share exceeds ``max_bad_ratio``.
    Returns ``(good, dead_letter)``."""
    parsed = raw.withColumn("_p", F.from_json(F.col(col), f"{schema}, _corrupt STRING", {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}))
    ok = F.col(col).isNotNull() & F.col("_p").isNotNull() & F.coalesce(F.trim(F.col(col)).startswith("{"),
                                                                      F.lit(False))
    ok = ok & F.col("_p._corrupt").isNull()
    parsed = parsed.withColumn("_ok", ok)
    counts = parsed.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_ok")).alias("bad")).first()
    if counts["n"] and counts["bad"] / counts["n"] > max_bad_ratio:
        raise ValueError(f"{counts['bad']} of {counts['n']} rows did not parse")
    good = parsed.filter("_ok").select("_p.*").drop("_corrupt")
    dead = parsed.filter(~F.col("_ok")).select(F.col(col).alias("raw"), F.lit("unparseable").alias("reason"))
    return good, dead


def write_time_partitioned(df: DataFrame, path: str, ts: str, grain: str = "day") -> None:
    """Partition by the year, month or day of a timestamp; rewrites only the partitions written."""
    from mercata.sources.files import dynamic_overwrite

    cols = {"year": ["year"], "month": ["year", "month"], "day": ["year", "month", "day"]}[grain]
    parts = {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}
    out = df.withColumns({c: parts[c] for c in cols})
    dynamic_overwrite(df.sparkSession, lambda: out.repartition(*cols).write.mode("overwrite")
                      .partitionBy(*cols).parquet(path))


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, sort: bool = True) -> None:
    """Hash-bucketed (and sorted) catalog table, so joins on ``key`` with an
    equally bucketed table need no shuffle."""
    w = df.write.mode("overwrite").bucketBy(buckets, key)
    if sort:
        w = w.sortBy(key)
    w.format("parquet").saveAsTable(table)


def fan_out(batch: DataFrame, batch_id: int, sinks: dict) -> None:
    """Write one micro-batch to several sinks from one cached copy;
    ``sinks[name] = fn(batch, batch_id)``."""
    batch.persist()
    try:
        for fn in sinks.values():
            fn(batch, batch_id)
    finally:
        batch.unpersist()
