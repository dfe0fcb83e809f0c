"""Storage upkeep jobs: retention, compaction, partition listings, consumer
lag and erasure of data subjects."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.columns import date_lit, ts_lit, utc_date
from mercata.sources import files
from mercata.sources.tables import SCHEMAS, Tables, table_path

# --------------------------------------------------------------------------- retention


def retained(df: DataFrame, ts: str, as_of: str, days: int) -> DataFrame:
    """Rows whose date is on or after ``as_of - days``; rows without a time go."""
    return df.filter(utc_date(ts) >= F.date_sub(date_lit(as_of), days))


def behavior_retention_purge(spark: SparkSession, base_dir: str, as_of: str = "2024-03-31",
                             days: int = 30) -> DataFrame:
    """The click log kept under a thirty-day retention as of ``as_of``."""
    return retained(Tables(spark, base_dir).behavior_log, "event_time", as_of, days)


BEHAVIOR_RETENTION_PURGE_SQL = """
SELECT * FROM behavior_log WHERE CAST(timezone('UTC', event_time) AS DATE) >= DATE '2024-03-01'
"""

# --------------------------------------------------------------------------- compaction


def compact_behavior_files(spark: SparkSession, base_dir: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite the click log as files of about 128 MB grouped by event date and
    return the rewritten table (written under the session's scratch folder)."""
    src = table_path(base_dir, "behavior_log")
    df = spark.read.parquet(src)
    root = files.scratch_dir(spark, "compacted-behavior")
    path = files.compact(df, root, files.input_bytes(spark, src), target_bytes,
                         group=F.coalesce(utc_date("event_time").cast("string"), F.lit("null")))
    return files.read_version(spark, path).select(*df.columns)


# --------------------------------------------------------------------------- partitions


def partition_row_counts(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Write the order extract partitioned by dt, register it, and list rows per partition."""
    root = files.scratch_dir(spark, "order-log-by-dt")
    table = table or f"order_log_by_dt_{uuid.uuid4().hex[:8]}"
    files.write_partitioned(Tables(spark, base_dir).order_log, root, ["dt"])
    files.register_partitioned(spark, table, root, SCHEMAS["order_log"], "dt")
    return files.partition_counts(spark, table, "dt").select(F.col("dt").cast("string"),
                                                             F.col("rows").cast("bigint"))


PARTITION_ROW_COUNTS_SQL = "SELECT dt, count(*) AS rows FROM order_log GROUP BY dt"

# --------------------------------------------------------------------------- consumer lag


def consumer_lag(spark: SparkSession, base_dir: str, committed_before: str = "2024-03-01 00:00:00") -> DataFrame:
    """Lag per topic partition and per topic for a consumer that has committed
    everything before ``committed_before``."""
    log = Tables(spark, base_dir).change_log
    cut = ts_lit(committed_before)
    p = log.groupBy("topic", "kafka_partition").agg(
        (F.max(F.when(F.col("msg_time") < cut, F.col("kafka_offset"))) + 1).alias("_c"),
        F.min("kafka_offset").alias("_first"),
        (F.max("kafka_offset") + 1).alias("end_offset"))
    p = p.select("topic", "kafka_partition", F.coalesce("_c", "_first").alias("committed"), "end_offset")
    p = p.withColumn("lag", F.col("end_offset") - F.col("committed"))
    topics = p.groupBy("topic").agg(F.sum("committed").alias("committed"), F.sum("end_offset").alias("end_offset"),
                                    F.sum("lag").alias("lag")) \
        .select("topic", F.lit(None).cast("int").alias("kafka_partition"), "committed", "end_offset", "lag")
    out = p.unionByName(topics)
    level = F.when(F.col("lag") >= 1_000_000, "critical").when(F.col("lag") >= 100_000, "warning").otherwise("ok")
    return out.select("topic", "kafka_partition", F.col("committed").cast("bigint"),
                      F.col("end_offset").cast("bigint"), F.col("lag").cast("bigint"), level.alias("level"))


CONSUMER_LAG_SQL = """
WITH p AS (SELECT topic, kafka_partition,
                  coalesce(max(kafka_offset) FILTER (WHERE msg_time < TIMESTAMPTZ '2024-03-01 00:00:00+00') + 1,
                           min(kafka_offset)) AS committed,
                  max(kafka_offset) + 1 AS end_offset FROM change_log GROUP BY 1, 2),
a AS (SELECT topic, kafka_partition, committed, end_offset, end_offset - committed AS lag FROM p
      UNION ALL
      SELECT topic, NULL, sum(committed), sum(end_offset), sum(end_offset - committed) FROM p GROUP BY topic)
SELECT topic, CAST(kafka_partition AS INTEGER) AS kafka_partition, CAST(committed AS BIGINT) AS committed,
       CAST(end_offset AS BIGINT) AS end_offset, CAST(lag AS BIGINT) AS lag,
       CASE WHEN lag >= 1000000 THEN 'critical' WHEN lag >= 100000 THEN 'warning' ELSE 'ok' END AS level
FROM a
"""

# --------------------------------------------------------------------------- erasure

# Tables holding personal data and the columns that refer to a person.
SUBJECT_REFERENCES = {
    "shoppers": ["user_id"],
    "order_log": ["user_id"],
    "payments": ["user_id"],
    "behavior_log": ["user_id"],
    "reviews": ["user_id"],
    "follows": ["src_user", "dst_user"],
    "fund_transfers": ["from_user", "to_user"],
}


def subjects_of(shoppers: DataFrame) -> DataFrame:
    """Accounts to erase: those with status 0."""
    return shoppers.filter(F.col("status") == 0).select(F.col("user_id").alias("_subject")).distinct()


def flag_subject_rows(df: DataFrame, refs: list[str], subjects: DataFrame) -> DataFrame:
    """Add ``_erase``: the row refers to a subject in any of ``refs``."""
    out = df
    flags = []
    for i, c in enumerate(refs):
        s = subjects.select(F.col("_subject").alias(c), F.lit(True).alias(f"_hit{i}"))
        out = out.join(s, c, "left")
        flags.append(F.coalesce(F.col(f"_hit{i}"), F.lit(False)))
    erase = flags[0]
    for f in flags[1:]:
        erase = erase | f
    return out.withColumn("_erase", erase).drop(*[f"_hit{i}" for i in range(len(refs))]).select(*df.columns, "_erase")


def erase_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before, removed and after per table when erasing status-0 accounts."""
    t = Tables(spark, base_dir)
    subjects = subjects_of(t.shoppers)
    parts = []
    for name, refs in SUBJECT_REFERENCES.items():
        flagged = flag_subject_rows(t.__getattr__(name).select(*refs), refs, subjects)
        parts.append(flagged.agg(F.count(F.lit(1)).alias("rows_before"),
                                 F.count_if("_erase").alias("rows_removed"))
                     .select(F.lit(name).alias("table_name"), "rows_before", "rows_removed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows_before", "rows_removed",
                      (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"))


def write_erased(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write every cleaned table and an audit record of the erasure."""
    t = Tables(spark, base_dir)
    subjects = subjects_of(t.shoppers)
    for name, refs in SUBJECT_REFERENCES.items():
        df = t.__getattr__(name)
        kept = flag_subject_rows(df, refs, subjects).filter(~F.col("_erase")).drop("_erase")
        kept.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    erase_subjects(spark, base_dir).withColumn("erased_at", F.current_timestamp()) \
        .write.mode("append").parquet(f"{out_dir}/_erasure_audit")


ERASE_SUBJECTS_SQL = """
WITH s AS (SELECT DISTINCT user_id FROM shoppers WHERE status = 0)
SELECT 'shoppers' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM s)) AS rows_removed,
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM s)) AS rows_after FROM shoppers
UNION ALL SELECT 'order_log', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM s)),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM s)) FROM order_log
UNION ALL SELECT 'payments', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM s)),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM s)) FROM payments
UNION ALL SELECT 'behavior_log', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM s)),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM s)) FROM behavior_log
UNION ALL SELECT 'reviews', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM s)),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM s)) FROM reviews
UNION ALL SELECT 'follows', count(*),
       count(*) FILTER (WHERE src_user IN (SELECT user_id FROM s) OR dst_user IN (SELECT user_id FROM s)),
       count(*) FILTER (WHERE NOT (coalesce(src_user IN (SELECT user_id FROM s), false)
                                   OR coalesce(dst_user IN (SELECT user_id FROM s), false))) FROM follows
UNION ALL SELECT 'fund_transfers', count(*),
       count(*) FILTER (WHERE from_user IN (SELECT user_id FROM s) OR to_user IN (SELECT user_id FROM s)),
       count(*) FILTER (WHERE NOT (coalesce(from_user IN (SELECT user_id FROM s), false)
                                   OR coalesce(to_user IN (SELECT user_id FROM s), false))) FROM fund_transfers
"""
