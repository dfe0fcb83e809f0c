"""File-level jobs: partitioned writes, retention, compaction, format
round trips and inventories.

Writers never delete what they did not create: a rewrite goes to a new
version folder and a small pointer file names the current one, so readers
switch only after the new files are complete.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def dynamic_overwrite(spark: SparkSession, write) -> None:
    """Run ``write`` so an overwrite replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        write()
    finally:
        spark.conf.set(key, before)


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Partitioned write that replaces only the partitions present in ``df``.
    Rows are clustered by the partition columns first, so each task writes few
    files."""
    dynamic_overwrite(df.sparkSession, lambda: df.repartition(*by).write.mode("overwrite")
                      .partitionBy(*by).format(fmt).save(path))


def partition_counts(spark: SparkSession, table: str, by: str) -> DataFrame:
    """Rows per partition value of a catalog table."""
    return spark.table(table).groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def register_partitioned(spark: SparkSession, name: str, path: str, schema_ddl: str, by: str) -> None:
    """Register a partitioned Parquet folder as an external catalog table (if
    the name is free) and discover its partitions.  An existing table is never
    dropped."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet PARTITIONED BY ({by}) "
              f"LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path`` (file listing only)."""
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster's file system."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def current_version(spark: SparkSession, root: str) -> str | None:
    version = read_text(spark, f"{root}/{POINTER}")
    return f"{root}/{version.strip()}" if version else None


def publish_version(df: DataFrame, root: str, writer) -> str:
    """Write ``df`` as a new version under ``root`` and point readers at it
    once complete.  Older versions stay until their owner removes them."""
    version = f"v-{uuid.uuid4().hex[:12]}"
    path = f"{root}/{version}"
    writer(df, path)
    write_text(df.sparkSession, f"{root}/{POINTER}", version)
    return path


def compact(df: DataFrame, root: str, source_bytes: int, target_bytes: int = 128 << 20,
            group: F.Column | None = None) -> str:
    """Rewrite ``df`` as files of about ``target_bytes``, grouped by ``group``.

    The number of files comes from the source size; ``maxRecordsPerFile``
    caps each file by rows at about the target, so no file grows past twice it
    unless a single row does.  Groups are written as folders ``_group=...``.
    """
    rows = df.count()
    n_files = max(1, math.ceil(source_bytes / target_bytes))
    per_file = max(1, math.ceil(rows / n_files)) if rows else 1
    g = group if group is not None else F.lit("all")
    out = df.withColumn("_group", g.cast("string"))

    def writer(frame: DataFrame, path: str) -> None:
        (frame.repartitionByRange(n_files, "_group").write.option("maxRecordsPerFile", per_file)
         .partitionBy("_group").parquet(path))

    return publish_version(out, root, writer)


def read_version(spark: SparkSession, path: str, drop: tuple[str, ...] = ("_group",)) -> DataFrame:
    df = spark.read.option("basePath", path).parquet(path)
    return df.drop(*[c for c in drop if c in df.columns])


def recompress(spark: SparkSession, src: str, dst: str, codec: str = "gzip") -> None:
    """Re-encode a text dataset with another codec (none, gzip, bzip2, ...)."""
    spark.read.text(src).write.mode("overwrite").option("compression", codec).text(dst)


def file_inventory(spark: SparkSession, root: str, pattern: str = "*", previous: DataFrame | None = None) -> DataFrame:
    """Size, modification time, checksum and line count per file under ``root``,
    flagged new when absent from ``previous`` (an earlier inventory)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root))
    inv = files.select(F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("mtime"),
                       F.md5("content").alias("md5"),
                       (F.size(F.split(F.decode("content", "UTF-8"), "\n")) - 1).alias("lines"))
    if previous is not None:
        inv = inv.join(previous.select("path", F.lit(False).alias("is_new")), "path", "left") \
            .withColumn("is_new", F.coalesce("is_new", F.lit(True)))
    return inv


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for a job's files."""
    from mercata.session import scratch_path

    path = scratch_path(spark, name)
    p, fs = _fs(spark, path)
    fs.mkdirs(p)
    return path
