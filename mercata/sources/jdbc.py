"""Parallel database extracts and batched exports over JDBC.

An extract is split into ``partitions`` range reads on a numeric or date
column, so many tasks read the source at once; a date bound limits a daily
load to its window.  Exports write in batches from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, split_by: str, lower, upper, partitions: int,
              where: str | None = None, properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``split_by`` between
    ``lower`` and ``upper`` (rows outside still land in the edge ranges), with
    an optional filter pushed to the database."""
    source = f"(SELECT * FROM {table} WHERE {where}) AS src" if where else table
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", source)
              .option("partitionColumn", split_by).option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", partitions).option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, mode: str = "append",
               properties: dict | None = None, max_connections: int | None = None) -> None:
    """Batched insert from every task; ``max_connections`` caps parallel writers."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_jdbc_batches(url: str, table: str, batch_size: int = 1000, properties: dict | None = None):
    """A ``foreachBatch`` function exporting each micro-batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, batch_size, "append", properties)
    return run
