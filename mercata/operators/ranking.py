"""Ranking: top n per group, whole-table sequences and equal-size tiles.

Whole-table ranks are the classic single-partition trap: a window with no
``partitionBy`` sends every row to one task.  ``assign_sequence`` instead
range-partitions the rows, counts each partition, and adds a running offset
from the (tiny, one row per partition) count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import cut_lineage


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", ties: bool = False) -> DataFrame:
    """Best ``n`` rows per group.  Spark pushes the limit below the shuffle
    (WindowGroupLimit), so each task keeps at most ``n`` rows per group."""
    w = Window.partitionBy(*by).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table with their rank 1..k.

    ``orderBy().limit()`` becomes a TakeOrderedAndProject: each task keeps its
    own best ``k`` and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def assign_sequence(df: DataFrame, order: Sequence[Column], col: str = "seq", start: int = 1,
                    partitions: int | None = None, total_col: str | None = None) -> DataFrame:
    """Consecutive numbers ``start, start+1, ...`` in ``order`` over the whole table.

    ``order`` must be a total order (end it with a unique key) so the result is
    repeatable after a task is retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Spark samples the ranges anew each time it computes them, so the rows are
    # written once; counts and numbers then belong to the same partitions.
    tagged = cut_lineage(tagged)
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    offsets = offsets.withColumn("_total", F.sum("_n").over(Window.partitionBy(F.lit(0))))
    # One row per partition: a bounded table, safe to broadcast.
    out = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_total")), "_pid")
    out = out.withColumn(col, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long"))
    out = out.drop("_pid", "_mid", "_local", "_offset")
    return out.withColumnRenamed("_total", total_col) if total_col else out.drop("_total")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile 1..tiles of a 1-based position when ``total`` rows are cut into
    ``tiles`` groups whose sizes differ by at most one, larger groups first
    (the ``ntile`` rule)."""
    pos0 = position - F.lit(1)
    base = F.floor(total / F.lit(tiles))
    extra = total % F.lit(tiles)
    big = extra * (base + F.lit(1))
    return F.when(pos0 < big, F.floor(pos0 / (base + F.lit(1))) + F.lit(1)) \
        .otherwise(extra + F.floor((pos0 - big) / F.greatest(base, F.lit(1))) + F.lit(1)).cast("int")


def quantile_tiles(df: DataFrame, order: Sequence[Column], tiles: int, col: str) -> DataFrame:
    """Equal-count tiles over the whole table without a single-partition window."""
    seq = assign_sequence(df, order, "_pos", total_col="_total")
    return seq.withColumn(col, tile_of(F.col("_pos"), F.col("_total"), tiles)).drop("_pos", "_total")


def _ranged(df: DataFrame, order_col: str, partitions: int | None) -> DataFrame:
    """Rows with the number of their range, written once so that it stays the same."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id()))


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], totals: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Cumulative sums ``<c>_cum`` in ``order_col`` order over the whole table
    (``order_col`` distinct), plus ``<c>_total`` on request.

    Rows are range-partitioned; each partition sums locally and adds the total
    of the partitions before it, read from a one-row-per-partition table.
    """
    r = _ranged(df, order_col, partitions)
    w = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumns({f"_{c}_local": F.sum(c).over(w) for c in sum_cols})
    per = r.groupBy("_pid").agg(*[F.sum(c).alias(f"_{c}_part") for c in sum_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    per = per.select("_pid", *[F.coalesce(F.sum(f"_{c}_part").over(before), F.lit(0)).alias(f"_{c}_off")
                               for c in sum_cols],
                     *[F.sum(f"_{c}_part").over(everything).alias(f"{c}_total") for c in sum_cols])
    # One row per partition: a bounded table, safe to broadcast.
    out = r.join(F.broadcast(per), "_pid")
    out = out.withColumns({f"{c}_cum": F.col(f"_{c}_local") + F.col(f"_{c}_off") for c in sum_cols})
    drop = ["_pid"] + [f"_{c}_local" for c in sum_cols] + [f"_{c}_off" for c in sum_cols]
    if not totals:
        drop += [f"{c}_total" for c in sum_cols]
    return out.drop(*drop)


def next_value(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``<order_col>_next``: the next greater value over the whole table
    (``order_col`` distinct), null for the greatest."""
    r = _ranged(df, order_col, partitions)
    r = r.withColumn("_lead", F.lead(order_col).over(Window.partitionBy("_pid").orderBy(order_col)))
    mins = r.groupBy("_pid").agg(F.min(order_col).alias("_min"))
    mins = mins.select("_pid", F.min("_min").over(
        Window.orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)).alias("_next_min"))
    out = r.join(F.broadcast(mins), "_pid")
    return out.withColumn(f"{order_col}_next", F.coalesce("_lead", "_next_min")).drop("_pid", "_lead", "_next_min")
