"""Per-key timelines that stay parallel when one key is hot.

A window ``partitionBy(user)`` sends every row of a user to one task; with a
crawler holding a large share of the log, that task holds a large share of
the data.  When a computation only looks a bounded time back or ahead, the
timeline can be cut into fixed time buckets, each bucket also receiving the
neighbouring rows it needs (its halo).  Windows then partition by
``(key, bucket)`` and only a bucket's own rows are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import cut_lineage

MICROS = 1_000_000


def with_halo(df: DataFrame, ts: str, bucket_secs: int, back_secs: int = 0, ahead_secs: int = 0) -> DataFrame:
    """Add ``_bucket`` and ``_own``; rows near a bucket edge are copied into the
    neighbouring bucket (``_own`` false) so every row's look-back of
    ``back_secs`` and look-ahead of ``ahead_secs`` lies inside its bucket."""
    assert back_secs <= bucket_secs and ahead_secs <= bucket_secs
    us = F.unix_micros(F.col(ts))
    size = F.lit(bucket_secs * MICROS)
    bucket = F.floor(us / size)
    offset = us - bucket * size
    copies = [F.struct(bucket.alias("b"), F.lit(True).alias("own"))]
    if back_secs:
        # Rows at the end of a bucket are look-back context for the next one.
        copies.append(F.when(offset >= F.lit((bucket_secs - back_secs) * MICROS),
                             F.struct((bucket + 1).alias("b"), F.lit(False).alias("own"))))
    if ahead_secs:
        # Rows at the start of a bucket are look-ahead context for the previous one.
        copies.append(F.when(offset <= F.lit(ahead_secs * MICROS),
                             F.struct((bucket - 1).alias("b"), F.lit(False).alias("own"))))
    exploded = df.withColumn("_copy", F.explode(F.filter(F.array(*copies), lambda x: x.isNotNull())))
    return exploded.withColumn("_bucket", F.col("_copy.b")).withColumn("_own", F.col("_copy.own")).drop("_copy")


def count_in_trailing(df: DataFrame, key: str, ts: str, span_secs: int, out: str,
                      bucket_secs: int = 3600) -> DataFrame:
    """For each row, the number of rows of its key with time in [t - span, t]."""
    h = with_halo(df, ts, bucket_secs, back_secs=span_secs)
    w = (Window.partitionBy(key, "_bucket").orderBy(F.unix_micros(F.col(ts)))
         .rangeBetween(-span_secs * MICROS, 0))
    return h.withColumn(out, F.count(F.lit(1)).over(w)).filter("_own").drop("_bucket", "_own")


def previous_time(df: DataFrame, key: str, ts: str, out: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The key's previous timestamp (in time order) for every row.

    Computed within (key, day), then stitched across days from a per-day
    maximum, which has at most one row per key and calendar day.  ``tiebreak``
    orders rows with equal times, so repeated rows get repeatable values.
    """
    day = F.to_date(F.col(ts))
    d = df.withColumn("_day", day)
    within = Window.partitionBy(key, "_day").orderBy(F.col(ts), *tiebreak)
    d = d.withColumn("_prev_in_day", F.lag(ts).over(within))
    last_of_day = d.groupBy(key, "_day").agg(F.max(ts).alias("_day_max"))
    last_of_day = last_of_day.withColumn(
        "_carry", F.lag("_day_max").over(Window.partitionBy(key).orderBy("_day"))).drop("_day_max")
    d = d.join(last_of_day, [key, "_day"], "left")
    d = d.withColumn("_prev_time", F.coalesce(F.col("_prev_in_day"), F.col("_carry")))
    return d.drop("_day", "_prev_in_day", "_carry").withColumnRenamed("_prev_time", out)


def runs(df: DataFrame, by: Sequence[str], order: Sequence[Column], flag: Column) -> DataFrame:
    """Label maximal runs of consecutive rows where ``flag`` holds.

    Adds ``_run``: equal for rows of one run (null where the flag is false).
    The run id is the number of unflagged rows so far, constant along a run.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    d = df.withColumn("_flag", F.coalesce(flag, F.lit(False)))
    d = d.withColumn("_pos", F.row_number().over(w))
    d = d.withColumn("_nflag", F.sum(F.when(F.col("_flag"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return d.withColumn("_run", F.when(F.col("_flag"), F.col("_nflag"))).drop("_pos", "_nflag", "_flag")


def leads_across_buckets(df: DataFrame, key: str, bucket: Column, order: Sequence[Column], cols: Sequence[str],
                         n: int = 2) -> DataFrame:
    """The next ``n`` rows of the same key (in ``order``) as struct columns
    ``_lead1..n`` of ``cols``, without a window over the key's whole timeline.

    Rows are numbered within (key, bucket), where ``bucket`` must grow with
    ``order`` (for example the hour of the event time).  Rows near a bucket's
    end take their followers from the first ``n`` rows of the next non-empty
    buckets, read from a table with one row per (key, bucket) and a window
    over those rows only - its size per key is bounded by the number of
    buckets, not by the key's row count.
    """
    d = df.withColumn("_bkt", bucket).withColumn("_row", F.struct(*[F.col(c) for c in cols]))
    w = Window.partitionBy(key, "_bkt").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    d = d.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(key, "_bkt")))
    for i in range(1, n + 1):
        d = d.withColumn(f"_in{i}", F.lead("_row", i).over(w))
    heads = (d.filter(F.col("_rn") <= n).groupBy(key, "_bkt")
             .agg(F.sort_array(F.collect_list(F.struct("_rn", "_row"))).alias("_h"))
             .select(key, "_bkt", F.transform("_h", lambda x: x["_row"]).alias("_h")))
    wb = Window.partitionBy(key).orderBy("_bkt")
    empty = F.array().cast(heads.schema["_h"].dataType)
    following = F.concat(*[F.coalesce(F.lead("_h", i).over(wb), empty) for i in range(1, n + 1)])
    follow = heads.select(key, "_bkt", F.slice(following, 1, n).alias("_follow"))
    d = d.join(follow, [key, "_bkt"], "left")
    left_in_bucket = F.col("_cnt") - F.col("_rn")
    for i in range(1, n + 1):
        spill = F.element_at("_follow", (F.lit(i) - left_in_bucket).cast("int"))
        d = d.withColumn(f"_lead{i}", F.when(F.lit(i) <= left_in_bucket, F.col(f"_in{i}")).otherwise(
            F.when(F.size("_follow") >= F.lit(i) - left_in_bucket, spill)))
    return d.drop("_bkt", "_row", "_rn", "_cnt", "_follow", *[f"_in{i}" for i in range(1, n + 1)])


def running_sums_by_key(df: DataFrame, key: str, bucket: Column, order: Sequence[Column],
                        cols: Sequence[str]) -> DataFrame:
    """Running sums of ``cols`` per key in ``order`` (``<c>_so_far``), computed
    within (key, bucket) and offset by the totals of the key's earlier
    buckets, so no task holds a whole key.  ``bucket`` must grow with ``order``."""
    d = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(key, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"_{c}_in": F.sum(F.coalesce(F.col(c), F.lit(0))).over(w) for c in cols})
    per = d.groupBy(key, "_bkt").agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_{c}_b") for c in cols])
    before = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(key, "_bkt", *[F.coalesce(F.sum(f"_{c}_b").over(before), F.lit(0)).alias(f"_{c}_off")
                                    for c in cols])
    d = d.join(per, [key, "_bkt"], "left")
    d = d.withColumns({f"{c}_so_far": F.col(f"_{c}_in") + F.col(f"_{c}_off") for c in cols})
    return d.drop("_bkt", *[f"_{c}_in" for c in cols], *[f"_{c}_off" for c in cols])


def running_max_by_key(df: DataFrame, key: str, bucket: Column, order: Sequence[Column], col: str,
                       out: str) -> DataFrame:
    """Running maximum of ``col`` (nulls ignored) per key in ``order``, computed
    within (key, bucket) and combined with the maximum of the key's earlier
    buckets, so no task holds a whole key.  ``bucket`` must grow with ``order``."""
    d = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(key, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in_max", F.max(col).over(w))
    per = d.groupBy(key, "_bkt").agg(F.max(col).alias("_b_max"))
    before = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(key, "_bkt", F.max("_b_max").over(before).alias("_prior"))
    d = d.join(per, [key, "_bkt"], "left")
    best = F.when(F.col("_prior").isNull(), F.col("_in_max")).when(F.col("_in_max").isNull(), F.col("_prior")) \
        .otherwise(F.greatest("_in_max", "_prior"))
    return d.withColumn(out, best).drop("_bkt", "_in_max", "_prior")


def accept_while_enough(df: DataFrame, key: str, bucket: Column, order: Sequence[str], amount: str, start: str) -> DataFrame:
    """Replay requests in order, accepting each only while enough is left.

    A key begins with ``start``; an accepted request takes ``amount``, and a
    rejected one changes nothing.  Amounts are whole numbers; those below 1 and
    requests without a start are rejected.  ``order`` names the columns of a total
    order that ends with a unique id.  Adds ``accepted`` and ``left`` (after the
    request; null without a start).

    All requests before the first that doesn't fit are accepted at once by a
    running sum.  That one asks for more than is left then, so it and all equal
    or larger ones are out, and the rest is tried again.  There are thus no more
    rounds than different amounts, and no task holds all requests of a key."""
    df = cut_lineage(df)
    place = F.struct(*order)
    tried = df.select(key, *order, amount, F.col(start).alias("_left"), bucket.alias("_day"))
    accepted = None
    while True:
        tried = tried.filter((F.col(amount) >= 1) & (F.col(amount) <= F.col("_left")))
        sums = running_sums_by_key(tried, key, F.col("_day"), [F.col(c) for c in order], [amount])
        sums = cut_lineage(sums.withColumn("_place", place))
        stops = sums.filter(F.col(f"{amount}_so_far") > F.col("_left")).groupBy(key).agg(
            F.min(F.struct("_place", (F.col(f"{amount}_so_far") - F.col(amount)).alias("taken"))).alias("_stop"))
        sums = sums.join(stops, key, "left")
        fits = sums.filter(F.col("_stop").isNull() | (F.col("_place") < F.col("_stop._place"))).select(order[-1])
        accepted = fits if accepted is None else accepted.union(fits)
        if stops.isEmpty():
            break
        tried = sums.filter(F.col("_place") > F.col("_stop._place")).select(
            key, *order, amount, (F.col("_left") - F.col("_stop.taken")).alias("_left"), "_day")
    judged = df.join(accepted.withColumn("accepted", F.lit(True)), order[-1], "left").withColumn(
        "accepted", F.coalesce("accepted", F.lit(False)))
    judged = judged.withColumn("_taken", F.when(F.col("accepted"), F.col(amount)).otherwise(0))
    return running_sums_by_key(judged, key, bucket, [F.col(c) for c in order], ["_taken"]).withColumn(
        "left", F.col(start) - F.col("_taken_so_far")).drop("_taken", "_taken_so_far")
