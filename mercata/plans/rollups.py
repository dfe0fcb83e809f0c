"""Mergeable summaries: exact distinct sets as bitmaps, rolled up across grains
and days without double counting, and transfer ledgers.

Distinct users are kept as Spark bitmaps: an id falls in bucket
``bitmap_bucket_number(id)`` at ``bitmap_bit_position(id)``; a bucket's bitmap
is a fixed 4 KiB.  ``bitmap_or_agg`` unions them exactly, so coarser grains are
built from finer states, never by re-reading or summing counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.columns import norm, utc_date
from mercata.plans.common import typed_events
from mercata.sources.tables import Tables


def bitmap_states(df: DataFrame, keys: list, id_col: str, extra_aggs=()) -> DataFrame:
    """Per key and id bucket: the bitmap of ids present (plus any extra aggregates)."""
    ids = F.col(id_col)
    return df.groupBy(*keys, F.bitmap_bucket_number(ids).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(ids)).alias("_bits"), *extra_aggs)


def merge_states(states: DataFrame, keys: list, extra_aggs=()) -> DataFrame:
    """Union the bitmaps of equal (keys, bucket)."""
    return states.groupBy(*keys, "_bucket").agg(F.bitmap_or_agg("_bits").alias("_bits"), *extra_aggs)


def count_states(states: DataFrame, keys: list, extra_aggs=()) -> DataFrame:
    """Exact distinct count per key from its bucket bitmaps."""
    return states.groupBy(*keys).agg(F.sum(F.bitmap_count("_bits")).alias("distinct_ids"), *extra_aggs)


# --------------------------------------------------------------------------- item view rollups


def item_view_states(ev: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per grain: ``(views, viewers)`` states.  Views are counts per
    (period, item) that add up; viewers are the set of (period, item, user)
    rows, coarsened exactly by a distinct over the truncated period.  Sparse
    item-hours stay as small as their rows (a bitmap would cost 4 KiB each)."""
    pv = typed_events(ev).filter(F.col("item_id").isNotNull() & F.col("event_time").isNotNull()
                                 & (F.col("type") == "pv"))
    hour = pv.select(F.date_trunc("hour", "event_time").alias("period_start"), "item_id", "user_id")
    views = {"hour": hour.groupBy("period_start", "item_id").agg(F.count(F.lit(1)).alias("views"))}
    users = {"hour": hour.filter(F.col("user_id").isNotNull()).distinct()}
    for finer, grain in (("hour", "day"), ("day", "month")):
        views[grain] = (views[finer].withColumn("period_start", F.date_trunc(grain, "period_start"))
                        .groupBy("period_start", "item_id").agg(F.sum("views").alias("views")))
        users[grain] = users[finer].withColumn("period_start", F.date_trunc(grain, "period_start")).distinct()
    return {g: (views[g], users[g]) for g in ("hour", "day", "month")}


def item_view_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item views and exact viewers by hour, day and month, each from the finer grain."""
    out = None
    for grain, (views, users) in item_view_states(Tables(spark, base_dir).behavior_log).items():
        viewers = users.groupBy("period_start", "item_id").agg(F.count(F.lit(1)).alias("viewers"))
        g = views.join(viewers, ["period_start", "item_id"], "left").select(
            F.lit(grain).alias("grain"), "period_start", "item_id", F.col("views").cast("bigint"),
            F.coalesce(F.col("viewers"), F.lit(0)).cast("bigint").alias("viewers"))
        out = g if out is None else out.unionByName(g)
    return out


ITEM_VIEW_ROLLUPS_SQL = """
WITH p AS (SELECT timezone('UTC', event_time) AS t, item_id, user_id FROM behavior_log
           WHERE item_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(event_type)) = 'pv')
SELECT 'hour' AS grain, timezone('UTC', date_trunc('hour', t)) AS period_start, item_id, count(*) AS views,
       count(DISTINCT user_id) AS viewers FROM p GROUP BY 2, 3
UNION ALL
SELECT 'day', timezone('UTC', date_trunc('day', t)), item_id, count(*), count(DISTINCT user_id) FROM p GROUP BY 2, 3
UNION ALL
SELECT 'month', timezone('UTC', date_trunc('month', t)), item_id, count(*), count(DISTINCT user_id) FROM p GROUP BY 2, 3
"""


def refresh_grain(views: DataFrame, users: DataFrame, new_views: DataFrame, new_users: DataFrame,
                  grain: str) -> tuple[DataFrame, DataFrame]:
    """Fold new finer-grain states into stored coarser-grain states."""
    nv = new_views.withColumn("period_start", F.date_trunc(grain, "period_start"))
    nu = new_users.withColumn("period_start", F.date_trunc(grain, "period_start"))
    merged_views = views.unionByName(nv).groupBy("period_start", "item_id").agg(F.sum("views").alias("views"))
    return merged_views, users.unionByName(nu).distinct()


# --------------------------------------------------------------------------- daily uv states


def daily_uv_states(behavior_log: DataFrame) -> DataFrame:
    """Per day and category: bitmaps of the users seen.  Stored, later days merge in."""
    ev = behavior_log.filter(F.col("user_id").isNotNull() & F.col("category_id").isNotNull()
                             & F.col("event_time").isNotNull())
    return bitmap_states(ev.withColumn("dt", utc_date("event_time")), ["dt", "category_id"], "user_id")


def uv_rollup(states: DataFrame) -> DataFrame:
    """Whole-period distinct users per category from daily states, with the
    (over-counting) sum of daily counts beside it."""
    daily = count_states(states, ["dt", "category_id"])
    summed = daily.groupBy("category_id").agg(F.count(F.lit(1)).alias("days"),
                                              F.sum("distinct_ids").alias("summed_daily"))
    union = count_states(merge_states(states.drop("dt"), ["category_id"]), ["category_id"])
    return summed.join(union, "category_id").select(
        "category_id", F.col("days").cast("bigint"), F.col("distinct_ids").cast("bigint").alias("users"),
        F.col("summed_daily").cast("bigint"))


def uv_sketch_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per category over the period, merged from daily states."""
    return uv_rollup(daily_uv_states(Tables(spark, base_dir).behavior_log))


UV_SKETCH_ROLLUP_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS dt, category_id, count(DISTINCT user_id) AS n
           FROM behavior_log WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL
           GROUP BY 1, 2),
u AS (SELECT category_id, count(DISTINCT user_id) AS users FROM behavior_log
      WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
SELECT d.category_id, count(*) AS days, any_value(u.users) AS users, CAST(sum(n) AS BIGINT) AS summed_daily
FROM d JOIN u USING (category_id) GROUP BY d.category_id
"""

# --------------------------------------------------------------------------- ledgers


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts sent, received and net per account and currency from successful transfers."""
    tr = Tables(spark, base_dir).fund_transfers.filter(norm("status") == "success")
    legs = tr.select("currency", F.explode(F.array(
        F.struct(F.col("from_user").alias("user_id"), F.col("amount").alias("sent"),
                 F.lit(None).cast("decimal(16,2)").alias("received")),
        F.struct(F.col("to_user").alias("user_id"), F.lit(None).cast("decimal(16,2)").alias("sent"),
                 F.col("amount").alias("received")))).alias("leg"))
    g = legs.groupBy(F.col("leg.user_id").alias("user_id"), "currency").agg(
        F.sum("leg.sent").alias("sent"), F.sum("leg.received").alias("received"))
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(26,2)")
    return g.select("user_id", "currency", zero("sent").alias("sent"), zero("received").alias("received"),
                    (zero("received") - zero("sent")).cast("decimal(27,2)").alias("net"))


ACCOUNT_BALANCES_SQL = """
WITH t AS (SELECT * FROM fund_transfers WHERE lower(trim(status)) = 'success'),
l AS (SELECT from_user AS user_id, currency, amount AS sent, NULL AS received FROM t
      UNION ALL SELECT to_user, currency, NULL, amount FROM t)
SELECT user_id, currency, CAST(coalesce(sum(sent), 0) AS DECIMAL(26,2)) AS sent,
       CAST(coalesce(sum(received), 0) AS DECIMAL(26,2)) AS received,
       CAST(coalesce(sum(received), 0) - coalesce(sum(sent), 0) AS DECIMAL(27,2)) AS net
FROM l GROUP BY 1, 2
"""


def category_reach_monthly(spark: SparkSession, base_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct users per category and month, merged from daily
    HLL sketches (mergeable, so days never need rescanning), with the exact
    count beside it for comparison."""
    ev = Tables(spark, base_dir).behavior_log.filter(F.col("user_id").isNotNull() & F.col("category_id").isNotNull()
                                                     & F.col("event_time").isNotNull())
    daily = ev.groupBy(utc_date("event_time").alias("dt"), "category_id").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    monthly = daily.groupBy(F.date_trunc("month", "dt").cast("date").alias("month"), "category_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users_approx"))
    exact = ev.groupBy(F.date_trunc("month", "event_time").cast("date").alias("month"), "category_id").agg(
        F.countDistinct("user_id").alias("users_exact"))
    return monthly.join(exact, ["month", "category_id"]).select(
        "month", "category_id", F.col("users_approx").cast("bigint"), F.col("users_exact").cast("bigint"))
