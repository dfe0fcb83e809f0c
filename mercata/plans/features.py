"""Feature engineering: order features, RFM scores, activity windows, a
point-in-time training set and a serving table of unexpired features.

Each feature view is one function of DataFrames, used unchanged by backfills
and by incremental or streaming runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.columns import SOLD_STATUSES, count_where, norm, ratio, ts_lit, whole_days_between
from mercata.operators.ranking import quantile_tiles, top_n_per_group
from mercata.plans.common import latest_orders, sold_orders, typed_events
from mercata.sources.tables import Tables


def _days(n: int):
    return F.expr(f"INTERVAL {n} DAYS")


def user_order_features(spark: SparkSession, base_dir: str, as_of: str = "2024-03-31 00:00:00",
                        days: int = 30) -> DataFrame:
    """Thirty-day order features per user: counts, spend, recency, favourite
    category and payment type."""
    t = Tables(spark, base_dir)
    at = ts_lit(as_of)
    o = latest_orders(t.order_log, ["user_id", "product_id", "create_time", "total_amount", "pay_type"]).filter(
        F.col("user_id").isNotNull() & (F.col("create_time") >= at - _days(days))
                                          & (F.col("create_time") < at))
    base = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(26,2)").alias("total_spend"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_spend"),
        F.max("total_amount").alias("max_spend"),
        F.stddev_samp(F.col("total_amount").cast("double")).alias("std_spend"),
        F.min("create_time").alias("_first"), F.max("create_time").alias("_last"))
    cats = (o.join(t.products.select("product_id", "category"), "product_id", "left")
            .filter(F.col("category").isNotNull()).groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n")))
    top_cat = top_n_per_group(cats, ["user_id"], [F.col("n").desc(), F.col("category").asc()], 1, "_r") \
        .select("user_id", F.col("category").alias("top_category"), F.col("n").alias("_top_n"))
    pays = o.filter(F.col("pay_type").isNotNull()).groupBy("user_id", "pay_type").agg(F.count(F.lit(1)).alias("n"))
    top_pay = top_n_per_group(pays, ["user_id"], [F.col("n").desc(), F.col("pay_type").asc()], 1, "_r") \
        .select("user_id", F.col("pay_type").alias("preferred_pay_type"))
    r = base.join(top_cat, "user_id", "left").join(top_pay, "user_id", "left")
    return r.select("user_id", "order_count", "total_spend", "avg_spend", F.col("max_spend").cast("decimal(16,2)"),
                    "std_spend", whole_days_between(F.col("_first"), at).alias("days_since_first"),
                    whole_days_between(F.col("_last"), at).alias("days_since_last"), "top_category",
                    ratio(F.col("_top_n"), F.col("order_count")).alias("top_category_share"), "preferred_pay_type")


USER_ORDER_FEATURES_SQL = """
WITH l AS (SELECT * FROM order_log
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1),
o AS (SELECT l.*, p.category FROM l LEFT JOIN products p USING (product_id)
      WHERE l.user_id IS NOT NULL AND l.create_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
        AND l.create_time < TIMESTAMPTZ '2024-03-31 00:00:00+00'),
c AS (SELECT user_id, category, count(*) AS n FROM o WHERE category IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1),
p AS (SELECT user_id, pay_type FROM o WHERE pay_type IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, pay_type) = 1),
b AS (SELECT user_id, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(26,2)) AS total_spend,
             avg(total_amount::DOUBLE) AS avg_spend, max(total_amount) AS max_spend,
             stddev_samp(total_amount::DOUBLE) AS std_spend,
             CAST(floor((epoch_us(TIMESTAMPTZ '2024-03-31 00:00:00+00') - epoch_us(min(create_time))) / 86400000000.0) AS INTEGER) AS days_since_first,
             CAST(floor((epoch_us(TIMESTAMPTZ '2024-03-31 00:00:00+00') - epoch_us(max(create_time))) / 86400000000.0) AS INTEGER) AS days_since_last
      FROM o GROUP BY 1)
SELECT b.*, c.category AS top_category, c.n::DOUBLE / b.order_count AS top_category_share,
       p.pay_type AS preferred_pay_type
FROM b LEFT JOIN c USING (user_id) LEFT JOIN p USING (user_id)
"""


def rfm_table(order_log: DataFrame, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Recency (whole days since the latest order), frequency and monetary value
    of sold orders per user."""
    at = ts_lit(as_of)
    s = sold_orders(order_log, ["user_id", "create_time", "total_amount"]).filter(F.col("user_id").isNotNull())
    g = s.groupBy("user_id").agg(F.max("create_time").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                                 F.sum("total_amount").cast("decimal(26,2)").alias("monetary"))
    return g.select("user_id", whole_days_between(F.col("_last"), at).alias("recency_days"), "frequency", "monetary")


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintiles per customer (recency 1 is
    the most recent; 5 is the highest frequency and spend)."""
    r = rfm_table(Tables(spark, base_dir).order_log)
    r = quantile_tiles(r, [F.col("recency_days").asc(), F.col("user_id").asc()], 5, "r_score")
    r = quantile_tiles(r, [F.col("frequency").asc(), F.col("user_id").asc()], 5, "f_score")
    r = quantile_tiles(r, [F.col("monetary").asc(), F.col("user_id").asc()], 5, "m_score")
    return r.select("user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


RFM_SCORES_SQL = """
WITH l AS (SELECT * FROM order_log
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1),
r AS (SELECT user_id,
             CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(max(create_time))) / 86400000000.0) AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(26,2)) AS monetary
      FROM l WHERE user_id IS NOT NULL AND lower(trim(order_status)) IN ('paid', 'shipped', 'completed') GROUP BY 1)
SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days, user_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, user_id) AS INTEGER) AS m_score
FROM r
"""


def activity_features_of(events: DataFrame, size: str = "10 minutes", slide: str = "1 minute") -> DataFrame:
    """Sliding-window activity per user: counts by type, active seconds and the
    latest category seen.  Same definition for streams and backfills."""
    ev = typed_events(events).filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    g = ev.groupBy("user_id", F.window("event_time", size, slide).alias("w")).agg(
        count_where(F.col("type") == "pv").alias("pv"),
        count_where(F.col("type") == "click").alias("clicks"),
        count_where(F.col("type") == "cart").alias("carts"),
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.max(F.when(F.col("category_id").isNotNull(), F.struct("event_time", "category_id"))).alias("_cat"))
    return g.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv",
                    "clicks", "carts",
                    ((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6)).alias("active_seconds"),
                    F.col("_cat.category_id").alias("last_category"))


def activity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute activity features per user, refreshed every minute."""
    return activity_features_of(Tables(spark, base_dir).behavior_log)


def daily_activity_view(behavior_log: DataFrame) -> DataFrame:
    """Per user and day: page views and carts, known at the end of the day."""
    ev = typed_events(behavior_log).filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    g = ev.groupBy("user_id", F.to_date("event_time").alias("_d")).agg(
        count_where(F.col("type") == "pv").alias("pv_day"), count_where(F.col("type") == "cart").alias("cart_day"))
    return g.select("user_id", F.date_add("_d", 1).cast("timestamp").alias("feature_time"), "pv_day", "cart_day")


def point_in_time_join(entities: DataFrame, view: DataFrame, key: str, ts: str, feature_cols: list[str],
                       ttl_secs: int) -> DataFrame:
    """Attach to each entity row the newest view row of its key with
    feature_time <= ts; features older than ``ttl_secs`` are null.

    Entities and view rows of a key go into one time-ordered stream (view rows
    first on equal times) and a running ``last(..., ignorenulls)`` carries the
    latest view row forward - no range join.  A key's rows here are its
    entities plus one view row per day, so no group grows with the click log.
    """
    v = view.select(key, F.col("feature_time").alias("_t"), F.lit(0).alias("_kind"),
                    F.struct("feature_time", *feature_cols).alias("_f"))
    e = entities.select(key, F.col(ts).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).alias("_f"),
                        F.struct(*entities.columns).alias("_e"))
    v = v.withColumn("_e", F.lit(None).cast(e.schema["_e"].dataType))
    e = e.withColumn("_f", F.lit(None).cast(v.schema["_f"].dataType))
    u = v.unionByName(e)
    w = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_got", F.last("_f", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
    fresh = F.col("_got.feature_time") >= F.col("_t") - F.make_dt_interval(secs=F.lit(ttl_secs))
    cols = [F.col(f"_e.{c}").alias(c) for c in entities.columns]
    feats = [F.when(fresh, F.col(f"_got.{c}")).alias(c) for c in ["feature_time", *feature_cols]]
    return u.select(*cols, *feats)


def point_in_time_training_set(spark: SparkSession, base_dir: str, ttl_days: int = 2) -> DataFrame:
    """Each order with the user's daily activity known at order time (TTL two days)."""
    t = Tables(spark, base_dir)
    log = t.order_log
    first = log.groupBy("order_id").agg(F.min("create_time").alias("create_time"))
    last = latest_orders(log, ["user_id", "order_status"]).select("order_id", "user_id", "order_status")
    ent = first.join(last, "order_id").filter(F.col("user_id").isNotNull())
    j = point_in_time_join(ent, daily_activity_view(t.behavior_log), "user_id", "create_time",
                           ["pv_day", "cart_day"], ttl_days * 86400)
    return j.select("order_id", "user_id", "create_time", "feature_time", "pv_day", "cart_day",
                    norm("order_status").isin(*SOLD_STATUSES).alias("paid"))


POINT_IN_TIME_TRAINING_SET_SQL = """
WITH e AS (SELECT order_id, min(create_time) AS create_time FROM order_log GROUP BY 1),
l AS (SELECT order_id, user_id, order_status FROM order_log
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1),
ent AS (SELECT e.order_id, l.user_id, e.create_time, l.order_status FROM e JOIN l USING (order_id)
        WHERE l.user_id IS NOT NULL),
f AS (SELECT user_id, timezone('UTC', CAST(CAST(timezone('UTC', event_time) AS DATE) + 1 AS TIMESTAMP)) AS feature_time,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'pv') AS pv_day,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS cart_day
      FROM behavior_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
j AS (SELECT ent.*, f.feature_time, f.pv_day, f.cart_day FROM ent ASOF LEFT JOIN f
      ON f.user_id = ent.user_id AND ent.create_time >= f.feature_time)
SELECT order_id, user_id, create_time,
       CASE WHEN feature_time >= create_time - INTERVAL 2 DAY THEN feature_time END AS feature_time,
       CASE WHEN feature_time >= create_time - INTERVAL 2 DAY THEN pv_day END AS pv_day,
       CASE WHEN feature_time >= create_time - INTERVAL 2 DAY THEN cart_day END AS cart_day,
       lower(trim(order_status)) IN ('paid', 'shipped', 'completed') AS paid
FROM j
"""


def orders_view(order_log: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Orders feature view at ``as_of``: 30-day count, spend and last order time."""
    at = ts_lit(as_of)
    o = latest_orders(order_log.filter(F.col("update_time") < at), ["user_id", "create_time", "total_amount"])
    o = o.filter(F.col("user_id").isNotNull() & (F.col("create_time") >= at - _days(days)) & (F.col("create_time") < at))
    return o.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count_30d"),
                                    F.sum("total_amount").cast("decimal(26,2)").alias("spend_30d"),
                                    F.max("create_time").alias("last_order_time"))


def activity_view(behavior_log: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Activity feature view at ``as_of``: 7-day events, page views, last event time."""
    at = ts_lit(as_of)
    ev = typed_events(behavior_log).filter(F.col("user_id").isNotNull() & (F.col("event_time") >= at - _days(days))
                                           & (F.col("event_time") < at))
    return ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events_7d"),
                                     count_where(F.col("type") == "pv").alias("pv_7d"),
                                     F.max("event_time").alias("last_event_time"))


def serving_table(views: list[tuple[DataFrame, str, int]], as_of: str) -> DataFrame:
    """Newest unexpired features per user across views ``(df, time_col, ttl_secs)``;
    a view's values are null when its time is older than its TTL."""
    at = ts_lit(as_of)
    out = None
    for df, tcol, ttl in views:
        live = F.col(tcol) >= at - F.make_dt_interval(secs=F.lit(ttl))
        cols = [c for c in df.columns if c != "user_id"]
        v = df.select("user_id", *[F.when(live, F.col(c)).alias(c) for c in cols], live.alias(f"_live_{tcol}"))
        out = v if out is None else out.join(v, "user_id", "full")
    flags = [c for c in out.columns if c.startswith("_live_")]
    any_live = F.lit(False)
    for f in flags:
        any_live = any_live | F.coalesce(F.col(f), F.lit(False))
    return out.filter(any_live).drop(*flags)


def feature_serving_table(spark: SparkSession, base_dir: str, as_of: str = "2024-03-31 12:00:00") -> DataFrame:
    """Serving table of the newest unexpired order and activity features per user."""
    t = Tables(spark, base_dir)
    views = [(orders_view(t.order_log, as_of), "last_order_time", 2 * 86400),
             (activity_view(t.behavior_log, as_of), "last_event_time", 3600)]
    return serving_table(views, as_of).select("user_id", "order_count_30d", "spend_30d", "last_order_time",
                                              "events_7d", "pv_7d", "last_event_time")


FEATURE_SERVING_TABLE_SQL = """
WITH l AS (SELECT * FROM order_log WHERE update_time < TIMESTAMPTZ '2024-03-31 12:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1),
o AS (SELECT user_id, count(*) AS order_count_30d, CAST(sum(total_amount) AS DECIMAL(26,2)) AS spend_30d,
             max(create_time) AS last_order_time FROM l
      WHERE user_id IS NOT NULL AND create_time >= TIMESTAMPTZ '2024-03-01 12:00:00+00'
        AND create_time < TIMESTAMPTZ '2024-03-31 12:00:00+00' GROUP BY 1),
a AS (SELECT user_id, count(*) AS events_7d, count(*) FILTER (WHERE lower(trim(event_type)) = 'pv') AS pv_7d,
             max(event_time) AS last_event_time FROM behavior_log
      WHERE user_id IS NOT NULL AND event_time >= TIMESTAMPTZ '2024-03-24 12:00:00+00'
        AND event_time < TIMESTAMPTZ '2024-03-31 12:00:00+00' GROUP BY 1),
j AS (SELECT coalesce(o.user_id, a.user_id) AS user_id,
             o.last_order_time >= TIMESTAMPTZ '2024-03-29 12:00:00+00' AS ol,
             a.last_event_time >= TIMESTAMPTZ '2024-03-31 11:00:00+00' AS al, o.*, a.*
      FROM o FULL JOIN a ON o.user_id = a.user_id)
SELECT user_id, CASE WHEN ol THEN order_count_30d END AS order_count_30d, CASE WHEN ol THEN spend_30d END AS spend_30d,
       CASE WHEN ol THEN last_order_time END AS last_order_time, CASE WHEN al THEN events_7d END AS events_7d,
       CASE WHEN al THEN pv_7d END AS pv_7d, CASE WHEN al THEN last_event_time END AS last_event_time
FROM j WHERE coalesce(ol, false) OR coalesce(al, false)
"""

ACTIVITY_FEATURES_SQL = """
WITH e AS (SELECT user_id, event_time, lower(trim(event_type)) AS type, category_id FROM behavior_log
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT e.*, time_bucket(INTERVAL 1 MINUTE, event_time) - k * INTERVAL 1 MINUTE AS window_start
      FROM e, range(0, 10) t(k))
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) FILTER (WHERE type = 'pv') AS pv, count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE type = 'cart') AS carts,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS active_seconds,
       arg_max(category_id, (epoch_us(event_time), category_id)) FILTER (WHERE category_id IS NOT NULL) AS last_category
FROM w GROUP BY user_id, window_start
"""
