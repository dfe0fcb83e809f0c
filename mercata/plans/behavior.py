"""Behaviour analytics over the click log: funnels, retention, sessions, paths,
event-time windows and patterns.

Batch forms here are also the definitions the streaming jobs must reproduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.columns import count_where, date_lit, norm, ratio, ts_lit, utc_date
from mercata.operators.ranking import top_k, top_n_per_group
from mercata.operators.stats import exact_percentiles
from mercata.operators.timeline import (
    MICROS, count_in_trailing, leads_across_buckets, previous_time, running_sums_by_key, with_halo,
)
from mercata.plans.common import success_payments, typed_events
from mercata.sources.tables import Tables

FUNNEL_STEPS = ("pv", "click", "cart", "order", "pay")
ORDERED_FUNNEL = ("pv", "cart", "order", "pay")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_events(Tables(spark, base_dir).behavior_log)


def _timed_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _events(spark, base_dir).filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


# --------------------------------------------------------------------------- daily views


def hot_items(spark: SparkSession, base_dir: str, day: str = "2024-02-14", n: int = 20) -> DataFrame:
    """The day's items with most buys, with clicks, users and buys per click."""
    ev = _events(spark, base_dir).filter(F.col("item_id").isNotNull() & (utc_date("event_time") == date_lit(day)))
    per = ev.groupBy("item_id").agg(
        count_where(F.col("type") == "pay").alias("buys"),
        count_where(F.col("type") == "click").alias("clicks"),
        F.countDistinct("user_id").alias("users"))
    per = per.withColumn("buy_per_click", ratio(F.col("buys"), F.col("clicks")))
    best = top_k(per, [F.col("buys").desc(), F.col("clicks").desc(), F.col("item_id").asc()], n)
    return best.select(F.col("rank").cast("int"), "item_id", "buys", "clicks", "users", "buy_per_click")


HOT_ITEMS_SQL = """
WITH per AS (
  SELECT item_id, count(*) FILTER (WHERE lower(trim(event_type)) = 'pay') AS buys,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'click') AS clicks,
         count(DISTINCT user_id) AS users
  FROM behavior_log
  WHERE item_id IS NOT NULL AND CAST(timezone('UTC', event_time) AS DATE) = DATE '2024-02-14'
  GROUP BY item_id),
r AS (SELECT *, row_number() OVER (ORDER BY buys DESC, clicks DESC, item_id) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, item_id, buys, clicks, users,
       CASE WHEN clicks = 0 THEN NULL ELSE buys::DOUBLE / clicks END AS buy_per_click
FROM r WHERE rank <= 20
"""


def realtime_dashboard(spark: SparkSession, base_dir: str, as_of: str = "2024-03-31 15:30:00") -> DataFrame:
    """Hourly intraday view up to ``as_of``: GMV, PV, UV, ratios and projected PV."""
    t = Tables(spark, base_dir)
    start = F.date_trunc("day", ts_lit(as_of))
    def in_day(c):
        return (F.col(c) >= start) & (F.col(c) < ts_lit(as_of))
    ev = typed_events(t.behavior_log).filter(in_day("event_time"))
    traffic = ev.groupBy(F.hour("event_time").alias("hour")).agg(
        count_where(F.col("type") == "pv").alias("pv"),
        F.countDistinct("user_id").alias("uv"),
        count_where(F.col("type") == "click").alias("clicks"),
        count_where(F.col("type") == "order").alias("orders"),
        count_where(F.col("type") == "pay").alias("pays"))
    gmv = (success_payments(t.payments).filter(in_day("pay_time"))
           .groupBy(F.hour("pay_time").alias("hour")).agg(F.sum("pay_amount").alias("gmv")))
    last_hour = F.hour(ts_lit(as_of))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour")).filter(F.col("hour") <= last_hour)
    r = hours.join(traffic, "hour", "left").join(gmv, "hour", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    r = r.select("hour", z("pv"), z("uv"), z("clicks"), z("orders"), z("pays"),
                 F.coalesce(F.col("gmv"), F.lit(0)).cast("decimal(26,2)").alias("gmv"))
    # At most 24 rows: a single-partition running sum is fine here.
    cum = F.sum("pv").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    return r.select("hour", "pv", "uv", "clicks", "orders", "pays", "gmv",
                    ratio(F.col("clicks"), F.col("pv")).alias("clicks_per_pv"),
                    ratio(F.col("pays"), F.col("clicks")).alias("pays_per_click"),
                    (cum * 24.0 / (F.col("hour") + 1)).cast("double").alias("projected_day_pv"))


REALTIME_DASHBOARD_SQL = """
WITH h AS (SELECT range::INTEGER AS hour FROM range(0, 16)),
b AS (SELECT hour(timezone('UTC', event_time)) AS hour,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'pv') AS pv,
             count(DISTINCT user_id) AS uv,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'click') AS clicks,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'order') AS orders,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'pay') AS pays
      FROM behavior_log
      WHERE event_time >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-31 15:30:00+00'
      GROUP BY 1),
p AS (SELECT hour(timezone('UTC', pay_time)) AS hour, sum(pay_amount) AS gmv FROM payments
      WHERE lower(trim(status)) = 'success'
        AND pay_time >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND pay_time < TIMESTAMPTZ '2024-03-31 15:30:00+00'
      GROUP BY 1),
j AS (SELECT h.hour, coalesce(pv, 0) AS pv, coalesce(uv, 0) AS uv, coalesce(clicks, 0) AS clicks,
             coalesce(orders, 0) AS orders, coalesce(pays, 0) AS pays,
             CAST(coalesce(gmv, 0) AS DECIMAL(26,2)) AS gmv
      FROM h LEFT JOIN b USING (hour) LEFT JOIN p USING (hour))
SELECT *, CASE WHEN pv = 0 THEN NULL ELSE clicks::DOUBLE / pv END AS clicks_per_pv,
       CASE WHEN clicks = 0 THEN NULL ELSE pays::DOUBLE / clicks END AS pays_per_click,
       sum(pv) OVER (ORDER BY hour) * 24.0 / (hour + 1) AS projected_day_pv
FROM j
"""


def step_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily event-count ratios: pv to cart to order to pay, and overall."""
    ev = _events(spark, base_dir).filter(F.col("event_time").isNotNull())
    g = ev.groupBy(utc_date("event_time").alias("dt")).agg(
        count_where(F.col("type") == "pv").alias("pv"),
        count_where(F.col("type") == "cart").alias("carts"),
        count_where(F.col("type") == "order").alias("orders"),
        count_where(F.col("type") == "pay").alias("pays"))
    return g.select("dt", "pv", "carts", "orders", "pays",
                    ratio(F.col("carts"), F.col("pv")).alias("cart_rate"),
                    ratio(F.col("orders"), F.col("carts")).alias("order_rate"),
                    ratio(F.col("pays"), F.col("orders")).alias("pay_rate"),
                    ratio(F.col("pays"), F.col("pv")).alias("overall_rate"))


STEP_CONVERSION_SQL = """
WITH g AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS dt,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'pv') AS pv,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS carts,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'order') AS orders,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'pay') AS pays
  FROM behavior_log WHERE event_time IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN pv = 0 THEN NULL ELSE carts::DOUBLE / pv END AS cart_rate,
       CASE WHEN carts = 0 THEN NULL ELSE orders::DOUBLE / carts END AS order_rate,
       CASE WHEN orders = 0 THEN NULL ELSE pays::DOUBLE / orders END AS pay_rate,
       CASE WHEN pv = 0 THEN NULL ELSE pays::DOUBLE / pv END AS overall_rate
FROM g
"""


def reach_funnel(spark: SparkSession, base_dir: str, steps=FUNNEL_STEPS) -> DataFrame:
    """Users reaching each step anywhere in the log, as a share of step 1."""
    ev = _events(spark, base_dir).filter(F.col("user_id").isNotNull() & F.col("type").isin(*steps))
    reached = ev.select("user_id", "type").distinct().groupBy("type").agg(F.count(F.lit(1)).alias("users"))
    step_rows = spark.createDataFrame([(i + 1, s) for i, s in enumerate(steps)], "step_no INT, step STRING")
    r = step_rows.join(reached.withColumnRenamed("type", "step"), "step", "left")
    r = r.withColumn("users", F.coalesce(F.col("users"), F.lit(0)).cast("bigint"))
    first = F.max(F.when(F.col("step_no") == 1, F.col("users"))).over(Window.partitionBy(F.lit(1)))
    return r.select("step_no", "step", "users", ratio(F.col("users"), first).alias("share"))


REACH_FUNNEL_SQL = """
WITH s AS (SELECT * FROM (VALUES (1, 'pv'), (2, 'click'), (3, 'cart'), (4, 'order'), (5, 'pay')) t(step_no, step)),
u AS (SELECT lower(trim(event_type)) AS step, count(DISTINCT user_id) AS users FROM behavior_log
      WHERE user_id IS NOT NULL GROUP BY 1),
j AS (SELECT s.step_no, s.step, coalesce(u.users, 0) AS users FROM s LEFT JOIN u USING (step))
SELECT CAST(step_no AS INTEGER) AS step_no, step, users,
       CASE WHEN (SELECT users FROM j WHERE step_no = 1) = 0 THEN NULL
            ELSE users::DOUBLE / (SELECT users FROM j WHERE step_no = 1) END AS share
FROM j
"""


def window_funnel(spark: SparkSession, base_dir: str, within_secs: int = 3600,
                  bucket_secs: int = 6 * 3600) -> DataFrame:
    """Deepest ordered chain pv, cart, order, pay within an hour of its pv.

    For every row the earliest completion time of each remaining chain suffix
    at or after it is carried backwards in time by running minima (one window
    pass per step), so each pv row reads off how deep a chain it starts.  Rows
    are split into (user, 6-hour bucket) groups, each with the next hour of
    rows as look-ahead, so a hot user does not end up in one task.
    """
    ev = _timed_user_events(spark, base_dir)
    users = ev.select("user_id").distinct()
    steps = ev.filter(F.col("type").isin(*ORDERED_FUNNEL)).select("user_id", "event_time", "type")
    h = with_halo(steps, "event_time", bucket_secs, ahead_secs=within_secs)
    t = F.unix_micros("event_time")
    w = (Window.partitionBy("user_id", "_bucket").orderBy(t.desc())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    def is_(s):
        return F.col("type") == s
    h = h.withColumn("_t", t)
    h = h.withColumns({
        "_next_pay": F.min(F.when(is_("pay"), F.col("_t"))).over(w),
        "_next_order": F.min(F.when(is_("order"), F.col("_t"))).over(w),
        "_next_cart": F.min(F.when(is_("cart"), F.col("_t"))).over(w),
    })
    h = h.withColumn("_order_pay", F.min(F.when(is_("order"), F.col("_next_pay"))).over(w))
    h = h.withColumns({
        "_cart_order": F.min(F.when(is_("cart"), F.col("_next_order"))).over(w),
        "_cart_pay": F.min(F.when(is_("cart"), F.col("_order_pay"))).over(w),
    })
    limit = F.col("_t") + F.lit(within_secs * MICROS)
    level = (F.when(F.col("_cart_pay") <= limit, 4).when(F.col("_cart_order") <= limit, 3)
             .when(F.col("_next_cart") <= limit, 2).otherwise(1))
    starts = h.filter(F.col("_own") & is_("pv")).groupBy("user_id").agg(F.max(level).alias("level"))
    return users.join(starts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("level"), F.lit(0)).cast("int").alias("level"))


def retention_cohorts(spark: SparkSession, base_dir: str, days=(1, 3, 7, 30)) -> DataFrame:
    """Cohorts by first active day, with users active exactly n days later."""
    ev = _timed_user_events(spark, base_dir)
    active = ev.select("user_id", utc_date("event_time").alias("dt")).distinct()
    first = active.groupBy("user_id").agg(F.min("dt").alias("cohort_date"))
    j = active.join(first, "user_id").withColumn("_n", F.datediff("dt", "cohort_date"))
    aggs = [count_where(F.col("_n") == 0).alias("cohort_size")]
    aggs += [count_where(F.col("_n") == d).alias(f"retained_{d}") for d in days]
    g = j.groupBy("cohort_date").agg(*aggs)
    return g.withColumns({"rate_1": ratio(F.col("retained_1"), F.col("cohort_size")),
                          "rate_7": ratio(F.col("retained_7"), F.col("cohort_size"))})


RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS dt FROM behavior_log
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(dt) AS cohort_date FROM a GROUP BY 1),
j AS (SELECT f.cohort_date, a.dt - f.cohort_date AS n FROM a JOIN f USING (user_id))
SELECT cohort_date, count(*) FILTER (WHERE n = 0) AS cohort_size,
       count(*) FILTER (WHERE n = 1) AS retained_1, count(*) FILTER (WHERE n = 3) AS retained_3,
       count(*) FILTER (WHERE n = 7) AS retained_7, count(*) FILTER (WHERE n = 30) AS retained_30,
       (count(*) FILTER (WHERE n = 1))::DOUBLE / count(*) FILTER (WHERE n = 0) AS rate_1,
       (count(*) FILTER (WHERE n = 7))::DOUBLE / count(*) FILTER (WHERE n = 0) AS rate_7
FROM j GROUP BY 1
"""


def period_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily GMV against the previous day, a week and a calendar month earlier."""
    gmv = (success_payments(Tables(spark, base_dir).payments).groupBy(utc_date("pay_time").alias("dt"))
           .agg(F.sum("pay_amount").cast("decimal(26,2)").alias("gmv")))
    def prev(name):
        return gmv.select(F.col("dt").alias(f"_{name}_dt"), F.col("gmv").alias(f"prev_{name}_gmv"))
    r = (gmv.join(prev("day"), F.date_sub("dt", 1) == F.col("_day_dt"), "left")
         .join(prev("week"), F.date_sub("dt", 7) == F.col("_week_dt"), "left")
         .join(prev("month"), F.add_months("dt", -1) == F.col("_month_dt"), "left"))
    def change(c):
        return ratio(F.col("gmv"), F.col(c)) - F.lit(1.0)
    return r.select("dt", "gmv", "prev_day_gmv", "prev_week_gmv", "prev_month_gmv",
                    change("prev_day_gmv").alias("dod"), change("prev_week_gmv").alias("wow"),
                    change("prev_month_gmv").alias("mom"))


PERIOD_COMPARE_SQL = """
WITH g AS (SELECT CAST(timezone('UTC', pay_time) AS DATE) AS dt, CAST(sum(pay_amount) AS DECIMAL(26,2)) AS gmv
           FROM payments WHERE lower(trim(status)) = 'success' GROUP BY 1)
SELECT g.dt, g.gmv, d.gmv AS prev_day_gmv, w.gmv AS prev_week_gmv, m.gmv AS prev_month_gmv,
       CAST(g.gmv AS DOUBLE) / CAST(d.gmv AS DOUBLE) - 1 AS dod,
       CAST(g.gmv AS DOUBLE) / CAST(w.gmv AS DOUBLE) - 1 AS wow,
       CAST(g.gmv AS DOUBLE) / CAST(m.gmv AS DOUBLE) - 1 AS mom
FROM g LEFT JOIN g d ON d.dt = g.dt - INTERVAL 1 DAY
LEFT JOIN g w ON w.dt = g.dt - INTERVAL 7 DAY
LEFT JOIN g m ON m.dt = CAST(g.dt - INTERVAL 1 MONTH AS DATE)
"""


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active users and the change from the previous calendar day."""
    ev = _events(spark, base_dir).filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    dau = ev.groupBy(utc_date("event_time").alias("dt")).agg(F.countDistinct("user_id").alias("dau"))
    prev = dau.select(F.col("dt").alias("_pdt"), F.col("dau").alias("_pdau"))
    r = dau.join(prev, F.date_sub("dt", 1) == F.col("_pdt"), "left")
    return r.select("dt", "dau", (F.col("dau") - F.col("_pdau")).alias("change"))


DAILY_ACTIVE_USERS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS dt, count(DISTINCT user_id) AS dau
           FROM behavior_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
SELECT d.dt, d.dau, d.dau - p.dau AS change FROM d LEFT JOIN d p ON p.dt = d.dt - INTERVAL 1 DAY
"""


def top_session_paths(spark: SparkSession, base_dir: str, min_sessions: int = 10, n: int = 20) -> DataFrame:
    """Commonest session action paths with sessions, conversions and length."""
    ev = _events(spark, base_dir).filter(F.col("event_time").isNotNull())
    per = ev.groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("event_time", "server_time", "type"))).alias("_steps"))
    per = per.select(F.transform("_steps", lambda s: s["type"]).alias("_types"))
    per = per.select(F.array_join("_types", ">").alias("path"),
                     F.array_contains("_types", "pay").alias("_conv"), F.size("_types").alias("path_length"))
    g = per.groupBy("path", "path_length").agg(F.count(F.lit(1)).alias("sessions"),
                                               count_where(F.col("_conv")).alias("conversions"))
    g = g.filter(F.col("sessions") >= min_sessions)
    best = top_k(g, [F.col("sessions").desc(), F.col("path").asc()], n)
    return best.select(F.col("rank").cast("int"), "path", "sessions", "conversions",
                       ratio(F.col("conversions"), F.col("sessions")).alias("conversion_rate"),
                       F.col("path_length").cast("int"))


TOP_SESSION_PATHS_SQL = """
WITH s AS (SELECT session_id,
                  string_agg(lower(trim(event_type)), '>' ORDER BY event_time, server_time, lower(trim(event_type))) AS path,
                  bool_or(lower(trim(event_type)) = 'pay') AS conv, count(*) AS len
           FROM behavior_log WHERE event_time IS NOT NULL GROUP BY session_id),
g AS (SELECT path, count(*) AS sessions, count(*) FILTER (WHERE conv) AS conversions, any_value(len) AS path_length
      FROM s GROUP BY path HAVING count(*) >= 10),
r AS (SELECT *, row_number() OVER (ORDER BY sessions DESC, path) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, path, sessions, conversions, conversions::DOUBLE / sessions AS conversion_rate,
       CAST(path_length AS INTEGER) AS path_length
FROM r WHERE rank <= 20
"""


def sequence_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position in session, the user's events that day, seconds since the user's previous event.

    Positions are running counts per session computed within (session, hour)
    and offset by the session's earlier hours; day counts are an aggregate
    joined back; previous times stitch per day.  No window spans a whole
    session or user, so long sessions and very active users are spread out.
    """
    ev = _timed_user_events(spark, base_dir).withColumn("_one", F.lit(1))
    order = [F.col("event_time"), F.col("server_time"), F.col("type"), F.col("item_id").asc_nulls_first()]
    d = running_sums_by_key(ev, "session_id", F.date_trunc("hour", "event_time"), order, ["_one"])
    d = d.withColumnRenamed("_one_so_far", "seq_in_session")
    per_day = ev.groupBy("user_id", utc_date("event_time").alias("_d")).agg(F.count(F.lit(1)).alias("user_day_events"))
    d = d.withColumn("_d", utc_date("event_time")).join(per_day, ["user_id", "_d"], "left")
    d = previous_time(d, "user_id", "event_time", "_prev", tiebreak=["session_id", "seq_in_session"])
    return d.select("user_id", "session_id", "event_time", F.col("type").alias("event_type"), "item_id",
                    F.col("seq_in_session").cast("int"), F.col("user_day_events").cast("bigint"),
                    ((F.unix_micros("event_time") - F.unix_micros("_prev")) / F.lit(1e6)).alias("secs_since_prev"))


SEQUENCE_EVENTS_SQL = """
WITH s AS (
  SELECT user_id, session_id, event_time, lower(trim(event_type)) AS event_type, item_id,
         CAST(row_number() OVER (PARTITION BY session_id ORDER BY event_time, server_time, lower(trim(event_type)),
                                 item_id NULLS FIRST) AS INTEGER) AS seq_in_session,
         count(*) OVER (PARTITION BY user_id, CAST(timezone('UTC', event_time) AS DATE)) AS user_day_events
  FROM behavior_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id
             ORDER BY event_time, session_id, seq_in_session))) / 1e6 AS secs_since_prev
FROM s
"""

# --------------------------------------------------------------------------- event-time windows


def pv_items(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("item_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("type") == "pv"))


def hopping_item_views_of(ev: DataFrame) -> DataFrame:
    g = pv_items(ev).groupBy(F.window("event_time", "10 minutes", "5 minutes").alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("viewers"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id",
                    "views", "viewers")


def hopping_item_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item views and viewers in ten-minute windows sliding every five minutes."""
    return hopping_item_views_of(_events(spark, base_dir))


HOPPING_ITEM_VIEWS_SQL = """
WITH p AS (SELECT * FROM behavior_log WHERE item_id IS NOT NULL AND event_time IS NOT NULL
                                       AND lower(trim(event_type)) = 'pv'),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS s, item_id, user_id FROM p
      UNION ALL
      SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - INTERVAL 5 MINUTE AS s, item_id, user_id FROM p)
SELECT s AS window_start, s + INTERVAL 10 MINUTE AS window_end, item_id, count(*) AS views,
       count(DISTINCT user_id) AS viewers
FROM w GROUP BY s, item_id
"""


def cumulative_day_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and visitors so far in each day, one window per hour end.

    Each day has 24 growing windows.  Instead of copying rows into each, rows
    are counted per hour and each user once at their first hour of the day;
    running sums over the 24 hours give both measures.
    """
    ev = _events(spark, base_dir).filter(F.col("event_time").isNotNull() & (F.col("type") == "pv"))
    ev = ev.select(F.date_trunc("day", "event_time").alias("day"), F.hour("event_time").alias("h"), "user_id")
    pv = ev.groupBy("day", "h").agg(F.count(F.lit(1)).alias("_pv"))
    first = (ev.filter(F.col("user_id").isNotNull()).groupBy("day", "user_id").agg(F.min("h").alias("h"))
             .groupBy("day", "h").agg(F.count(F.lit(1)).alias("_new")))
    days = ev.select("day").distinct()
    grid = days.withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(23))))
    g = grid.join(pv, ["day", "h"], "left").join(first, ["day", "h"], "left")
    w = Window.partitionBy("day").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    g = g.select("day", "h", F.sum(F.coalesce("_pv", F.lit(0))).over(w).alias("pv"),
                 F.sum(F.coalesce("_new", F.lit(0))).over(w).alias("uv"))
    return g.select(F.col("day").alias("window_start"),
                    (F.col("day") + F.make_interval(hours=F.col("h") + 1)).alias("window_end"),
                    F.col("pv").cast("bigint"), F.col("uv").cast("bigint"))


CUMULATIVE_DAY_VIEWS_SQL = """
WITH p AS (SELECT date_trunc('day', timezone('UTC', event_time)) AS day, timezone('UTC', event_time) AS t, user_id
           FROM behavior_log WHERE event_time IS NOT NULL AND lower(trim(event_type)) = 'pv'),
k AS (SELECT DISTINCT day, range AS k FROM p, range(1, 25))
SELECT timezone('UTC', k.day) AS window_start, timezone('UTC', k.day + k.k * INTERVAL 1 HOUR) AS window_end,
       count(p.t) AS pv, count(DISTINCT p.user_id) AS uv
FROM k LEFT JOIN p ON p.day = k.day AND p.t < k.day + k.k * INTERVAL 1 HOUR
GROUP BY k.day, k.k
"""


def window_top_items_of(ev: DataFrame, n: int = 3) -> DataFrame:
    g = pv_items(ev).groupBy(F.window("event_time", "1 hour").alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("views"))
    g = g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "views")
    best = top_n_per_group(g, ["window_start"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return best.select("window_start", "window_end", F.col("rank").cast("int"), "item_id", "views")


def window_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed items in every hour."""
    return window_top_items_of(_events(spark, base_dir))


WINDOW_TOP_ITEMS_SQL = """
WITH g AS (SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, item_id, count(*) AS views
           FROM behavior_log WHERE item_id IS NOT NULL AND event_time IS NOT NULL
                               AND lower(trim(event_type)) = 'pv' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank FROM g)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM r WHERE rank <= 3
"""


def running_item_reach_of(ev: DataFrame) -> DataFrame:
    clicks = ev.filter(F.col("item_id").isNotNull() & (F.col("type") == "click"))
    return clicks.groupBy("item_id").agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))


def running_item_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and exact distinct clicking users per product."""
    return running_item_reach_of(_events(spark, base_dir))


RUNNING_ITEM_REACH_SQL = """
SELECT item_id, count(*) AS clicks, count(DISTINCT user_id) AS users FROM behavior_log
WHERE item_id IS NOT NULL AND lower(trim(event_type)) = 'click' GROUP BY item_id
"""


def running_user_tiers_of(ev: DataFrame) -> DataFrame:
    g = ev.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("duration_ms").alias("_total"),
        F.count("duration_ms").alias("_n"))
    return g.select(
        "user_id", "events", F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_ms"),
        ratio(F.col("_total"), F.col("_n")).alias("avg_ms"),
        F.when(F.col("events") > 100, "hot").when(F.col("events") > 10, "normal").otherwise("cold").alias("tier"))


def running_user_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event count, total and mean duration per user, labelled hot, normal or cold."""
    return running_user_tiers_of(Tables(spark, base_dir).behavior_log)


RUNNING_USER_TIERS_SQL = """
SELECT user_id, count(*) AS events, CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms,
       CASE WHEN count(duration_ms) = 0 THEN NULL ELSE sum(duration_ms)::DOUBLE / count(duration_ms) END AS avg_ms,
       CASE WHEN count(*) > 100 THEN 'hot' WHEN count(*) > 10 THEN 'normal' ELSE 'cold' END AS tier
FROM behavior_log WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_minute_summary(ev: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per user and one-minute window: counts by type, with the user's city."""
    ev = ev.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    g = ev.groupBy(F.window("event_time", "1 minute").alias("w"), "user_id").agg(
        *[count_where(F.col("type") == t).alias(a) for t, a in
          (("pv", "pv"), ("click", "clicks"), ("cart", "carts"), ("order", "orders"), ("pay", "pays"))])
    g = g.join(shoppers.select("user_id", "city"), "user_id", "left")
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id", "city",
                    "pv", "clicks", "carts", "orders", "pays")


def realtime_user_minute_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and minute event counts with the user's city (batch form of the stream)."""
    t = Tables(spark, base_dir)
    return user_minute_summary(typed_events(t.behavior_log), t.shoppers)


REALTIME_USER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, b.event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, b.event_time) + INTERVAL 1 MINUTE AS window_end, b.user_id,
       any_value(s.city) AS city,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'pv') AS pv,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'click') AS clicks,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS carts,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'order') AS orders,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'pay') AS pays
FROM behavior_log b LEFT JOIN shoppers s ON s.user_id = b.user_id
WHERE b.user_id IS NOT NULL AND b.event_time IS NOT NULL
GROUP BY 1, 2, 3
"""


def user_sessions_of(ev: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Gap sessions per user; events ``gap_seconds`` apart are in different ones.  ``session_window`` merges sessions inside each
    input partition before the shuffle, so a hot user's rows arrive already
    collapsed into a few sessions."""
    ev = ev.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    g = ev.groupBy("user_id", F.session_window("event_time", f"{gap_seconds * 1_000_000 - 1} microseconds").alias("s")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set("item_id")).alias("items"),
        count_where(F.col("type") == "pay").alias("pays"))
    return g.select("user_id", "session_start", (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"), "events",
                    F.col("items").cast("bigint"), "pays")


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions closed by thirty minutes of inactivity, with size, items and pays."""
    return user_sessions_of(_events(spark, base_dir))


USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, event_time, item_id, lower(trim(event_type)) AS type FROM behavior_log
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                       OR event_time >= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk FROM e),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items, count(*) FILTER (WHERE type = 'pay') AS pays
FROM s GROUP BY user_id, sid
"""

# --------------------------------------------------------------------------- patterns


def adjacent_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """A view, then cart, then order as three consecutive events of a user.

    The two events after each row come from hour-bucketed windows stitched at
    bucket edges, so a very active user is spread over many tasks.
    """
    ev = _timed_user_events(spark, base_dir)
    order = [F.col("event_time"), F.col("server_time"), F.col("type"), F.col("item_id").asc_nulls_first()]
    d = leads_across_buckets(ev.select("user_id", "event_time", "server_time", "type", "item_id"), "user_id",
                             F.date_trunc("hour", "event_time"), order, ["type", "event_time", "item_id"], n=2)
    hit = d.filter((F.col("type") == "pv") & (F.col("_lead1.type") == "cart") & (F.col("_lead2.type") == "order"))
    return hit.select("user_id", F.col("event_time").alias("view_time"), F.col("_lead1.event_time").alias("cart_time"),
                      F.col("_lead2.event_time").alias("order_time"), F.col("_lead2.item_id").alias("item_id"))


ADJACENT_CONVERSION_SQL = """
WITH e AS (SELECT user_id, event_time, lower(trim(event_type)) AS type, item_id,
                  row_number() OVER (PARTITION BY user_id ORDER BY event_time, server_time, lower(trim(event_type)),
                                     item_id NULLS FIRST) AS rn
           FROM behavior_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT a.user_id, a.event_time AS view_time, b.event_time AS cart_time, c.event_time AS order_time, c.item_id
FROM e a JOIN e b ON b.user_id = a.user_id AND b.rn = a.rn + 1
JOIN e c ON c.user_id = a.user_id AND c.rn = a.rn + 2
WHERE a.type = 'pv' AND b.type = 'cart' AND c.type = 'order'
"""


def payment_failure_runs(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` consecutive failed payments of a user.

    Failed payments of one run share the number of the user's non-failed
    payments before them; that running count is computed per (user, day)
    with offsets from earlier days, so no window spans a user's history.
    """
    p = Tables(spark, base_dir).payments.withColumn("_failed", norm("status") == "failed")
    p = p.withColumn("_ok", F.when(F.coalesce(F.col("_failed"), F.lit(False)), 0).otherwise(1))
    r = running_sums_by_key(p, "user_id", F.to_date("pay_time"), [F.col("pay_time"), F.col("payment_id")], ["_ok"])
    g = r.filter(F.coalesce(F.col("_failed"), F.lit(False))).groupBy("user_id", "_ok_so_far").agg(
        F.min(F.struct("pay_time", "payment_id")).alias("_f"), F.max(F.struct("pay_time", "payment_id")).alias("_l"),
        F.count(F.lit(1)).alias("failures"))
    return g.filter(F.col("failures") >= min_len).select(
        "user_id", F.col("_f.pay_time").alias("first_time"), F.col("_l.pay_time").alias("last_time"), "failures")


PAYMENT_FAILURE_RUNS_SQL = """
WITH p AS (SELECT *, lower(trim(status)) = 'failed' AS f,
                  row_number() OVER (PARTITION BY user_id ORDER BY pay_time, payment_id) AS rn FROM payments),
q AS (SELECT *, rn - row_number() OVER (PARTITION BY user_id, f ORDER BY pay_time, payment_id) AS grp FROM p)
SELECT user_id, min(pay_time) AS first_time, max(pay_time) AS last_time, count(*) AS failures
FROM q WHERE f GROUP BY user_id, grp HAVING count(*) >= 3
"""


def rapid_fire_events(spark: SparkSession, base_dir: str, span_secs: int = 10) -> DataFrame:
    """For every event, the user's events in the ten seconds ending at it."""
    ev = Tables(spark, base_dir).behavior_log.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    out = count_in_trailing(ev.select("user_id", "event_time"), "user_id", "event_time", span_secs, "recent")
    return out.select("user_id", "event_time", F.col("recent").cast("bigint"))


RAPID_FIRE_EVENTS_SQL = """
SELECT user_id, event_time,
       count(*) OVER (PARTITION BY user_id ORDER BY event_time
                      RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND CURRENT ROW) AS recent
FROM behavior_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""


def sustained_breaches(spark: SparkSession, base_dir: str, threshold: int = 30, min_minutes: int = 5) -> DataFrame:
    """Maximal runs of at least ``min_minutes`` consecutive minutes where a
    user's event count is at or above ``threshold``.

    Per-user windows here run over the per-minute aggregate, whose size per
    user is bounded by the number of minutes, not by the user's row count.
    """
    ev = Tables(spark, base_dir).behavior_log.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    minute = F.floor(F.unix_seconds("event_time") / 60)
    per = ev.groupBy("user_id", minute.alias("m")).agg(F.count(F.lit(1)).alias("c"))
    hot = per.filter(F.col("c") >= threshold)
    hot = hot.withColumn("_grp", F.col("m") - F.row_number().over(Window.partitionBy("user_id").orderBy("m")))
    g = hot.groupBy("user_id", "_grp").agg(F.min("m").alias("s"), F.max("m").alias("e"),
                                           F.count(F.lit(1)).alias("minutes"), F.max("c").alias("peak"))
    g = g.filter(F.col("minutes") >= min_minutes)
    return g.select("user_id", F.timestamp_seconds(F.col("s") * 60).alias("start_minute"),
                    F.timestamp_seconds((F.col("e") + 1) * 60).alias("end_minute"),
                    F.col("minutes").cast("int"), F.col("peak").cast("bigint"))


SUSTAINED_BREACHES_SQL = """
WITH m AS (SELECT user_id, floor(epoch(event_time) / 60) AS m, count(*) AS c FROM behavior_log
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
h AS (SELECT *, m - row_number() OVER (PARTITION BY user_id ORDER BY m) AS g FROM m WHERE c >= 30)
SELECT user_id, to_timestamp(min(m) * 60) AS start_minute, to_timestamp((max(m) + 1) * 60) AS end_minute,
       CAST(count(*) AS INTEGER) AS minutes, max(c) AS peak
FROM h GROUP BY user_id, g HAVING count(*) >= 5
"""


def review_word_count(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    """Occurrences of every word of at least ``min_len`` characters in review bodies."""
    r = Tables(spark, base_dir).reviews
    words = r.select(F.explode(F.split(F.lower("body"), "[^A-Za-z0-9_]+")).alias("word"))
    return (words.filter(F.length("word") >= min_len).groupBy("word").agg(F.count(F.lit(1)).alias("count")))


REVIEW_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(lower(body), '[^A-Za-z0-9_]+')) AS word FROM reviews)
SELECT word, count(*) AS count FROM w WHERE length(word) > 2 GROUP BY word
"""


def approx_daily_uv(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate daily unique visitors (HyperLogLog++ with relative error ``rsd``)."""
    ev = Tables(spark, base_dir).behavior_log.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return ev.groupBy(utc_date("event_time").alias("dt")).agg(
        F.approx_count_distinct("user_id", rsd).alias("uv_approx"))


def session_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50, p90, p95 and p99 of event dwell time per device type."""
    ev = Tables(spark, base_dir).behavior_log.filter(F.col("duration_ms") >= 0)
    return exact_percentiles(ev, ["device_type"], "duration_ms", [0.5, 0.9, 0.95, 0.99], ["p50", "p90", "p95", "p99"])


SESSION_DURATION_QUANTILES_SQL = """
SELECT device_type, count(*) AS n,
       quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.9) AS p90,
       quantile_cont(duration_ms, 0.95) AS p95, quantile_cont(duration_ms, 0.99) AS p99
FROM behavior_log WHERE duration_ms >= 0 GROUP BY device_type
"""


def volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily volume against the mean of the previous seven days."""
    ev = Tables(spark, base_dir).behavior_log.filter(F.col("event_time").isNotNull())
    per = ev.groupBy(utc_date("event_time").alias("dt")).agg(F.count(F.lit(1)).alias("_c"))
    bounds = per.agg(F.min("dt").alias("a"), F.max("dt").alias("b"))
    spine = bounds.select(F.explode(F.sequence("a", "b")).alias("dt"))
    d = spine.join(per, "dt", "left").withColumn("count", F.coalesce("_c", F.lit(0)).cast("bigint"))
    # One row per calendar date: the whole-table window is small.
    w = Window.orderBy("dt")
    d = d.withColumn("_i", F.row_number().over(w))
    base = F.when(F.col("_i") > 7, F.avg("count").over(w.rowsBetween(-7, -1)))
    d = d.withColumn("baseline", base.cast("double"))
    r = F.try_divide(F.col("count").cast("double"), F.when(F.col("baseline") != 0, F.col("baseline")))
    return d.select("dt", "count", "baseline", r.alias("ratio"),
                    F.coalesce((r < 0.5) | (r > 2.0), F.lit(False)).alias("anomaly"),
                    (F.col("count") - F.lag("count").over(w)).alias("change"))


VOLUME_ANOMALIES_SQL = """
WITH c AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS dt, count(*) AS n FROM behavior_log
           WHERE event_time IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(x AS DATE) AS dt FROM range((SELECT min(dt) FROM c), (SELECT max(dt) FROM c) + INTERVAL 1 DAY,
                                             INTERVAL 1 DAY) t(x)),
j AS (SELECT d.dt, coalesce(c.n, 0) AS count, row_number() OVER (ORDER BY d.dt) AS i FROM d LEFT JOIN c USING (dt)),
b AS (SELECT *, CASE WHEN i > 7 THEN avg(count) OVER (ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END
                  AS baseline,
             count - lag(count) OVER (ORDER BY dt) AS change FROM j)
SELECT dt, count, baseline, CASE WHEN baseline IS NULL OR baseline = 0 THEN NULL ELSE count / baseline END AS ratio,
       coalesce(CASE WHEN baseline IS NULL OR baseline = 0 THEN NULL
                     ELSE count / baseline < 0.5 OR count / baseline > 2.0 END, false) AS anomaly,
       change
FROM b
"""


def variant_comparison(spark: SparkSession, base_dir: str, control: str = "A") -> DataFrame:
    """Conversion of each experiment arm, with lift over the control arm."""
    ev = _events(spark, base_dir).filter(F.col("user_id").isNotNull())
    arm = F.from_json("props", "exp STRING", {"mode": "PERMISSIVE"}).getField("exp")
    per = ev.groupBy("user_id").agg(
        F.countDistinct(arm).alias("_arms"), F.max(arm).alias("arm"),
        F.max((F.col("type") == "pay").cast("int")).alias("_conv"))
    per = per.filter(F.col("_arms") == 1)
    g = per.groupBy("arm").agg(F.count(F.lit(1)).alias("users"),
                               F.sum(F.coalesce("_conv", F.lit(0))).cast("bigint").alias("converters"))
    g = g.withColumn("rate", ratio(F.col("converters"), F.col("users")))
    # One row per arm: a tiny table.
    base = F.max(F.when(F.col("arm") == control, F.col("rate"))).over(Window.partitionBy(F.lit(1)))
    lift = F.when(F.col("arm") != control, F.try_divide(F.col("rate"), base) - 1.0)
    return g.select("arm", "users", "converters", "rate", lift.alias("lift"))


def above_category_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products priced above the mean price of their category."""
    p = Tables(spark, base_dir).products
    avg = p.groupBy("category").agg(F.avg(F.col("price").cast("double")).alias("_avg"))
    j = p.join(avg, "category")
    return j.filter(F.col("price").cast("double") > F.col("_avg")).select(
        "product_id", "category", "price", F.col("_avg").alias("category_avg"))


ABOVE_CATEGORY_AVERAGE_SQL = """
SELECT product_id, category, price, category_avg FROM (
  SELECT product_id, category, price, avg(price) OVER (PARTITION BY category) AS category_avg FROM products)
WHERE price > category_avg
"""


def user_bucket_sample(spark: SparkSession, base_dir: str, bucket: int = 3, of: int = 10) -> DataFrame:
    """A repeatable hash-bucket sample of users: bucket ``bucket`` of ``of`` on user_id (1-based)."""
    s = Tables(spark, base_dir).shoppers
    return s.filter(F.pmod(F.col("user_id"), F.lit(of)) == bucket - 1)


USER_BUCKET_SAMPLE_SQL = "SELECT * FROM shoppers WHERE ((user_id % 10) + 10) % 10 = 2"


def running_user_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every event of a user: the user's clicks so far, up to and including
    it in time order (ties broken by arrival, type and item)."""
    ev = _timed_user_events(spark, base_dir).select("user_id", "event_time", "server_time", "type", "item_id")
    ev = ev.withColumns({"click": (F.col("type") == "click").cast("long"),
                         "_seq": F.xxhash64("server_time", "type", "item_id")})
    order = [F.col("event_time"), F.col("server_time"), F.col("type"), F.col("item_id").asc_nulls_first(),
             F.col("_seq")]
    out = running_sums_by_key(ev, "user_id", F.date_trunc("day", "event_time"), order, ["click"])
    return out.select("user_id", "event_time", "type", "item_id", F.col("click_so_far").alias("clicks_so_far"))
