"""Behaviour analytics against SQL statements, plus brute-force checks where
SQL would be a second implementation of the same trick."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercata.plans import behavior as b
from tests.conftest import assert_same_rows

CASES = [
    (b.hot_items, b.HOT_ITEMS_SQL),
    (b.realtime_dashboard, b.REALTIME_DASHBOARD_SQL),
    (b.step_conversion, b.STEP_CONVERSION_SQL),
    (b.reach_funnel, b.REACH_FUNNEL_SQL),
    (b.retention_cohorts, b.RETENTION_COHORTS_SQL),
    (b.period_compare, b.PERIOD_COMPARE_SQL),
    (b.daily_active_users, b.DAILY_ACTIVE_USERS_SQL),
    (b.top_session_paths, b.TOP_SESSION_PATHS_SQL),
    (b.sequence_events, b.SEQUENCE_EVENTS_SQL),
    (b.hopping_item_views, b.HOPPING_ITEM_VIEWS_SQL),
    (b.cumulative_day_views, b.CUMULATIVE_DAY_VIEWS_SQL),
    (b.window_top_items, b.WINDOW_TOP_ITEMS_SQL),
    (b.running_item_reach, b.RUNNING_ITEM_REACH_SQL),
    (b.running_user_tiers, b.RUNNING_USER_TIERS_SQL),
    (b.realtime_user_minute_stream, b.REALTIME_USER_MINUTE_SQL),
    (b.user_sessions, b.USER_SESSIONS_SQL),
    (b.adjacent_conversion, b.ADJACENT_CONVERSION_SQL),
    (b.payment_failure_runs, b.PAYMENT_FAILURE_RUNS_SQL),
    (b.rapid_fire_events, b.RAPID_FIRE_EVENTS_SQL),
    (b.sustained_breaches, b.SUSTAINED_BREACHES_SQL),
    (b.review_word_count, b.REVIEW_WORD_COUNT_SQL),
    (b.session_duration_quantiles, b.SESSION_DURATION_QUANTILES_SQL),
    (b.volume_anomalies, b.VOLUME_ANOMALIES_SQL),
    (b.above_category_average, b.ABOVE_CATEGORY_AVERAGE_SQL),
    (b.user_bucket_sample, b.USER_BUCKET_SAMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def _brute_funnel(pdf: pd.DataFrame) -> dict:
    out = {}
    for user, g in pdf.groupby("user_id"):
        g = g.sort_values("t")
        best = 0
        for t0 in g.loc[g.type == "pv", "t"]:
            level, cur = 1, t0
            for step in ("cart", "order", "pay"):
                nxt = g[(g.type == step) & (g.t >= cur) & (g.t <= t0 + 3600)]
                if nxt.empty:
                    break
                cur = nxt.t.min()
                level += 1
            best = max(best, level)
        out[user] = best
    return out


def test_window_funnel_matches_brute_force(spark, small_dir):
    got = {r.user_id: r.level for r in b.window_funnel(spark, small_dir).collect()}
    ev = (spark.read.parquet(f"{small_dir}/behavior_log.parquet")
          .where("user_id IS NOT NULL AND event_time IS NOT NULL")
          .selectExpr("user_id", "unix_micros(event_time) / 1e6 AS t", "lower(trim(event_type)) AS type")
          .toPandas())
    assert got == _brute_funnel(ev)


def test_window_funnel_edges(spark, scratch):
    # Made-up events: chain exactly at the one-hour limit, ties in time, and a bucket edge.
    base = dt.datetime(2024, 1, 1, 5, 30, tzinfo=dt.timezone.utc)
    rows = [
        (1, base, "pv"), (1, base + dt.timedelta(minutes=30), "cart"), (1, base + dt.timedelta(hours=1), "order"),
        (2, base, "pv"), (2, base, "cart"), (2, base, "order"), (2, base, "pay"),
        (3, base, "cart"), (3, base + dt.timedelta(seconds=1), "pv"),
        (4, base, "pv"), (4, base + dt.timedelta(hours=1, seconds=1), "cart"),
    ]
    df = spark.createDataFrame(rows, "user_id BIGINT, event_time TIMESTAMP, event_type STRING")
    df.write.parquet(f"{scratch}/behavior_log.parquet")
    got = {r.user_id: r.level for r in b.window_funnel(spark, scratch).collect()}
    assert got == {1: 3, 2: 4, 3: 1, 4: 1}


def test_approx_daily_uv_within_error(spark, mid_dir):
    got = {r.dt: r.uv_approx for r in b.approx_daily_uv(spark, mid_dir).collect()}
    exact = {r.dt: r.n for r in spark.read.parquet(f"{mid_dir}/behavior_log.parquet")
             .where("user_id IS NOT NULL AND event_time IS NOT NULL")
             .selectExpr("to_date(event_time) AS dt", "user_id")
             .groupBy("dt").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.1 * n


def test_variant_comparison_control_has_no_lift(spark, mid_dir):
    rows = {r.arm: r for r in b.variant_comparison(spark, mid_dir).collect()}
    assert rows["A"].lift is None
    for r in rows.values():
        assert 0 <= r.rate <= 1 and r.converters <= r.users


def test_adjacent_conversion_across_hour_edges(spark, scratch):
    # Made-up events: patterns that cross hour buckets, an empty hour in between,
    # a one-row bucket, an interrupted pattern and ties on time.
    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)
    rows = [
        (1, t(10, 59), "pv", 5), (1, t(11, 0), "cart", 5), (1, t(13, 0), "order", 5),
        (2, t(10, 59), "pv", 6), (2, t(11, 30), "cart", 6), (2, t(12, 0), "fav", 6), (2, t(12, 1), "order", 6),
        (3, t(9, 0), "pv", 7), (3, t(10, 0), "cart", 7), (3, t(11, 0), "order", 8), (3, t(11, 0), "pv", 9),
        (4, t(9, 0), "pv", None), (4, t(9, 0), "cart", None), (4, t(9, 0), "order", None),
    ]
    df = spark.createDataFrame([(u, e, e, ty, i) for u, e, ty, i in rows],
                               "user_id BIGINT, event_time TIMESTAMP, server_time TIMESTAMP, event_type STRING, "
                               "item_id BIGINT")
    df.write.parquet(f"{scratch}/behavior_log.parquet")
    got = sorted((r.user_id, r.item_id) for r in b.adjacent_conversion(spark, scratch).collect())
    # User 4's rows tie on time and order by type name: cart, order, pv - no pattern.
    assert got == [(1, 5), (3, 8)]


def test_running_user_stats_match_whole_timeline_window(spark, mid_dir):
    from pyspark.sql import Window

    got = b.running_user_stats(spark, mid_dir)
    ev = (spark.read.parquet(f"{mid_dir}/behavior_log.parquet").where("user_id IS NOT NULL AND event_time IS NOT NULL")
          .withColumn("type", F.lower(F.trim("event_type"))))
    ev = ev.withColumn("_seq", F.xxhash64("server_time", "type", "item_id"))
    w = Window.partitionBy("user_id").orderBy("event_time", "server_time", "type", F.col("item_id").asc_nulls_first(),
                                              "_seq").rowsBetween(Window.unboundedPreceding, 0)
    exp = ev.select("user_id", "event_time", "type", "item_id",
                    F.sum((F.col("type") == "click").cast("long")).over(w).alias("clicks_so_far"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)
