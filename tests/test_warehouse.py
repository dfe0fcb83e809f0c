"""Warehouse models against their SQL statements over the same tables."""

from __future__ import annotations

import pytest

from mercata.plans import warehouse as w
from tests.conftest import assert_same_rows

CASES = [
    (w.orders_medallion_daily, w.GOLD_DAILY_SQL),
    (w.order_facts, w.ORDER_FACTS_SQL),
    (w.behavior_detail, w.BEHAVIOR_DETAIL_SQL),
    (w.payment_detail, w.PAYMENT_DETAIL_SQL),
    (w.user_daily, w.USER_DAILY_SQL),
    (w.trade_daily, w.TRADE_DAILY_SQL),
    (w.product_ranking, w.PRODUCT_RANKING_SQL),
    (w.customer_summary, w.CUSTOMER_SUMMARY_SQL),
    (w.sales_leaders, w.SALES_LEADERS_SQL),
    (w.sales_grouping_sets, w.SALES_GROUPING_SETS_SQL),
    (w.daily_warehouse_run, w.DAILY_WAREHOUSE_RUN_SQL),
    (w.core_kpis, w.CORE_KPIS_SQL),
    (w.layer_reconcile, w.LAYER_RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def test_medallion_publish_rewrites_only_written_days(spark, small_dir, scratch):
    w.publish_medallion(spark, small_dir, scratch, batch_id="b1")
    gold = spark.read.parquet(f"{scratch}/gold")
    first = sorted(gold.collect())
    w.publish_medallion(spark, small_dir, scratch, batch_id="b2")
    again = sorted(spark.read.parquet(f"{scratch}/gold").collect())
    assert first == again
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert {"_ingested_at", "_source_file", "_batch_id"} <= set(bronze.columns)
    assert bronze.count() == spark.read.parquet(f"{small_dir}/order_log.parquet").count()


def test_channel_gmv_pivot_matches_sql(spark, mid_dir):
    assert_same_rows(w.channel_gmv_pivot(spark, mid_dir), mid_dir, w.CHANNEL_GMV_PIVOT_SQL)


def test_category_reach_within_sketch_error(spark, mid_dir):
    from mercata.plans import rollups

    for r in rollups.category_reach_monthly(spark, mid_dir).collect():
        assert abs(r.users_approx - r.users_exact) <= max(2, 0.05 * r.users_exact)
