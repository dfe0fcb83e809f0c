"""Stock replay, price pages and linked risk against SQL or plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mercata.operators.graph import nearest_paths
from mercata.operators.timeline import accept_while_enough
from mercata.plans import inventory as i
from mercata.plans import network as n
from tests.conftest import assert_same_rows

CASES = [
    (i.premium_product_pages, i.PREMIUM_PRODUCT_PAGES_SQL),
    (n.risk_propagation, n.RISK_PROPAGATION_SQL),
    (n.transfer_velocity_alerts, n.TRANSFER_VELOCITY_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def replay(requests, stock):
    """Requests ``(id, product, amount)`` in order to ``{id: (accepted, left)}``."""
    stock, out = dict(stock), {}
    for number, product, amount in requests:
        fits = product in stock and 1 <= amount <= stock[product]
        if fits:
            stock[product] -= amount
        out[number] = fits, stock.get(product)
    return out


def test_stock_replay_with_a_hot_product(spark):
    rng = random.Random(4)
    stock = {product: rng.choice([0, 1, 20, 300]) for product in range(9)} | {0: 900}
    requests = [(k, rng.choice([0, 0, 0, *range(12)]), rng.choice([-1, 0, 1, 1, 2, 3, 7, 40, 5000])) for k in range(3000)]
    rows = spark.createDataFrame([(*r, stock.get(r[1])) for r in requests], "id INT, product INT, amount INT, stock BIGINT")
    got = accept_while_enough(rows.repartition(7), "product", F.expr("id div 100"), ["id"], "amount", "stock").collect()
    assert {r.id: (r.accepted, r.left) for r in got} == replay(requests, stock) and len(got) == len(requests)


def test_stock_reservations_of_the_orders(spark, mid_dir):
    import duckdb

    orders = duckdb.sql(f"""SELECT order_id, product_id, quantity FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY update_time DESC) AS r FROM '{mid_dir}/order_log.parquet') WHERE r = 1
        ORDER BY create_time, order_id""").fetchall()
    stock = duckdb.sql(f"SELECT product_id, greatest(stock, 0) FROM '{mid_dir}/products.parquet'").fetchall()
    got = i.stock_reservations(spark, mid_dir).collect()
    assert {r.order_id: (r.accepted, r.stock_left) for r in got} == replay(orders, stock)


def test_nearest_paths_take_the_first_of_equal_ways(spark):
    edges = [(9, 2), (2, 5), (9, 1), (1, 5), (5, 6), (6, 7), (7, 8), (3, 5), (4, 4)]
    got = nearest_paths(spark.createDataFrame(edges, "src BIGINT, dst BIGINT"),
                        spark.createDataFrame([(9,), (3,), (9,)], "id BIGINT"), 3).collect()
    assert {r.id: (r.distance, r.path) for r in got} == {
        9: (0, [9]), 3: (0, [3]), 2: (1, [9, 2]), 1: (1, [9, 1]), 5: (1, [3, 5]), 6: (2, [3, 5, 6]), 7: (3, [3, 5, 6, 7])}
