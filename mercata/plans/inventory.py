"""Product stock and price lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.columns import utc_date
from mercata.operators.ranking import assign_sequence
from mercata.operators.timeline import accept_while_enough
from mercata.plans.common import latest_orders
from mercata.sources.tables import Tables


def stock_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in time order, each accepted only while its product has enough stock left."""
    t = Tables(spark, base_dir)
    orders = latest_orders(t.order_log, ["product_id", "quantity", "create_time"]).select(
        "order_id", "product_id", "quantity", "create_time")
    stock = t.products.select("product_id", F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)).cast("bigint").alias("_stock"))
    judged = accept_while_enough(orders.join(stock, "product_id", "left"), "product_id", utc_date("create_time"),
                                 ["create_time", "order_id"], "quantity", "_stock")
    return judged.select("order_id", "product_id", "quantity", "accepted", F.col("left").alias("stock_left"))


def premium_product_pages(spark: SparkSession, base_dir: str, page_size: int = 20) -> DataFrame:
    """Products above the mean price of all products, dearest first, in pages.

    The mean is compared as a sum against a product of whole cents, so it isn't rounded."""
    products = Tables(spark, base_dir).products.select("product_id", "product_name", "price")
    mean = products.agg(F.sum("price").alias("_sum"), F.count("price").alias("_n"))
    dear = products.join(F.broadcast(mean), F.col("price") * F.col("_n") > F.col("_sum")).drop("_sum", "_n")
    placed = assign_sequence(dear, [F.col("price").desc(), F.col("product_id").asc()], "position")
    return placed.select("position", F.expr(f"(position - 1) div {page_size} + 1").alias("page"), "product_id", "product_name", "price")


PREMIUM_PRODUCT_PAGES_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY price DESC, product_id) AS position FROM products
           WHERE price * (SELECT count(price) FROM products) > (SELECT sum(price) FROM products))
SELECT position, (position - 1) // 20 + 1 AS page, product_id, product_name, price FROM r
"""
