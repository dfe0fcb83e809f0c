"""Layered warehouse models over the order extract, payments and click log.

Each job is a function of ``(spark, base_dir)`` returning a lazy DataFrame; the
transforms underneath take DataFrames so they can run on any input, batch or
micro-batch.  ``*_SQL`` constants state the same result in plain SQL over the
raw tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.columns import (
    count_where, date_lit, norm, ratio, utc_date, zero_money,
)
from mercata.operators.ranking import assign_sequence, top_k
from mercata.plans.common import latest_orders, sold_orders, success_payments, typed_events
from mercata.sources.tables import Tables

# Latest state of every order, as SQL (shared by the oracles below).
LATEST_ORDERS_SQL = """
SELECT * FROM order_log
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1
"""

# --------------------------------------------------------------------------- medallion


def bronze(order_log: DataFrame, batch_id: str, ingested_at=None) -> DataFrame:
    """Raw rows plus ingestion time, source file and batch id."""
    at = F.lit(str(ingested_at)).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    return order_log.withColumns({
        "_ingested_at": at,
        "_source_file": F.col("_metadata.file_path"),
        "_batch_id": F.lit(batch_id),
    })


SILVER_COLUMNS = ["user_id", "quantity", "order_status", "total_amount", "create_time"]


def silver_orders(order_log: DataFrame, cols=None) -> DataFrame:
    """Latest state per order, without null users or non-positive quantities;
    status normalised with 'unknown' read as 'pending'; amount = total_amount.
    ``cols`` narrows the carried columns (all by default)."""
    latest = latest_orders(order_log, cols)
    status = norm("order_status")
    return (latest.filter(F.col("user_id").isNotNull() & (F.col("quantity") > 0))
            .withColumn("status", F.when(status == "unknown", "pending").otherwise(status))
            .withColumn("amount", F.col("total_amount")))


def gold_daily(silver: DataFrame) -> DataFrame:
    """Per create date: orders, buyers, GMV, mean and max order, completions."""
    g = silver.groupBy(utc_date("create_time").alias("dt")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("user_id").alias("buyers"),
        F.sum("amount").alias("gmv"),
        F.max("amount").alias("max_order"),
        count_where(F.col("status") == "completed").alias("completed"),
    )
    return g.select(
        "dt", "orders", "buyers", F.col("gmv").cast("decimal(26,2)").alias("gmv"),
        ratio(F.col("gmv"), F.col("orders")).alias("avg_order"),
        F.col("max_order").cast("decimal(16,2)").alias("max_order"),
        "completed",
        ratio(F.col("completed"), F.col("orders")).alias("completion_rate"),
        ratio(F.col("gmv"), F.col("buyers")).alias("revenue_per_buyer"),
    )


def orders_medallion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold layer of the order medallion: daily orders, buyers, GMV and rates."""
    return gold_daily(silver_orders(Tables(spark, base_dir).order_log, SILVER_COLUMNS))


def publish_medallion(spark: SparkSession, base_dir: str, out_dir: str, batch_id: str) -> None:
    """Write bronze, silver and gold.  Gold is partitioned by dt and a rerun
    overwrites only the days it writes (dynamic partition overwrite)."""
    raw = Tables(spark, base_dir).order_log
    bronze(raw, batch_id).write.mode("overwrite").parquet(f"{out_dir}/bronze")
    silver = silver_orders(spark.read.parquet(f"{out_dir}/bronze").drop("_ingested_at", "_source_file", "_batch_id"))
    silver.write.mode("overwrite").parquet(f"{out_dir}/silver")
    gold = gold_daily(spark.read.parquet(f"{out_dir}/silver"))
    with_dynamic_overwrite(spark, lambda: gold.write.mode("overwrite").partitionBy("dt").parquet(f"{out_dir}/gold"))


def with_dynamic_overwrite(spark: SparkSession, write) -> None:
    """Run ``write`` with partition overwrite limited to the partitions written."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        write()
    finally:
        spark.conf.set(key, before)


GOLD_DAILY_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
silver AS (
  SELECT *, CASE WHEN lower(trim(order_status)) = 'unknown' THEN 'pending'
                 ELSE lower(trim(order_status)) END AS status
  FROM latest WHERE user_id IS NOT NULL AND quantity > 0)
SELECT CAST(timezone('UTC', create_time) AS DATE) AS dt,
       count(*) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(sum(total_amount) AS DECIMAL(26,2)) AS gmv,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order,
       max(total_amount) AS max_order,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       (count(*) FILTER (WHERE status = 'completed'))::DOUBLE / count(*) AS completion_rate,
       CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT user_id) AS revenue_per_buyer
FROM silver GROUP BY 1
"""

# --------------------------------------------------------------------------- detail layer


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide order fact: latest state with user, product and region attributes."""
    t = Tables(spark, base_dir)
    latest = latest_orders(t.order_log, ["user_id", "product_id", "province_id", "order_status", "channel",
                                         "quantity", "total_amount", "discount_amount", "create_time"])
    first_pay = (success_payments(t.payments).groupBy("order_id")
                 .agg(F.min("pay_time").alias("first_pay_time")))
    users = t.shoppers.select("user_id", "username", "vip_level")
    products = t.products.select("product_id", "product_name", "category")
    provinces = F.broadcast(t.provinces.select("province_id", "province", "city"))  # fixed 60 rows
    f = (latest.join(first_pay, "order_id", "left")
         .join(users, "user_id", "left")
         .join(products, "product_id", "left")
         .join(provinces, "province_id", "left"))
    net = (F.col("total_amount") - F.col("discount_amount"))
    return f.select(
        "order_id", "user_id", "username", "vip_level", "product_id", "product_name", "category",
        "province", "city",
        norm("order_status").alias("status"), norm("channel").alias("channel"),
        "quantity", "total_amount", "discount_amount", net.alias("net_amount"), "create_time",
        "first_pay_time",
        F.floor((F.unix_micros("first_pay_time") - F.unix_micros("create_time")) / F.lit(60_000_000))
        .cast("bigint").alias("minutes_to_pay"),
        (net > 1000).alias("high_value"),
    )


ORDER_FACTS_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
fp AS (SELECT order_id, min(pay_time) AS first_pay_time FROM payments
       WHERE lower(trim(status)) = 'success' GROUP BY order_id)
SELECT l.order_id, l.user_id, s.username, s.vip_level, l.product_id, p.product_name, p.category,
       r.province, r.city, lower(trim(l.order_status)) AS status, lower(trim(l.channel)) AS channel,
       l.quantity, l.total_amount, l.discount_amount,
       CAST(l.total_amount - l.discount_amount AS DECIMAL(17,2)) AS net_amount, l.create_time,
       fp.first_pay_time,
       CAST(floor((epoch_us(fp.first_pay_time) - epoch_us(l.create_time)) / 60000000.0) AS BIGINT) AS minutes_to_pay,
       (l.total_amount - l.discount_amount) > 1000 AS high_value
FROM latest l LEFT JOIN fp USING (order_id)
LEFT JOIN shoppers s ON s.user_id = l.user_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN provinces r ON r.province_id = l.province_id
"""


def behavior_detail_of(events: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    ev = events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    prod = products.select(F.col("product_id").alias("item_id"), "category_id",
                           F.col("category").alias("category_name"), "brand")
    users = shoppers.select("user_id", F.col("city").alias("user_city"))
    d = ev.drop("category_id", "city").join(prod, "item_id", "left").join(users, "user_id", "left")
    return d.select(
        "user_id", "item_id", norm("event_type").alias("behavior_type"), "category_id", "category_name", "brand",
        "event_time", "session_id", F.col("device_type").alias("platform"), F.col("user_city").alias("city"),
        utc_date("event_time").alias("dt"),
    )


def behavior_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean click events with product and user attributes; written by day."""
    t = Tables(spark, base_dir)
    return behavior_detail_of(t.behavior_log, t.products, t.shoppers)


def publish_behavior_detail(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    detail = behavior_detail(spark, base_dir)
    with_dynamic_overwrite(spark, lambda: detail.repartition("dt").write.mode("overwrite")
                           .partitionBy("dt").parquet(out_dir))


BEHAVIOR_DETAIL_SQL = """
SELECT b.user_id, b.item_id, lower(trim(b.event_type)) AS behavior_type, p.category_id,
       p.category AS category_name, p.brand, b.event_time, b.session_id, b.device_type AS platform,
       s.city, CAST(timezone('UTC', b.event_time) AS DATE) AS dt
FROM behavior_log b
LEFT JOIN products p ON p.product_id = b.item_id
LEFT JOIN shoppers s ON s.user_id = b.user_id
WHERE b.user_id IS NOT NULL AND b.event_time IS NOT NULL
"""


def payment_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful payments with their order's product and region, any order day."""
    t = Tables(spark, base_dir)
    orders = latest_orders(t.order_log, ["product_id", "province_id", "create_time"]).select(
        "order_id", "product_id", "province_id", F.col("create_time").alias("order_create_time"))
    d = (success_payments(t.payments).join(orders, "order_id", "inner")
         .join(t.products.select("product_id", "category", "brand"), "product_id", "left")
         # provinces is a fixed table of 60 cities: a proven-small broadcast.
         .join(F.broadcast(t.provinces.select("province_id", "province")), "province_id", "left"))
    return d.select("payment_id", "order_id", "user_id", "pay_amount", "pay_type", "pay_time",
                    utc_date("pay_time").alias("dt"), "product_id", "order_create_time", "category", "brand",
                    "province")


PAYMENT_DETAIL_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL})
SELECT p.payment_id, p.order_id, p.user_id, p.pay_amount, p.pay_type, p.pay_time,
       CAST(timezone('UTC', p.pay_time) AS DATE) AS dt, l.product_id, l.create_time AS order_create_time,
       pr.category, pr.brand, r.province
FROM payments p JOIN latest l ON l.order_id = p.order_id
LEFT JOIN products pr ON pr.product_id = l.product_id
LEFT JOIN provinces r ON r.province_id = l.province_id
WHERE lower(trim(p.status)) = 'success'
"""

# --------------------------------------------------------------------------- summaries


def user_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and user: page views, carts, favourites, buys, sessions, items, categories."""
    t = Tables(spark, base_dir)
    ev = typed_events(t.behavior_log).filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    g = ev.groupBy(utc_date("event_time").alias("dt"), "user_id").agg(
        count_where(F.col("type") == "pv").alias("pv"),
        count_where(F.col("type") == "cart").alias("cart"),
        count_where(F.col("type") == "fav").alias("fav"),
        count_where(F.col("type") == "pay").alias("buy"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("item_id").alias("items"),
        F.countDistinct("category_id").alias("categories"),
    )
    g = g.join(t.shoppers.select("user_id", "city"), "user_id", "left")
    return g.select("dt", "user_id", "city", "pv", "cart", "fav", "buy", "sessions", "items", "categories")


USER_DAILY_SQL = """
SELECT CAST(timezone('UTC', b.event_time) AS DATE) AS dt, b.user_id, any_value(s.city) AS city,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'pv') AS pv,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS cart,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'fav') AS fav,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'pay') AS buy,
       count(DISTINCT session_id) AS sessions, count(DISTINCT item_id) AS items,
       count(DISTINCT b.category_id) AS categories
FROM behavior_log b LEFT JOIN shoppers s ON s.user_id = b.user_id
WHERE b.user_id IS NOT NULL AND b.event_time IS NOT NULL
GROUP BY 1, 2
"""


def trade_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pay date, category and province: orders, payments, amount, payers."""
    t = Tables(spark, base_dir)
    orders = latest_orders(t.order_log, ["product_id", "province_id"]).select("order_id", "product_id",
                                                                              "province_id")
    p = (success_payments(t.payments).join(orders, "order_id", "inner")
         .join(t.products.select("product_id", "category"), "product_id", "left")
         # provinces is a fixed table of 60 cities: a proven-small broadcast.
         .join(F.broadcast(t.provinces.select("province_id", "province")), "province_id", "left"))
    g = p.groupBy(utc_date("pay_time").alias("dt"), "category", "province").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("pay_amount").alias("amount"),
        F.countDistinct("user_id").alias("payers"),
    )
    return g.select("dt", "category", "province", "orders", "payments",
                    F.col("amount").cast("decimal(26,2)").alias("amount"),
                    ratio(F.col("amount"), F.col("payments")).alias("avg_amount"), "payers")


TRADE_DAILY_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL})
SELECT CAST(timezone('UTC', p.pay_time) AS DATE) AS dt, pr.category, r.province,
       count(DISTINCT p.order_id) AS orders, count(*) AS payments,
       CAST(sum(p.pay_amount) AS DECIMAL(26,2)) AS amount,
       CAST(sum(p.pay_amount) AS DOUBLE) / count(*) AS avg_amount,
       count(DISTINCT p.user_id) AS payers
FROM payments p JOIN latest l ON l.order_id = p.order_id
LEFT JOIN products pr ON pr.product_id = l.product_id
LEFT JOIN provinces r ON r.province_id = l.province_id
WHERE lower(trim(p.status)) = 'success'
GROUP BY 1, 2, 3
"""


def product_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with paid revenue, views, cart and buy rates and its revenue rank."""
    t = Tables(spark, base_dir)
    orders = latest_orders(t.order_log, ["product_id"]).select("order_id", "product_id")
    sales = (success_payments(t.payments).join(orders, "order_id", "inner").groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("pay_amount").alias("revenue")))
    ev = typed_events(t.behavior_log).filter(F.col("item_id").isNotNull())
    views = ev.groupBy(F.col("item_id").alias("product_id")).agg(
        count_where(F.col("type") == "pv").alias("pv"),
        count_where(F.col("type") == "cart").alias("carts"),
        count_where(F.col("type") == "pay").alias("buys"),
    )
    p = (t.products.select("product_id", "product_name", "category")
         .join(sales, "product_id", "left").join(views, "product_id", "left"))
    p = p.select(
        "product_id", "product_name", "category",
        F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"),
        zero_money(F.col("revenue")).alias("revenue"),
        F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv"),
        F.coalesce("carts", F.lit(0)).cast("bigint").alias("carts"),
        F.coalesce("buys", F.lit(0)).cast("bigint").alias("buys"),
    )
    p = p.withColumns({
        "cart_rate": F.coalesce(ratio(F.col("carts"), F.col("pv")), F.lit(0.0)),
        "buy_rate": F.coalesce(ratio(F.col("buys"), F.col("pv")), F.lit(0.0)),
    })
    ranked = assign_sequence(p, [F.col("revenue").desc(), F.col("product_id").asc()], "revenue_rank")
    return ranked.withColumn("revenue_rank", F.col("revenue_rank").cast("int"))


PRODUCT_RANKING_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
sales AS (SELECT l.product_id, count(*) AS sales_count, sum(p.pay_amount) AS revenue
          FROM payments p JOIN latest l USING (order_id)
          WHERE lower(trim(p.status)) = 'success' GROUP BY 1),
views AS (SELECT item_id AS product_id,
                 count(*) FILTER (WHERE lower(trim(event_type)) = 'pv') AS pv,
                 count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS carts,
                 count(*) FILTER (WHERE lower(trim(event_type)) = 'pay') AS buys
          FROM behavior_log WHERE item_id IS NOT NULL GROUP BY 1),
j AS (SELECT pr.product_id, pr.product_name, pr.category, coalesce(s.sales_count, 0) AS sales_count,
             CAST(coalesce(s.revenue, 0) AS DECIMAL(26,2)) AS revenue, coalesce(v.pv, 0) AS pv,
             coalesce(v.carts, 0) AS carts, coalesce(v.buys, 0) AS buys
      FROM products pr LEFT JOIN sales s USING (product_id) LEFT JOIN views v USING (product_id))
SELECT *, CASE WHEN pv = 0 THEN 0.0 ELSE carts::DOUBLE / pv END AS cart_rate,
       CASE WHEN pv = 0 THEN 0.0 ELSE buys::DOUBLE / pv END AS buy_rate,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS revenue_rank
FROM j
"""


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders by status and channel, spend, mean, first and last order."""
    latest = latest_orders(Tables(spark, base_dir).order_log,
                           ["user_id", "order_status", "channel", "total_amount", "create_time"]) \
        .filter(F.col("user_id").isNotNull())
    st, ch = norm("order_status"), norm("channel")
    g = latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(st == "completed").alias("completed"),
        count_where(st == "cancelled").alias("cancelled"),
        count_where(ch == "app").alias("app_orders"),
        count_where(ch == "web").alias("web_orders"),
        F.sum(F.when(st != "cancelled", F.col("total_amount"))).alias("spend"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order"),
        F.min("create_time").alias("first_order"),
        F.max("create_time").alias("last_order"),
    )
    return g.withColumn("spend", zero_money(F.col("spend"))).select(
        "user_id", "orders", "completed", "cancelled", "app_orders", "web_orders", "spend", "avg_order",
        "first_order", "last_order")


CUSTOMER_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL})
SELECT user_id, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'completed') AS completed,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(trim(channel)) = 'app') AS app_orders,
       count(*) FILTER (WHERE lower(trim(channel)) = 'web') AS web_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE lower(trim(order_status)) <> 'cancelled'), 0) AS DECIMAL(26,2)) AS spend,
       avg(CAST(total_amount AS DOUBLE)) AS avg_order,
       min(create_time) AS first_order, max(create_time) AS last_order
FROM latest WHERE user_id IS NOT NULL GROUP BY user_id
"""


def sales_leaders(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top products by revenue of sold orders."""
    t = Tables(spark, base_dir)
    per = sold_orders(t.order_log, ["product_id", "total_amount"]).groupBy("product_id").agg(
        F.sum("total_amount").cast("decimal(26,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    best = top_k(per, [F.col("revenue").desc(), F.col("product_id").asc()], n)
    return (best.join(t.products.select("product_id", "product_name"), "product_id", "left")
            .select(F.col("rank").cast("int"), "product_id", "product_name", "revenue", "orders"))


SALES_LEADERS_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
per AS (SELECT product_id, CAST(sum(total_amount) AS DECIMAL(26,2)) AS revenue, count(*) AS orders
        FROM latest WHERE lower(trim(order_status)) IN ('paid', 'shipped', 'completed') GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, p.product_name, revenue, orders
FROM r LEFT JOIN products p USING (product_id) WHERE rank <= 10
"""


def sales_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold order amounts by province and category with subtotals and total."""
    t = Tables(spark, base_dir)
    s = (sold_orders(t.order_log, ["province_id", "product_id", "total_amount"])
         .join(F.broadcast(t.provinces.select("province_id", "province")), "province_id", "left")
         .join(t.products.select("product_id", "category"), "product_id", "left"))
    g = s.groupingSets([["province", "category"], ["province"], ["category"], []], "province", "category").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(26,2)").alias("amount"),
    )
    return g.select("grouping_id", "province", "category", "orders", "amount")


SALES_GROUPING_SETS_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
s AS (SELECT r.province, p.category, l.total_amount FROM latest l
      LEFT JOIN provinces r ON r.province_id = l.province_id
      LEFT JOIN products p ON p.product_id = l.product_id
      WHERE lower(trim(l.order_status)) IN ('paid', 'shipped', 'completed'))
SELECT CAST(grouping_id(province, category) AS INTEGER) AS grouping_id, province, category,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26,2)) AS amount
FROM s GROUP BY GROUPING SETS ((province, category), (province), (category), ())
"""

# --------------------------------------------------------------------------- daily report


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar date from start to end inclusive."""
    return spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("dt"))


def daily_report(order_log: DataFrame, payments: DataFrame, behavior_log: DataFrame, shoppers: DataFrame,
                 spine: DataFrame) -> DataFrame:
    """The nightly business report: orders, paid orders, GMV, payers, PV, UV, new users."""
    orders = (order_log.groupBy(utc_date("create_time").alias("dt"))
              .agg(F.countDistinct("order_id").alias("orders")))
    pays = (success_payments(payments).groupBy(utc_date("pay_time").alias("dt"))
            .agg(F.countDistinct("order_id").alias("paid_orders"), F.sum("pay_amount").alias("gmv"),
                 F.countDistinct("user_id").alias("payers")))
    ev = typed_events(behavior_log).filter(F.col("user_id").isNotNull())
    traffic = (ev.groupBy(utc_date("event_time").alias("dt"))
               .agg(count_where(F.col("type") == "pv").alias("pv"), F.countDistinct("user_id").alias("uv")))
    new = shoppers.groupBy(utc_date("register_time").alias("dt")).agg(F.count(F.lit(1)).alias("new_users"))
    r = spine
    for part in (orders, pays, traffic, new):
        r = r.join(part, "dt", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return r.select("dt", z("orders"), z("paid_orders"), zero_money(F.col("gmv")).alias("gmv"), z("payers"),
                    z("pv"), z("uv"), z("new_users"))


def daily_warehouse_run(spark: SparkSession, base_dir: str, start: str = "2024-01-01",
                        end: str = "2024-03-31") -> DataFrame:
    """One report row per date of the run, zeros where nothing happened."""
    t = Tables(spark, base_dir)
    return daily_report(t.order_log, t.payments, t.behavior_log, t.shoppers, date_spine(spark, start, end))


DAILY_WAREHOUSE_RUN_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS dt FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(x)),
o AS (SELECT CAST(timezone('UTC', create_time) AS DATE) AS dt, count(DISTINCT order_id) AS orders
      FROM order_log GROUP BY 1),
p AS (SELECT CAST(timezone('UTC', pay_time) AS DATE) AS dt, count(DISTINCT order_id) AS paid_orders,
             sum(pay_amount) AS gmv, count(DISTINCT user_id) AS payers
      FROM payments WHERE lower(trim(status)) = 'success' GROUP BY 1),
b AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS dt,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'pv') AS pv, count(DISTINCT user_id) AS uv
      FROM behavior_log WHERE user_id IS NOT NULL GROUP BY 1),
n AS (SELECT CAST(timezone('UTC', register_time) AS DATE) AS dt, count(*) AS new_users FROM shoppers GROUP BY 1)
SELECT d.dt, coalesce(orders, 0) AS orders, coalesce(paid_orders, 0) AS paid_orders,
       CAST(coalesce(gmv, 0) AS DECIMAL(26,2)) AS gmv, coalesce(payers, 0) AS payers,
       coalesce(pv, 0) AS pv, coalesce(uv, 0) AS uv, coalesce(new_users, 0) AS new_users
FROM d LEFT JOIN o USING (dt) LEFT JOIN p USING (dt) LEFT JOIN b USING (dt) LEFT JOIN n USING (dt)
"""


def core_kpis(spark: SparkSession, base_dir: str, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """Daily GMV, payers, DAU, viewer-to-buyer share, GMV per payer and new users."""
    t = Tables(spark, base_dir)
    pays = (success_payments(t.payments).groupBy(utc_date("pay_time").alias("dt"))
            .agg(F.sum("pay_amount").alias("gmv"), F.countDistinct("user_id").alias("payers")))
    ev = typed_events(t.behavior_log).filter(F.col("user_id").isNotNull())
    # One row per (day, user) first, so the hot crawler account is combined map-side.
    per_user = ev.groupBy(utc_date("event_time").alias("dt"), "user_id").agg(
        F.max((F.col("type") == "pv").cast("int")).alias("viewed"),
        F.max((F.col("type") == "pay").cast("int")).alias("bought"))
    traffic = per_user.groupBy("dt").agg(
        F.count(F.lit(1)).alias("dau"), F.sum("viewed").alias("viewers"), F.sum("bought").alias("buyers"))
    new = t.shoppers.groupBy(utc_date("register_time").alias("dt")).agg(F.count(F.lit(1)).alias("new_users"))
    r = date_spine(spark, start, end).join(pays, "dt", "left").join(traffic, "dt", "left").join(new, "dt", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return r.select(
        "dt", zero_money(F.col("gmv")).alias("gmv"), z("payers").alias("payers"), z("dau").alias("dau"),
        z("viewers").alias("viewers"), z("buyers").alias("buyers"),
        ratio(z("buyers"), z("viewers")).alias("buyer_rate"),
        ratio(F.col("gmv"), z("payers")).alias("gmv_per_payer"),
        z("new_users").alias("new_users"))


CORE_KPIS_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS dt FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(x)),
p AS (SELECT CAST(timezone('UTC', pay_time) AS DATE) AS dt, sum(pay_amount) AS gmv, count(DISTINCT user_id) AS payers
      FROM payments WHERE lower(trim(status)) = 'success' GROUP BY 1),
b AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS dt, count(DISTINCT user_id) AS dau,
             count(DISTINCT user_id) FILTER (WHERE lower(trim(event_type)) = 'pv') AS viewers,
             count(DISTINCT user_id) FILTER (WHERE lower(trim(event_type)) = 'pay') AS buyers
      FROM behavior_log WHERE user_id IS NOT NULL GROUP BY 1),
n AS (SELECT CAST(timezone('UTC', register_time) AS DATE) AS dt, count(*) AS new_users FROM shoppers GROUP BY 1)
SELECT d.dt, CAST(coalesce(gmv, 0) AS DECIMAL(26,2)) AS gmv, coalesce(payers, 0) AS payers,
       coalesce(dau, 0) AS dau, coalesce(viewers, 0) AS viewers, coalesce(buyers, 0) AS buyers,
       CASE WHEN coalesce(viewers, 0) = 0 THEN NULL ELSE coalesce(buyers, 0)::DOUBLE / viewers END AS buyer_rate,
       CASE WHEN coalesce(payers, 0) = 0 THEN NULL ELSE CAST(gmv AS DOUBLE) / payers END AS gmv_per_payer,
       coalesce(new_users, 0) AS new_users
FROM d LEFT JOIN p USING (dt) LEFT JOIN b USING (dt) LEFT JOIN n USING (dt)
"""


def layer_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful payments against paid order states per day: counts, amounts, ratio."""
    t = Tables(spark, base_dir)
    src = (success_payments(t.payments).groupBy(utc_date("pay_time").alias("dt"))
           .agg(F.countDistinct("order_id").alias("source_count"), F.sum("pay_amount").alias("source_amount")))
    paid_rows = t.order_log.filter(norm("order_status") == "paid")
    # Earliest 'paid' row per order; among equal times a row with an amount first.
    first_paid = paid_rows.groupBy("order_id").agg(
        F.min(F.struct("update_time", F.col("pay_amount").isNull().alias("_no_amount"), "pay_amount")).alias("r"))
    tgt_amount = (first_paid.groupBy(utc_date("r.update_time").alias("_d0")).agg(F.sum("r.pay_amount").alias("a")))
    # Count distinct orders per date of any 'paid' row; amounts from each order's earliest such row.
    tgt_count = (paid_rows.groupBy(utc_date("update_time").alias("dt"))
                 .agg(F.countDistinct("order_id").alias("target_count")))
    tgt = tgt_count.join(tgt_amount.withColumnRenamed("_d0", "dt").withColumnRenamed("a", "target_amount"),
                         "dt", "full")
    j = src.join(tgt, "dt", "full")
    sc = F.coalesce("source_count", F.lit(0)).cast("bigint")
    tc = F.coalesce("target_count", F.lit(0)).cast("bigint")
    r = ratio(tc, sc)
    return j.select("dt", sc.alias("source_count"), tc.alias("target_count"),
                    zero_money(F.col("source_amount")).alias("source_amount"),
                    zero_money(F.col("target_amount")).alias("target_amount"),
                    r.alias("ratio"), F.coalesce((r >= 0.95) & (r <= 1.05), F.lit(False)).alias("passed"))


LAYER_RECONCILE_SQL = """
WITH s AS (SELECT CAST(timezone('UTC', pay_time) AS DATE) AS dt, count(DISTINCT order_id) AS source_count,
                  sum(pay_amount) AS source_amount
           FROM payments WHERE lower(trim(status)) = 'success' GROUP BY 1),
pr AS (SELECT * FROM order_log WHERE lower(trim(order_status)) = 'paid'),
tc AS (SELECT CAST(timezone('UTC', update_time) AS DATE) AS dt, count(DISTINCT order_id) AS target_count
       FROM pr GROUP BY 1),
fa AS (SELECT * FROM pr QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time, pay_amount NULLS LAST) = 1),
ta AS (SELECT CAST(timezone('UTC', update_time) AS DATE) AS dt, sum(pay_amount) AS target_amount FROM fa GROUP BY 1),
t AS (SELECT coalesce(tc.dt, ta.dt) AS dt, target_count, target_amount FROM tc FULL JOIN ta ON tc.dt = ta.dt)
SELECT coalesce(s.dt, t.dt) AS dt, coalesce(source_count, 0) AS source_count,
       coalesce(target_count, 0) AS target_count,
       CAST(coalesce(source_amount, 0) AS DECIMAL(26,2)) AS source_amount,
       CAST(coalesce(target_amount, 0) AS DECIMAL(26,2)) AS target_amount,
       CASE WHEN coalesce(source_count, 0) = 0 THEN NULL ELSE coalesce(target_count, 0)::DOUBLE / source_count END AS ratio,
       coalesce(CASE WHEN coalesce(source_count, 0) = 0 THEN NULL
                ELSE coalesce(target_count, 0)::DOUBLE / source_count BETWEEN 0.95 AND 1.05 END, false) AS passed
FROM s FULL JOIN t ON s.dt = t.dt
"""


# Order channels reported as their own column; other values go to 'other'.
CHANNELS = ("app", "web", "h5", "mini_program")


def channel_gmv_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily GMV of sold orders by create date with one column per channel
    (unlisted or null channels under 'other') and the day's total."""
    s = sold_orders(Tables(spark, base_dir).order_log, ["channel", "total_amount", "create_time"])
    ch = norm("channel")
    s = s.withColumn("_ch", F.when(ch.isin(*CHANNELS), ch).otherwise(F.lit("other")))
    p = s.groupBy(utc_date("create_time").alias("dt")).pivot("_ch", [*CHANNELS, "other"]).agg(
        F.sum("total_amount"))
    cols = [*CHANNELS, "other"]
    out = p.select("dt", *[zero_money(F.col(c)).alias(c) for c in cols])
    total = F.lit(0).cast("decimal(26,2)")
    for c in cols:
        total = total + F.col(c)
    return out.withColumn("total", total.cast("decimal(26,2)"))


CHANNEL_GMV_PIVOT_SQL = f"""
WITH latest AS ({LATEST_ORDERS_SQL}),
s AS (SELECT CAST(timezone('UTC', create_time) AS DATE) AS dt,
             CASE WHEN lower(trim(channel)) IN ('app', 'web', 'h5', 'mini_program') THEN lower(trim(channel))
                  ELSE 'other' END AS ch, total_amount
      FROM latest WHERE lower(trim(order_status)) IN ('paid', 'shipped', 'completed'))
SELECT dt, CAST(coalesce(sum(total_amount) FILTER (WHERE ch = 'app'), 0) AS DECIMAL(26,2)) AS app,
       CAST(coalesce(sum(total_amount) FILTER (WHERE ch = 'web'), 0) AS DECIMAL(26,2)) AS web,
       CAST(coalesce(sum(total_amount) FILTER (WHERE ch = 'h5'), 0) AS DECIMAL(26,2)) AS h5,
       CAST(coalesce(sum(total_amount) FILTER (WHERE ch = 'mini_program'), 0) AS DECIMAL(26,2)) AS mini_program,
       CAST(coalesce(sum(total_amount) FILTER (WHERE ch = 'other'), 0) AS DECIMAL(26,2)) AS other,
       CAST(sum(total_amount) AS DECIMAL(26,2)) AS total
FROM s GROUP BY dt
"""
