"""Customer value and settlement: what customers bring in, where they came from, and orders whose money disagrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.columns import SOLD_STATUSES, norm, zero_money
from mercata.operators.timeline import running_max_by_key
from mercata.plans.common import success_payments
from mercata.sources.tables import Tables


def settlement_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose successful payments and order record disagree, with the first kind of break that applies.

    Both tables shrink to one row per order before they meet."""
    t = Tables(spark, base_dir)
    paid = success_payments(t.payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("pay_amount").alias("received"))
    orders = t.order_log.groupBy("order_id").agg(
        F.max(F.coalesce(norm("order_status").isin(*SOLD_STATUSES), F.lit(False))).alias("settled"),
        F.max(F.struct("update_time", "pay_amount")).getField("pay_amount").alias("due"))
    both = paid.join(orders, "order_id", "full").withColumns(
        {"payments": F.coalesce("payments", F.lit(0)), "received": zero_money(F.col("received"))})
    was_paid = F.col("payments") > 0
    kind = (F.when(was_paid & F.col("settled").isNull(), "unknown_order").when(was_paid & ~F.col("settled"), "not_settled")
            .when(F.col("settled") & ~was_paid, "not_paid")
            .when(F.col("settled") & ~F.col("received").eqNullSafe(F.col("due")), "amount"))
    return both.withColumn("break", kind).filter(F.col("break").isNotNull()).select(
        "order_id", "break", "payments", "received", "due",
        (F.col("received") - zero_money(F.col("due"))).cast("decimal(27,2)").alias("difference"))


SETTLEMENT_BREAKS_SQL = """
WITH p AS (SELECT order_id, count(*) AS n, sum(pay_amount) AS received FROM payments WHERE lower(trim(status)) = 'success' GROUP BY 1),
o AS (SELECT order_id, coalesce(bool_or(lower(trim(order_status)) IN ('paid', 'shipped', 'completed')), false) AS settled FROM order_log GROUP BY 1),
l AS (SELECT DISTINCT ON (order_id) order_id, pay_amount AS due FROM order_log ORDER BY order_id, update_time DESC, pay_amount DESC NULLS LAST),
j AS (SELECT order_id, coalesce(n, 0) AS payments, coalesce(received, 0) AS received, due, settled
      FROM p FULL JOIN (o JOIN l USING (order_id)) USING (order_id)),
k AS (SELECT *, CASE WHEN payments > 0 AND settled IS NULL THEN 'unknown_order' WHEN payments > 0 AND NOT settled THEN 'not_settled'
                     WHEN settled AND payments = 0 THEN 'not_paid' WHEN settled AND received IS DISTINCT FROM due THEN 'amount' END AS kind
      FROM j)
SELECT order_id, kind AS "break", payments, received, due, received - coalesce(due, 0) AS difference FROM k WHERE kind IS NOT NULL
"""


def traffic_source(referrer: str) -> Column:
    """The host of a link, or the name before its parameters; ``none`` when nothing is left."""
    ref = F.col(referrer)
    host = F.regexp_extract(F.expr(f"substring({referrer}, instr({referrer}, '://') + 3)"), "^[^/?#]*", 0)
    name = norm(F.when(ref.contains("://"), host).otherwise(F.substring_index(ref, "?", 1)))
    return F.when(name != "", name).otherwise("none")


def traffic_source_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and revenue credited to the source that first brought the customer, and to the one that did so last.

    The first touch is the same for all of a customer's payments.  The last one is
    a running maximum over touches and payments in order of time, held per customer and
    day, so a very active customer is spread over many tasks."""
    t = Tables(spark, base_dir)
    touches = t.behavior_log.filter("user_id IS NOT NULL AND event_time IS NOT NULL").groupBy(
        "user_id", F.col("event_time").alias("at")).agg(F.min(traffic_source("referrer")).alias("source"))
    touch = F.struct("at", "source")
    paid = success_payments(t.payments).select("user_id", F.col("pay_time").alias("at"), "pay_amount")
    line = touches.select("user_id", "at", F.lit(None).cast("decimal(16,2)").alias("pay_amount"), touch.alias("touch")).unionByName(
        paid, allowMissingColumns=True).withColumn("_paid", F.col("pay_amount").isNotNull())
    last = running_max_by_key(line, "user_id", F.to_date("at"), [F.col("at"), F.col("_paid")], "touch", "last").filter("_paid")
    first = touches.groupBy("user_id").agg(F.min(touch).alias("first"))
    # A payment without an earlier touch has no last one, and then its first one came later.
    known = F.col("last").isNotNull()
    credits = last.join(first, "user_id", "left").select("pay_amount", F.explode(F.array(
        F.struct(F.when(known, F.col("first.source")).otherwise("none").alias("source"), F.lit(True).alias("first")),
        F.struct(F.when(known, F.col("last.source")).otherwise("none").alias("source"), F.lit(False).alias("first")))).alias("c"))
    is_first = F.col("c.first")
    return credits.groupBy("c.source").agg(
        F.count_if(is_first).alias("first_payments"), zero_money(F.sum(F.when(is_first, F.col("pay_amount")))).alias("first_revenue"),
        F.count_if(~is_first).alias("last_payments"), zero_money(F.sum(F.when(~is_first, F.col("pay_amount")))).alias("last_revenue"))


TRAFFIC_SOURCE_REVENUE_SQL = """
WITH b AS (SELECT user_id, event_time AS seen, coalesce(nullif(lower(trim(CASE WHEN contains(referrer, '://')
             THEN regexp_extract(substr(referrer, instr(referrer, '://') + 3), '^[^/?#]*') ELSE split_part(referrer, '?', 1) END)), ''), 'none') AS source
           FROM behavior_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT payment_id, user_id, pay_time, pay_amount FROM payments WHERE lower(trim(status)) = 'success'),
j AS (SELECT payment_id, pay_amount, source, row_number() OVER (PARTITION BY payment_id ORDER BY seen, source) AS f,
             row_number() OVER (PARTITION BY payment_id ORDER BY seen DESC, source) AS l
      FROM p LEFT JOIN b ON b.user_id = p.user_id AND seen <= pay_time),
c AS (SELECT coalesce(source, 'none') AS source, pay_amount, true AS first FROM j WHERE f = 1
      UNION ALL SELECT coalesce(source, 'none'), pay_amount, false FROM j WHERE l = 1)
SELECT source, count(*) FILTER (first) AS first_payments, coalesce(sum(pay_amount) FILTER (first), 0) AS first_revenue,
       count(*) FILTER (NOT first) AS last_payments, coalesce(sum(pay_amount) FILTER (NOT first), 0) AS last_revenue
FROM c GROUP BY source
"""


def cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payers and revenue of each registration month in every month since, with revenue per registered user so far."""
    t = Tables(spark, base_dir)
    number = F.year("_m") * 12 + F.month("_m")
    users = t.shoppers.select("user_id", F.trunc("register_time", "month").alias("_m")).select(
        "user_id", F.col("_m").alias("cohort_month"), number.alias("_from"))
    paid = success_payments(t.payments).select("user_id", "pay_amount", F.to_date("pay_time").alias("_m")).select(
        "user_id", "pay_amount", number.alias("_at")).groupBy("user_id", "_at").agg(F.sum("pay_amount").alias("paid"))
    newest = paid.agg(F.max("_at")).first()[0] or 0
    monthly = users.join(paid, "user_id").groupBy(
        "cohort_month", F.greatest(F.lit(0), F.col("_at") - F.col("_from")).alias("month_no"), "user_id").agg(
        F.sum("paid").alias("paid")).groupBy("cohort_month", "month_no").agg(
        F.count(F.lit(1)).alias("payers"), F.sum("paid").alias("revenue"))
    grid = users.groupBy("cohort_month", "_from").agg(F.count(F.lit(1)).alias("users")).select(
        "cohort_month", "users", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.lit(newest) - F.col("_from")))).alias("month_no"))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("month_no"))
    return grid.join(monthly, ["cohort_month", "month_no"], "left").withColumn("revenue", zero_money(F.col("revenue"))).select(
        "cohort_month", "month_no", "users", F.coalesce("payers", F.lit(0)).alias("payers"), "revenue",
        (so_far.cast("double") / F.col("users")).alias("revenue_per_user"))


COHORT_REVENUE_SQL = """
WITH u AS (SELECT user_id, CAST(date_trunc('month', register_time) AS DATE) AS m FROM shoppers),
p AS (SELECT user_id, pay_amount, CAST(date_trunc('month', pay_time) AS DATE) AS pm FROM payments WHERE lower(trim(status)) = 'success'),
c AS (SELECT m, count(*) AS users FROM u GROUP BY m),
g AS (SELECT m, users, unnest(range(greatest(0, date_diff('month', m, (SELECT max(pm) FROM p))) + 1)) AS k FROM c),
r AS (SELECT m, greatest(0, date_diff('month', m, pm)) AS k, count(DISTINCT user_id) AS payers, sum(pay_amount) AS revenue
      FROM u JOIN p USING (user_id) GROUP BY 1, 2)
SELECT m AS cohort_month, k AS month_no, users, coalesce(payers, 0) AS payers, coalesce(revenue, 0) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY m ORDER BY k) AS DOUBLE) / users AS revenue_per_user
FROM g LEFT JOIN r USING (m, k)
"""


def customer_360(spark: SparkSession, base_dir: str, enough: int = 2) -> DataFrame:
    """One row per customer: account, spend, products bought, categories with ``enough`` paid orders, and links both ways."""
    t = Tables(spark, base_dir)
    paid = success_payments(t.payments).select("user_id", "order_id", "pay_amount")
    spend = paid.groupBy("user_id").agg(F.sum("pay_amount").alias("spent"))
    bought = paid.select("user_id", "order_id").distinct().join(
        t.order_log.select("order_id", "product_id").distinct(), "order_id").filter("product_id IS NOT NULL")
    products = bought.groupBy("user_id").agg(F.collect_set("product_id").alias("products"))
    interests = bought.join(t.products.select("product_id", "category").filter("category IS NOT NULL"), "product_id").select(
        "user_id", "category", "order_id").distinct().groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= enough).groupBy("user_id").agg(F.collect_set("category").alias("interests"))
    links = t.follows.filter(norm("relation") == "follows").select("src_user", "dst_user").distinct()
    following = links.groupBy(F.col("src_user").alias("user_id")).agg(F.collect_set("dst_user").alias("following"))
    followers = links.groupBy(F.col("dst_user").alias("user_id")).agg(F.collect_set("src_user").alias("followers"))
    out = t.shoppers.select("user_id", "vip_level", "city")
    for part in (spend, products, interests, following, followers):
        out = out.join(part, "user_id", "left")
    return out.select("user_id", "vip_level", "city", zero_money(F.col("spent")).alias("total_spent"), *[
        F.sort_array(F.coalesce(F.col(c), F.array().cast(out.schema[c].dataType))).alias(c)
        for c in ("products", "interests", "following", "followers")])


CUSTOMER_360_SQL = """
WITH p AS (SELECT user_id, order_id, pay_amount FROM payments WHERE lower(trim(status)) = 'success'),
b AS (SELECT DISTINCT p.user_id, order_id, product_id, category FROM p JOIN order_log USING (order_id) LEFT JOIN products USING (product_id)),
i AS (SELECT user_id, category FROM b WHERE category IS NOT NULL GROUP BY ALL HAVING count(DISTINCT order_id) >= 2),
f AS (SELECT DISTINCT src_user, dst_user FROM follows WHERE lower(trim(relation)) = 'follows')
SELECT user_id, vip_level, city, coalesce((SELECT sum(pay_amount) FROM p WHERE p.user_id = s.user_id), 0) AS total_spent,
       coalesce((SELECT list(DISTINCT product_id ORDER BY product_id) FROM b WHERE b.user_id = s.user_id AND product_id IS NOT NULL), []) AS products,
       coalesce((SELECT list(category ORDER BY category) FROM i WHERE i.user_id = s.user_id), []) AS interests,
       coalesce((SELECT list(dst_user ORDER BY dst_user) FROM f WHERE src_user = s.user_id), []) AS following,
       coalesce((SELECT list(src_user ORDER BY src_user) FROM f WHERE dst_user = s.user_id), []) AS followers
FROM shoppers s
"""
