"""Daily operations reports: shipping delays, review quality, shared devices, job health and drift of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.columns import count_where, norm, ratio, utc_date, zero_money
from mercata.plans.common import sold_orders, success_payments
from mercata.sources.tables import Tables

HOUR_MICROS = 3_600_000_000
CONTACT = r"(^|[^0-9])1[3-9][0-9]{9}([^0-9]|$)|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def shipping_sla_breaches(spark: SparkSession, base_dir: str, hours: int = 48) -> DataFrame:
    """Orders not shipped within ``hours`` of payment, per province and day of payment.

    Orders paid so late that their time isn't up at the newest order change are left out.
    """
    t = Tables(spark, base_dir)
    limit = hours * HOUR_MICROS
    newest = t.order_log.agg(F.unix_micros(F.max("update_time"))).first()[0]
    paid = success_payments(t.payments).groupBy("order_id").agg(F.min("pay_time").alias("paid_at")).filter(
        F.unix_micros("paid_at") <= F.lit(newest) - limit)
    orders = t.order_log.groupBy("order_id").agg(
        F.max_by("province_id", "update_time").alias("province_id"),
        F.min(F.when(norm("order_status").isin("shipped", "completed"), F.col("update_time"))).alias("shipped_at"))
    late = F.col("shipped_at").isNull() | (F.unix_micros("shipped_at") - F.unix_micros("paid_at") > limit)
    # One row per city of the country: a table of fixed size.
    return paid.join(orders, "order_id").join(
        F.broadcast(t.provinces.select("province_id", "province")), "province_id", "left").groupBy(
        utc_date("paid_at").alias("dt"), "province").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.count_if(late).alias("breaches")).withColumn(
        "breach_rate", ratio(F.col("breaches"), F.col("paid_orders")))


SHIPPING_SLA_BREACHES_SQL = """
WITH p AS (SELECT order_id, min(pay_time) AS paid_at FROM payments WHERE lower(trim(status)) = 'success' GROUP BY 1),
o AS (SELECT order_id, arg_max(coalesce(province_id, -1), update_time) AS province_id,
             min(update_time) FILTER (lower(trim(order_status)) IN ('shipped', 'completed')) AS shipped_at
      FROM order_log GROUP BY 1),
j AS (SELECT CAST(timezone('UTC', paid_at) AS DATE) AS dt, province,
             shipped_at IS NULL OR shipped_at > paid_at + INTERVAL 48 HOUR AS late
      FROM p JOIN o USING (order_id) LEFT JOIN provinces USING (province_id)
      WHERE paid_at <= (SELECT max(update_time) FROM order_log) - INTERVAL 48 HOUR)
SELECT dt, province, count(*) AS paid_orders, count(*) FILTER (late) AS breaches,
       count(*) FILTER (late) / count(*) AS breach_rate
FROM j GROUP BY dt, province
"""


def review_quality_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: reviews by rating, share with a phone number or email address, and mean helpful votes."""
    r = Tables(spark, base_dir).reviews.select(
        "review_id", "product_id", "rating", "helpful_votes",
        (F.coalesce(F.col("title").rlike(CONTACT), F.lit(False))
         | F.coalesce(F.col("body").rlike(CONTACT), F.lit(False))).alias("contact")).dropDuplicates(["review_id"])
    return r.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *(count_where(F.col("rating") == n).alias(f"rating_{n}") for n in range(1, 6)),
        F.count_if(~F.coalesce(F.col("rating").between(1, 5), F.lit(False))).alias("unrated"),
        F.avg(F.col("contact").cast("double")).alias("contact_share"), F.avg("helpful_votes").alias("mean_votes"))


REVIEW_QUALITY_LABELS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (review_id) *, regexp_matches(coalesce(title, '') || chr(10) || coalesce(body, ''),
    '(^|[^0-9])1[3-9][0-9]{9}([^0-9]|$)|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS contact FROM reviews)
SELECT product_id, count(*) AS reviews, count(*) FILTER (rating = 1) AS rating_1, count(*) FILTER (rating = 2) AS rating_2,
       count(*) FILTER (rating = 3) AS rating_3, count(*) FILTER (rating = 4) AS rating_4,
       count(*) FILTER (rating = 5) AS rating_5,
       count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS unrated,
       avg(CAST(contact AS INT)) AS contact_share, avg(helpful_votes) AS mean_votes
FROM r GROUP BY product_id
"""


def device_sharing_hubs(spark: SparkSession, base_dir: str, above: int = 3) -> DataFrame:
    """Devices that more than ``above`` accounts sign in from, with those accounts' spend and the time of use."""
    t = Tables(spark, base_dir)
    uses = t.logins.filter(F.col("user_id").isNotNull() & F.col("device_id").isNotNull()).groupBy(
        norm("device_id").alias("device_id"), "user_id").agg(
        F.min("login_time").alias("first_use"), F.max("login_time").alias("last_use"))
    hubs = uses.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > above)
    spend = sold_orders(t.order_log, ["user_id", "total_amount"]).groupBy("user_id").agg(
        F.sum("total_amount").alias("_spend"))
    return uses.join(hubs, "device_id", "left_semi").join(spend, "user_id", "left").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("accounts"), zero_money(F.sum("_spend")).alias("spend"),
        F.min("first_use").alias("first_use"), F.max("last_use").alias("last_use"))


DEVICE_SHARING_HUBS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM order_log ORDER BY order_id, update_time DESC),
s AS (SELECT user_id, sum(total_amount) AS spend FROM o
      WHERE lower(trim(order_status)) IN ('paid', 'shipped', 'completed') GROUP BY 1),
u AS (SELECT lower(trim(device_id)) AS device_id, user_id, min(login_time) AS a, max(login_time) AS b FROM logins
      WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2)
SELECT device_id, count(*) AS accounts, CAST(coalesce(sum(spend), 0) AS DECIMAL(26, 2)) AS spend,
       min(a) AS first_use, max(b) AS last_use
FROM u LEFT JOIN s USING (user_id) GROUP BY device_id HAVING count(*) > 3
"""


def job_run_health(spark: SparkSession, base_dir: str, limit_minutes: int = 60) -> DataFrame:
    """Per data job: runs by outcome, run times, share within the time limit, and most failures in a row."""
    kind, at = norm("event_type"), F.col("event_time")
    runs = Tables(spark, base_dir).run_events.groupBy("job", "run_id").agg(
        F.min("event_time").alias("_first"), F.min(F.when(kind == "start", at)).alias("_start"),
        F.min(F.when(kind == "complete", at)).alias("_end"), count_where(kind == "complete").alias("_ok"),
        count_where(kind == "fail").alias("_bad"))
    runs = runs.select(
        "job", "run_id", "_first", (F.col("_ok") > 0).alias("_ok"),
        ((F.col("_ok") == 0) & (F.col("_bad") > 0)).alias("_bad"),
        ((F.unix_micros("_end") - F.unix_micros("_start")) / 1e6).alias("_seconds"))
    in_order = Window.partitionBy("job").orderBy("_first", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumn("_streak", F.count_if("_ok").over(in_order)).withColumn(
        "_fails", F.count_if("_bad").over(Window.partitionBy("job", "_streak")))
    ended = F.count_if(F.col("_ok") | F.col("_bad"))
    return runs.groupBy("job").agg(
        F.count_if("_ok").alias("completed"), F.count_if("_bad").alias("failed"),
        F.count_if(~F.col("_ok") & ~F.col("_bad")).alias("open"), ratio(F.count_if("_ok"), ended).alias("success_rate"),
        F.avg("_seconds").alias("mean_seconds"), F.percentile("_seconds", 0.95).alias("p95_seconds"),
        ratio(count_where(F.col("_seconds") <= 60 * limit_minutes), ended).alias("sla_rate"),
        F.max("_fails").alias("fail_streak"), (F.max("_fails") >= 2).alias("alert"))


JOB_RUN_HEALTH_SQL = """
WITH e AS (SELECT *, lower(trim(event_type)) AS kind FROM run_events),
r AS (SELECT job, run_id, min(event_time) AS t0, coalesce(bool_or(kind = 'complete'), false) AS ok,
             coalesce(bool_or(kind = 'fail'), false) AND NOT coalesce(bool_or(kind = 'complete'), false) AS bad,
             (epoch_us(min(event_time) FILTER (kind = 'complete')) - epoch_us(min(event_time) FILTER (kind = 'start'))) / 1e6
               AS s
      FROM e GROUP BY 1, 2),
w AS (SELECT job, bad, row_number() OVER (PARTITION BY job ORDER BY t0, run_id)
                       - row_number() OVER (PARTITION BY job, bad ORDER BY t0, run_id) AS island FROM r WHERE ok OR bad),
f AS (SELECT job, max(n) AS n FROM (SELECT job, count(*) AS n FROM w WHERE bad GROUP BY job, island) GROUP BY job)
SELECT job, count(*) FILTER (ok) AS completed, count(*) FILTER (bad) AS failed,
       count(*) FILTER (NOT ok AND NOT bad) AS open,
       count(*) FILTER (ok) / nullif(count(*) FILTER (ok OR bad), 0) AS success_rate, avg(s) AS mean_seconds,
       quantile_cont(s, 0.95) AS p95_seconds,
       count(*) FILTER (s <= 3600) / nullif(count(*) FILTER (ok OR bad), 0) AS sla_rate,
       coalesce(max(f.n), 0) AS fail_streak, coalesce(max(f.n), 0) >= 2 AS alert
FROM r LEFT JOIN f USING (job) GROUP BY job
"""


def windowed_medians(values: DataFrame, days: DataFrame) -> DataFrame:
    """Exact medians of ``values(dt, value, n)`` over ranges of days: ``days(group, dt)`` lists each group's.

    Counts of whole units first tell which unit holds the middle of a group; only
    values of that unit are then looked at one by one.  Returns ``(group, median)``."""
    unit = F.floor("value").alias("unit")
    line = Window.partitionBy("group").orderBy("unit")
    units = values.groupBy("dt", unit).agg(F.sum("n").alias("n")).join(days, "dt").groupBy("group", "unit").agg(
        F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(line)).withColumn("all", F.sum("n").over(Window.partitionBy("group")))
    low, high = F.expr("(`all` + 1) div 2"), F.expr("`all` div 2 + 1")
    middle = units.filter((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).select(
        "group", "unit", "all", (F.col("upto") - F.col("n")).alias("below"))
    fine = middle.join(days, "group").join(values.select("dt", unit, "value", "n"), ["dt", "unit"]).groupBy(
        "group", "unit", "all", "below", "value").agg(F.sum("n").alias("n")).withColumn(
        "upto", F.col("below") + F.sum("n").over(Window.partitionBy("group", "unit").orderBy("value")))
    ends = [F.min(F.when(F.col("upto") >= rank, F.col("value"))) for rank in (low, high)]
    return fine.groupBy("group").agg(((ends[0] + ends[1]) / 2).cast("decimal(18,3)").alias("median"))


def payment_drift(spark: SparkSession, base_dir: str, before: int = 29) -> DataFrame:
    """Each day's payments against those of the ``before`` days before it: median amount, missing cities and new types."""
    paid = Tables(spark, base_dir).payments.select(utc_date("pay_time").alias("dt"), "pay_amount", "pay_city", "pay_type")
    daily = paid.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("pay_city").isNull()).alias("gaps"),
                                   F.collect_set("pay_type").alias("types"))
    # A day belongs to its own group and to the baselines of the days after it.
    days = daily.select(F.col("dt").alias("day"), F.explode(F.sequence(F.lit(0), F.lit(before))).alias("_back")).select(
        F.struct("day", (F.col("_back") > 0).alias("base")).alias("group"), F.expr("date_sub(day, _back)").alias("dt"))
    values = paid.groupBy("dt", F.col("pay_amount").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    groups = days.join(daily, "dt").groupBy("group").agg(
        ratio(F.sum("gaps"), F.sum("rows")).alias("rate"), F.array_distinct(F.flatten(F.collect_list("types"))).alias("types"))
    both = groups.join(windowed_medians(values, days), "group").select("group.*", "rate", "types", "median")
    base = both.filter("base").select("day", *[F.col(c).alias(f"base_{c}") for c in ("rate", "types", "median")])
    shifted = F.abs(F.col("median") - F.col("base_median")) * 2 > F.abs("base_median")
    return both.filter("NOT base").join(base, "day", "left").select(
        F.col("day").alias("dt"), "median", "base_median", F.when(F.col("base_median") != 0, shifted).alias("shifted"),
        F.col("rate").alias("null_city_rate"), F.col("base_rate").alias("base_null_city_rate"),
        F.sort_array(F.array_except("types", "base_types")).alias("new_pay_types"))


PAYMENT_DRIFT_SQL = """
WITH p AS (SELECT CAST(timezone('UTC', pay_time) AS DATE) AS dt, CAST(pay_amount AS DECIMAL(18,3)) AS amount, pay_city, pay_type FROM payments),
d AS (SELECT dt, median(amount) AS m, avg(CAST(pay_city IS NULL AS INT)) AS r, list(DISTINCT pay_type) AS t FROM p GROUP BY dt),
b AS (SELECT d.dt, median(amount) AS bm, avg(CAST(pay_city IS NULL AS INT)) AS br, list(DISTINCT pay_type) AS bt
      FROM d JOIN p ON p.dt BETWEEN d.dt - 29 AND d.dt - 1 GROUP BY d.dt)
SELECT dt, m AS median, bm AS base_median, CASE WHEN bm <> 0 THEN abs(m - bm) * 2 > abs(bm) END AS shifted, r AS null_city_rate,
       br AS base_null_city_rate, CASE WHEN bt IS NOT NULL THEN list_sort(list_filter(t, lambda x: NOT list_contains(bt, x))) END AS new_pay_types
FROM d LEFT JOIN b USING (dt)
"""
