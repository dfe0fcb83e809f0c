"""Structured Streaming runners.

Each runner takes streaming DataFrames (from ``mercata.sources.tables.
stream_table`` or any other source), a checkpoint folder and output folders,
and returns the started queries.  Transforms are shared with the batch
definitions in ``mercata.plans``; outputs are written through the
exactly-once sinks of ``mercata.streaming.sinks``.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from mercata.functions.columns import norm
from mercata.plans import streams as s
from mercata.plans.behavior import user_minute_summary
from mercata.plans.common import success_payments, typed_events
from mercata.streaming.sinks import PartialAggregates, greatest, least, read_batches, total, write_batch


def _start(df: DataFrame, checkpoint: str, trigger: dict, fn=None, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(**trigger)
    if fn is not None:
        w = w.foreachBatch(fn)
    return w.start()


# --------------------------------------------------------------------------- click clean-up


def run_clickstream_etl(events: DataFrame, products: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Clean, de-duplicate and enrich click events; each micro-batch is written
    to the event table (partitioned by dt) and, from the same cached batch, to
    hourly counts per type.  Repeated rows are dropped with state bounded by a
    25-hour event-time watermark (kept rows are at most 24 hours late)."""
    clean = s.keep_clicks(events).withWatermark("event_time", "25 hours").dropDuplicates(s.CLICK_COLUMNS)
    enriched = s.enrich_clicks(clean, products)

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, f"{out_dir}/events", batch_id, ["dt"])
            counts = batch.groupBy("dt", "hour", "event_type").agg(F.count(F.lit(1)).alias("events"))
            write_batch(counts, f"{out_dir}/hourly_counts", batch_id)
        finally:
            batch.unpersist()

    return _start(enriched, checkpoint, trigger or {"availableNow": True}, fan_out)


def read_clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/events").drop("batch_id")


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_batches(spark, f"{out_dir}/hourly_counts").groupBy("dt", "hour", "event_type")
            .agg(F.sum("events").alias("events")))


# --------------------------------------------------------------------------- per-user minutes

MINUTE_COUNTS = ("pv", "clicks", "carts", "orders", "pays")


def user_minute_table(root: str) -> PartialAggregates:
    return PartialAggregates(root, ["window_start", "window_end", "user_id"], {c: total for c in MINUTE_COUNTS})


def run_user_minutes(events: DataFrame, shoppers: DataFrame, root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Per user and minute event counts.  Every micro-batch adds a partial
    count per (minute, user); late rows land in later partials, so nothing is
    dropped and no aggregation state is kept between batches."""
    table = user_minute_table(root)

    def aggregate(batch: DataFrame) -> DataFrame:
        no_city = shoppers.sparkSession.createDataFrame([], "user_id BIGINT, city STRING")
        return user_minute_summary(typed_events(batch), no_city).drop("city")

    return _start(events, checkpoint, trigger or {"availableNow": True}, table.sink(aggregate))


def read_user_minutes(spark: SparkSession, root: str, shoppers: DataFrame) -> DataFrame:
    """The serving table: merged counts with the user's current city."""
    m = user_minute_table(root).merged(spark)
    m = m.join(shoppers.select("user_id", "city"), "user_id", "left")
    return m.select("window_start", "window_end", "user_id", "city",
                    *[F.col(c).cast("bigint").alias(c) for c in MINUTE_COUNTS])


# --------------------------------------------------------------------------- running reach and tiers


ITEM_REACH_KEYS = ["item_id", "user_id"]


def run_item_reach(events: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running clicks and exact distinct clicking users per product.  Each
    batch adds clicks per (item, user); merging sums them, and the users of an
    item are its distinct non-null user rows."""
    table = PartialAggregates(root, ITEM_REACH_KEYS, {"clicks": total})

    def aggregate(batch: DataFrame) -> DataFrame:
        c = typed_events(batch).filter(F.col("item_id").isNotNull() & (F.col("type") == "click"))
        return c.groupBy(*ITEM_REACH_KEYS).agg(F.count(F.lit(1)).alias("clicks"))

    return _start(events, checkpoint, trigger or {"availableNow": True}, table.sink(aggregate))


def read_item_reach(spark: SparkSession, root: str) -> DataFrame:
    m = PartialAggregates(root, ITEM_REACH_KEYS, {"clicks": total}).merged(spark)
    return m.groupBy("item_id").agg(F.sum("clicks").cast("bigint").alias("clicks"),
                                    F.count("user_id").cast("bigint").alias("users"))


def run_user_tiers(events: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running event count and duration totals per user."""
    table = PartialAggregates(root, ["user_id"], {"events": total, "_total": total, "_n": total})

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("_total"),
            F.count("duration_ms").alias("_n"))

    return _start(events, checkpoint, trigger or {"availableNow": True}, table.sink(aggregate))


def read_user_tiers(spark: SparkSession, root: str) -> DataFrame:
    m = PartialAggregates(root, ["user_id"], {"events": total, "_total": total, "_n": total}).merged(spark)
    return m.select("user_id", F.col("events").cast("bigint"), F.col("_total").cast("bigint").alias("total_ms"),
                    F.try_divide(F.col("_total").cast("double"), F.col("_n").cast("double")).alias("avg_ms"),
                    F.when(F.col("events") > 100, "hot").when(F.col("events") > 10, "normal").otherwise("cold")
                    .alias("tier"))


# --------------------------------------------------------------------------- hourly top items


def run_window_top_items(events: DataFrame, out_dir: str, checkpoint: str, lateness: str = "1 hour",
                         trigger: dict | None = None) -> StreamingQuery:
    """Hourly item views emitted once per window after the watermark closes it;
    the top three per window are ranked inside each micro-batch, which holds
    every row of the windows it closes."""
    pv = s_pv_items(typed_events(events)).withWatermark("event_time", lateness)
    counts = pv.groupBy(F.window("event_time", "1 hour").alias("w"), "item_id").agg(F.count(F.lit(1)).alias("views"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        from mercata.operators.ranking import top_n_per_group

        b = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id",
                         "views")
        best = top_n_per_group(b, ["window_start"], [F.col("views").desc(), F.col("item_id").asc()], 3)
        write_batch(best.select("window_start", "window_end", F.col("rank").cast("int"), "item_id", "views"),
                    out_dir, batch_id)

    return _start(counts, checkpoint, trigger or {"availableNow": True}, rank, mode="append")


def s_pv_items(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("item_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("type") == "pv"))


# --------------------------------------------------------------------------- fraud alerts

LOCATION_STATE = "last_us BIGINT, last_id BIGINT, last_city STRING, pending STRING"
LOCATION_OUT = ("alert_type STRING, user_id BIGINT, payment_id BIGINT, alert_time TIMESTAMP, "
                "amount DECIMAL(26,2), payment_count BIGINT")


def _location_changes(key, frames, state):
    """Per user: buffer payments until the watermark passes them, then walk them
    in (time, id) order and alert when the city differs from the previous one."""
    (user_id,) = key
    if state.exists:
        _, _, last_city, pending = state.get
        pending = json.loads(pending)
    else:
        last_city, pending = None, []
    if not state.hasTimedOut:
        for pdf in frames:
            for r in pdf.itertuples(index=False):
                pending.append([int(pd.Timestamp(r.pay_time).value // 1000), int(r.payment_id), r.pay_city,
                                str(r.pay_amount)])
    watermark_us = state.getCurrentWatermarkMs() * 1000
    pending.sort(key=lambda x: (x[0], x[1]))
    ready = [p for p in pending if p[0] < watermark_us]
    keep = [p for p in pending if p[0] >= watermark_us]
    alerts = []
    for us, pid, city, amount in ready:
        if last_city is not None and city != last_city:
            alerts.append(("location_change", user_id, pid, pd.Timestamp(us, unit="us", tz="UTC"), amount, None))
        last_city = city
    state.update((None, None, last_city, json.dumps(keep)))
    if keep:
        state.setTimeoutTimestamp(max(keep[0][0] // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    if alerts:
        out = pd.DataFrame(alerts, columns=["alert_type", "user_id", "payment_id", "alert_time", "amount",
                                            "payment_count"])
        out["amount"] = out["amount"].map(Decimal)
        yield out


def run_fraud_alerts(payments: DataFrame, out_dir: str, checkpoint: str, lateness: str = "10 minutes",
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Three alert queries into one alert table (``out_dir/<rule>``), each
    alert also published as a JSON message keyed by user_id."""
    trig = trigger or {"availableNow": True}

    def sink(rule: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                write_batch(batch, f"{out_dir}/alerts/{rule}", batch_id)
                msgs = batch.select(F.col("user_id").cast("string").alias("key"),
                                    F.to_json(F.struct(*s.ALERT_COLUMNS)).alias("value"),
                                    F.lit("payment.alerts").alias("topic"))
                write_batch(msgs, f"{out_dir}/messages/{rule}", batch_id)
            finally:
                batch.unpersist()
        return write

    timed = payments.withWatermark("pay_time", lateness)
    large = s.large_amount_alerts(payments)
    burst = s.frequency_alerts(timed)
    moves = (timed.filter(F.col("pay_city").isNotNull()).select("user_id", "payment_id", "pay_time", "pay_city",
                                                                "pay_amount")
             .groupBy("user_id").applyInPandasWithState(_location_changes, LOCATION_OUT, LOCATION_STATE, "append",
                                                        GroupStateTimeout.EventTimeTimeout))
    return [_start(large, f"{checkpoint}/large", trig, sink("large_amount")),
            _start(burst, f"{checkpoint}/burst", trig, sink("high_frequency")),
            _start(moves, f"{checkpoint}/moves", trig, sink("location_change"))]


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alerts/*/batch_id=*").select(*s.ALERT_COLUMNS)


# --------------------------------------------------------------------------- unpaid orders

ORDER_STATE_MERGES = {"create_time": least, "_user": greatest, "first_pay_time": least}


def run_unpaid_orders(orders: DataFrame, payments: DataFrame, root: str, checkpoint: str,
                      within_minutes: int = 30, lateness: str = "2 hours",
                      trigger: dict | None = None) -> StreamingQuery:
    """Stream-stream left outer join of order rows to successful payments within
    30 minutes of creation.  Spark emits an order without a payment only after
    the watermark passes its window, so unpaid orders are final when reported.
    Matches merge per order into a keyed table."""
    o = orders.select("order_id", "user_id", "create_time", "update_time").withWatermark("create_time", lateness)
    p = (success_payments(payments).select(F.col("order_id").alias("pay_order_id"), "pay_time")
         .withWatermark("pay_time", lateness))
    j = o.join(p, F.expr(f"""pay_order_id = order_id AND pay_time >= create_time
                            AND pay_time <= create_time + INTERVAL {within_minutes} MINUTES"""), "leftOuter")
    table = PartialAggregates(root, ["order_id"], ORDER_STATE_MERGES)

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy("order_id").agg(F.min("create_time").alias("create_time"),
                                             F.max(F.struct("update_time", "user_id")).alias("_user"),
                                             F.min("pay_time").alias("first_pay_time"))

    return _start(j, checkpoint, trigger or {"availableNow": True}, table.sink(aggregate))


def read_unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    m = PartialAggregates(root, ["order_id"], ORDER_STATE_MERGES).merged(spark)
    return m.select("order_id", F.col("_user.user_id").alias("user_id"), "create_time", "first_pay_time",
                    F.col("first_pay_time").isNotNull().alias("paid"))


# --------------------------------------------------------------------------- latest order status


def run_latest_order_status(orders: DataFrame, payments: DataFrame, root: str, checkpoint: str,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the newest order status and newest payment status per order as two
    keyed tables of mergeable maxima; arrival order cannot change them."""
    trig = trigger or {"availableNow": True}
    ot = PartialAggregates(f"{root}/orders", ["order_id"], {"m": greatest})
    pt = PartialAggregates(f"{root}/payments", ["order_id"], {"m": greatest})
    oq = _start(orders, f"{checkpoint}/orders", trig, ot.sink(
        lambda b: b.groupBy("order_id").agg(F.max(F.struct("update_time", norm("order_status").alias("s"))).alias("m"))))
    pq = _start(payments, f"{checkpoint}/payments", trig, pt.sink(
        lambda b: b.groupBy("order_id").agg(
            F.max(F.struct("pay_time", "payment_id", norm("status").alias("s"))).alias("m"))))
    return [oq, pq]


def read_latest_order_status(spark: SparkSession, root: str) -> DataFrame:
    o = PartialAggregates(f"{root}/orders", ["order_id"], {"m": greatest}).merged(spark)
    p = PartialAggregates(f"{root}/payments", ["order_id"], {"m": greatest}).merged(spark)
    o = o.select("order_id", F.col("m.s").alias("status"), F.col("m.update_time").alias("status_time"))
    p = p.select("order_id", F.col("m.s").alias("last_payment_status"))
    return o.join(p, "order_id", "left")


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


# --------------------------------------------------------------------------- sessions and activity


def run_user_sessions(events: DataFrame, out_dir: str, checkpoint: str, gap_seconds: int = 1800,
                      lateness: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Gap sessions per user, each emitted once the watermark passes its end."""
    from mercata.plans.behavior import user_sessions_of

    ev = typed_events(events).withWatermark("event_time", lateness)
    sessions = user_sessions_of(ev, gap_seconds)
    return _start(sessions, checkpoint, trigger or {"availableNow": True},
                  lambda b, i: write_batch(b, out_dir, i), mode="append")


ACTIVITY_MERGES = {"pv": total, "clicks": total, "carts": total, "_first": least, "_last": greatest,
                   "_cat": greatest}


def run_activity_features(events: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
                          ) -> StreamingQuery:
    """Ten-minute activity features refreshed every minute, from the same
    definition as the backfill; each batch adds mergeable partials."""
    table = PartialAggregates(root, ["user_id", "window_start", "window_end"], ACTIVITY_MERGES)

    def aggregate(batch: DataFrame) -> DataFrame:
        from mercata.functions.columns import count_where

        ev = typed_events(batch).filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        g = ev.groupBy("user_id", F.window("event_time", "10 minutes", "1 minute").alias("w")).agg(
            count_where(F.col("type") == "pv").alias("pv"), count_where(F.col("type") == "click").alias("clicks"),
            count_where(F.col("type") == "cart").alias("carts"), F.min("event_time").alias("_first"),
            F.max("event_time").alias("_last"),
            F.max(F.when(F.col("category_id").isNotNull(), F.struct("event_time", "category_id"))).alias("_cat"))
        return g.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "pv", "clicks", "carts", "_first", "_last", "_cat")

    return _start(events, checkpoint, trigger or {"availableNow": True}, table.sink(aggregate))


def read_activity_features(spark: SparkSession, root: str) -> DataFrame:
    m = PartialAggregates(root, ["user_id", "window_start", "window_end"], ACTIVITY_MERGES).merged(spark)
    return m.select("user_id", "window_start", "window_end", F.col("pv").cast("bigint"),
                    F.col("clicks").cast("bigint"), F.col("carts").cast("bigint"),
                    ((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6)).alias("active_seconds"),
                    F.col("_cat.category_id").alias("last_category"))
