"""Keyed changes and history: CDC apply, cell store, snapshots, diffs, type-2
history, as-of prices and incremental order tables.

Nothing here needs a table format: every result is a new DataFrame computed
from the change rows, so replaying a change twice cannot alter it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.cdc import PRODUCT_TOPIC, USER_TOPIC, decode_changes
from mercata.functions.columns import norm, ts_lit, whole_days_between
from mercata.operators.dedup import keep_latest
from mercata.operators.ranking import top_n_per_group
from mercata.operators.timeline import running_max_by_key
from mercata.plans.common import latest_orders, order_states_at
from mercata.sources.tables import Tables


def mask_phone(c) -> F.Column:
    """First 3 characters, '****', then the characters from the 8th on; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.substring(c, 1, 3), F.lit("****"), F.substr(c, F.lit(8)))


# --------------------------------------------------------------------------- CDC apply


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str, image_cols: list[str]) -> DataFrame:
    """Current table from a snapshot and a change log: each key's last change
    in log order decides (a delete removes the key); keys without changes keep
    their snapshot row."""
    last = keep_latest(changes, ["key"], ["file", "pos"])
    upserts = last.filter(F.col("op") != "d").select(
        F.col("key").alias(key), *[F.col(f"after.{c}").alias(c) for c in image_cols])
    untouched = snapshot.select(key, *image_cols).join(last.select(F.col("key").alias(key)), key, "left_anti")
    return untouched.unionByName(upserts.select(key, *[F.col(c).cast(snapshot.schema[c].dataType) for c in image_cols]))


def cdc_user_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current users after applying the user change log to the user snapshot."""
    t = Tables(spark, base_dir)
    changes = decode_changes(t.change_log, USER_TOPIC)
    snap = t.shoppers.select("user_id", "username", "phone", "city", F.col("status").cast("int"))
    cur = apply_changes(snap, changes, "user_id", ["username", "phone", "city", "status"])
    return cur.select("user_id", "username", mask_phone("phone").alias("phone_masked"), "city",
                      F.col("status").cast("int"))


# --------------------------------------------------------------------------- cell store

CELL_FIELDS = ("username", "phone", "city", "status", "update_time")


def user_cells(change_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Puts ``(row_key, qualifier, value, ts, file, pos)`` and row deletes
    ``(row_key, ts, file, pos)`` from the user change log."""
    ch = decode_changes(change_log, USER_TOPIC)
    puts = ch.filter(F.col("op") != "d").select(
        F.col("key").cast("string").alias("row_key"), F.col("ts_ms").alias("ts"), "file", "pos",
        F.explode(F.array(*[F.struct(F.lit(f).alias("q"), F.col(f"after.{f}").cast("string").alias("v"))
                            for f in CELL_FIELDS])).alias("cell"))
    puts = puts.select("row_key", F.col("cell.q").alias("qualifier"), F.col("cell.v").alias("value"), "ts",
                       "file", "pos").filter(F.col("value").isNotNull())
    deletes = ch.filter(F.col("op") == "d").select(
        F.col("key").cast("string").alias("row_key"), F.col("ts_ms").alias("ts"), "file", "pos")
    return puts, deletes


def profile_cells_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current wide rows: newest put per cell, hidden by a row delete at least as new."""
    puts, deletes = user_cells(Tables(spark, base_dir).change_log)
    newest = keep_latest(puts, ["row_key", "qualifier"], ["ts", "file", "pos"])
    last_delete = deletes.groupBy("row_key").agg(F.max(F.struct("ts", "file", "pos")).alias("_del"))
    cur = newest.join(last_delete, "row_key", "left").filter(
        F.col("_del").isNull() | (F.struct("ts", "file", "pos") > F.col("_del")))
    wide = cur.groupBy("row_key").agg(*[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q)
                                        for q in ("username", "phone", "city", "status")])
    return wide


def cell_versions(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` newest puts of every cell."""
    puts, _ = user_cells(Tables(spark, base_dir).change_log)
    best = top_n_per_group(puts, ["row_key", "qualifier"],
                           [F.col("ts").desc(), F.col("file").desc(), F.col("pos").desc()], n, "version")
    return best.select("row_key", "qualifier", F.col("version").cast("int"), "ts", "value")


# --------------------------------------------------------------------------- product history


def product_price_changes(change_log: DataFrame) -> DataFrame:
    ch = decode_changes(change_log, PRODUCT_TOPIC)
    return ch.select(F.col("key").alias("product_id"), "op", "file", "pos", "ts_ms",
                     F.when(F.col("op") != "d", F.col("after.price").cast("decimal(10,2)")).alias("price"))


def order_price_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price of each ordered product when the order was created.

    As-of join without a range join: changes and orders of a product are put
    in one time-ordered stream (changes first on equal times); a running
    maximum of the change's log position carries the governing change to each
    order row.  The running maximum is taken per (product, day) and combined
    with earlier days' maxima, so a product with many orders is not one task.
    """
    t = Tables(spark, base_dir)
    orders = latest_orders(t.order_log, ["product_id", "create_time"]).select("order_id", "product_id", "create_time")
    ch = product_price_changes(t.change_log)
    c_rows = ch.select("product_id", F.col("ts_ms").alias("_t"), F.lit(0).alias("_kind"),
                       F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("timestamp").alias("create_time"),
                       F.struct("file", "pos", "op", "price", "ts_ms").alias("_chg"))
    o_rows = orders.select("product_id", (F.unix_micros("create_time") / 1000).alias("_t").cast("double"),
                           F.lit(1).alias("_kind"), "order_id", "create_time",
                           F.lit(None).cast(c_rows.schema["_chg"].dataType).alias("_chg"))
    c_rows = c_rows.withColumn("_t", F.col("_t").cast("double"))
    u = c_rows.unionByName(o_rows)
    # Per (product, day) windows plus the best change of earlier days: hot
    # products spread over many tasks.
    u = running_max_by_key(u, "product_id", F.floor(F.col("_t") / F.lit(86_400_000.0)),
                           [F.col("_t"), F.col("_kind")], "_chg", "_gov").filter(F.col("_kind") == 1)
    return u.select("order_id", "product_id", "create_time",
                    F.when(F.col("_gov.op") != "d", F.col("_gov.price")).cast("decimal(10,2)").alias("price_at_order"),
                    F.timestamp_millis("_gov.ts_ms").alias("price_time"))


def price_v_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Falls followed directly by rises in each product's price series."""
    ch = product_price_changes(Tables(spark, base_dir).change_log).filter(F.col("op") != "d")
    w = Window.partitionBy("product_id").orderBy("file", "pos")
    pts = ch.select("product_id", "price", F.timestamp_millis("ts_ms").alias("ts"), "file", "pos") \
        .withColumn("i", F.row_number().over(w))
    steps = pts.withColumn("sign", F.signum(F.col("price") - F.lag("price").over(w)).cast("int")) \
        .filter(F.col("sign").isNotNull() & (F.col("sign") != 0))
    steps = steps.withColumn("_g", F.col("i") - F.row_number().over(
        Window.partitionBy("product_id", "sign").orderBy("i")))
    run = steps.groupBy("product_id", "sign", "_g").agg(F.min("i").alias("a"), F.max("i").alias("b"))
    down = run.filter("sign = -1").select("product_id", F.col("a").alias("a1"), F.col("b").alias("b1"))
    up = run.filter("sign = 1").select("product_id", F.col("a").alias("a2"), F.col("b").alias("b2"))
    v = down.join(up, (down.product_id == up.product_id) & (up.a2 == down.b1 + 1)).select(
        down.product_id, "a1", "b1", "b2")
    p = pts.select("product_id", "i", "price", "ts")
    def point(name: str) -> DataFrame:
        return p.select("product_id", F.col("i").alias(f"_{name}_i"), F.col("price").alias(f"{name}_price"),
                        F.col("ts").alias(f"{name}_time"))

    v = v.withColumn("_start_i", F.col("a1") - 1).withColumnRenamed("b1", "_bottom_i").withColumnRenamed("b2", "_end_i")
    for name in ("start", "bottom", "end"):
        v = v.join(point(name), ["product_id", f"_{name}_i"])
    return v.select("product_id", "start_time", "start_price", "bottom_time", "bottom_price", "end_time", "end_price")


# --------------------------------------------------------------------------- order history

ORDER_COLUMNS = ["order_id", "user_id", "product_id", "province_id", "order_status", "quantity", "total_amount",
                 "discount_amount", "pay_amount", "pay_type", "channel", "source", "create_time", "update_time", "dt"]


def upsert_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a keyed order table: a row replaces the stored one
    when its (update_time, dt) is at least as great.  Rerunning a batch gives
    the same table."""
    return keep_latest(target.unionByName(batch), ["order_id"], ["update_time", "dt"])


def order_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table after merging every day's extract in dt order."""
    return latest_orders(Tables(spark, base_dir).order_log).select(*ORDER_COLUMNS)


def run_order_upsert(spark: SparkSession, base_dir: str, table_dir: str) -> list[str]:
    """Apply each unapplied dt batch, in dt order, to the table at ``table_dir``.

    Each applied batch writes a new table version and then a marker naming
    the dt, so a rerun skips applied days and a stopped run resumes at the
    first unapplied one.  Returns the days applied by this call.
    """
    import os

    log = Tables(spark, base_dir).order_log
    days = [r.dt for r in log.select("dt").distinct().orderBy("dt").collect()]
    os.makedirs(table_dir, exist_ok=True)
    done = sorted(d[len("applied="):] for d in os.listdir(table_dir) if d.startswith("applied="))
    applied = []
    current = f"{table_dir}/v={done[-1]}" if done else None
    for day in days:
        if day in done:
            continue
        batch = log.filter(F.col("dt") == day)
        target = spark.read.parquet(current) if current else spark.createDataFrame([], log.schema)
        out = f"{table_dir}/v={day}"
        upsert_latest(target, batch).write.mode("overwrite").parquet(out)
        open(os.path.join(table_dir, f"applied={day}"), "w").close()
        current = out
        applied.append(day)
    return applied


def order_snapshot_at(spark: SparkSession, base_dir: str, at: str = "2024-02-15 00:00:00") -> DataFrame:
    """Every order as it stood at ``at``."""
    s = order_states_at(Tables(spark, base_dir).order_log, at,
                        ["user_id", "order_status", "total_amount", "pay_amount"])
    return s.select("order_id", "user_id", norm("order_status").alias("order_status"), "total_amount", "pay_amount",
                    "update_time")


def order_changes_between(spark: SparkSession, base_dir: str, t0: str = "2024-02-01 00:00:00",
                          t1: str = "2024-02-08 00:00:00") -> DataFrame:
    """Insert and update pre/post-image rows for orders that changed between t0 and t1."""
    log = Tables(spark, base_dir).order_log
    def cols(s):
        return s.select("order_id", norm("order_status").alias("order_status"), "pay_amount",
                                  "update_time")
    keep = ["order_status", "pay_amount"]
    a, b = cols(order_states_at(log, t0, keep)), cols(order_states_at(log, t1, keep))
    j = b.alias("b").join(a.alias("a"), "order_id", "left")
    j = j.withColumn("_new", F.col("a.update_time").isNull())
    changed = F.col("_new") | ~F.col("a.order_status").eqNullSafe(F.col("b.order_status")) | \
        ~F.col("a.pay_amount").eqNullSafe(F.col("b.pay_amount"))
    j = j.filter(changed)
    ins = j.filter("_new").select(F.lit("insert").alias("change_type"), "order_id", "b.order_status",
                                  "b.pay_amount", "b.update_time")
    pre = j.filter(~F.col("_new")).select(F.lit("update_preimage").alias("change_type"), "order_id",
                                          "a.order_status", "a.pay_amount", "a.update_time")
    upd = j.filter(~F.col("_new")).select(F.lit("update_postimage").alias("change_type"), "order_id",
                                          "b.order_status", "b.pay_amount", "b.update_time")
    return ins.unionByName(pre).unionByName(upd)


def order_state_diff(spark: SparkSession, base_dir: str, t0: str = "2024-03-01 00:00:00",
                     t1: str = "2024-03-02 00:00:00") -> DataFrame:
    """NEW, DELETED and CHANGED orders between two daily snapshots."""
    log = Tables(spark, base_dir).order_log
    def cols(s):
        return s.select("order_id", norm("order_status").alias("status"), "pay_amount", "pay_type",
                                  "user_id", F.lit(True).alias("present"))
    keep = ["order_status", "pay_amount", "pay_type", "user_id"]
    a, b = cols(order_states_at(log, t0, keep)).alias("a"), cols(order_states_at(log, t1, keep)).alias("b")
    j = a.join(b, "order_id", "full")
    differs = ~(F.col("a.status").eqNullSafe(F.col("b.status")) & F.col("a.pay_amount").eqNullSafe(F.col("b.pay_amount"))
                & F.col("a.pay_type").eqNullSafe(F.col("b.pay_type")) & F.col("a.user_id").eqNullSafe(F.col("b.user_id")))
    kind = (F.when(F.col("a.present").isNull(), "NEW").when(F.col("b.present").isNull(), "DELETED")
            .when(differs, "CHANGED"))
    return j.select("order_id", kind.alias("diff_type"), F.col("a.status").alias("old_status"),
                    F.col("b.status").alias("new_status")).filter(F.col("diff_type").isNotNull())


# --------------------------------------------------------------------------- type-2 history


def scd2_versions(snapshot: DataFrame, changes: DataFrame, start: str) -> DataFrame:
    """Type-2 versions of (city, status) per user.

    The snapshot is the first event of each user (at ``start``), then its
    changes in log order.  Consecutive events with the same present state
    form one version; a delete leaves the user without one.
    """
    snap = snapshot.select(F.col("user_id").alias("key"), ts_lit(start).alias("at"), F.lit("").alias("file"),
                           F.lit(-1).cast("bigint").alias("pos"), F.lit(True).alias("present"), "city",
                           F.col("status").cast("int").alias("status"))
    ev = changes.select("key", F.col("change_time").alias("at"), "file", "pos",
                        (F.col("op") != "d").alias("present"),
                        F.when(F.col("op") != "d", F.col("after.city")).alias("city"),
                        F.when(F.col("op") != "d", F.col("after.status")).cast("int").alias("status"))
    ev = snap.unionByName(ev)
    w = Window.partitionBy("key").orderBy("file", "pos")
    prev_same = (F.lag("present").over(w).eqNullSafe(F.col("present"))
                 & F.lag("city").over(w).eqNullSafe(F.col("city"))
                 & F.lag("status").over(w).eqNullSafe(F.col("status")))
    ev = ev.withColumn("_new_run", F.when(prev_same, 0).otherwise(1))
    ev = ev.withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = ev.groupBy("key", "_run").agg(F.min(F.struct("file", "pos", "at", "present", "city", "status")).alias("r"))
    run = run.select("key", "_run", "r.*")
    run = run.withColumn("valid_to", F.lead("at").over(Window.partitionBy("key").orderBy("_run")))
    v = run.filter(F.col("present")).filter(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("at")))
    return v.select(F.col("key").alias("user_id"), "city", "status", F.col("at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"))


def shopper_scd2(spark: SparkSession, base_dir: str, start: str = "2024-01-01 00:00:00") -> DataFrame:
    """Type-2 history of each user's city and status."""
    t = Tables(spark, base_dir)
    return scd2_versions(t.shoppers, decode_changes(t.change_log, USER_TOPIC), start)


def shopper_state_at(spark: SparkSession, base_dir: str, at: str = "2024-03-01 00:00:00") -> DataFrame:
    """Each user's version holding at ``at`` (half-open validity) and days in it."""
    v = shopper_scd2(spark, base_dir)
    t = ts_lit(at)
    hold = v.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return hold.select("user_id", "city", "status", "valid_from",
                       whole_days_between(F.col("valid_from"), t).alias("days_in_version"))


def _state_at_sql(t: str) -> str:
    return f"""(SELECT * FROM order_log WHERE update_time <= TIMESTAMPTZ '{t}+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1)"""


ORDER_SNAPSHOT_AT_SQL = f"""
SELECT order_id, user_id, lower(trim(order_status)) AS order_status, total_amount, pay_amount, update_time
FROM {_state_at_sql('2024-02-15 00:00:00')}
"""

ORDER_CHANGES_BETWEEN_SQL = f"""
WITH a AS {_state_at_sql('2024-02-01 00:00:00')}, b AS {_state_at_sql('2024-02-08 00:00:00')},
j AS (SELECT b.order_id, a.order_id IS NULL AS new,
             lower(trim(a.order_status)) AS a_s, a.pay_amount AS a_p, a.update_time AS a_t,
             lower(trim(b.order_status)) AS b_s, b.pay_amount AS b_p, b.update_time AS b_t
      FROM b LEFT JOIN a USING (order_id)),
c AS (SELECT * FROM j WHERE new OR a_s IS DISTINCT FROM b_s OR a_p IS DISTINCT FROM b_p)
SELECT 'insert' AS change_type, order_id, b_s AS order_status, b_p AS pay_amount, b_t AS update_time FROM c WHERE new
UNION ALL SELECT 'update_preimage', order_id, a_s, a_p, a_t FROM c WHERE NOT new
UNION ALL SELECT 'update_postimage', order_id, b_s, b_p, b_t FROM c WHERE NOT new
"""

ORDER_STATE_DIFF_SQL = f"""
WITH a AS {_state_at_sql('2024-03-01 00:00:00')}, b AS {_state_at_sql('2024-03-02 00:00:00')}
SELECT coalesce(a.order_id, b.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'NEW' WHEN b.order_id IS NULL THEN 'DELETED' ELSE 'CHANGED' END AS diff_type,
       lower(trim(a.order_status)) AS old_status, lower(trim(b.order_status)) AS new_status
FROM a FULL JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL
   OR lower(trim(a.order_status)) IS DISTINCT FROM lower(trim(b.order_status))
   OR a.pay_amount IS DISTINCT FROM b.pay_amount OR a.pay_type IS DISTINCT FROM b.pay_type
   OR a.user_id IS DISTINCT FROM b.user_id
"""

ORDER_TABLE_UPSERT_SQL = """
SELECT * FROM order_log
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) = 1
"""
