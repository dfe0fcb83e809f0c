"""Change streams applied to current tables, resumed where they stopped.

Spark's checkpoint keeps the position read so far.  Every micro-batch writes
mergeable results under its own number, so a batch that is run again after a
failure replaces what it wrote, and a change delivered twice counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercata.functions.cdc import (
    PRODUCT_TOPIC, batch_rows, batched_changes, changed_columns, parse_batches, parse_envelopes, quarantine, single_changes,
)
from mercata.operators.dedup import keep_latest
from mercata.session import checkpoint_dir
from mercata.sources.tables import read_table, stream_stored_table
from mercata.streaming.sinks import PartialAggregates, greatest, write_batch

PRODUCT_COLUMNS = ("product_name", "price", "stock", "status")


def _apply(stream: DataFrame, checkpoint: str, trigger: dict | None, write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    def kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger or {"availableNow": True}).foreachBatch(
        kept).start()


# --------------------------------------------------------------------------- products


def product_changes(root: str) -> PartialAggregates:
    """Every product change once, by its place in the log."""
    return PartialAggregates(f"{root}/changes", ["product_id", "file", "pos"], {"change": greatest})


def run_product_changes(change_log: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store product changes under ``root``, and messages that can't be decoded in ``root/quarantine``."""
    table = product_changes(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_envelopes(batch, PRODUCT_TOPIC)
        write_batch(quarantine(parsed), f"{root}/quarantine", batch_id)
        after = F.struct(F.col("e.op").alias("op"), F.col("e.source.ts_ms").alias("ts_ms"), F.col("e.after.product_name").alias("product_name"),
                         F.col("e.after.price").cast("decimal(10,2)").alias("price"), "e.after.stock", "e.after.status")
        table.write(parsed.filter("valid").select(
            F.get_json_object("msg_key", "$.id").cast("bigint").alias("product_id"), "e.source.file", "e.source.pos",
            after.alias("change")).groupBy("product_id", "file", "pos").agg(F.max("change").alias("change")), batch_id)

    return _apply(change_log, checkpoint, trigger, write)


def product_prices(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Each price a product had, with the time it began: ``(product_id, number, price, began)``."""
    first = products.select("product_id", F.lit("").alias("file"), F.lit(0).cast("bigint").alias("pos"), "price",
                            F.col("update_time").alias("began"))
    later = changes.filter("change.op <> 'd'").select("product_id", "file", "pos", "change.price", F.timestamp_millis("change.ts_ms"))
    order = Window.partitionBy("product_id").orderBy("file", "pos")
    listed = first.union(later).filter(F.col("price").isNotNull()).withColumn("_last", F.lag("price").over(order))
    return listed.filter(~F.col("price").eqNullSafe(F.col("_last"))).select(
        "product_id", F.row_number().over(order).alias("number"), "price", "began")


def current_products(changes: DataFrame, products: DataFrame) -> DataFrame:
    """The product table after all changes: the last one of each product decides."""
    last = keep_latest(changes, ["product_id"], ["file", "pos"])
    kept = products.select("product_id", *PRODUCT_COLUMNS).join(last.select("product_id"), "product_id", "left_anti")
    return kept.union(last.filter("change.op <> 'd'").select("product_id", *[f"change.{c}" for c in PRODUCT_COLUMNS]))


def write_products(spark: SparkSession, root: str, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the current products and all prices as new tables under ``root``, and read them again."""
    changes, version, tables = product_changes(root).merged(spark), uuid4().hex, []
    for name, rows in (("products", current_products(changes, products)), ("prices", product_prices(changes, products))):
        rows.write.parquet(f"{root}/{name}-{version}")
        tables.append(spark.read.parquet(f"{root}/{name}-{version}"))
    return tables[0], tables[1]


def product_cdc_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current products after the change stream, each with the prices it had, oldest first."""
    root = f"{checkpoint_dir(spark)}/products-{uuid4().hex}"
    run_product_changes(stream_stored_table(spark, base_dir, "change_log"), root, f"{root}/position").awaitTermination()
    products, prices = write_products(spark, root, read_table(spark, base_dir, "products"))
    history = prices.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("number", "price"))).alias("_p"))
    return products.join(history, "product_id", "left").select(
        "product_id", "product_name", "price", "stock", F.col("status").cast("int").alias("status"),
        F.coalesce(F.transform("_p", lambda p: p["price"]), F.array().cast("array<decimal(10,2)>")).alias("price_history"))


PRODUCT_CDC_STATE_SQL = """
WITH m AS (SELECT CAST(json_extract_string(msg_key, '$.id') AS BIGINT) AS id, CAST(msg_value AS JSON) AS v FROM change_log
           WHERE topic = 'shop.shop.product_info' AND msg_value IS NOT NULL AND json_valid(msg_value)),
c AS (SELECT DISTINCT id, v->>'$.source.file' AS file, CAST(v->>'$.source.pos' AS BIGINT) AS pos, v->>'$.op' AS op,
             v->>'$.after.product_name' AS name, CAST(v->>'$.after.price' AS DECIMAL(10,2)) AS price,
             CAST(v->>'$.after.stock' AS INTEGER) AS stock, CAST(v->>'$.after.status' AS INTEGER) AS status
      FROM m WHERE v->>'$.op' IS NOT NULL),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, pos DESC) = 1),
n AS (SELECT product_id AS id, product_name AS name, price, stock, CAST(status AS INTEGER) AS status FROM products
      WHERE product_id NOT IN (SELECT id FROM l) UNION ALL SELECT id, name, price, stock, status FROM l WHERE op <> 'd'),
p AS (SELECT product_id AS id, '' AS file, 0 AS pos, price FROM products
      UNION ALL SELECT id, file, pos, price FROM c WHERE op <> 'd'),
q AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY file, pos) AS before FROM p WHERE price IS NOT NULL),
h AS (SELECT id, list(price ORDER BY file, pos) AS prices FROM q WHERE before IS DISTINCT FROM price GROUP BY id)
SELECT n.id AS product_id, name AS product_name, price, stock, status, coalesce(prices, []) AS price_history FROM n LEFT JOIN h USING (id)
"""


# --------------------------------------------------------------------------- coupons


def coupon_rows(root: str) -> PartialAggregates:
    """Every row image of the coupon log once, by message and place in it."""
    return PartialAggregates(f"{root}/rows", ["id", "place"], {"image": greatest})


def run_coupon_changes(coupon_log: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store coupon changes under ``root``, and messages that can't be decoded in ``root/quarantine``."""
    table = coupon_rows(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_batches(batch)
        write_batch(parsed.filter("msg_value IS NOT NULL AND NOT valid").select("msg_no", "msg_value"), f"{root}/quarantine", batch_id)
        image = F.struct("type", F.col("row.id").alias("coupon"), F.col("row.campaign").alias("campaign"), F.col("row.status").alias("status"),
                         F.col("row.amount").cast("decimal(16,2)").alias("amount"), F.map_contains_key("old", "status").alias("moved"),
                         F.col("old.status").alias("before"), F.to_json("row").alias("row"))
        table.write(batch_rows(parsed).select("id", "place", image.alias("image")).groupBy("id", "place").agg(
            F.max("image").alias("image")), batch_id)

    return _apply(coupon_log, checkpoint, trigger, write)


def current_coupons(images: DataFrame) -> DataFrame:
    """The last image of every coupon that was not deleted."""
    return keep_latest(images, ["coupon"], ["id", "place"]).filter("type <> 'DELETE'")


def campaign_report(images: DataFrame, coupons: DataFrame) -> DataFrame:
    """Issues, redemptions and open coupons of every campaign."""
    moved = F.coalesce((F.col("type") == "UPDATE") & F.col("moved"), F.lit(False))
    used, returned = moved & (F.col("status") == "used"), moved & (F.col("before") == "used") & (F.col("status") == "issued")
    totals = images.groupBy("campaign").agg(
        F.count_if(F.col("type") == "INSERT").alias("issued"), F.count_if(used).alias("used"),
        F.count_if(moved & (F.col("status") == "expired")).alias("expired"), F.count_if(returned).alias("returned"),
        F.count_if(F.col("type") == "DELETE").alias("deleted"),
        F.coalesce(F.sum(F.when(used, F.col("amount")).when(returned, -F.col("amount"))), F.lit(0)).cast("decimal(26,2)").alias("redeemed"))
    left = coupons.filter("status = 'issued'").groupBy("campaign").agg(F.count(F.lit(1)).alias("open"))
    return totals.join(left, "campaign", "left").withColumn("open", F.coalesce("open", F.lit(0)))


def coupon_campaign_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign figures from the coupon change stream, beside the current coupon table that it writes."""
    root = f"{checkpoint_dir(spark)}/coupons-{uuid4().hex}"
    run_coupon_changes(stream_stored_table(spark, base_dir, "coupon_log"), root, f"{root}/position").awaitTermination()
    images = coupon_rows(root).merged(spark).select("id", "place", "image.*")
    current_coupons(images).write.parquet(f"{root}/coupons")
    return campaign_report(images, spark.read.parquet(f"{root}/coupons"))


COUPON_CAMPAIGN_REPORT_SQL = """
WITH v AS (SELECT DISTINCT ON (CAST(m->>'$.id' AS BIGINT)) CAST(m->>'$.id' AS BIGINT) AS id, m FROM (
           SELECT CAST(msg_value AS JSON) AS m FROM coupon_log WHERE msg_value IS NOT NULL AND json_valid(msg_value))
           WHERE coalesce(m->>'$.isDdl', 'false') <> 'true'),
d AS (SELECT id, m->>'$.type' AS type, m, unnest(range(CAST(json_array_length(m->'$.data') AS BIGINT))) AS k FROM v),
i AS (SELECT id, k, type, m->'$.data'->CAST(k AS INTEGER) AS r, m->'$.old'->CAST(k AS INTEGER) AS o FROM d),
x AS (SELECT id, k, type, r->>'$.id' AS coupon, r->>'$.campaign' AS campaign, r->>'$.status' AS s, o->>'$.status' AS b,
             CAST(r->>'$.amount' AS DECIMAL(16,2)) AS amount, type = 'UPDATE' AND json_exists(o, '$.status') AS moved FROM i),
l AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY coupon ORDER BY id DESC, k DESC) = 1)
SELECT campaign, count(*) FILTER (type = 'INSERT') AS issued, count(*) FILTER (moved AND s = 'used') AS used,
       count(*) FILTER (moved AND s = 'expired') AS expired, count(*) FILTER (moved AND b = 'used' AND s = 'issued') AS returned,
       count(*) FILTER (type = 'DELETE') AS deleted,
       coalesce(sum(CASE WHEN moved AND s = 'used' THEN amount WHEN moved AND b = 'used' AND s = 'issued' THEN -amount END), 0) AS redeemed,
       (SELECT count(*) FROM l WHERE l.campaign = x.campaign AND s = 'issued' AND type <> 'DELETE') AS open
FROM x GROUP BY campaign
"""


# --------------------------------------------------------------------------- audit of all changes


def audited_columns(root: str) -> PartialAggregates:
    """Every changed column once, by its row and the place of the change in the log."""
    return PartialAggregates(f"{root}/columns", ["table_name", "row_id", "position", "place", "column_name"], {"change": greatest})


def run_change_audit(messages: DataFrame, decode: Callable[[DataFrame], tuple[DataFrame, DataFrame]], root: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the changed columns of a log under ``root``, and messages that are no JSON in ``root/quarantine``.

    ``decode`` is ``single_changes`` or ``batched_changes``, as the capture tool writes them."""
    table = audited_columns(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        changes, bad = decode(batch)
        write_batch(bad, f"{root}/quarantine", batch_id)
        table.write(changed_columns(changes).groupBy(*table.keys).agg(
            F.max(F.struct("changed_at", "op", "old_value", "new_value")).alias("change")), batch_id)

    return _apply(messages, checkpoint, trigger, write)


def audit_trail(spark: SparkSession, roots: list[str]) -> DataFrame:
    """The changes stored under all ``roots``."""
    parts = [audited_columns(root).merged(spark) for root in roots]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "row_id", "position", "place", "change.changed_at", "change.op", "column_name", "change.old_value", "change.new_value")


def change_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which column of which row changed, when, from what and to what, over the logs of two capture tools."""
    root, roots = f"{checkpoint_dir(spark)}/audit-{uuid4().hex}", []
    for name, decode in (("change_log", single_changes), ("coupon_log", batched_changes)):
        roots.append(f"{root}/{name}")
        run_change_audit(stream_stored_table(spark, base_dir, name), decode, roots[-1],
                         f"{roots[-1]}/position").awaitTermination()
    audit_trail(spark, roots).write.parquet(f"{root}/trail")
    return spark.read.parquet(f"{root}/trail")


CHANGE_AUDIT_TRAIL_SQL = """
WITH m AS (SELECT CAST(msg_value AS JSON) AS v FROM change_log WHERE msg_value IS NOT NULL AND json_valid(msg_value)),
n AS (SELECT CAST(msg_value AS JSON) AS v FROM coupon_log WHERE msg_value IS NOT NULL AND json_valid(msg_value)),
d AS (SELECT v, unnest(range(CAST(json_array_length(v->'$.data') AS BIGINT))) AS k FROM n WHERE coalesce(v->>'$.isDdl', 'false') <> 'true'),
r AS (SELECT v, k, upper(v->>'$.type') AS type, v->'$.data'->CAST(k AS INTEGER) AS r, v->'$.old'->CAST(k AS INTEGER) AS o FROM d),
a AS (SELECT v->>'$.source.table' AS table_name, (v->>'$.source.file') || ':' || (v->>'$.source.pos') AS position, 0 AS place,
             CAST(v->>'$.source.ts_ms' AS BIGINT) AS ms, v->>'$.op' AS op, v->'$.before' AS o, v->'$.after' AS n,
             coalesce(v->>'$.after.id', v->>'$.before.id') AS id, false AS part FROM m WHERE v->>'$.op' IN ('c', 'u', 'd')
      UNION ALL SELECT v->>'$.table', v->>'$.id', k, CAST(v->>'$.es' AS BIGINT), lower(type[1]).replace('i', 'c'),
             CASE type WHEN 'DELETE' THEN r WHEN 'UPDATE' THEN o END, CASE WHEN type <> 'DELETE' THEN r END, r->>'$.id', type = 'UPDATE'
      FROM r WHERE type IN ('INSERT', 'UPDATE', 'DELETE')),
c AS (SELECT *, unnest(list_distinct(list_concat(CASE WHEN json_type(o) = 'OBJECT' THEN json_keys(o) ELSE [] END,
             CASE WHEN json_type(n) = 'OBJECT' AND NOT part THEN json_keys(n) ELSE [] END))) AS name FROM a),
x AS (SELECT *, json_extract_string(o, '$."' || name || '"') AS a, json_extract_string(n, '$."' || name || '"') AS b FROM c)
SELECT DISTINCT table_name, CAST(id AS BIGINT) AS row_id, position, place, make_timestamp(ms * 1000) AS changed_at,
       CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' ELSE 'delete' END AS op, name AS column_name,
       CASE WHEN name = 'phone' THEN a[1:3] || '****' || a[8:] ELSE a END AS old_value,
       CASE WHEN name = 'phone' THEN b[1:3] || '****' || b[8:] ELSE b END AS new_value
FROM x WHERE a IS DISTINCT FROM b
"""
