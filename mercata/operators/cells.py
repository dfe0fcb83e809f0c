"""Queries over versioned wide-column cells.

A cell table has rows ``(row_key, family, qualifier, ts, value, op)`` with
``op`` 'put', 'delete_row' (qualifier null) or 'inc' (a signed increment).
Client calls of a wide-column store become bulk jobs over such a table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.operators.dedup import keep_latest


def to_cells(df: DataFrame, key: str, families: Mapping[str, Sequence[str]], ts: Column) -> DataFrame:
    """Wide rows to put cells: one cell per non-null column, values as text."""
    cells = [F.struct(F.lit(fam).alias("family"), F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
             for fam, cols in families.items() for c in cols]
    out = df.select(F.col(key).cast("string").alias("row_key"), ts.alias("ts"), F.explode(F.array(*cells)).alias("c"))
    return out.select("row_key", "c.family", "c.qualifier", "ts", "c.value", F.lit("put").alias("op")) \
        .filter(F.col("value").isNotNull())


def current_cells(cells: DataFrame) -> DataFrame:
    """Newest put per cell, unless a row delete of that row is at least as new."""
    puts = keep_latest(cells.filter(F.col("op") == "put"), ["row_key", "family", "qualifier"], ["ts"])
    dels = cells.filter(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("ts").alias("_del"))
    cur = puts.join(dels, "row_key", "left").filter(F.col("_del").isNull() | (F.col("ts") > F.col("_del")))
    return cur.drop("_del")


def current_rows(cells: DataFrame, qualifiers: Sequence[str]) -> DataFrame:
    """Current cells pivoted back to one wide row per row key."""
    cur = current_cells(cells)
    return cur.groupBy("row_key").agg(*[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q)
                                        for q in qualifiers])


def get_rows(cells: DataFrame, keys: DataFrame, qualifiers: Sequence[str] | None = None) -> DataFrame:
    """Current cells of a set of row keys (``keys(row_key)``), optionally some columns."""
    cur = current_cells(cells).join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return cur.filter(F.col("qualifier").isin(*qualifiers)) if qualifiers else cur


def scan(cells: DataFrame, start: str | None = None, stop: str | None = None, prefix: str | None = None,
         fuzzy: str | None = None, reverse: bool = False, limit: int | None = None,
         keys_only: bool = False) -> DataFrame:
    """Current cells in the key range ``[start, stop)``, with a key prefix or a
    fixed-position pattern (``?`` matches one character); newest-first keys
    with ``reverse``; at most ``limit`` row keys."""
    cur = current_cells(cells)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    if prefix is not None:
        cond = cond & F.col("row_key").startswith(prefix)
    if fuzzy is not None:
        pattern = "".join("_" if ch == "?" else ch.replace("%", "\\%").replace("_", "\\_") for ch in fuzzy)
        cond = cond & F.col("row_key").like(pattern)
    cur = cur.filter(cond)
    if limit is not None:
        order = F.col("row_key").desc() if reverse else F.col("row_key").asc()
        first = cur.select("row_key").distinct().orderBy(order).limit(limit)
        cur = cur.join(first, "row_key", "left_semi")
    return cur.select("row_key").distinct() if keys_only else cur


def filter_rows(cells: DataFrame, tests: Sequence[tuple[str, str, object]], mode: str = "all",
                drop_missing: bool = False, numeric: bool = False) -> DataFrame:
    """Row keys whose current values pass value tests ``(qualifier, op, value)``
    (op one of = != < <= > >=), all of them or any; a row without the column
    passes unless ``drop_missing``.  Values compare as text unless ``numeric``."""
    cur = current_cells(cells)
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
    per_row = []
    for i, (q, op, v) in enumerate(tests):
        val = F.expr("try_cast(value AS DOUBLE)") if numeric else F.col("value")
        lit = F.lit(float(v)) if numeric else F.lit(str(v))
        hit = F.max(F.when(F.col("qualifier") == q, F.coalesce(ops[op](val, lit), F.lit(False)).cast("int")))
        per_row.append(hit.alias(f"_t{i}"))
    g = cur.groupBy("row_key").agg(*per_row)
    flags = [F.coalesce(F.col(f"_t{i}"), F.lit(0 if drop_missing else 1)) == 1 for i in range(len(tests))]
    cond = flags[0]
    for f in flags[1:]:
        cond = (cond & f) if mode == "all" else (cond | f)
    return g.filter(cond).select("row_key")


def page_columns(cells: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """A slice of each row's current qualifiers in byte order."""
    w = Window.partitionBy("row_key").orderBy("family", "qualifier")
    cur = current_cells(cells).withColumn("_n", F.row_number().over(w))
    return cur.filter((F.col("_n") > offset) & (F.col("_n") <= offset + limit)).drop("_n")


def versions(cells: DataFrame, n: int | None = None, t0=None, t1=None, ttl_ms: int | None = None,
             now_ms: int | None = None, min_versions: int = 0) -> DataFrame:
    """Cell versions: the last ``n`` of those in ``[t0, t1)``, and under a TTL
    (older than ``now - ttl`` expire, but ``min_versions`` newest always stay)."""
    puts = cells.filter(F.col("op") == "put")
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.col("ts").desc())
    d = puts
    if ttl_ms is not None:
        d = d.withColumn("_newest", F.row_number().over(w)).filter(
            (F.col("ts") >= F.lit(now_ms - ttl_ms)) | (F.col("_newest") <= min_versions)).drop("_newest")
    if t0 is not None:
        d = d.filter(F.col("ts") >= t0)
    if t1 is not None:
        d = d.filter(F.col("ts") < t1)
    d = d.withColumn("version", F.row_number().over(w))
    if n is not None:
        d = d.filter(F.col("version") <= n)
    return d


def counters(mutations: DataFrame) -> DataFrame:
    """Counter value after each mutation: a put sets it, an increment adds;
    the running sum restarts at every put."""
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy("ts")
    d = mutations.withColumn("_seg", F.sum((F.col("op") == "put").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy("row_key", "family", "qualifier", "_seg").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, 0)
    return d.withColumn("counter", F.sum(F.col("value").cast("long")).over(ws)).drop("_seg")


def apply_conditional(state: DataFrame, requests: DataFrame, key: str, order: str) -> DataFrame:
    """Replay guarded debits ``requests(key, order, amount)`` against starting
    balances ``state(key, balance)``: a request is accepted when the balance
    covers it.  Each key's requests fold in order with ``aggregate`` over the
    key's sorted array; the balance after each request is reported."""
    reqs = requests.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(order, "amount"))).alias("_r"))
    j = reqs.join(state, key, "left").withColumn("balance", F.coalesce("balance", F.lit(0)).cast("decimal(26,2)"))
    init = F.struct(F.col("balance").alias("bal"),
                    F.array().cast("array<struct<o:bigint,amount:decimal(26,2),ok:boolean,bal:decimal(26,2)>>")
                    .alias("out"))

    def step(acc, r):
        ok = acc["bal"] >= r["amount"]
        bal = F.when(ok, acc["bal"] - r["amount"]).otherwise(acc["bal"]).cast("decimal(26,2)")
        rec = F.struct(r[order].cast("bigint").alias("o"), r["amount"].cast("decimal(26,2)").alias("amount"),
                       ok.alias("ok"), bal.alias("bal"))
        return F.struct(bal.alias("bal"), F.concat(acc["out"], F.array(rec)).alias("out"))

    folded = j.select(key, F.aggregate("_r", init, step).alias("_f"))
    return folded.select(key, F.explode("_f.out").alias("x")).select(
        key, F.col("x.o").alias(order), F.col("x.amount").alias("amount"), F.col("x.ok").alias("accepted"),
        F.col("x.bal").alias("balance_after"))


def build_lookup(df: DataFrame, col: str, key: str, include: Sequence[str] = (), partitions: int | None = None
                 ) -> DataFrame:
    """A value-to-key lookup table with covered columns, range-partitioned and
    sorted by value so point and range reads touch few files."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(col, key, *include).repartitionByRange(n, col).sortWithinPartitions(col)


def cell_stats(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Row count, sum, mean and max of a numeric column; non-integers are
    skipped and an empty mean is 0."""
    cur = current_cells(cells).filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
    d = cur.withColumn("_v", F.expr("try_cast(value AS BIGINT)"))
    return d.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_v"), F.lit(0)).alias("sum"),
                 F.coalesce(F.avg("_v"), F.lit(0.0)).alias("mean"), F.max("_v").alias("max"))


def screen_mutations(mutations: DataFrame, min_age: int = 1, max_age: int = 150,
                     protected_prefix: str = "protected_") -> DataFrame:
    """Audit rows for incoming mutations with a rejection reason: ages outside
    ``[min_age, max_age]`` or not a number, and deletes of protected keys."""
    age = F.expr("try_cast(value AS INT)")
    reason = (F.when((F.col("op") == "delete_row") & F.col("row_key").startswith(protected_prefix),
                     "protected_key")
              .when((F.col("qualifier") == "age") & (F.col("op") == "put") & age.isNull(), "age_not_numeric")
              .when((F.col("qualifier") == "age") & (F.col("op") == "put") & ((age < min_age) | (age > max_age)),
                    "age_out_of_range"))
    return mutations.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
