"""General-purpose relational operators that are more than one Spark call.

Single calls (``select``, ``filter``, ``join``, ``groupBy().agg``,
``orderBy().limit``, ``unionByName``, ``pivot``, ``cube``) are used directly
and not wrapped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.operators.timeline import running_max_by_key

# --------------------------------------------------------------------------- projections


def band(c: Column, thresholds: Sequence[float], labels: Sequence[str]) -> Column:
    """Searched CASE: the label of the highest threshold at or below the value.
    ``labels`` has one more entry than ``thresholds`` (the band below the first)."""
    assert len(labels) == len(thresholds) + 1
    out = F.lit(labels[0])
    for t, label in zip(thresholds, labels[1:]):
        out = F.when(c >= t, F.lit(label)).otherwise(out)
    return F.when(c.isNull(), None).otherwise(out)


def recode(c: Column, mapping: Mapping, default=None) -> Column:
    """Simple CASE: map listed values, else ``default`` (or keep the value)."""
    out = c if default is None else F.lit(default)
    for k, v in reversed(list(mapping.items())):
        out = F.when(c == F.lit(k), F.lit(v)).otherwise(out)
    return out


def route(df: DataFrame, branches: Sequence[tuple[str, Column]], rest: str = "rest") -> DataFrame:
    """Add ``route``: the name of the first branch whose condition holds."""
    out = F.lit(rest)
    for name, cond in reversed(list(branches)):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return df.withColumn("route", out)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Repeatable sample: a row is in when the seeded hash of its key falls
    below the fraction, whatever the partitioning."""
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000))


def sample_bucket(df: DataFrame, key: str, x: int, y: int) -> DataFrame:
    """Bucket ``x`` of ``y`` (1-based) by the non-negative remainder of an integer key."""
    return df.filter(F.pmod(F.col(key), F.lit(y)) == x - 1)


def surrogate_key(*cols: str) -> Column:
    """MD5 over the columns, with nulls kept distinct from empty strings."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts))


def spread_key(c: str, mode: str = "salt", buckets: int = 10) -> Column:
    """Row keys that spread sequential ids over key ranges: a salt prefix,
    the reversed key, or an MD5 prefix."""
    text = F.col(c).cast("string")
    if mode == "salt":
        width = len(str(buckets - 1))
        return F.concat(F.lpad(F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("string"), width, "0"),
                        F.lit("_"), text)
    if mode == "reverse":
        return F.reverse(text)
    if mode == "md5":
        return F.concat(F.substring(F.md5(text), 1, 8), F.lit("_"), text)
    raise ValueError(mode)


def json_fields(df: DataFrame, col: str, fields: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Typed fields of a JSON string column, with a default where a field is
    missing, null or the text does not parse.  ``fields``: name -> (type, default)."""
    schema = ", ".join(f"`{k}` {t}" for k, (t, _) in fields.items())
    parsed = F.from_json(F.col(col), schema, {"mode": "PERMISSIVE"})
    return df.withColumns({k: F.coalesce(parsed.getField(k), F.lit(d).cast(t)) for k, (t, d) in fields.items()})


def parse_lines(df: DataFrame, col: str, schema: str, sep: str = ",") -> DataFrame:
    """Delimited lines to typed columns."""
    return df.select("*", F.from_csv(F.col(col), schema, {"sep": sep}).alias("_p")).select("*", "_p.*").drop("_p")


# --------------------------------------------------------------------------- joins


def join_small(fact: DataFrame, dim: DataFrame, on, how: str = "left", max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``dim`` only after counting it: at most ``max_rows`` rows go to
    every task; a larger dimension is joined by shuffle (with AQE's skew
    handling)."""
    n = dim.count()
    return fact.join(F.broadcast(dim) if n <= max_rows else dim, on, how)


def asof_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              right_cols: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """For each left row, the latest right row of its key with ``right_ts <=
    left_ts`` (ties on time broken by ``order``, highest wins).

    Both sides go into one time-ordered stream per key, right rows first on
    equal times, and a running maximum carries the latest right row forward,
    so no range join and no per-key pairs are formed; the maximum runs per
    (key, day) with earlier days' maxima carried in, so no key is one task.
    """
    rs = right.select(F.col(key), F.unix_micros(F.col(right_ts).cast("timestamp")).alias("_t"),
                      F.lit(0).alias("_k"),
                      F.struct(F.unix_micros(F.col(right_ts).cast("timestamp")).alias("_rt"),
                               *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                               *[F.col(c) for c in right_cols]).alias("_r"))
    ls = left.select(F.col(key), F.unix_micros(F.col(left_ts).cast("timestamp")).alias("_t"), F.lit(1).alias("_k"),
                     F.struct(*[F.col(c) for c in left.columns]).alias("_l"))
    rs = rs.withColumn("_l", F.lit(None).cast(ls.schema["_l"].dataType))
    ls = ls.withColumn("_r", F.lit(None).cast(rs.schema["_r"].dataType))
    u = rs.unionByName(ls)
    day = F.floor(F.col("_t") / F.lit(86_400_000_000))
    u = running_max_by_key(u, key, day, [F.col("_t"), F.col("_k")], "_r", "_m").filter(F.col("_k") == 1)
    return u.select(*[F.col(f"_l.{c}").alias(c) for c in left.columns],
                    *[F.col(f"_m.{c}").alias(c) for c in right_cols])


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower_secs: int, upper_secs: int, how: str = "inner") -> DataFrame:
    """Rows with equal key and ``right_ts`` in ``[left_ts + lower, left_ts + upper]``."""
    lo = F.col(f"l.{left_ts}") + F.make_dt_interval(secs=F.lit(lower_secs))
    hi = F.col(f"l.{left_ts}") + F.make_dt_interval(secs=F.lit(upper_secs))
    cond = (F.col(f"l.{key}") == F.col(f"r.{key}")) & F.col(f"r.{right_ts}").between(lo, hi)
    return left.alias("l").join(right.alias("r"), cond, how)


def compare_to_group(df: DataFrame, key: str, col: str, agg: str = "avg") -> DataFrame:
    """Rows above their group's mean (``avg``) or at its maximum (``max``)."""
    stat = (F.avg if agg == "avg" else F.max)(F.col(col)).over(Window.partitionBy(key))
    d = df.withColumn("_g", stat)
    return (d.filter(F.col(col) > F.col("_g")) if agg == "avg" else d.filter(F.col(col) == F.col("_g"))).drop("_g")


# --------------------------------------------------------------------------- aggregation


def ordered_concat(df: DataFrame, keys: Sequence[str], col: str, order: str, sep: str = ",") -> DataFrame:
    """GROUP_CONCAT of ``col`` in ``order`` per group."""
    g = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(order), F.col(col)))).alias("_s"))
    return g.select(*keys, F.array_join(F.transform("_s", lambda x: x[col].cast("string")), sep).alias(col))


def salted_distinct_count(df: DataFrame, keys: Sequence[str], col: str, salts: int = 16) -> DataFrame:
    """Exact distinct count per group, spread over ``salts`` sub-groups by a
    hash of the counted value (a value lands in one sub-group only), so a hot
    group is counted by many tasks."""
    salt = F.pmod(F.xxhash64(F.col(col)), F.lit(salts))
    part = df.groupBy(*keys, salt.alias("_salt")).agg(F.countDistinct(col).alias("_n"))
    return part.groupBy(*keys).agg(F.sum("_n").alias(f"distinct_{col}"))


def salted_sum(df: DataFrame, keys: Sequence[str], col: str, salts: int = 16, salt_col: str | None = None) -> DataFrame:
    """Two-step sum: per (key, salt) first, then per key."""
    basis = [F.col(salt_col)] if salt_col else [F.col(c) for c in df.columns]
    salt = F.pmod(F.xxhash64(*basis), F.lit(salts))
    part = df.groupBy(*keys, salt.alias("_salt")).agg(F.sum(col).alias("_s"))
    return part.groupBy(*keys).agg(F.sum("_s").alias(col))


def hll_state(df: DataFrame, keys: Sequence[str], col: str, lg_k: int = 12) -> DataFrame:
    """Mergeable approximate distinct-count sketches per group."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(col), lg_k).alias("sketch"))


def hll_rollup(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union sketches to coarser groups and estimate."""
    return states.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"))


# --------------------------------------------------------------------------- windows


def moving_range(df: DataFrame, by: Sequence[str], ts: str, col: str, span_secs: int) -> DataFrame:
    """Sum, mean and count over the trailing ``span_secs`` including both ends."""
    w = (Window.partitionBy(*by).orderBy(F.unix_micros(F.col(ts)))
         .rangeBetween(-span_secs * 1_000_000, 0))
    return df.withColumns({f"{col}_sum": F.sum(col).over(w), f"{col}_avg": F.avg(col).over(w),
                           f"{col}_n": F.count(col).over(w)})


def moving_rows(df: DataFrame, by: Sequence[str], order: str, col: str, n: int) -> DataFrame:
    """Mean of the current and ``n`` preceding rows."""
    return df.withColumn(f"{col}_mavg", F.avg(col).over(Window.partitionBy(*by).orderBy(order).rowsBetween(-n, 0)))


def period_start(ts: str, grain: str) -> Column:
    return F.date_trunc(grain, F.col(ts))


# --------------------------------------------------------------------------- layout


def zorder_key(cols: Sequence[str]) -> Column:
    """Bit-interleaved key of several integer columns (Morton order), so a
    range sort on it clusters rows that are close in every column.  All 64 bits
    count, from the highest down; the key is an array of numbers of 62 bits."""
    bits = [F.shiftrightunsigned(F.col(c).cast("long"), b).bitwiseAND(F.lit(1)) if b < 63
            else (F.col(c).cast("long") >= 0).cast("long") for b in reversed(range(64)) for c in reversed(cols)]
    words = [bits[i:i + 62] for i in range(0, len(bits), 62)]
    return F.array(*[reduce(lambda x, bit: F.shiftleft(x, 1).bitwiseOR(bit), word) for word in words])


def cluster(df: DataFrame, cols: Sequence[str], zorder: bool = False, partitions: int | None = None) -> DataFrame:
    """Lay rows out by sort key (or Z-order) so file statistics let scans skip data."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = zorder_key(cols) if zorder else None
    if key is not None:
        return df.withColumn("_z", key).repartitionByRange(n, "_z").sortWithinPartitions("_z").drop("_z")
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
