"""Keyed changes over plain tables: upserts, conditional merges, partial
updates, versioned history, schema evolution and incremental loads.

Every operator returns the new table as a DataFrame; writing it to a new path
(or a new version folder) is left to the caller, never over an input that is
still being read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.operators.dedup import keep_latest


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], precombine: str | None = None) -> DataFrame:
    """Replace matching rows and insert the rest.  Without ``precombine`` the
    source wins; with it, the row with the greatest ``precombine`` wins among
    target and source."""
    if precombine:
        both = target.withColumn("_src", F.lit(0)).unionByName(source.withColumn("_src", F.lit(1)))
        return keep_latest(both, keys, [precombine, "_src"]).drop("_src")
    src = source.dropDuplicates(list(keys))
    return target.join(src.select(*keys), list(keys), "left_anti").unionByName(src)


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
          clauses: Sequence[tuple[str, Column | None, Mapping[str, Column] | None]]) -> DataFrame:
    """MERGE: for matched rows the first clause whose condition holds applies
    (``("update", cond, set)`` or ``("delete", cond, None)``); unmatched source
    rows are inserted by an ``("insert", cond, None)`` clause.  Conditions may
    use ``t.<col>`` and ``s.<col>``."""
    cols = target.columns
    t_marks = target.withColumn("_tp", F.lit(True)).alias("t")
    s_marks = source.withColumn("_sp", F.lit(True)).alias("s")
    j = t_marks.join(s_marks, list(keys), "full")
    matched = F.coalesce(F.col("_tp"), F.lit(False)) & F.coalesce(F.col("_sp"), F.lit(False))
    only_s = F.col("_tp").isNull()
    action, clause = F.lit("keep"), F.lit(-1)
    for i, (kind, cond, _) in reversed([(i, c) for i, c in enumerate(clauses) if c[0] in ("update", "delete")]):
        holds = matched & F.coalesce(cond if cond is not None else F.lit(True), F.lit(False))
        action, clause = F.when(holds, F.lit(kind)).otherwise(action), F.when(holds, F.lit(i)).otherwise(clause)
    ins = [c for c in clauses if c[0] == "insert"]
    ins_cond = F.coalesce(ins[0][1] if ins and ins[0][1] is not None else F.lit(bool(ins)), F.lit(False))
    action = F.when(only_s, F.when(ins_cond, F.lit("insert")).otherwise(F.lit("drop"))).otherwise(action)
    j = j.withColumn("_action", action).withColumn("_clause", clause)
    out_cols = []
    for c in cols:
        if c in keys:
            out_cols.append(F.col(c))
            continue
        val = F.when(F.col("_action") == "insert", F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        for i, (kind, _, sets) in enumerate(clauses):
            if kind == "update" and sets and c in sets:
                val = F.when((F.col("_action") == "update") & (F.col("_clause") == i), sets[c]).otherwise(val)
        out_cols.append(val.alias(c))
    return j.filter(~F.col("_action").isin("delete", "drop")).select(*out_cols)


def patch(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert only the columns present in ``changes``; other columns keep
    their stored values (null for new keys)."""
    change_cols = [c for c in changes.columns if c not in keys]
    j = target.alias("t").join(changes.withColumn("_hit", F.lit(True)).alias("c"), list(keys), "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in change_cols:
            out.append(F.when(F.col("_hit"), F.col(f"c.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def update_where(df: DataFrame, cond: Column, sets: Mapping[str, Column]) -> DataFrame:
    """Bulk UPDATE; rows where the condition is null keep their values."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Bulk DELETE; rows where the condition is null stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


# --------------------------------------------------------------------------- versioned history
# History rows: (key..., data columns..., _version BIGINT, _commit_ts TIMESTAMP, _op STRING in I/U/D)


def snapshot_at(history: DataFrame, keys: Sequence[str], version: int | None = None, ts=None) -> DataFrame:
    """The table as of a version (or commit time): newest row per key, deletes dropped."""
    h = history
    if version is not None:
        h = h.filter(F.col("_version") <= version)
    if ts is not None:
        h = h.filter(F.col("_commit_ts") <= F.lit(str(ts)).cast("timestamp"))
    latest = keep_latest(h, keys, ["_version"])
    return latest.filter(F.col("_op") != "D").drop("_version", "_commit_ts", "_op")


def changes_between(history: DataFrame, keys: Sequence[str], v0: int, v1: int) -> DataFrame:
    """Net changes from version ``v0`` to ``v1``: insert, delete and update
    pre-image and post-image rows (``_change_type``)."""
    data = [c for c in history.columns if c not in (*keys, "_version", "_commit_ts", "_op")]
    a = snapshot_at(history, keys, v0).withColumn("_a", F.lit(True)).alias("a")
    b = snapshot_at(history, keys, v1).withColumn("_b", F.lit(True)).alias("b")
    j = a.join(b, list(keys), "full")
    same = F.lit(True)
    for c in data:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    def pick(side):
        return [F.col(f"{side}.{c}").alias(c) for c in data]
    ins = j.filter(F.col("_a").isNull()).select(*keys, *pick("b"), F.lit("insert").alias("_change_type"))
    dele = j.filter(F.col("_b").isNull()).select(*keys, *pick("a"), F.lit("delete").alias("_change_type"))
    upd = j.filter(F.col("_a") & F.col("_b") & ~same)
    pre = upd.select(*keys, *pick("a"), F.lit("update_preimage").alias("_change_type"))
    post = upd.select(*keys, *pick("b"), F.lit("update_postimage").alias("_change_type"))
    return ins.unionByName(dele).unionByName(pre).unionByName(post)


def history_summary(history: DataFrame) -> DataFrame:
    """Commit time and changed-row counts per version."""
    return history.groupBy("_version").agg(
        F.max("_commit_ts").alias("commit_ts"), F.count_if(F.col("_op") == "I").alias("inserted"),
        F.count_if(F.col("_op") == "U").alias("updated"), F.count_if(F.col("_op") == "D").alias("deleted"))


def collapse_history(history: DataFrame, keys: Sequence[str], keep_last: int = 5) -> DataFrame:
    """Fold all but the newest ``keep_last`` versions into one base version;
    snapshots at the kept versions are unchanged."""
    top = history.agg(F.max("_version")).first()[0]
    if top is None:
        return history
    cutoff = top - keep_last
    base = keep_latest(history.filter(F.col("_version") <= cutoff), keys, ["_version"]) \
        .filter(F.col("_op") != "D").withColumn("_version", F.lit(cutoff).cast("long")).withColumn("_op", F.lit("I"))
    return base.unionByName(history.filter(F.col("_version") > cutoff))


def evolve(old: DataFrame, new: DataFrame, renames: Mapping[str, str] | None = None, drops: Sequence[str] = (),
           policy: str = "evolve") -> DataFrame:
    """Combine two batches whose columns were added, dropped, renamed or
    widened.  ``evolve`` unions by name with nulls for missing columns and
    widens types; ``fail`` raises on any difference; ``ignore`` keeps the old
    columns only."""
    for a, b in (renames or {}).items():
        old = old.withColumnRenamed(a, b)
    old = old.drop(*drops)
    new = new.drop(*drops)
    if policy == "fail" and [(f.name, f.dataType) for f in old.schema] != [(f.name, f.dataType) for f in new.schema]:
        raise ValueError("schemas differ")
    if policy == "ignore":
        return old.unionByName(new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(old.schema[c].dataType)
                                            .alias(c) for c in old.columns]))
    out_types: dict[str, T.DataType] = {}
    for f in [*old.schema, *new.schema]:
        out_types[f.name] = _wider(out_types.get(f.name), f.dataType)
    def cast(df):
        return df.select(*[F.col(c).cast(t).alias(c) if c in df.columns
                                      else F.lit(None).cast(t).alias(c) for c, t in out_types.items()])
    return cast(old).unionByName(cast(new))


def _wider(a: T.DataType | None, b: T.DataType) -> T.DataType:
    if a is None or a == b:
        return b
    order = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]
    if a in order and b in order:
        return order[max(order.index(a), order.index(b))]
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        return T.DecimalType(min(38, max(a.precision - a.scale, b.precision - b.scale) + scale), scale)
    return T.StringType()


def sync(target: DataFrame | None, source: DataFrame, mode: str, cursor: str | None = None,
         keys: Sequence[str] = ()) -> DataFrame:
    """Load ``source`` into ``target``: ``full`` overwrite, ``append`` rows past
    the target's greatest cursor, or ``dedup`` append then keep the newest per key."""
    if mode == "full" or target is None:
        return source
    newest = target.agg(F.max(cursor)).first()[0]
    fresh = source if newest is None else source.filter(F.col(cursor) > F.lit(newest))
    out = target.unionByName(fresh)
    return keep_latest(out, keys, [cursor]) if mode == "dedup" else out


def incremental_model(target: DataFrame | None, source: DataFrame, ts: str, keys: Sequence[str],
                      lookback_hours: int = 3, strategy: str = "merge", transform=None) -> DataFrame:
    """Reprocess source rows from ``lookback_hours`` before the target's newest
    time and fold them in: ``merge`` (upsert by key), ``delete_insert`` (replace
    the reprocessed window) or ``append``."""
    transform = transform or (lambda d: d)
    if target is None:
        return transform(source)
    newest = target.agg(F.max(ts)).first()[0]
    since = F.lit(newest).cast("timestamp") - F.make_dt_interval(hours=F.lit(lookback_hours))
    fresh = transform(source.filter(F.col(ts) >= since)) if newest is not None else transform(source)
    if strategy == "append":
        return target.unionByName(fresh)
    if strategy == "delete_insert":
        return target.filter(F.col(ts) < since).unionByName(fresh) if newest is not None else fresh
    return upsert(target, fresh, keys)


def route_cdc(changes: DataFrame, rules: Mapping[str, Mapping]) -> dict[str, DataFrame]:
    """Per source table: filter, projection, column masks, dropped columns and
    regex renames.  ``rules[table] = {"where": Column, "columns": [...],
    "mask": {col: fn}, "drop": [...], "rename": (pattern, replacement)}``."""
    import re

    out = {}
    for table, rule in rules.items():
        d = changes.filter(F.col("table") == table)
        if rule.get("where") is not None:
            d = d.filter(rule["where"])
        if rule.get("columns"):
            d = d.select(*rule["columns"])
        for c, fn in (rule.get("mask") or {}).items():
            d = d.withColumn(c, fn(F.col(c)))
        d = d.drop(*(rule.get("drop") or []))
        if rule.get("rename"):
            pat, rep = rule["rename"]
            d = d.select(*[F.col(c).alias(re.sub(pat, rep, c)) for c in d.columns])
        out[table] = d
    return out


def versions_at(history: DataFrame, key: str, ts_from: str, ts_to: str, at) -> DataFrame:
    """Type-2 rows valid at ``at`` (half-open ``[from, to)``, null ``to`` open)."""
    t = F.lit(str(at)).cast("timestamp")
    return history.filter((F.col(ts_from) <= t) & (F.col(ts_to).isNull() | (t < F.col(ts_to))))


def scd2_close_open(dim: DataFrame, snapshot: DataFrame, key: str, check_cols: Sequence[str], at) -> DataFrame:
    """One type-2 step: versions of changed or deleted keys close at ``at``;
    changed and new keys open a version at ``at``; unchanged rows stay."""
    t = F.lit(str(at)).cast("timestamp")
    cur = dim.filter(F.col("valid_to").isNull())
    closed_hist = dim.filter(F.col("valid_to").isNotNull())
    j = cur.alias("d").join(snapshot.withColumn("_s", F.lit(True)).alias("s"), key, "full")
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}"))
    has_d, has_s = F.col("d.valid_from").isNotNull(), F.coalesce(F.col("_s"), F.lit(False))
    keep = j.filter(has_d & has_s & same).select(key, *[F.col(f"d.{c}").alias(c) for c in check_cols],
                                                 F.col("d.valid_from").alias("valid_from"),
                                                 F.lit(None).cast("timestamp").alias("valid_to"))
    close = j.filter(has_d & (~has_s | ~same)).select(key, *[F.col(f"d.{c}").alias(c) for c in check_cols],
                                                      F.col("d.valid_from").alias("valid_from"), t.alias("valid_to"))
    open_ = j.filter(has_s & (~has_d | ~same)).select(key, *[F.col(f"s.{c}").alias(c) for c in check_cols],
                                                      t.alias("valid_from"),
                                                      F.lit(None).cast("timestamp").alias("valid_to"))
    cols = [key, *check_cols, "valid_from", "valid_to"]
    return closed_hist.select(*cols).unionByName(keep).unionByName(close).unionByName(open_)
