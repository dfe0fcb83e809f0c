"""Reusable data checks, reconciliation and drift measures.

Every check returns rows ``(check, actual, threshold, passed, severity)`` so
checks from many tables union into one report; checks on one table are
computed in one aggregation when passed together to ``run_checks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHECK_SCHEMA = "check STRING, actual DOUBLE, threshold DOUBLE, passed BOOLEAN, severity STRING"


def _row(name: str, actual: Column, threshold: float, passed: Column, severity: str) -> Column:
    return F.struct(F.lit(name).alias("check"), actual.cast("double").alias("actual"),
                    F.lit(float(threshold)).alias("threshold"), F.coalesce(passed, F.lit(False)).alias("passed"),
                    F.lit(severity).alias("severity"))


def run_checks(df: DataFrame, checks: Sequence[tuple[str, Column, float, callable, str]]) -> DataFrame:
    """Evaluate ``(name, aggregate, threshold, test, severity)`` checks over
    ``df`` in one pass; ``test(actual, threshold)`` returns the pass condition."""
    a = df.agg(*[agg.alias(f"_c{i}") for i, (_, agg, _, _, _) in enumerate(checks)])
    rows = [_row(n, F.col(f"_c{i}"), t, test(F.col(f"_c{i}"), F.lit(t)), sev)
            for i, (n, _, t, test, sev) in enumerate(checks)]
    return a.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def row_count(min_rows: int = 1, max_rows: int | None = None, severity: str = "error"):
    hi = max_rows if max_rows is not None else float("inf")
    return ("row_count", F.count(F.lit(1)), min_rows, lambda a, t: (a >= t) & (a <= F.lit(hi)), severity)


def null_rate(col: str, max_rate: float = 0.01, sentinels: Sequence = (), severity: str = "error"):
    bad = F.col(col).isNull()
    for s in sentinels:
        bad = bad | (F.col(col) == F.lit(s))
    rate = F.coalesce(F.try_divide(F.count_if(bad).cast("double"), F.count(F.lit(1)).cast("double")), F.lit(0.0))
    return (f"null_rate_{col}", rate, max_rate, lambda a, t: a <= t, severity)


def uniqueness(col: str, severity: str = "error"):
    """Rows minus distinct values; nulls count as duplicates."""
    return (f"duplicates_{col}", F.count(F.lit(1)) - F.countDistinct(col), 0, lambda a, t: a == t, severity)


def allowed_values(col: str, values: Sequence | None = None, low=None, high=None, pattern: str | None = None,
                   severity: str = "warn"):
    """Rows out of range, not listed or ill-formed; nulls pass."""
    ok = F.lit(True)
    if values is not None:
        ok = ok & F.col(col).isin(*values)
    if low is not None:
        ok = ok & (F.col(col) >= low)
    if high is not None:
        ok = ok & (F.col(col) <= high)
    if pattern is not None:
        ok = ok & F.col(col).rlike(rf"\A(?:{pattern})\z")
    bad = F.count_if(F.col(col).isNotNull() & ~F.coalesce(ok, F.lit(False)))
    return (f"bad_values_{col}", bad, 0, lambda a, t: a == t, severity)


def references(child: DataFrame, parent: DataFrame, key: str, max_orphans: int = 0, severity: str = "warn"
               ) -> DataFrame:
    """Orphan child rows: null keys and keys missing from the parent."""
    orphans = child.join(parent.select(key).distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return orphans.select(F.explode(F.array(_row(f"orphans_{key}", F.col("n"), max_orphans,
                                                 F.col("n") <= max_orphans, severity))).alias("r")).select("r.*")


def group_rule(df: DataFrame, keys: Sequence[str], measure: Column, low=None, high=None, name: str = "group_rule",
               severity: str = "warn") -> DataFrame:
    """Groups whose aggregate falls outside ``[low, high]``; the check fails when any does."""
    g = df.groupBy(*keys).agg(measure.alias("_m"))
    ok = F.lit(True)
    if low is not None:
        ok = ok & (F.col("_m") >= low)
    if high is not None:
        ok = ok & (F.col("_m") <= high)
    bad = g.agg(F.count_if(~F.coalesce(ok, F.lit(False))).alias("n"))
    return bad.select(F.explode(F.array(_row(name, F.col("n"), 0, F.col("n") == 0, severity))).alias("r")).select("r.*")


def freshness(df: DataFrame, ts: str, as_of: str, warn_hours: float = 12, error_hours: float = 24) -> DataFrame:
    """Age of the newest row in hours: warn past ``warn_hours``, error past ``error_hours``."""
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.max(ts))) / F.lit(3.6e9)
    a = df.agg(age.alias("h"))
    return a.select(F.explode(F.array(
        _row("freshness_warn", F.col("h"), warn_hours, F.col("h") <= warn_hours, "warn"),
        _row("freshness_error", F.col("h"), error_hours, F.col("h") <= error_hours, "error"))).alias("r")).select("r.*")


def reconcile(source: DataFrame, target: DataFrame, key: str, cols: Sequence[str], ranges: int = 16) -> DataFrame:
    """Counts, sums and a checksum per key range of two copies of a table;
    ``matches`` is false for every range that differs."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        h = F.xxhash64(*[F.col(c) for c in [key, *cols]]).cast("decimal(38,0)")
        return df.groupBy(F.pmod(F.xxhash64(key), F.lit(ranges)).alias("range")).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"), F.sum(h).alias(f"{tag}_checksum"))
    j = side(source, "source").join(side(target, "target"), "range", "full")
    return j.withColumn("matches", F.coalesce((F.col("source_rows") == F.col("target_rows"))
                                              & (F.col("source_checksum") == F.col("target_checksum")), F.lit(False)))


def diff(new: DataFrame, old: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """NEW, DELETED and CHANGED rows between two snapshots, nulls compared as values."""
    j = old.withColumn("_o", F.lit(True)).alias("o").join(new.withColumn("_n", F.lit(True)).alias("n"), key, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    kind = F.when(F.col("_o").isNull(), "NEW").when(F.col("_n").isNull(), "DELETED").when(~same, "CHANGED")
    return j.select(key, kind.alias("diff_type")).filter(F.col("diff_type").isNotNull())


def profile_drift(current: DataFrame, baseline: DataFrame, col: str, kind: str = "numeric") -> DataFrame:
    """Median shift, null-rate change and new categories between two samples."""
    def stats(df: DataFrame) -> DataFrame:
        return df.agg(F.percentile(F.col(col).cast("double"), 0.5).alias("median") if kind == "numeric"
                      else F.lit(None).cast("double").alias("median"),
                      F.try_divide(F.count_if(F.col(col).isNull()).cast("double"),
                                   F.count(F.lit(1)).cast("double")).alias("null_rate"))
    c, b = stats(current).first(), stats(baseline).first()
    new_cats = 0
    if kind == "categorical":
        new_cats = current.select(col).distinct().join(baseline.select(col).distinct(), col, "left_anti").count()
    shift = (abs(c["median"] - b["median"]) / abs(b["median"]) if kind == "numeric" and b["median"] else None)
    spark = current.sparkSession
    return spark.createDataFrame([(col, shift, (c["null_rate"] or 0) - (b["null_rate"] or 0), new_cats,
                                   bool(shift is not None and shift > 0.5))],
                                 "column STRING, median_shift DOUBLE, null_rate_change DOUBLE, new_categories BIGINT, "
                                 "drifted BOOLEAN")


def chi_square(current: DataFrame, baseline: DataFrame, col: str) -> DataFrame:
    """Chi-square statistic of current category counts against baseline shares."""
    c = current.groupBy(col).agg(F.count(F.lit(1)).alias("oc"))
    b = baseline.groupBy(col).agg(F.count(F.lit(1)).alias("ob"))
    j = c.join(b, col, "full").fillna(0, ["oc", "ob"])
    w = Window.partitionBy(F.lit(1))
    # One row per category: a small table.
    j = j.withColumns({"nc": F.sum("oc").over(w), "nb": F.sum("ob").over(w), "k": F.count(F.lit(1)).over(w)})
    j = j.withColumn("exp", F.col("nc") * (F.col("ob") + 0.5) / (F.col("nb") + 0.5 * F.col("k")))
    return j.agg(F.sum((F.col("oc") - F.col("exp")) * (F.col("oc") - F.col("exp")) / F.col("exp")).alias("chi_square"),
                 F.count(F.lit(1)).alias("categories"))


def quality_gate(report: DataFrame) -> None:
    """Raise when an error check failed."""
    failed = [r.check for r in report.filter(~F.col("passed") & (F.col("severity") == "error")).collect()]
    if failed:
        raise RuntimeError("quality gate failed: " + ", ".join(sorted(failed)))
