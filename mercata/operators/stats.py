"""Exact statistics that scale with the data, not with the largest group.

``exact_percentiles`` never gathers a group's values in one buffer: it counts
each distinct value per group (combined map-side), accumulates the counts in
value order, and reads the values at the needed ranks.  Its memory follows
the number of distinct values, which for integer measures is bounded by
their range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str, ps: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Linear-interpolated percentiles: value at position p * (n - 1) of the
    sorted values of each group, interpolated between its two neighbours."""
    by = list(by)
    hist = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy(value)
    hist = hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    hist = hist.withColumn("_n", F.sum("_c").over(Window.partitionBy(*by)))
    aggs = [F.first("_n").alias("n")]
    for p, name in zip(ps, names):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_f"))
    g = hist.groupBy(*by).agg(*aggs)
    out = [*by, F.col("n").cast("bigint").alias("n")]
    for name in names:
        lo, hi, f = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"), F.col(f"_{name}_f")
        out.append((lo + (hi - lo) * f).alias(name))
    return g.select(*out)
