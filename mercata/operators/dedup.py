"""Keep the newest row per key.

Written as a grouped ``max`` over a struct whose leading fields are the order
columns, so Spark combines a key's rows map-side (partial aggregation) before
the shuffle on the key.  Ties on every order column resolve to the largest
remaining values, which is deterministic.

The struct carries every column of ``df``; select only the columns needed
before calling, since the optimizer cannot prune fields out of the maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def latest_as_of(df: DataFrame, keys: Sequence[str], ts: str, as_of, order: Sequence[str] = ()) -> DataFrame:
    """The newest row per key among rows with ``ts <= as_of``."""
    return keep_latest(df.filter(F.col(ts) <= F.lit(str(as_of)).cast("timestamp")), keys, [ts, *order])
