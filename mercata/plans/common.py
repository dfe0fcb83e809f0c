"""Cleaned views of the raw tables that many jobs start from.

Each is a lazy DataFrame; Catalyst prunes the columns a job does not use and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.columns import SOLD_STATUSES, norm, ts_lit
from mercata.operators.dedup import keep_latest


def _narrow(order_log: DataFrame, cols) -> DataFrame:
    if not cols:
        return order_log
    keep = ["order_id", "update_time", "dt", *[c for c in cols if c not in ("order_id", "update_time", "dt")]]
    return order_log.select(*keep)


def latest_orders(order_log: DataFrame, cols=None) -> DataFrame:
    """Each order's latest state: its row with the greatest update_time (then dt).

    Pass ``cols`` to carry only those columns: the newest row is picked by
    maximising a struct of the carried columns, which the optimizer cannot
    prune afterwards, so naming them keeps the scan and the shuffle narrow.
    """
    return keep_latest(_narrow(order_log, cols), ["order_id"], ["update_time", "dt"])


def sold_orders(order_log: DataFrame, cols=None) -> DataFrame:
    """Latest states that are paid, shipped or completed."""
    cols = None if cols is None else [*cols, "order_status"]
    return latest_orders(order_log, cols).filter(norm("order_status").isin(*SOLD_STATUSES))


def success_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(norm("status") == "success")


def typed_events(behavior_log: DataFrame) -> DataFrame:
    """Click events with a normalised ``type`` column."""
    return behavior_log.withColumn("type", norm("event_type"))


def order_states_at(order_log: DataFrame, at, cols=None) -> DataFrame:
    """Each order's state at time ``at``: the newest row with update_time <= at."""
    return keep_latest(_narrow(order_log, cols).filter(F.col("update_time") <= ts_lit(at)), ["order_id"],
                       ["update_time", "dt"])
