"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
comparison helper.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest

from mercata.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="mercata-test-ckpt-")
    s = local_session(shuffle_partitions=8, extra={"spark.checkpoint.dir": ckpt,
                                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="mercata-wh-"),
                                                   "spark.driver.memory": "8g"})
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="mercata-test-")


def _norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x, digits) for x in v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def duckdb_rows(base_dir: str, sql: str, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


ALL_TABLES = ("provinces", "shoppers", "products", "order_log", "payments", "behavior_log", "change_log",
              "fund_transfers", "follows", "reviews", "access_requests", "logins", "run_events", "documents", "embeddings",
              "benchmark", "wallet_transfers", "coupon_log")


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 6):
    """The Spark result equals the SQL result as a multiset, columns by position."""
    cols, expected = duckdb_rows(base_dir, sql, ALL_TABLES)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm_value(v, digits) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm_value(v, digits) for v in r) for r in expected]
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)


def pytest_collection_modifyitems(config, items):
    if os.environ.get("RUN_SLOW") == "1":
        return
    skip = pytest.mark.skip(reason="slow; set RUN_SLOW=1")
    for item in items:
        if "slow" in item.keywords:
            item.add_marker(skip)
