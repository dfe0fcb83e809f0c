"""Streams equal their batch definitions: tables are cut into files that land
one per micro-batch, in arrival order, and the final outputs are compared."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercata.plans import behavior as b
from mercata.sources.tables import SCHEMAS, stream_table
from mercata.streaming import jobs as j


def _land(src: str, folder: str, files: int, order: str | None = None, extra: list[pd.DataFrame] = ()) -> str:
    """Write ``src`` as ``files`` Parquet files (plus ``extra`` ones) with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    pdf = table.to_pandas()
    if order:
        pdf = pdf.sort_values(order, kind="stable")
    chunks = [pdf.iloc[len(pdf) * k // files: len(pdf) * (k + 1) // files] for k in range(files)]
    for i, chunk in enumerate([*chunks, *extra]):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def _rows(df, digits=6):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=str)


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="mercata-stream-")


def test_user_minutes_equal_batch(spark, small_dir, tmp):
    land = _land(f"{small_dir}/behavior_log.parquet", f"{tmp}/in", 3)
    shoppers = spark.read.parquet(f"{small_dir}/shoppers.parquet")
    j.run_user_minutes(stream_table(spark, land, "behavior_log", max_files=1), shoppers, f"{tmp}/t",
                       f"{tmp}/ck").awaitTermination()
    got = j.read_user_minutes(spark, f"{tmp}/t", shoppers)
    assert _rows(got) == _rows(b.realtime_user_minute_stream(spark, small_dir))


def test_running_reach_and_tiers_equal_batch(spark, small_dir, tmp):
    land = _land(f"{small_dir}/behavior_log.parquet", f"{tmp}/in", 3)
    j.run_item_reach(stream_table(spark, land, "behavior_log", max_files=1), f"{tmp}/reach",
                     f"{tmp}/ck1").awaitTermination()
    j.run_user_tiers(stream_table(spark, land, "behavior_log", max_files=1), f"{tmp}/tiers",
                     f"{tmp}/ck2").awaitTermination()
    assert _rows(j.read_item_reach(spark, f"{tmp}/reach")) == _rows(b.running_item_reach(spark, small_dir))
    assert _rows(j.read_user_tiers(spark, f"{tmp}/tiers")) == _rows(b.running_user_tiers(spark, small_dir))


def _sentinels(schema: pa.Schema, make) -> list[pd.DataFrame]:
    # Two made-up rows far in the future: the first moves the watermark past all
    # real rows, the second gives the stream one more batch to emit them.
    out = []
    for k in (1, 2):
        df = pd.DataFrame([make(k)]).reindex(columns=schema.names).astype(object)
        for f in schema:
            if pa.types.is_decimal(f.type):
                df[f.name] = df[f.name].map(lambda v: None if pd.isna(v) else Decimal(str(v)))
            else:
                df[f.name] = df[f.name].map(lambda v: None if not isinstance(v, str) and pd.isna(v) else v)
        out.append(df)
    return out


def test_window_top_items_emitted_once_after_close(spark, small_dir, tmp):
    src = f"{small_dir}/behavior_log.parquet"
    schema = pq.read_schema(src)
    far = pd.Timestamp("2030-01-01", tz="UTC")
    extra = _sentinels(schema, lambda k: {"event_time": far + pd.Timedelta(days=k), "server_time": far,
                                          "event_type": "pv", "item_id": -k, "session_id": "x"})
    land = _land(src, f"{tmp}/in", 3, order="event_time", extra=extra)
    j.run_window_top_items(stream_table(spark, land, "behavior_log", max_files=1), f"{tmp}/out",
                           f"{tmp}/ck").awaitTermination()
    got = spark.read.parquet(f"{tmp}/out/batch_id=*").drop("batch_id").filter(F.col("item_id") > 0)
    assert _rows(got) == _rows(b.window_top_items(spark, small_dir))


def test_schemas_declared_for_stream_tables():
    assert set(SCHEMAS) >= {"order_log", "payments", "behavior_log", "change_log"}


def test_user_sessions_stream_equals_batch(spark, small_dir, tmp):
    src = f"{small_dir}/behavior_log.parquet"
    far = pd.Timestamp("2030-01-01", tz="UTC")
    extra = _sentinels(pq.read_schema(src), lambda k: {"event_time": far + pd.Timedelta(days=k), "server_time": far,
                                                      "user_id": -k, "event_type": "pv", "session_id": "x"})
    land = _land(src, f"{tmp}/in", 3, order="event_time", extra=extra)
    j.run_user_sessions(stream_table(spark, land, "behavior_log", max_files=1), f"{tmp}/out",
                        f"{tmp}/ck").awaitTermination()
    got = spark.read.parquet(f"{tmp}/out/batch_id=*").drop("batch_id").filter(F.col("user_id") > 0)
    assert _rows(got) == _rows(b.user_sessions(spark, small_dir))


def test_activity_features_stream_equals_backfill(spark, small_dir, tmp):
    from mercata.plans import features

    land = _land(f"{small_dir}/behavior_log.parquet", f"{tmp}/in", 3)
    j.run_activity_features(stream_table(spark, land, "behavior_log", max_files=1), f"{tmp}/t",
                            f"{tmp}/ck").awaitTermination()
    assert _rows(j.read_activity_features(spark, f"{tmp}/t")) == _rows(features.activity_features(spark, small_dir))
