"""History, CDC, rollups and storage jobs: SQL statements where SQL states the
result plainly, and a sequential replay of the change log where it does not."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
import pytest

from mercata.plans import changes as c
from mercata.plans import rollups as r
from mercata.plans import storage as s
from tests.conftest import assert_same_rows

CASES = [
    (c.order_snapshot_at, c.ORDER_SNAPSHOT_AT_SQL),
    (c.order_changes_between, c.ORDER_CHANGES_BETWEEN_SQL),
    (c.order_state_diff, c.ORDER_STATE_DIFF_SQL),
    (c.order_table_upsert, c.ORDER_TABLE_UPSERT_SQL),
    (r.item_view_rollups, r.ITEM_VIEW_ROLLUPS_SQL),
    (r.uv_sketch_rollup, r.UV_SKETCH_ROLLUP_SQL),
    (r.account_balances, r.ACCOUNT_BALANCES_SQL),
    (s.behavior_retention_purge, s.BEHAVIOR_RETENTION_PURGE_SQL),
    (s.partition_row_counts, s.PARTITION_ROW_COUNTS_SQL),
    (s.consumer_lag, s.CONSUMER_LAG_SQL),
    (s.erase_subjects, s.ERASE_SUBJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


# --------------------------------------------------------------------------- replay of the change log


def _changes(base: str, topic: str) -> list[dict]:
    log = pd.read_parquet(f"{base}/change_log.parquet")
    out, seen = [], set()
    for v in log.loc[log.topic == topic, "msg_value"]:
        if v is None:
            continue
        try:
            e = json.loads(v)
        except ValueError:
            continue
        if not isinstance(e, dict) or e.get("op") not in ("r", "c", "u", "d"):
            continue
        pos = (e["source"]["file"], e["source"]["pos"])
        if pos in seen:
            continue
        seen.add(pos)
        key = (e.get("after") or e.get("before"))["id"]
        out.append({"key": key, "op": e["op"], "pos": pos, "ts": e["source"]["ts_ms"],
                    "after": e.get("after")})
    return sorted(out, key=lambda x: x["pos"])


def test_cdc_user_state_replays_log(spark, mid_dir):
    state = {}
    for row in pd.read_parquet(f"{mid_dir}/shoppers.parquet").itertuples():
        state[row.user_id] = (row.username, row.phone, row.city, int(row.status))
    for ch in _changes(mid_dir, "shop.shop.user_info"):
        if ch["op"] == "d":
            state.pop(ch["key"], None)
        else:
            a = ch["after"]
            state[ch["key"]] = (a.get("username"), a.get("phone"), a.get("city"), a.get("status"))

    def mask(p):
        return None if p is None else p[:3] + "****" + p[7:]

    expect = {k: (v[0], mask(v[1]), v[2], v[3]) for k, v in state.items()}
    got = {x.user_id: (x.username, x.phone_masked, x.city, x.status)
           for x in c.cdc_user_state(spark, mid_dir).collect()}
    assert got == expect


def _cells(base):
    puts, deletes = [], []
    for ch in _changes(base, "shop.shop.user_info"):
        if ch["op"] == "d":
            deletes.append((str(ch["key"]), ch["ts"], ch["pos"]))
            continue
        for q in ("username", "phone", "city", "status", "update_time"):
            v = ch["after"].get(q)
            if v is not None:
                puts.append((str(ch["key"]), q, str(v), ch["ts"], ch["pos"]))
    return puts, deletes


def test_profile_cells_current_replays_cells(spark, mid_dir):
    puts, deletes = _cells(mid_dir)
    newest = {}
    for rk, q, v, ts, pos in puts:
        if (rk, q) not in newest or (ts, pos) > newest[(rk, q)][1]:
            newest[(rk, q)] = (v, (ts, pos))
    last_del = {}
    for rk, ts, pos in deletes:
        last_del[rk] = max(last_del.get(rk, (ts, pos)), (ts, pos))
    rows = {}
    for (rk, q), (v, at) in newest.items():
        if rk in last_del and last_del[rk] >= at:
            continue
        rows.setdefault(rk, {})[q] = v
    expect = {rk: tuple(d.get(q) for q in ("username", "phone", "city", "status")) for rk, d in rows.items()}
    got = {x.row_key: (x.username, x.phone, x.city, x.status)
           for x in c.profile_cells_current(spark, mid_dir).collect()}
    assert got == expect


def test_cell_versions_keeps_three_newest(spark, mid_dir):
    puts, _ = _cells(mid_dir)
    by_cell = {}
    for rk, q, v, ts, pos in puts:
        by_cell.setdefault((rk, q), []).append(((ts, pos), v))
    expect = set()
    for (rk, q), vs in by_cell.items():
        for i, ((ts, _), v) in enumerate(sorted(vs, reverse=True)[:3]):
            expect.add((rk, q, i + 1, ts, v))
    got = {tuple(x) for x in c.cell_versions(spark, mid_dir).collect()}
    assert got == expect


def test_shopper_scd2_replays_changes(spark, mid_dir):
    start = dt.datetime(2024, 1, 1)
    cur, versions = {}, []
    for row in pd.read_parquet(f"{mid_dir}/shoppers.parquet").itertuples():
        cur[row.user_id] = [row.city, int(row.status), start]

    def close(key, at):
        city, status, since = cur.pop(key)
        versions.append((key, city, status, since, at))

    for ch in _changes(mid_dir, "shop.shop.user_info"):
        at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ch["ts"])
        k = ch["key"]
        if ch["op"] == "d":
            if k in cur:
                close(k, at)
            continue
        city, status = ch["after"].get("city"), ch["after"].get("status")
        if k not in cur:
            cur[k] = [city, status, at]
        elif (cur[k][0], cur[k][1]) != (city, status):
            close(k, at)
            cur[k] = [city, status, at]
    for k in list(cur):
        city, status, since = cur[k]
        versions.append((k, city, status, since, None))
    expect = {v for v in versions if v[4] is None or v[4] != v[3]}
    got = {(x.user_id, x.city, x.status, x.valid_from.replace(tzinfo=None) if x.valid_from.tzinfo else x.valid_from,
            x.valid_to) for x in c.shopper_scd2(spark, mid_dir).collect()}
    got = {(a, b, cc, d, e if e is None else e.replace(tzinfo=None)) for a, b, cc, d, e in got}
    assert got == expect


def test_order_price_asof_matches_scan(spark, mid_dir):
    changes = _changes(mid_dir, "shop.shop.product_info")
    got = {x.order_id: (x.price_at_order, x.price_time) for x in c.order_price_asof(spark, mid_dir).collect()}
    log = pd.read_parquet(f"{mid_dir}/order_log.parquet").sort_values(["update_time", "dt"])
    latest = log.groupby("order_id").tail(1)
    for row in latest.itertuples():
        ms = row.create_time.value / 1e6
        gov = None
        for ch in changes:
            if ch["key"] == row.product_id and ch["ts"] <= ms:
                gov = ch
        price = None if gov is None or gov["op"] == "d" else Decimal(gov["after"]["price"]).quantize(Decimal("0.01"))
        assert got[row.order_id][0] == price
        assert (got[row.order_id][1] is None) == (gov is None)


def test_price_v_shapes_are_falls_then_rises(spark, mid_dir):
    shapes = c.price_v_shapes(spark, mid_dir).collect()
    for v in shapes:
        assert v.start_price > v.bottom_price < v.end_price
        assert v.start_time <= v.bottom_time <= v.end_time


def test_order_upsert_runs_resume_and_rerun(spark, small_dir, scratch):
    first = c.run_order_upsert(spark, small_dir, scratch)
    assert first == sorted(first)
    assert c.run_order_upsert(spark, small_dir, scratch) == []
    final = spark.read.parquet(f"{scratch}/v={first[-1]}")
    assert sorted(final.collect()) == sorted(c.order_table_upsert(spark, small_dir).collect())


def test_compaction_keeps_rows(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/behavior_log.parquet")
    after = s.compact_behavior_files(spark, small_dir)
    assert after.schema == before.schema
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
