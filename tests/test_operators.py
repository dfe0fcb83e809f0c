"""General operators on small rows built here, with odd cases: nulls, ties,
repeats, empty inputs.  All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercata.functions import udfs
from mercata.operators import cells as c
from mercata.operators import checks as ck
from mercata.operators import graph as g
from mercata.operators import history as h
from mercata.operators import relational as r
from mercata.plans import lineage as ln
from mercata.plans import retrieval as rt
from mercata.sources import files, messages

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=str)


# --------------------------------------------------------------------------- relational


def test_band_recode_route(spark):
    df = spark.createDataFrame([(5.0, "A"), (150.0, "b"), (2000.0, None), (None, "A")], "amt DOUBLE, code STRING")
    out = df.select(r.band(F.col("amt"), [100, 1000], ["low", "mid", "high"]).alias("b"),
                    r.recode(F.col("code"), {"A": "alpha"}, default="other").alias("rc")).collect()
    assert [(x.b, x.rc) for x in out] == [("low", "alpha"), ("mid", "other"), ("high", "other"), (None, "alpha")]
    routed = r.route(df, [("big", F.col("amt") > 1000), ("mid", F.col("amt") > 100)])
    assert [x.route for x in routed.collect()] == ["rest", "mid", "big", "rest"]


def test_samples_are_repeatable(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {x.k for x in r.hash_sample(df, "k", 0.1, seed=5).collect()}
    b = {x.k for x in r.hash_sample(df.repartition(7), "k", 0.1, seed=5).collect()}
    assert a == b and 100 < len(a) < 300
    neg = spark.createDataFrame([(-7,), (3,), (13,)], "k BIGINT")
    assert {x.k for x in r.sample_bucket(neg, "k", 4, 10).collect()} == {3, 13, -7}


def test_keys_and_json(spark):
    df = spark.createDataFrame([("a", None), ("", "x"), (None, "x")], "p STRING, q STRING")
    keys = [x.k for x in df.select(r.surrogate_key("p", "q").alias("k")).collect()]
    assert len(set(keys)) == 3
    sk = spark.range(3).select(r.spread_key("id", "salt", 16).alias("s"), r.spread_key("id", "reverse").alias("rv"))
    assert all("_" in x.s for x in sk.collect())
    j = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": null}',), ("{not json",), (None,)], "v STRING")
    out = r.json_fields(j, "v", {"a": ("INT", 0), "b": ("STRING", "unknown")}).collect()
    assert [(x.a, x.b) for x in out] == [(1, "x"), (0, "unknown"), (0, "unknown"), (0, "unknown")]
    lines = spark.createDataFrame([("1|x|2.5",)], "line STRING")
    p = r.parse_lines(lines, "line", "id INT, name STRING, v DOUBLE", "|").first()
    assert (p.id, p.name, p.v) == (1, "x", 2.5)


def test_asof_join_matches_scan(spark):
    right = spark.createDataFrame([(1, ts(0), 10.0), (1, ts(10), 11.0), (1, ts(10), 12.0), (2, ts(5), 20.0)],
                                  "k INT, t TIMESTAMP, price DOUBLE")
    left = spark.createDataFrame([(1, ts(-1), "early"), (1, ts(10), "tie"), (1, ts(30), "late"), (2, ts(6), "b"),
                                  (3, ts(6), "none")], "k INT, t TIMESTAMP, tag STRING")
    out = {x.tag: x.price for x in r.asof_join(left, right, "k", "t", "t", ["price"], order=["price"]).collect()}
    assert out == {"early": None, "tie": 12.0, "late": 12.0, "b": 20.0, "none": None}


def test_interval_and_group_joins(spark):
    a = spark.createDataFrame([(1, ts(0)), (2, ts(0))], "k INT, t TIMESTAMP")
    b = spark.createDataFrame([(1, ts(5)), (1, ts(11)), (2, ts(-1))], "k INT, u TIMESTAMP")
    assert r.interval_join(a, b, "k", "t", "u", 0, 600).count() == 1
    df = spark.createDataFrame([("x", 1), ("x", 3), ("y", 5), ("y", 5)], "g STRING, v INT")
    assert rows(r.compare_to_group(df, "g", "v", "avg")) == [("x", 3)]
    assert len(rows(r.compare_to_group(df, "g", "v", "max"))) == 3
    assert r.join_small(df, spark.createDataFrame([("x", "X")], "g STRING, name STRING"), "g").count() == 4


def test_aggregations(spark):
    df = spark.createDataFrame([("a", 2, "q"), ("a", 1, "p"), ("a", 3, "p"), ("b", 1, None)],
                               "g STRING, o INT, v STRING")
    assert rows(r.ordered_concat(df, ["g"], "v", "o", ">")) == [("a", "p>q>p"), ("b", "")]
    big = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") % 1000).alias("v"))
    assert rows(r.salted_distinct_count(big, ["g"], "v", 7)) == rows(big.groupBy("g").agg(
        F.countDistinct("v").alias("distinct_v")))
    assert rows(r.salted_sum(big, ["g"], "v", 5)) == rows(big.groupBy("g").agg(F.sum("v").alias("v")))
    states = r.hll_state(big, ["g"], "v")
    est = r.hll_rollup(states.withColumn("all", F.lit(1)), ["all"]).first()[1]
    assert abs(est - 1000) < 50


def test_windows_and_layout(spark):
    df = spark.createDataFrame([("u", ts(0), 1), ("u", ts(0.5), 2), ("u", ts(2), 3)], "k STRING, t TIMESTAMP, v INT")
    out = [x.v_sum for x in r.moving_range(df, ["k"], "t", "v", 60).orderBy("t").collect()]
    assert out == [1, 3, 3]
    pts = spark.createDataFrame([(x, y) for x in range(8) for y in range(8)], "x INT, y INT")
    z = pts.union(spark.createDataFrame([(65537, 65537), (-1, -1)], "x INT, y INT")).orderBy(r.zorder_key(["x", "y"]))
    order = [tuple(p) for p in z.collect()]
    morton = sorted(((x, y) for x in range(8) for y in range(8)),
                    key=lambda p: sum((p[0] >> b & 1) << 2 * b | (p[1] >> b & 1) << 2 * b + 1 for b in range(3)))
    assert order == [(-1, -1), *morton, (65537, 65537)]
    assert r.cluster(pts, ["x", "y"], zorder=True).count() == 64


# --------------------------------------------------------------------------- history


def test_upsert_merge_patch(spark):
    t = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1)], "id INT, v STRING, ver INT")
    s = spark.createDataFrame([(2, "B", 2), (4, "d", 1), (3, "old", 0)], "id INT, v STRING, ver INT")
    assert rows(h.upsert(t, s, ["id"], precombine="ver")) == [(1, "a", 1), (2, "B", 2), (3, "c", 1), (4, "d", 1)]
    m = h.merge(t, s, ["id"], [("delete", F.col("s.ver") == 0, None), ("update", None, {"v": F.col("s.v")}),
                               ("insert", None, None)])
    assert rows(m) == [(1, "a", 1), (2, "B", 1), (4, "d", 1)]
    p = h.patch(t, spark.createDataFrame([(1, "z")], "id INT, v STRING"), ["id"])
    assert rows(p)[0] == (1, "z", 1)
    nulls = spark.createDataFrame([(1, None), (2, 5)], "id INT, x INT")
    assert rows(h.update_where(nulls, F.col("x") > 1, {"x": F.lit(0)})) == [(1, None), (2, 0)]
    assert rows(h.delete_where(nulls, F.col("x") > 1)) == [(1, None)]


def _history(spark):
    return spark.createDataFrame([
        (1, "a", 1, ts(0), "I"), (2, "b", 1, ts(0), "I"), (1, "a2", 2, ts(1), "U"), (2, None, 3, ts(2), "D"),
        (3, "c", 3, ts(2), "I")], "id INT, v STRING, _version BIGINT, _commit_ts TIMESTAMP, _op STRING")


def test_versioned_history(spark):
    hist = _history(spark)
    assert rows(h.snapshot_at(hist, ["id"], version=1)) == [(1, "a"), (2, "b")]
    assert rows(h.snapshot_at(hist, ["id"], ts=ts(2))) == [(1, "a2"), (3, "c")]
    ch = {(x.id, x._change_type) for x in h.changes_between(hist, ["id"], 1, 3).collect()}
    assert ch == {(3, "insert"), (2, "delete"), (1, "update_preimage"), (1, "update_postimage")}
    assert h.history_summary(hist).count() == 3
    col = h.collapse_history(hist, ["id"], keep_last=1)
    for v in (2, 3):
        assert rows(h.snapshot_at(col, ["id"], version=v)) == rows(h.snapshot_at(hist, ["id"], version=v))


def test_evolve_sync_incremental(spark):
    old = spark.createDataFrame([(1, 2, "x")], "id INT, n INT, gone STRING")
    new = spark.createDataFrame([(2, 3000000000, "y")], "id INT, n BIGINT, extra STRING")
    e = h.evolve(old, new, drops=["gone"])
    assert dict(e.dtypes)["n"] == "bigint" and e.count() == 2
    with pytest.raises(ValueError):
        h.evolve(old, new, policy="fail")
    tgt = spark.createDataFrame([(1, ts(0))], "id INT, t TIMESTAMP")
    src = spark.createDataFrame([(1, ts(0)), (2, ts(5)), (2, ts(6))], "id INT, t TIMESTAMP")
    assert h.sync(tgt, src, "append", "t").count() == 3
    assert h.sync(tgt, src, "dedup", "t", ["id"]).count() == 2
    assert h.incremental_model(tgt, src, "t", ["id"], lookback_hours=3).count() == 2
    rc = h.route_cdc(spark.createDataFrame([("users", "13812345678", 1)], "table STRING, phone STRING, id INT"),
                     {"users": {"mask": {"phone": lambda x: F.concat(F.substring(x, 1, 3), F.lit("****"))},
                                "rename": ("^id$", "user_id"), "drop": ["table"]}})
    assert rc["users"].columns == ["phone", "user_id"] and rc["users"].first().phone == "138****"


def test_scd2_step(spark):
    dim = spark.createDataFrame([(1, "a", ts(0), None), (2, "b", ts(0), None)],
                                "id INT, city STRING, valid_from TIMESTAMP, valid_to TIMESTAMP")
    snap = spark.createDataFrame([(1, "a"), (3, "c")], "id INT, city STRING")
    out = h.scd2_close_open(dim, snap, "id", ["city"], "2024-01-02 00:00:00")
    cur = {(x.id, x.city) for x in out.filter(F.col("valid_to").isNull()).collect()}
    assert cur == {(1, "a"), (3, "c")}
    assert out.filter((F.col("id") == 2) & F.col("valid_to").isNotNull()).count() == 1


# --------------------------------------------------------------------------- cells


def _cells(spark):
    return spark.createDataFrame([
        ("r1", "p", "name", 1, "ann", "put"), ("r1", "p", "name", 3, "bob", "put"), ("r1", "p", "age", 2, "20", "put"),
        ("r2", "p", "name", 1, "cy", "put"), ("r2", None, None, 2, None, "delete_row"),
        ("r2", "p", "age", 3, "100", "put"), ("r3", "p", "age", 1, "x", "put"),
    ], "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING, op STRING")


def test_cell_reads(spark):
    cells = _cells(spark)
    assert rows(c.current_rows(cells, ["name", "age"])) == [("r1", "bob", "20"), ("r2", None, "100"), ("r3", None, "x")]
    assert c.get_rows(cells, spark.createDataFrame([("r1",)], "row_key STRING")).count() == 2
    assert rows(c.scan(cells, start="r1", stop="r3", keys_only=True)) == [("r1",), ("r2",)]
    assert rows(c.scan(cells, fuzzy="r?", reverse=True, limit=1, keys_only=True)) == [("r3",)]
    # Text comparison: "20" >= "100" and "x" >= "100" hold in string order.
    assert rows(c.filter_rows(cells, [("age", ">=", "100")])) == [("r1",), ("r2",), ("r3",)]
    assert rows(c.filter_rows(cells, [("age", ">=", 100)], numeric=True, drop_missing=True)) == [("r2",)]
    assert c.page_columns(cells, limit=1).count() == 3
    assert c.versions(cells, n=1).count() == 5
    st = c.cell_stats(cells, "p", "age").first()
    assert (st.rows, st.sum, st.max) == (3, 120, 100)


def test_counters_and_conditional(spark):
    m = spark.createDataFrame([("k", "f", "q", 1, "10", "put"), ("k", "f", "q", 2, "5", "inc"),
                               ("k", "f", "q", 3, "-3", "inc"), ("k", "f", "q", 4, "1", "put")],
                              "row_key STRING, family STRING, qualifier STRING, ts INT, value STRING, op STRING")
    assert [x.counter for x in c.counters(m).orderBy("ts").collect()] == [10, 15, 12, 1]
    state = spark.createDataFrame([("a", 10)], "acct STRING, balance INT")
    reqs = spark.createDataFrame([("a", 1, 6.0), ("a", 2, 6.0), ("a", 3, 4.0), ("b", 1, 1.0)],
                                 "acct STRING, seq INT, amount DOUBLE")
    out = {(x.acct, x.seq): x.accepted for x in c.apply_conditional(state, reqs, "acct", "seq").collect()}
    assert out == {("a", 1): True, ("a", 2): False, ("a", 3): True, ("b", 1): False}
    scr = c.screen_mutations(spark.createDataFrame([
        ("protected_1", None, None, 1, None, "delete_row"), ("u", "p", "age", 1, "200", "put"),
        ("u", "p", "age", 1, "x", "put"), ("u", "p", "age", 1, "30", "put")],
        "row_key STRING, family STRING, qualifier STRING, ts INT, value STRING, op STRING"))
    assert [x.reason for x in scr.collect()] == ["protected_key", "age_out_of_range", "age_not_numeric", None]


# --------------------------------------------------------------------------- checks and messages


def test_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "zz")], "id INT, s STRING")
    rep = ck.run_checks(df, [ck.row_count(1), ck.null_rate("s", 0.5), ck.uniqueness("id"),
                             ck.allowed_values("s", values=["a"]), ck.allowed_values("s", pattern="[a-z]")])
    got = {x.check: x.passed for x in rep.collect()}
    assert got == {"row_count": True, "null_rate_s": True, "duplicates_id": False, "bad_values_s": False}
    parent = spark.createDataFrame([(1,)], "id INT")
    assert ck.references(df, parent, "id").first().actual == 1
    assert ck.group_rule(df, ["id"], F.count(F.lit(1)), high=1).first().passed is False
    with pytest.raises(RuntimeError):
        ck.quality_gate(ck.run_checks(df, [ck.uniqueness("id", "error")]))
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id INT, v STRING")
    b = spark.createDataFrame([(1, "x"), (2, "Y"), (3, "z")], "id INT, v STRING")
    assert ck.reconcile(a, a, "id", ["v"]).filter(~F.col("matches")).count() == 0
    assert ck.reconcile(a, b, "id", ["v"]).filter(~F.col("matches")).count() >= 1
    assert rows(ck.diff(b, a, "id", ["v"])) == [(2, "CHANGED"), (3, "NEW")]
    assert ck.chi_square(a, b, "v").first().chi_square >= 0


def test_messages_round_trip(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "id BIGINT, name STRING, v DOUBLE")
    enc = messages.encode_messages(df, "id", "t.users").withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.lit(7).cast("bigint"))
    dec = messages.decode_messages(enc, "id BIGINT, name STRING, v DOUBLE", topic_pattern=r"^t\.")
    x = dec.first()
    assert (x.key, x.topic, x.offset, x.id, x.name, x.v) == ("1", "t.users", 7, 1, "x", 2.5)
    raw = spark.createDataFrame([('{"id": 1}',), ("{bad",), ('{"id": 2}',)], "line STRING")
    good, dead = messages.load_tolerant(raw, "line", "id BIGINT", max_bad_ratio=0.5)
    assert good.count() == 2 and dead.count() == 1
    with pytest.raises(ValueError):
        messages.load_tolerant(raw, "line", "id BIGINT", max_bad_ratio=0.1)


def test_file_jobs(spark, scratch):
    src = os.path.join(scratch, "text")
    spark.createDataFrame([("a",), ("b",)], "value STRING").write.text(src)
    files.recompress(spark, src, os.path.join(scratch, "gz"), "gzip")
    assert spark.read.text(os.path.join(scratch, "gz")).count() == 2
    inv = files.file_inventory(spark, src, "*.txt")
    assert inv.agg(F.sum("lines")).first()[0] == 2
    again = files.file_inventory(spark, src, "*.txt", previous=inv)
    assert again.filter("is_new").count() == 0
    df = spark.createDataFrame([(1, ts(0)), (2, ts(60 * 24 * 40))], "id INT, t TIMESTAMP")
    messages.write_time_partitioned(df, os.path.join(scratch, "tp"), "t", "month")
    assert spark.read.parquet(os.path.join(scratch, "tp")).select("month").distinct().count() == 2


def test_bucketed_join_has_no_exchange(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("a"))
        b = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") * 3).alias("b"))
        messages.write_bucketed(a, "bucket_a", "k", 8)
        messages.write_bucketed(b, "bucket_b", "k", 8)
        j = spark.table("bucket_a").join(spark.table("bucket_b"), "k")
        plan = j._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert j.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


# --------------------------------------------------------------------------- lineage, graph, udfs, retrieval


def test_lineage_trace_and_ops(spark, small_dir):
    edges = spark.createDataFrame([("a", "r1"), ("r1", "b"), ("b", "r2"), ("r2", "c"), ("c", "r3"), ("r3", "a")],
                                  "src STRING, dst STRING")
    down = {(x.node, x.hops) for x in ln.trace(edges, spark.createDataFrame([("a",)], "root STRING")).collect()}
    assert down == {("r1", 1), ("b", 2), ("r2", 3), ("c", 4), ("r3", 5)}
    up = {x.node for x in ln.trace(edges, spark.createDataFrame([("c",)], "root STRING"), "up", 2).collect()}
    assert up == {"r2", "b"}
    out = ln.lineage_impact(spark, small_dir)
    assert out.count() > 0 and out.filter("pii_source AND pii_inherited").count() == 0
    hist = spark.createDataFrame([("d", 1, "x", "int", True), ("d", 1, "y", "int", False), ("d", 2, "x", "bigint", True),
                                  ("d", 2, "z", "int", False)],
                                 "dataset STRING, version INT, column STRING, type STRING, required BOOLEAN")
    drift = {(x.column, x.change) for x in ln.schema_drift(hist).collect()}
    assert drift == {("x", "retyped"), ("y", "dropped"), ("z", "added")}
    runs = spark.createDataFrame([("p", ts(0), 10.0, True), ("p", ts(1), 20.0, False), ("p", ts(2), 30.0, False)],
                                 "pipeline STRING, started TIMESTAMP, seconds DOUBLE, ok BOOLEAN")
    assert ln.pipeline_health(runs).first().two_failures_in_row is True
    samples = spark.createDataFrame([("m", "l", ts(0), 10.0), ("m", "l", ts(1), 20.0), ("m", "l", ts(2), 5.0)],
                                    "metric STRING, labels STRING, ts TIMESTAMP, value DOUBLE")
    assert [x.rate for x in ln.counter_rate(samples, 120).orderBy("ts").collect()][-1] == pytest.approx(15 / 120)
    buckets = spark.createDataFrame([("m", 1.0, 10), ("m", 2.0, 30), ("m", 4.0, 40)],
                                    "metric STRING, le DOUBLE, count BIGINT")
    assert ln.histogram_quantile(buckets, 0.5).first().quantile == pytest.approx(1.5)


def test_graph_helpers(spark):
    e = spark.createDataFrame([(1, 2, "follows"), (2, 3, "sells"), (1, 3, "follows")], "src INT, dst INT, type STRING")
    prof = {(x.id, x.type, x.direction): list(x.neighbours)
            for x in g.entity_profile(e, spark.createDataFrame([(1,)], "id INT")).collect()}
    assert prof == {(1, "follows", "out"): [2, 3]}
    assert [list(x.path) for x in g.typed_paths(e, ["follows", "sells"]).collect()] == [[1, 2, 3]]


def test_udfs(spark):
    udfs.register_scalar(spark, "to_upper", udfs.upper_udf, "string")
    assert spark.sql("SELECT to_upper('ab') AS u").first().u == "AB"
    df = spark.createDataFrame([("g", 1.0, 1.0), ("g", 3.0, 3.0), ("h", 1.0, 0.0)], "k STRING, v DOUBLE, w DOUBLE")
    got = {x.k: x.wa for x in df.groupBy("k").agg(udfs.weighted_avg("v", "w").alias("wa")).collect()}
    assert got == {"g": 2.5, "h": None}
    udfs.register_split_words(spark)
    assert spark.sql("SELECT * FROM split_words('a b  c')").count() == 3


def test_retrieval_helpers(spark):
    res = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (1, 3, 12)], "query_id INT, rank INT, doc_id INT")
    truth = spark.createDataFrame([(1, 10), (1, 99)], "query_id INT, doc_id INT")
    m = rt.retrieval_metrics(res, truth, 2).first()
    assert (m.precision, m.recall) == (0.5, 0.5)
    docs = spark.createDataFrame([(1, {1: 1.0, 2: 2.0}), (2, {2: 1.0})], "id INT, vec MAP<INT, FLOAT>")
    q = spark.createDataFrame([(7, {2: 1.0})], "id INT, vec MAP<INT, FLOAT>")
    assert [x.doc_id for x in rt.sparse_search(docs, q).orderBy("rank").collect()] == [1, 2]
    chunks = spark.createDataFrame([(1, p, f"t{p}", 10) for p in range(5)], "doc_id INT, pos INT, text STRING, tokens INT")
    hits = spark.createDataFrame([(1, 1, 1, 2)], "query_id INT, rank INT, doc_id INT, pos INT")
    ctx = rt.assemble_context(hits, chunks, budget=25).first().context
    assert ctx == "[1] t1\n[1] t2"


def test_format_round_trips(spark, scratch):
    # Made-up rows with nested types, nulls and a null marker.
    df = spark.createDataFrame([(1, ["a", "b"], {"k": 1.5}, ("x", 2)), (2, None, None, None)],
                               "id INT, tags ARRAY<STRING>, props MAP<STRING, DOUBLE>, s STRUCT<a: STRING, b: INT>")
    df.write.orc(f"{scratch}/orc")
    assert rows(spark.read.orc(f"{scratch}/orc")) == rows(df)
    df.write.json(f"{scratch}/json")
    assert rows(spark.read.schema(df.schema).json(f"{scratch}/json")) == rows(df)
    flat = spark.createDataFrame([(1, "a"), (2, None)], "id INT, v STRING")
    flat.write.option("header", True).option("nullValue", "\\N").csv(f"{scratch}/csv")
    back = spark.read.option("header", True).option("nullValue", "\\N").schema("id INT, v STRING").csv(f"{scratch}/csv")
    assert rows(back) == rows(flat)


def test_secure_view(spark):
    from mercata.plans import privacy as pv

    # Made-up personal data for the test.
    df = spark.createDataFrame([(1, "13812345678", "north", "x"), (2, "13900000000", "south", "y")],
                               "id INT, phone STRING, region STRING, secret STRING")
    policies = [pv.ViewPolicy("analyst", F.col("region") == "north", (("phone", "phone"),), ("secret",))]
    out = pv.secure_view(df, "analyst", policies).collect()
    assert [(r.id, r.phone) for r in out] == [(1, "138****5678")] and "secret" not in out[0].asDict()
    assert pv.secure_view(df, "guest", policies).count() == 0


def test_embed_with_caller_encoder(spark):
    import numpy as np

    def encoder(texts):
        return np.asarray([[len(t), t.count(" ")] for t in texts], dtype=np.float32)

    df = spark.createDataFrame([(1, "a b", "c"), (2, None, "dd")], "id INT, title STRING, body STRING")
    got = {r.id: list(r.embedding) for r in rt.embed_with(df, ["title", "body"], encoder, 2, batch=1).collect()}
    assert got == {1: [5.0, 2.0], 2: [3.0, 1.0]}
