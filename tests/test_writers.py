"""The write steps of the jobs: partitioned detail tables, erasure with an
audit record, access audits, contract splits, model outputs, and the
lineage and governance helpers on small made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mercata.operators import graph as g
from mercata.plans import learning as ml
from mercata.plans import lineage as ln
from mercata.plans import privacy as pv
from mercata.plans import storage as st
from mercata.plans import warehouse as w


def test_behavior_detail_rewrites_only_days_written(spark, small_dir, scratch):
    out = os.path.join(scratch, "detail")
    w.publish_behavior_detail(spark, small_dir, out)
    days = spark.read.parquet(out).select("dt").distinct().count()
    before = spark.read.parquet(out).count()
    one_day = spark.read.parquet(out).filter(F.col("dt") == F.lit("2024-01-01").cast("date"))
    day_rows = one_day.count()
    # Copy one row out before overwriting the folder it came from.
    replacement = spark.createDataFrame(one_day.limit(1).collect(), one_day.schema)
    w.with_dynamic_overwrite(spark, lambda: replacement.write.mode("overwrite").partitionBy("dt").parquet(out))
    after = spark.read.parquet(out)
    assert after.select("dt").distinct().count() == days
    assert after.count() == before - day_rows + 1


def test_erasure_writes_clean_tables_and_audit(spark, small_dir, scratch):
    st.write_erased(spark, small_dir, scratch)
    report = {r.table_name: r for r in st.erase_subjects(spark, small_dir).collect()}
    for name in st.SUBJECT_REFERENCES:
        assert spark.read.parquet(os.path.join(scratch, name)).count() == report[name].rows_after
    subjects = spark.read.parquet(f"{small_dir}/shoppers.parquet").filter("status = 0").select("user_id")
    assert spark.read.parquet(os.path.join(scratch, "payments")).join(subjects, "user_id").count() == 0
    assert spark.read.parquet(os.path.join(scratch, "_erasure_audit")).count() == len(st.SUBJECT_REFERENCES)


def test_access_audit_has_a_row_per_request(spark, small_dir, scratch):
    pv.write_access_audit(spark, small_dir, scratch)
    n = spark.read.parquet(f"{small_dir}/access_requests.parquet").count()
    audit = spark.read.parquet(scratch)
    assert audit.count() == n and audit.filter(F.col("decision").isNull()).count() == 0


def test_model_outputs(spark, small_dir, scratch):
    seg = ml.rfm_segments(spark, small_dir, out_dir=os.path.join(scratch, "rfm"))
    assert seg.count() > 0
    elbow = sorted((r.k, r.cost) for r in spark.read.parquet(os.path.join(scratch, "rfm", "elbow")).collect())
    assert [k for k, _ in elbow] == list(range(2, 9))
    _, rmse = ml.recommend(spark, small_dir, out_dir=os.path.join(scratch, "als"))
    assert spark.read.parquet(os.path.join(scratch, "als", "top_users")).count() > 0


def test_governance_and_gaps(spark):
    # Made-up catalogue entries.
    assets = spark.createDataFrame([
        ("ods.orders", "ods", "trade", "team-a", "raw orders", ["pii"]),
        ("dwd.orders", "dwd", "trade", None, None, None),
        ("ads.report", "ads", "trade", "team-b", "daily report", ["kpi"])],
        "asset STRING, layer STRING, domain STRING, owner STRING, description STRING, tags ARRAY<STRING>")
    rep = {(r.layer, r.domain): r for r in ln.governance_report(assets).collect()}
    assert rep[("dwd", "trade")].score == 94.0 and rep[("ods", "trade")].grade == "A"
    edges = spark.createDataFrame([("ods.orders", "job1"), ("job1", "dwd.orders")], "src STRING, dst STRING")
    gaps = {(r.asset, r.gap) for r in ln.lineage_gaps(assets.select("asset"), edges,
                                                      spark.createDataFrame([("dwd.orders", "ads.report")],
                                                                            "src STRING, dst STRING")).collect()}
    assert gaps == {("ads.report", "isolated"), ("dwd.orders -> ads.report", "missing_hop")}
    tagged = ln.propagate_tags(assets.select("asset"), edges, spark.createDataFrame([("ods.orders",)], "root STRING"))
    assert {r.asset: r.hops_from_tag for r in tagged.collect()}["dwd.orders"] == 2


def test_communities_raise_modularity(spark, small_dir):
    from mercata.plans.network import follow_edges

    e = follow_edges(spark.read.parquet(f"{small_dir}/follows.parquet")).filter("src <> dst")
    wgt = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                   F.coalesce("w", F.lit(1.0)).alias("w")).groupBy("a", "b").agg(F.sum("w").alias("w"))
    both = wgt.unionByName(wgt.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    v = both.select(F.col("a").alias("id")).distinct()
    singletons = v.withColumn("community", F.col("id"))
    found = g.louvain_level(v, both, rounds=6)
    assert g.modularity(found, both) > g.modularity(singletons, both)
    merged = g.communities(v, both)
    assert g.modularity(merged, both) >= g.modularity(g.louvain_level(v, both), both)
    assert merged.count() == v.count() == merged.select("id").distinct().count()


def test_communities_find_groups_joined_by_single_links(spark):
    groups = [range(10 * n, 10 * n + 6) for n in range(5)]
    links = [(a, b, 1.0) for group in groups for a in group for b in group if a != b]
    links += [(x, y, 1.0) for n in range(5) for x, y in [(10 * n, 10 * ((n + 1) % 5) + 5), (10 * ((n + 1) % 5) + 5, 10 * n)]]
    edges = spark.createDataFrame(links, "a BIGINT, b BIGINT, w DOUBLE")
    found = g.communities(spark.createDataFrame([(a,) for group in groups for a in group] + [(99,)], "id BIGINT"), edges).collect()
    assert {r.id: r.community for r in found} == {a: group[0] for group in groups for a in group} | {99: 99}
