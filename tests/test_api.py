"""Public helpers not covered elsewhere, on small rows made up for the tests
and on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from mercata.operators import cells as c
from mercata.operators import checks as ck
from mercata.operators import history as h
from mercata.operators import relational as r
from mercata.operators.dedup import latest_as_of
from mercata.plans import learning as ml
from mercata.plans import privacy as pv
from mercata.plans import retrieval as rt
from mercata.plans import rollups
from mercata.sources import files

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_cells_and_lookup(spark):
    df = spark.createDataFrame([(1, "ann", None), (2, "bob", "x@y.z")], "id INT, name STRING, email STRING")
    cells = c.to_cells(df, "id", {"p": ["name", "email"]}, F.lit(5).cast("bigint"))
    assert cells.count() == 3
    assert sorted(map(tuple, c.current_rows(cells, ["name", "email"]).collect())) == [
        ("1", "ann", None), ("2", "bob", "x@y.z")]
    lookup = c.build_lookup(df, "name", "id", ["email"], partitions=2)
    assert lookup.filter(F.col("name") == "bob").first().id == 2


def test_latest_and_validity(spark):
    rows = spark.createDataFrame([(1, T0, "a"), (1, T0 + dt.timedelta(days=2), "b")], "k INT, t TIMESTAMP, v STRING")
    assert latest_as_of(rows, ["k"], "t", "2024-01-02 00:00:00").first().v == "a"
    hist = spark.createDataFrame([(1, T0, T0 + dt.timedelta(days=1)), (1, T0 + dt.timedelta(days=1), None)],
                                 "k INT, f TIMESTAMP, t TIMESTAMP")
    held = h.versions_at(hist, "k", "f", "t", "2024-01-01 00:00:00").collect()
    assert len(held) == 1 and held[0].t is not None
    assert h.versions_at(hist, "k", "f", "t", "2024-01-02 00:00:00").first().t is None


def test_drift_and_moving_rows(spark):
    a = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x DOUBLE")
    b = spark.createDataFrame([(2.0,), (4.0,)], "x DOUBLE")
    d = ck.profile_drift(a, b, "x").first()
    assert d.median_shift == 0.5 and d.null_rate_change > 0
    df = spark.createDataFrame([("g", 1, 1.0), ("g", 2, 3.0), ("g", 3, 5.0)], "k STRING, o INT, v DOUBLE")
    assert [x.v_mavg for x in r.moving_rows(df, ["k"], "o", "v", 1).orderBy("o").collect()] == [1.0, 2.0, 4.0]


def test_variants_and_rerank(spark):
    ev = spark.createDataFrame([("A", 1), ("A", 0), ("B", 1), ("B", 1)], "arm STRING, converted INT")
    out = {x.arm: x for x in ml.compare_variants(ev, "arm", "converted", "A").collect()}
    assert out["A"].lift is None and out["B"].lift == 1.0
    cand = spark.createDataFrame([(1, 10, 0.2), (1, 11, 0.9), (1, 12, 0.5)], "query_id INT, doc_id INT, s DOUBLE")
    top = rt.rerank(cand, F.col("s"), n=2, min_score=0.3).orderBy("rank").collect()
    assert [x.doc_id for x in top] == [11, 12]


def test_feature_importance_names(spark, mid_dir):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier

    from mercata.sources.tables import Tables

    data = ml.churn_features(Tables(spark, mid_dir))
    model = Pipeline(stages=[*ml.churn_preparation(), GBTClassifier(maxIter=5, seed=1)]).fit(data)
    prepared = model.transform(data)
    imp = ml.feature_importance(model.stages[-1], prepared).collect()
    assert abs(sum(x.importance for x in imp) - 1.0) < 1e-6
    assert any(x.feature.startswith("num_scaled") or x.feature.startswith("vip") for x in imp)


def test_compliance_top_lists(spark, small_dir):
    denied = pv.top_denied_principals(spark, small_dir).collect()
    assert len(denied) <= 5 and [x.rank for x in denied] == list(range(1, len(denied) + 1))
    pol = pv.top_deciding_policies(spark, small_dir).collect()
    assert {x.policy for x in pol} <= {p.name for p in pv.ROLE_POLICIES}


def test_refresh_grain_equals_full_build(spark, small_dir):
    states = rollups.item_view_states(spark.read.parquet(f"{small_dir}/behavior_log.parquet"))
    hv, hu = states["hour"]
    cut = F.lit("2024-02-15 00:00:00").cast("timestamp")
    old_v, old_u = hv.filter(F.col("period_start") < cut), hu.filter(F.col("period_start") < cut)
    day_v = old_v.withColumn("period_start", F.date_trunc("day", "period_start")).groupBy(
        "period_start", "item_id").agg(F.sum("views").alias("views"))
    day_u = old_u.withColumn("period_start", F.date_trunc("day", "period_start")).distinct()
    new_v, new_u = rollups.refresh_grain(day_v, day_u, hv.filter(F.col("period_start") >= cut),
                                         hu.filter(F.col("period_start") >= cut), "day")
    full_v, full_u = states["day"]
    assert sorted(map(tuple, new_v.collect())) == sorted(map(tuple, full_v.collect()))
    assert new_u.count() == full_u.count()


def test_version_pointer(spark, scratch):
    df = spark.range(10)
    root = os.path.join(scratch, "table")
    first = files.publish_version(df, root, lambda d, p: d.write.parquet(p))
    assert files.current_version(spark, root) == first
    second = files.publish_version(df.filter("id > 4"), root, lambda d, p: d.write.parquet(p))
    assert files.current_version(spark, root) == second and spark.read.parquet(second).count() == 5
    assert spark.read.parquet(first).count() == 10
