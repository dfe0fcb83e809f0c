"""Whole-table numbering on inputs of several files, and cases that plain rules decide."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.operators import cells, history, ranking
from mercata.operators.graph import components
from mercata.plans import behavior, learning
from mercata.sources import messages


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("numbers") / "rows")
    spark.range(0, 600_000, 1, 12).select(F.xxhash64("id").alias("v"), "id").write.parquet(path)
    return spark.read.parquet(path)


def test_every_number_once_and_even_tiles(large):
    got = ranking.assign_sequence(large, [F.col("v")], "n").toPandas().sort_values("v")
    assert (got.n.to_numpy() == np.arange(1, 600_001)).all()
    sizes = ranking.quantile_tiles(large, [F.col("v")], 7, "tile").groupBy("tile").count().toPandas()["count"]
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1


def test_running_totals_and_next_values(large):
    rows = large.select("v", (F.col("id") % 10).alias("x"))
    got = ranking.running_totals(rows, "v", ["x"]).toPandas().sort_values("v")
    assert (got.x_cum.to_numpy() == got.x.cumsum().to_numpy()).all()
    values = np.sort(rows.select("v").toPandas().v.to_numpy())
    got = ranking.next_value(rows.select("v"), "v").filter("v_next IS NOT NULL").toPandas().sort_values("v")
    assert (got.v.to_numpy() == values[:-1]).all() and (got.v_next.to_numpy() == values[1:]).all()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(800)] + [(5000, 5001), (7, 7)], "src BIGINT, dst BIGINT")
    got = components(spark.createDataFrame([(9999,)], "id BIGINT"), edges).toPandas().set_index("id").component
    assert len(got) == 804 and (got.loc[list(range(801))] == 0).all() and got[5001] == 5000 and got[9999] == 9999


def test_first_merge_clause_that_holds_applies(spark):
    t = spark.createDataFrame([(1, 10), (2, 20)], "k INT, v INT")
    got = history.merge(t, t, ["k"], [("update", F.col("t.v") > 15, {"v": F.lit(1)}), ("update", None, {"v": F.lit(2)})])
    assert {tuple(r) for r in got.collect()} == {(1, 2), (2, 1)}


def test_versions_of_an_older_time_range(spark):
    rows = spark.createDataFrame([("r", "f", "q", ts, "put") for ts in range(10)],
                                 "row_key STRING, family STRING, qualifier STRING, ts BIGINT, op STRING")
    assert {r.ts for r in cells.versions(rows, n=3, t0=0, t1=5).collect()} == {2, 3, 4}


def test_rows_without_the_first_field_are_valid(spark):
    raw = spark.createDataFrame([('{"b": 1}',), ('{"a": 1',)], "line STRING")
    good, dead = messages.load_tolerant(raw, "line", "a INT, b INT", max_bad_ratio=0.5)
    assert [tuple(r) for r in good.collect()] == [(None, 1)] and dead.count() == 1


def test_sessions_end_after_exactly_the_gap(spark):
    rows = spark.sql("""SELECT 1L AS user_id, timestamp'2024-01-01 10:00:00' + make_dt_interval(0, 0, m) AS event_time,
                        1L AS item_id, 'pv' AS type FROM VALUES (0), (29), (59), (60) AS t(m)""")
    assert sorted(r.events for r in behavior.user_sessions_of(rows).collect()) == [2, 2]


def test_recommendations_take_large_ids(spark):
    rows = spark.range(60).select((F.col("id") % 10 + 2**40).alias("user_id"), (F.col("id") % 7 + 2**50).alias(
        "product_id"), (F.col("id") % 5 + 1.0).alias("rating"))
    got = learning._int_ids(rows).agg(F.max("_u"), F.max("_i"), F.count("*")).first()
    assert tuple(got) == (10, 7, 60)
