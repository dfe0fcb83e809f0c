"""Feature views against SQL statements over the same tables."""

from __future__ import annotations

import pytest

from mercata.operators.ranking import assign_sequence, quantile_tiles, running_totals
from mercata.plans import features as f
from tests.conftest import assert_same_rows

CASES = [
    (f.user_order_features, f.USER_ORDER_FEATURES_SQL),
    (f.rfm_scores, f.RFM_SCORES_SQL),
    (f.activity_features, f.ACTIVITY_FEATURES_SQL),
    (f.point_in_time_training_set, f.POINT_IN_TIME_TRAINING_SET_SQL),
    (f.feature_serving_table, f.FEATURE_SERVING_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def test_sequence_and_tiles_match_ntile(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 1003).select((F.col("id") * 7919 % 1003).alias("k"), F.col("id"))
    seq = assign_sequence(df, [F.col("k")], "pos", partitions=7)
    assert sorted(r.pos for r in seq.collect()) == list(range(1, 1004))
    assert all(r.pos == r.k + 1 for r in seq.collect())
    tiles = {r.k: r.t for r in quantile_tiles(df, [F.col("k")], 5, "t").collect()}
    sizes = [sum(1 for v in tiles.values() if v == i) for i in range(1, 6)]
    assert sizes == [201, 201, 201, 200, 200]
    assert all(tiles[a] <= tiles[b] for a, b in zip(range(1002), range(1, 1003)))


def test_running_totals(spark):
    from pyspark.sql import functions as F

    df = spark.range(1, 501).select(F.col("id").alias("x"), F.lit(1).alias("c"))
    got = {r.x: (r.c_cum, r.c_total) for r in running_totals(df, "x", ["c"], totals=True, partitions=6).collect()}
    assert got == {x: (x, 500) for x in range(1, 501)}
