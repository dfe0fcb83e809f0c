"""Bucket-stitched timeline operators equal plain whole-key windows on
random rows made up for the test (nulls, empty buckets, ties, reverse order)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercata.operators.timeline import leads_across_buckets, running_max_by_key, running_sums_by_key


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        key = rnd.choice([1, 1, 1, 1, 2, 3, None])
        t = rnd.choice([rnd.randrange(0, 50), rnd.randrange(200, 260), rnd.randrange(1000, 1003)])
        val = None if rnd.random() < 0.1 else rnd.randrange(0, 100)
        rows.append((key, t, i, val))
    return spark.createDataFrame(rows, "k INT, t INT, id INT, v INT").filter(F.col("k").isNotNull())


def _collect(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_running_sums_match_window(spark, events):
    order = [F.col("t"), F.col("id")]
    got = running_sums_by_key(events, "k", F.floor(F.col("t") / 10), order, ["v"])
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    exp = events.withColumn("v_so_far", F.sum(F.coalesce("v", F.lit(0))).over(w))
    assert _collect(got, ["id", "v_so_far"]) == _collect(exp, ["id", "v_so_far"])


def test_running_max_matches_window(spark, events):
    order = [F.col("t"), F.col("id")]
    got = running_max_by_key(events, "k", F.floor(F.col("t") / 10), order, "v", "m")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    exp = events.withColumn("m", F.max("v").over(w))
    assert _collect(got, ["id", "m"]) == _collect(exp, ["id", "m"])


@pytest.mark.parametrize("reverse", [False, True])
def test_leads_match_window(spark, events, reverse):
    order = [F.col("t").desc(), F.col("id").desc()] if reverse else [F.col("t"), F.col("id")]
    bucket = -F.floor(F.col("t") / 10) if reverse else F.floor(F.col("t") / 10)
    got = leads_across_buckets(events, "k", bucket, order, ["id", "v"], n=3)
    w = Window.partitionBy("k").orderBy(*order)
    exp = events.select("id", *[F.lead("id", i).over(w).alias(f"n{i}") for i in (1, 2, 3)])
    got = got.select("id", *[F.col(f"_lead{i}.id").alias(f"n{i}") for i in (1, 2, 3)])
    assert _collect(got, ["id", "n1", "n2", "n3"]) == _collect(exp, ["id", "n1", "n2", "n3"])
