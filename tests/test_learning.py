"""Model jobs: the laws their results must obey, since no SQL states them."""

from __future__ import annotations

import numpy as np

from mercata.operators import boosting
from mercata.plans import learning as ml


def test_churn_models(spark, mid_dir, scratch):
    rows = ml.train_churn(spark, mid_dir, out_dir=scratch).collect()
    assert {r.model for r in rows} == {"gbt", "random_forest", "logistic"}
    assert sum(r.best for r in rows) == 1
    for r in rows:
        assert 0 <= r.auc <= 1 and 0 <= r.f1 <= 1 and 0 <= r.accuracy <= 1
    assert max(r.auc for r in rows) > 0.6
    assert spark.read.parquet(f"{scratch}/predictions/gbt").count() > 0


def test_sales_forecast_laws(spark, mid_dir):
    rows = ml.sales_forecast(spark, mid_dir).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.rmse >= 0 and r.mae <= r.rmse + 1e-9


def test_daily_sales_grid_is_complete(spark, mid_dir):
    from mercata.sources.tables import Tables

    s = ml.daily_category_sales(Tables(spark, mid_dir))
    cats = spark.read.parquet(f"{mid_dir}/products.parquet").select("category").distinct().count()
    assert s.count() == 91 * cats


def test_rfm_segments_laws(spark, mid_dir):
    out = ml.rfm_segments(spark, mid_dir).toPandas()
    assert set(out.segment) == {0, 1, 2, 3}
    x = out[["recency", "frequency", "monetary"]].astype(float).to_numpy()
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    means = np.stack([z[out.segment.to_numpy() == s].mean(0) for s in range(4)])
    nearest = np.argmin(((z[:, None, :] - means[None]) ** 2).sum(-1), axis=1)
    assert (nearest == out.segment.to_numpy()).mean() >= 0.95


def test_recommendation_laws(spark, mid_dir):
    recs, rmse = ml.recommend(spark, mid_dir)
    df = recs.toPandas()
    assert rmse >= 0
    for _, g in df.groupby("user_id"):
        g = g.sort_values("rank")
        assert g.product_id.is_unique
        assert list(g.score) == sorted(g.score, reverse=True)
        assert len(g) <= 5


def test_tuning_grid(spark, mid_dir):
    rows = ml.churn_model_tuning(spark, mid_dir).collect()
    assert {(r.max_depth, r.rounds, r.step_size) for r in rows} == {
        (d, n, s) for d in (3, 5, 7) for n in (30, 50, 100) for s in (0.05, 0.1, 0.2)}
    assert len(rows) == 27 and [r.cv_auc for r in rows if r.best] == [max(r.cv_auc for r in rows)] and max(r.cv_auc for r in rows) > 0.6


def test_boosting_learns_an_exclusive_or():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 32, (4000, 3))
    label = ((bins[:, 0] > 15) ^ (bins[:, 1] > 9)).astype(float)
    scores = [m for _, m in zip(range(20), boosting.boosted_margins(bins, label, np.arange(2000), 3, 0.3))]
    assert boosting.ranking_quality(scores[-1][2000:], label[2000:]) > 0.98
    assert boosting.ranking_quality(np.array([1, 2, 2, 3]), np.array([0, 0, 1, 1])) == 0.875
