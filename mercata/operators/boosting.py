"""Search over settings of boosted trees, with many models fitted at once.

A model of fewer rounds is the beginning of one with more, so only depths and
step sizes need models of their own.  Each of these, for each fold, is a group
that a task fits on histograms of the training rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32


def boosted_margins(bins: np.ndarray, label: np.ndarray, train: np.ndarray, depth: int, step: float) -> Iterator[np.ndarray]:
    """Scores of all rows after each further tree, which sees the ``train`` rows only.

    ``bins`` holds small whole numbers for each row and feature.  A split is
    where the sums of slopes and curvatures on both sides fit the labels best."""
    rows, features = bins.shape
    margin = np.full(rows, np.log((label[train].mean() + 1e-3) / (1.001 - label[train].mean())))
    cells = np.arange(features) * BINS + bins[train]
    while True:
        chance = 1 / (1 + np.exp(-margin[train]))
        slope, curve = label[train] - chance, chance * (1 - chance)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            places = (node[train, None] * features * BINS + cells).ravel()
            size = (features * BINS) << level
            left = [np.bincount(places, np.repeat(w, features), size).reshape(-1, features, BINS).cumsum(axis=2) for w in (slope, curve)]
            total = [x[:, :, -1:] for x in left]
            gain = left[0] ** 2 / (left[1] + 1) + (total[0] - left[0]) ** 2 / (total[1] - left[1] + 1)
            best = gain.reshape(len(gain), -1).argmax(axis=1)
            feature, cut = best // BINS, best % BINS
            node = 2 * node + (bins[np.arange(rows), feature[node]] > cut[node])
        sums = [np.bincount(node[train], w, 1 << depth) for w in (slope, curve)]
        margin = margin + step * (sums[0] / (sums[1] + 1))[node]
        yield margin


def ranking_quality(score: np.ndarray, label: np.ndarray) -> float:
    """Area under the ROC curve; equal scores count half."""
    rank = pd.Series(score).rank().to_numpy()
    good = label > 0.5
    pairs = good.sum() * (~good).sum()
    return float((rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / pairs) if pairs else float("nan")


def search_boosting(rows: DataFrame, key: str, depths: Sequence[int], rounds: Sequence[int], steps: Sequence[float],
                    folds: int, most_rows: int = 20_000) -> DataFrame:
    """Mean held-out ranking quality of every setting: ``(max_depth, rounds, step_size, cv_auc)``.

    ``rows`` holds ``key``, ``features`` (a vector) and ``label``.  All folds come
    from the same ``most_rows`` rows at most, chosen by a hash of the key: every
    setting is fitted by one task, and its order among others needs no more."""
    chosen = rows.select(F.xxhash64(key).alias("_order"), vector_to_array("features").alias("features"), "label").orderBy(
        "_order").limit(most_rows)
    models = [F.struct(F.lit(d).alias("max_depth"), F.lit(s).alias("step_size"), F.lit(f).alias("fold"))
              for d, s, f in product(depths, steps, range(folds))]

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        depth, step, fold = group[["max_depth", "step_size", "fold"]].iloc[0]
        group = group.sort_values("_order")
        values, label = np.stack(group["features"].to_numpy()), group["label"].to_numpy(dtype=float)
        held = group["_order"].to_numpy() % folds == fold
        edges = np.quantile(values[~held], np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        bins = np.stack([np.searchsorted(edges[:, k], values[:, k]) for k in range(values.shape[1])], axis=1)
        trees = zip(range(1, max(rounds) + 1), boosted_margins(bins, label, np.flatnonzero(~held), int(depth), float(step)))
        found = [(int(depth), n, float(step), ranking_quality(margin[held], label[held])) for n, margin in trees if n in rounds]
        return pd.DataFrame(found, columns=["max_depth", "rounds", "step_size", "auc"])

    scores = chosen.withColumn("_model", F.explode(F.array(*models))).select("_order", "features", "label", "_model.*").groupBy(
        "max_depth", "step_size", "fold").applyInPandas(fit, "max_depth INT, rounds INT, step_size DOUBLE, auc DOUBLE")
    return scores.groupBy("max_depth", "rounds", "step_size").agg(F.avg(F.nanvl("auc", F.lit(None))).alias("cv_auc"))
