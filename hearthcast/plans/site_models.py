"""A classifier for every site, fitted on that site's own days.

A site has one row a day, so its rows fit in a task however many sites there
are. All sites are fitted in one pass; nothing loops over them. The models are
regularised logistic regressions, as the shared candidate ``logreg``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.models.candidates import CANDIDATE_PARAMS
from hearthcast.models.evaluate import score
from hearthcast.models.splits import N_FOLDS, SEED, with_folds
from hearthcast.plans.training import fit_candidate

PENALTY = CANDIDATE_PARAMS["logreg"]["regParam"]
MODEL_COLUMNS = "site_id long, n_days long, n_positive long, n_own long, own_right long, " \
                "fill array<double>, weights array<double>, intercept double"


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray, float]:
    """Fill values, weights and intercept for rows with missing values, by Newton's method.

    Missing values count as the feature's mean. The penalty is on the weights of
    standardised features. With labels of one kind that label is certain.
    """
    known = ~np.isnan(x)
    fill = np.where(known, x, 0.0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    if y.min() == y.max():
        return fill, np.zeros(x.shape[1]), np.inf if y[0] else -np.inf
    centred = np.where(known, x - fill, 0.0)
    scale = centred.std(axis=0, ddof=1)
    scale[scale == 0] = np.inf  # a constant feature gets no weight
    rows = np.append(centred / scale, np.ones((len(x), 1)), axis=1)
    ridge = np.append(np.full(x.shape[1], penalty), 0.0)

    def loss(w):
        margin = rows @ w
        return (np.logaddexp(0, margin) - y * margin).mean() + (ridge * w * w).sum() / 2

    w = np.zeros(rows.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-rows @ w))
        slope = rows.T @ (p - y) / len(y) + ridge * w
        if np.abs(slope).max() < 1e-9:
            break
        bend = rows.T @ (rows * (p * (1 - p))[:, None]) / len(y) + np.diag(ridge + 1e-12)
        step = np.linalg.solve(bend, slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-12:
            step /= 2
        w = w - step
    weights = w[:-1] / scale
    return fill, weights, float(w[-1] - weights @ fill)


def _fit_site(days: pd.DataFrame) -> pd.DataFrame:
    """The model of one site, and how many of its days the other folds' models get right."""
    days = days.sort_values("day")
    x = np.array([[np.nan if v is None else v for v in row] for row in days["features"]], float)
    y, fold = days["label"].to_numpy(), days["fold"].to_numpy()
    n_own = right = 0
    for k in np.unique(fold):
        test = fold == k
        if not test.all():
            fill, weights, intercept = fit_logistic(x[~test], y[~test])
            margin = np.where(np.isnan(x[test]), fill, x[test]) @ weights + intercept
            n_own += int(test.sum())
            right += int(((margin > 0) == (y[test] > 0)).sum())
    fill, weights, intercept = fit_logistic(x, y)
    return pd.DataFrame({"site_id": days["site_id"].iloc[:1], "n_days": len(y), "n_positive": int(y.sum()), "n_own": n_own,
                         "own_right": right, "fill": [fill], "weights": [weights], "intercept": intercept})


def site_models(features: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """One row for each site with its model, fitted on all its days, and its cross-validated hits.

    ``features`` has site_id, day, features and label.
    """
    rows = with_folds(features.where(F.col("site_id").isNotNull()), n_folds, seed)
    return (rows.select("site_id", "day", "features", F.col("label").cast("double").alias("label"), "fold")
            .groupBy("site_id").applyInPandas(_fit_site, MODEL_COLUMNS))


def own_probability(features: str = "features") -> Column:
    """The probability of class 1 by the site's own model, for rows joined with ``site_models``."""
    filled = F.zip_with(features, "fill", lambda x, mean: F.coalesce(x, mean))
    margin = F.aggregate(F.zip_with(filled, "weights", lambda x, w: x * w), F.col("intercept"), lambda a, b: a + b)
    return 1 / (1 + F.exp(-margin))


def shared_hits(features: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """``n_shared`` and ``shared_right`` of every site, by models fitted on all sites' other folds."""
    rows = with_folds(features, n_folds, seed).cache()

    def hits(k: int) -> DataFrame | None:
        others = rows.where(F.col("fold") != k)
        if others.isEmpty():
            return None
        return score(fit_candidate("logreg", others, seed=seed), rows.where(F.col("fold") == k)).select(
            "site_id", (F.col("prediction") == F.col("label")).cast("long").alias("right"))

    with ThreadPoolExecutor(n_folds) as pool:
        found = [scored for scored in pool.map(hits, range(n_folds)) if scored is not None]
    scored = reduce(DataFrame.unionByName, found, rows.select("site_id", F.lit(None).cast("long").alias("right")).limit(0))
    return scored.groupBy("site_id").agg(F.count("right").alias("n_shared"), F.sum("right").alias("shared_right"))


def compare(models: DataFrame, shared: DataFrame) -> DataFrame:
    """Accuracy of every site's own model beside that of the shared one; null without predictions."""
    return models.join(shared, "site_id", "left").select(
        "site_id", "n_days", "n_positive", F.try_divide("own_right", "n_own").alias("own_accuracy"),
        F.try_divide("shared_right", "n_shared").alias("shared_accuracy"))
