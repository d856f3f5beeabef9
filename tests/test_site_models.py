"""One model per site, on invented days."""

import datetime as dt
import math

import numpy as np

from hearthcast.plans.site_models import PENALTY, compare, fit_logistic, own_probability, site_models

SCHEMA = "site_id long, day date, features array<double>, label double"


def days(site, n, label):
    rng = np.random.default_rng(site)
    found = []
    for i in range(n):
        x = rng.normal(size=4).tolist()
        y = label(x)
        x[3] = None if i % 3 else x[3]
        found.append((site, dt.date(2025, 1, 1) + dt.timedelta(days=i), x, float(y)))
    return found


def test_sites_have_models_of_their_own(spark):
    # Two sites with opposite rules, one that never freezes, and one with a single day.
    sites = {1: days(1, 60, lambda x: x[0] > 0), 2: days(2, 60, lambda x: x[0] < 0), 3: days(3, 9, lambda x: 0),
             4: days(4, 1, lambda x: 1)}
    rows = spark.createDataFrame([r for of in sites.values() for r in of], SCHEMA)
    models = site_models(rows).cache()
    shared = spark.createDataFrame([(1, 4, 3)], "site_id long, n_shared long, shared_right long")
    found = {r["site_id"]: r for r in compare(models, shared).collect()}
    assert {i: r["n_days"] for i, r in found.items()} == {1: 60, 2: 60, 3: 9, 4: 1}
    assert min(found[1]["own_accuracy"], found[2]["own_accuracy"]) > 0.85
    assert found[3]["own_accuracy"] == 1 and found[4]["own_accuracy"] is None and found[4]["n_positive"] == 1
    assert found[1]["shared_accuracy"] == 0.75 and found[2]["shared_accuracy"] is None

    scored = rows.join(models, "site_id").select("site_id", "label", own_probability().alias("p")).collect()
    assert sum((r["p"] > 0.5) == (r["label"] == 1) for r in scored) > 0.9 * len(scored)
    alone = site_models(spark.createDataFrame(sites[1], SCHEMA)).first()
    assert alone == models.where("site_id = 1").first()


def test_fit_is_the_minimum_of_the_penalised_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 3)) * [1, 10, 0.1] + 5
    y = (x[:, 0] + rng.normal(size=40) > 5).astype(float)
    _, weights, intercept = fit_logistic(x, y)

    def loss(w, b):
        margin = x @ w + b
        return (np.logaddexp(0, margin) - y * margin).mean() + PENALTY / 2 * ((w * x.std(axis=0, ddof=1)) ** 2).sum()

    best = loss(weights, intercept)
    for i in range(3):
        for change in (1e-3, -1e-3):
            moved = weights.copy()
            moved[i] += change / x[:, i].std()
            assert loss(moved, intercept - (moved - weights) @ x.mean(axis=0)) > best
    assert math.isfinite(best)
