"""Permutation importances of models made of trees."""

import datetime as dt

import numpy as np

from hearthcast.models import evaluate
from hearthcast.models.boosting import margins, permuted_margins
from hearthcast.plans.training import fit_candidate


def test_permuted_margins_equal_those_of_changed_rows():
    rng = np.random.default_rng(4)
    x, other = rng.normal(size=(2100, 3)), rng.normal(size=(2100, 3))
    trees = 0.5, rng.integers(0, 3, (6, 15)), rng.normal(size=(6, 15)), rng.normal(size=(6, 16))
    found = permuted_margins(x, other, *trees)
    for j in range(3):
        changed = x.copy()
        changed[:, j] = other[:, j]
        assert np.allclose(found[:, j], margins(changed, *trees), atol=1e-12)


def test_importances_of_trees_score_no_row_once_for_every_feature(spark, monkeypatch):
    # Made-up rows: the label is 1 where features 0 and 1 have the same sign.
    x = np.random.default_rng(5).normal(size=(400, 5))
    data = spark.createDataFrame([(i, dt.date(2025, 1, 1), v.tolist(), float(v[0] * v[1] > 0)) for i, v in enumerate(x)],
                                 "site_id long, day date, features array<double>, label double")
    model = fit_candidate("gb", data, n_features=5, overrides={"maxIter": 40})
    scored, score = [], evaluate.score
    monkeypatch.setattr(evaluate, "score", lambda m, rows: scored.append(rows.count()) or score(m, rows))
    found = dict(evaluate.permutation_importance(model, data, 5, repeats=2))
    assert scored == [400] and min(found[0], found[1]) > 0.1 > max(abs(found[j]) for j in (2, 3, 4))
