"""Logistic regressions fitted side by side agree with single fits."""

import numpy as np
from pyspark.sql import functions as F

from hearthcast.models import evaluate
from hearthcast.models.logistic import cross_validated_counts
from hearthcast.operators.features import feature_columns
from hearthcast.plans import training
from hearthcast.plans.site_models import fit_logistic
from hearthcast.plans.training import TrainingSettings, fit_candidate
from hearthcast.session import add_pointer


def _rows(spark, n, width):
    # Made up: noisy labels that the first two features decide, one constant feature, some values missing.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, width))
    y = (x[:, 0] - 2 * x[:, 1] + rng.normal(size=n) > 0.3).astype(float)
    x[:, 2] = 7.0
    x[rng.random(x.shape) < 0.05] = np.nan
    fold = np.arange(n) % 3
    rows = [([None if np.isnan(v) else float(v) for v in r], float(label), int(k)) for r, label, k in zip(x, y, fold)]
    return x, y, fold, spark.createDataFrame(rows, "features array<double>, label double, fold int")


def test_side_by_side_fits_equal_single_ones(spark):
    x, y, fold, train = _rows(spark, 600, 6)
    sets = [[0, 1, 2, 3, 4, 5], [0, 2, 3, 4, 5]]
    counts = cross_validated_counts(train.repartition(3), sets, 3, 0.01)
    assert len(counts) == 6
    for (i, k), found in counts.items():
        fill, weights, intercept = fit_logistic(x[fold != k][:, sets[i]], y[fold != k], 0.01)
        test = x[fold == k][:, sets[i]]
        positive, label = np.where(np.isnan(test), fill, test) @ weights + intercept > 0, y[fold == k] == 1
        assert found == ((positive & label).sum(), (positive & ~label).sum(), (~positive & label).sum())
    model = fit_candidate("logreg", train.where("fold != 0"), n_features=6)
    row = evaluate.confusion(evaluate.score(model, train.where("fold = 0"))).first()
    assert np.abs(np.subtract(counts[0, 0], (row.tp, row.fp, row.fn))).max() <= 1


def test_labels_of_one_kind_are_certain(spark):
    _, _, _, train = _rows(spark, 60, 4)
    counts = cross_validated_counts(train.withColumn("label", F.lit(1.0)), [[0, 1]], 3, 0.01)
    assert set(counts.values()) == {(20, 0, 0)}


def test_ablation_fits_all_groups_in_shared_passes(spark, scratch, monkeypatch):
    _, _, _, rows = _rows(spark, 600, len(feature_columns()))
    rows.selectExpr("monotonically_increasing_id() AS site_id", "date'2025-01-01' AS day", "features", "'train' AS split",
                    "CAST(label AS long) AS freezing_on_tomorrow").write.parquet(f"{scratch}/rows")
    add_pointer(spark, f"{scratch}/features", f"{scratch}/rows")
    single = []
    monkeypatch.setattr(training, "fit_candidate", lambda *a, **kw: single.append(a))
    found = {r["excluded"]: r for r in training.ablation(spark, None, scratch, ["external_temp", "internal_temp"],
                                                         settings=TrainingSettings(n_folds=2)).collect()}
    assert not single and set(found) == {"none", "external_temp", "internal_temp"}
    assert found["internal_temp"]["n_features"] == 93 and found["none"]["f1_loss"] == 0
    assert found["none"]["mean_f1"] > 0.6 and found["none"]["std_f1"] >= 0
