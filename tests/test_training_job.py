"""The training job as a whole, with one candidate and few rounds."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from hearthcast import jobs
from hearthcast.models import evaluate
from hearthcast.models.matrix import kept_positions
from hearthcast.operators.features import feature_columns
from hearthcast.plans import training
from hearthcast.plans.training import (N_FEATURES, TrainingSettings, materialized_features, run_training,
                                       training_root)
from hearthcast.session import add_pointer
from hearthcast.sources.tables import Landing


def test_stopped_training_goes_on_with_the_folds_that_are_left(spark, data_root, scratch, monkeypatch):
    landing = Landing(spark, os.path.join(data_root, "sf0.001"))
    settings = TrainingSettings(candidates=("logreg", "gb"), n_folds=2, repeats=1, parallelism=1)
    fit, fitted = training.fit_candidate, []

    def stops_at_third(name, rows, **kw):
        if len(fitted) == 3:
            raise RuntimeError("stopped for the test")
        fitted.append(name)
        return fit(name, rows, **kw)

    monkeypatch.setattr(training, "fit_candidate", stops_at_third)
    with pytest.raises(RuntimeError):
        run_training(spark, landing, scratch, settings)
    monkeypatch.setattr(training, "fit_candidate", lambda name, rows, **kw: fitted.append(name) or fit(name, rows, **kw))
    run = run_training(spark, landing, scratch, settings)
    scores = spark.read.parquet(f"{run}/fold_scores").collect()
    assert len(scores) == 4 and fitted[:4] == ["logreg", "logreg", "gb", "gb"]
    assert fitted[4:] == [next(r["model"] for r in scores if r["selected"])]


def test_excluded_features_change_nothing(spark):
    names = feature_columns()
    assert [len(kept_positions(names, [e])) for e in ("none", "internal_temp", "forecast_temp")] == [109, 93, 106]
    rows = [(i, [float((i * (j + 3)) % 7) for j in range(N_FEATURES)], float(i % 2)) for i in range(20)]  # made up
    data = spark.createDataFrame(rows, "site_id long, features array<double>, label double")
    hidden = names.index("internal_temp_max_MA3")
    changed = data.withColumn("features", F.transform("features", lambda x, i: F.when(i == hidden, -99.0).otherwise(x)))
    for name in ("logreg", "gb"):
        model = training.fit_candidate(name, data, overrides={"maxIter": 20}, exclude=["internal_temp", "unknown"])
        found = [[r["p_positive"] for r in evaluate.score(model, rows).orderBy("site_id").collect()] for rows in (data, changed)]
        assert found[0] == found[1] and len(set(found[0])) > 1
    shares = evaluate.native_importance(model, N_FEATURES)
    assert len(shares) == N_FEATURES and shares[hidden] == 0 and abs(sum(shares) - 1) < 1e-9


def test_training_rows_are_dealt_to_tasks_of_ten_thousand(spark, scratch):
    spark.range(25_000).selectExpr("id AS site_id", "date'2025-01-01' AS day").write.parquet(f"{scratch}/rows")
    add_pointer(spark, f"{scratch}/features", f"{scratch}/rows")
    rows = materialized_features(spark, None, scratch)
    assert rows.rdd.getNumPartitions() == 3 and rows.count() == 25_000


def test_scoring_reads_the_feature_rows_that_training_stored(spark, data_root, scratch, monkeypatch):
    tables = shutil.copytree(os.path.join(data_root, "sf0.001"), f"{scratch}/tables")
    landing, root = Landing(spark, tables), training_root(spark, tables, TrainingSettings())
    run_training(spark, landing, root, TrainingSettings(candidates=("logreg",), n_folds=2, repeats=1))
    expected = {(r["site_id"], r["day"]) for r in jobs.feature_table(spark, tables).collect()}

    def again(landing):
        raise AssertionError("the feature table was worked out again")

    monkeypatch.setattr(jobs.plan, "feature_table", again)
    for job in (jobs.model_reload, jobs.predict_class, jobs.predict_confidence):
        found = job(spark, tables).collect()
        assert len(found) == len(expected) and {(r["site_id"], r["day"]) for r in found} == expected
