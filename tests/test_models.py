import datetime as dt
import math
import random

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from hearthcast.models import evaluate as ev
from hearthcast.models.matrix import ArrayImputer, feature_matrix, fit_fill_values
from hearthcast.models.registry import load_model, save_model
from hearthcast.models.splits import holdout_split, with_folds
from hearthcast.plans.training import fit_candidate


def _planted(spark, n=240, width=6, seed=3):
    # Invented rows: feature 0 is low on label-1 days, the rest is noise; some nulls.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = i % 2
        f = [rnd.gauss(0, 1) for _ in range(width)]
        f[0] = rnd.gauss(-2.0 if y else 2.0, 0.5)
        if i % 7 == 0 and width > 3:
            f[3] = None
        rows.append((1 + i % 5, dt.date(2025, 1, 1) + dt.timedelta(days=i), y, f))
    return spark.createDataFrame(rows, "site_id bigint, day date, freezing_on_tomorrow bigint, features array<double>") \
        .withColumn("label", F.col("freezing_on_tomorrow").cast("double"))


def test_split_is_a_function_of_key_and_seed(spark):
    df = _planted(spark, n=2000, width=2)
    a = {(r.site_id, r.day): r.split for r in holdout_split(df).collect()}
    b = {(r.site_id, r.day): r.split for r in holdout_split(df.repartition(7).orderBy(F.rand(1))).collect()}
    c = {(r.site_id, r.day): r.split for r in holdout_split(df, seed=7).collect()}
    assert a == b and a != c
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / len(a))


def test_folds_are_disjoint_and_cover(spark):
    df = with_folds(_planted(spark, n=500, width=2))
    counts = {r.fold: r["count"] for r in df.groupBy("fold").count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4] and sum(counts.values()) == 500


def test_metrics_examples(spark):
    rows = [(1.0, 1)] * 17 + [(1.0, 0)] + [(0.0, 0)] * 42
    m = ev.confusion(spark.createDataFrame(rows, "label double, prediction int")).first()
    assert (m.tp, m.fn, m.tn, m.fp) == (17, 1, 42, 0)
    assert round(m.accuracy, 6) == 0.983333 and round(m.f1, 6) == 0.971429
    scores = [30 / 31, 1, 1, 1, 1]
    assert round(sum(scores) / 5, 6) == 0.993548 and round(ev.population_std(scores), 6) == 0.012903
    assert ev.f1_score(0, 0, 0) == 0.0


def test_imputer_fills_from_training_rows_only(spark):
    df = spark.createDataFrame([([1.0, None, None],), ([3.0, 4.0, None],), ([None, 100.0, None],)],
                               "features array<double>")
    fills = fit_fill_values(df.limit(2), 3)
    assert fills == [2.0, 4.0, 0.0]
    out = ArrayImputer(fillValues=fills, asVector=False, outputCol="f").transform(df).collect()
    assert [r.f for r in out] == [[1.0, 4.0, 0.0], [3.0, 4.0, 0.0], [2.0, 100.0, 0.0]]


def test_planted_signal_save_and_reload(spark, scratch):
    df = _planted(spark)
    split = holdout_split(df)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    for name in ("logreg", "svm_rbf", "rf", "gb"):
        model = fit_candidate(name, train, n_features=6)
        before = ev.score(model, test)
        m = ev.confusion(before).first()
        assert m.accuracy > 0.9, name
        save_model(model, f"{scratch}/{name}")
        reloaded, record = load_model(spark, f"{scratch}/{name}")
        assert record is None
        after = {(r.site_id, r.day): (r.prediction, r.p_positive) for r in ev.score(reloaded, test).collect()}
        for r in before.collect():
            pred, p = after[(r.site_id, r.day)]
            assert pred == r.prediction and abs(p - r.p_positive) < 1e-12


def test_permutation_importance_finds_the_signal(spark):
    df = _planted(spark, n=300)
    model = fit_candidate("logreg", df, n_features=6)
    imp = dict(ev.permutation_importance(model, df, 6, repeats=3))
    assert imp[0] > 0.2 and max(abs(imp[j]) for j in range(1, 6)) < 0.1
    assert ev.native_importance(model, 6) is None
    forest = fit_candidate("rf", df, n_features=6)
    native = ev.native_importance(forest, 6)
    assert abs(sum(native) - 1.0) < 1e-9 and native[0] == max(native)


def test_missing_model_fails_clearly(spark, scratch):
    try:
        load_model(spark, f"{scratch}/nothing")
    except FileNotFoundError as e:
        assert "no saved model" in str(e)
    else:
        raise AssertionError("expected FileNotFoundError")


def test_score_without_probability_gives_nulls(spark):
    df = spark.createDataFrame([([1.0],)], "features array<double>")
    model = PipelineModel(stages=[ArrayImputer(fillValues=[0.0], outputCol="v")])
    row = ev.score(model, df).first()
    assert row.p_positive is None and row.confidence is None and row.prediction is None


def test_feature_matrix_has_no_nulls(spark):
    df = _planted(spark, n=50)
    m = feature_matrix(df, df.where("site_id = 1"), 6).collect()
    assert all(v is not None and math.isfinite(v) for r in m for v in r.features)


def test_boosting_candidates_recover_the_signal(spark):
    # Twenty rounds exercise the same pipelines as the 400-round production settings.
    df = _planted(spark)
    split = holdout_split(df)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    for name in ("gb", "xgb"):
        model = fit_candidate(name, train, n_features=6, overrides={"maxIter": 20})
        m = ev.confusion(ev.score(model, test)).first()
        assert m.accuracy > 0.9, name
        assert ev.native_importance(model, 6)[0] == max(ev.native_importance(model, 6))


def test_cross_validation_picks_best_mean_with_ties_to_earlier(spark):
    df = with_folds(_planted(spark, n=200))
    scores = {"a": 1, "b": 1, "c": 0}

    class Constant:
        def __init__(self, p):
            self.p = p

        def transform(self, rows):
            return rows.withColumn("probability", array_to_vector(F.array(F.lit(1 - self.p), F.lit(self.p))))

    results = ev.cross_validate(df, lambda name, rows: Constant(scores[name]), ["c", "a", "b"], 5, parallelism=2)
    chosen = {r["model"] for r in results if r["selected"]}
    assert chosen == {"a"}
    assert all(len([r for r in results if r["model"] == m]) == 5 for m in "abc")
