"""Forests grown in shared passes over blocks of rows."""

import numpy as np
from pyspark.ml.functions import array_to_vector

from hearthcast.models import forest
from hearthcast.models.forest import Forest


def _rows(spark, n):
    # Made-up rows: the label is 1 where features 0 and 1 have the same sign.
    x = np.random.default_rng(5).normal(size=(n, 5))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    return spark.createDataFrame([(i, v.tolist(), float(w)) for i, (v, w) in enumerate(zip(x, y))],
                                 "site_id long, values array<double>, label double").withColumn(
        "features", array_to_vector("values"))


def test_forest_uses_the_rows_of_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 700)
    data = _rows(spark, 3000)
    model = Forest(trees=30, depth=5).fit(data)
    scored = model.transform(data).select("label", "probability").collect()
    assert np.mean([(r["probability"][1] > 0.5) == (r["label"] == 1) for r in scored]) > 0.9
    shares = model.featureImportances.toArray()
    assert abs(shares.sum() - 1) < 1e-9 and shares[:2].min() > 2 * shares[2:].max()


def test_counts_of_a_node_are_those_of_its_rows():
    rng = np.random.default_rng(3)
    bins, y, times = rng.integers(0, forest.BINS, (400, 4)), rng.integers(0, 2, 400), rng.integers(0, 3, 400)
    codes = (2 * bins + y[:, None]).astype(np.uint8)
    feature, limit = np.array([2, 0, 0], np.int16), np.array([2 * 10 + 1, 255, 255], np.uint8)
    drawn = np.array([[3, 1]])
    found = forest.node_counts(codes, times, feature, limit, 1, np.array([1]), drawn).reshape(2, forest.BINS, 2)
    for place, j in enumerate(drawn[0]):
        for b in range(forest.BINS):
            for label in (0, 1):
                assert found[place, b, label] == times[(bins[:, 2] > 10) & (bins[:, j] == b) & (y == label)].sum()
