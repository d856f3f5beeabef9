"""The five candidate classifiers as MLlib pipelines.

Each pipeline starts from the imputed feature vector and ends with a
``probability`` column. The kernel SVM is approximated by random Fourier
features (Rahimi and Recht, 2007) feeding a linear SVM, whose margins are
calibrated into probabilities by a one-feature logistic regression.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthcast.models.boosting import MAX_ROWS, BoostedTrees
from hearthcast.models.forest import Forest
from hearthcast.models.matrix import VECTOR_COL

CANDIDATES = ("logreg", "svm_rbf", "rf", "gb", "xgb")
SEED = 42

# Settings of each candidate, recorded with every training run.
CANDIDATE_PARAMS = {
    "logreg": {"regParam": 0.01, "elasticNetParam": 0.0, "maxIter": 200, "standardize": True},
    "svm_rbf": {"numFourierFeatures": 300, "gamma": "1/n_features", "regParam": 0.01,
                "maxIter": 200, "calibration": "platt"},
    "rf": {"numTrees": 400, "maxDepth": 8, "featureSubsetStrategy": "sqrt", "seed": SEED},
    "gb": {"maxIter": 400, "maxDepth": 3, "stepSize": 0.1, "maxRows": MAX_ROWS, "seed": SEED},
    "xgb": {"maxIter": 400, "maxDepth": 5, "stepSize": 0.05, "subsamplingRate": 0.9,
            "featureShare": 0.9, "maxRows": MAX_ROWS, "seed": SEED},
}


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol, HasSeed,
                            DefaultParamsReadable, DefaultParamsWritable):
    """Maps vectors x to sqrt(2/D) cos(Wx + b), whose inner products approximate an RBF kernel.

    W and b are drawn from the seed, so a saved model rebuilds them exactly.
    Runs as an Arrow-batched pandas UDF with one matrix product per batch.
    """

    numFeatures = Param(Params._dummy(), "numFeatures", "number of Fourier features D",
                        typeConverter=TypeConverters.toInt)
    gamma = Param(Params._dummy(), "gamma", "RBF kernel width exp(-gamma |x - y|^2)",
                  typeConverter=TypeConverters.toFloat)
    inputSize = Param(Params._dummy(), "inputSize", "length of the input vectors",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "scaled", outputCol: str = "fourier", numFeatures: int = 300,
                 gamma: float = 0.01, inputSize: int = 109, seed: int = SEED):
        super().__init__()
        self._setDefault(inputCol="scaled", outputCol="fourier", numFeatures=300, gamma=0.01,
                         inputSize=109, seed=SEED)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        seed, n_in = int(self.getSeed()), int(self.getOrDefault(self.inputSize))
        n_out, gamma = int(self.getOrDefault(self.numFeatures)), float(self.getOrDefault(self.gamma))

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def fourier(rows: pd.Series) -> pd.Series:
            # Self-contained so the function ships to executors by value.
            import math as m
            import numpy as np_
            import pandas as pd_
            rng = np_.random.default_rng(seed)
            w = rng.normal(0.0, m.sqrt(2.0 * gamma), size=(n_in, n_out))
            b = rng.uniform(0.0, 2.0 * m.pi, size=n_out)
            if len(rows) == 0:
                return pd_.Series([], dtype=object)
            x = np_.vstack(rows.to_numpy())
            z = m.sqrt(2.0 / n_out) * np_.cos(x @ w + b)
            return pd_.Series(list(z))

        arr = vector_to_array(F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(fourier(arr)))


def candidate_pipeline(name: str, n_features: int, seed: int = SEED,
                       features_col: str = VECTOR_COL, overrides: dict | None = None) -> Pipeline:
    """An unfitted pipeline for candidate ``name`` over ``features_col``.

    ``overrides`` replaces entries of the candidate's settings (for example
    fewer rounds when only the wiring is exercised).
    """
    p = {**CANDIDATE_PARAMS[name], **(overrides or {})}
    if name == "logreg":
        return Pipeline(stages=[
            StandardScaler(inputCol=features_col, outputCol="scaled", withMean=True, withStd=True),
            LogisticRegression(featuresCol="scaled", regParam=p["regParam"],
                               elasticNetParam=p["elasticNetParam"], maxIter=p["maxIter"]),
        ])
    if name == "svm_rbf":
        return Pipeline(stages=[
            StandardScaler(inputCol=features_col, outputCol="scaled", withMean=True, withStd=True),
            RandomFourierFeatures(inputCol="scaled", outputCol="fourier",
                                  numFeatures=p["numFourierFeatures"], gamma=1.0 / n_features,
                                  inputSize=n_features, seed=seed),
            LinearSVC(featuresCol="fourier", regParam=p["regParam"], maxIter=p["maxIter"],
                      rawPredictionCol="svm_margin_raw", predictionCol="svm_prediction"),
            VectorSlicer(inputCol="svm_margin_raw", outputCol="svm_margin", indices=[1]),
            LogisticRegression(featuresCol="svm_margin", regParam=1e-4, maxIter=100),
        ])
    if name == "rf":
        return Pipeline(stages=[Forest(featuresCol=features_col, trees=p["numTrees"], depth=p["maxDepth"], seed=seed)])
    if name in ("gb", "xgb"):
        return Pipeline(stages=[BoostedTrees(
            featuresCol=features_col, rounds=p["maxIter"], depth=p["maxDepth"], rate=p["stepSize"],
            rowShare=p.get("subsamplingRate", 1.0), featureShare=p.get("featureShare", 1.0), maxRows=p["maxRows"],
            seed=seed)])
    raise ValueError(f"unknown candidate {name!r}")
