"""Gradient-boosted trees for training tables that fit in one task.

Hundreds of boosting rounds are hundreds of steps that wait for each other. As
distributed jobs they take minutes on any table, because each step is scheduled
anew. Here a whole fit is one task, so Spark runs the fits of all folds and
candidates side by side. A fit uses at most ``maxRows`` rows: of larger tables
it takes an even share, drawn by a hash of the row's content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 20_000
BINS = 32
PENALTY = 1.0  # L2 penalty of leaf values
LEAST_WEIGHT = 1e-3  # smallest sum of second derivatives on either side of a split
HASH_PARTS = 1_000_000


def _best_splits(slopes: np.ndarray, weights: np.ndarray, allowed: np.ndarray):
    """The best feature, bin and gain of every node, from sums by node, feature and bin."""
    left, left_weight = slopes.cumsum(2)[:, :, :-1], weights.cumsum(2)[:, :, :-1]
    total, weight = slopes.sum(2, keepdims=True), weights.sum(2, keepdims=True)
    right, right_weight = total - left, weight - left_weight
    gain = (left ** 2 / (left_weight + PENALTY) + right ** 2 / (right_weight + PENALTY)
            - total ** 2 / (weight + PENALTY))
    gain[(np.minimum(left_weight, right_weight) < LEAST_WEIGHT) | ~allowed[:, None]] = 0.0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    feature, split = np.divmod(best, gain.shape[2])
    return feature, split, flat[np.arange(len(flat)), best]


def boost(x: np.ndarray, y: np.ndarray, rounds: int, depth: int, rate: float, row_share: float = 1.0,
          feature_share: float = 1.0, seed: int = 42) -> dict[str, np.ndarray]:
    """Fit ``rounds`` trees of ``depth`` levels to the logistic loss.

    Returns ``start`` (the first margin), by round and inner node ``feature``
    and ``threshold`` (greater values go right), by round and leaf ``leaf``, and
    the ``gain`` of every feature.
    """
    rng = np.random.default_rng(seed)
    n, size = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(cuts[:, j], x[:, j], "left") for j in range(size)], axis=1)
    places = bins + np.arange(size) * BINS
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    start = np.log(share / (1 - share))
    margin, gains = np.full(n, start), np.zeros(size)
    inner = 2 ** depth - 1
    features, thresholds = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf)
    leaves = np.zeros((rounds, inner + 1))
    for r in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        used = rng.random(n) < row_share if row_share < 1 else np.ones(n, bool)
        slope, weight = np.where(used, y - p, 0.0), np.where(used, p * (1 - p), 0.0)
        allowed = np.zeros(size, bool)
        allowed[rng.permutation(size)[:max(1, round(feature_share * size))]] = True
        node = np.zeros(n, np.int64)
        by_entry = [np.repeat(v, size) for v in (slope, weight)]
        for level in range(depth):
            nodes = 2 ** level
            at = (node[:, None] * (size * BINS) + places).ravel()
            sums = [np.bincount(at, v, nodes * size * BINS).reshape(nodes, size, BINS) for v in by_entry]
            feature, split, gain = _best_splits(*sums, allowed)
            here = slice(nodes - 1, 2 * nodes - 1)
            is_split = gain > 1e-12
            features[r, here], thresholds[r, here] = feature, np.where(is_split, cuts[split, feature], np.inf)
            np.add.at(gains, feature[is_split], gain[is_split])
            node = 2 * node + (is_split[node] & (bins[np.arange(n), feature[node]] > split[node]))
        sums = [np.bincount(node, v, inner + 1) for v in (slope, weight)]
        leaves[r] = rate * sums[0] / (sums[1] + PENALTY)
        margin += leaves[r][node]
    return {"start": start, "feature": features, "threshold": thresholds, "leaf": leaves, "gain": gains}


def margins(x: np.ndarray, start: float, feature: np.ndarray, threshold: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """The trees' summed leaf values for every row."""
    rounds, inner = feature.shape
    trees, found = np.arange(rounds), np.full(len(x), start)
    for first in range(0, len(x), 1000):
        part = x[first:first + 1000]
        node = np.zeros((len(part), rounds), np.int64)
        while node[0, 0] < inner:
            node = 2 * node + 1 + (part[np.arange(len(part))[:, None], feature[trees, node]] > threshold[trees, node])
        found[first:first + 1000] += leaf[trees, node - inner].sum(axis=1)
    return found


def permuted_margins(x: np.ndarray, other: np.ndarray, start: float, feature: np.ndarray, threshold: np.ndarray,
                     leaf: np.ndarray) -> np.ndarray:
    """Margins by row and feature, if that feature alone had its value in ``other``.

    A feature matters only where its other value leaves a row's path through a
    tree, so only the rest of those paths is followed anew.
    """
    inner, size = feature.shape[1], x.shape[1]
    change = np.zeros(x.shape)
    for first in range(0, len(x), 2000):
        own, others = x[first:first + 2000].ravel(), other[first:first + 2000].ravel()
        starts, moves = np.arange(0, len(own), size), change[first:first + 2000].reshape(-1)
        left = np.zeros(len(own), bool)  # the row has left its path by this feature
        for by, limit, value in zip(feature, threshold, leaf):
            node = np.zeros(len(starts), np.int64)
            rows = moved = now = np.zeros(0, np.int64)
            while node[0] < inner:
                at = starts.take(rows) + by.take(now)
                now = 2 * now + 1 + (np.where(at == moved, others.take(at), own.take(at)) > limit.take(now))
                at, bound = starts + by.take(node), limit.take(node)
                right = own.take(at) > bound
                leaves = np.flatnonzero((right != (others.take(at) > bound)) & ~left.take(at))
                left[at.take(leaves)] = True
                rows, moved = np.concatenate([rows, leaves]), np.concatenate([moved, at.take(leaves)])
                now = np.concatenate([now, 2 * node.take(leaves) + 1 + ~right.take(leaves)])
                node = 2 * node + 1 + right
            left[moved] = False
            moves[moved] += value.take(now - inner) - value.take(node - inner).take(rows)
    return margins(x, start, feature, threshold, leaf)[:, None] + change


class BoostedTreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds a ``probability`` vector."""

    depth = Param(Params._dummy(), "depth", "levels of every tree", typeConverter=TypeConverters.toInt)
    start = Param(Params._dummy(), "start", "first margin", typeConverter=TypeConverters.toFloat)
    feature = Param(Params._dummy(), "feature", "feature of every inner node", typeConverter=TypeConverters.toListInt)
    threshold = Param(Params._dummy(), "threshold", "greater values go right", typeConverter=TypeConverters.toListFloat)
    leaf = Param(Params._dummy(), "leaf", "value of every leaf", typeConverter=TypeConverters.toListFloat)
    gain = Param(Params._dummy(), "gain", "loss reduction by feature", typeConverter=TypeConverters.toListFloat)

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.gain))

    @staticmethod
    def chance(margin: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-margin))

    def _trees(self) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        inner = 2 ** self.getOrDefault(self.depth) - 1
        return (self.getOrDefault(self.start), np.array(self.getOrDefault(self.feature)).reshape(-1, inner),
                np.array(self.getOrDefault(self.threshold)).reshape(-1, inner),
                np.array(self.getOrDefault(self.leaf)).reshape(-1, inner + 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, chance = self._trees(), self.chance

        @F.pandas_udf("array<double>")
        def probability(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=object)
            p = chance(margins(np.vstack(rows.to_numpy()), *trees))
            return pd.Series(list(np.stack([1 - p, p], axis=1)))

        return dataset.withColumn("probability", array_to_vector(probability(vector_to_array(F.col(self.getFeaturesCol())))))

    def permuted(self, features: str, other: str) -> Column:
        """Probabilities of label 1 if one feature, each in turn, had its value in the vector column ``other``."""
        trees, chance = self._trees(), self.chance

        @F.pandas_udf("array<double>")
        def probabilities(rows: pd.Series, others: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=object)
            return pd.Series(list(chance(permuted_margins(np.vstack(rows.to_numpy()), np.vstack(others.to_numpy()), *trees))))

        return probabilities(vector_to_array(F.col(features)), vector_to_array(F.col(other)))


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Fits gradient-boosted trees to the logistic loss in one task, on at most ``maxRows`` rows."""

    rounds = Param(Params._dummy(), "rounds", "number of trees", typeConverter=TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "levels of every tree", typeConverter=TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "learning rate", typeConverter=TypeConverters.toFloat)
    rowShare = Param(Params._dummy(), "rowShare", "rows drawn for each tree", typeConverter=TypeConverters.toFloat)
    featureShare = Param(Params._dummy(), "featureShare", "features drawn for each tree",
                         typeConverter=TypeConverters.toFloat)
    maxRows = Param(Params._dummy(), "maxRows", "rows that a fit uses at most", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label", rounds: int = 400, depth: int = 3,
                 rate: float = 0.1, rowShare: float = 1.0, featureShare: float = 1.0, maxRows: int = MAX_ROWS,
                 seed: int = 42):
        super().__init__()
        self._setDefault(rounds=400, depth=3, rate=0.1, rowShare=1.0, featureShare=1.0, maxRows=MAX_ROWS, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        settings = [self.getOrDefault(p) for p in (self.rounds, self.depth, self.rate, self.rowShare, self.featureShare)]
        seed = self.getSeed()
        rows = dataset.select(vector_to_array(F.col(self.getFeaturesCol())).alias("x"),
                              F.col(self.getLabelCol()).cast("double").alias("y"))
        draw = F.xxhash64(F.lit(seed), "x", "y")
        n = rows.count()
        if n > self.getOrDefault(self.maxRows):
            rows = rows.where(F.pmod(draw, F.lit(HASH_PARTS)) < int(HASH_PARTS * self.getOrDefault(self.maxRows) / n))

        def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [part for part in batches if len(part)]
            if parts:
                table = pd.concat(parts)
                found = boost(np.vstack(table["x"].to_numpy()), table["y"].to_numpy(), *settings, seed)
                yield pd.DataFrame({name: [np.ravel(values)] for name, values in found.items()})

        fitted = (rows.repartition(1).sortWithinPartitions(draw, "y")
                  .mapInPandas(of_task, "start array<double>, feature array<long>, threshold array<double>, "
                                        "leaf array<double>, gain array<double>").first())
        if fitted is None:
            raise ValueError("no rows to fit boosted trees on")
        model = BoostedTreesModel()
        return model._set(featuresCol=self.getFeaturesCol(), depth=settings[1], start=fitted["start"][0],
                          **{name: fitted[name] for name in ("feature", "threshold", "leaf", "gain")})
