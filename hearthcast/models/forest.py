"""Random forests whose trees all grow together, one level in every pass over the rows.

Rows are kept as small bin numbers in blocks. A task counts the rows of one block
for some of the trees; the counts of all blocks are then summed by tree, which gives
the best split of every node. Rows never meet in one place, and work and memory
of a task stay the same as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.models.boosting import BINS, BoostedTreesModel

BLOCK_ROWS = 50_000
POINTS = 256  # values that stand for the spread of a feature in a batch of rows
TASK_TREES = 25  # trees for which a task counts a block
SPLITS = ("tree int, node array<int>, feature array<int>, cut array<int>, gain array<double>, share array<double>, "
          "left array<double>, right array<double>")


def drawn_features(seed: int, tree: int, level: int, size: int) -> np.ndarray:
    """The features, about the square root of all, that each node of a level may split by."""
    order = np.random.default_rng([seed, tree, level]).random((2 ** level, size))
    count = int(np.ceil(np.sqrt(size)))
    return order.argpartition(count - 1, axis=1)[:, :count]


def node_counts(codes: np.ndarray, times: np.ndarray, feature: np.ndarray, limit: np.ndarray, level: int,
                nodes: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Rows, each counted ``times`` over, by node of ``nodes``, feature drawn for it, bin and label.

    A code is twice the bin, plus the label; codes above a node's limit go right.
    """
    rows, values = np.flatnonzero(times), codes.ravel()
    starts, node = rows * codes.shape[1], np.zeros(len(rows), np.int64)
    for _ in range(level):
        node = 2 * node + 1 + (values.take(starts + feature.take(node)) > limit.take(node))
    place = np.full(2 ** level, -1)
    place[nodes] = np.arange(len(nodes))
    node = place.take(node - (2 ** level - 1))
    inside = np.flatnonzero(node >= 0)
    node, starts = node.take(inside), starts.take(inside)
    at = values.take(drawn.take(node, axis=0) + starts[:, None])
    cells = np.arange(drawn.size).reshape(drawn.shape) * (2 * BINS)
    return np.bincount((cells.take(node, axis=0) + at).ravel(),
                       np.repeat(times.take(rows.take(inside)).astype(float), drawn.shape[1]), drawn.size * 2 * BINS)


def best_splits(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The place of the best feature, its bin and gain in Gini purity, and shares of label 1: whole, left and right."""
    def purity(c):
        return (c ** 2).sum(axis=-1) / np.maximum(c.sum(axis=-1), 1)

    def share(c):
        return c[..., 1] / np.maximum(c.sum(axis=-1), 1)

    left, total = counts.cumsum(axis=2)[:, :, :-1], counts.sum(axis=2, keepdims=True)
    gain = (purity(left) + purity(total - left) - purity(total)).reshape(len(counts), -1)
    best, every = gain.argmax(axis=1), np.arange(len(counts))
    place, cut = np.divmod(best, counts.shape[2] - 1)
    chosen, whole = left[every, place, cut], total[:, 0, 0]
    return place, cut, gain[every, best], share(whole), share(chosen), share(whole - chosen)


def quantiles(rows: DataFrame, size: int) -> np.ndarray:
    """Values that cut each feature into bins of about as many rows, from the spread of values in each batch of rows."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                values = np.quantile(np.vstack(part["x"].to_numpy()), np.linspace(0, 1, POINTS), axis=0, method="nearest")
                yield pd.DataFrame({"feature": np.arange(size), "n": len(part), "points": list(values.T)})

    def cut(part: pd.DataFrame) -> pd.DataFrame:
        values, weights = np.concatenate(part["points"].to_list()), np.repeat(part["n"].to_numpy(float), POINTS)
        order = np.argsort(values)
        reached = weights[order].cumsum()
        at = np.searchsorted(reached, np.arange(1, BINS) / BINS * reached[-1])
        return pd.DataFrame({"feature": part["feature"].iloc[:1], "cuts": [values[order][at]]})

    found = (rows.mapInPandas(spread, "feature int, n long, points array<double>").groupBy("feature")
             .applyInPandas(cut, "feature int, cuts array<double>").collect())
    return np.array([r["cuts"] for r in sorted(found, key=lambda r: r["feature"])])


class ForestModel(BoostedTreesModel):
    """Fitted trees; a row's probability is the mean share of label 1 in its leaves."""

    @staticmethod
    def chance(margin: np.ndarray) -> np.ndarray:
        return np.clip(margin, 0.0, 1.0)


class Forest(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Grows classification trees on bootstrap samples; each node splits by one of a few drawn features."""

    trees = Param(Params._dummy(), "trees", "number of trees", typeConverter=TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "levels of every tree", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label", trees: int = 400, depth: int = 8,
                 seed: int = 42):
        super().__init__()
        self._setDefault(trees=400, depth=8, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        trees, depth, seed = self.getOrDefault(self.trees), self.getOrDefault(self.depth), self.getSeed()
        rows = dataset.select(vector_to_array(F.col(self.getFeaturesCol())).alias("x"),
                              F.col(self.getLabelCol()).cast("int").alias("y"))
        n, size = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
        if not n:
            raise ValueError("no rows to grow a forest on")
        cuts = quantiles(rows.select("x"), size)
        blocks = self._blocks(rows, cuts, n, trees).persist()

        inner = 2 ** depth - 1
        feature, cut = np.zeros((trees, inner), np.int16), np.full((trees, inner), BINS, np.uint8)
        share, gains = np.zeros((trees, 2 * inner + 1)), np.zeros((trees, size))
        nodes = {t: np.zeros(1, int) for t in range(trees)}  # those of a level that may still be split
        for level in range(depth):
            first, found = 2 ** level - 1, self._level(blocks, level, nodes, feature, cut, size) if nodes else []
            splits = {}
            for r in found:
                t, at = r["tree"], np.array(r["node"]) + first
                share[t, at] = r["share"]
                splits[t] = (at, *(np.array(r[k]) for k in ("feature", "cut", "gain", "left", "right")))
            here = slice(first, 2 * first + 1)
            share[:, 2 * first + 1:4 * first + 3] = np.repeat(share[:, here], 2, axis=1)
            nodes = {}
            for t, (at, by, after, gain, left, right) in splits.items():
                good = gain > 1e-6
                at, by = at[good], by[good]
                feature[t, at], cut[t, at] = by, after[good]
                share[t, 2 * at + 1], share[t, 2 * at + 2] = left[good], right[good]
                np.add.at(gains[t], by, gain[good])
                if len(at):
                    nodes[t] = np.sort(np.concatenate([2 * at + 1, 2 * at + 2])) - (2 * first + 1)
        blocks.unpersist()

        bounds = np.vstack([cuts.T, np.full((2, size), np.inf)])  # nodes that are not split have bin BINS
        gains /= np.maximum(gains.sum(axis=1, keepdims=True), 1e-12)
        model = ForestModel()
        return model._set(featuresCol=self.getFeaturesCol(), depth=depth, start=0.0, feature=feature.ravel().tolist(),
                          threshold=bounds[cut, feature].ravel().tolist(), gain=gains.mean(axis=0).tolist(),
                          leaf=(share[:, inner:] / trees).ravel().tolist())

    @staticmethod
    def _blocks(rows: DataFrame, cuts: np.ndarray, n: int, trees: int) -> DataFrame:
        """Blocks of rows as codes of bin and label, each once for every group of trees that a task counts together."""
        def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            codes = []
            for part in batches:
                if len(part):
                    x = np.vstack(part["x"].to_numpy())
                    bins = np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)], axis=1)
                    codes.append((2 * bins + part["y"].to_numpy()[:, None]).astype(np.uint8))
            if codes:
                yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "codes": [np.concatenate(codes).tobytes()]})

        count = -(-n // BLOCK_ROWS)
        groups = [F.sequence(F.lit(t), F.lit(min(t + TASK_TREES, trees) - 1)) for t in range(0, trees, TASK_TREES)]
        # Sorted by content, so that the same rows give the same forest however they are dealt to tasks.
        return (rows.repartition(count).sortWithinPartitions(F.xxhash64("x", "y"))
                .mapInPandas(binned, "block int, codes binary")
                .withColumn("trees", F.explode(F.array(*groups))).repartition(count * len(groups)))

    def _level(self, blocks: DataFrame, level: int, nodes: dict[int, np.ndarray], feature: np.ndarray,
               cut: np.ndarray, size: int) -> list:
        """The best split of every node in ``nodes``, by tree."""
        seed, limit = self.getSeed(), np.where(cut < BINS, 2 * cut + 1, 255).astype(np.uint8)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in batches:
                for block, codes, trees in part.itertuples(index=False):
                    codes = np.frombuffer(codes, np.uint8).reshape(-1, size)
                    n = len(codes)
                    for t in (t for t in trees if t in nodes):
                        sample = np.random.default_rng([seed, t, block, 0]).integers(0, n, n)
                        counts = node_counts(codes, np.bincount(sample, minlength=n), feature[t], limit[t], level,
                                             nodes[t], drawn_features(seed, t, level, size)[nodes[t]])
                        yield pd.DataFrame({"tree": [t], "counts": [counts.astype(np.int32).tobytes()]})

        def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = {}
            for part in batches:
                for t, counts in part.itertuples(index=False):
                    counts = np.frombuffer(counts, np.int32).astype(np.int64)
                    totals[t] = totals[t] + counts if t in totals else counts
            for t, total in totals.items():
                drawn = drawn_features(seed, t, level, size)[nodes[t]]
                place, after, *rest = best_splits(total.reshape(*drawn.shape, BINS, 2).astype(float))
                values = [t, nodes[t], drawn[np.arange(len(drawn)), place], after, *rest]
                yield pd.DataFrame({name: [v] for name, v in zip(
                    ("tree", "node", "feature", "cut", "gain", "share", "left", "right"), values)})

        return (blocks.mapInPandas(count, "tree int, counts binary").repartition(-(-len(feature) // TASK_TREES), "tree")
                .mapInPandas(split, SPLITS).collect())
