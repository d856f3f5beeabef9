"""Many regularised logistic regressions fitted side by side, in shared passes over the rows.

Cross-validating a list of feature sets takes a fit for every set and fold. Fitted
one by one, each reads the rows dozens of times. Here a pass gives every fit's
next Newton step, so all are ready after about ten passes, however many there are.
The model is that of the candidate ``logreg``: missing values count as the mean, and
the penalty is on the weights of standardised features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
SUMS = "id int, sums array<double>"


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features (missing ones as NaN), label and fold of each batch of rows."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float)
            yield values.reshape(batch.num_rows, -1), batch.column(1).to_numpy(), batch.column(2).to_numpy()


def _summed(rows: DataFrame, of_table: Callable[..., Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Arrays that ``of_table`` gives for an id, summed by task; a task's rows are never held at once."""
    def of_task(batches):
        sums = {}
        for table in _tables(batches):
            for key, values in of_table(*table):
                sums[key] = sums[key] + values if key in sums else values
        if sums:
            arrays = [pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "sums"])

    return rows.mapInArrow(of_task, SUMS)


def _totals(rows: DataFrame, of_table: Callable[..., Iterator[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """The short arrays of ``of_table`` summed over all rows, by id."""
    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": part["id"].iloc[:1], "sums": [np.sum(np.stack(part["sums"]), axis=0)]})

    return {r["id"]: np.array(r["sums"]) for r in _summed(rows, of_table).groupBy("id").applyInPandas(add, SUMS).collect()}


def cross_validated_counts(train: DataFrame, kept: Sequence[Sequence[int]], n_folds: int,
                           penalty: float) -> dict[tuple[int, int], tuple[int, int, int]]:
    """True positives, false positives and false negatives by feature set and fold.

    ``train`` has features, label and fold; ``kept`` lists the feature positions of
    each set. A fold's rows are judged by the model fitted on all other folds.
    """
    rows = train.select("features", F.col("label").cast("double"), F.col("fold").cast("int"))

    def known_sums(x, y, fold):
        for k in np.unique(fold):
            at = fold == k
            yield int(k), np.concatenate([[at.sum(), y[at].sum()], (~np.isnan(x[at])).sum(axis=0), np.nansum(x[at], axis=0)])

    by_fold = _totals(rows, known_sums)
    if not by_fold:
        raise ValueError("no rows to fit logistic regressions on")
    size = (len(next(iter(by_fold.values()))) - 2) // 2
    others = [sum((v for f, v in by_fold.items() if f != k), np.zeros(2 + 2 * size)) for k in range(n_folds)]
    n, positive = [v[0] for v in others], [v[1] for v in others]
    fill = [v[2 + size:] / np.maximum(v[2:2 + size], 1) for v in others]

    def squares(x, y, fold):
        for k in range(n_folds):
            yield k, np.nansum((x[fold != k] - fill[k]) ** 2, axis=0)

    scale = []
    for k, total in sorted(_totals(rows, squares).items()):
        deviation = np.sqrt(total / max(n[k] - 1, 1))
        deviation[deviation <= 1e-12 * np.abs(fill[k])] = np.inf  # a constant feature gets no weight
        scale.append(deviation)

    def standardised(x, k):
        return np.append(np.nan_to_num((x - fill[k]) / scale[k]), np.ones((len(x), 1)), axis=1)

    # Fit i is that of feature set i // n_folds without fold i % n_folds. The last weight is the intercept.
    fits = range(len(kept) * n_folds)
    weights = {i: np.zeros(size + 1) for i in fits}
    steps, losses = {i: np.zeros(size + 1) for i in fits}, dict.fromkeys(fits, np.inf)
    going = []
    for i in fits:
        k = i % n_folds
        if 0 < positive[k] < n[k]:
            going.append(i)
        else:  # with labels of one kind that label is certain
            weights[i][-1] = np.inf if positive[k] else -np.inf
    ridge = np.append(np.full(size, penalty), 0.0)

    def slopes(x, y, fold):
        for k in sorted({i % n_folds for i in going}):
            z, label = standardised(x[fold != k], k), y[fold != k]
            for i in (i for i in going if i % n_folds == k):
                margin = z @ weights[i]
                p = 1 / (1 + np.exp(-margin))
                bend = z.T @ (z * (p * (1 - p))[:, None])
                yield i, np.concatenate([[(np.logaddexp(0, margin) - label * margin).sum()], z.T @ (p - label), bend.ravel()])

    def next_step(part: pd.DataFrame) -> pd.DataFrame:
        i = int(part["id"].iloc[0])
        total = sum(part["sums"].to_numpy()[1:], part["sums"].iloc[0]) / n[i % n_folds]
        w, free = weights[i], np.append(kept[i // n_folds], size).astype(int)
        loss = total[0] + (ridge * w * w).sum() / 2
        slope = (total[1:size + 2] + ridge * w)[free]
        step = np.zeros(size + 1)
        if loss > losses[i] + 1e-12:  # too far: go half of the last step back
            half = steps[i] / 2
            return pd.DataFrame({"id": [i], "loss": [losses[i]], "move": [-half], "step": [half]})
        if np.abs(slope).max() >= 1e-9:
            bend = total[size + 2:].reshape(size + 1, size + 1) + np.diag(ridge + 1e-12)
            step[free] = np.linalg.solve(bend[np.ix_(free, free)], slope)
        return pd.DataFrame({"id": [i], "loss": [loss], "move": [step], "step": [step]})

    for _ in range(MAX_PASSES):
        if not going:
            break
        found = _summed(rows, slopes).groupBy("id").applyInPandas(
            next_step, "id int, loss double, move array<double>, step array<double>").collect()
        for i, loss, move, step in found:
            weights[i], steps[i], losses[i] = weights[i] - np.array(move), np.array(step), loss
        going = [r["id"] for r in found if np.abs(r["step"]).max() > 0]

    def hits(x, y, fold):
        for k in range(n_folds):
            z, label = standardised(x[fold == k], k), y[fold == k] == 1
            for i in range(k, len(fits), n_folds):
                found = z @ weights[i] > 0
                yield i, np.array([(found & label).sum(), (found & ~label).sum(), (~found & label).sum()], float)

    counts = _totals(rows, hits)
    return {(i // n_folds, i % n_folds): tuple(int(v) for v in counts[i]) for i in fits}
