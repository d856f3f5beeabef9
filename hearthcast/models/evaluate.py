"""Scoring, metrics, cross-validation and permutation importance."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.models.boosting import BoostedTreesModel
from hearthcast.models.splits import unit_draw

# Rows are put in random order in this many parts, each sorted by one task.
ORDER_PARTS = 1024
# Pairs of rows whose variants a task works out for a model of trees; a few thousand take seconds.
TASK_PAIRS = 5_000


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds p_positive (probability of class 1), prediction (p > 0.5) and confidence.

    A model without probabilities keeps its own class as the prediction and
    gives null p_positive and confidence.
    """
    out = model.transform(df)
    if "probability" in out.columns:
        # Rows without a probability vector get a null probability instead of an error.
        p = F.when(F.col("probability").isNotNull(), vector_to_array(F.col("probability"))[1])
    else:
        p = F.lit(None).cast("double")
    own_class = F.col("prediction") if "prediction" in out.columns else F.lit(None)
    cols = [c for c in df.columns if c != "prediction"]
    out = out.select(*cols, p.alias("p_positive"), own_class.cast("int").alias("own_class"))
    pred = F.coalesce((F.col("p_positive") > 0.5).cast("int"), F.col("own_class"))
    conf = F.when(pred == 1, F.col("p_positive")).otherwise(1.0 - F.col("p_positive"))
    return out.withColumn("prediction", pred).withColumn("confidence", conf).drop("own_class")


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, tp, fp, tn, fn, accuracy and positive-class F1."""
    y, p = F.col(label) == 1, F.col(prediction) == 1

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = df.agg(F.count(F.lit(1)).alias("n"), count(y & p).alias("tp"), count(~y & p).alias("fp"),
                    count(~y & ~p).alias("tn"), count(y & ~p).alias("fn"))
    return counts.select("*", (F.col("tp") + F.col("tn")) / F.col("n")).toDF(
        "n", "tp", "fp", "tn", "fn", "accuracy").withColumn("f1", f1_column())


def f1_column(tp="tp", fp="fp", fn="fn"):
    denom = 2 * F.col(tp) + F.col(fp) + F.col(fn)
    return F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.col(tp) / denom)


def f1_score(tp: int, fp: int, fn: int) -> float:
    denom = 2 * tp + fp + fn
    return 0.0 if denom == 0 else 2.0 * tp / denom


def population_std(values: Sequence[float]) -> float:
    m = sum(values) / len(values)
    return math.sqrt(sum((v - m) ** 2 for v in values) / len(values))


def cross_validate(train: DataFrame, fit: Callable[[str, DataFrame], PipelineModel],
                   candidates: Sequence[str], n_folds: int, parallelism: int = 4,
                   known: Callable[[str, int], dict | None] = lambda name, k: None,
                   keep: Callable[[str, int, dict], object] = lambda name, k, result: None) -> list[dict]:
    """F1 of every candidate on every fold; ``train`` carries a ``fold`` column.

    Fits run concurrently from a thread pool; each fold's counts come back as
    one aggregated row. ``keep`` gets every result as soon as it is there, and
    fits whose result is ``known`` from an earlier call are skipped.
    """
    def one(task):
        result = known(*task)
        if result is None:
            result = fitted(*task)
            keep(*task, result)
        return result

    def fitted(name, k):
        model = fit(name, train.where(F.col("fold") != k))
        row = confusion(score(model, train.where(F.col("fold") == k))).first()
        return {"model": name, "fold": k, "tp": row["tp"], "fp": row["fp"], "fn": row["fn"],
                "f1": f1_score(row["tp"], row["fp"], row["fn"])}

    tasks = [(name, k) for name in candidates for k in range(n_folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, tasks))
    summary = {}
    for name in candidates:
        scores = [r["f1"] for r in results if r["model"] == name]
        summary[name] = (sum(scores) / len(scores), population_std(scores))
    best = max(candidates, key=lambda n: (summary[n][0], -candidates.index(n)))
    for r in results:
        r["mean_f1"], r["std_f1"] = summary[r["model"]]
        r["selected"] = r["model"] == best
    return results


def random_order(rows: DataFrame, keys: Sequence[str], salt: str, seed: int) -> DataFrame:
    """Adds ``slot``: 1, 2, ... in an order drawn from the key columns, within each ``r``.

    Rows are numbered in parts of the draw's range, shifted by the size of the
    parts before, so no task sorts them all.
    """
    draw = unit_draw(salt, seed, *keys, "r")
    parted = rows.withColumn("_draw", draw).withColumn("_part", F.floor(F.col("_draw") * ORDER_PARTS))
    earlier = Window.partitionBy("r").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy("r", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("r", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("r", "_part").orderBy("_draw", *keys))
    return (parted.withColumn("_within", within).join(before, ["r", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_within"))
            .drop("_draw", "_part", "_within", "_before"))


def _tree_variants(model: PipelineModel, pairs: DataFrame, tasks: int) -> DataFrame:
    """Each row's predictions with one feature ``j`` taken from its partner; trees give all of a row at once."""
    imputer, trees = model.stages[0], model.stages[-1]
    other = imputer.copy({imputer.inputCol: "partner", imputer.outputCol: "partner_vec"})
    rows = other.transform(imputer.transform(pairs.repartition(tasks)))
    kept = imputer.getOrDefault(imputer.positions)
    return (rows.select("label", "r", F.posexplode(trees.permuted(trees.getFeaturesCol(), "partner_vec")).alias("j", "p"))
            .withColumn("j", F.get(F.lit(kept), F.col("j")) if kept else F.col("j"))
            .withColumn("prediction", (F.col("p") > 0.5).cast("int")))


def permutation_importance(model: PipelineModel, test: DataFrame, n_features: int,
                           repeats: int = 5, seed: int = 42) -> list[tuple[int, float]]:
    """Mean drop in positive-class F1 when one feature is shuffled, per feature position.

    Each repeat pairs every test row with a partner, by the places of both in
    two random orders of all test rows. A feature is shuffled by taking the
    partner's value; the variants for the single features are made after the
    pairing. Returns (position from 0, importance).
    """
    whole = confusion(score(model, test)).first()
    keys = ["site_id", "day"]
    rows = (test.select(*keys, "features", "label")
            .withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))))
    partners = random_order(rows, keys, "partner", seed).select("r", "slot", F.col("features").alias("partner"))
    pairs = random_order(rows, keys, "row", seed).join(partners, ["r", "slot"])
    if isinstance(model.stages[-1], BoostedTreesModel):
        scored = _tree_variants(model, pairs, whole["n"] * repeats // TASK_PAIRS + 1)
    else:
        permuted = (pairs.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(n_features - 1))))
                    .withColumn("features", F.transform("features", lambda x, i: F.when(
                        i == F.col("j"), F.get("partner", F.col("j"))).otherwise(x))))
        scored = score(model, permuted.select("site_id", "day", "features", "label", "j", "r"))
    y, p = F.col("label") == 1, F.col("prediction") == 1

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    per = (scored.groupBy("j", "r")
           .agg(count(y & p).alias("tp"), count(~y & p).alias("fp"), count(y & ~p).alias("fn"))
           .withColumn("f1", f1_column())
           .groupBy("j").agg(F.avg("f1").alias("f1")))
    # Rounded so that features whose permutation never changes F1 tie at exactly 0.
    found = {r["j"]: round(whole["f1"] - r["f1"], 12) for r in per.collect()}
    return [(j, float(found.get(j, 0.0))) for j in range(n_features)]


def native_importance(model: PipelineModel, n_features: int) -> list[float] | None:
    """The last stage's impurity importance normalised to sum 1, or None for non-tree models.

    Features that the model leaves out have none.
    """
    last = model.stages[-1]
    if not hasattr(last, "featureImportances"):
        return None
    first = model.stages[0]
    kept = first.getOrDefault("positions") if first.hasParam("positions") else []
    values = [0.0] * n_features
    for place, value in zip(kept or range(n_features), last.featureImportances.toArray().tolist()):
        values[place] = value
    total = sum(values)
    return [v / total for v in values] if total > 0 else values
