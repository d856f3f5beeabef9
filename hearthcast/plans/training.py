"""Training job: features, split, cross-validation, refit, test metrics, importance, record.

A training run works in a folder named by a fingerprint of its inputs and
settings. Every fold's score and every fitted candidate is saved there as soon
as it is ready, so a second call goes on where a stopped one was. The feature table is written there once and read back (which cuts
the lineage of every later fit), and finished results are reused by any job
that needs the selected model, so scoring jobs never retrain.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthcast import __version__
from hearthcast.models import candidates as cand
from hearthcast.models import evaluate as ev
from hearthcast.models.logistic import cross_validated_counts
from hearthcast.models.matrix import ArrayImputer, fit_fill_values, kept_positions
from hearthcast.models.registry import load_model, save_model, save_record
from hearthcast.models.splits import N_FOLDS, SEED, TEST_FRACTION, holdout_split, with_folds
from hearthcast.operators.features import feature_columns
from hearthcast.operators.timeseries import FILL_LIMIT_HOURS, MA_WINDOWS
from hearthcast.functions.labels import ON_FROM, ON_UNTIL
from hearthcast.plans.features import feature_table
from hearthcast.session import add_pointer, find_pointer, path_exists, read_text, shared_dir, write_text
from hearthcast.sources.tables import Landing

INPUT_TABLES = ("sites", "sensor_catalog", "state_changes", "state_responses", "weather_responses")
# Folder of pointers to finished runs.
FINISHED = "finished"
# Name of the trial that leaves no feature out.
NO_GROUP = "none"
# Rows in a partition of the training table. Every step of a fit runs a task for each partition: a few thousand rows
# keep a forest's tasks short, and fewer would make hundreds of steps wait for tiny tasks.
PARTITION_ROWS = 10_000


@dataclass(frozen=True)
class TrainingSettings:
    seed: int = SEED
    test_fraction: float = TEST_FRACTION
    n_folds: int = N_FOLDS
    scoring: str = "f1"
    candidates: tuple[str, ...] = cand.CANDIDATES
    repeats: int = 5
    partitions: int | None = None  # by default one for every PARTITION_ROWS rows
    parallelism: int = 8
    windows: tuple[int, ...] = tuple(MA_WINDOWS)
    fill_limit: int = FILL_LIMIT_HOURS
    label_on_until: str = ON_UNTIL.isoformat()
    label_on_from: str = ON_FROM.isoformat()
    exclude: tuple[str, ...] = ()  # features, or beginnings of their names, that models leave out
    params: dict = field(default_factory=lambda: {k: dict(v) for k, v in cand.CANDIDATE_PARAMS.items()})

    def config(self) -> dict:
        c = asdict(self)
        c.pop("parallelism")
        c["candidates"] = list(self.candidates)
        c["windows"] = list(self.windows)
        c["exclude"] = list(self.exclude)
        return c


N_FEATURES = len(feature_columns())


def fit_candidate(name: str, train: DataFrame, n_features: int = N_FEATURES, seed: int = SEED,
                  overrides: dict | None = None, exclude: Sequence[str] = ()) -> PipelineModel:
    """Fill values from ``train``, then the candidate's stages fitted on the filled rows.

    ``exclude`` names features, or beginnings of them, that the model leaves out.
    """
    kept = kept_positions(feature_columns(), exclude) if exclude else list(range(n_features))
    imputer = ArrayImputer(inputCol="features", fillValues=fit_fill_values(train, n_features),
                           positions=kept if len(kept) < n_features else [])
    pipeline = cand.candidate_pipeline(name, len(kept), seed, overrides=overrides)
    fitted = pipeline.fit(imputer.transform(train))
    return PipelineModel(stages=[imputer, *fitted.stages])


def _fingerprint(spark: SparkSession, tables_dir: str, settings: TrainingSettings) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [__version__, json.dumps(settings.config(), sort_keys=True, default=str)]
    for name in INPUT_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        qualified = fs.makeQualified(p)
        stamp = ""
        if fs.exists(p):
            files, found = fs.listFiles(p, True), []
            while files.hasNext():
                st = files.next()
                found.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()};")
            stamp = "".join(sorted(found))
        parts.append(f"{qualified.toString()}={stamp}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:20]


def training_root(spark: SparkSession, tables_dir: str, settings: TrainingSettings) -> str:
    return f"{shared_dir(spark)}/hearthcast/training/{_fingerprint(spark, tables_dir, settings)}"


def _labelled(features: DataFrame) -> DataFrame:
    return features.withColumn("label", F.col("freezing_on_tomorrow").cast("double"))


def materialized_features(spark: SparkSession, landing: Landing, root: str,
                          partitions: int | None = None) -> DataFrame:
    """The feature table with its holdout split, written once under ``root`` and read back.

    Tree models draw their samples by partition. The rows are therefore dealt to
    partitions by their key, in the order of their key; how many depends on the
    number of rows alone.
    """
    folder = find_pointer(spark, f"{root}/features")
    if folder is None:
        folder = f"{root}/features-{uuid.uuid4().hex[:12]}"
        holdout_split(feature_table(landing)).write.parquet(folder)
        add_pointer(spark, f"{root}/features", folder)
    data = spark.read.parquet(folder)
    partitions = partitions or data.count() // PARTITION_ROWS + 1
    return data.repartition(partitions, "site_id", "day").sortWithinPartitions("site_id", "day")


def candidate_model(spark: SparkSession, landing: Landing, root: str, name: str,
                    settings: TrainingSettings = TrainingSettings()) -> tuple[PipelineModel, DataFrame]:
    """One candidate fitted on the training rows (saved once under ``root``) and the test rows."""
    data = _labelled(materialized_features(spark, landing, root, settings.partitions))
    folder = find_pointer(spark, f"{root}/candidates/{name}")
    if folder is not None:
        model, _ = load_model(spark, folder)
    else:
        folder = f"{root}/models/{name}-{uuid.uuid4().hex[:12]}"
        model = fit_candidate(name, data.where(F.col("split") == "train"), seed=settings.seed,
                              exclude=settings.exclude)
        save_model(model, folder)
        add_pointer(spark, f"{root}/candidates/{name}", folder)
    return model, data.where(F.col("split") == "test")


FOLD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("f1", T.DoubleType()), T.StructField("mean_f1", T.DoubleType()),
    T.StructField("std_f1", T.DoubleType()), T.StructField("selected", T.BooleanType()),
])
IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
    T.StructField("rank", T.IntegerType()), T.StructField("native_importance", T.DoubleType()),
])


def _fold_file(folder: str, name: str, k: int) -> str:
    return f"{folder}/{name}-{k}.json"


def _saved_folds(spark: SparkSession, folder: str, train: DataFrame, fit: Callable[[str, DataFrame], PipelineModel],
                 names: Sequence[str], settings: TrainingSettings) -> list[dict]:
    """Cross-validate; results are saved in ``folder``, so a stopped run goes on with the folds that are left."""
    def known(name, k):
        place = _fold_file(folder, name, k)
        return json.loads(read_text(spark, place)) if path_exists(spark, place) else None

    def keep(name, k, result):
        write_text(spark, _fold_file(folder, name, k), json.dumps(result))

    return ev.cross_validate(train, fit, list(names), settings.n_folds, settings.parallelism, known, keep)


def _save_logistic_folds(spark: SparkSession, folder: str, train: DataFrame, groups: Sequence[str],
                         settings: TrainingSettings) -> None:
    """Save the fold scores of the logistic regression without each group; all are fitted in the same passes."""
    left = [g for g in groups if not all(path_exists(spark, _fold_file(folder, g, k)) for k in range(settings.n_folds))]
    if not left:
        return
    kept = [kept_positions(feature_columns(), [] if g == NO_GROUP else [g]) for g in left]
    counts = cross_validated_counts(train, kept, settings.n_folds, cand.CANDIDATE_PARAMS["logreg"]["regParam"])
    for (i, k), (tp, fp, fn) in counts.items():
        result = {"model": left[i], "fold": k, "tp": tp, "fp": fp, "fn": fn, "f1": ev.f1_score(tp, fp, fn)}
        write_text(spark, _fold_file(folder, left[i], k), json.dumps(result))


def ablation(spark: SparkSession, landing: Landing, root: str, groups: Sequence[str], name: str = "logreg",
             settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """What each group of features is worth to a candidate: its fold scores with and without the group."""
    data = _labelled(materialized_features(spark, landing, root, settings.partitions))
    train = with_folds(data.where(F.col("split") == "train"), settings.n_folds, settings.seed).cache()

    def fit(group, rows):
        return fit_candidate(name, rows, seed=settings.seed, exclude=[] if group == NO_GROUP else [group])

    if name == "logreg":
        _save_logistic_folds(spark, f"{root}/ablation-{name}", train, [NO_GROUP, *groups], settings)
    folds = _saved_folds(spark, f"{root}/ablation-{name}", train, fit, [NO_GROUP, *groups], settings)
    train.unpersist()
    scores = {r["model"]: (r["mean_f1"], r["std_f1"]) for r in folds}
    rows = [(group, len(kept_positions(feature_columns(), [group])), *scores[group], scores[NO_GROUP][0] - scores[group][0])
            for group in scores]
    return spark.createDataFrame(rows, "excluded string, n_features int, mean_f1 double, std_f1 double, f1_loss double")


def run_training(spark: SparkSession, landing: Landing, root: str,
                 settings: TrainingSettings = TrainingSettings()) -> str:
    """Train, compare and select; write model, record, fold scores and importances.

    Returns the folder of the finished run (``root``/run-<id>).
    """
    run = f"{root}/run-{uuid.uuid4().hex[:12]}"
    data = _labelled(materialized_features(spark, landing, root, settings.partitions)).cache()
    train = with_folds(data.where(F.col("split") == "train"), settings.n_folds, settings.seed).cache()
    test = data.where(F.col("split") == "test").cache()

    def fit(name, rows):
        return fit_candidate(name, rows, seed=settings.seed, exclude=settings.exclude)

    folds = _saved_folds(spark, f"{root}/folds", train, fit, settings.candidates, settings)
    winner = next(r["model"] for r in folds if r["selected"])
    model, _ = candidate_model(spark, landing, root, winner, settings)
    save_model(model, run)

    metrics = ev.confusion(ev.score(model, test)).first().asDict()
    perm = ev.permutation_importance(model, test, N_FEATURES, settings.repeats, settings.seed)
    native = ev.native_importance(model, N_FEATURES)
    names = feature_columns(settings.windows)
    order = sorted(range(N_FEATURES), key=lambda j: (-perm[j][1], j))
    rank = {j: i + 1 for i, j in enumerate(order)}
    importance_rows = [(names[j], perm[j][1], rank[j], None if native is None else float(native[j]))
                       for j in range(N_FEATURES)]

    spark.createDataFrame([(r["model"], r["fold"], float(r["f1"]), float(r["mean_f1"]), float(r["std_f1"]),
                            bool(r["selected"])) for r in folds], FOLD_SCHEMA) \
        .write.parquet(f"{run}/fold_scores")
    spark.createDataFrame(importance_rows, IMPORTANCE_SCHEMA).write.parquet(
        f"{run}/importances")
    counts = data.groupBy("split").count().collect()
    shape = {r["split"]: int(r["count"]) for r in counts}
    cv = {}
    for name in settings.candidates:
        rows = sorted((r for r in folds if r["model"] == name), key=lambda r: r["fold"])
        cv[name] = {"mean": rows[0]["mean_f1"], "std": rows[0]["std_f1"], "scores": [r["f1"] for r in rows]}
    record = {
        "model_name": winner,
        "accuracy": metrics["accuracy"],
        "f1_score": metrics["f1"],
        "test_counts": {k: metrics[k] for k in ("n", "tp", "fp", "tn", "fn")},
        "train_rows": shape.get("train", 0),
        "test_rows": shape.get("test", 0),
        "n_features": len(kept_positions(names, settings.exclude)),
        "feature_names": names,
        "cv_results": cv,
        "permutation": {names[j]: perm[j][1] for j in range(N_FEATURES)},
        "native": None if native is None else {names[j]: float(native[j]) for j in range(N_FEATURES)},
        "run_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "config": settings.config(),
    }
    save_record(spark, run, record)
    for df in (data, train, test):
        df.unpersist()
    add_pointer(spark, f"{root}/{FINISHED}", run)
    return run


def ensure_training(spark: SparkSession, tables_dir: str,
                    settings: TrainingSettings = TrainingSettings()) -> str:
    """The folder of a finished training run on these inputs, training one if there is none."""
    root = training_root(spark, tables_dir, settings)
    run = find_pointer(spark, f"{root}/{FINISHED}")
    if run is not None:
        return run
    return run_training(spark, Landing(spark, tables_dir), root, settings)
