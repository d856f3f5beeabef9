"""A classifier for frost itself, trained only on what each nightly run knew.

The season label is a calendar rule. Here a day's label is whether the outdoor
temperature observed later fell to the freezing point, so the model can be held
against the plain weather forecast of the same day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.times import local_day, site_zone
from hearthcast.models.evaluate import confusion, score
from hearthcast.models.registry import save_model, save_record
from hearthcast.models.splits import SEED
from hearthcast.operators.weather import weather_hours
from hearthcast.plans.backfill import run_features
from hearthcast.plans.scoring import latest_rows
from hearthcast.plans.training import N_FEATURES, PARTITION_ROWS, fit_candidate
from hearthcast.session import new_run_dir
from hearthcast.sources.tables import Landing

FREEZING_POINT = 0.0
CANDIDATE = "logreg"


def frost_days(hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and local day whether it froze, and whether the day's forecast said so; null without temperatures."""
    def froze(kind: str) -> Column:
        lowest = F.min(F.when(F.col("kind") == kind, F.col("temp_ext")))
        return (lowest <= FREEZING_POINT).cast("int")

    return (hours.where(F.col("ts").isNotNull()).join(sites.select("site_id", site_zone("tz").alias("zone")), "site_id")
            .groupBy("site_id", local_day("ts", "zone").alias("run_date"))
            .agg(froze("historical").alias("froze"), froze("forecast").alias("forecast_froze")))


def frost_examples(spark: SparkSession, landing: Landing, first: dt.date, last: dt.date) -> DataFrame:
    """One row per site and run date: the features that the run scored, and what came of the day.

    Run dates without a feature day or without an observed temperature have none.
    """
    folder = new_run_dir(spark, "frost-examples")
    dates = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date")
    # Written, so that the numbers stay the same.
    landing.sites.select("site_id", dates).withColumn("run", F.monotonically_increasing_id()).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    seen = latest_rows(run_features(landing, runs, first, last)).select(F.col("site_id").alias("run"), "features")
    days = frost_days(weather_hours(landing.weather_responses), landing.sites).where(F.col("froze").isNotNull())
    (seen.join(runs, "run").join(days, ["site_id", "run_date"])
     .select("site_id", "run_date", "features", "froze", "forecast_froze").write.parquet(f"{folder}/examples"))
    return spark.read.parquet(f"{folder}/examples")


def train_frost(spark: SparkSession, examples: DataFrame, cutoff: dt.date, folder: str) -> DataFrame:
    """Fit on the run dates before ``cutoff`` and predict those from it on.

    ``folder`` receives the model with its run record, and ``metrics``: accuracy
    and F1 of the model and of the forecast, each over the rows for which it
    says something. Without any earlier example there is no model, and
    predictions are null.
    """
    n_rows = examples.count()
    dealt = examples.repartition(n_rows // PARTITION_ROWS + 1, "site_id", "run_date").sortWithinPartitions("site_id", "run_date")
    train = dealt.where(F.col("run_date") < F.lit(cutoff)).withColumn("label", F.col("froze").cast("double"))
    test = examples.where(F.col("run_date") >= F.lit(cutoff))
    n_train = train.count()
    if n_train:
        model = fit_candidate(CANDIDATE, train, seed=SEED)
        save_model(model, folder)
        scored = score(model, test)
    else:
        scored = test.select("*", F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("p_positive"))
    scored.select("site_id", "run_date", "froze", "forecast_froze", "prediction",
                  F.col("p_positive").alias("p_frost")).write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")

    def measured(source: str, column: str) -> DataFrame:
        return confusion(predictions.where(F.col(column).isNotNull()), "froze", column).select(F.lit(source).alias("source"), "*")

    measured("model", "prediction").unionByName(measured("forecast", "forecast_froze")).write.parquet(f"{folder}/metrics")
    if n_train:
        found = {r["source"]: r.asDict() for r in spark.read.parquet(f"{folder}/metrics").collect()}
        save_record(spark, folder, {
            "model_name": CANDIDATE, "accuracy": found["model"]["accuracy"], "f1_score": found["model"]["f1"],
            "forecast_accuracy": found["forecast"]["accuracy"], "forecast_f1_score": found["forecast"]["f1"],
            "train_rows": n_train, "test_rows": n_rows - n_train, "n_features": N_FEATURES,
            "run_at": dt.datetime.now(dt.timezone.utc).isoformat(), "config": {"cutoff": cutoff.isoformat(), "seed": SEED}})
    return predictions
