"""Frost predictions on invented examples, and their inputs against the weather of the test tables."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

from hearthcast import jobs
from hearthcast.models.registry import load_model
from hearthcast.operators.weather import weather_hours
from hearthcast.plans.frost import train_frost
from hearthcast.plans.training import N_FEATURES
from hearthcast.sources.tables import Landing

EXAMPLE = "site_id long, run_date date, features array<double>, froze int, forecast_froze int"
CUTOFF = dt.date(2025, 4, 7)


def examples(spark, froze, n_sites=8):
    """Days whose first feature tells of frost; the forecast is always wrong, where there is one."""
    rng = random.Random(2)
    rows = []
    for site in range(n_sites):
        for n in range(20):
            x = [rng.gauss(0, 1) if rng.random() < 0.9 else None for _ in range(N_FEATURES)]
            x[0] = rng.choice([-3.0, 3.0]) + rng.random()
            y = int(froze(x))
            rows.append((site, dt.date(2025, 3, 25) + dt.timedelta(days=n), x, y, 1 - y if n % 3 else None))
    return spark.createDataFrame(rows, EXAMPLE)


def test_model_beside_forecast(spark, scratch):
    got = train_frost(spark, examples(spark, lambda x: x[0] < 0), CUTOFF, scratch + "/run").collect()
    assert len(got) == 8 * 7 and min(r.run_date for r in got) == CUTOFF
    assert all(r.prediction == (r.p_frost > 0.5) for r in got)
    metrics = {r.source: r for r in spark.read.parquet(scratch + "/run/metrics").collect()}
    right = sum(r.prediction == r.froze for r in got)
    assert metrics["model"].accuracy == right / len(got) > 0.9
    assert metrics["forecast"].n == sum(r.forecast_froze is not None for r in got) and metrics["forecast"].accuracy == 0
    model, record = load_model(spark, scratch + "/run")
    assert model is not None and record["accuracy"] == metrics["model"].accuracy and record["train_rows"] == 8 * 13


def test_one_label_only_is_predicted(spark, scratch):
    for label in (0, 1):
        got = train_frost(spark, examples(spark, lambda x: label, 2), CUTOFF, f"{scratch}/{label}").collect()
        assert {(r.prediction, r.p_frost) for r in got} == {(label, float(label))}


def test_without_earlier_examples_nothing_is_predicted(spark, scratch):
    rows = examples(spark, lambda x: 1, 2)
    assert {r.prediction for r in train_frost(spark, rows, dt.date(2025, 3, 1), scratch + "/a").collect()} == {None}
    assert train_frost(spark, rows.limit(0), CUTOFF, scratch + "/b").count() == 0


def test_job_tells_frost_by_the_lowest_temperature_of_the_day(spark, sf001):
    zones = {r.site_id: ZoneInfo(r.tz or "Europe/Brussels") for r in Landing(spark, sf001).sites.collect()}
    lowest = {}
    for r in weather_hours(Landing(spark, sf001).weather_responses).collect():
        if r.ts is not None and r.temp_ext is not None:
            key = r.kind, r.site_id, dt.datetime.fromtimestamp(r.ts.timestamp(), zones[r.site_id]).date()
            lowest[key] = min(lowest.get(key, r.temp_ext), r.temp_ext)
    got = jobs.frost_training(spark, sf001).collect()
    assert len({(r.site_id, r.run_date) for r in got}) == len(got) > 0
    for r in got:
        assert CUTOFF <= r.run_date <= dt.date(2025, 4, 13) and r.prediction == (r.p_frost > 0.5)
        assert r.froze == (lowest["historical", r.site_id, r.run_date] <= 0)
        forecast = lowest.get(("forecast", r.site_id, r.run_date))
        assert r.forecast_froze == (None if forecast is None else forecast <= 0)
