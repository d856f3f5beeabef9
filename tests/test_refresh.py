"""The stored feature table after late landings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthcast.plans.features import feature_table
from hearthcast.plans.refresh import FeatureStore
from hearthcast.schemas import STATE_CHANGES
from hearthcast.sources.tables import Landing

UTC = dt.timezone.utc


def _rows(features):
    return sorted((r["site_id"], r["day"], r["freezing_on_tomorrow"],
                   tuple(None if x is None else round(x, 9) for x in r["features"])) for r in features.collect())


@pytest.fixture(scope="module")
def landing(spark, odd):
    landing = Landing(spark, odd)
    landing.__dict__["state_changes"] = landing.state_changes.cache()
    return landing


def test_one_late_reading_changes_one_hour_and_a_week_of_days(spark, landing, scratch):
    store = FeatureStore(spark, f"{scratch}/features")
    store.create(landing)
    before = _rows(store.read())
    assert before == _rows(feature_table(landing))

    site = next(r["site_id"] for r in landing.sites.where("connector = 'export'").join(
        store.read().groupBy("site_id").count().where("count > 9"), "site_id").orderBy("site_id").collect())
    day = sorted(r["day"] for r in store.read().where(F.col("site_id") == site).collect())[1]
    entity = landing.sensor_catalog.where((F.col("site_id") == site) & (F.col("data_col") == "temp_int")).first()["entity_id"]
    changed = f"{day}T12:10:00+00:00"
    # A made-up reading that landed long after its day.
    late = spark.createDataFrame([(site, entity, "31.5", changed, changed, "{}", dt.datetime(2031, 1, 1, tzinfo=UTC))],
                                 STATE_CHANGES)
    now = Landing(spark, landing.base_dir)
    now.__dict__["state_changes"] = landing.state_changes.unionByName(late)
    store.refresh(now, dt.datetime(2030, 1, 1, tzinfo=UTC))
    after = _rows(store.read())
    assert after != before and after == _rows(feature_table(now))
    assert spark.read.parquet(f"{store.path}/hours/version=2").count() == 1
    written = [r["day"] for r in spark.read.parquet(f"{store.path}/features/version=2").collect()]
    assert written and min(written) == day and max(written) <= day + dt.timedelta(days=6)

    # A refresh that stops before its marker is written changes nothing, and the next one passes it over.
    spark.read.parquet(f"{store.path}/features/version=2").withColumn("removed", F.lit(True)).write.parquet(
        f"{store.path}/features/version=3")
    spark.read.parquet(f"{store.path}/hours/version=2").write.parquet(f"{store.path}/hours/version=3")
    assert _rows(store.read()) == after
    store.refresh(now, dt.datetime(2032, 1, 1, tzinfo=UTC))
    assert store.versions() == [1, 2, 4] and _rows(store.read()) == after
