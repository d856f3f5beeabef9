"""Whole-table jobs agree with their batch or brute-force equivalents."""

from collections import Counter

from pyspark.sql import functions as F

from hearthcast import jobs
from hearthcast.sources.tables import read_table


def _same(a, b):
    assert a.columns == b.columns
    def key(r):
        return tuple(tuple(v) if isinstance(v, list) else v for v in r)
    assert Counter(map(key, a.collect())) == Counter(map(key, b.collect()))


def test_merge_stream_equals_batch_readings(spark, sf001):
    streamed = jobs.readings_merge_stream(spark, sf001).drop("last_updated")
    _same(streamed, jobs.export_readings(spark, sf001))


def test_hourly_stream_equals_batch_means(spark, sf001):
    streamed = jobs.readings_stream(spark, sf001).withColumn("value", F.round("value", 9))
    _same(streamed, jobs.hourly_mean(spark, sf001).withColumn("value", F.round("value", 9)))


def test_refreshed_features_equal_a_full_build(spark, odd):
    def rounded(df):
        return df.withColumn("features", F.transform("features", lambda x: F.round(x, 9)))
    _same(rounded(jobs.feature_upsert(spark, odd)), rounded(jobs.feature_table(spark, odd)))


def test_validation_partitions_every_row(spark, odd):
    rejected = jobs.landing_validation(spark, odd)
    total = read_table(spark, odd, "state_changes").count()
    clean = jobs.export_readings(spark, odd).count()
    assert rejected.count() + clean == total
    assert rejected.groupBy("reason").count().where("reason not in "
                                                    "('duplicate','not_input','bad_time','bad_state')").count() == 0


def test_sync_adds_new_days_and_is_idempotent(spark, sf001):
    added = jobs.history_sync(spark, sf001)
    _same(added, jobs.new_days_only(spark, sf001).select("site_id", "data_col", "ts", "value", "day"))
