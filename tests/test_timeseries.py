import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthcast.operators import timeseries

READING_DDL = "site_id bigint, data_col string, ts timestamp, value double, zone string"


def test_resample_hourly_example(spark):
    rows = [(1, "temp_int", dt.datetime(2025, 1, 10, 0, 10), 20.0, "UTC"),
            (1, "temp_int", dt.datetime(2025, 1, 10, 0, 50), 22.0, "UTC"),
            (1, "temp_int", dt.datetime(2025, 1, 10, 4, 5), 25.0, "UTC")]
    df = spark.createDataFrame(rows, READING_DDL)
    got = [(r.hour.hour, r.value) for r in timeseries.resample_hourly(df).orderBy("hour").collect()]
    assert got == [(0, 21.0), (1, 21.0), (2, 21.0), (3, None), (4, 25.0)]


def test_fill_never_chains_and_keeps_grid(spark):
    base = dt.datetime(2025, 1, 10)
    rows = [(1, "humid_int", base, 50.0, "UTC"), (1, "humid_int", base + dt.timedelta(hours=6), 60.0, "UTC")]
    hourly = timeseries.hourly_mean(spark.createDataFrame(rows, READING_DDL))
    grid = timeseries.time_grid(hourly)
    assert grid.count() == 7
    filled = [r.value for r in timeseries.bounded_ffill(grid).orderBy("hour").collect()]
    assert filled == [50.0, 50.0, 50.0, None, None, None, 60.0]


def test_hourly_mean_counts_and_local_hours(spark):
    rows = [(1, "temp_int", dt.datetime(2025, 3, 20, 19, 40), 20.0, "Asia/Kolkata"),
            (1, "temp_int", dt.datetime(2025, 3, 20, 20, 20), 22.0, "Asia/Kolkata"),
            (1, "temp_int", dt.datetime(2025, 3, 20, 20, 40), 24.0, "Asia/Kolkata"),
            (1, "boiler_state", dt.datetime(2025, 3, 20, 20, 40), 1.0, "Asia/Kolkata")]
    got = [(r.hour, r.value, r.n) for r in
           timeseries.hourly_mean(spark.createDataFrame(rows, READING_DDL)).orderBy("hour").collect()]
    assert got == [(dt.datetime(2025, 3, 20, 19, 30), 21.0, 2), (dt.datetime(2025, 3, 20, 20, 30), 24.0, 1)]


def test_time_order_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 17)
    rows = []
    for site in (1, 2):
        for i in range(400):
            ts = base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
            rows.append((site, "temp_int", ts, float(i), "UTC"))
    rows.append((1, "temp_int", None, -1.0, "UTC"))
    df = spark.createDataFrame(rows, READING_DDL)
    ranked = timeseries.time_order(df).select("site_id", "seq", "ts", "value")
    w = Window.partitionBy("site_id").orderBy(F.col("ts").asc_nulls_last(), "value")
    brute = df.withColumn("seq", F.row_number().over(w)).select("site_id", "seq", "ts", "value")
    got = sorted((r.site_id, r.seq, r.ts) for r in ranked.collect())
    want = sorted((r.site_id, r.seq, r.ts) for r in brute.collect())
    assert got == want
    assert ranked.where(F.col("ts").isNull()).first().seq == 401


def test_last_day_slice_and_coverage(spark):
    rows = [(1, "temp_int", dt.datetime(2025, 3, 17, 10), 1.0, dt.date(2025, 3, 17)),
            (1, "temp_int", dt.datetime(2025, 3, 19, 10), 2.0, dt.date(2025, 3, 19)),
            (1, "temp_int", dt.datetime(2025, 3, 19, 11), 3.0, dt.date(2025, 3, 19)),
            (1, "temp_int", dt.datetime(2025, 3, 19, 11), 3.0, dt.date(2025, 3, 19))]
    df = spark.createDataFrame(rows, "site_id bigint, data_col string, ts timestamp, value double, day date")
    assert sorted(r.value for r in timeseries.last_day_slice(df).collect()) == [2.0, 3.0, 3.0]
    cov = timeseries.day_coverage(df).first()
    assert (cov.first_day, cov.last_day, cov.n_days) == (dt.date(2025, 3, 17), dt.date(2025, 3, 19), 2)
