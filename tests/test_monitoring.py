"""Monitoring jobs on small made-up readings, and against plain Python on the test tables."""

import bisect
import datetime as dt

from pyspark.sql import functions as F

from hearthcast import jobs
from hearthcast.functions.times import local_day
from hearthcast.operators import monitoring
from hearthcast.operators.features import feature_columns
from hearthcast.sources.tables import Landing

UTC = dt.timezone.utc
READING = "site_id long, data_col string, ts timestamp, value double, zone string"


def _readings(spark, rows, zone="UTC"):
    rows = [(site, col, dt.datetime.fromisoformat(ts + "+00:00"), float(v), zone) for site, col, ts, v in rows]
    return spark.createDataFrame(rows, READING).withColumn("day", local_day("ts", "zone"))


def _utc(ts):
    return dt.datetime.fromtimestamp(ts.timestamp(), UTC).strftime("%d %H:%M")


def test_outages(spark):
    rows = [(1, "temp_int", "2025-03-01 00:10:00", 1), (1, "temp_int", "2025-03-01 04:05:00", 1),
            (1, "temp_int", "2025-03-01 07:00:00", 1), (1, "humid_int", "2025-03-01 22:00:00", 1),
            (1, "boiler_state", "2025-03-03 05:00:00", 1)]
    got = sorted((r.data_col, _utc(r.start_hour), _utc(r.end_hour), r.n_hours, r.ongoing, r.lost_days)
                 for r in monitoring.sensor_outages(_readings(spark, rows)).collect())
    assert got == [("humid_int", "01 23:00", "03 06:00", 31, True, 0), ("temp_int", "01 01:00", "01 04:00", 3, False, 0),
                   ("temp_int", "01 08:00", "03 06:00", 46, True, 1)]


def test_boiler_days(spark):
    rows = [(1, "boiler_state", "2025-03-01 06:00:00", 1), (1, "boiler_state", "2025-03-01 15:00:00", 0),
            (1, "boiler_state", "2025-03-01 15:00:00", 0), (2, "boiler_state", "2025-03-01 12:00:00", 1),
            (2, "boiler_state", "2025-03-03 06:00:00", 0)]
    got = {(r.site_id, r.day.day): (r.on_hours, r.known_hours)
           for r in monitoring.boiler_duty_cycle(_readings(spark, rows)).collect()}
    assert got == {(1, 1): (9, 18), (2, 1): (12, 12), (2, 2): (24, 24), (2, 3): (6, 24)}


def test_boiler_day_of_a_clock_change(spark):
    rows = [(1, "boiler_state", "2025-03-29 23:00:00", 1)]
    row = monitoring.boiler_duty_cycle(_readings(spark, rows, "Europe/Brussels")).first()
    assert (row.day, row.on_hours, row.known_hours) == (dt.date(2025, 3, 30), 23, 23)


def test_comfort_hours(spark):
    rows = [(1, "temp_int", "2025-03-01 10:05:00", 20), (1, "temp_int", "2025-03-01 11:05:00", 23),
            (1, "boiler_state", "2025-03-01 10:30:00", 1), (1, "boiler_state", "2025-03-01 11:15:00", 0),
            # Filled hours count, at most two of them; the boiler stays on over midnight.
            (2, "temp_int", "2025-03-01 22:00:00", 19), (2, "temp_int", "2025-03-02 06:00:00", 22),
            (2, "boiler_state", "2025-03-01 20:00:00", 1), (2, "boiler_state", "2025-03-02 00:15:00", 0),
            (3, "temp_int", "2025-03-01 10:05:00", 20), (3, "boiler_state", "2025-03-01 12:00:00", 1)]
    got = {(r.site_id, r.day.day): (r.comfort_hours, r.known_hours)
           for r in monitoring.comfort_hours(_readings(spark, rows)).collect()}
    assert got == {(1, 1): (0.5, 1.5), (2, 1): (2, 2), (2, 2): (0.25, 2)}


def test_boiler_hours_add_up_to_its_days(spark, odd):
    readings = jobs._site_readings(Landing(spark, odd)).cache()
    days = {(r.site_id, r.day): (r.on_hours, r.known_hours) for r in monitoring.boiler_duty_cycle(readings).collect()}
    hours = monitoring.boiler_hours(readings)
    got = {(r.site_id, r.day): (r.a, r.b) for r in hours.groupBy("site_id", local_day("hour", "zone").alias("day"))
           .agg(F.sum("on_hours").alias("a"), F.sum("known_hours").alias("b")).collect()}
    assert days and got.keys() == days.keys()
    assert all(abs(x - y) < 1e-6 for key in days for x, y in zip(days[key], got[key]))


def test_heat_loss(spark):
    rows = [(1, "temp_int", f"2025-03-01 {h}:05:00", v) for h, v in ((10, 20), (11, 19.5), (13, 18), (14, 17))]
    rows += [(1, "boiler_state", "2025-03-01 09:00:00", 0), (1, "boiler_state", "2025-03-01 14:30:00", 1),
             (2, "temp_int", "2025-03-01 10:05:00", 20), (2, "temp_int", "2025-03-01 11:05:00", 19)]
    weather = spark.createDataFrame(
        [(s, "historical", dt.datetime(2025, 3, 1, h, tzinfo=UTC), 10.0) for s in (1, 2) for h in range(9, 16)]
        + [(1, "historical", None, 50.0), (1, "forecast", dt.datetime(2025, 3, 1, 10, tzinfo=UTC), 50.0)],
        "site_id long, kind string, ts timestamp, temp_ext double")
    row, = monitoring.heat_loss(_readings(spark, rows), weather).collect()
    assert (row.site_id, row.n_steps, round(row.loss_rate, 6)) == (1, 1, 0.051282)


def test_sensors_that_fall_silent(spark):
    rows = [(1, "temp_int", "2025-03-01 08:20:00", 1), (1, "humid_int", "2025-03-01 08:10:00", 1),
            (1, "humid_int", "2025-03-01 09:50:00", 1), (1, "temp_int", "2025-03-01 15:00:00", 1), (1, "humid_int", "2025-03-01 15:00:00", 1),
            (2, "temp_int", "2025-03-01 12:00:00", 1), (2, "humid_int", "2025-03-01 17:00:00", 1),
            (3, "temp_int", "2025-03-01 15:30:00", 1), (3, "humid_int", "2025-03-01 18:00:00", 1)]
    end = dt.datetime(2025, 3, 1, 18, tzinfo=UTC)
    got = sorted((r.site_id, _utc(r.hour), r.n_sensors, r.fell_share, r.silent_share)
                 for r in monitoring.reading_gaps_by_hub(_readings(spark, rows), end).collect())
    assert got == [(1, "01 09:00", 2, 0.5, 0.5), (1, "01 10:00", 2, 0.5, 1.0), (2, "01 13:00", 1, 1.0, 1.0)]


def test_flag_agreement(spark):
    rows = [(1, "freezing_on", "2025-03-01 06:00:00", 1), (1, "freezing_on", "2025-03-03 00:00:00", 0)]
    day = dt.date(2025, 3, 1)
    published = [(i, 1, day + dt.timedelta(days=n), p, dt.datetime(2025, 3, 9, i))
                 for i, (n, p) in enumerate([(-1, 0), (0, 0), (0, 1), (0, None), (1, 0), (2, 0), (5, 1)])]
    table = spark.createDataFrame(published, "publication_id long, site_id long, run_date date, prediction int, "
                                             "published_at timestamp")
    zones = spark.createDataFrame([(1, "UTC")], "site_id long, zone string")
    got = {(r.run_date - day).days: (r.prediction, r.flag_on, r.agrees)
           for r in monitoring.freezing_flag_agreement(table, _readings(spark, rows), zones).collect()}
    assert got == {-1: (0, None, None), 0: (1, 1, True), 1: (0, 1, False), 2: (0, 0, True), 5: (1, 0, False)}


def test_forecast_errors_match_the_paired_hours(spark, sf001):
    hours = [r for r in jobs.weather_hours(spark, sf001).collect() if r.ts is not None]
    observed = {}
    for r in hours:
        if r.kind == "historical":
            observed.setdefault((r.site_id, r.ts), []).append(r.temp_ext)
    pairs = [(r.temp_ext, o) for r in hours if r.kind == "forecast" for o in observed.get((r.site_id, r.ts), [])]
    errors = [a - b for a, b in pairs if a is not None and b is not None]
    got = jobs.forecast_accuracy(spark, sf001).collect()
    assert sum(r.n_hours for r in got) == len(pairs) > 0
    assert min(errors) <= min(r.temp_bias for r in got if r.temp_bias is not None)
    assert all(r.temp_mae >= abs(r.temp_bias) - 1e-9 for r in got if r.temp_bias is not None)


def test_drift_matches_a_direct_comparison(spark):
    days = [dt.date(2025, 4, 1)] * 4 + [dt.date(2025, 4, 9)] * 4
    values = [[1.0, 0.5, None], [2.0, 0.25, None], [3.0, -7.0, 1.0], [4.0, None, 2.0],
              [3.0, 0.5, None], [4.0, 0.75, None], [5.0, 9.0, None], [6.0, 9.0, None]]
    table = spark.createDataFrame(list(zip(days, values)), "day date, features array<double>")
    got = {r.feature: r for r in monitoring.feature_drift(table, ["a", "b", "c"], dt.date(2025, 4, 8)).collect()}
    for i, name in enumerate("abc"):
        early, late = (sorted(v[i] for v in part if v[i] is not None) for part in (values[:4], values[4:]))
        want = max((abs(bisect.bisect_right(early, x) / len(early) - bisect.bisect_right(late, x) / len(late))
                    for x in early + late), default=None) if early and late else None
        r = got[name]
        assert (r.n_earlier, r.n_recent, r.nulls_earlier, r.nulls_recent) == (
            len(early), len(late), 4 - len(early), 4 - len(late))
        assert r.distance == want or abs(r.distance - want) < 1e-12


def test_drift_covers_every_feature(spark, odd):
    assert sorted(r.feature for r in jobs.feature_drift(spark, odd).collect()) == sorted(feature_columns())
