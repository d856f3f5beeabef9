import datetime as dt

from pyspark.sql import functions as F

from hearthcast.functions import labels, states, times


def _col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_numeric_state_parses_numbers_only(spark):
    got = _col(spark, ["20.5", "1e2", "unavailable", "", "nan", "1d", "1f", " 20 ", "-3.25", "inf", "+4E-1", None],
               states.numeric_state)
    assert got == [20.5, 100.0, None, None, None, None, None, 20.0, -3.25, None, 0.4, None]


def test_binary_state_is_case_sensitive(spark):
    got = _col(spark, ["on", "off", "ON", "Off", "unknown", ""], states.binary_state)
    assert got == [1, 0, None, None, None, None]


def test_parse_instant_accepts_iso_with_offset_only(spark):
    got = _col(spark, ["2025-03-20T08:10:00+00:00", "2025-03-20T09:10:00.5+01:00",
                       "2025-03-20T09:10:00.123456Z", "2025-03-20 09:10:00+01:00",
                       "2025-03-20T09:10:00", "junk"], times.parse_instant)
    assert got[:3] == [dt.datetime(2025, 3, 20, 8, 10), dt.datetime(2025, 3, 20, 8, 10, 0, 500000),
                       dt.datetime(2025, 3, 20, 9, 10, 0, 123456)]
    assert got[3:] == [None, None, None]


def test_history_time_with_local_offset(spark):
    got = _col(spark, ["2025-03-18 09:10:00.123456+01:00", "2025-03-18 09:10:00+10:30", "", None],
               times.parse_history_time)
    assert got == [dt.datetime(2025, 3, 18, 8, 10, 0, 123456), dt.datetime(2025, 3, 17, 22, 40), None, None]


def test_local_day_and_wall_clock(spark):
    df = spark.createDataFrame([
        (dt.datetime(2025, 1, 10, 23, 30), "Europe/Brussels"),
        (dt.datetime(2025, 3, 30, 1, 30), "Europe/Brussels"),
        (dt.datetime(2025, 3, 20, 20, 0), "Asia/Kolkata"),
    ], "ts timestamp, tz string")
    rows = df.select(times.local_wall_clock("ts", "tz").alias("l"), times.local_day("ts", "tz").alias("d")).collect()
    assert [r.l for r in rows] == [dt.datetime(2025, 1, 11, 0, 30), dt.datetime(2025, 3, 30, 3, 30),
                                   dt.datetime(2025, 3, 21, 1, 30)]
    assert [r.d for r in rows] == [dt.date(2025, 1, 11), dt.date(2025, 3, 30), dt.date(2025, 3, 21)]


def test_local_hour_start_for_fractional_offsets(spark):
    df = spark.createDataFrame([
        (dt.datetime(2025, 3, 20, 20, 10), "Asia/Kolkata"),
        (dt.datetime(2025, 3, 20, 20, 10), "Europe/Brussels"),
        # Adelaide repeats 02:00-03:00 local on 2025-04-06; both passes start on the half hour UTC.
        (dt.datetime(2025, 4, 5, 16, 40), "Australia/Adelaide"),
        (dt.datetime(2025, 4, 5, 17, 40), "Australia/Adelaide"),
    ], "ts timestamp, tz string")
    got = [r[0] for r in df.select(times.local_hour_start("ts", "tz")).collect()]
    assert got == [dt.datetime(2025, 3, 20, 19, 30), dt.datetime(2025, 3, 20, 20, 0),
                   dt.datetime(2025, 4, 5, 16, 30), dt.datetime(2025, 4, 5, 17, 30)]


def test_localize_clock_changes(spark):
    df = spark.createDataFrame([
        ("2025-03-30T01:00", "Europe/Brussels"), ("2025-03-30T02:00", "Europe/Brussels"),
        ("2025-03-30T02:30", "Europe/Brussels"), ("2025-03-30T03:00", "Europe/Brussels"),
        ("2025-10-26T01:00", "Europe/Brussels"), ("2025-10-26T02:00", "Europe/Brussels"),
        ("2025-10-26T03:00", "Europe/Brussels"), ("2025-04-06T02:00", "Australia/Adelaide"),
        ("2025-04-06T03:00", "Australia/Adelaide"), ("bad", "Europe/Brussels"),
    ], "t string, z string")
    got = [r[0] for r in df.select(times.localize_wall_clock("t", "z")).collect()]
    assert got == [dt.datetime(2025, 3, 30, 0), dt.datetime(2025, 3, 30, 1), dt.datetime(2025, 3, 30, 1),
                   dt.datetime(2025, 3, 30, 1), dt.datetime(2025, 10, 25, 23), None,
                   dt.datetime(2025, 10, 26, 2), None, dt.datetime(2025, 4, 5, 17, 30), None]


def test_shift_is_elapsed_hours(spark):
    got = _col(spark, [dt.datetime(2025, 10, 26, 12)], lambda c: times.shift_elapsed_hours(c, -24), "timestamp")
    assert got == [dt.datetime(2025, 10, 25, 12)]


def test_season_labels(spark):
    days = [dt.date(2025, 4, 1), dt.date(2025, 4, 2), dt.date(2025, 10, 25), dt.date(2025, 10, 26),
            dt.date(2026, 7, 1)]
    assert _col(spark, days, labels.season_label, "date") == [1, 0, 0, 1, 1]
    assert _col(spark, [dt.date(2025, 3, 31), dt.date(2025, 4, 1), dt.date(2025, 10, 24), dt.date(2025, 10, 25)],
                lambda c: labels.season_label(c, lead_days=1), "date") == [1, 0, 0, 1]
    rec = [dt.date(2025, 4, 2), dt.date(2025, 4, 3), dt.date(2025, 10, 26), dt.date(2025, 10, 27),
           dt.date(2025, 11, 1)]
    assert _col(spark, rec, labels.recurring_season_label, "date") == [1, 0, 0, 1, 1]
