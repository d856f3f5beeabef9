import datetime as dt

from pyspark.sql import functions as F

from hearthcast.operators import features as feat
from hearthcast.operators import weather

ZONES_DDL = "site_id bigint, zone string, connector string"


def _joined(spark, rows):
    cols = ", ".join(f"{c} double" for c in feat.JOINED_COLUMNS[2:])
    return spark.createDataFrame(rows, f"site_id bigint, ts timestamp, {cols}")


def _hour(day, temp_int, sunshine, temp_ext=1.0):
    # site, ts, temp_ext, humid_ext, sunshine, temp_int, humid_int, temp/humid/sunshine forecast, diffs
    return (1, dt.datetime(2025, 1, day, 12), temp_ext, None, sunshine, temp_int, None, None, None, None,
            None if temp_int is None else temp_int - temp_ext, None)


def test_feature_names_order_and_count():
    names = feat.feature_columns()
    assert len(names) == 109 and len(set(names)) == 109
    assert names[:3] == ["external_temp_mean", "external_temp_min", "external_temp_max"]
    assert names[18:21] == ["external_sunshine_sum", "external_sunshine_mean", "external_sunshine_max"]
    assert names[30:34] == ["internal_temp_delta", "internal_humid_delta", "external_temp_delta",
                            "external_humid_delta"]
    assert names[34:37] == ["external_temp_mean_MA3", "external_temp_mean_MA5", "external_temp_mean_MA7"]
    assert names[-1] == "external_humid_delta_MA7"
    assert not any("forecast" in n for n in names[34:])


def test_moving_averages_hold_empty_day_slots(spark):
    # Four days: mean temperature and sunshine sum 3, (no hours), 6, 9.
    hours = _joined(spark, [_hour(1, 3.0, 3.0), _hour(3, 6.0, 6.0), _hour(4, 9.0, 9.0)])
    zones = spark.createDataFrame([(1, "UTC", "export")], ZONES_DDL)
    wide = feat.daily_features_wide(hours, zones).orderBy("day").collect()
    assert [r.day.day for r in wide] == [1, 3, 4]
    assert [r.internal_temp_mean_MA3 for r in wide] == [3.0, 4.5, 7.5]
    assert [r.external_sunshine_sum_MA3 for r in wide] == [3.0, 3.0, 5.0]
    packed = feat.pack_features(feat.daily_features_wide(hours, zones)).orderBy("day").first()
    assert len(packed.features) == 109 and packed.freezing_on_tomorrow == 1


def test_rollup_empty_sum_is_zero(spark):
    hours = _joined(spark, [_hour(1, 3.0, None)])
    zones = spark.createDataFrame([(1, "UTC", "export")], ZONES_DDL)
    row = feat.daily_rollup(hours, zones).first()
    assert row.forecast_sunshine_sum == 0.0 and row.forecast_sunshine_mean is None
    assert row.external_sunshine_sum == 0.0 and row.external_sunshine_max is None


def test_joined_hours_require_both_temperatures(spark):
    ts = [dt.datetime(2025, 1, 1, h) for h in range(3)]
    w = spark.createDataFrame([(1, ts[0], 1.0, 80.0, 0.0), (1, ts[1], None, 80.0, 0.0), (1, ts[2], 2.0, 70.0, 0.0)],
                              "site_id bigint, ts timestamp, temp_ext double, humid_ext double, sunshine_duration double")
    t = spark.createDataFrame([(1, ts[1], 20.0), (1, ts[2], 21.0)], "site_id bigint, ts timestamp, temp_int double")
    h = spark.createDataFrame([(1, ts[1], 40.0)], "site_id bigint, ts timestamp, humid_int double")
    f = spark.createDataFrame([], "site_id bigint, ts timestamp, temp_forecast double, humid_forecast double, "
                                  "sunshine_duration_forecast double")
    joined = feat.joined_hours(w, t, h, f).collect()
    assert [(r.ts, r.temp_diff_int_ext, r.humid_diff_int_ext) for r in joined] == [(ts[2], 19.0, None)]
    aligned = feat.require_temperatures(feat.hourly_differences(feat.align_hourly(w, t, h, f)))
    assert aligned.collect() == joined


def test_next_day_weather_uses_forecast_only_where_unobserved(spark):
    rows = [(1, 0, 1, "historical", "x", dt.datetime(2025, 1, 1, 12), 1.0, 80.0, 0.0),
            (2, 0, 1, "historical", "x", dt.datetime(2025, 1, 2, 12), 2.0, 80.0, 0.0),
            (3, 0, 1, "forecast", "x", dt.datetime(2025, 1, 2, 12), 99.0, 80.0, 0.0),
            (4, 0, 1, "forecast", "x", dt.datetime(2025, 1, 3, 12), 3.0, 80.0, 0.0),
            (5, 0, 1, "historical", "x", None, 7.0, 80.0, 0.0)]
    hours = spark.createDataFrame(rows, "response_id bigint, position int, site_id bigint, kind string, "
                                        "local_time string, ts timestamp, temp_ext double, humid_ext double, "
                                        "sunshine_duration double")
    zones = spark.createDataFrame([(1, "UTC", "export")], ZONES_DDL)
    got = sorted((r.ts, r.temp_forecast) for r in weather.next_day_weather(hours, zones).collect())
    assert got == [(dt.datetime(2025, 1, 1, 12), 2.0), (dt.datetime(2025, 1, 2, 12), 3.0)]
    kept = weather.drop_first_day(hours, zones).select("response_id").collect()
    assert sorted(r.response_id for r in kept) == [2, 3, 4]
