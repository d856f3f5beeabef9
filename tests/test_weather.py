import datetime as dt
import json

from hearthcast.operators import weather
from hearthcast.schemas import WEATHER_RESPONSES


def _body(times, temps, humid, sun, zone="Europe/Brussels"):
    return json.dumps({"timezone": zone, "hourly": {"time": times, "temperature_2m": temps,
                                                   "relative_humidity_2m": humid, "sunshine_duration": sun}})


def test_latest_fetch_wins_and_bad_responses_give_nothing(spark):
    d1, d2 = dt.date(2025, 3, 30), dt.date(2025, 3, 30)
    t = ["2025-03-30T01:00", "2025-03-30T02:00", "2025-03-30T03:00"]
    rows = [
        (1, 7, "historical", d1, d2, dt.datetime(2025, 4, 1), 200, _body(t, [1.0, 2.0, 3.0], [90, 91, 92], [0, 1800, None])),
        (2, 7, "historical", d1, d2, dt.datetime(2025, 4, 2), 200, _body(t, [1.5, 2.5, 3.5], [90, 91, 92], [0, 1800, 3600])),
        (3, 7, "forecast", d1, d2, dt.datetime(2025, 3, 30), 200, _body(t, [1.0, 2.0], [90, 91, 92], [0, 0, 0])),
        (4, 8, "forecast", d1, d2, dt.datetime(2025, 3, 30), 400, '{"error": true}'),
    ]
    responses = spark.createDataFrame(rows, WEATHER_RESPONSES)
    hours = weather.weather_hours(responses).orderBy("position").collect()
    assert [r.response_id for r in hours] == [2, 2, 2]
    assert [r.ts for r in hours] == [dt.datetime(2025, 3, 30, 0), dt.datetime(2025, 3, 30, 1),
                                     dt.datetime(2025, 3, 30, 1)]
    assert [r.sunshine_duration for r in hours] == [0.0, 0.5, 1.0]
    scan = weather.weather_scan(responses).collect()
    assert sorted({r.response_id for r in scan}) == [1, 2]
    assert [r.sunshine_duration for r in scan if r.response_id == 1 and r.position == 2] == [None]
    rejects = sorted((r.response_id, r.reason) for r in weather.weather_rejects(responses).collect())
    assert rejects == [(1, "superseded"), (3, "unequal_lengths"), (4, "bad_status")]
    sun = sorted((r.response_id, r.position, r.sunshine_hours) for r in weather.sunshine_positions(responses).collect())
    assert (3, 2, 0.0) in sun and (1, 2, None) in sun


def test_bodies_are_parsed_once_whatever_filters_follow(spark):
    body = _body(["2025-03-30T01:00"], [1.0], [90], [0])
    responses = spark.createDataFrame(
        [(1, 7, "historical", dt.date(2025, 3, 30), dt.date(2025, 3, 30), dt.datetime(2025, 4, 1), 200, body)], WEATHER_RESPONSES)
    hours = weather.drop_invalid_time(weather.weather_hours(responses)).where("kind = 'historical'")
    assert hours._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [r.ts for r in hours.collect()] == [dt.datetime(2025, 3, 30, 0)]
