"""Borrowed weather, on made-up sites and against a search of all pairs."""

import datetime as dt
import math
import random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from hearthcast import jobs
from hearthcast.operators.weather import weather_hours
from hearthcast.plans.features import FeatureSettings, feature_table
from hearthcast.plans.weather_gaps import borrowed_weather, find_donors, with_borrowed_weather
from hearthcast.sources.tables import Landing

UTC = dt.timezone.utc
SITES = "site_id long, tz string, latitude double, longitude double"
CALLS = "site_id long, kind string, start_date date, end_date date"
HOURS = "site_id long, kind string, ts timestamp, temp_ext double, humid_ext double, sunshine_duration double"


def day(n):
    return dt.date(2025, 3, n)


def noon(n):
    return dt.datetime(2025, 3, n, 12, tzinfo=UTC)


def km(a, b):
    """Distance by the angle between two directions from the earth's centre."""
    def direction(place):
        lat, lon = map(math.radians, place)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    return 6371 * 2 * math.asin(math.dist(direction(a), direction(b)) / 2)


def donors_of(spark, sites, calls, hours, max_km=50.0):
    found = find_donors(spark, spark.createDataFrame(calls, CALLS), spark.createDataFrame(hours, HOURS),
                        spark.createDataFrame(sites, SITES), max_km).collect()
    assert len({(r.site_id, r.kind, r.day) for r in found}) == len(found)
    return {(r.site_id, r.kind, r.day.day): (r.donor_site_id, r.distance_km) for r in found}


def test_nearest_site_equals_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    # Around the date line, the pole and a city; rounded places repeat.
    centres = [(0.0, 179.95), (0.1, -179.95), (89.9, 10.0), (89.9, -170.0), (50.8, 4.3), (50.8, 4.3)]
    places = {i: (round(lat + rng.uniform(-0.1, 0.1), 2), round(min(max(lon + rng.uniform(-0.2, 0.2), -180.0), 180.0), 2))
              for i in range(240) for lat, lon in [centres[i % 6]]}
    places = {i: (min(lat, 90.0), lon) for i, (lat, lon) in places.items()}
    has = {(i, d) for i in places for d in (1, 2, 3) if rng.random() < (0.5 if d < 3 else 0.02)}
    got = donors_of(spark, [(i, "UTC", *p) for i, p in places.items()], [(i, "historical", day(1), day(3)) for i in places],
                    [(i, "historical", noon(d), 1.0, None, None) for i, d in has])
    expected = {}
    for i, place in places.items():
        for d in (1, 2, 3):
            near = [(round(km(place, places[j]), 3), j) for j in places if (j, d) in has and km(place, places[j]) <= 50]
            if (i, d) not in has and near:
                expected[i, "historical", d] = min(near)
    assert {k: (round(d, 3), j) for k, (j, d) in got.items()} == expected
    assert {d for _, _, d in expected} == {1, 2, 3}


def test_who_gives_and_takes(spark):
    # 1 lacks weather. 2 is near, but of another zone; 3 has only rows without a temperature; 4 and 5 have no possible
    # place; 6 and 7 are equally near; 8 is out of reach; 9 never asked for weather.
    sites = [(1, None, 50.0, 4.0), (2, "Europe/Paris", 50.0, 4.001), (3, "Europe/Brussels", 50.0, 4.002), (4, None, None, 4.0),
             (5, None, 95.0, 4.0), (7, None, 50.1, 4.0), (6, "Europe/Brussels", 49.9, 4.0), (8, None, 51.0, 4.0),
             (9, None, 50.0, 4.0), (10, None, float("nan"), 4.0)]
    hours = [(i, "historical", noon(1), 1.0, 2.0, 3.0) for i in (2, 4, 5, 6, 7, 8, 10)]
    hours += [(3, "historical", noon(1), None, 2.0, 3.0), (7, "historical", None, 1.0, 2.0, 3.0), (6, "forecast", noon(2), 0.0, None, None)]
    calls = [(i, "historical", day(1), day(2)) for i in (1, 2, 4, 5, 6, 7)] + [(1, "forecast", day(2), day(2))]
    got = donors_of(spark, sites, calls, hours)
    assert {k: j for k, (j, _) in got.items()} == {(1, "historical", 1): 6, (1, "forecast", 2): 6}
    assert donors_of(spark, sites, calls, hours, max_km=11.0) == {}
    assert donors_of(spark, sites, calls, []) == {} == donors_of(spark, sites, [], hours)


def test_rows_are_copied_as_they_are_and_replace_rows_without_temperature(spark):
    sites = spark.createDataFrame([(1, "UTC", 50.0, 4.0), (2, "UTC", 50.0, 4.0)], SITES)
    calls = spark.createDataFrame([(1, "historical", day(1), day(2))], CALLS)
    given = [(noon(1), 1.0, None, 0.5), (noon(1), 1.0, None, 0.5)]
    own = [(1, "historical", noon(1), None, 9.0, 9.0), (1, "historical", noon(2), 5.0, 9.0, 9.0), (1, "historical", None, 5.0, 9.0, 9.0)]
    hours = spark.createDataFrame(own + [(2, "historical", *r) for r in given], HOURS)
    rows = borrowed_weather(find_donors(spark, calls, hours, sites), hours, sites).collect()
    assert [(r.site_id, r.day, r.temp_ext, r.humid_ext, r.sunshine_duration, r.donor_site_id, r.distance_km) for r in rows] == [
        (1, day(1), 1.0, None, 0.5, 2, 0.0)] * 2
    filled = with_borrowed_weather(spark, calls, hours, sites)
    assert filled.columns == hours.columns
    assert sorted(r.temp_ext for r in filled.where("site_id = 1").collect()) == [1.0, 1.0, 5.0, 5.0]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_fills_only_days_without_weather(spark, tables, request):
    folder = request.getfixturevalue(tables)
    zones = {r.site_id: ZoneInfo(r.tz or "Europe/Brussels") for r in Landing(spark, folder).sites.collect()}
    known = {}
    for r in weather_hours(Landing(spark, folder).weather_responses).collect():
        if r.ts is not None and r.temp_ext is not None and r.site_id in zones:
            at = dt.datetime.fromtimestamp(r.ts.timestamp(), zones[r.site_id])
            known.setdefault((r.site_id, r.kind, at.date()), []).append(r.temp_ext)
    got = {}
    for r in jobs.weather_gap_fill(spark, folder, max_km=300.0).collect():
        got.setdefault((r.site_id, r.kind, r.day), []).append((r.donor_site_id, r.temp_ext))
    assert got and not got.keys() & known.keys()
    for (_, kind, date), rows in got.items():
        donor, = {j for j, _ in rows}
        assert sorted(t for _, t in rows) == sorted(known[donor, kind, date])


def test_features_use_borrowed_weather_on_request(spark, sf001):
    landing = Landing(spark, sf001)
    sites = [r for r in landing.sites.collect() if r.latitude is not None and r.longitude is not None]
    site = next(a.site_id for a in sites for b in sites if a.site_id != b.site_id and a.tz == b.tz
                and km((a.latitude, a.longitude), (b.latitude, b.longitude)) < 300)
    # All weather calls of this site are made to fail.
    failed = F.when(F.col("site_id") == site, 400).otherwise(F.col("status")).cast("int")
    landing.weather_responses = landing.weather_responses.withColumn("status", failed)
    assert feature_table(landing).where(F.col("site_id") == site).isEmpty()
    assert feature_table(landing, FeatureSettings(borrow_weather_km=300.0)).where(F.col("site_id") == site).count() > 1
